"""DuckDB reference queries for the ``models`` jobs that do not depend on random forests."""

from reelrank.plans.features_sql import MOVIE_GENRES_CTE
from reelrank.plans.indexing_sql import INDEX_CTE
from reelrank.plans.ratings_sql import CURRENT_RATINGS_CTE

DATASET_SIZES = f"""
WITH {INDEX_CTE}, {MOVIE_GENRES_CTE}, {CURRENT_RATINGS_CTE},
users AS (SELECT DISTINCT user_id FROM current_ratings),
dataset_rows AS (
    SELECT user_id, movie_id, rating, if(rating IS NULL, 'predict', 'train') AS split
    FROM (SELECT user_id, movie_id FROM users, movies) FULL JOIN current_ratings USING (user_id, movie_id)
),
cells AS (
    SELECT movie_id,
        (SELECT count(*) FROM postings WHERE movie_id = movies.movie_id) AS n_words,
        (SELECT count(*) FROM movie_genres WHERE movie_id = movies.movie_id) AS n_genres
    FROM movies
)
SELECT user_id, split, count(movie_id) AS n_rows, n_rows - count(n_words) AS n_featureless,
    coalesce(sum(n_words), 0)::BIGINT AS n_word_cells, coalesce(sum(n_genres), 0)::BIGINT AS n_genre_cells,
    avg(rating) AS mean_label
FROM (SELECT user_id, unnest(['train', 'predict']) AS split FROM users)
LEFT JOIN dataset_rows USING (user_id, split) LEFT JOIN cells USING (movie_id)
GROUP BY user_id, split
"""
