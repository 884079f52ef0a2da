"""DuckDB reference queries for the ``matrices`` jobs. Unlike the jobs, they materialize the dense user-by-movie grid."""

from reelrank.plans.ratings_sql import (
    CURRENT_RATINGS_CTE,
    GENRE_MEANS_CTE,
    MOVIE_MEANS_CTE,
    MOST_RATED_CTE,
)

GRID_CTE = f"""
{MOVIE_MEANS_CTE}, {GENRE_MEANS_CTE}, {MOST_RATED_CTE},
users AS (SELECT DISTINCT user_id FROM current_ratings),
dimensions AS (
    SELECT movie_id, rank, avg_rating_per_genre AS fill
    FROM most_rated JOIN movies USING (movie_id) JOIN genre_means USING (genres)
),
grid AS MATERIALIZED (
    SELECT user_id, movie_id, rank, rating, coalesce(rating, fill) AS cell
    FROM (FROM users, dimensions) LEFT JOIN current_ratings USING (user_id, movie_id)
),
vectors AS MATERIALIZED (
    SELECT user_id, coalesce(cells, []) AS cells, coalesce(n_own, 0) AS n_own
    FROM users LEFT JOIN (
        SELECT user_id, list(cell ORDER BY rank) AS cells, count(rating)::INT AS n_own FROM grid GROUP BY user_id
    ) USING (user_id)
)"""

RATINGS_MATRIX = f"""
WITH {CURRENT_RATINGS_CTE}, {GRID_CTE}
SELECT user_id, list(rating ORDER BY rank) AS cells, count(rating)::INT AS n_rated
FROM (FROM users, most_rated) LEFT JOIN current_ratings USING (user_id, movie_id)
GROUP BY user_id
"""

GENRE_FILLED_VECTORS = f"WITH {CURRENT_RATINGS_CTE}, {GRID_CTE} SELECT * FROM vectors"

GENRE_FILLED_RATINGS = f"""
WITH {CURRENT_RATINGS_CTE}, {MOVIE_MEANS_CTE}, {GENRE_MEANS_CTE}
SELECT user_id, movie_id, coalesce(own.rating, avg_rating_per_genre) AS rating,
    CASE WHEN own.rating IS NOT NULL THEN 'own' WHEN avg_rating_per_genre IS NOT NULL THEN 'genre'
         ELSE 'none' END AS source
FROM (SELECT DISTINCT * FROM candidate_pairs SEMI JOIN current_ratings USING (user_id))
JOIN means USING (movie_id)
LEFT JOIN current_ratings own USING (user_id, movie_id)
LEFT JOIN movies USING (movie_id)
LEFT JOIN genre_means USING (genres)
"""
