"""DuckDB reference queries for the ``features`` jobs."""

from reelrank.plans.indexing_sql import INDEX_CTE

WEIGHTS_CTE = """
weights AS (
    SELECT postings.*, df, n_records, tf * ln(n_records / df) AS tfidf FROM postings JOIN terms USING (term), corpus
)"""
MOVIE_GENRES_CTE = """
movie_genres AS (
    SELECT DISTINCT * FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies) WHERE genre <> ''
)"""

TFIDF_WEIGHTS = (
    f"WITH {INDEX_CTE}, {WEIGHTS_CTE} SELECT movie_id, term, tfidf FROM weights"
)

TERM_MEAN_WEIGHTS = f"""
WITH {INDEX_CTE}, {WEIGHTS_CTE}
SELECT term, df, avg(tfidf) AS mean_tfidf, count(DISTINCT tfidf) = 1 AS is_constant FROM weights GROUP BY term, df
"""

TFIDF_MATRIX = f"""
WITH {INDEX_CTE}, {WEIGHTS_CTE},
numbered AS (
    SELECT term, avg(tfidf) AS fill, row_number() OVER (ORDER BY term) - 1 AS place FROM weights GROUP BY term
)
SELECT movie_id,
    coalesce(list(place ORDER BY place) FILTER (place IS NOT NULL), []) AS positions,
    coalesce(list(tfidf ORDER BY place) FILTER (place IS NOT NULL), []) AS weights,
    coalesce((SELECT sum(fill) FROM numbered), 0) + coalesce(sum(tfidf - fill), 0) AS filled_sum
FROM movies LEFT JOIN weights USING (movie_id) LEFT JOIN numbered USING (term)
GROUP BY movie_id
"""

GENRE_FLAGS = f"""
WITH {MOVIE_GENRES_CTE},
numbered AS (SELECT genre, (row_number() OVER (ORDER BY genre) - 1)::INT AS place FROM movie_genres GROUP BY genre)
SELECT movie_id, 'Genre_' || genre AS feature, place AS position,
    coalesce(list_contains(string_split(genres, '|'), genre), false)::INT AS flag
FROM movies, numbered
"""

ITEM_FEATURES = f"""
WITH {INDEX_CTE}, {WEIGHTS_CTE}, {MOVIE_GENRES_CTE}
SELECT movie_id, 'Word_' || term AS feature, tfidf AS feature_value, avg(tfidf) OVER word AS fill_value,
    if(tf * df = sum(tf) OVER word, 0, tfidf - avg(tfidf) OVER word) AS residual
FROM weights WINDOW word AS (PARTITION BY term)
UNION ALL
SELECT movie_id, 'Genre_' || genre, 1, 0, 1 FROM movie_genres
"""
