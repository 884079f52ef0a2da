"""DuckDB reference queries for the ``loading`` jobs."""

from reelrank.plans.indexing_sql import index_ctes

_CSV_FIELD_PATTERN = """(?:"(?:[^"]|"")*"|[^",][^,]*|)"""


def _split_fields_sql(lines_table: str, n_fields: int) -> str:
    """Return SQL that parses each CSV line, adding a ``well_formed`` flag and a ``field`` list."""
    return f"""
    SELECT *, regexp_full_match(line_text || ',', '(?:{_CSV_FIELD_PATTERN},){{{n_fields}}}') AS well_formed,
        [nullif(if(raw[1] = '"', replace(raw[2:-2], '""', '"'), raw), '')
         FOR raw IN regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1)] AS field
    FROM {lines_table}"""


def parse_unsigned_int_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN try_cast({expr} AS BIGINT) END"


LOADED_CATALOG_CTE = f"""
movie_records AS (
    SELECT *, {parse_unsigned_int_sql("field[1]")} AS movie_id, field[2] AS title, field[3] AS genres,
        CASE WHEN line_no = 1 THEN 'header' WHEN NOT well_formed THEN 'malformed'
             WHEN movie_id IS NULL THEN 'bad_id' END AS fault
    FROM ({_split_fields_sql("movie_lines", 3)})
),
movie_outcomes AS (
    SELECT *, coalesce(fault, if(line_id = min(line_id) OVER same, 'accepted', 'repeated')) AS outcome
    FROM movie_records WINDOW same AS (PARTITION BY fault, movie_id)
),
loaded_movies AS (SELECT movie_id, title, genres FROM movie_outcomes WHERE outcome = 'accepted')"""

LOADED_RATINGS_CTE = f"""
rating_records AS (
    SELECT *, {parse_unsigned_int_sql("field[1]")} AS user_id, {parse_unsigned_int_sql("field[2]")} AS movie_id,
        CASE WHEN regexp_full_match(field[3], '[0-9]+([.][0-9]+)?') THEN try_cast(field[3] AS DOUBLE) END AS rating,
        CASE WHEN line_no = 1 THEN 'header' WHEN NOT well_formed THEN 'malformed'
             WHEN user_id IS NULL OR movie_id IS NULL THEN 'bad_id'
             WHEN isfinite(rating) IS NOT TRUE THEN 'bad_rating' END AS fault
    FROM ({_split_fields_sql("rating_lines", 4)})
),
rating_outcomes AS (
    SELECT *, coalesce(fault, if(line_id = max(line_id) OVER same, 'accepted', 'repeated')) AS outcome
    FROM rating_records WINDOW same AS (PARTITION BY fault, user_id, movie_id)
),
current_ratings AS (SELECT user_id, movie_id, rating FROM rating_outcomes WHERE outcome = 'accepted')"""

ACCEPTED_MOVIES = f"WITH {LOADED_CATALOG_CTE} SELECT * FROM loaded_movies"

ACCEPTED_RATINGS = f"WITH {LOADED_RATINGS_CTE} SELECT * FROM current_ratings"

LINE_OUTCOMES = f"""
WITH {LOADED_CATALOG_CTE}, {LOADED_RATINGS_CTE}
SELECT source, file_name, outcome, count(*) AS n_lines, min(line_no) AS first_line_no
FROM (
    SELECT 'movies' AS source, file_name, outcome, line_no FROM movie_outcomes
    UNION ALL
    SELECT 'ratings', file_name, outcome, line_no FROM rating_outcomes
)
GROUP BY ALL
"""

INDEXED_DOCUMENTS = f"""
WITH {LOADED_CATALOG_CTE}, {index_ctes("loaded_movies")}
SELECT movie_id, title, genres, analysed.dl, count(term) AS n_terms, min(df) AS min_df
FROM analysed LEFT JOIN postings USING (movie_id) LEFT JOIN terms USING (term)
GROUP BY ALL
"""

ARTEFACT_SIZES = f"""
WITH {LOADED_CATALOG_CTE}, {LOADED_RATINGS_CTE}, {index_ctes("loaded_movies")},
rated AS (SELECT * FROM current_ratings JOIN loaded_movies USING (movie_id))
SELECT 'catalog' AS artefact, count(*) AS n_items FROM loaded_movies
UNION ALL SELECT 'ratings', count(*) FROM current_ratings
UNION ALL SELECT 'postings', count(*) FROM postings
UNION ALL SELECT 'terms', count(*) FROM terms
UNION ALL SELECT 'movie_means', count(DISTINCT movie_id) FROM current_ratings
UNION ALL SELECT 'genre_means', count(DISTINCT genres) FROM rated
UNION ALL SELECT 'user_clusters', count(DISTINCT user_id) FROM current_ratings
UNION ALL SELECT 'user_forests', count(DISTINCT user_id) FROM rated
"""
