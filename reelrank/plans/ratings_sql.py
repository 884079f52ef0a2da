"""DuckDB reference queries for the jobs in ``ratings``."""


def latest_ratings_sql(relation: str) -> str:
    """Return SQL that selects the latest valid rating for each user and movie."""
    return f"""
    SELECT user_id, movie_id, rating FROM {relation}
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1"""


CURRENT_RATINGS_CTE = f"current_ratings AS ({latest_ratings_sql('ratings')})"
MERGED_RATINGS_CTE = f"merged AS ({latest_ratings_sql('(FROM ratings UNION ALL BY NAME FROM rating_events)')})"
HOLDOUT_RATINGS_CTE = f"""
later AS (
    SELECT user_id, movie_id, rating AS actual
    FROM ({latest_ratings_sql("rating_events")}) ANTI JOIN current_ratings USING (user_id, movie_id)
)"""
MOVIE_MEANS_CTE = "means AS (SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM current_ratings GROUP BY ALL)"
GENRE_MEANS_CTE = """
genre_means AS (
    SELECT genres, count(*) AS n_movies, avg(avg_rating) AS avg_rating_per_genre
    FROM means JOIN movies USING (movie_id) WHERE genres IS NOT NULL GROUP BY genres
)"""
MOST_RATED_CTE = """
most_rated AS (
    SELECT movie_id, row_number() OVER (ORDER BY n_ratings DESC, movie_id)::INT AS rank, n_ratings
    FROM means QUALIFY rank <= 1000
)"""
_PAIRS_CTE = """
pairs AS (
    SELECT user_id, movie_id, count(*) AS n_rows, count(DISTINCT rating) > 1 AS conflicting
    FROM ratings WHERE isfinite(rating) GROUP BY ALL
)"""

CURRENT_RATINGS = f"WITH {CURRENT_RATINGS_CTE}, {_PAIRS_CTE} SELECT * FROM current_ratings JOIN pairs USING (user_id, movie_id)"

MERGED_RATINGS = f"""
WITH {CURRENT_RATINGS_CTE}, {MERGED_RATINGS_CTE}
SELECT user_id, movie_id, merged.rating, earlier.rating AS old_rating,
    CASE WHEN old_rating IS NULL THEN 'inserted' WHEN old_rating <> merged.rating THEN 'updated'
         ELSE 'unchanged' END AS outcome
FROM merged LEFT JOIN current_ratings earlier USING (user_id, movie_id)
"""

MOVIE_RATING_MEANS = (
    f"WITH {CURRENT_RATINGS_CTE}, {MOVIE_MEANS_CTE} SELECT * FROM means"
)

GENRE_RATING_MEANS = f"WITH {CURRENT_RATINGS_CTE}, {MOVIE_MEANS_CTE}, {GENRE_MEANS_CTE} SELECT * FROM genre_means"

MOST_RATED_MOVIES = f"WITH {CURRENT_RATINGS_CTE}, {MOVIE_MEANS_CTE}, {MOST_RATED_CTE} SELECT * FROM most_rated"

RATINGS_AUDIT = f"""
WITH {_PAIRS_CTE}
SELECT (SELECT count(*) FROM ratings) AS n_rows,
    (SELECT count(*) FROM ratings WHERE isfinite(rating) IS NOT TRUE) AS n_unusable,
    count(*) AS n_pairs,
    count(*) FILTER (pairs.n_rows > 1) AS n_repeated_pairs,
    count(*) FILTER (conflicting) AS n_conflicting_pairs,
    count(DISTINCT user_id) AS n_users,
    count(DISTINCT movie_id) AS n_movies,
    (SELECT count(DISTINCT movie_id) FROM pairs ANTI JOIN movies USING (movie_id)) AS n_uncatalogued,
    (SELECT count(*) FROM movies ANTI JOIN pairs USING (movie_id)) AS n_unrated,
    n_users * n_movies - n_pairs AS n_empty_cells
FROM pairs
"""

RATING_LABEL_CODES = f"""
WITH {CURRENT_RATINGS_CTE}
SELECT *, (dense_rank() OVER (PARTITION BY user_id ORDER BY rating) - 1)::INT AS label,
    count(DISTINCT rating) OVER (PARTITION BY user_id)::INT AS n_classes
FROM current_ratings
"""
