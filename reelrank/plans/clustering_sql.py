"""DuckDB reference queries for the ``clustering`` jobs, using dense vectors."""

from reelrank.plans.features_sql import MOVIE_GENRES_CTE
from reelrank.plans.matrices_sql import GRID_CTE
from reelrank.plans.ratings_sql import CURRENT_RATINGS_CTE


def centroids_sql(assignment_table: str) -> str:
    return f"""
    SELECT cluster_id, coalesce(list(mean ORDER BY rank) FILTER (rank IS NOT NULL), []) AS centroid
    FROM (SELECT cluster_id, rank, avg(cell) AS mean FROM {assignment_table} LEFT JOIN grid USING (user_id) GROUP BY ALL)
    GROUP BY cluster_id"""


def nearest(vectors_table: str, assignment_table: str) -> str:
    """Return SQL that assigns each vector to the nearest centroid, breaking ties by lowest cluster id."""
    return f"""
    SELECT user_id, min(cluster_id) AS cluster_id
    FROM (
        SELECT user_id, cluster_id, list_distance(cells, centroid) ** 2 AS distance
        FROM {vectors_table}, ({centroids_sql(assignment_table)})
        QUALIFY distance <= min(distance) OVER (PARTITION BY user_id) + 1e-9
    )
    GROUP BY user_id"""


_ITERATION_CTES = ", ".join(
    f"step_{step + 1} AS MATERIALIZED ({nearest('vectors', f'step_{step}')})"
    for step in range(5)
)
CLUSTERS_CTE = f"""
{CURRENT_RATINGS_CTE}, {GRID_CTE},
step_0 AS (SELECT user_id, ((user_id % 6 + 6) % 6)::INT AS cluster_id FROM users), {_ITERATION_CTES},
clusters AS (FROM step_5),
cluster_means AS (
    SELECT cluster_id, movie_id, count(*) AS n_members, avg(rating) AS cluster_rating
    FROM current_ratings JOIN clusters USING (user_id) GROUP BY ALL
)"""

CLUSTERS_FROM_START = f"""
WITH {CLUSTERS_CTE}
SELECT user_id, step_5.cluster_id, step_5.cluster_id <> step_4.cluster_id AS moved
FROM step_5 JOIN step_4 USING (user_id)
"""

CLUSTER_CENTROIDS = f"""
WITH {CLUSTERS_CTE}
SELECT cluster_id, movie_id, count(*) AS n_users, count(rating) AS n_raters, avg(cell) AS centroid
FROM grid JOIN clusters USING (user_id) GROUP BY ALL
"""

CLUSTER_MOVIE_MEANS = f"""
WITH {CLUSTERS_CTE} SELECT cluster_id, movie_id, n_members AS n_ratings, cluster_rating AS avg_rating FROM cluster_means
"""

CLUSTER_FILLED_RATINGS = f"""
WITH {CLUSTERS_CTE}
SELECT user_id, movie_id, cluster_id, coalesce(own.rating, cluster_rating) AS rating,
    CASE WHEN own.rating IS NOT NULL THEN 'own' WHEN cluster_rating IS NOT NULL THEN 'cluster' ELSE 'none' END AS source
FROM (SELECT DISTINCT * FROM candidate_pairs WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)
LEFT JOIN clusters USING (user_id)
LEFT JOIN current_ratings own USING (user_id, movie_id)
LEFT JOIN cluster_means USING (cluster_id, movie_id)
"""

FILLED_CELLS_PER_USER = f"""
WITH {CLUSTERS_CTE}
SELECT user_id, cluster_id, count(rating) AS n_own, count(cluster_rating) FILTER (rating IS NULL) AS n_filled,
    count(*) FILTER (cluster_rating IS NULL) AS n_missing, avg(coalesce(rating, cluster_rating)) AS mean_rating
FROM (FROM clusters, means)
LEFT JOIN current_ratings USING (user_id, movie_id)
LEFT JOIN cluster_means USING (cluster_id, movie_id)
GROUP BY ALL
"""

CLUSTER_RECOMMENDATIONS = f"""
WITH {CLUSTERS_CTE},
candidates AS (
    SELECT user_id, movie_id, avg_rating, cluster_rating, avg_rating + cluster_rating AS score
    FROM clusters JOIN cluster_means USING (cluster_id) JOIN means USING (movie_id)
    SEMI JOIN movies USING (movie_id) ANTI JOIN current_ratings USING (user_id, movie_id)
)
SELECT user_id, movie_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id)::INT AS rank,
    avg_rating, cluster_rating, score
FROM candidates QUALIFY rank <= 10
"""

CLUSTER_GENRE_TASTES = f"""
WITH {CLUSTERS_CTE}, {MOVIE_GENRES_CTE},
votes AS (FROM current_ratings JOIN clusters USING (user_id) JOIN movie_genres USING (movie_id))
SELECT cluster_id, genre, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating,
    overall_rating
FROM votes JOIN (SELECT genre, avg(rating) AS overall_rating FROM votes GROUP BY genre) USING (genre)
GROUP BY ALL
"""

CLUSTER_QUALITY = f"""
WITH {CLUSTERS_CTE},
gaps AS MATERIALIZED (
    SELECT user_id, clusters.cluster_id, other.cluster_id AS other_id, list_distance(cells, centroid) ** 2 AS gap
    FROM vectors JOIN clusters USING (user_id), ({centroids_sql("clusters")}) other
),
sizes AS (SELECT other_id, count(*) AS n_users, sum(gap) AS inertia FROM gaps WHERE cluster_id = other_id GROUP BY ALL),
mean_gaps AS (
    SELECT user_id, cluster_id,
        min((gap * n_users + inertia) / nullif(n_users - 1, 0)) FILTER (cluster_id = other_id) AS a,
        min(gap + inertia / n_users) FILTER (cluster_id <> other_id) AS b
    FROM gaps JOIN sizes USING (other_id) GROUP BY ALL
),
scores AS (
    SELECT cluster_id, avg(CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR greatest(a, b) < 1e-9 THEN 0
                                ELSE (b - a) / greatest(a, b) END) AS score
    FROM mean_gaps GROUP BY cluster_id
)
SELECT cluster_id, n_users, n_movies, if(inertia < 1e-9, 0, inertia) AS inertia,
    if(abs(score) < 1e-9, 0, score) AS silhouette
FROM scores
JOIN (SELECT cluster_id, count(*) AS n_movies FROM cluster_means GROUP BY ALL) USING (cluster_id)
JOIN sizes ON cluster_id = other_id
"""
