"""DuckDB reference queries for the expected output of the streaming jobs once all input is processed."""

from reelrank.plans.clustering_sql import CLUSTERS_CTE, nearest
from reelrank.plans.indexing_sql import BM25_IDF, UPSERTED_MOVIES_CTE, index_ctes
from reelrank.plans.ratings_sql import MERGED_RATINGS_CTE
from reelrank.plans.search_sql import TEXT_SEARCH_CTE

UPSERTED_VOCABULARY = f"""
WITH {UPSERTED_MOVIES_CTE}, {index_ctes("corrected")} SELECT term, df, total_tf, {BM25_IDF} AS bm25_idf FROM terms, corpus
"""

MERGED_MOVIE_MEANS = f"""
WITH {MERGED_RATINGS_CTE} SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM merged GROUP BY movie_id
"""

MERGED_CLUSTER_MEANS = f"""
WITH {CLUSTERS_CTE}, {MERGED_RATINGS_CTE}
SELECT cluster_id, movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM merged JOIN clusters USING (user_id) GROUP BY ALL
"""

ACTIVE_USER_CLUSTERS = f"""
WITH {CLUSTERS_CTE}, {MERGED_RATINGS_CTE},
active AS (
    SELECT DISTINCT user_id FROM rating_events WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
),
active_vectors AS MATERIALIZED (
    SELECT user_id, count(rating)::INT AS n_own,
        coalesce(list(coalesce(rating, fill) ORDER BY rank) FILTER (rank IS NOT NULL), []) AS cells
    FROM active LEFT JOIN dimensions ON true LEFT JOIN merged USING (user_id, movie_id) GROUP BY user_id
)
SELECT user_id, n_own, clusters.cluster_id AS old_cluster_id, placed.cluster_id
FROM active_vectors JOIN ({nearest("active_vectors", "clusters")}) placed USING (user_id)
LEFT JOIN clusters USING (user_id)
"""

DAILY_REQUEST_HEALTH = f"""
WITH {TEXT_SEARCH_CTE},
kinds AS (
    SELECT requested_at::DATE AS request_date,
        CASE WHEN user_id IS NULL THEN 'invalid' WHEN coalesce(len(words), 0) = 0 THEN 'no_tokens'
             WHEN request_id IN (SELECT request_id FROM matches) THEN 'answered' ELSE 'no_match' END AS kind
    FROM requests
)
SELECT request_date, count(*) AS n_requests,
    count(*) FILTER (kind = 'invalid') AS n_invalid, count(*) FILTER (kind = 'no_tokens') AS n_no_tokens,
    count(*) FILTER (kind = 'no_match') AS n_no_match, count(*) FILTER (kind = 'answered') AS n_answered
FROM kinds GROUP BY request_date
"""
