"""DuckDB reference queries for the jobs in ``search_reports``."""

from reelrank.plans.search_sql import (
    CLUSTERED_SEARCH_CTE,
    PERSONAL_SEARCH_CTE,
    REQUESTS_CTE,
    TEXT_SEARCH_CTE,
)

REQUEST_VALIDITY = f"""
WITH {REQUESTS_CTE}
SELECT request_id, user_id, user_id IS NOT NULL AS valid, coalesce(len(words), 0) AS n_tokens FROM requests
"""

HIT_COUNTS = f"""
WITH {TEXT_SEARCH_CTE}
SELECT request_id, count(movie_id) AS total_hits, least(total_hits, 1000) AS returned_hits
FROM requests LEFT JOIN matches USING (request_id) GROUP BY request_id
"""

UNMATCHED_TERMS = f"""
WITH {TEXT_SEARCH_CTE}
SELECT term, count(*) AS n_requests,
    count(*) FILTER (request_id NOT IN (SELECT request_id FROM matches)) AS n_empty_requests
FROM (SELECT DISTINCT request_id, unnest(words) AS term FROM requests) ANTI JOIN terms USING (term)
GROUP BY term
"""

TIER_OVERLAP = f"""
WITH {CLUSTERED_SEARCH_CTE},
compared AS (
    SELECT request_id, from_tier, to_tier, [text_rank, personal_rank, clustered_rank] AS ranks,
        ranks[from_tier] AS from_rank, ranks[to_tier] AS to_rank
    FROM tier_3, (VALUES (1, 2), (1, 3), (2, 3)) tiers(from_tier, to_tier)
)
SELECT request_id, from_tier, to_tier, count(*) AS n_hits,
    count(*) FILTER (from_rank <= 10 AND to_rank <= 10) AS top10_shared,
    arg_min(to_rank, from_rank) = 1 AS same_first, avg(abs(from_rank - to_rank)) AS mean_shift
FROM compared GROUP BY ALL
"""

SIGNAL_COVERAGE = f"""
WITH {CLUSTERED_SEARCH_CTE},
kinds AS (
    SELECT request_id,
        CASE WHEN user_rating IS NOT NULL THEN 'own' WHEN user_rating_after_clustering IS NOT NULL THEN 'cluster'
             WHEN avg_rating IS NOT NULL THEN 'mean' ELSE 'text' END AS kind
    FROM tier_3
)
SELECT request_id, user_id, cluster_id, count(kind) AS n_hits,
    count(*) FILTER (kind = 'own') AS n_own, count(*) FILTER (kind = 'cluster') AS n_cluster,
    count(*) FILTER (kind = 'mean') AS n_mean_only, count(*) FILTER (kind = 'text') AS n_text_only
FROM requests LEFT JOIN clusters USING (user_id) LEFT JOIN kinds USING (request_id)
WHERE user_id IS NOT NULL GROUP BY ALL
"""

MOVIE_EXPOSURE = f"""
WITH {PERSONAL_SEARCH_CTE}
SELECT movie_id, count(rank) AS n_hits, count(*) FILTER (text_rank <= 10) AS n_text_top10,
    count(*) FILTER (rank <= 10) AS n_personal_top10, min(rank) AS best_rank
FROM movies LEFT JOIN tier_2 USING (movie_id) GROUP BY movie_id
"""
