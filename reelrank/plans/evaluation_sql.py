"""DuckDB reference queries for the ``evaluation`` jobs that do not depend on random forests."""

from reelrank.plans.clustering_sql import CLUSTERS_CTE
from reelrank.plans.ratings_sql import HOLDOUT_RATINGS_CTE
from reelrank.plans.search_sql import CLUSTERED_SEARCH_CTE


def dcg_sql(rank_col: str) -> str:
    return f"sum(if({rank_col} <= 10, gain / log2({rank_col} + 1), 0))"


FILL_ERRORS = f"""
WITH {CLUSTERS_CTE}, {HOLDOUT_RATINGS_CTE},
errors AS (
    SELECT unnest(['movie_mean', 'genre_mean', 'cluster_mean']) AS method, actual,
        unnest([avg_rating, avg_rating_per_genre, cluster_rating]) - actual AS miss
    FROM later LEFT JOIN means USING (movie_id) LEFT JOIN movies USING (movie_id) LEFT JOIN genre_means USING (genres)
    LEFT JOIN clusters USING (user_id) LEFT JOIN cluster_means USING (cluster_id, movie_id)
)
SELECT method, count(actual) AS n_test, count(miss) AS n_covered, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM (VALUES ('movie_mean'), ('genre_mean'), ('cluster_mean')) methods(method) LEFT JOIN errors USING (method)
GROUP BY method
"""

RANKING_QUALITY = f"""
WITH {CLUSTERED_SEARCH_CTE}, {HOLDOUT_RATINGS_CTE},
gains AS (
    SELECT *, greatest(coalesce(actual, 0), 0) AS gain,
        row_number() OVER (PARTITION BY request_id ORDER BY gain DESC) AS ideal_rank
    FROM tier_3 LEFT JOIN later USING (user_id, movie_id)
)
SELECT request_id, count(*) FILTER (gain > 0) AS n_judged,
    {dcg_sql("text_rank")} / {dcg_sql("ideal_rank")} AS ndcg_text,
    {dcg_sql("personal_rank")} / {dcg_sql("ideal_rank")} AS ndcg_personalized,
    {dcg_sql("clustered_rank")} / {dcg_sql("ideal_rank")} AS ndcg_clustered
FROM gains GROUP BY request_id HAVING n_judged > 0
"""

QUALITY_BY_TEXT_WEIGHT = f"""
WITH {CLUSTERED_SEARCH_CTE}, {HOLDOUT_RATINGS_CTE},
weights AS (SELECT unnest([0.25, 0.5, 1, 2, 4])::DOUBLE AS text_weight),
gains AS (
    SELECT request_id, text_weight, greatest(coalesce(actual, 0), 0) AS gain,
        text_weight * bm25_score + coalesce(avg_rating, 0) + coalesce(user_rating_after_clustering, 0) AS score,
        row_number() OVER (PARTITION BY request_id, text_weight ORDER BY round(score, 6) DESC, movie_id) AS place,
        row_number() OVER (PARTITION BY request_id, text_weight ORDER BY gain DESC) AS ideal_place
    FROM tier_3 LEFT JOIN later USING (user_id, movie_id), weights
),
scores AS (
    SELECT text_weight, {dcg_sql("place")} / {dcg_sql("ideal_place")} AS ndcg
    FROM gains WHERE gain > 0 GROUP BY request_id, text_weight
)
SELECT text_weight, count(ndcg) AS n_requests, avg(ndcg) AS mean_ndcg
FROM weights LEFT JOIN scores USING (text_weight) GROUP BY text_weight
"""
