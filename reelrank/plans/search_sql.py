"""DuckDB reference queries for the jobs in ``search``. They score every match, with no pruning."""

from reelrank.plans.clustering_sql import CLUSTERS_CTE
from reelrank.plans.indexing_sql import BM25_IDF, INDEX_CTE, index_ctes, tokenize_sql
from reelrank.plans.loading_sql import (
    LOADED_CATALOG_CTE,
    LOADED_RATINGS_CTE,
    parse_unsigned_int_sql,
)
from reelrank.plans.ratings_sql import CURRENT_RATINGS_CTE, MOVIE_MEANS_CTE

TERM_SCORE = f"{BM25_IDF} * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))"


def rank_by_sql(score_expr: str) -> str:
    return f"row_number() OVER (PARTITION BY request_id ORDER BY round({score_expr}, 6) DESC, movie_id)::INT"


REQUESTS_CTE = f"""
requests AS (
    SELECT DISTINCT request_id, requested_at, {parse_unsigned_int_sql("user_text")} AS user_id, {tokenize_sql("query_text")} AS words
    FROM search_requests
)"""
HITS_CTE = f"""
matches AS (
    SELECT request_id, user_id, movie_id, sum({TERM_SCORE}) AS bm25_score, {rank_by_sql("bm25_score")} AS text_rank
    FROM (SELECT request_id, user_id, unnest(words) AS term FROM requests)
    JOIN postings USING (term) JOIN terms USING (term), corpus
    GROUP BY request_id, user_id, movie_id
),
hits AS (SELECT matches.*, title FROM matches JOIN analysed USING (movie_id) WHERE text_rank <= 1000)"""
TIER_2_CTE = f"""
tier_2 AS (
    SELECT hits.*, avg_rating, rating AS user_rating,
        bm25_score + coalesce(avg_rating, 0) + coalesce(rating, 0) AS final_score, {rank_by_sql("final_score")} AS rank
    FROM hits LEFT JOIN means USING (movie_id) LEFT JOIN current_ratings USING (user_id, movie_id)
    WHERE user_id IS NOT NULL
)"""
TEXT_SEARCH_CTE = f"{INDEX_CTE}, {REQUESTS_CTE}, {HITS_CTE}"
PERSONAL_SEARCH_CTE = (
    f"{TEXT_SEARCH_CTE}, {CURRENT_RATINGS_CTE}, {MOVIE_MEANS_CTE}, {TIER_2_CTE}"
)
CLUSTERED_SEARCH_CTE = f"""
{TEXT_SEARCH_CTE}, {CLUSTERS_CTE}, {TIER_2_CTE},
tier_3 AS (
    SELECT tier_2.* EXCLUDE (final_score, rank), tier_2.rank AS personal_rank,
        coalesce(user_rating, cluster_rating) AS user_rating_after_clustering,
        bm25_score + coalesce(avg_rating, 0) + coalesce(user_rating_after_clustering, 0) AS clustered_score,
        {rank_by_sql("clustered_score")} AS clustered_rank
    FROM tier_2 LEFT JOIN clusters USING (user_id) LEFT JOIN cluster_means USING (cluster_id, movie_id)
)"""

TEXT_RANKINGS = f"WITH {TEXT_SEARCH_CTE} SELECT request_id, movie_id, text_rank AS rank, title, bm25_score FROM hits"

PERSONAL_RANKINGS = f"""
WITH {PERSONAL_SEARCH_CTE}
SELECT request_id, movie_id, rank, title, bm25_score, avg_rating, user_rating, final_score FROM tier_2
"""

CLUSTERED_RANKINGS = f"""
WITH {CLUSTERED_SEARCH_CTE}
SELECT request_id, movie_id, clustered_rank AS rank, title, bm25_score, avg_rating, user_rating_after_clustering,
    clustered_score AS final_score
FROM tier_3
"""

SINGLE_RANKING = f"""
WITH {LOADED_CATALOG_CTE}, {LOADED_RATINGS_CTE}, {MOVIE_MEANS_CTE}, {index_ctes("loaded_movies")},
busiest AS (SELECT user_id FROM current_ratings GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1),
requests AS (
    SELECT 0 AS request_id, coalesce((FROM busiest), 0) AS user_id, {tokenize_sql("'The Vormel of Melfal'")} AS words
),
{HITS_CTE}, {TIER_2_CTE}
SELECT movie_id, rank, title, bm25_score, avg_rating, user_rating, final_score,
    (SELECT count(*) FROM matches) AS total_hits
FROM tier_2 ORDER BY rank
"""

TERM_CONTRIBUTIONS = f"""
WITH {INDEX_CTE},
asked AS (
    SELECT term, count(*) AS query_tf
    FROM (SELECT unnest({tokenize_sql("'The VORMEL, vormel of Dracly (2023)'")}) AS term) GROUP BY term
)
SELECT movie_id, term, query_tf, tf, dl, df, query_tf * {TERM_SCORE} AS term_score,
    sum(term_score) OVER (PARTITION BY movie_id) AS bm25_score
FROM asked JOIN postings USING (term) JOIN terms USING (term), corpus
"""

FIRST_PAGES = f"""
WITH {TEXT_SEARCH_CTE} SELECT request_id, text_rank AS rank, movie_id, bm25_score FROM hits WHERE text_rank <= 10
"""

UNCUT_FIRST_PAGES = f"""
WITH {TEXT_SEARCH_CTE}, {CURRENT_RATINGS_CTE}, {MOVIE_MEANS_CTE},
scored AS (
    SELECT matches.*, bm25_score + coalesce(avg_rating, 0) + coalesce(rating, 0) AS final_score
    FROM matches LEFT JOIN means USING (movie_id) LEFT JOIN current_ratings USING (user_id, movie_id)
    WHERE user_id IS NOT NULL
)
SELECT request_id, movie_id, {rank_by_sql("final_score")} AS rank, bm25_score, final_score, text_rank > 1000 AS beyond_cut
FROM scored QUALIFY rank <= 10
"""
