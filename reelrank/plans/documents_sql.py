"""DuckDB reference queries for the ``documents`` jobs."""

from reelrank.plans.features_sql import WEIGHTS_CTE
from reelrank.plans.indexing_sql import index_ctes, tokenize_sql
from reelrank.plans.search_sql import TERM_SCORE

_INDEX_CTE = index_ctes("documents", key="doc_id", text="text")

DOCUMENT_RANKINGS = f"""
WITH {_INDEX_CTE},
scores AS (
    SELECT item_id, doc_id, sum({TERM_SCORE}) AS bm25_score
    FROM (SELECT item_id, unnest({tokenize_sql("text")}) AS term FROM benchmark)
    JOIN postings USING (term) JOIN terms USING (term), corpus
    GROUP BY ALL
)
SELECT item_id, doc_id,
    row_number() OVER (PARTITION BY item_id ORDER BY round(bm25_score, 6) DESC, doc_id)::INT AS rank, bm25_score
FROM scores QUALIFY rank <= 1000
"""

DOCUMENT_KEYWORDS = f"""
WITH {_INDEX_CTE}, {WEIGHTS_CTE}
SELECT doc_id, term, row_number() OVER (PARTITION BY doc_id ORDER BY round(tfidf, 6) DESC, term)::INT AS rank, tf, tfidf
FROM weights QUALIFY rank <= 10
"""
