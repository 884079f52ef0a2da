"""DuckDB reference queries for the ``indexing`` jobs."""

_TOKEN_PATTERN = (
    r"(?:[\p{L}\p{M}_]+(?:[''’.:][\p{L}\p{M}]+)*|\p{Nd}+(?:[''’.,;]\p{Nd}+)*)+"
)


def tokenize_sql(text: str) -> str:
    """Return a SQL expression that lowercases and tokenizes ``text``.

    DuckDB lowercases each character independently, so the Unicode special casing rules for dotted I and
    final sigma are applied explicitly.
    """
    normalized = rf"regexp_replace(replace({text}, 'İ', 'i' || chr(775)), '(\p{{L}}\p{{M}}*)Σ(\P{{L}}|$)', '\1ς\2', 'g')"
    return f"regexp_extract_all(lower({normalized}), '{_TOKEN_PATTERN}')"


def index_ctes(source_table: str, key: str = "movie_id", text: str = "title") -> str:
    """Return the ``analysed``, ``postings``, ``terms`` and ``corpus`` CTEs for ``source_table``."""
    return f"""
analysed AS (SELECT *, {tokenize_sql(text)} AS tokens, coalesce(len(tokens), 0) AS dl FROM {source_table}),
postings AS (
    SELECT term, {key}, count(*) AS tf, dl FROM (SELECT unnest(tokens) AS term, {key}, dl FROM analysed) GROUP BY ALL
),
terms AS (SELECT term, count(*) AS df, sum(tf)::BIGINT AS total_tf FROM postings GROUP BY term),
corpus AS (
    SELECT count(*) AS n_records, count(*) FILTER (dl > 0) AS n_docs, avg(dl) FILTER (dl > 0) AS avgdl FROM analysed
)"""


INDEX_CTE = index_ctes("movies")
BM25_IDF = "ln(1 + (n_docs - df + 0.5) / (df + 0.5))"
_POSTINGS_WITH_STATS = "SELECT term, movie_id, tf, dl, df, n_docs, avgdl FROM postings JOIN terms USING (term), corpus"
UPSERTED_MOVIES_CTE = """
corrected AS (
    SELECT movie_id, title FROM movie_arrivals WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY edited_at DESC, arrival_id DESC) = 1
    UNION ALL
    SELECT movie_id, title FROM movies ANTI JOIN movie_arrivals USING (movie_id)
)"""

TITLE_TOKENS = f"WITH {INDEX_CTE} SELECT movie_id, tokens, dl FROM analysed"

BUILT_INDEX = f"WITH {INDEX_CTE} {_POSTINGS_WITH_STATS}"

APPENDED_INDEX = f"""
WITH extended AS (
    SELECT movie_id, title FROM movie_arrivals ANTI JOIN movies USING (movie_id) WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY load_no, arrival_id) = 1
    UNION ALL
    SELECT movie_id, title FROM movies
), {index_ctes("extended")}
{_POSTINGS_WITH_STATS}
"""

UPSERTED_INDEX = (
    f"WITH {UPSERTED_MOVIES_CTE}, {index_ctes('corrected')} {_POSTINGS_WITH_STATS}"
)

TERM_VECTORS = f"""
WITH {INDEX_CTE}
SELECT movie_id, term, tf, df FROM postings JOIN terms USING (term) SEMI JOIN candidate_pairs USING (movie_id)
"""

TERM_STATISTICS = f"""
WITH {INDEX_CTE} SELECT term, df, total_tf, ln(n_records / df) AS idf, {BM25_IDF} AS bm25_idf FROM terms, corpus
"""

CORPUS_STATISTICS = f"""
WITH {INDEX_CTE}
SELECT n_records AS n_movies, n_docs, n_terms, sum_dl, sum_df, avgdl
FROM corpus, (
    SELECT count(DISTINCT term) AS n_terms, coalesce(sum(tf), 0)::BIGINT AS sum_dl, count(*) AS sum_df FROM postings
)
"""
