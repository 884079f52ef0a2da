"""Jobs that build, update and inspect the title index."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.scoring import bm25_idf, idf
from reelrank.functions.text import array_size_or_zero, tokenize
from reelrank.operators.index import (
    TextIndex,
    append_documents,
    upsert_documents,
    get_null_key_records,
)
from reelrank.plans.build import Build
from reelrank.plans.live import Live, change_catalog
from reelrank.session import run_concurrently
from reelrank.sources.store import Store
from reelrank.sources.tables import read_table


def title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each title with the tokenizer shared by indexing and search."""
    tokens_df = read_table(spark, data_dir, "movies").select(
        "movie_id", tokenize("title").alias("tokens")
    )
    return tokens_df.withColumn("dl", array_size_or_zero("tokens"))


def index_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and store the catalog index, and return its postings with the statistics needed for BM25."""
    return _postings_with_stats(Build(spark, data_dir, output).index)


def index_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append new movies from ``movie_arrivals`` to the live index, skipping those already indexed."""
    return _apply_pending_loads(Build(spark, data_dir, output), append_documents)


def index_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest version of each movie in ``movie_arrivals`` into the live index."""
    return _apply_pending_loads(Build(spark, data_dir, output), upsert_documents)


def term_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the indexed terms of the movies in ``candidate_pairs``, with term and document frequencies."""
    builder = Build(spark, data_dir, output)
    return builder.index.term_vectors(builder.table("candidate_pairs"))


def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vocabulary with the inverse document frequencies for both TF-IDF and BM25."""
    index = TextIndex.of(read_table(spark, data_dir, "movies"))
    return index.terms.withColumns(
        {"idf": idf(index.totals.n_records), "bm25_idf": bm25_idf(index.totals.n_docs)}
    )


def corpus_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the index size statistics and the mean title length."""
    index = TextIndex.of(read_table(spark, data_dir, "movies"))
    n_terms = index.terms.agg(F.count("*")).scalar()
    return index.corpus.select(
        F.col("n_records").alias("n_movies"),
        "n_docs",
        n_terms.alias("n_terms"),
        "sum_dl",
        "sum_df",
        "avgdl",
    )


def _apply_pending_loads(
    builder: Build, update_fn: Callable[[Store, DataFrame], None]
) -> DataFrame:
    """Apply all pending loads in a single commit. Append and upsert are both idempotent, so reruns are safe."""
    live = Live(builder)
    arrivals_df = builder.table("movie_arrivals")

    def apply_arrivals(store: Store) -> None:
        run_concurrently(
            builder.spark,
            lambda: change_catalog(store, arrivals_df, update_fn),
            lambda: store.append_once(
                "quarantined_arrivals",
                get_null_key_records(arrivals_df),
                builder.stamp("movie_arrivals"),
            ),
        )

    return _postings_with_stats(
        TextIndex.load(live.update(live.hold_index, apply_arrivals))
    )


def _postings_with_stats(index: TextIndex) -> DataFrame:
    corpus_stats = {
        "n_docs": F.lit(index.totals.n_docs).cast("bigint"),
        "avgdl": F.lit(index.totals.avgdl).cast("double"),
    }
    return index.postings.join(index.terms.select("term", "df"), "term").withColumns(
        corpus_stats
    )
