"""Build, store and incrementally update the inverted index.

An index consists of four tables:

``documents``  every record with its token count ``dl``, and ``counts`` of ``(term, tf)`` for its ``n_terms`` distinct terms
``postings``   ``(term, key, tf, dl)``, sorted by term to enable Parquet data skipping
``terms``      ``(term, df, total_tf)``
``corpus``     one row: ``n_records``, ``n_docs`` (records with at least one token), ``sum_dl``, ``sum_df``, ``avgdl``
"""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelrank.functions.text import array_size_or_zero, tokenize
from reelrank.operators.skew import (
    semi_join,
    isin_bulk,
    prepare_for_skew_join,
    lookup_join,
    scan_filter,
    ensure_min_parallelism,
)
from reelrank.session import run_concurrently, task_count
from reelrank.sources.scratch import materialize
from reelrank.sources.store import Store

TABLES = ("documents", "postings", "terms", "corpus")
MAX_BROADCAST_TERMS = 100_000

# Orders the versions of a record. It is null for records from the initial build, so any edit supersedes them.
_REVISION_TYPE = "struct<edited_at: timestamp_ntz, arrival_id: bigint>"


@dataclass(frozen=True)
class TextIndex:
    key: str
    documents: DataFrame
    postings: DataFrame
    terms: DataFrame
    corpus: DataFrame

    @classmethod
    def of(
        cls, records: DataFrame, key: str = "movie_id", text: str = "title"
    ) -> "TextIndex":
        """Build an index for use within one job. Text is tokenized once; the other tables are derived lazily."""
        documents = materialize(
            add_term_counts(
                ensure_min_parallelism(records.select(key, text), key), text
            ).drop(text)
        )
        postings = build_postings(documents, key)
        return cls(
            key,
            documents,
            postings,
            prepare_for_skew_join(term_counts(postings)),
            compute_corpus_stats(documents),
        )

    @classmethod
    def load(cls, store: Store) -> "TextIndex":
        tables = [store.read(name) for name in TABLES]
        return cls(store.notes["key"], *tables)

    @cached_property
    def totals(self) -> Row:
        """The single row of ``corpus``."""
        return self.corpus.first()

    def only(self, terms: list[str]) -> "TextIndex":
        """Filter the index to one query's terms. The predicate is pushed down to the scan; all statistics stay global."""
        return self._with_terms(isin_bulk("term", terms))

    def narrowed_to(self, queries: DataFrame) -> "TextIndex":
        """Filter the index to the ``words`` of a batch of queries, or leave it unfiltered if there are too many."""
        return self._with_terms(
            scan_filter(queries.select(F.explode("words").alias("term")), "term")
        )

    def term_vectors(self, ids: DataFrame | None = None) -> DataFrame:
        """Return ``(key, term, tf, df)`` for the documents in ``ids``, or for all documents by default."""
        postings = (
            self.postings if ids is None else semi_join(self.postings, ids, self.key)
        )
        # The most frequent terms account for most postings. Broadcast them so only the remaining postings are shuffled.
        terms = self.terms.select("term", "df")
        frequent_terms = F.broadcast(
            materialize(terms.orderBy(F.desc("df"), "term").limit(MAX_BROADCAST_TERMS))
        )
        remaining_postings = postings.join(frequent_terms, "term", "left_anti").join(
            terms, "term"
        )
        return (
            postings.join(frequent_terms, "term")
            .unionByName(remaining_postings)
            .select(self.key, "term", "tf", "df")
        )

    def _with_terms(self, predicate: Column) -> "TextIndex":
        return replace(
            self,
            postings=self.postings.filter(predicate),
            terms=self.terms.filter(predicate),
        )


def add_term_counts(records: DataFrame, text: str) -> DataFrame:
    """Add ``dl``, ``counts`` and ``n_terms`` for the column ``text``.

    Terms are counted by run-length encoding each row's sorted tokens, which avoids a shuffle.
    """
    run_ends_expr = "array_remove(transform(sorted, (term, at) -> if(term <=> get(sorted, at + 1), 0, at + 1)), 0)"
    term_count_expr = "struct(sorted[run_end - 1] as term, bigint(run_end - nvl(get(ends, run - 1), 0)) as tf)"
    return (
        records.withColumn("sorted", F.sort_array(tokenize(text)))
        .withColumn("ends", F.expr(run_ends_expr))
        .withColumns(
            {"dl": array_size_or_zero("sorted"), "n_terms": array_size_or_zero("ends")}
        )
        .withColumn(
            "counts", F.expr(f"transform(ends, (run_end, run) -> {term_count_expr})")
        )
        .drop("sorted", "ends")
    )


def build_postings(documents: DataFrame, key: str) -> DataFrame:
    return documents.select(key, "dl", F.inline("counts")).select(
        "term", key, "tf", "dl"
    )


def range_partition_by_term(postings: DataFrame, key: str) -> DataFrame:
    """Range-partition and sort by both term and key, so that a very frequent term is spread across many files."""
    return postings.repartitionByRange(
        task_count(postings.sparkSession), "term", key
    ).sortWithinPartitions("term", key)


def term_counts(postings: DataFrame) -> DataFrame:
    return postings.groupBy("term").agg(
        F.count("*").alias("df"), F.sum("tf").alias("total_tf")
    )


def compute_corpus_stats(documents: DataFrame) -> DataFrame:
    return documents.agg(
        F.count("*").alias("n_records"),
        F.count_if(F.col("dl") > 0).alias("n_docs"),
        F.zeroifnull(F.sum("dl")).alias("sum_dl"),
        F.zeroifnull(F.sum("n_terms")).alias("sum_df"),
    ).withColumn("avgdl", F.try_divide("sum_dl", "n_docs"))


def write_index(
    store: Store, records: DataFrame, key: str = "movie_id", text: str = "title"
) -> None:
    """Write an index of records with unique keys. It replaces the stored index at the next commit."""
    tokenized = add_term_counts(
        ensure_min_parallelism(records, key).sortWithinPartitions(key), text
    )
    documents = store.write(
        "documents", tokenized.withColumn("revision", F.lit(None).cast(_REVISION_TYPE))
    )
    postings = build_postings(documents, key)
    terms = term_counts(postings).sortWithinPartitions("term")
    store.write_all(
        {
            "postings": range_partition_by_term(postings, key),
            "terms": terms,
            "corpus": compute_corpus_stats(documents),
        }
    )
    store.notes |= {
        "key": key,
        "text": text,
        "fields": [name for name in records.columns if name != key],
    }


def append_documents(store: Store, arrivals: DataFrame) -> None:
    """Append the earliest incoming record for each new key. Existing documents and postings are not rewritten."""
    key = store.notes["key"]
    fields = store.notes["fields"]
    earliest = F.min(F.struct("load_no", "arrival_id", "edited_at", *fields)).alias(
        "first"
    )
    deduplicated = (
        arrivals.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(earliest)
        .select(key, "first.*")
    )
    existing_keys = store.read("documents", around=arrivals).select(
        key, F.lit(True).alias("known")
    )
    inserts = lookup_join(deduplicated, existing_keys, [key]).filter("known is null")
    records = inserts.select(
        key, *fields, F.struct("edited_at", "arrival_id").alias("revision")
    )
    documents = store.append("documents", add_term_counts(records, store.notes["text"]))
    postings = build_postings(documents, key)
    run_concurrently(
        store.spark,
        lambda: store.append("postings", range_partition_by_term(postings, key)),
        lambda: _update_term_stats(store, term_counts(postings)),
        lambda: _update_corpus_stats(store, documents, documents.limit(0)),
    )


def upsert_documents(store: Store, arrivals: DataFrame) -> None:
    """Upsert the latest record for each key, ordered by ``edited_at`` and then ``arrival_id``.

    The latest revision is stored with the document, so out-of-order and duplicate records are safe.
    """
    key = store.notes["key"]
    fields = store.notes["fields"]
    latest = F.max(
        F.struct(F.struct("edited_at", "arrival_id").alias("revision"), *fields)
    ).alias("latest")
    deduplicated = (
        arrivals.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(latest)
        .select(key, "latest.*")
    )
    old_version = F.struct("revision", "counts", "dl", "n_terms").alias("old")
    existing = store.read("documents", around=arrivals).select(key, old_version)
    upserts = lookup_join(deduplicated, existing, [key]).filter(
        "old.revision is null or revision > old.revision"
    )
    changes = materialize(add_term_counts(upserts, store.notes["text"]))

    added_counts = term_counts(build_postings(changes, key))
    removed_counts = term_counts(build_postings(changes.select(key, "old.*"), key))
    deltas = added_counts.union(
        removed_counts.select("term", -F.col("df"), -F.col("total_tf"))
    )
    run_concurrently(
        store.spark,
        lambda: store.upsert("documents", changes.drop("old"), [key]),
        lambda: _update_corpus_stats(
            store, changes, changes.filter("old is not null").select("old.*")
        ),
        lambda: store.upsert(
            "postings",
            build_postings(changes, key),
            [key],
            remove=changes,
            order=["term", key],
        ),
        lambda: _update_term_stats(store, deltas),
    )


def get_null_key_records(arrivals: DataFrame, key: str = "movie_id") -> DataFrame:
    """Return the incoming records that cannot be indexed because their key is null, with a ``reason`` column."""
    return arrivals.filter(F.col(key).isNull()).withColumn(
        "reason", F.lit("missing_id")
    )


def _update_term_stats(store: Store, deltas: DataFrame) -> None:
    """Apply count deltas to the affected terms, and delete terms whose document frequency drops to zero."""
    affected_terms = store.read("terms", around=deltas).join(
        deltas.select("term"), "term", "left_semi"
    )
    counts = materialize(
        affected_terms.unionByName(deltas)
        .groupBy("term")
        .agg(F.sum("df").alias("df"), F.sum("total_tf").alias("total_tf"))
    )
    store.upsert(
        "terms", counts.filter("df > 0"), ["term"], remove=counts.filter("df = 0")
    )


def _update_corpus_stats(
    store: Store, added_docs: DataFrame, removed_docs: DataFrame
) -> None:
    """Update the corpus totals from the added and removed documents."""
    sum_cols = ["n_records", "n_docs", "sum_dl", "sum_df"]
    with_added = (
        store.read("corpus").union(compute_corpus_stats(added_docs)).select(sum_cols)
    )
    totals = (
        with_added.union(
            compute_corpus_stats(removed_docs).select(
                [-F.col(name) for name in sum_cols]
            )
        )
        .groupBy()
        .sum()
        .toDF(*sum_cols)
    )
    store.write("corpus", totals.withColumn("avgdl", F.try_divide("sum_dl", "n_docs")))
