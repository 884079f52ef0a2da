"""Batch top-k retrieval against an inverted index.

Joining every query with the postings of all its terms costs O(queries * documents), because words such as
"the" occur in a fixed fraction of both. ``Matcher`` returns the same results without that join.

A query's terms are sorted by descending document frequency, and each prefix is a *probe*: "the of 2024"
has the probes (the), (the, of) and (the, of, 2024). A probe is scored only against documents that contain
its last term, the *anchor*, and only once for all queries that share it. The postings of "the" are therefore
read once per batch, and each query adds little more than the postings of its rarest term.

The results are exact. A document gets its full score from the probe anchored on the rarest query term that it
contains. If it is not in that probe's top ``size``, then ``size`` other documents outrank it even before their
remaining term scores, which are all positive, are added.

For each anchor, a document is reduced to its terms that are at least as frequent, which form its signature (``kind``).
A frequent anchor has few signatures regardless of catalog size, since titles are short and contain "the" only once or
twice. Each signature is scored once, and only its lowest ``size`` ids can be hits. Frequent terms are therefore cheap
even for queries that share no probes.

Long documents are not expanded into prefixes, whose total size is quadratic in document length. Each is stored whole
in one shard (``shelf``), and a probe is routed only to shards where its anchor has a posting. A long query is routed
as a single probe with all its terms as anchors, and prunes documents that cannot reach its top-k threshold
(MaxScore; Turtle and Flood, 1995).

If a single term gives ``size`` documents at least some score, that score is a lower bound (``floor``) for the query's
hits. Matches below it are pruned within their tile, and a shared hit list entirely below it is not sent to the query.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.hit_lists import merge_lists, rank_hits
from reelrank.functions.probing import SCORE_TOLERANCE, best_documents, count_documents
from reelrank.functions.scoring import Bm25, bm25_idf
from reelrank.functions.text import digest
from reelrank.operators.index import TextIndex
from reelrank.operators.skew import (
    salted_fan_out_join,
    semi_join,
    prepare_for_skew_join,
    top_k_per_group,
)
from reelrank.operators.tiles import TilingConfig
from reelrank.session import run_concurrently, task_count
from reelrank.sources.scratch import materialize

MAX_HITS = 1000
# HyperLogLog precision: 2^14 registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# Merge fan-in: the number of per-cell hit lists merged at a time.
_MERGE_WIDTH = 64

_HIT_LISTS_SCHEMA = "probe_key binary, hits binary, top double, n_scored bigint"
_RANKING_SCHEMA = "id array<bigint>, bm25_score array<double>, rank array<int>"
_MATCH_COUNTS_SCHEMA = "probe_key binary, n_matches bigint"


def extract_query_terms(queries: DataFrame) -> DataFrame:
    """Return ``(query_key, term, query_tf)`` for the distinct queries in ``(query_key, words)`` rows."""
    return (
        queries.dropDuplicates(["query_key"])
        .select("query_key", F.explode("words").alias("term"))
        .groupBy("query_key", "term")
        .agg(F.count("*").alias("query_tf"))
    )


def weight_query_terms(index: TextIndex, queries: DataFrame) -> DataFrame:
    """Return the query terms found in the index, with ``df`` and the ``weight`` that multiplies their impact."""
    weight = F.col("query_tf") * bm25_idf(index.totals.n_docs)
    return (
        extract_query_terms(queries)
        .join(index.terms.select("term", "df"), "term")
        .withColumn("weight", weight)
    )


def compute_term_scores(
    index: TextIndex, queries: DataFrame, bm25: Bm25 = Bm25()
) -> DataFrame:
    """Compute the ``term_score`` of each query term in every document that contains it."""
    score = F.col("weight") * bm25.impact(index.totals.avgdl)
    return index.postings.join(
        prepare_for_skew_join(weight_query_terms(index, queries)), "term"
    ).withColumn("term_score", score)


def word_set_key() -> Column:
    """Hash a query's sorted ``words``, ignoring duplicates."""
    return digest(F.concat_ws(" ", F.array_distinct("words")))


def estimate_hit_counts(index: TextIndex, queries: DataFrame) -> DataFrame:
    """Return ``(query_key, n_terms, est_hits)``, estimated by merging one HyperLogLog sketch per query term.

    Merge order affects the estimate, so queries that need identical estimates must share a key.
    """
    terms = extract_query_terms(queries)
    sketches = (
        semi_join(index.postings, terms, "term")
        .groupBy("term")
        .agg(
            F.count("*").alias("df"),
            F.hll_sketch_agg(index.key, HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    clamped_estimate = F.least(F.greatest(estimate, F.max("df")), F.sum("df"))
    return (
        salted_fan_out_join(terms, sketches, "term", asker_id="query_key")
        .groupBy("query_key")
        .agg(F.count("*").alias("n_terms"), clamped_estimate.alias("est_hits"))
    )


class Matcher:
    """Matches a batch of queries, given as the output of ``weight_query_terms``, against one index."""

    def __init__(
        self,
        index: TextIndex,
        terms: DataFrame,
        bm25: Bm25 = Bm25(),
        tiling: TilingConfig = TilingConfig(),
    ):
        self._index = index
        self._bm25 = bm25
        self._tiling = tiling
        spark = terms.sparkSession
        long_doc_postings = index.postings.filter(self._is_long())
        self._query_probes, self._n_shelves = run_concurrently(
            spark,
            lambda: materialize(self._probes_of(terms)),
            lambda: tiling.shelves_for(
                long_doc_postings.count(), spark.sparkContext.defaultParallelism
            ),
        )
        self._probes = materialize(self._placed(self._query_probes))

    @classmethod
    def of(
        cls,
        index: TextIndex,
        queries: DataFrame,
        bm25: Bm25 = Bm25(),
        tiling: TilingConfig = TilingConfig(),
    ) -> "Matcher":
        """Create a matcher from ``(query_key, words)`` rows."""
        return cls(index, weight_query_terms(index, queries), bm25, tiling)

    def top_hits(
        self,
        size: int = MAX_HITS,
        priors: DataFrame | None = None,
        numbers: DataFrame | None = None,
    ) -> DataFrame:
        """Return each query's top ``size`` matches as ``(query_key, key, bm25_score, rank)``.

        ``priors`` is an optional ``(key, prior)`` table whose values are added to the score for ranking. Hit lists
        are shuffled in serialized form, with at most ``size`` entries, and exploded only after the join to their query.
        If ``numbers``, a ``(query_key, query_no)`` table, is given, queries are identified by ``query_no`` instead.
        """
        lists = self.top_lists(size, priors, numbers)
        query_col, *array_cols = lists.columns
        return lists.select(query_col, F.inline(F.arrays_zip(*array_cols)))

    def top_lists(
        self,
        size: int = MAX_HITS,
        priors: DataFrame | None = None,
        numbers: DataFrame | None = None,
    ) -> DataFrame:
        """Return ``top_hits`` as one row per query, with the other columns as arrays in rank order."""
        key = self._index.key
        max_cells = self._n_shelves + math.ceil(
            self._index.totals.n_docs / self._tiling.documents_per_cell
        )
        probes = self._query_probes.select("query_key", "probe_key")
        n_entries = probes.count() * min(size, self._index.totals.n_docs)
        # A prior can promote any match into the top k, so threshold pruning is only safe without priors.
        use_thresholds = priors is None and size < self._index.totals.n_docs
        if use_thresholds:
            probes = materialize(
                probes.join(self._floors(size), "query_key", "left").fillna(
                    {"floor": 0.0}
                )
            )
        else:
            probes = probes.withColumn("floor", F.lit(0.0))
        if numbers is not None:
            probes = probes.join(numbers, "query_key").select(
                "query_no", "probe_key", "floor"
            )
        query_col, query_type = probes.dtypes[0]
        lists = _merge_hit_lists(
            self._hit_lists(size, priors, probes if use_thresholds else None),
            max_cells,
            size,
            n_entries,
        )
        return (
            salted_fan_out_join(
                probes, lists, "probe_key", asker_id=query_col, n_rows=n_entries
            )
            .filter("top >= floor")
            .select(query_col, "hits")
            .repartition(task_count(probes.sparkSession, n_entries), query_col)
            .sortWithinPartitions(query_col)
            .mapInArrow(
                partial(rank_hits, query=query_col, size=size),
                f"{query_col} {query_type}, {_RANKING_SCHEMA}",
            )
            .withColumnRenamed("id", key)
        )

    def hit_counts(self) -> DataFrame:
        """Return the exact ``total_hits`` of each query with at least one match.

        To avoid double counting, a probe counts only documents that contain none of the terms before its anchors.
        """
        prefixes, long_docs = self._documents(None)
        signature_counts = prefixes.groupBy(
            [name for name in prefixes.columns if name != "id"]
        ).count()
        long_docs = long_docs.drop("id").withColumn("count", F.lit(1))
        counts = self._score(
            signature_counts,
            long_docs,
            self._probes,
            count_documents,
            _MATCH_COUNTS_SCHEMA,
        )
        return self._per_query(counts, "n_matches").withColumnRenamed(
            "n_matches", "total_hits"
        )

    def work(self, size: int = MAX_HITS) -> DataFrame:
        """Return ``(query_key, n_scored)``: how many scores ``top_hits`` computes per query, including shared ones."""
        return self._per_query(self._hit_lists(size, None), "n_scored")

    def _floors(self, size: int) -> DataFrame:
        """Return score thresholds as ``(query_key, floor)`` for queries with a term in at least ``size`` documents.

        Thresholds include a tolerance for scores that tie after rounding.
        """
        index = self._index
        terms = self._query_probes.filter(F.col("df") >= size).withColumnRenamed(
            "anchor", "term"
        )
        postings = semi_join(index.postings, terms, "term").withColumn(
            "impact", self._bm25.impact(index.totals.avgdl)
        )
        kth_impacts = (
            top_k_per_group(
                postings, ["term"], [-F.col("impact"), F.col(index.key)], size
            )
            .groupBy("term")
            .agg(
                F.min("impact").alias("impact"),
                F.count_distinct(index.key).alias("n_docs"),
            )
            .filter(F.col("n_docs") == size)
        )
        threshold = (
            F.max(F.element_at("weights", -1) * F.col("impact")) - 2 * SCORE_TOLERANCE
        )
        return (
            terms.join(prepare_for_skew_join(kth_impacts), "term")
            .groupBy("query_key")
            .agg(threshold.alias("floor"))
        )

    def _hit_lists(
        self, size: int, priors: DataFrame | None, thresholds: DataFrame | None = None
    ) -> DataFrame:
        """Return one hit list per probe and cell, pruned at the lowest of the ``thresholds`` of the probe's queries."""
        probes = self._probes.withColumn("floor", F.lit(0.0))
        if thresholds is not None:
            probes = self._probes.join(
                thresholds.groupBy("probe_key").agg(F.min("floor").alias("floor")),
                "probe_key",
            )
        prefixes, long_docs = self._documents(priors)
        candidates = top_k_per_group(
            prefixes, ["anchor", "kind"], [F.col("id")], size
        ).drop("rank")
        return self._score(
            candidates,
            long_docs,
            probes,
            partial(best_documents, size=size),
            _HIT_LISTS_SCHEMA,
        )

    def _per_query(self, cell_counts: DataFrame, count: str) -> DataFrame:
        probe_counts = prepare_for_skew_join(
            cell_counts.groupBy("probe_key").agg(F.sum(count).alias(count))
        )
        return (
            self._query_probes.join(probe_counts, "probe_key")
            .groupBy("query_key")
            .agg(F.sum(count).alias(count))
        )

    def _probes_of(self, terms: DataFrame) -> DataFrame:
        """Return one row per query and probe. A probe's last ``n_anchors`` terms are its anchors."""
        prefixes_sql = "transform(entries, (entry, at) -> struct(at + 1 as length, 1 as n_anchors))"
        full_query_sql = "struct(size(entries) as length, size(entries) as n_anchors)"
        return (
            terms.groupBy("query_key")
            .agg(_collect_by_doc_freq_desc("weight"))
            .withColumn(
                "is_long", F.size("entries") > max(1, self._tiling.short_query_terms)
            )
            .selectExpr(
                "*",
                f"inline(if(is_long, array_append({prefixes_sql}, {full_query_sql}), {prefixes_sql}))",
            )
            .selectExpr(
                "query_key",
                "n_anchors",
                "n_anchors > 1 or not is_long as visits_shelves",
                *_prefix_and_anchor_exprs("weights"),
            )
            .withColumn(
                "probe_key",
                digest(
                    F.to_json(
                        F.struct("n_anchors", "visits_shelves", "terms", "weights")
                    )
                ),
            )
        )

    def _documents(self, priors: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        """Return the queried ``terms`` and their ``impacts`` for each short-document prefix and each long document."""
        index = self._index
        query_terms = self._query_probes.selectExpr("anchor as term", "df").distinct()
        documents = (
            index.postings.join(prepare_for_skew_join(query_terms), "term")
            .withColumn("impact", self._bm25.impact(index.totals.avgdl))
            .repartition(
                task_count(query_terms.sparkSession, index.totals.sum_df), index.key
            )
            .groupBy(index.key)
            .agg(
                _collect_by_doc_freq_desc("impact"), F.max(self._shelf()).alias("shelf")
            )
        )
        if priors is None:
            documents = documents.withColumn("prior", F.lit(0.0))
        else:
            documents = documents.join(priors, index.key, "left").fillna({"prior": 0.0})
        documents = documents.withColumnRenamed(index.key, "id")
        prefixes = (
            documents.filter("shelf is null")
            .withColumn("length", F.explode(F.sequence(F.lit(1), F.size("entries"))))
            .selectExpr("id", "prior", *_prefix_and_anchor_exprs("impacts"))
            .withColumn("kind", F.xxhash64("terms", "impacts", "prior"))
        )
        long_doc_exprs = (
            "shelf",
            "id",
            "id as kind",
            "prior",
            "entries.term as terms",
            "entries.value as impacts",
        )
        return prefixes, documents.filter("shelf is not null").selectExpr(
            *long_doc_exprs
        )

    def _is_long(self) -> Column:
        return F.col("dl") > self._tiling.short_document_terms

    def _shelf(self) -> Column:
        """Return the shard id of a posting's document, or null if the document is short."""
        return F.when(
            self._is_long(), F.pmod(F.xxhash64(self._index.key), F.lit(self._n_shelves))
        )

    def _placed(self, probes: DataFrame) -> DataFrame:
        """Route each probe to its anchor and, if eligible, to every shard where one of its anchors has a posting."""
        term_shards = (
            self._index.postings.select("term", self._shelf().alias("shelf"))
            .dropna()
            .distinct()
        )
        anchors_sql = "explode(slice(terms, -n_anchors, n_anchors)) as term"
        probe_anchors = (
            probes.filter("visits_shelves")
            .selectExpr("probe_key", anchors_sql)
            .distinct()
        )
        shard_routes = salted_fan_out_join(
            probe_anchors, term_shards, "term", asker_id="probe_key"
        ).select("probe_key", "shelf")
        anchor_routes = probes.filter("n_anchors = 1").select(
            "probe_key", "anchor", "df"
        )
        routes = anchor_routes.unionByName(
            shard_routes, allowMissingColumns=True
        ).distinct()
        distinct_probes = probes.select(
            "probe_key", "n_anchors", "terms", "weights"
        ).dropDuplicates(["probe_key"])
        return routes.join(distinct_probes, "probe_key")

    def _score(
        self,
        prefixes: DataFrame,
        long_docs: DataFrame,
        probes: DataFrame,
        score_fn,
        schema: str,
    ) -> DataFrame:
        """Apply ``score_fn`` to each distinct probe, once per cell that contains documents with its anchors."""
        documents = prefixes.unionByName(long_docs, allowMissingColumns=True)
        return self._tiling.apply(
            documents, probes, self._index.totals.sum_df, score_fn, schema
        )


def _collect_by_doc_freq_desc(value: str) -> Column:
    return F.expr(
        f"sort_array(collect_list(struct(df, term, {value} as value)), false) as entries"
    )


def _prefix_and_anchor_exprs(values_alias: str) -> list[str]:
    """Return SQL expressions for the first ``length`` items of ``entries`` and for the last of them, the ``anchor``."""
    return [
        "entries[length - 1].term as anchor",
        "entries[length - 1].df as df",
        "slice(entries.term, 1, length) as terms",
        f"slice(entries.value, 1, length) as {values_alias}",
    ]


def _merge_hit_lists(
    lists: DataFrame, n_cells: int, size: int, n_entries: int
) -> DataFrame:
    """Tree-reduce each probe's hit lists from up to ``n_cells`` cells to at most two, keeping each group small."""
    lists = lists.select("probe_key", "hits", "top").filter("top is not null")
    while n_cells > 2:
        n_cells = math.ceil(n_cells / _MERGE_WIDTH)
        lists = (
            lists.withColumn("cell", F.pmod(F.xxhash64("hits"), n_cells))
            .repartition(task_count(lists.sparkSession, n_entries), "probe_key", "cell")
            .sortWithinPartitions("probe_key", "cell")
            .mapInArrow(
                partial(merge_lists, size=size),
                "probe_key binary, hits binary, top double",
            )
        )
    return lists
