"""Near-duplicate clustering: MinHash LSH generates candidate pairs, and exact Jaccard similarity verifies them.

A single cluster may contain a third of the corpus, so the pairs in a bucket are never fully enumerated:

1. Documents with identical shingle sets are deduplicated by a partial aggregate.
2. Each bucket member is compared with two pivot members. This clusters nearly all duplicates in linear time.
3. A bucket that still spans several clusters is split into tiles of bounded size, in which the sketches of members of
   different clusters are compared. If there are many candidate pairs, each member emits only its top few. Those
   buckets are retried after the merge, with a larger budget, until no pair is deferred, so no match is lost.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.components import connected_components
from reelrank.llm.minhash import SKETCH_COLUMNS, MinHash, Sketches
from reelrank.llm.ragged import Ragged, chunk_by_size
from reelrank.llm.steps import (
    Columns,
    map_chunks,
    materialize_ids,
    replace_last_column,
    prepare_for_skew_join,
    working_files,
)
from reelrank.session import task_count
from reelrank.sources.scratch import materialize

PAIR_SCHEMA = "one bigint, other bigint"
FIRST_ALLOWANCE = 4
BUDGET_GROWTH_FACTOR = 8
PAIRS_PER_STEP = 2**13
# Up to this many pairs, their ids are broadcast to filter the corpus scan. Above it, the join shuffles the texts.
MAX_BROADCAST_PAIRS = 2_000_000


def cluster_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_side: int = 1024,
) -> DataFrame:
    """Return one row per integer id with ``n_shingles``, ``component_id`` (its cluster's smallest id) and ``kept``.

    A text that is null or has no words has no shingles and no matches. Rows with a null id are dropped. Rows with the
    same id count as one document, which can match on any of its texts and reports the size of its largest shingle
    set. Texts are not truncated, and other columns are ignored.
    """
    texts = (
        documents.select(documents[id_column].cast("bigint"), text_column)
        .toDF("id", "text")
        .dropna(subset="id")
    )
    with working_files(documents.sparkSession) as persist_result:
        sketched = materialize(
            replace_last_column(texts, SKETCH_COLUMNS, minhash.sketch)
        )
        non_empty = sketched.filter("sketch.size > 0")
        sketch_aggs = (F.first(name).alias(name) for name in ("buckets", "sketch"))
        unique_sets = materialize(
            non_empty.groupBy("digest").agg(F.min("id").alias("id"), *sketch_aggs)
        )
        clustered = unique_sets.join(
            _DuplicateClusterer(texts, unique_sets, minhash, tile_side).classes(),
            "id",
            "left",
        )
        digest_components = clustered.select("digest", F.coalesce("component", "id"))
        # These edges already form star graphs, unless an id has several texts.
        components = connected_components(
            non_empty.select("digest", "id")
            .join(digest_components, "digest")
            .drop("digest")
        )
        shingle_counts = sketched.groupBy("id").agg(
            F.max("sketch.size").alias("n_shingles")
        )
        return persist_result(
            shingle_counts.join(components, "id", "left").select(
                F.col("id").alias(id_column),
                "n_shingles",
                F.coalesce("component", "id").alias("component_id"),
                F.col("component").isNull().alias("kept"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each cluster, with all its columns.

    If several rows have that id, the one whose text sorts first is kept. Rows with a null id are dropped.
    """
    canonical = cluster_near_duplicates(
        documents, minhash, id_column, text_column
    ).filter("kept")
    rows = documents.select(
        documents[id_column].alias("id"), F.struct("*").alias("row")
    )
    canonical_rows = rows.join(
        canonical.select(canonical[id_column].alias("id")), "id", "left_semi"
    )
    first_by_text = F.min_by("row", F.struct(F.col("row")[text_column]))
    return canonical_rows.groupBy("id").agg(first_by_text.alias("row")).select("row.*")


@dataclass(frozen=True)
class _DuplicateClusterer:
    """Finds near-duplicate clusters in ``sets``, which has one row per distinct shingle set."""

    texts: DataFrame
    sets: DataFrame
    minhash: MinHash
    tile_side: int

    def classes(self) -> DataFrame:
        members = all_members = self._bucket_members()
        classes = connected_components(self._confirmed(self._star_pairs(members)))
        allowance = FIRST_ALLOWANCE
        while True:
            pairs = self._tile_pairs(members.select("bucket", "id"), classes, allowance)
            n_pairs, has_deferred = pairs.agg(
                F.count("*"), F.bool_or("held_back")
            ).first()
            if n_pairs:
                edges = self._confirmed(
                    materialize_ids(pairs.select("one", "other").distinct())
                )
                classes = connected_components(classes.union(edges))
            if not has_deferred:
                return classes
            retry_buckets = prepare_for_skew_join(
                pairs.filter("held_back").select("bucket").distinct(), "bucket"
            )
            members = all_members.join(retry_buckets, "bucket", "left_semi")
            allowance = allowance * BUDGET_GROWTH_FACTOR

    def _bucket_members(self) -> DataFrame:
        """Return the members of non-singleton buckets, with two ``pivots``: the lowest id and the smallest set's id."""
        entries = self.sets.select(
            F.explode("buckets").alias("bucket"), "id", "sketch.size"
        )
        pivots = F.array(F.min("id"), F.min_by("id", "size")).alias("pivots")
        shared_buckets = (
            entries.groupBy("bucket")
            .agg(pivots, F.count("*").alias("n"))
            .filter("n > 1")
            .drop("n")
        )
        return materialize_ids(
            entries.drop("size").join(
                prepare_for_skew_join(shared_buckets, "bucket"), "bucket"
            )
        )

    def _star_pairs(self, members: DataFrame) -> DataFrame:
        pairs = (
            members.select("id", F.explode("pivots"))
            .toDF("one", "other")
            .filter("one != other")
            .distinct()
        )
        pair_sketches = _join_pair_values(pairs, self.sets.select("id", "sketch"))
        return materialize_ids(
            map_chunks(
                pair_sketches,
                PAIR_SCHEMA,
                partial(_filter_candidate_pairs, self.minhash),
            )
        )

    def _tile_pairs(
        self, members: DataFrame, classes: DataFrame, allowance: int
    ) -> DataFrame:
        clustered = members.join(classes, "id", "left").withColumn(
            "component", F.coalesce("component", "id")
        )
        with_blocks = self._blocks(materialize_ids(clustered)).join(
            self.sets.select("id", "sketch"), "id"
        )
        replicated = with_blocks.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), F.col("n_partners") - 1))
        )
        tiled = replicated.withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        side = F.signum(F.col("block") - F.col("partner")).cast("tinyint").alias("side")
        tile_keys = "bucket", "low", "high"
        tiles = (
            tiled.repartition(task_count(members.sparkSession), *tile_keys)
            .groupBy(*tile_keys)
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("sketch", "id", "component", side))
                ).alias("members")
            )
        )
        compare = partial(_compare_in_tiles, self.minhash, allowance)
        schema = f"bucket bigint, {PAIR_SCHEMA}, held_back boolean"
        return materialize_ids(
            map_chunks(tiles.select("bucket", "members"), schema, compare)
        )

    def _blocks(self, clustered: DataFrame) -> DataFrame:
        """Assign each member of a multi-cluster bucket a ``block``, to compare with the first ``n_partners`` blocks.

        If the bucket's largest cluster gets dedicated blocks, they are numbered last and not compared with each other.
        """
        main_size = F.when(F.max("count") > self.tile_side, F.max("count")).otherwise(0)
        block_counts = (
            clustered.groupBy("bucket", "component")
            .count()
            .groupBy("bucket")
            .agg(
                F.count("*").alias("n_classes"),
                F.when(main_size > 0, F.max_by("component", "count")).alias("main"),
                F.ceil(main_size / self.tile_side).alias("n_main"),
                F.ceil((F.sum("count") - main_size) / self.tile_side).alias("n_mixed"),
            )
        )
        in_main = F.col("component") == F.col("main")
        id_hash = F.xxhash64("id")
        n_mixed = F.col("n_mixed")
        return clustered.join(
            prepare_for_skew_join(block_counts.filter("n_classes > 1"), "bucket"),
            "bucket",
        ).select(
            *clustered.columns,
            F.when(in_main, n_mixed + F.pmod(id_hash, "n_main"))
            .otherwise(F.pmod(id_hash, n_mixed))
            .alias("block"),
            F.when(in_main, n_mixed)
            .otherwise(n_mixed + F.col("n_main"))
            .alias("n_partners"),
        )

    def _confirmed(self, pairs: DataFrame) -> DataFrame:
        ids = pairs.select(F.explode(F.array("one", "other")).alias("id")).distinct()
        can_broadcast = pairs.count() <= MAX_BROADCAST_PAIRS
        texts = materialize(
            self.texts.join(
                F.broadcast(ids) if can_broadcast else ids, "id", "left_semi"
            )
        )
        return map_chunks(
            _join_pair_values(pairs, texts),
            PAIR_SCHEMA,
            partial(_verify_pairs, self.minhash),
        )


def _join_pair_values(pairs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join both ids of each pair to an ``(id, value)`` lookup table. The potentially skewed key is joined last."""
    joined = pairs.join(lookup.toDF("one", "of_one"), "one").join(
        lookup.toDF("other", "of_other"), "other"
    )
    return joined.select("one", "other", "of_one", "of_other")


def _filter_candidate_pairs(
    minhash: MinHash, parts: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in parts:
        sketches = Sketches.of(pa.concat_arrays(batch.columns[2:]))
        left = np.arange(len(batch))
        candidates, _ = minhash.promising(sketches, left, left + len(batch))
        yield batch.select([0, 1]).take(candidates).columns


def _verify_pairs(
    minhash: MinHash, parts: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in parts:
        yield batch.select([0, 1]).filter(minhash.linked(*batch.columns[2:])).columns


def _compare_in_tiles(
    minhash: MinHash, allowance: int, parts: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each tile's candidate pairs. Members are sorted by size, so only later ones small enough to match count."""
    for buckets, members in (batch.columns for batch in parts):
        sketch, *fields = members.flatten().flatten()
        sketches, (ids, components, sides) = Sketches.of(sketch), (
            field.to_numpy() for field in fields
        )
        tile_ids = np.repeat(
            np.arange(len(members)), members.value_lengths().to_numpy()
        )
        tile_budgets = allowance * np.bincount(tile_ids)
        max_sizes = (sketches.sizes / minhash.threshold).astype(np.int64) + 1
        window_starts = np.arange(1, len(ids) + 1)
        window_lengths = (
            np.searchsorted(
                (tile_ids << 32) + sketches.sizes, (tile_ids << 32) + max_sizes, "right"
            )
            - window_starts
        )
        for chunk in chunk_by_size(window_lengths, PAIRS_PER_STEP):
            pairs = Ragged.of_ranges(window_starts[chunk], window_lengths[chunk])
            left = pairs.owners + chunk.start
            right = pairs.values
            should_compare = (components[left] != components[right]) & (
                sides[left] == -sides[right]
            )
            left = left[should_compare]
            right = right[should_compare]
            candidates, similarity = minhash.promising(sketches, left, right)
            if len(candidates):
                ranked = candidates[np.lexsort((-similarity, left[candidates]))]
                left, right = left[ranked], right[ranked]
                group_start = np.searchsorted(left, left)
                group_end = np.searchsorted(left, left, "right")
                tile_budgets -= np.bincount(tile_ids[left], minlength=len(tile_budgets))
                has_deferred = (tile_budgets[tile_ids[left]] < 0) & (
                    group_end - group_start > allowance
                )
                emit_mask = ~has_deferred | (
                    np.arange(len(left)) - group_start < allowance
                )
                yield buckets.take(tile_ids[left[emit_mask]]), ids[
                    left[emit_mask]
                ], ids[right[emit_mask]], has_deferred[emit_mask]
