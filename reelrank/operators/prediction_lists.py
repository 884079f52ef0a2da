"""Compact storage of every user's actual or predicted rating for every movie, in O(ratings + movies) space.

Only the user's forest and observed ratings are stored; the full list is computed on load. The number of movies
predicted to get each rating is stored as well. To compute these counts, the catalog's feature vectors are deduplicated
and partitioned into *blocks*. Every forest must score every block, so each block is shuffled as a single compressed
value, and each task processes a *span* (a batch of blocks), decompressing one block at a time.
"""

import math
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelrank.functions.arrays import (
    build_list_array,
    is_run_start,
    start_offsets,
    flatten_lists,
)
from reelrank.functions.voting import (
    MovieFeatures,
    read_forests,
    read_vectors,
    predict_classes,
)
from reelrank.operators.features import WORD_PREFIX, MovieVectors
from reelrank.operators.forests import UserForests
from reelrank.operators.skew import semi_join, add_global_row_number
from reelrank.sources.scratch import materialize, ship_package
from reelrank.sources.store import Store

VECTORS_PER_BLOCK = 65_536
BLOCKS_PER_SPAN = 64
# Each task scores its blocks for one user group, sized to hold about this many ratings per block.
RATINGS_PER_GROUP = 20_000

_PACKED_COLUMNS = ["n_movies", "n_cells", "feature", "value", "names"]
_COUNTS_SCHEMA = pa.schema(
    {
        "user_id": pa.int64(),
        "classes": pa.list_(pa.float64()),
        "n_movies": pa.list_(pa.int64()),
    }
)


def lay_out(vectors: MovieVectors) -> tuple[DataFrame, int]:
    """Serialize the distinct vectors and their movie counts as ``(block, packed)`` rows; also return the block count.

    Vectors are sorted by genre and then by word, shortest first, since short words tend to be the most frequent.
    Adjacent vectors then differ little, which lets a forest evaluate contiguous ranges of them at once.
    """
    ship_package(vectors.rows.sparkSession)
    distinct_vectors = vectors.rows.groupBy("features").agg(
        F.count("*").alias("n_movies")
    )
    sort_keys = F.transform(
        "features",
        lambda x: F.struct(x.feature.startswith(WORD_PREFIX), F.length(x.feature), x),
    )
    numbered, n_vectors = add_global_row_number(
        distinct_vectors.withColumn("entries", F.sort_array(sort_keys)),
        ["entries"],
        "number",
    )
    layout = numbered.selectExpr(
        "features",
        "n_movies",
        f"number div {VECTORS_PER_BLOCK} as block",
        f"int(number % {VECTORS_PER_BLOCK}) as slot",
    )
    blocks = layout.groupBy("block").applyInArrow(
        _pack_block, "block bigint, packed binary"
    )
    return blocks, max(1, math.ceil(n_vectors / VECTORS_PER_BLOCK))


def count_predictions(
    forests: UserForests,
    ratings: DataFrame,
    layout: DataFrame,
    n_blocks: int,
    n_ratings: int,
) -> DataFrame:
    """Return ``(user_id, rating, n_predicted)`` over each user's unrated movies. ``n_ratings`` may be an estimate."""
    n_spans = math.ceil(n_blocks / BLOCKS_PER_SPAN)
    min_tiles = 3 * ratings.sparkSession.sparkContext.defaultParallelism
    n_groups = math.ceil(
        max(n_ratings / RATINGS_PER_GROUP * n_spans / n_blocks, min_tiles / n_spans)
    )

    def explode_range(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1)))

    def group_by_tile(df: DataFrame) -> GroupedData:
        tile_id = (F.col("span") * n_groups + F.col("group")).cast("int")
        return (
            df.withColumn("tile", tile_id)
            .repartitionById(n_spans * n_groups, "tile")
            .groupBy("tile")
        )

    user_group = F.pmod(F.xxhash64("user_id"), F.lit(n_groups))
    trees = group_by_tile(
        forests.trees.withColumn("group", user_group).withColumn(
            "span", explode_range(n_spans)
        )
    )
    blocks = group_by_tile(
        layout.withColumn("span", F.col("block") % n_spans).withColumn(
            "group", explode_range(n_groups)
        )
    )
    span_counts = trees.cogroup(blocks).applyInArrow(
        _count_tile_predictions, from_arrow_schema(_COUNTS_SCHEMA)
    )
    return (
        span_counts.selectExpr(
            "user_id", "inline(arrays_zip(classes, n_movies)) as (rating, n_movies)"
        )
        .union(forests.predict(ratings).selectExpr("user_id", "predicted", "-1L"))
        .groupBy("user_id", "rating")
        .agg(F.sum("n_movies").alias("n_predicted"))
    )


@dataclass(frozen=True)
class PredictionLists:
    """Per-user ``forests``, observed ``ratings``, and the ``counts`` from ``count_predictions``."""

    forests: UserForests
    ratings: DataFrame
    counts: DataFrame

    @classmethod
    def load(cls, store: Store) -> "PredictionLists":
        return cls(UserForests.load(store), store.read("ratings"), store.read("counts"))

    def of_user(self, user_id: int) -> DataFrame:
        """Return ``(movie_id, rating)`` with the user's observed ratings and predictions for all other catalog movies."""
        forest = self.forests.of_user(user_id)
        observed = self.ratings.where(
            (F.col("user_id") == user_id) & forest.trees.exists()
        ).select("movie_id", "rating")
        unrated = forest.vectors.rows.join(observed, "movie_id", "left_anti")
        pairs = materialize(
            unrated.select(F.lit(user_id).cast("bigint").alias("user_id"), "movie_id")
        )
        return observed.union(forest.predict(pairs).drop("user_id"))

    def histogram(self) -> DataFrame:
        """Count observed and predicted ratings per user and rating value."""
        observed = semi_join(self.ratings, self.counts, "user_id").selectExpr(
            "user_id", "rating", "true as observed"
        )
        return (
            self.counts.unionByName(observed, allowMissingColumns=True)
            .groupBy("user_id", "rating")
            .agg(
                F.count("observed").alias("n_observed"),
                F.zeroifnull(F.sum("n_predicted")).alias("n_predicted"),
            )
        )


def _pack_block(block: pa.Table) -> pa.Table:
    block = block.sort_by("slot")
    columns = block["n_movies"].combine_chunks(), *read_vectors(
        block["features"].combine_chunks()
    )
    batch = pa.record_batch(
        [build_list_array([len(column)], column) for column in columns], _PACKED_COLUMNS
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_batch(batch)
    return pa.table(
        {"block": block["block"][:1], "packed": [sink.getvalue().to_pybytes()]}
    )


def _unpack_block(
    packed: pa.BinaryScalar,
) -> tuple[MovieFeatures, pa.Array, np.ndarray]:
    """Deserialize a block into its vectors, feature names, and movie count per vector."""
    n_movies, *vector_columns, feature_names = (
        column.flatten()
        for column in pa.ipc.open_stream(packed.as_py()).read_next_batch()
    )
    return (
        MovieFeatures(*(column.to_numpy() for column in vector_columns)),
        feature_names,
        n_movies.to_numpy().astype(np.float64),
    )


def _count_tile_predictions(trees: pa.Table, blocks: pa.Table) -> pa.Table:
    if not len(trees) or not len(blocks):
        return _COUNTS_SCHEMA.empty_table()
    shards = trees.sort_by("user_id").combine_chunks().to_batches()[0]
    user_ids = shards["user_id"].to_numpy()
    user_classes = shards.select(["user_id", "classes"]).filter(is_run_start(user_ids))
    n_classes, _ = flatten_lists(user_classes["classes"])
    counts = np.zeros(n_classes.sum())
    for features, feature_names, weights in map(_unpack_block, blocks["packed"]):
        shards_by_user = groupby(
            zip(user_ids, read_forests(shards, feature_names)),
            key=lambda shard: shard[0],
        )
        for user_counts, (_, user_shards) in zip(
            np.split(counts, start_offsets(n_classes)[1:]), shards_by_user
        ):
            user_counts += np.bincount(
                predict_classes([forest for _, forest in user_shards], features),
                weights,
                len(user_counts),
            )
    return pa.Table.from_arrays(
        [*user_classes.columns, build_list_array(n_classes, counts.astype(np.int64))],
        schema=_COUNTS_SCHEMA,
    )
