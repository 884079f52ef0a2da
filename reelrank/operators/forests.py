"""One random forest rating classifier per user.

MLlib fits one model per call, which suits a few large models but not millions of small ones. Here Spark
joins, aggregates and partitions the training rows, and each task fits the trees of many users at once.

A heavy user's trees are split across several *shards*, which does not affect the resulting forest.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrays import (
    build_list_array,
    is_run_start,
    pack,
    start_offsets,
    rebatch_by_group,
)
from reelrank.functions.scoring import hash_uniform
from reelrank.functions.trees import fit_forests, find_varying_features
from reelrank.functions.voting import (
    MAX_TREES,
    MovieFeatures,
    read_forests,
    read_vectors,
    predict_classes,
)
from reelrank.operators.features import MovieVectors
from reelrank.operators.ratings import RATING_KEYS
from reelrank.operators.skew import (
    find_hot_keys,
    copartition_by_salt,
    prepare_for_skew_join,
    prefilter_by_keys,
)
from reelrank.session import task_count
from reelrank.sources.scratch import materialize, ship_package
from reelrank.sources.sieve import filter_by_key_bitmap
from reelrank.sources.store import Store

# Samples (trees x training rows) that a task fits per step; enough to amortise NumPy's per-call overhead.
SAMPLES_PER_STEP = 150_000
MOVIES_PER_CHUNK = 16_384

# Approximate size of a row with a feature vector, relative to a narrow row.
_VECTOR_WIDTH = 5
_CHUNK_KEYS = ["user_id", "chunk"]
_SHARD_COLUMNS = ["user_id", "first_tree", "n_trees"]
_TESTS_WITHOUT_GAIN = (
    "transform(tests, test -> struct(test.feature, test.threshold)) as tests"
)
_VOTING_COLUMNS = ["n_trees", "classes", _TESTS_WITHOUT_GAIN, "nodes", "mixes"]
_TREES_SCHEMA = (
    "user_id bigint, first_tree bigint, n_trees bigint, "
    "classes array<double>, tests array<struct<feature: string, threshold: double, gain: double>>, "
    "nodes binary, mixes binary"
)


@dataclass(frozen=True)
class ForestSettings:
    """Training settings. ``max_training_rows`` approximately caps the labelled rows per forest to bound task memory.

    Users above the cap are downsampled by a hash of the seed and the user-movie pair. They still get one forest of
    ``n_trees``, which can predict every movie.
    """

    n_trees: int = 100
    seed: int = 42
    max_training_rows: int = 100_000
    samples_per_shard: int = 50_000


@dataclass(frozen=True)
class UserForests:
    """Per-user random forests. ``trees`` has one row per shard, with packed ``nodes`` and ``mixes``.

    If ``decode`` is false, a prediction is an index into the user's rating classes rather than the rating itself.
    Forests whose lazy training plan uses ``n_tasks`` tasks are applied with at least that many.
    """

    trees: DataFrame
    vectors: MovieVectors
    decode: bool = True
    n_tasks: int = 0

    @classmethod
    def train(
        cls,
        ratings: DataFrame,
        vectors: MovieVectors,
        settings: ForestSettings = ForestSettings(),
        with_varying: bool = False,
    ) -> "UserForests":
        """Train a forest for every user who rated a catalog movie, using the user's own rating values as classes.

        ``with_varying`` adds a ``varying`` column to every shard: the features that are not constant across all the
        catalog movies its user rated. Computing them during training avoids collecting those movies twice.
        """
        ship_package(ratings.sparkSession)
        ratings = ratings.select(*RATING_KEYS, "rating")
        n_tasks = task_count(ratings.sparkSession, _VECTOR_WIDTH * ratings.count())
        max_single_shard_rows = min(
            settings.samples_per_shard // settings.n_trees, settings.max_training_rows
        )
        heavy_users = materialize(
            ratings.groupBy("user_id")
            .count()
            .filter(F.col("count") > max_single_shard_rows)
        )
        rated_vectors = filter_by_key_bitmap(vectors.rows, ratings, ["movie_id"])

        def build_shards(training_rows: DataFrame) -> DataFrame:
            return _shard_trees(
                _collect_examples(training_rows.repartition(n_tasks, "user_id")),
                settings,
            )

        # Only heavy users' shards are reshuffled. Other forests are fitted in the partition that aggregated their rows.
        shards = build_shards(
            ratings.join(heavy_users, "user_id", "left_anti").join(
                rated_vectors, "movie_id"
            )
        )
        if not heavy_users.isEmpty():
            training_rows = _cap_training_rows(
                ratings.join(heavy_users, "user_id", "left_semi").join(
                    rated_vectors, "movie_id"
                ),
                settings,
            )
            shards = (
                build_shards(training_rows)
                .repartition(n_tasks, "user_id", "first_tree")
                .union(shards)
            )
        # Sort so that shards of similar tree depth are fitted in the same step.
        shards = shards.sortWithinPartitions(F.size("examples"))
        fit = partial(
            _fit_shards, n_features=vectors.n_features, with_varying=with_varying
        )
        trees = shards.mapInArrow(
            fit,
            (
                f"{_TREES_SCHEMA}, varying array<string>"
                if with_varying
                else _TREES_SCHEMA
            ),
        )
        # Tasks see only a sample for users above the cap, so compute those users' varying features separately.
        capped_users = heavy_users.filter(F.col("count") > settings.max_training_rows)
        if with_varying and not capped_users.isEmpty():
            exact_varying = _varying_features_by_user(
                ratings.join(capped_users, "user_id", "left_semi").join(
                    rated_vectors, "movie_id"
                )
            )
            trees = trees.withColumnRenamed("varying", "seen").join(
                exact_varying, "user_id", "left"
            )
            trees = trees.withColumn("varying", F.coalesce("varying", "seen")).drop(
                "seen"
            )
        return cls(trees, vectors, n_tasks=n_tasks)

    @classmethod
    def load(cls, store: Store) -> "UserForests":
        ship_package(store.spark)
        return cls(store.read("trees"), MovieVectors.load(store))

    def classes(self) -> DataFrame:
        """Return ``(user_id, classes)`` for every user with a forest: the ratings it can predict, ascending."""
        return self.trees.filter("first_tree = 0").select("user_id", "classes")

    def users(self) -> DataFrame:
        return self.classes().select("user_id")

    def of_user(self, user_id: int) -> "UserForests":
        return replace(self, trees=self.trees.filter(F.col("user_id") == user_id))

    def narrowed_to(self, users: DataFrame) -> "UserForests":
        return replace(self, trees=prefilter_by_keys(self.trees, users, ["user_id"]))

    def predict(self, pairs: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return ``predicted`` for each of the distinct ``pairs`` whose user has a forest and whose movie has a vector.

        The prediction is the class with the highest mean probability across trees; ties go to the lowest class. A user's
        movies are hashed into chunks of bounded size, and the forest is replicated once per chunk. The
        ``passthrough_cols`` of ``pairs`` are kept in the output, which avoids joining the result back.
        """
        pairs = pairs.select(*RATING_KEYS, *passthrough_cols)
        schema = ", ".join(
            f"`{name}` {dtype}"
            for name, dtype in [*pairs.dtypes, ("predicted", "double")]
        )
        hot_users = find_hot_keys(pairs, "user_id", MOVIES_PER_CHUNK)
        n_chunks = F.coalesce("n_salts", F.lit(1))
        movies = (
            pairs.join(self.vectors.rows, "movie_id")
            .join(hot_users, "user_id", "left")
            .withColumn("chunk", F.pmod(F.xxhash64("movie_id"), n_chunks))
            .select(*_CHUNK_KEYS, "movie_id", *passthrough_cols, "features")
        )
        shards = (
            self.trees.join(hot_users, "user_id", "left")
            .withColumn("chunk", F.explode(F.sequence(F.lit(0), n_chunks - 1)))
            .selectExpr(*_CHUNK_KEYS, *_VOTING_COLUMNS)
        )
        n_tasks = max(
            self.n_tasks, task_count(pairs.sparkSession, _VECTOR_WIDTH * pairs.count())
        )
        return (
            movies.unionByName(shards, allowMissingColumns=True)
            .repartition(n_tasks, *_CHUNK_KEYS)
            .sortWithinPartitions(_CHUNK_KEYS)
            .mapInArrow(
                partial(_predict_chunks, columns=pairs.columns, decode=self.decode),
                schema,
            )
        )

    def predict_lists(
        self, requests: DataFrame, movie_lists: DataFrame, key: str, n_rows: int
    ) -> DataFrame:
        """Like ``predict``, but for lists of ``(key, place, movie_id)``, identified by ``key`` and shared by many users.

        Each distinct ``(user_id, key)`` in ``requests`` whose user has a forest gets a ``predicted`` array ordered by
        ``place``. Forests are co-partitioned with the lists to avoid shuffling a vector for each of up to ``n_rows`` pairs.
        """
        movies = movie_lists.join(self.vectors.rows, "movie_id", "left").select(
            key, "place", "features"
        )
        trees = filter_by_key_bitmap(self.trees, requests, ["user_id"]).selectExpr(
            "user_id", *_VOTING_COLUMNS
        )
        shards = requests.join(trees, "user_id")
        shards, movies = (
            side.groupBy(key, "salt")
            for side in copartition_by_salt(shards, movies, key, "user_id", n_rows)
        )
        predict = partial(_predict_list, key=key, decode=self.decode)
        return shards.cogroup(movies).applyInArrow(
            predict, f"user_id bigint, {key} bigint, predicted array<double>"
        )

    def estimate(self, pairs: DataFrame, ratings: DataFrame) -> DataFrame:
        """Return ``rating`` and its ``source`` for distinct ``pairs``: ``own_rating`` if present, else the prediction."""
        with_own_rating = pairs.join(
            ratings.select(*RATING_KEYS, F.col("rating").alias("own_rating")),
            RATING_KEYS,
            "left",
        )
        source = (
            F.when(F.isnotnull("own_rating"), "own")
            .when(F.isnotnull("predicted"), "model")
            .otherwise("none")
        )
        return with_own_rating.join(self.predict(pairs), RATING_KEYS, "left").select(
            *RATING_KEYS,
            "own_rating",
            source.alias("source"),
            F.coalesce("own_rating", "predicted").alias("rating"),
        )


def _cap_training_rows(training_rows: DataFrame, settings: ForestSettings) -> DataFrame:
    """Downsample users above ``max_training_rows`` to about that many rows, and keep all other rows."""
    capped_users = (
        training_rows.groupBy("user_id")
        .count()
        .filter(F.col("count") > settings.max_training_rows)
    )
    is_sampled = (
        hash_uniform(settings.seed, *RATING_KEYS) * F.col("count")
        < settings.max_training_rows
    )
    return (
        training_rows.join(prepare_for_skew_join(capped_users), "user_id", "left")
        .filter(F.isnull("count") | is_sampled)
        .drop("count")
    )


def _varying_features_by_user(training_rows: DataFrame) -> DataFrame:
    """Return ``(user_id, varying)`` for users with non-constant features, without collecting a user's rows in one task."""
    return materialize(
        training_rows.select("user_id", F.inline("features"))
        .groupBy("user_id", "feature")
        .agg(
            F.count("*").alias("n_present"),
            (F.min("value") < F.max("value")).alias("differs"),
        )
        .join(
            prepare_for_skew_join(training_rows.groupBy("user_id").count()), "user_id"
        )
        .filter("differs or n_present < count")
        .groupBy("user_id")
        .agg(F.collect_list("feature").alias("varying"))
    )


def _collect_examples(training_rows: DataFrame) -> DataFrame:
    """Collect each user's deduplicated examples with their counts, sorted so the forest is independent of row order."""
    return (
        training_rows.groupBy(
            "user_id", F.xxhash64("features").alias("vector_hash"), "rating", "features"
        )
        .agg(F.count("*").alias("copies"))
        .groupBy("user_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(vector_hash, rating, features, copies))) as examples"
            )
        )
    )


def _shard_trees(user_examples: DataFrame, settings: ForestSettings) -> DataFrame:
    """Split each user's trees into shards of bounded cost."""
    n_trees = settings.n_trees
    trees_per_shard = f"greatest(1, least({min(n_trees, MAX_TREES)}, {settings.samples_per_shard} div size(examples)))"
    return (
        user_examples.selectExpr(
            "*",
            f"explode(sequence(0L, {n_trees - 1}, {trees_per_shard})) as first_tree",
        )
        .withColumn(
            "n_trees", F.expr(f"least({trees_per_shard}, {n_trees} - first_tree)")
        )
        .withColumn("seed", F.xxhash64(F.lit(settings.seed), "user_id"))
    )


def _fit_shards(
    batches: Iterator[pa.RecordBatch], n_features: int, with_varying: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_samples = (
            batch["examples"].value_lengths().to_numpy() * batch["n_trees"].to_numpy()
        )
        starts = np.flatnonzero(
            is_run_start(start_offsets(n_samples) // SAMPLES_PER_STEP)
        )
        for start, length in zip(starts, np.diff(starts, append=len(batch))):
            step = batch.slice(start, length)
            fitted = fit_forests(step, n_features)
            packed = {name: pack(fitted[name]) for name in ("nodes", "mixes")}
            varying = {"varying": find_varying_features(step)} if with_varying else {}
            yield pa.record_batch(
                {name: step[name] for name in _SHARD_COLUMNS}
                | fitted
                | packed
                | varying
            )


def _predict_chunks(
    batches: Iterator[pa.RecordBatch], columns: list[str], decode: bool
) -> Iterator[pa.RecordBatch]:
    """Score each chunk's movies with its shards. Movies in a chunk without shards are dropped."""
    for batch, chunk_ids in rebatch_by_group(batches, _CHUNK_KEYS):
        is_movie = batch["movie_id"].is_valid().to_numpy(zero_copy_only=False)
        movies = batch.select([*columns, "features"]).filter(is_movie)
        shards = batch.filter(~is_movie)
        n_cells, feature_ids, values, feature_names = read_vectors(movies["features"])
        movie_offsets = chunk_ids[is_movie].searchsorted(np.arange(chunk_ids[-1] + 2))
        cell_offsets = np.append(0, n_cells.cumsum())
        predicted = np.full(len(movies), np.nan)
        parsed_shards = zip(
            chunk_ids[~is_movie],
            shards["classes"].to_pylist(),
            read_forests(shards, feature_names),
        )
        for (chunk_id, classes), chunk_shards in groupby(
            parsed_shards, key=lambda shard: shard[:2]
        ):
            start, end = movie_offsets[chunk_id : chunk_id + 2]
            cells = slice(cell_offsets[start], cell_offsets[end])
            labels = predict_classes(
                [forest for *_, forest in chunk_shards],
                MovieFeatures(n_cells[start:end], feature_ids[cells], values[cells]),
            )
            predicted[start:end] = np.take(classes, labels) if decode else labels
        yield movies.select(columns).append_column(
            "predicted", pa.array(predicted)
        ).filter(~np.isnan(predicted))


def _predict_list(
    shards: pa.Table, listed: pa.Table, *, key: str, decode: bool
) -> pa.Table:
    """Score one movie list with every user's shards. A movie without a vector gets a null at its position."""
    if not len(shards) or not len(listed):
        return shards.select(["user_id", key])[:0].append_column(
            "predicted", pa.array([], pa.list_(pa.float64()))
        )
    shards = shards.sort_by("user_id").combine_chunks().to_batches()[0]
    vectors = listed.sort_by("place")["features"].combine_chunks()
    *cells, feature_names = read_vectors(vectors.drop_null())
    movies = MovieFeatures(*cells)
    has_vector = vectors.is_valid().to_numpy(zero_copy_only=False)
    user_ids = shards["user_id"].to_numpy()
    users = shards.select(["user_id", key, "classes"]).filter(is_run_start(user_ids))
    predicted = np.full((len(users), len(vectors)), np.nan)
    shards_by_user = groupby(
        zip(user_ids, read_forests(shards, feature_names)), key=lambda shard: shard[0]
    )
    for row, classes, (_, user_shards) in zip(
        predicted, users["classes"].to_pylist(), shards_by_user
    ):
        labels = predict_classes([forest for _, forest in user_shards], movies)
        row[has_vector] = np.take(classes, labels) if decode else labels
    prediction_lists = build_list_array(
        np.full(len(users), len(vectors)),
        pa.array(predicted.ravel(), mask=np.isnan(predicted.ravel())),
    )
    return pa.table(
        {"user_id": users["user_id"], key: users[key], "predicted": prediction_lists}
    )
