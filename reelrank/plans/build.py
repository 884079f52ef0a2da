"""Build the offline artefacts of a workspace. Each is listed here with its dependencies.

    index, item_features                    the catalog
    movie_means                             ratings
    genre_means, taste_space                movie_means, the catalog
    repeatable_clusters, fitted_clusters    taste_space
    filled_by_<clusters>                    those clusters, movie_means
    movie_vectors                           item_features
    user_datasets                           item_features, ratings
    forests                                 movie_vectors, ratings
    predictions                             forests

Artefacts are built on demand, dependencies first, unless the stored version was built from the same inputs.
An interrupted build therefore resumes at the first unfinished artefact. Artefacts depend only on the input
tables and are never updated incrementally; updates go to the workspace's live state (see ``live``).

Two more stores point to a selected artefact: ``user_clusters`` is the assignment last published by a clustering
job, and ``filled_ratings`` is the clustering last saved by tier 3, from which tier 4 is served.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import records
from reelrank.operators.clusters import FilledRatings, cluster_means
from reelrank.operators.datasets import build_movie_vectors
from reelrank.operators.features import (
    MovieVectors,
    build_feature_cells,
    build_feature_layout,
)
from reelrank.operators.forests import ForestSettings, UserForests
from reelrank.operators.index import TextIndex, write_index
from reelrank.operators.kmeans import (
    N_CLUSTERS,
    N_STARTS,
    SEED,
    KMeans,
    build_centroid_table,
    distances_to,
    nearest_cluster,
)
from reelrank.operators.matrix import (
    TasteSpace,
    build_residual_vectors,
    select_clustering_dimensions,
)
from reelrank.operators.prediction_lists import count_predictions, lay_out
from reelrank.operators.ratings import (
    N_MOST_RATED,
    RATING_KEYS,
    get_latest_ratings,
    genre_means,
    movie_means,
)
from reelrank.operators.requests import parse_requests
from reelrank.operators.skew import semi_join
from reelrank.session import run_concurrently
from reelrank.sources import files
from reelrank.sources.csv_files import read_lines
from reelrank.sources.scratch import materialize
from reelrank.sources.store import Store, Workspace, get_folder_lock
from reelrank.sources.tables import read_table, table_path

INITIAL_ITERATIONS = 5
# Per-user work is checkpointed in waves (batches of users) with about this many ratings per core,
# so an interruption loses at most one wave.
RATINGS_PER_WAVE_AND_CORE = 250_000
# Every wave scans all ratings, so the number of waves must not grow with the data.
MAX_WAVES = 32


class Build:
    """Builds artefacts in the ``output`` workspace from the ``movies`` and ``ratings`` tables in ``data_dir``."""

    def __init__(
        self, spark: SparkSession, data_dir: str | None, output: str | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.workspace = Workspace(spark, output)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def stamp(self, name: str) -> str:
        """Return a fingerprint of an input table's current contents."""
        return files.stamp(self.spark, table_path(self.data_dir, name))

    def ensure(
        self, artefact: str, inputs: list, write: Callable[[Store], object]
    ) -> Store:
        """Return the artefact's store, rebuilding and committing it first unless it was built from ``inputs``.

        Threads that request the same artefact block until the first one has built it.
        """
        with get_folder_lock(f"{self.workspace.folder}/{artefact}"):
            store = self.workspace.store(artefact)
            if store.notes.get("inputs") != repr(inputs):
                store.reset()
                write(store)
                store.commit(inputs=repr(inputs))
            return store

    def choose(self, name: str, source_store: Store, **metadata: object) -> Store:
        """Point the store ``name`` at the tables of ``source_store``."""

        def write(store: Store):
            store.link(source_store)
            store.notes |= metadata

        return self.ensure(
            name, [source_store.folder, source_store.version, metadata], write
        )

    @cached_property
    def movies(self) -> DataFrame:
        return self.table("movies")

    @cached_property
    def catalog_version(self) -> str | int:
        return self.stamp("movies")

    @cached_property
    def requests(self) -> DataFrame:
        """The parsed ``search_requests`` table."""

        def write(store: Store):
            store.write("requests", parse_requests(self.table("search_requests")))

        return self.ensure("requests", [self.stamp("search_requests")], write).read(
            "requests"
        )

    @cached_property
    def index_store(self) -> Store:
        return self.ensure(
            "index",
            [self.catalog_version],
            lambda store: write_index(store, self.movies),
        )

    @cached_property
    def index(self) -> TextIndex:
        return TextIndex.load(self.index_store)

    @cached_property
    def ratings_store(self) -> Store:
        def write(store: Store):
            store.write(
                "ratings",
                get_latest_ratings(self.table("ratings")).sortWithinPartitions(
                    RATING_KEYS
                ),
            )

        return self.ensure("ratings", [self.stamp("ratings")], write)

    @cached_property
    def ratings(self) -> DataFrame:
        return self.ratings_store.read("ratings")

    @cached_property
    def means_store(self) -> Store:
        """The tables required by tier 2: ``movie_means`` and the underlying ``ratings``."""

        def write(store: Store):
            store.link(self.ratings_store, "ratings")
            store.write(
                "movie_means",
                movie_means(self.ratings).sortWithinPartitions("movie_id"),
            )

        return self.ensure("movie_means", [self.ratings_store.version], write)

    @cached_property
    def means(self) -> DataFrame:
        return self.means_store.read("movie_means")

    @cached_property
    def genre_means(self) -> DataFrame:
        def write(store: Store):
            store.write("genre_means", genre_means(self.means, self.movies))

        return self.ensure(
            "genre_means", [self.catalog_version, self.means_store.version], write
        ).read("genre_means")

    @cached_property
    def space_store(self) -> Store:
        def write(store: Store):
            dimensions = store.write(
                "dimensions", select_clustering_dimensions(self.means, self.movies)
            )
            store.write(
                "vectors",
                build_residual_vectors(self.means_store.read("ratings"), dimensions),
            )

        return self.ensure(
            "taste_space", [self.catalog_version, self.means_store.version], write
        )

    @cached_property
    def space(self) -> TasteSpace:
        return TasteSpace(
            self.space_store.read("dimensions"),
            self.space_store.read("vectors"),
            N_MOST_RATED,
        )

    def repeatable_clusters(
        self, k: int = N_CLUSTERS, iterations: int = INITIAL_ITERATIONS
    ) -> Store:
        """Build deterministic clusters with a few k-means iterations, initialized by user id modulo ``k``."""

        def write(store: Store):
            store.write("user_clusters", KMeans(self.space).refine(None, k, iterations))

        return self.ensure(
            "repeatable_clusters", [self.space_store.version, k, iterations], write
        )

    def fitted_clusters(
        self, k: int = N_CLUSTERS, seed: int = SEED, n_starts: int = N_STARTS
    ) -> Store:
        """Store the assignment and centroids from the best of several converged k-means runs."""

        def write(store: Store):
            best_run = KMeans(self.space).best_fit(k, seed, n_starts)
            clustered = self.space.vectors.select(
                "user_id",
                nearest_cluster(best_run.placing).alias("cluster_id"),
                distances_to(best_run.centroids).alias("gaps"),
            )
            assignment = clustered.selectExpr(
                "user_id", "cluster_id", "gaps[cluster_id] as sq_distance"
            )
            centroids = build_centroid_table(best_run.centroids, self.space.dimensions)
            store.write_all({"user_clusters": assignment, "centroids": centroids})

        return self.ensure(
            "fitted_clusters", [self.space_store.version, k, seed, n_starts], write
        )

    def default_clusters(self) -> Store:
        return self.repeatable_clusters()

    @cached_property
    def assignment(self) -> DataFrame:
        return (
            self.default_clusters()
            .read("user_clusters")
            .select("user_id", "cluster_id")
        )

    def filled_store(self, clusters: Store | None = None) -> Store:
        """Build the tables required by tier 3 from a stored cluster assignment (default: ``default_clusters``)."""
        clusters = clusters or self.default_clusters()

        def write(store: Store):
            store.link(self.means_store, "ratings", "movie_means")
            assignment = clusters.read("user_clusters").selectExpr(
                "user_id", "int(cluster_id) as cluster_id"
            )
            means = cluster_means(
                store.read("ratings"), assignment
            ).sortWithinPartitions("movie_id")
            store.write_all(
                {
                    "user_clusters": assignment.sortWithinPartitions("user_id"),
                    "cluster_means": means,
                }
            )

        inputs = [self.means_store.version, clusters.folder, clusters.version]
        return self.ensure(f"filled_by_{clusters.name}", inputs, write)

    def save_clustering(self, clusters: Store | None = None) -> Store:
        """Save ``clusters`` (default: ``default_clusters``) as the clustering used to serve tiers 3 and 4."""
        return self.choose(
            "filled_ratings",
            self.filled_store(clusters),
            saved_for=self._clustering_inputs(),
        )

    def saved_clustering(self) -> Store:
        """Return the clustering saved for the current inputs, saving the default one only if none exists."""
        saved = self.workspace.store("filled_ratings")
        return (
            saved
            if saved.notes.get("saved_for") == self._clustering_inputs()
            else self.save_clustering()
        )

    @cached_property
    def filled(self) -> FilledRatings:
        return FilledRatings.load(self.filled_store())

    @cached_property
    def features_store(self) -> Store:
        def write(store: Store):
            store.write(
                "item_features",
                build_feature_cells(TextIndex.of(self.movies), self.movies),
            )

        return self.ensure("item_features", [self.catalog_version], write)

    @cached_property
    def features(self) -> DataFrame:
        return self.features_store.read("item_features")

    @cached_property
    def vectors_store(self) -> Store:
        def write(store: Store):
            save = partial(store.write, "vectors")
            store.notes["n_features"] = MovieVectors.of(
                self.features, self.movies, save=save
            ).n_features

        return self.ensure("movie_vectors", [self.features_store.version], write)

    @cached_property
    def vectors(self) -> MovieVectors:
        return MovieVectors.load(self.vectors_store)

    def datasets_store(self) -> Store:
        """Build every user's training and prediction dataset, storing the shared features only once."""

        def write(store: Store):
            store.link(self.ratings_store, "ratings")
            store.write_all(
                {
                    "movies": build_movie_vectors(self.features, self.movies),
                    "layout": build_feature_layout(self.features),
                }
            )

        inputs = run_concurrently(
            self.spark,
            lambda: self.ratings_store.version,
            lambda: self.features_store.version,
        )
        return self.ensure("user_datasets", inputs, write)

    def forests_of(self, users: DataFrame) -> UserForests:
        """Train forests for ``users`` only, without storing them. Each depends only on its own user's ratings."""
        ratings, vectors = run_concurrently(
            self.spark, lambda: self.ratings_of(users), lambda: self.vectors
        )
        return UserForests.train(ratings, vectors)

    def ratings_of(self, users: DataFrame) -> DataFrame:
        return materialize(semi_join(self.ratings, users, "user_id"))

    def forests_store_for(
        self, artefact: str, users: DataFrame, source_table: str
    ) -> Store:
        """Train and store forests for ``users`` only, which are derived from the input table ``source_table``."""

        def write(store: Store):
            store.write(
                "trees", self.forests_of(users).trees.sortWithinPartitions("user_id")
            )
            self._link_training_inputs(store)

        return self.ensure(
            artefact, [*self._training_versions(), self.stamp(source_table)], write
        )

    def forests_store(
        self, settings: ForestSettings = ForestSettings(), n_waves: int | None = None
    ) -> Store:
        """Store every user's ``trees``, the movie ``vectors`` they score, and the ``ratings`` they were trained on.

        Files are sorted by user, so reading one user's forest can skip the others.
        """
        inputs = [*self._training_versions(), settings]

        def write(store: Store):
            train_in_waves(
                store,
                store.progress(inputs),
                self.ratings,
                self.vectors,
                settings,
                n_waves,
            )
            self._link_training_inputs(store)

        return self.ensure("forests", inputs, write)

    def predictions_store(self, forests: Store, n_waves: int | None = None) -> Store:
        """Build the complete prediction lists for every user in the ``forests`` store."""
        inputs = [forests.folder, forests.version]

        def write(store: Store):
            model = UserForests.load(forests)
            checkpoint = store.progress(inputs)
            if not checkpoint.has("blocks"):
                layout, n_blocks = lay_out(model.vectors)
                checkpoint.write("blocks", layout)
                checkpoint.commit(n_blocks=n_blocks)

            def count_wave_predictions(
                wave_filter: Column, n_ratings: int
            ) -> DataFrame:
                wave_inputs = replace(
                    model, trees=model.trees.filter(wave_filter)
                ), forests.read("ratings").filter(wave_filter)
                return count_predictions(
                    *wave_inputs,
                    checkpoint.read("blocks"),
                    checkpoint.notes["n_blocks"],
                    n_ratings,
                )

            _compute_in_waves(
                store,
                checkpoint,
                "counts",
                forests.read("ratings"),
                count_wave_predictions,
                n_waves,
            )
            store.link(forests, "ratings", "trees", "vectors")
            store.notes["n_features"] = model.vectors.n_features

        return self.ensure("predictions", inputs, write)

    def prepare(self, tier: int) -> None:
        """Build all artefacts required to serve ``tier``."""
        steps = [
            lambda: self.index_store,
            lambda: self.means_store,
            self.saved_clustering,
            self.forests_store,
        ]
        run_concurrently(self.spark, *steps[:tier])

    def _clustering_inputs(self) -> list:
        return [self.catalog_version, self.means_store.version]

    def _training_versions(self) -> list[int]:
        return run_concurrently(
            self.spark,
            lambda: self.ratings_store.version,
            lambda: self.vectors_store.version,
        )

    def _link_training_inputs(self, store: Store) -> None:
        store.link(self.ratings_store, "ratings")
        store.link(self.vectors_store, "vectors")
        store.notes["n_features"] = self.vectors.n_features


class CsvArtefactBuilder(Build):
    """Builds the same artefacts from CSV input, using fitted clusters by default.

    The input is either two folders of CSV files or the ``movie_lines`` and ``rating_lines`` tables in
    ``data_dir``. Rejected records are written to a ``quarantine`` table in the catalog and ratings stores.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None,
        output: str | None = None,
        movies_csv: str | None = None,
        ratings_csv: str | None = None,
    ):
        super().__init__(spark, data_dir, output)
        self._folders = {"movie_lines": movies_csv, "rating_lines": ratings_csv}

    def table(self, name: str) -> DataFrame:
        folder = self._folders.get(name)
        return read_lines(self.spark, folder) if folder else super().table(name)

    def stamp(self, name: str) -> str:
        folder = self._folders.get(name)
        return files.stamp(self.spark, folder) if folder else super().stamp(name)

    def default_clusters(self) -> Store:
        return self.fitted_clusters()

    @cached_property
    def catalog_store(self) -> Store:
        def write(store: Store):
            validated = records.validate_catalog_lines(self.table("movie_lines"))
            store.write_all(
                {
                    "catalog": records.get_accepted_records(validated),
                    "quarantine": records.get_rejected_records(validated),
                }
            )

        return self.ensure("catalog", [self.stamp("movie_lines")], write)

    @cached_property
    def movies(self) -> DataFrame:
        return self.catalog_store.read("catalog")

    @cached_property
    def catalog_version(self) -> int:
        return self.catalog_store.version

    @cached_property
    def ratings_store(self) -> Store:
        def write(store: Store):
            validated = records.validate_rating_lines(self.table("rating_lines"))
            ratings = records.get_accepted_records(validated).withColumn(
                "rated_at", F.lit(None).cast("timestamp_ntz")
            )
            store.write_all(
                {
                    "ratings": ratings.sortWithinPartitions(RATING_KEYS),
                    "quarantine": records.get_rejected_records(validated),
                }
            )

        return self.ensure("ratings", [self.stamp("rating_lines")], write)


def train_in_waves(
    store: Store,
    checkpoint: Store,
    ratings: DataFrame,
    vectors: MovieVectors,
    settings: ForestSettings = ForestSettings(),
    n_waves: int | None = None,
) -> None:
    """Train and write ``trees`` for every user in ``ratings``, resuming an interrupted run from ``checkpoint``."""

    def train_wave(wave_filter: Column, _: int) -> DataFrame:
        return UserForests.train(
            ratings.filter(wave_filter), vectors, settings
        ).trees.sortWithinPartitions("user_id")

    _compute_in_waves(store, checkpoint, "trees", ratings, train_wave, n_waves)


def _compute_in_waves(
    store: Store,
    checkpoint: Store,
    table: str,
    ratings: DataFrame,
    compute_wave: Callable[[Column, int], DataFrame],
    n_waves: int | None,
) -> None:
    """Compute a per-user table one wave at a time, skipping waves already committed to ``checkpoint``."""
    n_ratings = ratings.count()
    ratings_per_wave = (
        RATINGS_PER_WAVE_AND_CORE * store.spark.sparkContext.defaultParallelism
    )
    n_waves = (
        checkpoint.notes.get("n_waves")
        or n_waves
        or min(MAX_WAVES, n_ratings // ratings_per_wave + 1)
    )
    for wave in range(checkpoint.notes.get("waves_done", 0), n_waves):
        wave_filter = F.pmod(F.xxhash64("user_id"), F.lit(n_waves)) == wave
        checkpoint.append(table, compute_wave(wave_filter, n_ratings // n_waves))
        checkpoint.commit(n_waves=n_waves, waves_done=wave + 1)
    store.link(checkpoint, table)
