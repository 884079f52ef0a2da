"""Shared fixtures: a local Spark session, test data folders and cached job results."""

import inspect
import os
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from reelrank.plans import clustering, indexing, loading, search
from reelrank.session import build_session
from reelrank.sources.store import Workspace
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_no_cartesian_product,
    forbid_cartesian_products,
    write_tables,
)

# These jobs either build from the CSV input or, by design, depend on the workspace's existing state.
JOBS_NEEDING_OWN_WORKSPACE = {
    *(
        loading.catalog_csv_load,
        loading.ratings_csv_load,
        loading.index_from_csv,
        loading.full_rebuild,
    ),
    *(
        search.search_one_request,
        search.search_fitted_clusters,
        clustering.cluster_refresh,
    ),
    *(indexing.index_append, indexing.index_upsert),
}


class JobResultCache:
    """Runs each job at most once per data folder. Jobs submitted with ``start`` run concurrently."""

    def __init__(self, spark, folder: Path):
        self._spark, self._folder = spark, folder
        self._pool = ThreadPoolExecutor(5)
        self._runs: dict[tuple[Callable, str], Future] = {}

    def workspace(self, job: Callable, data_dir: str) -> Workspace:
        name = job.__name__ if job in JOBS_NEEDING_OWN_WORKSPACE else "shared"
        return Workspace(self._spark, str(self._folder / Path(data_dir).name / name))

    def start(self, jobs: Iterable[Callable], data_dir: str) -> None:
        for job in jobs:
            if (job, data_dir) not in self._runs:
                self._runs[job, data_dir] = self._pool.submit(self._run, job, data_dir)

    def of(self, job: Callable, data_dir: str) -> pa.Table:
        self.start([job], data_dir)
        return self._runs[job, data_dir].result()

    def close(self) -> None:
        self._pool.shutdown(cancel_futures=True)

    def _run(self, job: Callable, data_dir: str) -> pa.Table:
        accepts_output = "output" in inspect.signature(job).parameters
        job_kwargs = (
            {"output": self.workspace(job, data_dir).folder} if accepts_output else {}
        )
        result_df = job(self._spark, data_dir, **job_kwargs)
        assert_no_cartesian_product(result_df)
        return result_df.toArrow()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.log.level": "OFF",
        "spark.driver.memory": "6g",
        # On data this small, fast JIT compilation matters more than fully optimised code.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", spark_conf)
    with forbid_cartesian_products():
        yield session
    session.stop()


@pytest.fixture(scope="session")
def results(spark, tmp_path_factory):
    cache = JobResultCache(spark, tmp_path_factory.mktemp("workspaces"))
    yield cache
    cache.close()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to realistic sample tables, large enough to exceed the 1,000-hit and 1,000-movie limits."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(params=["sample", "awkward"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module", autouse=True)
def start_listed_jobs(request):
    """Submit the jobs listed in a test module's ``JOBS`` up front so that they run concurrently."""
    for item in request.session.items:
        params = item.callspec.params if hasattr(item, "callspec") else {}
        if (
            item.module is request.module
            and hasattr(item.module, "JOBS")
            and "data" in params
        ):
            jobs = [params["job"]] if "job" in params else item.module.JOBS
            request.getfixturevalue("results").start(
                jobs, request.getfixturevalue(params["data"])
            )
