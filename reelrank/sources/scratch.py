"""Intermediate results, written to shared storage so that they survive executor loss."""

import io
import tempfile
import zipfile
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reelrank.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A directory is only referenced after its write completes, so it needs no _SUCCESS marker.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

_SCOPED_SCRATCH_FOLDER: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)
# Each session's original shuffle cleanup setting, with one entry per in-flight write as a reference count.
_OWN_CLEANUP: dict[SparkSession, list[str]] = {}
_CLEANUP_LOCK = Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only a local session falls back to the system temp directory."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


@cache
def _get_session_folder(spark: SparkSession, parent: str) -> str:
    return files.TemporaryFolder(spark, parent).path


def new_scratch_path(spark: SparkSession) -> str:
    """Return an unused path on shared storage, valid until the application exits."""
    return f"{_get_session_folder(spark, get_checkpoint_dir(spark))}/{uuid4().hex}"


@contextmanager
def short_lived_results(spark: SparkSession) -> Iterator[None]:
    """Delete results materialized in this context on exit, so that a long-running stream does not fill the storage."""
    with closing(
        files.TemporaryFolder(spark, get_checkpoint_dir(spark))
    ) as scratch_dir:
        token = _SCOPED_SCRATCH_FOLDER.set(scratch_dir.path)
        try:
            yield
        finally:
            _SCOPED_SCRATCH_FOLDER.reset(token)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of an enclosed write when it finishes, without waiting for garbage collection.

    Writes may run concurrently. The last one to finish restores the session's original setting.
    """
    with _CLEANUP_LOCK:
        saved_settings = _OWN_CLEANUP.setdefault(spark, [])
        saved_settings.append(
            saved_settings[0] if saved_settings else spark.conf.get(SHUFFLE_CLEANUP_KEY)
        )
        spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _CLEANUP_LOCK:
            original_setting = saved_settings.pop()
            if not saved_settings:
                spark.conf.set(SHUFFLE_CLEANUP_KEY, original_setting)
                del _OWN_CLEANUP[spark]


def materialize(rows: DataFrame, into: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage and read it back in the ``into`` session, by default its own.

    This truncates the lineage and lets Spark plan downstream joins from the actual size of the result.
    """
    spark = into or rows.sparkSession
    scratch_dir = _SCOPED_SCRATCH_FOLDER.get()
    path = f"{scratch_dir}/{uuid4().hex}" if scratch_dir else new_scratch_path(spark)
    with short_lived_shuffles(rows.sparkSession):
        rows.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@cache
def ship_package(spark: SparkSession) -> None:
    """Zip this package and distribute it to the Python workers, unless it was already loaded from an archive."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    zip_path = f"{new_scratch_path(spark)}.zip"
    files.publish(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
