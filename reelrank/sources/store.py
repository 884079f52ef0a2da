"""Parquet table store with atomic multi-table commits.

Every write goes to a new subfolder (a part), and a numbered commit file then lists the parts that make
up each table. An interrupted job therefore leaves the previous commit intact, and readers never see partial
results. Files are never overwritten or deleted.

The cost of an update scales with the size of the change rather than the table. Each update is written as its own part,
small parts are compacted into progressively larger ones, and tables that are looked up by key are hash-bucketed.
"""

import json
import posixpath
from bisect import bisect_left
from collections.abc import Callable, Sequence
from functools import partial, reduce
from hashlib import sha256
from threading import RLock
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.session import run_concurrently
from reelrank.sources import files
from reelrank.sources.scratch import (
    NO_SUCCESS_MARKER_OPTIONS,
    new_scratch_path,
    short_lived_shuffles,
)
from reelrank.sources.sieve import filter_by_key_bitmap

TOMBSTONE_COLUMN = "_removed"
# Patches are compacted into the base table once they exceed this fraction of its size in bytes.
MAX_PATCH_RATIO = 0.5
MAX_PARTS = 32
MAX_PATCHES = 4
BUCKET_BYTES = 2**24
MAX_BUCKETS = 2**16
# Unlike Snappy, zstd has a window large enough to compress hit lists that repeat across consecutive requests.
COMPRESSION = "zstd"

_SUBFOLDERS = ("parts", "patches")
_LOCKS: dict[str, RLock] = {}


class NotBuiltError(RuntimeError):
    """Raised when a required table has not been committed by any run, or its stored state is stale."""


def get_folder_lock(folder: str) -> RLock:
    """Return the lock that serialises writes to a folder across the threads of this process."""
    return _LOCKS.setdefault(folder, RLock())


class Store:
    """A snapshot of the tables in one folder at its latest commit, plus this instance's uncommitted writes.

    Concurrent readers are always safe. Concurrent writers are only safe if they all use ``update``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.name = posixpath.basename(self.folder)
        self.version = self._latest_version()
        manifest = (
            json.loads(files.read_text(spark, self._commit_file(self.version)))
            if self.version
            else {}
        )
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._scans: dict[tuple[str, ...], DataFrame] = {}

    def has(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str, around: DataFrame | None = None) -> DataFrame:
        """Read a table. If ``around`` is given, prune the buckets that none of its keys hash to.

        A large batch has keys in every bucket, so a bitmap filter also drops most non-matching rows from the buckets read.
        """
        table = self._table(name)
        schema = StructType.fromJson(table["schema"])
        bucket_ids = self._touched_buckets(table, around)
        scans = [self._scan(schema, table["parts"], bucket_ids)]
        scans += [
            self._scan(_patch_schema(table), [part], bucket_ids)
            for part in table["patches"]
        ]
        df, *patch_dfs = (
            scans
            if bucket_ids is None
            else (
                filter_by_key_bitmap(scan, around, table["bucket_by"]) for scan in scans
            )
        )
        for patch_df in patch_dfs:
            unchanged_df = df.join(patch_df, table["key"], "left_anti").select(
                df.columns
            )
            df = unchanged_df.unionByName(
                patch_df.filter(~F.col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)
            )
        return df

    def write(self, name: str, rows: DataFrame, **options: str) -> DataFrame:
        """Replace a table and return it, read back from storage."""
        self._tables[name] = _empty_table_metadata(rows) | {
            "parts": [self._save(name, rows, **options)]
        }
        return self.read(name)

    def write_all(self, tables: dict[str, DataFrame]) -> None:
        """Replace several independent tables concurrently."""
        run_concurrently(
            self.spark, *(partial(self.write, name, df) for name, df in tables.items())
        )

    def bucket(self, name: str, by: list[str]) -> None:
        """Enable hash bucketing of a table on the columns ``by``, which its upsert key must include."""
        table = self._tables[name] = self._table(name) | {"bucket_by": by}
        if self._bytes(table["parts"]) >= BUCKET_BYTES:
            self._fold(name, by)

    def append(self, name: str, rows: DataFrame, **options: str) -> DataFrame:
        """Append rows to a table and return the appended rows, read back from storage."""
        if self._tables.setdefault(name, _empty_table_metadata(rows))["patches"]:
            self._fold(name, [])
        table = self._tables[name]
        part = self._save(name, rows, **options)
        parts = self._merged(
            name,
            StructType.fromJson(table["schema"]),
            [*table["parts"], part],
            MAX_PARTS,
        )
        self._tables[name] = table | {"parts": parts}
        return self._scan(rows.schema, [part])

    def append_once(self, name: str, rows: DataFrame, source: str) -> None:
        """Append ``rows`` idempotently, skipping the write if ``source`` has already been appended."""
        appended_sources = self.notes.get(f"sources of {name}", [])
        if source not in appended_sources:
            self.append(name, rows)
            self.notes[f"sources of {name}"] = [*appended_sources, source]

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: list[str],
        remove: DataFrame | None = None,
        order: list[str] | None = None,
    ) -> DataFrame:
        """Replace all stored rows whose key is in ``rows`` or ``remove`` with ``rows``, and return ``rows`` from storage.

        Changes are written as merge-on-read patches; existing patches are compacted first if they have grown large.
        Files are sorted by ``order``, which defaults to the key.
        """
        table, order = self._table(name), order or key
        if table["patches"] and (
            table["key"] != key
            or self._bytes(table["patches"])
            > MAX_PATCH_RATIO * self._bytes(table["parts"])
        ):
            self._fold(name, order)
        patch_df = rows.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        if remove is not None:
            patch_df = patch_df.unionByName(
                remove.select(*key, F.lit(True).alias(TOMBSTONE_COLUMN)),
                allowMissingColumns=True,
            )
        table = self._table(name) | {"key": key}
        part = self._save(name, patch_df.sortWithinPartitions(order))
        patches = self._merged(
            name,
            _patch_schema(table),
            [*table["patches"], part],
            MAX_PATCHES,
            key,
            order,
        )
        self._tables[name] = table | {"patches": patches}
        return (
            self._scan(_patch_schema(table), [part])
            .filter(~F.col(TOMBSTONE_COLUMN))
            .drop(TOMBSTONE_COLUMN)
        )

    def link(self, source_store: "Store", *names: str, **aliases: str) -> None:
        """Shallow-clone tables (all by default) from a store in the same workspace, without copying their files."""
        relative_path = posixpath.relpath(source_store.folder, self.folder)
        unaliased_names = names if names or aliases else source_store._tables
        for name, source_name in (
            {name: name for name in unaliased_names} | aliases
        ).items():
            table = source_store._table(source_name)
            rebased_paths = {
                kind: [
                    posixpath.normpath(f"{relative_path}/{part}")
                    for part in table[kind]
                ]
                for kind in _SUBFOLDERS
            }
            self._tables[name] = table | rebased_paths

    def forget(self, *names: str) -> None:
        """Drop these tables from the next commit, if they exist."""
        self._tables = {
            name: table for name, table in self._tables.items() if name not in names
        }

    def reset(self) -> None:
        """Clear all tables and notes for the next commit. Earlier commits and their files are unaffected."""
        self._tables, self.notes = {}, {}

    def progress(self, *job: Any) -> "Store":
        """Return a checkpoint store, hidden from readers, for the job identified by ``job``."""
        return Store(
            self.spark,
            f"{self.folder}/progress/{sha256(repr(job).encode()).hexdigest()[:16]}",
        )

    def commit(self, **notes: Any) -> None:
        """Publish all writes since the last commit, merging ``notes`` into the existing commit metadata."""
        self.notes |= notes
        manifest = json.dumps({"tables": self._tables, "notes": self.notes})
        files.publish(
            self.spark, self._commit_file(self.version + 1), manifest.encode()
        )
        self.version += 1

    def update(self, apply_changes: Callable[["Store"], object]) -> "Store":
        """Run ``apply_changes`` on the folder's latest snapshot, commit, and return the updated store.

        Uses optimistic concurrency control: on a commit conflict, the update is retried against the newer commit.
        """
        with get_folder_lock(self.folder):
            while True:
                latest_store = Store(self.spark, self.folder)
                apply_changes(latest_store)
                try:
                    latest_store.commit()
                    return latest_store
                except FileExistsError:
                    if Store(self.spark, self.folder).version == latest_store.version:
                        raise

    def _table(self, name: str) -> dict:
        if not self.has(name):
            raise NotBuiltError(
                f"Table '{name}' was never built in {self.folder}; run its job first"
            )
        return self._tables[name]

    def _commit_file(self, version: int) -> str:
        return f"{self.folder}/_commits/{version:012d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no folder listing is needed."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._commit_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _save(
        self, name: str, rows: DataFrame, n_buckets: int = 1, **options: str
    ) -> str:
        part = f"{name}/{uuid4().hex}-{n_buckets}"
        writer = rows.write.option("compression", COMPRESSION).options(
            **NO_SUCCESS_MARKER_OPTIONS, **options
        )
        with short_lived_shuffles(rows.sparkSession):
            writer.parquet(
                f"{self.folder}/{part}", partitionBy="bucket" if n_buckets > 1 else None
            )
        return part

    def _rewrite(
        self, name: str, rows: DataFrame, parts: list[str], order: Sequence
    ) -> str:
        """Write the ``rows`` read from ``parts`` as a single part, with a bucket count based on their size."""
        bucket_cols = self._table(name).get("bucket_by")
        n_buckets = (
            min(2 ** (self._bytes(parts) // BUCKET_BYTES).bit_length(), MAX_BUCKETS)
            if bucket_cols
            else 1
        )
        if n_buckets > 1:
            rows = rows.withColumn("bucket", _bucket_id(bucket_cols, n_buckets)).hint(
                "rebalance", "bucket"
            )
            order = ["bucket", *bucket_cols]
        return self._save(
            name, rows.sortWithinPartitions(order) if order else rows, n_buckets
        )

    def _fold(self, name: str, order: list[str]) -> None:
        table = self._table(name)
        compacted_part = self._rewrite(
            name, self.read(name), table["parts"] + table["patches"], order
        )
        self._tables[name] = table | {"parts": [compacted_part], "patches": []}

    def _merged(
        self,
        name: str,
        schema: StructType,
        parts: list[str],
        max_parts: int,
        key: Sequence = (),
        order: Sequence = (),
    ) -> list[str]:
        """Compact ``parts`` into at most ``max_parts`` parts. With a ``key``, newer parts override older ones.

        To limit write amplification, an older part is only included if it is at most twice the size of all newer ones combined.
        """
        if len(parts) <= max_parts:
            return parts
        sizes, merge_start = [self._bytes([part]) for part in parts], len(parts) - 2
        while merge_start and sizes[merge_start - 1] <= 2 * sum(sizes[merge_start:]):
            merge_start -= 1
        if key:
            scans = (self._scan(schema, [part]) for part in parts[merge_start:])
            merged_df = reduce(
                lambda older, newer: newer.unionByName(
                    older.join(newer, key, "left_anti")
                ),
                scans,
            )
        else:
            merged_df = self._scan(schema, parts[merge_start:])
        return [
            *parts[:merge_start],
            self._rewrite(name, merged_df, parts[merge_start:], order),
        ]

    def _touched_buckets(self, table: dict, rows: DataFrame | None) -> list[int] | None:
        """Return the bucket ids of ``rows`` for the largest bucket count, or None if pruning does not apply.

        Bucket counts are powers of two, so the ids for any smaller count follow by modulo.
        """
        n_buckets = max(map(_parse_bucket_count, table["parts"] + table["patches"]))
        if rows is None or n_buckets == 1:
            return None
        return [
            bucket_id
            for (bucket_id,) in rows.select(_bucket_id(table["bucket_by"], n_buckets))
            .distinct()
            .collect()
        ]

    def _scan(
        self, schema: StructType, parts: list[str], bucket_ids: list[int] | None = None
    ) -> DataFrame:
        unbucketed_parts = [part for part in parts if _parse_bucket_count(part) == 1]
        scans = [self._listed(schema, unbucketed_parts)] if unbucketed_parts else []
        for part in (part for part in parts if part not in unbucketed_parts):
            part_df = self._listed(
                StructType(schema.fields.copy()).add("bucket", "integer"), [part]
            )
            if bucket_ids is not None:
                part_bucket_ids = {
                    bucket_id % _parse_bucket_count(part) for bucket_id in bucket_ids
                } or {"null"}
                part_df = part_df.filter(
                    f"bucket in ({', '.join(map(str, part_bucket_ids))})"
                )
            scans.append(part_df.drop("bucket"))
        return reduce(DataFrame.union, scans)

    def _listed(self, schema: StructType, parts: list[str]) -> DataFrame:
        """Read ``parts`` with columns in ``schema`` order. Parts are immutable, so their file listings are cached."""
        paths = tuple(f"{self.folder}/{part}" for part in parts)
        cache_key = (*paths, *schema.names)
        if cache_key not in self._scans:
            self._scans[cache_key] = self.spark.read.schema(schema).parquet(*paths)
        return self._scans[cache_key]

    def _bytes(self, parts: list[str]) -> int:
        return sum(
            files.size_in_bytes(self.spark, f"{self.folder}/{part}") for part in parts
        )


class Workspace:
    """The output folder of a deployment: one store per artefact, such as ``index`` or ``means``."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (folder or new_scratch_path(spark)).rstrip("/")

    def store(self, artefact: str) -> Store:
        return Store(self.spark, f"{self.folder}/{artefact}")

    def publish(
        self, artefact: str, rows: DataFrame, **side_tables: DataFrame
    ) -> DataFrame:
        """Commit a table named after the artefact, along with any side tables, and return it, read back from storage."""

        def replace_all(store: Store) -> None:
            store.reset()
            store.write_all({artefact: rows} | side_tables)

        return self.store(artefact).update(replace_all).read(artefact)


def _empty_table_metadata(rows: DataFrame) -> dict:
    return {"schema": rows.schema.jsonValue(), "parts": [], "patches": []}


def _patch_schema(table: dict) -> StructType:
    return StructType.fromJson(table["schema"]).add(TOMBSTONE_COLUMN, "boolean")


def _bucket_id(by: list[str], n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(*by), F.lit(n_buckets)).cast("int")


def _parse_bucket_count(part: str) -> int:
    return int(part.rpartition("-")[2])
