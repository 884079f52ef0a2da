"""Tests for store commits, upserts and scratch storage."""

import time
from pathlib import Path
from unittest.mock import Mock

import pytest

from reelrank.session import run_concurrently
from reelrank.sources import files
from reelrank.sources import store as stores
from reelrank.sources.scratch import (
    SHUFFLE_CLEANUP_KEY,
    materialize,
    get_checkpoint_dir,
    short_lived_results,
)
from reelrank.sources.store import NotBuiltError, Store, Workspace
from tests.support import explain_plan, collect_tuples


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path))


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.sql(
        f"select * from values {', '.join(map(str, pairs))} as t(key, value)"
    ).coalesce(1)


def read_sorted_rows(store, name="t"):
    return sorted(collect_tuples(store.read(name)))


def test_readers_see_only_committed_writes(workspace, rows):
    writer = workspace.store("a")
    writer.write("t", rows((1, "old")))
    with pytest.raises(NotBuiltError, match="never built"):
        workspace.store("a").read("t")
    writer.commit()
    reader = workspace.store("a")
    writer.write("t", rows((1, "new")))
    assert read_sorted_rows(workspace.store("a")) == [(1, "old")]
    writer.commit()
    assert read_sorted_rows(workspace.store("a")) == [(1, "new")]
    assert read_sorted_rows(reader) == [(1, "old")]


def test_conflicting_commit_fails(workspace):
    first_writer = workspace.store("a")
    second_writer = workspace.store("a")
    first_writer.commit(by="first")
    with pytest.raises(FileExistsError):
        second_writer.commit(by="second")
    assert workspace.store("a").notes == {"by": "first"}


def test_store_loads_latest_commit(spark, tmp_path):
    for count in range(1, 20):
        Store(spark, str(tmp_path)).commit(count=count)
        assert Store(spark, str(tmp_path)).notes["count"] == count


def test_upsert_replaces_and_deletes_all_rows_for_key(workspace, rows):
    store = workspace.store("a")
    original_files = set(
        store.write("t", rows((1, "a"), (1, "b"), (2, "c"), (3, "d"))).inputFiles()
    )
    store.upsert("t", rows((1, "e"), (4, "f")), ["key"], remove=rows((2, "")))
    assert read_sorted_rows(store) == [(1, "e"), (3, "d"), (4, "f")]
    assert original_files <= set(store.read("t").inputFiles())
    store.upsert("t", rows((2, "g")), ["key"], remove=rows((4, "")))
    store.append("t", rows((4, "h")))
    store.commit()
    assert read_sorted_rows(workspace.store("a")) == [
        (1, "e"),
        (2, "g"),
        (3, "d"),
        (4, "h"),
    ]


def test_small_upserts_do_not_rewrite_large_table(spark, workspace):
    def make_range_df(start, end, factor):
        return spark.range(start, end, numPartitions=1).selectExpr(
            "id as key", f"id * {factor} as value"
        )

    store = workspace.store("a")
    original_files = set(store.write("t", make_range_df(0, 5000, 1)).inputFiles())
    store.upsert("t", make_range_df(0, 4, 2), ["key"], remove=make_range_df(10, 12, 0))
    store.upsert("t", make_range_df(2, 11, 3), ["key"])
    factors = dict.fromkeys(range(2), 2) | dict.fromkeys(range(2, 11), 3)
    assert read_sorted_rows(store) == [
        (key, key * factors.get(key, 1)) for key in range(5000) if key != 11
    ]
    assert original_files <= set(store.read("t").inputFiles())


def test_update_retries_on_conflict_and_preserves_concurrent_commit(workspace):
    def increment_total(store):
        if not store.version:
            workspace.store("a").commit(total=10)
        store.notes["total"] = store.notes.get("total", 0) + 1

    assert workspace.store("a").update(increment_total).notes == {"total": 11}


def test_compaction_bounds_directory_count_over_many_batches(
    spark, workspace, rows, monkeypatch
):
    monkeypatch.setattr(stores, "MAX_PARTS", 3)
    store = workspace.store("a")
    store.write(
        "t",
        spark.range(20_000, numPartitions=1).selectExpr(
            "int(id) as key", "-1 as value"
        ),
    )
    for batch_id in range(14):
        store.append("log", rows((batch_id, batch_id)))
        store.upsert(
            "t",
            rows((batch_id % 5, batch_id)),
            ["key"],
            remove=rows((100 + batch_id, 0)),
        )
        dir_counts = [
            len({Path(file).parent for file in store.read(name).inputFiles()})
            for name in ("log", "t")
        ]
        assert dir_counts[0] <= 3 and dir_counts[1] <= 1 + stores.MAX_PATCHES
    assert read_sorted_rows(store, "log") == [
        (batch_id, batch_id) for batch_id in range(14)
    ]
    latest_by_key = {batch_id % 5: batch_id for batch_id in range(14)}
    assert read_sorted_rows(store) == [
        (key, latest_by_key.get(key, -1))
        for key in range(20_000)
        if not 100 <= key < 114
    ]


def test_small_batch_reads_only_matching_buckets(spark, workspace, rows, monkeypatch):
    monkeypatch.setattr(stores, "BUCKET_BYTES", 4000)
    store = workspace.store("a")
    batch_df = rows((7, 1), (12_345, 1))
    store.write("t", spark.range(20_000).selectExpr("int(id) as key", "0 as value"))
    store.bucket("t", ["key"])
    store.upsert("t", rows((7, 1)), ["key"])
    candidate_rows = collect_tuples(store.read("t", around=batch_df))
    assert {(7, 1), (12_345, 0)} <= set(candidate_rows) and len(
        candidate_rows
    ) < 20_000 / 8
    assert store.read("t").count() == 20_000


def test_directory_fingerprint_changes_only_when_files_change(spark, tmp_path):
    fingerprints = [files.stamp(spark, str(tmp_path))]
    (tmp_path / "day=1").mkdir()
    for content in ("a", "bb"):
        (tmp_path / "day=1" / "part").write_text(content)
        fingerprints += [files.stamp(spark, str(tmp_path)) for _ in range(2)]
    assert len(set(fingerprints)) == 3


def test_publishing_cross_join_fails_plan_check(spark, workspace):
    with pytest.raises(AssertionError, match="all rows with all rows"):
        workspace.publish(
            "pairs", spark.range(3).crossJoin(spark.range(3).toDF("other"))
        )


def test_linked_table_is_a_snapshot(workspace, rows):
    source = workspace.store("source")
    snapshot = workspace.store("copy")
    source.write("t", rows((1, "a"), (2, "b")))
    source.upsert("t", rows((2, "c")), ["key"])
    snapshot.link(source)
    snapshot.commit()
    source.upsert("t", rows((1, "d")), ["key"])
    assert read_sorted_rows(workspace.store("copy")) == [(1, "a"), (2, "c")]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert file.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


def test_short_lived_results_deletes_only_results_created_in_scope(spark):
    retained_df = materialize(spark.range(3))
    with short_lived_results(spark):
        (temp_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(1, numPartitions=1))
        )
        file = Path.from_uri(temp_df.inputFiles()[0])
        assert file.exists()
    assert not file.exists()
    assert retained_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


def test_append_to_bucketed_table_accepts_different_column_order(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(stores, "BUCKET_BYTES", 500)
    store = workspace.store("reordered")
    store.write(
        "rows",
        spark.range(0, 2, numPartitions=1).selectExpr("id", "array(id) as items"),
    )
    store.bucket("rows", ["id"])
    store.append("rows", spark.range(2, 3).selectExpr("array(id) as items", "id"))
    assert sorted(collect_tuples(store.read("rows"))) == [(0, [0]), (1, [1]), (2, [2])]


def test_long_repeated_sequences_compress_well(spark, workspace):
    hits_df = spark.range(0, 10, numPartitions=1).selectExpr(
        "id", "explode(sequence(1, 1000)) as hit"
    )
    store = workspace.store("repeated")
    store.write(
        "rows", hits_df.selectExpr("concat(sha2(string(hit), 256), id) as title")
    )
    assert files.size_in_bytes(spark, store.folder) < 150_000


def test_upsert_returns_only_upserted_rows_without_join(workspace, rows):
    store = workspace.store("a")
    store.write("t", rows((1, 10), (2, 20), (3, 30)))
    upserted_df = store.upsert(
        "t", rows((2, 21), (4, 40)), ["key"], remove=rows((3, 0))
    )
    assert sorted(collect_tuples(upserted_df)) == [(2, 21), (4, 40)]
    assert "Join" not in explain_plan(upserted_df)


def test_writes_clean_up_shuffle_files_and_restore_config(spark, workspace):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    shuffled_df = spark.range(100).repartition(3, "id")
    written_dfs = run_concurrently(
        spark,
        lambda: materialize(shuffled_df),
        lambda: workspace.publish("t", shuffled_df),
    )
    deadline = time.monotonic() + 5
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - existing_files
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == original_setting
    assert [df.count() for df in written_dfs] == [100, 100]


def test_batch_spanning_all_buckets_returns_few_unmatched_rows(
    spark, workspace, rows, monkeypatch
):
    monkeypatch.setattr(stores, "BUCKET_BYTES", 4000)
    store = workspace.store("a")
    store.write(
        "t", spark.range(5000).selectExpr("int(id) as key", "0 as value").coalesce(1)
    )
    store.bucket("t", ["key"])
    store.upsert("t", rows((1, 11), (4000, 11)), ["key"], remove=rows((2, 0)))
    candidate_rows = collect_tuples(
        store.read("t", around=spark.range(200).selectExpr("id as key"))
    )
    assert sorted(row for row in candidate_rows if row[0] < 200) == [
        (0, 0),
        (1, 11),
        *((key, 0) for key in range(3, 200)),
    ]
    assert len(candidate_rows) < 250
