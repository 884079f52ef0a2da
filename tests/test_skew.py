"""Tests that skew-resistant operators match their plain Spark equivalents and distribute hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelrank.functions.scoring import hash_uniform
from reelrank.operators import skew
from reelrank.operators.skew import (
    salted_fan_out_join,
    semi_join,
    lookup_join,
    prefilter_by_keys,
    add_global_row_number,
    shuffle_within_groups,
    top_k_per_group,
)
from reelrank.sources.scratch import materialize
from tests.support import assert_same_rows, explain_plan, setting, collect_tuples

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which key 0 holds a third of the rows."""
    return spark.range(6000).selectExpr("id", "if(id % 3 = 0, 0, id % 500) as key")


def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, rows):
    items_df = spark.range(900).selectExpr("id % 300 as key", "id as item")
    joined_df = salted_fan_out_join(rows, items_df, "key", asker_id="id")
    assert_same_rows(joined_df.select("key", "id", "item"), rows.join(items_df, "key"))
    task_counts_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .filter("key = 0")
        .groupBy("task")
        .count()
    )
    assert task_counts_df.agg(F.max("count") / F.sum("count")).first()[0] < 0.4


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_matches_row_number_window(rows, k):
    order_by = [F.xxhash64("id"), F.col("id")]
    ranked_df = rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy("key").orderBy(*order_by))
    )
    assert_same_rows(
        top_k_per_group(rows, ["key"], order_by, k),
        ranked_df.filter(F.col("rank") <= k),
    )


def test_top_k_applies_partial_limit_before_shuffle(rows):
    assert "Partial" in explain_plan(
        top_k_per_group(rows, ["key"], [F.col("id")], 1000)
    )


def test_global_row_number_is_contiguous_across_range_partitions(spark, rows):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        numbered_df, row_count = add_global_row_number(rows, ["key", "id"], "number")
    assert row_count == 6000
    assert len(numbered_df.inputFiles()) > 1
    expected_row_number = (F.row_number().over(Window.orderBy("key", "id")) - 1).cast(
        "bigint"
    )
    assert_same_rows(numbered_df, rows.withColumn("number", expected_row_number))


def test_slicing_large_group_preserves_order(rows):
    sort_key = hash_uniform(1, "id")
    key_window = Window.partitionBy("key")
    position = F.row_number().over(key_window.orderBy(sort_key, "id")).cast("bigint")
    expected_df = rows.withColumns(
        {"place": position, "group_size": F.count("*").over(key_window)}
    )
    assert_same_rows(
        shuffle_within_groups(rows, "key", sort_key, "id", rows_per_slice=100),
        expected_df,
    )


@pytest.mark.parametrize(
    ("limit", "narrows"), [("-1", False), ("1000", True), ("10m", False)]
)
def test_lookup_and_semi_join_results_are_independent_of_broadcast_threshold(
    spark, rows, limit, narrows
):
    keys_df = spark.range(-2, 8).selectExpr("id as key")
    with setting(spark, BROADCAST_THRESHOLD_KEY, limit):
        joined_df = lookup_join(keys_df, rows, ["key"])
        assert ("LeftSemi" in explain_plan(joined_df)) == narrows
        assert_same_rows(joined_df, keys_df.join(rows, "key", "left"))
        assert_same_rows(
            semi_join(rows, keys_df, "key"), rows.filter("key < 8").select("key", "id")
        )


def max_rows_scanned(df):
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return max(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


@pytest.mark.parametrize(
    "key", ["id", "format_string('word%07d', id)"], ids=["numbers", "words"]
)
def test_small_batch_prefilter_prunes_pages_of_sorted_table(spark, key, monkeypatch):
    table_df = materialize(
        spark.range(0, 500_000, numPartitions=1).selectExpr(f"{key} as key")
    )
    batch_df = materialize(
        spark.range(7, 500_000, 250_000, 1).selectExpr(f"{key} as key")
    )
    with setting(spark, BROADCAST_THRESHOLD_KEY, "10k"), setting(
        spark, "spark.sql.adaptive.enabled", "false"
    ):
        assert (
            max_rows_scanned(prefilter_by_keys(table_df, batch_df, ["key"])) <= 50_000
        )
        assert_same_rows(prefilter_by_keys(table_df, batch_df, ["key"]), batch_df)
        monkeypatch.setattr(skew, "MAX_FILTER_KEYS", 1)
        assert (
            max_rows_scanned(prefilter_by_keys(table_df, batch_df, ["key"])) == 500_000
        )
        assert_same_rows(prefilter_by_keys(table_df, batch_df, ["key"]), batch_df)


@pytest.mark.parametrize(
    ("kind", "wanted", "other"),
    [
        ("string", ["", "it's", "a\\", "${x}", "é\n"], "x"),
        ("bigint", [-(2**63), 0, 2**63 - 1], 1),
        ("bigint", [], 1),
    ],
)
def test_scan_filter_matches_exactly_the_non_null_batch_keys(
    spark, kind, wanted, other
):
    batch_df, table_df = (
        spark.createDataFrame(zip([*keys, None]), f"key {kind}")
        for keys in (wanted, [*wanted, other])
    )
    assert collect_tuples(table_df.filter(skew.scan_filter(batch_df, "key"))) == list(
        zip(wanted)
    )
