"""Skew-resistant joins, rankings and row numbering for data dominated by a few hot keys."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.session import task_count
from reelrank.sources.scratch import materialize

# Maximum number of keys to salt, which bounds the size of the hot key broadcast. Any other key holds
# less than 1 / MAX_HOT_KEYS of the rows and is processed unsalted.
MAX_HOT_KEYS = 50_000
# Maximum number of distinct batch keys to push down as a filter into the scan of a large table.
MAX_FILTER_KEYS = 10_000


def find_hot_keys(rows: DataFrame, key: str, rows_per_salt: int) -> DataFrame:
    """Return ``(key, n_salts)`` for keys with more than ``rows_per_salt`` rows, with a broadcast hint."""
    salt_counts = rows.groupBy(key).agg(
        F.ceil(F.count("*") / rows_per_salt).alias("n_salts")
    )
    return F.broadcast(
        salt_counts.filter("n_salts > 1")
        .orderBy(F.desc("n_salts"), key)
        .limit(MAX_HOT_KEYS)
    )


def salted_fan_out_join(
    requests: DataFrame,
    lists: DataFrame,
    key: str,
    asker_id: str,
    requests_per_salt: int = 64,
    n_rows: int = 0,
) -> DataFrame:
    """Inner join each request to the list stored under its key, producing up to ``n_rows`` entries in total.

    The join multiplies rows, which AQE skew handling cannot detect from input sizes. Requests for a hot key
    are therefore salted by the ``asker_id`` column, and the key's list is replicated once per salt.
    """
    n_tasks = task_count(lists.sparkSession, n_rows)
    salted, replicated = _add_salt(
        requests, lists, key, asker_id, requests_per_salt, n_tasks
    )
    return (
        replicated.repartition(n_tasks, key, "salt")
        .join(salted, [key, "salt"])
        .drop("salt")
    )


def copartition_by_salt(
    requests: DataFrame,
    lists: DataFrame,
    key: str,
    asker_id: str,
    n_rows: int,
    requests_per_salt: int = 64,
) -> list[DataFrame]:
    """Return both sides of a ``salted_fan_out_join``, co-partitioned by ``key`` and ``salt``.

    Each ``(key, salt)`` group holds one list and a subset of its requests. Joining on these two columns needs no
    further shuffle, and neither does a later window or aggregation whose keys include them.
    """
    n_tasks = task_count(lists.sparkSession, n_rows)
    sides = _add_salt(requests, lists, key, asker_id, requests_per_salt, n_tasks)
    return [side.repartition(n_tasks, key, "salt") for side in sides]


def copartition_by_task(
    requests: DataFrame,
    lists: DataFrame,
    key: str,
    asker_id: str,
    colocation_key: str,
    n_tasks: int,
    requests_per_salt: int = 64,
) -> list[DataFrame]:
    """Like ``copartition_by_salt``, but partition by an added ``task`` column to colocate related groups.

    Groups with the same ``colocation_key`` share one task per ``requests_per_salt`` requests, so a hot value
    is still spread across tasks.
    """
    hot_keys = find_hot_keys(requests, colocation_key, requests_per_salt)
    task_offset = F.pmod(F.hash(key) + F.col("salt"), F.coalesce("n_salts", F.lit(1)))
    return [
        side.join(hot_keys, colocation_key, "left")
        .withColumn(
            "task",
            F.pmod(F.hash(colocation_key) + task_offset, F.lit(n_tasks)).cast("int"),
        )
        .drop("n_salts", colocation_key)
        .filter(F.isnotnull(key) & F.isnotnull("salt") & F.isnotnull("task"))
        .repartitionById(n_tasks, "task")
        for side in _add_salt(
            requests, lists, key, asker_id, requests_per_salt, n_tasks
        )
    ]


def repartition_if_large(rows: DataFrame, n_rows: int, *key: str) -> DataFrame:
    """Repartition by ``key`` before a join or aggregation if ``n_rows`` needs more than the default task count."""
    n_tasks = task_count(rows.sparkSession, n_rows)
    return (
        rows.repartition(n_tasks, *key)
        if n_tasks > task_count(rows.sparkSession)
        else rows
    )


def top_k_per_group(
    rows: DataFrame, group_keys: list[str], order: list[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with a 1-based ``rank``. The last sort key must be unique within a group.

    Up to its window group limit threshold, Spark limits each input partition before the shuffle. Above it,
    a salted top-k pass runs first so that no task ever sorts an entire group.
    """

    def take_top_k(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return df.withColumn("rank", rank).filter(F.col("rank") <= k)

    spark = rows.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        rows = take_top_k(
            rows, *group_keys, F.pmod(F.xxhash64(order[-1]), F.lit(task_count(spark)))
        )
    return take_top_k(rows, *group_keys)


def global_top_k(rows: DataFrame, order: list[Column], k: int) -> DataFrame:
    """Return the first ``k`` rows in ascending order with a 1-based ``rank``. Only those are ranked in a single task."""
    entry = F.struct(*order, F.struct(*rows.columns).alias("row"))
    ranked = (
        rows.orderBy(*order)
        .limit(k)
        .agg(F.sort_array(F.collect_list(entry)).alias("ranked"))
    )
    return ranked.selectExpr("posexplode(ranked.row) as (place, row)").selectExpr(
        "row.*", "place + 1 as rank"
    )


def add_global_row_number(
    rows: DataFrame, order: list[str], output_col: str
) -> tuple[DataFrame, int]:
    """Add a 0-based global row number using range partitioning. Return the numbered rows and their count."""
    partitioned = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.count("*"), F.min("_place")).collect()
    )
    starts = list(accumulate((size for _, size, _ in partition_stats), initial=0))
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for (partition_id, _, first_id), start in zip(partition_stats, starts):
        offsets[partition_id] = start - first_id
    offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[F.col("_range")]
    return (
        partitioned.withColumn(output_col, F.col("_place") + offset).drop(
            "_range", "_place"
        ),
        starts[-1],
    )


def shuffle_within_groups(
    rows: DataFrame,
    key: str,
    random_value: Column,
    tie_break: str,
    rows_per_slice: int = 20_000,
) -> DataFrame:
    """Order each key's rows by a uniform ``random_value`` between 0 and 1, adding a 1-based ``place`` and ``group_size``.

    Large groups are split into slices by ranges of the random value. Each slice is sorted independently and
    offset by the total size of the preceding slices.
    """
    sliced = (
        rows.withColumn("_draw", random_value)
        .join(find_hot_keys(rows, key, rows_per_slice), key, "left")
        .withColumn("_slice", F.floor(F.col("_draw") * F.coalesce("n_salts", F.lit(0))))
    )
    key_window = Window.partitionBy(key)
    slice_offsets = (
        sliced.filter("n_salts is not null")
        .groupBy(key, "_slice")
        .count()
        .select(
            key,
            "_slice",
            (F.sum("count").over(key_window.orderBy("_slice")) - F.col("count")).alias(
                "_before"
            ),
            F.sum("count").over(key_window).alias("_total"),
        )
    )
    slice_window = Window.partitionBy(key, "_slice")
    return sliced.join(slice_offsets, [key, "_slice"], "left").select(
        *rows.columns,
        (
            F.coalesce("_before", F.lit(0))
            + F.row_number().over(slice_window.orderBy("_draw", tie_break))
        ).alias("place"),
        F.coalesce("_total", F.count("*").over(slice_window)).alias("group_size"),
    )


def prepare_for_skew_join(table: DataFrame) -> DataFrame:
    """Prepare an aggregated table for a join with rows whose keys may be skewed.

    AQE splits a skewed join partition only if both sides come directly from a shuffle rather than
    an aggregation, so a table that is too large to broadcast is materialized first.
    """
    return table if _fits_broadcast(table) else materialize(table)


def semi_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs in ``other``. Either side may have any number of duplicate keys."""
    return rows.join(
        prepare_for_skew_join(other.select(key).distinct()), key, "left_semi"
    )


def prefilter_by_keys(table: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Filter a large stored table to the keys of a small batch, to avoid shuffling all of it in a later join.

    If its files are sorted by the first key column, the scan skips pages with no matching key. If the batch
    is too large to broadcast, or the table itself is small, the table is returned unfiltered.
    """
    keys = batch.select(key)
    if _fits_broadcast(table) or not _fits_broadcast(keys):
        return table
    return table.filter(scan_filter(keys, key[0])).join(
        F.broadcast(keys), key, "left_semi"
    )


def scan_filter(batch: DataFrame, key: str) -> Column:
    """Build a pushdown predicate that matches every non-null ``key`` in the batch.

    The predicate matches all rows if there are too many distinct keys or the key type is unsupported.
    """
    if dict(batch.dtypes)[key] not in ("int", "bigint", "string"):
        return F.lit(True)
    distinct_keys = (
        batch.select(key).dropna().distinct().limit(MAX_FILTER_KEYS + 1).collect()
    )
    return (
        isin_bulk(key, [value for (value,) in distinct_keys])
        if len(distinct_keys) <= MAX_FILTER_KEYS
        else F.lit(True)
    )


def isin_bulk(column: str, values: list[int] | list[str]) -> Column:
    """Like ``isin``, but with one call to the JVM instead of one per value."""

    def to_sql_literal(value: int | str) -> str:
        if isinstance(value, int):
            return str(value)
        return f"string(x'{value.encode().hex()}')"

    return F.expr(f"`{column}` in ({', '.join(map(to_sql_literal, values)) or 'null'})")


def lookup_join(batch: DataFrame, table: DataFrame, key: list[str]) -> DataFrame:
    """Left join a batch to a stored table, prefiltering the table because a left join cannot broadcast its left side."""
    return batch.join(prefilter_by_keys(table, batch, key), key, "left")


def ensure_min_parallelism(rows: DataFrame, key: str) -> DataFrame:
    """Repartition an input too small to provide one split per task. Use before expensive per-row work."""
    spark = rows.sparkSession
    is_small = (
        _estimate_size_bytes(rows)
        < task_count(spark) * spark._jconf.filesMaxPartitionBytes()
    )
    return rows.repartition(task_count(spark), key) if is_small else rows


def _add_salt(
    requests: DataFrame,
    lists: DataFrame,
    key: str,
    asker_id: str,
    requests_per_salt: int,
    n_tasks: int,
) -> tuple[DataFrame, DataFrame]:
    """Assign one ``salt`` to each request and replicate each list across all salts of its key."""
    hot_keys = find_hot_keys(requests, key, requests_per_salt)
    # A few salts per task distribute a key evenly; more would only replicate its list unnecessarily.
    n_salts = F.least(F.coalesce("n_salts", F.lit(1)), F.lit(4 * n_tasks))
    salted = requests.join(hot_keys, key, "left").withColumn(
        "salt", F.pmod(F.xxhash64(asker_id), n_salts)
    )
    replicated = lists.join(hot_keys, key, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.drop("n_salts"), replicated.drop("n_salts")


def _fits_broadcast(rows: DataFrame) -> bool:
    return (
        _estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
