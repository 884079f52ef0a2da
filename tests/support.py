"""Helpers for comparing Spark results with DuckDB and with plain Python."""

import re
from collections.abc import Callable
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from reelrank.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the schema of the input table ``name``."""
    fields = [column.split() for column in SCHEMAS[name].split(",")]
    columns = [
        pa.array([row[index] for row in rows], _ARROW_TYPES[dtype])
        for index, (_, dtype) in enumerate(fields)
    ]
    return pa.table(columns, names=[field for field, _ in fields])


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every input table to ``data_dir`` as Parquet and return its path. Unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def run_sql(data_dir: str, sql: str, **views: DataFrame | pa.Table) -> pa.Table:
    """Run a DuckDB query over the tables in ``data_dir`` and any results passed as named views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        for name, table in views.items():
            connection.register(name, as_arrow(table))
        return connection.sql(sql).to_arrow_table()


def fetch_sql_row(data_dir: str, sql: str, **views: DataFrame | pa.Table) -> tuple:
    (row,) = collect_tuples(run_sql(data_dir, sql, **views))
    return row


def collect_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in as_arrow(table).columns)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing doubles to about nine digits."""
    actual, expected = as_arrow(actual), as_arrow(expected)
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def _assert_same_values(actual: pa.Array, expected: pa.Array, name: str) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name} differs in its nulls"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"{name} differs in its lengths"
        _assert_same_values(actual.flatten(), expected.flatten(), name)
        return
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.fill_null(0),
            expected.fill_null(0),
            rtol=1e-9,
            atol=1e-11,
            err_msg=name,
        )
    else:
        assert actual.equals(expected), f"{name} differs"


class SimulatedJobKill(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(
    owner: type, method: str, when: Callable[..., bool] = lambda *args, **kwargs: True
):
    """Inject a failure into the first call of ``method`` that satisfies ``when``, and expect the enclosed job to raise it."""
    original_method = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if when(*args, **kwargs):
            raise SimulatedJobKill("stopped on purpose")
        return original_method(*args, **kwargs)

    with patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


@contextmanager
def setting(spark: SparkSession, name: str, value: str):
    """Override a Spark session config value for the enclosed block."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def explain_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def assert_no_cartesian_product(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin", plan
    ), "the job pairs all rows with all rows"


def forbid_cartesian_products():
    """Return a context manager that checks the plan for Cartesian products before every Parquet write, including intermediates."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        assert_no_cartesian_product(writer._df)
        original_write(writer, *args, **kwargs)

    return patch.object(DataFrameWriter, "parquet", check_and_write)
