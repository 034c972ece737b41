"""Helpers for comparing DataFrames with DuckDB results by column names, types and rows, ignoring row order."""

import json
import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf

from kerbside.catalogue import PACKAGES, get_package_queries
from kerbside.session import session_settings
from tests.building import START

_JSON_COLUMNS = ("response", "body")


def get_reference_sql() -> dict[str, str]:
    """Return the reference SQL by query name, skipping queries that have none."""
    return {
        name: statement
        for package in PACKAGES
        if find_spec(f"{package}.sql")
        for name in get_package_queries(package)
        if (statement := getattr(import_module(f"{package}.sql"), name.upper(), None))
    }


def run_sql(statement: str, folder: str | Path, **dataframes: DataFrame) -> pa.Table:
    """Run SQL in DuckDB over the Parquet tables in `folder` and any `dataframes`, each registered by name."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for file in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        for name, df in dataframes.items():
            connection.register(name, df.toArrow())
        return connection.sql(statement).to_arrow_table()


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _normalise_rows(table: pa.Table) -> list[dict]:
    """Return sorted rows, with timestamps cast to integers and JSON columns parsed."""
    sort_columns = [
        name
        for name, dtype in _column_types(table)
        if not pa.types.is_floating(dtype) and name not in _JSON_COLUMNS
    ]
    schema = pa.schema(
        [
            (name, pa.int64() if pa.types.is_timestamp(dtype) else dtype)
            for name, dtype in _column_types(table)
        ]
    )
    rows = (
        table.cast(schema)
        .sort_by([(name, "ascending") for name in sort_columns])
        .to_pylist()
    )
    return [
        row | {name: json.loads(row[name]) for name in _JSON_COLUMNS if name in row}
        for row in rows
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and all(
            _values_match(left[key], right[key]) for key in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-7)
    return left == right


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} instead of {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        _normalise_rows(actual), _normalise_rows(expected), strict=True
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}\nexpected {expected_row}"


def assert_same_rows(actual_df: DataFrame, expected_df: DataFrame) -> None:
    assert_same_table(actual_df.toArrow(), expected_df.toArrow())


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls last."""
    table = df.select(*columns or df.columns).toArrow()
    sorted_table = table.sort_by([(name, "ascending") for name in table.schema.names])
    return [tuple(row.values()) for row in sorted_table.to_pylist()]


def plain(df: DataFrame, columns: str = "") -> list[tuple]:
    """Collect sorted rows with timestamps as hours after `START`, dates as MM-DD, three decimals and unpadded IDs."""

    def simplify_value(value):
        if isinstance(value, datetime):
            value = (value - START) / timedelta(hours=1)
        if isinstance(value, date):
            return f"{value:%m-%d}"
        if isinstance(value, float | Decimal):
            return round(float(value), 3)
        return value.rstrip("_") if isinstance(value, str) else value

    return [
        tuple(map(simplify_value, row))
        for row in collect_sorted_rows(df, *columns.split())
    ]


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and count the rows output by its Parquet scans after data skipping."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        query_df = df.select("*")
        query_df.collect()
    leaves = query_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return the same rows and an accumulator that is incremented whenever any job reads one of them."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_row() -> bool:
        counter.add(1)
        return True

    return (
        df.filter(udf(count_row, "boolean", useArrow=False).asNondeterministic()()),
        counter,
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain("formatted")`."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
