"""Helpers for building DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def explode_variants(
    df: DataFrame,
    keep_cols: Iterable[Column | str],
    *variants: Mapping[str, Column | str]
) -> DataFrame:
    """Emit one row per input row and variant in a single scan. All variants must define the same columns."""
    structs = [
        struct(*(as_column(value).alias(name) for name, value in variant.items()))
        for variant in variants
    ]
    return df.select(*keep_cols, inline(array(*structs)))


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns without letting downstream filters re-evaluate them.

    With `withColumns`, predicate pushdown would copy the expressions into those filters. A generator prevents that.
    """
    return explode_variants(df, ["*"], columns)


def scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate of `df` as a scalar subquery that can be used in any DataFrame."""
    return df.select(aggregate).scalar()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so that it needs no tasks and survives executor loss."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )
