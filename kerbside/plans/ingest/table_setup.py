"""Create tables from their declared schemas and audit the stored data against them.

Parquet does not enforce key or length constraints, so they are stored as column metadata in the files
and `audit_tables` counts the rows that violate them.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, isnull, length, lit
from pyspark.sql.types import StructType

from kerbside.functions.amounts import total
from kerbside.operators.frames import (
    explode_variants,
    create_local_dataframe,
    union_by_name,
)
from kerbside.plans.ingest.loading import derived_fields
from kerbside.schemas import (
    DUPLICATE_LOG,
    FEEDS,
    KIND_TYPES,
    VALIDATED_TABLES,
    Field,
    Table,
)
from kerbside.session import run_concurrently
from kerbside.sources.warehouse import Snapshot, Transaction, Warehouse


class SchemaMismatch(ValueError):
    """A declared column is missing or has the wrong type, or a column is neither declared nor derived at load time."""


def validate_schema(table: Table, schema: StructType) -> None:
    actual_types = {field.name: field.dataType.simpleString() for field in schema}
    errors = [
        f"{field.name} should be {field.data_type.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in table.fields
        if actual_types.get(field.name) != field.data_type.simpleString()
    ]
    allowed_columns = {field.name for field in (*table.fields, *derived_fields(table))}
    errors += [
        f"{name} is not declared"
        for name in actual_types
        if name not in allowed_columns
    ]
    if errors:
        raise SchemaMismatch(f"{table.name}: {'; '.join(errors)}")


def _get_constraints(table: Table, field: Field) -> dict:
    constraints = {"required": field.required, "is_key": field.name == table.key}
    return {**constraints, "length": field.length} if field.length else constraints


def _populate_table(tables: Transaction, table: Table, rows: DataFrame) -> None:
    columns = [
        col(field.name).alias(field.name, metadata=_get_constraints(table, field))
        for field in table.fields
    ]
    # Range-partition by event time so time filters can skip files. Adding the key avoids skew on equal timestamps.
    sort_columns = [table.event_time, table.key] if table.event_time else [table.key]
    tables.replace(table.name, rows.orderBy(*sort_columns).select(*columns))


def no_rows(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema."""
    return create_local_dataframe(spark, [], table.schema.toDDL())


def create_tables(
    warehouse: Warehouse, initial_data: Mapping[Table, DataFrame]
) -> None:
    """Drop and recreate the validated tables from `initial_data`, leaving the duplicate log and staging tables empty.

    All data derived from the old tables is also dropped. Any SchemaMismatch is raised before writing.
    """
    for table, rows in initial_data.items():
        validate_schema(table, rows.schema)
    with warehouse.transaction() as tables:
        tables.drop_all()
        tables.create(DUPLICATE_LOG.name, DUPLICATE_LOG.schema)
        for feed in FEEDS:
            tables.create(feed.staging_name, feed.staging_schema)
        run_concurrently(
            warehouse.spark,
            *(
                partial(_populate_table, tables, table, rows)
                for table, rows in initial_data.items()
            ),
        )


def _audit_table(tables: Snapshot, table: Table) -> DataFrame:
    rows = tables.spark.read.parquet(*tables.folders(table.name), mergeSchema=True)
    validate_schema(table, rows.schema)
    fields = {field.name: field for field in table.fields}
    kind_by_type = {data_type: kind for kind, data_type in KIND_TYPES.items()}

    violations = {f"null_{name}": isnull(name) for name in fields}
    violations |= {
        f"length_{name}": length(name) != field.length
        for name, field in fields.items()
        if field.length
    }
    counts = rows.agg(
        count("*").alias("n_rows"),
        count_distinct(table.key).alias("n_keys"),
        *(
            total(is_violated.cast("int")).alias(name)
            for name, is_violated in violations.items()
        ),
    )
    zero = lit(0).cast("bigint")
    column_audits = [
        {
            "column_name": lit(column.name),
            "column_no": lit(column_no),
            "kind": lit(kind_by_type[column.dataType]),
            "required": lit(field.required),
            "is_key": lit(field.name == table.key),
            "required_length": lit(field.length).cast("int"),
            "n_rows": "n_rows",
            "n_null": f"null_{field.name}",
            "n_wrong_length": f"length_{field.name}" if field.length else zero,
            "n_repeated": (
                col("n_rows") - col("n_keys") if field.name == table.key else zero
            ),
        }
        for column_no, column in enumerate(rows.schema, start=1)
        if (field := fields.get(column.name))
    ]
    return explode_variants(
        counts, [lit(table.name).alias("table_name")], *column_audits
    )


def audit_tables(tables: Snapshot) -> DataFrame:
    """Return one row per declared column with its stored position and type, constraints and violation counts.

    Raises SchemaMismatch if the files have a missing column, a type mismatch or an undeclared column.
    """
    return union_by_name(
        *run_concurrently(
            tables.spark,
            *(partial(_audit_table, tables, table) for table in VALIDATED_TABLES),
        )
    )
