"""Helpers for adding result columns to a DataFrame with an arbitrary schema.

While an operator runs, the input columns are nested in a single `row` struct to avoid name collisions with its
intermediate columns. In the output, a new column replaces any input column with the same name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from kerbside.operators.sizing import fits_broadcast


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a `row` struct and add the derived `columns` alongside it."""
    return df.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items())
    )


def unwrap_rows(wrapped: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the `row` struct and append `columns`, replacing any fields with the same name."""
    original_cols = {
        name.lower(): col("row")[name].alias(name)
        for name in wrapped.schema["row"].dataType.names
    }
    return wrapped.select(
        *(
            original_cols | {name: value.alias(name) for name, value in columns.items()}
        ).values()
    )


def document_key() -> Column:
    """Build a join key that distinguishes documents with null or duplicate ids. Rows with equal id and text share it."""
    return struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"))


def join_by_document_key(documents: DataFrame, annotations: DataFrame) -> DataFrame:
    """Wrap each document as `row` and left join the materialised `annotations` whose `key` matches its `document_key`.

    The annotations are broadcast if their measured size allows it. Otherwise both sides are reshuffled, which lets
    adaptive query execution split skewed keys.
    """
    lookup = broadcast(annotations) if fits_broadcast(annotations) else annotations
    return wrap_rows(documents, key=document_key()).join(lookup, "key", "left")
