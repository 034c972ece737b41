"""Select the top N rows per key without shuffling all of a key's rows to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key according to `order_by`, numbered from 1 in `rank_col`.

    Spark optimises a filter applied directly to a row number, so each map task emits at most `limit` rows
    per key. This applies to limits up to `spark.sql.optimizer.windowGroupLimitThreshold`, 1000 by default.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to `order_by`. `dropDuplicates` keeps an arbitrary one."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")
