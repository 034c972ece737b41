"""Exact ranks and quantiles over groups of any size.

Spark's `percentile` buffers a group's distinct values in one task's memory. This module counts rows per value,
ranks the values using a `Timeline`, and computes quantiles as ordinary aggregates over the ranks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, sqrt, try_divide, when

from kerbside.operators.sizing import materialise_if_large
from kerbside.operators.timeline import Timeline, partition_sum, cumulative_sum

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def rank_distinct_values(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *aggregates: Column,
    weight: str | None = None
) -> DataFrame:
    """Return one row per group and distinct value, with rank counts and any extra `aggregates` over its rows.

    `n_at` is the value's row count, `n_through` the cumulative count up to and including it, and `n_total` the
    group's total count; `value_total` is the sum of the group's values. Nulls get their own row but are excluded
    from `n_through` and `n_total`. If `weight` is given, that column is used as a frequency weight.
    """
    n_at = F.sum(weight) if weight else count("*")
    value_counts = materialise_if_large(
        df.groupBy(*keys, value_col).agg(n_at.alias("n_at"), *aggregates)
    )
    n_non_null = when(col(value_col).isNotNull(), col("n_at")).otherwise(0)
    return Timeline(value_counts, keys, [value_col]).scan(
        value_counts,
        n_through=cumulative_sum(n_non_null),
        n_total=partition_sum(n_non_null),
        value_total=partition_sum(col(value_col).cast("double") * col("n_at")),
    )


def quantile(value_col: str, q: float) -> Column:
    """Aggregate `rank_distinct_values` output into the linearly interpolated value at position q * (n - 1)."""
    position = (col("n_total") - 1) * q
    lower = F.min(when(col("n_through") > floor(position), col(value_col)))
    upper = F.min(when(col("n_through") > ceil(position), col(value_col)))
    return lower + (upper - lower) * F.max(position - floor(position))


def quartiles(value_col: str) -> list[Column]:
    """Aggregate `rank_distinct_values` output into `p25`, `p50` and `p75`."""
    return [quantile(value_col, q).alias(name) for name, q in QUARTILES.items()]


def mean_value() -> Column:
    """Aggregate `rank_distinct_values` output into the mean (null if there are no values)."""
    return F.max(try_divide("value_total", "n_total"))


def sample_stddev(value_col: str) -> Column:
    """Aggregate `rank_distinct_values` output into the sample standard deviation (null for fewer than two values)."""
    sum_squares = F.sum(
        col("n_at") * F.pow(col(value_col) - try_divide("value_total", "n_total"), 2)
    )
    return sqrt(try_divide(sum_squares, F.max("n_total") - 1))


def centred_rank() -> Column:
    """For a `rank_distinct_values` row, return the average rank of its ties minus the group's mean rank."""
    return col("n_through") - (col("n_at") + col("n_total")) / 2
