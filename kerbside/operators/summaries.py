"""Descriptive statistics with exact quartiles, without sorting the table.

The first scan computes each column's moments and uses a quantile sketch with bounded rank error to find a narrow
bracket (interval) containing each quartile. The second scan clamps values outside the brackets to a bracket edge. This
preserves the quartiles and leaves only the few values inside the brackets to be shuffled and ranked.

Sketches are merged only within groups of tasks. Each global quartile lies between the per-group quartiles, so the
interval spanning their brackets contains it.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    least,
    lit,
    percentile_approx,
    struct,
    var_pop,
    when,
)

from kerbside.operators.frames import create_local_dataframe
from kerbside.operators.quantiles import QUARTILES, quartiles, rank_distinct_values
from kerbside.operators.sizing import merge_group

SKETCH_RANK_ERROR = 0.001
BRACKET_HALF_WIDTH = 0.003

# Minimum values per sketch for a bracket to extend at least four ranks beyond each sketch's error on both sides.
MIN_BRACKETED_VALUES = 2000

_MOMENTS_SCHEMA = "measure string, n bigint, mean double, std double, min_value double, max_value double"


def _moments_and_brackets(name: str) -> Column:
    probabilities = [
        q + sign * BRACKET_HALF_WIDTH for q in QUARTILES.values() for sign in (-1, 1)
    ]
    return struct(
        count(name).alias("n"),
        avg(name).alias("mean"),
        var_pop(name).alias("variance"),
        F.min(name).alias("min_value"),
        F.max(name).alias("max_value"),
        percentile_approx(name, probabilities, int(1 / SKETCH_RANK_ERROR)).alias(
            "edges"
        ),
    )


def _combine_moments(name: str, groups: Sequence[Row]) -> dict:
    """Merge a column's per-group moments, including its bracket `edges` if it has enough values."""
    groups = [group for group in groups if group.n]
    n = sum(group.n for group in groups)
    if not n:
        return {"measure": name, "n": 0}
    mean = math.fsum(group.n / n * group.mean for group in groups)
    sum_squares = math.fsum(
        group.n * (group.variance + (group.mean - mean) ** 2) for group in groups
    )
    edges = [
        (max if i % 2 else min)(group.edges[i] for group in groups)
        for i in range(2 * len(QUARTILES))
    ]
    return {
        "measure": name,
        "n": n,
        "mean": mean,
        "std": math.sqrt(sum_squares / (n - 1)) if n > 1 else None,
        "min_value": min(group.min_value for group in groups),
        "max_value": max(group.max_value for group in groups),
        "edges": edges if n >= MIN_BRACKETED_VALUES * len(groups) else None,
    }


def _clamp_to_brackets(value: Column, edges: Sequence[float]) -> Column:
    """Clamp values outside the brackets to the preceding bracket's upper bound, or the first bracket's lower bound."""
    clamped = when(value < edges[0], edges[0])
    for low, high in reversed(list(zip(edges[::2], edges[1::2], strict=True))):
        clamped = clamped.when(value >= low, least(value, lit(high)))
    return clamped


def describe_columns(df: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each column.

    All columns must be doubles. Returns one row per column, with the column name in `measure`.
    """
    aggregates = [_moments_and_brackets(name).alias(name) for name in df.columns]
    # Collects at most MAX_MERGE_GROUPS rows to the driver.
    groups = (
        df.select("*", merge_group(df))
        .groupBy("merge_group")
        .agg(*aggregates)
        .collect()
    )
    column_stats = [
        _combine_moments(name, [group[name] for group in groups]) for name in df.columns
    ]
    edges = {
        stats["measure"]: stats["edges"] for stats in column_stats if stats.get("edges")
    }
    clamped = df.withColumns(
        {name: _clamp_to_brackets(col(name), edges[name]) for name in edges}
    )
    ranked = rank_distinct_values(
        clamped.unpivot([], df.columns, "measure", "value"), ["measure"], "value"
    )
    moments = create_local_dataframe(df.sparkSession, column_stats, _MOMENTS_SCHEMA)
    summary = moments.join(
        ranked.groupBy("measure").agg(*quartiles("value")), "measure", "left"
    )
    return summary.select(
        "measure", "n", "mean", "std", "min_value", *QUARTILES, "max_value"
    )
