"""Learn data quality expectations from the stored history and validate deliveries against them.

Most expectations apply to the mean of a measure over one delivery:

- `missing`: the share of a column's values that are null;
- `unreadable`: the share that cannot be parsed as the column's type;
- `out_of_range`: the share outside the range covering 99% of the history (a range of lengths for text columns);
- `mean`: the winsorised mean, with values clipped to that range.

The history is grouped into daily batches, as it would have been delivered. This gives each measure's row-level and
day-to-day variance, which set the tolerance for a delivery of a given size. A measure with zero variance is
a `rule` and allows no deviation; any other is a `statistic`. Only daily aggregates are shuffled, never raw rows.

`row_count` is checked as a ratio to the baseline count for its weekday. Both the baseline and its spread are medians
weighted by daily row count, so low-volume days during a ramp-up affect neither.
"""

import math
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    log,
    percentile,
    percentile_approx,
    posexplode,
    sqrt,
    struct,
    when,
)

from kerbside.functions.decimals import to_double
from kerbside.functions.parsing import parse_field, zero_as_null
from kerbside.functions.times import MINUTE, micros_between, utc_date
from kerbside.operators.frames import with_columns_no_pushdown, union_by_name
from kerbside.operators.sizing import merge_group
from kerbside.plans.ingest.validation import is_data_row
from kerbside.schemas import Feed
from kerbside.session import map_concurrently
from kerbside.sources.scratch import materialise

RANGE_QUANTILES = (0.005, 0.995)
RANGE_RANK_ERROR = 0.001
DEFAULT_DEVIATIONS = 4.0

# Fleets grow and deliveries contain duplicates, so a row count within this factor of the baseline always passes.
MIN_VOLUME_FACTOR = 2

_MAD_SCALE_FACTOR = 1.4826
_DURATION = "duration_minutes"
_EXPECTATION_KEY = ["feed", "column_name", "expectation"]

Ranges = Mapping[str, tuple[float, float]]


def _numeric_measures(feed: Feed) -> dict[str, Column]:
    """Return the range-checked measures of a typed row: text lengths, decimal values and duration."""
    measures = {_DURATION: micros_between(*feed.times) / MINUTE}
    for field in feed.table.fields:
        if field.kind == "text":
            measures[field.name] = length(field.name).cast("double")
        elif field.kind == "decimal":
            measures[field.name] = to_double(field.name)
    return measures


def _extract_measures(typed_rows: DataFrame, feed: Feed) -> DataFrame:
    """Convert typed rows to their `_numeric_measures`, with flags for missing and unparseable values."""
    fields = feed.table.fields
    unreadable_flags = {
        f"{name}_unreadable": col(f"{name}_given") & isnull(name)
        for name in feed.columns
    }
    zeros_as_null = {
        field.name: zero_as_null(col(field.name))
        for field in fields
        if field.zero_is_missing
    }
    missing_flags = {
        f"{name}_missing": isnull(name) & ~col(f"{name}_unreadable")
        for name in feed.columns
    }
    return (
        typed_rows.withColumns(_numeric_measures(feed) | unreadable_flags)
        .withColumns(zeros_as_null)
        .withColumns(missing_flags)
    )


def _given(feed: Feed) -> dict[str, Column]:
    return {f"{name}_given": isnotnull(name) for name in feed.columns}


def _extract_stored_measures(df: DataFrame, feed: Feed) -> DataFrame:
    return _extract_measures(
        df.withColumns({**_given(feed), "batch_date": utc_date(feed.times[1])}), feed
    )


def _extract_staged_measures(df: DataFrame, feed: Feed) -> DataFrame:
    parsed = struct(
        *(parse_field(field).alias(field.name) for field in feed.table.fields)
    )
    data_rows = with_columns_no_pushdown(
        df.filter(is_data_row(feed)), parsed=parsed
    ).withColumns(_given(feed))
    return _extract_measures(
        data_rows.select("batch_date", "parsed.*", *_given(feed)), feed
    )


def _compute_value_ranges(measures: DataFrame, feed: Feed) -> Ranges:
    """Merge quantile sketches within each group of tasks and return the ranges that span all groups."""
    accuracy = int(1 / RANGE_RANK_ERROR)
    groups = measures.select(*_numeric_measures(feed), merge_group(measures)).groupBy(
        "merge_group"
    )
    quantiles = groups.agg(
        *(
            percentile_approx(name, RANGE_QUANTILES, accuracy).alias(name)
            for name in _numeric_measures(feed)
        )
    )
    bounds = quantiles.agg(
        *(
            array(F.min(col(name)[0]), F.max(col(name)[1])).alias(name)
            for name in _numeric_measures(feed)
        )
    )
    return {
        name: (low, high)
        for name, (low, high) in bounds.first().asDict().items()
        if low is not None
    }


def _metric_expressions(feed: Feed, ranges: Ranges) -> Iterator[str]:
    """Yield one SQL aggregate per expectation, with the sample size `n`, mean (`observed`) and `variance`."""

    def metric_sql(
        column: str, expectation: str, n: str, mean: str, variance: str
    ) -> str:
        low, high = ranges.get(column, ("NULL", "NULL"))
        return f"""struct('{column}' AS column_name, '{expectation}' AS expectation,
            double({low}) AS range_low, double({high}) AS range_high,
            bigint({n}) AS n, double({mean}) AS observed, double({variance}) AS variance)"""

    def share_sql(
        column: str, expectation: str, condition: str, n: str = "count(*)"
    ) -> str:
        mean = f"try_divide(count_if({condition}), {n})"
        return metric_sql(column, expectation, n, mean, f"{mean} * (1 - {mean})")

    yield metric_sql(feed.key, "row_count", "1", "count(*)", "0")
    for field in feed.table.fields:
        yield share_sql(field.name, "missing", f"{field.name}_missing")
        if field.kind != "text":
            yield share_sql(field.name, "unreadable", f"{field.name}_unreadable")
    for name, (low, high) in ranges.items():
        yield share_sql(
            name,
            "out_of_range",
            f"{name} < {low}D OR {name} > {high}D",
            f"count({name})",
        )
        if low < high:
            clipped = f"CASE WHEN {name} < {low}D THEN {low}D WHEN {name} > {high}D THEN {high}D ELSE {name} END"
            yield metric_sql(
                name, "mean", f"count({name})", f"avg({clipped})", f"var_pop({clipped})"
            )


def _compute_daily_metrics(
    measures: DataFrame, feed: Feed, ranges: Ranges
) -> DataFrame:
    """Aggregate the measures to one row per day and expectation."""
    daily_metrics = measures.groupBy("batch_date").agg(
        expr(f"array({', '.join(_metric_expressions(feed, ranges))})").alias("measures")
    )
    return daily_metrics.select(
        lit(feed.name).alias("feed"), "batch_date", inline("measures")
    ).filter(col("n") > 0)


def _estimate_volume_baselines(daily_counts: DataFrame) -> DataFrame:
    """Estimate the `expected` row count and its log-scale `day_variance` for each feed and weekday."""

    def weighted_median(value: Column) -> Column:
        return percentile(value, 0.5, col("observed").cast("bigint"))

    log_count = log("observed")
    weekday = F.weekday("batch_date")
    # The window input is small: one row per feed and day.
    with_baseline = daily_counts.withColumn(
        "usual", weighted_median(log_count).over(Window.partitionBy("feed", weekday))
    )
    by_weekday = (
        coalesce(F.max(when(weekday == i, col("usual"))), weighted_median(log_count))
        for i in range(7)
    )
    baselines = with_baseline.groupBy(*_EXPECTATION_KEY).agg(
        array(*map(exp, by_weekday)).alias("counts"),
        F.pow(
            _MAD_SCALE_FACTOR * weighted_median(F.abs(log_count - col("usual"))), 2
        ).alias("day_variance"),
    )
    return baselines.select(
        *_EXPECTATION_KEY,
        "day_variance",
        posexplode("counts").alias("weekday", "expected"),
    )


def _check_row_counts(
    staged: Mapping[Feed, DataFrame], suite: DataFrame, deviations: float
) -> DataFrame:
    """Return the data row count and its bounds for every delivery, including those with no data rows."""
    counts = [
        df.groupBy(lit(feed.name).alias("feed"), "batch_date").agg(
            count_if(is_data_row(feed)).alias("observed")
        )
        for feed, df in staged.items()
    ]
    expected = col("expected")
    tolerance = greatest(
        deviations * sqrt(col("day_variance") + 1 / expected),
        lit(math.log(MIN_VOLUME_FACTOR)),
    )
    joined = (
        union_by_name(*counts)
        .withColumn("weekday", F.weekday("batch_date"))
        .join(suite, ["feed", "weekday"])
    )
    return joined.withColumns(
        {
            "lower_bound": expected / exp(tolerance),
            "upper_bound": expected * exp(tolerance),
        }
    )


def learn_expectation_suite(stored: Mapping[Feed, DataFrame]) -> DataFrame:
    """Learn the `expected` value and its row-level and day-to-day variance for each feed, column and expectation.

    `row_count` has one row per `weekday`.
    """

    def profile_feed(feed: Feed) -> DataFrame:
        measures = _extract_stored_measures(stored[feed], feed)
        return _compute_daily_metrics(
            measures, feed, _compute_value_ranges(measures, feed)
        )

    def weighted_mean(value: Column) -> Column:
        return F.sum(col("n") * value) / F.sum("n")

    spark = next(iter(stored.values())).sparkSession
    observed = col("observed")
    expected = weighted_mean(observed)
    row_variance = weighted_mean(col("variance"))
    sampling_variance = row_variance * (count("*") - 1) / F.sum("n")
    day_variance = greatest(
        weighted_mean(observed * observed) - expected * expected - sampling_variance,
        lit(0.0),
    )
    daily_metrics = materialise(
        union_by_name(*map_concurrently(spark, profile_feed, stored).values())
    )
    is_volume = col("expectation") == "row_count"
    means = (
        daily_metrics.filter(~is_volume)
        .groupBy(*_EXPECTATION_KEY, "range_low", "range_high")
        .agg(
            expected.alias("expected"),
            row_variance.alias("row_variance"),
            day_variance.alias("day_variance"),
        )
    )
    return union_by_name(
        means, _estimate_volume_baselines(daily_metrics.filter(is_volume))
    )


def check_deliveries(
    staged: Mapping[Feed, DataFrame],
    suite: DataFrame,
    deviations: float = DEFAULT_DEVIATIONS,
) -> DataFrame:
    """Validate each delivery's data rows against the suite, with a tolerance of `deviations` standard deviations."""
    # Safe to collect: at most one row per declared column.
    learned_ranges = suite.filter(col("expectation") == "out_of_range").collect()

    def compute_feed_metrics(feed: Feed) -> DataFrame:
        ranges = {
            row.column_name: (row.range_low, row.range_high)
            for row in learned_ranges
            if row.feed == feed.name
        }
        return _compute_daily_metrics(
            _extract_staged_measures(staged[feed], feed), feed, ranges
        )

    n = col("n")
    row_variance = col("row_variance")
    # Counts of rare errors have a longer tail than a normal distribution, so apply a Cornish-Fisher correction.
    skewness_correction = when(
        (col("expectation") != "mean") & (row_variance > 0),
        (deviations**2 - 1) / (6 * n),
    ).otherwise(0)
    tolerance = (
        deviations * sqrt(row_variance / n + col("day_variance")) + skewness_correction
    )
    joined = union_by_name(*map(compute_feed_metrics, staged)).join(
        suite.drop("range_low", "range_high"), _EXPECTATION_KEY
    )
    bounds = {
        "lower_bound": col("expected") - tolerance,
        "upper_bound": col("expected") + tolerance,
    }
    mean_checks = joined.filter(col("expectation") != "row_count").withColumns(bounds)
    lower = col("lower_bound")
    upper = col("upper_bound")
    return union_by_name(
        mean_checks, _check_row_counts(staged, suite, deviations)
    ).select(
        "feed",
        "batch_date",
        "column_name",
        "expectation",
        when(lower == upper, "rule").otherwise("statistic").alias("kind"),
        "range_low",
        "range_high",
        "observed",
        lower,
        upper,
        col("observed").between(lower, upper).alias("passed"),
    )
