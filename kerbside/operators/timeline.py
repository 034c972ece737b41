"""Skew-resistant ordered window functions that split hot keys across tasks.

A standard window sorts all rows of a key in one task, and one vehicle id can account for a third of all rides.
A `Timeline` range-partitions each hot key into slices and evaluates the window within each slice. The carry-over
from other slices (a count, a sum, the latest value) is aggregated to one row per slice and broadcast back. Other
keys are not split, all rows are shuffled once, and without hot keys the plan is a standard window.

    timeline = Timeline(events, by=["vehicle_id"], order=["ts", "event_id"])
    timeline.scan(events, event_no=row_number(), last_deployment=latest("task_id"))
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    from_json,
    get,
    greatest,
    isnotnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from kerbside.functions.decimals import add_exact
from kerbside.operators.frames import as_column, union_by_name
from kerbside.operators.sizing import SAMPLES_PER_SLICE, sample_hot_keys
from kerbside.operators.skew import key_hash

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


class WindowFrame(Enum):
    """The window frame within a key, relative to the current row."""

    THROUGH = auto()
    BEFORE = auto()
    NEXT = auto()
    WHOLE = auto()


class WindowAggregate(Enum):
    """The aggregate function applied over a window frame. All ignore nulls."""

    SUM = auto()
    MAX = auto()
    NEAREST = auto()


@dataclass(frozen=True)
class WindowColumn:
    """Specification of a window column for `Timeline.scan` to add."""

    value: Column | str
    fold: WindowAggregate
    span: WindowFrame


def row_number() -> WindowColumn:
    """The 1-based row number within the key."""
    return cumulative_sum(lit(1))


def cumulative_sum(value: Column | str) -> WindowColumn:
    """Sum over the current and all preceding rows; null until the first non-null value."""
    return WindowColumn(value, WindowAggregate.SUM, WindowFrame.THROUGH)


def partition_sum(value: Column | str) -> WindowColumn:
    """Sum over all rows of the key."""
    return WindowColumn(value, WindowAggregate.SUM, WindowFrame.WHOLE)


def latest(value: Column | str) -> WindowColumn:
    """The last non-null value at or before the current row (forward fill)."""
    return WindowColumn(value, WindowAggregate.NEAREST, WindowFrame.THROUGH)


def previous(value: Column | str) -> WindowColumn:
    """The last non-null value before the current row."""
    return WindowColumn(value, WindowAggregate.NEAREST, WindowFrame.BEFORE)


def lead_value(value: Column | str) -> WindowColumn:
    """The next row's value. It must be non-null, so wrap nullable values in a struct."""
    return WindowColumn(value, WindowAggregate.NEAREST, WindowFrame.NEXT)


def previous_max(value: Column | str) -> WindowColumn:
    """The maximum value before the current row."""
    return WindowColumn(value, WindowAggregate.MAX, WindowFrame.BEFORE)


class Timeline:
    """A window ordered ascending within each key, nulls first, with range bounds that split hot keys.

    The bounds are sampled once from `rows`. They apply to any DataFrame with the same key and order columns, so
    pass materialised data here and scan DataFrames derived from it. They are literals in the query plan, so a
    retried task assigns every row to the same slice. Rows that tie on `order` stay in one slice: add a unique
    tiebreaker column, or aggregate ties first. An empty `by` gives a global ordering. With `in_ranges`, keys are
    range-partitioned instead of hash-partitioned, which suits output that is written and then read by key.
    """

    def __init__(
        self,
        rows: DataFrame,
        by: Sequence[str],
        order: Sequence[Column | str],
        in_ranges: bool = False,
    ):
        self._by = list(by)
        self._in_ranges = in_ranges
        self._order = [as_column(column) for column in order]
        sort_fields = (
            column.alias(f"_part_{index}") for index, column in enumerate(self._order)
        )
        self._position = struct(
            key_hash(self._by).alias("_hash"), *self._by, *sort_fields
        )
        self._cuts = _sample_range_bounds(rows.select(self._position.alias("position")))

    def scan(self, rows: DataFrame, **columns: WindowColumn) -> DataFrame:
        """Add the given window columns to `rows`. Hot keys are read twice, so `rows` must be deterministic."""
        partition_keys = self._by if self._cuts is None else [*self._by, "_slice"]
        window = Window.partitionBy(*partition_keys).orderBy(*self._order)
        local_columns = {
            name: _apply_window(window, spec) for name, spec in columns.items()
        }

        def add_window_columns(df: DataFrame) -> DataFrame:
            return (
                df.repartitionByRange(*partition_keys) if self._in_ranges else df
            ).withColumns(local_columns)

        if self._cuts is None:
            return add_window_columns(rows)

        is_hot = key_hash(self._by).isin(self._cuts.hot_keys)
        sliced = self._cuts.number_slices(
            rows.withColumn("_position", when(is_hot, self._position))
        )
        windowed = add_window_columns(sliced.drop("_position"))
        carry_over = self._inherited(sliced.filter(is_hot), columns)
        merged_columns = {
            name: _merge(
                spec,
                col(f"_inherited_{name}"),
                col(name),
                windowed.schema[name].dataType,
            )
            for name, spec in columns.items()
        }
        # Safe to broadcast: one row per slice of a hot key, so at most 2 * MAX_SLICES rows.
        joined = windowed.join(
            broadcast(carry_over), struct(*partition_keys) == col("_group"), "left"
        )
        return joined.withColumns(merged_columns).drop("_slice", *carry_over.columns)

    def _inherited(
        self, hot_rows: DataFrame, columns: dict[str, WindowColumn]
    ) -> DataFrame:
        """Compute each hot-key slice's carry-over by aggregating every column over the other slices in its frame.

        Rows whose values are all null contribute nothing, so Spark can prune a source that has only such rows.
        """
        values = [as_column(spec.value).alias(name) for name, spec in columns.items()]
        has_value = reduce(or_, map(isnotnull, columns))
        non_null_rows = hot_rows.select(
            "_slice", *self._by, "_position", *values
        ).filter(has_value)
        slice_aggregates = (
            union_by_name(
                non_null_rows, self._cuts.all_slices(hot_rows.sparkSession, self._by)
            )
            .groupBy("_slice", *self._by)
            .agg(
                *(
                    _aggregate_slice(col(name), spec).alias(name)
                    for name, spec in columns.items()
                )
            )
        )
        cross_slice_window = Window.partitionBy(*self._by).orderBy("_slice")
        carry_over_specs = {
            name: WindowColumn(
                name,
                spec.fold,
                WindowFrame.BEFORE if spec.span is WindowFrame.THROUGH else spec.span,
            )
            for name, spec in columns.items()
        }
        return slice_aggregates.select(
            struct(*self._by, "_slice").alias("_group"),
            *(
                _apply_window(cross_slice_window, spec).alias(f"_inherited_{name}")
                for name, spec in carry_over_specs.items()
            ),
        )


@dataclass(frozen=True)
class _RangeBounds:
    """The hashes of the hot keys and the upper bounds of their slices, in ascending order.

    The bounds are serialised as JSON, so that thousands of them add only a few literals to the query plan.
    """

    hot_keys: list[int]
    positions: list[str]
    position_type: DataType

    def number_slices(self, rows: DataFrame) -> DataFrame:
        """Add `_slice`, the number of bounds below a row's `_position`, or 0 if the position is null.

        Uses a binary search unrolled to one projection per bit, because a loop over an array would not use codegen.
        """
        rows = rows.withColumn("_slice", lit(0))
        for bit in reversed(range(len(self.positions).bit_length())):
            pivots = self._constant(self.positions[(1 << bit) - 1 :: 2 << bit])
            is_above_pivot = get(pivots, "_slice") < col("_position")
            rows = rows.withColumn(
                "_slice", 2 * col("_slice") + when(is_above_pivot, 1).otherwise(0)
            )
        return rows

    def all_slices(self, spark: SparkSession, by: Sequence[str]) -> DataFrame:
        """Return the key and `_slice` for the slices on both sides of every bound."""
        bounds = spark.range(1, numPartitions=1).select(
            posexplode(self._constant(self.positions)).alias("n", "cut")
        )
        adjacent_slices = explode(array(col("n"), col("n") + 1)).alias("_slice")
        return bounds.select(adjacent_slices, *(f"cut.{name}" for name in by))

    def _constant(self, positions: Sequence[str]) -> Column:
        return from_json(
            lit(f"[{','.join(positions)}]"),
            ArrayType(self.position_type),
            _JSON_OPTIONS,
        )


def _sample_range_bounds(positions: DataFrame) -> _RangeBounds | None:
    """Sample slice bounds for each hot key, or return None if no key is hot. Collects one row per slice."""
    sample = sample_hot_keys(positions, col("position._hash"))
    if sample is None:
        return None
    numbered = sample.rows.select(
        col("position._hash").alias("key"),
        F.row_number()
        .over(Window.partitionBy("position._hash").orderBy("position"))
        .alias("place"),
        to_json("position", _JSON_OPTIONS).alias("text"),
    )
    bounds = sorted(numbered.filter(col("place") % SAMPLES_PER_SLICE == 0).collect())
    hot_keys = {bound.key for bound in bounds if bound.key in sample.hot_slices}
    if not hot_keys:
        return None
    return _RangeBounds(
        sorted(hot_keys),
        [bound.text for bound in bounds if bound.key in hot_keys],
        positions.schema["position"].dataType,
    )


_FRAME_END = {
    WindowFrame.THROUGH: Window.currentRow,
    WindowFrame.BEFORE: -1,
    WindowFrame.WHOLE: Window.unboundedFollowing,
}
_AGGREGATES: dict[WindowAggregate, Callable[[Column | str], Column]] = {
    WindowAggregate.SUM: F.sum,
    WindowAggregate.MAX: F.max,
    WindowAggregate.NEAREST: lambda value: last(value, ignorenulls=True),
}


def _apply_window(window: WindowSpec, spec: WindowColumn) -> Column:
    """Evaluate `spec` over `window`. Aggregates use only expanding frames, which Spark evaluates in linear time."""
    if spec.span is WindowFrame.NEXT:
        return lead(spec.value).over(window)
    frame = window.rowsBetween(Window.unboundedPreceding, _FRAME_END[spec.span])
    return _AGGREGATES[spec.fold](spec.value).over(frame)


def _aggregate_slice(value: Column, spec: WindowColumn) -> Column:
    """Return the partial aggregate that a slice contributes to the other slices."""
    if spec.fold is not WindowAggregate.NEAREST:
        return _AGGREGATES[spec.fold](value)
    first_or_last = min_by if spec.span is WindowFrame.NEXT else max_by
    return first_or_last(value, when(value.isNotNull(), col("_position")))


def _merge(
    spec: WindowColumn, carry_over: Column, local_value: Column, data_type: DataType
) -> Column:
    if spec.span is WindowFrame.WHOLE:
        return coalesce(carry_over, local_value)
    if spec.fold is WindowAggregate.NEAREST:
        return coalesce(local_value, carry_over)
    if spec.fold is WindowAggregate.MAX:
        return greatest(local_value, carry_over)
    return add_exact(carry_over, local_value, data_type)
