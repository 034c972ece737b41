"""Tests that skew handling in windows and joins preserves results and splits hot keys across tasks."""

from decimal import Decimal
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    lit,
    md5,
    row_number,
    spark_partition_id,
    xxhash64,
)

from kerbside.operators import timeline
from kerbside.operators.new_keys import select_rows_to_insert
from kerbside.operators.ranking import top_n_per_key
from kerbside.operators.sizing import MAX_BROADCAST_BYTES_SETTING, fits_broadcast
from kerbside.operators.skew import hot_keys, lookup_join, salted_join
from kerbside.operators.timeline import Timeline
from kerbside.session import session_settings
from kerbside.sources.scratch import materialise
from tests.building import at, make_df
from tests.comparing import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    with_read_counter,
)

SCHEMA = "id long, key string, ts timestamp, amount decimal(38,18)"
JOIN_TYPES = ["inner", "left", "left_semi", "left_anti"]

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def records() -> list[tuple]:
    """Generate records with two hot keys (one null), many tied timestamps and long runs of null amounts."""
    rng = Random(0)
    amounts = [None] * 60 + [Decimal("1e-18"), Decimal("-2.5"), Decimal(7)]
    keys = ["hot", None] * 150 + [str(i) for i in range(150)]
    return [
        (record_id, rng.choice(keys), at(rng.randrange(3)), rng.choice(amounts))
        for record_id in rng.sample(range(10_000), 3000)
    ]


@pytest.fixture
def rows(spark, records):
    return materialise(make_df(spark, SCHEMA, records))


@pytest.fixture
def labels(spark):
    return make_df(
        spark,
        "key string, label string",
        [(key, f"label {key}") for key in ("hot", "1", "2", "unused")],
    )


@pytest.fixture
def many_tasks(spark):
    settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


def largest_partition_fraction(df, column: str) -> float:
    """Return the fraction of rows in the largest partition.

    `column` is aggregated so that the optimiser does not prune the step that computes it.
    """
    partition_stats_df = df.groupBy(spark_partition_id()).agg(
        count("*").alias("n"), F.max(column)
    )
    sizes = [row.n for row in partition_stats_df.collect()]
    return max(sizes) / sum(sizes)


def compute_expected_scan(records) -> list[tuple]:
    expected = []
    sorted_records = sorted(
        records, key=lambda record: (str(record[1]), record[2], record[0])
    )
    for _, group in groupby(sorted_records, key=lambda record: record[1]):
        ids, _, _, amounts = zip(*group, strict=True)
        non_null_amounts, preceding = [
            amount for amount in amounts if amount is not None
        ], []
        for index, amount in enumerate(amounts):
            frame = preceding if amount is None else [*preceding, amount]
            sums = [
                sum(values) if values else None for values in (frame, non_null_amounts)
            ]
            last_values = [
                values[-1] if values else None
                for values in (frame, preceding, ids[index + 1 : index + 2])
            ]
            expected.append(
                (
                    ids[index],
                    index + 1,
                    *sums,
                    *last_values,
                    max(preceding, default=None),
                )
            )
            preceding = frame
    return sorted(expected)


def test_sliced_timeline_matches_reference_scan(rows, records, many_tasks):
    columns = {
        "place": timeline.row_number(),
        "so_far": timeline.cumulative_sum("amount"),
        "total": timeline.partition_sum("amount"),
        "latest": timeline.latest("amount"),
        "previous": timeline.previous("amount"),
        "next_id": timeline.lead_value("id"),
        "record": timeline.previous_max("amount"),
    }
    scanned_df = Timeline(rows, ["key"], ["ts", "id"]).scan(rows, **columns)
    assert scanned_df.columns == [*rows.columns, *columns]
    assert collect_sorted_rows(scanned_df, "id", *columns) == compute_expected_scan(
        records
    )


@pytest.mark.parametrize("by", [["key"], []])
def test_timeline_distributes_hot_key_across_partitions(rows, many_tasks, by):
    scanned_df = Timeline(rows, by, ["ts", "id"]).scan(
        rows, place=timeline.row_number()
    )
    assert largest_partition_fraction(scanned_df, "place") < 0.1


@pytest.mark.parametrize(
    "values",
    [
        "'', ' ', '\"', '😀', NULL",
        "double('nan'), double('-inf'), 0.1D, 1e300, NULL",
        "timestamp_seconds(-7e10), timestamp_micros(-1), TIMESTAMP '1582-10-10', timestamp_seconds(3e11), NULL",
        "DATE '0001-01-01', DATE '1582-10-10', DATE '1970-01-01', DATE '9999-12-31', NULL",
        "0BD, 1e-18BD, -1e19BD, 99999999999999999999.999999999999999999BD, NULL",
    ],
    ids=["text", "double", "timestamp", "date", "decimal"],
)
def test_timeline_supports_extreme_values_as_keys_and_slice_boundaries(spark, values):
    exprs = (
        f"array({values})[int(id {div_clause} % 5)] AS {name}"
        for name, div_clause in (("key", ""), ("at", "DIV 5"))
    )
    df = materialise(spark.range(2500).selectExpr("id", *exprs))
    expected_df = df.withColumn(
        "place", row_number().over(Window.partitionBy("key").orderBy("at", "id"))
    )
    sliced_df = Timeline(df, ["key"], ["at", "id"]).scan(
        df, place=timeline.row_number()
    )
    assert "_slice" in get_physical_plan(sliced_df)
    assert collect_sorted_rows(sliced_df, "id", "place") == collect_sorted_rows(
        expected_df, "id", "place"
    )


@pytest.mark.parametrize("cores, is_split", [(8, False), (100, True)])
def test_key_is_split_only_if_it_exceeds_rows_per_core(
    spark, monkeypatch, cores, is_split
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
    uniform_df = materialise(spark.range(3000).selectExpr("id", "id % 10 AS key"))
    scanned_df = Timeline(uniform_df, ["key"], ["id"]).scan(
        uniform_df, place=timeline.row_number()
    )
    assert ("_slice" in get_physical_plan(scanned_df)) == is_split


def test_scan_result_is_independent_of_slice_boundaries(rows):
    def add_row_numbers(sample_df):
        return Timeline(sample_df, ["key"], ["ts", "id"]).scan(
            rows, place=timeline.row_number()
        )

    assert_same_rows(
        add_row_numbers(rows.filter("id < 2000")), add_row_numbers(rows.limit(0))
    )


@pytest.mark.parametrize("key, passes", [("id", 1), ("key", 2)])
def test_timeline_resamples_only_to_split_hot_keys(rows, records, key, passes):
    instrumented_df, read_counter = with_read_counter(rows)
    Timeline(instrumented_df, [key], ["ts"])
    assert read_counter.value == passes * len(records)


def test_detects_hot_join_keys_including_null_in_one_pass(rows, records):
    instrumented_df, read_counter = with_read_counter(rows)
    expected_df = (
        rows.filter("key IS NULL OR key = 'hot'").select(xxhash64("key")).distinct()
    )
    assert collect_sorted_rows(
        hot_keys(instrumented_df, ["key"]), "_key_hash"
    ) == collect_sorted_rows(expected_df)
    assert read_counter.value == len(records)
    assert (
        hot_keys(rows, ["id"]) is None
        and hot_keys(rows.filter("id < 0"), ["key"]) is None
    )


@pytest.mark.parametrize("join", [salted_join, lookup_join])
@pytest.mark.parametrize("how", JOIN_TYPES)
def test_skew_aware_joins_match_standard_join(rows, labels, join, how):
    assert_same_rows(
        join(rows, labels, "key", how, spread_by="id"), rows.join(labels, "key", how)
    )


def test_lookup_join_uses_salting_above_broadcast_limit(rows, labels, many_tasks):
    assert largest_partition_fraction(rows.join(labels, "key", "left"), "label") > 0.3
    assert (
        largest_partition_fraction(
            lookup_join(rows, labels, "key", "left", spread_by="id"), "label"
        )
        < 0.1
    )


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_lookup_join_avoids_shuffle_within_broadcast_limit(spark, rows, labels, how):
    with session_settings(spark, {MAX_BROADCAST_BYTES_SETTING: "100000"}):
        joined_df = lookup_join(rows, labels, "key", how, spread_by="id")
    assert "hashpartitioning" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, rows.join(labels, "key", how))


def test_broadcast_check_uses_uncompressed_size(spark):
    compressible_df = materialise(
        spark.range(1000, numPartitions=1).select(lit("x" * 1000).alias("text"))
    )
    with session_settings(spark, {MAX_BROADCAST_BYTES_SETTING: "100000"}):
        assert not fits_broadcast(compressible_df)
        assert fits_broadcast(compressible_df.limit(50))


def test_top_n_applies_partial_limit_before_shuffle(rows):
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_n_per_key(rows, ["key"], ["ts", "id"], 3, "rank")
    )


def test_selects_only_first_row_per_new_key_for_insert(spark):
    df = make_df(
        spark, "key string, line int", [("a", 3), ("a", 2), ("b", 1), ("c", 4)]
    )
    assert collect_sorted_rows(
        select_rows_to_insert(df, df.filter("key = 'b'"), "key", ["line"])
    ) == [("a", 2), ("c", 4)]


@pytest.mark.parametrize("limit, is_screened", [("100000", True), ("100", False)])
def test_large_history_is_prefiltered_only_within_broadcast_limit(
    spark, limit, is_screened
):
    def make_keys_df(start: int, end: int):
        return materialise(
            spark.range(start, end, numPartitions=1).select(
                "id", md5(F.hex("id")).alias("key")
            )
        )

    with session_settings(spark, {MAX_BROADCAST_BYTES_SETTING: limit}):
        inserts_df = select_rows_to_insert(
            make_keys_df(9_900, 10_100), make_keys_df(0, 10_000), "key", ["id"]
        )
    assert ("BroadcastExchange" in get_physical_plan(inserts_df)) == is_screened
    assert collect_sorted_rows(inserts_df, "id") == [
        (record_id,) for record_id in range(10_000, 10_100)
    ]
