"""Tests for column expressions: distances, durations, decimals and feed parsing."""

import csv
import io
import math
from datetime import UTC, date, datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import col, transform

from kerbside.functions import geo, parsing, times
from kerbside.functions.decimals import add_exact, negated, to_double
from kerbside.functions.keys import is_valid_lookup
from kerbside.schemas import COORDINATES, DECIMAL
from tests.awkward_fleet import BAD_LINES, BAD_TEXT
from tests.building import at, make_df

ROUTE_SCHEMA = ", ".join(f"{name} decimal(38,18)" for name in COORDINATES)

# Reference distances in metres for three routes. Reports must continue to show these values.
KNOWN_DISTANCES = {
    (
        "48.829338073730469",
        "2.3760232925415039",
        "48.83233642578125",
        "2.3605866432189941",
    ): 1179.4165566643,
    (
        "48.83697509765625",
        "2.3043417930603027",
        "48.826877593994141",
        "2.3263616561889648",
    ): 1966.5089509564,
    (
        "48.888835906982422",
        "2.2892532348632812",
        "48.888271331787109",
        "2.3052382469177246",
    ): 1171.7223311892,
}


def evaluate(spark, expression, schema: str, rows) -> list:
    return (
        make_df(spark, schema, rows).select(expression).toArrow().column(0).to_pylist()
    )


def evaluate_on_texts(spark, column_fn, texts) -> list:
    return evaluate(
        spark, column_fn(col("text")), "text string", [(text,) for text in texts]
    )


def evaluate_distances(spark, *routes) -> list:
    rows = [
        [None if degrees is None else Decimal(degrees) for degrees in route]
        for route in routes
    ]
    return evaluate(spark, geo.distance_meters(), ROUTE_SCHEMA, rows)


def test_known_distances(spark):
    assert evaluate_distances(spark, *KNOWN_DISTANCES) == pytest.approx(
        list(KNOWN_DISTANCES.values()), abs=1e-8
    )


def test_distance_is_symmetric_and_zero_between_equal_points(spark):
    forward, reverse, same_point = evaluate_distances(
        spark, (10, 20, -30, 140), (-30, 140, 10, 20), ("48.1", "2.3", "48.1", "2.3")
    )
    assert forward == reverse
    assert same_point == 0


def test_distance_is_null_if_any_coordinate_is_null(spark):
    routes = [
        [None if index == null_index else 5 + index for index in range(4)]
        for null_index in range(4)
    ]
    assert evaluate_distances(spark, *routes) == [None] * 4


def test_distance_handles_antipodes_and_out_of_range_longitudes(spark):
    half_circumference = math.pi * geo.REPORTING_RADIUS_METERS
    antipodes = [(lat, 10, -lat, -170) for lat in range(-90, 91, 3)]
    assert evaluate_distances(spark, *antipodes, (0, 36000, 0, 36180)) == pytest.approx(
        [half_circumference] * (len(antipodes) + 1)
    )


def test_grid_cell_index_rounds_down_exactly(spark):
    degrees = [
        (Decimal(text),)
        for text in ("0.29", "0.289999999999999999", "-0.001", "-0.01", "0")
    ]
    assert evaluate(
        spark, geo.grid_cell_index("x", 100), "x decimal(38,18)", degrees
    ) == [29, 28, -1, -1, 0]


def test_to_double_matches_exact_conversion_within_tolerance(spark):
    rng = Random(0)
    values = [
        Decimal(rng.randrange(-(10**digits), 10**digits)).scaleb(-18)
        for digits in range(1, 38)
    ]
    actual = evaluate(
        spark, to_double("x"), "x decimal(38,18)", [(value,) for value in values]
    )
    assert actual == pytest.approx(
        [float(value) for value in values], rel=1e-15, abs=2e-15
    )


def test_whole_cent_amounts_convert_to_nearest_double(spark):
    amounts = [Decimal(cents) / 100 for cents in range(-500, 120_000, 7)]
    actual = evaluate(
        spark, to_double("x"), "x decimal(38,18)", [(amount,) for amount in amounts]
    )
    assert actual == [float(amount) for amount in amounts]


def test_decimal_addition_preserves_scale(spark):
    epsilon = Decimal("1e-18")
    pairs = [(epsilon, epsilon), (None, epsilon), (epsilon, None), (None, None)]
    total = add_exact(col("a"), col("b"), DECIMAL)
    assert evaluate(spark, total, "a decimal(38,18), b decimal(38,18)", pairs) == [
        2 * epsilon,
        epsilon,
        epsilon,
        None,
    ]


def test_decimal_negation_preserves_precision(spark):
    value = Decimal("1234567890123456789.123456789012345678")
    actual = evaluate(
        spark, negated("x"), "x decimal(38,18)", [(value,), (Decimal("5e19"),), (None,)]
    )
    assert actual == [value.copy_negate(), Decimal("-5e19"), None]


def test_clock_minutes_drop_whole_days_and_wrap_negative_durations(spark):
    rides = [(at(0), at(seconds / 3600)) for seconds in (90.9, 86_400 + 60, -30, -0.5)]
    actual = evaluate(
        spark,
        times.ride_clock_minutes(),
        "time_ride_start timestamp, time_ride_end timestamp",
        rides,
    )
    assert actual == [1.5, 1, 1439.5, 86_399 / 60]


def test_utc_date_ignores_session_time_zone(spark, as_if_large):
    timestamps = [(at(23.9),), (datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),)]
    assert evaluate(spark, times.utc_date("ts"), "ts timestamp", timestamps) == [
        date(2024, 4, 1),
        date(1969, 12, 31),
    ]


def test_parses_valid_timestamps(spark):
    expected = {
        "2024-02-29 23:59:59 UTC": datetime(2024, 2, 29, 23, 59, 59, tzinfo=UTC),
        "2024-05-14 07:05:09.31 UTC": datetime(2024, 5, 14, 7, 5, 9, 310_000, UTC),
        "1582-10-10 00:00:00.000001 UTC": datetime(1582, 10, 10, 0, 0, 0, 1, UTC),
    }
    assert evaluate_on_texts(spark, parsing.parse_time, expected) == list(
        expected.values()
    )


def test_parses_plain_decimals_exactly(spark):
    texts = ["0", "-0.0", "007.50", "9" * 20 + "." + "9" * 18]
    assert evaluate_on_texts(spark, parsing.parse_decimal, texts) == [
        Decimal(text) for text in texts
    ]


@pytest.mark.parametrize(
    "kind, parse",
    [("timestamp", parsing.parse_time), ("decimal", parsing.parse_decimal)],
)
def test_unparseable_text_becomes_null(spark, kind, parse):
    assert set(
        evaluate_on_texts(
            spark, parse, [*BAD_TEXT[kind], "1\n", "2024-04-01 10:00:00 UTC\n"]
        )
    ) == {None}


def csv_fields(line):
    return transform(parsing.split_csv_line(line, 4), parsing.unquote_csv_field)


@pytest.mark.parametrize("quoting", [csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
def test_csv_fields_round_trip(spark, quoting):
    rng = Random(0)
    records = [
        ["".join(rng.choices('a ,"\\😀', k=rng.randint(1, 6))) for _ in range(4)]
        for _ in range(300)
    ]
    records.append(['"' * 50_000, "x" * 50_000, ",", " "])
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    assert (
        evaluate_on_texts(spark, csv_fields, buffer.getvalue().split("\n")[:-1])
        == records
    )


def test_empty_csv_field_is_null_unless_quoted(spark):
    assert evaluate_on_texts(spark, csv_fields, [',"",a,', ",,,"]) == [
        [None, "", "a", None],
        [None] * 4,
    ]


def test_malformed_csv_lines_parse_to_null(spark):
    assert evaluate_on_texts(spark, csv_fields, BAD_LINES) == [None] * len(BAD_LINES)


def test_lookup_length_is_measured_in_characters(spark):
    lookups = ["x" * 20, "😀" * 6, "😀" * 3, "x" * 6 + " ", "", None]
    assert evaluate_on_texts(spark, is_valid_lookup, lookups) == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
