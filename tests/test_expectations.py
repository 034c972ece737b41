"""Tests that learned expectations pass deliveries consistent with history and identify anomalies in the rest.

All rides, including the corrupted ones, are synthetic.
"""

from datetime import datetime
from random import Random

import pytest

from kerbside.plans.quality.queries import suggest_expectations
from kerbside.schemas import RIDES
from tests.building import day, padded, ride, write_fleet
from tests.comparing import collect_sorted_rows

RIDES_PER_DAY = 200

# Delivery number -> (column to corrupt, number of rows affected, corruption function).
INJECTED_ANOMALIES = {
    2: ("gross_amount", 80, lambda text: None),
    3: ("gross_amount", RIDES_PER_DAY, lambda text: text and str(2 * float(text))),
    4: ("time_ride_end", 1, lambda text: "yesterday"),
    5: ("vehicle_id", 1, lambda text: text + " "),
    6: ("start_lat", 1, lambda text: "0.0"),
}


def make_daily_rides(
    rng: Random, day_offset: int, size: int = RIDES_PER_DAY
) -> list[tuple]:
    def make_ride(index: int) -> tuple:
        amount = None if rng.random() < 0.03 else round(rng.gauss(4, 1), 2)
        route = [round(rng.gauss(mean, 0.02), 5) for mean in (48.5, 2.5, 48.5, 2.5)]
        start = 24 * day_offset + rng.uniform(1, 22)
        minutes = rng.uniform(2, 30)
        return ride(
            padded(f"{day_offset}.{index}"), padded("v"), start, amount, minutes, route
        )

    return [make_ride(index) for index in range(size + rng.randint(-10, 10))]


def as_text(value) -> str | None:
    if isinstance(value, datetime):
        return f"{value:%Y-%m-%d %H:%M:%S.%f} UTC"
    return None if value is None else str(value)


@pytest.fixture(scope="module")
def failures(spark, tmp_path_factory) -> list[tuple]:
    rng = Random(0)
    staged_rows = []
    for delivery_no in range(1, 8):
        column, n_corrupted, corrupt = INJECTED_ANOMALIES.get(
            delivery_no, (None, 0, None)
        )
        for index, record in enumerate(
            make_daily_rides(
                rng, 30 + delivery_no, 40 if delivery_no == 7 else RIDES_PER_DAY
            )
        ):
            raw_record = dict(zip(RIDES.columns, map(as_text, record), strict=True))
            if index < n_corrupted:
                raw_record[column] = corrupt(raw_record[column])
            staged_rows.append(
                (len(staged_rows), day(delivery_no), *raw_record.values())
            )
    history = [
        record
        for day_offset in range(28)
        for record in make_daily_rides(rng, day_offset)
    ]
    folder = write_fleet(
        tmp_path_factory.mktemp("expectations"), rides=history, staged_rides=staged_rows
    )
    failed_df = suggest_expectations(spark, folder).filter("NOT passed")
    return collect_sorted_rows(
        failed_df, "batch_date", "column_name", "expectation", "kind"
    )


@pytest.mark.parametrize(
    "number, expected",
    [
        (1, []),
        (2, [("gross_amount", "missing", "statistic")]),
        (
            3,
            [
                ("gross_amount", "mean", "statistic"),
                ("gross_amount", "out_of_range", "statistic"),
            ],
        ),
        (4, [("time_ride_end", "unreadable", "rule")]),
        (5, [("vehicle_id", "out_of_range", "rule")]),
        (6, [("start_lat", "missing", "rule")]),
        (7, [("ride_id", "row_count", "statistic")]),
    ],
)
def test_delivery_fails_only_expectations_violated_by_its_anomaly(
    failures, number, expected
):
    assert [row[1:] for row in failures if row[0] == day(number)] == expected


def test_row_count_baseline_is_per_weekday_and_ignores_ramp_up(spark, tmp_path):
    def get_baseline_volume(day_offset: int) -> int:
        return 100 if day_offset % 7 > 4 else 400

    def make_delivery(delivery_no: int, size: int) -> list[tuple]:
        records = (
            map(as_text, record)
            for record in make_daily_rides(rng, 29 + delivery_no, size)
        )
        return [(day(delivery_no), *record) for record in (RIDES.columns, *records)]

    rng = Random(0)
    sizes = [
        get_baseline_volume(day_offset) * min(day_offset + 1, 12) // 12
        for day_offset in range(28)
    ]
    history = [
        record
        for day_offset, size in enumerate(sizes)
        for record in make_daily_rides(rng, day_offset, size)
    ]
    # Wednesday to Monday: normal, 10% of normal, header only, two normal weekend days, weekend volume on a weekday.
    rows = [
        row
        for i, size in enumerate((400, 40, -10, 100, 100, 100), start=1)
        for row in make_delivery(i, size)
    ]
    folder = write_fleet(
        tmp_path,
        rides=history,
        staged_rides=[(line_id, *row) for line_id, row in enumerate(rows)],
    )
    volume_checks = collect_sorted_rows(
        suggest_expectations(spark, folder).filter("expectation = 'row_count'"),
        "batch_date",
        "passed",
    )
    assert [passed for _, passed in volume_checks] == [
        True,
        False,
        False,
        True,
        True,
        False,
    ]


def test_check_results_are_never_null_for_edge_case_deliveries(spark, awkward_fleet):
    checks_df = suggest_expectations(spark, awkward_fleet)
    assert collect_sorted_rows(checks_df.select("passed").distinct()) == [
        (False,),
        (True,),
    ]


def test_empty_history_produces_no_checks(spark, empty_fleet):
    assert suggest_expectations(spark, empty_fleet).collect() == []
