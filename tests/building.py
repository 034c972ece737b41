"""Builders for small fleet test datasets, as Parquet tables, DataFrames or CSV files."""

from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbside.operators.frames import create_local_dataframe
from kerbside.operators.sizing import (
    MAX_BROADCAST_BYTES_SETTING,
    MIN_SLICE_ROWS_SETTING,
)
from kerbside.schemas import FEEDS, RIDE_FEED, VALIDATED_TABLES, Feed

START = datetime(2024, 4, 1, tzinfo=UTC)

# Force a few hundred rows through the code paths meant for billions. These settings must not affect any result.
LARGE_DATA_SETTINGS = {
    MIN_SLICE_ROWS_SETTING: "20",
    MAX_BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Pacific/Chatham",
}

_ARROW_TYPES = {
    "text": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal": pa.decimal128(38, 18),
}
_DELIVERY_FIELDS = [("line_id", pa.int64()), ("batch_date", pa.date32())]
SCHEMAS = {
    **{
        table.name: [(field.name, _ARROW_TYPES[field.kind]) for field in table.fields]
        for table in VALIDATED_TABLES
    },
    **{
        feed.staging_name: _DELIVERY_FIELDS
        + [(name, pa.string()) for name in feed.columns]
        for feed in FEEDS
    },
    "csv_lines": [*_DELIVERY_FIELDS, ("feed", pa.string()), ("line", pa.string())],
    "lookup_requests": [
        ("request_id", pa.int64()),
        ("requested_at", _ARROW_TYPES["timestamp"]),
        ("endpoint", pa.string()),
        ("lookup", pa.string()),
    ],
}


def write_fleet(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write every fleet table as Parquet and return the folder path. Tables that are not given are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, fields in SCHEMAS.items():
        schema = pa.schema(fields)
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.pop(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def at(hours: float) -> datetime:
    """Return the timestamp `hours` hours after `START`."""
    return START + timedelta(hours=hours)


def padded(name: str, length: int = 20) -> str:
    """Right-pad a readable name with underscores to the length of an ID."""
    return name.ljust(length, "_")


def ride(
    ride_id: str,
    vehicle_id: str,
    start_hours: float,
    amount=None,
    minutes: float = 10,
    route=(None,) * 4,
) -> tuple:
    """Build a `rides` row that starts `start_hours` hours after `START`."""
    decimals = [
        None if value is None else round(Decimal(str(value)), 18)
        for value in (*route, amount)
    ]
    return (
        ride_id,
        vehicle_id,
        at(start_hours),
        at(start_hours + minutes / 60),
        *decimals,
    )


def deployment(
    task_id: str, vehicle_id: str, created_hours: float, resolved_hours: float
) -> tuple:
    """Build a `deployments` row from times given in hours after `START`."""
    return (task_id, vehicle_id, at(created_hours), at(resolved_hours))


def pickup(
    task_id: str,
    vehicle_id: str,
    created_hours: float,
    resolved_hours: float,
    code: str = "CODE01",
) -> tuple:
    """Build a `pickups` row from times given in hours after `START`."""
    return (task_id, vehicle_id, code, at(created_hours), at(resolved_hours))


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    columns = StructType.fromDDL(schema).names
    return create_local_dataframe(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def day(day_number: int) -> date:
    """Return the batch date for the given day of the test month."""
    return date(2024, 5, day_number)


def make_raw_record(feed: Feed, key: str, **overrides: str | None) -> list[str | None]:
    """Build a raw feed record from valid defaults, with `overrides` applied."""
    defaults = {
        feed.key: padded(key),
        "vehicle_id": padded("vehicle"),
        "qr_code": "CODE01",
        feed.times[0]: "2024-04-30 08:15:00.25 UTC",
        feed.times[1]: "2024-04-30 08:45:00 UTC",
        "start_lat": "48.5",
        "start_lng": "-2.5",
        "end_lat": "48.51",
        "end_lng": "-2.5",
        "gross_amount": "3.25",
    }
    return [(defaults | overrides)[name] for name in feed.columns]


def make_stored_ride(key: str) -> tuple:
    """Build the `rides` row expected from ingesting the default `make_raw_record` for `key`."""
    ride_id, vehicle_id, start, end, *numeric_values = make_raw_record(RIDE_FEED, key)
    timestamps = (
        datetime.fromisoformat(text.replace(" UTC", "Z")) for text in (start, end)
    )
    return (ride_id, vehicle_id, *timestamps, *map(Decimal, numeric_values))


def make_staged_rows(*batches: Iterable[Sequence]) -> list[tuple]:
    """Build staging rows for batches dated `day(1)`, `day(2)` and so on. Line IDs run from 0 across all batches."""
    dated_rows = (
        (day(day_number), *record)
        for day_number, records in enumerate(batches, start=1)
        for record in records
    )
    return [(line_id, *row) for line_id, row in enumerate(dated_rows)]


def staged(spark: SparkSession, feed: Feed, *batches: Iterable[Sequence]) -> DataFrame:
    """Create a staging DataFrame of batches dated `day(1)`, `day(2)` and so on, each starting with a header row."""
    rows = [
        (line_id, day(day_number), *record, None)
        for day_number, records in enumerate(batches, start=1)
        for line_id, record in enumerate([feed.columns, *records], start=1)
    ]
    return make_df(spark, feed.staging_schema.toDDL(), rows)


def write_csv(path: Path, feed: Feed, *records: Sequence[str | None]) -> None:
    """Write feed records to a CSV file with a header. Values are written as is, without quoting."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(
            ",".join(value or "" for value in record) + "\n"
            for record in (feed.columns, *records)
        )
    )


def deliver_csv(
    landing_dir: Path, feed: Feed, day_number: int, *records: Sequence[str | None]
) -> None:
    """Write a CSV file to the landing partition for the given feed and day."""
    write_csv(
        landing_dir
        / f"feed={feed.name}"
        / f"batch_date={day(day_number)}"
        / "delivery.csv",
        feed,
        *records,
    )
