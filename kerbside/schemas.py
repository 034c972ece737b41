"""Schemas and validation constraints for the fleet's tables and feeds."""

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID_LENGTH = 20
QR_CODE_LENGTH = 6

DECIMAL = DecimalType(38, 18)
KIND_TYPES = {"text": StringType(), "timestamp": TimestampType(), "decimal": DECIMAL}
COORDINATES = ("start_lat", "start_lng", "end_lat", "end_lng")


@dataclass(frozen=True)
class Field:
    """A column definition. `length` is the exact required length in characters."""

    name: str
    kind: str
    required: bool = True
    length: int | None = None
    zero_is_missing: bool = False

    @property
    def data_type(self) -> DataType:
        return KIND_TYPES[self.kind]


@dataclass(frozen=True)
class Table:
    """A validated table. The first field is the primary key; the `event_time` column determines the data layout."""

    name: str
    fields: tuple[Field, ...]
    event_time: str | None = None

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField(field.name, field.data_type, not field.required)
                for field in self.fields
            ]
        )


@dataclass(frozen=True)
class Feed:
    """A source that delivers one CSV file per day, containing the columns of `table` as strings."""

    name: str
    table: Table

    @property
    def key(self) -> str:
        return self.table.key

    @property
    def columns(self) -> list[str]:
        return self.table.columns

    @property
    def times(self) -> list[str]:
        """The names of the start and end timestamp columns."""
        return [field.name for field in self.table.fields if field.kind == "timestamp"]

    @property
    def staging_name(self) -> str:
        return f"staged_{self.table.name}"

    @property
    def staging_schema(self) -> StructType:
        """Raw string columns plus the line ID and batch date. `malformed_line` holds a line that failed to parse."""
        return StructType(
            [
                StructField("line_id", LongType()),
                StructField("batch_date", DateType()),
                *(StructField(name, StringType()) for name in self.columns),
                StructField("malformed_line", StringType()),
            ]
        )

    def into(self, table_name: str) -> "Feed":
        """Return a copy of this feed with `table_name` as its target table."""
        return replace(self, table=replace(self.table, name=table_name))


_TASK_ID = Field("task_id", "text", length=ID_LENGTH)
_VEHICLE_ID = Field("vehicle_id", "text", length=ID_LENGTH)
_QR_CODE = Field("qr_code", "text", length=QR_CODE_LENGTH)
_TASK_TIMES = (
    Field("time_task_created", "timestamp"),
    Field("time_task_resolved", "timestamp"),
)

DEPLOYMENTS = Table(
    "deployments",
    (_TASK_ID, _VEHICLE_ID, *_TASK_TIMES),
    event_time="time_task_resolved",
)
PICKUPS = Table(
    "pickups",
    (_TASK_ID, _VEHICLE_ID, _QR_CODE, *_TASK_TIMES),
    event_time="time_task_created",
)
RIDES = Table(
    "rides",
    (
        Field("ride_id", "text", length=ID_LENGTH),
        _VEHICLE_ID,
        Field("time_ride_start", "timestamp"),
        Field("time_ride_end", "timestamp"),
        *(
            Field(name, "decimal", required=False, zero_is_missing=True)
            for name in COORDINATES
        ),
        Field("gross_amount", "decimal", required=False),
    ),
    event_time="time_ride_start",
)
QR_CODES = Table("qr_codes", (_QR_CODE, _VEHICLE_ID))
VALIDATED_TABLES = (DEPLOYMENTS, PICKUPS, RIDES, QR_CODES)

DUPLICATE_LOG = Table(
    "duplicate_log",
    (Field("id", "text"), Field("table_name", "text"), Field("run_id", "text")),
)

DEPLOYMENT_FEED = Feed("deployment", DEPLOYMENTS)
PICKUP_FEED = Feed("pickup", PICKUPS)
RIDE_FEED = Feed("ride", RIDES)
FEEDS = (DEPLOYMENT_FEED, PICKUP_FEED, RIDE_FEED)

CSV_LINES = "csv_lines"
CSV_LINES_SCHEMA = "line_id bigint, batch_date date, feed string, line string"

REQUEST_LOG = "lookup_requests"
REQUESTS_SCHEMA = (
    "request_id bigint, requested_at timestamp, endpoint string, lookup string"
)
