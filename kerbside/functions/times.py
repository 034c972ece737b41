"""Duration and UTC calendar helpers. All use epoch microseconds, so they are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in microseconds.

    The result is a double: sums stay exact up to a total of centuries, and a fleet-wide sum cannot overflow.
    """
    return (unix_micros(end) - unix_micros(start)).cast("double")


def ride_micros() -> Column:
    """Return the ride duration in microseconds, negative if the ride ends before it starts."""
    return micros_between("time_ride_start", "time_ride_end")


def ride_hours() -> Column:
    return ride_micros() / HOUR


def ride_minutes() -> Column:
    return ride_micros() / MINUTE


def ride_clock_minutes() -> Column:
    """Return the ride duration in minutes, modulo 24 hours and truncated to whole seconds.

    This is `mins` in the exploratory analyses. Negative durations wrap around, so -30 seconds gives 1439.5.
    """
    wrapped_micros = pmod(
        unix_micros("time_ride_end") - unix_micros("time_ride_start"), lit(DAY)
    )
    return floor(wrapped_micros / SECOND) / 60


def truncate_timestamp(timestamp: Column | str, unit: int) -> Column:
    """Truncate `timestamp` to the start of its UTC second, minute, hour or day."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(unit)))


def add_micros(timestamp: Column | str, micros: Column | int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + micros)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        (unix_micros(truncate_timestamp(timestamp, DAY)) / DAY).cast("int")
    )


def date_literal(day: date) -> Column:
    """Build a date literal. `lit` would convert through the JVM's legacy calendar, shifting some historical dates."""
    return expr(f"DATE '{day.isoformat()}'")
