"""Parse raw feed text into timestamps, decimals and CSV fields. Malformed input returns null and never raises."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

from kerbside.schemas import DECIMAL, Field

# Formats used by the feeds, e.g. `2024-05-14 07:05:09.31 UTC` and `-12.50`.
TIME_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})? UTC\z"
)
DECIMAL_PATTERN = r"\A-?[0-9]{1,20}(?:\.[0-9]{1,18})?\z"

# Possessive quantifiers keep matching linear and avoid stack overflows, regardless of field length.
_CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def matches_timestamp_format(text: Column) -> Column:
    """Check whether text matches the timestamp format. The value may still be invalid, such as 31 April."""
    return text.rlike(TIME_PATTERN)


def parse_timestamp(text: Column) -> Column:
    """Parse text that has passed `matches_timestamp_format`. The cast alone accepts far more, such as `12:30`."""
    return when(~text.startswith("0000"), text.try_cast("timestamp"))


def parse_time(text: Column) -> Column:
    return when(matches_timestamp_format(text), parse_timestamp(text))


def is_plain_decimal(text: Column) -> Column:
    """Check whether text is a number that fits the decimal type exactly, with no exponent, plus sign or padding."""
    return text.rlike(DECIMAL_PATTERN)


def parse_decimal(text: Column) -> Column:
    return when(is_plain_decimal(text), text.try_cast(DECIMAL))


def parse_field(field: Field) -> Column:
    """Parse a staging column into its declared type."""
    text = col(field.name)
    return (
        text
        if field.kind == "text"
        else {"timestamp": parse_time, "decimal": parse_decimal}[field.kind](text)
    )


def zero_as_null(value: Column) -> Column:
    """Replace zero with null. Vehicles report a coordinate of zero when they have no position."""
    return when(value != 0, value)


def split_csv_line(line: Column, width: int) -> Column:
    """Split a line into raw fields, keeping quotes. Returns null unless it has exactly `width` well-formed fields.

    Spark's CSV reader repairs stray quotes and treats a quoted empty field as missing.
    Ingestion must do neither, so lines are matched directly against the CSV grammar.
    """
    text = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    is_well_formed = text.rlike(rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD}){{{width - 1}}}\z")
    raw_fields = regexp_extract_all(concat(text, lit(",")), lit(f"({_CSV_FIELD}),"), 1)
    return when(
        is_well_formed,
        when(line.contains('"'), raw_fields).otherwise(split(text, ",", -1)),
    )


def unquote_csv_field(field: Column) -> Column:
    """Unquote and unescape a raw CSV field. An empty, unquoted field becomes null."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).when(field != "", field)
