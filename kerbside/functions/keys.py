"""Lookup key validation. Vehicle ids and QR codes are identified only by their length in characters."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, length, lit

from kerbside.schemas import ID_LENGTH, QR_CODE_LENGTH


def is_valid_lookup(lookup: Column | str = "lookup") -> Column:
    """Check whether a lookup key has the length of a vehicle id or a QR code. Returns false for null."""
    return coalesce(length(lookup).isin(ID_LENGTH, QR_CODE_LENGTH), lit(False))
