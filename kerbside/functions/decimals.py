"""Helpers for the tables' decimal columns, which use Spark's maximum precision of 38 digits."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr
from pyspark.sql.types import DataType, DecimalType


def to_double(name: str) -> Column:
    """Convert a decimal column to double, accurate to 15 decimal places or to the limit of double precision.

    A plain cast converts a high-precision decimal via a string, which costs more than all the trigonometry in a
    distance calculation. Values below 1000 go through a scaled integer instead, which is about three times as fast.
    """
    scaled = (
        f"try_cast(try_cast({name} AS decimal(21,18)) * 1000000000000000BD AS bigint)"
    )
    return expr(f"coalesce({scaled} / 1e15, double({name}))")


def negated(name: str) -> Column:
    """Negate a decimal column, exactly for magnitudes below 10^19. Spark's unary minus rounds to 34 digits."""
    return expr(f"coalesce(0BD - try_cast({name} AS decimal(37,18)), -{name})")


def add_exact(left: Column, right: Column, data_type: DataType) -> Column:
    """Add two values of `data_type`. If one is null, return the other.

    At maximum precision, Spark drops the last decimal place to allow for a carry. Reducing the operands' precision
    by one digit avoids that.
    """
    if isinstance(data_type, DecimalType):
        data_type = DecimalType(data_type.precision - 1, data_type.scale)
    return coalesce(left.cast(data_type) + right.cast(data_type), left, right)
