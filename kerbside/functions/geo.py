"""Great-circle distances and spatial grids."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    expr,
    floor,
    lit,
    nanvl,
    radians,
    sin,
    sqrt,
    when,
)

from kerbside.functions.decimals import to_double
from kerbside.schemas import COORDINATES

# Two Earth radii are in use: the first for reports (metres), the second for exploratory analyses (kilometres).
REPORTING_RADIUS_METERS = 6378168.0
MEAN_RADIUS_KM = 6371.0088

# Rides of this distance or more are assumed to have incorrect coordinates.
MAX_PLAUSIBLE_KM = 20


def central_angle(*coords: Column | str) -> Column:
    """Return the central angle in radians between two points given as lat1, lng1, lat2, lng2 in degrees.

    The result is null if any coordinate is null. The haversine formula stays accurate at distances of a few metres
    and returns exactly 0 for identical points. Defaults to a stored ride's start and end coordinates.
    """
    lat1, lng1, lat2, lng2 = map(radians, coords or map(to_double, COORDINATES))
    haversine = F.pow(sin((lat2 - lat1) / 2), 2) + cos(lat1) * cos(lat2) * F.pow(
        sin((lng2 - lng1) / 2), 2
    )
    # Floating-point error can push the haversine just outside [0, 1]; clamping with `least` would not preserve nulls.
    return 2 * nanvl(asin(sqrt(F.abs(haversine))), lit(math.pi / 2))


def distance_meters(*coords: Column | str) -> Column:
    """Return the great-circle distance in metres, as reported by the lookup table and the dashboard."""
    return central_angle(*coords) * REPORTING_RADIUS_METERS


def distance_km(*coords: Column | str) -> Column:
    """Return the great-circle distance in kilometres, as used by the exploratory analyses."""
    return central_angle(*coords) * MEAN_RADIUS_KM


def has_coordinates(*columns: str) -> Column:
    """Check that all given coordinate columns are non-null. Defaults to a ride's four coordinates."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns or COORDINATES))


def grid_cell_index(coord_col: str, cells_per_degree: int) -> Column:
    """Return the grid cell index of a decimal coordinate, for up to 999 cells per degree.

    The operands are cast to a lower precision so that the product keeps all 18 decimal places. At maximum precision
    Spark would round off the last four, pushing a point just below a cell boundary into the next cell.
    """
    scaled = col(coord_col).try_cast("decimal(34,18)") * lit(cells_per_degree).cast(
        "decimal(3,0)"
    )
    return floor(scaled).try_cast("bigint")


def degree_cell_id(lat: str, lng: str) -> Column:
    """Return the id (below 65,341) of a point's one-degree grid cell, or null if a coordinate is out of range."""
    cell_id = (floor(lat).cast("int") + 90) * 361 + floor(lng).cast("int") + 180
    return when(col(lat).between(-90, 90) & col(lng).between(-180, 180), cell_id)
