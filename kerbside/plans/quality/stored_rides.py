"""Detect stored rides that pass load validation but are still incorrect."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    when,
    zeroifnull,
)

from kerbside.functions.geo import MAX_PLAUSIBLE_KM, distance_km, grid_cell_index
from kerbside.functions.times import utc_date
from kerbside.operators.frames import explode_variants
from kerbside.operators.skew import lookup_join
from kerbside.sources.scratch import materialise

AREA_CELLS_PER_DEGREE = 10

# Treat a cell as swapped coordinates if exchanging latitude and longitude gives at least this many times its support.
MIRROR_RATIO = 20

_CELL_COLUMNS = ["north", "east"]
_BOOKING_KEY = ["vehicle_id", "time_ride_start", "time_ride_end"]


def find_duplicate_bookings(rides: DataFrame) -> DataFrame:
    """Return rides that duplicate another's vehicle, start and end time, treating the lowest id as the original.

    The load deduplicates by id only, so their amounts are double-counted in every report.
    """
    duplicate_keys = (
        rides.groupBy(*_BOOKING_KEY)
        .count()
        .filter(col("count") > 1)
        .withColumnRenamed("count", "n_bookings")
    )
    duplicates = lookup_join(rides, duplicate_keys, _BOOKING_KEY, spread_by="ride_id")
    originals = duplicates.groupBy(*_BOOKING_KEY).agg(
        F.min("ride_id").alias("original_ride_id")
    )
    with_original_id = lookup_join(
        duplicates, originals, _BOOKING_KEY, spread_by="ride_id", sized_like=rides
    )
    return with_original_id.filter(col("ride_id") != col("original_ride_id")).select(
        "ride_id",
        "original_ride_id",
        "vehicle_id",
        "time_ride_start",
        "gross_amount",
        "n_bookings",
    )


def find_placeholder_vehicle_ids(rides: DataFrame, min_days: int) -> DataFrame:
    """Return vehicle ids that repeatedly have same-day rides far apart, so must be shared by several vehicles.

    A UTC day is *scattered* if its ride starts span more than one degree of latitude or longitude. A single bad
    position can also cause that, so an id is reported only if at least `min_days` and at least a third of its
    active days are scattered.
    """
    lat_span, lng_span = (
        F.max(axis) - F.min(axis) for axis in ("start_lat", "start_lng")
    )
    daily_stats = rides.groupBy("vehicle_id", utc_date("time_ride_start")).agg(
        count("*").alias("n_rides"),
        (greatest(lat_span, lng_span) > 1).alias("is_scattered"),
    )
    vehicle_stats = daily_stats.groupBy("vehicle_id").agg(
        F.sum("n_rides").alias("n_rides"),
        count("*").alias("n_days"),
        count_if("is_scattered").alias("n_scattered_days"),
    )
    n_scattered_days = col("n_scattered_days")
    return vehicle_stats.filter(
        (n_scattered_days >= min_days) & (3 * n_scattered_days >= col("n_days"))
    )


def find_location_outliers(rides: DataFrame, min_support: int) -> DataFrame:
    """Return start and end points outside the service area: `swapped` if a lat/lng swap fixes them, else `far_off`.

    Usage of each 0.1-degree grid cell is the number of distinct vehicle-days with a ride starting or ending there,
    excluding implausibly long rides. A cell is in the service area if it and its eight neighbours total at least
    `min_support` uses, regardless of fleet size, and it is not explained by swapped coordinates (see `MIRROR_RATIO`).
    """
    points = explode_variants(
        rides,
        [
            "ride_id",
            "vehicle_id",
            utc_date("time_ride_start").alias("day"),
            distance_km().alias("kms"),
        ],
        *(
            {"point": lit(point), "lat": f"{point}_lat", "lng": f"{point}_lng"}
            for point in ("start", "end")
        ),
    )
    points = points.dropna(subset=["lat", "lng"]).withColumns(
        {"north": _grid_cell_index("lat"), "east": _grid_cell_index("lng")}
    )
    is_plausible = (
        (F.abs("lat") <= 90)
        & (F.abs("lng") <= 180)
        & (zeroifnull("kms") < MAX_PLAUSIBLE_KM)
    )
    n_vehicle_days = count_distinct(when(is_plausible, col("vehicle_id")), "day")
    cells = materialise(
        points.groupBy(*_CELL_COLUMNS).agg(n_vehicle_days.alias("uses"))
    )

    neighbours = [
        {"north": col("north") + dy, "east": col("east") + dx}
        for dy in (-1, 0, 1)
        for dx in (-1, 0, 1)
    ]
    cell_support = (
        explode_variants(cells, ["uses"], *neighbours)
        .groupBy(*_CELL_COLUMNS)
        .agg(F.sum("uses").alias("support"))
    )
    joined = (
        cells.join(cell_support, _CELL_COLUMNS)
        .join(cell_support.toDF("east", "north", "mirrored"), _CELL_COLUMNS, "left")
        .fillna(0)
    )
    support = col("support")
    swapped_support = col("mirrored")
    finding = (
        when(swapped_support >= min_support, "swapped")
        .otherwise("far_off")
        .alias("finding")
    )
    outlier_cells = joined.filter(
        (support < min_support) | (swapped_support >= MIRROR_RATIO * support)
    ).select(*_CELL_COLUMNS, finding)
    return lookup_join(
        points, outlier_cells, _CELL_COLUMNS, spread_by="ride_id"
    ).select("ride_id", "point", "lat", "lng", "finding")


def _grid_cell_index(coordinate_col: str) -> Column:
    """Return a coordinate's grid cell index, mapping values that overflow to one out-of-range sentinel cell."""
    return coalesce(
        grid_cell_index(coordinate_col, AREA_CELLS_PER_DEGREE),
        lit(1000 * AREA_CELLS_PER_DEGREE),
    )
