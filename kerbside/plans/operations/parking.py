"""Parking intervals between rides, and the number of rides that started nearby during each interval."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from kerbside.functions.amounts import total
from kerbside.functions.geo import grid_cell_index, has_coordinates
from kerbside.operators.frames import explode_variants, scalar_aggregate, union_by_name
from kerbside.operators.sizing import materialise_if_large
from kerbside.operators.timeline import Timeline, lead_value, cumulative_sum
from kerbside.plans.events import (
    to_deployment_points,
    to_pickup_points,
    to_ride_points,
    build_vehicle_timeline,
)

WALKING_CELLS_PER_DEGREE = 500

_INTERVAL_COLUMNS = ["ride_id", "vehicle_id", "parked_from", "parked_until"]

# Tie-break order, so only ride starts strictly inside an interval count. A boundary's value is also its sign.
_SPELL_END, _RIDE_START, _SPELL_START = -1, 0, 1


def _grid_cell_columns(prefix: str) -> dict[str, Column]:
    return {
        axis: grid_cell_index(f"{prefix}_{axis}", WALKING_CELLS_PER_DEGREE)
        for axis in ("lat", "lng")
    }


def build_parking_intervals(
    deployments: DataFrame, pickups: DataFrame, rides: DataFrame
) -> DataFrame:
    """Build intervals from each ride's end to the vehicle's next ride or task, or else the latest ride start overall.

    Rides without end coordinates and empty intervals are excluded.
    """
    points = union_by_name(
        to_deployment_points(deployments, precedence=0),
        to_pickup_points(pickups, precedence=0),
        to_ride_points(rides, "time_ride_end", "end_lat", "end_lng", precedence=1),
    )
    with_next = build_vehicle_timeline(points).scan(points, next_event=lead_value("ts"))
    intervals = with_next.filter(has_coordinates("end_lat", "end_lng")).withColumns(
        {
            "ride_id": col("record_id"),
            "parked_from": greatest("ts", "time_ride_end"),
            "parked_until": coalesce(
                "next_event", scalar_aggregate(rides, F.max("time_ride_start"))
            ),
            **_grid_cell_columns("end"),
        }
    )
    return intervals.filter(col("parked_until") > col("parked_from")).select(
        *_INTERVAL_COLUMNS, "lat", "lng"
    )


def count_nearby_ride_starts(
    deployments: DataFrame, pickups: DataFrame, rides: DataFrame
) -> DataFrame:
    """Count the rides that started during each parking interval in its grid cell or the eight neighbouring cells.

    To avoid a range join, each ride start is replicated to nine cells, and each interval takes the difference between
    its cell's cumulative counts at its two boundaries. The vehicle's own rides cannot start within the interval.
    """
    intervals = materialise_if_large(
        build_parking_intervals(deployments, pickups, rides)
    )
    boundaries = explode_variants(
        intervals,
        ["ride_id", "lat", "lng"],
        {"ts": "parked_from", "kind": lit(_SPELL_START)},
        {"ts": "parked_until", "kind": lit(_SPELL_END)},
    )
    ride_starts = rides.withColumns(
        {
            **_grid_cell_columns("start"),
            "ts": col("time_ride_start"),
            "kind": lit(_RIDE_START),
        }
    )
    nearby_cells = [
        {"lat": col("lat") + d_lat, "lng": col("lng") + d_lng}
        for d_lat in (-1, 0, 1)
        for d_lng in (-1, 0, 1)
    ]
    nearby_starts = explode_variants(
        ride_starts.dropna(subset=["lat", "lng"]),
        ["ts", "kind", F.hash("ride_id").alias("tie")],
        *nearby_cells,
    )
    points = union_by_name(
        boundaries.withColumn("tie", F.hash("ride_id")), nearby_starts
    )
    is_ride_start = col("kind") == _RIDE_START
    cell_timeline = Timeline(points, ["lat", "lng"], ["ts", "kind", "tie"])
    boundary_counts = cell_timeline.scan(
        points, so_far=cumulative_sum(when(is_ride_start, 1))
    ).filter(~is_ride_start)
    counts = boundary_counts.groupBy("ride_id").agg(
        total(-col("kind") * col("so_far")).alias("n_passed")
    )
    return intervals.select(*_INTERVAL_COLUMNS).join(counts, "ride_id")
