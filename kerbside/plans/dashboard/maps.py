"""Geospatial ride metrics by grid cell: starts and ends, origin-destination flows and fleet drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    struct,
    when,
)

from kerbside.functions.amounts import total, total_amount
from kerbside.functions.geo import grid_cell_index, has_coordinates
from kerbside.functions.times import ride_minutes, utc_date
from kerbside.operators.components import connected_components
from kerbside.operators.frames import explode_variants, scalar_aggregate
from kerbside.operators.quantiles import quantile, rank_distinct_values
from kerbside.operators.sizing import materialise_if_large
from kerbside.operators.skew import lookup_join
from kerbside.operators.timeline import Timeline, partition_sum, cumulative_sum
from kerbside.sources.scratch import materialise

MAP_CELLS_PER_DEGREE = 100
HOTSPOT_CELLS_PER_DEGREE = 500

# A busy cell has at least 1/N of all rides, which also caps the number of busy cells at N.
BUSY_CELL_THRESHOLD_DIVISOR = 10_000
BUSY_CELL_MIN_RIDES = 2

_CELL_COLUMNS = ["cell_lat", "cell_lng"]
_ORIGIN_COLUMNS = ["from_lat", "from_lng"]
_DESTINATION_COLUMNS = ["to_lat", "to_lng"]


def _grid_cell_columns(
    endpoint: str, names: list[str], cells_per_degree: int = MAP_CELLS_PER_DEGREE
) -> dict[str, Column]:
    """Return the grid cell indices of a ride's `start` or `end`, keyed by the given column names."""
    lat, lng = names
    return {
        lat: grid_cell_index(f"{endpoint}_lat", cells_per_degree),
        lng: grid_cell_index(f"{endpoint}_lng", cells_per_degree),
    }


def _with_route_cells(rides: DataFrame) -> DataFrame:
    return rides.filter(has_coordinates()).withColumns(
        _grid_cell_columns("start", _ORIGIN_COLUMNS)
        | _grid_cell_columns("end", _DESTINATION_COLUMNS)
    )


def _with_origin_share(flows: DataFrame) -> DataFrame:
    """Add each flow's share of all rides from its origin."""
    flows = materialise_if_large(flows)
    totals = Timeline(flows, _ORIGIN_COLUMNS, _DESTINATION_COLUMNS).scan(
        flows, n_from_origin=partition_sum("n_rides")
    )
    return totals.select(
        *flows.columns, (col("n_rides") / col("n_from_origin")).alias("origin_share")
    )


def compute_cell_metrics(rides: DataFrame) -> DataFrame:
    """Count ride starts and ends per cell, with the distinct vehicles and revenue of the rides that start there."""
    endpoints = explode_variants(
        rides,
        ["vehicle_id", "gross_amount"],
        {**_grid_cell_columns("start", _CELL_COLUMNS), "is_start": lit(True)},
        {**_grid_cell_columns("end", _CELL_COLUMNS), "is_start": lit(False)},
    )
    is_start = col("is_start")
    return (
        endpoints.dropna(subset=_CELL_COLUMNS)
        .groupBy(*_CELL_COLUMNS)
        .agg(
            count_if(is_start).alias("n_starts"),
            count_if(~is_start).alias("n_ends"),
            (count_if(~is_start) - count_if(is_start)).alias("net_inflow"),
            count_distinct(when(is_start, col("vehicle_id"))).alias("n_vehicles"),
            total_amount(when(is_start, col("gross_amount"))).alias("revenue"),
        )
    )


def compute_flows(rides: DataFrame) -> DataFrame:
    """Compute ride count, revenue and exact median duration for each origin-destination cell pair."""
    route_keys = [*_ORIGIN_COLUMNS, *_DESTINATION_COLUMNS]
    routes = _with_route_cells(rides).select(
        *route_keys, "gross_amount", ride_minutes().alias("minutes")
    )
    durations = rank_distinct_values(
        routes, route_keys, "minutes", F.sum("gross_amount").alias("revenue")
    )
    return _with_origin_share(
        durations.groupBy(*route_keys).agg(
            F.sum("n_at").alias("n_rides"),
            total_amount("revenue").alias("revenue"),
            quantile("minutes", 0.5).alias("median_minutes"),
        )
    )


def find_hotspots(rides: DataFrame) -> DataFrame:
    """Assign each busy start cell to a hotspot, a connected component of adjacent busy cells.

    A hotspot is identified by its minimum cell. Only the first aggregation scans rides; all later steps process
    at most `BUSY_CELL_THRESHOLD_DIVISOR` cells.
    """
    starts = rides.filter(has_coordinates("start_lat", "start_lng"))
    cell_counts = (
        starts.withColumns(
            _grid_cell_columns("start", _CELL_COLUMNS, HOTSPOT_CELLS_PER_DEGREE)
        )
        .groupBy(*_CELL_COLUMNS)
        .count()
    )
    n_rides = col("count")
    is_busy = (n_rides >= BUSY_CELL_MIN_RIDES) & (
        n_rides * BUSY_CELL_THRESHOLD_DIVISOR
        >= scalar_aggregate(cell_counts, F.sum("count"))
    )
    busy_cells = materialise(
        cell_counts.filter(is_busy).select(
            struct(*_CELL_COLUMNS).alias("node"), n_rides.alias("n_rides")
        )
    )

    # Checking four of the eight neighbours finds every adjacent pair exactly once.
    lat = col("node.cell_lat")
    lng = col("node.cell_lng")
    neighbours = [
        {
            "other": struct(
                (lat + lat_offset).alias("cell_lat"),
                (lng + lng_offset).alias("cell_lng"),
            )
        }
        for lat_offset, lng_offset in ((0, 1), (1, -1), (1, 0), (1, 1))
    ]
    target_nodes = busy_cells.select(col("node").alias("other"))
    edges = explode_variants(busy_cells, ["node"], *neighbours).join(
        target_nodes, "other", "left_semi"
    )
    labelled_cells = busy_cells.join(
        connected_components(edges, "node", "other"), "node", "left"
    )
    hotspot_window = Window.partitionBy(coalesce("component", "node"))
    return labelled_cells.withColumn(
        "least", F.min("node").over(hotspot_window)
    ).select(
        "node.*",
        "n_rides",
        col("least.cell_lat").alias("hotspot_lat"),
        col("least.cell_lng").alias("hotspot_lng"),
        count("*").over(hotspot_window).alias("hotspot_cells"),
        F.sum("n_rides").over(hotspot_window).alias("hotspot_rides"),
    )


def project_fleet_drift(rides: DataFrame, steps: int = 10) -> DataFrame:
    """Compute each cell's share of ride starts, and its share of vehicles after `steps` more rides without service.

    Models movement as a Markov chain with transition probabilities from observed rides; cells with no ride starts
    are absorbing states. Rides are read once. Each iteration processes one row per origin-destination pair.
    """
    route_counts = (
        _with_route_cells(rides)
        .groupBy(*_ORIGIN_COLUMNS, *_DESTINATION_COLUMNS)
        .agg(count("*").alias("n_rides"))
    )
    flows = materialise(_with_origin_share(route_counts))
    endpoints = explode_variants(
        flows,
        [],
        {"cell_lat": "from_lat", "cell_lng": "from_lng", "n_starts": "n_rides"},
        {"cell_lat": "to_lat", "cell_lng": "to_lng", "n_starts": lit(0).cast("bigint")},
    )
    cells = endpoints.groupBy(*_CELL_COLUMNS).agg(total("n_starts").alias("n_starts"))
    cells = cells.select(
        *_CELL_COLUMNS,
        (col("n_starts") / scalar_aggregate(flows, F.sum("n_rides"))).alias(
            "start_share"
        ),
    )
    self_loops = cells.filter(col("start_share") == 0).select(
        *_CELL_COLUMNS, *_CELL_COLUMNS, lit(1.0)
    )
    transition_columns = [*_ORIGIN_COLUMNS, *_DESTINATION_COLUMNS, "origin_share"]
    transitions = materialise(
        flows.select(*transition_columns)
        .union(self_loops)
        .toDF(*_CELL_COLUMNS, *_DESTINATION_COLUMNS, "chance")
    )

    shares = cells.withColumnRenamed("start_share", "final_share")
    for _ in range(steps):
        by_destination = lookup_join(
            transitions, shares, _CELL_COLUMNS, spread_by=struct(*_DESTINATION_COLUMNS)
        ).groupBy(*_DESTINATION_COLUMNS)
        shares = by_destination.agg(F.sum(col("final_share") * col("chance"))).toDF(
            *_CELL_COLUMNS, "final_share"
        )
    return cells.join(shares, _CELL_COLUMNS, "left").fillna(0.0, "final_share")


def compute_rebalancing_needs(rides: DataFrame) -> DataFrame:
    """Compute how many vehicles each cell needs at midnight UTC to avoid a shortage during the day.

    The daily need is the cell's peak cumulative net outflow (starts minus ends). Starts sort before ends with the
    same timestamp, and end times are clamped to no earlier than the start. Cells with no shortage are excluded.
    """
    events = explode_variants(
        rides,
        ["ride_id"],
        {
            **_grid_cell_columns("start", _CELL_COLUMNS),
            "ts": "time_ride_start",
            "outflow": lit(1),
        },
        {
            **_grid_cell_columns("end", _CELL_COLUMNS),
            "ts": greatest("time_ride_start", "time_ride_end"),
            "outflow": lit(-1),
        },
    )
    events = events.dropna().withColumn("day", utc_date("ts"))
    timeline = Timeline(
        events, [*_CELL_COLUMNS, "day"], ["ts", -col("outflow"), "ride_id"]
    )
    deficits = timeline.scan(events, deficit=cumulative_sum("outflow"))
    daily_needs = deficits.groupBy(*_CELL_COLUMNS, "day").agg(
        greatest(F.max("deficit"), lit(0)).alias("need")
    )
    cell_needs = daily_needs.groupBy(*_CELL_COLUMNS).agg(
        count("*").alias("n_active_days"),
        count_if(col("need") > 0).alias("n_short_days"),
        avg("need").alias("mean_need"),
        F.max("need").alias("peak_need"),
    )
    return cell_needs.filter(col("peak_need") > 0)
