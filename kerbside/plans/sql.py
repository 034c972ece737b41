"""Shared SQL fragments for the DuckDB reference queries.

The queries read the input tables by name and assume the UTC time zone. They favour clarity, using plain joins
and subqueries, so that they stay independent of the Spark implementations they are compared against.
"""


def great_circle(
    radius: str, lat1="start_lat", lng1="start_lng", lat2="end_lat", lng2="end_lng"
) -> str:
    """Return SQL for the great-circle distance between two points, computed from the chord length."""
    phi1, lam1, phi2, lam2 = (
        f"radians({degrees}::DOUBLE)" for degrees in (lat1, lng1, lat2, lng2)
    )
    chord = f"""sqrt(pow(cos({phi1}) * cos({lam1}) - cos({phi2}) * cos({lam2}), 2)
        + pow(cos({phi1}) * sin({lam1}) - cos({phi2}) * sin({lam2}), 2) + pow(sin({phi1}) - sin({phi2}), 2))"""
    return f"(2 * {radius} * asin(CASE WHEN {chord} > 2 THEN 1 ELSE {chord} / 2 END))"


def micros(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start}))"


def sum_amounts(amount: str = "gross_amount", where: str = "true") -> str:
    """Return SQL for a filtered sum of amounts, defaulting to 0 instead of null."""
    return f"coalesce(sum({amount}) FILTER ({where}), 0)::DECIMAL(38, 18)"


def cell(degrees: str, cells_per_degree: int = 100) -> str:
    return f"floor({degrees} * {cells_per_degree})::BIGINT"


_RIDE_MICROS = micros("time_ride_start", "time_ride_end")

MEASURED_RIDES = f"""measured AS (
    SELECT *, {great_circle("6378168")} AS distance_meters, {great_circle("6371.0088")} AS kms,
        {_RIDE_MICROS} / 3600e6 AS hours, {_RIDE_MICROS} / 60e6 AS minutes,
        (floor({_RIDE_MICROS} / 1e6)::BIGINT % 86400 + 86400) % 86400 / 60 AS mins
    FROM rides)"""

LAST_SERVICE = """last_service AS (
    SELECT vehicle_id, deployed, picked_up
    FROM (SELECT vehicle_id, max(time_task_resolved) AS deployed FROM deployments GROUP BY 1)
    FULL JOIN (SELECT vehicle_id, max(time_task_created) AS picked_up FROM pickups GROUP BY 1) USING (vehicle_id))"""

SERVICE_EVENTS = """service_events AS (
    SELECT vehicle_id, task_id, time_task_created AS ts, 'pickup_start' AS event, 3 AS place FROM pickups
    UNION ALL SELECT vehicle_id, task_id, time_task_resolved, 'pickup_end', 4 FROM pickups
    UNION ALL SELECT vehicle_id, task_id, time_task_created, 'deploy_start', 5 FROM deployments
    UNION ALL SELECT vehicle_id, task_id, time_task_resolved, 'deploy_end', 6 FROM deployments)"""


def tagged_rides_sql(
    rides_table: str = "rides", deployments_table: str = "deployments"
) -> str:
    """Return a subquery that tags each ride with the `task_id` of its vehicle's latest deployment as of ride start."""
    return f"""(
    SELECT r.*, d.task_id FROM {rides_table} r
    LEFT JOIN {deployments_table} d ON d.vehicle_id = r.vehicle_id AND d.time_task_resolved <= r.time_ride_start
    QUALIFY row_number() OVER (PARTITION BY r.ride_id ORDER BY d.time_task_resolved DESC, d.task_id DESC) = 1)"""
