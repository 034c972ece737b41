"""DuckDB SQL for the serving tables and endpoint responses."""

from kerbside.plans.ingest.sql_steps import LOADED_TABLES, STAGED_LOADS
from kerbside.plans.sql import (
    LAST_SERVICE,
    MEASURED_RIDES,
    great_circle,
    micros,
    sum_amounts,
    tagged_rides_sql,
)


def _current_rides_sql(deployments: str, pickups: str, rides: str) -> str:
    return f"""(
    SELECT r.*, deployed AS cycle_start, row_number() OVER (
        PARTITION BY vehicle_id ORDER BY gross_amount DESC NULLS FIRST, time_ride_start DESC, ride_id) AS revenue_rank
    FROM {rides} r
    JOIN (SELECT vehicle_id, max(time_task_resolved) AS deployed FROM {deployments} GROUP BY 1) USING (vehicle_id)
    JOIN (SELECT vehicle_id, max(time_task_created) AS picked_up FROM {pickups} GROUP BY 1) USING (vehicle_id)
    WHERE time_ride_start > deployed AND (time_ride_start < picked_up OR picked_up < deployed))"""


def _last_deployments_sql(deployments: str) -> str:
    return f"""(
    SELECT vehicle_id,
        (row_number() OVER (PARTITION BY vehicle_id ORDER BY time_task_created DESC, task_id))::INTEGER AS recency,
        task_id, time_task_created, time_task_resolved
    FROM {deployments} QUALIFY recency <= 5)"""


def _last_events_sql(deployments: str, pickups: str, rides: str) -> str:
    return f"""(
    SELECT *, (row_number() OVER (PARTITION BY vehicle_id ORDER BY ts DESC, event, event_id))::INTEGER AS recency
    FROM (
        SELECT vehicle_id, 'ride' AS event, ride_id AS event_id, ride_id, time_ride_start AS ts,
            gross_amount AS revenue, {great_circle("6378168")} AS distance_meters,
            start_lat, start_lng, end_lat, end_lng
        FROM {_current_rides_sql(deployments, pickups, rides)} WHERE revenue_rank <= 5
        UNION ALL BY NAME
        SELECT vehicle_id, 'deployment' AS event, task_id AS event_id, task_id, time_task_created AS ts
        FROM {_last_deployments_sql(deployments)})
    QUALIFY recency <= 5)"""


def lookup_table(
    deployments: str = "deployments", pickups: str = "pickups", rides: str = "rides"
) -> str:
    numeric_columns = (
        "revenue",
        "distance_meters",
        "start_lat",
        "start_lng",
        "end_lat",
        "end_lng",
    )
    json_fields = ", ".join(
        [
            f"""'"{name}":' || to_json({name})"""
            for name in ("vehicle_id", "event", "task_id", "ride_id")
        ]
        + [f"""'"{name}":' || {name}::DOUBLE""" for name in numeric_columns]
    )
    return f"""(
    SELECT lookup, vehicle_id, event_ids, response
    FROM (SELECT vehicle_id AS lookup, vehicle_id FROM {deployments} UNION SELECT qr_code, vehicle_id FROM {pickups})
    JOIN (
        SELECT vehicle_id, string_agg(event_id, ',' ORDER BY recency) AS event_ids,
            '[' || string_agg('{{' || concat_ws(',', {json_fields}) || '}}', ',' ORDER BY recency) || ']' AS response
        FROM {_last_events_sql(deployments, pickups, rides)} GROUP BY 1) USING (vehicle_id))"""


_SOURCE_TABLES = ("deployments", "pickups", "rides")

ANSWERED_REQUESTS = """
api_keys AS (
    SELECT lookup, count(*) AS n, min(vehicle_id) AS vehicle_id
    FROM (
        SELECT vehicle_id AS lookup, vehicle_id FROM deployments
        UNION SELECT qr_code, vehicle_id FROM pickups WHERE vehicle_id IN (SELECT vehicle_id FROM deployments))
    WHERE length(lookup) IN (20, 6) GROUP BY 1),
report_keys AS (
    SELECT vehicle_id AS lookup, vehicle_id FROM qr_codes WHERE length(vehicle_id) = 20
    UNION SELECT qr_code, vehicle_id FROM qr_codes WHERE length(qr_code) = 6),
answered AS (
    SELECT r.*, coalesce(a.n, 0) AS match_count, if(a.n = 1, a.vehicle_id, p.vehicle_id) AS vehicle_id, CASE
        WHEN r.lookup IS NULL OR length(r.lookup) NOT IN (20, 6) THEN 400
        WHEN a.n = 1 THEN 200 WHEN a.n > 1 THEN 500 WHEN p.vehicle_id IS NOT NULL THEN 308 ELSE 404 END AS status
    FROM (SELECT DISTINCT * FROM lookup_requests WHERE endpoint IN ('api', 'report')) r
    LEFT JOIN (SELECT *, 'api' AS endpoint FROM api_keys) a USING (endpoint, lookup)
    LEFT JOIN (SELECT *, 'report' AS endpoint FROM report_keys) p USING (endpoint, lookup))"""

VEHICLE_LAST_SERVICE = f"""
WITH {LAST_SERVICE}
SELECT vehicle_id, deployed AS last_deployed,
    (SELECT max(task_id) FROM deployments d WHERE d.vehicle_id = s.vehicle_id AND time_task_resolved = deployed)
        AS deployment_id,
    picked_up AS last_picked_up,
    (SELECT max(task_id) FROM pickups p
        WHERE p.vehicle_id = s.vehicle_id AND time_task_created = picked_up) AS pickup_id,
    picked_up < deployed AS cycle_open
FROM last_service s"""

LAST_CYCLE_RIDES = f"""
SELECT ride_id, vehicle_id, time_ride_start, gross_amount, cycle_start, revenue_rank FROM {_current_rides_sql(*_SOURCE_TABLES)}"""

LAST_DEPLOYMENTS = f"SELECT * FROM {_last_deployments_sql('deployments')}"

LAST_EVENTS_TOP5 = f"""
SELECT vehicle_id, recency, event, event_id, ts, revenue, distance_meters FROM {_last_events_sql(*_SOURCE_TABLES)}"""

BUILD_PERFORMANCE_MART = f"SELECT * FROM {lookup_table()}"

REFRESH_PERFORMANCE_MART = f"""
WITH {STAGED_LOADS}
SELECT lookup, vehicle_id, if(o.event_ids IS NULL, 'inserted', 'updated') AS change_type,
    o.event_ids AS old_event_ids, n.event_ids
FROM {lookup_table(*LOADED_TABLES)} n LEFT JOIN {lookup_table()} o USING (lookup, vehicle_id)
WHERE n.event_ids IS DISTINCT FROM o.event_ids"""


def _daily_snapshots_sql(table: str, finished: str) -> str:
    """Repeat each row per snapshot day from its `finished` date, keyed by (id, day) so each day is ranked separately."""
    return f"""(
    SELECT t.* REPLACE ({{'id': t.vehicle_id, 'day': day}} AS vehicle_id)
    FROM {table} t JOIN days d ON d.vehicle_id = t.vehicle_id AND {finished}::DATE <= day)"""


_DAILY_SNAPSHOTS = map(
    _daily_snapshots_sql,
    _SOURCE_TABLES,
    ("time_task_resolved", "time_task_resolved", "time_ride_end"),
)

BACKFILL_LOOKUP_HISTORY = f"""
WITH days AS (
    SELECT vehicle_id, time_task_resolved::DATE AS day FROM deployments
    UNION SELECT vehicle_id, time_task_resolved::DATE FROM pickups
    UNION SELECT vehicle_id, time_ride_end::DATE FROM rides),
answers AS (
    SELECT vehicle_id['id'] AS vehicle, vehicle_id['day'] AS day,
        string_agg(event_id, ',' ORDER BY recency) AS event_ids
    FROM {_last_events_sql(*_DAILY_SNAPSHOTS)} GROUP BY 1, 2)
SELECT vehicle AS vehicle_id, day AS valid_from, lead(day) OVER (PARTITION BY vehicle ORDER BY day) AS valid_to,
    event_ids
FROM (FROM answers QUALIFY event_ids IS DISTINCT FROM lag(event_ids) OVER (PARTITION BY vehicle ORDER BY day))"""

BUILD_BI_EVENTS = f"""
WITH {MEASURED_RIDES}
SELECT 'ride' AS event_type, ride_id AS event_id, vehicle_id, task_id AS last_deployment_id, time_ride_start AS ts,
    start_lat, start_lng, end_lat, end_lng, gross_amount, hours AS duration_hours,
    round(distance_meters)::BIGINT AS distance_meters
FROM {tagged_rides_sql("measured")}
UNION ALL BY NAME
SELECT 'deployment' AS event_type, task_id AS event_id, vehicle_id, task_id AS last_deployment_id,
    time_task_resolved AS ts
FROM deployments"""

REFRESH_BI_EVENTS = f"""
WITH {STAGED_LOADS}
SELECT 'ride' AS event_type, n.ride_id AS event_id, n.vehicle_id, n.time_ride_start AS ts,
    if(o.ride_id IS NULL, 'inserted', 'updated') AS change_type, o.task_id AS old_deployment_id,
    n.task_id AS last_deployment_id
FROM {tagged_rides_sql("ride_loaded", "deployment_loaded")} n LEFT JOIN {tagged_rides_sql()} o ON o.ride_id = n.ride_id
WHERE o.ride_id IS NULL OR n.task_id IS DISTINCT FROM o.task_id
UNION ALL
SELECT 'deployment', task_id, vehicle_id, time_task_resolved, 'inserted', NULL, task_id
FROM deployment_loaded WHERE loaded_on IS NOT NULL"""

RESOLVE_LOOKUPS = f"""
WITH {ANSWERED_REQUESTS}
SELECT request_id, lookup, status, match_count, vehicle_id, event_ids, CASE status
    WHEN 400 THEN '{{"error": "400 Bad Request: a key has 20 characters for a vehicle or 6 for a QR code."}}'
    WHEN 404 THEN '{{"error": "404 Not Found: no deployed vehicle has this key."}}'
    WHEN 500 THEN '{{"error": "500 Internal Server Error: several vehicles have this key."}}'
    ELSE response END AS body
FROM answered LEFT JOIN {lookup_table()} USING (lookup, vehicle_id) WHERE endpoint = 'api'"""

RESOLVE_REPORTS = f"""
WITH {ANSWERED_REQUESTS}
SELECT request_id, lookup, status, vehicle_id,
    'https://reports.example/vehicle?standalone=true&preselect_filters={{"2": {{"vehicle_id": "'
        || vehicle_id || '"}}}}'
        AS location
FROM answered WHERE endpoint = 'report'"""

REQUEST_TRAFFIC = f"""
WITH {ANSWERED_REQUESTS}
SELECT endpoint, requested_at::DATE AS request_date, count(*) AS n_requests,
    count(*) FILTER (status NOT IN (400, 404)) AS n_known, count(*) FILTER (status = 404) AS n_unknown,
    count(*) FILTER (status = 400) AS n_invalid, max(in_second) AS peak_per_second, max(in_minute) AS peak_per_minute
FROM (
    SELECT *, count(*) OVER (PARTITION BY endpoint, date_trunc('second', requested_at)) AS in_second,
        count(*) OVER (PARTITION BY endpoint, date_trunc('minute', requested_at)) AS in_minute
    FROM answered)
GROUP BY 1, 2"""

REPORT_REQUEST_METRICS = f"""
WITH {ANSWERED_REQUESTS}
SELECT request_id, a.vehicle_id, count(ride_id) AS n_rides, {sum_amounts()} AS revenue,
    coalesce(sum({micros("time_ride_start", "time_ride_end")}), 0) / 3600e6 AS ride_hours,
    max(time_ride_start) AS last_ride
FROM answered a LEFT JOIN rides r
    ON r.vehicle_id = a.vehicle_id AND time_ride_start >= requested_at - INTERVAL 168 HOUR
    AND time_ride_start < requested_at
WHERE status = 308 GROUP BY 1, 2"""

_NORMALISED_LOOKUP = "translate(trim(lookup, E' \\t\\r\\n'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"

LOOKUP_NEAR_MISSES = f"""
WITH {ANSWERED_REQUESTS},
missed AS (
    SELECT endpoint, lookup, count(*) AS n_requests, {_NORMALISED_LOOKUP} AS folded
    FROM answered WHERE status IN (400, 404) GROUP BY 1, 2),
known AS (
    SELECT *, {_NORMALISED_LOOKUP} AS folded
    FROM (SELECT 'api' AS endpoint, lookup FROM api_keys UNION ALL SELECT 'report', lookup FROM report_keys))
SELECT endpoint, m.lookup, n_requests, min(k.lookup) AS suggested_key, count(*) AS n_candidates
FROM missed m JOIN known k USING (endpoint, folded) GROUP BY 1, 2, 3"""

SERVE_BY_KEY = f"""
WITH keys AS (SELECT DISTINCT lookup FROM lookup_requests WHERE lookup IS NOT NULL),
dashboard AS ({BUILD_BI_EVENTS})
FROM (
    WITH lookup_requests AS (SELECT 0 AS request_id, lookup, unnest(['api', 'report']) AS endpoint FROM keys)
    SELECT lookup, a.status AS api_status, event_ids, r.status AS report_status, r.vehicle_id, location,
        if(r.status = 308, (SELECT count(*) FROM dashboard d WHERE d.vehicle_id = r.vehicle_id), NULL) AS n_events,
        (SELECT last(event_id ORDER BY ts, event_id) FROM dashboard d WHERE d.vehicle_id = r.vehicle_id)
            AS newest_event_id
    FROM ({RESOLVE_LOOKUPS}) a JOIN ({RESOLVE_REPORTS}) r USING (lookup))"""
