"""DuckDB reference queries for each streaming job's expected output once all input has been processed."""

from kerbside.plans.ingest.sql_steps import FILE_LOADS, union_per_feed, build_load_ctes
from kerbside.plans.serving.sql import ANSWERED_REQUESTS, BUILD_PERFORMANCE_MART
from kerbside.plans.sql import SERVICE_EVENTS, sum_amounts, tagged_rides_sql
from kerbside.schemas import RIDE_FEED

_FIRST_VALID_RIDES = f"""{build_load_ctes(RIDE_FEED)},
firsts AS (FROM ride_valid QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY batch_date, line_id) = 1)"""

STREAM_INGEST_CSV = f"WITH {FILE_LOADS} " + union_per_feed(lambda feed: f"""
SELECT '{feed.name}' AS feed, {feed.key} AS record_id, vehicle_id, {feed.times[0]} AS time_from,
    {feed.times[1]} AS time_to, loaded_on, count(id) AS times_logged
FROM {feed.name}_loaded LEFT JOIN {feed.name}_log ON id = {feed.key}
WHERE loaded_on IS NOT NULL OR id IS NOT NULL GROUP BY ALL""")

STREAM_DEDUP_RIDES = f"""
WITH {_FIRST_VALID_RIDES}
SELECT ride_id, line_id, batch_date, vehicle_id, time_ride_start, time_ride_end, gross_amount
FROM firsts WHERE ride_id NOT IN (SELECT ride_id FROM rides)"""

STREAM_HOURLY_REVENUE = f"""
WITH {_FIRST_VALID_RIDES}
SELECT date_trunc('hour', time_ride_start) AS hour_start, count(*) FILTER (NOT late) AS n_rides,
    {sum_amounts(where="NOT late")} AS revenue, count(*) FILTER (late) AS n_late, {sum_amounts(where="late")} AS late_revenue
FROM (SELECT *, batch_date - time_ride_start::DATE > 2 AS late FROM firsts) GROUP BY 1"""

STREAM_PERFORMANCE_MART = BUILD_PERFORMANCE_MART

STREAM_VEHICLE_STATUS = f"""
WITH {SERVICE_EVENTS}
SELECT vehicle_id, event AS status, ts AS status_since, task_id, event = 'deploy_end' AS on_street,
    count(*) FILTER (event LIKE '%_start') OVER (PARTITION BY vehicle_id) AS n_tasks
FROM service_events
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY ts DESC, place DESC, task_id DESC) = 1"""

STREAM_CYCLE_TOTALS = f"""
SELECT task_id, d.vehicle_id, count(ride_id) AS n_rides, {sum_amounts()} AS revenue, max(time_ride_start) AS last_ride
FROM deployments d LEFT JOIN {tagged_rides_sql()} USING (task_id) GROUP BY 1, 2"""

STREAM_RIDES_DURING_PICKUP = """
SELECT ride_id, vehicle_id, time_ride_start, count(*) AS n_open_pickups
FROM rides JOIN pickups USING (vehicle_id)
WHERE time_task_created <= time_ride_start AND time_ride_start < time_task_resolved GROUP BY ALL"""

STREAM_RIDE_SESSIONS = f"""
WITH marked AS (
    SELECT *, time_ride_start - INTERVAL 60 MINUTE
        > lag(time_ride_start) OVER (PARTITION BY vehicle_id ORDER BY time_ride_start) AS after_pause
    FROM rides)
SELECT vehicle_id, min(time_ride_start) AS first_start, max(time_ride_start) AS last_start, count(*) AS n_rides,
    {sum_amounts()} AS revenue
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY vehicle_id ORDER BY time_ride_start) AS spell
    FROM marked)
GROUP BY vehicle_id, spell"""

STREAM_RESOLVE_REQUESTS = f"WITH {ANSWERED_REQUESTS} SELECT request_id, endpoint, status, vehicle_id FROM answered"

STREAM_REQUEST_RATES = """
SELECT endpoint, date_trunc('minute', requested_at) - to_minutes(back) AS window_start, count(*) AS n_requests,
    count(*) FILTER (lookup IS NULL OR length(lookup) NOT IN (20, 6)) AS n_invalid, count(*) / 300 AS per_second
FROM (SELECT *, unnest(range(5)) AS back FROM (SELECT DISTINCT * FROM lookup_requests)) GROUP BY 1, 2"""
