"""DuckDB SQL for the operational history queries."""

from kerbside.plans.sql import (
    MEASURED_RIDES,
    SERVICE_EVENTS,
    great_circle,
    micros,
    sum_amounts,
)

_TASKS = """tasks AS (
    SELECT *, lag(t) OVER in_order AS earlier, lead(t) OVER in_order AS later
    FROM (
        SELECT 'deployment' AS feed, task_id, vehicle_id, time_task_resolved AS ts FROM deployments
        UNION ALL SELECT 'pickup', task_id, vehicle_id, time_task_created FROM pickups) t
    WINDOW in_order AS (PARTITION BY vehicle_id ORDER BY ts, feed, task_id))"""

_STATUS_PERIODS = f"""{SERVICE_EVENTS},
periods AS (
    SELECT vehicle_id, ts AS valid_from, lead(ts) OVER (PARTITION BY vehicle_id ORDER BY ts) AS valid_to, status
    FROM (
        FROM (SELECT vehicle_id, ts, arg_max(event, place) AS status FROM service_events GROUP BY 1, 2)
        QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY vehicle_id ORDER BY ts)))"""

DEPLOYMENT_CYCLES = f"""
WITH {_TASKS}
SELECT task_id, vehicle_id, ts AS cycle_start,
    CASE later.feed WHEN 'pickup' THEN 'pickup' WHEN 'deployment' THEN 'redeployed' ELSE 'open' END AS end_reason,
    later.task_id AS end_task_id, later.ts AS cycle_end, {micros("ts", "later.ts")} / 3600e6 AS street_hours
FROM tasks WHERE feed = 'deployment'"""

SERVICE_SEQUENCE_GAPS = f"""
WITH {_TASKS}
SELECT feed, task_id, vehicle_id, ts, earlier.task_id AS previous_task_id, earlier.ts AS previous_ts, CASE
    WHEN ts = earlier.ts THEN 'entered_twice' WHEN feed = 'pickup' THEN 'missing_deployment'
    ELSE 'missing_pickup' END AS finding
FROM tasks WHERE feed = earlier.feed"""

VEHICLE_UTILISATION = f"""
WITH {_TASKS}, {MEASURED_RIDES},
cycles AS (
    SELECT c.vehicle_id, c.task_id, {micros("ts", "later.ts")} / 3600e6 AS on_street, count(ride_id) AS n,
        coalesce(sum(hours), 0) AS ridden, {sum_amounts()} AS earned
    FROM tasks c LEFT JOIN measured r
        ON r.vehicle_id = c.vehicle_id AND time_ride_start > ts AND time_ride_start < later.ts
    WHERE feed = 'deployment' AND later.feed = 'pickup' GROUP BY 1, 2, 3)
SELECT vehicle_id, count(*) AS n_cycles, sum(on_street) AS street_hours, sum(n)::BIGINT AS n_rides,
    sum(ridden) AS ride_hours, sum(earned) AS revenue, ride_hours / nullif(street_hours, 0) AS utilisation,
    24 * revenue::DOUBLE / nullif(street_hours, 0) AS revenue_per_day
FROM cycles GROUP BY 1"""

RIDES_OUTSIDE_CYCLES = """
SELECT ride_id, vehicle_id, time_ride_start, gross_amount,
    if(last_deployed IS NULL, 'not_deployed', 'picked_up') AS reason, last_deployed, last_picked_up
FROM (
    SELECT *,
        (SELECT max(time_task_resolved) FROM deployments d
            WHERE d.vehicle_id = r.vehicle_id AND time_task_resolved < time_ride_start) AS last_deployed,
        (SELECT max(time_task_created) FROM pickups p
            WHERE p.vehicle_id = r.vehicle_id AND time_task_created <= time_ride_start) AS last_picked_up
    FROM rides r)
WHERE last_deployed IS NULL OR last_picked_up >= last_deployed"""

VEHICLE_STATUS_HISTORY = f"""
WITH {_STATUS_PERIODS}
SELECT p.*, count(ride_id) AS n_rides
FROM periods p LEFT JOIN rides r
    ON r.vehicle_id = p.vehicle_id AND time_ride_start >= valid_from
        AND time_ride_start < coalesce(valid_to, 'infinity')
GROUP BY ALL"""

VEHICLES_ON_STREET = f"""
WITH {_STATUS_PERIODS}
SELECT hour_start, count(*) FILTER (status = 'pickup_start') AS n_awaiting_pickup,
    count(*) FILTER (status = 'pickup_end') AS n_collected, count(*) FILTER (status = 'deploy_start') AS n_deploying,
    count(*) FILTER (status = 'deploy_end') AS n_on_street
FROM (SELECT DISTINCT date_trunc('hour', ts) AS hour_start FROM service_events)
JOIN periods ON valid_from < hour_start + INTERVAL 1 HOUR
    AND coalesce(valid_to, 'infinity') >= hour_start + INTERVAL 1 HOUR
GROUP BY 1"""

TASK_RESOLUTION_TIMES = f"""
SELECT feed, time_task_created::DATE AS created_date, count(*) AS n_tasks, count(*) - count(minutes) AS n_negative,
    avg(minutes) AS mean_minutes, quantile_cont(minutes, 0.5) AS p50_minutes,
    quantile_cont(minutes, 0.9) AS p90_minutes,
    max(minutes) AS max_minutes
FROM (
    SELECT *, if(time_task_resolved >= time_task_created,
        {micros("time_task_created", "time_task_resolved")} / 60e6, NULL)
        AS minutes
    FROM (SELECT 'deployment' AS feed, * FROM deployments UNION ALL BY NAME SELECT 'pickup' AS feed, * FROM pickups))
GROUP BY 1, 2"""

OVERLAPPING_RIDES = f"""
WITH lasting AS (FROM rides WHERE time_ride_end > time_ride_start)
SELECT r.ride_id, r.vehicle_id, o.ride_id AS other_ride_id,
    {micros("r.time_ride_start", "least(r.time_ride_end, o.time_ride_end)")} / 1e6 AS overlap_seconds
FROM lasting r JOIN lasting o ON o.vehicle_id = r.vehicle_id AND o.time_ride_end > r.time_ride_start
    AND (o.time_ride_start < r.time_ride_start OR o.time_ride_start = r.time_ride_start AND o.ride_id < r.ride_id)
QUALIFY row_number() OVER (PARTITION BY r.ride_id ORDER BY o.time_ride_end DESC, o.ride_id DESC) = 1"""

RIDE_GAPS = f"""
SELECT ride_id, vehicle_id, earlier.ride_id AS previous_ride_id,
    {micros("earlier.time_ride_end", "time_ride_start")} / 1e6 AS idle_seconds,
    {great_circle("6378168", "earlier.end_lat", "earlier.end_lng", "start_lat", "start_lng")} AS moved_meters,
    EXISTS (
        FROM deployments d WHERE d.vehicle_id = r.vehicle_id
        AND time_task_resolved > r.earlier.time_ride_start AND time_task_resolved <= r.time_ride_start) AS redeployed
FROM (SELECT *, lag(rides) OVER (PARTITION BY vehicle_id ORDER BY time_ride_start, ride_id) AS earlier FROM rides) r
WHERE earlier.ride_id IS NOT NULL"""

QR_ONE_TO_ONE = """
SELECT count(*) AS n_pairs, count(DISTINCT vehicle_id) AS n_vehicles, count(DISTINCT qr_code) AS n_codes,
    count(DISTINCT vehicle_id) FILTER (codes > 1) AS n_multi_code_vehicles,
    count(DISTINCT qr_code) FILTER (vehicles > 1) AS n_shared_codes,
    n_multi_code_vehicles = 0 AS one_code_each, n_multi_code_vehicles + n_shared_codes = 0 AS one_to_one
FROM (
    SELECT *, count(*) OVER (PARTITION BY vehicle_id) AS codes, count(*) OVER (PARTITION BY qr_code) AS vehicles
    FROM (SELECT DISTINCT vehicle_id, qr_code FROM pickups))"""

QR_HISTORY = """
WITH marked AS (
    SELECT *, qr_code IS DISTINCT FROM lag(qr_code)
        OVER (PARTITION BY vehicle_id ORDER BY time_task_created, task_id) AS opens
    FROM pickups),
periods AS (
    SELECT vehicle_id, period_no, qr_code, count(*) AS n_pickups, min(time_task_created) AS valid_from
    FROM (
        SELECT *, count(*) FILTER (opens)
            OVER (PARTITION BY vehicle_id ORDER BY time_task_created, task_id) AS period_no
        FROM marked)
    GROUP BY 1, 2, 3)
SELECT *, lead(valid_from) OVER (PARTITION BY vehicle_id ORDER BY period_no) AS valid_to,
    EXISTS (FROM pickups o WHERE o.qr_code = p.qr_code AND o.vehicle_id <> p.vehicle_id) AS shared
FROM periods p"""

ENDPOINT_DISAGREEMENTS = """
SELECT qr_code, CASE
        WHEN n > 1 THEN 'ambiguous' WHEN n = 1 AND vehicle_id IS NULL THEN 'api_only'
        WHEN n IS NULL THEN 'report_only' WHEN api_vehicle_id <> vehicle_id THEN 'different' END AS problem,
    coalesce(n, 0) AS n_api_vehicles, api_vehicle_id, vehicle_id AS report_vehicle_id
FROM (
    SELECT qr_code, count(DISTINCT vehicle_id) AS n, min(vehicle_id) AS api_vehicle_id FROM pickups
    WHERE vehicle_id IN (SELECT vehicle_id FROM deployments) GROUP BY 1)
FULL JOIN qr_codes USING (qr_code) WHERE problem IS NOT NULL"""

VEHICLE_IDENTITY_GROUPS = """
WITH RECURSIVE pairs AS (SELECT DISTINCT vehicle_id, qr_code FROM (FROM pickups UNION ALL BY NAME FROM qr_codes)),
reached(vehicle_id, origin) AS (
    SELECT vehicle_id, vehicle_id FROM pairs
    UNION SELECT b.vehicle_id, origin FROM reached JOIN pairs a USING (vehicle_id) JOIN pairs b USING (qr_code)),
members AS (SELECT vehicle_id, min(origin) AS group_id FROM reached GROUP BY 1)
FROM members JOIN (
    SELECT group_id, count(DISTINCT vehicle_id) AS n_vehicles, count(DISTINCT qr_code) AS n_codes
    FROM members JOIN pairs USING (vehicle_id) GROUP BY 1) USING (group_id)"""

QR_CODE_REPAIRS = """
SELECT qr_code, if(q.vehicle_id IS NULL, 'insert', 'reassign') AS action, q.vehicle_id AS stored_vehicle_id,
    p.vehicle_id, time_task_created AS last_seen
FROM (SELECT DISTINCT ON (qr_code) * FROM pickups ORDER BY time_task_created DESC, task_id DESC) p
LEFT JOIN qr_codes q USING (qr_code)
WHERE p.vehicle_id IS DISTINCT FROM q.vehicle_id"""

IDLE_VEHICLES = f"""
WITH days AS (SELECT count(*) AS n, max(time_ride_start) AS last_start FROM rides GROUP BY time_ride_start::DATE),
as_of AS (SELECT max(last_start) FROM days WHERE n * 100 >= (SELECT max(n) FROM days)),
on_street AS (
    FROM (
        SELECT DISTINCT ON (vehicle_id) * FROM deployments WHERE time_task_resolved <= (FROM as_of)
        ORDER BY time_task_resolved DESC, task_id DESC) d
    WHERE NOT EXISTS (
        FROM pickups p
        WHERE p.vehicle_id = d.vehicle_id AND p.time_task_created BETWEEN d.time_task_resolved AND (FROM as_of))),
last_used AS (
    SELECT DISTINCT ON (d.vehicle_id) d.vehicle_id, task_id, end_lat, end_lng,
        greatest(time_task_resolved, time_ride_start, time_ride_end) AS idle_since
    FROM on_street d LEFT JOIN (FROM rides WHERE time_ride_start <= (FROM as_of)) r
        ON r.vehicle_id = d.vehicle_id AND greatest(time_ride_start, time_ride_end) > time_task_resolved
    ORDER BY idle_since DESC, ride_id DESC)
SELECT vehicle_id, task_id AS deployment_id, idle_since, {micros("idle_since", "(FROM as_of)")} / 3600e6 AS idle_hours,
    end_lat AS last_lat, end_lng AS last_lng
FROM last_used WHERE idle_hours >= 24"""

PASSED_OVER_VEHICLES = """
WITH tasks AS (
    SELECT vehicle_id, time_task_resolved AS ts FROM deployments
    UNION ALL SELECT vehicle_id, time_task_created FROM pickups),
spells AS (
    SELECT *, greatest(time_ride_start, time_ride_end) AS parked_from, coalesce(
        least(lead(time_ride_start) OVER (PARTITION BY vehicle_id ORDER BY time_ride_start, ride_id),
            (SELECT min(ts) FROM tasks t WHERE t.vehicle_id = r.vehicle_id AND ts > time_ride_start)),
        max(time_ride_start) OVER ()) AS parked_until
    FROM rides r)
SELECT ride_id, vehicle_id, parked_from, parked_until, (
    SELECT count(*) FROM rides o
    WHERE o.vehicle_id <> s.vehicle_id AND o.time_ride_start > parked_from AND o.time_ride_start < parked_until
        AND abs(floor(o.start_lat * 500) - floor(s.end_lat * 500)) <= 1
        AND abs(floor(o.start_lng * 500) - floor(s.end_lng * 500)) <= 1) AS n_passed
FROM spells s WHERE end_lat IS NOT NULL AND end_lng IS NOT NULL AND parked_until > parked_from"""
