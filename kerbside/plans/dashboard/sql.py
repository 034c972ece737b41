"""DuckDB reference queries for the dashboard metrics."""

from kerbside.plans.sql import (
    MEASURED_RIDES,
    cell,
    micros,
    sum_amounts,
    tagged_rides_sql,
)

_RIDE_TOTALS = f"""
    {sum_amounts()} AS revenue, coalesce(sum(hours), 0) AS ride_hours, coalesce(sum(distance_meters), 0) AS distance_meters"""

_ROUTES = f"""{MEASURED_RIDES},
routes AS (
    SELECT *, {cell("start_lat")} AS from_lat, {cell("start_lng")} AS from_lng,
        {cell("end_lat")} AS to_lat, {cell("end_lng")} AS to_lng
    FROM measured WHERE kms IS NOT NULL)"""

VEHICLE_DASHBOARD = f"""
WITH {MEASURED_RIDES}
SELECT vehicle_id, count(task_id) AS n_deployments, count(ride_id) AS n_rides,
    count(ride_id) - count(gross_amount) AS n_unbilled, {_RIDE_TOTALS}, avg(gross_amount::DOUBLE) AS revenue_per_ride,
    min(time_ride_start) AS first_ride, max(time_ride_start) AS last_ride
FROM (FROM measured UNION ALL BY NAME FROM deployments) GROUP BY 1"""

CYCLE_PERFORMANCE = f"""
WITH {MEASURED_RIDES}
SELECT task_id, d.vehicle_id,
    row_number() OVER (PARTITION BY d.vehicle_id ORDER BY time_task_resolved, task_id) AS cycle_no,
    count(ride_id) AS n_rides, {_RIDE_TOTALS},
    {micros("time_task_resolved", "min(time_ride_start)")} / 3600e6 AS hours_to_first_ride
FROM deployments d LEFT JOIN {tagged_rides_sql("measured")} USING (task_id)
GROUP BY task_id, d.vehicle_id, time_task_resolved"""

TOP_RIDES_PER_CYCLE = f"""
SELECT task_id,
    (row_number() OVER (
        PARTITION BY task_id ORDER BY gross_amount DESC NULLS FIRST, time_ride_start DESC, ride_id))::INTEGER
        AS revenue_rank,
    vehicle_id, ride_id, time_ride_start, gross_amount
FROM {tagged_rides_sql()} WHERE task_id IS NOT NULL QUALIFY revenue_rank <= 5"""

VEHICLE_DAILY_PERFORMANCE = f"""
WITH {MEASURED_RIDES},
daily AS (SELECT vehicle_id, time_ride_start::DATE AS ride_date, count(*) AS n_rides, {_RIDE_TOTALS}
    FROM measured GROUP BY 1, 2)
SELECT d.*, sum(w.n_rides)::BIGINT AS window_rides, {sum_amounts("w.revenue")} AS window_revenue
FROM daily d JOIN daily w ON w.vehicle_id = d.vehicle_id AND d.ride_date - w.ride_date BETWEEN 0 AND 6 GROUP BY ALL"""

FLEET_DAILY_PERFORMANCE = f"""
WITH records AS (
    SELECT 'ride' AS kind, vehicle_id, time_ride_start::DATE AS fleet_date, gross_amount FROM rides
    UNION ALL SELECT 'deployment', vehicle_id, time_task_resolved::DATE, NULL FROM deployments
    UNION ALL SELECT 'pickup', vehicle_id, time_task_created::DATE, NULL FROM pickups)
SELECT fleet_date, count(*) FILTER (kind = 'ride') AS n_rides, count(*) FILTER (kind = 'deployment') AS n_deployments,
    count(*) FILTER (kind = 'pickup') AS n_pickups,
    count(DISTINCT vehicle_id) FILTER (kind = 'ride') AS n_active_vehicles,
    count(*) FILTER (kind = 'ride' AND gross_amount IS NULL) AS n_unbilled, {sum_amounts()} AS revenue,
    count(DISTINCT vehicle_id) FILTER (fleet_date = first_date) AS n_new_vehicles
FROM records JOIN (SELECT vehicle_id, min(fleet_date) AS first_date FROM records GROUP BY 1) USING (vehicle_id)
GROUP BY 1"""

VEHICLE_REVENUE_RANKING = f"""
SELECT *, rank() OVER from_the_top AS revenue_rank, sum(revenue) OVER from_the_top AS cumulative_revenue,
    (sum(revenue) OVER from_the_top)::DOUBLE / nullif(sum(revenue) OVER (), 0)::DOUBLE AS cumulative_share
FROM (SELECT vehicle_id, count(*) AS n_rides, {sum_amounts()} AS revenue FROM rides GROUP BY 1)
WINDOW from_the_top AS (ORDER BY revenue DESC)"""

RIDE_MAP_CELLS = f"""
SELECT cell_lat, cell_lng, count(*) FILTER (is_start) AS n_starts, count(*) FILTER (NOT is_start) AS n_ends,
    n_ends - n_starts AS net_inflow, count(DISTINCT vehicle_id) FILTER (is_start) AS n_vehicles,
    {sum_amounts(where="is_start")} AS revenue
FROM (
    SELECT {cell("start_lat")} AS cell_lat, {cell("start_lng")} AS cell_lng, true AS is_start, * FROM rides
    UNION ALL SELECT {cell("end_lat")}, {cell("end_lng")}, false, * FROM rides)
WHERE cell_lat IS NOT NULL AND cell_lng IS NOT NULL GROUP BY 1, 2"""

RIDE_FLOWS = f"""
WITH {_ROUTES}
SELECT from_lat, from_lng, to_lat, to_lng, count(*) AS n_rides, {sum_amounts()} AS revenue, median(minutes) AS median_minutes,
    count(*) / sum(count(*)) OVER (PARTITION BY from_lat, from_lng) AS origin_share
FROM routes GROUP BY 1, 2, 3, 4"""

RIDE_HOTSPOTS = f"""
WITH RECURSIVE cells AS (
    SELECT {cell("start_lat", 500)} AS cell_lat, {cell("start_lng", 500)} AS cell_lng, count(*) AS n_rides
    FROM rides WHERE start_lat IS NOT NULL AND start_lng IS NOT NULL GROUP BY 1, 2),
busy AS (
    SELECT *, row_number() OVER (ORDER BY cell_lat, cell_lng) AS id FROM cells
    WHERE n_rides >= 2 AND n_rides * 10000 >= (SELECT sum(n_rides) FROM cells)),
touching AS (
    SELECT a.id, b.id AS other FROM busy a JOIN busy b
    ON abs(a.cell_lat - b.cell_lat) <= 1 AND abs(a.cell_lng - b.cell_lng) <= 1),
reached(id, origin) AS (SELECT id, id FROM busy UNION SELECT other, origin FROM reached JOIN touching USING (id))
SELECT c.cell_lat, c.cell_lng, c.n_rides, h.cell_lat AS hotspot_lat, h.cell_lng AS hotspot_lng,
    count(*) OVER (PARTITION BY h.id) AS hotspot_cells,
    (sum(c.n_rides) OVER (PARTITION BY h.id))::BIGINT AS hotspot_rides
FROM busy c JOIN (SELECT id, min(origin) AS origin FROM reached GROUP BY 1) r ON r.id = c.id
JOIN busy h ON h.id = r.origin"""

FLEET_DRIFT = f"""
WITH RECURSIVE {_ROUTES},
moves AS (
    SELECT from_lat AS cell_lat, from_lng AS cell_lng, to_lat, to_lng,
        count(*) / sum(count(*)) OVER (PARTITION BY from_lat, from_lng) AS chance
    FROM routes GROUP BY from_lat, from_lng, to_lat, to_lng),
shares(step, cell_lat, cell_lng, held) AS (
    SELECT 0, from_lat, from_lng, count(*) / (SELECT count(*) FROM routes) FROM routes GROUP BY 2, 3
    UNION ALL
    SELECT step + 1, coalesce(to_lat, cell_lat), coalesce(to_lng, cell_lng), sum(held * coalesce(chance, 1))
    FROM shares LEFT JOIN moves USING (cell_lat, cell_lng) WHERE step < 10 GROUP BY 1, 2, 3)
SELECT cell_lat, cell_lng, coalesce(sum(held) FILTER (step = 0), 0) AS start_share,
    coalesce(sum(held) FILTER (step = 10), 0) AS final_share
FROM shares GROUP BY 1, 2"""

REBALANCING_NEEDS = f"""
WITH moves AS (
    SELECT {cell("start_lat")} AS cell_lat, {cell("start_lng")} AS cell_lng, time_ride_start AS ts, 1 AS n FROM rides
    UNION ALL SELECT {cell("end_lat")}, {cell("end_lng")}, greatest(time_ride_start, time_ride_end), -1 FROM rides),
deficits AS (
    SELECT *, sum(n) OVER (PARTITION BY cell_lat, cell_lng, ts::DATE ORDER BY ts, n DESC) AS deficit
    FROM moves WHERE cell_lat IS NOT NULL AND cell_lng IS NOT NULL)
SELECT cell_lat, cell_lng, count(*) AS n_active_days, count(*) FILTER (need > 0) AS n_short_days,
    avg(need) AS mean_need, max(need)::BIGINT AS peak_need
FROM (SELECT cell_lat, cell_lng, greatest(max(deficit), 0) AS need FROM deficits GROUP BY 1, 2, ts::DATE)
GROUP BY 1, 2 HAVING max(need) > 0"""

VEHICLE_COHORTS = f"""
WITH vehicles AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM (
        SELECT vehicle_id, min(time_task_resolved) AS entered, date_trunc('week', entered)::DATE AS cohort_week
        FROM deployments GROUP BY 1))
SELECT *, (sum(revenue) OVER (PARTITION BY cohort_week ORDER BY age_weeks))::DOUBLE / cohort_size AS earned_per_vehicle
FROM (
    SELECT cohort_week, ((time_ride_start::DATE - cohort_week) // 7)::INTEGER AS age_weeks, cohort_size,
        count(DISTINCT vehicle_id) AS n_active, n_active / cohort_size AS active_share, count(*) AS n_rides,
        {sum_amounts()} AS revenue
    FROM rides JOIN vehicles USING (vehicle_id) WHERE time_ride_start >= entered GROUP BY 1, 2, 3)"""
