"""DuckDB SQL implementations of the data quality audits."""

from kerbside.plans.exploration.sql import AFTER_SERVICE
from kerbside.plans.ingest.sql_steps import (
    STAGED_LOADS,
    union_per_feed,
    build_load_ctes,
)
from kerbside.plans.sql import MEASURED_RIDES, sum_amounts
from kerbside.schemas import COORDINATES, RIDE_FEED, Feed

KEY_AUDIT = union_per_feed(
    lambda feed: f"""
SELECT '{feed.name}' AS feed, {feed.key} AS record_id, count(*) AS n_rows, count(DISTINCT batch_date) AS n_deliveries,
    count(DISTINCT [{", ".join(feed.columns)}]) AS n_versions, min(batch_date) AS first_date,
    max(batch_date) AS last_date
FROM {feed.staging_name} WHERE {feed.key} <> '{feed.key}' GROUP BY 2 HAVING count(*) > 1"""
)

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(s.{name} IS DISTINCT FROM {f'nullif(r.{name}, 0)' if name in COORDINATES else f'r.{name}'}, '{name}', NULL)"
    for name in RIDE_FEED.columns[1:]
)

CHANGED_DUPLICATES = f"""
WITH {build_load_ctes(RIDE_FEED)}
SELECT line_id, ride_id, batch_date, concat_ws(',', {_CHANGED_COLUMN_EXPRS}) AS changed_columns,
    r.gross_amount AS stored_amount, s.gross_amount AS staged_amount
FROM ride_valid s JOIN rides r USING (ride_id) WHERE changed_columns <> ''"""

LATE_ARRIVALS = f"WITH {STAGED_LOADS} " + union_per_feed(lambda feed: f"""
SELECT '{feed.name}' AS feed, lag_days, count(*) AS n_records,
    sum(count(*)) OVER (ORDER BY lag_days) / sum(count(*)) OVER () AS cumulative_share
FROM (
    SELECT (batch_date - {feed.times[1]}::DATE)::INTEGER AS lag_days FROM {feed.name}_valid
    WHERE {feed.key} NOT IN (SELECT {feed.key} FROM {feed.table.name})
    QUALIFY row_number() OVER (PARTITION BY {feed.key} ORDER BY batch_date, line_id) = 1)
GROUP BY lag_days""")

DELIVERY_DRIFT = f"""
WITH {build_load_ctes(RIDE_FEED)},
amounts AS (SELECT DISTINCT gross_amount AS x FROM (FROM ride_valid UNION ALL BY NAME FROM rides) WHERE x IS NOT NULL),
delivered AS (SELECT batch_date, x, avg((gross_amount <= x)::INTEGER) AS at_most
    FROM ride_valid, amounts GROUP BY 1, 2),
history AS (SELECT x, avg((gross_amount <= x)::INTEGER) AS at_most FROM rides, amounts GROUP BY 1)
SELECT batch_date, count(*) AS n_rows, avg((gross_amount IS NULL)::INTEGER) AS null_share,
    avg(gross_amount::DOUBLE) AS mean_amount,
    (SELECT avg((gross_amount IS NULL)::INTEGER) FROM rides) AS base_null_share,
    (SELECT avg(gross_amount::DOUBLE) FROM rides) AS base_mean_amount,
    (SELECT max(abs(d.at_most - h.at_most)) FROM delivered d JOIN history h USING (x) WHERE d.batch_date = v.batch_date)
        AS ks_distance
FROM ride_valid v GROUP BY batch_date"""

VEHICLE_COVERAGE = f"""
SELECT * EXCLUDE (revenue),
    concat_ws(',', if(n_deployments = 0, 'deployments', NULL), if(n_pickups = 0, 'pickups', NULL),
        if(n_rides = 0, 'rides', NULL), if(n_codes = 0, 'qr_codes', NULL)) AS missing,
    n_rides > 0 AND (n_deployments = 0 OR n_pickups = 0) AS rides_hidden, if(rides_hidden, revenue, 0) AS hidden_revenue
FROM (
    SELECT vehicle_id, count(d) AS n_deployments, count(p) AS n_pickups, count(ride_id) AS n_rides, count(q) AS n_codes,
        {sum_amounts()} AS revenue
    FROM (
        FROM rides UNION ALL BY NAME SELECT vehicle_id, 1 AS d FROM deployments
        UNION ALL BY NAME SELECT vehicle_id, 1 AS p FROM pickups
        UNION ALL BY NAME SELECT vehicle_id, 1 AS q FROM qr_codes)
    GROUP BY 1)
WHERE missing <> ''"""

CYCLE_RECONCILIATION = f"""
WITH {AFTER_SERVICE}
SELECT CASE
        WHEN deployed IS NULL THEN 'no_deployment' WHEN picked_up IS NULL THEN 'no_pickup'
        WHEN time_ride_start <= deployed THEN 'older_cycle'
        WHEN time_ride_start < picked_up OR picked_up < deployed THEN 'current' ELSE 'after_pickup' END AS category,
    count(*) AS n_rides, count(DISTINCT vehicle_id) AS n_vehicles, count(*) - count(gross_amount) AS n_unbilled,
    {sum_amounts()} AS revenue, count(status) AS n_offending
FROM rides LEFT JOIN last_service USING (vehicle_id) LEFT JOIN (SELECT ride_id, status FROM later_rides) USING (ride_id)
GROUP BY 1"""


def _rejected_records_sql(feed: Feed) -> str:
    accepted_subquery = f"FROM {feed.name}_accepted a WHERE a.{feed.key} = v.{feed.key}"
    return f"""
    SELECT DISTINCT '{feed.name}' AS feed, batch_date, {feed.key} AS record_id,
        {feed.key} IN (SELECT {feed.key} FROM {feed.table.name})
            OR EXISTS ({accepted_subquery} AND a.batch_date < v.batch_date) AS known,
        EXISTS ({accepted_subquery} AND a.batch_date > v.batch_date) AS sent_again
    FROM {feed.name}_valid v WHERE batch_date IN (FROM {feed.name}_refused)"""


REFUSED_RECORD_RECOVERY = f"""
WITH {STAGED_LOADS}
SELECT feed, batch_date, count(*) AS n_records, count(*) FILTER (known) AS n_known,
    count(*) FILTER (NOT known AND sent_again) AS n_recovered, count(*) FILTER (NOT known AND NOT sent_again) AS n_lost
FROM ({union_per_feed(_rejected_records_sql)}) GROUP BY 1, 2"""

DOUBLE_BOOKED_RIDES = """
SELECT ride_id, min(ride_id) OVER booking AS original_ride_id, vehicle_id, time_ride_start, gross_amount,
    count(*) OVER booking AS n_bookings
FROM rides WINDOW booking AS (PARTITION BY vehicle_id, time_ride_start, time_ride_end)
QUALIFY ride_id <> original_ride_id"""

PLACEHOLDER_VEHICLES = """
SELECT vehicle_id, count(*) AS n_rides, count(DISTINCT day) AS n_days,
    count(DISTINCT day) FILTER (far_north OR far_east) AS n_scattered_days
FROM (
    SELECT vehicle_id, time_ride_start::DATE AS day, start_lat > min(start_lat) OVER that_day + 1 AS far_north,
        start_lng > min(start_lng) OVER that_day + 1 AS far_east
    FROM rides WINDOW that_day AS (PARTITION BY vehicle_id, time_ride_start::DATE))
GROUP BY 1 HAVING n_scattered_days >= greatest(3, n_days / 3)"""

MISPLACED_RIDE_ENDS = f"""
WITH {MEASURED_RIDES},
ends AS (
    SELECT *, floor(least(greatest(lat, -999), 999) * 10) AS north, floor(least(greatest(lng, -999), 999) * 10) AS east
    FROM (
        SELECT *, 'start' AS point, start_lat AS lat, start_lng AS lng FROM measured
        UNION ALL SELECT *, 'end', end_lat, end_lng FROM measured)
    WHERE lat IS NOT NULL AND lng IS NOT NULL),
uses AS (
    SELECT DISTINCT north, east, vehicle_id, time_ride_start::DATE FROM ends
    WHERE abs(lat) <= 90 AND abs(lng) <= 180 AND coalesce(kms, 0) < 20),
weighed AS (
    SELECT *, (SELECT count(*) FROM uses u WHERE abs(u.north - e.north) <= 1 AND abs(u.east - e.east) <= 1) AS support,
        (SELECT count(*) FROM uses u WHERE abs(u.north - e.east) <= 1 AND abs(u.east - e.north) <= 1) AS mirrored
    FROM ends e)
SELECT ride_id, point, lat, lng, if(mirrored >= 3, 'swapped', 'far_off') AS finding
FROM weighed WHERE support < 3 OR mirrored >= 20 * support"""
