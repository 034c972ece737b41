"""DuckDB SQL implementations of the exploratory analyses."""

from collections.abc import Callable

from kerbside.plans.ingest.sql_steps import (
    union_per_feed,
    is_number,
    parsed,
    split_csv_sql,
    typed_columns_sql,
)
from kerbside.plans.sql import LAST_SERVICE, MEASURED_RIDES, SERVICE_EVENTS
from kerbside.schemas import COORDINATES, FEEDS, RIDE_FEED, RIDES, Feed, Field

AFTER_SERVICE = f"""{MEASURED_RIDES}, {LAST_SERVICE}, {SERVICE_EVENTS},
marks AS (FROM service_events JOIN last_service USING (vehicle_id) WHERE ts > deployed AND ts > picked_up),
later_rides AS (
    SELECT r.*, m.event AS status, m.ts AS status_since
    FROM measured r JOIN last_service s USING (vehicle_id)
    LEFT JOIN marks m ON m.vehicle_id = r.vehicle_id AND m.ts < time_ride_start
    WHERE time_ride_start > s.deployed AND time_ride_start > s.picked_up
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY m.ts DESC, m.place DESC) = 1)"""


def _data_rows_sql(feed: Feed) -> str:
    return f"(FROM {feed.staging_name} WHERE {feed.key} IS DISTINCT FROM '{feed.key}')"


def _union_per_column(
    build_select_sql: Callable[[Feed, Field], str],
    field_filter: Callable[[Field], bool] = lambda field: True,
) -> str:
    return " UNION ALL ".join(
        f"(SELECT '{feed.name}' AS feed, '{field.name}' AS column_name, {build_select_sql(feed, field)})"
        for feed in FEEDS
        for field in feed.table.fields
        if field_filter(field)
    )


def _statistics_sql(expr: str, min_max_suffix: str) -> str:
    return f"""count({expr}) AS n, avg({expr}) AS mean, stddev_samp({expr}) AS std, min({expr}) AS min_{min_max_suffix},
    quantile_cont({expr}, 0.25) AS p25, quantile_cont({expr}, 0.5) AS p50, quantile_cont({expr}, 0.75) AS p75,
    max({expr}) AS max_{min_max_suffix}"""


FEED_PREVIEW = union_per_feed(lambda feed: f"""
SELECT '{feed.name}' AS feed, (row_number() OVER (ORDER BY batch_date, line_id))::INTEGER AS row_no, line_id,
    {feed.key} AS record_id, vehicle_id, {feed.times[0]} AS time_from, {feed.times[1]} AS time_to
FROM {_data_rows_sql(feed)} QUALIFY row_no <= 5""")

COLUMN_PROFILE = _union_per_column(
    lambda feed, field: f"""count(*) AS n_rows, count({field.name}) AS n_non_null,
    count(*) FILTER ({field.name} = '') AS n_empty, count(DISTINCT {field.name}) AS n_distinct FROM {_data_rows_sql(feed)}"""
)

DESCRIBE_TEXT = _union_per_column(
    lambda feed, field: f"""coalesce(sum(times), 0)::BIGINT AS n, count(*) AS n_distinct,
    first(v ORDER BY times DESC, v) AS top_value, coalesce(max(times), 0) AS top_count
FROM (SELECT {field.name} AS v, count(*) AS times FROM {_data_rows_sql(feed)} WHERE v IS NOT NULL GROUP BY 1)"""
)

LENGTH_PROFILE = _union_per_column(
    lambda feed, field: f"""{_statistics_sql(f"length({field.name})::INTEGER", "length")},
    count(*) FILTER (length({field.name}) <> {field.length}) AS n_wrong FROM {_data_rows_sql(feed)}""",
    lambda field: field.length is not None,
)

_FILE_COLUMNS = _union_per_column(
    lambda feed, field: f"""batch_date, nullif({field.name}, '') AS v FROM {feed.name}_file
    WHERE NOT malformed AND {feed.key} IS DISTINCT FROM '{feed.key}'"""
)

INFER_CSV_SCHEMA = f"""
WITH {", ".join(f"{feed.name}_file AS {split_csv_sql(feed)}" for feed in FEEDS)}
SELECT feed, batch_date, column_name, count(*) AS n_rows, count(v) AS n_values, CASE
        WHEN count(v) = 0 THEN 'empty' WHEN bool_and({is_number("v")} AND v NOT LIKE '%.%') THEN 'integer'
        WHEN bool_and({is_number("v")}) THEN 'decimal' ELSE 'text' END AS inferred_type,
    count(*) FILTER (NOT {is_number("v")}) AS n_not_numeric
FROM ({_FILE_COLUMNS}) GROUP BY 1, 2, 3"""

PARSE_RIDES_LENIENT = f"""
SELECT line_id, {typed_columns_sql(RIDE_FEED)}, n_unreadable
FROM (
    SELECT *, {" + ".join(f"({field.name} IS NOT NULL AND {parsed(field)} IS NULL)::INTEGER" for field in RIDES.fields)}
        AS n_unreadable
    FROM staged_rides WHERE ride_id <> 'ride_id')"""

DEDUP_FIRST_RIDES = """
SELECT ride_id, * EXCLUDE (ride_id), count(*) OVER (PARTITION BY ride_id) AS n_copies
FROM staged_rides WHERE ride_id <> 'ride_id'
QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY batch_date, line_id) = 1"""

EVENT_LOG = f"""
WITH {SERVICE_EVENTS}
SELECT * EXCLUDE (place), row_number() OVER (PARTITION BY vehicle_id ORDER BY ts, place, record_id) AS event_no
FROM (
    SELECT 'ride_start' AS event, ride_id AS record_id, vehicle_id, time_ride_start AS ts, gross_amount, 1 AS place
    FROM rides
    UNION ALL SELECT 'ride_end', ride_id, vehicle_id, time_ride_end, gross_amount, 2 FROM rides
    UNION ALL SELECT event, task_id, vehicle_id, ts, NULL, place FROM service_events)"""

EXPLORE_EVENT_STATUS = f"""
WITH {AFTER_SERVICE}
SELECT 'ride_start' AS event, ride_id AS record_id, vehicle_id, time_ride_start AS ts, status, gross_amount, kms, mins
FROM later_rides
UNION ALL SELECT event, task_id, vehicle_id, ts, event, NULL, NULL, NULL FROM marks"""

OFFENDING_RIDES = f"""
WITH {AFTER_SERVICE}
SELECT ride_id, vehicle_id, time_ride_start, gross_amount, status, status_since FROM later_rides
    WHERE status IS NOT NULL"""

OFFENDING_BREAKDOWN = f"""
WITH {AFTER_SERVICE}
SELECT status, count(*) AS n_rides, count(DISTINCT vehicle_id) AS n_vehicles,
    count(*) - count(gross_amount) AS n_unbilled,
    avg(gross_amount::DOUBLE) AS mean_amount, avg(kms) AS mean_kms, avg(mins) AS mean_mins
FROM later_rides WHERE status IS NOT NULL GROUP BY 1"""

MISSING_AMOUNT_OVERLAP = f"""
WITH {AFTER_SERVICE}
SELECT count(*) AS n_rides, count(*) - count(gross_amount) AS n_no_amount, count(status) AS n_offending,
    count(status) FILTER (gross_amount IS NULL) AS n_both, n_both / nullif(n_no_amount, 0) AS offending_share
FROM later_rides"""

DESCRIBE_SUSPECT_RIDES = f"WITH {AFTER_SERVICE} " + " UNION ALL ".join(
    f"""SELECT '{ride_set}' AS ride_set, '{name}' AS measure, {_statistics_sql(f"{name}::DOUBLE", "value")}
    FROM later_rides WHERE {condition}"""
    for ride_set, condition in (
        ("offending", "status IS NOT NULL"),
        ("unbilled", "gross_amount IS NULL"),
    )
    for name in ("gross_amount", "kms", "mins")
)

RIDE_MEASURES = f"""
WITH {MEASURED_RIDES}
SELECT ride_id, distance_meters, kms, hours AS duration_hours, mins FROM measured"""

DESCRIBE_NUMERIC = f"WITH {MEASURED_RIDES} " + " UNION ALL ".join(
    f"SELECT '{name}' AS measure, {_statistics_sql(f'{name}::DOUBLE', 'value')} FROM measured"
    for name in (*COORDINATES, "gross_amount", "kms", "mins")
)

PRICING_POINTS = f"WITH {AFTER_SERVICE} SELECT ride_id, gross_amount, kms, mins FROM later_rides WHERE kms < 20"

PRICE_CORRELATION = f"WITH {MEASURED_RIDES} " + " UNION ALL ".join(
    f"""
SELECT '{name}' AS measure, count(*) AS n, nullif(corr({name}, gross_amount::DOUBLE), 'nan') AS pearson,
    nullif(corr(measure_rank, amount_rank), 'nan') AS spearman
FROM (
    SELECT *, rank() OVER (ORDER BY {level}) + (count(*) OVER (PARTITION BY {level}) - 1) / 2 AS measure_rank,
        rank() OVER (ORDER BY gross_amount) + (count(*) OVER (PARTITION BY gross_amount) - 1) / 2 AS amount_rank
    FROM measured WHERE gross_amount IS NOT NULL AND kms < 20)"""
    for name, level in (("kms", "round(kms, 3)"), ("mins", "mins"))
)

MISSING_AMOUNT_BY_DISTANCE = f"""
WITH {MEASURED_RIDES}
SELECT CASE WHEN kms IS NULL THEN -1 WHEN kms < 20 THEN floor(kms)::INTEGER ELSE 20 END AS km_band, count(*) AS n_rides,
    count(*) - count(gross_amount) AS n_no_amount, n_no_amount / n_rides AS no_amount_share,
    no_amount_share / nullif((SELECT avg((gross_amount IS NULL)::INTEGER) FROM rides), 0) AS lift
FROM measured GROUP BY 1"""


def _raw_table_sql(feed: Feed) -> str:
    """Build a CTE of a feed's parsed values, named after its table and keyed by line ID to preserve duplicates."""
    parsed_cols = ", ".join(
        f"{parsed(field)} AS {field.name}" for field in feed.table.fields[1:]
    )
    return f"""{feed.table.name} AS (
    SELECT line_id::TEXT AS {feed.key}, {feed.key} AS raw_id, {parsed_cols}
    FROM {split_csv_sql(feed)} f WHERE f.{feed.key} <> '{feed.key}')"""


EXPLORE_FULL_RUN = f"""
WITH {", ".join(map(_raw_table_sql, FEEDS))}, {AFTER_SERVICE},
offending AS (SELECT raw_id FROM later_rides WHERE status IS NOT NULL),
unbilled AS (SELECT raw_id FROM later_rides WHERE gross_amount IS NULL)
SELECT {", ".join(f"(SELECT count(*) FROM {feed.table.name}) AS n_{feed.name}_rows" for feed in FEEDS)},
    (SELECT count(*) FROM later_rides) + (SELECT count(*) FROM marks) AS n_events,
    (SELECT count(*) FROM offending) AS n_offending_events,
    (SELECT count(DISTINCT raw_id) FROM offending) AS n_offending,
    (SELECT count(DISTINCT raw_id) FROM unbilled) AS n_no_amount,
    (SELECT count(*) FROM (FROM offending INTERSECT FROM unbilled)) AS n_both,
    (SELECT count(DISTINCT raw_id) FROM later_rides WHERE kms < 20) AS n_pricing_points,
    (SELECT count(vehicle_id) FROM (SELECT vehicle_id FROM pickups GROUP BY 1 HAVING count(DISTINCT qr_code) > 1))
        AS n_multi_code_vehicles"""
