"""Expected ingestion results, expressed in DuckDB SQL."""

from kerbside.plans.ingest.sql_steps import (
    FILE_LOADS,
    LOADED_TABLES,
    STAGED_LOADS,
    union_per_feed,
    build_load_ctes,
    split_csv_sql,
)
from kerbside.plans.serving.sql import lookup_table
from kerbside.plans.sql import great_circle
from kerbside.schemas import (
    COORDINATES,
    DEPLOYMENT_FEED,
    PICKUP_FEED,
    RIDE_FEED,
    VALIDATED_TABLES,
    Feed,
    Field,
    Table,
)

INGEST_FULL_RUN = f"""
WITH {FILE_LOADS},
built AS (
    SELECT max(batch_date) AS built_on FROM csv_lines
    WHERE feed IN ('deployment', 'pickup', 'ride')
        AND batch_date NOT IN (FROM deployment_refused UNION FROM pickup_refused UNION FROM ride_refused))
SELECT *, (FROM built) AS built_on
FROM {lookup_table(*(f"(FROM {name} WHERE loaded_on IS NULL OR loaded_on <= (FROM built))" for name in LOADED_TABLES))}
WHERE (FROM built) IS NOT NULL"""


def _staged_lines_sql(feed: Feed) -> str:
    renames = f"{feed.key} AS record_id, {feed.times[0]} AS time_from, {feed.times[1]} AS time_to"
    return (
        f"SELECT '{feed.name}' AS feed, * RENAME ({renames}) FROM {split_csv_sql(feed)}"
    )


LOAD_CSV_STAGING = f"""
SELECT line_id, feed, batch_date, malformed, record_id, vehicle_id, qr_code, time_from, time_to,
    start_lat, start_lng, end_lat, end_lng, gross_amount
FROM ({union_per_feed(_staged_lines_sql)})"""

CLASSIFY_VIOLATIONS = f"WITH {STAGED_LOADS} " + union_per_feed(
    lambda feed: f"""
SELECT '{feed.name}' AS feed, line_id, unnest(fault) FROM {feed.name}_checked WHERE fault IS NOT NULL"""
)

DELIVERY_VERDICTS = f"WITH {STAGED_LOADS} " + union_per_feed(lambda feed: f"""
SELECT '{feed.name}' AS feed, batch_date, count(*) AS n_rows, count(*) FILTER ({feed.key} = '{feed.key}') AS n_headers,
    count(*) FILTER ({feed.key} IS NULL) AS n_keyless, count(fault) AS n_faulty, count(fault) = 0 AS accepted,
    min(line_id) FILTER (fault IS NOT NULL) AS first_line_id,
    arg_min(fault.violation, line_id) FILTER (fault IS NOT NULL) AS violation,
    arg_min(fault.column_name, line_id) FILTER (fault IS NOT NULL) AS column_name
FROM {feed.name}_checked GROUP BY batch_date""")

INGEST_DEPLOYMENTS = f"WITH {build_load_ctes(DEPLOYMENT_FEED)} FROM deployment_loaded"

INGEST_PICKUPS = f"WITH {build_load_ctes(PICKUP_FEED)} FROM pickup_loaded"

INGEST_RIDES = f"""
WITH {build_load_ctes(RIDE_FEED)}
SELECT * EXCLUDE (loaded_on), {great_circle("6378168")} AS distance_meters, loaded_on FROM ride_loaded"""

DUPLICATE_LOG = f"WITH {STAGED_LOADS} " + union_per_feed(
    lambda feed: f"SELECT id, table_name, run_id FROM {feed.name}_log"
)

MAINTAIN_KEY_INDEX = f"WITH {STAGED_LOADS} " + union_per_feed(lambda feed: f"""
SELECT '{feed.name}' AS feed, l.{feed.key} AS record_id, loaded_on, min(line_id) AS line_id
FROM {feed.name}_loaded l LEFT JOIN {feed.name}_accepted a ON a.{feed.key} = l.{feed.key} AND batch_date = loaded_on
GROUP BY 1, 2, 3""")

MERGE_QR_CODES = f"""
WITH {build_load_ctes(PICKUP_FEED)}
SELECT *, NULL::DATE AS loaded_on FROM qr_codes
UNION ALL (
    SELECT qr_code, vehicle_id, batch_date FROM pickup_accepted WHERE qr_code NOT IN (SELECT qr_code FROM qr_codes)
    QUALIFY row_number() OVER (PARTITION BY qr_code ORDER BY batch_date, vehicle_id) = 1)"""

QUARANTINE_INGEST = f"WITH {STAGED_LOADS} " + union_per_feed(lambda feed: f"""
SELECT '{feed.name}' AS feed, line_id, batch_date, {feed.key} AS record_id, CASE
    WHEN {feed.key} IS NULL THEN 'no_key'
    WHEN {feed.key} = '{feed.key}' THEN 'header'
    WHEN fault IS NOT NULL THEN 'quarantined'
    WHEN {feed.key} IN (SELECT {feed.key} FROM {feed.table.name}) THEN 'duplicate'
    WHEN EXISTS (FROM {feed.name}_valid v WHERE v.{feed.key} = c.{feed.key} AND v.batch_date < c.batch_date)
        THEN 'duplicate'
    WHEN EXISTS (
        FROM {feed.name}_valid v
        WHERE v.{feed.key} = c.{feed.key} AND v.batch_date = c.batch_date AND v.line_id < c.line_id) THEN 'repeat'
    ELSE 'inserted' END AS outcome
FROM {feed.name}_checked c""")

INGEST_RESTART = f"""
WITH {build_load_ctes(RIDE_FEED)}
SELECT batch_date, batch_date NOT IN (FROM ride_refused) AS accepted,
    (SELECT count(*) FROM ride_loaded WHERE loaded_on = d.batch_date) AS rides_added,
    (SELECT count(*) FROM ride_log l WHERE l.batch_date = d.batch_date) AS duplicates_logged,
    (SELECT count(*) FROM ride_loaded WHERE loaded_on IS NULL OR loaded_on <= d.batch_date) AS rides_total
FROM (SELECT DISTINCT batch_date FROM staged_rides) d"""

INGEST_REPLAY = f"WITH {STAGED_LOADS} " + union_per_feed(lambda feed: f"""
SELECT '{feed.name}' AS feed, pass_no,
    if(pass_no = 1, (SELECT count(loaded_on) FROM {feed.name}_loaded), 0) AS rows_added,
    if(pass_no = 1, (SELECT count(*) FROM {feed.name}_log), (SELECT count(*) FROM {feed.name}_accepted))
        AS duplicates_logged,
    (SELECT count(*) FROM {feed.name}_loaded) AS table_rows
FROM (VALUES (1), (2)) passes(pass_no)""")

RETRACT_DELIVERY = f"""
WITH {build_load_ctes(RIDE_FEED)},
dearest AS (
    SELECT batch_date FROM ride_accepted WHERE gross_amount IS NOT NULL
    GROUP BY 1 ORDER BY avg(gross_amount) DESC, 1 LIMIT 1),
others AS (FROM ride_accepted WHERE batch_date <> (FROM dearest)),
heirs AS (SELECT DISTINCT ON (ride_id) * FROM others ORDER BY batch_date, line_id)
SELECT ride_id, l.loaded_on AS retracted_batch, l.gross_amount AS old_amount,
    if(h.batch_date IS NULL, 'deleted', 'replaced') AS outcome, h.batch_date AS loaded_on, h.gross_amount AS new_amount,
    (SELECT count(*) FROM others o WHERE o.ride_id = l.ride_id AND o.batch_date > h.batch_date) AS times_logged
FROM ride_loaded l LEFT JOIN heirs h USING (ride_id) WHERE l.loaded_on = (FROM dearest)"""

_RIDE_VALUES = ", ".join(RIDE_FEED.columns[1:])

APPLY_RIDE_CORRECTIONS = f"""
WITH {build_load_ctes(RIDE_FEED)},
copies AS (
    SELECT * REPLACE ({", ".join(f"nullif({name}, 0) AS {name}" for name in COORDINATES)}) FROM rides
    UNION ALL BY NAME FROM ride_accepted),
versions AS (
    FROM copies QUALIFY row({_RIDE_VALUES}) IS DISTINCT FROM lag(row({_RIDE_VALUES}))
        OVER (PARTITION BY ride_id ORDER BY batch_date NULLS FIRST, line_id))
SELECT ride_id, row_number() OVER w AS version_no, {_RIDE_VALUES}, batch_date AS valid_from,
    lead(batch_date) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM versions WINDOW w AS (PARTITION BY ride_id ORDER BY batch_date NULLS FIRST, line_id)"""


def _column_audit_sql(table: Table, column_no: int, field: Field) -> str:
    length = f"{field.length or 'NULL'}::INTEGER"
    return f"""
SELECT '{table.name}' AS table_name, '{field.name}' AS column_name, {column_no} AS column_no, '{field.kind}' AS kind,
    {field.required} AS required, {column_no == 1} AS is_key, {length} AS required_length, count(*) AS n_rows,
    count(*) - count({field.name}) AS n_null,
    count(*) FILTER (length({field.name}::TEXT) <> {length}) AS n_wrong_length,
    if({column_no == 1}, count(*) - count(DISTINCT {field.name}), 0) AS n_repeated
FROM {table.name}"""


CREATE_VALIDATED_TABLES = " UNION ALL ".join(
    _column_audit_sql(table, column_no, field)
    for table in VALIDATED_TABLES
    for column_no, field in enumerate(table.fields, start=1)
)
