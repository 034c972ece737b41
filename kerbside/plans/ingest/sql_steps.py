"""Reusable DuckDB SQL fragments for the validation rules and load steps."""

from collections.abc import Callable

from kerbside.schemas import FEEDS, Feed, Field

_CSV_FIELD = '("(?:[^"]|"")*"|[^",]*)'


def union_per_feed(build_query: Callable[[Feed], str]) -> str:
    return " UNION ALL BY NAME ".join(f"({build_query(feed)})" for feed in FEEDS)


def is_number(expr: str) -> str:
    return rf"regexp_full_match({expr}, '-?[0-9]{{1,20}}(\.[0-9]{{1,18}})?')"


def _matches_timestamp_format(expr: str) -> str:
    return rf"regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{{1,6}})? UTC')"


def parsed(field: Field) -> str:
    """Return SQL that casts a staged column to its declared type, yielding null if parsing fails."""
    col = field.name
    if field.kind == "decimal":
        return f"CASE WHEN {is_number(col)} THEN TRY_CAST({col} AS DECIMAL(38, 18)) END"
    if field.kind == "timestamp":
        in_range = f"{col}[1:4] > '0000' AND {col}[12:13] < '24' AND {col}[15:16] < '60' AND {col}[18:19] < '60'"
        timestamp = f"TRY_CAST(replace({col}, ' UTC', '') AS TIMESTAMP)::TIMESTAMPTZ"
        return f"CASE WHEN {_matches_timestamp_format(col)} AND {in_range} THEN {timestamp} END"
    return col


def typed_columns_sql(feed: Feed) -> str:
    return ", ".join(
        (
            f"nullif({parsed(field)}, 0) AS {field.name}"
            if field.zero_is_missing
            else f"{parsed(field)} AS {field.name}"
        )
        for field in feed.table.fields
    )


def _first_violation_sql(feed: Feed) -> str:
    parse_checks = [
        (
            f"{field.name} IS NOT NULL AND {parsed(field)} IS NULL",
            (
                "'number_syntax'"
                if field.kind == "decimal"
                else f"CASE WHEN {_matches_timestamp_format(field.name)} THEN 'time_range' ELSE 'time_syntax' END"
            ),
            field.name,
        )
        for field in feed.table.fields
        if field.kind != "text"
    ]
    null_checks = [
        (f"{field.name} IS NULL", "'not_null'", field.name)
        for field in feed.table.fields
        if field.required
    ]
    length_checks = [
        (f"length({name}) <> {length}", "'length'", name)
        for name, length in (("qr_code", 6), (feed.key, 20), ("vehicle_id", 20))
        if name in feed.columns
    ]
    cases = (
        f"WHEN {is_violated} THEN {{'violation': {violation}, 'column_name': '{name}', 'bad_value': {name}}}"
        for is_violated, violation, name in parse_checks + null_checks + length_checks
    )
    return f"CASE WHEN {feed.key} IS NULL OR {feed.key} = '{feed.key}' THEN NULL {' '.join(cases)} END"


def split_csv_sql(feed: Feed) -> str:
    """Return a subquery that parses a feed's `csv_lines` into string columns, with a `malformed` flag."""
    pattern = ",".join([_CSV_FIELD] * len(feed.columns))
    select_list = ", ".join(
        f"""CASE WHEN malformed THEN NULL WHEN raw.{name} LIKE '"%' THEN replace(raw.{name}[2:-2], '""', '"')
            ELSE nullif(raw.{name}, '') END AS {name}"""
        for name in feed.columns
    )
    return rf"""(
    SELECT line_id, batch_date, malformed, {select_list}
    FROM (
        SELECT *, NOT regexp_full_match(body, '{pattern}') AS malformed,
            regexp_extract(body, '^{pattern}$', {feed.columns}) AS raw
        FROM (SELECT *, regexp_replace(line, '\r$', '') AS body FROM csv_lines WHERE feed = '{feed.name}')))"""


def build_load_ctes(feed: Feed, from_files: bool = False) -> str:
    """Build the CTEs that load one feed: `<feed>_checked`, `_valid`, `_refused`, `_accepted`, `_loaded` and `_log`."""
    name = feed.name
    key = feed.key
    target = feed.table.name
    source = (
        split_csv_sql(feed)
        if from_files
        else f"(SELECT *, false AS malformed FROM {feed.staging_name})"
    )
    return f"""
{name}_checked AS (SELECT *, {_first_violation_sql(feed)} AS fault FROM {source}),
{name}_valid AS (SELECT line_id, batch_date, {typed_columns_sql(feed)} FROM {name}_checked
    WHERE {key} <> '{key}' AND fault IS NULL),
{name}_refused AS (SELECT batch_date FROM {name}_checked WHERE malformed OR fault IS NOT NULL),
{name}_accepted AS (SELECT * FROM {name}_valid WHERE batch_date NOT IN (FROM {name}_refused)),
{name}_loaded AS (
    SELECT *, NULL::DATE AS loaded_on FROM {target}
    UNION ALL (
        SELECT {", ".join(feed.columns)}, batch_date FROM {name}_accepted
            WHERE {key} NOT IN (SELECT {key} FROM {target})
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY batch_date, line_id) = 1)),
{name}_log AS (
    SELECT {key} AS id, '{name}' AS table_name, '{name}_' || batch_date AS run_id, batch_date FROM {name}_accepted a
    WHERE {key} IN (SELECT {key} FROM {target})
        OR EXISTS (FROM {name}_accepted e WHERE e.{key} = a.{key} AND e.batch_date < a.batch_date))"""


STAGED_LOADS = ",".join(build_load_ctes(feed) for feed in FEEDS)
FILE_LOADS = ",".join(build_load_ctes(feed, from_files=True) for feed in FEEDS)
LOADED_TABLES = tuple(f"{feed.name}_loaded" for feed in FEEDS)
