"""Compute responses for both endpoints in batch. Keys are matched exactly, without trimming or case folding."""

import json
from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    length,
    lit,
    struct,
    when,
)

from kerbside.functions.keys import is_valid_lookup
from kerbside.operators.frames import explode_variants, union_by_name
from kerbside.operators.skew import salted_join
from kerbside.schemas import ID_LENGTH, QR_CODE_LENGTH

API, REPORT = "api", "report"
DEFAULT_DASHBOARD_URL = "https://reports.example/vehicle"

# Query string that opens the dashboard with one vehicle preselected.
DASHBOARD_FILTER = '?standalone=true&preselect_filters={"2": {"vehicle_id": "%s"}}'

_ERRORS = {
    HTTPStatus.BAD_REQUEST: f"a key has {ID_LENGTH} characters for a vehicle or {QR_CODE_LENGTH} for a QR code",
    HTTPStatus.NOT_FOUND: "no deployed vehicle has this key",
    HTTPStatus.INTERNAL_SERVER_ERROR: "several vehicles have this key",
}


def get_endpoint_requests(request_log: DataFrame, *endpoints: str) -> DataFrame:
    """Return the deduplicated requests to `endpoints`. Duplicates are combined map-side, before the shuffle."""
    return request_log.filter(col("endpoint").isin(*endpoints)).distinct()


def build_api_matches(lookups: DataFrame) -> DataFrame:
    """Aggregate the lookup table to one row per key, with `match_count` and, for unique matches, the other columns."""
    value_columns = [name for name in lookups.columns if name != "lookup"]
    match_count = count("*")
    unique_match = when(match_count == 1, F.min(struct(*value_columns)))
    matches = lookups.groupBy("lookup").agg(
        match_count.alias("match_count"), unique_match.alias("only")
    )
    return matches.select("lookup", "match_count", "only.*")


def build_report_matches(qr_codes: DataFrame) -> DataFrame:
    """Map each report endpoint key (a QR code or vehicle id from the QR table) to its vehicle."""
    keys = explode_variants(
        qr_codes,
        ["vehicle_id"],
        {"lookup": "vehicle_id", "length": lit(ID_LENGTH)},
        {"lookup": "qr_code", "length": lit(QR_CODE_LENGTH)},
    )
    return (
        keys.filter(length("lookup") == col("length"))
        .select("lookup", "vehicle_id")
        .distinct()
    )


def build_endpoint_matches(lookups: DataFrame, qr_codes: DataFrame) -> DataFrame:
    """Return the response `status` for each endpoint and known key, plus the `vehicle_id` if the match is unique."""
    api_matches = build_api_matches(lookups.select("lookup", "vehicle_id"))
    return union_by_name(
        api_matches.select(
            lit(API).alias("endpoint"),
            "lookup",
            _api_status().alias("status"),
            "vehicle_id",
        ),
        build_report_matches(qr_codes).withColumns(
            {"endpoint": lit(REPORT), "status": _report_status()}
        ),
    )


def _api_status() -> Column:
    match_count = col("match_count")
    return when(match_count == 1, HTTPStatus.OK.value).when(
        match_count > 1, HTTPStatus.INTERNAL_SERVER_ERROR.value
    )


def _report_status() -> Column:
    return when(isnotnull("vehicle_id"), HTTPStatus.PERMANENT_REDIRECT.value)


def _response_status(match_status: Column) -> Column:
    valid_key_status = coalesce(match_status, lit(HTTPStatus.NOT_FOUND.value))
    return (
        when(is_valid_lookup(), valid_key_status)
        .otherwise(HTTPStatus.BAD_REQUEST.value)
        .alias("status")
    )


def _response_body(status_column: str) -> Column:
    body = when(col(status_column) == HTTPStatus.OK.value, col("response"))
    for error, reason in _ERRORS.items():
        message = f"{error.value} {error.phrase}: {reason}."
        body = body.when(
            col(status_column) == error.value, json.dumps({"error": message})
        )
    return body.alias("body")


def _redirect_location(dashboard_url: str) -> Column:
    prefix, suffix = DASHBOARD_FILTER.split("%s")
    return concat(lit(dashboard_url + prefix), "vehicle_id", lit(suffix)).alias(
        "location"
    )


def _join_matches(
    requests: DataFrame,
    matches: DataFrame,
    join_keys: list[str],
    request_log: DataFrame | None,
) -> DataFrame:
    """Left-join requests to matches. Traffic is skewed towards a few keys, so hot keys in `request_log` are salted."""
    return salted_join(
        requests,
        matches.filter(is_valid_lookup()),
        join_keys,
        "left",
        spread_by="request_id",
        sized_like=request_log,
    )


def answer_lookups(request_log: DataFrame, lookups: DataFrame) -> DataFrame:
    """Build the response to each JSON endpoint request from the lookup table.

    The status is 400 for a key of the wrong length, 404 for an unknown key, 200 with the stored response for
    a unique match, and 500 for a QR code used by multiple vehicles.
    """
    joined = _join_matches(
        get_endpoint_requests(request_log, API),
        build_api_matches(lookups),
        ["lookup"],
        request_log,
    )
    return joined.select("*", _response_status(_api_status())).select(
        "request_id",
        "lookup",
        "status",
        coalesce("match_count", lit(0)).alias("match_count"),
        "vehicle_id",
        "event_ids",
        _response_body("status"),
    )


def resolve_report_vehicles(request_log: DataFrame, qr_codes: DataFrame) -> DataFrame:
    """Return each report request with its `vehicle_id`, which is null if the key is unknown."""
    return _join_matches(
        get_endpoint_requests(request_log, REPORT),
        build_report_matches(qr_codes),
        ["lookup"],
        request_log,
    )


def answer_reports(
    request_log: DataFrame,
    qr_codes: DataFrame,
    dashboard_url: str = DEFAULT_DASHBOARD_URL,
) -> DataFrame:
    """Build the response to each report request: a 308 redirect to the vehicle's dashboard, a 404 or a 400."""
    resolved_requests = resolve_report_vehicles(request_log, qr_codes)
    return resolved_requests.select(
        "request_id",
        "lookup",
        _response_status(_report_status()),
        "vehicle_id",
        _redirect_location(dashboard_url),
    )


def answer_keys(
    keys: DataFrame, lookups: DataFrame, qr_codes: DataFrame, dashboard_url: str
) -> DataFrame:
    """Build the same responses as `answer_lookups` and `answer_reports` for each distinct non-null `lookup`."""
    api_matches = (
        build_api_matches(lookups).drop("vehicle_id").filter(is_valid_lookup())
    )
    requested_keys = keys.select("lookup").dropna().distinct()
    joined = requested_keys.join(api_matches, "lookup", "left").join(
        build_report_matches(qr_codes), "lookup", "left"
    )
    return joined.withColumn("api_status", _response_status(_api_status())).select(
        "lookup",
        "api_status",
        "event_ids",
        _response_body("api_status"),
        _response_status(_report_status()).alias("report_status"),
        "vehicle_id",
        _redirect_location(dashboard_url),
    )


def with_status(
    requests: DataFrame, matches: DataFrame, request_log: DataFrame | None = None
) -> DataFrame:
    """Add `status` and `vehicle_id` to either endpoint's requests, using the output of `build_endpoint_matches`."""
    joined = _join_matches(requests, matches, ["endpoint", "lookup"], request_log)
    return joined.select(
        *requests.columns, _response_status(col("status")), "vehicle_id"
    )
