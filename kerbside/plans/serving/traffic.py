"""Request log analytics: endpoint traffic, point-in-time dashboard metrics and near-miss lookups."""

from http import HTTPStatus
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    translate,
    unix_micros,
    when,
)

from kerbside.functions.amounts import total, total_amount
from kerbside.functions.decimals import negated
from kerbside.functions.keys import is_valid_lookup
from kerbside.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    truncate_timestamp,
    add_micros,
    utc_date,
)
from kerbside.operators.frames import explode_variants, union_by_name
from kerbside.operators.sizing import materialise_if_large
from kerbside.operators.skew import salted_join
from kerbside.operators.timeline import latest, cumulative_sum
from kerbside.plans.events import (
    to_timeline_points,
    to_ride_points,
    build_vehicle_timeline,
)
from kerbside.plans.serving.requests import (
    API,
    REPORT,
    resolve_report_vehicles,
    get_endpoint_requests,
    with_status,
)


def compute_daily_traffic(request_log: DataFrame, matches: DataFrame) -> DataFrame:
    """Count known, unknown and invalid key requests per endpoint and UTC day, with per-second and per-minute peaks."""
    status = col("status")
    is_unknown = status == HTTPStatus.NOT_FOUND.value
    is_invalid = status == HTTPStatus.BAD_REQUEST.value
    count_conditions = {
        "n_requests": lit(True),
        "n_known": ~is_unknown & ~is_invalid,
        "n_unknown": is_unknown,
        "n_invalid": is_invalid,
    }
    sums = [F.sum(name).alias(name) for name in count_conditions]
    return (
        with_status(
            get_endpoint_requests(request_log, API, REPORT), matches, request_log
        )
        .groupBy("endpoint", truncate_timestamp("requested_at", SECOND).alias("second"))
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .groupBy("endpoint", truncate_timestamp("second", MINUTE).alias("minute"))
        .agg(*sums, F.max("n_requests").alias("peak_per_second"))
        .groupBy("endpoint", utc_date("minute").alias("request_date"))
        .agg(
            *sums,
            F.max("peak_per_second").alias("peak_per_second"),
            F.max("n_requests").alias("peak_per_minute"),
        )
    )


def compute_dashboard_metrics(
    request_log: DataFrame,
    qr_codes: DataFrame,
    rides: DataFrame,
    lookback_hours: int = 168,
) -> DataFrame:
    """For each resolved report request, aggregate the vehicle's rides over the preceding `lookback_hours`.

    This avoids joining requests to rides, which would pair every request for a busy vehicle with all its rides.
    Instead, each request takes the difference between the vehicle's running totals at its window's end and start.
    """
    resolved_requests = resolve_report_vehicles(request_log, qr_codes).filter(
        isnotnull("vehicle_id")
    )
    window_bounds = explode_variants(
        materialise_if_large(
            resolved_requests.select("request_id", "vehicle_id", "requested_at")
        ),
        ["request_id", "vehicle_id"],
        {
            "edge": add_micros("requested_at", -lookback_hours * HOUR),
            "closes": lit(False),
        },
        {"edge": "requested_at", "closes": lit(True)},
    )
    # Cast to decimal so the cumulative duration stays exact however long the vehicle's history is.
    duration_micros = (
        unix_micros("time_ride_end") - unix_micros("time_ride_start")
    ).cast("decimal(20,0)")
    points = union_by_name(
        to_timeline_points(
            window_bounds,
            "edge",
            col("request_id").cast("string"),
            "request_id",
            "closes",
            precedence=0,
        ),
        to_ride_points(
            rides,
            lit(1).alias("rides"),
            "gross_amount",
            duration_micros.alias("micros"),
            precedence=1,
        ),
    )
    running_totals = build_vehicle_timeline(points).scan(
        points,
        **{name: cumulative_sum(name) for name in ("rides", "gross_amount", "micros")},
        last_ride=latest(when(isnull("request_id"), col("ts"))),
    )

    sign = when(col("closes"), 1).otherwise(-1)
    n_rides = total(sign * col("rides"))
    signed_amount = when(col("closes"), col("gross_amount")).otherwise(
        negated("gross_amount")
    )
    return (
        running_totals.filter(isnotnull("request_id"))
        .groupBy("request_id", "vehicle_id")
        .agg(
            n_rides.alias("n_rides"),
            total_amount(signed_amount).alias("revenue"),
            (total(sign * col("micros")).cast("double") / HOUR).alias("ride_hours"),
            when(n_rides > 0, F.max("last_ride")).alias("last_ride"),
        )
    )


def _normalise_key(key_column: str) -> Column:
    """Trim surrounding whitespace from a key and uppercase its ASCII letters."""
    return translate(
        btrim(key_column, lit(" \t\r\n")), ascii_lowercase, ascii_uppercase
    )


def find_near_misses(request_log: DataFrame, matches: DataFrame) -> DataFrame:
    """Find each endpoint's rejected keys that differ from a key in `matches` only by surrounding whitespace or case.

    These show how many requests lenient matching would recover, and which scanners produce malformed keys.
    """
    request_counts = (
        get_endpoint_requests(request_log, API, REPORT)
        .groupBy("endpoint", "lookup")
        .agg(count("*").alias("n_requests"))
    )
    known_keys = materialise_if_large(
        matches.filter(is_valid_lookup()).select("endpoint", "lookup")
    )
    candidates = known_keys.groupBy(
        "endpoint", _normalise_key("lookup").alias("folded")
    ).agg(F.min("lookup").alias("suggested_key"), count("*").alias("n_candidates"))
    unmatched_keys = request_counts.join(
        known_keys, known_keys.columns, "left_anti"
    ).withColumn("folded", _normalise_key("lookup"))
    near_misses = salted_join(
        materialise_if_large(unmatched_keys),
        candidates,
        ["endpoint", "folded"],
        spread_by="lookup",
    )
    return near_misses.drop("folded")
