"""The mapping between vehicles and QR codes. Stickers get replaced and moved, so it is not one-to-one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    when,
)

from kerbside.functions.amounts import total
from kerbside.operators.components import connected_components
from kerbside.operators.frames import union_by_name
from kerbside.operators.ranking import first_per_key
from kerbside.operators.sizing import materialise_if_large
from kerbside.operators.skew import salted_join
from kerbside.operators.timeline import lead_value, partition_sum, previous, row_number
from kerbside.plans.events import to_pickup_points, build_vehicle_timeline
from kerbside.sources.scratch import materialise


def check_one_to_one(pickups: DataFrame) -> DataFrame:
    """Return one summary row counting vehicles with multiple codes and codes shared by multiple vehicles."""
    pairs = pickups.select("vehicle_id", "qr_code").distinct()
    is_code = col("side") == "qr_code"
    has_multiple = col("count") > 1
    counts = (
        pairs.unpivot([], pairs.columns, "side", "key")
        .groupBy("side", "key")
        .count()
        .agg(
            total(when(is_code, col("count"))).alias("n_pairs"),
            count_if(~is_code).alias("n_vehicles"),
            count_if(is_code).alias("n_codes"),
            count_if(~is_code & has_multiple).alias("n_multi_code_vehicles"),
            count_if(is_code & has_multiple).alias("n_shared_codes"),
        )
    )
    one_code_per_vehicle = col("n_multi_code_vehicles") == 0
    one_to_one = one_code_per_vehicle & (col("n_shared_codes") == 0)
    return counts.withColumns(
        {"one_code_each": one_code_per_vehicle, "one_to_one": one_to_one}
    )


def build_qr_code_periods(pickups: DataFrame) -> DataFrame:
    """Group each vehicle's consecutive same-code pickups into periods, flagging codes ever seen on another vehicle."""
    points = to_pickup_points(pickups, "qr_code", precedence=0)
    timeline = build_vehicle_timeline(points)
    numbered = timeline.scan(
        points,
        before=previous("qr_code"),
        place=row_number(),
        n_all=partition_sum(lit(1)),
    )
    period_starts = numbered.filter(~col("qr_code").eqNullSafe(col("before")))
    periods = timeline.scan(
        period_starts,
        period_no=row_number(),
        valid_to=lead_value("ts"),
        next_place=lead_value("place"),
    )
    codes = pickups.groupBy("qr_code").agg(
        (F.min("vehicle_id") != F.max("vehicle_id")).alias("shared")
    )
    return salted_join(
        periods, codes, "qr_code", spread_by="record_id", sized_like=pickups
    ).select(
        "vehicle_id",
        "period_no",
        "qr_code",
        (coalesce("next_place", col("n_all") + 1) - col("place")).alias("n_pickups"),
        col("ts").alias("valid_from"),
        "valid_to",
        "shared",
    )


def find_endpoint_mismatches(
    pickups: DataFrame, deployments: DataFrame, qr_codes: DataFrame
) -> DataFrame:
    """Return codes that the JSON endpoint (based on pickups) and the report endpoint resolve differently."""
    pairs = pickups.select("qr_code", "vehicle_id").distinct()
    deployed_vehicles = deployments.select("vehicle_id").distinct()
    api_mappings = salted_join(
        pairs,
        deployed_vehicles,
        "vehicle_id",
        "left_semi",
        spread_by="qr_code",
        sized_like=pickups,
    )
    mappings = union_by_name(
        api_mappings,
        qr_codes.select("qr_code", col("vehicle_id").alias("report_vehicle_id")),
    )
    codes = mappings.groupBy("qr_code").agg(
        count("vehicle_id").alias("n_api_vehicles"),
        F.min("vehicle_id").alias("api_vehicle_id"),
        F.min("report_vehicle_id").alias("report_vehicle_id"),
    )
    mismatch_type = (
        when(col("n_api_vehicles") > 1, "ambiguous")
        .when(isnull("report_vehicle_id"), "api_only")
        .when(isnull("api_vehicle_id"), "report_only")
        .when(col("api_vehicle_id") != col("report_vehicle_id"), "different")
    )
    return codes.select(
        "qr_code", mismatch_type.alias("problem"), *codes.columns[1:]
    ).filter(isnotnull("problem"))


def find_identity_groups(pickups: DataFrame, qr_codes: DataFrame) -> DataFrame:
    """Assign each vehicle to its connected component in the graph of vehicles linked by shared codes.

    Vehicles sharing a code are linked to the one with the minimum ID rather than pairwise, so the edge count
    stays linear. Vehicles that share no code are excluded from the connected components search.
    """
    pairs = materialise_if_large(
        union_by_name(pickups, qr_codes).select("qr_code", "vehicle_id").distinct()
    )
    owners = pairs.groupBy("qr_code").agg(F.min("vehicle_id").alias("owner"))
    edges = materialise(
        salted_join(pairs, owners, "qr_code", spread_by="vehicle_id").drop("qr_code")
    )
    is_owner = col("vehicle_id") == col("owner")
    components = connected_components(
        edges.filter(~is_owner), "vehicle_id", "owner"
    ).withColumnRenamed("node", "vehicle_id")
    vehicles = (
        edges.groupBy("vehicle_id")
        .agg(count_if(is_owner).alias("n_owned"))
        .join(components, "vehicle_id", "left")
    )
    members = materialise(
        vehicles.withColumn("component", coalesce("component", "vehicle_id"))
    )
    groups = members.groupBy("component").agg(
        F.min("vehicle_id").alias("group_id"),
        count("*").alias("n_vehicles"),
        F.sum("n_owned").alias("n_codes"),
    )
    return salted_join(members, groups, "component", spread_by="vehicle_id").select(
        "vehicle_id", *groups.columns[1:]
    )


def compute_qr_code_repairs(pickups: DataFrame, qr_codes: DataFrame) -> DataFrame:
    """Compute the QR table upserts that would map each code to the vehicle from its latest pickup.

    The load never reassigns a code, so reports for a moved sticker show the wrong vehicle. `action` is `insert`
    for a code missing from the table and `reassign` for one mapped to a different vehicle.
    """
    latest_pickups = first_per_key(
        pickups, ["qr_code"], [desc("time_task_created"), desc("task_id")]
    )
    joined = latest_pickups.join(
        qr_codes.withColumnRenamed("vehicle_id", "stored_vehicle_id"), "qr_code", "left"
    )
    return joined.filter(
        ~col("vehicle_id").eqNullSafe(col("stored_vehicle_id"))
    ).select(
        "qr_code",
        when(isnull("stored_vehicle_id"), "insert")
        .otherwise("reassign")
        .alias("action"),
        "stored_vehicle_id",
        "vehicle_id",
        col("time_task_created").alias("last_seen"),
    )
