"""Apply corrections from redelivered rides to a versioned ride table (SCD Type 2).

A record creates a new version if it differs from the previous record for the same ride. Consecutive duplicates
therefore create no version, while reverting to earlier values does.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct

from kerbside.functions.parsing import zero_as_null
from kerbside.operators.frames import union_by_name
from kerbside.operators.new_keys import prefilter_by_keys
from kerbside.operators.sizing import materialise_if_large
from kerbside.operators.timeline import Timeline, lead_value, previous, cumulative_sum
from kerbside.plans.ingest.ledger import record_runs
from kerbside.plans.ingest.loading import get_accepted_rows, validate_deliveries
from kerbside.plans.ingest.validation import typed_columns
from kerbside.schemas import COORDINATES, RIDE_FEED, RIDES, Feed
from kerbside.sources.warehouse import Snapshot, Transaction

RIDE_VERSIONS = "ride_versions"

# Use a separate feed name so the ledger tracks these runs independently of the regular ride load.
_FEED = Feed("ride_version", RIDE_FEED.table)
_KEY_COLUMNS = ("ride_id", "version_no")
_VALUE_COLUMNS = RIDES.columns[1:]


def init_ride_versions(tables: Transaction, rides: DataFrame) -> None:
    """Write each stored ride as version 1. Zero coordinates become null, as they do for delivered rows."""
    null_date = lit(None).cast("date")
    initial_versions = rides.withColumns(
        {name: zero_as_null(col(name)) for name in COORDINATES}
    ).withColumns(
        {
            "version_no": lit(1).cast("bigint"),
            "valid_from": null_date,
            "valid_to": null_date,
        }
    )
    tables.replace(RIDE_VERSIONS, _to_version_rows(initial_versions))


def apply_corrections(tables: Transaction, staged: DataFrame) -> None:
    """Upsert new versions from accepted deliveries not yet applied, and close the versions they supersede."""
    runs = validate_deliveries(tables, _FEED, staged)
    accepted = get_accepted_rows(staged, _FEED, runs)
    incoming = accepted.select(
        *typed_columns(_FEED),
        "batch_date",
        "line_id",
        col("batch_date").alias("valid_from")
    )
    current = prefilter_by_keys(
        get_current_versions(tables), accepted, "ride_id", min_size_ratio=1
    )
    combined = materialise_if_large(union_by_name(current, incoming))

    timeline = Timeline(combined, ["ride_id"], ["batch_date", "line_id"])
    with_previous = timeline.scan(combined, before=previous(struct(*_VALUE_COLUMNS)))
    changes = with_previous.filter(
        ~struct(*_VALUE_COLUMNS).eqNullSafe(col("before"))
    ).withColumnRenamed("version_no", "written")
    version_no = cumulative_sum(coalesce("written", lit(1)))
    versions = timeline.scan(
        changes.drop("valid_to"),
        version_no=version_no,
        valid_to=lead_value("batch_date"),
    )
    tables.upsert(
        RIDE_VERSIONS,
        _to_version_rows(versions.filter(isnull("written") | isnotnull("valid_to"))),
        _KEY_COLUMNS,
    )
    record_runs(tables, runs)


def get_current_versions(tables: Snapshot) -> DataFrame:
    """Return the latest version of each ride."""
    return tables.read(RIDE_VERSIONS).filter("is_current")


def _to_version_rows(df: DataFrame) -> DataFrame:
    return df.select(
        *_KEY_COLUMNS,
        *_VALUE_COLUMNS,
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current")
    )
