"""Holdout evaluation on the last week of rides, which must be excluded from training."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_micros, unix_micros

from kerbside.functions.times import DAY

log = logging.getLogger(__name__)

HOLDOUT_DAYS = 7


def get_holdout_start(rides: DataFrame) -> Column:
    """Return the start of the seven UTC days ending on the latest ride's date, as a literal for predicate pushdown."""
    (latest_micros,) = rides.agg(unix_micros(F.max("time_ride_start"))).first()
    return timestamp_micros(lit(((latest_micros or 0) // DAY - HOLDOUT_DAYS + 1) * DAY))


def with_holdout_metrics(
    results: DataFrame, column: str, metrics: Mapping[str, float | None]
) -> DataFrame:
    """Log the non-null holdout metrics and attach them to `column` as metadata, which is preserved in Parquet."""
    non_null_metrics = {
        name: value for name, value in metrics.items() if value is not None
    }
    log.info(
        "Held-out quality of %s: %s", column, non_null_metrics or "nothing to test on"
    )
    return results.withMetadata(column, non_null_metrics)
