"""Compare incoming rows by key against a much larger stored table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from kerbside.operators import bloom
from kerbside.operators.ranking import first_per_key
from kerbside.operators.sizing import is_small, max_broadcast_bytes, stored_bytes


def prefilter_by_keys(
    stored: DataFrame, incoming: DataFrame, key: str, min_size_ratio: int = 16
) -> DataFrame:
    """Drop most `stored` rows whose key is not in `incoming`, so a join scans the full history without shuffling it.

    Uses a Bloom filter sized by the incoming row count. Filtering is skipped if the filter is too large to broadcast,
    or if `stored` is small or under `min_size_ratio` times the size of `incoming`. Wider tables benefit at lower ratios.
    """
    if is_small(stored) or stored_bytes(stored) < min_size_ratio * stored_bytes(
        incoming
    ):
        return stored
    n_rows = incoming.count()
    if n_rows * bloom.BYTES_PER_KEY_IN_MEMORY > max_broadcast_bytes(
        incoming.sparkSession
    ):
        return stored
    bloom_filter = broadcast(bloom.build_bloom_filter(incoming, key, n_rows))
    return (
        bloom.probe_bloom_filter(stored, key, bloom_filter, "_possible")
        .filter("_possible")
        .drop("_possible")
    )


def select_rows_to_insert(
    incoming: DataFrame, stored: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the rows for an insert-if-absent: the first incoming row for each key that is not in `stored`.

    Rows are deduplicated before the join to avoid skew, and only the key column of `stored` is read.
    """
    return first_per_key(incoming, [key], order_by).join(
        prefilter_by_keys(stored.select(key), incoming, key), key, "left_anti"
    )
