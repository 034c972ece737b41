"""Many-to-one joins that tolerate arbitrarily skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from kerbside.operators.frames import create_local_dataframe
from kerbside.operators.sizing import (
    fits_broadcast,
    is_small,
    materialise_if_large,
    sample_hot_keys,
)


def key_hash(keys: Sequence[str]) -> Column:
    """Return a fixed-size, non-null hash of a key that may be long, composite or null."""
    return xxhash64(*keys) if keys else lit(0).cast("bigint")


def hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hash and required slice count of each hot key, or None if there are no hot keys."""
    sample = sample_hot_keys(df.select(*keys), key_hash(keys))
    if sample is None:
        return None
    records = [
        {"_key_hash": key, "_slices": n_slices}
        for key, n_slices in sample.hot_slices.items()
    ]
    return create_local_dataframe(
        df.sparkSession, records, "_key_hash bigint, _slices bigint"
    )


def salted_join(
    facts: DataFrame,
    table: DataFrame,
    on: str | list[str],
    how: str = "inner",
    *,
    spread_by: Column | str,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Join `facts` to a `table` of any size, salting hot keys. `how` is inner, left, left_semi or left_anti.

    Fact rows with a hot key are salted by their `spread_by` column, and the matching table row is replicated per salt.
    Adaptive query execution is not enough here: it splits skewed joins only when both sides are shuffled for the join,
    and `table` is usually an aggregate that is already partitioned. If `facts` is expensive to compute, pass its
    materialised source as `sized_like` to sample that instead.
    """
    keys = [on] if isinstance(on, str) else on
    hot_keys_df = hot_keys(facts if sized_like is None else sized_like, keys)
    if hot_keys_df is None:
        return facts.join(table, keys, how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_slices = df.join(
            broadcast(hot_keys_df), key_hash(keys) == col("_key_hash"), "left"
        )
        return with_slices.withColumn("_salt", salt).drop("_key_hash", "_slices")

    n_slices = coalesce("_slices", lit(1))
    cast_table = table.withColumns(
        {key: col(key).cast(facts.schema[key].dataType) for key in keys}
    )
    salted_facts = add_salt(facts, pmod(xxhash64(spread_by), n_slices))
    replicated_table = add_salt(
        cast_table, explode(sequence(lit(0).cast("bigint"), n_slices - 1))
    )
    return salted_facts.join(replicated_table, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    on: str | list[str],
    how: str = "inner",
    *,
    spread_by: Column | str,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Join `facts` to a much smaller lookup `table`, such as rides to vehicles.

    The table is computed and measured first. If it fits the broadcast limit, it is broadcast to avoid shuffling `facts`;
    Spark alone would switch to a broadcast join only after that shuffle. Larger tables fall back to `salted_join`.
    """
    if is_small(facts if sized_like is None else sized_like):
        return facts.join(table, on, how)
    table = materialise_if_large(table)
    if fits_broadcast(table):
        return facts.join(broadcast(table), on, how)
    return salted_join(
        facts, table, on, how, spread_by=spread_by, sized_like=sized_like
    )
