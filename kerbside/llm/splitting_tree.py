"""Distribute exact quotas across shards using a multivariate hypergeometric splitting tree in Spark SQL.

The root covers all shards and every source's quota of draws. Each node assigns half of its shards to each child and
splits its draws between them by sampling without replacement. This is equivalent to randomly permuting all draws, but
operates only on counts: quotas are met exactly, and shard sizes differ by at most one draw.
All randomness is derived from hashes, so a retried task produces the same rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

# Spacing between the values that `uniform` can return.
UNIFORM_STEP = 2.0**-52

_LEVELS_PER_SHUFFLE = 8


def uniform(*keys: Column | str) -> Column:
    """Return a pseudorandom number in the open interval (0, 1), determined only by the keys."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) * UNIFORM_STEP


def sample_hypergeometric(
    successes: Column, population: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in `n_draws` draws without replacement from a `population` with `successes`.

    Uses the Gumbel-max trick: select the outcome that maximises log-probability plus Gumbel noise. Tail outcomes
    whose total probability is below 1e-21 by Hoeffding's bound are skipped.
    """
    failures = population - successes
    mean = n_draws * (successes / population)
    margin = 5 * sqrt(least(successes, n_draws))
    lower_bound = greatest(lit(0), n_draws - failures, floor(mean - margin))
    upper_bound = least(successes, n_draws, ceil(mean + margin))

    def update_argmax(acc: Column, outcome: Column) -> Column:
        """Update the best outcome. `lead` is the best score so far minus the next outcome's log-probability."""
        noise = -log(-log(uniform(seed, outcome)))
        pmf_ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (n_draws - outcome)
            / (failures - n_draws + outcome + 1)
        )
        return struct(
            when(noise > acc["lead"], outcome)
            .otherwise(acc["outcome"])
            .alias("outcome"),
            (greatest(noise, acc["lead"]) - log(pmf_ratio)).alias("lead"),
        )

    initial_state = struct(
        lit(0).cast("long").alias("outcome"), lit(float("-inf")).alias("lead")
    )
    return aggregate(sequence(lower_bound, upper_bound), initial_state, update_argmax)[
        "outcome"
    ]


def assign_draws_to_shards(
    quotas: DataFrame, draws_per_shard: int, seed: int
) -> DataFrame:
    """Assign each `draw` of each `source_rank`, numbered from 0 to `quota` - 1, to one `shard`.

    Uses the fewest shards that hold at most `draws_per_shard` each. A source's draws are assigned to shards in
    ascending order. `quotas` must be small, because each tree node is a single row listing all of its sources.
    """
    positive_quotas = quotas.filter(col("quota") > 0)
    total = positive_quotas.agg(zeroifnull(F.sum("quota"))).first()[0]
    n_shards = max(1, -(-total // draws_per_shard))
    zero = lit(0).cast("long")
    share = struct(
        "source_rank", zero.alias("first"), col("quota").cast("long").alias("count")
    )
    nodes = positive_quotas.agg(sort_array(collect_list(share)).alias("shares"))
    nodes = nodes.withColumns(
        {"low": zero, "high": zero + n_shards, "size": zero + total}
    )
    for level in range((n_shards - 1).bit_length()):
        if level and level % _LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition(
                min(1 << level, quotas.sparkSession.sparkContext.defaultParallelism),
                "low",
            )
        nodes = _split_nodes(nodes, seed)
    leaves = nodes.select(col("low").alias("shard"), inline("shares"))
    draws = sequence("first", col("first") + col("count") - 1)
    return leaves.select("source_rank", explode(draws).alias("draw"), "shard")


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Build the next tree level. A node covers shards [`low`, `high`) and `size` draws in the ranges in `shares`."""

    def sample_source(acc: Column, share: Column) -> Column:
        node_seed = xxhash64(lit(seed), "low", "high", share["source_rank"])
        remaining_draws = element_at(acc["wanted"], -1)
        n_left = sample_hypergeometric(
            share["count"], acc["size"], remaining_draws, node_seed
        )
        return struct(
            (acc["size"] - share["count"]).alias("size"),
            array_append(acc["wanted"], remaining_draws - n_left).alias("wanted"),
        )

    def build_child(low: str, high: str, size: Column, is_left: bool) -> Column:
        def split_share(share: Column, index: Column) -> Column:
            n_left = col("wanted")[index] - col("wanted")[index + 1]
            first, count = (
                (share["first"], n_left)
                if is_left
                else (share["first"] + n_left, share["count"] - n_left)
            )
            return struct(
                share["source_rank"].alias("source_rank"),
                first.alias("first"),
                count.alias("count"),
            )

        shares = F.filter(
            transform("shares", split_share), lambda share: share["count"] > 0
        )
        return struct(
            col(low).alias("low"),
            col(high).alias("high"),
            size.alias("size"),
            shares.alias("shares"),
        )

    left_size = col("left_size")
    with_midpoint = nodes.withColumn("middle", expr("(low + high) div 2"))
    with_left_size = with_midpoint.withColumn(
        "left_size", expr("size * (middle - low) div (high - low)")
    )
    # `wanted` holds the number of draws the left child still needs before each source is sampled, and after the last.
    initial_state = struct("size", array(left_size).alias("wanted"))
    sampled = with_left_size.withColumn(
        "wanted", aggregate("shares", initial_state, sample_source)["wanted"]
    )
    children = array(
        build_child("low", "middle", left_size, True),
        build_child("middle", "high", col("size") - left_size, False),
    )
    return sampled.select(inline(children)).filter(col("low") < col("high"))
