"""Mix sources according to target weights, using only Spark SQL.

A seeded hash gives each document a sampling key (`lot`) between 0 and 1, which orders a source randomly and splits it
into blocks. A source's target is a number of full epochs plus a partial one, which translates to an exact block quota.
`splitting_tree` distributes these quotas across shards. Each shard draws its blocks from the source's per-epoch
permutation and shuffles its documents locally. No step collects or sorts an entire source.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_max,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from kerbside.llm.rows import unwrap_rows, wrap_rows
from kerbside.llm.splitting_tree import UNIFORM_STEP, assign_draws_to_shards, uniform
from kerbside.operators.skew import lookup_join
from kerbside.sources.scratch import materialise

# The sources table is checked against this limit before it is ranked and broadcast.
MAX_SOURCES = 20_000

# Approximate number of documents past the cutoff that are considered to fill the shortfall in a source's last epoch.
_FILLER_CANDIDATES = 64

# A prime larger than any block count, so modular multiplication by it permutes the blocks.
_STRIDE = 2_654_435_761

# Each shard is shuffled in its own task. Above this limit, each task handles a range of consecutive shards.
_MAX_SHUFFLE_TASKS = 100_000


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. The mix has `volume` times the corpus word count, with each source capped at `max_epochs`."""

    volume: float = 1.0
    max_epochs: int = 3
    block_words: int = 16_384
    shard_blocks: int = 256
    seed: int = 0


@dataclass(frozen=True)
class Mix:
    """A planned mix of `documents`; see `plan_mix`."""

    documents: DataFrame
    seed: int
    inventory: DataFrame
    sources: DataFrame
    blocks: DataFrame

    def rows(self, with_places: bool = True) -> DataFrame:
        """Return a row for each time a document is sampled, in training order. `with_places` adds `epoch` and `shard`."""
        assigned = self._with_uses(
            wrap_rows(
                self.documents, source=col("source"), lot=_sampling_key(self.seed)
            )
        )
        n_shards = (
            self.blocks.agg(zeroifnull(F.max(array_max("draws.shard")))).first()[0] + 1
        )
        n_tasks = min(n_shards, _MAX_SHUFFLE_TASKS)
        partition_id = expr(f"int(shard * {n_tasks} div {n_shards})")
        partitioned = assigned.select("row", "lot", inline("uses")).repartitionById(
            n_tasks, partition_id
        )
        shuffled = partitioned.sortWithinPartitions("shard", xxhash64("lot", "epoch"))
        return (
            unwrap_rows(shuffled, epoch=col("epoch"), shard=col("shard"))
            if with_places
            else unwrap_rows(shuffled)
        )

    def account(self) -> DataFrame:
        """Report each input row's `size`, its source's size and `target`, its sampled words (`taken`) and `shards`."""
        return self._with_uses(self.inventory).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (col("size") * F.size("uses")).alias("taken"),
            "source",
            col("uses.shard").alias("shards"),
        )

    def _with_uses(self, df: DataFrame) -> DataFrame:
        """Add each row's epoch and shard assignments as `uses`. The last epoch may end in the middle of a block."""
        is_filler = array_contains("fillers", col("lot"))
        sampling_key = when(is_filler, col("cutoff") - UNIFORM_STEP / 2).otherwise(
            col("lot")
        )
        with_keys = _join_sources(df, self.sources).withColumn("lot", sampling_key)
        with_blocks = with_keys.withColumn("block", floor(col("lot") * col("n_blocks")))
        with_draws = lookup_join(
            with_blocks, self.blocks, ["source_rank", "block"], "left", spread_by="lot"
        )
        assignments = F.filter(
            "draws",
            lambda draw: (draw["epoch"] < col("epochs")) | (col("lot") < col("cutoff")),
        )
        return with_draws.withColumn("uses", coalesce(assignments, array()))


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def plan_mix(
    documents: DataFrame, weight: Column, config: MixConfig = MixConfig()
) -> Mix:
    """Plan a mix in which each `source` contributes words in proportion to its `weight`.

    `weight` is an expression over `source`, `source_size` and `source_rank` (zero-based, by code point, nulls last).
    Words that a source cannot supply within `max_epochs` are redistributed to the others by weight. Documents are never
    split, and each source is within half a document of its target. The result does not depend on input partitioning.

    Null is treated as a regular source. Sources with no words, or with a null or non-positive weight, are not sampled.
    Null text has size 0. Rows with the same id and text are sampled together or not at all.
    """
    doc_sizes = documents.select(
        "doc_id",
        "source",
        word_count("text").alias("size"),
        _sampling_key(config.seed).alias("lot"),
    )
    inventory = materialise(doc_sizes)
    totals = materialise(
        inventory.groupBy("source").agg(
            F.sum("size").alias("source_size"), count("*").alias("n")
        )
    )
    if totals.count() > MAX_SOURCES:
        raise ValueError(
            f"A mix weighs at most {MAX_SOURCES} sources; map finer ones to the classes to be weighed."
        )
    targets = materialise(_compute_source_targets(totals, weight, config))
    sources = targets.join(
        _compute_sampling_cutoffs(inventory, targets), "source_rank", "left"
    ).fillna({"cutoff": 0.0})
    quota = col("epochs") * col("n_blocks") + ceil(col("cutoff") * col("n_blocks"))
    sources = materialise(sources.withColumn("quota", quota))
    return Mix(
        documents,
        config.seed,
        inventory,
        sources,
        materialise(_assign_blocks_to_shards(sources, config)),
    )


def _sampling_key(seed: int) -> Column:
    return uniform(lit(seed), "doc_id", "text")


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    broadcast_sources = broadcast(sources.withColumnRenamed("source", "source_name"))
    return df.join(broadcast_sources, col("source").eqNullSafe(col("source_name")))


def _compute_source_targets(
    totals: DataFrame, weight: Column, config: MixConfig
) -> DataFrame:
    """Add each source's `n_blocks` and `target` word count, split into full `epochs` and a `remainder`.

    Uses water-filling: sources saturate in order of capacity per unit weight. Assuming that the first k are saturated
    gives a candidate level (words per unit weight) for the rest, and the true level is the maximum over all k.
    """
    ranked = totals.withColumn(
        "source_rank", row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    )
    weighted = ranked.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    size = col("source_size")
    weight = col("weight")
    target = col("target")
    capacity = when(weight > 0, size * config.max_epochs).otherwise(0)
    global_window = Window.partitionBy()
    capacity_window = Window.orderBy(try_divide(capacity, weight), "source_rank")
    remaining_words = F.sum(size).over(global_window) * config.volume - (
        F.sum(capacity).over(capacity_window) - capacity
    )
    remaining_weight = F.sum(weight).over(
        capacity_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    levels = weighted.withColumn("level", try_divide(remaining_words, remaining_weight))
    targets = levels.withColumn(
        "target", least(capacity, weight * F.max("level").over(global_window))
    ).drop("level")
    epochs = zeroifnull(floor(try_divide(target, size)))
    n_blocks = greatest(ceil(size / config.block_words), lit(1))
    return targets.withColumns(
        {"epochs": epochs, "remainder": target - epochs * size, "n_blocks": n_blocks}
    )


def _compute_sampling_cutoffs(inventory: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source with a remainder, find the `cutoff`: the lowest sampling key whose document no longer fits.

    Word counts are first accumulated over sqrt(n) buckets of a source's n documents, then within the bucket where the
    running total exceeds the remainder. `fillers` holds the sampling keys of the documents that best close the
    remaining gap. Those documents are later moved to just before the cutoff.
    """
    words = col("words")
    remainder = col("remainder")

    def compute_prefix_sums(df: DataFrame, order_col: str) -> DataFrame:
        sums = df.groupBy("source_rank", "remainder", order_col).agg(
            F.sum("size").alias("words")
        )
        return sums.withColumn(
            "before",
            F.sum(words).over(Window.partitionBy("source_rank").orderBy(order_col))
            - words,
        )

    docs = _join_sources(inventory, targets.filter(remainder > 0))
    docs = docs.withColumn("cell", floor(col("lot") * sqrt("n")))
    buckets = compute_prefix_sums(docs, "cell").withColumn(
        "remainder", remainder - col("before")
    )
    cutoff_buckets = buckets.filter((remainder >= 0) & (remainder < words)).select(
        "source_rank", "cell", "remainder"
    )
    key_totals = compute_prefix_sums(
        docs.drop("remainder").join(broadcast(cutoff_buckets), ["source_rank", "cell"]),
        "lot",
    )
    gaps = key_totals.selectExpr(
        "source_rank", "lot AS cutoff", "remainder - before AS gap", "words"
    )
    gaps = gaps.filter("gap >= 0 AND gap < words").drop("words")
    is_candidate = col("lot").between(
        col("cutoff"), col("cutoff") + _FILLER_CANDIDATES / col("n")
    )
    candidate_docs = docs.join(broadcast(gaps), "source_rank").filter(is_candidate)
    candidates = candidate_docs.groupBy(*gaps.columns, "lot").agg(
        F.sum("size").alias("words")
    )
    return (
        candidates.groupBy(*gaps.columns)
        .agg(_select_best_fillers().alias("fillers"))
        .drop("gap")
    )


def _select_best_fillers() -> Column:
    """Build an aggregate that fills the `gap` greedily in key order, or with a single candidate if that is closer."""

    def make_selection(error: Column, keys: Column) -> Column:
        return struct(error.alias("miss"), keys.alias("lots"))

    def add_if_fits(acc: Column, candidate: Column) -> Column:
        updated = make_selection(
            acc["miss"] - candidate["words"],
            array_append(acc["lots"], candidate["lot"]),
        )
        return when(candidate["words"] <= acc["miss"], updated).otherwise(acc)

    initial = make_selection(col("gap"), array().cast("array<double>"))
    greedy_selection = aggregate(
        sort_array(collect_list(struct("lot", "words"))), initial, add_if_fits
    )
    return least(
        greedy_selection,
        F.min(make_selection(F.abs(col("gap") - col("words")), array("lot"))),
    )["lots"]


def _assign_blocks_to_shards(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Return the shard assignments (`draws`) for each source block, with at most one shard per epoch."""
    assigned = assign_draws_to_shards(sources, config.shard_blocks, config.seed).join(
        broadcast(sources), "source_rank"
    )
    n_blocks = col("n_blocks")
    epoch = expr("draw div n_blocks")
    blocks_in_epoch = least(n_blocks, col("quota") - epoch * n_blocks)
    offset = pmod(xxhash64(lit(config.seed), "source_rank", epoch), blocks_in_epoch)
    block = (col("draw") % n_blocks * _STRIDE + offset) % blocks_in_epoch
    draws = assigned.select(
        "source_rank",
        block.alias("block"),
        struct(epoch.alias("epoch"), "shard").alias("draw"),
    )
    return draws.groupBy("source_rank", "block").agg(
        sort_array(collect_list("draw")).alias("draws")
    )
