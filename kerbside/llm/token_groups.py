"""Set similarity join using a token-group matrix (Li, Yu and Koudas, 2021).

Similar sets are partitioned into groups of bounded size, and each group stores the union of its members' tokens as one
row of the matrix. A query's overlap with that union is an upper bound on its overlap with any member, so it probes only
the groups whose bound meets the required overlap. Grouping affects only performance; every link is found.

Each pair is evaluated once, with the smaller set as the query. Probing a group multiplies the incidence matrices of a
tile of queries and the group's members, and produces one row per linked set rather than one per pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    reverse,
    sort_array,
    struct,
    when,
    xxhash64,
)

from kerbside.llm.batches import map_batches
from kerbside.operators.components import connected_components
from kerbside.operators.frames import union_by_name
from kerbside.operators.skew import lookup_join, salted_join
from kerbside.sources.scratch import materialise, materialise_and_clean_up

_ANCHOR_CANDIDATES = 4
_PRODUCT_COLUMNS = 2048
_HOT_ANCHOR_GROUPS = 8
_LINKS_SCHEMA = pa.schema(
    {"set_id": pa.int64(), "root": pa.int64(), "n_links": pa.int64()}
)


@dataclass(frozen=True)
class GroupSizeLimit:
    """Approximate limits on the number of sets and total tokens in one group or query tile."""

    sets: int = 512
    tokens: int = 262_144


def link_sets(
    sets: DataFrame, percent: int, limit: GroupSizeLimit, count_links: bool
) -> DataFrame:
    """Link sets whose Jaccard similarity is at least `percent` percent.

    `sets` must be materialised, with columns `set_id`, `size`, `copies` and `tokens` (sorted ascending). `tokens` may
    omit tokens that are unique to one set. Each linked set produces one or more rows. The edges from `set_id` to `root`
    form the same connected components as the links, and a set's `n_links` sum to the total `copies` of its neighbours.
    If `count_links` is false, that sum is only a positive lower bound, and comparisons are skipped within the already
    connected part of a large near-duplicate cluster.
    """

    def build_links() -> DataFrame:
        anchors = choose_anchors(sets)
        if not count_links:
            anchors = _connect_hot_anchor_sets(sets, anchors, percent, limit)
        groups = materialise(build_groups(sets, anchors, percent, limit))
        candidates = _split_by_size_limit(
            materialise(find_candidate_groups(groups, percent)), "group", limit
        )
        queries = lookup_join(
            sets,
            candidates.select("set_id", "group", "piece"),
            "set_id",
            spread_by="set_id",
        )
        tiles = queries.groupBy("group", "piece").agg(_collect_sets().alias("queries"))
        probed = lookup_join(
            groups,
            candidates.select("group").distinct(),
            "group",
            "left_semi",
            spread_by="group",
        )
        known_links = anchors.filter(isnotnull("root")).select(
            "set_id", "root", lit(1).alias("n_links")
        )
        return union_by_name(
            _find_group_links(percent, groups, tiles.join(probed, "group")), known_links
        )

    return materialise_and_clean_up(sets.sparkSession, build_links)


def choose_anchors(sets: DataFrame) -> DataFrame:
    """Return each set's `set_id` and `size`, an `anchor` token that similar sets likely share, and a null `root`.

    A set's smallest tokens form a MinHash sample. Its anchor is the sampled token that occurs in the most samples, so
    near-duplicates are grouped together even if an edit has changed their minimum token.
    """
    samples = materialise(
        sets.select(
            "set_id",
            "size",
            explode(F.slice("tokens", 1, _ANCHOR_CANDIDATES)).alias("token"),
        )
    )
    with_counts = salted_join(
        samples,
        materialise(samples.groupBy("token").count()),
        "token",
        spread_by="set_id",
    )
    anchor = F.max(struct("count", "token"))["token"].alias("anchor")
    return materialise(
        with_counts.groupBy("set_id", "size").agg(
            anchor, lit(None).cast("long").alias("root")
        )
    )


def build_groups(
    sets: DataFrame, anchors: DataFrame, percent: int, limit: GroupSizeLimit
) -> DataFrame:
    """Split each anchor's sets into groups, returning each `group` with its `members` and the `union` of their tokens.

    `smallest` is the minimum member size, and `reach` is the maximum size of a query that could link to a member.
    """
    assignments = _split_by_size_limit(anchors, "anchor", limit).select(
        "set_id", "anchor", "root", "piece"
    )
    size = col("size")
    max_query_size = least(
        size, floor(F.size("tokens").cast("long") * (100 + percent) / percent) - size
    )
    groups = (
        lookup_join(sets, assignments, "set_id", spread_by="set_id")
        .groupBy("anchor", "root", xxhash64("anchor", "root", "piece").alias("group"))
        .agg(
            _collect_sets().alias("members"),
            F.min(size).alias("smallest"),
            F.max(max_query_size).alias("reach"),
        )
    )
    return groups.withColumn(
        "union", sort_array(array_distinct(flatten("members.tokens")))
    )


def find_candidate_groups(groups: DataFrame, percent: int) -> DataFrame:
    """Find the groups that each set must probe besides its own, as rows of `set_id`, `size` and `group`.

    The overlap bound counts the set's probed tokens found in the group's matrix row, plus all of its unprobed tokens.
    Anchors are pruned before being expanded into groups: those whose `reach` is below the set's size, and the set's own
    anchor if it is already known to be connected.
    """
    matrix = groups.select(
        "group", "anchor", "smallest", "reach", explode("union").alias("token")
    )
    probes = materialise(_columns_to_read(groups, matrix, percent))
    probe_tokens = probes.select("token").distinct()
    entries = materialise(
        lookup_join(matrix, probe_tokens, "token", "left_semi", spread_by="group")
    )

    size = col("size")
    size_filter = col("reach") >= col("size")
    anchor_entries = materialise(
        entries.groupBy("token", "anchor").agg(F.max("reach").alias("reach"))
    )
    is_connected = isnotnull("root") & (col("anchor") == col("home_anchor"))
    candidates = (
        lookup_join(probes, anchor_entries, "token", spread_by="set_id")
        .filter(size_filter & ~is_connected)
        .drop("reach")
    )
    bounds = (
        lookup_join(candidates, entries, ["token", "anchor"], spread_by="set_id")
        .filter(size_filter & (col("group") != col("home")))
        .groupBy("set_id", "size", "group", "smallest")
        .agg((F.sum("weight") + F.max("unread")).alias("bound"))
    )
    meets_threshold = meets_jaccard_threshold(
        col("bound"), size, greatest(size, "smallest"), percent
    )
    return bounds.filter(meets_threshold).select("set_id", "size", "group")


def _columns_to_read(groups: DataFrame, matrix: DataFrame, percent: int) -> DataFrame:
    """Return a representative `token` and `weight` for each matrix column a set probes, and its `unread` token count.

    Tokens that occur in exactly the same groups, such as those of a shared passage, are collapsed into one column.
    As in prefix filtering, a set probes its rarest columns until the remaining ones alone cannot provide the required
    overlap. Dense boilerplate columns are therefore rarely read.
    """
    columns = matrix.groupBy("token").agg(
        count("*").alias("spread"), bit_xor("group").alias("column")
    )
    members = groups.selectExpr(
        "group AS home", "anchor AS home_anchor", "root", "inline(members)"
    )
    tokens = members.withColumn("token", explode("tokens")).drop("tokens")
    weights = (
        lookup_join(
            tokens,
            materialise(columns.filter(col("spread") > 1)),
            "token",
            spread_by="set_id",
        )
        .groupBy("set_id", "home", "home_anchor", "root", "size", "spread", "column")
        .agg(F.min("token").alias("token"), count("*").alias("weight"))
    )
    size = col("size")
    set_window = Window.partitionBy("set_id")
    frequency_window = set_window.orderBy(desc("spread"), "column")
    flagged = weights.withColumn(
        "is_read",
        meets_jaccard_threshold(
            F.sum("weight").over(frequency_window), size, size, percent
        ),
    )
    n_unread = F.sum(when(col("is_read"), 0).otherwise(col("weight"))).over(set_window)
    return (
        flagged.withColumn("unread", n_unread)
        .filter("is_read")
        .drop("spread", "column", "is_read")
    )


def _connect_hot_anchor_sets(
    sets: DataFrame, anchors: DataFrame, percent: int, limit: GroupSizeLimit
) -> DataFrame:
    """Find connected components among the sets of hot anchors, and assign each component its own `root` and anchor.

    These sets are grouped twice, first by their smallest tokens and then by their largest. The links within those
    groups recover almost all connectivity, even when a cluster spans several anchors.
    """
    hot_sets = (
        _split_by_size_limit(anchors, "anchor", limit)
        .filter(col("pieces") > _HOT_ANCHOR_GROUPS)
        .select(*anchors.columns)
    )
    if hot_sets.isEmpty():
        return anchors
    members = lookup_join(
        sets, hot_sets.select("set_id"), "set_id", "left_semi", spread_by="set_id"
    )
    both_anchors = materialise(
        union_by_name(
            hot_sets, choose_anchors(members.withColumn("tokens", reverse("tokens")))
        )
    )
    roots = connected_components(
        _find_group_links(percent, build_groups(sets, both_anchors, percent, limit)),
        "set_id",
        "root",
    )
    with_roots = anchors.drop("root").join(
        roots.toDF("set_id", "root"), "set_id", "left"
    )
    return materialise(with_roots.withColumn("anchor", coalesce("root", "anchor")))


def _find_group_links(percent: int, groups: DataFrame, *tiles: DataFrame) -> DataFrame:
    """Find links within each group, and between each tile of `queries` and the group it is joined to."""
    comparisons = union_by_name(
        groups.withColumn("queries", lit(None).cast(groups.schema["members"].dataType)),
        *tiles,
    )
    return map_batches(
        comparisons.select("members", "union", "queries"),
        partial(_compare_groups, percent=percent),
        _LINKS_SCHEMA,
    )


def meets_jaccard_threshold(overlap, size, other_size, percent: int):
    """Check whether two sets with the given sizes and overlap meet the Jaccard threshold. Accepts columns or arrays."""
    return overlap * (100 + percent) >= (size + other_size) * percent


def _collect_sets() -> Column:
    return collect_list(struct("set_id", "size", "copies", "tokens"))


def _split_by_size_limit(df: DataFrame, key: str, limit: GroupSizeLimit) -> DataFrame:
    """Hash each key's sets into enough buckets (`piece`) to meet the approximate size limit."""
    load = greatest(col("size") / limit.tokens, lit(1 / limit.sets))
    oversized_keys = materialise(
        df.groupBy(key).agg(ceil(F.sum(load)).alias("pieces")).filter(col("pieces") > 1)
    )
    with_bucket_counts = lookup_join(
        df, oversized_keys, key, "left", spread_by="set_id"
    )
    return with_bucket_counts.withColumn(
        "piece", pmod(xxhash64("set_id", key), coalesce("pieces", lit(1)))
    )


class _SetBatch:
    """The sets of a group or tile as NumPy arrays. `owners` maps each entry in `tokens` to the index of its set."""

    def __init__(self, sets: pa.StructArray):
        *scalar_columns, tokens = sets.flatten()
        self.ids, self.sizes, self.copies = (
            column.to_numpy() for column in scalar_columns
        )
        self.tokens = tokens.flatten().to_numpy()
        self.owners = np.repeat(
            np.arange(len(self.ids)), tokens.value_lengths().to_numpy()
        )

    def incidence(self, columns: np.ndarray) -> np.ndarray:
        """Build the set-by-token incidence matrix for the tokens in `columns`, which must be sorted ascending."""
        in_range = np.flatnonzero(
            (self.tokens >= columns[0]) & (self.tokens <= columns[-1])
        )
        positions = np.searchsorted(columns, self.tokens[in_range])
        is_match = columns[positions] == self.tokens[in_range]
        matrix = np.zeros((len(self.ids), len(columns)), np.float32)
        matrix[self.owners[in_range[is_match]], positions[is_match]] = 1
        return matrix


def _compare_groups(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Compare each group with its query tile, or with itself if the tile is null."""
    for batch in batches:
        links = []
        for group_sets, union, tile in zip(*batch.columns, strict=True):
            if tile.is_valid or len(group_sets) > 1:
                members = _SetBatch(group_sets.values)
                queries = _SetBatch(tile.values) if tile.is_valid else members
                links.append(
                    _summarise_links(
                        queries,
                        members,
                        _compute_link_matrix(
                            queries, members, union.values.to_numpy(), percent
                        ),
                    )
                )
        if links:
            yield pa.record_batch(list(np.concatenate(links, axis=1)), _LINKS_SCHEMA)


def _compute_link_matrix(
    queries: _SetBatch, members: _SetBatch, union: np.ndarray, percent: int
) -> np.ndarray:
    """Return a boolean matrix of links from queries to larger members, breaking size ties by id.

    The matrix product covers only the tokens of queries whose exact overlap with `union` meets the threshold.
    """
    positions = np.searchsorted(union, queries.tokens).clip(max=len(union) - 1)
    in_union = union[positions] == queries.tokens
    bounds = np.bincount(queries.owners[in_union], minlength=len(queries.ids))
    sizes = queries.sizes[:, None]
    is_smaller = (sizes < members.sizes) | (
        (sizes == members.sizes) & (queries.ids[:, None] < members.ids)
    )
    is_candidate = is_smaller & meets_jaccard_threshold(
        bounds[:, None], sizes, members.sizes, percent
    )

    column_mask = np.zeros(len(union), bool)
    column_mask[positions[in_union & is_candidate.any(axis=1)[queries.owners]]] = True
    columns = union[column_mask]
    overlaps = np.zeros(is_candidate.shape, np.int64)
    for start in range(0, len(columns), _PRODUCT_COLUMNS):
        chunk = columns[start : start + _PRODUCT_COLUMNS]
        overlaps += (queries.incidence(chunk) @ members.incidence(chunk).T).astype(
            np.int64
        )
    return is_candidate & meets_jaccard_threshold(
        overlaps, sizes, members.sizes, percent
    )


def _summarise_links(
    queries: _SetBatch, members: _SetBatch, link_matrix: np.ndarray
) -> np.ndarray:
    """Return each linked set's id, the minimum id in its component and its link count, all local to this tile."""
    query_idx, member_idx = np.nonzero(link_matrix)
    ids, endpoints = np.unique(
        np.concatenate([queries.ids[query_idx], members.ids[member_idx]]),
        return_inverse=True,
    )
    n_links = np.bincount(
        endpoints,
        np.concatenate([members.copies[member_idx], queries.copies[query_idx]]),
    )
    roots = np.arange(len(ids))
    neighbours = np.roll(endpoints, len(query_idx))
    while (roots[endpoints] != roots[neighbours]).any():
        np.minimum.at(roots, endpoints, roots[neighbours])
        roots = roots[roots]
    return np.stack([ids, ids[roots], n_links.astype(np.int64)])
