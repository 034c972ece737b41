"""Connected components by randomised contraction (after Bögeholz, Brand and Todor, 2020).

In each iteration, every node points to its neighbour with the lowest hash. It is then relabelled as that neighbour or
that neighbour's target, whichever has the lower hash. Edges between nodes with the same label are dropped: a star
contracts in one iteration, and a chain of any length shrinks by a constant factor. A high-degree node costs only a
partial aggregate and a salted join. Each iteration is materialised to shared storage, so losing an executor recomputes
only part of one iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from kerbside.operators.frames import explode_variants
from kerbside.operators.sizing import materialise_if_large
from kerbside.operators.skew import salted_join
from kerbside.sources.scratch import materialise, materialise_and_clean_up


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each `node` that has an edge to another node with its `component`, the ID of a node in that component.

    Node IDs may be of any orderable type and must not be null. `edges` is read once.
    """
    pairs = edges.select(col(src_col).alias("a"), col(dst_col).alias("b"))
    return materialise_and_clean_up(
        edges.sparkSession, lambda: _compute_components(pairs)
    )


def _compute_components(pairs: DataFrame) -> DataFrame:
    edges = materialise(_simplify_edges(pairs))
    label_maps = []
    while not edges.isEmpty():
        label_maps.append(materialise(_choose_node_labels(edges, seed=len(label_maps))))
        edges = materialise(_contract_edges(edges, label_maps[-1]))

    components = (label_maps.pop() if label_maps else edges).toDF("node", "component")
    for label_map in reversed(label_maps):
        resolved = salted_join(
            label_map,
            components.toDF("name", "component"),
            "name",
            "left",
            spread_by="node",
        )
        components = resolved.select(
            "node", coalesce("component", "name").alias("component")
        )
    return components


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    non_loops = edges.filter(col("a") != col("b"))
    return non_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_node_labels(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(node: str) -> Column:
        return struct(xxhash64(lit(seed), node).alias("hash"), col(node).alias("name"))

    adjacency = explode_variants(
        edges, [], {"node": "a", "neighbour": "b"}, {"node": "b", "neighbour": "a"}
    )
    pointers = materialise_if_large(
        adjacency.groupBy("node").agg(
            F.min(sort_key("neighbour"))["name"].alias("next")
        )
    )
    two_hops = salted_join(
        pointers, pointers.toDF("next", "after_next"), "next", spread_by="node"
    )
    return two_hops.select(
        "node", least(sort_key("next"), sort_key("after_next"))["name"].alias("name")
    )


def _contract_edges(edges: DataFrame, label_map: DataFrame) -> DataFrame:
    a_relabelled = salted_join(edges, label_map.toDF("a", "new_a"), "a", spread_by="b")
    relabelled = salted_join(
        a_relabelled, label_map.toDF("b", "new_b"), "b", spread_by="a", sized_like=edges
    )
    return _simplify_edges(
        relabelled.select(col("new_a").alias("a"), col("new_b").alias("b"))
    )
