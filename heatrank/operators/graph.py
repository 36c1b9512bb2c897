"""Connected components by graph contraction, checkpointing the edge list at each iteration."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from heatrank.operators.lookup import Lookup
from heatrank.storage import materialize_with_size


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one ``(node, component)`` row per node of the undirected edges ``(node, other)``.

    Each component is labelled with one of its nodes. Nodes with only self-loops are omitted.

    Each iteration merges every node into the neighbour with the smallest hash. This shrinks any
    graph by a constant factor, so even a long chain takes O(log n) iterations (Boegeholz, Brand and
    Todor, "In-database connected component analysis", 2020).
    """
    edges, remaining_size = materialize_with_size(_simplify_edges(edges))
    mappings: list[Lookup] = []
    while remaining_size:
        mapping = Lookup(_min_hash_representatives(edges, seed=len(mappings)))
        mappings.append(mapping)
        edges, remaining_size = materialize_with_size(
            _simplify_edges(_relabel_edges(_relabel_edges(edges, mapping), mapping))
        )
    if not mappings:
        return edges.select("node", col("other").alias("component"))

    # Compose the mappings in reverse, smallest first, to keep the total work linear.
    labels = mappings.pop()
    for previous_mapping in reversed(mappings):
        assignments = previous_mapping.frame.select(
            col("node").alias("start"), col("component").alias("node")
        )
        composed = labels.join(assignments, ["node"], "left").select(
            col("start").alias("node"), coalesce("component", "node").alias("component")
        )
        labels = Lookup(composed)
    return labels.frame


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate edges regardless of direction."""
    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    return edges.filter(col("node") != col("other")).select(*endpoints).distinct()


def _min_hash_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours."""
    endpoints = array("node", "other")
    candidates = edges.select(
        explode(endpoints).alias("node"), endpoints.alias("ends")
    ).select("node", explode("ends").alias("choice"))
    representative = min_by("choice", xxhash64(lit(seed), "choice"))
    return candidates.groupBy("node").agg(representative.alias("component"))


def _relabel_edges(edges: DataFrame, mapping: Lookup) -> DataFrame:
    """Replace each edge's first endpoint with its representative, then swap the endpoints."""
    joined = mapping.join(edges, ["node"])
    return joined.select(col("other").alias("node"), col("component").alias("other"))
