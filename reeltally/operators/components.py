"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration maps every node to a representative, the lowest-hashed node in its neighbourhood, and
relabels the edges accordingly. This is expected to eliminate a constant fraction of the nodes, so
even a long chain takes a logarithmic number of iterations, each on a smaller graph than the last.
"""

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
    when,
    xxhash64,
)

from reeltally.frames import empty_frame
from reeltally.operators.joins import lookup_join, estimate_size_bytes
from reeltally.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of undirected edges (``a``, ``b``) with its ``component``, a member's id.

    Nodes are 64-bit integers. Self-loops are ignored, so nodes with no other edges are omitted.
    """
    contractions = []
    while True:
        edges = materialize(_normalise_edges(edges))
        if edges.isEmpty():
            break
        representatives = materialize(
            _choose_representatives(edges, seed=len(contractions))
        )
        size = estimate_size_bytes(representatives)
        edges = _relabel_nodes(
            _relabel_nodes(edges, "a", representatives, size),
            "b",
            representatives,
            size,
        )
        contractions.append((representatives, size))

    # Compose the mappings in reverse, so each is resolved before the larger one that precedes it.
    # Relabelling only replaces values, so the size estimates from the forward pass remain valid.
    resolved = empty_frame(edges.sparkSession, "node long, leader long")
    resolved_size = 0
    for representatives, size in reversed(contractions):
        resolved = _relabel_nodes(representatives, "leader", resolved, resolved_size)
        resolved_size = size
    return materialize(resolved.select("node", col("leader").alias("component")))


def _normalise_edges(edges: DataFrame) -> DataFrame:
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return edges.filter(col("a") != col("b")).select(endpoints).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    # The hash of a single 64-bit value is one-to-one, so there are no ties.
    a_hash, b_hash = (xxhash64(lit(seed), endpoint) for endpoint in ("a", "b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(a_hash < b_hash, col("a")).otherwise(col("b")).alias("leader"),
        least(a_hash, b_hash).alias("draw"),
    )
    return candidates.groupBy("node").agg(min_by("leader", "draw").alias("leader"))


def _relabel_nodes(
    df: DataFrame, column: str, representatives: DataFrame, size_bytes: int
) -> DataFrame:
    """Replace each node in ``column`` with its representative, if it has one."""
    mapping = representatives.select(
        col("node").alias(column), col("leader").alias("_next")
    )
    joined = lookup_join(df, mapping, [column], "left", size_bytes)
    return joined.withColumn(column, coalesce("_next", column)).drop("_next")
