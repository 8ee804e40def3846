"""Exact top-k vector search using tiled matrix multiplication.

Queries are partitioned into blocks and vectors into shards, both of bounded size. Each (block,
shard) pair is one work unit. Within a unit, a matrix product scores one tile at a time, a partial
sort selects the candidates that can still reach the top k, and those are rescored exactly. The
per-query results from all shards are then merged in a tree. Nothing is broadcast or collected.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    rint,
    sequence,
    sort_array,
    transform,
    xxhash64,
)

from reeltally.llm.batches import (
    list_column,
    pack,
    concat_ranges,
    run_offsets,
    rebatch_by_key,
)
from reeltally.llm.corpus import deduplicate_by_id

# Target size of a query block or vector shard.
PART_BYTES = 32 << 20
TILE_QUERIES, TILE_VECTORS = 256, 4096
# Number of result lists per query combined at each node of the merge tree.
FAN_IN = 64
_EXACT_VALUES = 1 << 20
_LONG_MAX = 2**63 - 1


@dataclass(frozen=True)
class Metric:
    """A distance or similarity metric.

    ``costs`` computes the exact cost of each pair of aligned rows, and the score is
    ``sign * cost``. Costs must increase with ``length_weight * |vector|^2 - query . vector``.
    """

    costs: Callable[[np.ndarray, np.ndarray], np.ndarray]
    length_weight: float
    sign: int
    score_type: str


def _euclidean_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(a - b).cumsum(axis=1)[:, -1])


def _negated_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return -(a * b).cumsum(axis=1)[:, -1]


def _negated_integer_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    terms = a * b
    is_inexact = np.abs(terms).sum(axis=1) >= 2**53
    products = np.where(is_inexact, 0, terms.sum(axis=1)).astype(np.int64)
    for row in np.flatnonzero(is_inexact):
        exact_product = sum(int(x) * int(y) for x, y in zip(a[row], b[row]))
        products[row] = max(-_LONG_MAX, min(exact_product, _LONG_MAX))
    return -products


EUCLIDEAN = Metric(_euclidean_distances, 0.5, 1, "double")
INNER_PRODUCT = Metric(_negated_products, 0.0, -1, "double")
# For integer-valued vectors. Inner products saturate instead of overflowing 64 bits.
INTEGER_PRODUCT = Metric(_negated_integer_products, 0.0, -1, "long")


def filter_usable_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for the rows that are valid for search.

    A valid row has a non-null id and a non-empty embedding with only finite components. Rows are
    deduplicated by id. Single-precision embeddings are shuffled as is; tasks compute in double.
    """
    is_float32 = df.select("embedding").dtypes[0][1] == "array<float>"
    embedding = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    vectors = df.select(col("vec_id").cast("long"), embedding)
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull() & (F.size("embedding") > 0) & is_finite
    )
    return deduplicate_by_id(valid_vectors, "vec_id")


def embedding_matrix(table: pa.Table, length: int) -> np.ndarray:
    """Convert embeddings of dimension ``length`` to a float64 matrix with one row per embedding."""
    return (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(-1, length)
    )


def quantise(df: DataFrame, scale: float) -> DataFrame:
    """Replace each component x of ``embedding`` with floor(scale * x), stored as a double."""

    def scale_and_floor(x):
        scaled = x.cast("double") * scale
        return rint(scaled) - (rint(scaled) > scaled).cast("double")

    return df.withColumn("embedding", transform("embedding", scale_and_floor))


def exact_top_k(
    queries: DataFrame, vectors: DataFrame, k: int, metric: Metric
) -> DataFrame:
    """Return each query's top ``k`` vectors as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns and go through ``filter_usable_vectors``.
    A query is compared with every vector of the same dimension except the one with its own id, and
    gets fewer than ``k`` rows if there are too few. Ties are broken by ascending ``vec_id``.
    """
    queries, vectors = filter_usable_vectors(queries), filter_usable_vectors(vectors)
    n_blocks, n_shards = (
        math.ceil(
            (df.agg(F.sum(8 * F.size("embedding") + 16)).first()[0] or 1) / PART_BYTES
        )
        for df in (queries, vectors)
    )
    n_shards = max(
        n_shards, vectors.sparkSession.sparkContext.defaultParallelism // n_blocks
    )
    layout = {
        "bucket": F.size("embedding"),
        "blocks": lit(n_blocks),
        "shards": lit(n_shards),
    }
    queries, vectors = queries.withColumns(layout), vectors.withColumns(layout)
    return search_buckets(queries, vectors, k, metric, n_shards)


def search_buckets(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    metric: Metric,
    max_shards_per_query: int,
) -> DataFrame:
    """Return each query's top ``k`` vectors across all of its buckets.

    Each row has its ``bucket`` and the number of ``blocks`` and ``shards`` to split that bucket
    into. ``max_shards_per_query`` determines the depth of the merge tree.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def assign_work_units(
        df: DataFrame, partition_col: str, replication_col: str
    ) -> DataFrame:
        partition_id = pmod(xxhash64("vec_id"), col(partition_col))
        replica_id = explode(sequence(lit(0).cast("long"), col(replication_col) - 1))
        replicated = df.withColumns(
            {partition_col: partition_id, replication_col: replica_id}
        )
        unit = xxhash64("bucket", "blocks", "shards").alias("unit")
        return replicated.select(
            unit,
            lit(partition_col == "blocks").alias("is_query"),
            "vec_id",
            "embedding",
        )

    def search_units(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for units in rebatch_by_key(batches, "unit"):
            bounds = pairwise(run_offsets(units["unit"].to_numpy()).tolist())
            partial_hits = [
                hits
                for start, end in bounds
                for hits in _search_unit(units[start:end], k, metric)
            ]
            if partial_hits:
                yield _hits_to_batch(units["unit"][0], _merge_top_k(partial_hits, k))

    hit_type = f"struct<cost: {metric.score_type}, vec_id: long>"
    hit_lists = (
        assign_work_units(queries, "blocks", "shards")
        .union(assign_work_units(vectors, "shards", "blocks"))
        .repartition("unit")
        .sortWithinPartitions("unit")
        .mapInArrow(search_units, f"node long, query_id long, hits array<{hit_type}>")
    )
    top_hits = F.slice(sort_array(collect_set("hit")), 1, k).alias("hits")
    for level in reversed(
        range(math.ceil(math.log(max(max_shards_per_query, 2), FAN_IN)))
    ):
        node = pmod("node", lit(FAN_IN**level)) if level else lit(0)
        hits = hit_lists.select(
            node.alias("node"), "query_id", explode("hits").alias("hit")
        )
        hit_lists = hits.groupBy("node", "query_id").agg(top_hits)
    return hit_lists.select("query_id", posexplode("hits")).select(
        "query_id",
        (col("pos") + 1).alias("rank"),
        "col.vec_id",
        (col("col.cost") * metric.sign).alias("score"),
    )


class _Hits(NamedTuple):
    query_id: np.ndarray
    cost: np.ndarray
    vec_id: np.ndarray


def _search_unit(unit: pa.Table, k: int, metric: Metric) -> Iterator[_Hits]:
    is_query = unit["is_query"].to_numpy()
    ids = unit["vec_id"].to_numpy()
    matrix = embedding_matrix(unit, len(unit["embedding"][0]))
    query_indices = np.flatnonzero(is_query)
    vector_indices = np.flatnonzero(~is_query)
    # Duplicate vectors tie, so keep only the first k by id, plus one in case of a self-match.
    vector_indices = vector_indices[np.argsort(ids[vector_indices])]
    vector_indices = vector_indices[
        _count_prior_duplicates(matrix[vector_indices]) <= k
    ]
    for query_tile in _iter_chunks(query_indices, TILE_QUERIES):
        top_hits = []
        for vector_tile in _iter_chunks(vector_indices, TILE_VECTORS):
            is_self_match = ids[query_tile, None] == ids[vector_tile]
            rows, columns = _select_candidates(
                matrix[query_tile], matrix[vector_tile], is_self_match, k, metric
            )
            chunk_size = max(_EXACT_VALUES // matrix.shape[1], 1)
            for a, b in zip(
                _iter_chunks(query_tile[rows], chunk_size),
                _iter_chunks(vector_tile[columns], chunk_size),
            ):
                hits = _Hits(ids[a], metric.costs(matrix[a], matrix[b]), ids[b])
                top_hits = [_merge_top_k([*top_hits, hits], k)]
        yield from top_hits


def _count_prior_duplicates(matrix: np.ndarray) -> np.ndarray:
    """For each row of the matrix, count the earlier rows that are bitwise identical."""
    codes = (
        pack(matrix, np.arange(len(matrix) + 1)).dictionary_encode().indices.to_numpy()
    )
    counts = np.empty(len(matrix), np.int64)
    counts[np.argsort(codes, kind="stable")] = concat_ranges(0, np.bincount(codes))
    return counts


def _iter_chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))


def _select_candidates(
    queries: np.ndarray,
    vectors: np.ndarray,
    is_excluded: np.ndarray,
    k: int,
    metric: Metric,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the tile entries within rounding error of their row's top ``k``."""
    squared_norms = np.square(vectors).sum(axis=1)
    approx_costs = metric.length_weight * squared_norms - queries @ vectors.T
    approx_costs[is_excluded] = np.inf
    kth = min(k, len(vectors)) - 1
    scale = np.square(queries).sum(axis=1) + squared_norms.max()
    tolerance = 4 * (queries.shape[1] + 2) * np.finfo(float).eps * scale
    threshold = np.partition(approx_costs, kth, axis=1)[:, kth] + tolerance
    return np.nonzero(~((approx_costs > threshold[:, None]) | is_excluded))


def _merge_top_k(partial_hits: list[_Hits], k: int) -> _Hits:
    """Merge partial results into the sorted top ``k`` distinct hits for each query."""
    hits = _Hits(*map(np.concatenate, zip(*partial_hits)))
    order = np.lexsort(hits[::-1])
    order = order[run_offsets(hits.query_id[order], hits.vec_id[order])[:-1]]
    order = order[concat_ranges(0, np.diff(run_offsets(hits.query_id[order]))) < k]
    return _Hits(*(column[order] for column in hits))


def _hits_to_batch(node: pa.Scalar, hits: _Hits) -> pa.RecordBatch:
    query_offsets = run_offsets(hits.query_id)
    hit_structs = pa.record_batch(
        {"cost": hits.cost, "vec_id": hits.vec_id}
    ).to_struct_array()
    return pa.record_batch(
        {
            "node": pa.repeat(node, len(query_offsets) - 1),
            "query_id": hits.query_id[query_offsets[:-1]],
            "hits": list_column(hit_structs, np.diff(query_offsets)),
        }
    )
