"""Approximate nearest neighbour search with cross-polytope LSH (Andoni et al., 2015).

A unit vector is rotated by three rounds of random sign flips and fast Hadamard transforms, then
hashed to the nearest signed axis. Each hash table concatenates enough hashes to keep its buckets
small. A query probes the buckets closest to its rotations in each table, and all candidates are
ranked by exact distance. Skewed buckets are split into shards, never truncated.

The number of probes is calibrated to the minimum that reaches the target recall, measured against
brute-force search for a sample of the indexed vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    exists,
    explode,
    lit,
    xxhash64,
)

from reeltally.llm import top_k
from reeltally.llm.batches import list_column
from reeltally.llm.top_k import (
    EUCLIDEAN,
    embedding_matrix,
    exact_top_k,
    search_buckets,
    filter_usable_vectors,
)
from reeltally.operators.joins import lookup_join, estimate_size_bytes
from reeltally.storage.scratch import materialize

_MAX_BUFFER_VALUES = 1 << 21


def hadamard(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to columns of power-of-two length."""
    size, n = matrix.shape
    for level in range(size.bit_length() - 1):
        halves = matrix.reshape(1 << level, 2, -1)
        matrix = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return matrix.reshape(size, n) / math.sqrt(size)


@dataclass(frozen=True)
class CrossPolytopeHasher:
    """Hash functions for ``tables`` hash tables of ``2 ** bits`` buckets, centred on ``centre``."""

    centre: np.ndarray
    tables: int
    bits: int
    seed: int

    @property
    def padded_size(self) -> int:
        return 1 << (len(self.centre) - 1).bit_length()

    def probe(self, vectors: np.ndarray, probes: int) -> np.ndarray:
        """Return the ``probes`` nearest buckets per table, indexed by (vector, table, rank)."""
        normalised = np.zeros((self.padded_size, len(vectors)))
        normalised[: len(self.centre)] = (vectors - self.centre).T
        normalised /= np.maximum(
            np.linalg.norm(normalised, axis=0), np.finfo(float).tiny
        )
        return np.stack(
            [self._probe_table(normalised, i, probes) for i in range(self.tables)],
            axis=1,
        )

    def rows_at_once(self, probes: int) -> int:
        """Return the batch size that keeps the memory use of a ``probe`` call bounded."""
        return max(
            _MAX_BUFFER_VALUES // (probes * max(2 * self.padded_size, self.tables)), 1
        )

    def _probe_table(
        self, unit_vectors: np.ndarray, table: int, probes: int
    ) -> np.ndarray:
        rng = np.random.default_rng([self.seed, table])
        n = unit_vectors.shape[1]
        buckets = np.full((n, 1), table)
        scores = np.zeros((n, 1))
        bits_per_hash = self.padded_size.bit_length()
        for used_bits in range(0, self.bits, bits_per_hash):
            rotated = unit_vectors
            for signs in rng.choice([-1.0, 1.0], (3, self.padded_size, 1)):
                rotated = hadamard(rotated * signs)
            # The last polytope uses only as many axes as the remaining bits can encode.
            bits = min(bits_per_hash, self.bits - used_bits)
            axes = rotated[: 1 << (bits - 1)].T
            joint_scores = (
                scores[:, :, None] + np.hstack([axes, -axes])[:, None]
            ).reshape(n, -1)
            best = _top_indices(joint_scores, probes)
            scores = np.take_along_axis(joint_scores, best, axis=1)
            buckets = np.take_along_axis(
                buckets, best >> bits, axis=1
            ) << bits | best % (1 << bits)
        return buckets


def _top_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's top ``k`` values, largest first, lowest index on ties."""
    if k == 1:
        return values.argmax(axis=1, keepdims=True)
    return np.argsort(-values, axis=1, kind="stable")[:, :k]


@dataclass(frozen=True)
class NeighbourIndex:
    """LSH index with each vector's bucket per table, the calibrated probe count and sample recall.

    ``others`` holds any vectors whose dimension doesn't match the hash functions.
    """

    entries: DataFrame
    hashes: CrossPolytopeHasher
    k: int
    probes: int
    sample_recall: float
    others: DataFrame | None = None


def build_index(
    vectors: DataFrame,
    k: int = 10,
    recall: float = 0.98,
    tables: int = 10,
    bucket_size: int = 128,
    sample_size: int = 200,
    seed: int = 0,
) -> NeighbourIndex:
    """Build an index for ``k``-nearest-neighbour search at the target ``recall``.

    Vectors that are null, all zero, contain null or non-finite components, or have no id are
    excluded. Vectors of the most common dimension are hashed, and the rest are kept for exact
    search. Rows are deduplicated by id. Only ``sample_size`` vectors and their ``k`` true
    neighbours are collected to the driver, to estimate the centre and calibrate the probe count.
    """
    vectors = _filter_nonzero_vectors(vectors)
    dim_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    (dim, count), *other_dims = dim_counts.orderBy(desc("count"), "length").take(2) or [
        (1, 0)
    ]
    unhashed = (
        materialize(vectors.filter(F.size("embedding") != dim)) if other_dims else None
    )
    vectors = vectors.filter(F.size("embedding") == dim)
    sample = materialize(
        vectors.orderBy(xxhash64(lit(seed), "vec_id")).limit(sample_size)
    )
    sample_table = sample.toArrow().sort_by("vec_id")
    queries = embedding_matrix(sample_table, dim)
    centre = queries.sum(axis=0) / max(len(queries), 1)
    hasher = CrossPolytopeHasher(
        centre, tables, (count // bucket_size).bit_length(), seed
    )

    ground_truth = exact_top_k(sample, vectors, k, EUCLIDEAN).select(
        "query_id", "vec_id"
    )
    nearest = vectors.join(broadcast(ground_truth), "vec_id").toArrow()
    query_idx = np.searchsorted(
        sample_table["vec_id"].to_numpy(), nearest["query_id"].to_numpy()
    )
    probes, sample_recall = _calibrate_probes(
        hasher, queries, embedding_matrix(nearest, dim), query_idx, recall
    )
    entries = materialize(_with_buckets(vectors, hasher, 1))
    return NeighbourIndex(entries, hasher, k, probes, sample_recall, unhashed)


def search_index(index: NeighbourIndex, queries: DataFrame) -> DataFrame:
    """Return approximate nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the Euclidean distance between the original vectors, and ties go to the smaller id.
    Self-matches are excluded by id. Queries with fewer than ``k`` results are retried with more
    probes until they have ``k`` or all buckets have been searched. Each query is compared only with
    vectors of the same dimension, falling back to exact search if that dimension isn't hashed.
    Invalid query vectors produce no rows.
    """
    queries = _filter_nonzero_vectors(queries)
    dim_matches = F.size("embedding") == len(index.hashes.centre)
    results, probes = [], index.probes
    if index.others is not None:
        results.append(
            exact_top_k(queries.filter(~dim_matches), index.others, index.k, EUCLIDEAN)
        )
    queries = queries.filter(dim_matches)
    while True:
        neighbours = materialize(_probe_buckets(index, queries, probes))
        completed_ids = neighbours.filter(col("rank") == index.k).select("query_id")
        queries = queries.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
        if probes >= 1 << index.hashes.bits or queries.isEmpty():
            return reduce(DataFrame.union, results, neighbours)
        results.append(neighbours.join(completed_ids, "query_id", "left_semi"))
        probes *= 4


def measure_recall(index: NeighbourIndex, queries: DataFrame) -> float:
    """Return recall@k against exact search, or 1 if the queries have no true neighbours."""
    vectors = index.entries.drop("buckets")
    if index.others is not None:
        vectors = vectors.union(index.others)
    ground_truth = exact_top_k(
        _filter_nonzero_vectors(queries), vectors, index.k, EUCLIDEAN
    )
    retrieved = search_index(index, queries).select(
        "query_id", "vec_id", lit(1).alias("found")
    )
    hits = ground_truth.join(retrieved, ["query_id", "vec_id"], "left").fillna(
        0, "found"
    )
    return hits.agg(coalesce(avg("found"), lit(1.0))).first()[0]


def _probe_buckets(index: NeighbourIndex, queries: DataFrame, probes: int) -> DataFrame:
    query_df, index_df = (
        df.select("vec_id", "embedding", explode("buckets").alias("bucket"))
        for df in (
            materialize(_with_buckets(queries, index.hashes, probes)),
            index.entries,
        )
    )
    num_parts = ceil(
        F.count("*") * (8 * len(index.hashes.centre) + 16) / top_k.PART_BYTES
    )
    block_counts = query_df.groupBy("bucket").agg(num_parts.alias("blocks"))
    shard_counts = index_df.groupBy("bucket").agg(num_parts.alias("shards"))
    layouts = materialize(block_counts.join(shard_counts, "bucket"))
    max_shards = layouts.agg(F.max("shards")).first()[0] or 1
    size = estimate_size_bytes(layouts)
    query_df, index_df = (
        lookup_join(df, layouts, ["bucket"], "inner", size)
        for df in (query_df, index_df)
    )
    n_lists = index.hashes.tables * (probes + max_shards)
    return search_buckets(query_df, index_df, index.k, EUCLIDEAN, n_lists)


def _filter_nonzero_vectors(vectors: DataFrame) -> DataFrame:
    return filter_usable_vectors(vectors).filter(exists("embedding", lambda x: x != 0))


def _with_buckets(
    vectors: DataFrame, hasher: CrossPolytopeHasher, probes: int
) -> DataFrame:
    def assign_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = hasher.rows_at_once(probes)
        for batch in batches:
            for chunk in (
                batch[i : i + chunk_size] for i in range(0, len(batch), chunk_size)
            ):
                buckets = hasher.probe(
                    embedding_matrix(pa.table(chunk), len(hasher.centre)), probes
                )
                bucket_col = list_column(
                    buckets.reshape(-1), np.full(len(chunk), buckets[0].size)
                )
                yield chunk.append_column("buckets", bucket_col)

    return vectors.mapInArrow(
        assign_buckets, f"{vectors.schema.toDDL()}, buckets array<long>"
    )


def _calibrate_probes(
    hasher: CrossPolytopeHasher,
    queries: np.ndarray,
    neighbours: np.ndarray,
    query_idx: np.ndarray,
    recall: float,
) -> tuple[int, float]:
    """Return the minimum probe count that reaches the target ``recall``, and the recall achieved.

    ``query_idx`` maps each true neighbour to the row of its query in ``queries``.
    """
    if not 0 < recall <= 1:
        raise ValueError("the recall must lie in (0, 1]")
    if not len(neighbours):
        return 1, 1.0
    target_buckets = hasher.probe(neighbours, 1)
    hit_ranks = np.empty(len(neighbours))
    probes = 16
    while True:
        chunk_size = hasher.rows_at_once(probes)
        for i in range(0, len(queries), chunk_size):
            rows = np.flatnonzero((query_idx >= i) & (query_idx < i + chunk_size))
            probed_buckets = hasher.probe(queries[i : i + chunk_size], probes)[
                query_idx[rows] - i
            ]
            hit = (probed_buckets == target_buckets[rows]).any(axis=1)
            hit_ranks[rows] = np.where(hit.any(axis=1), hit.argmax(axis=1) + 1, np.inf)
        min_probes = np.sort(hit_ranks)[math.ceil(recall * len(hit_ranks)) - 1]
        if min_probes <= probes:
            return int(min_probes), float(np.mean(hit_ranks <= min_probes))
        probes *= 4
