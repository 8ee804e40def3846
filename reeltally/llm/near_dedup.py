"""Near-duplicate detection using SetSketch LSH, with verification on the full shingle sets.

1. Deduplicate documents with identical shingle sets.
2. Split the sketch registers into LSH bands. Sets that match in a band share a bucket.
3. Compare each set with one leader, the most central set across its buckets. This resolves a
   cluster of near duplicates with one comparison per member, regardless of cluster size.
4. Exhaustively search buckets that still contain sets not known to be connected, so step 3 loses
   no links. The search runs in tiles of bounded size, which emit only spanning links, not all pairs.
5. Contract the links into connected components.

Every comparison estimates the similarity from the registers before verifying it exactly.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from reeltally.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    slice_batches_by_text,
    unpack,
    rebatch_by_key,
)
from reeltally.llm.corpus import select_texts_with_id, deduplicate_by_id, quoted_columns
from reeltally.llm.set_sketch import (
    REGISTER_DTYPE,
    NUM_REGISTERS,
    estimate_similarity,
    build_shingle_sets,
    sketch_documents,
)
from reeltally.llm.workspace import Workspace, workspace
from reeltally.storage.scratch import materialize

# Target false-negative rate for a pair at the threshold. The longest band that meets it is used.
MISS_RATE = 1e-5
# Skip verification if a pair's estimate is more than this many standard errors below the threshold.
STANDARD_ERRORS = 6.5
# Target weight of each of a tile's two blocks. A set's weight is its size plus SET_WEIGHT.
BLOCK_WEIGHT = 600_000
SET_WEIGHT = 1_000

_LINKS_SCHEMA = "doc_id long, label long"


def find_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, seed: int = 0
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and a ``kept`` flag for each document.

    Two documents are linked if the Jaccard similarity of their sets of ``width``-word shingles is
    at least ``threshold``. Each connected component is identified by its smallest document id, and
    that document is kept. Null and blank texts are never linked. Rows without an id are excluded,
    and the rest are deduplicated by id.
    """
    return _find_components(
        select_texts_with_id(deduplicate_by_id(docs)),
        LinkageCriteria(threshold, width, seed),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, seed: int = 0
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates`` and rows without an id, with all columns."""
    docs = deduplicate_by_id(docs)
    duplicates = _find_components(
        select_texts_with_id(docs), LinkageCriteria(threshold, width, seed)
    ).where("NOT kept")
    return docs.join(duplicates.select("doc_id"), "doc_id", "left_anti").select(
        quoted_columns(docs)
    )


@dataclass(frozen=True)
class LinkageCriteria:
    """Similarity criteria for linking texts, with methods to generate and verify candidates."""

    threshold: float
    width: int
    seed: int

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                "the threshold must lie in (0, 1] and the width be at least 1"
            )

    @property
    def band_length(self) -> int:
        lengths = range(1, NUM_REGISTERS + 1)
        valid_lengths = (
            n
            for n in lengths
            if (1 - self.threshold**n) ** (NUM_REGISTERS // n) <= MISS_RATE
        )
        return max(valid_lengths, default=1)

    def buckets(self) -> Column:
        """Hash each band of a row's ``registers`` to an LSH bucket."""
        band_bytes = self.band_length * np.dtype(REGISTER_DTYPE).itemsize
        bands = sequence(lit(0), lit(NUM_REGISTERS // self.band_length - 1))
        return transform(
            bands,
            lambda band: xxhash64(
                band, substring("registers", band * band_bytes + 1, band_bytes)
            ),
        )

    def reached(self, overlap, a_size, b_size):
        """Check whether Jaccard similarity meets the threshold, using exact integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return (
            overlap * ratio.denominator >= (a_size + b_size - overlap) * ratio.numerator
        )

    def plausible(self, a, b, a_sizes, b_sizes) -> np.ndarray:
        std_error = np.sqrt(self.threshold * (1 - self.threshold) / NUM_REGISTERS)
        min_similarity = self.threshold - STANDARD_ERRORS * std_error
        return estimate_similarity(a, b, a_sizes, b_sizes) >= min_similarity

    def link_to_leaders(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_text(batches):
            registers = (
                _unpack_registers(batch[name])
                for name in ("registers", "leader_registers")
            )
            sizes = (
                batch[name].to_numpy() for name in ("n_shingles", "leader_shingles")
            )
            batch = batch.filter(self.plausible(*registers, *sizes))
            doc_shingles, doc_sizes = build_shingle_sets(
                batch["text"], self.width, self.seed
            )
            leader_shingles, leader_sizes = build_shingle_sets(
                batch["leader_text"], self.width, self.seed
            )
            spans = zip(
                pairwise(lengths_to_offsets(doc_sizes)),
                pairwise(lengths_to_offsets(leader_sizes)),
            )
            overlaps = [
                np.intersect1d(doc_shingles[a:b], leader_shingles[c:d], True).size
                for (a, b), (c, d) in spans
            ]
            is_linked = self.reached(
                np.array(overlaps, np.int64), doc_sizes, leader_sizes
            )
            yield batch.select(["doc_id", "label"]).filter(is_linked)

    def link_tiles(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_key(slice_batches_by_text(batches), "tile"):
            shingles, sizes = build_shingle_sets(tiles["text"], self.width, self.seed)
            offsets = lengths_to_offsets(sizes)
            registers = _unpack_registers(tiles["registers"])
            labels = tiles["label"].to_numpy().copy()
            links = []
            for start, end in pairwise(run_offsets(tiles["tile"].to_numpy())):
                tile_shingles = shingles[offsets[start] : offsets[end]]
                links += self._spanning_links(
                    labels[start:end],
                    registers[start:end],
                    tile_shingles,
                    sizes[start:end],
                )
            endpoints = np.array(links, np.int64).reshape(-1, 2)
            yield pa.record_batch({"doc_id": endpoints[:, 0], "label": endpoints[:, 1]})

    def _spanning_links(
        self,
        labels: np.ndarray,
        registers: np.ndarray,
        shingles: np.ndarray,
        sizes: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Yield links that merge labels within a tile, skipping pairs that are already connected."""
        codes, unique_shingles = pd.factorize(shingles)
        offsets = lengths_to_offsets(sizes)
        last_seen_row = np.full(len(unique_shingles), -1, np.int32)
        for row in range(len(labels) - 1):
            candidates = row + np.flatnonzero(labels[row:] != labels[row])
            if len(candidates):
                sketches = registers[[row]], registers[candidates]
                candidates = candidates[
                    self.plausible(*sketches, sizes[[row]], sizes[candidates])
                ]
            if not len(candidates):
                continue
            last_seen_row[codes[offsets[row] : offsets[row + 1]]] = row
            is_shared = (
                last_seen_row[
                    codes[concat_ranges(offsets[candidates], sizes[candidates])]
                ]
                == row
            )
            overlaps = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[candidates])[:-1]
            )
            matched_labels = np.unique(
                labels[
                    candidates[self.reached(overlaps, sizes[row], sizes[candidates])]
                ]
            )
            labels[np.isin(labels, matched_labels)] = labels[row]
            yield from ((label, labels[row]) for label in matched_labels)


def _unpack_registers(column: pa.Array) -> np.ndarray:
    return unpack(column, REGISTER_DTYPE)[0].reshape(-1, NUM_REGISTERS)


def _find_components(texts: DataFrame, criteria: LinkageCriteria) -> DataFrame:
    with workspace(texts.sparkSession, "near-duplicates") as work:
        sketches = work.save(
            "sketches", sketch_documents(texts, criteria.width, criteria.seed)
        )
        sets = sketches.where("n_shingles > 0").groupBy(
            "digest", "n_shingles", "registers"
        )
        sets = work.save("sets", sets.agg(F.min("doc_id").alias("doc_id")))
        candidates = work.save(
            "suspects", _find_candidates(work, sets, texts, criteria)
        )
        labels = work.save("labels", _link_to_leaders(work, candidates, criteria))
        pools = _build_candidate_pools(work, candidates, labels)
        links = labels.union(_search_pools(work, pools, criteria))
        roots = _contract_components(work, links).toDF("first_id", "root")
        component_id = coalesce("root", "first_id", "doc_id")
        representatives = sets.select("digest", col("doc_id").alias("first_id"))
        return materialize(
            sketches.join(representatives, "digest", "left")
            .join(roots, "first_id", "left")
            .select("doc_id", "n_shingles", component_id.alias("component_id"))
            .withColumn("kept", col("doc_id") == col("component_id"))
        )


def _find_candidates(
    work: Workspace, sets: DataFrame, texts: DataFrame, criteria: LinkageCriteria
) -> DataFrame:
    """Return sets that share ``buckets``, with the total size of those buckets as ``centrality``."""
    members = sets.select("doc_id", explode(criteria.buckets()).alias("bucket"))
    shared_buckets = work.save(
        "buckets", members.groupBy("bucket").count().where("count > 1")
    )
    candidates = members.join(shared_buckets, "bucket").groupBy("doc_id")
    candidates = candidates.agg(
        collect_list("bucket").alias("buckets"), F.sum("count").alias("centrality")
    )
    return work.save("banded", candidates.join(sets.drop("digest"), "doc_id")).join(
        texts, "doc_id"
    )


def _explode_buckets(candidates: DataFrame, *columns: str) -> DataFrame:
    sort_key = struct((-col("centrality")).alias("order"), "doc_id", *columns)
    return candidates.select(
        "doc_id",
        *columns,
        sort_key.alias("standing"),
        explode("buckets").alias("bucket"),
    )


def _link_to_leaders(
    work: Workspace, candidates: DataFrame, criteria: LinkageCriteria
) -> DataFrame:
    """Return verified links from each set to the most central set in its buckets (``label``)."""
    members = _explode_buckets(candidates)
    leaders = work.save(
        "buckets", members.groupBy("bucket").agg(F.min("standing").alias("leader"))
    )
    candidate_docs = candidates.select("doc_id", "n_shingles", "registers", "text")
    leader_docs = candidate_docs.toDF(
        "label", "leader_shingles", "leader_registers", "leader_text"
    )
    sizes = col("n_shingles"), col("leader_shingles")
    return (
        members.join(leaders, "bucket")
        .groupBy("doc_id")
        .agg(F.min("leader")["doc_id"].alias("label"))
        .where("label != doc_id")
        .join(candidate_docs, "doc_id")
        .join(leader_docs, "label")
        .where(criteria.reached(least(*sizes), *sizes))
        .mapInArrow(criteria.link_to_leaders, _LINKS_SCHEMA)
    )


def _build_candidate_pools(
    work: Workspace, candidates: DataFrame, labels: DataFrame
) -> DataFrame:
    """Group the members of multi-label buckets into pools keyed by the bucket leader's label.

    Pooling avoids comparing a pair again for every band it shares.
    """
    labelled = candidates.select("doc_id", "centrality", "buckets").join(
        labels, "doc_id", "left"
    )
    members = _explode_buckets(
        labelled.withColumn("label", coalesce("label", "doc_id")), "label"
    )
    unresolved_buckets = (
        members.groupBy("bucket")
        .agg(
            F.min("standing")["label"].alias("pool"),
            (F.min("label") < F.max("label")).alias("open"),
        )
        .where("open")
    )
    pools = members.join(work.save("buckets", unresolved_buckets), "bucket")
    pools = pools.select("pool", "doc_id", "label").distinct()
    return work.save(
        "pools", pools.join(candidates.drop("buckets", "centrality"), "doc_id")
    )


def _search_pools(
    work: Workspace, pools: DataFrame, criteria: LinkageCriteria
) -> DataFrame:
    """Search each pool's block pairs for links, skipping pairs within its same-label core."""
    weight = col("n_shingles") + SET_WEIGHT
    pool_stats = pools.groupBy("pool").agg(
        F.min("n_shingles").alias("least"), F.sum(weight).alias("weight")
    )
    large_pools = work.save("layouts", pool_stats.where(col("weight") > BLOCK_WEIGHT))
    if not large_pools.isEmpty():
        unmatchable = _find_unmatchable_sets(pools.join(large_pools, "pool"), criteria)
        pools = work.save(
            "pools", pools.join(unmatchable, ["pool", "doc_id"], "left_anti")
        )

    in_core = col("label") == col("pool")
    block_counts = pools.groupBy("pool").agg(
        ceil(F.sum(when(~in_core, weight)) / BLOCK_WEIGHT).alias("outer"),
        ceil(F.sum(when(in_core, weight)) / BLOCK_WEIGHT).alias("core"),
    )
    block_counts = work.save("layouts", block_counts.dropna(subset="outer").fillna(1))
    n_outer = col("outer")
    n_core = col("core")
    doc_hash = xxhash64("doc_id")
    block = when(in_core, n_outer + pmod(doc_hash, n_core)).otherwise(
        pmod(doc_hash, n_outer)
    )
    other_blocks = sequence(
        lit(0), when(in_core, n_outer).otherwise(n_outer + n_core) - 1
    )
    tile = xxhash64("pool", least("block", "other"), greatest("block", "other"))
    return (
        pools.join(block_counts, "pool")
        .withColumns({"block": block, "other": explode(other_blocks)})
        .where("block != other")
        .select(tile.alias("tile"), "doc_id", "label", "registers", "text")
        .repartition("tile")
        .sortWithinPartitions("tile", "doc_id")
        .mapInArrow(criteria.link_tiles, _LINKS_SCHEMA)
    )


def _find_unmatchable_sets(pools: DataFrame, criteria: LinkageCriteria) -> DataFrame:
    """Return sets with too many unshared shingles to match any other set in their pool.

    Pages built from the same template collide in the same buckets without being duplicates.
    Counting shingles prunes them in linear time, avoiding an all-pairs comparison in the tiles.
    """

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_text(batches):
            shingles, sizes = build_shingle_sets(
                batch["text"], criteria.width, criteria.seed
            )
            key_columns = {
                name: np.repeat(batch[name].to_numpy(), sizes)
                for name in ("pool", "doc_id")
            }
            yield pa.record_batch({**key_columns, "shingle": shingles.view(np.int64)})

    unshared_counts = (
        pools.select("pool", "doc_id", "text")
        .mapInArrow(explode_shingles, "pool long, doc_id long, shingle long")
        .groupBy("pool", "shingle")
        .agg(count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .where("holders = 1")
        .groupBy("pool", "doc_id")
        .agg(count("*").alias("private"))
    )
    max_overlap = col("n_shingles") - col("private")
    is_unmatchable = ~criteria.reached(
        max_overlap, col("n_shingles"), greatest(max_overlap, "least")
    )
    return (
        pools.join(unshared_counts, ["pool", "doc_id"])
        .where(is_unmatchable)
        .select("pool", "doc_id")
    )


def _contract_components(work: Workspace, links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``parent``, the smallest id in its connected component.

    Alternates the large-star and small-star steps of Kiveris et al. (2014). Links to leaders are
    already close to star graphs, so this converges in a few iterations.
    """
    endpoints = greatest(*links.columns).alias("node"), least(*links.columns).alias(
        "parent"
    )
    edges = links.select(*endpoints)
    while True:
        edges = work.save("edges", edges.distinct())
        roles = edges.select(
            posexplode(array("node", "parent")).alias("is_parent", "id")
        )
        roles = roles.groupBy("id").agg(
            expr("sum(1 - is_parent) + max(is_parent) AS roles")
        )
        if roles.where("roles > 1").count() == 0:
            return edges
        large_star_min = work.save(
            "least", edges.groupBy("node").agg(F.min("parent").alias("least"))
        )
        edges = edges.join(large_star_min.toDF("parent", "least"), "parent", "left")
        edges = edges.select("node", coalesce("least", "parent").alias("parent"))
        small_star_min = work.save(
            "lowest", edges.groupBy("node").agg(F.min("parent").alias("least"))
        )
        rewired_edges = (
            edges.join(small_star_min, "node")
            .where("parent > least")
            .select("parent", "least")
        )
        edges = small_star_min.union(rewired_edges).toDF("node", "parent")
