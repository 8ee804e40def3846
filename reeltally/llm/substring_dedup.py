"""Substring deduplication by compacting the de Bruijn graph of the corpus.

Every ``k``-gram of words is an edge, and a document is a walk. A repeated edge is labelled with the
location (document, word position) of an earlier occurrence. Two consecutive repeated edges belong
to the same non-branching path if their earlier occurrences are also consecutive.

1. Partition edges by minimizer, as genome assemblers do. Adjacent edges usually share a minimizer
   and are shuffled in one row, and each task compacts its own path segments.
2. Join segments on their endpoint nodes to merge them into maximal paths.
3. Verify the words of each path against the words at its source location.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, desc, isnull, lead, lit, struct

from reeltally.llm.batches import (
    lengths_to_offsets,
    pack,
    concat_ranges,
    run_offsets,
    slice_batches_by_text,
    sliced_udf,
    struct_column,
    unpack,
)
from reeltally.llm.corpus import (
    select_texts_with_id,
    deduplicate_by_id,
    unique_column_name,
    sanitized_text,
    with_struct_fields,
)
from reeltally.llm.words import WordSpans, hash_windows, mix, split_words
from reeltally.llm.workspace import workspace
from reeltally.storage.scratch import materialize

# Maximum number of hot minimizers whose edges are bucketed individually. Bounds the collected list.
HOT_MINIMIZERS = 100_000
# A minimizer is hot if it has more than CROWDED_EDGES distinct edges, estimated by sampling one in
# EDGES_PER_GAUGE fingerprints. The estimate only affects partitioning.
CROWDED_EDGES = 16_384
EDGES_PER_GAUGE = 1024
# Number of edge occurrences a task buffers before compacting them.
CHUNK_EDGES = 500_000
MAX_SEED_ATTEMPTS = 3

# A segment either holds edges not seen so far, or references the source that it repeats.
_SEGMENTS_SCHEMA = "bucket long, doc_id long, start int, edges binary, length int, source_id long, shift int"
_NODE_KEY = ["doc_id", "source_id", "shift", "position"]


def remove_repeated_spans(docs: DataFrame, k: int = 20) -> DataFrame:
    """Remove from ``text`` every word covered by a ``k``-gram that has an earlier occurrence.

    An occurrence is earlier if it is in a document with a smaller id, or starts earlier in the same
    document. All matching uses the original input. The remaining words are joined by single spaces,
    and ``n_words`` and ``n_removed`` are added. Null text has no words and becomes an empty string.
    Rows with a null id keep all their words and are never used as a source. Rows are deduplicated
    by id.
    """
    docs = deduplicate_by_id(docs)
    spans_col = unique_column_name(docs, "spans")
    spans = _find_repeated_spans(select_texts_with_id(docs), k)
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "length")).alias(spans_col)
    )
    remove_spans_udf = sliced_udf(
        _remove_spans, "text string, n_words long, n_removed long"
    )
    docs_with_spans = docs.join(spans_by_doc, "doc_id", "left")
    return with_struct_fields(
        docs_with_spans, remove_spans_udf(sanitized_text(), spans_col)
    ).drop(spans_col)


def find_repeated_spans(docs: DataFrame, k: int = 20) -> DataFrame:
    """Find and verify spans of at least ``k`` words that repeat an earlier span.

    Returns ``doc_id``, ``start`` and ``length`` in words, plus the ``source_id`` and
    ``source_start`` of an earlier occurrence. Spans may overlap. Which earlier occurrence is
    reported depends on the input partitioning, but the set of covered words does not.
    """
    return _find_repeated_spans(select_texts_with_id(deduplicate_by_id(docs)), k)


def _find_repeated_spans(texts: DataFrame, k: int) -> DataFrame:
    if k < 1:
        raise ValueError("k must be at least 1")
    with workspace(texts.sparkSession, "substrings") as scratch:
        for seed in range(MAX_SEED_ATTEMPTS):
            segments = scratch.save(
                "stretches", _find_repeated_segments(texts, k, seed)
            )
            paths = scratch.save("paths", _merge_segments(segments, k))
            if _count_mismatched_paths(paths, texts) == 0:
                return materialize(paths)
    raise RuntimeError(
        f"fingerprints of different passages collided under {MAX_SEED_ATTEMPTS} seeds"
    )


class _EdgeOccurrences(NamedTuple):
    """Columnar edge occurrences. Bucket and fingerprint together form a 128-bit edge key."""

    bucket: np.ndarray
    edge: np.ndarray
    doc_id: np.ndarray
    position: np.ndarray

    def take(self, selection: np.ndarray) -> _EdgeOccurrences:
        return _EdgeOccurrences(*(column[selection] for column in self))


@dataclass(frozen=True)
class _Graph:
    """Hashes word k-grams into edges and assigns each edge to a bucket."""

    k: int
    seed: int
    crowded: tuple[int, ...] = ()

    def walks(self, batch: pa.RecordBatch) -> _EdgeOccurrences:
        """Return all edge occurrences in a batch, ordered by document id and position."""
        batch = batch.sort_by("doc_id")
        words = split_words(batch["text"])
        hashes = words.hashes(self.seed)
        n_edges = np.maximum(words.counts - self.k + 1, 0)
        edge_starts = concat_ranges(lengths_to_offsets(words.counts)[:-1], n_edges)
        bucket = _minimizers(hashes, self.k)[edge_starts].view(np.int64)
        is_hot = pd.Index(bucket).isin(self.crowded)
        if is_hot.any():
            bucket[is_hot] = hash_windows(mix(hashes), self.k)[
                edge_starts[is_hot]
            ].view(np.int64)
        doc_id = np.repeat(batch["doc_id"].to_numpy(), n_edges)
        edge = hash_windows(hashes, self.k)[edge_starts].view(np.int64)
        return _EdgeOccurrences(
            bucket, edge, doc_id, concat_ranges(0, n_edges).astype(np.int32)
        )

    def gauge(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sample one in ``EDGES_PER_GAUGE`` edges by fingerprint to estimate bucket sizes."""
        for batch in slice_batches_by_text(batches):
            occurrences = self.walks(batch)
            occurrences = occurrences.take(occurrences.edge % EDGES_PER_GAUGE == 0)
            yield pa.record_batch(
                {"bucket": occurrences.bucket, "edge": occurrences.edge}
            )

    def deal(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit segments, deduplicating map-side so a frequent edge is shuffled once per slice."""
        for batch in slice_batches_by_text(batches):
            unique, repeated = _compact_edges(self.walks(batch))
            yield repeated
            offsets = run_offsets(
                unique.bucket,
                unique.doc_id,
                unique.position - np.arange(len(unique.edge)),
            )
            start_edges = unique.take(offsets[:-1])
            yield _build_segment_batch(
                start_edges.bucket, start_edges, edges=pack(unique.edge, offsets)
            )


def _find_repeated_segments(texts: DataFrame, k: int, seed: int) -> DataFrame:
    # Detect skew: a common phrase can be the minimizer of many distinct edges, overloading one task.
    hot_buckets = (
        texts.mapInArrow(_Graph(k, seed).gauge, "bucket long, edge long")
        .distinct()
        .groupBy("bucket")
        .count()
        .where(col("count") * EDGES_PER_GAUGE > CROWDED_EDGES)
        .orderBy(desc("count"), "bucket")
        .limit(HOT_MINIMIZERS)
    )
    graph = _Graph(k, seed, tuple(row.bucket for row in hot_buckets.collect()))
    return (
        texts.mapInArrow(graph.deal, _SEGMENTS_SCHEMA)
        .repartition("bucket")
        .sortWithinPartitions("bucket", "doc_id", "start")
        .mapInArrow(_compact_buckets, _SEGMENTS_SCHEMA)
        .drop("bucket", "edges")
    )


def _minimizers(hashes: np.ndarray, k: int) -> np.ndarray:
    """Return each ``k``-gram's minimizer: the smallest fingerprint of the shorter n-grams in it."""
    window_size = (k + 2) // 3
    min_hashes = hash_windows(hashes, window_size)
    while window_size < k:
        step = min(window_size - (k + 2) // 3 + 1, k - window_size)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        window_size += step
    return min_hashes


def _compact_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compact sorted buckets in chunks, carrying over only the last bucket's distinct edges."""
    buffer: list[_EdgeOccurrences] = []
    for batch in batches:
        yield batch.filter(batch["edges"].is_null())
        edges, lengths = unpack(batch["edges"], np.int64)
        bucket, doc_id = (
            np.repeat(batch[name].to_numpy(), lengths) for name in ("bucket", "doc_id")
        )
        position = concat_ranges(batch["start"].to_numpy(), lengths).astype(np.int32)
        buffer.append(_EdgeOccurrences(bucket, edges, doc_id, position))
        if sum(len(occurrences.edge) for occurrences in buffer[1:]) >= max(
            CHUNK_EDGES, len(buffer[0].edge)
        ):
            unique, repeated = _compact_edges(
                _EdgeOccurrences(*map(np.concatenate, zip(*buffer)))
            )
            buffer = [unique.take(unique.bucket == unique.bucket[-1])]
            yield repeated
    if buffer:
        yield _compact_edges(_EdgeOccurrences(*map(np.concatenate, zip(*buffer))))[1]


def _compact_edges(
    occurrences: _EdgeOccurrences,
) -> tuple[_EdgeOccurrences, pa.RecordBatch]:
    """Return the first occurrence of each edge, and the duplicates compacted into path segments."""
    first_indices = _first_occurrence_indices(occurrences.edge, occurrences.bucket)
    is_first = first_indices == np.arange(len(first_indices))
    duplicates = occurrences.take(~is_first)
    source = occurrences.take(first_indices[~is_first])
    shift = source.position - duplicates.position
    offsets = run_offsets(
        duplicates.doc_id,
        duplicates.position - np.arange(len(shift)),
        source.doc_id,
        shift,
    )
    start_edges = duplicates.take(offsets[:-1])
    salted_bucket = mix((start_edges.edge + start_edges.doc_id).view(np.uint64)) >> 44
    repeated = _build_segment_batch(
        salted_bucket.view(np.int64),
        start_edges,
        length=np.diff(offsets).astype(np.int32),
        source_id=source.doc_id[offsets[:-1]],
        shift=shift[offsets[:-1]],
    )
    return occurrences.take(is_first), repeated


def _first_occurrence_indices(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each ``(a[i], b[i])`` pair."""
    codes = pd.factorize(a)[0]
    first_indices = run_offsets(np.maximum.accumulate(codes))[codes]
    collisions = np.flatnonzero(b[first_indices] != b)
    if len(collisions):
        first_indices[collisions] = collisions[
            _first_occurrence_indices(b[collisions], a[collisions])
        ]
    return first_indices


def _build_segment_batch(
    bucket: np.ndarray, start_edges: _EdgeOccurrences, **columns
) -> pa.RecordBatch:
    optional_types = {
        "edges": "binary",
        "length": "int32",
        "source_id": "int64",
        "shift": "int32",
    }
    null_columns = {
        name: pa.nulls(len(bucket), dtype) for name, dtype in optional_types.items()
    }
    key_columns = {
        "bucket": bucket,
        "doc_id": start_edges.doc_id,
        "start": start_edges.position,
    }
    return pa.record_batch(key_columns | null_columns | columns)


def _merge_segments(segments: DataFrame, k: int) -> DataFrame:
    """Merge segments that are adjacent in both the document and its source into maximal paths."""

    def select_endpoints(position, flag_col: str) -> DataFrame:
        return segments.withColumn("position", position).select(
            *_NODE_KEY, lit(True).alias(flag_col)
        )

    start_nodes = select_endpoints(col("start"), "entered")
    end_nodes = select_endpoints(col("start") + col("length"), "left")
    path_endpoints = start_nodes.join(end_nodes, _NODE_KEY, "full").where(
        isnull("entered") | isnull("left")
    )
    path_window = Window.partitionBy("doc_id", "source_id", "shift").orderBy("position")
    return (
        path_endpoints.withColumn(
            "n_edges", lead("position").over(path_window) - col("position")
        )
        .where("entered")
        .select(
            "doc_id",
            col("position").alias("start"),
            (col("n_edges") + (k - 1)).alias("length"),
            "source_id",
            (col("position") + col("shift")).alias("source_start"),
        )
    )


def _count_mismatched_paths(paths: DataFrame, texts: DataFrame) -> int:
    """Count the paths whose words differ from their source. Each distinct span is hashed once."""
    span_key = ["doc_id", "start", "length"]
    source_key = ["source_id", "source_start", "length"]
    distinct_spans = paths.select(span_key).union(paths.select(source_key)).distinct()
    digests = (
        distinct_spans.groupBy("doc_id")
        .agg(collect_list(struct("start", "length")).alias("spans"))
        .join(texts, "doc_id")
        .mapInArrow(_digest_spans, "doc_id long, start int, length int, digest binary")
    )
    digests = materialize(digests)
    return (
        paths.join(digests.toDF(*source_key, "source_digest"), source_key)
        .join(digests, span_key)
        .where(col("digest") != col("source_digest"))
        .count()
    )


def _locate_spans(
    words: WordSpans, span_lists: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's row index, starting word offset within the batch, and length."""
    spans = span_lists.flatten()
    rows = np.repeat(
        np.arange(len(span_lists)), span_lists.value_lengths().fill_null(0)
    )
    span_starts = (
        lengths_to_offsets(words.counts)[rows] + spans.field("start").to_numpy()
    )
    return rows, span_starts, spans.field("length").to_numpy()


def _digest_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_text(batches):
        words = split_words(batch["text"])
        rows, span_starts, lengths = _locate_spans(words, batch["spans"])
        n_words = len(words.starts)
        joined_text = memoryview(
            words.joined(np.arange(n_words), np.array([n_words]))[0].as_py()
        )
        byte_offsets = lengths_to_offsets(words.ends - words.starts + 1)
        byte_ranges = zip(
            byte_offsets[span_starts].tolist(),
            (byte_offsets[span_starts + lengths] - 1).tolist(),
        )
        digests = [
            hashlib.sha256(joined_text[start:end]).digest()
            for start, end in byte_ranges
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "start": batch["spans"].flatten().field("start"),
                "length": lengths,
                "digest": pa.array(digests, pa.binary()),
            }
        )


def _remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    words = split_words(texts)
    _, span_starts, lengths = _locate_spans(words, span_lists)
    size = len(words.starts) + 1
    coverage_deltas = np.bincount(span_starts, minlength=size) - np.bincount(
        span_starts + lengths, minlength=size
    )
    kept_indices = np.flatnonzero(np.cumsum(coverage_deltas)[:-1] == 0)
    n_kept = np.diff(np.searchsorted(kept_indices, lengths_to_offsets(words.counts)))
    text = words.joined(kept_indices, n_kept).view(pa.string())
    return struct_column(
        text=text, n_words=words.counts, n_removed=words.counts - n_kept
    )
