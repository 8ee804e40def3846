"""SetSketch (Ertl, 2021): compact, mergeable, locality-sensitive sketches of shingle sets.

Every shingle draws one exponential random variable per register. Each register stores the minimum,
quantised on a logarithmic scale. The probability that two sets have the same register value
approximates their Jaccard similarity, and the sketch of a union is the element-wise maximum.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reeltally.llm.batches import (
    lengths_to_offsets,
    pack,
    concat_ranges,
    row_indices,
    run_offsets,
    slice_batches_by_text,
)
from reeltally.llm.words import GOLDEN_RATIO_64, hash_windows, mix, split_words

NUM_REGISTERS = 256
# Base and rate from the paper for 16-bit registers.
BASE = 1.001
RATE = 20.0
REGISTER_DTYPE = np.uint16

# Candidate similarities for the maximum-likelihood grid search.
_SIMILARITY_GRID = np.linspace(0, 1, 51)


def sketch_documents(
    docs: DataFrame, shingle_size: int = 5, seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``registers`` and a 128-bit shingle set ``digest``."""

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_text(batches):
            for offset in range(0, len(batch), 1024):
                chunk = batch[offset : offset + 1024]
                shingles, set_sizes = build_shingle_sets(
                    chunk["text"], shingle_size, seed
                )
                shingle_sets = (
                    shingles[start:end]
                    for start, end in pairwise(lengths_to_offsets(set_sizes).tolist())
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"].cast(pa.int64()),
                        "n_shingles": set_sizes,
                        "digest": [
                            hashlib.sha256(shingle_set).digest()[:16]
                            for shingle_set in shingle_sets
                        ],
                        "registers": pack(
                            sketch_sets(shingles, set_sizes), np.arange(len(chunk) + 1)
                        ),
                    }
                )

    schema = "doc_id long, n_shingles long, digest binary, registers binary"
    return docs.select("doc_id", "text").mapInArrow(sketch_batches, schema)


def build_shingle_sets(
    texts: pa.Array, shingle_size: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct word shingle hashes, concatenated, and the set sizes.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_size`` words produces one
    shingle; a text with no words produces none.
    """
    words = split_words(texts, lower=True)
    padding = np.where(words.counts > 0, np.maximum(shingle_size - words.counts, 0), 0)
    hashes = np.insert(
        words.hashes(seed), np.repeat(lengths_to_offsets(words.counts)[1:], padding), 0
    )
    padded_counts = words.counts + padding
    n_windows = np.maximum(padded_counts - shingle_size + 1, 0)
    shingles = hash_windows(hashes, shingle_size)[
        concat_ranges(lengths_to_offsets(padded_counts)[:-1], n_windows)
    ]
    for start, end in pairwise(lengths_to_offsets(n_windows).tolist()):
        shingles[start:end].sort()
    rows = row_indices(n_windows)
    distinct_indices = run_offsets(rows, shingles)[:-1]
    return shingles[distinct_indices], np.bincount(
        rows[distinct_indices], minlength=len(padded_counts)
    )


def sketch_sets(shingles: np.ndarray, set_sizes: np.ndarray) -> np.ndarray:
    """Compute one row of registers per set. An empty set gets all zeros.

    Each shingle generates its random values in ascending order using exponential spacings, and
    stops once they exceed every register minimum of its set. In a large set, most shingles stop
    after the first draw.
    """
    minima = np.full((len(set_sizes), NUM_REGISTERS), np.inf)
    rows = row_indices(set_sizes)
    last_points = np.zeros(len(shingles))
    n_drawn = 0
    while len(shingles):
        n_to_draw = 1 + n_drawn // 2
        random_bits = mix(
            shingles
            + GOLDEN_RATIO_64
            * np.arange(n_drawn, n_drawn + n_to_draw, dtype=np.uint64)[:, None]
        )
        spacings = -np.log(((random_bits >> 12) + 0.5) / 2.0**52) / (
            RATE * NUM_REGISTERS
        )
        points = last_points + np.cumsum(spacings, axis=0)
        register_indices = rows * NUM_REGISTERS + (random_bits % NUM_REGISTERS).view(
            np.int64
        )
        np.minimum.at(
            minima.reshape(-1), register_indices.reshape(-1), points.reshape(-1)
        )
        is_active = points[-1] < minima.max(axis=1)[rows]
        shingles = shingles[is_active]
        rows = rows[is_active]
        last_points = points[-1][is_active]
        n_drawn += n_to_draw
    levels = np.floor(1 - np.log(minima) / np.log(BASE))
    return np.clip(levels, 0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def estimate_similarity(
    a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity of each pair of sketches by maximum likelihood.

    The joint likelihood uses the counts of greater, smaller and equal registers and the sizes of
    the two sets. Both sets must be non-empty.
    """
    n_greater = (a > b).sum(axis=1)[:, None]
    n_smaller = (a < b).sum(axis=1)[:, None]
    a_fraction = (a_sizes / (a_sizes + b_sizes))[:, None]
    p_greater = _greater_register_probability(
        a_fraction - (1 - a_fraction) * _SIMILARITY_GRID
    )
    p_smaller = _greater_register_probability(
        1 - a_fraction - a_fraction * _SIMILARITY_GRID
    )
    p_equal = np.maximum(1 - p_greater - p_smaller, 1e-12)
    log_likelihood = n_greater * np.log(p_greater) + n_smaller * np.log(p_smaller)
    log_likelihood += (NUM_REGISTERS - n_greater - n_smaller) * np.log(p_equal)
    return _SIMILARITY_GRID[log_likelihood.argmax(axis=1)]


def _greater_register_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return P(a set's register is greater), given the fraction of the union unique to that set."""
    return np.maximum(
        -np.log1p(-exclusive_fraction * (1 - 1 / BASE)) / np.log(BASE), 1e-12
    )
