"""Grid partitioning of a corpus's word pairs (bigrams) and per-word statistics.

Each pair is assigned to a cell of a square grid. Its first word, the context, determines the row,
and its second word determines the column. This limits skew by spreading the pairs of a very frequent
word over a whole row or column. Each word belongs to one shard, and there are as many shards as cells.

Each cell, shard and message between them is stored as a single table row, with its 64-bit values
packed into binary columns. No task needs to hold the full vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from reeltally.llm.batches import (
    lengths_to_offsets,
    pack,
    run_offsets,
    slice_batches_by_text,
    unpack,
)
from reeltally.llm.words import split_words

# Approximate bytes of input text per cell. Also the batch size for reading texts.
CELL_BYTES = 8 << 20
# Number of buffered pairs that triggers a partial aggregation within a cell.
PENDING_PAIRS = 1_000_000

# End-of-text token, which also serves as the context of a text's first word.
BOUNDARY = 0
CONTEXTS, WORDS = ROLES = ("contexts", "words")

PAIRS_SCHEMA = "cell long, contexts binary, words binary, codes binary, counts binary"


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 63-bit token hashes and the token count of each text.

    Words are lower-cased before hashing, and each text ends with a ``BOUNDARY`` token.
    """
    words = split_words(texts, lower=True)
    keys = (words.hashes() >> 1).view(np.int64)
    return (
        np.insert(keys, lengths_to_offsets(words.counts)[1:], BOUNDARY),
        words.counts + 1,
    )


def pack_row(**fields) -> pa.Table:
    """Build a single-row table, packing NumPy arrays into binary columns."""
    return pa.table(
        {
            name: (
                pack(value, [0, len(value)])
                if isinstance(value, np.ndarray)
                else [value]
            )
            for name, value in fields.items()
        }
    )


def unpack_column(
    rows: pa.Table | pa.RecordBatch, name: str, dtype=np.int64
) -> np.ndarray:
    """Unpack all rows of a binary column into one flat array."""
    return unpack(rows[name], dtype)[0]


def sum_by(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(index, values, size).astype(np.int64)


class PairCounts(NamedTuple):
    """Counts of a cell's distinct pairs, encoded by index into its sorted contexts and words."""

    contexts: np.ndarray
    words: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, row: pa.Table | pa.RecordBatch) -> PairCounts:
        return cls(*(unpack_column(row, name) for name in cls._fields))

    @classmethod
    def tally(
        cls, contexts: np.ndarray, words: np.ndarray, counts: np.ndarray | None = None
    ) -> PairCounts:
        """Count the occurrences of each distinct pair, weighted by ``counts`` if provided."""
        context_idx, contexts = pd.factorize(contexts, sort=True)
        word_idx, words = pd.factorize(words, sort=True)
        codes = context_idx * len(words) + word_idx
        if counts is None:
            return cls(contexts, words, *np.unique(codes, return_counts=True))
        codes, code_idx = np.unique(codes, return_inverse=True)
        return cls(contexts, words, codes, sum_by(code_idx, counts, len(codes)))

    def places(self, role: str) -> np.ndarray:
        """Return each pair's index into ``contexts`` or ``words``, depending on ``role``."""
        return (
            self.codes // len(self.words)
            if role == CONTEXTS
            else self.codes % len(self.words)
        )

    def spelled_out(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (
            self.contexts[self.places(CONTEXTS)],
            self.words[self.places(WORDS)],
            self.counts,
        )


@dataclass(frozen=True)
class Grid:
    """A partitioning grid of ``side`` by ``side`` cells."""

    side: int

    @classmethod
    def for_texts(cls, docs: DataFrame) -> Grid:
        total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 1
        return cls(math.ceil(math.sqrt(total_bytes / CELL_BYTES)))

    @property
    def n_cells(self) -> int:
        return self.side**2

    def shards(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's shard. Shards are key ranges, so sorted keys are grouped by shard."""
        return (keys >> 31) * self.n_cells >> 32

    def cells(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        return (
            self.shards(contexts) // self.side * self.side
            + self.shards(words) // self.side
        )

    def count_pairs(self, docs: DataFrame) -> DataFrame:
        """Return one ``PairCounts`` row per cell, pre-aggregating each batch before the shuffle."""

        def partition_pairs(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches_by_text(batches, CELL_BYTES):
                tokens, _ = hash_tokens(batch["text"])
                contexts, words, counts = PairCounts.tally(
                    np.roll(tokens, 1), tokens
                ).spelled_out()
                cells = self.cells(contexts, words)
                yield partition_values(
                    "cell", cells, contexts=contexts, words=words, counts=counts
                )

        def merge_counts(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            buffer = []
            for batch in batches:
                if sum(len(part[0]) for part in buffer[1:]) >= PENDING_PAIRS:
                    buffer = [
                        PairCounts.tally(
                            *map(np.concatenate, zip(*buffer))
                        ).spelled_out()
                    ]
                buffer.append(
                    [unpack_column(batch, name) for name in (*ROLES, "counts")]
                )
            pairs = PairCounts.tally(*map(np.concatenate, zip(*buffer)))
            yield from pack_row(cell=key[0].as_py(), **pairs._asdict()).to_batches()

        schema = "cell long, contexts binary, words binary, counts binary"
        partial_counts = docs.select("text").mapInArrow(partition_pairs, schema)
        return partial_counts.groupBy("cell").applyInArrow(merge_counts, PAIRS_SCHEMA)

    def to_shards(
        self, source_cell: int, role: str, keys: np.ndarray, **values
    ) -> pa.RecordBatch:
        """Partition sorted ``keys`` and their ``values`` into one message per destination shard."""
        messages = partition_values("shard", self.shards(keys), keys=keys, **values)
        messages = messages.append_column("cell", pa.repeat(source_cell, len(messages)))
        return messages.append_column("role", pa.repeat(role, len(messages)))


def partition_values(
    name: str, partition_ids: np.ndarray, **values: np.ndarray
) -> pa.RecordBatch:
    """Pack ``values`` into one row per partition id, preserving order within each partition."""
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        kind="stable",
    )
    offsets = run_offsets(partition_ids[order])
    columns = {column: pack(array[order], offsets) for column, array in values.items()}
    return pa.record_batch({name: partition_ids[order[offsets[:-1]]], **columns})


def filter_by_role(rows: pa.Table, role: str) -> pa.Table:
    """Return the rows for ``role`` sorted by shard, which puts replies in key order."""
    indices = np.flatnonzero(rows["role"].to_numpy() == role)
    return rows.take(indices[np.argsort(rows["shard"].to_numpy()[indices])])
