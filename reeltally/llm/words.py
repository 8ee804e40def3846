"""Vectorised word tokenisation and hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reeltally.llm.batches import (
    lengths_to_offsets,
    pack,
    concat_ranges,
    row_indices,
    unpack,
)

OTHER, LETTER, NUMBER, SPACE = range(4)

# The code points with the Unicode property White_Space.
_WHITE_SPACE = [
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
]

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def hash_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    key = mix(np.array([seed + 1], np.uint64))

    def hash_blocks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        content = blocks[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return mix(content ^ (remaining_bytes.view(np.uint64) + key) * GOLDEN_RATIO_64)

    sizes = ends - starts
    hashes = hash_blocks(starts, sizes)
    long_spans = np.flatnonzero(sizes > 8)
    if len(long_spans):
        n_tail_blocks = (sizes[long_spans] - 1) // 8
        offsets = np.repeat(starts[long_spans], n_tail_blocks) + 8 * concat_ranges(
            1, n_tail_blocks
        )
        tail_hashes = hash_blocks(
            offsets, np.repeat(ends[long_spans], n_tail_blocks) - offsets
        )
        hashes[long_spans] = mix(
            hashes[long_spans]
            + np.add.reduceat(tail_hashes, lengths_to_offsets(n_tail_blocks)[:-1])
        )
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes by repeated doubling."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
        current_width += step
    return hashes


@dataclass(frozen=True)
class WordSpans:
    """A tokenised batch of texts: word byte spans in ``data`` and word ``counts`` per text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def hashes(self, seed: int = 0) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends, seed)

    def joined(self, indices: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the words at ``indices`` with single spaces, taking ``lengths`` words per row."""
        words_and_gaps = pack(
            self.data, np.append(np.c_[self.starts, self.ends], len(self.data))
        )
        rows = pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), words_and_gaps.take(2 * indices)
        )
        return pc.binary_join(rows, b" ")


def split_words(texts: pa.Array, lower: bool = False) -> WordSpans:
    """Split texts on ASCII whitespace. ``lower`` lowercases A to Z only."""
    data, sizes = unpack(pc.ascii_lower(texts) if lower else texts, np.uint8)
    return WordSpans(
        data, *find_runs((data != 0x20) & (data - np.uint8(0x09) > 4), sizes)
    )


def find_runs(
    mask: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and per-row counts of runs of true values, given row ``sizes``."""
    row_starts = lengths_to_offsets(sizes)
    delimited = np.insert(mask, row_starts, False)
    edges = np.flatnonzero(delimited[1:] != delimited[:-1])
    counts = np.diff(
        np.searchsorted(edges[::2], row_starts + np.arange(len(row_starts)))
    )
    n_delimiters = row_indices(counts)
    return edges[::2] - n_delimiters, edges[1::2] - n_delimiters, counts


def decode_utf8(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode UTF-8 into code points, character classes and byte offsets, plus the end offset."""
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    alphabet = np.union1d(np.arange(0x80), code_points[code_points >= 0x80])
    characters = pa.array(map(chr, alphabet.tolist()), pa.string())
    classes = np.zeros(alphabet[-1] + 1, np.uint8)
    classes[alphabet[np.asarray(pc.utf8_is_numeric(characters))]] = NUMBER
    classes[alphabet[np.asarray(pc.utf8_is_alpha(characters))]] = LETTER
    classes[np.intersect1d(alphabet, _WHITE_SPACE)] = SPACE
    return (
        code_points,
        classes.take(code_points),
        np.flatnonzero(np.append((data & 0xC0) != 0x80, True)),
    )
