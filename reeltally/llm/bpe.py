"""Byte-level byte-pair encoding (BPE) and decoding with a pretrained vocabulary.

Text is pre-tokenized into pieces, roughly words. Each piece starts as a doubly linked list of
bytes, and a priority queue ordered by merge rank selects the next adjacent pair to merge, which
takes O(n log n) time for a piece of n bytes. Pieces repeat often, so each worker merges a distinct
piece once and stores the result in a bounded cache. No shuffle is required.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from reeltally.llm.batches import (
    list_column,
    lengths_to_offsets,
    pack,
    concat_ranges,
    sliced_udf,
    struct_column,
    unpack,
)
from reeltally.llm.corpus import sanitized_text, with_struct_fields
from reeltally.llm.words import SPACE, decode_utf8

# English contractions that the byte-level pre-tokenizer splits into separate pieces.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# Per-worker cache limits: the maximum number of pieces and the maximum bytes per piece.
CACHE_PIECES = 600_000
CACHE_PIECE_BYTES = 48


@dataclass
class ByteTokenizer:
    """Byte-level BPE tokenizer with a vocabulary indexed by token id and ranked merge rules."""

    tokens: pa.Array
    byte_ids: list[int]
    merges: dict[tuple[int, int], tuple[int, int]]
    special_ids: dict[bytes, int]
    _cache: dict[bytes, bytes] = field(default_factory=dict, repr=False)

    @classmethod
    def from_file(cls, path: str) -> ByteTokenizer:
        """Load a plain byte-level BPE model in the JSON format of the ``tokenizers`` library."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path} is no plain byte-level BPE model")
        vocab = spec["model"]["vocab"]
        alphabet = _byte_alphabet()
        to_bytes = str.maketrans(
            {char: chr(byte) for byte, char in enumerate(alphabet)}
        )
        tokens = {
            i: token.translate(to_bytes).encode("latin-1") for token, i in vocab.items()
        }
        special_ids = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        tokens |= {i: token for token, i in special_ids.items()}
        pairs = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        return cls(
            tokens=pa.array(
                [tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.binary()
            ),
            byte_ids=[vocab[char] for char in alphabet],
            merges={
                (vocab[a], vocab[b]): (rank, vocab[a + b])
                for rank, (a, b) in enumerate(pairs)
            },
            special_ids=special_ids,
        )

    def merge(self, piece: bytes) -> list[int]:
        """Return a piece's token ids, applying the lowest-ranked merge first, leftmost on ties."""
        merges, end = self.merges, len(piece)
        symbols = [*(self.byte_ids[byte] for byte in piece), None]
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 2))
        heap = [
            (merges[pair], pos)
            for pos, pair in enumerate(pairwise(symbols))
            if pair in merges
        ]
        heapq.heapify(heap)
        while heap:
            merge, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if merges.get((symbols[pos], symbols[right])) is not merge:
                continue  # Stale heap entry: one of the two symbols has already been merged.
            symbols[pos], symbols[right] = merge[1], None
            next_pos[pos] = next_pos[right]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and (
                    rule := merges.get((symbols[left], symbols[next_pos[left]]))
                ):
                    heapq.heappush(heap, (rule, left))
        return [symbol for symbol in symbols if symbol is not None]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        data, sizes = unpack(texts, np.uint8)
        text_offsets = lengths_to_offsets(sizes)
        splits = find_piece_offsets(
            data, text_offsets, self._find_special(data, text_offsets)
        )
        pieces = pack(data, splits).dictionary_encode()
        cache = self._cache
        merged = [
            cache.get(piece) or self._learn(piece)
            for piece in pieces.dictionary.to_pylist()
        ]
        ids, lengths = unpack(
            pa.array(merged, pa.binary()).take(pieces.indices), np.int32
        )
        return list_column(
            ids,
            np.diff(lengths_to_offsets(lengths)[np.searchsorted(splits, text_offsets)]),
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text by concatenating their vocabulary entries."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        data, sizes = unpack(self.tokens.take(valid_ids), np.uint8)
        id_offsets = lengths_to_offsets(
            token_ids.value_lengths().fill_null(0).to_numpy()
        )
        texts = pack(data, lengths_to_offsets(sizes)[id_offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _learn(self, piece: bytes) -> bytes:
        ids = (
            [self.special_ids[piece]]
            if piece in self.special_ids
            else self.merge(piece)
        )
        packed = np.array(ids, np.int32).tobytes()
        if len(self._cache) >= CACHE_PIECES:
            self._cache.clear()
        if len(piece) <= CACHE_PIECE_BYTES:
            self._cache[piece] = packed
        return packed

    def _find_special(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        spans = []
        if self.special_ids:
            longest_first = sorted(self.special_ids, key=len, reverse=True)
            pattern = re.compile(b"|".join(map(re.escape, longest_first)))
            for start, end in pairwise(text_offsets.tolist()):
                spans += [match.span() for match in pattern.finditer(data, start, end)]
        return np.array(spans, np.int64).reshape(-1, 2)


def _byte_alphabet() -> list[str]:
    """Map each byte to its model-file character: itself if visible, else one from U+0100 up."""
    substitutes = map(chr, count(0x100))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (spec["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(map(model.get, model_options))
        and not any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    )


def find_piece_offsets(
    data: np.ndarray, text_offsets: np.ndarray, spans: np.ndarray
) -> np.ndarray:
    r"""Return byte offsets that split UTF-8 texts into pieces, keeping special tokens intact.

    ``spans`` holds the byte ranges of the special tokens. This is a vectorized version of the
    standard byte-level pre-tokenizer regex, which matches a contraction or
    `` ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
    """
    codepoints, classes, byte_offsets = decode_utf8(data)
    spans = np.searchsorted(byte_offsets, spans)
    is_boundary = np.zeros(len(codepoints) + 1, bool)
    is_boundary[np.searchsorted(byte_offsets, text_offsets)] = is_boundary[spans] = True
    is_split = is_boundary.copy()
    is_split[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word. If it is a space, prefix it to the word.
    precedes_word = (
        (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_boundary[1:-1]
    )
    is_split[:-2] |= precedes_word
    is_split[1:-1] &= ~(precedes_word & (codepoints[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_split[:-1] & (codepoints == ord("'")))
    for contraction in CONTRACTIONS:
        starts = apostrophes[apostrophes + len(contraction) <= len(codepoints)]
        for i, char in enumerate(contraction[1:], 1):
            starts = starts[
                (codepoints[starts + i] == ord(char)) & ~is_boundary[starts + i]
            ]
        is_split[starts + 1], is_split[starts + len(contraction)] = False, True

    is_split[concat_ranges(spans[:, 0] + 1, spans[:, 1] - spans[:, 0] - 1)] = False
    return byte_offsets[is_split]


def encode_documents(
    docs: DataFrame, tokenizer: ByteTokenizer, round_trip: bool = False
) -> DataFrame:
    """Add a ``token_ids`` column, and a ``decoded`` text column if ``round_trip`` is set.

    Each row is encoded independently and in full, so duplicate rows are preserved. Null text is
    treated as empty and produces no ids. Special token strings are encoded as their special ids.
    """
    get_tokenizer = _broadcast_tokenizer(docs, tokenizer)

    def encode(texts: pa.Array) -> pa.Array:
        ids = get_tokenizer().encode(texts)
        decoded = {"decoded": get_tokenizer().decode(ids)} if round_trip else {}
        return struct_column(token_ids=ids, **decoded)

    schema = "token_ids array<int>" + ", decoded string" * round_trip
    return with_struct_fields(docs, sliced_udf(encode, schema)(sanitized_text()))


def decode_documents(docs: DataFrame, tokenizer: ByteTokenizer) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``decoded`` text column.

    A null list decodes to an empty string, null and out-of-vocabulary ids are skipped, and invalid
    UTF-8 bytes are replaced with U+FFFD.
    """
    get_tokenizer = _broadcast_tokenizer(docs, tokenizer)

    @arrow_udf("string")
    def decode(token_ids: pa.Array) -> pa.Array:
        return get_tokenizer().decode(token_ids)

    return docs.withColumn("decoded", decode("token_ids"))


def _broadcast_tokenizer(
    docs: DataFrame, tokenizer: ByteTokenizer
) -> Callable[[], ByteTokenizer]:
    """Broadcast the tokenizer state as plain data. Workers reuse it and its cache across tasks."""
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        vars(tokenizer) | {"_cache": {}}
    )
    return lambda: ByteTokenizer(**broadcast_state.value)
