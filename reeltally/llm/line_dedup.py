"""Cross-document deduplication of line blocks by pairwise alignment.

The shortest runs of lines that meet the minimum block size are hashed, at most two per line, and
each shared run is mapped to its source, the earliest document containing it. The number of pairs is
therefore linear rather than quadratic in a run's frequency, so no frequency cut-off is needed. Each
document is first aligned by patience diff with the source of its rarest shared run; sources of more
frequent runs are aligned only if those runs still have lines that have not been removed. A short
line that occurs in enough documents to be boilerplate is treated as a single-line run.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    btrim,
    col,
    collect_list,
    collect_set,
    count,
    get,
    greatest,
    length,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from reeltally.llm.batches import lengths_to_offsets, row_indices, sliced_udf
from reeltally.llm.corpus import (
    select_texts_with_id,
    deduplicate_by_id,
    quoted_columns,
    unique_column_name,
    sanitized_text,
    with_struct_fields,
)
from reeltally.llm.workspace import Workspace, workspace
from reeltally.storage.scratch import materialize

_WHITESPACE = " \t\r\f\v"
# Must be odd to be invertible modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C13
_RUNS_SCHEMA = "doc_id long, n_lines long, line long, size long, hash long"
_RESULT_SCHEMA = (
    "text string, n_lines long, n_removed_lines long,"
    " removed_blocks array<struct<first_line: int, n_lines: int, source_id: long>>"
)
_BLOCK_TYPE = pa.struct(
    {"first_line": pa.int32(), "n_lines": pa.int32(), "source_id": pa.int64()}
)
_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_lines": pa.int64(),
        "n_removed_lines": pa.int64(),
        "removed_blocks": pa.list_(_BLOCK_TYPE),
    }
)


def remove_aligned_lines(
    docs: DataFrame, min_block_chars: int = 20, boilerplate_docs: int = 10
) -> DataFrame:
    """Remove blocks of lines from each ``text`` that align with a document with a smaller id.

    Text is split on line feeds, and lines are trimmed before comparison. Any run of lines that also
    occurs in an earlier document is removed if it has at least ``min_block_chars`` characters,
    regardless of where its individual lines first occurred. Shorter runs, such as a single "Yes.",
    may match by chance and are kept. However, a non-blank line of any length that occurs in at
    least ``boilerplate_docs`` documents is removed from all but the first. Raise that threshold for
    source code, where brace-only lines would be removed too. Lines duplicated only within one
    document are kept.

    Adds ``n_lines``, ``n_removed_lines`` and ``removed_blocks``, with zero-based line numbers. Null
    and empty texts have no lines and are unchanged; a text with all its lines removed becomes
    empty. Rows with a null id keep all their lines and are never used as a source. Rows that share
    an id are deduplicated.
    """
    docs = deduplicate_by_id(docs)
    with workspace(docs.sparkSession, "lines") as work:
        lines = _trimmed_lines()
        fingerprints = select_texts_with_id(docs).select(
            "doc_id",
            _hash_lines(lines).alias("hashes"),
            transform(lines, length).alias("sizes"),
        )
        fingerprints = work.save("outlines", fingerprints)
        excerpts = materialize(
            _find_source_excerpts(work, fingerprints, min_block_chars, boilerplate_docs)
        )

    def deduplicate_batch(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in columns))
        return pa.array(
            [_delete_blocks(*row, min_block_chars) for row in rows], _RESULT_TYPE
        )

    excerpts_col = unique_column_name(docs, "partners")
    joined = docs.join(excerpts.toDF("doc_id", excerpts_col), "doc_id", "left")
    hashes = when(col(excerpts_col).isNotNull(), _hash_lines(_trimmed_lines()))
    result = sliced_udf(deduplicate_batch, _RESULT_SCHEMA)(
        sanitized_text(), hashes, excerpts_col
    )
    return with_struct_fields(
        joined.select(*quoted_columns(docs), excerpts_col), result
    ).drop(excerpts_col)


def _trimmed_lines() -> Column:
    return transform(
        split(sanitized_text(), "\n"), lambda line: btrim(line, lit(_WHITESPACE))
    )


def _hash_lines(lines: Column) -> Column:
    return transform(lines, lambda line: xxhash64(line))


def _find_shortest_runs(fingerprints: pa.RecordBatch, min_chars: int) -> pa.RecordBatch:
    """Find the shortest runs of at least ``min_chars`` characters starting or ending at each line.

    Any block of at least that size is fully covered by the runs it contains.
    """
    n_lines = (
        fingerprints["sizes"].value_lengths().fill_null(0).to_numpy().astype(np.int64)
    )
    rows = row_indices(n_lines)
    doc_offsets = lengths_to_offsets(n_lines)
    char_offsets = lengths_to_offsets(fingerprints["sizes"].flatten().to_numpy())
    line_indices = np.arange(len(rows))
    forward_ends = np.searchsorted(char_offsets, char_offsets[:-1] + max(min_chars, 1))
    backward_starts = (
        np.searchsorted(char_offsets, char_offsets[1:] - max(min_chars, 1), "right") - 1
    )
    forward_mask = forward_ends <= doc_offsets[rows + 1]
    backward_mask = (backward_starts >= doc_offsets[rows]) & (
        forward_ends[backward_starts] != line_indices + 1
    )
    starts = np.concatenate(
        [line_indices[forward_mask], backward_starts[backward_mask]]
    )
    ends = np.concatenate([forward_ends[forward_mask], line_indices[backward_mask] + 1])
    rows = rows[starts]
    return pa.record_batch(
        {
            "doc_id": fingerprints["doc_id"].take(rows),
            "n_lines": n_lines[rows],
            "line": starts - doc_offsets[rows],
            "size": ends - starts,
            "hash": _hash_runs(
                fingerprints["hashes"].flatten().to_numpy(), starts, ends
            ),
        }
    )


def _hash_runs(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute polynomial hashes from prefix sums, so long runs of blank lines add no extra cost."""
    powers, inverses = (
        np.full(len(hashes), pow(_HASH_BASE, sign, 1 << 64), np.uint64).cumprod()
        for sign in (1, -1)
    )
    prefix_sums = np.insert((hashes.view(np.uint64) * powers).cumsum(), 0, 0)
    return ((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]).view(np.int64)


def _find_short_lines(fingerprints: DataFrame, min_chars: int) -> DataFrame:
    """Return non-blank lines shorter than ``min_chars`` as single-line runs."""
    return (
        fingerprints.withColumn("n_lines", F.size("hashes"))
        .select("doc_id", "n_lines", posexplode(arrays_zip("hashes", "sizes")))
        .filter(col("col.sizes").between(1, min_chars - 1))
        .select("doc_id", "n_lines", "pos", lit(1), "col.hashes")
        .toDF("doc_id", "n_lines", "line", "size", "hash")
    )


def _find_source_excerpts(
    work: Workspace, fingerprints: DataFrame, min_chars: int, boilerplate_docs: int
) -> DataFrame:
    """For each document, collect excerpts of overlapping earlier documents, rarest run first."""

    def hash_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_find_shortest_runs(batch, min_chars) for batch in batches)

    location = struct(
        col("doc_id").alias("source_id"), col("line").alias("source_line")
    )

    def find_first_occurrences(occurrences: DataFrame, min_frequency: int) -> DataFrame:
        return (
            occurrences.groupBy("hash")
            .agg(count("*").alias("frequency"), F.min(location).alias("first"))
            .filter(col("frequency") >= min_frequency)
            .select("hash", "frequency", "first.*")
        )

    runs = fingerprints.mapInArrow(hash_runs, _RUNS_SCHEMA)
    short_lines = _find_short_lines(fingerprints, min_chars)
    short_lines_per_doc = short_lines.groupBy("hash", "doc_id").agg(
        F.min("line").alias("line")
    )
    shared_runs = find_first_occurrences(runs, 2).union(
        find_first_occurrences(short_lines_per_doc, boilerplate_docs)
    )
    shift = col("source_line") - col("line")
    pairs = (
        runs.union(short_lines)
        .join(work.save("shared", shared_runs), "hash")
        .filter("source_id < doc_id")
        .groupBy("doc_id", "source_id", "n_lines")
        .agg(
            F.min("frequency").alias("frequency"),
            collect_list(struct("line", "size", "source_line")).alias("anchors"),
            sort_array(collect_set(shift)).alias("shifts"),
        )
    )
    hashes = F.slice("hashes", col("start") + 1, col("end") - col("start"))
    excerpt = struct(
        "frequency", "source_id", "start", "anchors", hashes.alias("hashes")
    )
    return (
        _extract_overlapping_ranges(pairs)
        .join(
            fingerprints.select(col("doc_id").alias("source_id"), "hashes"), "source_id"
        )
        .groupBy("doc_id")
        .agg(sort_array(collect_list(excerpt)).alias("excerpts"))
    )


def _extract_overlapping_ranges(pairs: DataFrame) -> DataFrame:
    """Return the merged source line ranges that a document overlaps when offset by its ``shifts``.

    This avoids copying a long source in full to every short page that shares its header and footer.
    All of a pair's ``anchors`` are stored on its first range.
    """

    def find_boundary_shifts(direction: int) -> Column:
        def is_boundary(shift: Column, index: Column) -> Column:
            gap = F.abs(get("shifts", index + direction) - shift)
            return gap.isNull() | (gap > col("n_lines"))

        return F.filter("shifts", is_boundary)

    shift_ranges = arrays_zip(
        find_boundary_shifts(-1).alias("first"), find_boundary_shifts(1).alias("last")
    )
    return pairs.select("*", posexplode(shift_ranges)).select(
        "doc_id",
        "source_id",
        "frequency",
        when(col("pos") == 0, col("anchors")).alias("anchors"),
        greatest("col.first", lit(0)).alias("start"),
        (col("col.last") + col("n_lines")).alias("end"),
    )


def _delete_blocks(
    text: str | None,
    hashes: list[int] | None,
    excerpts: list[dict] | None,
    min_chars: int,
) -> tuple:
    if not excerpts:
        return text, text.count("\n") + 1 if text else 0, 0, []
    lines = text.split("\n")
    match_by_line: list[tuple[int, range] | None] = [None] * len(lines)
    char_offsets = [0, *accumulate(len(line.strip(_WHITESPACE)) for line in lines)]
    removed_mask = bytearray(len(lines))
    for source_id, source_excerpts in groupby(excerpts, itemgetter("source_id")):
        source_hashes, anchors = _concat_excerpts(list(source_excerpts))
        # A single-line anchor is either long enough or boilerplate, so remove it at any block size.
        single_line_anchors = {start for start, end, _ in anchors if end == start + 1}
        for block in _find_aligned_blocks(hashes, source_hashes, anchors, removed_mask):
            meets_min_chars = (
                char_offsets[block.stop] - char_offsets[block.start] >= min_chars
            )
            for line in block:
                if not removed_mask[line] and (
                    meets_min_chars or line in single_line_anchors
                ):
                    removed_mask[line], match_by_line[line] = True, (source_id, block)

    retained_lines, removed_blocks = [], []
    for match, run in groupby(range(len(lines)), match_by_line.__getitem__):
        run = list(run)
        if match is None:
            retained_lines += lines[run[0] : run[-1] + 1]
        else:
            removed_blocks.append((run[0], len(run), match[0]))
    return (
        "\n".join(retained_lines),
        len(lines),
        len(lines) - len(retained_lines),
        removed_blocks,
    )


def _concat_excerpts(excerpts: list[dict]) -> tuple[list, list[tuple[int, int, int]]]:
    """Return one source's concatenated hashes, and each anchor's start, end and shift into them."""
    source_hashes, starts, offsets = [], [], []
    for excerpt in excerpts:
        starts.append(excerpt["start"])
        offsets.append(len(source_hashes) - excerpt["start"])
        # The None sentinel matches no line, so a block cannot span two excerpts.
        source_hashes += [*excerpt["hashes"], None]
    anchors = map(itemgetter("line", "size", "source_line"), excerpts[0]["anchors"])
    return source_hashes[:-1], sorted(
        (
            line,
            line + size,
            source_line + offsets[bisect_right(starts, source_line) - 1] - line,
        )
        for line, size, source_line in anchors
    )


def _find_aligned_blocks(
    doc_hashes: Sequence,
    source_hashes: Sequence,
    anchors: list[tuple[int, int, int]],
    removed_mask: bytearray,
) -> Iterator[range]:
    """Yield the diff's matching blocks, then blocks extended from anchors not yet fully removed.

    A diff preserves order and matches each line only once, so it misses moved or repeated blocks.
    The caller must update ``removed_mask`` for each block before requesting the next.
    """

    def has_remaining_lines(anchor: tuple[int, int, int]) -> bool:
        return removed_mask.find(False, *anchor[:2]) >= 0

    anchors = list(filter(has_remaining_lines, anchors))
    if not anchors:
        return
    offset = max(anchors[0][0] - len(source_hashes), 0)
    for start, size in find_common_blocks(
        doc_hashes[offset : anchors[-1][0] + len(source_hashes)], source_hashes
    ):
        yield range(offset + start, offset + start + size)
    for start, _, shift in filter(has_remaining_lines, anchors):
        end = start
        while (
            end < min(len(doc_hashes), len(source_hashes) - shift)
            and doc_hashes[end] == source_hashes[end + shift]
        ):
            end += 1
        while (
            start > max(0, -shift)
            and doc_hashes[start - 1] == source_hashes[start - 1 + shift]
        ):
            start -= 1
        yield range(start, end)


def find_common_blocks(
    doc_lines: Sequence, source_lines: Sequence
) -> Iterator[tuple[int, int]]:
    """Yield the start in ``doc_lines`` and the size of each block matched by patience diff."""
    matches = enumerate(patience_matches(doc_lines, source_lines))
    for _, run in groupby(
        matches, lambda match: (match[1][0] - match[0], match[1][1] - match[0])
    ):
        run = list(run)
        yield run[0][1][0], len(run)


def patience_matches(a: Sequence, b: Sequence) -> list[tuple[int, int]]:
    """Return the index pairs matched by patience diff, ascending in both sequences.

    The common prefix and suffix are matched first, then the longest common subsequence of the items
    that occur exactly once on each side. The process is repeated on the gaps between those matches.
    """
    matches, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        a_start, a_end, b_start, b_end = gaps.pop()
        while a_start < a_end and b_start < b_end and a[a_start] == b[b_start]:
            matches.append((a_start, b_start))
            a_start, b_start = a_start + 1, b_start + 1
        while a_start < a_end and b_start < b_end and a[a_end - 1] == b[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matches.append((a_end, b_end))
        unique_a, unique_b = _unique_item_positions(
            a, a_start, a_end
        ), _unique_item_positions(b, b_start, b_end)
        anchors = _longest_increasing_subsequence(
            [(i, unique_b[item]) for item, i in unique_a.items() if item in unique_b]
        )
        matches += anchors
        for i, j in [*anchors, (a_end, b_end)] if anchors else []:
            if a_start < i and b_start < j:
                gaps.append((a_start, i, b_start, j))
            a_start, b_start = i + 1, j + 1
    return sorted(matches)


def _unique_item_positions(items: Sequence, start: int, end: int) -> dict:
    positions = {}
    for index in range(start, end):
        positions[items[index]] = None if items[index] in positions else index
    return {item: index for item, index in positions.items() if index is not None}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence increasing in the second element, using patience sorting."""
    pile_tops, pile_nodes = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        pile_nodes[pile : pile + 1] = [(pair, pile_nodes[pile - 1] if pile else None)]
    subsequence = []
    node = pile_nodes[-1] if pile_nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
