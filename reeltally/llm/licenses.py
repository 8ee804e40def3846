"""Licence detection by matching digests of canonicalised text.

Texts are normalised along the lines of the SPDX matching guidelines: case, punctuation, layout,
list markers, copyright lines and spelling variants are ignored, and all other words must match. The
digest of each full document is joined to the digests of the known licences. To detect a licence or
notice embedded in a longer document, the join also includes digests of line ranges with the same
first word and word count as a known text.
"""

import hashlib
import re
import unicodedata
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    isnotnull,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from reeltally.frames import literal_frame
from reeltally.llm.batches import slice_batches_by_text
from reeltally.llm.corpus import select_texts_with_id, deduplicate_by_id, sanitized_text
from reeltally.llm.known_licenses import iter_known_texts
from reeltally.sources.text_files import relative_file_name
from reeltally.storage.folders import Folder
from reeltally.storage.scratch import materialize

# Maximum number of distinct texts in a catalogue. Limits the broadcast to about 15 MB.
MAX_CATALOGUE_TEXTS = 100_000

# Maps spelling variants to their canonical form.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "behaviour": "behavior",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "noncommercial": "non commercial",
    "noninfringement": "non infringement",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "percent": "per cent",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}
# Maps stems to their canonical form. Applied in this order, as substring replacements.
STEMS = {"licenc": "licens", "sublicens": "sub licens"}

_WORD = re.compile(r"[^\W_]+")
_LINE_END = re.compile(r"\r\n?|\n")
_COPYRIGHT_LINE = re.compile(
    r"[\W_]*?(?:copyright:?\s*(?:\(c\)|[©\d<\[])|©|\(c\)\s*\d{4})"
)
_LIST_MARKER = re.compile(r"[\W_]*(?:\d{1,2}[.)]|[a-z]\)|[ivx]+\))\s+")
_RIGHTS_RESERVED_WORDS = ["all", "rights", "reserved"]

_PASSAGES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "entire": pa.bool_(),
        "first_line": pa.int32(),
        "last_line": pa.int32(),
        "digest": pa.string(),
    }
)


def canonicalize_lines(text: str | None) -> Iterator[list[str]]:
    """Yield the canonical words of each line.

    Copyright lines, and an "All rights reserved" line following one, yield an empty list.
    """
    normalized = (
        unicodedata.normalize("NFKC", text or "").casefold().replace("&", " and ")
    )
    for stem, canonical in STEMS.items():
        normalized = normalized.replace(stem, canonical)
    after_copyright = False
    for line in _LINE_END.split(normalized):
        marker = _LIST_MARKER.match(line)
        words = _WORD.findall(line, marker.end() if marker else 0)
        if not SPELLINGS.keys().isdisjoint(words):
            words = " ".join(SPELLINGS.get(word, word) for word in words).split()
        is_copyright = _COPYRIGHT_LINE.match(line)
        yield (
            []
            if is_copyright or (after_copyright and words == _RIGHTS_RESERVED_WORDS)
            else words
        )
        after_copyright = is_copyright or (after_copyright and not words)


def default_catalogue(spark: SparkSession) -> DataFrame:
    """Return common licences, standard headers and one-line notices as ``license`` and ``text``."""
    return literal_frame(spark, list(iter_known_texts()), "license string, text string")


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalogue from a directory with one full licence per file, such as the SPDX texts.

    The licence name is the file name without ``.txt``. Hidden files are skipped.
    """
    file_name = relative_file_name(Folder(spark, path), col("_metadata.file_path"))
    return spark.read.text(path, wholetext=True).select(
        regexp_replace(file_name, r"\.txt$", "").alias("license"),
        col("value").alias("text"),
    )


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Scan each full document for the entries of a ``catalogue`` of ``license`` and ``text``.

    Returns ``doc_id``, ``canonical_sha256``, ``license`` (the licence matching the entire text, or
    null; ties resolve to the first by name), the sorted ``licenses`` found anywhere, and their
    ``matches`` with zero-based line numbers. Null and empty texts never match, and such catalogue
    rows are ignored. Rows with a null id are dropped, and the rest are deduplicated by id. Only
    digests are shuffled.
    """
    catalogue = default_catalogue(docs.sparkSession) if catalogue is None else catalogue
    schema = "license string, digest string, opening string, n_words long"
    texts = catalogue.select("license", sanitized_text()).dropna()
    known_digests = materialize(
        texts.mapInArrow(_digest_catalogue, schema).filter("n_words > 0").distinct()
    )
    if known_digests.count() > MAX_CATALOGUE_TEXTS:
        raise ValueError(
            f"a catalogue may hold at most {MAX_CATALOGUE_TEXTS} distinct texts"
        )
    lengths_by_first_word = dict(
        known_digests.groupBy("opening").agg(collect_set("n_words")).collect()
    )

    def digest_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_text(batches):
            rows = zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
            candidates = [
                (doc_id, *passage)
                for doc_id, text in rows
                for passage in _iter_candidate_passages(text, lengths_by_first_word)
            ]
            yield pa.record_batch(list(zip(*candidates)), _PASSAGES_SCHEMA)

    schema = "doc_id long, entire boolean, first_line int, last_line int, digest string"
    passages = select_texts_with_id(deduplicate_by_id(docs)).mapInArrow(
        digest_documents, schema
    )
    match = when(isnotnull("license"), struct("first_line", "last_line", "license"))
    return (
        passages.join(
            broadcast(known_digests.select("digest", "license")), "digest", "left"
        )
        .groupBy("doc_id")
        .agg(
            F.min(when(col("entire"), col("digest"))).alias("canonical_sha256"),
            F.min(when(col("entire"), col("license"))).alias("license"),
            sort_array(collect_set("license")).alias("licenses"),
            sort_array(collect_set(match)).alias("matches"),
        )
    )


def _digest(words: list[str]) -> str:
    return hashlib.sha256(" ".join(words).encode()).hexdigest()


def _digest_catalogue(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_text(batches):
        tokenized_texts = [
            [word for line in canonicalize_lines(text) for word in line]
            for text in batch["text"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "license": batch["license"],
                "digest": [_digest(words) for words in tokenized_texts],
                "opening": ["".join(words[:1]) for words in tokenized_texts],
                "n_words": [len(words) for words in tokenized_texts],
            }
        )


def _iter_candidate_passages(
    text: str | None, lengths_by_first_word: Mapping[str, list[int]]
) -> Iterator[tuple]:
    """Yield digests of the full text, then line ranges with a known first word and word count."""
    words, line_by_start, line_by_end = [], {}, {}
    for line_number, line in enumerate(canonicalize_lines(text)):
        if line:
            line_by_start[len(words)] = line_by_end[len(words) + len(line)] = (
                line_number
            )
            words += line
    yield True, line_by_start.get(0), line_by_end.get(len(words)), _digest(words)
    for start, first_line in line_by_start.items():
        for length in lengths_by_first_word.get(words[start], ()):
            if start + length in line_by_end:
                passage = words[start : start + length]
                yield False, first_line, line_by_end[start + length], _digest(passage)
