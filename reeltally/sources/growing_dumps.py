"""Incrementally read legacy dumps that are still being appended to.

Spark's text source only reads whole files. Here the manifest tracks each file's committed byte
offset, and tasks read the complete lines after it. Large files are split into byte ranges.
"""

import codecs
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, sequence

from reeltally.sources.dump_folder import DumpFolder
from reeltally.sources.dump_formats import parse_legacy_lines
from reeltally.storage.task_files import open_folder

RANGE_BYTES = 16 << 20
_PROBE_BYTES = 1 << 16

_LINES_SCHEMA = (
    "file_path string, file_name string, byte_count bigint, line_text binary"
)


class GrowingDumpFolder(DumpFolder):
    """A dump folder whose files may grow. A trailing line isn't read until it ends in a newline.

    A record's ``byte_count`` is the offset up to which its file has been read. Files must be
    append-only, and a file name must not be reused after it has been archived.
    """

    def __init__(self, spark: SparkSession, path: str, archive: str | None = None):
        super().__init__(spark, path, lossless=False, archive=archive)

    def read(self, applied_files: DataFrame | None = None) -> DataFrame:
        """Read records past each file's committed offset. Fully committed files aren't opened."""
        files, size = self._listing(), col("byte_count")
        if applied_files is None:
            files = files.withColumn("done", lit(0).cast("long"))
        else:
            # A manifest row with a null size marks the whole file as committed.
            committed_offset = F.max(coalesce(size, lit(2**63 - 1))).alias("done")
            offsets_df = applied_files.groupBy("file_name").agg(committed_offset)
            files = files.join(offsets_df, "file_name", "left").fillna(0)
        range_starts = explode(
            sequence("done", size - 1, lit(RANGE_BYTES).cast("long"))
        )
        ranges = files.filter(col("done") < size).withColumn("start", range_starts)
        # The rows are few and small but costly to process, so don't let Spark coalesce them.
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        ranges = ranges.repartition(num_partitions, "file_path", "start")
        lines = ranges.mapInArrow(
            partial(_read_ranges, self.folder.path, RANGE_BYTES), _LINES_SCHEMA
        )
        lines = lines.withColumn("line_text", col("line_text").cast("string"))
        return self._laid_out(parse_legacy_lines(lines))

    def read_stream(self, **source_options: str) -> DataFrame:
        raise ValueError(
            "Spark's file stream doesn't follow growing files; run cycles instead"
        )


def _read_ranges(
    folder: str, range_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the lines of each byte range. A line belongs to the range containing its newline."""
    fs, root = open_folder(folder)
    for row in (row for batch in batches for row in batch.to_pylist()):
        size, start = row["byte_count"], row["start"]
        with fs.open_input_file(f"{root}/{row['file_name']}") as file:
            bounds = start, min(start + range_bytes, size), size
            read_start, read_end, last_line_end = (
                _find_line_start(file, row["done"], bound) for bound in bounds
            )
            content = file.read_at(read_end - read_start, read_start)
        if content:
            content = content.removeprefix(b"" if read_start else codecs.BOM_UTF8)
            lines = pc.split_pattern(pa.array([content]), "\n").flatten()[:-1]
            file_metadata = [row["file_path"], row["file_name"], last_line_end]
            columns = [
                *(pa.repeat(value, len(lines)) for value in file_metadata),
                lines,
            ]
            yield pa.record_batch(
                columns, ["file_path", "file_name", "byte_count", "line_text"]
            )


def _find_line_start(file: pa.NativeFile, min_offset: int, position: int) -> int:
    """Return the offset after the last newline before ``position``, but at least ``min_offset``."""
    while position > min_offset:
        start = max(position - _PROBE_BYTES, min_offset)
        newline_index = file.read_at(position - start, start).rfind(b"\n")
        if newline_index >= 0:
            return start + newline_index + 1
        position = start
    return min_offset
