"""The landing folder for dump files awaiting the next update cycle."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    isnotnull,
    isnull,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from reeltally.schemas import RATINGS_SCHEMA
from reeltally.sources.dump_formats import parse_legacy_lines, read_lossless
from reeltally.sources.text_files import is_hidden, relative_file_name
from reeltally.storage.folders import Folder, OwnedFolder
from reeltally.storage.scratch import materialize
from reeltally.storage.task_files import open_folder

_SOURCE_FILE_COLUMNS = ["file_path", "file_name", "byte_count"]


@dataclass(frozen=True)
class DumpSummary:
    """The distinct ``records`` in a set of dumps, and manifest rows for the source ``files``.

    Each record has a ``status``, ``movie_id``, ``title``, ``rating`` and count (``copies``). Records
    that aren't ``ok`` also have a ``file_name``, and malformed ones keep their ``line_text``.
    """

    records: DataFrame
    files: DataFrame


class DumpFolder:
    """An externally owned folder of dump files, which are read but never deleted.

    Files are identified by their relative path. Names starting with ``_`` or ``.`` are treated as
    in progress and skipped. A file must be complete when it becomes visible; one that grows after
    it was applied is neither reread nor released. If ``archive`` names another folder on the same
    file system, released files are moved there to keep this folder small.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lossless: bool = False,
        archive: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.lossless = lossless
        self.archive = Folder(spark, archive) if archive else None
        if self.archive and (self.archive / "").startswith(self.folder / ""):
            raise ValueError("the archive must lie outside the dump folder")

    def files(self) -> DataFrame:
        """Return the ``file_name`` and ``byte_count`` of each visible, non-empty file."""
        return self._listing().drop("file_path")

    def read(self, applied_files: DataFrame | None = None) -> DataFrame:
        """Read records from all files, skipping any whose ``file_name`` is in ``applied_files``.

        Each record has its file's path, name and size, a ``status``, the rating columns and, if
        malformed, its ``line_text``. The listing is filtered first, so applied files aren't opened.
        """
        if applied_files is None:
            return self._records(self.spark.read, self.folder.path)
        pending_files = (
            self._listing()
            .join(applied_files, "file_name", "left_anti")
            .select("file_path")
        )
        # Collecting is fine: Spark needs the file paths on the driver to plan the scan anyway.
        paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(url))
            for (url,) in pending_files.collect()
        ]
        return self._records(self.spark.read, paths) if paths else self.read().limit(0)

    def read_stream(self, **source_options: str) -> DataFrame:
        """Stream records from files as they arrive, with the same schema as ``read``."""
        return self._records(
            self.spark.readStream.options(**source_options), self.folder.path
        )

    def tally(self, records: DataFrame) -> DumpSummary:
        """Aggregate this folder's records into the summary needed for a merge, in a single pass.

        Identical records are combined map-side, so raw lines are never cached or shuffled, and a
        hot movie with a third of all ratings reduces to a few rows. Manifest rows come from the
        same pass, so a file is listed if and only if its records were counted. Paths are decoded
        to names after aggregation, since decoding a path costs more than parsing a line.
        """
        file_key = ["file_path", "byte_count"]
        record_columns = ["status", "movie_id", "title", "rating", "line_text"]
        record_key = ["faulty_path", *record_columns]
        counts_df = materialize(
            records.withColumn(
                "faulty_path", when(col("status") != "ok", col("file_path"))
            )
            .groupingSets([file_key, record_key], *file_key, *record_key)
            .agg(count("*").alias("copies"))
            .withColumn(
                "file_name", self._file_name(coalesce("file_path", "faulty_path"))
            )
            .drop("file_path", "faulty_path")
        )
        applied_at = current_timestamp().alias("applied_at")
        return DumpSummary(
            records=counts_df.filter(isnotnull("status")).select(
                "file_name", *record_columns, "copies"
            ),
            files=counts_df.filter(isnull("status")).select(
                "file_name", "byte_count", applied_at
            ),
        )

    def drain(self, manifest: DataFrame, release_folder: Folder) -> DataFrame:
        """Release the files that ``manifest`` records as committed, and return their names.

        The names are written, one per line, to a new text folder under ``release_folder``, and the
        files are moved to the archive if one is set. A file whose size differs from the manifest
        has unread data and isn't released. Archived files are never overwritten.
        """
        committed_files = manifest.select(
            col("file_name").alias("committed_name"),
            col("byte_count").alias("bytes_read"),
        )
        is_fully_read = (col("file_name") == col("committed_name")) & (
            isnull("bytes_read") | (col("bytes_read") == col("byte_count"))
        )
        released_files = materialize(
            self.files().join(committed_files, is_fully_read, "left_semi")
        )
        released_files.select("file_name").write.text(
            OwnedFolder(release_folder, "files").path
        )
        if self.archive:
            move_files = partial(_archive_files, self.folder.path, self.archive.path)
            released_files.mapInArrow(move_files, released_files.schema).write.format(
                "noop"
            ).mode("append").save()
        return released_files.select("file_name")

    def _listing(self) -> DataFrame:
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return self._with_origin(reader.load(self.folder.path)).select(
            _SOURCE_FILE_COLUMNS
        )

    def _records(
        self, reader: DataFrameReader | DataStreamReader, paths: str | list[str]
    ) -> DataFrame:
        reader = reader.option("recursiveFileLookup", True)
        if self.lossless:
            return self._laid_out(self._with_origin(read_lossless(reader, paths)))
        lines = self._with_origin(reader.text(paths, lineSep="\n"))
        return self._laid_out(
            parse_legacy_lines(lines.withColumnRenamed("value", "line_text"))
        )

    def _laid_out(self, records: DataFrame) -> DataFrame:
        text_if_malformed = when(col("status") == "malformed", col("line_text"))
        return records.select(
            *_SOURCE_FILE_COLUMNS,
            "status",
            *RATINGS_SCHEMA.names,
            text_if_malformed.alias("line_text"),
        )

    def _with_origin(self, df: DataFrame) -> DataFrame:
        path = col("_metadata.file_path")
        file_metadata = dict(
            zip(
                _SOURCE_FILE_COLUMNS,
                [path, self._file_name(path), col("_metadata.file_size")],
            )
        )
        return df.withColumns(file_metadata).filter(
            ~is_hidden("file_path", f"{self.folder.url}/")
        )

    def _file_name(self, path: Column) -> Column:
        return relative_file_name(self.folder, path)


def _archive_files(
    folder: str, archive: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Archive each file that still exists at its committed size, unless the target path exists."""
    (fs, source), (_, target) = open_folder(folder), open_folder(archive)
    for batch in batches:
        for row in batch.to_pylist():
            name = row["file_name"]
            source_info, target_info = fs.get_file_info(
                [f"{source}/{name}", f"{target}/{name}"]
            )
            if (
                source_info.size == row["byte_count"]
                and target_info.type == FileType.NotFound
            ):
                fs.create_dir(target_info.path.rpartition("/")[0])
                fs.move(source_info.path, target_info.path)
        yield batch
