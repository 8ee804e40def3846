"""A dump folder restored from archived lines. The run owns it, so it can safely delete its files."""

import uuid
from collections.abc import Iterator
from contextlib import suppress
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    lit,
    substring_index,
    try_url_decode,
    url_encode,
    when,
)

from reeltally.frames import empty_frame
from reeltally.functions.text import matches
from reeltally.sources.dump_folder import DumpFolder
from reeltally.storage.folders import Folder
from reeltally.storage.scratch import materialize, create_scratch_folder
from reeltally.storage.task_files import open_folder

_BYTE_ORDER_MARK = "\ufeff"
_PLAIN_NAME_PATTERN = r"[\w.-]+\.csv"
_STORED_FILES_SCHEMA = "stored_name string, line_count bigint"

Batches = Iterator[pa.RecordBatch]


class Spool(DumpFolder):
    """A dump folder in new scratch space. Draining it deletes only the files it wrote.

    Files keep their original name, or use ``<percent-encoded name>~`` if it may be unsafe for the
    file system. Writes, existence checks and deletes run on the executors to scale with file count.
    """

    def __init__(self, spark: SparkSession):
        scratch_folder = create_scratch_folder(spark, "spool")
        scratch_folder.child("unfinished").create()
        super().__init__(spark, scratch_folder / "dumps")
        self.folder.create()
        self._home = scratch_folder.path
        self._stored = empty_frame(spark, _STORED_FILES_SCHEMA)

    def restore(self, lines: DataFrame) -> None:
        """Rebuild one file per ``file_name`` from ``FILE_LINES_SCHEMA`` rows, streaming the writes.

        Restoring a file again replaces it atomically. Don't read the folder until this returns.
        """
        sorted_lines = (
            lines.repartition("file_name")
            .sortWithinPartitions("file_name", "line_no")
            .select(
                encode_spool_name().alias("stored_name"), concat("line_text", lit("\n"))
            )
        )
        written_files = sorted_lines.mapInArrow(
            partial(_write_files, self._home), _STORED_FILES_SCHEMA
        )
        self._stored = self._stored.union(materialize(written_files))

    def inventory(self) -> DataFrame:
        """List every restored file with its ``line_count`` and whether it exists (``still_there``)."""
        check_exists = partial(_check_files_exist, self._home)
        status_df = materialize(
            self._stored.mapInArrow(
                check_exists, f"{_STORED_FILES_SCHEMA}, found boolean"
            )
        )
        return status_df.groupBy(
            decode_spool_name("stored_name").alias("file_name")
        ).agg(
            F.max("line_count").alias("line_count"),
            bool_or("found").alias("still_there"),
        )

    def drain(self, manifest: DataFrame, release_folder: Folder) -> DataFrame:
        """Release and delete the committed files, ignoring any that are already deleted."""
        released_files = super().drain(manifest, release_folder)
        is_released = decode_spool_name("stored_name") == col("file_name")
        files_to_delete = self._stored.join(released_files, is_released, "left_semi")
        deletions_df = files_to_delete.mapInArrow(
            partial(_delete_files, self._home), _STORED_FILES_SCHEMA
        )
        deletions_df.write.format("noop").mode("append").save()
        return released_files

    def _file_name(self, path: Column) -> Column:
        return decode_spool_name(super()._file_name(path))


def encode_spool_name() -> Column:
    """Encode ``file_name`` as the name used to store the file in a spool."""
    name = col("file_name")
    encoded = concat(url_encode(name), lit("~"))
    return when(matches(name, _PLAIN_NAME_PATTERN), name).otherwise(encoded)


def decode_spool_name(stored_name: Column | str) -> Column:
    """Decode a spool's ``stored_name`` back to the original file name."""
    return try_url_decode(substring_index(stored_name, "~", 1))


def _split_batches_by_file(batches: Batches) -> Iterator[tuple[str, pa.Array]]:
    """Split batches of (stored name, line) into runs of consecutive lines from the same file."""
    for names, lines in (batch.columns for batch in batches):
        runs = pc.run_end_encode(names)
        bounds = pairwise([0, *runs.run_ends.to_pylist()])
        for name, (start, end) in zip(runs.values.to_pylist(), bounds):
            yield name, lines[start:end]


def _write_files(home: str, batches: Batches) -> Batches:
    fs, root = open_folder(home)
    for name, runs in groupby(_split_batches_by_file(batches), key=itemgetter(0)):
        temp_path = f"{root}/unfinished/{uuid.uuid4().hex}"
        line_count = 0
        with fs.open_output_stream(temp_path) as stream:
            for _, lines in runs:
                if not line_count and lines[0].as_py().startswith(_BYTE_ORDER_MARK):
                    # Readers strip one leading BOM, so write an extra to preserve the one in the data.
                    stream.write(_BYTE_ORDER_MARK.encode())
                list_array = pa.ListArray.from_arrays([0, len(lines)], lines)
                stream.write(
                    pc.binary_join(list_array, pa.scalar("", lines.type))[0].as_buffer()
                )
                line_count += len(lines)
        fs.move(temp_path, f"{root}/dumps/{name}")
        yield pa.record_batch({"stored_name": [name], "line_count": [line_count]})


def _check_files_exist(home: str, batches: Batches) -> Batches:
    fs, root = open_folder(home)
    for batch in batches:
        paths = [f"{root}/dumps/{name}" for name in batch["stored_name"].to_pylist()]
        exists = [info.type == FileType.File for info in fs.get_file_info(paths)]
        yield batch.append_column("found", pa.array(exists, pa.bool_()))


def _delete_files(home: str, batches: Batches) -> Batches:
    fs, root = open_folder(home)
    for batch in batches:
        for name in batch["stored_name"].to_pylist():
            with suppress(FileNotFoundError):
                fs.delete_file(f"{root}/dumps/{name}")
        yield batch
