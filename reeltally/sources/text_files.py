"""Read folders of text files, tracking each line's source file and line number."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

from reeltally.operators.ordered import with_preceding_aggregate
from reeltally.storage.folders import Folder


def is_hidden(column: str = "file_name", folder_prefix: str = "") -> Column:
    """Return a predicate for hidden files, which are still being written and must not be scanned.

    If the column holds full paths, ``folder_prefix`` is the part before the file name.
    """
    path = col(column)
    return path.startswith(f"{folder_prefix}_") | path.startswith(f"{folder_prefix}.")


def relative_file_name(folder: Folder, path: Column) -> Column:
    """Return the file path relative to ``folder``, or the base name if ``folder`` is the file."""
    relative_path = substr(path, lit(len(folder.url) + 2))
    encoded = when(path == folder.url, substring_index(path, "/", -1)).otherwise(
        relative_path
    )
    decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
    return when(path.contains("%"), decoded).otherwise(encoded)


def read_numbered_lines(folder: Folder) -> DataFrame:
    """Read a file, or a folder's non-hidden files, as ``file_name``, ``line_no`` and ``line_text``.

    Large files are still read and numbered in parallel, with one task per split.
    """
    lines_df = folder.spark.read.text(folder.path).select(
        relative_file_name(folder, col("_metadata.file_path")).alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line_text"),
    )
    counted_df = with_preceding_aggregate(
        lines_df, ["file_name"], ["position"], col("split"), F.sum, lines_before=lit(1)
    )
    line_no = coalesce("lines_before", lit(0)) + 1
    return counted_df.select("file_name", line_no.alias("line_no"), "line_text")
