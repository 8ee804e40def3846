"""File access from Python tasks, where the Hadoop FileSystem API is unavailable."""

from urllib.parse import quote

from pyarrow.fs import FileSystem


def open_folder(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified folder path to a PyArrow file system and a path within it."""
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe="/:@"))
