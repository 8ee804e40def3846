"""Hadoop file system helpers for managing folders, markers and other small files."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder at a path or URI, which may not exist yet. Does not support deletion."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = self._hadoop("Path")(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._location = self._fs.makeQualified(hadoop_path)
        self.path: str = self._location.toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def url(self) -> str:
        """The path in the percent-encoded form that Spark's file metadata uses."""
        return self._hadoop("Path")(self.path).toUri().toString()

    def child(self, name: str) -> Folder:
        return Folder(self.spark, self / name)

    def create(self) -> None:
        self._fs.mkdirs(self._location)

    def exists(self, name: str = ".") -> bool:
        return self._fs.exists(self._entry(name))

    def names(self) -> list[str]:
        """List entry names in sorted order. Intended for small folders, not for data files."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._location)
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str, *, replace: bool = False) -> None:
        """Write a small text file atomically.

        Raises ``FileExistsError`` if the file already exists, unless ``replace`` is set.
        """
        temp_name = f"_{uuid.uuid4().hex}.tmp"
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        try:
            if replace and self.exists(name):
                self._swap_in(temp_name, name)
            else:
                self.rename(temp_name, name)
        except OSError:
            self._fs.delete(self._entry(temp_name), False)
            raise

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder, failing if the destination exists."""
        if self.exists(new_name):
            raise FileExistsError(self / new_name)
        if not self._fs.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"could not rename {self / name} to {new_name}")

    def _swap_in(self, name: str, target_name: str) -> None:
        rename_enum = self._hadoop("Options$Rename")
        rename_options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        context = self._hadoop("FileContext").getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(self._entry(name), self._entry(target_name), rename_options)

    def _entry(self, name: str):
        return self._hadoop("Path")(self / name)

    def _hadoop(self, class_name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{class_name}")


class OwnedFolder(Folder):
    """A new, uniquely named folder that, unlike a plain ``Folder``, its creator can delete."""

    def __init__(self, parent: Folder, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, parent / self.name)

    def remove(self) -> None:
        self._fs.delete(self._location, True)
