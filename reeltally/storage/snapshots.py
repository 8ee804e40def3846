"""Versioned Parquet tables with atomic multi-table commits.

Store layout::

    data/<table>-<unique id>/    immutable Parquet data
    commits/<version>.json       manifest of each table's data folders in that version
    drafts/<version>-<id>.json   uncommitted work that a restarted job can resume

Writers write to new data folders and then publish one small commit file. Readers use the latest
commit, so they never see partial writes, and a failed job leaves only unreferenced folders. If
two writers start from the same version, only one can commit.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from reeltally.frames import empty_frame
from reeltally.operators.joins import semi_join
from reeltally.storage.folders import Folder, OwnedFolder

# Compaction merges this many parts of the same size tier, so write amplification stays
# logarithmic no matter how long a stream runs.
MERGE_FAN_IN = 16

log = logging.getLogger(__name__)


class CommitConflict(RuntimeError):
    """Raised when another writer committed first. None of the draft's changes are visible."""


@dataclass(frozen=True)
class Table:
    """Table metadata: schema, upsert key and data folders, ordered oldest first.

    ``parts`` maps each folder to the number of original writes compacted into it. A folder is
    either a name under ``data/`` or the full path of an external table (see ``Draft.adopt``).
    """

    schema: dict[str, Any]
    key: list[str]
    parts: dict[str, int]


class Snapshot:
    """A store's tables and job metadata (``notes``) as of one version."""

    def __init__(
        self,
        store: SnapshotStore,
        version: int,
        tables: dict[str, Table],
        notes: dict[str, Any],
    ):
        self.store = store
        self.spark = store.spark
        self.version = version
        self.tables = dict(tables)
        self.notes = dict(notes)

    def read(self, name: str, if_missing: StructType | str | None = None) -> DataFrame:
        """Read a table. A missing table reads as empty if ``if_missing`` provides its schema."""
        if name in self.tables:
            return self._read_parts(self.tables[name], list(self.tables[name].parts))
        if if_missing is None:
            raise KeyError(f"{self.store.root.path} has no table {name!r}")
        return empty_frame(self.spark, if_missing)

    def look_up(
        self,
        name: str,
        keys: DataFrame,
        if_missing: StructType | str,
        within: Column | None = None,
    ) -> DataFrame:
        """Return the latest rows matching ``keys``, whose columns are a subset of the upsert key.

        Rows are filtered before deduplication to avoid shuffling a large table for a small batch.
        ``within`` is an additional scan predicate. If it matches a row, it must also match all
        later versions of that row.
        """
        if name not in self.tables:
            return empty_frame(self.spark, if_missing)
        table = self.tables[name]
        df = self._layers(table, list(table.parts))
        return _get_latest_per_key(
            semi_join(df if within is None else df.filter(within), keys), table
        )

    def folders(self) -> set[str]:
        """Return the data folders referenced by this version."""
        return {folder for table in self.tables.values() for folder in table.parts}

    def _read_parts(self, table: Table, folders: list[str]) -> DataFrame:
        if not table.key or len(folders) == 1:
            return self._scan(table, folders)
        # The oldest part is the largest. The anti join avoids shuffling it while updates are small.
        base_df = self._scan(table, folders[:1])
        updates_df = self._scan(table, folders[1:])
        join_condition = [
            base_df[name].eqNullSafe(updates_df[name]) for name in table.key
        ]
        latest_df = (
            updates_df
            if len(folders) == 2
            else _get_latest_per_key(self._layers(table, folders[1:]), table)
        )
        return base_df.join(updates_df, join_condition, "left_anti").union(latest_df)

    def _layers(self, table: Table, folders: list[str]) -> DataFrame:
        scans = enumerate(self._scan(table, [folder]) for folder in folders)
        return reduce(
            DataFrame.union, (df.withColumn("_layer", lit(i)) for i, df in scans)
        )

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        paths = [
            folder if "/" in folder else self.store.data / folder for folder in folders
        ]
        return self.spark.read.schema(StructType.fromJson(table.schema)).parquet(*paths)


class Draft(Snapshot):
    """The next, uncommitted version. Its writes are visible only to itself until committed.

    Different tables may be written from different threads.
    """

    def adopt(self, name: str, path: str, schema: StructType) -> None:
        """Register existing Parquet data as a table without copying or modifying it."""
        self.tables[name] = Table(
            schema.jsonValue(), [], {Folder(self.spark, path).path: 1}
        )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        self.tables.pop(name, None)
        self._add_part(name, df, key=())
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows without rewriting the table, and read back only the new rows."""
        folder = self._add_part(name, df, key=())
        return self._read_parts(self.tables[name], [folder])

    def quarantine(self, name: str, rejected_df: DataFrame) -> None:
        """Append the few rows rejected by a large scan, rebalancing to avoid small files."""
        self._add_part(name, rejected_df.hint("rebalance"), key=())

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> None:
        """Insert rows, replacing any with the same key. ``df`` must be unique by ``key``."""
        self._add_part(name, df, key)

    def amend(self, name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert into a table that is unique by ``key``, regardless of how it was created.

        The table's schema evolves to match ``df``; added columns are null in existing rows.
        Reads back and returns only the new rows.
        """
        self.tables[name] = Table(
            df.schema.jsonValue(), list(key), self.tables[name].parts
        )
        folder = self._add_part(name, df, key)
        return self._scan(self.tables[name], [folder])

    def park(self, label: str) -> None:
        """Save the draft without committing it, so ``SnapshotStore.resume`` can restore it."""
        self.store.drafts.write_text(
            _draft_name(self.version, label), self._json(), replace=True
        )

    def commit(self) -> Snapshot:
        """Atomically commit all tables and job metadata."""
        try:
            self.store.commits.write_text(_commit_name(self.version), self._json())
        except FileExistsError as error:
            raise CommitConflict(f"version {self.version} is taken: {error}") from error
        log.info("committed version %d of %s", self.version, self.store.root.path)
        committed = Snapshot(self.store, self.version, self.tables, self.notes)
        self.store.prune(committed)
        return committed

    def _add_part(self, name: str, df: DataFrame, key: Sequence[str]) -> str:
        table = self.tables.get(name) or Table(df.schema.jsonValue(), list(key), {})
        expected_schema = StructType.fromJson(table.schema).simpleString()
        if (expected_schema, table.key) != (df.schema.simpleString(), list(key)):
            raise ValueError(
                f"table {name!r} is {expected_schema} with key {table.key}"
            )
        new_part = self.store.write_part(name, df, self.version)
        parts = {**table.parts, new_part: 1}
        while len(parts) >= MERGE_FAN_IN:
            recent_parts = list(parts)[-MERGE_FAN_IN:]
            if parts[recent_parts[0]] != parts[recent_parts[-1]]:
                break
            compacted_part = self.store.write_part(
                name, self._read_parts(table, recent_parts), self.version
            )
            parts[compacted_part] = sum(parts.pop(folder) for folder in recent_parts)
        self.tables[name] = Table(table.schema, table.key, parts)
        return new_part

    def _json(self) -> str:
        tables = {name: asdict(table) for name, table in self.tables.items()}
        return json.dumps({"tables": tables, "notes": self.notes})


class SnapshotStore:
    """A store of versioned snapshots under one folder. Version 0 is the empty store.

    Data folders written by this instance are deleted once unreferenced for ``keep_versions``
    versions. Folders from other runs are never deleted; ``unused_folders`` lists them.
    """

    def __init__(self, spark: SparkSession, path: str, keep_versions: int = 5):
        self.spark = spark
        self.root = Folder(spark, path)
        self.data = self.root.child("data")
        self.commits = self.root.child("commits")
        self.drafts = self.root.child("drafts")
        self.keep_versions = keep_versions
        self._known_version = 0
        self._last_used: dict[OwnedFolder, int] = {}

    def latest(self) -> Snapshot:
        """Return the latest committed snapshot."""
        # Versions are contiguous, so exponential search finds the latest without a folder listing.
        step = 1
        while step:
            if self.commits.exists(_commit_name(self._known_version + step)):
                self._known_version += step
                step *= 2
            else:
                step //= 2
        return self.at(self._known_version)

    def at(self, version: int) -> Snapshot:
        """Return the snapshot for a committed version."""
        if version == 0:
            return Snapshot(self, 0, {}, {})
        return Snapshot(
            self,
            version,
            *_parse_manifest(self.commits.read_text(_commit_name(version))),
        )

    def begin(self) -> Draft:
        """Start a draft of the next version from the latest snapshot."""
        base = self.latest()
        return Draft(self, base.version + 1, base.tables, base.notes)

    def resume(self, label: str) -> Draft | None:
        """Return the draft saved under ``label``, or None if missing or superseded by a commit."""
        version = self.latest().version + 1
        name = _draft_name(version, label)
        if not self.drafts.exists(name):
            return None
        log.info("resuming the parked draft %s", self.drafts / name)
        return Draft(self, version, *_parse_manifest(self.drafts.read_text(name)))

    def write_part(self, table: str, df: DataFrame, version: int) -> str:
        """Write rows to a new data folder for a draft, and return the folder's name."""
        folder = OwnedFolder(self.data, table)
        self._last_used[folder] = version
        df.write.parquet(folder.path)
        return folder.name

    def prune(self, committed: Snapshot) -> None:
        """Delete folders written by this instance that no recent version references."""
        in_use = committed.folders()
        for folder, version in list(self._last_used.items()):
            if folder.name in in_use:
                self._last_used[folder] = committed.version
            elif version + self.keep_versions <= committed.version:
                folder.remove()
                del self._last_used[folder]

    def unused_folders(self) -> list[str]:
        """List data folder paths that no recent version uses. Call only while no job is writing."""
        latest_version = self.latest().version
        retained_versions = range(
            max(latest_version - self.keep_versions, 0) + 1, latest_version + 1
        )
        in_use = {
            folder
            for version in retained_versions
            for folder in self.at(version).folders()
        }
        for name in self.drafts.names():
            if name.startswith(f"{latest_version + 1:012d}-"):
                in_use |= Snapshot(
                    self,
                    latest_version + 1,
                    *_parse_manifest(self.drafts.read_text(name)),
                ).folders()
        return [self.data / name for name in self.data.names() if name not in in_use]


def _get_latest_per_key(layers_df: DataFrame, table: Table) -> DataFrame:
    columns = layers_df.drop("_layer").columns
    agg_exprs = [
        max_by(name, "_layer").alias(name) for name in columns if name not in table.key
    ]
    return layers_df.groupBy(table.key).agg(*agg_exprs).select(columns)


def _commit_name(version: int) -> str:
    return f"{version:012d}.json"


def _draft_name(version: int, label: str) -> str:
    return f"{version:012d}-{label}.json"


def _parse_manifest(text: str) -> tuple[dict[str, Table], dict[str, Any]]:
    manifest = json.loads(text)
    return {
        name: Table(**table) for name, table in manifest["tables"].items()
    }, manifest["notes"]
