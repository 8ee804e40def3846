"""Export decoded ratings as lossless CSV dumps, partitioned by half-hour cycle label."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from reeltally.frames import empty_frame
from reeltally.functions.clock import CYCLE, time_to_label
from reeltally.rules import RECORDS_PER_DUMP
from reeltally.schemas import RATINGS_SCHEMA
from reeltally.sources.dump_formats import read_lossless, write_lossless
from reeltally.sources.tables import read_table
from reeltally.storage.folders import OwnedFolder
from reeltally.storage.lease import in_turn
from reeltally.storage.scratch import resolve_output_path
from reeltally.storage.snapshots import SnapshotStore

LABEL_COLUMN = "dump_label"
EXPORTED_RATINGS_SCHEMA = StructType(
    [StructField(LABEL_COLUMN, StringType()), *RATINGS_SCHEMA]
)


class DumpExport:
    """Dumps partitioned by label under ``<path>/export-<id>/dump_label=<label>/``.

    Each export writes to its own folder, then commits a pointer to that folder for each label.
    Partitions are therefore replaced atomically, and a failed export leaves existing data intact.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.store = SnapshotStore(spark, path)

    def write(
        self, events: DataFrame, records_per_file: int = RECORDS_PER_DUMP
    ) -> None:
        """Export all rows, valid or not, overwriting only the partitions present in ``events``."""
        export_dir = OwnedFolder(self.store.root, "export")
        labelled_events = (
            events.select(
                *RATINGS_SCHEMA.names, CYCLE.floor("dumped_at").alias("cycle")
            )
            # Rebalance so each small partition is written by one task and skewed ones are split.
            .hint("rebalance", "cycle").withColumn(LABEL_COLUMN, time_to_label("cycle"))
        )
        write_lossless(
            labelled_events, export_dir.path, records_per_file, by=LABEL_COLUMN
        )
        with in_turn(self.store.root):
            draft = self.store.begin()
            for name in export_dir.names():
                if name.startswith(f"{LABEL_COLUMN}="):
                    draft.notes[name.removeprefix(f"{LABEL_COLUMN}=")] = export_dir.name
            draft.commit()

    def label_folders(self) -> dict[str, str]:
        """Map each label to its current partition path."""
        exports = self.store.latest().notes
        return {
            label: self.store.root / f"{export}/{LABEL_COLUMN}={label}"
            for label, export in exports.items()
        }

    def read(self) -> DataFrame:
        """Read the latest committed version of every partition."""
        labels_by_export: dict[str, list[str]] = {}
        for label, export in self.store.latest().notes.items():
            labels_by_export.setdefault(export, []).append(label)
        spark = self.store.spark
        export_dfs = [
            read_lossless(spark.read, self.store.root / export, by=LABEL_COLUMN)
            .filter(col(LABEL_COLUMN).isin(labels))
            .select(EXPORTED_RATINGS_SCHEMA.names)
            for export, labels in labels_by_export.items()
        ]
        return reduce(
            DataFrame.union, export_dfs, empty_frame(spark, EXPORTED_RATINGS_SCHEMA)
        )


def export_rating_dumps(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the rating events and return the records read back from the files."""
    export = DumpExport(spark, resolve_output_path(spark, out, "export"))
    export.write(read_table(spark, data_dir, "rating_events"))
    return export.read()
