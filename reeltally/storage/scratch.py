"""Scratch space in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from reeltally.storage.folders import Folder, OwnedFolder
from reeltally.storage.snapshots import SnapshotStore

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM rather than on a cluster."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. On a cluster, a missing setting
    is an error, since no folder can be assumed to be shared.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="reeltally-")
    if not f"{checkpoint_dir}/".startswith(Folder(spark, root) / ""):
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    """Return a new, uniquely named folder in the shared scratch space."""
    return OwnedFolder(Folder(spark, get_scratch_root(spark)), f"reeltally-{purpose}")


def scratch_store(spark: SparkSession, purpose: str) -> SnapshotStore:
    """Return a new, empty snapshot store in the shared scratch space."""
    return SnapshotStore(spark, create_scratch_folder(spark, purpose).path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage with a reliable checkpoint."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and read it back. The path must not already exist."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def resolve_output_path(spark: SparkSession, path: str | None, purpose: str) -> str:
    """Return the given output path, defaulting to a new scratch folder."""
    return path or create_scratch_folder(spark, purpose).path
