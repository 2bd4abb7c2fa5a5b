"""Session helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings worth setting on a cluster; the library reads but never forces them.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

PARTITION_BYTES = 256 * 1024 * 1024

# A shuffle has one block per map task and partition; beyond this many partitions
# the blocks of a large input become too many and too small.
MAX_PARTITIONS = 20_000


def recommended_settings(input_bytes: int) -> dict[str, str]:
    """Settings for a run over ``input_bytes`` of raw tables.

    The largest shuffles (item deduplication and the item joins) carry about
    the size of the item table, so shuffle partitions are sized for the whole
    input at 256 MB each, up to ``MAX_PARTITIONS``; larger ones spill.  Input
    splits grow likewise, to at most 1 GB, so that map tasks stay in bounds.
    Adaptive execution coalesces the partitions of the many smaller shuffles.
    """
    partitions = min(MAX_PARTITIONS, max(200, -(-input_bytes // PARTITION_BYTES)))
    split = min(4 * PARTITION_BYTES, max(PARTITION_BYTES, input_bytes // MAX_PARTITIONS))
    return {
        **RECOMMENDED_SETTINGS,
        "spark.sql.files.maxPartitionBytes": str(split),
        "spark.sql.shuffle.partitions": str(partitions),
    }


def apply_recommended_settings(spark: SparkSession, input_bytes: int) -> None:
    """Set the recommended settings that the user has not set for this session."""
    chosen = spark.sparkContext.getConf()
    for key, value in recommended_settings(input_bytes).items():
        if not chosen.contains(key):
            spark.conf.set(key, value)


def _file_system(spark: SparkSession, path: str):
    located = spark._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(spark._jsc.hadoopConfiguration()), located


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path``."""
    files, located = _file_system(spark, path)
    return files.getContentSummary(located).getLength()


def path_exists(spark: SparkSession, path: str) -> bool:
    files, located = _file_system(spark, path)
    return files.exists(located)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it doesn't exist."""
    files, located = _file_system(spark, path)
    return [found.getPath().getName() for found in files.listStatus(located)] if files.exists(located) else []


def create_file(spark: SparkSession, path: str) -> None:
    """Create an empty file, or fail if there is one of that name."""
    files, located = _file_system(spark, path)
    files.create(located, False).close()


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a work folder that the caller itself got from :func:`shared_folder`."""
    files, located = _file_system(spark, path)
    files.delete(located, True)


def shared_base(spark: SparkSession) -> str:
    """The folder the cluster shares for work files.

    ``spark.checkpoint.dir`` if set, else the context's checkpoint folder, else
    the warehouse folder (where managed tables live, so shared by definition).
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
        local_disk = base.startswith(("file:", "/"))
        if local_disk and not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"executors may not share {base}: set spark.checkpoint.dir to a folder they all reach"
            )
    return base.rstrip("/")


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for ``purpose`` under the shared work folder.

    Each call gets its own subfolder so concurrent jobs never share paths.
    """
    return f"{shared_base(spark)}/marketlens/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give ``DataFrame.checkpoint`` a folder when the session names none."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_base(spark)}/marketlens/checkpoints")
