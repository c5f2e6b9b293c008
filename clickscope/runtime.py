"""Session and storage helpers shared by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings that matter for this workload at any scale: adaptive execution
# re-plans joins from runtime sizes, coalesces small shuffle partitions and
# splits skewed ones (one crawler account can hold a large share of rows).
# Streaming state (one row per session, kept for late rows; ad-click
# de-duplication keys) lives in RocksDB on executor disk rather than in JVM
# memory, and each micro-batch commits only its changes to the checkpoint.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Bytes of input per initial shuffle partition, and the least
# number of them. Adaptive execution coalesces small partitions afterwards, so the
# count only needs to be large enough that no partition outgrows a task.
INPUT_BYTES_PER_PARTITION = 256 * 1024 * 1024
MIN_SHUFFLE_PARTITIONS = 200


def scaled_conf(input_bytes: int) -> dict[str, str]:
    """Settings sized to the bytes of input a job reads.

    About one shuffle partition per 256 MiB of input (at least 200),
    so each shuffle partition stays well under a task's memory. Files are split at 256 MiB, and
    adaptive execution coalesces toward 128 MiB partitions and splits any
    partition larger than 512 MiB in a skewed join.
    """
    wanted = -(-int(input_bytes) // INPUT_BYTES_PER_PARTITION)
    partitions = max(MIN_SHUFFLE_PARTITIONS, wanted)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(INPUT_BYTES_PER_PARTITION),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
    }


def apply_conf(spark: SparkSession, conf: dict[str, str]) -> None:
    """Set runtime SQL settings on an existing session."""
    for key, value in conf.items():
        spark.conf.set(key, value)


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "clickscope") -> SparkSession:
    """Build (or reuse) a local session with the recommended settings."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    builder = builder.config("spark.driver.memory", os.environ.get("CLICKSCOPE_DRIVER_MEMORY", "8g"))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables.

    The folder comes from ``spark.checkpoint.dir`` (or a checkpoint folder set
    on the context). Only a local session without one gets a fresh private
    folder; on a cluster a missing setting is an error, because a
    machine-local folder would not be visible to other executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        base = tempfile.mkdtemp(prefix="clickscope-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir()
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the shared folder for one run."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def keyed_rows(rows: DataFrame, id_col: str, text_col: str, key: str) -> DataFrame:
    """``rows`` with a column ``key`` that tells all rows apart and sorts as their ids do, NULL last.

    That is the id itself where every row has its own. Where ids repeat or are
    NULL, the rows are sorted and written once to the shared folder with a
    number each: numbers made anew in each run of a plan can differ when a
    task is repeated, stored ones cannot. The text spreads rows with one id
    over the sorting tasks.
    """
    ids = rows.groupBy(F.col(id_col).alias("id")).agg(F.count("*").alias("n"))
    if ids.where("n > 1 OR id IS NULL").isEmpty():
        return rows.withColumn(key, F.col(id_col))
    path = fresh_dir(rows.sparkSession, "numbered-rows")
    numbered = rows.sort(F.asc_nulls_last(id_col), F.xxhash64(text_col)).withColumn(key, F.monotonically_increasing_id())
    numbered.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(numbered.schema).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Location of a stored table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
