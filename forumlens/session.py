"""Session helpers: a configured session for the command line, and the
shared folder where jobs keep checkpoints and intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession


# Settings for very large inputs: start every shuffle wide and let adaptive
# execution merge small partitions to about the advisory size, so a stage
# neither spills from oversized partitions nor drowns in tiny tasks; split
# skewed join partitions; read Parquet in splits that fit a task's memory;
# keep large streaming state in RocksDB rather than on the JVM heap.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "forumlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  large_data: bool = False) -> SparkSession:
    """A session with adaptive execution on (the default in Spark 4);
    ``large_data`` adds ``LARGE_DATA_CONF``."""
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if large_data:
        for key, value in LARGE_DATA_CONF.items():
            builder = builder.config(key, value)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    It comes from the session (``spark.checkpoint.dir`` or the folder set on
    the SparkContext).  On a cluster there is deliberately no fallback to a
    machine-local folder, which executors on other hosts could not see.  A
    local-mode session (driver and executors in one process) without a
    setting gets a temporary folder, set on its SparkContext.
    """
    try:
        sc = spark.sparkContext
    except PySparkNotImplementedError:  # a Spark Connect session has no SparkContext
        sc = None
    root = (sc.getCheckpointDir() if sc is not None else None) or \
        spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc is not None and sc.master.startswith("local"):
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="forumlens-checkpoints-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach.")
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/forumlens/{purpose}-{uuid.uuid4().hex}"


def stage_table(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder and read back.

    This cuts the lineage: a lost executor costs the tasks it was running,
    not the work before them.
    """
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
