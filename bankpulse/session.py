"""Session settings and the shared working folder.

Jobs that store tables or stream state write below the folder the cluster
names in ``spark.checkpoint.dir`` (a shared, fault-tolerant file system on a
cluster). Each call takes a fresh sub-folder, so concurrent or repeated runs
never touch each other's files.
"""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from bankpulse.sources.tables import new_version


def build_session(app_name: str = "bankpulse", master: str = None, shuffle_partitions: int = None) -> SparkSession:
    """A session with the settings the jobs expect (UTC, adaptive execution, ANSI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.ansi.enabled", "true")
        # Streaming de-duplication keeps every event id; RocksDB keeps that state off-heap.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Where it is unset and Spark runs in local mode (a developer machine or a
    test), a private temporary folder is created and set. On a cluster an
    unset value is an error: a machine-local folder would not survive the
    loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for bankpulse jobs")
        root = tempfile.mkdtemp(prefix="bankpulse-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a job, below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/bankpulse/{purpose}/{new_version()}"


def saved(df: DataFrame) -> DataFrame:
    """The rows written once to files below the shared checkpoint folder, for steps that read them several times.

    Loops need this rather than a checkpoint for what the next round joins again: Spark takes the
    product of its inputs as the size of a join, and a checkpoint keeps that estimate. Over the rounds it
    grows to a number that fills the driver's memory, while files have their true size.
    """
    place = work_dir(df.sparkSession, "saved")
    df.write.parquet(place)
    return df.sparkSession.read.schema(df.schema).parquet(place)
