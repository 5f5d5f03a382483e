"""Session and storage helpers shared by the jobs."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "pactum", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC time, AQE, no UI."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables and stream checkpoints below it, so that every
    executor and a restarted driver see them. A machine-local folder would
    not survive the loss of that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        # The warehouse folder is the cluster's shared table storage.
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by "
                "the whole cluster before running jobs that write tables")
        root = f"{warehouse.rstrip('/')}/_pactum_work"
    return root.rstrip("/")


def lasting_dir(spark: SparkSession, job: str, source: str) -> str:
    """The one folder under the checkpoint root where ``job`` keeps what it builds from ``source``."""
    return f"{checkpoint_root(spark)}/pactum-collections/{job}-{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/pactum-runs/{job}-{uuid.uuid4().hex[:12]}"


def set_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD/DataFrame ``checkpoint()`` at the shared checkpoint root."""
    spark.sparkContext.setCheckpointDir(f"{checkpoint_root(spark)}/rdd-checkpoints")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where one intermediate table feeds several branches of a job; a
    reliable checkpoint survives the loss of the executors that computed it.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        set_checkpoint_dir(spark)
    return df.checkpoint(eager=True)
