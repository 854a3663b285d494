"""Spark session helpers: a tuned builder and the shared work folder.

Jobs that must cut lineage or keep intermediate tables write them below the
folder the cluster names in ``spark.checkpoint.dir``.  That folder is read from
the session; only when it is unset (local runs, tests) do we pick one of our own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "domus",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return a session configured for the listings jobs.

    Master and shuffle partitions stay as the cluster or ``spark-submit`` set
    them unless they are given here.

    Adaptive execution re-plans joins and coalesces partitions from runtime
    sizes; skew-join splitting handles a hot city or id.  The time zone is UTC
    so that the pinned run clock means the same instant everywhere.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``, a location every executor
    can reach.  Only a local-mode session without that setting gets a fresh
    temporary folder of its own; a cluster session without it is an error,
    since a machine-local folder would not survive the loss of that machine.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="domus-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def stage(df: DataFrame, name: str = "staged") -> DataFrame:
    """Store ``df`` as Parquet in the shared checkpoint folder and read it back.

    Used where one intermediate result feeds several later steps: it is
    computed once, later steps read only the columns they need, and a lost
    executor costs a re-read, not a recomputation.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run's tables, below the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/domus-{name}-{uuid.uuid4().hex[:12]}"
