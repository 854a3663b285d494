"""Reading and storing layer tables as Parquet.

Input folders hold one Parquet dataset per table, named ``<table>.parquet``.
Stored layers are written as snapshots: every run writes a new folder
``<root>/<table>/run_id=<id>`` and readers take the newest one whose write
finished (Spark's ``_SUCCESS`` marker is written last).  A
rerun therefore replaces what readers see without deleting anything, and a
failed write never leaves readers with half a table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

RUN_COLUMN = "run_id"


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; pass ``columns`` to prune the scan early."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def new_run_id() -> str:
    """A sortable, unique id for one write of a table."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, root: str, table: str, run_id: str | None = None,
                   partition_by: list[str] | None = None) -> str:
    """Store ``df`` as a new snapshot of ``table`` below ``root``; returns the snapshot path.

    The write goes through Spark's commit protocol, so files become visible only
    when the whole job has succeeded.
    """
    run_id = run_id or new_run_id()
    path = f"{root.rstrip('/')}/{table}/{RUN_COLUMN}={run_id}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def snapshot_ids(spark: SparkSession, root: str, table: str) -> list[str]:
    """Run ids of the stored snapshots of ``table``, oldest first, from the names of their files.

    A snapshot without rows still has a file, so it counts like any other.
    """
    try:
        files = spark.read.format("binaryFile").load(f"{root.rstrip('/')}/{table}/{RUN_COLUMN}=*")
    except AnalysisException:
        return []
    ids = files.select(F.regexp_extract("path", f"/{RUN_COLUMN}=([^/]+)/", 1)).distinct().collect()
    return sorted(r[0] for r in ids)


def committed(spark: SparkSession, path: str) -> bool:
    """Whether the write of ``path`` finished: Spark leaves its ``_SUCCESS`` marker last."""
    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS")
        return True
    except AnalysisException:
        return False


def read_snapshot(spark: SparkSession, root: str, table: str, run_id: str | None = None) -> DataFrame:
    """Read one snapshot of ``table``: the given one, or the newest whose write finished."""
    base = f"{root.rstrip('/')}/{table}"
    if run_id is None:
        run_id = next((i for i in reversed(snapshot_ids(spark, root, table))
                       if committed(spark, f"{base}/{RUN_COLUMN}={i}")), None)
        if run_id is None:
            raise FileNotFoundError(f"no stored snapshot of {table} below {root}")
    return spark.read.parquet(f"{base}/{RUN_COLUMN}={run_id}")
