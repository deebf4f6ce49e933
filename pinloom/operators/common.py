"""Shared plan helpers: size-checked broadcasts and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinloom import config


def broadcast_if_bounded(df: DataFrame, max_rows: int = config.BROADCAST_MAX_ROWS,
                         weight: F.Column | None = None, max_weight: int | None = None) -> DataFrame:
    """Broadcast a dimension-side table only after checking its size.

    Counts the rows (and optionally a summed weight such as vertices); when
    either bound is exceeded the table is returned unhinted, so the join
    falls back to a shuffle join that AQE can still split for skew."""
    if weight is None:
        n = df.count()
        ok = n <= max_rows
    else:
        row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(weight).alias("w")).first()
        ok = row["n"] <= max_rows and (max_weight is None or (row["w"] or 0) <= max_weight)
    return F.broadcast(df) if ok else df


def work_dir(spark: SparkSession) -> str:
    """A fresh folder under the cluster's shared checkpoint folder.

    The folder comes from `spark.checkpoint.dir`; only a local-mode session
    without that setting gets one under the system temporary folder."""
    try:
        base = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        base = None
    base = base or spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="pinloom-")
        spark.sparkContext.setCheckpointDir(base)
    if base.startswith("file:"):
        base = base[len("file:"):]
    path = os.path.join(base, f"pinloom-{uuid.uuid4().hex}")
    return path


def computed_once(df: DataFrame) -> DataFrame:
    """Compute a dimension table now and keep it in the shared folder for the job that
    asked, which reads it in several places. Later jobs compute it anew."""
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(os.path.dirname(work_dir(df.sparkSession)))
    return df.checkpoint()


def stored_once(df: DataFrame) -> DataFrame:
    """Compute rows that grow with the logs now, for a job that reads them in several places,
    and return them as stored in the shared folder. As Parquet, they take little room, and
    each reader loads only the columns it needs."""
    path = os.path.join(work_dir(df.sparkSession), "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
