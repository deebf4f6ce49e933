"""Reading the text tables, and cutting long plans in the cluster's shared folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder in spark.checkpoint.dir, which all executors share. A local
    session without that setting gets a temporary folder."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="pinloom-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def cut(df: DataFrame) -> DataFrame:
    """Compute the rows once and keep them in the shared folder, where they
    survive lost executors."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def small(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """Mark a table of narrow rows for broadcast if it has at most `most_rows`;
    a larger one is joined by a shuffle."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df
