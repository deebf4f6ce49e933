"""Reading the input tables, and the scans that select one window of them.

Tables are Parquet files or folders named after the table inside one
folder; every scan is a declarative filter and projection, so Catalyst
pushes the time and endpoint predicates into the Parquet reader.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pinloom import config
from pinloom.functions import timecols

REQUEST_COLUMNS = ["id", "requestid", "api_type", "api_version", "bunit_id", "tenant_id",
                   "path", "query_string", "created_at", "status"]
SESSION_COLUMNS = ["id", "session_id", "api_type", "path", "query_string",
                   "searched_latitude", "searched_longitude", "created_at", "status"]
SUBMISSION_COLUMNS = ["id", "content", "survey_id", "server_created_at"]


def path_kind(spark: SparkSession, path: str) -> str | None:
    """'file', 'dir' or None, through the Hadoop file system of the path, so
    local folders, HDFS and object stores behave alike."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return None
    return "dir" if fs.getFileStatus(jpath).isDirectory() else "file"


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Path of one input table: `<name>.parquet` (file or folder) or `<name>/`."""
    for candidate in (f"{folder.rstrip('/')}/{name}.parquet", f"{folder.rstrip('/')}/{name}"):
        if path_kind(spark, candidate) is not None:
            return candidate
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(spark, folder, name))


def renamed(df: DataFrame, columns: dict[str, str], name: str) -> DataFrame:
    """`df` under the expected column names, given the actual name of some of them. A
    column that bears an expected name but isn't the mapped one is left out."""
    missing = sorted(set(columns.values()) - set(df.columns))
    if missing:
        raise ValueError(f"table {name} has no column {', '.join(missing)}")
    others = [c for c in df.columns if c not in columns and c not in columns.values()]
    return df.select(*others, *(df[actual].alias(expected) for expected, actual in columns.items()))


class Tables:
    """Lazy access to the input tables of one folder. `columns` maps expected to actual
    column names, for each table that uses other ones; it is checked at once."""

    def __init__(self, spark: SparkSession, folder: str, columns: dict[str, dict[str, str]] | None = None):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {
            name: renamed(read_table(spark, folder, name), names, name) for name, names in (columns or {}).items()}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def derive(self, **tables: DataFrame) -> "Tables":
        """The same tables with some replaced (such as one micro-batch of a
        stream); derived dimension tables are shared."""
        other = Tables(self.spark, self.folder)
        keep = ("memo:parts", "memo:cells", "memo:near", "memo:triplets")
        other._cache = {k: v for k, v in self._cache.items()
                        if not k.startswith("memo:") or k.startswith(keep)}
        other._cache.update(tables)
        return other

    def memo(self, key: str, build) -> DataFrame:
        """A derived DataFrame planned once per Tables object. It isn't persisted, so files
        that arrive later are read by the next job."""
        full = f"memo:{key}"
        if full not in self._cache:
            self._cache[full] = build()
        return self._cache[full]


def _in_range(ts: Column, start: dt.datetime | None, end: dt.datetime | None) -> Column:
    cond = ts.isNotNull()
    if start is not None:
        cond = cond & (ts >= F.lit(start))
    if end is not None:
        cond = cond & (ts < F.lit(end))
    return cond


def scan_requests(requests: DataFrame, start: dt.datetime | None = None,
                  end: dt.datetime | None = None,
                  allowed=config.ALLOWED_API_TYPES) -> DataFrame:
    """Requests with start <= created_at < end on an allowed endpoint."""
    return (requests.select(*REQUEST_COLUMNS)
            .where(_in_range(F.col("created_at"), start, end)
                   & F.col("api_type").isin(*allowed)))


def scan_sessions(sessions: DataFrame, start: dt.datetime | None = None,
                  end: dt.datetime | None = None,
                  session_types=config.SESSION_API_TYPES) -> DataFrame:
    """Session rows of session-only endpoints with a non-null, non-zero point.

    Out-of-range points stay; they are rejected when the point is resolved."""
    lat, lng = F.col("searched_latitude"), F.col("searched_longitude")
    return (sessions.select(*SESSION_COLUMNS)
            .where(_in_range(F.col("created_at"), start, end)
                   & F.col("api_type").isin(*session_types)
                   & lat.isNotNull() & lng.isNotNull() & (lat != 0.0) & (lng != 0.0))
            .drop("status")
            .withColumn("tenant_id", F.lit(None).cast("string")))


def scan_submissions(submissions: DataFrame, start: dt.datetime | None,
                     end: dt.datetime | None) -> DataFrame:
    """Submissions with start <= server_created_at < end; content as text."""
    if start is not None and end is not None and not start < end:
        raise ValueError(f"submission range start {start} must be before end {end}")
    return (submissions.select(*SUBMISSION_COLUMNS)
            .withColumn("content", F.col("content").cast("string"))
            .where(_in_range(F.col("server_created_at"), start, end)))


def with_window(df: DataFrame, ts: str, anchor: dt.datetime = config.ANCHOR,
                days: int = config.WINDOW_DAYS) -> DataFrame:
    """Adds window_start / window_end of the load window holding `ts`, and
    keeps only rows inside some window (at or after the anchor)."""
    ws = timecols.window_start(F.col(ts), anchor, days)
    return (df.withColumn("window_start", ws)
            .where(F.col("window_start").isNotNull())
            .withColumn("window_end", timecols.plus_days(F.col("window_start"), days)))


def active_boundaries(boundaries: DataFrame, areas: DataFrame) -> DataFrame:
    """Current pincode-level geometries whose area is current and pincode level.

    The geometry's own level and retirement filters apply when those columns
    exist; repeated geometries of one area stay separate rows."""
    b = boundaries
    if "to_date" in b.columns:
        b = b.where(F.col("to_date").isNull())
    if "aa_order" in b.columns:
        b = b.where(F.col("aa_order") == config.LEVEL_PINCODE)
    cur = areas.where(F.col("aa_order") == config.LEVEL_PINCODE)
    if "to_date" in areas.columns:
        cur = cur.where(F.col("to_date").isNull())
    return b.join(cur.select(F.col("id").alias("aa_id")), "aa_id", "left_semi").select("aa_id", "geom")
