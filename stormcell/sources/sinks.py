"""Writers for the stored outputs: scans, quarantine, predictions, run logs and the registry.

Stored rows are kept but for two writers that replace whole partitions:

* preprocessed scans go to ``<out>/year=…/scan_date=…``; a rerun replaces
  exactly the partitions it writes;
* merged records go to ``<out>/scan_date=…``; a merge rewrites the dates it
  adds rows to, with what they held;
* a replaced table goes to ``<path>/version=<id>``; the newest version is
  current, and an empty result writes no version;
* a micro-batch goes to ``<path>/batch_id=N/attempt=<id>``; readers keep one
  attempt per batch, so a retried batch never duplicates rows.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcell.sources.stored import stored


def new_version_id() -> str:
    """Sortable, unique folder id: UTC time to the microsecond plus a random suffix."""
    now = datetime.datetime.now(datetime.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system that holds it (local, HDFS or object store)."""
    fs, hpath = _fs_path(spark, path)
    return fs.exists(hpath)


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, as Spark names the files below it."""
    fs, hpath = _fs_path(spark, path)
    return fs.makeQualified(hpath).toString()


def make_dir(spark: SparkSession, path: str) -> None:
    """Create an empty folder on the file system that holds ``path``."""
    fs, hpath = _fs_path(spark, path)
    if not fs.mkdirs(hpath):
        raise OSError(f"could not create {path}")


def list_dirs(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the sub-folders of ``path`` starting with ``prefix``."""
    if not path_exists(spark, path):
        return []
    fs, hpath = _fs_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)
                  if s.isDirectory() and s.getPath().getName().startswith(prefix))


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if path_exists(spark, path) else None


def write_scans(scans: DataFrame, out_dir: str) -> None:
    """Write preprocessed scans by year and scan date, replacing only the partitions that ``scans`` holds."""
    scans.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year", "scan_date").parquet(out_dir)


def append(df: DataFrame, path: str, *partition_by: str) -> None:
    writer = df.write.mode("append")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)


def on_dates(dates: list, column: str = "scan_date") -> F.Column:
    """Whether ``column`` is one of ``dates``, null included."""
    known = F.coalesce(F.col(column).isin([d for d in dates if d is not None]), F.lit(False))
    return known | F.col(column).isNull() if None in dates else known


def read_dates(spark: SparkSession, path: str, schema, dates: list) -> DataFrame:
    """The rows of some dates from a table partitioned by ``scan_date``; no other partition is opened."""
    return spark.read.schema(schema).parquet(path).filter(on_dates(dates))


def merge_dates(new: DataFrame, path: str, keys: list[str]) -> None:
    """Add the rows whose keys a table partitioned by ``scan_date`` lacks, rewriting only the dates they fall on.

    Every date stays one compact set of files, however many small merges it takes.
    Repeating a merge changes nothing.
    """
    spark = new.sparkSession
    new = stored(new.dropDuplicates(keys), "merged-rows")
    dates = [r["scan_date"] for r in new.select("scan_date").distinct().collect()]  # at most one per calendar day
    if path_exists(spark, path):
        old = read_dates(spark, path, new.schema, dates)
        new = stored(old.unionByName(new.join(old.select(*keys), keys, "left_anti")), "merged-dates")
    new.repartition("scan_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("scan_date").parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch attempt to ``path/batch_id=N/attempt=<id>``."""
    df.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/batch_id={int(batch_id)}/attempt={new_version_id()}")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Rows of every micro-batch under ``path``, one (the latest) attempt per batch."""
    stored = spark.read.option("basePath", path).parquet(path)
    last = stored.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return stored.join(F.broadcast(last), ["batch_id", "attempt"], "left_semi").drop("attempt")


def replace_unless_empty(df: DataFrame, path: str) -> int:
    """Make ``df`` the current version of the table at ``path``; an empty result keeps the current one.

    Returns the number of rows written (0 when nothing was written).
    """
    df = df.persist()
    try:
        n = df.count()
        if n:
            df.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/version={new_version_id()}")
        return n
    finally:
        df.unpersist()


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest version of a table written with :func:`replace_unless_empty` (None if none)."""
    versions = list_dirs(spark, path, "version=")
    return spark.read.parquet(f"{path.rstrip('/')}/{versions[-1]}") if versions else None


def append_new_keys(df: DataFrame, path: str, keys: list[str]) -> int:
    """Append rows whose key is not stored yet; returns the number appended."""
    stored = read_if_exists(df.sparkSession, path)
    new = df if stored is None else df.join(stored.select(*keys).distinct(), keys, "left_anti")
    new = new.persist()
    try:
        n = new.count()
        if n:
            new.write.mode("append").parquet(path)
        return n
    finally:
        new.unpersist()


def latest_per_key(stored: DataFrame, keys: list[str], version: str = "batch_id") -> DataFrame:
    """Rows of the newest version (batch) of each key in a batch-folder table."""
    cols = [c for c in stored.columns if c not in keys]
    best = stored.groupBy(*keys).agg(F.max(F.struct(version, *[c for c in cols if c != version])).alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols if c != version])
