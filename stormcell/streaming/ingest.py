"""Continuous preprocessing of newly arriving scan files, with the same result in any order of arrival.

Of several usable copies of a scan the one with the smallest path counts,
however late it comes.  Stored scans keep their path, so a better copy is
stored beside the one it replaces and readers see only the best.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stormcell.functions import names as nm
from stormcell.operators import scans as sc
from stormcell.sources import sinks
from stormcell.sources.stored import stored


def start_ingest(spark: SparkSession, source_dir: str, schema: StructType, out_dir: str, checkpoint: str,
                 files_per_batch: int | None = None, available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Preprocess arriving scan rows; bad files go to quarantine as they arrive.

    A file is processed only if its name is new or its path smaller than the
    stored copy's.  To tell, a batch reads the names and paths of the scan
    dates that it holds, and no arrays.  A repeated batch adds nothing.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.parquet(source_dir)
    scans_path = f"{out_dir}/scans"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            sinks.write_batch(sc.quarantined_scans(batch), f"{out_dir}/quarantine", batch_id)
            fresh = sc.scan_files(batch)
            if sinks.path_exists(spark, scans_path):
                date = nm.scan_date("filename").alias("scan_date")
                dates = [r["scan_date"] for r in fresh.select(date).distinct().collect()]  # at most one per calendar day
                best = sinks.read_dates(spark, scans_path, "filename string, path string, scan_date date", dates) \
                    .join(fresh.select("filename"), "filename", "left_semi").groupBy("filename").agg(F.min("path").alias("_best"))
                fresh = fresh.join(sc.beside_scans(stored(best, "known-scans")), "filename", "left").filter("_best IS NULL OR path < _best").drop("_best")
            sinks.append(sc.preprocess_scans(fresh, "path"), scans_path, "scan_date")
        finally:
            batch.unpersist()

    w = raw.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    q = w.start()
    if wait and available_now:
        q.awaitTermination()
    return q


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stored preprocessed scans, one row per file name.

    Only names stored under several paths are joined with the scans.
    """
    scans = spark.read.parquet(f"{out_dir}/scans").withColumn("scan_date", F.col("scan_date").cast("date"))
    replaced = scans.groupBy("filename").agg(F.min("path").alias("_best"), F.max("path").alias("_last")).filter("_best < _last").drop("_last")
    return scans.join(sc.beside_scans(stored(replaced, "replaced-scans")), "filename", "left") \
        .filter("_best IS NULL OR path = _best").select(*sc.SCAN_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.read_batches(spark, f"{out_dir}/quarantine").drop("batch_id")
