"""Continuous prediction records from arriving scan scores of one run.

The store is partitioned by scan date and kept compact: a batch is merged into
the dates it touches, so what it reads and writes does not grow with the
number of earlier batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stormcell.functions import names as nm
from stormcell.operators import forecast as fc
from stormcell.sources import sinks

STORE_COLUMNS = ["filename", "timestamp", "scan_id", "tornado_detected", "probability", "latitude",
                 "longitude", "sensor", "source"]


def stable_scan_id(run_id="run_id", filename="filename") -> F.Column:
    """An identifier unique within a run and the same on every rerun: a hash of (run, file)."""
    return F.concat(F.lit("scan_"), F.lower(F.hex(F.xxhash64(F.col(run_id), F.col(filename)))))


def start_predictions(spark: SparkSession, source_dir: str, schema: StructType, sites: DataFrame, run_id: str,
                      out_dir: str, checkpoint: str, files_per_batch: int | None = None,
                      available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Append located prediction records of run ``run_id`` as its scores arrive.

    Dropped rows are counted by reason per batch; a (run, file) already in
    the store from another batch is never written again.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    scores = reader.parquet(source_dir).filter(F.col("run_id") == F.lit(run_id))
    store = f"{out_dir}/store"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            sinks.write_batch(fc.batch_prediction_drops(batch, sites, run_id), f"{out_dir}/dropped", batch_id)
            recs = fc.keyed_predictions(batch, sites).withColumns(
                {"scan_id": stable_scan_id(), "source": F.lit("batch"), "scan_date": nm.scan_date("filename")})
            sinks.merge_dates(recs.select("run_id", *STORE_COLUMNS, "scan_date"), store, ["run_id", "filename"])
        finally:
            batch.unpersist()

    w = scores.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    q = w.start()
    if wait and available_now:
        q.awaitTermination()
    return q


def read_store(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/store").select(*STORE_COLUMNS)


def read_dropped(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.read_batches(spark, f"{out_dir}/dropped").groupBy("reason").agg(F.sum("rows").alias("rows"))
