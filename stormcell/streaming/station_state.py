"""Latest station state per day and location alerts, kept current as predictions stream in.

The state is a streaming aggregation keyed by (day, sensor) whose value is
the row that is newest, then most probable, then has the smallest scan id.
That order does not depend on arrival order, so a late but newer row
replaces an older one, a late older row changes nothing, and repeated rows
are harmless.  The aggregation's state lives in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stormcell.operators import alerts as al
from stormcell.operators import predictions as pr
from stormcell.sources import sinks
from stormcell.streaming.state import kept_state


def _source(spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _start(spark: SparkSession, stream_writer, checkpoint: str, available_now: bool, wait: bool) -> StreamingQuery:
    w = stream_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    with kept_state(spark):
        q = w.start()
    if wait and available_now:
        q.awaitTermination()
    return q


def start_violation_counts(spark: SparkSession, source_dir: str, schema: StructType, out_dir: str,
                           checkpoint: str, files_per_batch: int | None = None, available_now: bool = True,
                           wait: bool = True) -> StreamingQuery:
    """Count invalid rows per rule for every micro-batch (stateless, one folder per batch)."""
    rows = _source(spark, source_dir, schema, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(pr.prediction_violations(batch), f"{out_dir}/violations", batch_id)

    return _start(spark, rows.writeStream.foreachBatch(handle), checkpoint, available_now, wait)


def _state_changes(spark, source_dir, schema, files_per_batch) -> DataFrame:
    rows = _source(spark, source_dir, schema, files_per_batch)
    return pr.latest_per_station(pr.valid_predictions(rows))


def _write_state(changes: DataFrame, out_dir: str, batch_id: int) -> str:
    """Store a batch's states, one file a day (a day holds at most one state per station), and return their folder."""
    folder = f"{out_dir}/state/batch_id={int(batch_id)}/attempt={sinks.new_version_id()}"
    changes.repartition("day").write.mode("errorifexists").partitionBy("day").parquet(folder)
    return folder


def start_station_state(spark: SparkSession, source_dir: str, schema: StructType, out_dir: str,
                        checkpoint: str, files_per_batch: int | None = None, available_now: bool = True,
                        wait: bool = True) -> StreamingQuery:
    """Run the station-state stream: each batch writes the (day, sensor) states it changed."""
    changes = _state_changes(spark, source_dir, schema, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_state(batch, out_dir, batch_id)

    return _start(spark, changes.writeStream.outputMode("update").foreachBatch(handle), checkpoint, available_now, wait)


def read_station_state(spark: SparkSession, out_dir: str, days: DataFrame | None = None) -> DataFrame:
    """Current state: for each (day, sensor), its row from the newest batch that changed it."""
    stored = sinks.read_batches(spark, f"{out_dir}/state")
    if days is not None:
        stored = stored.join(F.broadcast(days), "day", "left_semi")
    return sinks.latest_per_key(stored, ["day", "sensor"]).select(*pr.LATEST_COLUMNS)


def start_alerts(spark: SparkSession, source_dir: str, schema: StructType, locations: DataFrame, out_dir: str,
                 checkpoint: str, files_per_batch: int | None = None, available_now: bool = True,
                 wait: bool = True) -> StreamingQuery:
    """Run station state and location alerts together.

    For each batch: store the changed station states, recompute the alerts
    of the days they touch (a day holds at most one state per station), and
    store only alert rows that differ from the current ones, cancellations
    included.
    """
    changes = _state_changes(spark, source_dir, schema, files_per_batch)
    alert_cols = ["location_id", "day", "alert", "stations_in_range", "closest_km", "max_probability",
                  "status_sensor", "nearest_sensor"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Reading ``batch`` again would run the aggregation again, and its session lacks adaptive execution.
        days = spark.read.schema(batch.schema).parquet(_write_state(batch, out_dir, batch_id)).select("day").distinct()
        fresh = al.proximity_alerts(read_station_state(spark, out_dir, days), locations)
        alerts_path = f"{out_dir}/alerts"
        if sinks.path_exists(spark, alerts_path):
            prior = sinks.read_batches(spark, alerts_path) \
                .filter(F.col("batch_id") < F.lit(int(batch_id))).join(F.broadcast(days), "day", "left_semi")
            current = sinks.latest_per_key(prior, ["location_id", "day"]).select(*alert_cols)
            cond = [fresh[c].eqNullSafe(current[c]) for c in alert_cols]
            fresh = fresh.join(current, cond, "left_anti")
        sinks.write_batch(fresh.select(*alert_cols), alerts_path, batch_id)

    return _start(spark, changes.writeStream.outputMode("update").foreachBatch(handle), checkpoint, available_now, wait)


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current alert state of every (location, day) the stream has touched."""
    stored = sinks.read_batches(spark, f"{out_dir}/alerts")
    return sinks.latest_per_key(stored, ["location_id", "day"]).select(
        "location_id", "day", "alert", "stations_in_range", "closest_km", "max_probability",
        "status_sensor", "nearest_sensor")


def read_alert_transitions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Days each location's alert was raised or cleared, from the stream's current alert state.

    The same result as the batch ``alert_transitions`` over the predictions
    the stream has seen, late ones included, since the stored alert state
    already equals the batch alerts.
    """
    return al.alert_transitions(read_alerts(spark, out_dir))


def read_alert_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every emitted alert change with the batch that emitted it."""
    return sinks.read_batches(spark, f"{out_dir}/alerts")
