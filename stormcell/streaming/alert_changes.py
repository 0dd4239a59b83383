"""A log of alert changes: when each watched location's alert was raised or cancelled, and by which arrivals.

Predictions arrive by date of storage.  Two streams with keyed state turn them
into changes.  The first keeps each station's newest prediction of a day and
logs when its detection starts or ends.  The second follows that log and keeps
the detecting stations within each location's radius.  Stations and locations
are dealt into groups that share a state, since every call into Python costs
far more than a row.  Both states live in the checkpoint and both logs are streaming file sinks, so each change is written
once, also after a restart.
"""

from __future__ import annotations

import itertools
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from stormcell.functions.geo import lat_cell, lon_cell
from stormcell.operators import alerts as al
from stormcell.operators import predictions as pr
from stormcell.session import ship_package
from stormcell.streaming.state import kept_state

ORDER = ["age", "doubt", "scan_id", "tornado_detected", "latitude", "longitude"]
STATION_STATE = "sensor array<string>, age array<long>, doubt array<double>, scan_id array<string>, tornado_detected array<long>, " \
                "latitude array<double>, longitude array<double>"
DETECTIONS = "day date, sensor string, batch_date date, latitude double, longitude double, detecting boolean"
CHANGES = "location_id long, day date, batch_date date, change string"
# Groups that stations and watched locations are dealt into; a checkpoint holds one state a group and day.
STATION_GROUPS, LOCATION_GROUPS = 8, 64


def station_changes(key: tuple, frames, state: GroupState):
    """Detections that start or end when the newest prediction of a day changes for a group's stations."""
    best = {sensor: tuple(row) for sensor, *row in zip(*state.get)} if state.exists else {}
    rows = pd.concat(frames).sort_values(["sensor", "batch_date", *ORDER]).drop_duplicates(["sensor", "batch_date"])
    out, place = [], lambda row: row[4:] if row and row[3] == 1 else None
    for sensor, date, *row in rows[["sensor", "batch_date", *ORDER]].itertuples(index=False, name=None):
        last = best.get(sensor)
        new = tuple(row) if last is None or tuple(row) < last else last
        before, after = place(last), place(new)
        if before != after:
            out += [(key[1], sensor, date, *at, on) for at, on in ((before, False), (after, True)) if at]
        best[sensor] = new
    state.update(tuple(map(list, zip(*((sensor, *row) for sensor, row in best.items())))))
    if out:
        yield pd.DataFrame(out, columns=["day", "sensor", "batch_date", "latitude", "longitude", "detecting"])


def location_changes(key: tuple, frames, state: GroupState):
    """Alerts raised and cancelled as stations in range of a group's locations start and stop detecting."""
    near, out = defaultdict(set), []
    for location, sensor in zip(*state.get) if state.exists else ():
        near[location].add(sensor)
    rows = pd.concat(frames).sort_values(["batch_date", "location", "detecting"])  # ends of detections come first
    rows = zip(*(rows[c].tolist() for c in ("batch_date", "location", "sensor", "detecting")))
    for (date, location), moves in itertools.groupby(rows, lambda row: row[:2]):
        sensors = near[location]
        before = bool(sensors)
        for *_, sensor, detecting in moves:
            (sensors.add if detecting else sensors.discard)(sensor)
        if bool(sensors) != before:
            out.append((location, key[1], date, "raised" if sensors else "cancelled"))
    pairs = [(location, sensor) for location, sensors in near.items() for sensor in sorted(sensors)]
    state.update(([p[0] for p in pairs], [p[1] for p in pairs]))
    if out:
        yield pd.DataFrame(out, columns=["location", "day", "batch_date", "change"])


def detection_changes(predictions: DataFrame) -> DataFrame:
    """Starts and ends of detections from a stream of predictions."""
    valid = pr.valid_predictions(predictions).select(
        F.pmod(F.xxhash64("sensor"), F.lit(STATION_GROUPS)).alias("part"), "day", "sensor", F.to_date("written_at").alias("batch_date"), (-F.unix_micros("ts")).alias("age"), (-F.col("probability")).alias("doubt"),
        "scan_id", F.col("tornado_detected").cast("long").alias("tornado_detected"), "latitude", "longitude")
    return valid.groupBy("part", "day").applyInPandasWithState(
        station_changes, DETECTIONS, STATION_STATE, "append", GroupStateTimeout.NoTimeout)


def alert_changes(detections: DataFrame, locations: DataFrame) -> DataFrame:
    """Alerts raised and cancelled, from a stream of detection changes.

    Calls into Python grow with the calendar and not with the number of locations.
    """
    placed = detections.withColumns({"lat_cell": lat_cell("latitude"), "lon_cell": lon_cell("longitude")})
    # Ids travel as text, which also holds a missing one.
    return al.pairs_within(al.watched_locations(locations), placed, side=lambda rows: rows) \
        .select(F.pmod(F.xxhash64("location_id"), F.lit(LOCATION_GROUPS)).alias("part"), "day", F.col("location_id").cast("string").alias("location"),
                "batch_date", "sensor", "detecting").groupBy("part", "day") \
        .applyInPandasWithState(location_changes, "location string, day date, batch_date date, change string",
                                "locations array<string>, sensors array<string>", "append", GroupStateTimeout.NoTimeout) \
        .withColumn("location", F.col("location").cast("long")).withColumnRenamed("location", "location_id")


def start_alert_changes(spark: SparkSession, source_dir: str, schema: StructType, locations: DataFrame, out_dir: str, checkpoint: str,
                        available_now: bool = True) -> list[StreamingQuery]:
    """Log the alert changes of prediction files arriving in ``source_dir`` under ``out_dir``.

    All rows stored on one date must arrive together, and dates in order.
    With ``available_now`` both streams process what is there and stop.
    """
    ship_package(spark)
    queries = []
    for name, source, kind, changes in (("detections", source_dir, schema, detection_changes),
                                        ("changes", f"{out_dir}/detections", DETECTIONS, lambda rows: alert_changes(rows, locations))):
        rows = spark.readStream.schema(kind).parquet(source)
        writer = changes(rows).writeStream.format("parquet").option("path", f"{out_dir}/{name}") \
            .option("checkpointLocation", f"{checkpoint}/{name}")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        with kept_state(spark):
            queries.append(writer.start())
        if available_now:
            queries[-1].awaitTermination()
    return queries


def read_alert_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(CHANGES).parquet(f"{out_dir}/changes")
