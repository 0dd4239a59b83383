"""Prediction records from scan scores: batch tables, daily forecasts and incremental scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stormcell.functions import names as nm
from stormcell.functions.scoring import detect, round_half_even, sigmoid
from stormcell.operators.scans import scan_files
from stormcell.sources.stored import stored

SITE_COLUMNS = ["radar_id", "radar", "wfo", "lat", "lon", "elevation", "radar_type", "state",
                "full_name", "asos_one", "asos_two"]
PREDICTION_COLUMNS = ["timestamp", "scan_id", "tornado_detected", "probability", "latitude", "longitude",
                      "sensor", "source"]


def station_directory(sites: DataFrame) -> DataFrame:
    """Stations as stored, with ``accepted`` marking codes the batch scorer takes."""
    return sites.select(*SITE_COLUMNS, nm.is_accepted_station("radar_id").alias("accepted"))


def _stations(sites: DataFrame) -> DataFrame:
    # The station list is a fixed dimension (a few hundred radars): safe to broadcast.
    return F.broadcast(sites.select(F.col("radar_id").alias("_rid"), F.col("lat").alias("_lat"),
                                    F.col("lon").alias("_lon")).dropDuplicates(["_rid"]))


def ordered_position(df: DataFrame, order_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``_pos``: 0-based position of each row in ascending ``order_col`` (byte order for strings).

    Rows are range-partitioned and sorted within partitions; each row's id
    within its partition plus the row count of all earlier partitions is its
    global position.  Only one small row per partition meets the data again.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    # Range bounds are sampled, so counts and rows must come from one and the same partitioning.
    s = stored(df.repartitionByRange(n, order_col).sortWithinPartitions(order_col)
               .withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id()), "ordered-rows")
    counts = s.groupBy("_pid").agg(F.count("*").alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return s.join(F.broadcast(offsets), "_pid") \
        .withColumn("_pos", F.col("_off") + F.col("_mid") - F.col("_first")) \
        .drop("_pid", "_mid", "_first", "_off")


def latest_scored_run(scores: DataFrame) -> Column:
    """The run whose scores were written last (ties: greatest run_id), as a scalar column."""
    return scores.agg(F.max(F.struct("scored_at", "run_id"))["run_id"]).scalar()


def _score_rows(scores: DataFrame, run_id) -> DataFrame:
    rid = run_id if isinstance(run_id, Column) else F.lit(run_id)
    return scores.filter(F.col("run_id") == rid)


def drop_reason() -> Column:
    """Why a score row yields no prediction record (NULL when it does)."""
    tok = nm.station_token("filename")
    return F.when(F.isnan("logit"), F.lit("nan_logit")) \
        .when(~nm.is_accepted_station(tok) | tok.isNull(), F.lit("bad_station")) \
        .when(F.col("_rid").isNull(), F.lit("unknown_station"))


def _located(scores: DataFrame, sites: DataFrame, run_id) -> DataFrame:
    rows = _score_rows(scores, run_id).withColumn("radar_id", nm.radar_id("filename"))
    return rows.join(_stations(sites), rows["radar_id"] == F.col("_rid"), "left")


def batch_predictions(scores: DataFrame, sites: DataFrame, run_id, now=None) -> DataFrame:
    """One run's scores as numbered, located prediction records (source ``batch``).

    ``scan_id`` numbers every file of the run (NaN rows included) in byte
    order of its name, so dropped rows leave gaps.  A name without a valid
    scan time gets ``now`` (default: when the row was scored).
    """
    numbered = ordered_position(_located(scores, sites, run_id), "filename")
    fallback = F.col("scored_at") if now is None else F.lit(now).cast("timestamp")
    p = sigmoid("logit")
    return numbered.filter(drop_reason().isNull()).select(
        nm.format_utc(F.coalesce(nm.scan_timestamp("filename"), fallback)).alias("timestamp"),
        F.format_string("scan_%06d", F.col("_pos")).alias("scan_id"),
        detect(p).alias("tornado_detected"),
        round_half_even(p, 4).alias("probability"),
        F.col("_lat").alias("latitude"), F.col("_lon").alias("longitude"),
        F.col("radar_id").alias("sensor"), F.lit("batch").alias("source"))


def batch_prediction_drops(scores: DataFrame, sites: DataFrame, run_id) -> DataFrame:
    """Rows of the run that yield no record, counted by reason."""
    return _located(scores, sites, run_id).withColumn("reason", drop_reason()) \
        .filter(F.col("reason").isNotNull()).groupBy("reason").agg(F.count("*").alias("rows"))


def lenient_records(scans: DataFrame, scores: DataFrame, sites: DataFrame, run_id) -> DataFrame:
    """Scored scans with the serving path's lenient identity and unknown stations at (0, 0).

    One row per distinct file name; NaN scores are left out.
    """
    files = scan_files(scans).select("filename").distinct() \
        .withColumn("scan_date", nm.scan_date("filename")).filter(F.col("scan_date").isNotNull())
    s = _score_rows(scores, run_id).filter(~F.isnan("logit")).select("filename", "logit")
    j = files.join(s, "filename")
    rid = nm.lenient_radar("filename")
    t = F.coalesce(nm.lenient_time("filename"), F.lit("00:00:00"))
    j = j.select("filename", "scan_date", rid.alias("radar_id"),
                 F.concat(F.date_format("scan_date", "yyyy-MM-dd"), F.lit("T"), t, F.lit("Z")).alias("timestamp"),
                 sigmoid("logit").alias("tornado_probability"))
    return j.join(_stations(sites), j["radar_id"] == F.col("_rid"), "left").select(
        "filename", "scan_date", "radar_id", F.col("radar_id").alias("sensor"),
        F.coalesce("_lat", F.lit(0.0)).alias("lat"), F.coalesce("_lon", F.lit(0.0)).alias("lon"),
        "tornado_probability", "timestamp")


def daily_forecast(records: DataFrame, days: DataFrame) -> DataFrame:
    """One nested forecast per requested day (``days`` has a ``target_date`` column).

    A day's list holds at most one entry per scan of that day, bounded by
    stations x scans per day.  Days without scans get an empty list.
    """
    key = F.struct("timestamp", "radar_id", "tornado_probability", "sensor", "lat", "lon")
    per_day = records.groupBy(F.col("scan_date").alias("target_date")).agg(
        F.sort_array(F.collect_list(key)).alias("_items"))

    def out_struct(x):
        return F.struct(x["radar_id"].alias("radar_id"), x["sensor"].alias("sensor"),
                        x["lat"].alias("lat"), x["lon"].alias("lon"),
                        x["tornado_probability"].alias("tornado_probability"),
                        x["timestamp"].alias("timestamp"))

    return days.select("target_date").distinct().join(per_day, "target_date", "left").select(
        "target_date", F.coalesce(F.transform("_items", out_struct),
                                  F.array().cast("array<struct<radar_id:string,sensor:string,lat:double,"
                                                 "lon:double,tornado_probability:double,timestamp:string>>"))
        .alias("predictions"))


def forecast_predictions(forecasts: DataFrame) -> DataFrame:
    """Forecast lists flattened back to prediction rows with ``api_NNNN`` ids (source ``api``)."""
    e = forecasts.select("target_date", F.posexplode("predictions").alias("_i", "p"))
    return e.select(
        "target_date", F.col("p.timestamp").alias("timestamp"),
        F.format_string("api_%04d", F.col("_i")).alias("scan_id"),
        detect(F.col("p.tornado_probability")).alias("tornado_detected"),
        F.col("p.tornado_probability").alias("probability"),
        F.col("p.lat").alias("latitude"), F.col("p.lon").alias("longitude"),
        F.col("p.sensor").alias("sensor"), F.lit("api").alias("source"))


def keyed_predictions(scores: DataFrame, sites: DataFrame, now=None) -> DataFrame:
    """Prediction values keyed by (run_id, filename) for every run: usable rows with a known station."""
    rows = scores.withColumn("radar_id", nm.radar_id("filename"))
    j = rows.join(_stations(sites), rows["radar_id"] == F.col("_rid"), "left").filter(drop_reason().isNull())
    fallback = F.col("scored_at") if now is None else F.lit(now).cast("timestamp")
    p = sigmoid("logit")
    return j.select("run_id", "filename",
                    nm.format_utc(F.coalesce(nm.scan_timestamp("filename"), fallback)).alias("timestamp"),
                    detect(p).alias("tornado_detected"), round_half_even(p, 4).alias("probability"),
                    F.col("_lat").alias("latitude"), F.col("_lon").alias("longitude"),
                    F.col("radar_id").alias("sensor"))


def score_incremental(scores: DataFrame, sites: DataFrame, store: DataFrame, now=None) -> DataFrame:
    """The records of (run_id, filename) keys missing from ``store``; stored rows are never recomputed."""
    keys = ["run_id", "filename"]
    return keyed_predictions(scores.join(store.select(*keys), keys, "left_anti"), sites, now)
