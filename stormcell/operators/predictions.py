"""Stored prediction rows: validation, latest state per station, source choice.

All of these are keyed by (day, sensor) or by day.  The number of stations is
a fixed dimension (a few hundred radars), so per-day groups stay small while
the fact table grows; the wide steps aggregate map-side before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stormcell.functions.names import radar_id, scan_date
from stormcell.functions.validation import breaks_any_rule, parsed_timestamp, prediction_rules

LIVE_SOURCE = "api"
STORED_SOURCE = "batch"

LATEST_COLUMNS = ["day", "sensor", "ts", "scan_id", "tornado_detected", "probability",
                  "latitude", "longitude", "source"]


def prediction_violations(predictions: DataFrame) -> DataFrame:
    """Rows breaking each validation rule, every rule listed even at 0, plus ``any_rule``.

    One pass with one conditional count per rule; the single result row is
    unpivoted into (rule, violations).
    """
    rules = prediction_rules()
    rules["any_rule"] = breaks_any_rule()
    counts = predictions.agg(*[F.count_if(c).alias(name) for name, c in rules.items()])
    return counts.unpivot([], list(rules), "rule", "violations") \
        .select("rule", F.col("violations").cast("long").alias("violations"))


def valid_predictions(predictions: DataFrame, reject_all: bool = False) -> DataFrame:
    """Rows breaking no rule, with parsed ``ts`` (UTC) and its ``day``.

    With ``reject_all`` any violation anywhere empties the result: the
    table-wide violation count is a one-row aggregate joined back, so the
    whole-table check stays a lazy part of the plan.
    """
    ok = predictions.filter(~breaks_any_rule()) \
        .withColumn("ts", parsed_timestamp()) \
        .withColumn("day", F.to_date("ts"))
    if reject_all:
        bad = predictions.agg(F.count_if(breaks_any_rule()).alias("_bad"))
        ok = ok.join(F.broadcast(bad.filter(F.col("_bad") == 0)), how="left_semi")
    return ok


def latest_per_station(valid: DataFrame) -> DataFrame:
    """Each (day, sensor)'s chosen row: newest ts, then highest probability, then smallest scan_id.

    Expressed as ``min(struct(-ts, -p, scan_id, ...))`` so the choice is a
    hash aggregate with a map-side partial step: a station holding a large
    share of the rows is reduced inside each input partition before the
    shuffle, unlike a window that would ship and sort every row.  Exact
    repeats collapse because they compare equal.
    """
    order = F.struct(
        (-F.unix_micros("ts")).alias("k_ts"),
        (-F.col("probability")).alias("k_p"),
        F.col("scan_id").alias("scan_id"),
        F.col("tornado_detected").alias("tornado_detected"),
        F.col("latitude").alias("latitude"),
        F.col("longitude").alias("longitude"),
        F.col("source").alias("source"),
        F.col("ts").alias("ts"),
    )
    best = valid.groupBy("day", "sensor").agg(F.min(order).alias("b"))
    return best.select("day", "sensor", "b.ts", "b.scan_id", "b.tornado_detected",
                       (-F.col("b.k_p")).alias("probability"),
                       "b.latitude", "b.longitude", "b.source")


def clear_stations(valid: DataFrame) -> DataFrame:
    """Clear rows (flag 0) of (day, sensor) pairs that have no detection row at all.

    The detecting keys are at most days x stations, so adaptive execution
    can broadcast them for the anti join.
    """
    detecting = valid.filter(F.col("tornado_detected") == 1).select("day", "sensor").distinct()
    return valid.filter(F.col("tornado_detected") == 0) \
        .join(detecting, ["day", "sensor"], "left_anti") \
        .select("day", "sensor", "ts", "scan_id", "probability", "latitude", "longitude")


def preferred_predictions(valid: DataFrame, mode: str = "online") -> DataFrame:
    """Per day, the live rows if any exist, else the stored rows; never a mix.

    ``offline`` keeps stored rows only.  Live days are one row per calendar
    day, small enough for a broadcast anti join.
    """
    if mode not in ("online", "offline"):
        raise ValueError(f"mode must be 'online' or 'offline', not {mode!r}")
    cols = ["day", "ts", "scan_id", "tornado_detected", "probability", "latitude",
            "longitude", "sensor", "source"]
    stored = valid.filter(F.col("source") == STORED_SOURCE).select(*cols)
    if mode == "offline":
        return stored.withColumn("chosen", F.lit("stored"))
    live = valid.filter(F.col("source") == LIVE_SOURCE).select(*cols)
    live_days = live.select("day").distinct()
    return live.withColumn("chosen", F.lit("live")).unionByName(
        stored.join(F.broadcast(live_days), "day", "left_anti").withColumn("chosen", F.lit("stored")))


def merged_dates(valid: DataFrame) -> DataFrame:
    """Days with live or stored rows, flagged by which, newest first."""
    return valid.filter(F.col("source").isin(LIVE_SOURCE, STORED_SOURCE)) \
        .groupBy("day").agg(F.max(F.col("source") == LIVE_SOURCE).alias("in_live"),
                            F.max(F.col("source") == STORED_SOURCE).alias("in_stored")) \
        .orderBy(F.desc("day"))


def station_gaps(valid: DataFrame) -> DataFrame:
    """Days without any valid prediction between a station's first and last report.

    Rows are first reduced to the days on which a station reported; its
    window then holds at most one row a day.
    """
    days = valid.select("sensor", "day").distinct()
    gaps = days.withColumn("next_report", F.lead("day").over(Window.partitionBy("sensor").orderBy("day"))) \
        .withColumn("gap_days", F.datediff("next_report", "day") - 1).filter(F.col("gap_days") > 0)
    silent = F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next_report", 1)))
    return gaps.select("sensor", silent.alias("silent"), F.col("day").alias("last_report"), "next_report", "gap_days") \
        .withColumnRenamed("silent", "day")


def warning_verification(valid: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per station, its days known to the catalog by whether a tornado occurred and whether one was predicted.

    A station's day counts once, whatever the number of scans, catalog rows
    or predictions.  Ratios are NULL where nothing could be counted.
    """
    name = F.substring_index("filename", "/", -1)
    known = catalog.select(radar_id(name).alias("sensor"), scan_date(name).alias("day"), (F.col("category") == "TOR").alias("tor")) \
        .dropna(subset=["sensor", "day"]).groupBy("sensor", "day").agg(F.max("tor").alias("tor"))
    told = valid.groupBy("sensor", "day").agg((F.max("tornado_detected") == 1).alias("detected"))
    tor, detected = F.col("tor"), F.col("detected")
    counts = known.join(told, ["sensor", "day"], "left").groupBy("sensor").agg(
        F.count_if(tor & detected).alias("hits"), F.count_if(tor & ~detected).alias("misses"),
        F.count_if(~tor & detected).alias("false_alarms"), F.count_if(~tor & ~detected).alias("clear"),
        F.count_if(detected.isNull()).alias("uncovered"))
    share = lambda a, b: F.when(F.col(a) + F.col(b) > 0, F.col(a) / (F.col(a) + F.col(b)))
    return counts.select("*", share("hits", "misses").alias("hit_rate"),
                         share("false_alarms", "hits").alias("false_alarm_ratio"))


def warning_lead_times(valid: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each catalogued tornado, when its station's predictions first showed it.

    ``ahead``: the station's last prediction up to the start was a detection,
    counted from the beginning of its unbroken series that day.  ``late``: the
    first detection came after the start.  ``missed``: there was none;
    ``silent``: the station sent nothing that day.  Leads are negative when late.
    """
    storms = catalog.filter(F.col("category") == "TOR").select("filename", "start_time", "ef_number").distinct() \
        .withColumns({"sensor": radar_id(F.substring_index("filename", "/", -1)), "day": F.to_date("start_time")}).filter("sensor IS NOT NULL")
    best = F.min(F.struct(-F.col("probability"), "scan_id", -F.col("tornado_detected")))
    told = valid.join(storms.select("sensor", "day").distinct(), ["sensor", "day"], "left_semi") \
        .groupBy("sensor", "day", "ts").agg((-best["col3"] == 1).alias("detected"))
    # A station's day holds at most one row a scan.
    w = Window.partitionBy("sensor", "day").orderBy("ts")
    begins = F.col("detected") & ~F.coalesce(F.lag("detected").over(w), F.lit(False))
    told = told.withColumn("_begins", begins).withColumn("since", F.last(F.when(F.col("_begins"), F.col("ts")), ignorenulls=True).over(w))
    before, after = F.col("ts") <= F.col("start_time"), F.col("ts") > F.col("start_time")
    seen = storms.join(told, ["sensor", "day"], "left").groupBy("filename", "start_time", "ef_number", "sensor").agg(
        F.count("ts").alias("reports"), F.max(F.when(before, F.struct("ts", "detected", "since"))).alias("last"),
        F.min(F.when(after & F.col("detected"), F.col("ts"))).alias("next"))
    outcome = F.when(F.col("reports") == 0, "silent").when(F.col("last.detected"), "ahead").when(F.col("next").isNotNull(), "late").otherwise("missed")
    return seen.withColumn("outcome", outcome) \
        .withColumn("detected_at", F.when(F.col("outcome") == "ahead", F.col("last.since")).when(F.col("outcome") == "late", F.col("next"))) \
        .select("filename", "start_time", "ef_number", "sensor", "outcome", "detected_at",
                ((F.unix_micros("start_time") - F.unix_micros("detected_at")) / 1e6).alias("lead_seconds"))
