"""Results follow the files: a second call in one session sees what was added; numbering and registry faults."""

import datetime
import os

from pyspark.sql import functions as F

from stormcell.functions.validation import parsed_timestamp
from stormcell.operators import registry
from stormcell.operators.forecast import ordered_position
from stormcell.plans import alerts, evaluation, scans


def copy_table(spark, source, target, name):
    spark.read.parquet(os.path.join(source, f"{name}.parquet")).write.parquet(os.path.join(target, f"{name}.parquet"))
    return os.path.join(target, f"{name}.parquet")


def test_new_predictions_reach_the_alerts(spark, sf001, scratch):
    path = copy_table(spark, sf001, scratch, "scan_predictions")
    copy_table(spark, sf001, scratch, "watch_locations")
    before, states = alerts.proximity_alerts(spark, scratch).count(), alerts.latest_per_station(spark, scratch).count()
    cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    day = datetime.date(2031, 5, 6)
    new = spark.read.parquet(path).filter("tornado_detected = 1 AND probability BETWEEN 0 AND 1").limit(1) \
        .withColumn("timestamp", F.lit(f"{day}T01:02:03Z"))
    new.coalesce(1).write.mode("append").parquet(path)
    after = alerts.proximity_alerts(spark, scratch)
    assert after.filter(F.col("day") == F.lit(day)).count() > 0 and after.count() > before
    assert alerts.latest_per_station(spark, scratch).count() == states + 1
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == cached


def test_new_scans_and_copies(spark, sf001, scratch):
    path = copy_table(spark, sf001, scratch, "radar_scans")
    copy_table(spark, sf001, scratch, "scan_catalog")
    done = scans.preprocess_scans(spark, scratch).select("filename").collect()
    split = evaluation.label_and_split(spark, scratch).select("filename").collect()
    chosen = spark.read.parquet(path).filter(F.col("filename") == split[0].filename).limit(1)
    copy = chosen.withColumn("path", F.concat(F.lit("/z"), "path"))
    added = chosen.withColumn("filename", F.concat(F.lit("TOR_210401_010203_KABC_1_9"), F.lit(".nc")))
    copy.unionByName(added).coalesce(1).write.mode("append").parquet(path)
    spark.createDataFrame([("2021/TOR_210401_010203_KABC_1_9.nc", "TOR", datetime.datetime(2021, 4, 1), 1)],
                          spark.read.parquet(os.path.join(scratch, "scan_catalog.parquet")).schema) \
        .write.mode("append").parquet(os.path.join(scratch, "scan_catalog.parquet"))
    again = [r.filename for r in scans.preprocess_scans(spark, scratch).select("filename").collect()]
    assert len(again) == len(set(again)) == len(done) + 1
    assert evaluation.label_and_split(spark, scratch).count() == len(split) + 1


def test_positions_equal_a_plain_sort(spark):
    n = 2_000_000
    df = spark.range(n).select(F.sha1(F.col("id").cast("string")).alias("name"), "id", F.lit("x").alias("other")).repartition(7)
    got = ordered_position(df, "name", 16)
    assert got.agg(F.countDistinct("_pos"), F.min("_pos"), F.max("_pos")).first() == (n, 0, n - 1)
    some = got.filter("id % 100000 = 0").select("name", "_pos").collect()
    ordered = sorted(r.name for r in df.select("name").toLocalIterator())
    assert all(ordered[r._pos] == r.name for r in some)


def test_a_version_is_archived_once(spark):
    when = lambda d: datetime.datetime(2021, 3, d)
    rows = [(1, "tornado_a", 1, "r1", when(1), 0.5, None, "Production"), (1, "tornado_a", 1, "r1", when(2), 0.6, None, "Production"),
            (2, "tornado_a", 2, "r2", when(3), 0.9, when(3).date(), "None")]
    versions = spark.createDataFrame(rows, "version_id long, name string, version long, run_id string, created_at timestamp, "
                                           "eval_ap double, eval_date date, stage string")
    out = registry.apply_promotion(registry.promote_champion(versions, when(3).date()), versions, when(4)).collect()
    assert sorted((r.version_id, r.stage) for r in out) == [(1, "Archived"), (3, "Production")]


def test_a_line_break_spoils_a_timestamp(spark):
    df = spark.createDataFrame([("2021-03-01T00:00:00Z",), ("2021-03-01T00:00:00Z\n",)], "timestamp string")
    assert [r[0] is None for r in df.select(parsed_timestamp()).collect()] == [False, True]
