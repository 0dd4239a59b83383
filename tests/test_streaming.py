"""Streams over made-up arrivals: results do not depend on order, repeats or restarts."""

import datetime

from pyspark.sql import functions as F

from compare import diff_frames
from stormcell.operators import alerts as al
from stormcell.operators import predictions as pr
from stormcell.operators import scans as sc
from stormcell.sources import sinks
from stormcell.streaming import alert_changes, ingest

PREDICTIONS = "timestamp string, scan_id string, tornado_detected long, probability double, latitude double, longitude double, " \
              "sensor string, source string, written_at timestamp"
UTC = datetime.timezone.utc


def arrivals():
    """(stored on, scan hour, detected, station): late, repeated, cancelling and moved predictions of one day."""
    places = {"KAAA": (35.0, -97.0), "KBBB": (35.5, -97.5), "KCCC": (60.0, 10.0)}
    rows = [(1, 5, 1, "KAAA"), (1, 6, 0, "KAAA"), (2, 7, 1, "KAAA"), (2, 7, 1, "KAAA"), (3, 8, 0, "KAAA"), (3, 4, 1, "KBBB"), (3, 1, 1, "KCCC"),
            (4, 2, 1, "KAAA"), (5, 9, 0, "KBBB"), (6, 10, 1, "KBBB"), (6, 11, 0, "KBBB"), (7, 12, 1, "KAAA"), (8, 13, 0, "KAAA"), (8, 14, 1, "KBBB")]
    rows = [(f"2021-05-01T{hour:02}:00:00Z", f"scan_{hour:06}", flag, 0.5, *places[station], station, "api",
             datetime.datetime(2021, 5, stored, 12, tzinfo=UTC)) for stored, hour, flag, station in rows]
    moved = ("2021-05-01T20:00:00Z", "scan_000020", 1, 0.5, 10.0, 10.0, "KBBB", "api", datetime.datetime(2021, 5, 9, tzinfo=UTC))
    invalid = ("2021-05-01T21:00:00Z", "scan_000021", 2, 0.5, 35.0, -97.0, "KAAA", "api", datetime.datetime(2021, 5, 9, tzinfo=UTC))
    return [*rows, moved, invalid]


def test_alert_changes_follow_the_alerts_of_every_stored_date(spark, scratch):
    rows = arrivals()
    locations = spark.createDataFrame([(1, "near", 35.1, -97.1, 100.0, None), (2, "north", 35.9, -97.9, 70.0, None), (3, "none", None, None, None, None)],
                                      "location_id long, name string, lat double, lon double, radius_km double, created_at timestamp")
    want, before = [], {}
    for date in range(1, 10):
        seen = spark.createDataFrame([r for r in rows if r[-1].day <= date], PREDICTIONS)
        state = al.proximity_alerts(pr.latest_per_station(pr.valid_predictions(seen)), locations)
        now = {(r.location_id, r.day): r.alert for r in state.collect()}
        want += [(*k, datetime.date(2021, 5, date), "raised" if now[k] else "cancelled") for k in now if now[k] != before.get(k, False)]
        before = now
    for dates in ((1, 2, 3), (4,), (), (5, 6, 7, 8), (9,)):  # each a restart, one of them without anything new
        part = [r for r in rows if r[-1].day in dates]
        if part:
            spark.createDataFrame(part, PREDICTIONS).repartition(3).write.mode("append").parquet(f"{scratch}/in")
        schema = spark.createDataFrame([], PREDICTIONS).schema
        alert_changes.start_alert_changes(spark, f"{scratch}/in", schema, locations, f"{scratch}/out", f"{scratch}/ckpt")
    got = [tuple(r) for r in alert_changes.read_alert_changes(spark, f"{scratch}/out").collect()]
    assert len(want) > 5 and sorted(got) == sorted(want)


def scan(path, value, good=True):
    name = path.rsplit("/", 1)[1]
    return (path, name, 4, datetime.datetime(2021, 5, 1, tzinfo=UTC), ["azimuth"], [2], [value, value] if good else [value], *[None] * 5)


SCANS = "path string, filename string, length long, modified_at timestamp, dims array<string>, shape array<int>, " + \
        ", ".join(f"{v} array<float>" for v in ("dbz", "vel", "kdp", "rhohv", "zdr", "width"))


def test_ingest_keeps_the_smallest_usable_copy_in_any_order(spark, scratch):
    a, b = "TOR_210501_120000_KTLX_1_1.nc", "junk.nc"
    files = [scan(f"/data/c/2021/{a}", 1.0), scan(f"/data/d/2021/{a}", 2.0), scan(f"/data/b/2013/{a}", 3.0), scan(f"/data/a/2021/{a}", 4.0, good=False),
             scan(f"/data/z/2021/{b}", 5.0), scan(f"/data/y/2020/{b}", 6.0), scan(f"/data/b/2013/{a}", 3.0)]
    raw = spark.createDataFrame(files, SCANS)
    want = sc.preprocess_scans(raw.dropDuplicates(["path"])).toPandas()
    assert sorted(want.year) == [2013, 2020]
    for k, order in enumerate(([0, 1, 2, 3, 4, 5, 6], [2, 3, 5, 0, 6, 4, 1])):
        work = f"{scratch}/{k}"
        for i in order:  # every file arrives on its own, after a restart
            spark.createDataFrame([files[i]], SCANS).write.mode("append").parquet(f"{work}/in")
            ingest.start_ingest(spark, f"{work}/in", raw.schema, f"{work}/out", f"{work}/ckpt")
        assert diff_frames(ingest.read_ingested(spark, f"{work}/out").toPandas(), want) is None


def test_ingested_scans_are_read_where_they_are(spark, scratch):
    spark.createDataFrame([scan(f"/data/{d}/2021/{n}.nc", 1.0) for d, n in ("ax", "bx", "ay")], SCANS).write.parquet(f"{scratch}/in")
    ingest.start_ingest(spark, f"{scratch}/in", spark.read.parquet(f"{scratch}/in").schema, f"{scratch}/out", f"{scratch}/ckpt")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were too many names for the planner
    try:
        found = ingest.read_ingested(spark, f"{scratch}/out")
        assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString() and found.count() == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_merging_rewrites_only_the_dates_it_adds_to(spark, scratch):
    rows = lambda *r: spark.createDataFrame([(k, v, None if d is None else datetime.date(2021, 5, d)) for k, v, d in r], "key string, value int, scan_date date")
    path = f"{scratch}/store"
    sinks.merge_dates(rows(("a", 1, 1), ("b", 1, 2), ("c", 1, None)), path, ["key"])
    untouched = {f for f in spark.read.parquet(path).inputFiles() if "scan_date=2021-05-01" in f}
    for k in range(4):
        sinks.merge_dates(rows(("b", 9, 2), (f"new{k}", k, 2), ("c", 9, None), ("d", k, None)), path, ["key"])
    found = spark.read.parquet(path)
    assert {r.key: r.value for r in found.collect()} == {"a": 1, "b": 1, "c": 1, "d": 0} | {f"new{k}": k for k in range(4)}
    assert found.count() == 8 and len(found.inputFiles()) == 3 and untouched and untouched <= set(found.inputFiles())
