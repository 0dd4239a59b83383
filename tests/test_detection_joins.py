"""Detection joins: broadcast within the checked bound, sort-merge beyond it, same results."""

import datetime
import os

from compare import diff_frames
from stormcell.operators import alerts as al
from stormcell.operators import predictions as pr
from stormcell.sources.tables import read_table


def _inputs(spark, folder):
    latest = pr.latest_per_station(pr.valid_predictions(read_table(spark, folder, "scan_predictions"))).cache()
    return latest, read_table(spark, folder, "watch_locations")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_and_merge_paths_agree(spark, data_root, monkeypatch):
    folder = os.path.join(data_root, "sf0.01")
    latest, locs = _inputs(spark, folder)
    wide = al.proximity_alerts(latest, locs)
    near = al.nearest_detections(latest, locs)
    assert "BroadcastHashJoin" in _plan(near)
    want_alerts, want_near = wide.toPandas(), near.toPandas()

    monkeypatch.setattr(al, "MAX_BROADCAST_DETECTIONS", 0)
    wide_m = al.proximity_alerts(latest, locs)
    near_m = al.nearest_detections(latest, locs)
    assert "SortMergeJoin" in _plan(near_m)
    assert diff_frames(wide_m.toPandas(), want_alerts) is None
    assert diff_frames(near_m.toPandas(), want_near) is None


def test_only_detections_are_broadcast(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    latest, locs = _inputs(spark, folder)
    df = al.nearest_detections(latest, locs)
    df.write.format("noop").mode("overwrite").save()
    for line in _plan(df).splitlines():
        if "BroadcastHashJoin" in line and "Inner" in line:
            assert "BuildRight" in line, line


def test_alert_days_are_added_in_place(spark):
    first, second = datetime.date(2021, 5, 1), datetime.date(2021, 5, 2)
    latest = spark.createDataFrame([(first, "KB", 1, 0.9, 35.0, -97.0), (first, "KA", 1, 0.7, 35.0, -97.2), (second, "KB", 0, 0.2, 35.0, -97.0)],
                                   "day date, sensor string, tornado_detected long, probability double, latitude double, longitude double")
    locs = spark.createDataFrame([(1, 35.0, -97.0, 50.0), (1, 35.0, -97.0, 50.0), (None, 35.0, -97.0, 5.0), (2, 10.0, 10.0, None), (3, None, 1.0, None)],
                                 "location_id long, lat double, lon double, radius_km double")
    alerts = al.proximity_alerts(latest, locs)
    assert not [line for line in _plan(alerts).splitlines() if "hashpartitioning(location_id" in line and "day" in line]
    got = {(r.location_id, r.day): (r.alert, r.stations_in_range, r.max_probability, r.status_sensor, r.nearest_sensor) for r in alerts.collect()}
    assert alerts.count() == 6 and got == {
        (1, first): (True, 4, 0.9, "KA", "KB"), (None, first): (True, 1, 0.9, "KB", "KB"), (2, first): (False, 0, 0.9, "NONE", None),
        **{(k, second): (False, 0, 0.0, "NONE", None) for k in (1, None, 2)}}


def test_nearest_detections_shuffle_locations_only(spark):
    stations = [(datetime.date(2021, 5, day), f"K{k:03}", 1, 0.5, 35.0, -97.0 + k / 10) for day in (1, 2) for k in range(12)]
    latest = spark.createDataFrame(stations, "day date, sensor string, tornado_detected long, probability double, latitude double, longitude double")
    locs = spark.createDataFrame([(1, 35.0, -97.0, 50.0), (1, 35.0, -97.0, 50.0), (None, 35.0, -95.9, None)],
                                 "location_id long, lat double, lon double, radius_km double")
    near = al.nearest_detections(latest, locs)
    assert not [line for line in _plan(near).splitlines() if "hashpartitioning(location_id" in line and "day" in line]
    # Rows of one id are ranked together.
    got = {(r.location_id, r.day.day, r.rank): r.sensor for r in near.collect()}
    want = {1: [f"K{k // 2:03}" for k in range(10)], None: [f"K{k:03}" for k in range(11, 1, -1)]}
    assert near.count() == 40 and got == {(i, day, n + 1): s for i, names in want.items() for day in (1, 2) for n, s in enumerate(names)}
