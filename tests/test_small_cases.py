"""Hand-checkable cases for the column functions and operators, on rows built here."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from stormcell.functions import names as nm
from stormcell.functions.geo import haversine_km, rounded_km
from stormcell.functions.scoring import focal_loss, round_half_even
from stormcell.operators import alerts as al
from stormcell.operators import labels as lb
from stormcell.operators import metrics as mt
from stormcell.operators import predictions as pr
from stormcell.operators import registry as rg
from stormcell.operators import scans as sc
from stormcell.operators import tensors as tn


def test_mask_fill_scale(spark):
    df = spark.createDataFrame([(["azimuth", "range", "sweep"], [1, 6, 1],
                                 [float("nan"), -40.0, -32.0, 31.5, 95.0, 120.0])],
                               "dims array<string>, shape array<int>, dbz array<float>")
    r = df.select(sc.signal_mask("dbz").alias("m"), sc.fill_and_scale("dbz").alias("v")).collect()[0]
    assert r["m"] == [0, 1, 1, 1, 1, 1]
    assert [round(x, 6) for x in r["v"]] == [0.251969, 0, 0, 0.5, 1, 1]


def test_missing_cells_of_each_variable(spark):
    cols = ["vel", "kdp", "rhohv", "zdr", "width"]
    df = spark.createDataFrame([tuple([float("nan")] for _ in cols)], ", ".join(f"{c} array<float>" for c in cols))
    r = df.select(*[sc.fill_and_scale(c).alias(c) for c in cols]).collect()[0]
    assert [round(r[c][0], 6) for c in cols] == [0.5, 0.5, 0.0, 0.347826, 0.0]


@pytest.mark.parametrize("name,date,ts,rid,lrad,ltime", [
    ("processed_TOR_130520_200356_KTLX_1.nc", datetime.date(2013, 5, 20), datetime.datetime(2013, 5, 20, 20, 3, 56),
     "KTLX", "KTLX", "20:03:56"),
    ("processed_NUL_130520_200356_RKSG_1.nc", datetime.date(2013, 5, 20), datetime.datetime(2013, 5, 20, 20, 3, 56),
     None, "RKSG", "20:03:56"),
    ("junk.nc", None, None, None, "UNKNOWN", None),
    ("NUL_131341_200356_KTLX_1.nc", None, None, "KTLX", "KTLX", "20:03:56"),
])
def test_file_name_identity(spark, name, date, ts, rid, lrad, ltime):
    r = spark.createDataFrame([(name,)], "filename string").select(
        nm.scan_date("filename").alias("d"), nm.scan_timestamp("filename").alias("t"),
        nm.radar_id("filename").alias("r"), nm.lenient_radar("filename").alias("lr"),
        nm.lenient_time("filename").alias("lt")).collect()[0]
    assert (r["d"], r["t"], r["r"], r["lr"], r["lt"]) == (date, ts, rid, lrad, ltime)


def test_distances_and_radius(spark):
    home = (37.6872, -97.3301)
    pts = [(37.65457, -97.44312), (38.99694, -96.23251), (37.76083, -99.96887)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    got = [r[0] for r in df.select(haversine_km(F.lit(home[0]), F.lit(home[1]), "lat", "lon")).collect()]
    assert [round(x, 4) for x in got] == [10.5885, 174.2749, 232.2205]
    rounded = [r[0] for r in df.select(rounded_km(haversine_km(F.lit(home[0]), F.lit(home[1]), "lat", "lon"))).collect()]
    assert [x <= 200 for x in rounded] == [True, True, False]


def test_rounding_uses_binary_value(spark):
    r = spark.range(1).select(round_half_even(F.lit(38.22935), 4).alias("a"),
                              round_half_even(F.lit(0.125), 2).alias("b")).collect()[0]
    assert (r["a"], r["b"]) == (38.2293, 0.12)


def _preds(spark, rows):
    # Made-up prediction rows for the test.
    return spark.createDataFrame(rows, "timestamp string, scan_id string, tornado_detected long, probability double, "
                                       "latitude double, longitude double, sensor string, source string, "
                                       "written_at timestamp")


def test_later_clear_scan_hides_detection(spark):
    w = datetime.datetime(2021, 5, 1, 12)
    df = _preds(spark, [("2021-05-01T10:00:00Z", "scan_1", 1, 0.9, 37.0, -97.0, "KTLX", "batch", w),
                        ("2021-05-01T10:05:00Z", "scan_2", 0, 0.1, 37.0, -97.0, "KTLX", "batch", w),
                        ("2021-05-01T10:05:00Z", "scan_2", 0, 0.1, 37.0, -97.0, "KTLX", "batch", w)])
    latest = pr.latest_per_station(pr.valid_predictions(df)).collect()
    assert len(latest) == 1 and latest[0]["scan_id"] == "scan_2"
    assert al.detections(pr.latest_per_station(pr.valid_predictions(df))).count() == 0


def test_validation_rules_and_whole_table_rejection(spark):
    w = datetime.datetime(2021, 5, 1, 12)
    df = _preds(spark, [("2021-05-01 10:00:00", "a", 1, 0.9, 37.0, -97.0, "KTLX", "api", w),
                        ("2021-05-01T25:00:00Z", "b", 1, 0.9, 37.0, -97.0, "KTLX", "api", w),
                        ("2021-05-01T10:00:00Z", "c", 2, float("nan"), 91.0, None, None, "api", w)])
    v = {r["rule"]: r["violations"] for r in pr.prediction_violations(df).collect()}
    assert v["timestamp_unparseable"] == 1 and v["flag_not_binary"] == 1 and v["probability_missing"] == 1
    assert v["latitude_out_of_range"] == 1 and v["longitude_out_of_range"] == 1 and v["sensor_missing"] == 1
    assert v["any_rule"] == 2 and v["probability_out_of_range"] == 0
    assert pr.valid_predictions(df).count() == 1
    assert pr.valid_predictions(df, reject_all=True).count() == 0


def test_preferred_source_never_mixes(spark):
    w = datetime.datetime(2021, 5, 3)
    df = _preds(spark, [("2021-05-01T10:00:00Z", "l1", 0, 0.1, 37.0, -97.0, "KTLX", "api", w),
                        ("2021-05-01T11:00:00Z", "s1", 0, 0.1, 37.0, -97.0, "KTLX", "batch", w),
                        ("2021-05-02T11:00:00Z", "s2", 0, 0.1, 37.0, -97.0, "KTLX", "batch", w)])
    got = sorted((str(r["day"]), r["scan_id"], r["chosen"]) for r in pr.preferred_predictions(pr.valid_predictions(df)).collect())
    assert got == [("2021-05-01", "l1", "live"), ("2021-05-02", "s2", "stored")]
    off = pr.preferred_predictions(pr.valid_predictions(df), "offline")
    assert sorted(r["scan_id"] for r in off.collect()) == ["s1", "s2"]


def test_labels_never_drop_or_repeat(spark):
    catalog = spark.createDataFrame([("2013/A.nc", "TOR"), ("2013/A.nc", "TOR"), ("2013/B.nc", "NUL"),
                                     ("2013/Z.nc", "TOR"), ("2013/D.nc", "tor")], "filename string, category string")
    scans = spark.createDataFrame([("processed_A.nc",), ("B.nc",), ("C.nc",), ("D.nc",)], "filename string")
    got = sorted((r["filename"], r["label"]) for r in lb.label_scans(scans, catalog).collect())
    assert got == [("B.nc", 0), ("C.nc", 0), ("D.nc", 0), ("processed_A.nc", 1)]


def test_split_quotas_and_weight(spark):
    rows = [(f"f{i:03d}.nc", 1 if i < 40 else 0) for i in range(200)]
    labelled = spark.createDataFrame(rows, "filename string, label int")
    split = lb.stratified_split(labelled).persist()
    counts = {(r["split"], r["label"]): r["scans"] for r in lb.class_distribution(split).collect()}
    assert counts[("train", 0)] == 112 and counts[("train", 1)] == 28
    assert counts[("val", 0)] == 24 and counts[("val", 1)] == 6
    assert counts[("test", 0)] == 24 and counts[("test", 1)] == 6
    w = lb.positive_weight(split).collect()[0]
    assert (w["negatives"], w["positives"], w["weight"]) == (112, 28, 4.0)
    q = lb.positive_weight_from_quotas(lb.split_quotas(labelled)).collect()[0]
    assert (q["negatives"], q["positives"], q["weight"]) == (112, 28, 4.0)
    only_negative = labelled.filter("label = 0")
    q0 = lb.positive_weight_from_quotas(lb.split_quotas(only_negative)).collect()[0]
    w0 = lb.positive_weight(lb.stratified_split(only_negative)).collect()[0]
    assert (q0["negatives"], q0["positives"], q0["weight"]) == (w0["negatives"], w0["positives"], None)
    # Same seed, other partitioning: same membership.
    again = lb.stratified_split(labelled.repartition(7)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, split.collect()))
    assert split.select("filename").distinct().count() == 200


def _scored(spark, labels, scores):
    rows = [("r", f"f{i}.nc", math.log(s / (1 - s)) if 0 < s < 1 else 0.0) for i, s in enumerate(scores)]
    df = spark.createDataFrame(rows, "run_id string, filename string, logit double")
    lab = spark.createDataFrame([(f"f{i}.nc", y) for i, y in enumerate(labels)], "filename string, label int")
    return df.join(lab, "filename").withColumn("usable", F.lit(True)) \
        .withColumn("probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("logit")))) \
        .withColumn("predicted", (F.col("probability") > 0.5).cast("int"))


def test_metrics_example(spark):
    rows = _scored(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    r = mt.evaluate_runs(rows).collect()[0]
    assert (r["tp"], r["fp"], r["fn"], r["tn"]) == (1, 0, 1, 2)
    assert round(r["accuracy"], 6) == 0.75 and round(r["precision_w"], 6) == 0.833333
    assert round(r["recall_w"], 6) == 0.75 and round(r["f1_w"], 6) == 0.733333
    assert round(r["roc_auc"], 6) == 0.75 and round(r["average_precision"], 6) == 0.833333


def test_metrics_with_all_scores_tied(spark):
    rows = _scored(spark, [0, 0, 0, 1], [0.3, 0.3, 0.3, 0.3])
    r = mt.evaluate_runs(rows).collect()[0]
    assert round(r["roc_auc"], 6) == 0.5 and round(r["average_precision"], 6) == 0.25


def test_focal_loss_values(spark):
    df = spark.createDataFrame([(0.0, 1), (0.0, 0), (2.0, 1), (2.0, 0)], "z double, y int")
    got = [round(r[0], 6) for r in df.select(focal_loss("z", "y", F.lit(4.0))).collect()]
    assert got == [0.51986, 0.129965, 0.005411, 1.237559]


@pytest.mark.parametrize("sizes,expected", [((20, 20), (5, 5)), ((2, 20), (2, 8)), ((2, 3), (2, 3))])
def test_balanced_sample_sizes(spark, sizes, expected):
    a, b = sizes
    rows = [("r", f"tp{i}", 1, 0.9) for i in range(a)] + [("r", f"tn{i}", 0, 0.1) for i in range(b)]
    df = spark.createDataFrame(rows, "run_id string, filename string, label int, probability double") \
        .withColumn("usable", F.lit(True)).withColumn("predicted", (F.col("probability") > 0.5).cast("int"))
    got = {r["outcome"]: r["n"] for r in mt.outcome_samples(df).groupBy("outcome").agg(F.count("*").alias("n")).collect()}
    assert (got.get("TP", 0), got.get("TN", 0)) == expected


def test_sweep_padding_and_depth(spark):
    # One channel value per sweep: 7 channels x 1 x 1 x S.
    t1 = spark.createDataFrame([("a", [7, 1, 1, 1], [float(c) for c in range(7)])],
                               "filename string, shape array<int>, data array<float>")
    r = tn.serving_tensors(t1).collect()[0]
    assert r["shape"] == [14, 1, 1] and r["data"][:4] == [0.0, 0.0, 1.0, 1.0]
    t3 = spark.createDataFrame([("a", [7, 1, 1, 3], [float(10 * c + s) for c in range(7) for s in range(3)])],
                               "filename string, shape array<int>, data array<float>")
    assert tn.serving_tensors(t3).collect()[0]["data"][:4] == [0.0, 1.0, 10.0, 11.0]
    v = tn.volume_tensors(t3).collect()[0]
    assert v["shape"] == [7, 4, 1, 1] and v["data"][:4] == [0.0, 1.0, 0.0, 1.0]


def test_resize_and_saliency_examples(spark):
    scans = spark.createDataFrame([("a", ["azimuth", "range", "sweep"], [1, 2, 1], [0.0, 1.0])],
                                  "filename string, dims array<string>, shape array<int>, dbz array<float>")
    r = tn.resized_grids(scans, h=1, w=4).collect()[0]
    assert [round(x, 6) for x in r["data"]] == [0, 0.25, 0.75, 1]
    maps = spark.createDataFrame([(1, "k", [2, 3], [1.0, 2.0, 3.0, 3.0, 1.0, 0.0], [1.0] * 3 + [-1.0] * 3)],
                                 "map_id long, key string, shape array<int>, activations array<float>, "
                                 "gradients array<float>")
    s = tn.saliency_maps(maps).collect()[0]
    assert s["shape"] == [3] and [round(x, 6) for x in s["data"]] == [0, 0.333333, 1]


def test_promotion_rules(spark):
    day = datetime.date(2021, 6, 2)
    rows = [(1, "tornado_2dcnn", 1, "r1", datetime.datetime(2021, 1, 1), 0.80, datetime.date(2021, 6, 1), "Production"),
            (2, "tornado_3dcnn", 1, "r2", datetime.datetime(2021, 1, 2), 0.95, datetime.date(2021, 6, 1), "None"),
            (3, "Tornado_ResNet3D", 1, "r3", datetime.datetime(2021, 1, 3), 0.82, day, "None")]
    versions = spark.createDataFrame(rows, "version_id long, name string, version long, run_id string, "
                                           "created_at timestamp, eval_ap double, eval_date date, stage string")
    d = rg.promote_champion(versions, day).collect()[0]
    assert (d["version_id"], d["production_ap"], d["promoted"]) == (3, 0.8, True)
    appended = rg.apply_promotion(rg.promote_champion(versions, day), versions, datetime.datetime(2021, 6, 2, 12))
    got = sorted((r["version_id"], r["stage"], r["source_version_id"]) for r in appended.collect())
    assert got == [(1, "Archived", None), (4, "Production", 3)]


def test_resolve_fails_clearly_on_unknown_name(spark):
    versions = spark.createDataFrame([(1, " Tornado_2DCNN ", 2, "r", "None")],
                                     "version_id long, name string, version long, run_id string, stage string")
    assert rg.resolve_model(versions, "tornado_2dcnn").count() == 1
    with pytest.raises(LookupError):
        rg.require_model(rg.resolve_model(versions, "nothing_here"), "nothing_here")
