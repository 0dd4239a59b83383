"""Properties: full-size tensors, scaling bounds, the cell-grid radius join, bucketed ranks and sums, gradients."""

import math
import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from stormcell.functions import ranking
from stormcell.functions.scoring import focal_loss
from stormcell.operators import alerts as al
from stormcell.operators import predictions as pr
from stormcell.operators import tensors as tn
from stormcell.operators.training import focal_terms
from stormcell.plans import scans
from stormcell.sources.tables import read_table


def test_full_size_scan_tensor(spark):
    # One made-up scan tensor of the serving size, 7 x 120 x 240 x 2, with distinct values.
    shape = [7, 120, 240, 2]
    data = np.arange(np.prod(shape), dtype=np.float32) / 7.0
    df = spark.createDataFrame([("full.nc", shape, data.tolist())], "filename string, shape array<int>, data array<float>")
    t = data.reshape(shape)
    folded = np.transpose(t, (0, 3, 1, 2)).reshape(14, 120, 240)
    vol = np.transpose(t, (0, 3, 1, 2))
    pooled = t.reshape(7, 60, 2, 120, 2, 2).max(axis=(2, 4))
    cases = [(tn.serving_tensors(df), [14, 120, 240], folded),
             (tn.volume_tensors(df), [7, 4, 120, 240], np.concatenate([vol, vol], axis=1)),
             (tn.pooled_grids(df), [7, 60, 120, 2], pooled)]
    for out, want_shape, want in cases:
        r = out.collect()[0]
        assert list(r["shape"]) == want_shape
        np.testing.assert_array_equal(np.asarray(r["data"], np.float32), want.ravel())


def test_scaled_values_and_mask_in_range(spark, data_root):
    for name in ("sf0.01", "odd"):
        folder = os.path.join(data_root, name)
        if not os.path.isdir(folder):
            continue
        df = scans.preprocess_scans(spark, folder)
        cols = ["dbz", "vel", "kdp", "rhohv", "zdr", "width"]
        outside = df.select(*[F.coalesce(F.exists(c, lambda x: x.isNull() | F.isnan(x) | (x < 0) | (x > 1)),
                                         F.lit(False)).alias(c) for c in cols],
                            F.coalesce(F.exists("mask", lambda x: ~x.isin(0.0, 1.0)), F.lit(False)).alias("mask"))
        row = outside.agg(*[F.max(F.col(c).cast("int")).alias(c) for c in cols + ["mask"]]).collect()[0]
        assert all(v in (0, None) for v in row.asDict().values()), (name, row)


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    a = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(np.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * np.arcsin(np.minimum(1.0, np.sqrt(a)))


def test_cell_grid_radius_join_equals_all_pairs(spark, sf001):
    latest = pr.latest_per_station(pr.valid_predictions(read_table(spark, sf001, "scan_predictions")))
    locs = al.watched_locations(read_table(spark, sf001, "watch_locations"))
    dets = al.detections(latest)
    got = al.pairs_within(locs, dets).select("location_id", "day", "sensor", "distance_km").toPandas()
    lp, dp = locs.toPandas(), dets.toPandas()
    allp = lp.merge(dp, how="cross")
    dist = np.rint(_haversine(allp["loc_lat"], allp["loc_lon"], allp["latitude"], allp["longitude"]) * 10) / 10
    want = allp.assign(distance_km=dist)[dist <= allp["radius_km"]][["location_id", "day", "sensor", "distance_km"]]
    key = ["location_id", "day", "sensor"]
    a = got.sort_values(key).reset_index(drop=True)
    b = want.sort_values(key).reset_index(drop=True)
    assert len(a) == len(b) > 0
    pd.testing.assert_frame_equal(a[key], b[key], check_dtype=False)
    np.testing.assert_allclose(a["distance_km"], b["distance_km"], atol=1e-9)


def test_bucketed_rank_equals_plain_sort(spark):
    rng = np.random.default_rng(7)
    rows = [(int(g), f"k{i:05d}", int(rng.integers(-2**62, 2**62))) for i, g in enumerate(rng.integers(0, 3, 3000))]
    # A hot group: half of all rows share group 0.
    rows += [(0, f"h{i:05d}", int(rng.integers(-2**62, 2**62))) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, key string, h long")
    got = ranking.rank_within(df, ["g"], "h", "key", n_buckets=16).toPandas()
    p = pd.DataFrame(rows, columns=["g", "key", "h"])
    p["bucket"] = p["h"] % 16
    p = p.sort_values(["g", "bucket", "h", "key"])
    p["want"] = p.groupby("g").cumcount()
    m = got.merge(p, on=["g", "key", "h"])
    assert len(m) == len(rows)
    assert (m["_rank"] == m["want"]).all()


def test_bucketed_running_sums_equal_one_window(spark):
    rng = np.random.default_rng(11)
    rows = []
    for run in ("a", "b"):
        scores = np.unique(np.round(rng.random(500), 4))
        for s in scores:
            rows.append((run, float(s), int(rng.integers(0, 3)), int(rng.integers(0, 3))))
    df = spark.createDataFrame(rows, "run string, score double, pos long, neg long")
    dealt = ranking.in_score_order(df, ["run"], "score")
    got = ranking.descending_running_sums(dealt, ["run"], "score", ["pos", "neg"]).toPandas()
    p = pd.DataFrame(rows, columns=["run", "score", "pos", "neg"]).sort_values(["run", "score"], ascending=[True, False])
    p["want_pos"] = p.groupby("run")["pos"].cumsum()
    p["want_neg"] = p.groupby("run")["neg"].cumsum()
    m = got.merge(p, on=["run", "score"])
    assert len(m) == len(rows)
    assert (m["cum_pos"] == m["want_pos"]).all() and (m["cum_neg"] == m["want_neg"]).all()


def test_scores_crowded_near_zero_fill_many_buckets(spark):
    df = spark.range(20_000).select(F.lit("r").alias("run"), (F.col("id") / 1e9).alias("score"))
    sizes = [r["count"] for r in ranking.in_score_order(df, ["run"], "score").groupBy("_bucket").count().collect()]
    assert len(sizes) == int(spark.conf.get("spark.sql.shuffle.partitions")) and max(sizes) < 2 * 20_000 / len(sizes)


def test_focal_gradient_matches_finite_differences(spark):
    zs = [-6.0, -2.5, -0.3, 0.0, 0.4, 1.7, 5.0]
    rows = [(z, y, w) for z in zs for y in (0, 1) for w in (1.0, 3.5)]
    eps = 1e-5
    df = spark.createDataFrame(rows, "z double, y int, w double")
    out = df.select("z", "y", "w", focal_loss("z", "y", "w").alias("loss"),
                    focal_loss(F.col("z") + eps, "y", "w").alias("up"),
                    focal_loss(F.col("z") - eps, "y", "w").alias("down")).collect()
    for r in out:
        numeric = (r["up"] - r["down"]) / (2 * eps)
        loss, slope = focal_terms(np.array([r["z"]]), np.array([r["y"]]), r["w"])
        assert math.isclose(loss[0], r["loss"], rel_tol=1e-9), r
        assert math.isclose(slope[0], numeric, rel_tol=1e-5, abs_tol=1e-8), r
