"""Input drift against a plain search over all values, and monthly models that never learn from their future."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from stormcell.plans import monitoring
from stormcell.plans.stored_models import channel_features
from stormcell.sources.commits import read_committed


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_drift_is_the_largest_gap_between_shares(spark, request, tables):
    folder = request.getfixturevalue(tables)
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    features = {r["filename"]: r["features"] for r in channel_features(read("radar_scans")).collect()}
    latest, splits = {}, {}
    for v in read("model_versions").collect():
        name = v["name"].lower()
        latest[name] = max(latest.get(name, (-1,)), (v["version"], v["version_id"], v["run_id"]))
    for r in read("run_splits").collect():
        splits.setdefault(r["run_id"], {})[r["filename"]] = r["split"]
    want = {}
    for name, (_, version_id, run_id) in latest.items():
        if run_id not in splits:
            continue
        old = [x for f, x in features.items() if splits[run_id].get(f) == "train"]
        new = [x for f, x in features.items() if f not in splits[run_id]]
        for i in range(14):
            a, b = np.array([x[i] for x in old]), np.array([x[i] for x in new])
            gap = max(abs((a <= v).mean() - (b <= v).mean()) for v in [*a, *b]) if old and new else None
            channel = ["dbz", "vel", "kdp", "rhohv", "zdr", "width", "mask"][i % 7]
            want[name, channel, ["max", "mean"][i // 7]] = (version_id, run_id, len(old), len(new), gap)
    found, unknown = monitoring.run_input_drift(spark, folder)
    got = {(r["name"], r["channel"], r["statistic"]): tuple(r)[3:] for r in found.collect()}
    assert got.keys() == want.keys() and found.count() == len(want)
    for key, values in want.items():
        assert got[key][:4] == values[:4]
        assert got[key][4] == (None if values[4] is None else pytest.approx(values[4], abs=1e-12))
    assert unknown == sorted(n for n, v in latest.items() if v[2] not in splits)


def test_drift_reads_finished_features(spark, sf001, monkeypatch):
    given = []
    monkeypatch.setattr(monitoring.dr, "input_drift", lambda features, *_: given.append(features))
    monitoring.run_input_drift(spark, sf001)
    plan = given[0].select(F.posexplode("features"))._jdf.queryExecution().optimizedPlan().toString()
    assert "features" in plan and "dbz" not in plan


def auc(pairs):
    wins = [(p > q) + (p == q) / 2 for p, y in pairs if y == 1 for q, x in pairs if x == 0]
    return sum(wins) / len(wins)


def test_months_are_scored_from_their_past_alone(spark, data_root, scratch):
    samples = monitoring.monthly_samples(spark, f"{data_root}/sf0.1").cache()
    scores, unscored = monitoring.run_backtest(samples, scratch)
    rows, counts, by_month = scores.collect(), {}, {}
    for r in samples.select("month", "label").collect():
        counts.setdefault(r["month"], [0, 0])[r["label"]] += 1
    for r in rows:
        assert 0 <= r["probability"] <= 1
        by_month.setdefault(r["month"], []).append((r["probability"], r["label"]))
    runs = {r["month"]: r for r in read_committed(spark, scratch, "runs").collect()}
    assert runs.keys() == by_month.keys() and sorted([*runs, *unscored]) == sorted(counts)
    judged = 0
    for month, pairs in by_month.items():
        past = np.sum([c for m, c in counts.items() if m < month], axis=0)
        assert len(pairs) == sum(counts[month]) and min(past) > 0 and runs[month]["learned_scans"] == sum(past)
        if min(counts[month]) > 0:
            assert runs[month]["roc_auc"] == pytest.approx(auc(pairs), abs=1e-9)
        if min(*past, *counts[month]) >= 10:
            judged += 1
            assert auc(pairs) >= 0.75, month
    assert judged
    cut = sorted(by_month)[len(by_month) // 2]
    earlier = {r["filename"]: r["probability"] for r in monitoring.run_backtest(samples.filter(samples.month < cut), scratch)[0].collect()}
    assert earlier == pytest.approx({r["filename"]: r["probability"] for r in rows if r["month"] < cut}, abs=1e-6)


def test_months_without_a_past_are_reported(spark, scratch):
    day = datetime.date(2021, 1, 1)
    rows = [("a", day, 1, [0.5] * 14), ("b", day.replace(month=2), 1, [0.1] * 14)]
    samples = spark.createDataFrame(rows, "filename string, month date, label int, features array<double>")
    scores, unscored = monitoring.run_backtest(samples, scratch)
    assert scores.count() == 0 and unscored == [day, day.replace(month=2)]
    assert monitoring.run_backtest(samples.limit(0), scratch)[1] == []
