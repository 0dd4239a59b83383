"""The monthly model review against plain Python, its repeat, and a review that stops midway."""

import datetime

import pytest

from stormcell.plans import review, stored_models
from stormcell.sources.commits import Commit, read_committed


def average_precision(pairs):
    """Mean precision at each positive, equal probabilities taken together."""
    positives, found, seen, total = sum(label for _, label in pairs), 0, 0, 0.0
    if positives in (0, len(pairs)):
        return None
    for p in sorted({p for p, _ in pairs}, reverse=True):
        hits = sum(label for q, label in pairs if q == p)
        found, seen = found + hits, seen + sum(q == p for q, _ in pairs)
        total += hits / positives * found / seen
    return total


def test_review_tests_promotes_once_and_repeats_without_change(spark, sf001, scratch):
    rows = {r["name"]: r for r in review.run_model_review(spark, sf001, scratch)[0].collect()}
    read = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    tornadoes = {r["filename"].split("/")[-1] for r in read("scan_catalog").filter("category = 'TOR'").collect()}
    held = {(r["run_id"], r["filename"]) for r in read("run_splits").filter("split = 'test'").collect()}
    scores = {}
    for r in stored_models.score_stored_models(spark, sf001).collect():
        if (r["run_id"], r["filename"]) in held:
            scores.setdefault(r["version_id"], []).append((r["probability"], int(r["filename"].replace("processed_", "") in tornadoes)))
    assert rows and any(r["eval_ap"] is not None for r in rows.values())
    for r in rows.values():
        want = average_precision(scores.get(r["version_id"], []))
        assert r["eval_ap"] == (None if want is None else pytest.approx(want, abs=1e-9))
        assert r["version_id"] not in scores or r["scans"] == len(scores[r["version_id"]])
    best = min((r for r in rows.values() if r["eval_ap"] is not None), key=lambda r: (-r["eval_ap"], r["name"]))
    assert [n for n, r in rows.items() if r["promoted"]] == ([best["name"]] if best["eval_ap"] > best["production_ap"] else [])
    again = review.run_model_review(spark, sf001, scratch)[0]
    assert again.filter("promoted").count() == 0
    assert read_committed(spark, scratch, "evaluations").count() == len(rows) * 2
    if best["eval_ap"] > best["production_ap"]:
        new = read_committed(spark, scratch, "versions").filter("stage = 'Production'").collect()
        assert [(r["source_version_id"], r["run_id"], r["eval_date"]) for r in new] == [(best["version_id"], best["run_id"], datetime.date(2021, 9, 1))]


def test_a_stopped_job_leaves_nothing_visible(spark, scratch):
    stopped, whole = Commit(spark, scratch), Commit(spark, scratch)
    stopped.add(spark.range(3), "a")
    assert read_committed(spark, scratch, "a") is None
    whole.add(spark.range(5), "a")
    whole.add(spark.range(2), "b")
    whole.publish()
    assert read_committed(spark, scratch, "a").count() == 5 and read_committed(spark, scratch, "b").count() == 2
