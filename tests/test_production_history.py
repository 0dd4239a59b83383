"""Scans scored with the version in production at their time, against a plain search of the registry log."""

import pytest

from stormcell.plans import registry, stored_models


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_each_scan_has_the_version_of_its_time(spark, request, tables):
    folder = request.getfixturevalue(tables)
    periods = [r for r in registry.registry_history(spark, folder).collect() if r["stage"] == "Production"]
    scores = {(r["run_id"], r["filename"]): r["probability"] for r in stored_models.score_stored_models(spark, folder).collect()}
    history = stored_models.production_forecast_history(spark, folder)
    rows = history.collect()
    assert len({r["filename"] for r in rows}) == len(rows) > 0
    for r in rows:
        held = [p for p in periods if p["recorded_at"] <= r["scan_ts"] and (p["valid_to"] is None or p["valid_to"] > r["scan_ts"])]
        best = max(held, key=lambda p: (p["stage_since"], p["version_id"]), default=None)
        assert (r["version_id"], r["run_id"]) == ((best["version_id"], best["run_id"]) if best else (None, None))
        if (r["run_id"], r["filename"]) in scores:
            assert r["probability"] == pytest.approx(scores[r["run_id"], r["filename"]], abs=1e-12)
    unscored = {r["reason"]: r["scans"] for r in stored_models.unscored_by_reason(history).collect()}
    assert sum(unscored.values()) == sum(r["probability"] is None for r in rows)
    assert unscored.get("no_version", 0) == sum(r["version_id"] is None for r in rows)
