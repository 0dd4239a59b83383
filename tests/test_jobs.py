"""Jobs that write: partition overwrite, quarantine, skip-if-recorded, replace-unless-empty, append-only logs."""

import datetime
import os

from pyspark.sql import functions as F

from stormcell.functions import names as nm
from stormcell.operators import forecast as fc
from stormcell.plans import jobs
from stormcell.sources import sinks


def test_preprocess_writes_partitions_and_quarantine(spark, sf001, scratch):
    out, bad = os.path.join(scratch, "scans"), os.path.join(scratch, "bad")
    first = jobs.run_preprocess(spark, sf001, out, bad)
    stored = spark.read.parquet(out)
    assert {"year", "scan_date"} <= set(stored.columns)
    n = stored.count()
    assert n == spark.read.parquet(os.path.join(sf001, "radar_scans.parquet")).filter(
        F.col("filename").endswith(".nc")).select("filename").distinct().count() - bad_names(spark, bad)
    again = jobs.run_preprocess(spark, sf001, out, bad)
    assert first == again and first["quarantined"] * 2 == spark.read.parquet(bad).count()
    # A plain read of the folder after a rerun has each scan once.
    assert spark.read.parquet(out).count() == spark.read.parquet(out).select("filename").distinct().count() == n
    assert spark.read.parquet(bad).filter(F.col("reason").isNull()).count() == 0


def bad_names(spark, bad):
    return spark.read.parquet(bad).select("filename").distinct().count()


def test_ingest_skips_recorded_years(spark, sf001, scratch):
    log = os.path.join(scratch, "ingest")
    first = jobs.run_ingest_record(spark, sf001, log, "run-1")
    assert first >= 1
    assert jobs.run_ingest_record(spark, sf001, log, "run-2") == 0


def test_prediction_table_replaced_unless_empty(spark, sf001, scratch):
    out = os.path.join(scratch, "preds")
    r = jobs.run_batch_predictions(spark, sf001, out)
    assert r["written"] > 0 and sinks.read_current(spark, out).count() == r["written"]
    empty = jobs.run_batch_predictions(spark, sf001, out, run_id="no-such-run")
    assert empty["written"] == 0 and sinks.read_current(spark, out).count() == r["written"]
    assert len(sinks.list_dirs(spark, out, "version=")) == 1


def test_metric_logs_do_not_repeat(spark, sf001, scratch):
    hist = os.path.join(scratch, "hist")
    n = jobs.run_metric_history(spark, sf001, hist)
    assert n > 0 and jobs.run_metric_history(spark, sf001, hist) == 0
    ev = os.path.join(scratch, "eval")
    assert jobs.run_evaluation_log(spark, sf001, ev) > 0
    assert jobs.run_evaluation_log(spark, sf001, ev) == 0


def test_registry_appends(spark, sf001, scratch):
    reg = os.path.join(scratch, "registry")
    decisions = jobs.run_register_challengers(spark, sf001, reg).collect()
    registered = sum(1 for d in decisions if d["registered"])
    assert (spark.read.parquet(reg).count() if sinks.path_exists(spark, reg) else 0) == registered
    day = datetime.date(2021, 9, 1)
    assert jobs.run_reevaluate(spark, sf001, reg, day) >= 1
    decision = jobs.run_promotion(spark, sf001, reg, day).collect()[0]
    view = jobs.registry_view(spark, sf001, reg)
    prod = view.filter(F.col("stage") == "Production").collect()
    if decision["promoted"]:
        assert any(r["source_version_id"] == decision["version_id"] for r in prod)


def test_incremental_scores_append_only_what_is_missing(spark, sf001, scratch):
    store = os.path.join(scratch, "records")
    all_rows = fc.keyed_predictions(spark.read.parquet(f"{sf001}/model_scores.parquet"), spark.read.parquet(f"{sf001}/radar_sites.parquet"))
    # A made-up stored value shows whether the row is computed again.
    early = all_rows.filter("hash(filename) % 2 = 0").withColumn("probability", F.lit(-1.0))
    early.withColumn("scan_date", nm.scan_date("filename")).write.partitionBy("scan_date").parquet(store)
    n, total = early.count(), all_rows.count()
    assert jobs.run_incremental_scores(spark, sf001, store) == {"reused": n, "new": total - n}
    assert jobs.run_incremental_scores(spark, sf001, store) == {"reused": total, "new": 0}
    assert spark.read.parquet(store).filter("probability = -1").count() == n
    assert jobs.run_incremental_scores(spark, sf001, os.path.join(scratch, "fresh")) == {"reused": 0, "new": total}


def test_incremental_scores_open_only_dates_that_changed(spark, sf001, scratch):
    tables, store = os.path.join(scratch, "tables"), os.path.join(scratch, "records")
    scores = spark.read.parquet(f"{sf001}/model_scores.parquet")
    day = nm.scan_date("filename")
    newest = scores.agg(F.max(day)).first()[0]
    spark.read.parquet(f"{sf001}/radar_sites.parquet").write.parquet(f"{tables}/radar_sites.parquet")
    scores.filter(day != F.lit(newest)).write.parquet(f"{tables}/model_scores.parquet")
    before = jobs.run_incremental_scores(spark, tables, store)["new"]
    # Files of older dates that cannot be read show whether they are opened.
    for folder in os.listdir(store):
        if folder.startswith("scan_date="):
            with open(os.path.join(store, folder, "unreadable.parquet"), "w") as file:
                file.write("not a Parquet file")
    scores.filter(day == F.lit(newest)).write.mode("append").parquet(f"{tables}/model_scores.parquet")
    counts = jobs.run_incremental_scores(spark, tables, store)
    assert counts["reused"] == before and counts["new"] > 0
    assert jobs.run_incremental_scores(spark, tables, store) == {"reused": before + counts["new"], "new": 0}


def test_decisions_are_those_that_were_carried_out(spark, sf001, scratch):
    reg, day = os.path.join(scratch, "registry"), datetime.date(2021, 9, 1)
    jobs.run_reevaluate(spark, sf001, reg, day)  # the registry folder exists from here on
    registered = [jobs.run_register_challengers(spark, sf001, reg).filter("registered").count() for _ in range(2)]
    appended = jobs.registry_view(spark, sf001, reg).count() - spark.read.parquet(f"{sf001}/model_versions.parquet").count()
    assert registered[0] > 0 and registered[1] == 0
    assert appended == registered[0] + jobs.rg.reevaluate_versions(spark.read.parquet(f"{sf001}/model_versions.parquet"), jobs.mt.scored_rows(
        spark.read.parquet(f"{sf001}/model_scores.parquet"), spark.read.parquet(f"{sf001}/scan_catalog.parquet")), day).count()
    assert [jobs.run_promotion(spark, sf001, reg, day).first()["promoted"] for _ in range(2)] == [True, False]
