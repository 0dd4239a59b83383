"""Jobs that write their results: preprocessing, ingest records, prediction tables, run logs, registry.

Each takes the tables folder to read and the folders to write, and returns
small counts describing what it did.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcell.functions import names as nm
from stormcell.operators import forecast as fc
from stormcell.operators import metrics as mt
from stormcell.operators import registry as rg
from stormcell.operators import scans as sc
from stormcell.operators.content_tree import changed_days, content_tree
from stormcell.plans import evaluation
from stormcell.sources import sinks
from stormcell.sources.stored import stored
from stormcell.sources.tables import read_table


def _now() -> datetime.datetime:
    return datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None, microsecond=0)


def run_preprocess(spark: SparkSession, tables_dir: str, scans_out: str, quarantine_out: str) -> dict:
    """Write preprocessed scans by year and scan date, and the quarantined files with reasons.

    A rerun replaces only the partitions it writes; bad files never stop the
    job.  Returns how many files this run quarantined.
    """
    raw = read_table(spark, tables_dir, "radar_scans")
    bad = stored(sc.quarantined_scans(raw).withColumn("checked_at", F.lit(_now())), "quarantined-scans")
    sinks.append(bad, quarantine_out)
    sinks.write_scans(sc.preprocess_scans(raw), scans_out)
    return {"quarantined": bad.count()}


def run_ingest_record(spark: SparkSession, tables_dir: str, log_path: str, run_id: str | None = None) -> int:
    """Record per-year inventory figures as an ingest run; years whose fingerprint is recorded are skipped."""
    inv = sc.ingest_scan_inventory(read_table(spark, tables_dir, "radar_scans"))
    rid = run_id or f"ingest_{_now():%Y%m%d_%H%M%S}"
    rows = inv.withColumn("run_id", F.lit(rid)).withColumn("recorded_at", F.lit(_now()))
    return sinks.append_new_keys(rows, log_path, ["fingerprint"])


def run_content_tree(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Store the content tree of the scans as a new version; returns the days that changed since the last one."""
    old = sinks.read_current(spark, out_path)
    sinks.replace_unless_empty(content_tree(read_table(spark, tables_dir, "radar_scans")), out_path)
    new = sinks.read_current(spark, out_path)
    return changed_days(old, new)


def run_batch_predictions(spark: SparkSession, tables_dir: str, out_path: str, run_id: str | None = None,
                          now=None) -> dict:
    """Make one run's records the current prediction table; an empty result keeps the current one."""
    scores = read_table(spark, tables_dir, "model_scores")
    sites = read_table(spark, tables_dir, "radar_sites")
    rid = fc.latest_scored_run(scores) if run_id is None else F.lit(run_id)
    written = sinks.replace_unless_empty(fc.batch_predictions(scores, sites, rid, now), out_path)
    dropped = {r["reason"]: r["rows"] for r in fc.batch_prediction_drops(scores, sites, rid).collect()}
    return {"written": written, "dropped": dropped}


def _key_digests(records: DataFrame) -> DataFrame:
    """Per scan date: how many records there are, and an order-free digest of their keys."""
    return records.groupBy("scan_date").agg(F.count("*").alias("records"), F.bit_xor(F.xxhash64("run_id", "filename")).alias("keys"))


def run_incremental_scores(spark: SparkSession, tables_dir: str, store: str) -> dict:
    """Append the records of scored scans that ``store`` lacks; returns how many keys were reused and new.

    The store is partitioned by scan date and lists a digest of its keys per
    date.  Only dates whose digest differs from that of the scores are read.
    """
    scores, sites = read_table(spark, tables_dir, "model_scores"), read_table(spark, tables_dir, "radar_sites")
    records = fc.keyed_predictions(scores, sites).withColumn("scan_date", nm.scan_date("filename"))
    listed = f"{store}/_dates"  # hidden from readers of the store
    wanted = _key_digests(records)
    done = sinks.read_if_exists(spark, listed)
    if done is not None:
        same = [wanted[c].eqNullSafe(done[c]) for c in wanted.columns]
        wanted = wanted.join(done, same, "left_anti")
    dates = [r["scan_date"] for r in wanted.select("scan_date").collect()]  # at most one per calendar day
    total = records.count()
    if not dates:
        return {"reused": total, "new": 0}
    new = records.filter(sinks.on_dates(dates))
    if sinks.path_exists(spark, store):
        held = sinks.read_dates(spark, store, records.schema, dates).select("run_id", "filename")
        new = new.join(held, ["run_id", "filename"], "left_anti")
    new = stored(new, "new-predictions")
    count = new.count()
    sinks.append(new, store, "scan_date")
    sinks.append(_key_digests(sinks.read_dates(spark, store, records.schema, dates)), listed)
    return {"reused": total - count, "new": count}


def run_evaluation_log(spark: SparkSession, tables_dir: str, metrics_path: str) -> int:
    """Log every run's evaluation metrics as (run_id, step 0, key, value) rows, without repeating keys."""
    rows = mt.scored_rows(read_table(spark, tables_dir, "model_scores"), read_table(spark, tables_dir, "scan_catalog"))
    return _log_metrics(mt.evaluate_runs(rows), metrics_path)


def run_holdout_log(spark: SparkSession, tables_dir: str, metrics_path: str) -> dict:
    """Log every run's metrics on its saved hold-out; also returns the scored runs that saved none."""
    ev = stored(evaluation.holdout_evaluation(spark, tables_dir), "holdout-metrics")
    runs = read_table(spark, tables_dir, "model_scores").select("run_id").distinct()
    without = sorted(r["run_id"] for r in runs.join(ev, "run_id", "left_anti").collect())
    named = ev.withColumnsRenamed({c: f"holdout_{c}" for c in ev.columns if c not in ("run_id", "n_holdout")})
    return {"logged": _log_metrics(named, metrics_path), "without_holdout": without}


def _log_metrics(ev: DataFrame, metrics_path: str) -> int:
    keys = [c for c in ev.columns if c != "run_id"]
    long = ev.select("run_id", *[F.col(c).cast("double").alias(c) for c in keys]) \
        .unpivot(["run_id"], keys, "key", "value").filter(F.col("value").isNotNull()) \
        .withColumn("step", F.lit(0).cast("long")).select("run_id", "step", "key", "value")
    return sinks.append_new_keys(long, metrics_path, ["run_id", "step", "key"])


def run_metric_history(spark: SparkSession, tables_dir: str, metrics_path: str) -> int:
    """Append training history in long form; a rerun adds nothing already stored."""
    hist = rg.run_metric_log(rg.epoch_metrics(read_table(spark, tables_dir, "batch_log")),
                             read_table(spark, tables_dir, "training_runs"))
    return sinks.append_new_keys(hist, metrics_path, ["run_id", "step", "key"])


def registry_view(spark: SparkSession, tables_dir: str, registry_path: str) -> DataFrame:
    """The stored registry plus the rows appended under ``registry_path`` (if any)."""
    base = read_table(spark, tables_dir, "model_versions").withColumn("source_version_id", F.lit(None).cast("long"))
    extra = sinks.read_if_exists(spark, registry_path)
    return base if extra is None else base.unionByName(extra, allowMissingColumns=True)


def run_register_challengers(spark: SparkSession, tables_dir: str, registry_path: str) -> DataFrame:
    """Register every family's latest finished run that beats its champion; returns the decisions."""
    versions = registry_view(spark, tables_dir, registry_path)
    rows = mt.scored_rows(read_table(spark, tables_dir, "model_scores"), read_table(spark, tables_dir, "scan_catalog"))
    decisions = rg.register_challengers(read_table(spark, tables_dir, "training_runs"), rows, versions)
    # Stored, since appending changes the registry that the decision was made from.
    decisions = stored(decisions, "registrations")
    new = rg.new_versions(decisions, versions, _now()).withColumn("source_version_id", F.lit(None).cast("long"))
    new.write.mode("append").parquet(registry_path)
    return decisions


def run_reevaluate(spark: SparkSession, tables_dir: str, registry_path: str, eval_date: datetime.date) -> int:
    """Append each latest version's new AP and evaluation date; older rows stay."""
    versions = registry_view(spark, tables_dir, registry_path)
    rows = mt.scored_rows(read_table(spark, tables_dir, "model_scores"), read_table(spark, tables_dir, "scan_catalog"))
    ev = rg.reevaluate_versions(versions, rows, eval_date)
    current = versions.groupBy("version_id").agg(F.max(F.struct("created_at", "name", "stage")).alias("r")) \
        .select("version_id", "r.name", "r.stage")
    out = ev.select("version_id", "version", "run_id", "eval_ap", "eval_date").join(current, "version_id") \
        .select("version_id", "name", "version", "run_id", F.lit(_now()).alias("created_at"), "eval_ap",
                "eval_date", "stage", F.lit(None).cast("long").alias("source_version_id")).persist()
    n = out.count()
    out.write.mode("append").parquet(registry_path)
    out.unpersist()
    return n


def run_promotion(spark: SparkSession, tables_dir: str, registry_path: str, day: datetime.date) -> DataFrame:
    """Promote the day's best version if it beats production: append the new production
    version (with its source version and run) and archive rows for the old production versions."""
    versions = registry_view(spark, tables_dir, registry_path)
    decision = stored(rg.promote_champion(versions, day), "promotion")
    rg.apply_promotion(decision, versions, _now()).write.mode("append").parquet(registry_path)
    return decision


def run_split(spark: SparkSession, tables_dir: str, out_path: str, seed: int | None = None) -> int:
    """Store every usable scan's label and split membership so later evaluations use the same hold-out.

    The split is written as a new version of the table at ``out_path``
    (``sinks.read_current`` reads it back); an empty split keeps the current one.
    """
    split = evaluation.label_and_split(spark, tables_dir) if seed is None \
        else evaluation.label_and_split(spark, tables_dir, seed)
    return sinks.replace_unless_empty(split, out_path)
