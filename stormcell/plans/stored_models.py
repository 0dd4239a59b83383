"""Jobs that score scans with the models stored beside their training runs, and carry the scores on to alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcell.functions.names import scan_timestamp
from stormcell.functions.scoring import sigmoid
from stormcell.operators import alerts as al
from stormcell.operators import forecast as fc
from stormcell.operators import predictions as pr
from stormcell.operators import registry as rg
from stormcell.operators import scans as sc
from stormcell.operators import serving as sv
from stormcell.operators import tensors as tn
from stormcell.session import shared_dir
from stormcell.sources import sinks
from stormcell.sources.stored import stored
from stormcell.sources.tables import read_table

# The time given to records of scans whose name holds none.
DEFAULT_TIME = "2021-09-01 00:00:00"


def usable_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registered version whose run stored a whole model, with its weights."""
    return sv.usable_models(read_table(spark, tables_dir, "model_versions"), read_table(spark, tables_dir, "run_models"))


def channel_features(raw: DataFrame) -> DataFrame:
    """The features that stored models are linear in, per usable scan."""
    return tn.scan_channel_features(tn.scan_tensors(sc.preprocess_scans(raw)))


def run_stored_model_scores(spark: SparkSession, tables_dir: str, store: str) -> dict:
    """Append to ``store`` the probability of every usable scan under every registered version that it lacks.

    Only scans with a missing version are preprocessed again, unless these are
    too many to pick them out without a shuffle of all arrays.  Returns how many
    rows were reused and new, and the versions without a usable model.
    """
    raw, models = read_table(spark, tables_dir, "radar_scans"), usable_models(spark, tables_dir)
    unusable = read_table(spark, tables_dir, "model_versions").join(models, "version_id", "left_anti").select("version_id")
    # The registry is a short list: a scan carries its missing versions as one array.
    wanted = sc.good_scans(raw).select("filename").distinct().withColumn("missing", models.agg(F.collect_list("version_id")).scalar())
    old = sinks.read_if_exists(spark, store)
    if old is not None:
        held = old.groupBy("filename").agg(F.collect_set("version_id").alias("_held"))
        lacks = F.filter("missing", lambda v: ~F.array_contains(F.coalesce("_held", F.array().cast("array<bigint>")), v))
        wanted = wanted.join(held, "filename", "left").select("filename", lacks.alias("missing"))
    wanted = stored(wanted.filter(F.size("missing") > 0), "missing-scores")
    counts = {"reused": 0 if old is None else old.count(), "new": wanted.agg(F.coalesce(F.sum(F.size("missing")), F.lit(0))).first()[0],
              "unusable": sorted(r["version_id"] for r in unusable.collect())}
    if counts["new"] or old is None:
        if old is not None and wanted.count() <= sc.MAX_BROADCAST_COPIES:
            raw = raw.join(F.broadcast(wanted.select("filename")), "filename", "left_semi")
        # Stored, so that only the features and never the arrays they come from are shuffled and sorted.
        features = stored(channel_features(raw), "channel-features")
        sinks.append(features.join(wanted, "filename").withColumn("version_id", F.explode("missing")).join(F.broadcast(models), "version_id")
                     .select("version_id", "filename", "run_id", sigmoid(sv.linear_logit()).alias("probability")), store)
    return counts


def score_stored_models(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Every usable scan scored with each registered version's own weights: the store after bringing it up to date.

    Without a ``store``, a new one is filled under the shared checkpoint folder.
    """
    store = store or f"{shared_dir(spark, 'model-scores')}/scores"
    run_stored_model_scores(spark, tables_dir, store)
    return spark.read.parquet(store)


def run_scans_to_alerts(spark: SparkSession, tables_dir: str, out_dir: str, version_id: int | None = None,
                        now: str = DEFAULT_TIME) -> tuple[DataFrame, dict]:
    """From raw scans to the alerts of watched locations, with one registered version's stored model.

    By default the greatest usable ``version_id`` scores; a version without a
    usable model fails and is never replaced by another.  Writes quarantined
    files and the prediction table under ``out_dir``; returns the alerts and
    counts of quarantined, written and dropped scans.
    """
    models = usable_models(spark, tables_dir)
    asked = models if version_id is None else models.filter(F.col("version_id") == version_id)
    model = asked.orderBy(F.desc("version_id")).first()
    if model is None:
        raise LookupError(f"no usable stored model for version {'any' if version_id is None else version_id}; refusing to score")
    raw, sites = read_table(spark, tables_dir, "radar_scans"), read_table(spark, tables_dir, "radar_sites")
    bad = stored(sc.quarantined_scans(raw), "quarantined-scans")
    sinks.append(bad, f"{out_dir}/quarantine")
    scores = stored(channel_features(raw).select(
        F.lit(model["run_id"]).alias("run_id"), "filename", F.lit(now).cast("timestamp").alias("scored_at"),
        F.lit(model["bias"]).alias("bias"), F.array(*map(F.lit, model["weights"])).alias("weights"), "features")
        .select("run_id", "filename", "scored_at", sv.linear_logit().alias("logit")), "scan-scores")
    records = stored(fc.batch_predictions(scores, sites, model["run_id"], now), "predictions")
    counts = {"version_id": model["version_id"], "quarantined": bad.count(),
              "written": sinks.replace_unless_empty(records, f"{out_dir}/predictions"),
              "dropped": {r["reason"]: r["rows"] for r in fc.batch_prediction_drops(scores, sites, model["run_id"]).collect()}}
    latest = stored(pr.latest_per_station(pr.valid_predictions(records)), "latest-states")
    return al.proximity_alerts(latest, read_table(spark, tables_dir, "watch_locations")), counts


def scans_to_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of every watched location straight from the raw scans, scored by the newest usable version."""
    return run_scans_to_alerts(spark, tables_dir, shared_dir(spark, "scans-to-alerts"))[0]


def in_production(scans: DataFrame, log: DataFrame) -> DataFrame:
    """Add the ``version_id`` and ``run_id`` in production at each row's ``scan_ts``; NULL when none was.

    Of several versions in production the one promoted last counts.  The
    periods in production, one per registry row with that stage, are few and
    go to every scan task as one list.
    """
    period = F.struct("stage_since", "version_id", "run_id", "recorded_at", "valid_to")
    periods = rg.registry_history(log).filter(F.col("stage") == rg.PRODUCTION).agg(F.collect_list(period)).scalar()
    holds = lambda p: (p["recorded_at"] <= F.col("scan_ts")) & (p["valid_to"].isNull() | (p["valid_to"] > F.col("scan_ts")))
    return scans.withColumn("_periods", periods).withColumn("_p", F.array_max(F.filter("_periods", holds))) \
        .withColumns({"version_id": F.col("_p.version_id"), "run_id": F.col("_p.run_id")}).drop("_periods", "_p")


def production_forecast_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scan scored with the stored weights of the version that was in production when it was taken.

    ``probability`` is NULL when no version was in production or its model
    cannot be used; no other version stands in.
    """
    log = read_table(spark, tables_dir, "registry_log")
    scans = channel_features(read_table(spark, tables_dir, "radar_scans")) \
        .withColumn("scan_ts", scan_timestamp("filename")).filter("scan_ts IS NOT NULL")
    models = sv.usable_models(log, read_table(spark, tables_dir, "run_models")).select("run_id", "bias", "weights").dropDuplicates(["run_id"])
    return in_production(scans, log).join(models, "run_id", "left").select(
        "filename", "scan_ts", "version_id", "run_id", F.when(F.col("weights").isNotNull(), sigmoid(sv.linear_logit())).alias("probability"))


def unscored_by_reason(history: DataFrame) -> DataFrame:
    """How many scans of a production forecast have no probability, by reason."""
    reason = F.when(F.col("version_id").isNull(), "no_version").otherwise("no_usable_model")
    return history.filter("probability IS NULL").groupBy(reason.alias("reason")).agg(F.count("*").alias("scans"))
