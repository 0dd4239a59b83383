"""Training job: fit a classifier on the training split and score the test split."""

from __future__ import annotations

import datetime
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcell.operators import labels as lb
from stormcell.operators import metrics as mt
from stormcell.operators import registry as rg
from stormcell.operators import scans as sc
from stormcell.operators import tensors as tn
from stormcell.operators.training import LogisticModel, TrainConfig, score, train_logistic
from stormcell.session import shared_dir
from stormcell.sources.sinks import read_if_exists
from stormcell.sources.stored import stored
from stormcell.sources.tables import read_table


def split_features(spark: SparkSession, tables_dir: str, seed: int = lb.DEFAULT_SEED) -> DataFrame:
    """(filename, label, split, features) for every usable labelled scan."""
    raw = read_table(spark, tables_dir, "radar_scans")
    split = lb.stratified_split(lb.label_scans(sc.good_scans(raw), read_table(spark, tables_dir, "scan_catalog")), seed)
    feats = tn.scan_channel_features(tn.scan_tensors(sc.preprocess_scans(raw)))
    return split.join(feats, "filename")


def fit(spark: SparkSession, tables_dir: str, config: TrainConfig | None = None) -> tuple[LogisticModel, DataFrame]:
    """Fit on train (validating on val every epoch) and return the model and the scored test rows."""
    rows = stored(split_features(spark, tables_dir), "split-features")
    model = train_logistic(rows.filter(F.col("split").isin("train", "val")), config)
    test = score(rows.filter(F.col("split") == "test"), model).select("filename", "label", "probability")
    return model, test


def run_training(spark: SparkSession, tables_dir: str, runs_dir: str, family: str = "2dcnn",
                 config: TrainConfig | None = None, run_id: str | None = None) -> tuple[str, DataFrame]:
    """Train, log the run and store its model under ``runs_dir``; returns the run's id and the scored test rows."""
    started = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    model, test = fit(spark, tables_dir, config)
    return log_training_run(spark, model, family, config or TrainConfig(), runs_dir, started, run_id), test


def train_classifier(spark: SparkSession, tables_dir: str, runs_dir: str | None = None) -> DataFrame:
    """Test-split probabilities of a classifier trained with the weighted focal loss.

    The run and its model are stored under ``runs_dir``, by default a new folder under the shared checkpoint folder.
    """
    return run_training(spark, tables_dir, runs_dir or shared_dir(spark, "training-runs"))[1]


def run_retraining(spark: SparkSession, tables_dir: str, runs_dir: str, registry_path: str,
                   config: TrainConfig | None = None) -> DataFrame:
    """Retrain every model family on one shared split and register the runs that beat their family's champion.

    Each run is logged with its parameters, metrics and model, and the split
    it saw is stored by file name.  The metrics come from the model read back
    from the store, over the test split.  A new registry row is appended for
    each run whose average precision is above the champion's.
    """
    config, now = config or TrainConfig(), datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    versions = read_table(spark, tables_dir, "model_versions")
    rows = stored(split_features(spark, tables_dir), "split-features")
    test, scored, runs = rows.filter(F.col("split") == "test"), None, []
    learned, settings = rows.filter(F.col("split").isin("train", "val")), [replace(config, seed=config.seed + k) for k in range(len(rg.FAMILIES))]
    with ThreadPoolExecutor(len(settings)) as pool:  # the families' small jobs share the cluster
        models = list(pool.map(lambda own: train_logistic(learned, own), settings))
    for family, own, model in zip(rg.FAMILIES, settings, models):
        run_id = log_training_run(spark, model, family, own, runs_dir)
        rows.select(F.lit(run_id).alias("run_id"), "filename", "split").write.mode("append").parquet(f"{runs_dir}/splits")
        part = score(test, stored_model(spark, runs_dir, run_id)) \
            .select(F.lit(run_id).alias("run_id"), "label", "probability", F.lit(True).alias("usable"))
        scored = part if scored is None else scored.unionByName(part)
        runs.append((family, run_id, model.history[-1]["epoch"]))
    champions = rg.latest_versions(versions).select("lname", F.col("eval_ap").alias("champion_ap"))
    out = spark.createDataFrame(runs, "family string, run_id string, epochs int") \
        .withColumn("test_scans", F.lit(test.count()).cast("long")) \
        .join(mt.ranking_metrics(mt.score_points(scored)), "run_id", "left") \
        .withColumn("lname", F.concat(F.lit(rg.MODEL_PREFIX), "family")).join(champions, "lname", "left") \
        .withColumn("champion_ap", F.coalesce("champion_ap", F.lit(0.0))) \
        .select("family", "run_id", "epochs", "test_scans", "roc_auc", "average_precision", "champion_ap",
                F.coalesce(F.col("average_precision") > F.col("champion_ap"), F.lit(False)).alias("registered"))
    out = stored(out, "retrained")
    rg.new_versions(out.withColumnRenamed("average_precision", "ap"), versions, now).write.mode("append").parquet(registry_path)
    return out


def retrain_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every model family retrained, tested with its stored model, and whether it was registered.

    Runs, models and registry rows go to a new folder under the shared checkpoint folder.
    """
    out = shared_dir(spark, "retraining")
    return run_retraining(spark, tables_dir, f"{out}/runs", f"{out}/registry")


def stored_model(spark: SparkSession, runs_dir: str, run_id: str) -> LogisticModel:
    """The model that a training run stored; fails clearly when there is none."""
    models = read_if_exists(spark, f"{runs_dir}/models")
    row = models.filter(F.col("run_id") == F.lit(run_id)).first() if models is not None else None
    if row is None:
        raise LookupError(f"training run {run_id!r} has no stored model; refusing to score")
    return LogisticModel.from_json(row["model"])


def log_training_run(spark: SparkSession, model: LogisticModel, family: str, config: TrainConfig,
                     runs_dir: str, started: datetime.datetime | None = None, run_id: str | None = None) -> str:
    """Append the run (parameters), its per-epoch metrics and the fitted model under ``runs_dir``."""
    run_id = run_id or uuid.uuid4().hex
    started = started or datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    params = {"model": family, "lr": str(config.learning_rate), "epochs": str(config.epochs),
              "batch_size": str(config.batch_size), "clip_sd": str(config.clip_sd), "seed": str(config.seed)}
    run = spark.createDataFrame(
        [(run_id, f"{family}_training_{started:%Y%m%d}", f"{family}_run", started, "FINISHED", params)],
        "run_id string, experiment string, run_name string, start_time timestamp, status string, "
        "params map<string,string>")
    run.write.mode("append").parquet(f"{runs_dir}/runs")
    metrics = [(run_id, h["epoch"], k, float(h[k])) for h in model.history
               for k in ("train_loss", "train_acc", "val_loss", "val_acc") if h[k] is not None]
    spark.createDataFrame(metrics, "run_id string, step long, key string, value double") \
        .write.mode("append").parquet(f"{runs_dir}/run_metrics")
    spark.createDataFrame([(run_id, model.to_json())], "run_id string, model string") \
        .write.mode("append").parquet(f"{runs_dir}/models")
    return run_id
