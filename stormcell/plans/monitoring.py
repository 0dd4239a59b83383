"""Jobs that watch how models would have done, and whether their inputs still look the same."""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcell.functions.names import scan_date
from stormcell.functions.scoring import sigmoid
from stormcell.operators import drift as dr
from stormcell.operators import labels as lb
from stormcell.operators import metrics as mt
from stormcell.operators import registry as rg
from stormcell.operators import serving as sv
from stormcell.operators.backtest import BacktestConfig, fit_months
from stormcell.plans.stored_models import channel_features
from stormcell.session import shared_dir
from stormcell.sources.commits import Commit
from stormcell.sources.stored import stored
from stormcell.sources.tables import read_table


def run_input_drift(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    """Feature drift of every model's latest version, and the names whose run saved no split."""
    splits = read_table(spark, tables_dir, "run_splits")
    latest = stored(rg.latest_versions(read_table(spark, tables_dir, "model_versions"))
                    .select(F.col("lname").alias("name"), "version_id", "run_id"), "latest-versions")
    known = latest.join(splits.select("run_id"), "run_id", "left_semi")
    unknown = sorted(r["name"] for r in latest.join(known, "version_id", "left_anti").collect())
    # Stored, since exploding computed features moves a filter on them down to the raw scans, which repeats their whole computation.
    features = stored(channel_features(read_table(spark, tables_dir, "radar_scans")), "channel-features")
    return dr.input_drift(features, known, splits), unknown


def input_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each feature of new scans has moved from the scans that every current model learned from."""
    return run_input_drift(spark, tables_dir)[0]


def monthly_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(filename, month, label, features)`` of every usable scan whose name holds a date."""
    features = channel_features(read_table(spark, tables_dir, "radar_scans")).withColumn("month", F.trunc(scan_date("filename"), "month"))
    return lb.label_files(features.filter("month IS NOT NULL"), read_table(spark, tables_dir, "scan_catalog")) \
        .select("filename", "month", "label", "features")


def run_backtest(samples: DataFrame, runs_dir: str, config: BacktestConfig = BacktestConfig()) -> tuple[DataFrame, list[datetime.date]]:
    """Score each month's samples with a model that learned from earlier months only.

    One run per scored month, with its parameters and ranking metrics, is
    published under ``runs_dir``.  Returns the scores and the months that could
    not be scored because a class was missing before them.
    """
    spark, now = samples.sparkSession, datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    samples = stored(samples, "backtest-samples")
    models, unscored = fit_months(samples, config)
    fitted = spark.createDataFrame(
        [(uuid.uuid4().hex, m.month, now, m.learned, m.weights, m.bias,
          {"passes": str(config.passes), "ridge": str(config.ridge), "positive_weight": str(m.positive_weight)}) for m in models],
        "run_id string, month date, start_time timestamp, learned_scans long, weights array<double>, bias double, params map<string,string>")
    # One model per month: small enough for every task.
    scores = stored(samples.join(F.broadcast(fitted), "month")
                    .select("run_id", "filename", "month", "label", sigmoid(sv.linear_logit()).alias("probability")), "backtest-scores")
    metrics = mt.ranking_metrics(mt.score_points(scores.withColumn("usable", F.lit(True))))
    commit = Commit(spark, runs_dir)
    commit.add(fitted.join(metrics, "run_id", "left"), "runs")
    commit.publish()
    return scores.select("filename", "month", "label", "probability"), unscored


def walk_forward_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every month's scans as a model retrained at its start would have scored them.

    The runs are logged in a new folder under the shared checkpoint folder.
    """
    return run_backtest(monthly_samples(spark, tables_dir), shared_dir(spark, "backtest"))[0]
