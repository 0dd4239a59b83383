"""The monthly review of registered models: test them on their saved hold-outs and promote the winner."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcell.functions.scoring import sigmoid
from stormcell.operators import labels as lb
from stormcell.operators import metrics as mt
from stormcell.operators import registry as rg
from stormcell.operators import serving as sv
from stormcell.plans.stored_models import channel_features
from stormcell.session import shared_dir
from stormcell.sources.commits import Commit, read_committed
from stormcell.sources.stored import stored
from stormcell.sources.tables import read_table

REVIEW_DATE = datetime.date(2021, 9, 1)
# Precisions are rounded to this many places, so that the order of a sum never decides a promotion.
PLACES = 12


def reviewed_registry(spark: SparkSession, tables_dir: str, registry: str) -> DataFrame:
    """The stored registry and the version rows that reviews have published under ``registry``."""
    base = read_table(spark, tables_dir, "model_versions").withColumn("source_version_id", F.lit(None).cast("long"))
    added = read_committed(spark, registry, "versions")
    return base if added is None else base.unionByName(added)


def holdout_precision(spark: SparkSession, tables_dir: str, versions: DataFrame) -> DataFrame:
    """``(version_id, scans, eval_ap)``: each version's own weights on the scans its run held out.

    ``eval_ap`` is NULL for a version without a usable model or whose hold-out lacks a class.
    """
    raw, models = read_table(spark, tables_dir, "radar_scans"), sv.usable_models(versions, read_table(spark, tables_dir, "run_models"))
    held = read_table(spark, tables_dir, "run_splits").filter("split = 'test'").select("run_id", "filename").distinct() \
        .join(versions.select("version_id", "run_id"), "run_id").select("version_id", "filename")
    features = channel_features(raw.join(held.select("filename").distinct(), "filename", "left_semi"))
    rows = lb.label_files(held.join(features, "filename"), read_table(spark, tables_dir, "scan_catalog")) \
        .join(models.select("version_id", "bias", "weights"), "version_id", "left") \
        .select("version_id", "label", F.when(F.col("weights").isNotNull(), sigmoid(sv.linear_logit())).alias("probability"))
    rows = stored(rows, "hold-out-scores")
    scored = rows.select(F.col("version_id").cast("string").alias("run_id"), "label", "probability", F.col("probability").isNotNull().alias("usable"))
    precision = mt.ranking_metrics(mt.score_points(scored)) \
        .select(F.col("run_id").cast("long").alias("version_id"), F.round("average_precision", PLACES).alias("eval_ap"))
    return rows.groupBy("version_id").agg(F.count("*").alias("scans")).join(precision, "version_id", "left")


def run_model_review(spark: SparkSession, tables_dir: str, registry: str, day: datetime.date = REVIEW_DATE) -> tuple[DataFrame, list[str]]:
    """Test the latest version of every model and put the best into production if it beats what is there.

    Evaluations and version rows are published together under ``registry``.
    An evaluation never changes the precision a version was promoted with, so
    a repeated review promotes nothing.  Returns the review and the names that
    could not be tested.
    """
    versions = reviewed_registry(spark, tables_dir, registry)
    latest = stored(rg.latest_versions(versions).filter(F.col("lname").startswith(rg.MODEL_PREFIX))
                    .select(F.col("lname").alias("name"), "version_id", "version", "run_id"), "latest-versions")
    tested = stored(latest.join(holdout_precision(spark, tables_dir, latest), "version_id", "left"), "tested-versions")
    best = tested.filter("eval_ap IS NOT NULL").agg(F.min(F.struct((-F.col("eval_ap")).alias("ap"), "name"))["name"]).scalar()
    review = stored(tested.withColumn("production_ap", rg.production_ap(versions)).select(
        "name", "version_id", "version", "run_id", F.coalesce("scans", F.lit(0)).cast("long").alias("scans"), "eval_ap", "production_ap",
        F.coalesce((F.col("name") == best) & (F.col("eval_ap") > F.col("production_ap")), F.lit(False)).alias("promoted")), "model-review")
    now = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    changes = rg.apply_promotion(review, versions, now) \
        .withColumn("eval_date", F.when(F.col("source_version_id").isNotNull(), F.lit(day)).otherwise(F.col("eval_date")))
    commit = Commit(spark, registry)
    commit.add(review.select("version_id", "run_id", "scans", "eval_ap", F.lit(day).alias("eval_date")), "evaluations")
    commit.add(changes, "versions")
    commit.publish()
    return review, sorted(r["name"] for r in review.filter("eval_ap IS NULL").collect())


def monthly_model_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every model's latest version tested on its saved hold-out, and which one goes into production.

    The registry's new rows go to a new folder under the shared checkpoint folder.
    """
    return run_model_review(spark, tables_dir, shared_dir(spark, "model-review"))[0]
