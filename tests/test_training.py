"""Training from zero weights, its stored run and model, and scoring with a version's own weights."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from stormcell.operators import metrics
from stormcell.operators.training import N_FEATURES, LogisticModel, TrainConfig, train_logistic
from stormcell.plans import serving, training


def auc(scored):
    rows = scored.select(F.lit("run").alias("run_id"), "label", "probability", F.lit(True).alias("usable"))
    return metrics.ranking_metrics(metrics.score_points(rows)).first().roc_auc


def test_loss_falls_and_the_run_is_stored(spark, sf001, scratch):
    run, test = training.run_training(spark, sf001, scratch)
    assert auc(test) >= 0.75 and test.count() == test.select("filename").distinct().count()
    losses = [r.value for r in spark.read.parquet(f"{scratch}/run_metrics").filter("key = 'train_loss'").orderBy("step").collect()]
    assert len(losses) == TrainConfig().epochs + 1 and all(b < a for a, b in zip(losses, losses[1:]))
    assert spark.read.parquet(f"{scratch}/runs").first().run_id == run
    model = training.stored_model(spark, scratch, run)
    assert len(model.weights) == N_FEATURES and any(model.weights)


def test_every_family_is_retrained_and_better_runs_registered(spark, sf001, scratch):
    out = training.run_retraining(spark, sf001, f"{scratch}/runs", f"{scratch}/registry").collect()
    assert sorted(r.family for r in out) == ["2dcnn", "3dcnn", "resnet3d", "spatialcnn"] and len({r.run_id for r in out}) == 4
    splits = spark.read.parquet(f"{scratch}/runs/splits").filter("split = 'test'").groupBy("run_id").count().collect()
    assert {r.run_id: r["count"] for r in splits} == {r.run_id: r.test_scans for r in out}
    assert all(r.epochs == TrainConfig().epochs and r.registered == (r.average_precision > r.champion_ap) for r in out)
    new = spark.read.parquet(f"{scratch}/registry").collect()
    assert {r.run_id for r in new} == {r.run_id for r in out if r.registered}


def test_tasks_learn_together(spark):
    # Made-up features: the label shows in two of them.
    rows = spark.range(4000).select(
        F.concat(F.lit("f"), "id").alias("filename"), (F.col("id") % 4 == 0).cast("int").alias("label"),
        F.when(F.col("id") % 10 == 9, "val").otherwise("train").alias("split"),
        F.array(*[F.randn(j) + F.lit(j < 2).cast("int") * (F.col("id") % 4 == 0).cast("int") for j in range(N_FEATURES)]).alias("features"))
    one, many = (train_logistic(rows, TrainConfig(rows_per_task=n)) for n in (10_000, 500))
    for model in (one, many):
        assert model.history[-1]["val_loss"] < 0.9 * model.history[0]["val_loss"]
        assert min(model.weights[:2]) > 2 * max(map(abs, model.weights[2:]))
    with pytest.raises(ValueError, match="no positive"):
        train_logistic(rows.filter("label = 0"))


def test_a_version_scores_with_its_own_weights(spark, sf001, scratch):
    tables, runs = os.path.join(scratch, "tables"), os.path.join(scratch, "runs")
    spark.read.parquet(f"{sf001}/radar_scans.parquet").write.parquet(f"{tables}/radar_scans.parquet")
    when = datetime.datetime(2021, 3, 1)
    spark.createDataFrame([(i, name, 1, f"r{i}", when, 0.5, None, "None") for i, name in enumerate(("Tornado_2DCNN", "Tornado_3DCNN", "Tornado_ResNet3D"))],
                          "version_id long, name string, version long, run_id string, created_at timestamp, eval_ap double, "
                          "eval_date date, stage string").write.parquet(f"{tables}/model_versions.parquet")
    for i in range(2):
        model = LogisticModel([0.0] * N_FEATURES, i + 0.5, [0.0] * N_FEATURES, [1.0] * N_FEATURES, 3.0)
        training.log_training_run(spark, model, "2dcnn", TrainConfig(), runs, run_id=f"r{i}")
    for i, name in enumerate(("tornado_2dcnn", "tornado_3dcnn")):
        scored = serving.score_with_production(spark, tables, runs, name).select("logit", "model_name").distinct().collect()
        assert [(r.logit, r.model_name.lower()) for r in scored] == [(i + 0.5, name)]
    with pytest.raises(LookupError, match="no stored model"):
        serving.score_with_production(spark, tables, runs, "tornado_resnet3d")
