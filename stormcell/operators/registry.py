"""Training runs and the model registry as tables, for every model family at once.

The registry is append-only: each registration, evaluation or promotion adds
rows, and the current stage of a version and the production alias are views
over it (the newest row wins).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stormcell.operators import metrics as mt

# Model families trained and registered; registered names are "tornado_<family>".
FAMILIES = ("2dcnn", "3dcnn", "resnet3d", "spatialcnn")
MODEL_PREFIX = "tornado_"
PRODUCTION = "Production"
ARCHIVED = "Archived"
FINISHED = "FINISHED"
# Average precision below which a registered model is flagged (never blocks registration).
AP_FLOOR = 0.85


def family_of(experiment: str = "experiment") -> Column:
    """Family whose ``<family>_training_`` prefix starts the experiment name (case matters)."""
    out = F.lit(None).cast("string")
    for f in reversed(FAMILIES):
        out = F.when(F.col(experiment).startswith(f + "_training_"), F.lit(f)).otherwise(out)
    return out


def latest_runs(runs: DataFrame) -> DataFrame:
    """Per family: newest run of any status and newest finished run, by (start_time, run_id)."""
    key = F.struct("start_time", "run_id")
    return runs.withColumn("family", family_of()).filter(F.col("family").isNotNull()) \
        .groupBy("family").agg(
            F.max(key)["run_id"].alias("latest_any"),
            F.max(F.when(F.col("status") == FINISHED, key))["run_id"].alias("latest_finished"))


def run_average_precision(rows: DataFrame) -> DataFrame:
    """Average precision of every scoring run (NULL when a class is missing)."""
    return mt.ranking_metrics(mt.score_points(rows)).select("run_id", "average_precision")


def latest_versions(versions: DataFrame) -> DataFrame:
    """Per lower-cased registered name, the row with the greatest version."""
    key = F.struct("version", "version_id", "name", "run_id", "created_at", "eval_ap", "eval_date", "stage")
    return versions.withColumn("lname", F.lower("name")).groupBy("lname").agg(F.max(key).alias("v")) \
        .select("lname", "v.*")


def register_challengers(runs: DataFrame, rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Per family: its latest finished run, its AP, the champion's AP, and whether to register it."""
    latest = latest_runs(runs).select("family", F.col("latest_finished").alias("run_id")) \
        .filter(F.col("run_id").isNotNull())
    ap = run_average_precision(rows).withColumnRenamed("average_precision", "ap")
    champ = latest_versions(versions).select(F.col("lname"), F.col("eval_ap").alias("_champ"))
    out = latest.join(ap, "run_id", "left") \
        .join(champ, F.concat(F.lit(MODEL_PREFIX), latest["family"]) == champ["lname"], "left")
    return out.select(
        "family", "run_id", "ap", F.coalesce("_champ", F.lit(0.0)).alias("champion_ap"),
        F.coalesce(F.col("ap") > F.coalesce("_champ", F.lit(0.0)), F.lit(False)).alias("registered"),
        F.coalesce(F.col("ap") < F.lit(AP_FLOOR), F.lit(False)).alias("below_floor"))


def new_versions(decisions: DataFrame, versions: DataFrame, created_at) -> DataFrame:
    """Registry rows to append for registered runs: next version of each family, stage ``None``."""
    reg = decisions.filter("registered").withColumn("lname", F.concat(F.lit(MODEL_PREFIX), F.col("family")))
    fam_max = versions.groupBy(F.lower("name").alias("lname")).agg(F.max("version").alias("_maxv"))
    max_id = versions.agg(F.max("version_id")).scalar()
    w = Window.orderBy("lname")  # one row per registered family: a handful of rows
    return reg.join(fam_max, "lname", "left").select(
        (F.coalesce(max_id, F.lit(0)) + F.row_number().over(w)).cast("long").alias("version_id"),
        F.col("lname").alias("name"),
        (F.coalesce("_maxv", F.lit(0)) + 1).cast("long").alias("version"),
        "run_id", F.lit(created_at).cast("timestamp").alias("created_at"),
        F.col("ap").alias("eval_ap"), F.to_date(F.lit(created_at).cast("timestamp")).alias("eval_date"),
        F.lit("None").alias("stage"))


def reevaluate_versions(versions: DataFrame, rows: DataFrame, eval_date) -> DataFrame:
    """Each name's latest version scored again: AP over its run's scores, stamped with ``eval_date``."""
    lv = latest_versions(versions)
    ap = run_average_precision(rows)
    d = eval_date if isinstance(eval_date, Column) else F.lit(eval_date).cast("date")
    return lv.join(ap, "run_id", "left").select(
        F.col("lname").alias("name"), "version_id", "version", "run_id",
        F.col("average_precision").alias("eval_ap"), d.alias("eval_date"))


def production_row(versions: DataFrame) -> DataFrame:
    """The version under the production alias: stage Production with the greatest (created_at, version_id)."""
    key = F.struct("created_at", "version_id", "name", "version", "run_id", "stage", "eval_ap", "eval_date")
    return versions.filter(F.col("stage") == PRODUCTION).agg(F.max(key).alias("p")) \
        .filter(F.col("p").isNotNull()).select("p.*")


def production_ap(versions: DataFrame) -> Column:
    """The average precision of the version under the production alias; 0 without one."""
    return versions.filter(F.col("stage") == PRODUCTION).agg(
        F.max(F.struct("created_at", "version_id", "eval_ap")).alias("p")).select(
        F.coalesce(F.col("p.eval_ap"), F.lit(0.0)).alias("production_ap")).scalar()


def promote_champion(versions: DataFrame, day) -> DataFrame:
    """The best version evaluated on ``day`` and whether it strictly beats production.

    Candidates are each ``tornado_*`` name's latest version with that
    evaluation date and AP above 0; the best has the highest AP, ties going
    to the smaller lower-cased name.  Always one row; its fields are NULL
    when there is no candidate.
    """
    d = day if isinstance(day, Column) else F.lit(day).cast("date")
    lv = latest_versions(versions).filter(F.col("lname").startswith(MODEL_PREFIX)
                                          & (F.col("eval_date") == d) & (F.col("eval_ap") > 0))
    # Among the rows with the top AP, the smallest lower-cased name.
    top_ap = lv.agg(F.max("eval_ap").alias("_top")).scalar()
    best = lv.filter(F.col("eval_ap") == top_ap).agg(F.min(F.struct(
        "lname", "version_id", "name", "version", "run_id", "eval_ap")).alias("b"))
    prod_ap = production_ap(versions)
    return best.select(
        F.col("b.version_id").alias("version_id"), F.col("b.name").alias("name"),
        F.col("b.version").alias("version"), F.col("b.eval_ap").alias("eval_ap"),
        prod_ap.alias("production_ap"),
        F.coalesce(F.col("b.eval_ap") > prod_ap, F.lit(False)).alias("promoted"),
        F.col("b.run_id").alias("run_id"))


def apply_promotion(decision: DataFrame, versions: DataFrame, created_at) -> DataFrame:
    """Registry rows a promotion appends: the new production version (recording its source
    version and run), and an ``Archived`` row for every version that was in production."""
    ts = F.lit(created_at).cast("timestamp")
    max_id = versions.agg(F.max("version_id")).scalar()
    fam_max = versions.groupBy(F.lower("name").alias("_ln")).agg(F.max("version").alias("_maxv"))
    won = decision.filter("promoted").withColumn("_ln", F.lower("name")).join(fam_max, "_ln", "left")
    new = won.select((max_id + 1).cast("long").alias("version_id"), "name",
                     (F.col("_maxv") + 1).cast("long").alias("version"), "run_id", ts.alias("created_at"),
                     "eval_ap", F.to_date(ts).alias("eval_date"), F.lit(PRODUCTION).alias("stage"),
                     F.col("version_id").alias("source_version_id"))
    # Versions whose newest state is Production get an Archived row, only when a promotion happens.
    current = versions.groupBy("version_id").agg(F.max(F.struct(
        "created_at", "stage", "name", "version", "run_id", "eval_ap", "eval_date")).alias("s")).select("version_id", "s.*")
    any_promoted = decision.agg(F.max(F.col("promoted").cast("int"))).scalar()
    archived = current.filter(F.col("stage") == PRODUCTION) \
        .filter(F.coalesce(any_promoted, F.lit(0)) == 1) \
        .select("version_id", "name", "version", "run_id", ts.alias("created_at"), "eval_ap", "eval_date",
                F.lit(ARCHIVED).alias("stage"), F.lit(None).cast("long").alias("source_version_id"))
    return new.unionByName(archived)


def resolve_model(versions: DataFrame, request: str = "production") -> DataFrame:
    """The version a scoring job must use: the production alias, or a name's latest version.

    The request is trimmed and compared ignoring case.  Zero or one row.
    """
    req = request.strip().lower()
    if req == "production":
        out = production_row(versions)
    else:
        key = F.struct("version", "version_id", "name", "run_id", "stage")
        out = versions.filter(F.lower(F.regexp_replace("name", r"^\s+|\s+\z", "")) == F.lit(req)).agg(F.max(key).alias("p")) \
            .filter(F.col("p").isNotNull()).select("p.*")
    return out.select("version_id", "name", "version", "run_id", "stage")


def require_model(resolved: DataFrame, request: str) -> dict:
    """The resolved version as a dict, or a clear error when nothing matches the request."""
    rows = resolved.limit(2).collect()
    if not rows:
        raise LookupError(f"no registered model matches {request!r}; refusing to score")
    return rows[0].asDict()


def epoch_metrics(batches: DataFrame) -> DataFrame:
    """Per run, epoch and split: distinct batches, samples, mean batch loss, per-sample accuracy."""
    distinct = batches.select("run_id", "epoch", "split", "batch", "loss", "correct", "size", "logged_at").distinct()
    return distinct.groupBy("run_id", "epoch", "split").agg(
        F.count("*").alias("batches"), F.sum("size").cast("long").alias("samples"),
        F.avg("loss").alias("loss"),
        (F.sum("correct").cast("double") / F.sum("size").cast("double")).alias("accuracy"))


def run_metric_log(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Long-form history: (run_id, step, key, value) for train/val loss and accuracy of each epoch."""
    h = history.join(runs.select("run_id"), "run_id", "left_semi")
    long = h.select("run_id", F.col("epoch").cast("long").alias("step"), F.explode(F.array(
        F.struct(F.concat("split", F.lit("_loss")).alias("key"), F.col("loss").alias("value")),
        F.struct(F.concat("split", F.lit("_acc")).alias("key"), F.col("accuracy").alias("value")),
    )).alias("m")).select("run_id", "step", "m.key", "m.value")
    return long.filter(F.col("key").isin("train_loss", "train_acc", "val_loss", "val_acc")
                       & F.col("value").isNotNull())


def registry_history(log: DataFrame) -> DataFrame:
    """Every row of the append-only registry with the time it stayed valid and since when its stage has held.

    A version's rows follow each other by ``recorded_at``, then ``entry_id``;
    its windows hold only that version's few changes.
    """
    w = Window.partitionBy("version_id").orderBy("recorded_at", "entry_id")
    previous = F.lag("stage").over(w)
    return log.withColumn("valid_to", F.lead("recorded_at").over(w)) \
        .withColumn("previous_stage", previous) \
        .withColumn("_start", F.when(previous.isNull() | (previous != F.col("stage")), F.col("recorded_at"))) \
        .withColumn("is_current", F.lead("entry_id").over(w).isNull()) \
        .select("entry_id", "version_id", "name", "version", "run_id", "stage", "eval_ap", "eval_date", "recorded_at",
                "valid_to", "previous_stage", F.last("_start", ignorenulls=True).over(w).alias("stage_since"), "is_current")
