"""Exact classification metrics of scoring runs, computed per run in one plan.

Scores are ``sigmoid(logit)``; rows with a NaN logit are left out.  Curve
metrics reduce rows to one row per (run, distinct score) with positive and
negative counts, then use bucketed running sums, so a run holding most of
the rows is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stormcell.functions.ranking import descending_running_sums, in_score_order, seeded_hash
from stormcell.functions.scoring import detect, focal_loss, sigmoid
from stormcell.operators.labels import DEFAULT_SEED, label_files
from stormcell.sources.stored import stored

OUTCOMES = ("TP", "TN", "FP", "FN")


def scored_rows(scores: DataFrame, catalog: DataFrame) -> DataFrame:
    """Score rows with label, probability, predicted class and a ``usable`` flag (logit not NaN)."""
    s = scores.select("run_id", "filename", "logit")
    s = label_files(s, catalog)
    return s.withColumn("usable", ~F.isnan("logit")) \
        .withColumn("probability", sigmoid("logit")) \
        .withColumn("predicted", detect("probability"))


def outcome(label="label", predicted="predicted") -> F.Column:
    y, p = F.col(label), F.col(predicted)
    return F.when((y == 1) & (p == 1), "TP").when((y == 0) & (p == 0), "TN") \
        .when((y == 0) & (p == 1), "FP").otherwise("FN")


def scored_outcomes(rows: DataFrame) -> DataFrame:
    """Every usable scored row tagged TP, TN, FP or FN."""
    return rows.filter("usable").select("run_id", "filename", "label", "probability",
                                        outcome().alias("outcome"))


def confusion_counts(rows: DataFrame) -> DataFrame:
    """Per run: n, n_skipped and the four cells of the confusion matrix."""
    y, p, u = F.col("label"), F.col("predicted"), F.col("usable")
    return rows.groupBy("run_id").agg(
        F.count_if(u).alias("n"), F.count_if(~u).alias("n_skipped"),
        F.count_if(u & (y == 1) & (p == 1)).alias("tp"), F.count_if(u & (y == 0) & (p == 1)).alias("fp"),
        F.count_if(u & (y == 1) & (p == 0)).alias("fn"), F.count_if(u & (y == 0) & (p == 0)).alias("tn"))


def confusion_matrix(rows: DataFrame) -> DataFrame:
    """Long form: one row per run and (true_label, predicted) pair, zeros included."""
    c = confusion_counts(rows)
    return c.select("run_id", F.explode(F.array(
        F.struct(F.lit(0).alias("true_label"), F.lit(0).alias("predicted"), F.col("tn").alias("scans")),
        F.struct(F.lit(0).alias("true_label"), F.lit(1).alias("predicted"), F.col("fp").alias("scans")),
        F.struct(F.lit(1).alias("true_label"), F.lit(0).alias("predicted"), F.col("fn").alias("scans")),
        F.struct(F.lit(1).alias("true_label"), F.lit(1).alias("predicted"), F.col("tp").alias("scans")),
    )).alias("c")).select("run_id", "c.true_label", "c.predicted", F.col("c.scans").cast("long").alias("scans"))


def _div0(a, b) -> F.Column:
    """a / b, 0 when b is 0."""
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b.cast("double"))


def _per_class(c: DataFrame) -> DataFrame:
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    p1, r1 = _div0(tp, tp + fp), _div0(tp, tp + fn)
    p0, r0 = _div0(tn, tn + fn), _div0(tn, tn + fp)
    return c.select("*", p1.alias("p1"), r1.alias("r1"), p0.alias("p0"), r0.alias("r0")) \
        .withColumn("f1_1", _div0(2 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1"))) \
        .withColumn("f1_0", _div0(2 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0"))) \
        .withColumn("s1", tp + fn).withColumn("s0", tn + fp)


def classification_report(rows: DataFrame) -> DataFrame:
    """Per run: precision, recall, F1 and support of classes 0 and 1 with macro and weighted means."""
    k = _per_class(confusion_counts(rows))

    def wavg(a, b):
        return _div0(F.col("s0") * F.col(a) + F.col("s1") * F.col(b), F.col("n"))

    entries = F.array(
        F.struct(F.lit("0").alias("class"), F.col("p0").alias("precision"), F.col("r0").alias("recall"),
                 F.col("f1_0").alias("f1"), F.col("s0").alias("support")),
        F.struct(F.lit("1").alias("class"), F.col("p1").alias("precision"), F.col("r1").alias("recall"),
                 F.col("f1_1").alias("f1"), F.col("s1").alias("support")),
        F.struct(F.lit("macro avg").alias("class"), ((F.col("p0") + F.col("p1")) / 2).alias("precision"),
                 ((F.col("r0") + F.col("r1")) / 2).alias("recall"), ((F.col("f1_0") + F.col("f1_1")) / 2).alias("f1"),
                 F.col("n").alias("support")),
        F.struct(F.lit("weighted avg").alias("class"), wavg("p0", "p1").alias("precision"),
                 wavg("r0", "r1").alias("recall"), wavg("f1_0", "f1_1").alias("f1"), F.col("n").alias("support")),
    )
    return k.select("run_id", F.explode(entries).alias("e")).select(
        "run_id", "e.class", "e.precision", "e.recall", "e.f1", F.col("e.support").cast("long").alias("support"))


def score_points(rows: DataFrame) -> DataFrame:
    """One row per (run, distinct probability): positives ``pos`` and negatives ``neg``, their running
    totals, and the run's totals ``P``, ``N`` and number of points ``D``.  The scores are read once."""
    pts = rows.filter("usable").groupBy("run_id", "probability").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")) \
        .withColumn("one", F.lit(1))
    sums = descending_running_sums(in_score_order(pts, ["run_id"], "probability"), ["run_id"], "probability",
                                   ["pos", "neg", "one"])
    return sums.withColumnsRenamed({"all_pos": "P", "all_neg": "N", "all_one": "D"})


def ranking_metrics(points: DataFrame) -> DataFrame:
    """Per run: ROC AUC (ties count half) and average precision; NULL when a class is missing."""
    has_both = (F.col("P") > 0) & (F.col("N") > 0)
    auc_term = F.col("neg") * (F.col("cum_pos") - F.col("pos") / 2.0)
    ap_term = F.try_divide("pos", "P") * (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg")))
    return points.groupBy("run_id").agg(
        F.first("P").alias("P"), F.first("N").alias("N"),
        F.sum(auc_term).alias("_auc"), F.sum(ap_term).alias("_ap")) \
        .select("run_id",
                F.when(has_both, F.col("_auc") / (F.col("P") * F.col("N"))).alias("roc_auc"),
                F.when(has_both, F.col("_ap")).alias("average_precision"))


def evaluate_runs(rows: DataFrame) -> DataFrame:
    """Exact metrics of each run: counts, accuracy, support-weighted precision/recall/F1, AUC, AP."""
    k = _per_class(confusion_counts(rows))

    def wavg(a, b):
        return _div0(F.col("s0") * F.col(a) + F.col("s1") * F.col(b), F.col("n"))

    base = k.select("run_id", "n", "n_skipped", "tp", "fp", "fn", "tn",
                    F.when(F.col("n") > 0, (F.col("tp") + F.col("tn")) / F.col("n")).alias("accuracy"),
                    wavg("p0", "p1").alias("precision_w"), wavg("r0", "r1").alias("recall_w"),
                    wavg("f1_0", "f1_1").alias("f1_w"))
    return base.join(ranking_metrics(score_points(rows)), "run_id", "left")


def holdout_evaluation(splits: DataFrame, scores: DataFrame, catalog: DataFrame) -> DataFrame:
    """Metrics of each run over the files that it held out as ``test`` when it was trained.

    ``unscored`` counts held-out files that the run never scored; scores of
    other files, such as scans that arrived later, play no part.  Runs without
    a saved hold-out have no row.
    """
    held = splits.filter(F.col("split") == "test").select("run_id", "filename").distinct()
    held = stored(held.join(scores.select("run_id", "filename", "logit"), ["run_id", "filename"], "left"), "held-out-scores")
    counts = held.groupBy("run_id").agg(F.count("*").alias("n_holdout"), F.count_if(F.col("logit").isNull()).alias("unscored"))
    ev = evaluate_runs(scored_rows(held.filter(F.col("logit").isNotNull()), catalog))
    zero = ["n", "n_skipped", "tp", "fp", "fn", "tn", "precision_w", "recall_w", "f1_w"]  # of a run that scored none
    return counts.join(ev, "run_id", "left").fillna(0, zero).select("run_id", "n_holdout", "unscored", *ev.columns[1:])


def roc_curves(points: DataFrame) -> DataFrame:
    """ROC points per run with both classes: (0, 0) first, then each distinct score descending.

    Interior points are dropped when the step in from the previous score
    equals the step out to the next one (they lie on a straight segment with
    equal spacing); the first and last score points are kept.
    """
    p = points.filter((F.col("P") > 0) & (F.col("N") > 0))
    # Next lower score's counts: lead within each bucket, and for a bucket's
    # last row the first row of the next lower non-empty bucket.
    inb = Window.partitionBy("run_id", "_bucket").orderBy(F.desc("probability"))
    p = p.withColumn("_nxt_pos", F.lead("pos").over(inb)).withColumn("_nxt_neg", F.lead("neg").over(inb)) \
        .withColumn("_first_in_bucket", F.row_number().over(inb) == 1)
    heads = p.filter("_first_in_bucket").select("run_id", "_bucket", F.col("pos").alias("_hpos"),
                                                F.col("neg").alias("_hneg"))
    nb = Window.partitionBy("run_id").orderBy("_bucket")
    heads = heads.select("run_id", "_bucket", F.lead("_hpos").over(nb).alias("_bpos"),
                         F.lead("_hneg").over(nb).alias("_bneg"))
    p = p.join(heads, ["run_id", "_bucket"]) \
        .withColumn("_npos", F.coalesce("_nxt_pos", "_bpos")).withColumn("_nneg", F.coalesce("_nxt_neg", "_bneg"))
    first = F.col("cum_one") == 1
    last = F.col("cum_one") == F.col("D")
    keep = first | last | ~((F.col("pos") == F.col("_npos")) & (F.col("neg") == F.col("_nneg")))
    kept = p.filter(keep)
    # Point number: kept points above this one, plus the (0, 0) point.
    kept = descending_running_sums(kept.select("run_id", "_bucket", "probability", "cum_pos", "cum_neg", "P", "N")
                                   .withColumn("k", F.lit(1)), ["run_id"], "probability", ["k"])
    pts = kept.select("run_id", F.col("cum_k").cast("int").alias("point"), F.col("probability").alias("threshold"),
                      (F.col("cum_neg") / F.col("N")).alias("fpr"), (F.col("cum_pos") / F.col("P")).alias("tpr"))
    origin = p.select("run_id").distinct().select("run_id", F.lit(0).alias("point"),
                                                  F.lit(None).cast("double").alias("threshold"),
                                                  F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(pts)


def pr_curves(points: DataFrame) -> DataFrame:
    """Precision-recall points per run with a positive: each distinct score ascending, then (recall 0, precision 1)."""
    p = points.filter(F.col("P") > 0)
    pts = p.select("run_id", (F.col("D") - F.col("cum_one")).cast("int").alias("point"),
                   F.col("probability").alias("threshold"),
                   (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
                   (F.col("cum_pos") / F.col("P")).alias("recall"))
    end = p.select("run_id", "D").distinct().select(
        "run_id", F.col("D").cast("int").alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return pts.unionByName(end)


def outcome_samples(rows: DataFrame, per_class: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per run, a repeatable random sample of (TP, TN) and of (FP, FN), ``per_class`` each.

    When one side of a pair has fewer rows, the other side fills the
    shortfall: sizes ``min(a, t + max(0, t - b))`` and ``min(b, t + max(0, t - a))``.
    """
    t = per_class
    o = scored_outcomes(rows)
    counts = o.groupBy("run_id").agg(*[F.count_if(F.col("outcome") == x).alias(x) for x in OUTCOMES])

    def take(a, b):
        return F.least(F.col(a), F.lit(t) + F.greatest(F.lit(0), F.lit(t) - F.col(b)))

    quota = counts.select("run_id", F.explode(F.array(
        F.struct(F.lit("TP").alias("outcome"), take("TP", "TN").alias("take")),
        F.struct(F.lit("TN").alias("outcome"), take("TN", "TP").alias("take")),
        F.struct(F.lit("FP").alias("outcome"), take("FP", "FN").alias("take")),
        F.struct(F.lit("FN").alias("outcome"), take("FN", "FP").alias("take")),
    )).alias("q")).select("run_id", "q.outcome", "q.take")
    # No outcome gives more than both targets: a limit on the rank cuts each input partition before the shuffle.
    drawn = Window.partitionBy("run_id", "outcome").orderBy("_h", "filename")
    ranked = o.withColumn("_h", seeded_hash(seed, F.col("run_id"), F.col("filename"))) \
        .withColumn("_rank", F.row_number().over(drawn)).filter(F.col("_rank") <= 2 * t)
    return ranked.join(quota, ["run_id", "outcome"]).filter(F.col("_rank") <= F.col("take")) \
        .select("run_id", "filename", "outcome")


def focal_loss_by_run(rows: DataFrame, weight: DataFrame) -> DataFrame:
    """Mean weighted focal loss per run; ``weight`` is a one-row table with column ``weight``."""
    w = weight.select("weight").scalar()
    u = rows.filter("usable")
    return u.groupBy("run_id").agg(F.count("*").alias("n"),
                                   F.avg(focal_loss("logit", "label", w)).alias("focal_loss"))
