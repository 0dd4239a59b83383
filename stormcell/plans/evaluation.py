"""Jobs labelling scans, splitting them, and evaluating scoring runs against catalog labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormcell.operators import labels as lb
from stormcell.operators import metrics as mt
from stormcell.operators import scans as sc
from stormcell.plans.sql_common import SCORED_ROWS_BODY, SCORED_ROWS_CTE, SPLIT_QUOTAS_CTE
from stormcell.sources.tables import read_table


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    good = sc.good_scans(read_table(spark, tables_dir, "radar_scans"))
    return lb.label_scans(good, read_table(spark, tables_dir, "scan_catalog"))


def _split(spark: SparkSession, tables_dir: str, seed: int = lb.DEFAULT_SEED) -> DataFrame:
    return lb.stratified_split(_labelled(spark, tables_dir), seed)


def _training_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training split's class balance, from the split quotas (no ranking of files needed)."""
    return lb.positive_weight_from_quotas(lb.split_quotas(_labelled(spark, tables_dir)))


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.scored_rows(read_table(spark, tables_dir, "model_scores"), read_table(spark, tables_dir, "scan_catalog"))


def label_and_split(spark: SparkSession, tables_dir: str, seed: int = lb.DEFAULT_SEED) -> DataFrame:
    """Every usable scan labelled from the catalog and assigned to train, val or test."""
    return _split(spark, tables_dir, seed)


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled scans per class, overall and per split."""
    return lb.class_distribution(_split(spark, tables_dir))


CLASS_DISTRIBUTION_SQL = "WITH " + SPLIT_QUOTAS_CTE + """,
grid AS (SELECT s.split, l.label FROM (VALUES ('train'), ('val'), ('test'), ('all')) s(split),
         (VALUES (0), (1)) l(label)),
counts AS (
  SELECT 'train' AS split, label, n_c - held AS scans FROM quota
  UNION ALL SELECT 'val', label, held - test FROM quota
  UNION ALL SELECT 'test', label, test FROM quota
  UNION ALL SELECT 'all', label, n_c FROM quota)
SELECT g.split, CAST(g.label AS INTEGER) AS label, CAST(coalesce(c.scans, 0) AS BIGINT) AS scans
FROM grid g LEFT JOIN counts c ON c.split = g.split AND c.label = g.label
"""


def positive_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negatives over positives in the training split."""
    return _training_weight(spark, tables_dir)


POSITIVE_WEIGHT_SQL = "WITH " + SPLIT_QUOTAS_CTE + """
SELECT CAST(coalesce(sum(CASE WHEN label = 0 THEN n_c - held END), 0) AS BIGINT) AS negatives,
       CAST(coalesce(sum(CASE WHEN label = 1 THEN n_c - held END), 0) AS BIGINT) AS positives,
       CASE WHEN coalesce(sum(CASE WHEN label = 1 THEN n_c - held END), 0) = 0 THEN NULL
            ELSE sum(CASE WHEN label = 0 THEN n_c - held END) / sum(CASE WHEN label = 1 THEN n_c - held END) END AS weight
FROM quota
"""


def evaluate_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact classification metrics of each scoring run."""
    return mt.evaluate_runs(_rows(spark, tables_dir))


EVALUATE_RUNS_SQL = "WITH " + SCORED_ROWS_CTE + """
SELECT c.run_id, c.n, c.n_skipped, c.tp, c.fp, c.fn, c.tn,
       CASE WHEN c.n > 0 THEN (c.tp + c.tn) / c.n END AS accuracy,
       CASE WHEN c.n = 0 THEN 0.0 ELSE (s0 * p0 + s1 * p1) / c.n END AS precision_w,
       CASE WHEN c.n = 0 THEN 0.0 ELSE (s0 * r0 + s1 * r1) / c.n END AS recall_w,
       CASE WHEN c.n = 0 THEN 0.0 ELSE (s0 * f1_0 + s1 * f1_1) / c.n END AS f1_w,
       m.roc_auc, m.average_precision
FROM pc2 c LEFT JOIN rank_metrics m ON m.run_id = c.run_id
"""


def holdout_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classification metrics of each run on the hold-out saved when it was trained."""
    return mt.holdout_evaluation(*(read_table(spark, tables_dir, t) for t in ("run_splits", "model_scores", "scan_catalog")))


HOLDOUT_EVALUATION_SQL = "WITH " + SCORED_ROWS_CTE.replace("FROM model_scores s", """FROM (
    SELECT * FROM model_scores SEMI JOIN (SELECT * FROM run_splits WHERE split = 'test') USING (run_id, filename)) s""") + """,
held AS (SELECT r.run_id, count(*) AS n_holdout, count_if(s.logit IS NULL) AS unscored
         FROM run_splits r LEFT JOIN model_scores s ON s.run_id = r.run_id AND s.filename = r.filename
         WHERE r.split = 'test' GROUP BY r.run_id)
SELECT h.run_id, n_holdout, unscored, coalesce(c.n, 0) AS n, coalesce(n_skipped, 0) AS n_skipped, coalesce(tp, 0) AS tp,
       coalesce(fp, 0) AS fp, coalesce(fn, 0) AS fn, coalesce(tn, 0) AS tn,
       CASE WHEN c.n > 0 THEN (c.tp + c.tn) / c.n END AS accuracy,
       CASE WHEN c.n > 0 THEN (s0 * p0 + s1 * p1) / c.n ELSE 0.0 END AS precision_w,
       CASE WHEN c.n > 0 THEN (s0 * r0 + s1 * r1) / c.n ELSE 0.0 END AS recall_w,
       CASE WHEN c.n > 0 THEN (s0 * f1_0 + s1 * f1_1) / c.n ELSE 0.0 END AS f1_w,
       m.roc_auc, m.average_precision
FROM held h LEFT JOIN pc2 c ON c.run_id = h.run_id LEFT JOIN rank_metrics m ON m.run_id = h.run_id
"""


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the two-by-two confusion table with empty cells."""
    return mt.confusion_matrix(_rows(spark, tables_dir))


CONFUSION_MATRIX_SQL = "WITH " + SCORED_ROWS_CTE + """
SELECT run_id, 0 AS true_label, 0 AS predicted, tn AS scans FROM cm
UNION ALL SELECT run_id, 0, 1, fp FROM cm
UNION ALL SELECT run_id, 1, 0, fn FROM cm
UNION ALL SELECT run_id, 1, 1, tp FROM cm
"""


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and class: precision, recall, F1 and support, with macro and weighted means."""
    return mt.classification_report(_rows(spark, tables_dir))


CLASSIFICATION_REPORT_SQL = "WITH " + SCORED_ROWS_CTE + """
SELECT run_id, '0' AS class, p0 AS precision, r0 AS recall, f1_0 AS f1, s0 AS support FROM pc2
UNION ALL SELECT run_id, '1', p1, r1, f1_1, s1 FROM pc2
UNION ALL SELECT run_id, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n FROM pc2
UNION ALL SELECT run_id, 'weighted avg',
  CASE WHEN n = 0 THEN 0.0 ELSE (s0 * p0 + s1 * p1) / n END,
  CASE WHEN n = 0 THEN 0.0 ELSE (s0 * r0 + s1 * r1) / n END,
  CASE WHEN n = 0 THEN 0.0 ELSE (s0 * f1_0 + s1 * f1_1) / n END, n FROM pc2
"""


def scored_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scored scan of every run tagged TP, TN, FP or FN."""
    return mt.scored_outcomes(_rows(spark, tables_dir))


SCORED_OUTCOMES_SQL = "WITH " + SCORED_ROWS_CTE + """
SELECT run_id, filename, label, probability,
       CASE WHEN label = 1 AND predicted = 1 THEN 'TP' WHEN label = 0 AND predicted = 0 THEN 'TN'
            WHEN label = 0 AND predicted = 1 THEN 'FP' ELSE 'FN' END AS outcome
FROM srows WHERE usable
"""


def roc_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC curve of each scoring run."""
    return mt.roc_curves(mt.score_points(_rows(spark, tables_dir)))


ROC_CURVES_SQL = "WITH " + SCORED_ROWS_CTE + """,
nb AS (SELECT *, lead(pos) OVER (PARTITION BY run_id ORDER BY probability DESC) AS npos,
              lead(neg) OVER (PARTITION BY run_id ORDER BY probability DESC) AS nneg FROM cum WHERE P > 0 AND N > 0),
kept AS (SELECT * FROM nb WHERE k = 1 OR k = D OR NOT (pos = npos AND neg = nneg))
SELECT run_id, 0 AS point, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM (SELECT DISTINCT run_id FROM kept)
UNION ALL
SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY probability DESC) AS INTEGER), probability,
       cum_neg / N, cum_pos / P FROM kept
"""


def pr_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision-recall curve of each scoring run."""
    return mt.pr_curves(mt.score_points(_rows(spark, tables_dir)))


PR_CURVES_SQL = "WITH " + SCORED_ROWS_CTE + """
SELECT run_id, CAST(D - k AS INTEGER) AS point, probability AS threshold,
       cum_pos / (cum_pos + cum_neg) AS precision, cum_pos / P AS recall FROM cum WHERE P > 0
UNION ALL
SELECT run_id, CAST(D AS INTEGER), NULL, 1.0, 0.0 FROM tot WHERE P > 0
"""


def outcome_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, a small balanced sample of right and wrong predictions for inspection."""
    return mt.outcome_samples(_rows(spark, tables_dir))


def focal_loss_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean weighted focal loss of each run, weighted by the training split's class balance."""
    return mt.focal_loss_by_run(_rows(spark, tables_dir), _training_weight(spark, tables_dir))


FOCAL_LOSS_BY_RUN_SQL = "WITH " + SPLIT_QUOTAS_CTE + "," + SCORED_ROWS_BODY + """,
w AS (SELECT CASE WHEN sum(CASE WHEN label = 1 THEN n_c - held END) > 0
                  THEN sum(CASE WHEN label = 0 THEN n_c - held END) / sum(CASE WHEN label = 1 THEN n_c - held END)
             END AS weight FROM quota),
fl AS (
  SELECT r.run_id, CAST(r.logit AS DOUBLE) AS z, CAST(r.label AS DOUBLE) AS y, w.weight,
         CASE WHEN r.label = 1 THEN r.probability ELSE 1.0 - r.probability END AS pt
  FROM srows r, w WHERE r.usable
)
SELECT run_id, count(*) AS n,
       avg(0.75 * pow(1.0 - pt, 2.0) * (weight * y * (greatest(-z, 0.0) + ln(1 + exp(-abs(z))))
           + (1.0 - y) * (greatest(z, 0.0) + ln(1 + exp(-abs(z)))))) AS focal_loss
FROM fl GROUP BY run_id
"""
