"""Jobs over training runs, batch logs and the model registry."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcell.operators import metrics as mt
from stormcell.operators import registry as rg
from stormcell.plans.sql_common import SCORED_ROWS_CTE
from stormcell.sources.tables import read_table

_FAMILY_SQL = "CASE " + " ".join(
    f"WHEN starts_with(experiment, '{f}_training_') THEN '{f}'" for f in rg.FAMILIES) + " END"


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.scored_rows(read_table(spark, tables_dir, "model_scores"), read_table(spark, tables_dir, "scan_catalog"))


def latest_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest training run of each family, of any status and among finished ones."""
    return rg.latest_runs(read_table(spark, tables_dir, "training_runs"))


LATEST_RUNS_SQL = f"""
SELECT family, max({{'t': start_time, 'r': run_id}}).r AS latest_any,
       max({{'t': start_time, 'r': run_id}}) FILTER (WHERE status = 'FINISHED').r AS latest_finished
FROM (SELECT *, {_FAMILY_SQL} AS family FROM training_runs) WHERE family IS NOT NULL GROUP BY family
"""


def register_challengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each family's latest finished run beats its latest registered version."""
    return rg.register_challengers(read_table(spark, tables_dir, "training_runs"), _rows(spark, tables_dir),
                                   read_table(spark, tables_dir, "model_versions"))


_LATEST_VERSIONS_CTE = """
lv AS (SELECT lower(name) AS lname, max({'v': version, 'i': version_id, 'n': name, 'r': run_id, 'a': eval_ap,
                                         'd': eval_date}) AS m
       FROM model_versions GROUP BY lower(name))"""

REGISTER_CHALLENGERS_SQL = "WITH " + SCORED_ROWS_CTE + "," + _LATEST_VERSIONS_CTE + f""",
lr AS (SELECT family, max({{'t': start_time, 'r': run_id}}) FILTER (WHERE status = 'FINISHED').r AS run_id
       FROM (SELECT *, {_FAMILY_SQL} AS family FROM training_runs) WHERE family IS NOT NULL GROUP BY family)
SELECT lr.family, lr.run_id, m.average_precision AS ap, coalesce(lv.m.a, 0.0) AS champion_ap,
       coalesce(m.average_precision > coalesce(lv.m.a, 0.0), false) AS registered,
       coalesce(m.average_precision < 0.85, false) AS below_floor
FROM lr LEFT JOIN rank_metrics m ON m.run_id = lr.run_id LEFT JOIN lv ON lv.lname = 'tornado_' || lr.family
WHERE lr.run_id IS NOT NULL
"""


def reevaluate_versions(spark: SparkSession, tables_dir: str, eval_date: datetime.date | None = None) -> DataFrame:
    """Each name's latest version re-scored: AP over its run's scores, stamped with the evaluation date."""
    d = F.current_date() if eval_date is None else eval_date
    return rg.reevaluate_versions(read_table(spark, tables_dir, "model_versions"), _rows(spark, tables_dir), d)


REEVALUATE_VERSIONS_SQL = "WITH " + SCORED_ROWS_CTE + "," + _LATEST_VERSIONS_CTE + """
SELECT lv.lname AS name, lv.m.i AS version_id, lv.m.v AS version, lv.m.r AS run_id,
       m.average_precision AS eval_ap, current_date AS eval_date
FROM lv LEFT JOIN rank_metrics m ON m.run_id = lv.m.r
"""


def promote_champion(spark: SparkSession, tables_dir: str, day: datetime.date | None = None) -> DataFrame:
    """Best version evaluated on a day (default: the newest evaluation day) against production."""
    versions = read_table(spark, tables_dir, "model_versions")
    d = versions.agg(F.max("eval_date")).scalar() if day is None else day
    return rg.promote_champion(versions, d).drop("run_id")


PROMOTE_CHAMPION_SQL = "WITH " + _LATEST_VERSIONS_CTE.strip() + """,
d AS (SELECT max(eval_date) AS day FROM model_versions),
cand AS (SELECT * FROM lv WHERE starts_with(lname, 'tornado_') AND m.d = (SELECT day FROM d) AND m.a > 0),
best AS (SELECT * FROM cand ORDER BY m.a DESC, lname LIMIT 1),
prod AS (SELECT coalesce(max({'c': created_at, 'i': version_id, 'a': eval_ap}).a, 0.0) AS production_ap
         FROM model_versions WHERE stage = 'Production')
SELECT b.m.i AS version_id, b.m.n AS name, b.m.v AS version, b.m.a AS eval_ap, p.production_ap,
       coalesce(b.m.a > p.production_ap, false) AS promoted
FROM prod p LEFT JOIN best b ON true
"""


def resolve_model(spark: SparkSession, tables_dir: str, request: str = "production") -> DataFrame:
    """The registered version a scoring job must use (zero or one row)."""
    return rg.resolve_model(read_table(spark, tables_dir, "model_versions"), request)


RESOLVE_MODEL_SQL = """
SELECT m.i AS version_id, m.n AS name, m.v AS version, m.r AS run_id, m.s AS stage
FROM (SELECT max({'c': created_at, 'i': version_id, 'n': name, 'v': version, 'r': run_id, 's': stage}) AS m
      FROM model_versions WHERE stage = 'Production') WHERE m IS NOT NULL
"""


def epoch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, epoch and split: mean batch loss and per-sample accuracy."""
    return rg.epoch_metrics(read_table(spark, tables_dir, "batch_log"))


EPOCH_METRICS_SQL = """
SELECT run_id, epoch, split, count(*) AS batches, CAST(sum(size) AS BIGINT) AS samples, avg(loss) AS loss,
       sum(correct) / sum(size) AS accuracy
FROM (SELECT DISTINCT run_id, epoch, split, batch, loss, correct, size, logged_at FROM batch_log)
GROUP BY run_id, epoch, split
"""


def run_metric_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training history of every run in long form."""
    return rg.run_metric_log(rg.epoch_metrics(read_table(spark, tables_dir, "batch_log")),
                             read_table(spark, tables_dir, "training_runs"))


RUN_METRIC_LOG_SQL = "WITH e AS (" + EPOCH_METRICS_SQL + """)
SELECT run_id, CAST(epoch AS BIGINT) AS step, key, value FROM (
  SELECT run_id, epoch, split || '_loss' AS key, loss AS value FROM e
  UNION ALL SELECT run_id, epoch, split || '_acc', accuracy FROM e)
WHERE key IN ('train_loss', 'train_acc', 'val_loss', 'val_acc') AND value IS NOT NULL
  AND run_id IN (SELECT run_id FROM training_runs)
"""


def registry_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry over time: each stored row, until when it was valid and since when its stage has held."""
    return rg.registry_history(read_table(spark, tables_dir, "registry_log"))


REGISTRY_HISTORY_SQL = """
WITH s AS (
  SELECT *, recorded_at AT TIME ZONE 'UTC' AS t, lag(stage) OVER w AS previous_stage, lead(recorded_at AT TIME ZONE 'UTC') OVER w AS valid_to,
         row_number() OVER w AS k, count(*) OVER (PARTITION BY version_id) AS all_rows
  FROM registry_log WINDOW w AS (PARTITION BY version_id ORDER BY recorded_at, entry_id)),
series AS (SELECT *, sum(CASE WHEN previous_stage = stage THEN 0 ELSE 1 END) OVER (PARTITION BY version_id ORDER BY k) AS nr FROM s)
SELECT entry_id, version_id, name, version, run_id, stage, eval_ap, eval_date, t AS recorded_at, valid_to, previous_stage,
       first_value(t) OVER (PARTITION BY version_id, nr ORDER BY k) AS stage_since, k = all_rows AS is_current
FROM series
"""
