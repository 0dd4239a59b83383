"""Jobs turning scan scores into prediction records and daily forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcell.operators import forecast as fc
from stormcell.operators import scans as sc
from stormcell.plans.sql_common import radar_id_sql, scan_date_sql, scan_ts_sql
from stormcell.sources.tables import read_table


def station_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station lookup with the codes the batch scorer accepts."""
    return fc.station_directory(read_table(spark, tables_dir, "radar_sites"))


STATION_DIRECTORY_SQL = """
SELECT *, length(radar_id) = 4 AND substr(radar_id, 1, 1) IN ('K', 'P', 'T') AS accepted FROM radar_sites
"""


def batch_predictions(spark: SparkSession, tables_dir: str, run_id: str | None = None, now=None) -> DataFrame:
    """One run's scores (default: the run scored last) as located, numbered prediction records."""
    scores = read_table(spark, tables_dir, "model_scores")
    rid = fc.latest_scored_run(scores) if run_id is None else run_id
    return fc.batch_predictions(scores, read_table(spark, tables_dir, "radar_sites"), rid, now)


BATCH_PREDICTIONS_SQL = f"""
WITH runsel AS (SELECT max({{'t': scored_at, 'r': run_id}}).r AS run_id FROM model_scores),
r AS (SELECT *, row_number() OVER (ORDER BY filename) - 1 AS pos, {radar_id_sql()} AS radar_id,
             1.0 / (1.0 + exp(-CAST(logit AS DOUBLE))) AS p
      FROM model_scores WHERE run_id = (SELECT run_id FROM runsel))
SELECT strftime(coalesce({scan_ts_sql()}, scored_at AT TIME ZONE 'UTC'), '%Y-%m-%dT%H:%M:%SZ') AS timestamp,
       'scan_' || lpad(CAST(pos AS VARCHAR), 6, '0') AS scan_id,
       CASE WHEN p > 0.5 THEN 1 ELSE 0 END AS tornado_detected, round_even(p, 4) AS probability,
       s.lat AS latitude, s.lon AS longitude, r.radar_id AS sensor, 'batch' AS source
FROM r JOIN radar_sites s ON s.radar_id = r.radar_id
WHERE NOT isnan(r.logit)
"""


def _records(spark: SparkSession, tables_dir: str, run_id: str | None):
    scores = read_table(spark, tables_dir, "model_scores")
    rid = fc.latest_scored_run(scores) if run_id is None else run_id
    return fc.lenient_records(read_table(spark, tables_dir, "radar_scans"), scores,
                              read_table(spark, tables_dir, "radar_sites"), rid)


def daily_forecast(spark: SparkSession, tables_dir: str, run_id: str | None = None, days=None) -> DataFrame:
    """Nested forecast per requested day (default: every scan date in the archive)."""
    if days is None:
        day_df = sc.available_dates(read_table(spark, tables_dir, "radar_scans")) \
            .select(F.col("scan_date").alias("target_date"))
    else:
        day_df = spark.createDataFrame([(d,) for d in days], "target_date date")
    return fc.daily_forecast(_records(spark, tables_dir, run_id), day_df)


_LENIENT_PARTS = "string_split(CASE WHEN starts_with(f.filename, 'processed_') THEN f.filename " \
                 "ELSE 'processed_' || f.filename END, '_')"
DAILY_FORECAST_SQL = f"""
WITH runsel AS (SELECT max({{'t': scored_at, 'r': run_id}}).r AS run_id FROM model_scores),
days AS (SELECT DISTINCT {scan_date_sql()} AS target_date FROM radar_scans
         WHERE filename LIKE '%.nc' AND {scan_date_sql()} IS NOT NULL),
f AS (SELECT DISTINCT filename, {scan_date_sql()} AS scan_date FROM radar_scans WHERE filename LIKE '%.nc'),
j AS (SELECT f.filename, f.scan_date, {_LENIENT_PARTS} AS parts,
             1.0 / (1.0 + exp(-CAST(s.logit AS DOUBLE))) AS tornado_probability
      FROM f JOIN model_scores s ON s.filename = f.filename
      WHERE s.run_id = (SELECT run_id FROM runsel) AND NOT isnan(s.logit) AND f.scan_date IS NOT NULL),
k AS (SELECT *, CASE WHEN len(parts) >= 4 THEN parts[4] END AS tt, CASE WHEN len(parts) >= 5 THEN parts[5] END AS rr
      FROM j),
ok AS (SELECT *, rr IS NOT NULL AND tt IS NOT NULL AND regexp_matches(tt, '^\\d{{6}}$')
                 AND CAST(substr(tt, 1, 2) AS INT) < 24 AND CAST(substr(tt, 3, 2) AS INT) < 60
                 AND CAST(substr(tt, 5, 2) AS INT) < 60 AS good FROM k),
rec AS (SELECT scan_date, CASE WHEN good THEN rr ELSE 'UNKNOWN' END AS radar_id,
               strftime(scan_date, '%Y-%m-%d') || 'T' ||
               CASE WHEN good THEN substr(tt, 1, 2) || ':' || substr(tt, 3, 2) || ':' || substr(tt, 5, 2)
                    ELSE '00:00:00' END || 'Z' AS timestamp, tornado_probability FROM ok),
loc AS (SELECT r.*, coalesce(s.lat, 0.0) AS lat, coalesce(s.lon, 0.0) AS lon
        FROM rec r LEFT JOIN radar_sites s ON s.radar_id = r.radar_id)
SELECT d.target_date,
       coalesce(list({{'radar_id': radar_id, 'sensor': radar_id, 'lat': lat, 'lon': lon,
                       'tornado_probability': tornado_probability, 'timestamp': timestamp}}
                     ORDER BY timestamp, radar_id, tornado_probability)
                FILTER (WHERE radar_id IS NOT NULL), []) AS predictions
FROM days d LEFT JOIN loc l ON l.scan_date = d.target_date GROUP BY d.target_date
"""


def forecast_predictions(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Daily forecasts of every scan date flattened into service prediction rows."""
    forecasts = daily_forecast(spark, tables_dir, run_id)
    return fc.forecast_predictions(forecasts)


FORECAST_PREDICTIONS_SQL = "WITH fc AS (" + DAILY_FORECAST_SQL + """)
SELECT target_date, p.timestamp AS timestamp, 'api_' || lpad(CAST(i AS VARCHAR), 4, '0') AS scan_id,
       CASE WHEN p.tornado_probability > 0.5 THEN 1 ELSE 0 END AS tornado_detected,
       p.tornado_probability AS probability, p.lat AS latitude, p.lon AS longitude, p.sensor AS sensor,
       'api' AS source
FROM (SELECT target_date, unnest(predictions) AS p, generate_subscripts(predictions, 1) - 1 AS i FROM fc)
"""
