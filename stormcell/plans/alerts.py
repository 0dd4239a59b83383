"""Jobs over stored predictions: validation, station state, alerts and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormcell.functions.geo import DEFAULT_POINT
from stormcell.operators import alerts as al
from stormcell.operators import predictions as pr
from stormcell.plans.sql_common import ALERT_INPUTS_CTE, VALID_PREDICTIONS_CTE, haversine_sql, radar_id_sql, scan_date_sql
from stormcell.sources.stored import stored
from stormcell.sources.tables import read_table


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.valid_predictions(read_table(spark, tables_dir, "scan_predictions"))


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest state per (day, station), written once per call: it holds at most one row
    per station and day, and alert jobs read it several times (day list, detections)."""
    return stored(pr.latest_per_station(_valid(spark, tables_dir)), "latest-states")


def prediction_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored prediction rows breaking each validation rule."""
    return pr.prediction_violations(read_table(spark, tables_dir, "scan_predictions"))


PREDICTION_VIOLATIONS_SQL = "WITH " + VALID_PREDICTIONS_CTE + """
SELECT rule, violations FROM (
  SELECT count_if(timestamp_missing) AS timestamp_missing,
         count_if(timestamp_unparseable) AS timestamp_unparseable,
         count_if(scan_id_missing) AS scan_id_missing,
         count_if(sensor_missing) AS sensor_missing,
         count_if(flag_missing) AS flag_missing,
         count_if(flag_not_binary) AS flag_not_binary,
         count_if(probability_missing) AS probability_missing,
         count_if(probability_out_of_range) AS probability_out_of_range,
         count_if(latitude_out_of_range) AS latitude_out_of_range,
         count_if(longitude_out_of_range) AS longitude_out_of_range,
         count_if(timestamp_missing OR timestamp_unparseable OR scan_id_missing OR sensor_missing
                  OR flag_missing OR flag_not_binary OR probability_missing OR probability_out_of_range
                  OR latitude_out_of_range OR longitude_out_of_range) AS any_rule
  FROM rules
) UNPIVOT (violations FOR rule IN (timestamp_missing, timestamp_unparseable, scan_id_missing, sensor_missing,
          flag_missing, flag_not_binary, probability_missing, probability_out_of_range,
          latitude_out_of_range, longitude_out_of_range, any_rule))
"""


def valid_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored prediction rows passing every rule, with parsed ``ts`` and ``day``."""
    return _valid(spark, tables_dir)


VALID_PREDICTIONS_SQL = "WITH " + VALID_PREDICTIONS_CTE + "\nSELECT * FROM valid"


def latest_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's latest valid prediction of each day."""
    return pr.latest_per_station(_valid(spark, tables_dir))


LATEST_PER_STATION_SQL = "WITH " + VALID_PREDICTIONS_CTE + "\nSELECT * FROM latest"


def clear_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clear rows of stations with no detection that day."""
    return pr.clear_stations(_valid(spark, tables_dir))


CLEAR_STATIONS_SQL = "WITH " + VALID_PREDICTIONS_CTE + """
SELECT day, sensor, ts, scan_id, probability, latitude, longitude FROM valid v
WHERE tornado_detected = 0
  AND NOT EXISTS (SELECT 1 FROM valid d WHERE d.tornado_detected = 1 AND d.day = v.day AND d.sensor = v.sensor)
"""


def preferred_predictions(spark: SparkSession, tables_dir: str, mode: str = "online") -> DataFrame:
    """Per day, live rows if any, else stored rows."""
    return pr.preferred_predictions(_valid(spark, tables_dir), mode)


PREFERRED_PREDICTIONS_SQL = "WITH " + VALID_PREDICTIONS_CTE + """,
live AS (SELECT * FROM valid WHERE source = 'api'),
stored AS (SELECT * FROM valid WHERE source = 'batch')
SELECT day, ts, scan_id, tornado_detected, probability, latitude, longitude, sensor, source, 'live' AS chosen FROM live
UNION ALL
SELECT day, ts, scan_id, tornado_detected, probability, latitude, longitude, sensor, source, 'stored' AS chosen
FROM stored WHERE day NOT IN (SELECT day FROM live)
"""


def merged_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days with live or stored predictions, newest first."""
    return pr.merged_dates(_valid(spark, tables_dir))


MERGED_DATES_SQL = "WITH " + VALID_PREDICTIONS_CTE + """
SELECT day, bool_or(source = 'api') AS in_live, bool_or(source = 'batch') AS in_stored
FROM valid WHERE source IN ('api', 'batch') GROUP BY day ORDER BY day DESC
"""


def proximity_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert state of every watched location on every day with a valid prediction."""
    return al.proximity_alerts(_latest(spark, tables_dir), read_table(spark, tables_dir, "watch_locations"))


PROXIMITY_ALERTS_SQL = "WITH " + ALERT_INPUTS_CTE + "\nSELECT * FROM alerts"


def alert_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which each watched location's alert is raised or cleared."""
    return al.alert_transitions(proximity_alerts(spark, tables_dir))


ALERT_TRANSITIONS_SQL = "WITH " + ALERT_INPUTS_CTE + """,
marked AS (
  SELECT location_id, day, lag(day) OVER (PARTITION BY location_id ORDER BY day) AS previous_day,
         alert, coalesce(lag(alert) OVER (PARTITION BY location_id ORDER BY day), false) AS was_alert,
         stations_in_range, closest_km, nearest_sensor
  FROM alerts)
SELECT location_id, day, previous_day,
       CASE WHEN alert AND NOT was_alert THEN 'raised' ELSE 'cleared' END AS change,
       stations_in_range, closest_km, nearest_sensor
FROM marked WHERE alert <> was_alert
"""


def nearest_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten closest detections of each location and day."""
    return al.nearest_detections(_latest(spark, tables_dir), read_table(spark, tables_dir, "watch_locations"))


NEAREST_DETECTIONS_SQL = "WITH " + ALERT_INPUTS_CTE + """
SELECT location_id, day, CAST(rank AS INTEGER) AS rank, sensor, dist AS distance_km, probability FROM (
  SELECT *, row_number() OVER (PARTITION BY location_id, day ORDER BY dist, sensor) AS rank FROM pairs)
WHERE rank <= 10
"""


def distance_ranking(spark: SparkSession, tables_dir: str,
                     lat: float = DEFAULT_POINT[0], lon: float = DEFAULT_POINT[1]) -> DataFrame:
    """Latest station states of each day ranked by distance from a point."""
    return al.distance_ranking(_latest(spark, tables_dir), lat, lon)


DISTANCE_RANKING_SQL = "WITH " + VALID_PREDICTIONS_CTE + f""",
d AS (SELECT *, round_even({haversine_sql('37.6872', '-97.3301', 'latitude', 'longitude')}, 1) AS distance_km
      FROM latest)
SELECT day, sensor, distance_km, CAST(rank() OVER (PARTITION BY day ORDER BY distance_km) AS INTEGER) AS rank,
       tornado_detected, probability
FROM d ORDER BY day, distance_km, sensor
"""


def network_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: reporting and detecting stations and locations on alert."""
    latest = _latest(spark, tables_dir)
    alerts = al.proximity_alerts(latest, read_table(spark, tables_dir, "watch_locations"))
    return al.network_summary(latest, alerts)


NETWORK_SUMMARY_SQL = "WITH " + ALERT_INPUTS_CTE + """
SELECT s.day, s.stations, s.detecting, 100.0 * s.detecting / s.stations AS detecting_pct,
       coalesce(a.n, 0) AS locations_on_alert
FROM (SELECT day, count(*) AS stations, count_if(tornado_detected = 1) AS detecting FROM latest GROUP BY day) s
LEFT JOIN (SELECT day, count_if(alert) AS n FROM alerts GROUP BY day) a ON a.day = s.day
"""


def map_features(spark: SparkSession, tables_dir: str, active_only: bool = False) -> DataFrame:
    """Marker rows behind the alert map."""
    return al.map_features(_latest(spark, tables_dir), active_only)


MAP_FEATURES_SQL = "WITH " + VALID_PREDICTIONS_CTE + """
SELECT day, sensor, CASE WHEN tornado_detected = 1 THEN 'detection' ELSE 'clear' END AS kind,
       latitude, longitude, probability,
       CASE WHEN tornado_detected = 1 THEN 12.0 + 10.0 * probability ELSE 5.0 END AS marker_size
FROM latest
"""


def alert_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Human-readable alert lines per location and day."""
    locations = read_table(spark, tables_dir, "watch_locations")
    return al.alert_report(al.proximity_alerts(_latest(spark, tables_dir), locations), locations)


ALERT_REPORT_SQL = "WITH " + ALERT_INPUTS_CTE + r"""
SELECT a.location_id, a.day, regexp_replace(w.name, '^\s+|\s+$', '', 'g') AS name,
       strftime(a.day, '%d - %m - %Y') AS day_text,
       CASE WHEN a.alert THEN 'ALERT' ELSE 'SAFE' END AS status_text,
       printf('%.1f%%', round_even(100.0 * a.max_probability, 1)) AS probability_text,
       CASE WHEN a.closest_km IS NULL THEN '-' ELSE printf('%.1f km', round_even(a.closest_km, 1)) END AS closest_text,
       printf('%.4f, %.4f', round_even(w.lat, 4), round_even(w.lon, 4)) AS position_text
FROM alerts a JOIN watch_locations w ON w.location_id = a.location_id
"""


def station_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silent days of each station, so that a silent radar is not mistaken for a clear one."""
    return pr.station_gaps(_valid(spark, tables_dir))


STATION_GAPS_SQL = "WITH " + VALID_PREDICTIONS_CTE + """,
bounds AS (SELECT sensor, min(day) AS a, max(day) AS b FROM valid GROUP BY sensor),
silent AS (
  SELECT sensor, CAST(d AS DATE) AS day FROM (SELECT sensor, unnest(generate_series(a, b, INTERVAL 1 DAY)) AS d FROM bounds)
  EXCEPT SELECT sensor, day FROM valid),
near AS (
  SELECT s.sensor, s.day, max(v.day) FILTER (WHERE v.day < s.day) AS last_report, min(v.day) FILTER (WHERE v.day > s.day) AS next_report
  FROM silent s JOIN (SELECT DISTINCT sensor, day FROM valid) v ON v.sensor = s.sensor GROUP BY s.sensor, s.day)
SELECT *, CAST(next_report - last_report - 1 AS INTEGER) AS gap_days FROM near
"""


def warning_verification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, how often its predictions caught, missed or falsely reported a tornado."""
    return pr.warning_verification(_valid(spark, tables_dir), read_table(spark, tables_dir, "scan_catalog"))


WARNING_VERIFICATION_SQL = "WITH " + VALID_PREDICTIONS_CTE + f""",
names AS (SELECT string_split(filename, '/')[-1] AS base, category FROM scan_catalog),
known AS (SELECT {radar_id_sql("base")} AS sensor, {scan_date_sql("base")} AS day, category FROM names),
days AS (
  SELECT k.sensor, k.day, k.tor, EXISTS (SELECT 1 FROM valid v WHERE v.sensor = k.sensor AND v.day = k.day) AS covered,
         EXISTS (SELECT 1 FROM valid v WHERE v.sensor = k.sensor AND v.day = k.day AND v.tornado_detected = 1) AS detected
  FROM (SELECT sensor, day, bool_or(category = 'TOR') AS tor FROM known
        WHERE sensor IS NOT NULL AND day IS NOT NULL GROUP BY sensor, day) k),
c AS (
  SELECT sensor, count_if(tor AND detected) AS hits, count_if(tor AND covered AND NOT detected) AS misses,
         count_if(NOT tor AND detected) AS false_alarms, count_if(NOT tor AND covered AND NOT detected) AS clear,
         count_if(NOT covered) AS uncovered FROM days GROUP BY sensor)
SELECT *, CASE WHEN hits + misses > 0 THEN hits / (hits + misses) END AS hit_rate,
       CASE WHEN hits + false_alarms > 0 THEN false_alarms / (hits + false_alarms) END AS false_alarm_ratio FROM c
"""


def alert_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every watched location and day: on alert, safe, or out of reach of any station that reported."""
    return al.alert_coverage(_latest(spark, tables_dir), read_table(spark, tables_dir, "watch_locations"),
                             read_table(spark, tables_dir, "radar_sites"))


ALERT_COVERAGE_SQL = "WITH " + ALERT_INPUTS_CTE + f""",
reports AS (
  SELECT l.location_id, t.day, count(*) AS reporting FROM locs l JOIN latest t
    ON round_even({haversine_sql('l.lat', 'l.lon', 't.latitude', 't.longitude')}, 1) <= l.radius
  GROUP BY l.location_id, t.day),
near AS (
  SELECT l.location_id, s.radar_id FROM locs l JOIN radar_sites s
    ON round_even({haversine_sql('l.lat', 'l.lon', 's.lat', 's.lon')}, 1) <= l.radius),
quiet AS (
  SELECT n.location_id, d.day, count(*) AS silent FROM near n JOIN days d ON true
  WHERE NOT EXISTS (SELECT 1 FROM latest t WHERE t.day = d.day AND t.sensor = n.radar_id)
  GROUP BY n.location_id, d.day)
SELECT a.location_id, a.day, coalesce(r.reporting, 0) AS reporting, coalesce(q.silent, 0) AS silent,
       CASE WHEN a.alert THEN 'alert' WHEN r.reporting > 0 THEN 'safe' ELSE 'unknown' END AS status
FROM alerts a LEFT JOIN reports r ON r.location_id = a.location_id AND r.day = a.day
LEFT JOIN quiet q ON q.location_id = a.location_id AND q.day = a.day
"""


def warning_lead_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long before or after each catalogued tornado its station's predictions first showed it."""
    return pr.warning_lead_times(_valid(spark, tables_dir), read_table(spark, tables_dir, "scan_catalog"))


_STORM_NAME = "string_split(filename, '/')[-1]"
WARNING_LEAD_TIMES_SQL = "WITH " + VALID_PREDICTIONS_CTE + f""",
storm AS (
  SELECT DISTINCT filename, start_time AT TIME ZONE 'UTC' AS start_time, ef_number, {radar_id_sql(_STORM_NAME)} AS sensor
  FROM scan_catalog WHERE category = 'TOR' AND {radar_id_sql(_STORM_NAME)} IS NOT NULL),
track AS (
  SELECT sensor, day, ts, tornado_detected AS flag FROM valid
  QUALIFY row_number() OVER (PARTITION BY sensor, ts ORDER BY probability DESC, scan_id, tornado_detected DESC) = 1),
facts AS (
  SELECT s.*,
    (SELECT count(*) FROM track t WHERE t.sensor = s.sensor AND t.day = CAST(s.start_time AS DATE)) AS n,
    (SELECT max(ts) FROM track t WHERE t.sensor = s.sensor AND t.day = CAST(s.start_time AS DATE) AND ts <= s.start_time AND flag = 1) AS last_hit,
    (SELECT max(ts) FROM track t WHERE t.sensor = s.sensor AND t.day = CAST(s.start_time AS DATE) AND ts <= s.start_time AND flag = 0) AS last_clear,
    (SELECT min(ts) FROM track t WHERE t.sensor = s.sensor AND t.day = CAST(s.start_time AS DATE) AND ts > s.start_time AND flag = 1) AS next_hit
  FROM storm s),
told AS (
  SELECT *, CASE WHEN n = 0 THEN 'silent' WHEN last_hit > coalesce(last_clear, TIMESTAMP '1900-01-01') THEN 'ahead'
                 WHEN next_hit IS NOT NULL THEN 'late' ELSE 'missed' END AS outcome FROM facts),
dated AS (
  SELECT *, CASE outcome WHEN 'late' THEN next_hit WHEN 'ahead' THEN (
    SELECT min(ts) FROM track t WHERE t.sensor = f.sensor AND t.day = CAST(f.start_time AS DATE) AND flag = 1
      AND ts > coalesce(f.last_clear, TIMESTAMP '1900-01-01')) END AS detected_at FROM told f)
SELECT filename, start_time, ef_number, sensor, outcome, detected_at, (epoch_us(start_time) - epoch_us(detected_at)) / 1e6 AS lead_seconds
FROM dated
"""
