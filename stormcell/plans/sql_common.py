"""SQL fragments shared by the reference queries (DuckDB dialect)."""

# Validated prediction rows: the same rules as stormcell.functions.validation.
VALID_PREDICTIONS_CTE = r"""
p0 AS (
  SELECT "timestamp", scan_id, tornado_detected, probability, latitude, longitude, sensor, source,
         written_at AT TIME ZONE 'UTC' AS written_at,
         CASE WHEN regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}Z?$')
              THEN try_strptime(replace(substr(regexp_replace("timestamp", 'Z$', ''), 1, 19), 'T', ' '),
                                '%Y-%m-%d %H:%M:%S') END AS ts
  FROM scan_predictions
),
rules AS (
  SELECT *,
    "timestamp" IS NULL AS timestamp_missing,
    "timestamp" IS NOT NULL AND ts IS NULL AS timestamp_unparseable,
    scan_id IS NULL AS scan_id_missing,
    sensor IS NULL AS sensor_missing,
    tornado_detected IS NULL AS flag_missing,
    tornado_detected IS NOT NULL AND tornado_detected NOT IN (0, 1) AS flag_not_binary,
    (probability IS NULL OR isnan(probability)) AS probability_missing,
    NOT (probability IS NULL OR isnan(probability)) AND (probability < 0 OR probability > 1) AS probability_out_of_range,
    (latitude IS NULL OR isnan(latitude) OR latitude < -90 OR latitude > 90) AS latitude_out_of_range,
    (longitude IS NULL OR isnan(longitude) OR longitude < -180 OR longitude > 180) AS longitude_out_of_range
  FROM p0
),
valid AS (
  SELECT "timestamp", scan_id, tornado_detected, probability, latitude, longitude, sensor, source,
         written_at, ts, CAST(ts AS DATE) AS day
  FROM rules
  WHERE NOT (timestamp_missing OR timestamp_unparseable OR scan_id_missing OR sensor_missing
             OR flag_missing OR flag_not_binary OR probability_missing OR probability_out_of_range
             OR latitude_out_of_range OR longitude_out_of_range)
),
latest AS (
  SELECT day, sensor, ts, scan_id, tornado_detected, probability, latitude, longitude, source
  FROM (SELECT *, row_number() OVER (PARTITION BY day, sensor
          ORDER BY ts DESC, probability DESC, scan_id, tornado_detected, latitude, longitude,
                   source ASC NULLS FIRST) AS rn
        FROM valid)
  WHERE rn = 1
)"""


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Haversine distance in km, same operation order as the Spark expression."""
    p1 = f"({lat1} * 0.017453292519943295)"
    p2 = f"({lat2} * 0.017453292519943295)"
    dlat = f"({p2} - {p1})"
    dlon = f"(({lon2} * 0.017453292519943295) - ({lon1} * 0.017453292519943295))"
    a = f"(pow(sin({dlat} / 2), 2) + cos({p1}) * cos({p2}) * pow(sin({dlon} / 2), 2))"
    return f"(12742.0 * asin(least(1.0, sqrt({a}))))"


ALERT_INPUTS_CTE = VALID_PREDICTIONS_CTE + f""",
locs AS (
  SELECT location_id, lat, lon, coalesce(radius_km, 200.0) AS radius
  FROM watch_locations WHERE lat IS NOT NULL AND lon IS NOT NULL
),
dets AS (SELECT * FROM latest WHERE tornado_detected = 1),
days AS (
  SELECT day, coalesce(max(CASE WHEN tornado_detected = 1 THEN probability END), 0.0) AS max_probability
  FROM latest GROUP BY day
),
pairs AS (
  SELECT l.location_id, d.day, d.sensor, d.probability, l.radius,
         round_even({haversine_sql('l.lat', 'l.lon', 'd.latitude', 'd.longitude')}, 1) AS dist
  FROM locs l JOIN dets d ON TRUE
),
alerts AS (
  SELECT l.location_id, dy.day,
         count(i.dist) > 0 AS alert,
         count(i.dist) AS stations_in_range,
         min(i.dist) AS closest_km,
         dy.max_probability,
         coalesce(min(i.sensor), 'NONE') AS status_sensor,
         first(i.sensor ORDER BY i.dist, i.sensor) FILTER (WHERE i.dist IS NOT NULL) AS nearest_sensor
  FROM locs l JOIN days dy ON TRUE
  LEFT JOIN (SELECT * FROM pairs WHERE dist <= radius) i ON i.location_id = l.location_id AND i.day = dy.day
  GROUP BY l.location_id, dy.day, dy.max_probability
)"""


def scan_date_sql(col: str = "filename") -> str:
    tok = f"regexp_extract({col}, '_(\\d{{6}})_', 1)"
    return f"(CASE WHEN {tok} <> '' THEN CAST(try_strptime('20' || {tok}, '%Y%m%d') AS DATE) END)"


def scan_ts_sql(col: str = "filename") -> str:
    d = f"regexp_extract({col}, '_(\\d{{6}})_(\\d{{6}})_', 1)"
    t = f"regexp_extract({col}, '_(\\d{{6}})_(\\d{{6}})_', 2)"
    return f"(CASE WHEN {d} <> '' THEN try_strptime('20' || {d} || {t}, '%Y%m%d%H%M%S') END)"


def year_dir_sql(col: str = "path") -> str:
    tok = f"regexp_extract({col}, '(?:^|/)(\\d{{4}})/[^/]*$', 1)"
    return f"(CASE WHEN {tok} <> '' THEN CAST({tok} AS INTEGER) END)"


def radar_id_sql(col: str = "filename") -> str:
    tok = f"split_part(replace({col}, 'processed_', ''), '_', 4)"
    return f"(CASE WHEN length({tok}) = 4 AND substr({tok}, 1, 1) IN ('K', 'P', 'T') THEN {tok} END)"


def product_sql(arr: str) -> str:
    return f"list_reduce(list_prepend(1::BIGINT, list_transform({arr}, lambda x: x::BIGINT)), lambda a, b: a * b)"


VARIABLE_NAMES = ("dbz", "vel", "kdp", "rhohv", "zdr", "width")


def bad_reason_sql() -> str:
    any_var = " OR ".join(f"{v} IS NOT NULL" for v in VARIABLE_NAMES)
    mism = " OR ".join(f"({v} IS NOT NULL AND len({v}) <> {product_sql('shape')})" for v in VARIABLE_NAMES)
    return (f"(CASE WHEN dims IS NULL OR shape IS NULL THEN 'no_shape' "
            f"WHEN len(dims) <> len(shape) THEN 'rank_mismatch' "
            f"WHEN len(list_filter(shape, lambda x: x IS NULL OR x < 1)) > 0 THEN 'bad_size' "
            f"WHEN NOT ({any_var}) THEN 'no_variables' "
            f"WHEN {mism} THEN 'length_mismatch' END)")


GOOD_SCANS_CTE = f"""
good0 AS (SELECT * FROM radar_scans WHERE filename LIKE '%.nc' AND {bad_reason_sql()} IS NULL),
good AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY filename ORDER BY path) AS rn FROM good0) WHERE rn = 1)"""


# Labelled usable scans and the per-class split quotas (integer largest remainder).
TORNADO_NAMES_CTE = """
tor AS (SELECT DISTINCT string_split(filename, '/')[-1] AS base FROM scan_catalog WHERE category = 'TOR')"""

SPLIT_QUOTAS_CTE = GOOD_SCANS_CTE + "," + TORNADO_NAMES_CTE + """,
lab AS (SELECT g.filename, CASE WHEN t.base IS NOT NULL THEN 1 ELSE 0 END AS label
        FROM (SELECT DISTINCT filename FROM good) g LEFT JOIN tor t ON t.base = replace(g.filename, 'processed_', '')),
cc AS (SELECT label, count(*) AS n_c FROM lab GROUP BY label),
q1 AS (SELECT *, sum(n_c) OVER () AS n FROM cc),
q2 AS (SELECT *, (n * 3 + 9) // 10 AS H FROM q1),
q3 AS (SELECT *, (H * n_c) // n AS q, (H * n_c) % n AS r FROM q2),
q4 AS (SELECT *, H - sum(q) OVER () AS short, row_number() OVER (ORDER BY r DESC, label) - 1 AS pos FROM q3),
q5 AS (SELECT *, q + CASE WHEN pos < short THEN 1 ELSE 0 END AS held, (H + 1) // 2 AS T FROM q4),
q6 AS (SELECT *, CASE WHEN H = 0 THEN 0 ELSE (T * held) // H END AS tq,
              CASE WHEN H = 0 THEN 0 ELSE (T * held) % H END AS tr FROM q5),
q7 AS (SELECT *, T - sum(tq) OVER () AS tshort, row_number() OVER (ORDER BY tr DESC, label) - 1 AS tpos FROM q6),
quota AS (SELECT label, n_c, held, tq + CASE WHEN tpos < tshort THEN 1 ELSE 0 END AS test FROM q7)"""

SCORED_ROWS_BODY = """
rows0 AS (
  SELECT s.run_id, s.filename, s.logit, NOT isnan(s.logit) AS usable,
         CASE WHEN t.base IS NOT NULL THEN 1 ELSE 0 END AS label,
         1.0 / (1.0 + exp(-CAST(s.logit AS DOUBLE))) AS probability
  FROM model_scores s LEFT JOIN tor t ON t.base = replace(s.filename, 'processed_', '')
),
srows AS (SELECT *, CASE WHEN NOT isnan(probability) AND probability > 0.5 THEN 1 ELSE 0 END AS predicted FROM rows0),
cm AS (
  SELECT run_id, count_if(usable) AS n, count_if(NOT usable) AS n_skipped,
         count_if(usable AND label = 1 AND predicted = 1) AS tp, count_if(usable AND label = 0 AND predicted = 1) AS fp,
         count_if(usable AND label = 1 AND predicted = 0) AS fn, count_if(usable AND label = 0 AND predicted = 0) AS tn
  FROM srows GROUP BY run_id
),
pc AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
            CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
            CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
            CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
            tp + fn AS s1, tn + fp AS s0
  FROM cm
),
pc2 AS (
  SELECT *, CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1_1,
            CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f1_0
  FROM pc
),
pts AS (
  SELECT run_id, probability, count_if(label = 1) AS pos, count_if(label = 0) AS neg
  FROM srows WHERE usable GROUP BY run_id, probability
),
tot AS (SELECT run_id, sum(pos) AS P, sum(neg) AS N, count(*) AS D FROM pts GROUP BY run_id),
cum AS (
  SELECT p.*, t.P, t.N, t.D,
         sum(pos) OVER (PARTITION BY p.run_id ORDER BY probability DESC) AS cum_pos,
         sum(neg) OVER (PARTITION BY p.run_id ORDER BY probability DESC) AS cum_neg,
         row_number() OVER (PARTITION BY p.run_id ORDER BY probability DESC) AS k
  FROM pts p JOIN tot t ON t.run_id = p.run_id
),
rank_metrics AS (
  SELECT run_id,
         CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * (cum_pos - pos / 2.0)) / (max(P) * max(N)) END AS roc_auc,
         CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(pos / P * (cum_pos / (cum_pos + cum_neg))) END AS average_precision
  FROM cum GROUP BY run_id
)"""

SCORED_ROWS_CTE = TORNADO_NAMES_CTE + "," + SCORED_ROWS_BODY
