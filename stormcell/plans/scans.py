"""Jobs over the raw scan archive: listing, identity, quality, preprocessing and inventory."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcell.functions import names as nm
from stormcell.operators import scans as sc
from stormcell.operators.content_tree import content_tree
from stormcell.plans.sql_common import (GOOD_SCANS_CTE, VARIABLE_NAMES, bad_reason_sql, product_sql,
                                        radar_id_sql, scan_date_sql, scan_ts_sql, year_dir_sql)
from stormcell.session import shared_dir
from stormcell.sources.archives import archive_files, archive_members
from stormcell.sources.scan_folders import list_folder, unpack_archives
from stormcell.sources.stored import stored
from stormcell.sources.tables import read_table


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "radar_scans")


def list_scans(spark: SparkSession, tables_dir: str, year: int | None = None) -> DataFrame:
    """Every scan file below the archive root, optionally for one year."""
    return sc.list_scans(_raw(spark, tables_dir), year)


LIST_SCANS_SQL = f"SELECT path, length, {year_dir_sql()} AS year FROM radar_scans WHERE filename LIKE '%.nc'"


def scan_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scan file name parsed into date, time and station, strictly and leniently."""
    return sc.scan_identity(_raw(spark, tables_dir))


_LENIENT = """
    CASE WHEN starts_with(filename, 'processed_') THEN filename ELSE 'processed_' || filename END"""
SCAN_IDENTITY_SQL = f"""
WITH f AS (SELECT DISTINCT filename FROM radar_scans WHERE filename LIKE '%.nc'),
t AS (SELECT filename, string_split({_LENIENT}, '_') AS parts FROM f),
u AS (SELECT filename,
        CASE WHEN len(parts) >= 4 THEN parts[4] END AS tt,
        CASE WHEN len(parts) >= 5 THEN parts[5] END AS rr FROM t),
v AS (SELECT *, rr IS NOT NULL AND tt IS NOT NULL AND regexp_matches(tt, '^\\d{{6}}$')
               AND CAST(substr(tt, 1, 2) AS INT) < 24 AND CAST(substr(tt, 3, 2) AS INT) < 60
               AND CAST(substr(tt, 5, 2) AS INT) < 60 AS ok FROM u)
SELECT filename, {scan_date_sql()} AS scan_date, {scan_ts_sql()} AS scan_ts, {radar_id_sql()} AS radar_id,
       CASE WHEN ok THEN rr ELSE 'UNKNOWN' END AS lenient_radar,
       CASE WHEN ok THEN substr(tt, 1, 2) || ':' || substr(tt, 3, 2) || ':' || substr(tt, 5, 2) END AS lenient_time
FROM v
"""


def available_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid scan dates, newest first, with file counts."""
    return sc.available_dates(_raw(spark, tables_dir))


AVAILABLE_DATES_SQL = f"""
SELECT scan_date, count(*) AS scans FROM (
  SELECT {scan_date_sql()} AS scan_date FROM radar_scans WHERE filename LIKE '%.nc')
WHERE scan_date IS NOT NULL GROUP BY scan_date ORDER BY scan_date DESC
"""


def scans_for_date(spark: SparkSession, tables_dir: str, day: datetime.date | None = None) -> DataFrame:
    """Scan files of one day; by default the newest day in the archive."""
    raw = _raw(spark, tables_dir)
    if day is None:
        newest = sc.scan_files(raw).agg(F.max(nm.scan_date("filename"))).scalar()
        return sc.scans_for_date(raw, newest)
    return sc.scans_for_date(raw, day)


SCANS_FOR_DATE_SQL = f"""
SELECT path, filename FROM radar_scans
WHERE filename LIKE '%.nc'
  AND {scan_date_sql()} = (SELECT max({scan_date_sql()}) FROM radar_scans WHERE filename LIKE '%.nc')
"""


def quarantined_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan files that cannot be used, with the reason."""
    return sc.quarantined_scans(_raw(spark, tables_dir))


_FIRST_MISMATCH = "CASE " + " ".join(
    f"WHEN {v} IS NOT NULL AND len({v}) <> {product_sql('shape')} THEN '{v}'" for v in VARIABLE_NAMES) + " END"
QUARANTINED_SCANS_SQL = f"""
SELECT path, filename, reason, CASE WHEN reason = 'length_mismatch' THEN {_FIRST_MISMATCH} END AS variable
FROM (SELECT *, {bad_reason_sql()} AS reason FROM radar_scans WHERE filename LIKE '%.nc')
WHERE reason IS NOT NULL
"""


def preprocess_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked, filled and scaled scans, one per usable file."""
    return sc.preprocess_scans(_raw(spark, tables_dir))


def _scale_sql(v: str) -> str:
    lo, hi = sc.SCALING_BOUNDS[v]
    return (f"list_transform({v}, lambda x: CAST(least(greatest((coalesce(CASE WHEN isnan(x) THEN 0 ELSE x END, 0)::DOUBLE"
            f" - ({lo})::DOUBLE) / ({hi - lo})::DOUBLE, 0.0), 1.0) AS FLOAT))")


PREPROCESS_SCANS_SQL = "WITH " + GOOD_SCANS_CTE + f"""
SELECT filename, {year_dir_sql()} AS year, {scan_date_sql()} AS scan_date, dims, shape,
       {', '.join(_scale_sql(v) + ' AS ' + v for v in VARIABLE_NAMES)},
       list_transform(dbz, lambda x: CAST(CASE WHEN x IS NULL OR isnan(x) THEN 0.0 ELSE 1.0 END AS FLOAT)) AS mask
FROM good
"""


def scan_structure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan files counted by variables carried and axis names and sizes."""
    return sc.scan_structure_summary(_raw(spark, tables_dir))


_VARS_SQL = "list_sort(list_filter([" + ", ".join(
    f"CASE WHEN {v} IS NOT NULL THEN '{v}' END" for v in VARIABLE_NAMES) + "], lambda x: x IS NOT NULL))"
SCAN_STRUCTURE_SUMMARY_SQL = f"""
SELECT variables, dims, shape, count(*) AS files FROM (
  SELECT {_VARS_SQL} AS variables, dims, shape FROM radar_scans WHERE filename LIKE '%.nc')
GROUP BY variables, dims, shape
"""


def scan_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per variable: scans carrying it, cells, missing and out-of-bounds cells over usable scans."""
    return sc.scan_quality_profile(_raw(spark, tables_dir))


SCAN_QUALITY_PROFILE_SQL = "WITH " + GOOD_SCANS_CTE + ",\n" + "per AS (" + " UNION ALL ".join(
    f"SELECT '{v}' AS variable, {v} IS NOT NULL AS present, coalesce(len({v}), 0) AS cells, "
    f"coalesce(len(list_filter({v}, lambda x: x IS NULL OR isnan(x))), 0) AS missing, "
    f"coalesce(len(list_filter({v}, lambda x: NOT (x IS NULL OR isnan(x)) AND (x < {lo} OR x > {hi}))), 0) AS oob FROM good"
    for v, (lo, hi) in sc.SCALING_BOUNDS.items()) + """)
SELECT variable, count_if(present)::BIGINT AS scans_with, sum(cells)::BIGINT AS cells,
       sum(missing)::BIGINT AS missing, sum(oob)::BIGINT AS out_of_bounds
FROM per GROUP BY variable
"""


def ingest_scan_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive year: file counts, size in MiB, variables present and a content fingerprint."""
    return sc.ingest_scan_inventory(_raw(spark, tables_dir))


def scan_content_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content fingerprints of all scans by file, day, year and archive."""
    return stored(content_tree(_raw(spark, tables_dir)), "content-tree")


def read_scan_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file of the scan archives with its content; an archive that is cut off gives one row without a path."""
    return archive_files(read_table(spark, tables_dir, "scan_archives"))


def scan_archive_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members and bytes read back from each scan archive, checked against the listing of scan files."""
    archives = read_table(spark, tables_dir, "scan_archives")
    return sc.scan_archive_inventory(archives, stored(archive_members(archives), "archive-members"),
                                     read_table(spark, tables_dir, "radar_scans"))


def scan_folder_audit(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Scan archives unpacked into year folders, and the files there that are missing, resized or not listed.

    Without a ``folder``, a new one is filled under the shared checkpoint folder.
    """
    folder = folder or shared_dir(spark, "scan-folders")
    unpack_archives(read_table(spark, tables_dir, "scan_archives"), folder)
    return sc.folder_audit(list_folder(spark, folder), _raw(spark, tables_dir))
