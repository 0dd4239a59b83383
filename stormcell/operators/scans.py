"""Scan archive operators: listing, identity, validation, preprocessing, profiles.

A scan is one row holding its axis names, axis sizes and one flat row-major
float array per radar variable, so preprocessing is a per-row projection with
no shuffle.  Element-wise array arithmetic uses Spark's higher-order functions
and stays in the JVM.
"""

from __future__ import annotations

from collections import OrderedDict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormcell.functions import names as nm
from stormcell.functions.scoring import round_half_even
from stormcell.sources.stored import stored

# Radar variables in training order, with the fixed bounds (lo, hi) each one
# is scaled by: (x - lo) / (hi - lo), clipped to [0, 1].
SCALING_BOUNDS = OrderedDict([
    ("dbz", (-32.0, 95.0)),
    ("vel", (-100.0, 100.0)),
    ("kdp", (-10.0, 10.0)),
    ("rhohv", (0.0, 1.05)),
    ("zdr", (-8.0, 15.0)),
    ("width", (0.0, 30.0)),
])
VARIABLES = list(SCALING_BOUNDS)

# Most copied file names the copy check broadcasts.  Copies are rare (a file
# listed again under a second folder); the bound is checked before the broadcast.
MAX_BROADCAST_COPIES = 1_000_000

SCAN_COLUMNS = ["filename", "year", "scan_date", "dims", "shape"] + VARIABLES + ["mask"]


def scan_files(raw: DataFrame) -> DataFrame:
    """Rows that are scan files (name ends in ``.nc``); side files are left out."""
    return raw.filter(nm.is_scan_file("filename"))


def list_scans(raw: DataFrame, year: int | None = None) -> DataFrame:
    """Every scan file with its size and archive year, optionally one year only."""
    out = scan_files(raw).select("path", "length", nm.year_dir("path").alias("year"))
    if year is not None:
        out = out.filter(F.col("year") == F.lit(int(year)))
    return out


def scan_identity(raw: DataFrame) -> DataFrame:
    """Date, time and station parsed from each distinct scan file name, strictly and leniently."""
    return scan_files(raw).select("filename").distinct().select(
        "filename",
        nm.scan_date("filename").alias("scan_date"),
        nm.scan_timestamp("filename").alias("scan_ts"),
        nm.radar_id("filename").alias("radar_id"),
        nm.lenient_radar("filename").alias("lenient_radar"),
        nm.lenient_time("filename").alias("lenient_time"),
    )


def available_dates(raw: DataFrame) -> DataFrame:
    """Distinct valid scan dates with their file counts, newest first."""
    return scan_files(raw).select(nm.scan_date("filename").alias("scan_date")) \
        .filter(F.col("scan_date").isNotNull()) \
        .groupBy("scan_date").agg(F.count("*").alias("scans")) \
        .orderBy(F.desc("scan_date"))


def scans_for_date(raw: DataFrame, day) -> DataFrame:
    """Scan files whose name carries the given date (a Column or a ``datetime.date``)."""
    d = day if isinstance(day, F.Column) else F.lit(day).cast("date")
    return scan_files(raw).filter(nm.scan_date("filename") == d).select("path", "filename")


def _shape_product():
    return F.aggregate("shape", F.lit(1).cast("long"), lambda acc, x: acc * x.cast("long"))


def bad_reason() -> F.Column:
    """Why a scan row cannot be used (NULL when it can), first failing check wins."""
    any_var = None
    for v in VARIABLES:
        any_var = F.col(v).isNotNull() if any_var is None else (any_var | F.col(v).isNotNull())
    mismatch = None
    for v in VARIABLES:
        m = F.col(v).isNotNull() & (F.size(v).cast("long") != _shape_product())
        mismatch = m if mismatch is None else (mismatch | m)
    return (F.when(F.col("dims").isNull() | F.col("shape").isNull(), F.lit("no_shape"))
            .when(F.size("dims") != F.size("shape"), F.lit("rank_mismatch"))
            .when(F.exists("shape", lambda x: x.isNull() | (x < 1)), F.lit("bad_size"))
            .when(~any_var, F.lit("no_variables"))
            .when(mismatch, F.lit("length_mismatch")))


def _first_mismatch() -> F.Column:
    out = F.lit(None).cast("string")
    for v in reversed(VARIABLES):
        out = F.when(F.col(v).isNotNull() & (F.size(v).cast("long") != _shape_product()), F.lit(v)).otherwise(out)
    return out


def quarantined_scans(raw: DataFrame) -> DataFrame:
    """Scan files that cannot be used, with the first reason and, for length errors, the variable."""
    r = scan_files(raw).withColumn("reason", bad_reason()).filter(F.col("reason").isNotNull())
    return r.select("path", "filename", "reason",
                    F.when(F.col("reason") == "length_mismatch", _first_mismatch()).alias("variable"))


def beside_scans(names: DataFrame) -> DataFrame:
    """Stored file names as they should be joined with scans.

    The names are counted: within ``MAX_BROADCAST_COPIES`` they are
    broadcast, so the scans, arrays and all, stream through the join without
    a shuffle whatever size the planner estimates for the names; beyond it
    the join shuffles by file name.
    """
    return F.broadcast(names) if names.count() <= MAX_BROADCAST_COPIES else names


def good_scans(raw: DataFrame) -> DataFrame:
    """Usable scan rows, one per file name.

    A file copied under a second directory keeps the copy with the smallest
    path.  Only the (filename, path) keys are aggregated to find copies.
    """
    good = scan_files(raw).filter(bad_reason().isNull())
    dup = stored(good.groupBy("filename").agg(F.count("*").alias("_copies"), F.min("path").alias("_keep"))
                 .filter(F.col("_copies") > 1).select("filename", "_keep"), "copied-names")
    return good.join(beside_scans(dup), "filename", "left") \
        .filter(F.col("_keep").isNull() | (F.col("path") == F.col("_keep"))).drop("_keep")


def signal_mask(var: str = "dbz") -> F.Column:
    """1.0 where the variable has a value (not NULL, not NaN), else 0.0; NULL if it is absent."""
    return F.transform(var, lambda x: F.when(x.isNull() | F.isnan(x), F.lit(0.0)).otherwise(F.lit(1.0))
                       .cast("float"))


def fill_and_scale(var: str) -> F.Column:
    """Missing cells become 0 (raw units), then ``(x - lo) / (hi - lo)`` clipped to [0, 1]."""
    lo, hi = SCALING_BOUNDS[var]
    return F.transform(var, lambda x: F.least(F.greatest(
        (F.when(x.isNull() | F.isnan(x), F.lit(0.0)).otherwise(x.cast("double")) - F.lit(lo)) / F.lit(hi - lo),
        F.lit(0.0)), F.lit(1.0)).cast("float"))


def preprocess_scans(raw: DataFrame, *also: str) -> DataFrame:
    """Masked, filled and scaled scans, one per usable file, with year and scan date; and the raw columns ``also``."""
    g = good_scans(raw)
    return g.select(
        *also,
        "filename",
        nm.year_dir("path").alias("year"),
        nm.scan_date("filename").alias("scan_date"),
        "dims", "shape",
        *[fill_and_scale(v).alias(v) for v in VARIABLES],
        signal_mask("dbz").alias("mask"),
    )


def _present_variables() -> F.Column:
    return F.array_sort(F.array_compact(F.array(*[F.when(F.col(v).isNotNull(), F.lit(v)) for v in VARIABLES])))


def scan_structure_summary(raw: DataFrame) -> DataFrame:
    """File counts by the set of variables carried and the axis names and sizes."""
    return scan_files(raw).select(_present_variables().alias("variables"), "dims", "shape") \
        .groupBy("variables", "dims", "shape").agg(F.count("*").alias("files"))


def scan_quality_profile(raw: DataFrame) -> DataFrame:
    """Per variable over usable scans: scans carrying it, cells, missing cells, out-of-bounds cells.

    Each scan is reduced to six small rows of counts with ``aggregate`` before
    any shuffle, so only counters cross the network.
    """
    g = good_scans(raw)
    per_var = []
    for v, (lo, hi) in SCALING_BOUNDS.items():
        arr = F.col(v)
        per_var.append(F.struct(
            F.lit(v).alias("variable"),
            arr.isNotNull().cast("long").alias("present"),
            F.coalesce(F.size(arr).cast("long"), F.lit(0)).alias("cells"),
            F.coalesce(F.aggregate(arr, F.lit(0).cast("long"),
                                   lambda acc, x: acc + F.when(x.isNull() | F.isnan(x), 1).otherwise(0)),
                       F.lit(0).cast("long")).alias("missing"),
            F.coalesce(F.aggregate(arr, F.lit(0).cast("long"),
                                   lambda acc, x: acc + F.when(~(x.isNull() | F.isnan(x))
                                                               & ((x < F.lit(lo)) | (x > F.lit(hi))), 1).otherwise(0)),
                       F.lit(0).cast("long")).alias("oob"),
        ))
    rows = g.select(F.explode(F.array(*per_var)).alias("r")).select("r.*")
    agg = rows.groupBy("variable").agg(
        F.sum("present").alias("scans_with"), F.sum("cells").alias("cells"),
        F.sum("missing").alias("missing"), F.sum("oob").alias("out_of_bounds"))
    # Every variable gets a row, also when no usable scan exists.
    all_vars = g.sparkSession.createDataFrame([(v,) for v in VARIABLES], "variable string")
    return all_vars.join(agg, "variable", "left").select(
        "variable", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("scans_with", "cells", "missing", "out_of_bounds")])


def _fingerprint(path: str, length: str) -> list:
    """Order-independent multiset hash of (path, length): sums of 32-bit halves of a 64-bit hash."""
    h = F.xxhash64(F.col(path), F.col(length))
    lo = F.col("_h").bitwiseAND(F.lit(0xFFFFFFFF))
    hi = F.shiftrightunsigned(F.col("_h"), 32)
    return [h.alias("_h")], [F.sum(lo).alias("_h_lo"), F.sum(hi).alias("_h_hi")]


def ingest_scan_inventory(raw: DataFrame) -> DataFrame:
    """Per archive year: scan files, all files, MiB, variables present and a content fingerprint.

    The fingerprint hashes the multiset of (path, length) with per-file
    hashes summed in 32-bit halves, so it is computed in one distributed
    aggregation without ordering, and equal listings give equal values.
    """
    hcols, hagg = _fingerprint("path", "length")
    rows = raw.select("path", "filename", "length", nm.year_dir("path").alias("year"),
                      F.when(nm.is_scan_file("filename"), _present_variables()).alias("_vars"),
                      *hcols).filter(F.col("year").isNotNull())
    agg = rows.groupBy("year").agg(
        F.count_if(nm.is_scan_file("filename")).alias("nc_files"),
        F.count("*").alias("all_files"),
        F.sum("length").alias("_bytes"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("_vars")))).alias("scan_variables"),
        *hagg)
    fp = F.sha2(F.concat_ws(":", F.col("all_files"), F.col("_bytes"), F.col("_h_lo"), F.col("_h_hi")), 256)
    return agg.select(
        "year", "nc_files", "all_files",
        round_half_even(F.col("_bytes").cast("double") / F.lit(1048576.0), 2).alias("total_mib"),
        "scan_variables", fp.alias("fingerprint"))


def scan_archive_inventory(archives: DataFrame, members: DataFrame, listing: DataFrame) -> DataFrame:
    """Per archive, what was read back from it against the listing of scan files.

    ``members`` holds one row per archived file and one with a null
    ``member`` per archive (see ``sources.archives.archive_members``).
    ``missing`` counts the listed scans of the archive's year that no
    readable archive of that year holds.
    """
    years = archives.select("archive_id", "name", "year")
    files = members.filter(F.col("member").isNotNull())
    names = listing.select(F.col("filename").alias("member")).distinct().withColumn("_listed", F.lit(True))
    sizes = listing.select(F.col("filename").alias("member"), F.col("length").alias("size")).distinct().withColumn("_same", F.lit(True))
    listed, same = F.col("_listed").isNotNull(), F.col("_same").isNotNull()
    counts = files.join(names, "member", "left").join(sizes, ["member", "size"], "left").groupBy("archive_id").agg(
        F.count("*").alias("members"), F.sum("size").alias("bytes"), F.count_if(~listed).alias("unlisted"),
        F.count_if(listed & ~same).alias("resized"))
    held = files.join(years, "archive_id").select("year", F.col("member").alias("filename"))
    missing = listing.filter(nm.is_scan_file("filename")).select(nm.year_dir("path").alias("year"), "filename").distinct() \
        .join(held, ["year", "filename"], "left_anti").groupBy("year").agg(F.count("*").alias("missing"))
    found = members.filter(F.col("member").isNull()).select("archive_id", "readable")
    count = lambda c: F.when(F.col("readable"), F.coalesce(c, F.lit(0))).alias(c)
    return years.join(found, "archive_id").join(counts, "archive_id", "left").join(missing, "year", "left") \
        .select("archive_id", "name", years["year"], "readable", *map(count, ["members", "bytes", "unlisted", "resized"]),
                F.coalesce("missing", F.lit(0)).alias("missing"))


def folder_audit(found: DataFrame, raw: DataFrame) -> DataFrame:
    """Files found in the year folders against the listed ones, side files included.

    ``found`` has ``(year, path, bytes)``.  Files match by year and exact
    name.  A listed file that is not there gives one row with its name.
    """
    listed = raw.select(nm.year_dir("path").alias("year"), F.col("filename").alias("name"), "length").filter("year IS NOT NULL") \
        .groupBy("year", "name").agg(F.collect_set("length").alias("lengths"))
    both = found.withColumn("name", F.substring_index("path", "/", -1)).join(listed, ["year", "name"], "full")
    status = F.when(F.col("path").isNull(), "missing").when(F.col("lengths").isNull(), "unlisted") \
        .when(F.array_contains("lengths", F.col("bytes")), "same").otherwise("resized")
    return both.select("year", F.coalesce("path", "name").alias("path"), "bytes", status.alias("status"))
