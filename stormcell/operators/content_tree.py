"""A tree of content fingerprints over all scan files: per file, day, year and archive.

Any changed cell changes the fingerprint of its file and of the nodes above it,
and no other, so two trees compared from the top lead to what changed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stormcell.functions import names as nm
from stormcell.operators.scans import VARIABLES, scan_files
from stormcell.session import ship_package

# A file's digest counts for the nodes above it in parts that add up without overflow.
PARTS = 4
TREE_COLUMNS = ["level", "year", "scan_date", "path", "files", "fingerprint"]


def _update(state, values: pa.ListArray, row: int) -> None:
    """Feed one row's list: whether it is null, its length, its missing elements and its values."""
    if not values[row].is_valid:
        state.update(b"null")
        return
    items = values[row].values
    state.update(b"list %d " % len(items))
    if items.null_count:
        state.update(np.packbits(items.is_null().to_numpy(zero_copy_only=False)).tobytes())
    if pa.types.is_string(items.type) or pa.types.is_large_string(items.type):
        state.update(repr(items.to_pylist()).encode())
        return
    numbers = items.fill_null(0).to_numpy(zero_copy_only=False)
    if numbers.dtype.kind == "f":
        numbers = np.where(np.isnan(numbers), np.float32(np.nan), numbers + np.float32(0))  # one form of NaN and of zero
    state.update(numbers.tobytes())


@F.arrow_udf(StringType())
def content_digest(dims: pa.Array, shape: pa.Array, *variables: pa.Array) -> pa.Array:
    digests = []
    for row in range(len(dims)):
        state = hashlib.sha256()
        for values in (dims, shape, *variables):
            _update(state, values, row)
        digests.append(state.hexdigest())
    return pa.array(digests, pa.string())


def _sums(of: list[Column]) -> list[Column]:
    return [F.sum(c).alias(f"part{i}") for i, c in enumerate(of)]


def content_tree(raw: DataFrame) -> DataFrame:
    """One row per node: ``level`` (all, year, day, file), its keys, the files below and a fingerprint.

    A file's content is its dims, shape and variables: NaN equals NaN, but an
    absent variable differs from an empty one.  Other nodes are equal exactly
    if the same paths with equal contents lie below them.  Files without a year
    or date have a node of their own.
    """
    ship_package(raw.sparkSession)
    files = scan_files(raw).select(nm.year_dir("path").alias("year"), nm.scan_date("filename").alias("scan_date"), "path",
                                   content_digest("dims", "shape", *VARIABLES).alias("fingerprint"))
    named = F.sha2(F.concat_ws("\n", "path", "fingerprint"), 256)
    parts = [F.conv(F.substring(named, 1 + 15 * i, 15), 16, 10).cast("decimal(38,0)") for i in range(PARTS)]
    sums = [F.col(f"part{i}") for i in range(PARTS)]
    days = files.groupBy("year", "scan_date").agg(F.count("*").alias("files"), *_sums(parts))
    years = days.groupBy("year").agg(F.sum("files").alias("files"), *_sums(sums)).withColumn("scan_date", F.lit(None).cast("date"))
    whole = years.agg(F.sum("files").alias("files"), *_sums(sums)).filter("files > 0") \
        .withColumns({"scan_date": F.lit(None).cast("date"), "year": F.lit(None).cast("int")})
    out = files.withColumns({"level": F.lit("file"), "files": F.lit(1).cast("long")}).select(*TREE_COLUMNS)
    for level, nodes in (("day", days), ("year", years), ("all", whole)):
        out = out.unionByName(nodes.select(F.lit(level).alias("level"), "year", "scan_date", F.lit(None).cast("string").alias("path"), "files",
                                           F.sha2(F.concat_ws(":", "files", *sums), 256).alias("fingerprint")))
    return out


def changed_days(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Days (year, scan_date) whose content is ``new``, ``changed`` or ``gone`` in the tree ``new`` against ``old``."""
    days = lambda tree, name: tree.filter("level = 'day'").select("year", "scan_date", F.col("fingerprint").alias(name))
    now = days(new, "after")
    if old is None:
        return now.select("year", "scan_date", F.lit("new").alias("change"))
    before = days(old, "before")
    both = now.join(before, [now["year"].eqNullSafe(before["year"]), now["scan_date"].eqNullSafe(before["scan_date"])], "full")
    return both.filter("NOT before <=> after").select(
        F.coalesce(now["year"], before["year"]).alias("year"), F.coalesce(now["scan_date"], before["scan_date"]).alias("scan_date"),
        F.when(F.col("before").isNull(), "new").when(F.col("after").isNull(), "gone").otherwise("changed").alias("change"))
