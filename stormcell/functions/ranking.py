"""Ranks and running sums that never gather a whole group into one task.

A plain window ordered over a whole group (a class, a run) puts that group
in one task; one group can hold a large share of all rows.  These helpers
split each group into buckets that follow the sort order, compute bucket
totals (small: groups x buckets), turn them into offsets with a window over
the bucket table, and finish with a window inside each bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stormcell.sources.stored import stored

DEFAULT_BUCKETS = 1024


def seeded_hash(seed: int, *cols) -> Column:
    """A 64-bit hash of the columns salted with a seed: a repeatable pseudo-random order."""
    return F.xxhash64(F.lit(int(seed)), *cols)


def rank_within(df: DataFrame, group_cols: list[str], order_col: str, tiebreak: str,
                n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``_rank``: 0-based position within the group by (bucket, order_col, tiebreak).

    ``order_col`` must be a well-spread long, such as :func:`seeded_hash`;
    the bucket is taken from it, so the resulting order is itself a repeatable
    pseudo-random permutation of each group.
    """
    d = df.withColumn("_bucket", F.pmod(F.col(order_col), F.lit(n_buckets)))
    counts = d.groupBy(*group_cols, "_bucket").agg(F.count("*").alias("_n"))
    w = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, "_bucket", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    local = Window.partitionBy(*group_cols, "_bucket").orderBy(order_col, tiebreak)
    return d.join(offsets, [*group_cols, "_bucket"]) \
        .withColumn("_rank", F.col("_offset") + F.row_number().over(local) - 1) \
        .drop("_bucket", "_offset")


def in_score_order(df: DataFrame, group_cols: list[str], score: str) -> DataFrame:
    """``df`` stored in evenly filled buckets: ``_bucket`` rises as the score falls within a group.

    Bounds are sampled from the rows themselves, so scores crowded into a
    narrow range are spread as well as any others.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.repartitionByRange(n, *group_cols, F.desc(score)).withColumn("_bucket", F.spark_partition_id())
    return stored(dealt, "score-order")


def descending_running_sums(df: DataFrame, group_cols: list[str], score: str, sum_cols: list[str]) -> DataFrame:
    """Running sums, highest score first, inclusive of the current row, and group totals.

    ``df`` holds one row per (group, score) and the ``_bucket`` of
    :func:`in_score_order`.  Adds ``cum_<c>`` and ``all_<c>`` for each column in ``sum_cols``.
    """
    totals = df.groupBy(*group_cols, "_bucket").agg(*[F.sum(c).alias(c) for c in sum_cols])
    whole = Window.partitionBy(*group_cols)
    before = whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group_cols, "_bucket",
                            *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
                            *[F.sum(c).over(whole).alias(f"all_{c}") for c in sum_cols])
    local = Window.partitionBy(*group_cols, "_bucket").orderBy(F.desc(score)) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = df.join(offsets, [*group_cols, "_bucket"])
    for c in sum_cols:
        out = out.withColumn(f"cum_{c}", F.col(f"_off_{c}") + F.sum(c).over(local))
    return out.drop(*[f"_off_{c}" for c in sum_cols])
