"""Whether new scans still look like those a model learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormcell.functions.ranking import descending_running_sums, in_score_order
from stormcell.operators.tensors import CHANNELS

STATISTICS = ("max", "mean")  # the order in which a scan's features are laid out, each for all channels


def scan_roles(features: DataFrame, versions: DataFrame, splits: DataFrame) -> DataFrame:
    """``(version_id, features, learned)`` for each scan a version trained on (true) or that its run never saw (false).

    Scans that the run held back for validation or testing are neither.  The
    registry is a short list that every scan task expands, and of the splits
    only those of its runs are read on.
    """
    seen = splits.join(F.broadcast(versions.select("run_id")), "run_id", "left_semi").groupBy("run_id", "filename").agg(F.max(F.col("split") == "train").alias("learned"))
    listed = versions.agg(F.collect_list(F.struct("version_id", "run_id"))).scalar()
    return features.withColumn("_v", F.explode(listed)).select("filename", "features", "_v.version_id", "_v.run_id") \
        .join(seen, ["run_id", "filename"], "left").filter("learned IS NULL OR learned") \
        .select("version_id", "features", F.col("learned").isNotNull().alias("learned"))


def share_gaps(values: DataFrame) -> DataFrame:
    """Per version and feature, the largest gap between the two sets' shares of scans up to any value.

    Takes ``(version_id, feature, value, learned)``.  Equal values are counted
    first; running shares then come from evenly filled buckets, so no feature
    is sorted in one task.  ``drift`` is NULL when a set is empty.
    """
    points = values.groupBy("version_id", "feature", "value") \
        .agg(F.count_if("learned").alias("old"), F.count_if(~F.col("learned")).alias("new"))
    group = ["version_id", "feature"]
    sums = descending_running_sums(in_score_order(points, group, "value"), group, "value", ["old", "new"])
    gap = F.abs(F.try_divide("cum_old", "all_old") - F.try_divide("cum_new", "all_new"))
    return sums.groupBy(*group).agg(F.first("all_old").alias("train_scans"), F.first("all_new").alias("new_scans"), F.max(gap).alias("drift"))


def input_drift(features: DataFrame, versions: DataFrame, splits: DataFrame) -> DataFrame:
    """Drift of every channel's maximum and mean for each of ``versions`` (name, version_id, run_id).

    Every version has a row per feature, also when no scan of a set is left.
    """
    values = scan_roles(features, versions, splits).select("version_id", "learned", F.posexplode("features").alias("feature", "value"))
    names = F.array(*[F.struct(F.lit(c).alias("channel"), F.lit(s).alias("statistic")) for s in STATISTICS for c in CHANNELS])
    every = versions.select("name", "version_id", "run_id", F.posexplode(names).alias("feature", "_f"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return every.join(share_gaps(values), ["version_id", "feature"], "left").select(
        "name", "_f.channel", "_f.statistic", "version_id", "run_id", count("train_scans"), count("new_scans"), "drift")
