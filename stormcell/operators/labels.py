"""Scan labels from the event catalog, and the stratified train/validation/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stormcell.functions import names as nm
from stormcell.functions.ranking import rank_within, seeded_hash
from stormcell.sources.stored import stored

TORNADO_CATEGORY = "TOR"
SPLITS = ("train", "val", "test")
DEFAULT_SEED = 42


def tornado_names(catalog: DataFrame) -> DataFrame:
    """Distinct file names (last path component) the catalog marks exactly ``TOR``."""
    return catalog.filter(F.col("category") == TORNADO_CATEGORY) \
        .select(F.element_at(F.split("filename", "/"), -1).alias("_base")).distinct()


def label_files(files: DataFrame, catalog: DataFrame, name_col: str = "filename") -> DataFrame:
    """Add ``label``: 1 when the name without ``processed_`` is a tornado in the catalog, else 0.

    A left join against the distinct tornado names, so repeated or missing
    catalog rows never drop or repeat a row of ``files``.
    """
    tor = tornado_names(catalog).withColumn("_tor", F.lit(1))
    return files.withColumn("_base", nm.strip_processed(name_col)).join(tor, "_base", "left") \
        .withColumn("label", F.coalesce("_tor", F.lit(0))).drop("_base", "_tor")


def label_scans(scans: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct usable scan file names with their label."""
    return label_files(scans.select("filename").distinct(), catalog)


def split_quotas(labelled: DataFrame, held_fraction: tuple[int, int] = (3, 10),
                 test_fraction: tuple[int, int] = (1, 2)) -> DataFrame:
    """Per class: held-out and test counts by largest remainder.

    ``H = ceil(n * 3/10)`` rows are held out; class c gets ``floor(H n_c / n)``
    plus one for the classes with the largest remainders until H is reached.
    The test share ``T = ceil(H / 2)`` of the held-out rows is cut the same
    way.  All arithmetic is on integers.  The table has one row per class.
    """
    hn, hd = held_fraction
    tn_, td = test_fraction
    counts = labelled.groupBy("label").agg(F.count("*").alias("n_c"))
    everything = Window.partitionBy()
    c = counts.withColumn("n", F.sum("n_c").over(everything))
    c = c.withColumn("H", F.expr(f"(n * {hn} + {hd} - 1) div {hd}"))
    c = c.withColumn("_q", F.expr("(H * n_c) div n")).withColumn("_r", F.expr("(H * n_c) % n"))
    c = c.withColumn("_short", F.col("H") - F.sum("_q").over(everything))
    c = c.withColumn("_pos", F.row_number().over(Window.partitionBy().orderBy(F.desc("_r"), "label")) - 1)
    c = c.withColumn("held", F.col("_q") + F.when(F.col("_pos") < F.col("_short"), 1).otherwise(0))
    c = c.withColumn("T", F.expr(f"(H * {tn_} + {td} - 1) div {td}"))
    c = c.withColumn("_tq", F.expr("IF(H = 0, 0, (T * held) div H)")).withColumn("_tr", F.expr("IF(H = 0, 0, (T * held) % H)"))
    c = c.withColumn("_tshort", F.col("T") - F.sum("_tq").over(everything))
    c = c.withColumn("_tpos", F.row_number().over(Window.partitionBy().orderBy(F.desc("_tr"), "label")) - 1)
    c = c.withColumn("test", F.col("_tq") + F.when(F.col("_tpos") < F.col("_tshort"), 1).otherwise(0))
    return c.select("label", "n_c", "held", "test")


def stratified_split(labelled: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Assign each labelled file to train, val or test, keeping class shares.

    Within a class, files are ordered by a seeded hash (repeatable for a
    seed); the first ``test`` are test, the next ``held - test`` validation,
    the rest train.  The ordering is computed with bucketed ranks, so no
    class is ever gathered in one task.  The quota table has one row per
    class and is broadcast.  The (filename, label) input is written once,
    since ranks, bucket counts and quotas all read it and computing it
    means reading and checking every scan.
    """
    labelled = stored(labelled.select("filename", "label"), "labelled-scans")
    ranked = rank_within(labelled.withColumn("_h", seeded_hash(seed, F.col("filename"))),
                         ["label"], "_h", "filename")
    q = F.broadcast(split_quotas(labelled))
    return ranked.join(q, "label").select(
        "filename", "label",
        F.when(F.col("_rank") < F.col("test"), F.lit("test"))
         .when(F.col("_rank") < F.col("held"), F.lit("val"))
         .otherwise(F.lit("train")).alias("split"))


def class_distribution(split: DataFrame) -> DataFrame:
    """Scans per (split, label), for each split and ``all``; empty combinations give 0."""
    per = split.groupBy("split", "label").agg(F.count("*").alias("scans"))
    total = split.groupBy("label").agg(F.count("*").alias("scans")).withColumn("split", F.lit("all"))
    grid = split.sparkSession.createDataFrame(
        [(s, lab) for s in (*SPLITS, "all") for lab in (0, 1)], "split string, label int")
    return grid.join(per.unionByName(total), ["split", "label"], "left") \
        .select("split", "label", F.coalesce("scans", F.lit(0)).cast("long").alias("scans"))


def positive_weight_from_quotas(quotas: DataFrame) -> DataFrame:
    """Negatives over positives in the training split, from the quota table alone.

    The split keeps ``n_c - held`` files of class c for training, so the
    weight needs no ranking of the files; it equals :func:`positive_weight`
    of the split.
    """
    train = F.col("n_c") - F.col("held")
    return quotas.agg(
        F.coalesce(F.sum(F.when(F.col("label") == 0, train)), F.lit(0)).cast("long").alias("negatives"),
        F.coalesce(F.sum(F.when(F.col("label") == 1, train)), F.lit(0)).cast("long").alias("positives")) \
        .withColumn("weight", F.try_divide(F.col("negatives").cast("double"), F.col("positives").cast("double")))


def positive_weight(split: DataFrame) -> DataFrame:
    """Negatives over positives in the training split (NULL without positives)."""
    t = split.filter(F.col("split") == "train")
    return t.agg(F.count_if(F.col("label") == 0).alias("negatives"),
                 F.count_if(F.col("label") == 1).alias("positives")) \
        .withColumn("weight", F.try_divide(F.col("negatives").cast("double"), F.col("positives").cast("double")))
