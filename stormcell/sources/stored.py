"""Intermediate results written once under the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stormcell.session import shared_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once and return it read back.

    Unlike a cached plan, the result is never taken for a later query over
    the same tables, and it outlives lost executors.  The folder is removed
    when the session's JVM ends.
    """
    spark = df.sparkSession
    path = shared_dir(spark, purpose)
    df.write.parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
