"""Rows for several tables that become visible together or not at all.

Each table's rows go to a folder of the commit.  Readers see only commits
whose record exists, and the record, one empty folder, is made last.  What a
stopped job left behind stays unseen; running it again makes a new commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormcell.sources import sinks


class Commit:
    """Rows written under ``root``, unseen until ``publish``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.id = spark, root.rstrip("/"), sinks.new_version_id()

    def add(self, rows: DataFrame, table: str) -> None:
        rows.write.mode("errorifexists").parquet(f"{self.root}/{table}/commit={self.id}")

    def publish(self) -> None:
        sinks.make_dir(self.spark, f"{self.root}/_commits/commit={self.id}")


def read_committed(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """All published rows of a table (None if there are none)."""
    root = root.rstrip("/")
    seen = set(sinks.list_dirs(spark, f"{root}/_commits", "commit="))
    parts = [f"{root}/{table}/{part}" for part in sinks.list_dirs(spark, f"{root}/{table}", "commit=") if part in seen]
    return spark.read.parquet(*parts) if parts else None
