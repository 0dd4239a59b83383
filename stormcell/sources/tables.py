"""Reading the stored tables.

Every table is one Parquet dataset ``<root>/<name>.parquet``.  Readers stay
lazy so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "radar_sites", "radar_scans", "scan_catalog", "scan_predictions",
    "watch_locations", "training_runs", "batch_log", "model_scores",
    "model_versions", "activation_maps",
    "scan_archives", "registry_log", "run_models", "run_splits",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table as a DataFrame."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables below one folder: ``Tables(spark, root).radar_scans``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
