"""Jobs producing model tensors, grid views and saliency maps from the scan archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormcell.operators import scans as sc
from stormcell.operators import tensors as tn
from stormcell.sources.tables import read_table


def _scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.preprocess_scans(read_table(spark, tables_dir, "radar_scans"))


def _tensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tn.scan_tensors(_scans(spark, tables_dir))


def scan_tensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-channel training tensor of each preprocessed scan's first frame."""
    return _tensors(spark, tables_dir)


def serving_tensors(spark: SparkSession, tables_dir: str, k: int = 14) -> DataFrame:
    """Scan tensors adapted to a 2-D model's input."""
    return tn.serving_tensors(_tensors(spark, tables_dir), k)


def volume_tensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan tensors adapted to a 3-D or recurrent model's input."""
    return tn.volume_tensors(_tensors(spark, tables_dir))


def pooled_grids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan tensors downsampled by 2 x 2 max pooling."""
    return tn.pooled_grids(_tensors(spark, tables_dir))


def scan_tensor_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum, maximum and mean of each scan tensor."""
    return tn.scan_tensor_stats(_tensors(spark, tables_dir))


def scan_channel_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-channel maximum and mean of each scan tensor."""
    return tn.scan_channel_features(_tensors(spark, tables_dir))


def grid_cells(spark: SparkSession, tables_dir: str, var: str = "dbz", sweep: int = 0) -> DataFrame:
    """Cell view of one variable at one sweep of each preprocessed scan."""
    return tn.grid_cells(_scans(spark, tables_dir), var, sweep)


def rescaled_grids(spark: SparkSession, tables_dir: str, var: str = "dbz", sweep: int = 0) -> DataFrame:
    """One plane per scan rescaled to 0..1."""
    return tn.rescaled_grids(_scans(spark, tables_dir), var, sweep)


def resized_grids(spark: SparkSession, tables_dir: str, var: str = "dbz", sweep: int = 0,
                  h: int = 32, w: int = 64) -> DataFrame:
    """One plane per scan resized bilinearly to h x w."""
    return tn.resized_grids(_scans(spark, tables_dir), var, sweep, h, w)


def saliency_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grad-CAM map of every stored activation record."""
    return tn.saliency_maps(read_table(spark, tables_dir, "activation_maps"))
