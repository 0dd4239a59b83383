"""Readers for tables kept as CSV files: the label catalog, the station list and prediction exports.

Each reads with a fixed schema (no inference pass over the data), selects
columns by name, and gives a typed empty frame when the file is missing, so
downstream jobs run the same on a first day with no data.  Values that do
not parse become NULL and are judged by the validation rules downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcell.sources.sinks import path_exists

CATALOG_COLUMNS = [("filename", "string"), ("category", "string")]

STATION_COLUMNS = [
    ("radar_id", "string"), ("radar", "string"), ("wfo", "string"), ("lat", "double"), ("lon", "double"),
    ("elevation", "int"), ("radar_type", "int"), ("state", "string"), ("full_name", "string"),
    ("asos_one", "string"), ("asos_two", "string"),
]

PREDICTION_COLUMNS = [
    ("timestamp", "string"), ("scan_id", "string"), ("tornado_detected", "bigint"), ("probability", "double"),
    ("latitude", "double"), ("longitude", "double"), ("sensor", "string"), ("source", "string"),
]


def _ddl(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{n}` {t}" for n, t in columns)


def _empty(spark: SparkSession, columns: list[tuple[str, str]]) -> DataFrame:
    return spark.createDataFrame([], _ddl(columns))


def _read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every column as text, headers trimmed and lower-cased."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return raw.toDF(*[c.strip().lower() for c in raw.columns])


def _typed(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    return df.select(*[F.col(f"`{n}`").try_cast(t).alias(n) for n, t in columns])


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Label catalog ``(filename, category)``; other columns are ignored, a missing file gives no rows."""
    if not path_exists(spark, path):
        return _empty(spark, CATALOG_COLUMNS)
    df = _read_text_csv(spark, path)
    missing = [n for n, _ in CATALOG_COLUMNS if n not in df.columns]
    if missing:
        raise ValueError(f"catalog {path} lacks columns {missing}")
    return _typed(df, CATALOG_COLUMNS)


def read_stations(spark: SparkSession, path: str) -> DataFrame:
    """Station list with its fixed schema; a missing file gives no rows."""
    if not path_exists(spark, path):
        return _empty(spark, STATION_COLUMNS)
    df = _read_text_csv(spark, path)
    if "radar_id" not in df.columns:
        return _empty(spark, STATION_COLUMNS)
    for n, _ in STATION_COLUMNS:
        if n not in df.columns:
            df = df.withColumn(n, F.lit(None).cast("string"))
    return _typed(df, STATION_COLUMNS)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Prediction export with headers trimmed and lower-cased, typed to the prediction schema.

    A missing file, or one lacking any prediction column, gives no rows;
    extra columns are dropped.  Rows are not filtered here: the validation
    rules (``operators.predictions.valid_predictions``) decide which are usable.
    """
    if not path_exists(spark, path):
        return _empty(spark, PREDICTION_COLUMNS)
    df = _read_text_csv(spark, path)
    if any(n not in df.columns for n, _ in PREDICTION_COLUMNS):
        return _empty(spark, PREDICTION_COLUMNS)
    return _typed(df, PREDICTION_COLUMNS)


def write_predictions_csv(predictions: DataFrame, path: str) -> None:
    """Write predictions as CSV with a header row, in the prediction schema's column order.

    Values keep their leading and trailing spaces, so a read gives back exactly what was written.
    """
    predictions.select(*[n for n, _ in PREDICTION_COLUMNS]).write.mode("errorifexists") \
        .option("header", True).option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).csv(path)
