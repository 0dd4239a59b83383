"""Validation rules of stored prediction rows.

A prediction row is usable when its timestamp parses, its identifiers are
present, its flag is 0 or 1 and its probability and position are in range.
Each rule is a boolean column that is true when the row breaks it.
"""

from __future__ import annotations

from collections import OrderedDict

from pyspark.sql import Column
from pyspark.sql import functions as F

_TS_SHAPE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}Z?\z"  # no line break after it


def parsed_timestamp(col: str = "timestamp") -> Column:
    """``YYYY-MM-DD`` then ``T`` or a space, ``HH:MM:SS``, optional ``Z``, as UTC; else NULL."""
    c = F.col(col)
    body = F.substring(F.regexp_replace(c, "Z$", ""), 1, 19)
    norm = F.regexp_replace(body, "T", " ")
    return F.when(c.rlike(_TS_SHAPE), F.try_to_timestamp(norm, F.lit("yyyy-MM-dd HH:mm:ss")))


def _missing_number(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def prediction_rules() -> "OrderedDict[str, Column]":
    """Rule name -> column that is true when the row breaks the rule."""
    ts = F.col("timestamp")
    flag = F.col("tornado_detected")
    p = F.col("probability")
    lat = F.col("latitude")
    lon = F.col("longitude")
    rules = OrderedDict()
    rules["timestamp_missing"] = ts.isNull()
    rules["timestamp_unparseable"] = ts.isNotNull() & parsed_timestamp().isNull()
    rules["scan_id_missing"] = F.col("scan_id").isNull()
    rules["sensor_missing"] = F.col("sensor").isNull()
    rules["flag_missing"] = flag.isNull()
    rules["flag_not_binary"] = flag.isNotNull() & ~flag.isin(0, 1)
    rules["probability_missing"] = _missing_number(p)
    rules["probability_out_of_range"] = ~_missing_number(p) & ((p < 0.0) | (p > 1.0))
    rules["latitude_out_of_range"] = _missing_number(lat) | (lat < -90.0) | (lat > 90.0)
    rules["longitude_out_of_range"] = _missing_number(lon) | (lon < -180.0) | (lon > 180.0)
    return rules


def breaks_any_rule() -> Column:
    out = None
    for c in prediction_rules().values():
        out = c if out is None else (out | c)
    return out
