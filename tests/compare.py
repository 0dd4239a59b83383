"""Order-insensitive comparison of Spark results with reference SQL results."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd


def _norm(v, places: int):
    if v is None:
        return "NULL"
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if v is pd.NaT or v is pd.NA:
        return "NULL"
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        if ts == ts.normalize():
            return ts.date().isoformat()
        return ts.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (int, float, np.integer, np.floating)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        r = round(f, places)
        return f"{r + 0.0:.{places}f}"
    if isinstance(v, (list, tuple, np.ndarray)):
        return "[" + ",".join(_norm(x, places) for x in v) + "]"
    if isinstance(v, dict):
        return "{" + ",".join(f"{k}:{_norm(x, places)}" for k, x in sorted(v.items())) + "}"
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), places)
    return str(v)


def _close(a: str, b: str) -> bool:
    if a == b:
        return True
    if a.startswith("[") and b.startswith("["):
        xs, ys = a[1:-1].split(","), b[1:-1].split(",")
        return len(xs) == len(ys) and all(_close(x, y) for x, y in zip(xs, ys))
    try:
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    except ValueError:
        return False


def normalize(df: pd.DataFrame, places: int = 6) -> list[tuple]:
    rows = [tuple(_norm(v, places) for v in row) for row in df.itertuples(index=False, name=None)]
    return sorted(rows)


def diff_frames(got: pd.DataFrame, want: pd.DataFrame, places: int = 6) -> str | None:
    """None when equal as multisets of rows (columns in the same order), else a message.

    Rows are ordered by a coarse rendering (3 decimals) and then compared
    value by value with a tolerance of 1e-6, so summation order does not matter.
    """
    if list(got.columns) != list(want.columns):
        return f"columns differ: {list(got.columns)} vs {list(want.columns)}"

    def keyed(df):
        rows = df.itertuples(index=False, name=None)
        pairs = [(tuple(_norm(v, 3) for v in r), tuple(_norm(v, 9) for v in r)) for r in rows]
        return sorted(pairs)

    a, b = keyed(got), keyed(want)
    ca, cb = [k for k, _ in a], [k for k, _ in b]
    if ca != cb:
        sa, sb = set(ca), set(cb)
        only_a = [r for r in ca if r not in sb][:3]
        only_b = [r for r in cb if r not in sa][:3]
        return f"rows {len(ca)} vs {len(cb)}; only in result: {only_a}; only in reference: {only_b}"
    for (_, ra), (_, rb) in zip(a, b):
        if not all(_close(x, y) for x, y in zip(ra, rb)):
            return f"row differs: {ra} vs {rb}"
    return None
