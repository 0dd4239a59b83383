"""Training and serving tensors built from preprocessed scans, plus grid transforms.

Tensors are ``(shape array<int>, data array<float>)`` rows, row-major over
``shape``; the batch axis is the DataFrame's rows, so every operator here is
a per-row step and never shuffles.  Stacking is built-in array functions;
reshapes, pooling, resizing and saliency are NumPy kernels run over Arrow
batches (see :mod:`stormcell.operators.arrays`), since an index gather in
Spark SQL is interpreted value by value.
"""

from __future__ import annotations

import functools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormcell.functions.tensors import frame, let_sql, with_layout
from stormcell.operators.arrays import first_frame, map_arrays
from stormcell.operators.scans import VARIABLES

CHANNELS = VARIABLES + ["mask"]


def scan_tensors(scans: DataFrame) -> DataFrame:
    """Seven-channel tensor [7, A, R, S] of each scan's first frame; absent channels are zeros."""
    t = with_layout(scans)
    n = F.col("_A") * F.col("_R") * F.col("_S")
    zeros = F.array_repeat(F.lit(0.0).cast("float"), n)
    parts = [F.coalesce(frame(c), zeros) for c in CHANNELS]
    return t.select("filename",
                    F.array(F.lit(len(CHANNELS)), "_A", "_R", "_S").alias("shape"),
                    F.concat(*parts).alias("data"))


def _two_sweeps(t: np.ndarray) -> np.ndarray:
    """Exactly two sweeps on the last axis: a single sweep is repeated, extra sweeps are dropped."""
    return t[..., [0, 1]] if t.shape[-1] >= 2 else t[..., [0, 0]]


def _dims4(shape) -> tuple[int, int, int, int]:
    c, a, r, s = (int(x) for x in shape)
    return c, a, r, s


def _serving_kernel(shape, data, k):
    c, a, r, s = _dims4(shape)
    t = _two_sweeps(data.reshape(c, a, r, s))
    folded = np.transpose(t, (0, 3, 1, 2)).reshape(2 * c, a, r)[:k]
    return [folded.shape[0], a, r], folded.ravel()


def serving_tensors(tensors: DataFrame, k: int = 14) -> DataFrame:
    """2-D model input: two sweeps (one repeated, extras dropped) folded into channels ``c*2+s``.

    The first ``min(k, 14)`` of the 14 folded channels are kept; shape [k', A, R].
    """
    kk = max(0, min(int(k), 2 * len(CHANNELS)))
    return map_arrays(tensors, functools.partial(_serving_kernel, k=kk), ["shape", "data"], [], ["filename"],
                      [("shape", "array<int>"), ("data", "array<float>")])


def _volume_kernel(shape, data):
    c, a, r, s = _dims4(shape)
    t = np.transpose(_two_sweeps(data.reshape(c, a, r, s)), (0, 3, 1, 2))
    return [c, 4, a, r], np.concatenate([t, t], axis=1).ravel()


def volume_tensors(tensors: DataFrame) -> DataFrame:
    """3-D model input: sweeps as depth, two sweeps, depth doubled once to s0, s1, s0, s1; shape [7, 4, A, R]."""
    return map_arrays(tensors, _volume_kernel, ["shape", "data"], [], ["filename"],
                      [("shape", "array<int>"), ("data", "array<float>")])


def _pool_kernel(shape, data):
    c, a, r, s = _dims4(shape)
    a2, r2 = a // 2, r // 2
    t = data.reshape(c, a, r, s)[:, : 2 * a2, : 2 * r2, :]
    return [c, a2, r2, s], t.reshape(c, a2, 2, r2, 2, s).max(axis=(2, 4)).ravel()


def pooled_grids(tensors: DataFrame) -> DataFrame:
    """2 x 2 max pooling over azimuth and range; partial windows at the edge are dropped."""
    return map_arrays(tensors, _pool_kernel, ["shape", "data"], [], ["filename"],
                      [("shape", "array<int>"), ("data", "array<float>")])


def scan_tensor_stats(tensors: DataFrame) -> DataFrame:
    """Minimum, maximum and mean of every value of each scan tensor."""
    return tensors.select(
        "filename", F.size("data").cast("long").alias("cells"),
        F.array_min("data").cast("double").alias("min_value"),
        F.array_max("data").cast("double").alias("max_value"),
        (F.aggregate("data", F.lit(0.0), lambda acc, x: acc + x.cast("double")) / F.size("data")).alias("mean_value"))


def scan_channel_features(tensors: DataFrame) -> DataFrame:
    """Per scan, 14 features: each channel's maximum, then each channel's mean."""
    c = len(CHANNELS)
    t = tensors.withColumn("_P", F.expr("size(data) div shape[0]"))
    feats = F.expr(let_sql({"d": "data"},
        f"concat("
        f"transform(sequence(0, {c} - 1), ch -> CAST(array_max(slice(v.d, ch * _P + 1, _P)) AS DOUBLE)),"
        f"transform(sequence(0, {c} - 1), ch -> aggregate(slice(v.d, ch * _P + 1, _P), 0D,"
        f" (acc, x) -> acc + CAST(x AS DOUBLE)) / _P))"))
    return t.select("filename", feats.alias("features"))


def _plane(dims, shape, values, sweep: int):
    """The (azimuth, range) plane at ``sweep`` of the first frame, or None if absent."""
    if values is None:
        return None
    f = first_frame(dims, shape, values)
    return f[:, :, sweep] if 0 <= sweep < f.shape[2] else None


def _plane_kernel(dims, shape, values, sweep):
    p = _plane(dims, shape, values, sweep)
    return None if p is None else (p.shape[1], p.ravel())


def grid_cells(scans: DataFrame, var: str = "dbz", sweep: int = 0) -> DataFrame:
    """One row per (azimuth, range_gate) cell of one variable at one sweep of the first frame."""
    t = map_arrays(scans.withColumnRenamed(var, "values"), functools.partial(_plane_kernel, sweep=sweep),
                   ["values"], ["dims", "shape"], ["filename"], [("_R", "int"), ("_plane", "array<float>")])
    return t.select("filename", "_R", F.posexplode("_plane").alias("_i", "value")).select(
        "filename", F.expr("CAST(_i div _R AS INT)").alias("azimuth"),
        F.expr("CAST(_i % _R AS INT)").alias("range_gate"), F.col("value").cast("float").alias("value"))


def rescale(x: np.ndarray) -> np.ndarray:
    """``(x - min) / (max - min + 1e-8)`` in double precision; a constant array gives zeros."""
    x = np.asarray(x, dtype=np.float64)
    if x.size == 0:
        return x
    lo, hi = x.min(), x.max()
    return (x - lo) / (hi - lo + 1e-8)


def _rescaled_kernel(dims, shape, values, sweep):
    p = _plane(dims, shape, values, sweep)
    return None if p is None else (list(p.shape), rescale(p).ravel())


def rescaled_grids(scans: DataFrame, var: str = "dbz", sweep: int = 0) -> DataFrame:
    """One plane per scan rescaled to 0..1 by its own minimum and maximum; shape [A, R]."""
    return map_arrays(scans.withColumnRenamed(var, "values"), functools.partial(_rescaled_kernel, sweep=sweep),
                      ["values"], ["dims", "shape"], ["filename"],
                      [("shape", "array<int>"), ("data", "array<double>")])


def _axis(n: int, m: int):
    """Per output index along one axis: lower and upper source index and the upper weight."""
    p = np.maximum(0.0, (np.arange(m) + 0.5) * n / m - 0.5)
    lo = np.floor(p).astype(np.int64)
    return lo, np.minimum(lo + 1, n - 1), p - lo


def resize_bilinear(plane: np.ndarray, h: int, w: int) -> np.ndarray:
    """Bilinear resize to h x w with half-pixel centres, upper neighbour clamped to the edge."""
    ylo, yhi, yw = _axis(plane.shape[0], h)
    xlo, xhi, xw = _axis(plane.shape[1], w)
    p = plane.astype(np.float64)
    top = (1.0 - xw) * p[np.ix_(ylo, xlo)] + xw * p[np.ix_(ylo, xhi)]
    bottom = (1.0 - xw) * p[np.ix_(yhi, xlo)] + xw * p[np.ix_(yhi, xhi)]
    return (1.0 - yw)[:, None] * top + yw[:, None] * bottom


def _resized_kernel(dims, shape, values, sweep, h, w):
    p = _plane(dims, shape, values, sweep)
    return None if p is None else ([h, w], resize_bilinear(p, h, w).ravel())


def resized_grids(scans: DataFrame, var: str = "dbz", sweep: int = 0, h: int = 32, w: int = 64) -> DataFrame:
    """Bilinear resize of one plane per scan to h x w with half-pixel centres; shape [h, w].

    Source position ``max(0, (i + 0.5) * n / m - 0.5)`` per axis, upper
    neighbour clamped to the edge.
    """
    kernel = functools.partial(_resized_kernel, sweep=sweep, h=int(h), w=int(w))
    return map_arrays(scans.withColumnRenamed(var, "values"), kernel, ["values"], ["dims", "shape"], ["filename"],
                      [("shape", "array<int>"), ("data", "array<double>")])


def _saliency_kernel(shape, activations, gradients):
    if shape is None or activations is None or gradients is None or len(shape) < 2:
        return None
    dims = [int(x) for x in shape]
    n = int(np.prod(dims))
    if len(activations) != n or len(gradients) != n:
        return None
    c = dims[0]
    act = activations.astype(np.float64).reshape(c, -1)
    weights = gradients.astype(np.float64).reshape(c, -1).mean(axis=1)
    cam = np.maximum(0.0, weights @ act)
    return dims[1:], rescale(cam)


def saliency_maps(maps: DataFrame) -> DataFrame:
    """Grad-CAM per activation record: channel weights are mean gradients over the spatial cells,
    the weighted sum of activations is clipped at 0 and rescaled to 0..1.

    Records whose arrays are missing or do not match ``shape`` are skipped.
    """
    return map_arrays(maps, _saliency_kernel, ["shape", "activations", "gradients"], [], ["map_id", "key"],
                      [("shape", "array<int>"), ("data", "array<double>")])
