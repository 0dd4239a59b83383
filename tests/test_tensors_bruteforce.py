"""Tensor and grid jobs against a NumPy brute force over the same preprocessed scans.

The scans come from ``preprocess_scans`` (checked against reference SQL
elsewhere); every reshape, gather, pooling, resize and saliency map is then
recomputed here with plain NumPy array operations and compared scan by scan.
"""

import numpy as np
import pytest

from stormcell.operators.tensors import CHANNELS
from stormcell.plans import scans, tensors


def _frames(spark, folder):
    """filename -> {variable: array (A, R, S) of the first frame or None}, from the preprocessed scans."""
    rows = scans.preprocess_scans(spark, folder).toPandas()
    out = {}
    for r in rows.itertuples(index=False):
        shape = [int(x) for x in r.shape]
        chans = {}
        for c in CHANNELS:
            v = getattr(r, c)
            if v is None:
                chans[c] = None
                continue
            a = np.asarray(v, dtype=np.float32).reshape(shape)
            chans[c] = a[0] if r.dims[0] == "time" else a
        out[r.filename] = chans
    return out


def _stack(chans):
    a, rr, s = next(v for v in chans.values() if v is not None).shape
    return np.stack([chans[c] if chans[c] is not None else np.zeros((a, rr, s), np.float32) for c in CHANNELS])


def _two_sweeps(t):
    return t[..., [0, 1]] if t.shape[-1] >= 2 else t[..., [0, 0]]


def _resize(plane, h, w):
    def axis(n, m):
        p = np.maximum(0.0, (np.arange(m) + 0.5) * n / m - 0.5)
        lo = np.floor(p).astype(int)
        return lo, np.minimum(lo + 1, n - 1), p - lo
    ylo, yhi, yw = axis(plane.shape[0], h)
    xlo, xhi, xw = axis(plane.shape[1], w)
    p = plane.astype(np.float64)
    top = p[np.ix_(ylo, xlo)] * (1 - xw) + p[np.ix_(ylo, xhi)] * xw
    bot = p[np.ix_(yhi, xlo)] * (1 - xw) + p[np.ix_(yhi, xhi)] * xw
    return top * (1 - yw)[:, None] + bot * yw[:, None]


def _rescale(x):
    x = x.astype(np.float64)
    return (x - x.min()) / (x.max() - x.min() + 1e-8)


def _expected(frames):
    exp = {k: {} for k in ("scan", "serving", "volume", "pooled", "stats", "features", "cells",
                           "rescaled", "resized")}
    for name, chans in frames.items():
        t = _stack(chans)
        _, a, rr, s = t.shape
        exp["scan"][name] = (list(t.shape), t.ravel())
        folded = np.transpose(_two_sweeps(t), (0, 3, 1, 2)).reshape(14, a, rr)
        exp["serving"][name] = ([14, a, rr], folded.ravel())
        vol = np.transpose(_two_sweeps(t), (0, 3, 1, 2))
        vol = np.concatenate([vol, vol], axis=1)
        exp["volume"][name] = ([7, 4, a, rr], vol.ravel())
        cut = t[:, : a // 2 * 2, : rr // 2 * 2, :]
        pooled = cut.reshape(7, a // 2, 2, rr // 2, 2, s).max(axis=(2, 4))
        exp["pooled"][name] = ([7, a // 2, rr // 2, s], pooled.ravel())
        flat = t.astype(np.float64).ravel()
        exp["stats"][name] = (flat.size, flat.min(), flat.max(), flat.mean())
        per = t.reshape(7, -1).astype(np.float64)
        exp["features"][name] = np.concatenate([per.max(axis=1), per.mean(axis=1)])
        if chans["dbz"] is not None:
            plane = chans["dbz"][:, :, 0]
            exp["cells"][name] = plane
            exp["rescaled"][name] = ([a, rr], _rescale(plane).ravel())
            exp["resized"][name] = ([32, 64], _resize(plane, 32, 64).ravel())
    return exp


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    import os
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder, _expected(_frames(spark, folder))


def _check_arrays(df, want, exact=True):
    got = {r["filename"]: (list(r["shape"]), np.asarray(r["data"])) for r in df.collect()}
    assert set(got) == set(want)
    for name, (shape, data) in want.items():
        gshape, gdata = got[name]
        assert gshape == shape, name
        if exact:
            np.testing.assert_array_equal(gdata.astype(np.float32), data.astype(np.float32), err_msg=name)
        else:
            np.testing.assert_allclose(gdata, data, rtol=1e-9, atol=1e-9, err_msg=name)


def test_scan_tensors(spark, case):
    folder, exp = case
    _check_arrays(tensors.scan_tensors(spark, folder), exp["scan"])


def test_serving_tensors(spark, case):
    folder, exp = case
    _check_arrays(tensors.serving_tensors(spark, folder), exp["serving"])


def test_serving_tensors_keep_first_k_channels(spark, case):
    folder, exp = case
    want = {}
    for name, (shape, data) in exp["serving"].items():
        want[name] = ([5] + shape[1:], data[: 5 * shape[1] * shape[2]])
    _check_arrays(tensors.serving_tensors(spark, folder, k=5), want)


def test_volume_tensors(spark, case):
    folder, exp = case
    _check_arrays(tensors.volume_tensors(spark, folder), exp["volume"])


def test_pooled_grids(spark, case):
    folder, exp = case
    _check_arrays(tensors.pooled_grids(spark, folder), exp["pooled"])


def test_scan_tensor_stats(spark, case):
    folder, exp = case
    got = {r["filename"]: r for r in tensors.scan_tensor_stats(spark, folder).collect()}
    assert set(got) == set(exp["stats"])
    for name, (n, lo, hi, mean) in exp["stats"].items():
        r = got[name]
        assert r["cells"] == n
        assert r["min_value"] == pytest.approx(lo) and r["max_value"] == pytest.approx(hi)
        assert r["mean_value"] == pytest.approx(mean, rel=1e-9, abs=1e-12)


def test_scan_channel_features(spark, case):
    folder, exp = case
    got = {r["filename"]: np.asarray(r["features"]) for r in tensors.scan_channel_features(spark, folder).collect()}
    assert set(got) == set(exp["features"])
    for name, want in exp["features"].items():
        np.testing.assert_allclose(got[name], want, rtol=1e-9, atol=1e-12, err_msg=name)


def test_grid_cells(spark, case):
    folder, exp = case
    cells = tensors.grid_cells(spark, folder).toPandas()
    assert set(cells["filename"]) == set(exp["cells"])
    for name, grp in cells.groupby("filename"):
        plane = exp["cells"][name]
        assert len(grp) == plane.size
        np.testing.assert_array_equal(grp["value"].to_numpy(np.float32),
                                      plane[grp["azimuth"].to_numpy(), grp["range_gate"].to_numpy()])


def test_rescaled_grids(spark, case):
    folder, exp = case
    _check_arrays(tensors.rescaled_grids(spark, folder), exp["rescaled"], exact=False)


def test_resized_grids(spark, case):
    folder, exp = case
    _check_arrays(tensors.resized_grids(spark, folder), exp["resized"], exact=False)


def test_saliency_maps(spark, case):
    folder, _ = case
    import pandas as pd
    maps = pd.read_parquet(f"{folder}/activation_maps.parquet")
    want = {}
    for r in maps.itertuples(index=False):
        shape = [int(x) for x in r.shape]
        n = int(np.prod(shape))
        if r.gradients is None or len(r.activations) != n or len(r.gradients) != n or len(shape) < 2:
            continue
        act = np.asarray(r.activations, np.float64).reshape(shape[0], -1)
        grad = np.asarray(r.gradients, np.float64).reshape(shape[0], -1)
        cam = np.maximum(0.0, (grad.mean(axis=1)[:, None] * act).sum(axis=0))
        want[r.map_id] = (shape[1:], _rescale(cam))
    got = {r["map_id"]: (list(r["shape"]), np.asarray(r["data"])) for r in tensors.saliency_maps(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (shape, data) in want.items():
        assert got[k][0] == shape
        np.testing.assert_allclose(got[k][1], data, rtol=1e-9, atol=1e-9)


def test_saliency_example(spark):
    # The documented example: two channels of three cells.
    df = spark.createDataFrame(
        [(1, "k", [2, 3], [1.0, 2.0, 3.0, 3.0, 1.0, 0.0], [1.0, 1.0, 1.0, -1.0, -1.0, -1.0])],
        "map_id long, key string, shape array<int>, activations array<float>, gradients array<float>")
    from stormcell.operators.tensors import saliency_maps
    r = saliency_maps(df).collect()[0]
    assert list(r["shape"]) == [3]
    np.testing.assert_allclose(r["data"], [0.0, 1 / 3, 1.0], atol=1e-6)
