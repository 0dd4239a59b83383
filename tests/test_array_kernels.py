"""The NumPy-kernel runner: NULL arrays, dropped rows, pass-through columns and batch cutting."""

import sys

import numpy as np
from pyspark import cloudpickle

from stormcell.operators.arrays import first_frame, map_arrays

# The kernel below lives in this test module, which Python workers cannot
# import; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _double_or_drop(values, factor):
    if values is None:
        return None
    return len(values) * factor, (values.astype(np.float64) * factor)


def test_nulls_drops_and_small_batches(spark):
    rows = [(i, f"k{i}", None if i % 5 == 0 else [float(i)] * (i % 4 + 1), i * 10) for i in range(60)]
    df = spark.createDataFrame(rows, "id long, key string, values array<float>, factor int").repartition(3)
    for max_values in (1, 7, 1 << 20):
        out = map_arrays(df, _double_or_drop, ["values"], ["factor"], ["id", "key"],
                         [("n", "bigint"), ("scaled", "array<double>")], max_values=max_values)
        assert out.columns == ["id", "key", "n", "scaled"]
        got = {r["id"]: (r["key"], r["n"], list(r["scaled"])) for r in out.collect()}
        want = {i: (f"k{i}", (i % 4 + 1) * i * 10, [float(i) * i * 10] * (i % 4 + 1))
                for i in range(60) if i % 5}
        assert got == want


def test_first_frame_finds_axes_by_name():
    # time x sweep x range x azimuth: the first time step, reordered to (azimuth, range, sweep).
    a = np.arange(2 * 3 * 4 * 5, dtype=np.float32).reshape(2, 3, 4, 5)
    f = first_frame(["time", "sweep", "range", "azimuth"], [2, 3, 4, 5], a.ravel())
    assert f.shape == (5, 4, 3)
    np.testing.assert_array_equal(f, np.transpose(a[0], (2, 1, 0)))
    g = first_frame(["azimuth", "range"], [3, 4], np.arange(12, dtype=np.float32))
    assert g.shape == (3, 4, 1)
