"""NumPy kernels over array columns, run inside Arrow batches.

Spark's higher-order array functions (``transform`` over an index sequence)
are interpreted value by value, about a microsecond each; a full scan tensor
holds 403,200 values, so one reshape that way costs most of a second per
scan.  The same reshape in NumPy is a strided copy.  :func:`map_arrays` runs
a per-row NumPy function over ``mapInArrow`` batches: a narrow step with no
shuffle, where each array column is read as zero-copy views into the batch's
flat values and the outputs are written back as flat Arrow lists.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Output batches are cut once they hold this many array values.
MAX_VALUES_PER_BATCH = 1 << 24

_ARROW = {
    "array<float>": (pa.list_(pa.float32()), np.float32),
    "array<double>": (pa.list_(pa.float64()), np.float64),
    "array<int>": (pa.list_(pa.int32()), np.int32),
    "int": (pa.int32(), None),
    "bigint": (pa.int64(), None),
    "double": (pa.float64(), None),
}


def _views(col: pa.Array) -> list:
    """Per-row NumPy views of a list column, None for NULL rows."""
    offs = col.offsets.to_numpy()
    vals = col.values.to_numpy(zero_copy_only=False)
    valid = col.is_valid().to_numpy(zero_copy_only=False)
    return [vals[offs[i]:offs[i + 1]] if valid[i] else None for i in range(len(col))]


def _column(values: list, ddl: str) -> pa.Array:
    arrow_type, np_type = _ARROW[ddl]
    if np_type is None:
        return pa.array(values, type=arrow_type)
    lens = np.fromiter((0 if v is None else len(v) for v in values), np.int64, len(values))
    offs = np.zeros(len(values) + 1, np.int64)
    np.cumsum(lens, out=offs[1:])
    parts = [np.asarray(v, dtype=np_type).ravel() for v in values if v is not None]
    flat = np.concatenate(parts) if parts else np.zeros(0, np_type)
    mask = pa.array([v is None for v in values], type=pa.bool_())
    return pa.ListArray.from_arrays(pa.array(offs.astype(np.int32)), pa.array(flat, type=arrow_type.value_type),
                                    mask=mask)


def _run(batches, kernel: Callable, arrays: list[str], scalars: list[str], keep: list[str],
         out: list[tuple[str, str]], max_values: int):
    names = keep + [n for n, _ in out]
    for batch in batches:
        cols = {n: _views(batch.column(n)) for n in arrays}
        cols.update({n: batch.column(n).to_pylist() for n in scalars})
        kept, results, size = [], [], 0

        def flush():
            idx = pa.array(kept, type=pa.int64())
            passed = [batch.column(n).take(idx) for n in keep]
            made = [_column([r[j] for r in results], ddl) for j, (_, ddl) in enumerate(out)]
            return pa.RecordBatch.from_arrays(passed + made, names=names)

        for i in range(batch.num_rows):
            r = kernel(**{n: cols[n][i] for n in cols})
            if r is None:
                continue
            kept.append(i)
            results.append(r)
            size += sum(len(v) for v in r if isinstance(v, (np.ndarray, list)))
            if size >= max_values:
                yield flush()
                kept, results, size = [], [], 0
        if kept:
            yield flush()


def map_arrays(df: DataFrame, kernel: Callable, arrays: list[str], scalars: list[str], keep: list[str],
               out: list[tuple[str, str]], max_values: int = MAX_VALUES_PER_BATCH) -> DataFrame:
    """Apply ``kernel`` to every row; columns ``keep`` pass through unchanged.

    ``kernel`` is called with keyword arguments: each of ``arrays`` as a
    NumPy array (None when NULL) and each of ``scalars`` as a Python value.
    It returns one value per ``out`` entry ``(name, type)``, types being
    ``array<float>``, ``array<double>``, ``array<int>``, ``int``, ``bigint``
    or ``double``; or None to drop the row.  ``kernel`` must be importable on
    the executors (a module-level function or a ``functools.partial`` of one).
    An output batch is cut once it holds ``max_values`` array values.
    """
    from stormcell.session import ship_package

    ship_package(df.sparkSession)
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    schema = ", ".join([f"`{n}` {fields[n]}" for n in keep] + [f"`{n}` {ddl}" for n, ddl in out])
    cols = list(dict.fromkeys(keep + arrays + scalars))

    def run(batches):
        return _run(batches, kernel, arrays, scalars, keep, out, max_values)

    return df.select(*cols).mapInArrow(run, schema)


def first_frame(dims, shape, data: np.ndarray) -> np.ndarray:
    """The first time step of a scan variable as an (azimuth, range, sweep) array.

    Axes are found by name, so any axis order works; a missing axis has size 1.
    """
    a = data.reshape([int(x) for x in shape])
    dims = list(dims)
    if "time" in dims:
        a = np.take(a, 0, axis=dims.index("time"))
        dims.remove("time")
    for name in ("azimuth", "range", "sweep"):
        if name not in dims:
            a = a[..., None]
            dims.append(name)
    return np.transpose(a, [dims.index(n) for n in ("azimuth", "range", "sweep")])
