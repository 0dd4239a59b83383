"""Array gathers over flat row-major scan arrays.

A scan's arrays are flat and row-major over its ``dims``.  The layout
columns added by :func:`with_layout` name the azimuth, range and sweep sizes
and strides of the first time frame, found by axis name, so scans with or
without a time or sweep axis are read alike.

Gathers are ``transform`` over an index sequence.  An array read inside a
lambda must be evaluated once per row, not once per element, so the inputs
of a gather are bound first with :func:`let_sql`: the value is built once as
a one-element array and handed to the body as a lambda variable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LAYOUT = ["_A", "_R", "_S", "_sa", "_sr", "_ss"]


def let_sql(bindings: dict[str, str], body: str) -> str:
    """SQL evaluating each binding once per row; ``body`` refers to them as ``v.<name>``."""
    fields = ", ".join(f"'{k}', {expr}" for k, expr in bindings.items())
    return f"element_at(transform(array(named_struct({fields})), v -> {body}), 1)"


def _axis_expr(name: str) -> tuple[str, str]:
    pos = f"array_position(dims, '{name}')"
    size = f"IF({pos} > 0, shape[{pos} - 1], 1)"
    stride = (f"IF({pos} > 0, aggregate(slice(shape, {pos} + 1, size(shape) - {pos}), 1L, "
              f"(acc, x) -> acc * x), 0L)")
    return size, stride


def with_layout(df: DataFrame) -> DataFrame:
    """Add sizes (_A, _R, _S) and strides (_sa, _sr, _ss) of the first frame."""
    a, sa = _axis_expr("azimuth")
    r, sr = _axis_expr("range")
    s, ss = _axis_expr("sweep")
    return df.withColumns({
        "_A": F.expr(a).cast("int"), "_R": F.expr(r).cast("int"), "_S": F.expr(s).cast("int"),
        "_sa": F.expr(sa).cast("long"), "_sr": F.expr(sr).cast("long"), "_ss": F.expr(ss).cast("long"),
    })


def _contiguous() -> str:
    return "(_sa = CAST(_R AS LONG) * _S AND _sr = _S AND (_ss = 1 OR _S = 1))"


def frame(var: str) -> Column:
    """First frame of ``var`` as a flat (azimuth, range, sweep) array.

    A contiguous layout (time first or no time axis) is a plain ``slice``;
    any other axis order falls back to a gather.
    """
    n = "(_A * _R * _S)"
    gather = let_sql({"a": var}, f"transform(sequence(0, {n} - 1), i -> v.a[CAST((i div (_R * _S)) * _sa "
                                 f"+ ((i div _S) % _R) * _sr + (i % _S) * _ss AS INT)])")
    return F.expr(f"CASE WHEN {var} IS NULL THEN NULL WHEN {_contiguous()} THEN slice({var}, 1, {n}) "
                  f"ELSE {gather} END")
