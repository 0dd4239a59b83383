"""Models for every month, each learned from the months before it, all fitted in the same passes.

A pass is one Spark job: every row adds its slope to the models of all later
months, so a history of many months is read as often as one of few.  Each
step divides the summed slopes by an upper bound of the loss's curvature,
which never overshoots and needs no learning rate.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormcell.operators.training import N_FEATURES, focal_terms
from stormcell.session import ship_package

BLOCK_ROWS = 2_000


@dataclass(frozen=True)
class BacktestConfig:
    """``ridge`` pulls the weights towards zero, in shares of the curvature of a standardised feature."""

    passes: int = 25
    ridge: float = 0.01


@dataclass(frozen=True)
class MonthModel:
    month: datetime.date
    learned: int
    positive_weight: float
    weights: list[float]
    bias: float


def _summed(parts: DataFrame, *keys: str) -> dict:
    """Arrays ``v`` added up by key in Spark; the result has one array per month (and class)."""
    sums = parts.select(*keys, F.posexplode("v").alias("i", "x")).groupBy(*keys, "i").agg(F.sum("x").alias("x")) \
        .groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("i", "x")))["x"].alias("v"))
    return {tuple(r[k] for k in keys): np.array(r["v"]) for r in sums.collect()}


def _inputs(pdf: pd.DataFrame) -> np.ndarray:
    return np.column_stack([np.stack(pdf["features"]), np.ones(len(pdf))])


def _class_moments(batches):
    """Per month and class, the sum of every product of two inputs; the last input is always 1."""
    for pdf in batches:
        for (month, label), rows in pdf.groupby(["month", "label"]):
            x = _inputs(rows)
            yield pd.DataFrame({"month": [month], "label": [label], "v": [(x.T @ x).ravel()]})


def _curvature_bounds() -> tuple[float, float]:
    """The steepest change of the loss's slope for negatives and for positives of weight 1."""
    z = np.linspace(-30, 30, 60_001)
    return tuple(float(np.abs(np.gradient(focal_terms(z, np.full(len(z), y), 1.0)[1], z)).max()) for y in (0, 1))


def fit_months(samples: DataFrame, config: BacktestConfig = BacktestConfig()) -> tuple[list[MonthModel], list[datetime.date]]:
    """One model per month of ``samples (month, label, features)``, and the months whose past lacks a class.

    Only months, their sums and their weights reach the driver.
    """
    ship_package(samples.sparkSession)
    size = N_FEATURES + 1
    rows = samples.select("month", "label", "features")
    moments = {k: v.reshape(size, size) for k, v in _summed(rows.mapInPandas(_class_moments, "month date, label int, v array<double>"), "month", "label").items()}
    months, bounds = sorted({m for m, _ in moments}), _curvature_bounds()
    past, known, unscored = np.zeros((2, size, size)), [], []
    for month in months:
        negatives, positives = past[:, -1, -1]
        if negatives and positives:
            weight, total = negatives / positives, past.sum(0)
            curvature = bounds[0] * past[0] + weight * bounds[1] * past[1]
            variance = np.maximum(np.diag(total) / total[-1, -1] - (total[-1] / total[-1, -1]) ** 2, 0)
            pull = config.ridge * curvature[-1, -1] * variance
            known.append((month, int(total[-1, -1]), weight, pull, np.linalg.pinv(curvature + np.diag(pull), rcond=1e-10, hermitian=True)))
        else:
            unscored.append(month)
        past += np.stack([moments.get((month, y), np.zeros((size, size))) for y in (0, 1)])
    if not known:
        return [], unscored
    weights, starts, positive = np.zeros((len(known), size)), np.array([k[0] for k in known], "datetime64[D]"), np.array([k[2] for k in known])

    def slopes(batches):
        total = np.zeros((len(starts), size))
        for pdf in batches:
            for at in range(0, len(pdf), BLOCK_ROWS):
                part = pdf.iloc[at:at + BLOCK_ROWS]
                x, earlier = _inputs(part), part["month"].to_numpy("datetime64[D]")[:, None] < starts
                total += (focal_terms(x @ weights.T, part["label"].to_numpy()[:, None], positive)[1] * earlier).T @ x
        yield pd.DataFrame({"model": range(len(starts)), "v": list(total)})

    for _ in range(config.passes):
        found = _summed(rows.mapInPandas(slopes, "model int, v array<double>"), "model")
        weights = np.stack([w - inverse @ (found[i,] + pull * w) for i, (w, (*_, pull, inverse)) in enumerate(zip(weights, known))])
    return [MonthModel(month, learned, float(weight), w[:-1].tolist(), float(w[-1]))
            for w, (month, learned, weight, *_) in zip(weights, known)], unscored
