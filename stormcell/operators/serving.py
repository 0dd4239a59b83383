"""Scoring scans with a registered model, adapting each scan to the model's input contract.

A model family declares its contract: a 2-D model takes sweeps folded into
channels (``[C*2, A, R]``, first k channels), a 3-D or recurrent model takes
sweeps as depth doubled to four (``[7, 4, A, R]``).  Scoring runs a Python
model over Arrow batches with ``mapInPandas``; the model object is built
once per Python worker and reused for every batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormcell.operators import tensors as tn
from stormcell.operators.training import LogisticModel
from stormcell.session import ship_package


@dataclass(frozen=True)
class InputContract:
    kind: str          # "2d" (sweeps folded into channels) or "3d" (sweeps as depth)
    channels: int = 14  # for 2-D models: how many folded channels the model takes


# Input contracts of the model families.
FAMILY_CONTRACTS = {
    "2dcnn": InputContract("2d", 14),
    "3dcnn": InputContract("3d"),
    "resnet3d": InputContract("3d"),
    "spatialcnn": InputContract("3d"),
}


def family_of_model(name: str) -> str:
    """Family of a registered name such as ``Tornado_2DCNN`` (trimmed, any case)."""
    n = name.strip().lower()
    n = n[len("tornado_"):] if n.startswith("tornado_") else n
    if n not in FAMILY_CONTRACTS:
        raise LookupError(f"unknown model family {name!r}; known: {sorted(FAMILY_CONTRACTS)}")
    return n


def adapt(tensors: DataFrame, contract: InputContract) -> DataFrame:
    """Scan tensors ``[7, A, R, S]`` reshaped to the model's input."""
    if contract.kind == "2d":
        return tn.serving_tensors(tensors, contract.channels)
    return tn.volume_tensors(tensors)


@lru_cache(maxsize=4)
def built(build: Callable[[str], Callable], stored: str) -> Callable:
    """The model that ``build`` makes of its stored form, made once in each Python worker."""
    return build(stored)


def score_tensors(adapted: DataFrame, build: Callable[[str], Callable], stored: str) -> DataFrame:
    """Add ``logit`` and ``probability`` to ``(filename, shape, data)`` rows.

    ``build(stored)``, a function of an importable module, returns
    ``predict(shapes, arrays) -> logits``.  A worker keeps it for later
    tasks with the same stored form, so a retrained model is never served
    with old weights.
    """
    def run(batches):
        predict = built(build, stored)
        for pdf in batches:
            logits = np.asarray(predict(list(pdf["shape"]), list(pdf["data"])), dtype=np.float64)
            yield pd.DataFrame({"filename": pdf["filename"], "logit": logits})

    ship_package(adapted.sparkSession)
    scored = adapted.select("filename", "shape", "data").mapInPandas(run, "filename string, logit double")
    return scored.withColumn("probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("logit"))))


def channel_summary_model(stored: str) -> Callable:
    """A stored linear model over each of the 7 input channels' maximum and mean, for any contract.

    Folded 2-D inputs (channel ``c*2+s``) and depth inputs (``[7, D, A, R]``)
    are both reduced per original channel.
    """
    model = LogisticModel.from_json(stored)
    w, m, s = np.asarray(model.weights), np.asarray(model.mean), np.asarray(model.std)

    def predict(shapes, arrays):
        out = []
        for shape, data in zip(shapes, arrays):
            x = np.asarray(data, dtype=np.float32)
            if len(shape) == 3:  # [k, A, R], k folded channels c*2+s
                k = int(shape[0])
                per = x.reshape(k, -1)
                chans = [per[c * 2:min(c * 2 + 2, k)].ravel() for c in range(7)]
                chans = [c if c.size else np.zeros(1, np.float32) for c in chans]
            else:  # [7, D, A, R]
                chans = list(x.reshape(int(shape[0]), -1))
            f = np.array([c.max() for c in chans] + [c.astype(np.float64).mean() for c in chans])
            z = np.clip((f - m) / s, -model.clip_sd, model.clip_sd)
            out.append(float(z @ w + model.bias))
        return out

    return predict


FEATURE_COUNT = 14  # seven channel maxima, then seven channel means


def usable_models(versions: DataFrame, models: DataFrame) -> DataFrame:
    """``(run_id, version_id, bias, weights)`` of every registered version whose run stored a whole, finite model."""
    finite = "{0} IS NOT NULL AND NOT isnan({0}) AND abs({0}) < double('inf')"
    whole = models.filter(f"size(weights) = {FEATURE_COUNT} AND {finite.format('bias')} AND forall(weights, w -> {finite.format('w')})")
    return versions.select("run_id", "version_id").join(whole.select("run_id", "bias", "weights"), "run_id")


def linear_logit(weights="weights", features="features", bias="bias") -> F.Column:
    """``bias`` plus the weighted sum of a scan's features."""
    return F.aggregate(F.zip_with(weights, features, lambda w, f: w * f), F.col(bias), lambda total, x: total + x)
