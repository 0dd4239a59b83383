"""Data-parallel training of a tornado classifier on per-scan channel features.

The model is logistic regression over the 14 channel features (each
channel's maximum and mean), standardised with training statistics.  It
starts from zero weights.  An epoch is one Spark job: every task runs
mini-batch Adam steps on the weighted focal loss over its share of the
training rows, and the tasks' weights and moments are averaged by rows.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormcell.functions.scoring import FOCAL_ALPHA, FOCAL_GAMMA, sigmoid
from stormcell.session import ship_package

N_FEATURES = 14


@dataclass
class TrainConfig:
    """``clip_sd`` bounds every standardised feature, so that one outlier of a nearly constant
    feature cannot dominate the logit; it is stored with the model and holds in scoring too.
    ``rows_per_task`` is the share of the training rows that one task learns from."""

    epochs: int = 10
    learning_rate: float = 1e-3
    batch_size: int = 16
    rows_per_task: int = 20_000
    clip_sd: float = 3.0
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-8
    seed: int = 42


@dataclass
class LogisticModel:
    weights: list[float]
    bias: float
    mean: list[float]
    std: list[float]
    clip_sd: float
    history: list[dict] = field(default_factory=list)

    def to_json(self) -> str:
        return json.dumps({"weights": self.weights, "bias": self.bias, "mean": self.mean, "std": self.std, "clip_sd": self.clip_sd})

    @staticmethod
    def from_json(text: str) -> "LogisticModel":
        return LogisticModel(**json.loads(text))

    def logit(self, features: str = "features") -> Column:
        """The model's logit as a native column expression over a ``features`` array."""
        z = F.lit(self.bias)
        for j, w in enumerate(self.weights):
            z = z + F.lit(w) * self.scaled(j, features)
        return z

    def scaled(self, j: int, features: str = "features") -> Column:
        x = (F.col(features)[j] - F.lit(self.mean[j])) / F.lit(self.std[j])
        return F.least(F.greatest(x, F.lit(-self.clip_sd)), F.lit(self.clip_sd))


def focal_terms(z: np.ndarray, y: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Per row the focal loss and its derivative by the logit; ``weight`` counts for positives."""
    s, g = 1 / (1 + np.exp(-np.clip(z, -500, 500))), FOCAL_GAMMA
    miss, alarm = np.logaddexp(0, -z), np.logaddexp(0, z)
    loss = np.where(y == 1, weight * (1 - s) ** g * miss, s ** g * alarm)
    slope = np.where(y == 1, -weight * (1 - s) ** g * (g * s * miss + 1 - s), s ** g * (g * (1 - s) * alarm + s))
    return FOCAL_ALPHA * loss, FOCAL_ALPHA * slope


def feature_stats(train: DataFrame) -> tuple[list[float], list[float], int, int]:
    """Means and standard deviations of the raw features, and the class counts."""
    aggs = []
    for j in range(N_FEATURES):
        x = F.col("features")[j]
        aggs += [F.avg(x).alias(f"m{j}"), F.stddev_pop(x).alias(f"s{j}")]
    aggs += [F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")]
    r = train.agg(*aggs).collect()[0]
    mean = [float(r[f"m{j}"] or 0.0) for j in range(N_FEATURES)]
    std = [float(r[f"s{j}"]) if r[f"s{j}"] else 1.0 for j in range(N_FEATURES)]
    std = [s if s > 1e-12 else 1.0 for s in std]
    return mean, std, int(r["pos"]), int(r["neg"])


def _one_pass(rows: DataFrame, state: np.ndarray, steps: int, cfg: TrainConfig, weight: float, learn: bool) -> tuple[np.ndarray, int, dict]:
    """One pass over ``rows (x, label, split)``: the state after it, and both splits' loss and accuracy before it.

    ``state`` has three rows: the weights with the bias last, and Adam's two moments.
    """

    def run(batches):
        now, t, learned = state.copy(), steps, 0
        measured = np.zeros((2, 3))  # train and val: rows, loss, right predictions
        waiting = np.empty((0, N_FEATURES + 2))

        def step(batch: np.ndarray) -> None:
            nonlocal t, learned
            x, y = batch[:, :-1], batch[:, -1]
            slope = x.T @ focal_terms(x @ now[0], y, weight)[1] / len(y)
            t, learned = t + 1, learned + len(y)
            now[1] = cfg.beta1 * now[1] + (1 - cfg.beta1) * slope
            now[2] = cfg.beta2 * now[2] + (1 - cfg.beta2) * slope ** 2
            now[0] -= cfg.learning_rate * now[1] / (1 - cfg.beta1 ** t) / (np.sqrt(now[2] / (1 - cfg.beta2 ** t)) + cfg.eps)

        for pdf in batches:
            if pdf.empty:
                continue
            y, train = pdf["label"].to_numpy(float), (pdf["split"] == "train").to_numpy()
            x = np.column_stack([np.stack(pdf["x"]), np.ones(len(y))])
            z = x @ state[0]
            loss = focal_terms(z, y, weight)[0]
            for k, part in enumerate((train, ~train)):
                measured[k] += part.sum(), loss[part].sum(), ((z > 0) == (y == 1))[part].sum()
            if learn:
                waiting = np.vstack([waiting, np.column_stack([x, y])[train]])
                while len(waiting) >= cfg.batch_size:
                    step(waiting[:cfg.batch_size])
                    waiting = waiting[cfg.batch_size:]
        if len(waiting):
            step(waiting)
        yield pd.DataFrame({"n": [float(learned)], "state": [np.append(now.ravel(), t)], "measured": [measured.ravel()]})

    done = rows.select("x", "label", "split").mapInPandas(run, "n double, state array<double>, measured array<double>")
    size = state.size + 1
    r = done.agg(F.sum("n"), *[F.sum(F.col("n") * F.col("state")[i]) for i in range(size)],
                 *[F.sum(F.col("measured")[i]) for i in range(6)]).first()
    if r[0]:
        mean = np.array(r[1:size + 1]) / r[0]
        state, steps = mean[:-1].reshape(state.shape), round(mean[-1])
    measures = {}
    for split, (n, loss, right) in zip(("train", "val"), np.array(r[size + 1:], dtype=float).reshape(2, 3)):
        measures |= {f"{split}_loss": float(loss / n) if n else None, f"{split}_acc": float(right / n) if n else None}
    return state, steps, measures


def train_logistic(features: DataFrame, config: TrainConfig | None = None) -> LogisticModel:
    """Fit on rows ``(filename, label, split, features)``; ``split`` in train/val.

    The history holds both splits' loss and accuracy after every epoch, from
    epoch 0, the untrained model.  Raises ``ValueError`` when the training
    split has no positive (or no negative) rows.
    """
    cfg = config or TrainConfig()
    ship_package(features.sparkSession)
    mean, std, n_pos, n_neg = feature_stats(features.filter(F.col("split") == "train"))
    if n_pos == 0:
        raise ValueError("the training split has no positive scans; cannot weight the focal loss")
    if n_neg == 0:
        raise ValueError("the training split has no negative scans")
    model = LogisticModel(weights=[0.0] * N_FEATURES, bias=0.0, mean=mean, std=std, clip_sd=cfg.clip_sd)
    rows = features.select("filename", "label", "split", F.array(*[model.scaled(j) for j in range(N_FEATURES)]).alias("x")) \
        .repartition(math.ceil((n_pos + n_neg) / cfg.rows_per_task), "filename")
    state, steps = np.zeros((3, N_FEATURES + 1)), 0
    for epoch in range(cfg.epochs + 1):
        order = F.xxhash64(F.lit(cfg.seed), F.lit(epoch), "filename")
        state, steps, measures = _one_pass(rows.sortWithinPartitions(order, "filename"), state, steps, cfg, n_neg / n_pos,
                                           learn=epoch < cfg.epochs)
        model.history.append({"epoch": epoch} | measures)
    model.weights, model.bias = state[0, :-1].tolist(), float(state[0, -1])
    return model


def score(features: DataFrame, model: LogisticModel) -> DataFrame:
    """Add ``probability`` (sigmoid of the model's logit) to rows with a ``features`` array."""
    return features.withColumn("probability", sigmoid(model.logit()))
