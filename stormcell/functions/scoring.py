"""Scores, decisions and losses as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decision threshold: a scan is a detection when its probability is strictly above it.
DETECTION_THRESHOLD = 0.5
# Focal loss settings used for training and evaluation.
FOCAL_ALPHA = 0.75
FOCAL_GAMMA = 2.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sigmoid(logit) -> Column:
    z = _col(logit).cast("double")
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def detect(prob, threshold: float = DETECTION_THRESHOLD) -> Column:
    """1 when ``prob > threshold`` (NaN never detects), else 0."""
    p = _col(prob)
    return F.when(~F.isnan(p) & (p > F.lit(threshold)), F.lit(1)).otherwise(F.lit(0))


def softplus(x) -> Column:
    """ln(1 + e^x), computed without overflow."""
    v = _col(x)
    return F.greatest(v, F.lit(0.0)) + F.log1p(F.exp(-F.abs(v)))


def focal_loss(logit, label, pos_weight) -> Column:
    """Weighted binary focal loss of one sample.

    ``alpha * (1 - pt)^gamma * (w * y * softplus(-z) + (1 - y) * softplus(z))``
    where ``pt`` is the probability of the true class; alpha scales both
    classes alike.
    """
    z = _col(logit).cast("double")
    y = _col(label).cast("double")
    w = _col(pos_weight).cast("double")
    s = sigmoid(z)
    pt = F.when(y == 1.0, s).otherwise(F.lit(1.0) - s)
    bce = w * y * softplus(-z) + (F.lit(1.0) - y) * softplus(z)
    return F.lit(FOCAL_ALPHA) * F.pow(F.lit(1.0) - pt, F.lit(FOCAL_GAMMA)) * bce


def round_half_even(value, places: int) -> Column:
    """Round to ``places`` decimals the way NumPy does: ``rint(x * 10^p) / 10^p``.

    ``rint`` rounds ties to even on the binary value, so 38.22935 (stored as
    38.229349999...) gives 38.2293, unlike rounding its shortest decimal text.
    """
    scale = float(10 ** places)
    return F.rint(_col(value) * F.lit(scale)) / F.lit(scale)
