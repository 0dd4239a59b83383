"""Language identification with averaged subword embeddings and a linear softmax.

Every run of three and four bytes inside the lower-cased text is hashed to an
embedding; their mean goes through a linear softmax.  Both layers are trained
together by stochastic gradient descent.  Since everything before the softmax
is linear, the trained layers fold into one small table of class scores per
subword, and a text of any length is read once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcell.llm.common import id_fold, read_documents, texts_of
from stormcell.session import ship_package

SUBWORD_BITS = 16
DIMENSIONS = 16
# The classifier is fitted on about so many excerpts of so many characters, drawn over all labelled texts.
TRAINING_ROWS = 12_000
EXCERPT_CHARS = 400
EPOCHS, BATCH, RATE = 4, 32, 0.5
# Share of correctly recognised texts that the rejection may cost.
LOST_SHARE = 0.0005
UNKNOWN = "und"

# ASCII letters in lower case, bytes of other letters as they are, everything else a space.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower())


def subwords(text: bytes) -> np.ndarray:
    """Hashed numbers of all three- and four-byte runs."""
    b = np.frombuffer(b" " + text.translate(LETTERS) + b"  ", np.uint8).astype(np.uint32)
    three = b[:-2] | b[1:-1] << np.uint32(8) | b[2:] << np.uint32(16)
    four = three[:-1] ^ (b[3:] * np.uint32(0x85EBCA6B))
    codes = np.concatenate([three * np.uint32(0x9E3779B1), four * np.uint32(0xC2B2AE35)])
    return codes >> np.uint32(32 - SUBWORD_BITS)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


@dataclass
class LanguageModel:
    """Class scores per subword; texts scored below ``floor`` are rejected."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    floor: float = 0.0

    def predict(self, text: bytes | None) -> tuple[str, float, bool]:
        """Language, its probability, and whether the text is rejected."""
        if not text or not self.languages or not any(map(str.isalpha, text.decode())):
            return UNKNOWN, 0.0, True
        ids, total = subwords(text), self.bias.astype(np.float64)
        for at in range(0, ids.size, 1 << 16):
            total = total + self.scores[ids[at:at + (1 << 16)]].sum(0, dtype=np.float64) / ids.size
        p = softmax(total)
        best = int(p.argmax())
        return self.languages[best], float(p[best]), bool(p[best] < self.floor)


def train(texts: list[bytes], languages: list[str], seed: int = 0) -> LanguageModel:
    """Fit the embeddings and the softmax, then set the rejection floor on texts kept aside."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((1 << SUBWORD_BITS, 0), np.float32), np.zeros(0))
    rng = np.random.default_rng(seed)
    y = np.array([names.index(x) for x in languages])
    ids = [subwords(t) for t in texts]
    order = rng.permutation(len(texts))
    aside, fitted = order[:len(order) // 5], order[len(order) // 5:]
    embed = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << SUBWORD_BITS, DIMENSIONS)).astype(np.float32)
    weights, bias = np.zeros((DIMENSIONS, len(names)), np.float32), np.zeros(len(names), np.float32)
    steps = EPOCHS * -(-len(fitted) // BATCH)
    for step in range(steps):
        if step % -(-len(fitted) // BATCH) == 0:
            rng.shuffle(fitted)
        rows = fitted[step * BATCH % (-(-len(fitted) // BATCH) * BATCH):][:BATCH]
        rate = RATE * (1 - step / steps)
        used, place = np.unique(np.concatenate([ids[i] for i in rows]), return_inverse=True)
        # Per text of the batch, the share that each subword has in its mean.
        share = np.stack([np.bincount(p, minlength=used.size) / p.size
                          for p in np.split(place, np.cumsum([ids[i].size for i in rows])[:-1])])
        mean = share @ embed[used]
        error = softmax(mean @ weights + bias)
        error[np.arange(len(rows)), y[rows]] -= 1
        back = share.T @ (error @ weights.T)
        # The mean passes each subword a small part of the gradient, hence its larger rate.  No step is longer than the
        # curvature of the loss allows, so texts that repeat a few words, or each other, cannot make the fit diverge.
        steep = (share @ share.T).sum(1).max() * np.linalg.norm(weights, 2) ** 2 / 2
        embed[used] -= min(rate * 50, 1 / max(steep, 1e-9)) * back
        weights -= min(rate, 2 / max(np.square(mean).sum(), 1e-9)) * (mean.T @ error)
        bias -= rate * error.sum(0) / len(rows)
    model = LanguageModel(names, (embed @ weights).astype(np.float32), bias)
    right = [p for i in aside for name, p, _ in [model.predict(texts[i])] if name == languages[i]]
    model.floor = float(min(np.quantile(right, LOST_SHARE), 0.5)) if right else 0.0
    return model


def fit_languages(docs: DataFrame, text: str, language: str, training_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Train on a bounded sample of ``docs``: excerpts from anywhere in the labelled texts.

    Every language has up to an equal share of the sample; what small ones leave goes to the others.
    """
    labelled = docs.filter(F.col(text).isNotNull() & F.col(language).isNotNull() & (F.length(text) > 0))
    held = labelled.select(F.col(language).alias("l"), F.xxhash64(text).alias("t")).distinct().groupBy("l").count().collect()
    if not held:
        return train([], [])
    left = training_rows
    for i, n in enumerate(sorted(r["count"] for r in held)):
        share = left / (len(held) - i)
        if n > share:
            break
        left -= n
    rate = F.create_map(*[F.lit(x) for r in held for x in (r["l"], share / r["count"] if r["count"] > share else 1.0)])
    draw = F.pmod(F.xxhash64(text), F.lit(1 << 30)) / (1 << 30)
    start = F.pmod(F.hash(text), F.greatest(F.length(text) - EXCERPT_CHARS, F.lit(1))) + 1
    # Copies of a text are drawn together, so each distinct excerpt counts once.
    rows = labelled.filter(draw < rate[F.col(language)]) \
        .select(F.substring(text, start, F.lit(EXCERPT_CHARS)).alias("t"), F.col(language).alias("l")).distinct().collect()
    rows.sort()  # the same model whatever order the rows arrive in
    return train([r["t"].encode() for r in rows], [r["l"] for r in rows])


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """All columns of ``docs``, and ``_language``: a struct of language, score and whether it is rejected.

    A null text, or one without any letter, is ``und`` with score 0 and is
    rejected.  Rows are judged one by one, so repeated rows agree.
    """
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<name: string, score: double, rejected: boolean>")
    def name(texts: pa.Array) -> pa.Array:
        found = [sent.value.predict(t) for t in texts_of(texts)]
        names, scores, rejected = zip(*found) if found else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                                           pa.array(rejected, pa.bool_())], ["name", "score", "rejected"])

    return docs.withColumn("_language", name(text))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_documents(spark, tables)
    held_out = id_fold("doc_id", 4) == 2
    model = fit_languages(docs.filter(~held_out), "text", "lang")
    return identify(docs.select("doc_id", "text"), model) \
        .select("doc_id", held_out.alias("held_out"), F.col("_language.name").alias("lang_pred"),
                "_language.score", "_language.rejected")
