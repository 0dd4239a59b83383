"""Text quality from random-indexing word vectors and a small neural network.

Every word has a fixed sparse random index vector.  Over the whole corpus, a
word's own vector sums the index vectors of the words around it; hashing words
into buckets bounds the table.  A document is the mean and the spread of its
words' vectors, which a two-layer network turns into a calibrated probability.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcell.llm.common import Memo, id_fold, read_documents, texts_of
from stormcell.session import ship_package

WORD_BITS = 14
DIMENSIONS = 32
NONZERO = 4
FEATURES = 2 * DIMENSIONS + 2
REACH = 2
# The network is fitted on about so many labelled documents, drawn over all of them.
TRAINING_ROWS = 20_000
HIDDEN, EPOCHS, BATCH, RATE = 32, 30, 64, 2e-3

# Runs of letters and digits, and runs of the symbols between them, are words alike.
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]+")


def word_buckets() -> Memo:
    return Memo(lambda w: xxhash.xxh3_64_intdigest(w) >> (64 - WORD_BITS))


def buckets_of(text: bytes | None, memo: Memo) -> np.ndarray:
    words = WORD.findall((text or b"").lower())
    return np.fromiter(map(memo.__getitem__, words), np.int64, len(words))


def index_vectors() -> np.ndarray:
    """The random index vector of every bucket: a few entries of 1 and -1."""
    rng, table = np.random.default_rng(0), np.zeros((1 << WORD_BITS, DIMENSIONS), np.float32)
    at = rng.permuted(np.tile(np.arange(DIMENSIONS), (len(table), 1)), axis=1)[:, :NONZERO]
    np.put_along_axis(table, at, rng.choice(np.float32([-1, 1]), at.shape), 1)
    return table


def word_vectors(docs: DataFrame, text: str) -> np.ndarray:
    """Context vectors of all buckets, summed over every document of the corpus, at length one."""
    ship_package(docs.sparkSession)
    names = [f"v{d}" for d in range(DIMENSIONS)]

    def sums(batches):
        memo, total = word_buckets(), np.zeros((1 << WORD_BITS, DIMENSIONS))
        # The blanks between texts have no vector, so no context reaches over them.
        index, blanks = np.vstack([index_vectors(), np.zeros((1, DIMENSIONS), np.float32)]), np.full(REACH, 1 << WORD_BITS)

        def add(ids):
            for at in range(0, ids.size, 1 << 16):
                here = ids[max(0, at - REACH):at + (1 << 16) + REACH]
                vectors = index[here]
                around = np.zeros_like(vectors)
                for step in range(1, REACH + 1):
                    around[step:] += vectors[:-step]
                    around[:-step] += vectors[step:]
                own = slice(min(at, REACH), min(at, REACH) + min(1 << 16, ids.size - at))
                order = np.argsort(here[own], kind="stable")
                words, first = np.unique(here[own][order], return_index=True)
                known = words < len(total)
                total[words[known]] += np.add.reduceat(around[own][order], first)[known]

        for batch in batches:
            held, n = [], 0
            for t in texts_of(batch.column(0)):
                held += [buckets_of(t, memo), blanks]
                n += held[-2].size
                if n >= 1 << 16:
                    add(np.concatenate(held))
                    held, n = [], 0
            if held:
                add(np.concatenate(held))
        total = total.T
        seen = np.flatnonzero(total.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(v[seen].astype(np.int64)) for v in total)],
                                         names=["bucket", *names])

    rows = docs.select(text).mapInArrow(sums, "bucket long, " + ", ".join(f"{n} long" for n in names)) \
        .groupBy("bucket").agg(*(F.sum(n).alias(n) for n in names)).toPandas()  # one row per bucket at most
    table = np.zeros((1 << WORD_BITS, DIMENSIONS), np.float32)
    values = rows[names].to_numpy(np.float64)
    table[rows["bucket"].to_numpy(np.int64)] = values / np.maximum(np.linalg.norm(values, axis=1, keepdims=True), 1)
    return table


def pooled(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of a document's word vectors, how alike neighbours are, and its length's logarithm."""
    if not ids.size:
        return np.zeros(FEATURES, np.float32)
    total = square = alike = 0
    for at in range(0, ids.size, 1 << 15):
        v = vectors[ids[at:at + (1 << 15)]]
        alike += np.einsum("ij,ij->", v[1:], v[:-1], dtype=np.float64) / ids.size
        total, square = total + v.sum(0, dtype=np.float64), square + np.einsum("ij,ij->j", v, v, dtype=np.float64)
    mean = total / ids.size
    spread = np.sqrt(np.maximum(square / ids.size - mean**2, 0))
    return np.concatenate([mean, spread, [alike, np.log1p(ids.size) / 10]]).astype(np.float32)


@dataclass
class QualityNetwork:
    """A hidden layer of rectified units and one output, calibrated by a temperature."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w, b, v, c = self.layers
        return np.maximum((x - self.centre) / self.scale @ w + b, 0) @ v + c

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def train(x: np.ndarray, y: np.ndarray, seed: int = 0) -> QualityNetwork:
    """Fit by Adam on cross-entropy; the temperature comes from documents kept aside."""
    rng = np.random.default_rng(seed)
    if not len(x):
        x, y = np.zeros((2, FEATURES), np.float32), np.array([0.0, 1.0])
    order = rng.permutation(len(x))
    aside, fitted = order[:len(x) // 5], order[len(x) // 5:]
    layers = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    net = QualityNetwork(x[fitted].mean(0), x[fitted].std(0) + 1e-4, layers)
    first, second, step = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers], 0
    for _ in range(EPOCHS):
        rng.shuffle(fitted)
        for at in range(0, len(fitted), BATCH):
            rows, step = fitted[at:at + BATCH], step + 1
            z = (x[rows] - net.centre) / net.scale
            hidden = np.maximum(z @ layers[0] + layers[1], 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3], -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, layers[2]) * (hidden > 0)
            for p, g, m, v in zip(layers, (z.T @ back, back.sum(0), hidden.T @ error, error.sum(keepdims=True)), first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g**2 - v)
                p -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if len(aside):
        raw = net.logits(x[aside])
        loss = lambda t: np.logaddexp(0, np.where(y[aside] > 0, -raw, raw) / t).mean()
        net.temperature = float(min(np.geomspace(0.25, 8, 60), key=loss))
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, vectors: np.ndarray, doc_id: str = "doc_id", text: str = "text",
                quality: str = "quality", training_rows: int = TRAINING_ROWS) -> QualityNetwork:
    """Train on a bounded sample of the labelled documents."""
    labels = labels.select(F.col(doc_id).alias("id"), F.col(quality).cast("double").alias("y")).dropna()
    total = max(1, labels.count())
    drawn = labels.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30) < training_rows / total)
    rows = features(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("t")).join(drawn, "id"), vectors, "t") \
        .select("id", "_features", "y").orderBy("id").toPandas()
    x = np.stack(rows["_features"].to_list()).astype(np.float64) if len(rows) else np.zeros((0, FEATURES))
    return train(x, rows["y"].to_numpy(np.float64))


def features(docs: DataFrame, vectors: np.ndarray, text: str) -> DataFrame:
    sent, memo = docs.sparkSession.sparkContext.broadcast(vectors), []

    @F.arrow_udf("array<float>")
    def pool(texts: pa.Array) -> pa.Array:
        if not memo:
            memo.append(word_buckets())
        return pa.array([pooled(buckets_of(t, memo[0]), sent.value) for t in texts_of(texts)], pa.list_(pa.float32()))

    return docs.withColumn("_features", pool(text))


def score_quality(docs: DataFrame, vectors: np.ndarray, network: QualityNetwork, text: str = "text") -> DataFrame:
    """All columns of ``docs`` and ``_quality``, the probability that the text is good.

    Null, empty and blank texts have no words and all get the score of an
    empty document.  Rows are judged one by one, so repeated rows agree.
    """
    sent = docs.sparkSession.sparkContext.broadcast(network)

    @F.arrow_udf("double")
    def score(rows: pa.Array) -> pa.Array:
        x = rows.values.to_numpy(zero_copy_only=False).reshape(-1, FEATURES)
        return pa.array(sent.value.score(x.astype(np.float64)), pa.float64())

    return features(docs, vectors, text).withColumn("_quality", score("_features")).drop("_features")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality score of every document, learned from two thirds of the labelled ones."""
    docs, held_out = read_documents(spark, tables).select("doc_id", "text"), id_fold("doc_id", 3) == 1
    vectors = word_vectors(docs, "text")
    network = fit_quality(docs, spark.read.parquet(f"{tables}/labels.parquet").filter(~held_out), vectors)
    return score_quality(docs, vectors, network) \
        .select("doc_id", held_out.alias("held_out"), F.col("_quality").alias("score"),
                (F.col("_quality") >= 0.5).cast("int").alias("predicted"))
