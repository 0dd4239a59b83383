"""Language-model scores from a log-frequency Bloom filter of n-gram counts.

Counts of words and word pairs are gathered over all training texts and
quantised on a logarithmic scale.  An n-gram of level q enters the filter once
for every level up to q, so its count is read back by probing level after
level until one is missing.

The model interpolates words and pairs with absolute discounting: a pair counts
one less than it was seen, so pairs seen once weigh nothing and need no entry.
Next-word probabilities add up to at most one: counts are rounded down for
pairs and up for the words before them, and so many probes confirm a pair that
the whole vocabulary gives a context a false one only now and then.

The filter grows with the corpus.  It is cut by the word before, and workers get
as much of it at once as fits them; each part scores the tokens after its words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcell.llm.common import U64, hashed, id_fold, mix, read_documents, texts_of, word_hashes
from stormcell.session import ship_package
from stormcell.sources.stored import stored

LOG_BASE = 1.5
# Share of the filter's bits that are set: each probe of a missing n-gram succeeds with this chance.
FILL = 0.25
# Probes for a word or a higher level.  Those for a pair let the whole vocabulary pass FALSE_PAIRS times after a word.
PROBES, FALSE_PAIRS = 3, 1 / 16
# The part of the filter that is sent to the workers at once.
MAX_FILTER_BYTES = 128 << 20
# Weight of the pair estimate against that of the word alone.
PAIR_WEIGHT = 0.3
# Exact counts of the most frequent words that are sent to the workers; all others are joined.
HEAD_WORDS = 400_000
TEXT_PER_SHARD = 16 << 20
TOKENS_AT_ONCE = 1 << 19
END = U64(xxhash.xxh3_64_intdigest(b" "))  # no word holds a space
ADDED = 0.1


def tokens(text: bytes | None, memo) -> np.ndarray:
    """Hashes of the lower-cased words and of the end token."""
    return np.append(hashed((text or b"").lower().split(), memo), END)


def pair_keys(first: np.ndarray, second: np.ndarray, shards: int) -> np.ndarray:
    """Hashes of word pairs that lie in the shard of their first word."""
    key = mix(mix(first, 11) ^ second, 12) >> U64(1)
    return key - key % U64(shards) + first % U64(shards)


def levels(counts: np.ndarray, size: int) -> np.ndarray:
    """Level of each count of words (``size`` 1) or pairs (2); level 0 starts at a count of ``size``."""
    return np.floor(np.log(counts / size) / np.log(LOG_BASE) + 1e-9).astype(np.int64)


#: The smallest count of each level by size; a missing n-gram (level -1) reads the last entry, 0.
LEVEL_COUNTS = {size: np.append(np.ceil(size * LOG_BASE ** np.arange(105) - 1e-9), 0) for size in (1, 2)}


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, with their total counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if keys.size else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if keys.size else counts


def gather_counts(docs: DataFrame, text: str, shards: int) -> DataFrame:
    """Counts of words (size 1) and pairs seen more than once (2), packed in one row per size and shard.

    A pair lies in the shard of its first word.
    """

    def count(batches):
        memo = word_hashes()

        def packed(held):
            flat = np.concatenate(held)
            # The word before a text's first is the end of another.
            before = np.append(END, flat[:-1])
            rows = []
            for size, keys in ((1, flat), (2, pair_keys(before, flat, shards))):
                k, n = np.unique(keys, return_counts=True)
                shard = (k % U64(shards)).astype(np.int64)
                order = np.argsort(shard, kind="stable")
                ends = np.searchsorted(shard[order], np.arange(shards + 1))
                for s in range(shards):
                    here = order[ends[s]:ends[s + 1]]
                    if here.size:
                        rows.append((size, s, k[here].tobytes(), n[here].astype(np.uint32).tobytes()))
            a, b, c, d = zip(*rows)
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int64()), pa.array(c, pa.binary()),
                                               pa.array(d, pa.binary())], names=["size", "shard", "keys", "counts"])

        held, n = [], 0
        for batch in batches:
            for t in texts_of(batch.column(0)):
                held.append(tokens(t, memo))
                n += held[-1].size
                if n >= 2 * TOKENS_AT_ONCE:
                    yield packed(held)
                    held, n = [], 0
        if held:
            yield packed(held)

    def merge(key, table):
        size = key[0].as_py()
        keys = np.frombuffer(b"".join(table.column("keys").to_pylist()), U64)
        counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.uint32).astype(np.int64)
        keys, counts = summed(keys, counts)
        total, distinct = int(counts.sum()), keys.size
        keys, counts = keys[counts >= size], counts[counts >= size]
        by_level = np.bincount(levels(counts, size), minlength=1) if counts.size else np.zeros(1, np.int64)
        return pa.table({"size": pa.array([size], pa.int32()), "shard": pa.array([key[1].as_py()], pa.int64()),
                         "keys": pa.array([keys.tobytes()], pa.binary()), "counts": pa.array([counts.tobytes()], pa.binary()),
                         "total": pa.array([total], pa.int64()), "distinct": pa.array([distinct], pa.int64()),
                         "levels": pa.array([by_level.tolist()], pa.list_(pa.int64()))})

    return docs.select(text).mapInArrow(count, "size int, shard long, keys binary, counts binary") \
        .groupBy("size", "shard").applyInArrow(merge, "size int, shard long, keys binary, counts binary, total long, distinct long, levels array<long>")


@dataclass
class CountFilter:
    """Some shards of a Bloom filter in segments, one per n-gram size and shard."""

    shards: int
    pair_probes: int
    starts: np.ndarray
    bits: np.ndarray
    data: np.ndarray

    @staticmethod
    def probes(size: int, level: int, pair_probes: int) -> int:
        return pair_probes if size == 2 and level == 0 else PROBES

    @staticmethod
    def start_and_step(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """The first probe of each key at one level, and how far the next ones lie apart."""
        return mix(keys, 100 + level), mix(keys, 300 + level) | U64(1)

    @classmethod
    def segment(cls, keys: np.ndarray, level: np.ndarray, size: int, pair_probes: int) -> bytes:
        held = [keys[level >= q] for q in range(int(level.max(initial=-1)) + 1)]
        bits = sum(k.size * cls.probes(size, q, pair_probes) for q, k in enumerate(held)) / -np.log(1 - FILL)
        flags = np.zeros(8 * max(8, int(np.ceil(bits / 8))), bool)
        for q, k in enumerate(held):
            at, step = cls.start_and_step(k, q)
            for _ in range(cls.probes(size, q, pair_probes)):
                flags[at % U64(flags.size)] = True
                at = at + step
        return np.packbits(flags, bitorder="little").tobytes()

    def levels(self, keys: np.ndarray, size: int) -> np.ndarray:
        """The highest level found of each n-gram, -1 for unknown ones."""
        found = np.full(keys.size, -1)
        segment = (keys % U64(self.shards)).astype(np.int64) + (size - 1) * self.shards
        left = np.flatnonzero(self.bits[segment])
        for q in range(LEVEL_COUNTS[size].size - 1):
            at, step = self.start_and_step(keys[left], q)
            bits, start = self.bits[segment[left]], self.starts[segment[left]]
            for _ in range(self.probes(size, q, self.pair_probes)):
                bit = at % bits + start
                hit = (self.data[bit >> U64(3)] >> (bit & U64(7)).astype(np.uint8)) & 1 == 1
                left, step, bits, start = left[hit], step[hit], bits[hit], start[hit]
                at = at[hit] + step
            if not left.size:
                break
            found[left] = q
        return found


@dataclass
class BigramModel:
    """Next-word probabilities from a part of the filter and the exact counts of frequent words, sorted by word."""

    filter: CountFilter
    known: np.ndarray
    known_counts: np.ndarray
    total: int
    distinct: int
    pair_weight: float = PAIR_WEIGHT

    def exact(self, words: np.ndarray) -> np.ndarray:
        """Counts of frequent words, 0 for others."""
        if not self.known.size:
            return np.zeros(words.size, np.int64)
        place = np.minimum(np.searchsorted(self.known, words.view(np.int64)), self.known.size - 1)
        return np.where(self.known[place] == words.view(np.int64), self.known_counts[place], 0)

    def alone(self, counts: np.ndarray) -> np.ndarray:
        """Probabilities of words by exact count; all rare and unseen ones share what frequent words leave."""
        rare = (self.total - self.known_counts.sum() + 1) / (self.distinct - self.known.size + 1)
        return np.where(counts > 0, counts, rare) / (self.total + 1)

    def probabilities(self, vocabulary: np.ndarray, exact: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Probability of each word after the one before it, both given by their places in ``vocabulary``.

        ``exact`` holds the vocabulary's counts by :meth:`exact`.  The words
        before must lie in shards that the filter has.
        """
        level = self.filter.levels(vocabulary, 1)
        most = np.where(exact > 0, exact, np.where(level >= 0, LEVEL_COUNTS[1][level + 1] - 1, 0))[before]
        pairs = LEVEL_COUNTS[2][self.filter.levels(pair_keys(vocabulary[before], vocabulary[after], self.filter.shards), 2)]
        single = self.alone(exact)[after]
        # One more than the count leaves room for a false pair.
        share = np.maximum(pairs - 1, 0) / (most + 1)
        return np.where(most > 0, self.pair_weight * np.minimum(share, 1) + (1 - self.pair_weight) * single, single)


def build_segments(counts: DataFrame, distinct: int) -> tuple[DataFrame, int]:
    """The filter's stored segments ``(size, shard, bits)``, and the probes that confirm a pair."""
    pair_probes = int(np.ceil(np.log((distinct + 2) / FALSE_PAIRS) / -np.log(FILL)))

    def segments(batches):
        for batch in batches:
            for size, shard, keys, n in zip(*(batch.column(c).to_pylist() for c in ("size", "shard", "keys", "counts"))):
                bits = CountFilter.segment(np.frombuffer(keys, U64), levels(np.frombuffer(n, np.int64), size), size, pair_probes)
                yield pa.RecordBatch.from_arrays([pa.array([size], pa.int32()), pa.array([shard], pa.int64()), pa.array([bits], pa.binary())],
                                                 names=["size", "shard", "bits"])

    made = counts.select("size", "shard", "keys", "counts").mapInArrow(segments, "size int, shard long, bits binary")
    return stored(made, "filter-segments"), pair_probes


def load_filter(segments: DataFrame, shards: int, pair_probes: int, first: int, end: int) -> CountFilter:
    """The part of the filter with shards ``first..end - 1``."""
    here = segments.filter(F.col("shard").between(first, end - 1)).withColumn("at", (F.col("size") - 1) * shards + F.col("shard"))
    sizes = np.zeros(2 * shards, np.int64)
    for r in here.select("at", F.octet_length("bits").alias("n")).collect():
        sizes[r["at"]] = r["n"]
    ends = np.cumsum(sizes)
    data = np.zeros(max(1, ends[-1]), np.uint8)
    for r in here.select("at", "bits").toLocalIterator():
        data[ends[r["at"]] - sizes[r["at"]]:ends[r["at"]]] = np.frombuffer(r["bits"], np.uint8)
    return CountFilter(shards, pair_probes, ((ends - sizes) * 8).astype(U64), (sizes * 8).astype(U64), data)


def word_counts(counts: DataFrame, least: int, below: int) -> DataFrame:
    """Exact counts of the words whose level is in ``least..below - 1``, one row each."""

    def rows(batches):
        for batch in batches:
            for keys, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                keys, n = np.frombuffer(keys, np.int64), np.frombuffer(n, np.int64)
                here = (levels(n, 1) >= least) & (levels(n, 1) < below)
                yield pa.RecordBatch.from_arrays([pa.array(keys[here]), pa.array(n[here])], names=["word", "count"])

    return counts.filter("size = 1").select("keys", "counts").mapInArrow(rows, "word long, count long")


def score_texts(docs: DataFrame, training: DataFrame, doc_id: str = "doc_id", text: str = "text",
                max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """Per document its token counts, exact one-word score and the model's log10 probability.

    Words are split at ASCII white space with A-Z in lower case, and every
    text ends with an end token; null and empty texts have it alone.  Each row
    is scored by itself, so repeated rows agree; without training texts all
    words are unknown.  A filter larger than ``max_filter_bytes`` is sent in
    parts, each of which reads the texts once more.
    """
    spark = docs.sparkSession
    ship_package(spark)
    size = training.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shards = max(8, size // TEXT_PER_SHARD)
    counts = stored(gather_counts(training, text, shards), "ngram-counts")
    total, distinct = counts.filter("size = 1").agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    by_level = {r["pos"]: r["n"] for r in counts.filter("size = 1").select(F.posexplode("levels").alias("pos", "n"))
                .groupBy("pos").agg(F.sum("n").alias("n")).collect()}
    head = max(by_level, default=0) + 1
    while head > 0 and sum(n for q, n in by_level.items() if q >= head - 1) <= HEAD_WORDS:
        head -= 1
    table = word_counts(counts, head, LEVEL_COUNTS[1].size).toPandas().sort_values("word")
    known = table["word"].to_numpy(np.int64), table["count"].to_numpy(np.int64)
    whole = total + ADDED * (distinct + 1)
    segments, pair_probes = build_segments(counts, distinct)
    filter_bytes = segments.agg(F.sum(F.octet_length("bits"))).first()[0] or 0
    at_once = max(1, int(shards * max_filter_bytes // max(filter_bytes, 1)))

    def scorer(sent, first: int, end: int):
        """Scores the tokens after words of some shards; the first part also counts all tokens."""

        def scored(model, rows, ids, held):
            sizes = np.array([h.size for h in held])
            flat = np.concatenate(held)
            doc = np.repeat(np.arange(sizes.size), sizes)
            words, at = np.unique(flat, return_inverse=True)
            exact = model.exact(words)
            before = np.append(np.searchsorted(words, END), at[:-1])
            shard = (words % U64(shards))[before]
            here = np.flatnonzero((shard >= U64(first)) & (shard < U64(end)))
            score = np.bincount(doc[here], np.log10(model.probabilities(words, exact, before[here], at[here])), sizes.size)
            code = times = np.zeros(0, np.int64)
            n_tokens, n_known, base = np.zeros((3, sizes.size))
            if first == 0:
                c = exact[at]
                n_tokens, n_known = sizes, np.bincount(doc, c > 0, sizes.size)
                base = np.bincount(doc, np.where(exact > 0, np.log10((exact + ADDED) / whole), 0.0)[at], sizes.size)
                # Words outside the table go on as rows to be joined, each once per document.
                code, times = np.unique((doc * words.size + at)[c == 0], return_counts=True)
            own = np.concatenate([np.arange(sizes.size), code // words.size])
            # A document's own row matches no word: it stands for no token.
            word = np.concatenate([mix(rows.astype(U64), 77), words[code % words.size]]).view(np.int64)
            filled = lambda values, kind: pa.array(np.concatenate([values, np.zeros(code.size)]).astype(kind))
            columns = [pa.array(rows[own]), pa.concat_arrays([ids, pa.nulls(code.size, ids.type)]), pa.array(word),
                       pa.array(np.concatenate([np.zeros(sizes.size, np.int64), times])), filled(n_tokens, np.int64), filled(n_known, np.int64),
                       filled(base, np.float64), filled(score, np.float64)]
            return pa.RecordBatch.from_arrays(columns, names=["row", "id", "word", "times", "n_tokens", "n_known", "base", "score"])

        def run(batches):
            memo = word_hashes()
            for batch in batches:
                rows, held, n, start = batch.column(0).to_numpy(), [], 0, 0
                for stop, t in enumerate(texts_of(batch.column(2)), 1):
                    held.append(tokens(t, memo))
                    n += held[-1].size
                    if n >= TOKENS_AT_ONCE or stop == len(rows):
                        yield scored(sent.value, rows[start:stop], batch.column(1)[start:stop], held)
                        held, n, start = [], 0, stop

        return run

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("id"), text)
    if at_once < shards:
        rows = stored(rows, "numbered-texts")
    parts, all_sent = None, []
    for first in range(0, shards, at_once):
        part = load_filter(segments, shards, pair_probes, first, first + at_once)
        sent = spark.sparkContext.broadcast(BigramModel(part, *known, total, distinct, PAIR_WEIGHT))
        all_sent.append(sent)
        found = rows.mapInArrow(scorer(sent, first, first + at_once), f"row long, id {docs.schema[doc_id].dataType.simpleString()}, word long, "
                                "times long, n_tokens long, n_known long, base double, score double")
        parts = found if parts is None else parts.unionByName(found)
    rare = word_counts(counts, 0, head)
    count = F.coalesce("count", F.lit(0))
    sums = parts.join(rare, "word", "left").groupBy("row").agg(
        F.max("id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"), F.sum(F.col("n_known") + F.when(count > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + F.col("times") * F.log10((count + ADDED) / whole)).alias("base_score"), F.sum("score").alias("score"))
    scores = stored(sums.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score"), "text-scores")
    for sent in all_sent:
        sent.destroy()
    return scores


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Language-model scores of every document, learned from nine tenths of them."""
    docs, held_out = read_documents(spark, tables), id_fold("doc_id", 10) == 0
    return score_texts(docs, docs.filter(~held_out)).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                                            "train_tokens", "base_score", "score")
