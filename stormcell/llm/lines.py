"""Drop lines that many documents repeat, keeping each in one document.

Distinct line hashes are counted across the corpus.  Those found in enough
documents go into a sharded minimal perfect hash whose slots index compact
arrays: a fingerprint, the document count and the document that keeps the
line.  Documents probe the arrays, so no line is ever joined or shuffled as
text, and a line that a third of all documents hold costs no more than any
other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcell.llm.common import U64, in_slices, mix, read_documents, texts_of
from stormcell.session import ship_package
from stormcell.sources.stored import stored

MIN_CHARS = 40
MIN_DOCUMENTS = 5
# Arrays sent to the workers at once; more shards are probed in further passes.
MAX_ARRAY_BYTES = 128 << 20
KEYS_PER_SHARD = 250_000
BYTES_PER_KEY = 24
LOWEST_ID = -(1 << 63)


class PerfectHash:
    """A minimal perfect hash of distinct 64-bit keys, as levels of bit arrays.

    Each level gives a bit to every key that is alone in its position; the
    rest move to the next level.  A key's slot is the rank of its bit.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, first = [], 0
        while keys.size:
            size = -(-max(64, keys.size * 3 // 2) // 64) * 64
            at = mix(keys, len(self.levels)) % U64(size)
            alone = np.bincount(at.astype(np.int64), minlength=size) == 1
            words = np.packbits(alone, bitorder="little").view(U64)
            ranks = first + np.concatenate([[0], np.cumsum(np.bitwise_count(words))[:-1]]).astype(np.int64)
            self.levels.append((size, words, ranks))
            first += int(alone.sum())
            keys = keys[~alone[at.astype(np.int64)]]

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slots of keys; a key outside the set gets -1 or any slot."""
        out, left = np.full(keys.size, -1, np.int64), np.arange(keys.size)
        for level, (size, words, ranks) in enumerate(self.levels):
            at = mix(keys[left], level) % U64(size)
            word, bit = (at >> U64(6)).astype(np.int64), at & U64(63)
            hit = (words[word] >> bit) & U64(1) == 1
            below = words[word] & ((U64(1) << bit) - U64(1))
            out[left[hit]] = (ranks[word] + np.bitwise_count(below))[hit]
            left = left[~hit]
        return out


class LineIndex:
    """Counts and keepers of one shard's lines, found by line hash."""

    def __init__(self, hashes: np.ndarray, prints: np.ndarray, counts: np.ndarray, keepers: np.ndarray):
        self.perfect = PerfectHash(hashes)
        order = np.argsort(self.perfect.slots(hashes))
        self.prints, self.counts, self.keepers = prints[order], counts[order].astype(np.uint32), keepers[order]

    def find(self, hashes: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Document counts (0: not in the index) and keepers."""
        at = self.perfect.slots(hashes)
        known = (at >= 0) & (self.prints[at] == prints) if self.prints.size else np.zeros(at.size, bool)
        return np.where(known, self.counts[at], 0), self.keepers[at]


def line_keys(text: bytes, min_chars: int) -> tuple[list[int], list[bytes]]:
    """Numbers and 128-bit hashes of the lines long enough to count."""
    numbers, keys = [], []
    for i, line in enumerate(text.split(b"\n")):
        if len(line) >= min_chars:
            key = line.strip().lower()
            if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars):
                numbers.append(i)
                keys.append(xxhash.xxh3_128_digest(key))
    return numbers, keys


def repeated_lines(docs: DataFrame, doc_id: str, text: str, min_chars: int, min_documents: int) -> DataFrame:
    """Hashes of the lines in at least ``min_documents`` documents, their counts and largest document id."""

    def hashes(batches):
        for batch in batches:
            ids, found = [], []
            for i, t in zip(batch.column(0).to_pylist(), texts_of(batch.column(1))):
                keys = set(line_keys(t, min_chars)[1]) if t else ()
                ids += [i] * len(keys)
                found += keys
            pairs = np.frombuffer(b"".join(found), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(ids, pa.int64())],
                                             names=["hash", "print", "doc"])

    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(LOWEST_ID)), text)
    return rows.mapInArrow(hashes, "hash long, print long, doc long").groupBy("hash", "print") \
        .agg(F.count("*").alias("documents"), F.max("doc").alias("keeper")).filter(F.col("documents") >= min_documents)


def _shard(key, table):
    import pickle

    h, p, n, k = (table.column(c).to_numpy() for c in ("hash", "print", "documents", "keeper"))
    index = LineIndex(h.view(U64), p.view(U64), n, k)
    return pa.table({"shard": pa.array([key[0].as_py()], pa.int64()), "index": pa.array([pickle.dumps(index)], pa.binary())})


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS,
                        min_documents: int = MIN_DOCUMENTS, max_array_bytes: int = MAX_ARRAY_BYTES) -> DataFrame:
    """All columns of ``docs``, and ``_lines``: a struct of the kept text and the line counts.

    A line counts by its text without white space at both ends and with A-Z
    in lower case.  Lines of at least ``min_chars`` characters found in at
    least ``min_documents`` documents stay only in the document with the
    largest id.  Null and empty texts are one empty line and become the empty
    text.  Every row counts as a document, also one whose id is repeated; a
    null id is below all others.  An empty table gives an empty table.
    """
    import pickle

    spark = docs.sparkSession
    ship_package(spark)
    lines = stored(repeated_lines(docs, doc_id, text, min_chars, min_documents), "repeated-lines")
    total = lines.count()
    shards = max(1, -(-total // KEYS_PER_SHARD))
    lines = lines.withColumn("shard", F.pmod(F.col("hash"), F.lit(shards)).cast("long"))
    indexes = lines.groupBy("shard").applyInArrow(_shard, "shard long, index binary")
    if shards > 1:
        indexes = stored(indexes, "line-indexes")
    at_once = max(1, max_array_bytes // (BYTES_PER_KEY * min(KEYS_PER_SHARD, max(total, 1))))
    id_column = F.coalesce(F.col(doc_id).cast("long"), F.lit(LOWEST_ID))
    out = docs.withColumn("_dropped", F.lit(None).cast("array<int>"))
    for first in range(0, shards, at_once):
        here = indexes.filter(F.col("shard").between(first, first + at_once - 1))
        sent = spark.sparkContext.broadcast({r["shard"]: pickle.loads(r["index"]) for r in here.toLocalIterator()})

        def dropped(ids: pa.Array, texts: pa.Array, before: pa.Array) -> list[list[int]]:
            numbers, keys, sizes = [], [], []
            for t in texts_of(texts):
                found = line_keys(t, min_chars) if t else ([], [])
                numbers += found[0]
                keys += found[1]
                sizes.append(len(found[0]))
            pairs = np.frombuffer(b"".join(keys), U64).reshape(-1, 2)
            own = np.repeat(ids.to_numpy(zero_copy_only=False), sizes)
            drop, shard = np.zeros(own.size, bool), pairs[:, 0].view(np.int64) % shards
            for s, index in sent.value.items():
                here = np.flatnonzero(shard == s)
                counts, keepers = index.find(pairs[here, 0], pairs[here, 1])
                drop[here] = (counts > 0) & (keepers != own[here])
            ends = np.cumsum(sizes, dtype=np.int64)
            numbers = np.array(numbers, np.int32)
            rows = [numbers[e - n:e][drop[e - n:e]].tolist() for e, n in zip(ends, sizes)]
            return [a + (b or []) for a, b in zip(rows, before.to_pylist())] if before.null_count < len(before) else rows

        @F.arrow_udf("array<int>")
        def probe(ids: pa.Array, texts: pa.Array, before: pa.Array) -> pa.Array:
            return in_slices(lambda *rows: pa.array(dropped(*rows), pa.list_(pa.int32())), ids, texts, before)

        def kept(ids: pa.Array, texts: pa.Array, before: pa.Array) -> pa.Array:
            rows = []
            for t, gone in zip(texts.to_pylist(), dropped(ids, texts, before)):
                lines, gone = (t or "").split("\n"), set(gone)
                rows.append({"text": "\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else t or "",
                             "n_lines": len(lines), "n_dropped": len(gone)})
            return pa.array(rows, pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())]))

        @F.arrow_udf("struct<text: string, n_lines: long, n_dropped: long>")
        def cut(ids: pa.Array, texts: pa.Array, before: pa.Array) -> pa.Array:
            return in_slices(kept, ids, texts, before)

        if first + at_once >= shards:
            # Otherwise a filter on the result would make Spark run this step twice.
            cut = cut.asNondeterministic()
            return out.withColumn("_lines", cut(id_column, F.col(text), F.col("_dropped"))).drop("_dropped")
        out = stored(out.withColumn("_dropped", probe(id_column, F.col(text), F.col("_dropped"))), "probed-documents")


def line_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its lines, how many of them were dropped as repeated, and a digest of the text that stays."""
    docs = drop_repeated_lines(read_documents(spark, tables).select("doc_id", "text"))
    return docs.select("doc_id", "_lines.n_lines", "_lines.n_dropped", F.sha2("_lines.text", 256).alias("kept_sha256"))
