"""Count the tokens of texts of any length, huge ones in overlapping chunks.

A text longer than a chunk is cut into chunks that each reach a little into
the next, and the chunks are encoded by themselves, spread over all tasks.
Near a cut an encoding can differ from that of the whole text, so two
neighbours are joined at a token that both have at the same place.  This
gives the tokens of the whole text: pair merging leaves two tokens side by
side or not by these two alone, and every two neighbours of the joined
sequence stand side by side in one of the two encodings.  Where neighbours
share no token, as in long runs of one letter, the text is encoded again
with wider overlaps.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stormcell.llm.common import read_documents
from stormcell.session import ship_package
from stormcell.sources.stored import stored

CHUNK_CHARS, OVERLAP_CHARS = 1 << 15, 1 << 8
WIDEN = 8
TOKEN_LIMIT = 4096


class PieceTokenizer:
    """A SentencePiece BPE model with the number of characters that each token covers."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        # A letter written as bytes counts with its first byte.
        self.chars = np.array([int(not 0x80 <= int(p[1:-1], 16) < 0xC0) if self.model.is_byte(i) else len(p)
                               for i, p in enumerate(pieces)], np.int64)

    def count(self, text: str) -> int:
        return len(self.model.encode(text))

    def places(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Token ids and the character at which each starts; a space put before the text is at -1."""
        ids = np.array(self.model.encode(text), np.int64)
        ends = np.cumsum(self.chars[ids])
        added = int(ends[-1]) - len(text)
        if added not in (0, 1):
            raise ValueError("the model rewrites texts, so its tokens have no places in them")
        return ids, ends - self.chars[ids] - added


@lru_cache(1)
def tokenizer(model: bytes) -> PieceTokenizer:
    """The tokenizer of a model, kept for a worker's next task."""
    return PieceTokenizer(model)


def chunks(texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """The chunks of ``texts (key, text)``, each distinct text once."""

    def cut(batches):
        for batch in batches:
            for key, text in zip(*(c.to_pylist() for c in batch.columns)):
                parts = [text[at:at + chunk + overlap] for at in range(0, len(text), chunk)]
                yield pa.RecordBatch.from_pydict({"key": [key] * len(parts), "number": range(len(parts)),
                                                  "last": [i + 1 == len(parts) for i in range(len(parts))], "part": parts})

    return texts.mapInArrow(cut, "key string, number long, last boolean, part string").dropDuplicates(["key", "number"])


def joined_counts(parts: DataFrame, model, chunk: int, overlap: int) -> DataFrame:
    """``(key, n_tokens)`` from encoded chunks; null where two neighbours share no token."""

    def encode(batches):
        places = tokenizer(model.value).places
        for batch in batches:
            rows = []
            for part in batch.column(3).to_pylist():
                ids, at = places(part)
                row = {"n": len(ids)}
                for name, start in (("head", 0), ("tail", chunk)):
                    first, end = np.searchsorted(at, [start, start + overlap])
                    row[name] = (at[first:end] - start) << 32 | ids[first:end]
                    row[name + "_at"] = first
                rows.append(row)
            columns = {c: pa.array([r[c] for r in rows], kind) for c, kind in
                       (("n", pa.int64()), ("head", pa.list_(pa.int64())), ("head_at", pa.int64()),
                        ("tail", pa.list_(pa.int64())), ("tail_at", pa.int64()))}
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *columns.values()], names=["key", "number", "last", *columns])

    encoded = parts.mapInArrow(encode, "key string, number long, last boolean, n long, head array<long>, head_at long, "
                                       "tail array<long>, tail_at long")
    after = Window.partitionBy("key").orderBy("number")
    both = encoded.withColumns({"next": F.lead("head").over(after), "next_at": F.lead("head_at").over(after)}) \
        .withColumn("shared", F.get(F.array_intersect("tail", "next"), F.lit(0)))
    # Tokens before the shared one come from the left chunk, the others from the right one.
    own = F.when(F.col("last"), F.col("n")).otherwise(
        F.col("tail_at") + F.array_position("tail", F.col("shared")) - F.col("next_at") - F.array_position("next", F.col("shared")))
    return both.withColumn("own", own).groupBy("key").agg(F.when(F.count("own") == F.count("*"), F.sum("own")).alias("n_tokens"))


def count_tokens(docs: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text",
                 chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``, without begin or end tokens.

    ``model_file`` is the path of a SentencePiece BPE model that leaves texts
    as they are, apart from a space in front.  Null and empty texts have no
    tokens.  Every row is counted, also repeated ones and those without an
    id; other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(model_file, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        tokens = tokenizer(model.value).count
        return pa.array([tokens(t.as_py()) for t in texts], pa.int64())

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    size, is_long = F.octet_length("text").cast("long").alias("n_bytes"), F.length("text") > chunk
    out = rows.filter(~is_long).select("doc_id", size, count("text").alias("n_tokens"))

    key = F.sha2("text", 256).alias("key")
    left, counted = rows.filter(is_long).select(key, "text"), None
    while True:
        found = stored(joined_counts(chunks(left, chunk, overlap), model, chunk, overlap), "token-counts")
        done = found.filter("n_tokens IS NOT NULL")
        counted = done if counted is None else counted.unionByName(done)
        failed = found.filter("n_tokens IS NULL").select("key")
        if failed.isEmpty():
            break
        overlap *= WIDEN
        chunk = max(chunk, 2 * overlap)
        left = left.join(failed, "key", "left_semi")
    return out.unionByName(rows.filter(is_long).select("doc_id", size, key).join(counted, "key").drop("key"))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it outgrows a context of 4096 tokens."""
    counts = count_tokens(read_documents(spark, tables), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
