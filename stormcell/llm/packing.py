"""Pack tokenised documents into fixed-length training sequences, best fit first.

The plan is made over the histogram of piece lengths, not over documents:
best fit decreasing moves whole classes of equally filled sequences at once,
so its cost depends on the sequence length alone.  Each piece then takes the
planned slot of its rank among the pieces of its length.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from bisect import bisect_right
from collections import defaultdict
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcell.functions.ranking import rank_within, seeded_hash
from stormcell.llm.common import Memo, read_documents
from stormcell.session import ship_package
from stormcell.sources.stored import stored

SEQUENCE_LENGTH = 1024
END_ID = 2
PIECES_PER_BUCKET = 100_000


def byte_alphabet() -> dict[str, int]:
    """The printable characters that byte-level vocabularies write for the 256 bytes."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteTokenizer:
    """Token ids of a byte-level BPE vocabulary file, packed as little-endian 32-bit integers.

    The ids are those of the ``tokenizers`` library for the same file.  A word
    with the space before it is tokenised on its own, so each distinct one is
    encoded once and remembered.
    """

    SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    # A space between white space belongs to a longer run, which words alone do not show.
    RUN = re.compile(r" (?<=\s )(?=\s|\Z)")

    def __init__(self, content: str):
        import tiktoken

        file, letters = json.loads(content), byte_alphabet()
        special = {t["content"]: t["id"] for t in file["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in file["model"]["vocab"].items() if token not in special}
        encoding = tiktoken.Encoding("byte-bpe", pat_str=self.SPLIT, mergeable_ranks=ranks, special_tokens=special)
        marks = re.compile("|".join(map(re.escape, special)) or r"(?!)")

        def encode(text: str) -> bytes:
            ids = encoding.encode(text, allowed_special="all") if marks.search(text) else encoding.encode_ordinary(text)
            return struct.pack(f"<{len(ids)}I", *ids)

        def encode_word(word: str) -> bytes:
            # A comma or stop after a letter is a token of its own.
            if word[-1:] in (",", ".") and word[-2:-1].isalpha():
                return self.words[word[:-1]] + self.marks[word[-1]]
            return encode(" " + word)

        self.encode, self.marks = encode, {mark: encode(mark) for mark in ",."}
        self.words = Memo(encode_word)

    def __call__(self, text: str) -> bytes:
        if self.RUN.search(text):
            return self.encode(text)
        first, *rest = text.split(" ")
        return self.encode(first) + b"".join(map(self.words.__getitem__, rest))


@lru_cache(1)
def tokenizer(content: str) -> ByteTokenizer:
    """The tokenizer of a vocabulary, kept with its known words for a worker's next task."""
    return ByteTokenizer(content)


def pieces(docs: DataFrame, vocabulary: str, doc_id: str, text: str, capacity: int, end_id: int) -> DataFrame:
    """One row per piece of every document: its place in the document's ids, length and checksum."""
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary, encoding="utf-8") as file:
        content = spark.sparkContext.broadcast(file.read())
    end = int(end_id).to_bytes(4, "little")

    def cut(batches):
        encode = tokenizer(content.value)
        for batch in batches:
            rows = []
            for row, t in enumerate(batch.column(1).to_pylist()):
                ids = encode(t or "") + end
                n = len(ids) // 4
                at, stop = 0, n % capacity or capacity
                number = 0
                while at < n:
                    rows.append((row, number, at, stop - at, zlib.crc32(ids[4 * at:4 * stop])))
                    at, stop, number = stop, stop + capacity, number + 1
            index, *columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(index, pa.int64())), pa.array(columns[0], pa.int32()),
                 *(pa.array(c, pa.int64()) for c in columns[1:])],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def plan_slots(histogram: dict[int, int], capacity: int) -> dict[int, list[tuple[int, int, int, int]]]:
    """Best fit decreasing over a histogram of lengths.

    Returns per length the slots as (first rank, first sequence, pieces per
    sequence, offset): a piece of rank r lies in sequence ``first sequence +
    (r - first rank) // per`` at ``offset + (r - first rank) % per * length``.
    """
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: (first sequence, sequences)
    slots, sequences = {}, 0
    for length in sorted(histogram, reverse=True):
        left, rank, slots[length] = histogram[length], 0, []

        def place(free: int, first: int, count: int, per: int) -> None:
            nonlocal left, rank
            slots[length].append((rank, first, per, capacity - free))
            room[free - per * length].append((first, count))
            rank, left = rank + per * count, left - per * count

        for free in sorted(f for f in room if f >= length):
            groups, room[free] = room[free], []
            while groups:
                first, count = groups.pop()
                full = min(count, left // (free // length))
                if full:
                    place(free, first, full, free // length)
                    first, count = first + full, count - full
                if count and left and left < free // length:
                    place(free, first, 1, left)
                    first, count = first + 1, count - 1
                if count:
                    room[free].append((first, count))
        while left:
            per = min(capacity // length, left)
            count = left // per
            place(capacity, sequences, count, per)
            sequences += count
    return slots


def pack(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text",
         capacity: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """Place every document's tokens, ended by ``end_id``, into sequences of at most ``capacity`` tokens.

    Documents longer than a sequence are cut into full pieces, the first of
    which may be shorter; no other is cut.  Null and empty texts are the end
    token alone, repeated rows are packed like others, and an empty table
    packs into no sequence.  ``vocabulary`` is the path of a byte-level BPE
    file.
    """
    made = stored(pieces(docs, vocabulary, doc_id, text, capacity, end_id), "pieces")
    # At most one row per length, whatever the number of documents.
    histogram = {r["length"]: r["count"] for r in made.groupBy("length").count().collect()}
    sent = docs.sparkSession.sparkContext.broadcast(plan_slots(histogram, capacity))

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def slot(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        starts = Memo(lambda n: [s[0] for s in sent.value[n]])
        found = []
        for n, r in zip(lengths.to_pylist(), ranks.to_pylist()):
            rank, first, per, offset = sent.value[n][bisect_right(starts[n], r) - 1]
            found.append((first + (r - rank) // per, offset + (r - rank) % per * n))
        sequence, offset = zip(*found) if found else ((), ())
        return pa.StructArray.from_arrays([pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())], ["sequence_id", "offset"])

    buckets = max(8, sum(histogram.values()) // PIECES_PER_BUCKET)
    # Pieces that agree in everything ordered here are interchangeable.
    ordered = made.withColumn("_order", seeded_hash(0, "doc_id", "piece", "ids_crc32"))
    ranked = rank_within(ordered, ["length"], "_order", "start", buckets)
    return ranked.withColumn("_slot", slot("length", "_rank")) \
        .select("doc_id", "piece", "start", "length", "ids_crc32", "_slot.sequence_id", "_slot.offset")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """The place of every document piece in the packed sequences of 1024 tokens."""
    return pack(read_documents(spark, tables), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
