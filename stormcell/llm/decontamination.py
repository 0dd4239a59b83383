"""Find benchmark passages in a corpus with one Aho-Corasick automaton.

Texts are normalised to lower-case words; every run of ten benchmark words is
a pattern.  A document is scanned once, whatever the number of patterns, and
hits are mapped back to words and to characters of the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcell.llm.common import read_documents, texts_of
from stormcell.session import ship_package
from stormcell.sources.stored import stored

WINDOW_WORDS = 10
# Benchmark text per automaton; a larger benchmark is scanned for in several passes.
MAX_BENCHMARK_BYTES = 16 << 20

# ASCII letters in lower case and digits stay, other ASCII bytes part words, all other bytes are word bytes.
NORMAL = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

HITS = "struct<n_words: long, words: array<struct<start: int, end: int>>, chars: array<struct<start: int, end: int>>, items: array<string>>"


def normal_words(text: bytes) -> list[bytes]:
    return text.translate(NORMAL).split()


def windows(words: list[bytes], size: int) -> set[bytes]:
    """All runs of ``size`` words, or the whole of a shorter text that has words."""
    return {b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def build_automaton(items: list[tuple[str, bytes]], size: int):
    """The automaton over all windows; None without any. A hit gives the window's words and item ids."""
    import ahocorasick

    found = defaultdict(set)
    for item, text in items:
        for window in windows(normal_words(text), size):
            found[window].add(item)
    automaton = ahocorasick.Automaton()
    for window, ids in found.items():
        # Latin-1 gives each UTF-8 byte one character; spaces around keep hits on whole words.
        automaton.add_word(f" {window.decode('latin-1')} ", (window.count(b" ") + 1, tuple(sorted(ids))))
    automaton.make_automaton()
    return automaton if found else None


def merged(spans) -> list[tuple[int, int]]:
    """Sorted, disjoint spans that cover the same positions."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [tuple(x) for x in out]


def scan(text: bytes, automaton) -> dict:
    words = normal_words(text)
    spans, items = [], set()
    if automaton is not None and words:
        line = f" {b' '.join(words).decode('latin-1')} "
        at = seen = 0
        for end, (n, ids) in automaton.iter(line):
            seen += line.count(" ", at, end)  # spaces before the window's last one: words up to its end
            at = end
            spans.append((seen - n, seen))
            items.update(ids)
    spans = merged(spans)
    chars = []
    if spans:
        places = [m.span() for m in WORD.finditer(text)]
        for a, b in spans:
            start = len(text[:places[a][0]].decode())
            chars.append((start, start + len(text[places[a][0]:places[b - 1][1]].decode())))
    return {"n_words": len(words), "words": spans, "chars": chars, "items": sorted(items)}


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                   item_texts: tuple[str, ...] = ("text",), window: int = WINDOW_WORDS,
                   max_bytes: int = MAX_BENCHMARK_BYTES) -> DataFrame:
    """All columns of ``docs``, and ``_hits``: word count, hit spans in words and characters, and item ids.

    ``item_texts`` names the benchmark's columns to look for, such as question
    and answer.  An item shorter than a window counts as a whole; null and
    wordless items are never found, and null and empty documents have no
    words.  Repeated rows are handled like any other; an item with a null id
    is reported as the empty text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"),
                             F.explode(F.array(*item_texts)).alias("text")).filter("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-total // max_bytes) or 1
    if passes > 1:
        docs = docs.withColumn("_hits", F.lit(None).cast(HITS))
    for k in range(passes):
        here = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k)
        sent = spark.sparkContext.broadcast([(r["item"], r["text"].encode()) for r in here.collect()])
        built = []

        @F.arrow_udf(HITS)
        def hits(texts: pa.Array) -> pa.Array:
            if not built:
                built.append(build_automaton(sent.value, window))
            rows = [scan(t or b"", built[0]) for t in texts_of(texts)]
            span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            for r in rows:
                for c in ("words", "chars"):
                    r[c] = [{"start": a, "end": b} for a, b in r[c]]
            return pa.array(rows, pa.struct([("n_words", pa.int64()), ("words", span), ("chars", span),
                                             ("items", pa.list_(pa.string()))]))

        if passes == 1:
            return docs.withColumn("_hits", hits(text))
        docs = stored(docs.withColumn("_new", hits(text)).withColumn("_hits", joined_hits("_hits", "_new")).drop("_new"),
                      "scanned-documents")
    return docs


def joined_hits(before: str, new: str):
    """The hits of two scans of the same text as one."""

    @F.arrow_udf(HITS)
    def join(a: pa.Array, b: pa.Array) -> pa.Array:
        rows = []
        for x, y in zip(a.to_pylist(), b.to_pylist()):
            if x:
                for c in ("words", "chars"):
                    y[c] = [{"start": s, "end": e} for s, e in merged((h["start"], h["end"]) for h in x[c] + y[c])]
                y["items"] = sorted({*x["items"], *y["items"]})
            rows.append(y)
        return pa.array(rows, b.type)

    return join(before, new)


def hit_words(hits: str):
    return F.aggregate(f"{hits}.words", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def benchmark_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: how many of its words lie in benchmark passages, and which items they come from."""
    docs = read_documents(spark, tables).select("doc_id", "text")
    found = find_benchmark(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.select("doc_id", "_hits.n_words", hit_words("_hits").alias("n_hit"),
                        F.size("_hits.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("_hits.items", ","), 256).alias("items_sha256"),
                        (F.size("_hits.words") > 0).alias("contaminated"))
