"""Document fingerprints that follow the order of the text: order MinHash.

A text is cut into short pieces; each run of three, numbered by its occurrence,
is hashed.  The hashes are dealt into bins, every bin keeps its two smallest in
the order of the text, and the hash of that pair is one field of the
fingerprint.  Fields agree when both texts hold the same runs in the same
order, so likeness falls with the edit distance and not only with the words
lost.  Everything is a column expression; sorting keeps it near linear in the
length of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormcell.llm.common import let, read_documents

# Up to eight characters of a word with the white space before them.
PIECE = r"\s*\S{1,8}|\s+"
RUN = 3
BIN_BITS = 7
KEPT = 2
# Low bits of a sorted value hold the position in the text, high bits the hash.
PLACE_BITS = 24
PLACE = (1 << PLACE_BITS) - 1
ROWS_PER_BUCKET = 2_000


def starts(values: Column, bits: int) -> Column:
    """Where, in sorted values, the part above ``bits`` changes."""
    high = lambda i: F.shiftright(F.get(values, i), bits)
    return F.filter(F.sequence(F.lit(0), F.size(values) - 1), lambda i: (i == 0) | (high(i) != high(i - 1)))


def numbered(runs: Column) -> Column:
    """Hashes of (run, occurrence) with their place, from sorted run hashes with theirs."""

    def occurrences(first: Column) -> Column:
        ends = F.concat(F.slice(first, 2, F.size(first)), F.array(F.size(runs)))
        return F.flatten(F.zip_with(first, ends, lambda a, b: F.sequence(F.lit(0), b - a - 1)))

    place = lambda x: x.bitwiseAND(F.lit(PLACE).cast("long"))
    keyed = lambda run, times: F.shiftleft(F.shiftright(F.xxhash64(F.shiftright(run, PLACE_BITS), times), PLACE_BITS), PLACE_BITS).bitwiseOR(place(run))
    return let(starts(runs, PLACE_BITS), lambda first: F.zip_with(runs, occurrences(first), keyed))


def fingerprint(text: Column) -> Column:
    """The fingerprint: per filled bin its number and six hexadecimal digits, joined by dots."""

    def runs(pieces: Column) -> Column:
        at = F.sequence(F.lit(0), F.greatest(F.size(pieces) - RUN, F.lit(0)))
        hashed = lambda i: F.xxhash64(*(F.get(pieces, i + k) for k in range(RUN)))
        return F.transform(at, lambda i: F.shiftleft(F.shiftright(hashed(i), PLACE_BITS), PLACE_BITS).bitwiseOR(i.cast("long").bitwiseAND(F.lit(PLACE).cast("long"))))

    def fields(sorted_runs: Column) -> Column:
        bin_of = lambda v: F.shiftright(v, 64 - BIN_BITS)

        def field(first: Column) -> Column:
            own = F.filter(F.slice(sorted_runs, first + 1, KEPT), lambda v: bin_of(v) == bin_of(F.get(sorted_runs, first)))
            # Place first, then hash: sorting restores the order of the text.
            ordered = F.sort_array(F.transform(own, lambda v: F.shiftleft(v, 64 - PLACE_BITS - 1).bitwiseAND(F.lit((1 << 63) - 1))
                                               .bitwiseOR(F.shiftrightunsigned(v, PLACE_BITS + 1))))
            pair = F.xxhash64(F.transform(ordered, lambda v: v.bitwiseAND(F.lit((1 << (63 - PLACE_BITS)) - 1))))
            digits = lambda v, n: F.lower(F.lpad(F.hex(v), n, "0"))
            return F.concat(digits(bin_of(F.get(sorted_runs, first)) + (1 << (BIN_BITS - 1)), 2),
                            digits(F.shiftrightunsigned(pair, 40), 6))

        return F.array_join(F.transform(starts(sorted_runs, 64 - BIN_BITS), field), ".")

    pieces = F.regexp_extract_all(text, F.lit(PIECE), 0)
    return let(F.sort_array(let(F.sort_array(let(pieces, runs)), numbered)), fields)


def likeness(a: str, b: str) -> Column:
    """The share of fields in which two fingerprints agree, 0 to 1."""
    return let(F.struct(F.split(a, "[.]").alias("a"), F.split(b, "[.]").alias("b")), lambda x: F.size(F.array_intersect(x["a"], x["b"]))
               / F.greatest(F.size(x["a"]), F.size(x["b"])).cast("double"))


def with_next(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``(id, text, print, next_text, next_print)``: every document beside the one with the next id; the first follows the last.

    Ids are dealt into ranges that begin with ids of the table, and the first
    document of a range is also sent to the range before it.  So each range
    is complete by itself and every text moves once.
    """
    number = F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63)))
    ids = docs.select(number.alias("id"))
    count, first = ids.agg(F.count("*"), F.min("id")).first()
    buckets = max(1, count // ROWS_PER_BUCKET)
    cuts = ids.agg(F.percentile_approx("id", [k / buckets for k in range(1, buckets)], 20 * buckets)).first()[0] if buckets > 1 else []
    cuts = [c for c in sorted(set(cuts)) if c > first]
    steps, bounds = len(cuts).bit_length(), F.expr(f"array({', '.join(f'{c}L' for c in cuts)})") if cuts else F.expr("CAST(array() AS array<bigint>)")
    key = F.col("id")
    # Binary search for the number of cuts at or below the id.
    search = F.aggregate(F.array(*(F.lit(1 << s) for s in reversed(range(steps)))), F.lit(0), lambda low, step: F.when(
        F.get(bounds, low + step - 1) <= key, low + step).otherwise(low)) if steps else F.lit(0)
    rows = docs.select(F.col(doc_id).alias("own"), number.alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("bucket", search)
    opens = (F.col("bucket") > 0) & (F.get(bounds, F.col("bucket") - 1) == key)
    own, guest = F.struct(F.lit(0).alias("turn"), F.col("bucket").alias("bucket")), lambda b: F.struct(F.lit(1).alias("turn"), b.alias("bucket"))
    sent = F.when(key == first, F.array(own, guest(F.lit(len(cuts))))).when(opens, F.array(own, guest(F.col("bucket") - 1))).otherwise(F.array(own))
    dealt = rows.withColumn("to", F.explode(sent)).select("own", "id", "text", "to.turn", "to.bucket") \
        .repartition("bucket").withColumn("print", fingerprint(F.col("text")))
    order = Window.partitionBy("bucket").orderBy("turn", "id", "text")
    return dealt.select("own", "text", "print", "turn", F.lead("text").over(order).alias("next_text"), F.lead("print").over(order).alias("next_print")) \
        .filter("turn = 0")


def edited_fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of its edit, which takes its last half from the next document.

    Null texts count as empty; all empty texts share one fingerprint.  Rows
    with equal ids follow each other in the order of their texts, and a null
    id comes first.  A single document is its own next one.
    """
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    rows = with_next(docs, doc_id, text).select("own", n.alias("n_chars"), "print", "next_print", edited.alias("edited"))
    rows = rows.withColumn("edited_print", fingerprint(F.col("edited")))
    return rows.select(F.col("own").alias("doc_id"), F.col("n_chars").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                       F.col("print").alias("fingerprint"), F.col("edited_print").alias("edited_fingerprint"),
                       likeness("print", "edited_print").alias("near_edited"), likeness("print", "next_print").alias("near_next"))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document and its edit, and how alike they are."""
    return edited_fingerprints(read_documents(spark, tables))
