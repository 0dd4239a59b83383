"""Find secrets by fixed patterns and by a battery of randomness tests.

Keys and tokens that no pattern knows still look random.  For every long run
of key characters the encoding is inferred from the symbols it uses; then its
symbol counts, its share of common letters, its runs of digits and letters and
the correlation of its neighbours are compared with what ordinary names and
numbers of that length would show.  The combined p-values pass a
false-discovery control over the document.  Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcell.llm.common import let, read_documents

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
MIN_VALUE_CHARS = 6
KINDS = ("assign", "access", "hex", "random")

# A candidate has letters and digits.  It can only start where its run of symbols does, so each run is looked at once.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
FALSE_DISCOVERIES = 0.001
DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
# Encodings by the symbols they use, the narrowest first.
ENCODINGS = [("[0-9a-f]+", DIGITS + "abcdef"), ("[0-9A-F]+", DIGITS + "ABCDEF"), ("[2-7A-Z]+=*", LOWER.upper() + "234567"),
             ("[0-9a-z]+", DIGITS + LOWER), ("[0-9A-Z]+", DIGITS + LOWER.upper())]
BASE64 = LOWER.upper() + LOWER + DIGITS + "+/-_"
# The letters that words use most, and a new run: digits after letters or the reverse, or a capital after a small letter.
COMMON_LETTERS = "etaoinsr"
NEW_RUN = "(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])"
# What ordinary names with numbers show: how often two of their symbols agree, how many of their letters
# are common ones, how often a run starts, and how neighbours correlate.
ORDINARY_AGREEMENT, ORDINARY_COMMON, ORDINARY_RUNS, ORDINARY_CORRELATION = 0.05, 0.62, 0.12, 0.5
# Weights of the four tests by how well they tell keys from names, and the mean and deviation of the
# weighted sum over 30,000 names put together from program identifiers and numbers.
WEIGHTS = {"symbols": 0.25, "common": 1.0, "runs": 1.25, "serial": 0.25}
ORDINARY_MEAN, ORDINARY_DEVIATION = 1.18, 1.86

SPAN = "struct<kind: string, start: int, end: int>"


def matches(text: Column, pattern: str) -> Column:
    """``array<struct<start, end, found>>`` of a pattern's matches, in characters."""

    def place(found: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), lambda g: F.length(g))
        start = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<struct<start: int, end: int, found: string>>)").alias("out"))
        step = lambda s, m: let(s["at"] + m["gap"], lambda a: F.struct(
            (a + F.length(m["found"])).alias("at"),
            F.concat(s["out"], F.array(F.struct(a.alias("start"), (a + F.length(m["found"])).alias("end"), m["found"].alias("found")))).alias("out")))
        pairs = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda f, g: F.struct(f.alias("found"), g.alias("gap")))
        return F.aggregate(pairs, start, step, lambda s: s["out"])

    none = F.expr("CAST(array() AS array<struct<start: int, end: int, found: string>>)")
    return F.when(F.regexp_like(text, F.lit(pattern)), let(F.regexp_extract_all(text, F.lit(pattern), 0), place)).otherwise(none)


def normal_share(z: Column) -> Column:
    """The share of a normal distribution below ``z``, within 0.0002."""
    return 1 / (1 + F.exp(-F.greatest(F.lit(-700.0), F.least(F.lit(700.0), 1.5976 * z + 0.07056 * z * z * z))))


def ordinary_share(token: Column) -> Column:
    """The share of ordinary strings of this length and encoding that look at least as random."""
    alphabet = F.lit(BASE64)
    for pattern, symbols in reversed(ENCODINGS):
        alphabet = F.when(F.regexp_like(token, F.lit(f"^{pattern}$")), symbols).otherwise(alphabet)

    def battery(x: Column) -> Column:
        token, symbols = x["token"], x["symbols"]
        n, k = F.length(token).cast("double"), F.length(symbols).cast("double")
        excess = F.greatest(k * ORDINARY_AGREEMENT - 1, F.lit(0.5))
        squares = F.aggregate(F.split(symbols, ""), F.lit(0.0), lambda s, c: s + F.pow(n - F.length(F.replace(token, c, F.lit(""))), F.lit(2.0)))
        chi = (k / n * squares - n - (k - 1) - n * excess) / F.sqrt(2 * (k - 1) + 4 * n * excess)
        letters = F.length(F.regexp_replace(token, "[^A-Za-z]", "")).cast("double")
        found = F.length(F.regexp_replace(token, f"(?i)[^{COMMON_LETTERS}]", ""))
        common = (found - ORDINARY_COMMON * letters) / F.sqrt(letters * ORDINARY_COMMON * (1 - ORDINARY_COMMON))
        starts = F.length(F.regexp_replace(token, NEW_RUN, " ")) - n
        runs = (ORDINARY_RUNS * n - starts) / F.sqrt(n * ORDINARY_RUNS * (1 - ORDINARY_RUNS))

        def correlation(v: Column) -> Column:
            mean = F.aggregate(v, F.lit(0.0), lambda s, a: s + a) / n
            return let(mean, lambda m: F.aggregate(F.zip_with(F.slice(v, 1, F.size(v) - 1), F.slice(v, 2, F.size(v)), lambda a, b: (a - m) * (b - m)), F.lit(0.0), lambda s, a: s + a)
                       / F.greatest(F.aggregate(v, F.lit(0.0), lambda s, a: s + (a - m) * (a - m)), F.lit(1e-9)))

        values = F.transform(F.split(token, ""), lambda c: F.instr(symbols, c).cast("double"))
        serial = (F.abs(let(values, correlation)) - ORDINARY_CORRELATION) * F.sqrt(n)
        total = WEIGHTS["symbols"] * chi + WEIGHTS["common"] * common + WEIGHTS["runs"] * runs + WEIGHTS["serial"] * serial
        return normal_share((total - ORDINARY_MEAN) / ORDINARY_DEVIATION)

    return let(F.struct(token.alias("token"), alphabet.alias("symbols")), battery)


def random_spans(text: Column) -> Column:
    """Candidates that pass the tests, with false discoveries controlled over the text."""

    def discoveries(found: Column) -> Column:
        ranked = F.transform(found, lambda c: F.struct(
            c["span"].alias("span"), c["p"].alias("p"),
            (c["p"] * F.size(found) <= FALSE_DISCOVERIES * F.size(F.filter(found, lambda o: o["p"] <= c["p"]))).alias("ok")))
        return let(ranked, lambda r: let(F.array_max(F.transform(F.filter(r, lambda c: c["ok"]), lambda c: c["p"])),
                                         lambda top: F.transform(F.filter(r, lambda c: c["p"] <= top), lambda c: c["span"])))

    tested = F.transform(matches(text, CANDIDATE), lambda m: F.struct(m.alias("span"), ordinary_share(m["found"]).alias("p")))
    return let(tested, discoveries)


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """All columns of ``docs``, and ``_secrets``: pattern spans, and all spans with those that look random.

    Kinds are ``assign`` (a value given to a telling name), ``access`` (access
    keys), ``hex`` (long hexadecimal runs) and ``random``.  Spans are in
    characters, end exclusive, by start, then kind.  A random-looking run that
    touches a pattern's span is not reported again.  Null and empty texts have
    no spans; repeated rows have the same ones.
    """
    whole = F.coalesce(F.col(text), F.lit(""))

    def spans(kind: str, found: Column) -> Column:
        return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end")))

    assigned = F.filter(matches(whole, ASSIGN), lambda m: F.length(F.regexp_extract(m["found"], ASSIGN, 1)) >= MIN_VALUE_CHARS)
    base = F.array_sort(F.concat(spans("assign", assigned), spans("access", matches(whole, ACCESS)), spans("hex", matches(whole, HEX))))
    more = spans("random", random_spans(whole))
    both = let(base, lambda b: F.struct(b.alias("base"), F.array_sort(F.concat(b, F.filter(more, lambda r: ~F.exists(
        b, lambda s: (s["start"] < r["end"]) & (r["start"] < s["end"]))))).alias("spans")))
    names = F.array(*map(F.lit, KINDS))
    named = lambda a: F.transform(a, lambda s: F.struct(names[s["kind"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return docs.withColumn("_secrets", let(both, lambda x: F.struct(named(x["base"]).alias("base"), named(x["spans"]).alias("spans"))))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: how many secrets of each kind the patterns find, and all spans found."""
    found = find_secrets(read_documents(spark, tables).select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("_secrets.base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(listed("_secrets.base"), 256).alias("base_sha256"), listed("_secrets.spans").alias("spans"))
