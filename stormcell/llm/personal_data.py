"""Find personal data with fixed patterns and a character-level BiLSTM-CRF.

The patterns find data in its usual form.  The network learns the same four
kinds from those spans in the corpus, also rewritten in the ways people write
them to escape patterns, and finds them by shape and context.  It reads
overlapping windows around every digit and at-sign, since no kind goes without
one; where windows disagree, the tag read farthest from a window's edge holds.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcell.llm.common import read_documents
from stormcell.session import ship_package

KINDS = ("email", "ip", "card", "phone")
# An email is a name, an at-sign and a domain.
NAME = re.compile(r"[A-Za-z0-9._%+-]+(?=(@?))")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# An address starts where its digits do, so a long number is looked at once.
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
NEEDED = {"ip": ".", "card": "", "phone": "+"}
DIGIT = re.compile(r"[0-9]")
# Where the network looks: every digit, at-sign and at-sign in words.
TRIGGER = re.compile(r"[0-9@]+|[(\[]at[)\]]")

WINDOW, STEP = 64, 32
HIDDEN, EMBED = 16, 12
# The network is fitted on about so many spans, drawn over all documents that hold any.
TRAINING_SPANS = 480
EPOCHS, BATCH, RATE = 12, 32, 0.02
TAGS = 1 + 2 * len(KINDS)  # outside; begin and inside of each kind

# A character is read as its class: a letter by itself in lower case, a digit, a space or a symbol.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789@.+-()[]:/_\"'=,| \n"
CODES = {c: i + 3 for i, c in enumerate(ALPHABET)}


def luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def valid(kind: str, found: str) -> bool:
    """Whether a span can be of its kind at all."""
    digits = "".join(DIGIT.findall(found))
    if kind == "ip":
        parts = re.findall("[0-9]+", found)
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in parts)
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return 9 <= len(digits) <= 15 if kind == "phone" else True


def email_spans(text: str) -> list[tuple[str, int, int]]:
    """Emails from the left, none overlapping another; every run of name characters is read once."""
    found, free = [], 0
    for name in NAME.finditer(text):
        domain = name[1] and name.end() > free and DOMAIN.match(text, name.end())
        if domain:
            found.append(("email", max(name.start(), free), domain.end()))
            free = domain.end()
    return found


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """The spans of the fixed patterns, by kind, then start."""
    numbers = DIGIT.search(text)
    emails = email_spans(text) if "@" in text else []
    return emails + [(k, *m.span()) for k in KINDS[1:] if numbers and NEEDED[k] in text for m in PATTERNS[k].finditer(text) if valid(k, m[0])]


def rewritten(kind: str, found: str, rng: random.Random) -> str:
    """The same data as people write it to escape patterns, or in another usual form."""
    digits = "".join(DIGIT.findall(found))
    if kind == "email":
        at, dot = rng.choice([("@", "."), (" (at) ", "."), (" [at] ", " [dot] "), ("(at)", "(dot)")])
        name, host = found.split("@", 1)
        return name + at + host.replace(".", dot)
    if kind == "ip":
        return found.replace(".", rng.choice([".", "[.]", "(.)"]))
    if kind == "card":
        mark = rng.choice(["", " ", "-", ".", "/"])
        return mark.join(digits[i:i + 4] for i in range(0, len(digits), 4))
    form = rng.choice(["+{}({}) {}-{}", "({1}) {2}-{3}", "{1}-{2}-{3}", "{1}.{2}.{3}", "00{} {} {} {}", "+{} {} {} {}"])
    return form.format(digits[:-10], digits[-10:-7], digits[-7:-4], digits[-4:])


def encoded(text: str) -> np.ndarray:
    return np.fromiter((CODES.get(c, 2 if c.isalpha() else 1) for c in text.lower()), np.int64, len(text)) \
        if len(text.lower()) == len(text) else np.fromiter((CODES.get(c.lower(), 2 if c.isalpha() else 1) for c in text), np.int64, len(text))


def examples(snippets: list[tuple[str, str, str, str]], seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Windows and their tags, from (kind, text before, span, text after)."""
    rng = random.Random(seed)
    x, y = np.zeros((3 * len(snippets), WINDOW), np.int64), np.zeros((3 * len(snippets), WINDOW), np.int64)
    for row in range(len(x)):
        kind, before, found, after = snippets[row // 3]
        tag = 1 + 2 * KINDS.index(kind)
        if row % 3:
            found = rewritten(kind, found, rng)
        if row % 3 == 2 and rng.random() < 0.5:  # numbers and names that are no personal data
            found = rng.choice([found[:len(found) // 3], str(rng.randrange(10**rng.randint(1, 8))), f"{rng.random():.3f}", f"v{rng.randrange(9)}.{rng.randrange(20)}.{rng.randrange(9)}",
                                f"{rng.randrange(1900, 2100)}-{rng.randrange(10, 13)}-{rng.randrange(10, 29)}", "%x" % rng.getrandbits(160)])
            tag = 0
        lead = rng.randrange(max(1, WINDOW - len(found)))
        before = before[max(0, len(before) - lead):]
        codes = encoded(before + found + after)[:WINDOW]
        x[row, :codes.size] = codes
        if tag:
            end = min(WINDOW, len(before) + len(found))
            y[row, len(before):end] = tag + 1
            y[row, len(before)] = tag
    return x, y


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class Tagger:
    """A bidirectional LSTM over characters whose tags are joined by CRF transitions."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        self.weights = {"embed": draw(len(CODES) + 3, EMBED) * 2, "out": draw(2 * HIDDEN, TAGS), "bias": np.zeros(TAGS, np.float32),
                        "moves": np.zeros((TAGS, TAGS), np.float32)}
        inside = np.arange(2, TAGS, 2)  # follows only its own kind
        self.weights["moves"][:, inside] = -8
        self.weights["moves"][inside, inside] = self.weights["moves"][inside - 1, inside] = 0
        for side in "fb":
            self.weights |= {side + "w": draw(EMBED + HIDDEN, 4 * HIDDEN), side + "c": np.repeat(np.float32([0, 1, 0, 0]), HIDDEN)}

    def read(self, x: np.ndarray, side: str, keep: list | None = None) -> np.ndarray:
        """Hidden states (time, window, unit) of one direction, in the order of the text."""
        w, c = self.weights[side + "w"], self.weights[side + "c"]
        steps = range(x.shape[1]) if side == "f" else range(x.shape[1] - 1, -1, -1)
        out = np.zeros((x.shape[1], len(x), HIDDEN), np.float32)
        h = cell = np.zeros((len(x), HIDDEN), np.float32)
        table = self.weights["embed"] @ w[:EMBED] + c
        for t in steps:
            gates = table[x[:, t]] + h @ w[EMBED:]
            new, old = np.tanh(gates[:, 3 * HIDDEN:]), cell
            i, f, o = np.split(sigmoid(gates[:, :3 * HIDDEN]), 3, 1)
            cell = f * cell + i * new
            if keep is not None:
                keep.append((t, h, old, i, f, o, new, cell))
            h = out[t] = o * np.tanh(cell)
        return out

    def scores(self, states: np.ndarray) -> np.ndarray:
        return states @ self.weights["out"] + self.weights["bias"]

    def gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log-likelihood of the tags ``y``."""
        kept = {"f": [], "b": []}
        states = np.concatenate([self.read(x, s, kept[s]) for s in "fb"], 2)
        emit, moves, steps, rows = self.scores(states), self.weights["moves"], x.shape[1], np.arange(len(x))
        total = lambda a, axis: (top := a.max(axis, keepdims=True)).squeeze(axis) + np.log(np.exp(a - top).sum(axis))
        ahead, behind = [emit[0]], [np.zeros_like(emit[0])]
        for t in range(1, steps):
            ahead.append(total(ahead[-1][:, :, None] + moves, 1) + emit[t])
            behind.append(total(moves + (emit[-t] + behind[-1])[:, None], 2))
        ahead, behind = np.stack(ahead), np.stack(behind[::-1])
        whole = total(ahead[-1], 1)[:, None]
        g = {k: np.zeros_like(v) for k, v in self.weights.items()}
        d = np.exp(ahead + behind - whole)
        for t in range(1, steps):
            g["moves"] += np.exp(ahead[t - 1][:, :, None] + moves + (emit[t] + behind[t] - whole)[:, None]).sum(0)
        np.subtract.at(g["moves"], (y[:, :-1], y[:, 1:]), 1)
        d[np.arange(steps)[:, None], rows, y.T] -= 1
        g["out"], g["bias"] = np.einsum("tbh,tbk->hk", states, d), d.sum((0, 1))
        back = d @ self.weights["out"].T
        for k, side in enumerate("fb"):
            w, mine = self.weights[side + "w"], back[:, :, k * HIDDEN:(k + 1) * HIDDEN]
            dh = dcell = np.zeros((len(x), HIDDEN), np.float32)
            for t, h, old, i, f, o, new, cell in reversed(kept[side]):
                dh = dh + mine[t]
                tanh = np.tanh(cell)
                dcell = dcell + dh * o * (1 - tanh**2)
                gates = np.concatenate([dcell * new * i * (1 - i), dcell * old * f * (1 - f), dh * tanh * o * (1 - o), dcell * i * (1 - new**2)], 1)
                g[side + "w"][:EMBED] += self.weights["embed"][x[:, t]].T @ gates
                g[side + "w"][EMBED:] += h.T @ gates
                g[side + "c"] += gates.sum(0)
                np.add.at(g["embed"], x[:, t], gates @ w[:EMBED].T)
                dh, dcell = gates @ w[EMBED:].T, dcell * f
        return {k: v / len(x) for k, v in g.items()}

    def fit(self, x: np.ndarray, y: np.ndarray, seed: int = 0) -> Tagger:
        rng, step = np.random.default_rng(seed), 0
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in "ab")
        for epoch in range(EPOCHS):
            order = rng.permutation(len(x))
            for at in range(0, len(x), BATCH):
                step += 1
                for k, g in self.gradients(x[order[at:at + BATCH]], y[order[at:at + BATCH]]).items():
                    g = np.clip(g, -5, 5)
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.01 * (g**2 - second[k])
                    rate = RATE * (1 - epoch / EPOCHS)
                    self.weights[k] -= (rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        return self

    def tags(self, x: np.ndarray) -> np.ndarray:
        """The likeliest tag sequence of every window."""
        emit = self.scores(np.concatenate([self.read(x, s) for s in "fb"], 2))
        best, back = emit[0], []
        for t in range(1, len(emit)):
            ways = best[:, :, None] + self.weights["moves"]
            back.append(ways.argmax(1))
            best = ways.max(1) + emit[t]
        path = [best.argmax(1)]
        for step in reversed(back):
            path.append(step[np.arange(len(x)), path[-1]])
        return np.stack(path[::-1], 1)


def window_starts(text: str) -> list[int]:
    """Overlapping windows that cover every trigger with text around it."""
    starts: dict[int, None] = {}
    for m in TRIGGER.finditer(text):
        for k in range(max(0, (m.start() - WINDOW + STEP // 2) // STEP), (m.end() + STEP // 2) // STEP + 1):
            starts[k * STEP] = None
    return [s for s in starts if s < len(text)]


def network_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[str, int, int]]]:
    """The network's valid spans of every text, its windows reconciled character by character."""
    places = [(i, s) for i, t in enumerate(texts) for s in window_starts(t)]
    tags: dict[int, dict[int, tuple[int, int]]] = {}
    for at in range(0, len(places), 2048):
        here = places[at:at + 2048]
        x = np.zeros((len(here), WINDOW), np.int64)
        for row, (i, s) in enumerate(here):
            codes = encoded(texts[i][s:s + WINDOW])
            x[row, :codes.size] = codes
        found = tagger.tags(x)
        for row in np.flatnonzero(found.any(1)):
            i, s = here[row]
            own = tags.setdefault(i, {})
            for c in range(min(WINDOW, len(texts[i]) - s)):
                depth = min(c, WINDOW - 1 - c)
                if depth > own.get(s + c, (-1, 0))[0]:
                    own[s + c] = (depth, int(found[row, c]))
        # A window without any tag still overrules the edges of its neighbours.
        for row in np.flatnonzero(~found.any(1)):
            i, s = here[row]
            if i in tags:
                for c in range(STEP // 2, WINDOW - STEP // 2):
                    if min(c, WINDOW - 1 - c) > tags[i].get(s + c, (WINDOW, 0))[0]:
                        tags[i][s + c] = (min(c, WINDOW - 1 - c), 0)
    out: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    for i, own in tags.items():
        spans, last = [], (-2, 0)
        for c in sorted(own):
            tag = own[c][1]
            if tag and tag % 2 == 0 and last[0] == c - 1 and spans and spans[-1][0] == (tag - 1) // 2 and last[1]:
                spans[-1][2] = c + 1
            elif tag and tag % 2:
                spans.append([(tag - 1) // 2, c, c + 1])
            else:
                tag = 0
            last = (c, tag)
        for k, a, b in spans:
            kind, found = KINDS[k], texts[i][a:b]
            whole = not (texts[i][a - 1:a].isalnum() and a) and not texts[i][b:b + 1].isalnum()
            shaped = re.search(r"@|[(\[]at[)\]]", found) and re.search(r"\w\W*(\.|dot)\W*\w", found) if kind == "email" else True
            if whole and shaped and valid(kind, found):
                out[i].append((kind, a, b))
    return out


def all_spans(texts: list[str], tagger: Tagger | None) -> list[tuple[list, list]]:
    """Per text its pattern spans, and those with what the network adds beside them."""
    added = network_spans(texts, tagger) if tagger else [[] for _ in texts]
    out = []
    for text, more in zip(texts, added):
        base = pattern_spans(text)
        whole = base + [s for s in more if all(s[2] <= b or e <= s[1] for _, b, e in base)]
        out.append((base, sorted(whole, key=lambda s: (KINDS.index(s[0]), s[1]))))
    return out


SPANS = "array<struct<kind: string, start: int, end: int>>"


def fit_tagger(docs: DataFrame, text: str, training_spans: int = TRAINING_SPANS) -> Tagger | None:
    """Train on pattern spans and their surroundings, a bounded sample over all documents; None if there are none."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("array<struct<kind: string, before: string, found: string, after: string>>")
    def snippets(texts: pa.Array) -> pa.Array:
        rows = [[{"kind": k, "before": t[max(0, a - WINDOW):a], "found": t[a:b], "after": t[b:b + WINDOW]} for k, a, b in pattern_spans(t)]
                for t in texts.to_pylist()]
        return pa.array(rows, pa.list_(pa.struct([(n, pa.string()) for n in ("kind", "before", "found", "after")])))

    per_kind = training_spans // len(KINDS)
    spans = docs.filter(F.col(text).rlike("[0-9@]")).select(F.explode(snippets(text)).alias("s")).select("s.*").distinct()
    rows = spans.withColumn("_draw", F.xxhash64("found", "before"))
    parts = [rows.filter(F.col("kind") == k).orderBy("_draw", "before", "after").limit(per_kind) for k in KINDS]
    found = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3]).collect()
    drawn = sorted((r["kind"], r["before"], r["found"], r["after"]) for r in found)
    return Tagger().fit(*examples(drawn)) if drawn else None


def find_personal_data(docs: DataFrame, tagger: Tagger | None, text: str = "text") -> DataFrame:
    """All columns of ``docs``, and ``_personal``: the pattern spans, and all spans with the network's.

    Spans are in characters, end exclusive, by kind, then start.  Null and
    empty texts have none; repeated rows have the same ones.
    """
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.arrow_udf(f"struct<base: {SPANS}, spans: {SPANS}>")
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        rows = [{n: [dict(zip(("kind", "start", "end"), s)) for s in part] for n, part in zip(("base", "spans"), both)}
                for both in all_spans([t or "" for t in texts.to_pylist()], sent.value)]
        return pa.array(rows, pa.struct([("base", kind), ("spans", kind)]))

    return docs.withColumn("_personal", find(text))


def listed(spans: str):
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: how many emails, addresses, cards and phones the patterns find, and all spans found."""
    docs = read_documents(spark, tables).select("doc_id", "text")
    found = find_personal_data(docs, fit_tagger(docs, "text"))
    kinds = F.transform("_personal.base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("_personal.base"), 256).alias("base_sha256"),
                        listed("_personal.spans").alias("spans"))
