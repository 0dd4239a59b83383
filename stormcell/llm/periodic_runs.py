"""Find stretches of words that repeat with a period, and cut them to one period.

Every maximal repetition holds a Lyndon word as long as its period: the
longest one that starts at its place, under the order of words or under the
reverse order.  The grouping phase of a linear-time suffix sorter yields
the lengths of these longest Lyndon words without sorting any suffix.  Each
is then stretched to both sides for as long as the text keeps its period.

Repetitions below the wanted length are never built: half of that length
recurs in any longer one, so only parts of a text whose short word sequences
recur are grouped.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormcell.llm.common import U64, hashed, mix, texts_of, word_hashes
from stormcell.session import ship_package

MIN_WORDS = 12


class Run(NamedTuple):
    start: int
    length: int
    period: int


def lyndon_lengths(letters: list[int], kinds: int) -> list[int]:
    """Length of the longest Lyndon word at every place of a sequence of letters ``0..kinds - 1``.

    Places are grouped by the Lyndon word known to start there, highest group
    first.  A finished group's word continues the word of the nearest
    unfinished place to the left of each member; places whose words grow alike
    move together into a new group right above their old one.
    """
    n = len(letters)
    length, group = [1] * n, list(letters)
    members: list[list[int]] = [[] for _ in range(kinds)]
    for i, letter in enumerate(letters):
        members[letter].append(i)
    below = list(range(-1, kinds - 1))
    above = list(range(1, kinds + 1))
    # Unfinished places as a linked list; the last entry stands for both ends.
    left, right = [*range(-1, n - 1), n - 1], [*range(1, n + 1), 0]
    top = kinds - 1
    while top >= 0:
        times: dict[int, int] = {}
        size = 0
        for i in members[top]:
            if group[i] == top:
                before, after = left[i], right[i]
                right[before], left[after] = after, before
                size = length[i]
                if before >= 0:
                    times[before] = times.get(before, 0) + 1
        grown: dict[tuple[int, int], list[int]] = {}
        for i, k in times.items():
            length[i] += k * size
            grown.setdefault((-k, group[i]), []).append(i)
        # Of one old group, the word continued most often ends up highest.
        for (_, old), moved in sorted(grown.items()):
            new = len(members)
            members.append(moved)
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
            for i in moved:
                group[i] = new
        top = below[top]
    return length


def shared_length(data: bytes, a: int, b: int, most: int, step: int) -> int:
    """How many letters agree from places ``a`` and ``b`` on, forwards (``step`` 1) or backwards (-1)."""

    def same(first: int, size: int) -> bool:
        x, y = (a + first, b + first) if step > 0 else (a - first - size + 1, b - first - size + 1)
        return data[4 * x:4 * (x + size)] == data[4 * y:4 * (y + size)]

    done, size = 0, 1
    while done + size <= most and same(done, size):
        done += size
        size *= 2
    while size:
        if done + size <= most and same(done, size):
            done += size
        size //= 2
    return done


def runs_of(letters: np.ndarray, least: int) -> set[Run]:
    """All runs of at least ``least`` letters and two periods, from the Lyndon words of both orders."""
    _, ranks = np.unique(letters, return_inverse=True)
    n, kinds = ranks.size, int(ranks.max()) + 1
    data, found = ranks.astype(np.uint32).tobytes(), set()
    places = np.arange(n)
    for order in (ranks, kinds - 1 - ranks):
        periods = np.array(lyndon_lengths(order.tolist(), kinds))
        after, before = places + periods, places + periods - 1
        alike = (after < n) & (ranks[np.minimum(after, n - 1)] == ranks) | (places > 0) & (ranks[places - 1] == ranks[before])
        known: dict[int, int] = {}  # end of the last stretch seen of each period
        for i in np.flatnonzero(alike).tolist():
            p = int(periods[i])
            if i + p <= known.get(p, 0):
                continue
            start = i - shared_length(data, i - 1, i + p - 1, i, -1)
            end = i + p + shared_length(data, i, i + p, n - i - p, 1)
            known[p] = end
            if end - start >= max(least, 2 * p):
                found.add(Run(start, end - start, p))
    return found


def recurring_parts(h: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Stretches outside which no run of ``2 * size`` words or more can lie.

    In such a run every sequence of ``size`` words recurs one period on or
    back, but for fewer than ``size`` sequences around its middle.
    """
    if h.size <= size:
        return []
    grams = np.zeros(h.size - size + 1, U64)
    for i in range(size):
        grams = mix(grams ^ h[i:i + grams.size]) if i else h[:grams.size]
    order = np.argsort(grams, kind="stable")
    same = grams[order[1:]] == grams[order[:-1]]
    if not same.any():
        return []
    recurs = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    cuts = np.flatnonzero(np.diff(recurs) > size)
    return list(zip(recurs[np.append(0, cuts + 1)].tolist(), (recurs[np.append(cuts, recurs.size - 1)] + size).tolist()))


def word_runs(h: np.ndarray, least: int = MIN_WORDS) -> list[Run]:
    """The runs of a text given by its word hashes, by start and period."""
    return sorted((Run(a + r.start, r.length, r.period) for a, b in recurring_parts(h, max(1, least // 2))
                   for r in runs_of(h[a:b], least)), key=lambda r: (r.start, r.period))


def collapse_runs(docs: DataFrame, text: str = "text", least: int = MIN_WORDS) -> DataFrame:
    """All columns of ``docs``, and ``_runs``: a struct of the runs found and the collapsed text.

    Words are split at ASCII white space.  A run is a stretch of words with
    smallest period ``period`` (words that far apart are equal), at least
    ``least`` words and two periods long, that no neighbouring word extends.
    ``found`` lists the runs by start and period as ``(start, length,
    period)``; ``text`` has the words that lie in no run after its first
    period, joined by single spaces.  Null, empty and blank texts have no runs
    and collapse to the empty text.  Each row is treated by itself; an input
    column ``_runs`` is replaced.
    """
    ship_package(docs.sparkSession)
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    @F.arrow_udf("struct<found: array<struct<start: long, length: long, period: long>>, text: string>")
    def collapse(texts: pa.Array) -> pa.Array:
        memo, found, kept = word_hashes(), [], []
        for t in texts_of(texts):
            words = (t or b"").split()
            runs = word_runs(hashed(words, memo), least)
            if runs:
                stay = np.ones(len(words), bool)
                for r in runs:
                    stay[r.start + r.period:r.start + r.length] = False
                words = [words[i] for i in np.flatnonzero(stay)]
            found.append([r._asdict() for r in runs])
            kept.append(b" ".join(words).decode())
        return pa.StructArray.from_arrays([pa.array(found, pa.list_(run)), pa.array(kept, pa.string())], ["found", "text"])

    return docs.withColumn("_runs", collapse(F.col(text)))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, its longest one, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs.select("doc_id", "text")).withColumn("all", F.col("_runs.found"))
    # Ties go to the smallest start, then to the smallest period.
    longest = F.array_max(F.transform("all", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("all", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("top", longest).select(
        "doc_id", F.size("all").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"), F.col("top.length").alias("length"),
        (-F.col("top.period")).alias("period"), F.floor(1000 * F.col("top.length") / -F.col("top.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("_runs.text", 256).alias("collapsed_sha256"))
