"""Runs of words against a search over all periods, and Lyndon words against their definition."""

import hashlib
import random

import numpy as np
import pytest

from stormcell.llm.periodic_runs import collapse_runs, lyndon_lengths, run_report, runs_of, word_runs
from texts import documents, odd_texts, words

SPACE = " \t\n\r\x0b\x0c"


def split(text):
    for c in SPACE:
        text = text.replace(c, " ")
    return [w for w in text.split(" ") if w]


def brute_runs(s, least):
    out = []
    for p in range(1, len(s) // 2 + 1):
        i = 0
        while i + p < len(s):
            j = i
            while j + p < len(s) and s[j] == s[j + p]:
                j += 1
            run = s[i:j + p]
            if len(run) >= max(least, 2 * p) and not any(run[q:] == run[:-q] for q in range(1, p)):
                out.append((i, len(run), p))
            i = max(i + 1, j)
    return sorted(out, key=lambda r: (r[0], r[2]))


def sequences(count, longest):
    r = random.Random(3)
    for _ in range(count):
        s = [r.randrange(r.randint(1, 4)) for _ in range(r.randint(1, longest))]
        if r.random() < 0.4:
            s = (s[:5] + s[:r.randint(1, 9)] * 8 + s[:3])[:longest]
        yield s


def test_lyndon_words_of_both_orders():
    for s in sequences(600, 40):
        for order in (s, [max(s) - x for x in s]):
            smaller = lambda i: next((j for j in range(i + 1, len(s)) if order[j:] < order[i:]), len(s))
            assert lyndon_lengths(order, max(order) + 1) == [smaller(i) - i for i in range(len(s))]


@pytest.mark.parametrize("least", [2, 5, 12])
def test_runs_equal_a_search_over_all_periods(least):
    for s in sequences(600, 60):
        h = np.array(s, np.uint64)
        assert word_runs(h, least) == brute_runs(s, least)
        assert sorted(runs_of(h, least), key=lambda r: (r.start, r.period)) == brute_runs(s, least)


def test_long_periodic_texts():
    part = np.random.default_rng(1).integers(0, 900, 700).astype(np.uint64)
    assert word_runs(np.tile(part, 100), 12) == [(0, 70_000, 700)]
    assert word_runs(np.zeros(100_000, np.uint64), 12) == [(0, 100_000, 1)]


def test_documents(spark):
    a, b = words(1, 9), words(2, 5)
    texts = odd_texts() + [" ".join(a * 3), "  ".join(b + a * 4 + b), "go " * 11, "go\n" * 12, " ".join((b * 3 + a) * 2), " ".join(a[:6] * 2)]
    df, texts = documents(spark, texts)
    assert set(df.columns) < set(collapse_runs(df).columns)
    rows = {r.doc_id: r for r in collapse_runs(df).collect()}
    report = {r.doc_id: r for r in run_report(df).collect()}
    assert rows.keys() == report.keys() == texts.keys()
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for i, t in texts.items():
        w = split(t or "")
        runs = brute_runs(w, 12) if len(w) < 1000 else []
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert [tuple(r) for r in rows[i]._runs.found] == runs and rows[i]._runs.text == kept
        top = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        assert tuple(report[i])[1:] == (len(runs), *(top or (None,) * 3), top and 1000 * top[1] // top[2],
                                        sha("".join(f"{s},{n},{p}\n" for s, n, p in runs)), sha(kept))
    assert collapse_runs(df.limit(0)).count() == 0
