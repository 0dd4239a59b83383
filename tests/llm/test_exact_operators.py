"""Line dedup, packing, decontamination and near-duplicates against brute force."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from stormcell.llm import decontamination, lines, near_duplicates, packing
from stormcell.llm.graph import components
from texts import SCHEMA, documents, odd_texts, words

SPACE = " \t\n\r\x0b\x0c"
LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def brute_lines(texts):
    split = {i: (t or "").split("\n") for i, t in texts.items()}
    key = lambda line: line.strip(SPACE).translate(LOWER)
    holders = defaultdict(set)
    for i, parts in split.items():
        for part in parts:
            holders[key(part)].add(i)
    gone = lambda i, part: len(key(part)) >= 40 and len(holders[key(part)]) >= 5 and i != max(holders[key(part)])
    return {i: (len(parts), sum(gone(i, p) for p in parts), "\n".join(p for p in parts if not gone(i, p))) for i, parts in split.items()}


@pytest.mark.parametrize("array_bytes", [lines.MAX_ARRAY_BYTES, 1])
def test_line_dedup(spark, monkeypatch, array_bytes):
    monkeypatch.setattr(lines, "KEYS_PER_SHARD", 2 if array_bytes == 1 else lines.KEYS_PER_SHARD)
    many = [f"{i}\n" + "\n".join(f"shared line number {j} of a set that repeats in documents" for j in range(i % 7)) for i in range(40)]
    df, texts = documents(spark, odd_texts() + many)
    got = lines.drop_repeated_lines(df, max_array_bytes=array_bytes)
    assert set(df.columns) < set(got.columns)
    rows = {r.doc_id: (r._lines.n_lines, r._lines.n_dropped, r._lines.text) for r in got.collect()}
    assert rows == brute_lines(texts)


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64))
    perfect = lines.PerfectHash(keys)
    assert sorted(perfect.slots(keys)) == list(range(keys.size))


def test_tokens_equal_the_library_and_packing_is_gapless(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    df, texts = documents(spark, odd_texts() + [" ".join(words(i, 5 * i)) for i in range(60)] + ["a \n b", " \n  c", "don't  "])
    rows = packing.pack(df, path).collect()
    sequences, by_doc = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        by_doc[r.doc_id].append(r)
    assert by_doc.keys() == texts.keys()
    for i, t in texts.items():
        ids = library.encode(t or "", add_special_tokens=False).ids + [2]
        at = 0
        for k, r in enumerate(sorted(by_doc[i], key=lambda r: r.piece)):
            part = np.array(ids[at:at + r.length], "<u4").tobytes()
            assert (r.piece, r.start, r.ids_crc32) == (k, at, zlib.crc32(part))
            assert r.length == 1024 or k == 0
            at += r.length
        assert at == len(ids)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024


def test_plan_equals_best_fit_over_single_pieces():
    rng = np.random.default_rng(5)
    for _ in range(20):
        lengths = rng.integers(1, 65, 500).tolist()
        room = []
        for n in sorted(lengths, reverse=True):
            fits = [i for i, free in enumerate(room) if free >= n]
            if fits:
                room[min(fits, key=room.__getitem__)] -= n
            else:
                room.append(64 - n)
        plan, used = packing.plan_slots(Counter(lengths), 64), set()
        for n, count in Counter(lengths).items():
            for r in range(count):
                rank, first, per, offset = [s for s in plan[n] if s[0] <= r][-1]
                at = offset + (r - rank) % per * n
                cells = {(first + (r - rank) // per, x) for x in range(at, at + n)}
                assert not cells & used and at + n <= 64
                used |= cells
        assert len({s for s, _ in used}) == len(room)


@pytest.mark.parametrize("max_bytes", [decontamination.MAX_BENCHMARK_BYTES, 60])
def test_benchmark_hits(spark, max_bytes):
    item = words(9, 25)
    items = [("q1", " ".join(item)), ("q2", "Short item"), ("q3", None), ("q4", " .. "), (None, "nobody has this one"), ("q1b", " ".join(item[:12]))]
    inside = "Before, " + "\n".join(item[3:20]).upper() + "! after short ITEM."
    df, texts = documents(spark, odd_texts() + [inside, " ".join(item[:9]), "é x short-item y", "shorts item", " ".join(item * 3)])
    found = decontamination.find_benchmark(df, spark.createDataFrame(items, "item_id string, text string"), max_bytes=max_bytes).collect()
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    assert len(found) == len(texts)
    for row in found:
        own, hit, ids = split(texts[row.doc_id]), set(), set()
        for i, t in items:
            w = split(t)
            size = min(10, len(w))
            windows = {tuple(w[k:k + size]) for k in range(len(w) - size + 1)} if w else ()
            for k in range(len(own) - size + 1 if w else 0):
                if tuple(own[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    ids.add(i or "")
        got = row._hits
        assert got.n_words == len(own) and got["items"] == sorted(ids)
        assert {k for s in got.words for k in range(s.start, s.end)} == hit
        assert [w for s in got.chars for w in split(texts[row.doc_id][s.start:s.end])] == [own[k] for k in sorted(hit)]


def brute_groups(texts):
    sets = {}
    for i, t in texts.items():
        w = [x for x in re.split(f"[{SPACE}]+", (t or "").translate(LOWER)) if x]
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in texts}
    ids = sorted(texts)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in ids}


def test_near_duplicate_groups(spark):
    made = odd_texts()
    for seed in range(12):  # chains: each text differs from the one before in a few words
        text = words(100 + seed, 120)
        for step in range(12):
            made.append(" ".join(text))
            text = list(text)
            text[(step * 11) % 120] = f"new{step}"
    df, texts = documents(spark, made)
    got = {r.doc: (r.n, r.component) for r in near_duplicates.near_duplicates(df).collect()}
    assert got == brute_groups(texts)


def test_large_buckets_are_dealt_until_joined(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "DEAL", 8)
    text, made = words(7, 200), []
    for i in range(150):
        copy = list(text)
        copy[(i * 13) % 200] = f"own{i}"
        made.append(" ".join(copy))
    df, _ = documents(spark, made)
    assert {r.component for r in near_duplicates.near_duplicates(df).collect()} == {-3}


def test_a_link_among_many_near_misses_is_found(spark):
    shared, made = words(11, 740), []
    for pair in range(40):  # any two texts agree in 0.73 of their shingles, those of a pair in 0.76
        both = words(500 + pair, 16)
        made += [" ".join(shared + both + words(1000 + 2 * pair + i, 120)) for i in range(2)]
    df, texts = documents(spark, made)
    got = {r.doc: (r.n, r.component) for r in near_duplicates.near_duplicates(df).collect()}
    assert len({c for _, c in got.values()}) == 40 and got == brute_groups(texts)


def test_small_groups_in_large_buckets_are_found(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "DEAL", 8)
    shared, made = words(12, 300), []
    for group in range(60):
        both = words(2000 + group, 60)
        made += [" ".join(shared + both + words(3000 + 2 * group + i, 50)) for i in range(2)]
    made += [" ".join(shared + words(4000, 60) + words(5000 + i, 10)) for i in range(30)]  # one group that fills parts of its own
    df, texts = documents(spark, made)
    got = {r.doc: (r.n, r.component) for r in near_duplicates.near_duplicates(df).collect()}
    assert got == brute_groups(texts)


def test_only_documents_with_likely_partners_bring_their_sets(spark, monkeypatch):
    shared, made = words(13, 300), []
    for i in range(60):  # all share buckets, but any two agree in half of their shingles only
        made.append(" ".join(shared + words(6000 + i, 150)))
    made += [made[0] + " end", made[1] + " end"]
    df, texts = documents(spark, made)
    brought, shingle_sets = [], near_duplicates.shingle_sets

    def counted(docs, wanted, *rest):
        brought.append(wanted.distinct().count())
        return shingle_sets(docs, wanted, *rest)

    monkeypatch.setattr(near_duplicates, "shingle_sets", counted)
    got = {r.doc: (r.n, r.component) for r in near_duplicates.near_duplicates(df).collect()}
    assert got == brute_groups(texts)
    assert 4 <= sum(brought) < 40


def test_components(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (5, 4), (200, 201), (201, 200)]
    got = {r.node: r.component for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    none = spark.createDataFrame([], "item_id string, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert lines.drop_repeated_lines(empty).count() == 0
    assert packing.pack(empty, path).count() == 0
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert decontamination.find_benchmark(empty, none).count() == 0
    some, texts = documents(spark, odd_texts())
    assert decontamination.find_benchmark(some, none).filter("size(_hits.words) = 0").count() == len(texts)
