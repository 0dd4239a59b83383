"""Language-model scores, language, quality and fingerprints on small made-up texts."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from stormcell.llm import fingerprints, language, language_model, quality
from texts import SCHEMA, documents, odd_texts, words


def tokens(text):
    return (text or "").encode().lower().split() + [b" "]


def test_base_scores_and_model(spark, monkeypatch):
    monkeypatch.setattr(language_model, "HEAD_WORDS", 50)  # most words are joined
    rng = random.Random(1)
    vocabulary = words(11, 400)
    phrases = [" ".join(rng.choices(vocabulary, k=6)) for _ in range(60)]
    made = [" ".join(rng.choices(phrases, k=20)) for _ in range(120)]
    df, texts = documents(spark, odd_texts() + made)
    training = df.filter("doc_id % 5 <> 0")
    counts = Counter(w for i, t in texts.items() if math.fmod(i, 5) for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    rows = language_model.score_texts(df, training).collect()
    assert {r.doc_id for r in rows} == texts.keys() and len(rows) == len(texts)
    better = 0
    for r in rows:
        own = tokens(texts[r.doc_id])
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert r.score < 0
        better += texts[r.doc_id] in made and r.doc_id % 5 == 0 and r.score > r.base_score
    assert better == sum(i % 5 == 0 and t in made for i, t in texts.items())
    empty = spark.createDataFrame([], SCHEMA)
    assert language_model.score_texts(empty, empty).count() == 0
    assert language_model.score_texts(df, empty).filter("n_known = 0").count() == len(texts)


def test_next_word_probabilities_add_up_to_at_most_one(spark):
    rng = random.Random(3)
    vocabulary = words(12, 3000)
    texts = [" ".join(vocabulary[min(int(rng.paretovariate(0.6)), 2999)] for _ in range(200)) for _ in range(300)]
    df, _ = documents(spark, texts)
    counts = language_model.stored(language_model.gather_counts(df, "text", 8), "test-counts")
    total, distinct = counts.filter("size = 1").agg(F.sum("total"), F.sum("distinct")).first()
    segments, probes = language_model.build_segments(counts, distinct)
    table = language_model.word_counts(counts, 8, 100).toPandas().sort_values("word")
    model = language_model.BigramModel(language_model.load_filter(segments, 8, probes, 0, 8), table["word"].to_numpy(), table["count"].to_numpy(), total, distinct)
    seen = Counter(w for t in texts for w in tokens(t))
    assert 20 < len(table) < len(seen) == distinct
    h = np.array([language_model.xxhash.xxh3_64_intdigest(w) for w in [*seen, b"never seen"]], np.uint64)
    after = np.arange(h.size)
    sums = {w: model.probabilities(h, model.exact(h), np.full(h.size, i), after).sum() for i, w in list(enumerate(seen))[::7]}
    assert {1, 2} < {seen[w] for w in sums} and max(seen[w] for w in sums) > 1000
    assert max(sums.values()) <= 1 + 1e-9 and min(sums.values()) > 0.35


def test_a_filter_sent_in_parts_gives_the_same_scores(spark):
    rng = random.Random(4)
    texts = odd_texts() + [" ".join(rng.choices(words(13, 50), k=40)) for _ in range(50)]
    df, _ = documents(spark, texts)
    whole, parts = ({r.doc_id: r for r in language_model.score_texts(df, df, max_filter_bytes=n).collect()} for n in (1 << 30, 1))
    assert whole.keys() == parts.keys()
    for i, r in whole.items():
        assert np.allclose(r[1:], parts[i][1:], rtol=1e-9)


def test_languages(spark):
    rng, endings = random.Random(2), {"xa": ["ation", "ing", "the"], "xb": ["keit", "ung", "der"], "xc": ["eaux", "ment", "les"]}
    text = lambda lang, n: " ".join(rng.choice(words(rng.randint(0, 999), 1)) + rng.choice(endings[lang]) for _ in range(n))
    rows = [(i, text(lang, 40 + i % 50), lang, "made-up", 0) for i in range(900) for lang in [("xa", "xb", "xc")[i % 3]]]
    rows += [(1000 + i, t, None, None, None) for i, t in enumerate(odd_texts())] + [(2000, "123 456 !!", "xa", None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    model = language.fit_languages(df.filter("doc_id % 4 <> 2"), "text", "lang")
    got = {r.doc_id: r._language for r in language.identify(df, model).collect()}
    held = [r for r in rows[:900] if r[0] % 4 == 2]
    assert sum(got[r[0]].name == r[2] and not got[r[0]].rejected for r in held) >= 0.97 * len(held)
    for i, t, *_ in rows:
        assert (got[i].name == "und") == (not any(map(str.isalpha, t or ""))) and 0 <= got[i].score <= 1
    empty = spark.createDataFrame([], SCHEMA)
    assert language.identify(empty, language.fit_languages(empty, "text", "lang")).count() == 0


def test_rare_languages_have_their_share_of_the_sample(spark, monkeypatch):
    rows = [(i, " ".join(words(i, 20)), "xb" if i % 100 == 0 else "xa" if i % 2 else "xc", None, None) for i in range(4000)]
    monkeypatch.setattr(language, "train", lambda texts, languages: languages)
    drawn = language.fit_languages(spark.createDataFrame(rows, SCHEMA), "text", "lang", training_rows=640)
    assert drawn.count("xb") == 40 and all(240 <= drawn.count(x) <= 360 for x in ("xa", "xc"))


def test_languages_among_repetitive_texts():
    """Texts of one repeated word, and near copies by the hundred, leave the fit finite and right."""
    rng, endings = random.Random(6), {"xa": "ation", "xb": "keit", "xc": "eaux"}
    text = lambda lang: " ".join(w + endings[lang] for w in words(rng.randint(0, 999), 40))
    shared = text("xa")
    rows = [(text(lang), lang) for _ in range(300) for lang in endings]
    rows += [(f"{shared} {i}", "xa") for i in range(600)] + [("ab " * n, "xb") for n in range(20, 120)]
    model = language.train([t.encode() for t, _ in rows], [lang for _, lang in rows])
    assert np.isfinite(model.scores).all()
    fresh = [(text(lang), lang) for _ in range(50) for lang in endings]
    assert sum(model.predict(t.encode())[0] == lang for t, lang in fresh) >= 0.97 * len(fresh)


def test_quality(spark):
    rng, rows = random.Random(3), []
    vocabulary = words(21, 300)
    for i in range(900):
        w = rng.choices(vocabulary, k=80)
        bad = i % 3 == 0
        rows.append((i, " ".join(w) if not bad else " | ".join(w) if i % 2 else " ".join(x for x in w[:8] for _ in range(10)), None, None, None))
    odd = [(1000 + i, t, None, None, None) for i, t in enumerate(odd_texts())]
    df = spark.createDataFrame(rows + odd, SCHEMA)
    labels = spark.createDataFrame([(i, None if i == 5 else int(i % 3 != 0)) for i in range(900) if i % 4], "doc_id long, quality int")
    vectors = quality.word_vectors(df, "text")
    network = quality.fit_quality(df, labels, vectors)
    got = {r.doc_id: r._quality for r in quality.score_quality(df, vectors, network).collect()}
    assert len(got) == len(rows) + len(odd) and all(0 <= s <= 1 for s in got.values())
    assert sum((got[i] >= 0.5) == (i % 3 != 0) for i in range(0, 900, 4)) >= 0.95 * 225
    empty = spark.createDataFrame([], SCHEMA)
    none = quality.word_vectors(empty, "text")
    assert quality.score_quality(empty, none, quality.fit_quality(empty, labels, none)).count() == 0


def test_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "ROWS_PER_BUCKET", 10)
    made = [" ".join(words(i, 150)) for i in range(60)]
    df, texts = documents(spark, odd_texts() + made + ["w " * 5000])
    rows = {r.doc_id: r for r in fingerprints.edited_fingerprints(df).collect()}
    assert rows.keys() == texts.keys()
    ids, prints = sorted(texts), {}
    for i, after in zip(ids, ids[1:] + ids[:1]):
        own, following, r = texts[i] or "", texts[after] or "", rows[i]
        half = len(own) // 2
        edited = own[:len(own) - half] + following[:half]
        assert (r.n_chars, r.edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert prints.setdefault(own, r.fingerprint) == r.fingerprint
        assert prints.setdefault(edited, r.edited_fingerprint) == r.edited_fingerprint
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        if own in made and following in made:
            assert r.near_edited > 0.05 > r.near_next
    assert fingerprints.edited_fingerprints(spark.createDataFrame([], SCHEMA)).count() == 0


def test_fingerprints_follow_the_order(spark):
    base = words(5, 400)
    halves, few = base[200:] + base[:200], ["new" if i % 80 == 7 else w for i, w in enumerate(base)]
    shuffled = [w for k in range(20) for w in base[k::20]]
    df = spark.createDataFrame([(" ".join(base), " ".join(x)) for x in (base, few, halves, shuffled)], "a string, b string")
    prints = df.select(*(fingerprints.fingerprint(F.col(c)).alias(c) for c in "ab"))
    same, edited, moved, lost = (r[0] for r in prints.select(fingerprints.likeness("a", "b")).collect())
    assert same == 1 > edited > 0.7 and edited > moved > lost
