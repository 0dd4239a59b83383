"""Each stage of the corpus pipeline against plain Python, on odd, repeated and missing rows."""

import re

import pytest

import corpus_pipeline as cp
from texts import documents, odd_texts, words

PASSAGE = " ".join(words(40, 14))


def kept(stage, spark, docs, folder=None):
    """The texts a stage keeps by id, after checking that it returns documents with the columns they came with."""
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    rows = out.collect()
    assert all(r["node"] == "clash" and r["source"] == "made-up" for r in rows)
    return sorted((r["doc_id"], r["text"]) for r in rows)


@pytest.fixture(scope="module")
def table(spark):
    df, texts = documents(spark, odd_texts())
    return df.unionByName(df.filter("doc_id = 25")), texts  # one row twice


def test_documents_without_a_language_go(spark):
    english = [f"the {a} of the {b} was with {c} and they had {d}" for a, b, c, d in zip(*(words(s, 150) for s in (50, 51, 52, 53)))]
    df, texts = documents(spark, [*english, None, "", " \n ", "12345 67 !?"])
    found = kept(cp.keep_known_languages, spark, df)
    assert {t for _, t in found} <= set(english) and len(found) >= 0.95 * len(english)
    assert all(texts[i] == t for i, t in found)


def test_repeated_lines_go_and_empty_documents_with_them(spark, table):
    df, texts = table
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    holders = {}
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    gone = lambda i, line: len(key(line)) >= 40 and len(holders[key(line)]) >= 5 and i != max(holders[key(line)])
    want = {i: "\n".join(x for x in (t or "").split("\n") if not gone(i, x)) for i, t in texts.items()}
    want = sorted((i, t) for i in [*texts, 25] for t in [want[i]] if t.strip(" "))
    assert kept(cp.drop_boilerplate, spark, df) == want
    assert any(texts[i] != t for i, t in want)


def test_one_document_of_each_group_stays(spark, table):
    df, texts = table

    def shingles(text):
        found = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
        return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()

    sets, group = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    want = [(i, texts[i]) for i in [*texts, 25] if group[i] == i]
    assert len(set(want)) < len(texts)
    assert kept(cp.keep_one_of_each_group, spark, df) == sorted(want, key=lambda r: r[0])


def test_documents_with_benchmark_passages_go(spark, scratch):
    short = " ".join(PASSAGE.split()[:9])
    df, texts = documents(spark, [None, "", f"before {PASSAGE.upper()}, after", f"only {short} then other words", " ".join(words(41, 200))])
    spark.createDataFrame([(1, PASSAGE), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert kept(cp.drop_benchmark_leaks, spark, df, scratch) == sorted((i, t) for i, t in texts.items() if "after" not in (t or ""))


def test_every_piece_has_its_own_place(spark, table):
    df, texts = table
    rows, places = cp.pack_sequences(spark, df, None).collect(), {}
    assert {r["doc_id"] for r in rows} == set(texts)
    for r in rows:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for sequence in places.values():
        end = 0
        for offset, length in sorted(sequence):
            assert offset == end
            end += length
        assert end <= 1024


def test_an_empty_table_stays_empty(spark, table, scratch):
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for name, stage in cp.STAGES:
        assert stage(spark, table[0].limit(0), scratch).count() == 0, name
