"""Small documents for the tests of the text operators; every text is made up for them."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choice("abcdefghijklmnoprstuvwz") for _ in range(r.randint(2, 9))) for _ in range(n)]


def odd_texts() -> list:
    """Nulls, blanks, ties, non-ASCII letters, a very long text and repeated ones."""
    base = words(1, 300)
    near = list(base)
    near[7] = "changed"
    far = base[:150] + words(2, 150)
    line = "This line is repeated word for word in a good many documents"
    return [None, "", "   ", "\n\n", "one", "One two  three", "  lead and   trail  \n \n x ", "é" * 50, "日本語 のテキスト",
            " ".join(base), " ".join(base).upper(), " ".join(near), " ".join(far), " ".join(words(3, 30_000)),
            *(f"{line}\nown {i} text\n  {line.upper()}\t" for i in range(6)), "a<|endoftext|>b  c\td ", "tail  ", "same", "same"]


def documents(spark, texts):
    """A documents table with the texts under scattered ids, and columns whose names operators use."""
    rows = [(i * 7 - 3, t, "en", "made-up", None if t is None else len(t)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for name in ("doc", "n", "length", "shard", "key", "node", "piece", "hash"):
        df = df.selectExpr("*", f"'clash' AS {name}")
    return df, {r[0]: r[1] for r in rows}
