"""Token counts of chunked texts against the library's own count of whole texts."""

import os
import random

import pytest
import sentencepiece

from stormcell.llm.token_counts import count_tokens
from texts import SCHEMA, documents, odd_texts, words


def long_texts():
    r = random.Random(5)
    return ["a" * 3000, "ab" * 1500 + " end", " " * 2500, "日本語のテキスト" * 300, "𠀀é" * 900, "\t\n" * 1000, "▁ ▁" * 700,
            "".join(r.choice("ab") for _ in range(4000)), "".join(words(4, 800)), " ".join(words(5, 3000)), "x" * 64, "x" * 65,
            "".join(chr(r.randint(32, 0x2FFF)) for _ in range(2000)), "<s>" * 500, "<0x41>" * 300, "x" * 64 + "y" * 10]


@pytest.mark.parametrize("chunk, overlap", [(64, 8), (500, 32), (1 << 15, 256)])
def test_counts_equal_those_of_whole_texts(spark, chunk, overlap):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    whole = sentencepiece.SentencePieceProcessor(model_file=path)
    df, texts = documents(spark, odd_texts() + long_texts() + ["a" * 3000])
    rows = count_tokens(df, path, chunk=chunk, overlap=overlap).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows} == \
        {i: (len((t or "").encode()), len(whole.encode(t or ""))) for i, t in texts.items()}


def test_repeated_rows_missing_ids_and_an_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    text = " ".join(words(6, 100))
    df = spark.createDataFrame([(1, text, None, None, None), (1, text, None, None, None), (None, text, None, None, None)], SCHEMA)
    rows = count_tokens(df, path, chunk=100, overlap=10).collect()
    assert sorted(str(r.doc_id) for r in rows) == ["1", "1", "None"] and len({r.n_tokens for r in rows}) == 1
    assert count_tokens(df.limit(0), path).count() == 0
