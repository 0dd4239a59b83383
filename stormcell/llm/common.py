"""Helpers shared by the text operators: hashed folds, memoised words."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


U64 = np.uint64


def read_documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def id_fold(doc_id: str, folds: int) -> Column:
    """A repeatable fold number 0..folds-1 from the id's text; a null id counts as empty text."""
    text = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    return (F.crc32(text.cast("binary")) % folds).cast("int")


class Memo(dict):
    """``memo[key]`` is ``make(key)``, remembered; forgotten as a whole beyond ``limit`` keys."""

    def __init__(self, make, limit: int = 100_000):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.make(key)
        return value


def word_hashes() -> Memo:
    """Memoised 64-bit hashes of words given as bytes."""
    return Memo(xxhash.xxh3_64_intdigest)


def hashed(words: list[bytes], memo: Memo) -> np.ndarray:
    return np.fromiter(map(memo.__getitem__, words), U64, len(words))


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values (the SplitMix64 finaliser); seeds give independent functions."""
    with np.errstate(over="ignore"):
        x = x + U64((seed * 0x9E3779B97F4A7C15 + 0x9E3779B97F4A7C15) % 2**64)
        x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
        return x ^ (x >> U64(31))


def texts_of(column) -> list:
    """An Arrow string column as UTF-8 bytes; null stays None."""
    import pyarrow as pa

    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()


def in_slices(make, *columns, rows: int = 1000):
    """``make(*columns)`` for so many rows at a time, as one Arrow array, so that working memory stays small."""
    import pyarrow as pa

    return pa.concat_arrays([make(*(c.slice(at, rows) for c in columns)) for at in range(0, max(1, len(columns[0])), rows)])


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)
