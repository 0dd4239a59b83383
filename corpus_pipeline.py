"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, as a stored table,
and all but the last return documents again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcell.llm.common import read_documents
from stormcell.llm.decontamination import find_benchmark
from stormcell.llm.language import fit_languages, identify
from stormcell.llm.lines import drop_repeated_lines
from stormcell.llm.near_duplicates import near_duplicates
from stormcell.llm.packing import pack
from stormcell.sources.stored import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, those without any letter included."""
    return identify(docs, fit_languages(docs, "text", "lang")).filter("NOT _language.rejected").select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many documents repeat; a document left without any text goes."""
    found = drop_repeated_lines(docs).withColumn("text", F.col("_lines.text"))
    return found.withColumn("n_chars", F.length("text").cast("long")).filter("trim(text) <> ''").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates keep the document with the smallest id."""
    copies = near_duplicates(docs).filter("doc <> component").select(F.col("doc").alias("doc_id"))
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = find_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.filter("size(_hits.words) = 0").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("line dedup", drop_boilerplate),
    ("near-dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
