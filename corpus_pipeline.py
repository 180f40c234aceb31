"""Prepare the documents of a folder of tables for language-model training.

The stages run in order, each on all that the one before it kept:

1. drop documents in no recognisable language;
2. take out blocks of lines that stand in an earlier document;
3. keep one document of each group of near duplicates;
4. drop documents that quote a benchmark;
5. pack the rest into training sequences.

A stage's result is written as Parquet before the next one reads it, so a
failed run repeats no finished work and no plan grows across stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorlens.llm.decontaminate import decontaminate
from vendorlens.llm.language import fit_languages, in_known_language
from vendorlens.llm.line_chunks import remove_shared_chunks
from vendorlens.llm.near_duplicates import first_of_each_class
from vendorlens.llm.packing import pack_texts
from vendorlens.llm.storage import saved


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is recognised; the labels among them teach the model."""
    return in_known_language(docs, fit_languages(docs))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without repeated line chunks; documents of which no word is left go.

    Null, empty and blank texts, of which no line was taken, stay as they are."""
    removed = "removed_lines"
    while removed in docs.columns:
        removed += "_"
    cut = remove_shared_chunks(docs, removed)
    left = (F.col(removed) == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return cut.where(left).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group; those without words stay."""
    return first_of_each_class(docs)


def drop_benchmark_quotes(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark; null and empty texts hold none."""
    return decontaminate(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents in sequences; a null or empty text is an end mark alone."""
    return pack_texts(docs)


STAGES = [
    ("language", keep_known_languages),
    ("line chunks", remove_shared_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark quotes", drop_benchmark_quotes),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed sequences of the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, data_dir)
