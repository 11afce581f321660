"""Turns raw documents into packed training sequences, one stage after another.

Each stage takes (spark, docs, source_dir) and returns a DataFrame. `run` stores every stage's result
and hands the stored rows to the next, so a restart or a lost executor never repeats earlier work.
All stages but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from facstar.llm import contamination, jobs, language, near_duplicates, packing, quality
from facstar.session import fresh_dir


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents in which no language can be recognised."""
    return language.keep_known_languages(docs, language.learn_from_documents(docs))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop short, repetitive and symbol-laden documents."""
    return quality.keep_good_documents(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each_class(docs)


def remove_benchmark_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that give benchmark items away."""
    return contamination.remove_contaminated_documents(docs, jobs.read_table(spark, source_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Fill training sequences of several permitted lengths."""
    return packing.pack_documents(docs, jobs.tokenizer("word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("quality", apply_quality_rules),
    ("near duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Send `documents` through all stages; returns the packed sequences."""
    docs = jobs.read_table(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = fresh_dir(spark, "corpus", str(number))
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
