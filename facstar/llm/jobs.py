"""Corpus jobs over a folder of tables: `documents`, `benchmark` and `pages`, each NAME.parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facstar.llm import (
    alignment, contamination, encoding, factors, language, near_duplicates, packing, quality, token_counts,
    token_planes, url_rules,
)
from facstar.session import fresh_dir
from facstar.sources.tables import table_path

# Id that ends each stored document.
END_ID = 2

# Host and path rules for pages, and what they decide.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def tokenizer(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    return encoding.read_tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def store_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode all documents, store the ids as compressed planes and index them from the stored files."""
    path = fresh_dir(spark, "tokens")
    docs = read_table(spark, source_dir, "documents")
    token_planes.write_tokens(docs, path, tokenizer("word_bpe_49k.json"), END_ID)
    return token_planes.read_document_index(spark, path)


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill training sequences of several lengths with whole documents."""
    return packing.pack_documents(read_table(spark, source_dir, "documents"), tokenizer("word_bpe_49k.json"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and of how many."""
    return contamination.contamination_report(
        read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark")
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it is worth keeping."""
    return quality.quality_report(read_table(spark, source_dir, "documents"))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens."""
    return token_counts.count_tokens(read_table(spark, source_dir, "documents"), tokenizer("byte_bpe_50k.json"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of nearly equal texts that each document belongs to."""
    return near_duplicates.near_duplicate_classes(read_table(spark, source_dir, "documents"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    return language.language_report(read_table(spark, source_dir, "documents"))


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which pages the URL rules allow or block."""
    rules = spark.range(1).select(F.inline(F.array(*[
        F.struct(*[F.lit(value).alias(name) for name, value in zip(("host", "path", "verdict"), rule)]) for rule in URL_RULES
    ])))
    return url_rules.judge_urls(read_table(spark, source_dir, "pages"), rules)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document earlier documents already hold, and a digest of what is left."""
    return factors.repetition_report(read_table(spark, source_dir, "documents"))


def token_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    documents = read_table(spark, source_dir, "documents")
    return alignment.align_tokens(documents, tokenizer("byte_bpe_50k.json"), model)[0]
