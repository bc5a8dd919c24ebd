"""The corpus operators applied to a folder of tables, one function per query.

The folder holds ``documents``, ``pages`` and ``benchmark`` as Parquet tables
named ``<table>.parquet``. Files of public tokenizers come from the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm import (
    alignment, contamination, language, ngram_join, pieces, quality, reputation, seating, secrets, sharding,
    token_store)

#: The hand-kept list of the URL filter.
URL_RULES = (
    reputation.Rule("org", "/", "allow"), reputation.Rule("example.org", "/es/", "block"),
    reputation.Rule("example.org", "/en/1", "block"), reputation.Rule("com", "/fr/", "allow"),
    reputation.Rule("com", "/de/", "block"))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def adaptive_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality.report(table(spark, folder, "documents"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards of near-equal bytes; equal texts stay together."""
    placed = sharding.assign_shards(table(spark, folder, "documents"), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's url judged by the rules, or else by its host's reputation."""
    return reputation.judge_urls(table(spark, folder, "pages"), URL_RULES)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(parts: int):
    """Remainder of the document id's checksum, by which documents are held out of training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter is held out of training."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang", (_remainder(4) == 2).alias("held_out"))
    model = language.train(docs.where(~F.col("held_out")))
    return language.identify(docs.drop("lang"), model).drop("text")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum in the token store written from the corpus."""
    path = token_store.write_tokens(table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))
    return token_store.read_documents(spark, path)


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    return pieces.report(table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and random strings found in every document."""
    return secrets.report(table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark's items."""
    return contamination.report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near-duplicates."""
    return ngram_join.similar_groups(table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer's tokens line up in every document."""
    return alignment.report(table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"),
                            _tokenizer("piece_bpe_32k.model"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's score under a model of the corpus's words; a seventh is held out of training."""
    docs = table(spark, folder, "documents")
    return seating.score_texts(docs.select("doc_id", "text", F.col("lang").alias("context"),
                                           (_remainder(7) == 2).alias("held_out")))
