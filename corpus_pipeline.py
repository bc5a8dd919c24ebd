"""Cleans a corpus for training: poor texts, copies, benchmark leaks and secrets go, the rest is encoded.

Run it over a folder of tables with ``run(spark, folder)``. Each stage takes
the session, the documents that its predecessor kept and the folder; its
result is written to the shared folder and read again for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pitchlake.llm.common import stage
from pitchlake.llm.contamination import remove_leaks
from pitchlake.llm.ngram_join import drop_similar
from pitchlake.llm.pieces import encode_texts
from pitchlake.llm.quality import keep_good
from pitchlake.llm.queries import table
from pitchlake.llm.secrets import mask_secrets


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents within the usual range of their language and source."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar ones."""
    return drop_similar(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return remove_leaks(docs, table(spark, folder, "benchmark"))


def secret_masks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with secrets masked."""
    return mask_secrets(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def piece_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's piece ids, ready for training."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(docs.select("doc_id", "lang", "source", "text"), model).drop("text")


STAGES = [
    ("quality rules", quality_rules),
    ("n-gram Jaccard join", near_duplicates),
    ("benchmark decontamination", benchmark_leaks),
    ("secret scans", secret_masks),
    ("SentencePiece encoding", piece_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the encoded documents."""
    docs = table(spark, folder, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name.replace(" ", "-"))
    return docs
