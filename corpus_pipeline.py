"""Corpus cleaning, from raw documents to token ids.

Each stage takes ``(spark, docs, sf_dir)``: the documents that the stage before kept,
and the folder with the label and benchmark tables.  It returns the documents it keeps,
with all their columns; the last one returns token ids and decodes them again.  Results are written between
stages, so a stopped run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tradeatlas.llm import byte_bpe, decontamination, near_duplicates, secrets, toxicity
from tradeatlas.llm.common import read_corpus, stored


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents found toxic by a model learnt from the label table."""
    model = toxicity.fit_model(read_corpus(spark, sf_dir, "documents"),
                               read_corpus(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return decontamination.drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Overwrite credentials in the texts with asterisks."""
    return secrets.mask_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and the SHA-256 of the text that they decode to.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (32-bit little-endian) and ``decoded_sha256``.
    """
    ranks = byte_bpe.load_ranks(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.token_digests(docs, ranks, with_ids=True).select(
        "doc_id", "n_tokens", "ids", "decoded_sha256")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark", remove_benchmark_text),
    ("secrets", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
