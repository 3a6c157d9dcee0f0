"""Prepare a document table for training: filter, de-duplicate, clean and tokenise it.

Each stage takes the session, the documents that its predecessor kept and the
folder of the other tables. Its result is written as Parquet and read again as
the next stage's documents.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from strata.context import run_folder
from strata.llm.decontamination import drop_contaminated
from strata.llm.language_id import keep_identified
from strata.llm.near_duplicates import keep_one_of_each
from strata.llm.piece_tokens import encode_documents
from strata.llm.secret_scan import mask_secrets


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask credentials in the texts."""
    return mask_secrets(docs)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add token ids; the vocabulary lies in the folder that ``TOKENIZER_DIR`` names."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("secret masking", hide_secrets),
    ("tokenisation", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    base = run_folder(spark, "corpus")
    for nth, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/stage-{nth}")
        docs = spark.read.parquet(f"{base}/stage-{nth}")
    return docs
