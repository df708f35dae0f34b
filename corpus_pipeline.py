"""Prepare a training corpus: five stages from raw documents to token files.

Each stage is a function of (spark, docs, folder of tables) and works on what the
stage before kept.  ``run`` writes every result as Parquet and reads it again, so
a lost executor never costs more than the stage that was running.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from caudal.llm.decontamination import without_benchmark_passages
from caudal.llm.language import in_known_languages, train_language_model
from caudal.llm.mixing import mixed_documents
from caudal.llm.near_duplicates import without_near_duplicates
from caudal.llm.queries import TOKENIZER
from caudal.llm.steps import stored
from caudal.llm.token_files import file_order, read_token_files, write_token_files


def language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are in none of the corpus's languages or have no letters."""
    model = train_language_model(docs)
    return docs if model is None else in_known_languages(docs, model)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold benchmark passages."""
    return without_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents in an order that interleaves their sources."""
    return mixed_documents(docs)


def token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token ids in the order of the mixture; returns each document's place in them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return read_token_files(write_token_files(docs, tokenizer, order=file_order(docs)))


STAGES = [
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("token_files", token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``<folder>/documents.parquet``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
