"""From raw documents to token files, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents. All but the last keep the columns
of `documents`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.common import documents, stored
from tidemark.llm.decontaminate import drop_contaminated
from tidemark.llm.mix import repeat_by_mix
from tidemark.llm.quality import keep_good
from tidemark.llm.queries import VOCABULARY
from tidemark.llm.simhash import drop_near_duplicates
from tidemark.llm.tokens import token_index, write_tokens
from tidemark.streaming.workspace import new_run_folder


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without documents that the quality rules reject."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without documents that hold a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it: not at all, once or twice."""
    return repeat_by_mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token files' index: position, length and checksum of each document."""
    path = new_run_folder(spark, "tokens")
    write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return token_index(spark, path)


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source mix", mixing),
    ("token files", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns what the last one does."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
