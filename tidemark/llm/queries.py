"""The jobs of this package over the tables of a folder.

Each takes (spark, data_dir) and returns one row per document, page or finding, with
digests of what its operator made, so that two runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import documents
from tidemark.llm.decontaminate import find_benchmark_items
from tidemark.llm.manifest import dataset_manifest, fold, leaf_digest, proof_digest
from tidemark.llm.mix import longer_texts, mix_sources
from tidemark.llm.passages import remove_repeated_passages
from tidemark.llm.quality import fit_bands, rate_quality
from tidemark.llm.search import search_documents
from tidemark.llm.secrets import KINDS, find_secrets, spans_of, spans_text, update_ledger
from tidemark.llm.simhash import near_duplicates
from tidemark.llm.tokens import token_index, write_tokens
from tidemark.llm.toxicity import score_toxicity, train_toxicity
from tidemark.llm.urls import ALLOW, BLOCK, judge_urls
from tidemark.llm.vectors import near_duplicate_vectors
from tidemark.streaming.workspace import new_run_folder

#: One document in so many is kept from training, to measure the classifier on.
FOLDS = 5
VOCABULARY = "word_bpe_49k.json"
URL_RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return find_benchmark_items(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into the mix, repeats counted; longer texts are preferred."""
    mixed = mix_sources(documents(spark, data_dir), preference=longer_texts())
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "source")


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats a passage from elsewhere, and a digest of the rest."""
    kept = remove_repeated_passages(documents(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, by a model that has seen no label of the held-out fifth."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = train_toxicity(docs.filter(~held_out), labels.filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The position, length and checksum of each document in the token files written for all of them."""
    path = new_run_folder(spark, "tokens")
    write_tokens(documents(spark, data_dir), path, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return token_index(spark, path)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the quality rules count in each document, and whether they keep it."""
    docs = documents(spark, data_dir)
    rated = docs.select("doc_id", rate_quality(F.col("text"), fit_bands(docs)).alias("quality"))
    return rated.select("doc_id", "quality.*").drop("chunk_ratios")


def secret_scan(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """The credentials in each document, found by one scan of each different text.

    With the folder of an earlier run's `ledger`, only texts that are new since are scanned.
    """
    docs = documents(spark, data_dir)
    found = find_secrets(docs, update_ledger(docs, ledger or new_run_folder(spark, "secret-ledger")))
    counts = [F.size(spans_of(F.col("spans"), kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    written = spans_text(F.col("spans"))
    return found.select("doc_id", *counts, F.sha2(written, 256).alias("base_sha256"), written.alias("spans"))


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on each page's url, and the rule that gave it."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the first document of its group of near-duplicates."""
    found = near_duplicates(documents(spark, data_dir))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best."""
    return search_documents(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in the manifest, and whether its proof holds after one in seven got another n_chars."""
    docs = documents(spark, data_dir)
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, leaf_digest({"n_chars": F.col("n_chars") + 1}))
    manifest = dataset_manifest(docs.withColumn("changed", changed), carry=["changed"])
    checked = manifest.withColumn("folded_root", fold(F.coalesce("changed", "leaf")))
    return checked.select(
        "doc_id", "leaf", "subroot", "root", proof_digest().alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's number of near-duplicates and the first vector of its group."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
