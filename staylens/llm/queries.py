"""The text operators applied to a folder of tables, each as ``(spark, source_dir)``.

The folder holds ``documents`` (``doc_id``, ``text``, ``source`` and others),
``labels`` (``doc_id``, ``quality``, ``toxic``) and ``benchmark`` (``item_id``,
``text``) as Parquet, and ``embeddings`` (``vec_id``, ``embedding``, ``label``).  Models learn from some labels and are scored on all
documents, so results say which documents were held out.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.decontamination import find_passages
from staylens.llm.embeddings import duplicate_embeddings
from staylens.llm.language_model import score_documents
from staylens.llm.lines import remove_repeated_lines
from staylens.llm.mixing import mix_sources
from staylens.llm.quality import QualityModel, fit_quality, score_quality
from staylens.llm.sampling import compare_with_next
from staylens.llm.simhash import near_duplicates
from staylens.llm.suffixes import remove_repeated_bytes
from staylens.llm.text import fold
from staylens.llm.tokens import count_tokens
from staylens.llm.toxicity import fit_toxicity, score_toxicity
from staylens.sources.tables import table_path

# Scores from this value on count as label 1.
THRESHOLD = 0.3


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(spark, source_dir, table))


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel | float:
    """A quality model that has seen no label of the documents in fold 0 of 5."""
    return fit_quality(docs, labels.where(fold("doc_id", 5) != 0))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is a good one, learned from four fifths of the labels."""
    docs = read(spark, source_dir, "documents")
    model = quality_model(docs, read(spark, source_dir, "labels"))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents hold which benchmark passages, and where."""
    return find_passages(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from three quarters of the labels."""
    docs = read(spark, source_dir, "documents")
    model = fit_toxicity(docs, read(spark, source_dir, "labels").where(fold("doc_id", 4) != 2))
    return score_toxicity(docs, model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def line_tokens(spark: SparkSession, source_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of each line of each document.

    ``vocabulary`` is a rank file on the driver; by default the 50,256 byte-level
    tokens in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        return count_tokens(read(spark, source_dir, "documents"), file.read())


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each text is, by a model of four fifths of the documents and by plain word counts."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text", (fold("doc_id", 5) != 1).alias("training"))
    return score_documents(docs).select(
        "doc_id", (fold("doc_id", 5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without the line runs that stand in earlier documents."""
    return remove_repeated_lines(read(spark, source_dir, "documents").select("doc_id", "text"))


def fingerprint_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's fingerprint, and how it reacts to replacing half the text."""
    return compare_with_next(read(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "source", "size", "source_size", "target", "taken")


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SimHash in hexadecimal, and the group of near duplicates it is in."""
    found = near_duplicates(read(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document repeated 200-byte strings cover, and a digest of what is left."""
    found = remove_repeated_bytes(read(spark, source_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many near duplicates each vector has within its label, and which one of each group to keep."""
    found = duplicate_embeddings(read(spark, source_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
