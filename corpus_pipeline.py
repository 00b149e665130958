"""Prepares a corpus for training: from raw documents to a weighted mix of clean ones.

``STAGES`` lists the steps.  Each takes the documents that the step before kept
and a folder with the other tables, and returns documents with the same columns;
the last adds which reading of a document a row is.  ``run`` applies them all.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.decontamination import remove_contaminated
from staylens.llm.lines import remove_repeated_lines
from staylens.llm.mixing import mix_sources, mixed_texts
from staylens.llm.quality import score_quality
from staylens.llm.queries import THRESHOLD, quality_model, read
from staylens.llm.simhash import near_duplicates
from staylens.llm.text import unused
from staylens.session import workspace_dir
from staylens.sources.files import remove_tree


def _beside_own(docs: DataFrame, added: tuple[str, ...], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """A step's result in which columns that the step adds don't replace the documents' own ones of these names."""
    own = {name: unused(docs, f"own_{name}")[0] for name in docs.columns if name in added}
    return step(docs.withColumnsRenamed(own)).drop(*own).withColumnsRenamed({new: name for name, new in own.items()})


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality_model(docs, read(spark, sf_dir, "labels"))
    scored = _beside_own(docs, ("score",), lambda rows: score_quality(rows, model).where(F.col("score") >= THRESHOLD))
    return scored.select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut line runs that stand in earlier documents; documents stay, if need be with an empty text."""
    return remove_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    kept = near_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.col("doc_id").alias("kept_id")
    ).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark passage."""
    return remove_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take or repeat documents so that each source gives its share of words.

    Adds ``epoch`` (which reading of the document) and ``words`` (its length); columns of these names are replaced.
    """
    added = ("size", "source_size", "target", "taken")
    mixed = _beside_own(docs, added, lambda rows: mixed_texts(mix_sources(rows)))
    mixed = mixed.withColumn("n_chars", F.length("text").cast("long"))
    return mixed.select(*[c for c in docs.columns if c not in ("epoch", "words")], "epoch", "words")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents.

    Each stage's result is written to the shared checkpoint folder and read
    again, so a lost executor repeats work of one stage only.  A stage's files
    are removed once the next one is written.
    """
    docs, before = read(spark, sf_dir, "documents"), None
    for n, (_, stage) in enumerate(STAGES):
        path = workspace_dir(spark, "corpus", uuid.uuid4().hex, str(n))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            remove_tree(spark, before)
        before = path
    return docs
