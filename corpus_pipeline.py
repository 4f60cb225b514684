"""A training corpus from raw documents: cleaned, deduplicated, decontaminated and packed.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. All but the last
keep the columns of ``docs``; the last returns token pieces placed in sequences.
``run`` stores each stage's result in the cluster's shared folder and goes on from there.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import decontamination, near_duplicates, packing, passages, toxicity
from larder.session import fresh_path


def _beside(docs: DataFrame, operator: Callable[[DataFrame], DataFrame], *added: str) -> DataFrame:
    """The columns of ``docs`` after ``operator``, also those named like one that it adds."""
    own = {c: f"_own_{c}" if c.lower() in added else c for c in docs.columns}
    return operator(docs.withColumnsRenamed(own)).select(*(F.col(o).alias(c) for c, o in own.items()))


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are toxic with a probability of a half or more."""
    labelled = spark.read.parquet(f"{folder}/documents.parquet")
    model = toxicity.fit_toxicity(labelled, spark.read.parquet(f"{folder}/labels.parquet"))
    return _beside(docs, lambda own: toxicity.with_toxicity(own, model).where("score < 0.5"), "score")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_duplicates.one_of_each_group(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages of 50 words or more that an earlier document, or the same one, has already."""
    return _beside(docs, lambda own: passages.without_repeats(own, length=50), "n_words", "n_removed")


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    return decontamination.without_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenises and places all documents in sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.place(packing.token_pieces(docs, tokenizer))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", remove_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
