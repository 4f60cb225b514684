"""The operators of this folder over the standard tables, as short per-document reports.

Each function takes ``(spark, folder)``; the folder holds ``documents.parquet``,
``benchmark.parquet``, ``labels.parquet``, ``embeddings.parquet`` and
``conversations.parquet``. Vocabulary files come from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm import (
    chat,
    decontamination,
    embedding_links,
    near_duplicates,
    packing,
    passages,
    periodic_runs,
    quality,
    source_mix,
    token_counts,
    token_files,
    toxicity,
    turn_repair,
)
from larder.session import fresh_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its bytes and tokens, and whether it exceeds a context of 512 tokens."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.with_token_counts(docs, _tokenizer("byte_bpe_50k.json"))
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its words shared with benchmark items, and a digest of those items' ids."""
    found = decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    items = F.concat_ws(",", F.array_sort(F.transform("items", lambda x: x.cast("string"))))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"), "contaminated",
    )


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words repeat earlier passages, and a digest of the words kept."""
    kept = passages.without_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(_spaced("text"), 256).alias("kept_sha256"))


def _spaced(text: str) -> F.Column:
    """The words of a text with single spaces between them."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "))


def repeating_documents(docs: DataFrame) -> DataFrame:
    """Per document, its runs of repeated words, the run with most copies, and digests of all runs and of the words kept."""
    found = periodic_runs.without_runs(docs.select("doc_id", "text")).withColumn("top", F.expr(MOST_COPIES))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2(_spaced("text"), 256).alias("collapsed_sha256"),
    )


#: Of a document's runs, by start and period, the first with the most copies; fractions are compared multiplied out.
MOST_COPIES = """reduce(runs, get(runs, 0), (top, r) ->
    IF(r.length * top.period > top.length * r.period, r, top))"""


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its group of near copies by word pairs, and whether it is the one to keep."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), shingle=2)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document piece, its place in training sequences of 2048 tokens, and a checksum of its ids."""
    pieces = packing.token_pieces(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))
    return packing.place(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents' ids to files and reports from them each document's place and checksum."""
    path = fresh_path(spark, "token-ids")
    token_files.write_token_files(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), path, end_id=2)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words a mix of all sources takes, repeats counted, and its source's target."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), (place % len(SOURCE_WEIGHTS) + 1).cast("int"))
    mix = source_mix.with_copies(docs, docs.select("source").distinct().select("source", weight.alias("weight")))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


#: Weights of the sources in order of their names, over and over.
SOURCE_WEIGHTS = (5, 2, 1)


def _learnable(labels: DataFrame, folds: int, held_out: int) -> DataFrame:
    return labels.where(~_held_out(folds, held_out))


def _held_out(folds: int, fold: int) -> F.Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the probability that its text is good; a quarter of the labels is held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, _learnable(_table(spark, folder, "labels"), 4, 2))
    scored = quality.with_quality(docs, model)
    return scored.select("doc_id", _held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the probability that its text is toxic; a fifth of the labels is held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, _learnable(_table(spark, folder, "labels"), 5, 0))
    scored = toxicity.with_toxicity(docs, model)
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Per turn of all conversations, its repaired role and its part of the training text."""
    return chat.formatted_turns(_table(spark, folder, "conversations"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector, how many others are near-equal, and its group of near-equal vectors."""
    return embedding_links.embedding_links(_table(spark, folder, "embeddings"))


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per ``conv_id`` of ``conversations``, the faults of its ``turns``, the cheapest repair and a digest of its outcome."""
    ordered = turn_repair.repaired_turns(turns).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    columns = ", ".join(f"{c} long" for c in CONVERSATION_COUNTS)
    found = turn_repair.in_arrow(ordered, _conversation_reports, f"{columns}, audit string, repaired_sha256 string")
    known = conversations.select("conv_id").distinct().join(
        found.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id")), "left"
    )
    return known.drop("_id").fillna(0, CONVERSATION_COUNTS).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})


CONVERSATION_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _conversation_reports(rows: Iterator[dict]) -> Iterator[dict]:
    """Counts and edits of each conversation in order, and a hash of its repaired turns, fed one by one."""
    for conversation, turns in groupby(rows, itemgetter("conv_id")):
        out, edits, text, between, number = dict.fromkeys(CONVERSATION_COUNTS, 0), [], hashlib.sha256(), b"", None
        for turn in turns:
            if turn["turn"] is not None:
                out["gaps"] += 0 if number in (None, turn["turn"]) else turn["turn"] - number - 1
                number = turn["turn"]
            out["illegal"] += turn["illegal"]
            out["cost"] += turn["cost"]
            if turn["fault"]:
                out[turn["fault"]] += 1
            out["blank" if turn["fault"] == "blank" else "duplicate"] += turn["copies"] - 1
            edits.append(turn["edit"])
            for part in turn["repaired"]:
                text.update(between + f"{part['role']}:{part['text']}".encode())
                between = b"\n"
        yield {"conv_id": conversation, **out, "audit": "".join(edits), "repaired_sha256": text.hexdigest()}
