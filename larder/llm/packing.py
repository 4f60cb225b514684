"""Training sequences of at most ``capacity`` tokens, packed best-fit.

Documents of one length are alike to a packer, so the plan is made on the
histogram of lengths alone: best-fit, longest first, over counts. It has a few
thousand rows however many documents there are. Documents then take the planned
slots of their length by their rank among documents of that length.

Odd input: null and empty texts are the end id alone; repeated rows are packed
each; extra columns do not take part.
"""

from __future__ import annotations

import bisect
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.tokens import id_encoder
from larder.llm.words import slices
from larder.session import fresh_path, ship_package


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """``doc_id, piece, start, length, ids``: each document's ids and an end id, cut to fit.

    Only documents longer than ``capacity`` are cut; then all pieces but perhaps
    the first are full. ``ids`` are little-endian unsigned 32-bit integers.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = int(end_id).to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = id_encoder(definition.value)
        for batch in (s for b in batches for s in slices(b)):
            doc, piece, start, length, ids = [], [], [], [], []
            for i, text in enumerate(batch["text"]):
                own = encode(text.as_py()) + end
                cuts = [0, *range(len(own) // 4 % capacity or capacity, len(own) // 4, capacity), len(own) // 4]
                for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    doc.append(i), piece.append(n), start.append(a), length.append(b - a), ids.append(own[4 * a : 4 * b])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(doc, pa.int64())),
                    pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary()),
                ],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids binary")


def place(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; sequences have no gaps.

    ``pieces`` needs a column ``length`` of 1 to ``capacity``.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    numbered = pieces.withColumn("_part", F.spark_partition_id()).withColumn("_nth", F.lit(0).cast("long"))
    path = fresh_path(spark, "pieces")
    numbered.mapInArrow(_count_off(capacity), numbered.schema).write.parquet(path)  # fixes parts and places in them
    stored = spark.read.parquet(path)
    counts = stored.groupBy("_part", "length").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("_part")) - F.col("n")
    bases = counts.select("_part", "length", before.alias("_base"))
    lengths = {r.length: r.n for r in stored.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = spark.createDataFrame(
        plan(lengths, capacity),
        "length long, _rank_from long, _rank_to long, _sequence_from long, _each long, _offset_from long",
    )
    ranked = stored.join(bases, ["_part", "length"]).withColumn("_rank", F.col("_base") + F.col("_nth"))
    # The plan's size depends on the capacity, not on the documents.
    placed = ranked.join(F.broadcast(slots), "length").where("_rank >= _rank_from and _rank < _rank_to")
    into = F.col("_rank") - F.col("_rank_from")
    return placed.select(
        *pieces.columns,
        (F.col("_sequence_from") + F.floor(into / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset_from") + into % F.col("_each") * F.col("length")).alias("offset"),
    )


def plan(lengths: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Slots for ``{length: count}``, as few sequences as best-fit decreasing finds.

    Each row is ``(length, rank_from, rank_to, sequence_from, each, offset_from)``:
    documents of these ranks go to sequences from ``sequence_from`` on, ``each`` to
    a sequence, one after the other from ``offset_from`` on.
    """
    rows, sequences = [], 0
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> runs (first sequence, how many)
    free: list[int] = []

    def leave(left: int, first: int, n: int) -> None:
        if left and n:
            if not room[left]:
                bisect.insort(free, left)
            room[left].append((first, n))

    for length in sorted(lengths, reverse=True):
        rank, todo = 0, lengths[length]
        while todo:
            at = bisect.bisect_left(free, length)
            if at < len(free):  # the tightest sequences that have room
                left = free[at]
                first, n = room[left].pop()
                if not room[left]:
                    free.pop(at)
            else:
                left, first, n = capacity, sequences, -(-todo // (capacity // length))
                sequences += n
            each = min(left // length, todo)
            used = min(n, todo // each)
            rows.append((length, rank, rank + used * each, first, each, capacity - left))
            leave(left - each * length, first, used)
            leave(left, first + used, n - used)
            rank, todo = rank + used * each, todo - used * each
    return rows


def _count_off(capacity: int) -> Callable:
    """Numbers the pieces of each length within a partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            length = batch["length"].to_numpy()
            order = np.argsort(length, kind="stable")
            ordered = length[order]
            nth = np.empty(len(length), np.int64)
            nth[order] = seen[ordered] + np.arange(len(length)) - np.searchsorted(ordered, ordered)
            seen += np.bincount(length, minlength=capacity + 1)
            yield batch.set_column(batch.schema.get_field_index("_nth"), "_nth", pa.array(nth))

    return run
