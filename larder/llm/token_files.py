"""Token ids on disk, in Simple-8b words.

A dataset is a Parquet folder whose files follow each other in ascending
``doc_id`` (documents without an id first, ties by text). Each row is one document:

* ``shard``, ``shard_start``: the document's file, and the ids before it there;
* ``doc_id``, ``n_tokens``;
* ``words``: 64-bit little-endian words. The top four bits select how many ids of
  how many bits fill the other 60 bits, the first id lowest (``COUNTS``, 60 //
  count bits each). Selector 15 is an escape: its bits go on top of the id before,
  for values of over 60 bits;
* ``blocks``: where in ``words`` each block of ``BLOCK`` ids begins, so that blocks
  can be decoded side by side, or one alone.

Spark's committed Parquet writes keep the dataset whole when tasks are retried.

Odd input: null and empty texts are the end id alone; repeated rows are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.tokens import id_encoder
from larder.llm.words import slices
from larder.session import ship_package

COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
ESCAPE = 15
BLOCK = 128
#: Words a worker remembers with their ids, about 110 MB.
REMEMBERED = 600_000
ROW = "shard int, shard_start long, doc_id long, n_tokens long, blocks array<int>, words binary"


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int) -> None:
    """Encodes ``text`` without added special tokens, appends ``end_id`` and writes the dataset."""
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_encode(definition, end_id), ROW).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids``: ``start`` counts the ids of all documents before.

    ``ids`` are little-endian unsigned 64-bit integers, or 32-bit ones where all
    ids of a document fit.
    """
    ship_package(spark)
    rows = spark.read.parquet(path)
    shards = rows.groupBy("shard").agg(F.sum("n_tokens").alias("n"))  # one row per file
    before = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    decoded = rows.mapInArrow(_decode, "shard int, shard_start long, doc_id long, n_tokens long, ids binary")
    # Broadcast, since a dataset has far fewer files than the listing of a folder can hold; no ids are shuffled.
    return decoded.join(F.broadcast(before), "shard").select(
        "doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "ids"
    )


def pack(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of consecutive blocks of ``sizes`` ids, and the number of words of each."""
    if not len(sizes):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    # A row per block, filled up with zeros so that a last word may reach beyond the end.
    inside = np.arange(BLOCK + COUNTS[0]) < sizes[:, None]
    table = np.zeros(inside.shape, np.uint64)
    table[inside] = ids
    # As a float, a value's exponent is its width; from 2**53 on it may count a bit too many, which does no harm.
    bits = np.zeros(table.shape, np.uint8)
    bits[inside] = np.frexp(ids.astype(np.float64))[1]
    escaped = bits > 60
    selector = np.full(table.shape, len(COUNTS) - 1, np.uint8)
    widest = {1: bits}
    for n in range(2, COUNTS[0] + 1):
        if n in COUNTS or n & (n - 1) == 0:
            half = 1 << (n - 1).bit_length() - 1
            w = widest[half].copy()
            np.maximum(w[:, : half - n], widest[half][:, n - half :], out=w[:, : half - n])
            widest[n] = w
    for s in range(len(COUNTS) - 2, -1, -1):  # the larger counts come last and win
        selector[widest[COUNTS[s]] <= 60 // COUNTS[s]] = s
    # Step through all blocks at once, a word at a time.
    live, at = np.arange(len(sizes)), np.zeros(len(sizes), np.int64)
    blocks, places = [], []
    while len(live):
        blocks.append(live), places.append(at)
        at = at + COUNTS[selector[live, at]]
        more = at < sizes[live]
        live, at = live[more], at[more]
    block, place = np.concatenate(blocks), np.concatenate(places)
    order = np.lexsort((place, block))
    block, place = block[order], place[order]
    chosen = selector[block, place]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen):
        rows = np.flatnonzero(chosen == s)
        for i in range(COUNTS[s]):
            value = table[block[rows], place[rows] + i] & np.uint64((1 << 60) - 1)
            words[rows] |= value << np.uint64(i * (60 // COUNTS[s]))
    extra = np.flatnonzero(escaped[block, place])
    high = table[block[extra], place[extra]] >> np.uint64(60) | np.uint64(ESCAPE << 60)
    counts = np.bincount(block, minlength=len(sizes)) + np.bincount(block[extra], minlength=len(sizes))
    return np.insert(words, extra + 1, high), counts


def unpack(words: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ids of blocks of ``counts`` words and ``sizes`` ids."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    held = np.append(COUNTS, [0, 0])[selector]
    block = np.repeat(np.arange(len(counts)), counts)
    ends = np.cumsum(held)
    place = ends - held - np.append(0, ends)[np.cumsum(counts) - counts][block]
    begin = np.cumsum(sizes) - sizes
    ids = np.zeros(int(sizes.sum()), np.uint64)
    for s in np.unique(selector[selector != ESCAPE]):
        rows, width = np.flatnonzero(selector == s), 60 // int(COUNTS[s])
        for i in range(COUNTS[s]):
            rows = rows[place[rows] + i < sizes[block[rows]]]
            ids[begin[block[rows]] + place[rows] + i] = words[rows] >> np.uint64(i * width) & np.uint64((1 << width) - 1)
    rows = np.flatnonzero(selector == ESCAPE)
    ids[begin[block[rows]] + place[rows] - 1] |= words[rows] << np.uint64(60)
    return ids


def _blocks(n_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(blocks of each document, ids of each block)."""
    blocks = -(-n_ids // BLOCK)
    sizes = np.full(int(blocks.sum()), BLOCK)
    last = np.cumsum(blocks)[n_ids > 0] - 1
    sizes[last] = (n_ids[n_ids > 0] - 1) % BLOCK + 1
    return blocks, sizes


def _encode(definition, end_id: int) -> Callable:
    end = int(end_id).to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, start = id_encoder(definition.value, REMEMBERED), TaskContext.get().partitionId(), 0
        for batch in (s for b in batches for s in slices(b)):
            ids = [encode(t.as_py()) + end for t in batch["text"]]
            n = np.array([len(x) // 4 for x in ids])
            blocks, sizes = _blocks(n)
            words, counts = pack(np.frombuffer(b"".join(ids), "<u4"), sizes)
            at, ends = np.append(0, np.cumsum(counts)), np.append(0, np.cumsum(blocks))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(n), shard, np.int32)),
                    pa.array(start + np.cumsum(n) - n),
                    batch["doc_id"],
                    pa.array(n),
                    pa.array([(at[a:b] - at[a]).astype(np.int32) for a, b in zip(ends, ends[1:])], pa.list_(pa.int32())),
                    pa.array([words[at[a] : at[b]].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
                ],
                ["shard", "shard_start", "doc_id", "n_tokens", "blocks", "words"],
            )
            start += int(n.sum())

    return run


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (b.slice(i, 500) for b in batches for i in range(0, b.num_rows, 500)):
        packed = batch["words"].to_pylist()
        n = batch["n_tokens"].to_numpy()
        blocks, sizes = _blocks(n)
        total = np.array([len(w) // 8 for w in packed])
        starts = batch["blocks"].flatten().to_numpy() + np.repeat(np.cumsum(total) - total, blocks)
        ids = unpack(np.frombuffer(b"".join(packed), "<u8"), np.diff(np.append(starts, total.sum())), sizes)
        ends = np.append(0, np.cumsum(n))
        own = [ids[a:b] for a, b in zip(ends, ends[1:])]
        own = [x.astype("<u4" if not len(x) or x.max() < 1 << 32 else "<u8").tobytes() for x in own]
        yield pa.RecordBatch.from_arrays(
            [*(batch[c] for c in ("shard", "shard_start", "doc_id", "n_tokens")), pa.array(own, pa.binary())],
            ["shard", "shard_start", "doc_id", "n_tokens", "ids"],
        )
