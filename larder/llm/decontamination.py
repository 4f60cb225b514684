"""Documents that hold passages of a benchmark.

A window is ``window`` consecutive words of a benchmark item, or the whole item
where it is shorter. Words are runs of digits, letters and non-ASCII characters,
with A-Z in lower case. The search is by winnowing: of each window only the
word sequence ("gram") of least hash is a fingerprint. Two texts that share a
window share its fingerprint, so joining fingerprints and extending each hit by
the neighbouring words finds every shared window. Items shorter than a window
are their own fingerprint.

A bit filter of fixed size, made from the benchmark, drops the documents'
fingerprints that cannot match before anything is shuffled. It only saves work:
if a benchmark is so large that the filter fills up, all fingerprints are joined.

Odd input: a null or wordless text is clean and has no words; wordless items are
ignored; repeated documents are each reported; the benchmark may be empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.bit_filter import bit_filter, may_match
from larder.llm.words import PUNCTUATION, WordTable, byte_classes, mix, sequence_hashes, slices, winnow
from larder.session import ship_package

WORD, FOLD = byte_classes(PUNCTUATION, fold_case=True)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, items, contaminated``.

    ``n_hit`` counts words inside any occurrence of a window, ``items`` holds the
    ids of the items that the windows come from.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select("item_id", "text").mapInArrow(
        _item_grams(window), "item_id long, gram long, need int, item_around binary"
    )
    short = [r.need for r in items.where(F.col("need") < window).select("need").distinct().collect()]
    keep = spark.sparkContext.broadcast(bit_filter(items, F.col("gram")))
    grams = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text").mapInArrow(
        _document_grams(window, short, keep), "row long, doc_id long, n_words long, gram long, at int, around binary"
    )
    spans = grams.join(items, "gram", "left").select(
        "row", "doc_id", "n_words", "at", "around", "item_id", "need", "item_around"
    )
    spans = spans.mapInArrow(_extend(window), "row long, doc_id long, n_words long, item_id long, start int, stop int")
    found = spans.groupBy("row", "doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.collect_set("item_id").alias("items"),
        F.collect_set(F.when(F.col("item_id").isNotNull(), F.struct("start", "stop"))).alias("spans"),
    )
    words = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["stop"] - 1)))
    return found.select(
        "doc_id", "n_words", F.size(F.array_distinct(words)).cast("long").alias("n_hit"), "items",
        (F.size("items") > 0).alias("contaminated"),
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents that share no window with the benchmark, columns unchanged.

    Each row is judged by its own text, also where ids are missing or repeated.
    """
    key = F.xxhash64("doc_id", "text")
    found = contamination(docs.select(key.alias("doc_id"), "text"), benchmark, window)
    hit = found.where("contaminated").select(F.col("doc_id").alias("_hit")).distinct()
    return docs.join(hit, key == F.col("_hit"), "left_anti")


def _of_length(hashes: np.ndarray, n: int) -> np.ndarray:
    """Gram hashes that differ between lengths; never 0."""
    return mix(sequence_hashes(hashes, n) + np.uint64(n)) | np.uint64(1)


def _chosen(words: WordTable, window: int) -> tuple[np.ndarray, np.ndarray]:
    gram = (window + 1) // 2
    grams = _of_length(words.hashes, gram)
    at = np.flatnonzero(winnow(grams, words.whole(window), window - gram + 1))
    return grams[at], at


def _around(words: WordTable, at: np.ndarray, window: int, outside: int) -> pa.Array:
    """Hashes of the words that a window over ``at`` can reach; ``outside`` stands beyond the text."""
    before = window - (window + 1) // 2
    owner = np.searchsorted(words.first, at, "right") - 1
    place = at[:, None] + np.arange(-before, window)
    inside = (place >= words.first[owner][:, None]) & (place < words.first[owner + 1][:, None])
    hashes = np.where(inside, words.hashes[np.where(inside, place, 0)] | np.uint64(2), np.uint64(outside))
    return _binary(hashes)


def _binary(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1] * 8
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())])


def _item_grams(window: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b)):
            words = WordTable(batch["text"], WORD, FOLD)
            grams, at = _chosen(words, window)
            count = words.counts()
            for n in range(1, window):
                first = words.first[:-1][count == n]
                if len(first):
                    grams, at = np.append(grams, _of_length(words.hashes, n)[first]), np.append(at, first)
            if len(at):
                owner = np.searchsorted(words.first, at, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["item_id"].cast(pa.int64()).take(pa.array(owner)),
                        pa.array(grams.view(np.int64)),
                        pa.array(np.minimum(count[owner], window).astype(np.int32)),
                        _around(words, at, window, outside=0),
                    ],
                    ["item_id", "gram", "need", "item_around"],
                )

    return run


def _document_grams(window: int, short: list[int], keep) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = keep.value
        for batch in (s for b in batches for s in slices(b)):
            words = WordTable(batch["text"], WORD, FOLD)
            found = [_chosen(words, window)]
            for n in short:
                at = np.flatnonzero(words.whole(n))
                found.append((_of_length(words.hashes, n)[at], at))
            grams, at = (np.concatenate(x) for x in zip(*found))
            may = may_match(bits, grams.view(np.int64))
            grams, at = grams[may], at[may]
            owner = np.searchsorted(words.first, at, "right") - 1
            # One row per document besides, so that those without a match are reported; its gram is
            # even and so matches nothing, and differs by row, so that no task gets all of them.
            n, rows = batch.num_rows, batch["row"].to_numpy().astype(np.uint64)
            pick = pa.array(np.append(np.arange(n), owner))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["row"].take(pick),
                    batch["doc_id"].take(pick),
                    pa.array(words.counts().astype(np.int64)).take(pick),
                    pa.array(np.append(mix(rows) & ~np.uint64(1), grams).view(np.int64)),
                    pa.array(np.append(np.full(n, -1), at - words.first[owner]).astype(np.int32)),
                    pa.concat_arrays([pa.nulls(n, pa.binary()), _around(words, at, window, outside=1)]),
                ],
                ["row", "doc_id", "n_words", "gram", "at", "around"],
            )

    return run


def _extend(window: int) -> Callable:
    """Keeps of each matched fingerprint the equal words around it, if they make up a window."""
    before = window - (window + 1) // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, matched = batch["at"].to_numpy(), batch["item_id"].is_valid().to_numpy(zero_copy_only=False)
            pairs = np.flatnonzero(matched & (at >= 0))
            doc, item = (
                np.frombuffer(b"".join(batch[c].take(pa.array(pairs)).to_pylist()), np.uint64).reshape(-1, before + window)
                for c in ("around", "item_around")
            )
            same = doc == item
            left = np.logical_and.accumulate(same[:, :before][:, ::-1], axis=1).sum(axis=1)
            right = np.logical_and.accumulate(same[:, before:], axis=1).sum(axis=1)
            good = left + right >= batch["need"].take(pa.array(pairs)).to_numpy(zero_copy_only=False)
            heads = np.flatnonzero(at < 0)
            pick, none = pa.array(np.append(heads, pairs[good])), pa.nulls(len(heads), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch["row"].take(pick),
                    batch["doc_id"].take(pick),
                    batch["n_words"].take(pick),
                    pa.concat_arrays([pa.nulls(len(heads), pa.int64()), batch["item_id"].take(pa.array(pairs[good]))]),
                    pa.concat_arrays([none, pa.array((at[pairs] - left)[good].astype(np.int32))]),
                    pa.concat_arrays([none, pa.array((at[pairs] + right)[good].astype(np.int32))]),
                ],
                ["row", "doc_id", "n_words", "item_id", "start", "stop"],
            )

    return run
