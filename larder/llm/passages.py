"""Passages repeated between or within documents, of which all but the first copy go.

Words are runs of bytes other than white space, unchanged. A suffix of the
corpus is the text from some word to its document's end; texts that repeat at
least ``length`` words are leaves under one inner node, that deep or deeper, of
the suffix tree. The tree is never whole in one place:

1. Short prefixes. Of each window of ``length`` words, the half-length word
   sequence of least hash is sent out once per document. One that occurs once
   in the corpus heads a branch with a single leaf, so the windows around it
   cannot repeat and drop out, which is most of them.
2. Long prefixes. The remaining suffixes are told apart by their first ``length``
   words. They are dealt out by their short prefix, which neighbours share, so that
   neighbours travel as one row. Those below a very common short prefix are dealt
   out one by one by all their ``length`` words, which splits it over many tasks.
   Sorted, the suffixes of a node follow each other with the earliest first; all
   others are repeats. A task sends only its first suffix of a node and settles the
   others itself, so a passage that stands in every document stays small.
3. Neighbouring repeats join to maximal repeated passages, which go back to
   their documents.

Equality of word sequences is equality of 64-bit hashes.

Odd input: null and empty texts have no words. Documents without an id count as
last. Documents that share an id are ordered by text; identical rows with one id
are one document, and each gets that document's result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.llm.words import WHITE_SPACE, WordTable, byte_classes, mix, sequence_hashes, slices, sliding, winnow
from larder.session import ship_package

WORD, FOLD = byte_classes(WHITE_SPACE, fold_case=False)
LAST = (1 << 63) - 1
#: A short prefix that occurs more often is split over tasks.
BUSY = 256


def without_repeats(docs: DataFrame, length: int = 20) -> DataFrame:
    """All rows and columns of ``docs`` with repeated passages cut from ``text``.

    Columns ``n_words`` and ``n_removed`` are added. Where something is cut, the
    kept words are joined by single spaces; other texts stay as they are. A
    column of ``docs`` by one of these names gives way.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("n_words", "n_removed")
    rest = F.struct(*(F.col(c) for c in docs.columns if c != "text"))
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("_key"), "text", rest.alias("_rest"))
    # Every step below reads this one exchange, so the texts are shuffled once.
    order = Window.partitionBy("_key").orderBy(F.col("text"))
    twin = F.coalesce(F.lag("text").over(order) == F.col("text"), F.lit(False))
    keyed = keyed.repartition("_key").select("*", F.dense_rank().over(order).alias("_copy"), twin.alias("_twin"))
    single = keyed.where(~F.col("_twin"))

    repeats = repeated_suffixes(single, length)
    cuts = repeats.groupBy("_key").agg(F.collect_list(F.struct("_copy", "start", "repeats")).alias("cuts"))

    types = T.StructType([keyed.schema["text"], keyed.schema["_rest"]]).add("n_words", "long").add("n_removed", "long")
    cut = keyed.join(cuts, "_key", "left").mapInArrow(_cut(length), types)
    return cut.select(
        *(F.col("text") if c == "text" else F.col("_rest")[c].alias(c) for c in docs.columns), "n_words", "n_removed"
    )


def repeated_suffixes(texts: DataFrame, length: int) -> DataFrame:
    """``_key, _copy, start, repeats``: from word ``start`` on, so many suffixes whose first ``length`` words stand earlier."""
    prefixes = texts.mapInArrow(_short_prefixes(length), "prefix long, _key long, n int")
    common = prefixes.groupBy("prefix").agg(F.sum("n").alias("n")).where("n > 1")
    busy = F.collect_set(F.when(F.col("n") > BUSY, F.col("prefix")))
    branches = prefixes.drop("n").join(common, "prefix").groupBy("_key").agg(F.collect_set("prefix").alias("prefixes"), busy.alias("busy"))

    suffixes = texts.join(branches, "_key").mapInArrow(
        _suffixes(length), "branch long, _key long, _copy int, start int, repeats int, nodes binary"
    )
    suffixes = suffixes.repartition("branch").sortWithinPartitions("branch", "_key", "_copy", "start")
    return suffixes.mapInArrow(_later_leaves, "_key long, _copy int, start int, repeats int")


def _short_prefixes(length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b)):
            words = WordTable(batch["text"], WORD, FOLD)
            short = sequence_hashes(words.hashes, length // 2)
            chosen = winnow(short, words.whole(length), length - length // 2 + 1)
            owner = words.owners()[chosen]
            order = np.lexsort((short[chosen], owner))
            short, owner = short[chosen][order], owner[order]
            new = np.ones(len(short), bool)
            new[1:] = (short[1:] != short[:-1]) | (owner[1:] != owner[:-1])
            at = np.flatnonzero(new)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(short[at].view(np.int64)),
                    batch["_key"].take(pa.array(owner[at])),
                    pa.array(np.diff(np.append(at, len(short))).astype(np.int32)),
                ],
                ["prefix", "_key", "n"],
            )

    return run


def _suffixes(length: int) -> Callable:
    """Suffixes below common short prefixes: the slice's first of each node, and runs of later ones.

    A row with ``repeats`` 0 holds the nodes of neighbouring first suffixes, to be
    compared with other tasks' ones. Otherwise so many suffixes from ``start`` on are
    known to be repeats, and ``branch`` only spreads such rows over the tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b)):
            words = WordTable(batch["text"], WORD, FOLD)
            owner = words.owners()
            # Equal windows hold the same least prefix. It occurs once only where the window does.
            branch = sliding(sequence_hashes(words.hashes, length // 2), length - length // 2 + 1, np.minimum)
            start = np.flatnonzero(words.whole(length))
            start = start[_listed(branch[start], owner[start], batch["prefixes"])]
            branch, owner = branch[start], owner[start]
            node = sequence_hashes(words.hashes, length)[start]
            key, copy = batch["_key"].to_numpy()[owner], batch["_copy"].to_numpy()[owner]
            order = np.lexsort((start, copy, key, node))
            later = np.zeros(len(start), bool)
            later[order[1:]] = node[order[1:]] == node[order[:-1]]
            alone = _listed(branch, owner, batch["busy"]) & ~later
            branch = np.where(alone, node, branch)
            # Neighbours in a document go as one row.
            new = np.ones(len(start), bool)
            new[1:] = (np.diff(start) != 1) | (np.diff(owner) != 0) | (later[1:] != later[:-1]) | alone[1:]
            new[1:] |= ~later[1:] & (branch[1:] != branch[:-1])
            at = np.flatnonzero(new)
            size = np.diff(np.append(at, len(start)))
            known = later[at]
            ends = np.append(0, np.cumsum(np.where(known, 0, size))).astype(np.int32)
            nodes = pa.Array.from_buffers(
                pa.binary(), len(at), [None, pa.py_buffer(ends * np.int32(8)), pa.py_buffer(node[~later])]
            )
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.where(known, mix(key[at].astype(np.uint64)), branch[at]).view(np.int64)),
                    pa.array(key[at]),
                    pa.array(copy[at].astype(np.int32)),
                    pa.array((start - words.first[owner])[at].astype(np.int32)),
                    pa.array(np.where(known, size, 0).astype(np.int32)),
                    nodes,
                ],
                ["branch", "_key", "_copy", "start", "repeats", "nodes"],
            )

    return run


def _listed(prefix: np.ndarray, owner: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each prefix is in its document's list."""
    known = lists.flatten().to_numpy().view(np.uint64)
    home = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    # Compared together with the document's number.
    salt = np.arange(len(lists), dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return np.isin(prefix ^ salt[owner], known ^ salt[home])


def _later_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of suffixes sorted by branch and place, runs of all but each node's first, and the known repeats."""
    last, seen = None, np.empty(0, np.uint64)
    for batch in batches:
        known = batch["repeats"].to_numpy() > 0
        rows = np.flatnonzero(~known)
        runs = [np.flatnonzero(known)]
        offset, repeats = [np.zeros(len(runs[0]), np.int32)], [batch["repeats"].to_numpy()[known]]
        if len(rows):
            branch = batch["branch"].to_numpy()[rows]
            packed = batch["nodes"].take(pa.array(rows)).to_pylist()
            node, size = np.frombuffer(b"".join(packed), np.uint64), np.array([len(n) // 8 for n in packed])
            row = np.repeat(np.arange(len(rows)), size)
            # All suffixes of a node are in one branch, which may have begun in an earlier batch.
            seen = seen if branch[0] == last else seen[:0]
            later = np.ones(len(seen) + len(node), bool)
            later[np.unique(np.concatenate([seen, node]), return_index=True)[1]] = False
            later = later[len(seen) :]
            begin = np.flatnonzero(later & ~np.append(False, later[:-1] & (row[1:] == row[:-1])))
            end = np.flatnonzero(later & ~np.append(later[1:] & (row[1:] == row[:-1]), False))
            runs.append(rows[row[begin]])
            offset.append((begin - (np.cumsum(size) - size)[row[begin]]).astype(np.int32))
            repeats.append((end - begin + 1).astype(np.int32))
            own = node[branch[row] == branch[-1]]
            seen, last = np.unique(np.concatenate([seen, own]) if branch[-1] == last else own), branch[-1]
        at = np.concatenate(runs)
        yield pa.RecordBatch.from_arrays(
            [
                *(batch[c].take(pa.array(at)) for c in ("_key", "_copy")),
                pa.array(batch["start"].to_numpy()[at] + np.concatenate(offset)),
                pa.array(np.concatenate(repeats)),
            ],
            ["_key", "_copy", "start", "repeats"],
        )


def _cut(length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b)):
            words = WordTable(batch["text"], WORD, FOLD)
            lists = batch["cuts"]
            cuts, home = lists.flatten(), np.repeat(np.arange(len(lists)), np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(int))
            copy, start, repeats = (c.to_numpy(zero_copy_only=False) for c in cuts.flatten())
            own = copy == batch["_copy"].to_numpy()[home]
            begin = words.first[home[own]] + start[own]
            edges = np.zeros(len(words.starts) + 1, int)
            np.add.at(edges, begin, 1)
            np.add.at(edges, begin + repeats[own] + length - 1, -1)
            gone = np.cumsum(edges)[:-1] > 0
            removed = np.diff(np.append(0, np.cumsum(gone))[words.first])
            texts = batch["text"].to_pylist()
            for i in np.flatnonzero(removed):
                a, b = words.first[i], words.first[i + 1]
                kept = np.flatnonzero(~gone[a:b]) + a
                texts[i] = b" ".join(words.data[s:e].tobytes() for s, e in zip(words.starts[kept], words.ends[kept])).decode("utf-8", "replace")
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()), batch["_rest"], pa.array(words.counts()), pa.array(removed)],
                ["text", "_rest", "n_words", "n_removed"],
            )

    return run
