"""Stretches that a text repeats three times or more in a row, each cut to one copy.

A run is a stretch of consecutive words in which words one period apart are equal,
as long as three periods and at least ``shortest`` words, that no neighbouring word
extends. Its period is its smallest. Runs of every period are found, from a repeated
word to a repeated chapter, in steps that never grow faster than the text's length
times the number of octaves:

1. Tiles. Periods are taken octave by octave. For periods from m to 2m, each m-th word is a
   boundary and its surroundings are a tile, so tiles overlap and every run holds a
   boundary whose next m words recur one period on. Hashes of m words tell which.
2. Z-values. A tile alone tells how far the text from its boundary agrees with the text
   one period on, forwards and backwards. That gives one fragment of the run.
3. Stitching. Fragments meet by text and period; those that overlap are one run.

A text without fragments is finished where it is read. Only the others are stored in the
cluster's shared folder and joined with their runs. Equality of words is equality of hashes.

Odd input: null and empty texts have no runs. Rows are told apart by their text alone, so
missing and repeated ids do no harm, and thousands of equal texts send one set of fragments
per task. All rows stay, an empty table gives an empty table.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.llm.words import WHITE_SPACE, WordTable, byte_classes, mix, slices
from larder.session import fresh_path, ship_package

WORD, FOLD = byte_classes(WHITE_SPACE, fold_case=False)
COPIES = 3
#: Moduli and base of the hashes that compare stretches of any length.
MODULI, BASE = (2147483647, 2147483629), 1_000_003
FRAGMENTS = "array<struct<period: long, begin: long, end: long>>"


def without_runs(docs: DataFrame, shortest: int = 24) -> DataFrame:
    """All rows and columns of ``docs``; of each run in ``text`` only the first period is kept.

    Column ``runs`` is added: ``start`` (word number from 0), ``length`` and ``period`` of
    each run by start and period. A column of ``docs`` by that name gives way. Where words
    go, the others are joined by single spaces; other texts stay as they are.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.drop("runs")
    rest = F.struct(F.lit(0).alias("_"), *(F.col(c) for c in docs.columns if c != "text"))
    keyed = docs.select(
        F.xxhash64("text").alias("_a"), F.xxhash64("text", F.lit(1)).alias("_b"), F.col("text").cast("string"), rest.alias("_rest")
    )
    types = T.StructType([*keyed.schema, *T._parse_datatype_string(f"fragments {FRAGMENTS}")])
    scanned = keyed.mapInArrow(_scan(shortest), types)
    path = fresh_path(spark, "texts-with-runs")
    scanned.where(F.size("fragments") > 0).write.parquet(path)
    repeating = spark.read.schema(types).parquet(path)

    fragments = repeating.select("_a", "_b", F.inline("fragments")).distinct()
    cut = repeating.drop("fragments").join(_stitched(fragments), ["_a", "_b"])
    runs = T.StructField("runs", cut.schema["runs"].dataType)
    cut = cut.mapInArrow(_cut, T.StructType([keyed.schema["text"], keyed.schema["_rest"], runs]))
    plain = scanned.where(F.size("fragments") == 0)
    plain = plain.select("text", "_rest", F.array().cast(runs.dataType).alias("runs"))
    columns = [F.col("text") if c == "text" else F.col("_rest")[c].alias(c) for c in docs.columns]
    return plain.unionByName(cut).select(*columns, "runs")


def _stitched(fragments: DataFrame) -> DataFrame:
    """The runs of each text: fragments of one period that share a period or more are one run."""
    earlier = Window.partitionBy("_a", "_b", "period").orderBy("begin", "end")
    reach = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("begin") > reach - F.col("period"), F.lit(True))
    numbered = fragments.withColumn("apart", apart.cast("long")).withColumn("run", F.sum("apart").over(earlier))
    whole = numbered.groupBy("_a", "_b", "period", "run").agg(F.min("begin").alias("start"), F.max("end").alias("end"))
    run = F.struct("start", (F.col("end") - F.col("start")).alias("length"), "period")
    return whole.groupBy("_a", "_b").agg(F.sort_array(F.collect_list(run)).alias("runs"))


class Stretches:
    """Compares stretches of a sequence of 64-bit values in constant time each."""

    def __init__(self, x: np.ndarray):
        self.size, self.sides = len(x), []
        for modulus in map(np.uint64, MODULI):
            power, known = np.ones(len(x) + 1, np.uint64), 1
            while known < len(power):
                step = np.uint64(pow(BASE, known, int(modulus)))
                power[known : 2 * known] = power[: min(known, len(power) - known)] * step % modulus
                known *= 2
            sums = np.append(np.uint64(0), np.cumsum(x % modulus * power[:-1] % modulus))
            self.sides.append((modulus, power, sums))

    def same(self, i: np.ndarray, j: np.ndarray, n: np.ndarray | int) -> np.ndarray:
        """Whether the ``n`` values from ``i`` and from ``j`` (not before ``i``) on are equal."""
        equal = np.ones(len(i), bool)
        for modulus, power, sums in self.sides:
            equal &= (sums[i + n] - sums[i]) % modulus * power[j - i] % modulus == (sums[j + n] - sums[j]) % modulus
        return equal

    def z_values(self, i: np.ndarray, j: np.ndarray, most: int, way: int) -> np.ndarray:
        """How many values from ``i`` and from ``j`` on (``way`` 1) or just before them (-1) agree.

        Counted up to twice ``most``, a power of two, less one.
        """
        z = np.zeros(len(i), np.int64)
        while most:
            a, b = (i + z, j + z) if way > 0 else (i - z - most, j - z - most)
            inside = np.flatnonzero((a >= 0) & (b + most <= self.size))
            z[inside[self.same(a[inside], b[inside], most)]] += most
            most //= 2
        return z


@functools.lru_cache(maxsize=2)
def _prime_factor(size: int) -> np.ndarray:
    """A prime factor of each number below ``size``."""
    out = np.arange(size, dtype=np.int64)
    for n in range(2, int(size**0.5) + 1):
        if out[n] == n:
            out[n * n :: n] = n
    return out


def find_fragments(x: np.ndarray, longest: int, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(period, begin, end) of fragments that cover each run of ``x``, none longer than ``longest``."""
    m, gram, stretches, found = 1, mix(x), None, []
    while len(gram) > m and (COPIES * m <= longest or not found):
        if 2 * (COPIES * m) - 2 > shortest:  # from here on, tiles of m words are found in all runs
            first = not found
            for least in (0, m) if first else (m,):
                ahead = gram[least:]
                at = np.flatnonzero(np.repeat(gram[::m], m)[: len(ahead)] == ahead)
                boundary = at // m * m
                period = at - boundary + least
                boundary, period = boundary[period > 0], period[period > 0]
                if len(period):
                    stretches = stretches or Stretches(x)
                found.append(_tile_fragments(stretches, boundary, period, m, shortest))
        gram, m = mix(gram[:-m] * np.uint64(0x9E3779B97F4A7C15) + gram[m:]), 2 * m
    if not found:
        return (np.empty(0, np.int64),) * 3
    return tuple(np.concatenate(c) for c in zip(*found))


def _tile_fragments(stretches: Stretches | None, boundary: np.ndarray, period: np.ndarray, m: int, shortest: int):
    if not len(period):
        return (period,) * 3
    begin = boundary - stretches.z_values(boundary, boundary + period, 4 * m, -1)
    end = boundary + period + stretches.z_values(boundary, boundary + period, 4 * m, 1)
    long = end - begin >= np.maximum(COPIES * period, shortest)
    period, begin, end = period[long], begin[long], end[long]
    # A smaller period would divide this one, and so would this one over some prime factor.
    left, smallest = period.copy(), np.ones(len(period), bool)
    while (live := np.flatnonzero(smallest & (left > 1))).size:
        prime = _prime_factor(2 * m)[left[live]]
        shorter = period[live] // prime
        smallest[live] = ~stretches.same(begin[live], begin[live] + shorter, end[live] - begin[live] - shorter)
        left[live] //= prime
    return period[smallest], begin[smallest], end[smallest]


def _scan(shortest: int) -> Callable:
    """Adds each text's fragments to its row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b)):
            words = WordTable(batch["text"], WORD, FOLD)
            # One value of its own after each text keeps runs from crossing texts.
            x = mix(np.arange(len(words.hashes) + batch.num_rows, dtype=np.uint64) + np.uint64(1))
            owner = words.owners()
            x[np.arange(len(owner)) + owner] = words.hashes
            first = words.first[:-1] + np.arange(batch.num_rows)
            period, begin, end = find_fragments(x, int(words.counts().max(initial=0)), shortest)
            home = np.searchsorted(first, begin, "right") - 1
            order = np.argsort(home, kind="stable")
            home, offset = home[order], first[home[order]]
            values = [period[order], begin[order] - offset, end[order] - offset]
            rows = pa.StructArray.from_arrays([pa.array(v) for v in values], ["period", "begin", "end"])
            ends = np.searchsorted(home, np.arange(batch.num_rows + 1)).astype(np.int32)
            fragments = pa.ListArray.from_arrays(pa.array(ends), rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, fragments], [*batch.schema.names, "fragments"])

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leaves the first period of each run."""
    for batch in (s for b in batches for s in slices(b)):
        words = WordTable(batch["text"], WORD, FOLD)
        runs = batch["runs"]
        start, length, period = (c.to_numpy() for c in runs.flatten().flatten())
        first = np.repeat(words.first[:-1], runs.value_lengths().to_numpy())
        edges = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(edges, first + start + period, 1)
        np.add.at(edges, first + start + length, -1)
        kept = np.cumsum(edges)[:-1] == 0
        texts = [words.joined(i, kept) for i in range(batch.num_rows)]
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), batch["_rest"], runs], ["text", "_rest", "runs"])
