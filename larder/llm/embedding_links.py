"""Near-equal embeddings, found with binary codes by iterative quantisation.

Rotations are learned on a bounded sample so that the signs of a rotated vector
make balanced bits that keep angles. They are learned around the mean, but signs
are taken of the vectors themselves: taking off a direction that all share would
widen the angles from which the number of tables follows. Bits are dealt out to tables; two vectors
meet where all bits of one table agree, and their cosine is then computed from
the original vectors in double precision. Each pair counts in the first table in
which it meets, so links need not be collected to be counted once.

A table has few enough bits that about ``CROWD`` vectors meet in a bucket, and
tables are enough for ``RECALL`` of the pairs right at the limit; closer pairs
are found more surely. Both follow from the number of vectors. Equal vectors are
one class from the start. Crowded buckets are compared block by block in many tasks.

Vectors of each length have their own rotations and tables and link among
themselves. Where a length has few vectors, all of them meet in one bucket.

Odd input: vectors that are null, zero, or hold null, infinite or NaN components
link with nothing. Missing ids count as last.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.components import connected_components
from larder.session import fresh_path, ship_package

SAMPLE = 20_000
CROWD, RECALL, BLOCK = 16, 0.98, 2000
LAST = (1 << 63) - 1


def embedding_links(vectors: DataFrame, similarity: float = 0.95) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``."""
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.coalesce(F.col("vec_id").cast("long"), F.lit(LAST)).alias("id"), F.col("embedding").cast("array<double>").alias("v"))
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = rows.withColumn("v", F.when(usable, F.col("v")))
    path = fresh_path(spark, "vectors")
    rows.where("v is not null").groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("copies")).write.parquet(path)
    classes = spark.read.parquet(path)

    plans = {}
    for size, n in classes.groupBy(F.size("v")).count().collect():
        plans[size] = _plan(classes.where(F.size("v") == size), size, n, similarity)
    coded = classes.mapInArrow(_codes(plans), "id long, copies long, v array<double>, size int, codes array<long>")

    placed = coded.select("*", F.posexplode("codes").alias("table", "code"))
    crowded = placed.groupBy("size", "table", "code").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK)
    blocks = crowded.select("size", "table", "code", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    placed = placed.join(blocks, ["size", "table", "code"], "left").fillna(1, "blocks")
    placed = placed.withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    group = [F.col("size"), F.col("table"), F.col("code"), F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]
    placed = placed.select(*group, "own", "id", "copies", "v", "codes")
    keys = ["size", "table", "code", "low", "high"]
    links = placed.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_links(similarity), "id long, links long, root long")
    path = fresh_path(spark, "links")
    links.write.parquet(path)
    links = spark.read.parquet(path)

    groups = connected_components(links.where("id != root").select("id", "root").distinct()).toDF("id", "component")
    found = classes.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(groups, "id", "left")
    found = found.select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    out = rows.join(found, "v", "left")
    component = F.nullif(F.coalesce("component", "id"), F.lit(LAST))
    out = out.select(F.nullif("id", F.lit(LAST)).alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _plan(classes: DataFrame, size: int, n: int, similarity: float) -> tuple[np.ndarray, int]:
    """(rotations, bits in a table) for the ``n`` vectors of one length."""
    if n <= CROWD * CROWD:
        return np.zeros((size, 1)), 1
    width = max(round(math.log2(n / CROWD)), 4)
    meets = (1 - math.acos(similarity) / math.pi) ** width
    tables = math.ceil(math.log(1 - RECALL) / math.log(1 - meets))
    sample = classes.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("v").toArrow()["v"].combine_chunks()
    return _rotations(sample.flatten().to_numpy().reshape(-1, size), width * tables), width


def _rotations(sample: np.ndarray, bits: int, rounds: int = 30) -> np.ndarray:
    """A matrix with ``bits`` columns by iterative quantisation, repeated from other starts for more bits."""
    size = sample.shape[1]
    sample = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    centred, random, out = sample - sample.mean(axis=0), np.random.default_rng(5), []
    for _ in range(-(-bits // size)):
        rotation = np.linalg.qr(random.normal(size=(size, size)))[0]
        for _ in range(rounds):  # the best codes for the rotation, then the best rotation for the codes
            signs = np.where(centred @ rotation > 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(centred.T @ signs)
            rotation = left @ right
        out.append(rotation)
    return np.concatenate(out, axis=1)[:, :bits]


def _unit(batch: pa.RecordBatch) -> np.ndarray:
    v = batch["v"].flatten().to_numpy().reshape(batch.num_rows, -1)
    v = v / np.abs(v).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _codes(plans: dict[int, tuple[np.ndarray, int]]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            sizes = np.diff(whole["v"].offsets.to_numpy())
            for size in np.unique(sizes):
                batch = whole.take(pa.array(np.flatnonzero(sizes == size)))
                rotations, width = plans[int(size)]
                bits = (_unit(batch) @ rotations > 0).reshape(batch.num_rows, -1, width)
                codes = bits @ (1 << np.arange(width))
                offsets = pa.array(np.arange(batch.num_rows + 1) * codes.shape[1], pa.int32())
                lists = pa.ListArray.from_arrays(offsets, pa.array(codes.ravel()))
                columns = [batch["id"], batch["copies"], batch["v"], pa.array(np.full(batch.num_rows, size, np.int32)), lists]
                yield pa.RecordBatch.from_arrays(columns, ["id", "copies", "v", "size", "codes"])

    return run


def _links(similarity: float) -> Callable:
    """Per vector and group, how many vectors it links with, and the least id it hangs together with."""

    def compare(group: pa.RecordBatch) -> pa.RecordBatch | None:
        ids, copies, own = (group[c].to_numpy() for c in ("id", "copies", "own"))
        unit, codes = _unit(group), group["codes"].flatten().to_numpy().reshape(group.num_rows, -1)
        table = group["table"][0].as_py()
        close = unit @ unit.T >= similarity
        np.fill_diagonal(close, False)
        if group["low"][0].as_py() != group["high"][0].as_py():
            close &= own[:, None] != own
        a, b = np.nonzero(close)
        first = ~(codes[a, :table] == codes[b, :table]).any(axis=1)
        a, b = a[first], b[first]
        if not len(a):
            return None
        roots = ids.copy()
        while True:
            before = roots.copy()
            np.minimum.at(roots, a, before[b])
            if (roots == before).all():
                break
        linked = np.unique(a)
        counts = np.bincount(a, copies[b], len(ids)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(x[linked]) for x in (ids, counts, roots)], ["id", "links", "root"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the last group so far; it may go on
        for batch in (b for b in batches if b.num_rows):
            table = pa.Table.from_batches([*held, batch]).combine_chunks().to_batches()[0]
            keys = np.stack([table[c].to_numpy() for c in ("size", "table", "code", "low", "high")])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), table.num_rows]
            held = [table.slice(cuts[-2])]
            yield from filter(None, (compare(table.slice(a, b - a)) for a, b in zip(cuts, cuts[1:-1]) if b - a > 1))
        yield from filter(None, (compare(g) for g in held if g.num_rows > 1))

    return run
