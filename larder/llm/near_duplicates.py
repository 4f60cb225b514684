"""Near copies among documents, found with an LSH forest over MinHash signatures.

A document's set holds its distinct word sequences ("shingles") of ``shingle``
words; words are runs of non-white-space with A-Z in lower case. Two documents
are linked if their sets overlap by ``similarity`` (Jaccard) or more, and groups
are connected components of links.

* Documents with equal sets are one class from the start, so thousands of exact
  copies cost as much as one document.
* A signature has ``ORDERS * DEPTH`` minimum hashes. Each order sorts all classes
  by its ``DEPTH`` of them. Documents that share a long prefix stand close
  together, however crowded their region is: depth adapts to the region.
* In every order each document proposes, among the ``REACH`` documents after it
  that share at least ``LEAST`` values, the most similar one. Links are confirmed
  on the full sets and make the first groups.
* Documents are then compared with all of those ``REACH`` that are in other groups,
  so that no link hides behind a closer-looking pair that was refused. Parity bits of
  the sets first rule out most pairs that overlap too little. The sets of the others
  stand in the sorted orders themselves and are compared in place, so that rows grow
  with the number of documents, not of pairs.
* Where more than ``REACH`` documents share a prefix, as filled-in forms do, or a
  partition ends, a partner may stand out of reach in every order. Such documents
  also meet all others of the crowd with which they share one of their rarest
  shingles, however many these are. Two sets that overlap by ``similarity`` share one.

With 16 orders, a pair at similarity 0.8 shares no prefix of two values in any
of them with a chance of 1e-7.

Odd input: documents without words have an empty set and no links. Missing ids
count as last; a group of such documents alone has a null component. Rows that
share an id share a component; if their texts differ, links are checked on the
first of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.bit_filter import bit_filter, may_match
from larder.llm.words import WHITE_SPACE, WordTable, byte_classes, mix, sequence_hashes, slices
from larder.operators.components import connected_components
from larder.session import fresh_path, ship_package

WORD, FOLD = byte_classes(WHITE_SPACE, fold_case=True)
ORDERS, DEPTH, LEAST, REACH = 16, 8, 2, 64
#: Sketches hold one bit of each minimum; of 128 bits, so many agree for all but
#: one in 100,000 pairs at similarity 0.8. More dissimilar pairs need no check.
AGREE = 100
LAST = (1 << 63) - 1
#: Documents that have others out of reach in so many orders are searched again. A pair at
#: similarity 0.8 meets in fewer orders with a chance of 1 in 400,000.
CROWDED = 2
#: Counters for how often shingles occur in a crowd, a few megabytes.
BUCKETS, STRETCHES = 1 << 18, 1 << 8
#: So many documents that share a shingle are compared by one task at a time, with as many others.
PART = 4096
#: Bits that bound how many members two sets do not share.
PARITIES = 1024
PAIRS = "a long, b long, crowded boolean"


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the least id among the documents reachable by links.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("id"), "text")
    signed = _stored(docs.mapInArrow(_signatures(shingle), "id long, n_shingles long, set long, signature binary, sketch binary"), "signatures")
    classes = signed.where("n_shingles > 0").groupBy("set", "n_shingles")
    classes = classes.agg(F.min("id").alias("id"), F.first("signature").alias("signature"), F.first("sketch").alias("sketch"))
    classes = _stored(classes, "classes")

    # Only documents with some similar neighbour take part from here on, with their texts.
    proposals = _stored(_proposals(classes.withColumn("group", F.col("id"))), "proposals")
    pairs = proposals.where("not crowded")
    crowded = proposals.where("crowded").groupBy(F.col("a").alias("id")).count().where(F.col("count") >= CROWDED).select("id")
    ends = pairs.select("a").union(pairs.select("b")).union(crowded).distinct().toDF("id")
    texts = _stored(_likely(docs, ends).join(ends, "id").groupBy("id").agg(F.min("text").alias("text")), "texts")
    close = classes.join(texts.mapInArrow(_parities(shingle), "id long, size long, parities binary"), "id")
    close = _stored(close.withColumn("sketch", F.concat("sketch", "parities")), "close")

    links = _stored(_confirmed(pairs.where("a != b"), texts, shingle, similarity), "links")
    groups = connected_components(links)
    grouped = close.join(groups, F.col("id") == F.col("node"), "left").withColumn("group", F.coalesce("component", "id"))
    grouped = _stored(grouped.select("id", "group", "size", "signature", "sketch"), "grouped")
    near = partial(_neighbours, round(similarity * 100))
    reached = _stored(_in_orders(grouped, "size").mapInArrow(near, PAIRS).select("a", "b").distinct(), "reached")
    crossing = _crossing_links(grouped, reached, texts, shingle, similarity)
    hidden = _sharing_rare_shingles(grouped.join(crowded, "id", "left_semi"), texts, shingle, similarity)
    hidden = _stored(hidden.join(reached, ["a", "b"], "left_anti"), "hidden")
    new = _stored(crossing.union(_confirmed(hidden, texts, shingle, similarity)), "links")
    if not new.isEmpty():
        groups = connected_components(links.union(new))

    named = classes.select("set", "n_shingles", F.col("id").alias("class_id"))
    named = named.join(groups, F.col("class_id") == F.col("node"), "left").withColumn("class_id", F.coalesce("component", "class_id"))
    found = signed.select("id", "n_shingles", "set").join(
        named.select("set", "n_shingles", "class_id"), ["set", "n_shingles"], "left"
    )
    component = F.nullif(F.coalesce("class_id", "id"), F.lit(LAST))
    return found.select(F.nullif("id", F.lit(LAST)).alias("doc_id"), "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def one_of_each_group(docs: DataFrame, shingle: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document left of each group of near copies, columns unchanged.

    The one with the least id stays; missing ids count as last. Rows are told apart by
    id and text, so different texts under one id are different documents. Of rows
    that agree in both, one stays. Texts without words all stay.
    """
    key = F.xxhash64("doc_id", "text")
    groups = near_duplicate_groups(docs.select(key.alias("doc_id"), "text"), shingle, similarity).where("n_shingles > 0")
    groups = _stored(groups.select(F.col("doc_id").alias("_key"), F.col("component_id").alias("_group")).distinct(), "groups")
    members = docs.select(key.alias("_key"), "doc_id").join(groups, "_key")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_key"))["_key"]
    gone = groups.join(members.groupBy("_group").agg(first.alias("_key")), "_key", "left_anti").select("_key")
    left = docs.withColumn("_key", key).join(gone, "_key", "left_anti")
    left = left.withColumn("_copy", F.row_number().over(Window.partitionBy("_key").orderBy("_key")))
    wordless = ~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    return left.where((F.col("_copy") == 1) | wordless).select(*docs.columns)


def _likely(docs: DataFrame, ends: DataFrame) -> DataFrame:
    """``docs`` without most of those that are not among ``ends``, so that few texts are shuffled."""
    key = F.xxhash64("id")
    bits = docs.sparkSession.sparkContext.broadcast(bit_filter(ends, key))

    @F.pandas_udf("boolean")
    def likely(keys: pd.Series) -> pd.Series:
        return pd.Series(may_match(bits.value, keys.to_numpy()))

    return docs.where(likely(key))


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder, so that it is computed once and outlives executors."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _sets(words: WordTable, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, hash) of the distinct shingles of each document, in order."""
    owner, count = words.owners(), words.counts()
    full = words.whole(shingle)
    hashes, owners = [sequence_hashes(words.hashes, shingle)[full]], [owner[full]]
    for n in range(1, shingle):  # shorter documents are one shingle
        short = np.flatnonzero(count == n)
        hashes.append(sequence_hashes(words.hashes, n)[words.first[short]] + np.uint64(n))
        owners.append(short)
    hashes, owners = np.concatenate(hashes), np.concatenate(owners)
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return owners[new], hashes[new]


def _signatures(shingle: int) -> Callable:
    random = np.random.default_rng(7)
    flips, factors = random.integers(0, 1 << 32, (2, ORDERS * DEPTH), np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b)):
            owner, hashes = _sets(WordTable(batch["text"], WORD, FOLD), shingle)
            size = np.bincount(owner, minlength=batch.num_rows)
            filled = np.flatnonzero(size)
            start = (np.cumsum(size) - size)[filled]
            whole, least = np.zeros(batch.num_rows, np.uint64), np.zeros((batch.num_rows, ORDERS * DEPTH), ">u2")
            if len(filled):
                whole[filled] = np.add.reduceat(mix(hashes), start)
                short = (hashes >> np.uint64(32)).astype(np.uint32)
                for i in range(ORDERS * DEPTH):  # the low bits of a minimum are as good as random
                    least[filled, i] = np.minimum.reduceat((short ^ flips[i]) * (factors[i] | np.uint32(1)), start) & 0xFFFF
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"],
                    pa.array(size),
                    pa.array(whole.view(np.int64)),
                    pa.array([r.tobytes() for r in least], pa.binary()),
                    pa.array([r.tobytes() for r in np.packbits((least & 1).astype(np.uint8), axis=1)], pa.binary()),
                ],
                ["id", "n_shingles", "set", "signature", "sketch"],
            )

    return run


def _proposals(classes: DataFrame) -> DataFrame:
    """Distinct pairs ``a < b`` to check.

    ``a = b`` only says that a document has some similar neighbour. Where ``crowded``,
    ``a`` may have one out of reach in the order ``b``.
    """
    return _in_orders(classes).mapInArrow(partial(_neighbours, None), PAIRS).distinct()


def _crossing_links(grouped: DataFrame, reached: DataFrame, texts: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """Links among the pairs ``reached``, from comparing sets where they stand in the orders."""
    crossing = reached.select(F.explode(F.array("a", "b")).alias("id")).distinct()

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b)):
            owner, hashes = _sets(WordTable(batch["text"], WORD, FOLD), shingle)
            ends = np.append(0, np.cumsum(np.bincount(owner, minlength=batch.num_rows)))
            own = pa.array([hashes[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["id"], own], ["id", "shingles"])

    rows = grouped.join(crossing, "id").join(texts.mapInArrow(sets, "id long, shingles binary"), "id")
    rows = _in_orders(_stored(rows, "crossing"), "size", "shingles")
    return rows.mapInArrow(partial(_neighbours, round(similarity * 100)), PAIRS).select("a", "b").distinct()


def _sharing_rare_shingles(crowd: DataFrame, texts: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """All similar-looking pairs of different groups in the crowd that share one of their rarest shingles.

    Shingles are ranked by how often their bucket occurs in the crowd, then by hash. Any
    common ranking is right; a rare start of it keeps the documents per shingle few.
    Those chosen are then counted one by one, and only documents of groups that share one meet.
    Documents that share a shingle with many others are dealt out in parts, and
    each part meets each other part in a place of its own.
    """
    spark = crowd.sparkSession
    texts = texts.join(crowd.select("id"), "id", "left_semi")

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(BUCKETS, np.int64)
        for batch in (s for b in batches for s in slices(b)):
            hashes = _sets(WordTable(batch["text"], WORD, FOLD), shingle)[1]
            n += np.bincount(hashes % np.uint64(BUCKETS), minlength=BUCKETS)
        yield _counts(dict(enumerate(n.reshape(STRETCHES, -1))) if n.any() else {})

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = {}
        for batch in batches:
            for stretch, more in zip(batch["stretch"].to_pylist(), batch["n"].to_pylist()):
                n[stretch] = n.get(stretch, 0) + np.frombuffer(more, np.int64)
        yield _counts(n)

    kinds = "stretch long, n binary"
    counted = texts.mapInArrow(buckets, kinds).repartition("stretch").mapInArrow(summed, kinds).toArrow()
    often = np.zeros((STRETCHES, BUCKETS // STRETCHES), np.int64)  # of one size, however large the crowd
    for stretch, n in zip(counted["stretch"].to_pylist(), counted["n"].to_pylist()):
        often[stretch] = np.frombuffer(n, np.int64)
    often = spark.sparkContext.broadcast(often.ravel())

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b)):
            owner, hashes = _sets(WordTable(batch["text"], WORD, FOLD), shingle)
            order = np.lexsort((hashes, often.value[hashes % np.uint64(BUCKETS)], owner))
            hashes = hashes[order].view(np.int64)
            size = np.bincount(owner, minlength=batch.num_rows)
            # Sets that overlap enough share so many members that one is among these.
            most = np.minimum(size, size - np.ceil(size * similarity - 1e-9).astype(np.int64) + 1)
            start = np.cumsum(size) - size
            places = pa.array([hashes[i : i + n] for i, n in zip(start, most)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["id"], places], ["id", "places"])

    chosen = texts.mapInArrow(rarest, "id long, places array<long>").join(crowd.select("id", "group"), "id")
    chosen = _stored(chosen.select("id", "group", F.posexplode("places").alias("rank", "place")), "places")
    shared = chosen.groupBy("place").agg(F.count("*").alias("n"), F.min("group").alias("low"), F.max("group").alias("high"))
    shared = shared.where("low < high").select("place", F.expr(f"(n - 1) div {PART} + 1").alias("parts"))
    rows = chosen.drop("group").join(shared, "place").join(crowd.select("id", "group", "size", "sketch"), "id")
    rows = rows.withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    rows = rows.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
    rows = rows.repartition("place", "low", "high").sortWithinPartitions("place", "low", "high")
    rows = rows.select("place", "low", "high", "part", "id", "group", "size", "rank", "sketch")
    return rows.mapInArrow(partial(_meeting, round(similarity * 100)), PAIRS).select("a", "b").distinct()


def _counts(n: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(n.keys(), pa.int64()), pa.array([c.tobytes() for c in n.values()], pa.binary())], ["stretch", "n"])


def _parities(shingle: int) -> Callable:
    """The size of each text's set, and ``PARITIES`` bits that tell which hash values an odd number of members have.

    The bits of two sets differ in no more places than the sets have members of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b)):
            owner, hashes = _sets(WordTable(batch["text"], WORD, FOLD), shingle)
            at, times = np.unique(owner * PARITIES + (hashes >> np.uint64(20)).astype(np.int64) % PARITIES, return_counts=True)
            at = at[times % 2 == 1]
            bits = np.zeros(batch.num_rows * PARITIES // 8, np.uint8)
            np.bitwise_or.at(bits, at >> 3, (1 << (at & 7)).astype(np.uint8))
            own = pa.array([x.tobytes() for x in bits.reshape(batch.num_rows, -1)], pa.binary())
            size = pa.array(np.bincount(owner, minlength=batch.num_rows))
            yield pa.RecordBatch.from_arrays([batch["id"], size, own], ["id", "size", "parities"])

    return run


def _look_similar(a: np.ndarray, b: np.ndarray, sizes: np.ndarray, hundredths: int) -> np.ndarray:
    """Whether sets with these sketches and parities, and so many members in all, may overlap by ``hundredths``."""
    differ = np.bitwise_count(a ^ b)
    agree = ORDERS * DEPTH - differ[:, : ORDERS * DEPTH // 64].sum(axis=1, dtype=np.int64)
    apart = differ[:, ORDERS * DEPTH // 64 :].sum(axis=1, dtype=np.int64)
    return (agree >= AGREE) & ((100 + hundredths) * apart <= (100 - hundredths) * sizes)


def _meeting(hundredths: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All similar-looking pairs of different groups among rows that share ``place``, ``low`` and ``high``.

    Such rows stand together. A pair is left out where the ranks of the shared shingle
    show that it is not the first one shared or that too few can follow.
    """
    before = None
    for batch in chain(batches, [None]):
        if batch is not None and batch.num_rows:
            now = [batch[c].to_numpy() for c in batch.schema.names[:-1]]
            now.append(np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint64).reshape(-1, (ORDERS * DEPTH + PARITIES) // 64))
            before = now if before is None else [np.concatenate(x) for x in zip(before, now)]
        elif batch is not None or before is None:
            continue
        place, low, high, part, ids, group, size, rank, sketch = before
        first = np.ones(len(ids), bool)
        first[1:] = (place[1:] != place[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
        starts = np.append(np.flatnonzero(first), len(ids))
        end = np.repeat(starts[1:], np.diff(starts))
        done = len(ids) if batch is None else starts[-2]  # the last rows may go on in the next batch
        before = [x[done:] for x in before]
        a, step = np.arange(done), 1
        while len(a := a[a + step < end[a]]):
            b = a + step
            good = (group[a] != group[b]) & ((low[a] == high[a]) | (part[a] != part[b]))
            most = np.minimum(size[a] - rank[a], size[b] - rank[b])
            good &= (100 + hundredths) * most >= hundredths * (size[a] + size[b])
            own, other = a[good], b[good]
            good = _look_similar(sketch[own], sketch[other], size[own] + size[other], hundredths)
            own, other = own[good], other[good]
            if len(own):
                yield _pairs(ids[own], ids[other])
            step += 1


def _in_orders(classes: DataFrame, *more: str) -> DataFrame:
    """The classes in each of the sorted orders."""
    key = F.substring("signature", F.col("order") * (2 * DEPTH) + 1, F.lit(2 * DEPTH))
    shared = F.conv(F.hex(F.substring("key", 1, 2 * LEAST)), 16, 10).cast("long")
    placed = classes.withColumn("order", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))))
    placed = placed.select("order", key.alias("key"), "id", "group", "sketch", *more)
    # Range partitions also split a region in which all keys are equal.
    placed = placed.repartitionByRange("order", "key", "id").sortWithinPartitions("order", "key", "id")
    place = F.col("order") * F.lit(1 << 16 * LEAST) + shared
    return placed.select(place.alias("place"), "id", "group", "sketch", *more)


def _neighbours(hundredths: int | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of similar neighbours among rows sorted by ``place``, which neighbours share.

    With None, each document and its most similar neighbour of another group, or itself;
    also, as ``crowded``, documents that share their place with others out of reach, and
    the order. Otherwise all pairs of different groups that may overlap by so many
    hundredths or, where rows have ``shingles``, do so.
    """
    before = edge = None
    for batch in batches:
        if not batch.num_rows:
            continue
        place, ids, group = (batch[c].to_numpy() for c in ("place", "id", "group"))
        sketch = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint64).reshape(len(ids), -1)
        size = np.zeros(len(ids), np.int64) if hundredths is None else batch["size"].to_numpy()
        sets, exact = np.empty(len(ids), object), "shingles" in batch.schema.names
        if exact:
            sets[:] = [np.frombuffer(s, np.uint64) for s in batch["shingles"].to_pylist()]
        now = [place, ids, group, sketch, size, sets]
        old = 0 if before is None else len(before[0])
        edge = place[0] if edge is None else edge
        place, ids, group, sketch, size, sets = now if before is None else [np.concatenate(x) for x in zip(before, now)]
        best, partner = np.full(len(ids), AGREE - 1), np.arange(len(ids))
        similar = np.zeros(len(ids), bool)
        for step in range(1, min(REACH, len(ids) - 1) + 1):
            a = np.flatnonzero(place[:-step] == place[step:])
            a = a[a + step >= old]
            if not len(a):
                break
            if hundredths is not None:
                a = a[group[a] != group[a + step]]
                a = a[_look_similar(sketch[a], sketch[a + step], size[a] + size[a + step], hundredths)]
                if exact and len(a):
                    a = a[[_overlap(sets[i], sets[i + step], hundredths) for i in a]]
                yield _pairs(ids[a], ids[a + step])
                continue
            agree = ORDERS * DEPTH - np.bitwise_count(sketch[a] ^ sketch[a + step]).sum(axis=1, dtype=np.int64)
            similar[a[agree >= AGREE]] = similar[a[agree >= AGREE] + step] = True
            better = (agree > best[a]) & (group[a] != group[a + step])
            best[a[better]], partner[a[better]] = agree[better], a[better] + step
        if hundredths is None:
            yield _pairs(ids[similar], ids[partner[similar]])
            far = np.flatnonzero(place[: -REACH - 1] == place[REACH + 1 :])
            hidden = np.unique(np.concatenate([far, far + REACH + 1, np.flatnonzero(place == edge)]))
            yield _crowded(ids[hidden], place[hidden])
        before = [x[-REACH - 1 :] for x in (place, ids, group, sketch, size, sets)]
    if hundredths is None and before is not None:  # the next partition may go on with this place
        last = before[0] == before[0][-1]
        yield _crowded(before[1][last], before[0][last])


def _overlap(a: np.ndarray, b: np.ndarray, hundredths: int) -> bool:
    """Whether two sorted sets share so many hundredths of their union."""
    size = len(a) + len(b)
    if 100 * min(len(a), len(b)) < hundredths * max(len(a), len(b)):
        return False
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    shared = int((b[at] == a).sum())
    return 100 * shared >= hundredths * (size - shared)


def _pairs(own: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
    columns = [np.minimum(own, other), np.maximum(own, other), np.zeros(len(own), bool)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "crowded"])


def _crowded(ids: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    columns = [ids, place >> 16 * LEAST, np.ones(len(ids), bool)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "crowded"])


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """The pairs whose full sets overlap enough."""
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    hundredths = round(similarity * 100)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (t for b in batches for s in slices(b, "text_a") for t in slices(s, "text_b")):
            sets = [_sets(WordTable(batch[c], WORD, FOLD), shingle) for c in ("text_a", "text_b")]
            size = sum(np.bincount(owner, minlength=batch.num_rows) for owner, _ in sets)
            salted = [hashes ^ mix(owner.astype(np.uint64) + np.uint64(1)) for owner, hashes in sets]
            _, at, _ = np.intersect1d(*salted, assume_unique=True, return_indices=True)
            shared = np.bincount(sets[0][0][at], minlength=batch.num_rows)
            good = pa.array(np.flatnonzero(100 * shared >= hundredths * (size - shared)))
            yield pa.RecordBatch.from_arrays([batch["a"].take(good), batch["b"].take(good)], ["a", "b"])

    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")
