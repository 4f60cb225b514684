"""Documents repeated or left out so that each source fills its share of a training mix.

Words are counted per source. A source's target is its weight's share of all words, but
never more than ``most`` times what it has; what it cannot take goes to the others by
weight. Target over size is the source's rate: a document comes that many times, whole
copies for certain and one more with the fraction's probability, drawn from a hash of the
document. So the mix is the same in every run and on every cluster.

A draw can miss its target, above all where a few long documents make up a source. So
``SEEDS`` hashes are tried on a small table of sizes, all in one pass, and each source
takes the seed that comes closest.

Texts are never shuffled while the table of sources, one row each, is small enough for
Spark to broadcast by its stored size. Beyond that the join is sorted, and adaptive
execution splits a source that holds many documents.

Odd input: null and empty texts have size 0. Null is a source of its own. Repeated rows
are copied alike. A source without a weight, with weight 0 or without words is left out.
An empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.session import fresh_path

MOST = 3
SEEDS = 32
ADDED = ("size", "source_size", "target", "copies")


def mixed(docs: DataFrame, weights: DataFrame, most: int = MOST) -> DataFrame:
    """The training mix: each row of ``docs`` as often as it is taken, with ``copy`` counting from 1."""
    taken = with_copies(docs.drop("copy"), weights, most).where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop(*ADDED)


def with_copies(docs: DataFrame, weights: DataFrame, most: int = MOST) -> DataFrame:
    """All rows of ``docs`` with ``size`` in words, ``source_size`` and ``target`` of their source, and ``copies``.

    ``docs`` has ``doc_id, text, source``; ``weights`` has ``source, weight``, one row per
    source. Columns of ``docs`` by the added names give way.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    docs = docs.drop(*ADDED)
    columns = docs.columns
    row = F.struct(*columns).alias("row")  # keeps names of its own apart from those used here
    docs = docs.select(row, "source", size.alias("size"), F.xxhash64("doc_id", "text").alias("document"))
    sizes = _stored(docs.select("source", "size", "document"), "document-sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = _stored(_with_targets(_beside(sources, weights.select("source", "weight")), most), "source-targets")

    tries = F.struct(*(_extra(F.lit(seed)).alias(f"s{seed}") for seed in range(SEEDS)))
    drawn = _beside(sizes, sources).select("source", "size", "rate", "source_size", tries.alias("extra"))
    missed = [
        F.struct(F.abs(F.sum(F.col("size") * F.col("extra")[f"s{s}"]) - F.first(F.expr("(rate % 1) * source_size"))), F.lit(s).alias("seed"))
        for s in range(SEEDS)
    ]
    seeds = drawn.groupBy("source").agg(F.array_min(F.array(*missed))["seed"].alias("seed"))
    sources = _stored(_beside(sources, seeds), "source-rates")

    copies = (F.floor("rate") + _extra(F.col("seed"))).cast("long")
    taken = _beside(docs, sources).withColumn("copies", F.coalesce(copies, F.lit(0)))
    return taken.select(*(F.col("row")[c].alias(c) for c in columns), *ADDED)


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows from a table in the shared folder, whose size Spark knows."""
    path = fresh_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _beside(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` with the columns of their source's row; null is a source too."""
    named = sources.withColumnRenamed("source", "_source")
    return rows.join(named, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def _with_targets(sources: DataFrame, most: int) -> DataFrame:
    """Adds each source's ``target`` and ``rate``.

    Targets are ``level * weight`` up to each source's limit. In order of limit by weight,
    each source gives the level that holds if those before it stop at their limits; the level
    rises up to the first source that does not stop, and falls after it.
    """
    limit, weight = most * F.col("source_size"), F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    sources = sources.withColumn("weight", weight).withColumn("limit", F.when(F.col("weight") > 0, limit).otherwise(0))
    # One task sorts these rows: there is one for each source, whatever the number of documents.
    order = Window.orderBy(F.try_divide("limit", "weight").asc_nulls_first(), "source")
    everything = Window.partitionBy(F.lit(0))
    stopped = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = F.try_divide(F.sum("source_size").over(everything) - stopped, others)
    sources = sources.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    target = F.coalesce(F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")), F.lit(0.0))
    sources = sources.withColumn("target", target).drop("limit", "level")
    return sources.withColumn("rate", F.least(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)), F.lit(float(most))))


def _extra(seed: Column) -> Column:
    """1 with the probability of the rate's fraction, by a hash of the document and the seed, else 0."""
    draw = F.shiftrightunsigned(F.xxhash64("document", seed.cast("int")), 11) / F.lit(float(1 << 53))
    return (draw < F.col("rate") % 1).cast("int")
