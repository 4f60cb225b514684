from __future__ import annotations

import random

from pyspark.sql import functions as F

from larder.operators import components


def _expected(links):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    return {x: root(x) for x in list(parent) if root(x) != x}


def _found(spark, links):
    df = spark.createDataFrame(links, "a long, b long")
    return {r.node: r.component for r in components.connected_components(df).collect()}


def test_random_graph_with_null_repeated_and_looped_links(spark):
    rnd = random.Random(3)
    links = [(rnd.randrange(150), rnd.randrange(150)) for _ in range(90)]
    links += links[:10] + [(5, None), (None, None), (7, 7)]
    assert _found(spark, links) == _expected(links)


def test_no_links(spark):
    assert _found(spark, []) == {}


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    steps = []
    large_star = components._large_star
    monkeypatch.setattr(components, "_large_star", lambda *a: steps.append(1) or large_star(*a))
    order = list(range(2000))
    random.Random(5).shuffle(order)
    links = list(zip(order, order[1:]))
    assert _found(spark, links) == {i: 0 for i in range(1, 2000)}
    assert len(steps) <= 20


def test_hub_links_are_not_gathered(spark):
    """Of a star with 200,000 links, no task holds more than twice its share."""
    star = spark.range(1, 200_001, 1, 16).selectExpr("0L AS node", "id AS other")
    found = components.with_least(star, 200).groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.max("least").alias("least")).collect()
    assert sum(r.n for r in found) == 200_000 and {r.least for r in found} == {1}
    assert max(r.n for r in found) <= 2 * 200_000 / 16


def test_star_and_chain_together(spark):
    rows = [(0, i) for i in range(1, 3000)] + [(i, i + 1) for i in range(3000, 3400)] + [(5000, 5001)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(rows, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1, 3000), 0), **dict.fromkeys(range(3001, 3401), 3000), 5001: 5000}


def test_minima_of_ordinary_nodes_are_never_broadcast(spark):
    links = spark.range(1, 4).selectExpr("id AS node", "0L AS other")  # so small that Spark would broadcast them
    plan = components.with_least(links, 10)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
