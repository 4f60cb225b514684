"""Source targets against repeated resharing, and what a mix takes; all texts are invented for the tests."""

from __future__ import annotations

from collections import Counter

import pytest

from larder.llm import source_mix

SCHEMA = "doc_id long, text string, source string, size string, copies int, rate int"


def _docs(spark):
    rows, sizes = [], {}
    for s, (source, n) in enumerate([("big", 900), ("mid", 250), ("small", 40), (None, 60), ("unweighted", 30), ("wordless", 5)]):
        for i in range(n):
            length = 0 if source == "wordless" else 1 + i * 7 % 23
            rows.append((s * 10_000 + i, " \n".join(["w"] * length) if length else None, source, "x", 7, i))
            sizes[s * 10_000 + i] = length
    return spark.createDataFrame(rows, SCHEMA).repartition(4), rows, sizes


def _targets(sizes: dict, weights: dict, most: int) -> dict:
    """Shares what is left over among the sources that still have room, until none is above its limit."""
    total, stopped = sum(sizes.values()), set()
    while True:
        free = [s for s in sizes if weights.get(s) and s not in stopped]
        left = total - sum(most * sizes[s] for s in stopped)
        share = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        above = {s for s in free if share[s] > most * sizes[s]}
        if not above:
            return {s: share.get(s, most * sizes[s] if s in stopped else 0) for s in sizes}
        stopped |= above


@pytest.mark.parametrize("weights", [{"big": 1, "mid": 5, "small": 9, None: 2, "wordless": 3}, {"big": 6, "mid": 2, "small": 0, None: 1}])
def test_sources_come_near_their_targets(spark, weights):
    docs, rows, sizes = _docs(spark)
    per_source = Counter()
    for r in rows:
        per_source[r[2]] += sizes[r[0]]
    expected = _targets(per_source, weights, 3)
    table = spark.createDataFrame(list(weights.items()), "source string, weight int")
    found = source_mix.with_copies(docs, table).collect()
    assert len(found) == len(rows)
    taken = Counter()
    for r in found:
        assert (r["size"], r.source_size) == (sizes[r.doc_id], per_source[r.source])
        assert r.target == pytest.approx(expected[r.source])
        assert 0 <= r.copies <= 3 and r.rate == r.doc_id % 10_000
        rate = expected[r.source] / max(per_source[r.source], 1)
        assert abs(r.copies - rate) < 1
        taken[r.source] += r.copies * r["size"]
    for source, target in expected.items():
        assert taken[source] == pytest.approx(target, rel=0.02, abs=12)
    again = {r.doc_id: r.copies for r in source_mix.with_copies(docs.repartition(7), table).collect()}
    assert again == {r.doc_id: r.copies for r in found}


def test_mix_repeats_rows(spark):
    docs, _, _ = _docs(spark)
    weights = spark.createDataFrame([("small", 1), ("big", 1)], "source string, weight int")
    copies = {r.doc_id: r.copies for r in source_mix.with_copies(docs, weights).collect() if r.copies}
    mix = source_mix.mixed(docs, weights).select("doc_id", "copy").collect()
    assert Counter(r.doc_id for r in mix) == copies
    assert all(r.copy <= copies[r.doc_id] for r in mix)


def test_empty_table(spark):
    weights = spark.createDataFrame([("a", 1)], "source string, weight int")
    assert source_mix.mixed(spark.createDataFrame([], SCHEMA), weights).count() == 0
