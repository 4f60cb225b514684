"""Repeated stretches against a search that tries every period; all texts are invented for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from larder.llm import periodic_runs, queries

SCHEMA = "doc_id long, text string, runs string, fragments int, period int"


def _every_run(words: list[str], shortest: int) -> list[tuple[int, int, int]]:
    found: dict = {}
    for p in range(1, len(words) // 3 + 1):
        begin = None
        for i in range(len(words) - p + 1):
            alike = i < len(words) - p and words[i] == words[i + p]
            if alike and begin is None:
                begin = i
            if not alike and begin is not None:
                if i + p - begin >= max(shortest, 3 * p):
                    found.setdefault((begin, i + p), p)
                begin = None
    return sorted((a, b - a, p) for (a, b), p in found.items())


def _thue_morse(n: int) -> list[str]:
    return ["xy"[i.bit_count() % 2] for i in range(n)]


def _texts() -> list[str | None]:
    rnd = random.Random(5)
    vocabulary = ["a", "b", "ö", "dd"]
    out: list[str | None] = [None, "", " \n\t", "one", " ".join("a" * 23), " ".join("a" * 24), "w " * 700, "\t".join(["p q"] * 40)]
    out.append(" ".join(_thue_morse(3000)))
    out.append(" ".join(_thue_morse(100) * 4 + ["end"]))
    for period in (1, 2, 7, 8, 9, 15, 16, 17, 31, 64, 100, 333):
        unit = rnd.choices(vocabulary, k=period)
        out.append(" ".join(rnd.choices(vocabulary, k=20) + unit * 3 + unit[: period // 2] + rnd.choices(vocabulary, k=30)))
        out.append(" ".join((unit * 3)[:-1] + ["stop"] + unit * 5))
    # Long stretches of one word between others: many near misses at the same distance.
    out.append(" ".join((["a"] * 40 + ["b"] + ["a"] * 41 + ["c"]) * 4))
    return out + out[-3:]


@pytest.mark.parametrize("shortest", [3, 24, 100])
def test_every_run_is_found_and_cut(spark, shortest):
    texts = _texts()
    rows = [(i if i % 5 else None, t, "r", 1, 2) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    cut = periodic_runs.without_runs(docs, shortest)
    assert cut.columns == ["doc_id", "text", "fragments", "period", "runs"]
    expected = []
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = _every_run(words, shortest)
        gone = {w for start, length, period in runs for w in range(start + period, start + length)}
        kept = " ".join(w for j, w in enumerate(words) if j not in gone) if gone else text
        expected.append((str(i), str(kept), runs, 1, 2))
    found = [(str(r.doc_id), str(r.text), [tuple(x) for x in r.runs], r.fragments, r.period) for r in cut.collect()]
    assert sorted(found) == sorted(expected)


def test_empty_table(spark):
    assert periodic_runs.without_runs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_report_names_the_run_with_most_copies(spark):
    # 25 / 8 copies, then 10, then 10 again; ties go to the first.
    text = " ".join([*("abcdefgh" * 3), "a", "-", *("xyz" * 10), "-", *("uvw" * 10)])
    rows = {r.doc_id: r for r in queries.repeating_documents(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()}
    assert rows[1][1:6] == (3, 26, 30, 3, 10000)
    assert rows[1].runs_sha256 == hashlib.sha256(b"0,25,8\n26,30,3\n57,30,3\n").hexdigest()
    assert rows[1].collapsed_sha256 == hashlib.sha256(b"a b c d e f g h - x y z - u v w").hexdigest()
    nothing = hashlib.sha256(b"").hexdigest()
    assert rows[2][1:] == (0, None, None, None, None, nothing, nothing)
