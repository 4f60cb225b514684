"""Cheapest repairs against a search over all edits; all turns are invented for the tests, faults included."""

from __future__ import annotations

import functools
import hashlib
import random

import pytest

from larder.llm import queries, turn_repair

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def _faults(rows: list[tuple[str, str]]) -> list[str | None]:
    out: list[str | None] = []
    for i, (role, text) in enumerate(rows):
        end = text.rstrip(" \t\n\r\x0b\x0c")[-1:]
        out.append("blank" if not end else "duplicate" if (role, text) in rows[:i] else None if end in ".!?" else "truncated")
    return out


def _cheapest(rows: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """(cost, letters, turns) of the best repair, from each place on to the end."""
    faults = _faults(rows)

    @functools.cache
    def best(i: int, last: str, inserted: int) -> tuple[int, str, tuple[str, ...]]:
        options = [(0, "", ())] if i == len(rows) and last in ("", "a") else []

        def then(cost, letter, turn, rest):
            options.append((cost + rest[0], letter + rest[1], (*turn, *rest[2])))

        for r in FOLLOWS[last]:
            if r != "s" and inserted < 3:
                then(5, "I", [NAMES[r] + ":"], best(i, r, inserted + 1))
        if i < len(rows):
            role, text = rows[i]
            then(2, "D", [], best(i + 1, last, 0))
            if faults[i] in (None, "truncated"):
                spoilt = 5 * (faults[i] == "truncated")
                for r in FOLLOWS[last]:
                    if role[:1] == r:
                        then(spoilt, "K", [f"{role}:{text}"], best(i + 1, r, 0))
                    if r != "s":
                        then(spoilt + 1, "R", [f"{NAMES[r]}:{text}"], best(i + 1, r, 0))
        return min(options, default=(10**6, "", ()))

    cost, letters, turns = best(0, "", 0)
    return cost, letters, list(turns)


def _conversations() -> dict[int | None, list[tuple]]:
    rnd = random.Random(3)
    out: dict = {}
    for c in range(120):
        roles = rnd.choice([["system", "user", "assistant"], ["user", "assistant"], ["user"], ["tool", "user", "", "sys"]])
        texts = ["Yes.", "No!", "", " \n", "cut off", "Why? ", "Ünd.", "a:b."] + [f"text {i}." for i in range(8)]
        out[c or None] = [(t // 2 if c % 3 else t, rnd.choice(roles), rnd.choice(texts)) for t in range(rnd.randrange(14))]
    out[500] = [(None, None, None), (3, "user", "Hi."), (None, "user", "Hi."), (9, "assistant", "Hello."), (9, "assistant", "Hello.")]
    out[501] = [(t, "user" if t % 2 else "assistant", f"turn {t}.") for t in range(90)]
    return out


@pytest.mark.parametrize("block", [1, 4, 1000])
def test_repairs_are_the_cheapest(spark, block, monkeypatch):
    chats = _conversations()
    rows = [(c, *turn, "extra") for c, turns in chats.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(3)
    monkeypatch.setattr(queries.turn_repair, "repaired_turns", functools.partial(turn_repair.repaired_turns, block=block))
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in queries.conversation_repairs(turns, ids).collect()}
    assert len(found) == len(chats)
    for c, chat in chats.items():
        chat = [(t, r or "", x or "") for t, r, x in chat]
        chat.sort(key=lambda x: (x[0] is not None, x[0] or 0, hashlib.md5(f"{x[1]}\0{x[2]}".encode()).digest()))
        numbers = {t for t, _, _ in chat if t is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        plain = [(r, x) for _, r, x in chat]
        faults = _faults(plain)
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(plain, plain[1:]))
        cost, letters, repaired = _cheapest(plain)
        digest = hashlib.sha256("\n".join(repaired).encode()).hexdigest()
        counts = (faults.count(f) for f in ("blank", "duplicate", "truncated"))
        assert found[c] == (gaps, *counts, illegal, cost, letters, digest), (c, chat)


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert turn_repair.repaired_turns(turns).count() == 0
