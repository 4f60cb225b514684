"""Chats repaired to a legal order of turns at least cost, and rendered for training.

A legal chat is an optional system turn, then user and assistant turns in
alternation, with an assistant turn last. A turn may be kept, joined to the turn
before (``MERGE``), given another role (``RELABEL``) or have empty turns put before
it (``INSERT`` each). Dynamic programming over the automaton of legal orders finds
the cheapest repair of the whole chat.

Costs of a stretch of turns add up like a small matrix, by the role before and
after. So long chats are cut into blocks of ``BLOCK`` turns: blocks are reduced to
matrices, a chat's matrices (one per block) tell how each block begins and what
follows it, and all blocks are then repaired side by side.

Odd input: unknown and null roles are relabelled; null texts are empty; turns without a
number come last; repeated turns are turns; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import ship_package

ROLES = ("system", "user", "assistant")
MERGE, INSERT, RELABEL = 1, 2, 3
BLOCK = 1000
NEVER = 1 << 40
LAST = (1 << 63) - 1

# States are the role of the last turn: 0 for none yet, else its place in ROLES from 1 on.
NEXT = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}


def _filled(state: int, role: int) -> tuple[int, ...] | None:
    """The fewest empty turns that lead from a state to a turn of ``role``."""
    paths: list[tuple[int, ...]] = [()]
    for _ in range(len(ROLES)):
        for path in paths:
            if role in NEXT[path[-1] if path else state]:
                return path
        paths = [(*p, n) for p in paths for n in NEXT[p[-1] if p else state]]
    return None


def _step(role: str | None, state: int, to: int) -> tuple[int, tuple[int, ...] | None]:
    """(cost, empty turns before, or None for a merge) of a turn that leads from a state to another."""
    change = 0 if role == ROLES[to - 1] else RELABEL
    path = _filled(state, to)
    options = [] if path is None else [(change + INSERT * len(path), path)]
    if state == to:
        options.append((change + MERGE, None))
    return min(options, key=lambda o: o[0], default=(NEVER, ()))


STATES = range(len(ROLES) + 1)
STEPS = {r: [[_step(r, s, t) if t else (NEVER, ()) for t in STATES] for s in STATES] for r in (*ROLES, None)}
#: Empty turns that complete a chat.
ENDINGS = [() if s in (0, 3) else (*_filled(s, 3), 3) for s in STATES]
END_COSTS = [INSERT * len(e) for e in ENDINGS]


def formatted_turns(turns: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per turn: ``conv_id, turn, place, role, change, rendered``.

    ``turns`` has ``conv_id, turn, role, text``. A chat's ``rendered`` parts, by
    ``turn`` and ``place``, make up its training text; ``change`` is kept, merged or
    relabelled, with ``+n`` where n empty turns were put in around the turn.
    """
    ship_package(turns.sparkSession)
    number = F.coalesce(F.col("turn").cast("long"), F.lit(LAST))
    turns = turns.select("conv_id", number.alias("turn"), F.col("role").cast("string"), F.col("text").cast("string"))
    turns = turns.withColumn("block", F.floor(F.col("turn") / block).cast("long")).repartition("conv_id", "block")
    turns = turns.sortWithinPartitions("conv_id", "block", "turn", "role", "text")
    chat = turns.schema["conv_id"].dataType.simpleString()
    matrices = turns.select("conv_id", "block", "role").mapInArrow(_reduce, f"conv_id {chat}, block long, costs array<long>")
    matrices = matrices.repartition("conv_id").sortWithinPartitions("conv_id", "block")
    edges = matrices.mapInArrow(_connect, f"chat {chat}, part long, begin int, end int, is_last boolean")
    same = F.col("conv_id").eqNullSafe(F.col("chat")) & (F.col("block") == F.col("part"))
    joined = turns.join(edges, same).select("conv_id", "block", "turn", "role", "text", "begin", "end", "is_last")
    joined = joined.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "turn", "role", "text")
    out = joined.mapInArrow(_repair, f"conv_id {chat}, turn long, place long, role string, change string, rendered string")
    return out.withColumn("turn", F.nullif("turn", F.lit(LAST)))


def _groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[tuple[tuple, Iterator[dict]]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    return groupby(rows, key=lambda r: tuple(r[k] for k in keys))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 5000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _batch(held, schema)
            held = []
    yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _typed(batches: Iterator[pa.RecordBatch], work: Callable, **columns: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Runs ``work`` on the batches; its first column has the type of theirs."""
    for first in batches:
        schema = pa.schema([(n, t or first.schema.field("conv_id").type) for n, t in columns.items()])
        rest = iter([first])
        yield from _batches(work(b for part in (rest, batches) for b in part), schema)


def _reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cost matrix of each block."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (chat, block), turns in _groups(batches, "conv_id", "block"):
            costs = [[0 if s == t else NEVER for t in STATES] for s in STATES]
            for turn in turns:
                step = STEPS.get(turn["role"], STEPS[None])
                costs = [[min(row[m] + step[m][t][0] for m in STATES) for t in STATES] for row in costs]
            yield chat, block, [min(c, NEVER) for row in costs for c in row]

    return _typed(batches, work, conv_id=None, block=pa.int64(), costs=pa.list_(pa.int64()))


def _connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The states in which each block begins and ends."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (chat,), blocks in _groups(batches, "conv_id"):
            blocks, n = list(blocks), len(STATES)
            rests = [END_COSTS]
            for b in reversed(blocks):
                rests.append([min(b["costs"][s * n + t] + rests[-1][t] for t in STATES) for s in STATES])
            rests, begin = rests[-2::-1], 0
            for i, (b, rest) in enumerate(zip(blocks, rests)):
                end = min(STATES, key=lambda t: b["costs"][begin * n + t] + rest[t])
                yield chat, b["block"], begin, end, i == len(blocks) - 1
                begin = end

    return _typed(batches, work, chat=None, part=pa.int64(), begin=pa.int32(), end=pa.int32(), is_last=pa.bool_())


def _header(role: int) -> str:
    return f"<|im_start|>{ROLES[role - 1]}\n"


FOOTER = "<|im_end|>\n"


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (chat, _), turns in _groups(batches, "conv_id", "block"):
            turns = list(turns)
            steps = [STEPS.get(t["role"], STEPS[None]) for t in turns]
            ahead = [[0 if s == turns[0]["end"] else NEVER for s in STATES]]
            for step in reversed(steps):
                ahead.append([min(step[s][t][0] + ahead[-1][t] for t in STATES) for s in STATES])
            ahead, state = ahead[-2::-1], turns[0]["begin"]
            for place, (turn, step, rest) in enumerate(zip(turns, steps, ahead)):
                to = min(STATES, key=lambda t: step[state][t][0] + rest[t])
                before = step[state][to][1]
                # Markers inside a text must not end its turn.
                text = (turn["text"] or "").replace("<|im_", "<| im_")
                if before is None:
                    change, rendered, added = "merged", "\n\n" + text, 0
                else:
                    change = "kept" if turn["role"] == ROLES[to - 1] else "relabelled"
                    rendered = FOOTER if state else ""
                    rendered += "".join(_header(r) + FOOTER for r in before) + _header(to) + text
                    added = len(before)
                if turn["is_last"] and place == len(turns) - 1:
                    rendered += FOOTER + "".join(_header(r) + FOOTER for r in ENDINGS[to])
                    added += len(ENDINGS[to])
                yield chat, turn["turn"], place, ROLES[to - 1], change + (f"+{added}" if added else ""), rendered
                state = to

    return _typed(
        batches, work, conv_id=None, turn=pa.int64(), place=pa.int64(), role=pa.string(), change=pa.string(), rendered=pa.string()
    )
