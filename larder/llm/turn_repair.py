"""Conversations repaired to a grammar of turns by the cheapest edits.

A repaired conversation is empty, or an optional system turn and then pairs of turns:
``chat: | pairs | system pairs``, ``pairs: user assistant | pairs user assistant``.
A turn's role is known by its first letter. The edits are

* keep (K, free), or rerole (R, 1) to user or assistant,
* delete (D, 2), the only edit for blank turns and for copies of an earlier turn,
* insert (I, 5) an empty user or assistant turn;

a truncated turn that stays costs 5 more. Of equally cheap repairs, the one whose letters
come first wins.

The repair is a generalised LR parse: all repairs are parsed side by side on one graph of
stacks. After its reductions a stack ends in one of four tops, and equal tops accept the same rest,
so of the stacks with one top only the best by cost, then letters, goes on.

A conversation may hold a large part of all rows, so it is parsed in blocks of ``BLOCK`` turns:
each block from every top to every top, then the blocks of a conversation in turn, which
settles where each begins and ends, then all blocks side by side. Only letters and marks
take part, no texts.

Turns are taken by number, those without one first, then by a hash of role and text.

Odd input: a null role or text counts as an empty one. Turns with equal role and text are copies,
whatever their numbers. Conversations without an id are one. An empty table gives an empty table.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.session import fresh_path, ship_package

BLOCK = 1000
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
WHITE_SPACE = " \t\n\x0b\f\r"

#: Tops of reduced stacks: nothing yet, a system turn, a user turn without its answer, pairs.
NOTHING, SYSTEM, ASKED, PAIRS = TOPS = range(4)
#: The turns that complete a conversation from each top.
ENDINGS = {NOTHING: [], SYSTEM: ["user", "assistant"], ASKED: ["assistant"], PAIRS: []}


def repaired_turns(turns: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per different turn of each conversation, with its fault, its edit and what stands in its place.

    ``turns`` has ``conv_id, turn, role, text``. Columns: ``conv_id, place`` (order in the
    conversation, from 0), ``turn, fault`` (blank, duplicate, truncated or null), ``copies`` (equal turns
    of one number; all but the first are deleted duplicates, or blank), ``illegal`` (neighbours before and
    among the copies whose roles do not follow each other), ``edit`` (letters as above, insertions around
    the turn included), ``cost`` (copies included) and ``repaired`` (turns as ``role, text``).
    """
    ship_package(turns.sparkSession)
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    key = ["conv_id", "turn", "same"]
    turns = turns.withColumn("same", F.unhex(F.md5(F.concat_ws("\0", "role", "text"))))
    turns = turns.groupBy(key).agg(F.first("role").alias("role"), F.first("text").alias("text"), F.count("*").alias("copies"))

    # Read three times below, so it is stored: letters and marks only, a few bytes a turn.
    path = fresh_path(turns.sparkSession, "marked-turns")
    _marked(turns).withColumn("block", F.expr(f"place div {block}")).write.parquet(path)
    marked = turns.sparkSession.read.parquet(path)
    letters = marked.select("conv_id", "block", "place", "symbol", "copies").repartition("conv_id", "block")
    letters = letters.sortWithinPartitions("conv_id", "block", "place")
    paths = in_arrow(letters, _across_blocks, "block long, costs array<int>, ranks array<int>")
    paths = paths.repartition("conv_id").sortWithinPartitions("conv_id", "block")
    ends = in_arrow(paths, _joined_blocks, "block long, begin int, end int, last boolean")
    letters = matched(letters, ends, ["conv_id", "block"]).repartition("conv_id", "block")
    letters = letters.sortWithinPartitions("conv_id", "block", "place")
    edits = in_arrow(letters, _edits, "place long, edit string, cost long, before array<string>, becomes string, after array<string>")

    edited = matched(marked, edits, ["conv_id", "place"])
    edited = matched(edited, turns.select(*key, "role", "text"), key)
    added = lambda roles: F.transform(roles, lambda r: F.struct(r.alias("role"), F.lit("").alias("text")))
    own = F.struct(F.coalesce(F.nullif("becomes", F.lit("")), "role").alias("role"), "text")
    own = F.when(F.col("becomes").isNotNull(), F.array(own)).otherwise(F.array().cast("array<struct<role: string, text: string>>"))
    return edited.select(
        "conv_id", "place", "turn", "fault", "copies", "illegal", "edit", "cost",
        F.concat(added("before"), own, added("after")).alias("repaired"),
    )


def _marked(turns: DataFrame) -> DataFrame:
    """Turns without their texts: place, fault, wrong neighbours, and a symbol of first letter and fault."""
    left = F.rtrim("text", F.lit(WHITE_SPACE))
    first = Window.partitionBy("conv_id", "same").orderBy(F.col("turn").asc_nulls_first())
    rows = turns.select("conv_id", "turn", "same", "copies", F.left("role", F.lit(1)).alias("initial"), F.right(left, F.lit(1)).alias("mark"))
    fault = (
        F.when(F.col("mark") == "", "blank")
        .when(F.row_number().over(first) > 1, "duplicate")
        .when(~F.col("mark").isin(".", "!", "?"), "truncated")
    )
    rows = rows.withColumn("fault", fault)
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "same")
    pair = F.concat(F.lag("initial").over(order), "initial")
    wrong = F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).cast("long") + F.col("copies") - 1
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("-")
    symbol = (
        F.when(F.col("fault").isNull(), known)
        .when(F.col("fault") != "truncated", "D")
        .otherwise(F.translate(known, "sua-", "SUA+"))
    )
    place = (F.row_number().over(order) - 1).cast("long")
    return rows.select(
        "conv_id", "turn", "same", "copies", "fault", place.alias("place"), wrong.alias("illegal"),
        symbol.alias("symbol"),
    )


def matched(rows: DataFrame, others: DataFrame, key: list[str]) -> DataFrame:
    """Rows joined with those of equal keys; nulls are equal."""
    others = others.select(*(F.col(c).alias(f"_{c}" if c in key else c) for c in others.columns))
    same = functools.reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key))
    return rows.join(others, same).drop(*(f"_{c}" for c in key))


# The parse


def _moves(symbol: str, top: int) -> Iterator[tuple[int, str, int]]:
    """(new top, letters, cost) of each way to take a turn; ``symbol`` is its first letter, upper case if truncated.

    An insertion before a deleted turn could as well follow it, with letters that come sooner.
    """
    yield top, "D", DELETE
    if symbol == "D":
        return
    letter, spoilt = symbol.lower(), TRUNCATED * (symbol in "SUA+")
    if letter == "s" and top == NOTHING:
        yield SYSTEM, "K", spoilt
    for role, to, missing in (("u", ASKED, top == ASKED), ("a", PAIRS, top != ASKED)):
        kept = letter == role
        yield to, "I" * missing + ("K" if kept else "R"), spoilt + INSERT * missing + REROLE * (not kept)


#: For each top the cost and rank, by letters, of its best stack, or None.
Front = tuple


def _best(options: Iterator[tuple[int, tuple, int, int]]) -> tuple[Front, dict]:
    """Merges stacks by top: from (cost, place among all by letters, top, previous top) to a front and each top's choice."""
    best: dict = {}
    for cost, letters, to, top in options:
        if to not in best or (cost, letters) < best[to][:2]:
            best[to] = cost, letters, top
    ranks = {t: i for i, t in enumerate(sorted(best, key=lambda t: best[t][1]))}
    return tuple((best[t][0], ranks[t]) if t in best else None for t in TOPS), best


@functools.lru_cache(maxsize=100_000)
def _advance(front: Front, symbol: str) -> tuple[int, Front, dict]:
    """The front after a turn, less its least cost, which comes first; costs stay small, so few fronts exist."""
    front, best = _best(
        (entry[0] + cost, (entry[1], letters), to, top)
        for top, entry in enumerate(front) if entry
        for to, letters, cost in _moves(symbol, top)
    )
    least = min(e[0] for e in front if e)
    return least, tuple(e and (e[0] - least, e[1]) for e in front), best


def _start(top: int) -> Front:
    return tuple((0, 0) if t == top else None for t in TOPS)


def _across_blocks(rows: Iterator[dict]) -> Iterator[dict]:
    """For each block the least cost from every top to every top (-1: no way), and ranks by letters."""
    for (chat, block), turns in groupby(rows, itemgetter("conv_id", "block")):
        symbols, costs, ranks = [t["symbol"] for t in turns], [], []
        for top in TOPS:
            front, total = _start(top), 0
            for symbol in symbols:
                least, front, _ = _advance(front, symbol)
                total += least
            costs += [total + e[0] if e else -1 for e in front]
            ranks += [e[1] if e else -1 for e in front]
        yield {"conv_id": chat, "block": block, "costs": costs, "ranks": ranks}


def _joined_blocks(rows: Iterator[dict]) -> Iterator[dict]:
    """The tops with which each block of a conversation begins and ends."""
    for chat, blocks in groupby(rows, itemgetter("conv_id")):
        front, steps = _start(NOTHING), []
        for b in blocks:
            front, best = _best(
                (entry[0] + b["costs"][4 * top + to], (entry[1], b["ranks"][4 * top + to]), to, top)
                for top, entry in enumerate(front) if entry
                for to in TOPS if b["costs"][4 * top + to] >= 0
            )
            steps.append((b["block"], {to: choice[2] for to, choice in best.items()}))
        end = min((t for t in TOPS if front[t]), key=lambda t: (front[t][0] + INSERT * len(ENDINGS[t]), front[t][1]))
        for i, (block, previous) in enumerate(reversed(steps)):
            yield {"conv_id": chat, "block": block, "begin": previous[end], "end": end, "last": i == 0}
            end = previous[end]


def _edits(rows: Iterator[dict]) -> Iterator[dict]:
    """Each turn's letters, cost and new role ('' for its own, null if deleted), and the turns put in around it."""
    for _, turns in groupby(rows, itemgetter("conv_id", "block")):
        turns = list(turns)
        front, choices = _start(turns[0]["begin"]), []
        for turn in turns:
            _, front, best = _advance(front, turn["symbol"])
            choices.append(best)
        top, out = turns[0]["end"], []
        for i in reversed(range(len(turns))):
            (_, letters), before = choices[i][top][1:]
            after = ENDINGS[top] if turns[i]["last"] and i == len(turns) - 1 else []
            own = {"K": "", "R": "user" if top == ASKED else "assistant", "D": None}[letters[-1]]
            missing = ["assistant" if top == ASKED else "user"] * (len(letters) - 1)
            cost = next(c for to, word, c in _moves(turns[i]["symbol"], before) if (to, word) == (top, letters))
            copies = turns[i]["copies"] - 1
            out.append(
                {
                    "conv_id": turns[i]["conv_id"], "place": turns[i]["place"], "edit": letters + "D" * copies + "I" * len(after),
                    "cost": cost + DELETE * copies + INSERT * len(after), "before": missing, "becomes": own, "after": after,
                }
            )
            top = before
        yield from reversed(out)


def in_arrow(rows: DataFrame, work: Callable, columns: str) -> DataFrame:
    """``work`` on the rows of each partition, as dicts; ``columns`` follow ``conv_id`` in the result."""
    types = StructType([rows.schema["conv_id"], *StructType.fromDDL(columns)])
    schema = to_arrow_schema(types)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for row in work(row for batch in batches for row in batch.to_pylist()):
            held.append(row)
            if len(held) == 5000:
                yield pa.RecordBatch.from_pylist(held, schema)
                held = []
        yield pa.RecordBatch.from_pylist(held, schema)

    return rows.mapInArrow(run, types)
