"""Repair of conversations whose turns are blank, repeated or out of order.

A sound conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn.  Turns may be kept (free), given another role (2),
deleted (3) or inserted without text (2); blank and repeated turns must go, and
a truncated turn that stays costs 1.

The edits of a conversation form a lattice: how many turns are dealt with, and
what the result ends with.  The cheapest way through it is searched from both
ends at once.  Of equally cheap ways, the one whose edits read first in the
alphabet is taken (D delete, I insert, K keep, R change role).

Long conversations are cut into blocks.  Each block is searched on its own for
every way to enter and leave it, wherever Spark puts it, and the results are
joined one after the other.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmargin.llm.staging import stage

BLOCK = 64  # turns searched at once

# What the repaired conversation ends with: nothing yet, system, user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
SOUND = (START, ASSISTANT)
_NEXT = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}  # the role that an insertion or a new role gives
_AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLE_NAMES = {"u": "user", "a": "assistant"}

KEEP, CHANGE_ROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1

Way = tuple[int, str]  # cost and edits


def _edges(turns: str, at: int, state: int) -> Iterator[tuple[int, str, int, int]]:
    """Edits (cost, initial, next position, next state) that are open at a place of the lattice.

    ``turns`` has one letter per turn: its role's initial, in upper case when
    the turn is truncated, or ``x`` when it must go.
    """
    expected = _NEXT[state]
    yield INSERT, "I", at, _AFTER[expected]
    if at < len(turns):
        turn = turns[at]
        yield DELETE, "D", at + 1, state
        if turn != "x":
            cut = TRUNCATED if turn.isupper() else 0
            yield CHANGE_ROLE + cut, "R", at + 1, _AFTER[expected]
            if turn.lower() == expected or (turn.lower() == "s" and state == START):
                yield KEEP + cut, "K", at + 1, _AFTER[turn.lower()]


@lru_cache(1 << 14)
def cheapest(turns: str, enter: int, leave: tuple[int, ...]) -> Way | None:
    """The cheapest edits from one state to any of ``leave``, the first in the alphabet of equal ones.

    Two searches, from the front and from the back, settle places in the order
    of their cost.  They may stop once their next costs together exceed the
    best way that joins them: by then every equally cheap way crosses from a
    place settled by one to a place settled by the other.
    """
    back_edges: dict[tuple[int, int], list[tuple[int, str, tuple[int, int]]]] = {}
    for at in range(len(turns) + 1):
        for state in range(4):
            for cost, edit, to, after in _edges(turns, at, state):
                back_edges.setdefault((to, after), []).append((cost, edit, (at, state)))
    front: dict[tuple[int, int], Way] = {}
    back: dict[tuple[int, int], Way] = {}
    # Equal costs are settled in the direction of the search, so edits are final when a place is.
    ahead = [(0, 0, "", enter)]
    behind = [(0, 0, "", state) for state in leave]
    best: Way | None = None
    while ahead and behind and (best is None or ahead[0][0] + behind[0][0] <= best[0]):
        if ahead[0][0] <= behind[0][0]:
            cost, at, edits, state = heapq.heappop(ahead)
            if (at, state) in front:
                continue
            front[at, state] = cost, edits
            crossings = [(cost, edits, (at, state))]
            for more, edit, to, after in _edges(turns, at, state):
                heapq.heappush(ahead, (cost + more, to, edits + edit, after))
                crossings.append((cost + more, edits + edit, (to, after)))
            joined = [(c + back[p][0], e + back[p][1]) for c, e, p in crossings if p in back]
        else:
            cost, done, edits, state = heapq.heappop(behind)
            place = (len(turns) - done, state)
            if place in back:
                continue
            back[place] = cost, edits
            crossings = [(cost, edits, place)]
            for more, edit, before in back_edges.get(place, ()):
                heapq.heappush(behind, (cost + more, len(turns) - before[0], edit + edits, before[1]))
                crossings.append((cost + more, edit + edits, before))
            joined = [(front[p][0] + c, front[p][1] + e) for c, e, p in crossings if p in front]
        best = min([*joined, best] if best else joined, default=None)
    return best


def _chain(blocks: list[dict[tuple[int, int], Way]]) -> dict[tuple[int, int], Way]:
    """Ways through several blocks, halves first, so that edits are not copied again for every block."""
    if len(blocks) == 1:
        return blocks[0]
    left, right = _chain(blocks[:len(blocks) // 2]), _chain(blocks[len(blocks) // 2:])
    joined: dict[tuple[int, int], Way] = {}
    for (a, b), (cost, edits) in left.items():
        for (c, d), (more, rest) in right.items():
            if b == c:
                way = cost + more, edits + rest
                joined[a, d] = min(joined.get((a, d), way), way)
    return joined


_WAYS = T.ArrayType(T.StructType([T.StructField("enter", T.IntegerType()), T.StructField("leave", T.IntegerType()),
                                  T.StructField("cost", T.LongType()), T.StructField("edits", T.StringType())]))


@F.arrow_udf(_WAYS)
def _block_ways(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Ways through blocks of turns; a conversation of one block needs only those from start to a sound end."""
    for turns, alone in batches:
        out = []
        for text, whole in zip(turns.to_pylist(), alone.to_pylist()):
            pairs = [(START, SOUND)] if whole else [(a, (b,)) for a in range(4) for b in range(4)]
            ways = [(a, b[-1], cheapest(text, a, b)) for a, b in pairs]
            out.append([{"enter": a, "leave": b, "cost": w[0], "edits": w[1]} for a, b, w in ways if w])
        yield pa.array(out, pa.list_(pa.struct([("enter", pa.int32()), ("leave", pa.int32()), ("cost", pa.int64()),
                                                ("edits", pa.string())])))


@F.arrow_udf(T.StructType([T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType())]))
def _joined_ways(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The cheapest way through all blocks of a conversation."""
    for conversations in batches:
        out = []
        for blocks in conversations.to_pylist():
            ways = _chain([{(w["enter"], w["leave"]): (w["cost"], w["edits"]) for w in b} for b in blocks])
            cost, audit = min(w for (a, b), w in ways.items() if a == START and b in SOUND)
            out.append({"cost": cost, "audit": audit})
        yield pa.array(out, pa.struct([("cost", pa.int64()), ("audit", pa.string())]))


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Turns in order (``place`` from 0) with their first fault and whether their role may not follow.

    Returns conv_id, turn, role, text, place, fault and illegal.  Null roles
    and texts count as one space.  Turns of one number are ordered by role and
    text.  Equal turns are found within the partition of their conversation,
    which is sorted on disk where it is long.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text")).repartition("conv_id")
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    equal = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    end = F.substring(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), -1, 1)
    initial = F.substring("role", 1, 1)
    fault = (F.when(blank, "blank").when(F.row_number().over(equal) > 1, "duplicate")
             .when(~end.isin(".", "!", "?"), "truncated"))
    pair = F.concat(F.lag(initial).over(in_order), initial)
    return rows.withColumn("fault", fault).withColumns({
        "place": F.row_number().over(in_order) - 1, "illegal": F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False))})


def find_repairs(numbered: DataFrame) -> DataFrame:
    """Per conversation of ``numbered_turns``: counts of its faults, the cheapest cost and the edits (``audit``)."""
    initial = F.substring("role", 1, 1)
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), "x").when(~initial.isin("s", "u", "a"), "o")
              .otherwise(initial))
    letter = F.when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    count = lambda fault: F.count_if(F.col("fault") == fault)
    # One row per block of turns, whose letters are ordered by place.
    blocks = numbered.groupBy("conv_id", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", letter.alias("letter")))).alias("letters"),
        F.min("turn").alias("low"), F.max("turn").alias("high"),
        *(count(f).alias(f) for f in ("blank", "duplicate", "truncated")), F.count_if("illegal").alias("illegal"))
    ends = F.max("block").over(Window.partitionBy("conv_id")) == 0
    searched = blocks.withColumn("ways", _block_ways(F.array_join("letters.letter", ""), ends))
    found = searched.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("block", "ways"))).alias("blocks"),
        F.min("low").alias("low"), F.max("high").alias("high"),
        *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")))
    numbers = numbered.where("turn is not null").select("conv_id", "turn").distinct().groupBy("conv_id").agg(
        F.count("*").alias("numbers"))
    return found.join(numbers, "conv_id", "left").withColumn("best", _joined_ways("blocks.ways")).select(
        "conv_id", F.coalesce(F.col("high") - F.col("low") + 1 - F.col("numbers"), F.lit(0)).alias("gaps"),
        "blank", "duplicate", "truncated", "illegal", "best.cost", "best.audit")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns of repaired conversations; each comes as its audit first and then its turns in order."""
    conversation, audit, at, state = None, "", 0, START
    for batch in batches:
        out: list[tuple[int, str, str]] = []

        def insertions() -> None:
            nonlocal at, state
            while at < len(audit) and audit[at] == "I":
                out.append((conversation, ROLE_NAMES[_NEXT[state]], ""))
                at, state = at + 1, _AFTER[_NEXT[state]]

        for row in batch.to_pylist():
            if row["place"] < 0:
                conversation, audit, at, state = row["conv_id"], row["audit"], 0, START
            else:
                edit, at = audit[at], at + 1
                if edit != "D":
                    initial = row["role"][:1] if edit == "K" else _NEXT[state]
                    out.append((conversation, row["role"] if edit == "K" else ROLE_NAMES[initial], row["text"]))
                    state = _AFTER[initial]
            insertions()
        columns = list(zip(*out)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.string())],
            ["conv_id", "role", "text"])


def repaired_turns(numbered: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: conv_id, role and text.

    Each conversation's turns follow one another in order within one
    partition; they are streamed, never held together.
    """
    turns = numbered.select("conv_id", "place", "role", "text", F.lit(None).cast("string").alias("audit"))
    heads = repairs.select("conv_id", F.lit(-1).alias("place"), F.lit(None).cast("string").alias("role"),
                           F.lit(None).cast("string").alias("text"), "audit")
    return turns.unionByName(heads).repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(
        _apply, "conv_id bigint, role string, text string")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reports on the conversations of ``turns`` (conv_id, turn, role, text), and their repaired turns.

    Turns without a ``conv_id`` belong to no conversation and are left out.
    A report has conv_id, gaps (turn numbers missing between the first and the
    last), blank, duplicate, truncated, illegal (neighbours whose roles may not
    follow), cost and audit (the initials of the edits in order).
    """
    rows = turns.where("conv_id is not null").withColumn("conv_id", F.col("conv_id").cast("long"))
    numbered = stage(numbered_turns(rows), "numbered-turns")
    repairs = stage(find_repairs(numbered), "conversation-repairs")
    return repairs, repaired_turns(numbered, repairs)
