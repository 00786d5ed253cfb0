"""Conversations with missing, repeated or misnamed turns, mended at the least cost.

A sound conversation is empty, or it is a system turn, if any, and then pairs of
a user and an assistant turn.  Each turn is kept (K, free), given the role that
fits (R, 2) or deleted (D, 3), and empty turns are inserted anywhere (I, 2).  Blank
turns and repeats must be deleted; a turn without a closing mark costs 1 unless it is.
Among the cheapest repairs, the one whose letters come first in ASCII is taken.

That is a shortest path through the turns, walked in blocks of about the square
root of a conversation's length, so that no task holds a whole long one:

1. Each block says what it costs to get from any state to any other.
2. Added up from the end, that gives the costs of all that follows, stored
   only at the ends of blocks.
3. Each block works out its inner costs again from its end, and walks forward by
   the least letter that lies on a cheapest path, once for each state it may be
   entered in.  The walk that joins on to the block before is taken.

Only one letter for each turn takes part; texts are met again at the end, and only
those that stay.

Defined results: a null role or text is empty; turns go by number, null first,
and those that share one by role and a digest of the text; a null ``conv_id``
is a conversation like any other.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orgyard.functions.text import WHITESPACE
from orgyard.llm.common import checkpointed, join_same, stored
from orgyard.operators.ordering import with_group_position

RELABEL, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
#: Least number of turns in a block.
BLOCK = 512
LEGAL = ("su", "ua", "au")

# What a conversation has come to, by its last turn.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
ENDS = (START, ASSISTANT)
#: What a turn makes of each state if it gets the role that fits.
FITTING = (USER, USER, ASSISTANT, USER)
#: What it makes of the states in which its own role fits.
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: A turn that must go, the end of a conversation, and other roles.
GONE, END, OTHER = "x", ".", "-"
FINISHED = (0.0, inf, inf, inf)


def _edits(turn: str, state: int):
    """``letter, cost, next state`` of what can be done with a turn, by letter.  A
    turn is the initial of its role, a capital if it is cut off."""
    if turn == END:
        return [("", 0, START)] if state in ENDS else []
    edits, late = [("D", DELETE, state)], CUT_OFF * (turn.isupper() or turn == "_")
    if turn != GONE:
        if state in KEPT.get(turn.lower(), {}):
            edits.append(("K", late, KEPT[turn.lower()][state]))
        edits.append(("R" + "ua"[FITTING[state] == ASSISTANT], RELABEL + late, FITTING[state]))
    return edits


@lru_cache(1 << 16)
def _before(turn: str, after: tuple) -> tuple[float, tuple]:
    """The costs to the end for each state before a turn, from those after it: the
    least, and how much more each is."""
    costs = [min((cost + after[to] for _, cost, to in _edits(turn, state)), default=inf) for state in STATES]
    for _ in range(2):
        costs = [min(cost, INSERT + costs[to]) for cost, to in zip(costs, FITTING)]
    least = min(costs)
    return least, tuple(cost - least if least < inf else 0.0 for cost in costs)


@lru_cache(1 << 16)
def _step(turn: str, after: tuple, state: int) -> tuple[str, int]:
    """The letters for one turn, inserted ones before it included, and the next state."""
    least, more = _before(turn, after)
    letters = ""
    while True:
        tight = [(letter, to, True) for letter, cost, to in _edits(turn, state) if cost + after[to] == least + more[state]]
        if INSERT + more[FITTING[state]] == more[state]:
            tight.append(("I" + "ua"[FITTING[state] == ASSISTANT], FITTING[state], False))
        letter, state, done = min(tight)
        letters += letter
        if done:
            return letters, state


def costs_before(turns: str, after: tuple) -> list[float]:
    """The costs to the end for each state before ``turns``."""
    total = 0.0
    for turn in reversed(turns):
        cost, after = _before(turn, after)
        total += cost
    return [total + more for more in after]


def walks(turns: str, after: tuple) -> list[tuple[int, str]]:
    """For each state before ``turns``: the state behind them, and the letters for
    each turn, separated by blanks."""
    least = min(after)
    behind = [tuple(cost - least for cost in after)]
    for turn in reversed(turns):
        behind.append(_before(turn, behind[-1])[1])
    out = []
    for state in STATES:
        letters = []
        for turn, after in zip(turns, behind[-2::-1]):
            done, state = _step(turn, after, state)
            letters.append(done)
        out.append((state, " ".join(letters)))
    return out


@F.arrow_udf(T.ArrayType(T.ArrayType(T.DoubleType())))
def _crossing(turns: pa.Array) -> pa.Array:
    """For each state behind a block, the costs from each state before it."""
    ends = [tuple(0.0 if state == end else inf for state in STATES) for end in STATES]
    return pa.array([[costs_before(t, end) for end in ends] for t in turns.to_pylist()], pa.list_(pa.list_(pa.float64())))


@F.arrow_udf(T.ArrayType(T.ArrayType(T.DoubleType())))
def _checkpoints(crossings: pa.Array) -> pa.Array:
    """From the crossings of a conversation's blocks, the costs to its end before
    the first block and behind each."""
    out = []
    for blocks in crossings.to_pylist():
        costs = [list(FINISHED)]
        for block in reversed(blocks):
            costs.append([min(block[end][state] + costs[-1][end] for end in STATES) for state in STATES])
        out.append(costs[::-1])
    return pa.array(out, pa.list_(pa.list_(pa.float64())))


_WALK = T.ArrayType(T.StructType([T.StructField("state", T.IntegerType()), T.StructField("letters", T.StringType())]))


@F.arrow_udf(_WALK)
def _walks(turns: pa.Array, after: pa.Array) -> pa.Array:
    return pa.array([[{"state": s, "letters": x} for s, x in walks(t, tuple(a))]
                     for t, a in zip(turns.to_pylist(), after.to_pylist())],
                    pa.list_(pa.struct([("state", pa.int32()), ("letters", pa.string())])))


def _in_order(blocks: DataFrame, value: Column) -> DataFrame:
    """``conv_id, all``: the blocks' values of each conversation, in order."""
    return blocks.groupBy("conv_id").agg(F.transform(F.array_sort(F.collect_list(F.struct(
        "block", value.alias("value")))), lambda b: b["value"]).alias("all"))


def placed(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text_key, pos, fault, initial``: all turns in
    order, with their first fault (``blank``, ``duplicate``, ``truncated``)."""
    text = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITESPACE))
    small = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("text_key"), (text == "").alias("blank"),
        F.right(text, F.lit(1)).isin(".", "!", "?").alias("closed"))
    rows = with_group_position(small, ["conv_id"], [F.asc_nulls_first("turn"), F.asc("role"), F.asc("text_key")])
    same = ["conv_id", "role", "text_key"]
    rows = join_same(rows, rows.groupBy(*same).agg(F.min("pos").alias("first")), same)
    initial = F.left("role", F.lit(1))
    return rows.select(
        "conv_id", "turn", "role", "text_key", "pos",
        F.when(F.col("blank"), "blank").when(F.col("pos") > F.col("first"), "duplicate")
        .when(~F.col("closed"), "truncated").alias("fault"),
        F.when(initial.isin(*KEPT), initial).otherwise(OTHER).alias("initial"))


def in_blocks(rows: DataFrame, least: int = BLOCK) -> DataFrame:
    """``conv_id, block, start, turns, initials`` and counts of faults, with a
    block for about the square root of a conversation's turns."""
    sizes = rows.groupBy("conv_id").agg(F.greatest(F.lit(least), F.ceil(F.sqrt(F.count(F.lit(1))))).alias("step"))
    cut_off = F.when(F.col("initial") == OTHER, "_").otherwise(F.upper("initial"))
    turn = (F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", cut_off)
            .otherwise(F.col("initial")))
    letters = lambda name: F.array_join(F.transform("all", lambda r: r[name]), "").alias(name + "s")
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    return (join_same(rows, sizes, ["conv_id"]).withColumn("block", F.floor((F.col("pos") - 1) / F.col("step")))
            .groupBy("conv_id", "block")
            .agg(F.array_sort(F.collect_list(F.struct("pos", turn.alias("turn"), "initial"))).alias("all"),
                 count("blank"), count("duplicate"), count("truncated"))
            .select("conv_id", "block", F.col("all")[0]["pos"].alias("start"), letters("turn"), letters("initial"),
                    "blank", "duplicate", "truncated"))


def repairs(blocks: DataFrame) -> DataFrame:
    """``conv_id, block, start, letters, cost``: what is done with the turns of
    each block of :func:`in_blocks`, and what the whole conversation costs."""
    last = blocks.groupBy("conv_id").agg(F.max("block").alias("last"))
    ended = join_same(blocks, last, ["conv_id"]).select(
        "conv_id", "block", "start", F.concat("turns", F.when(F.col("block") == F.col("last"), END).otherwise("")).alias("turns"))
    costs = _in_order(ended, _crossing("turns")).select("conv_id", _checkpoints("all").alias("costs"))
    costs = costs.select("conv_id", F.col("costs")[0][START].cast("long").alias("cost"),
                         F.posexplode(F.slice("costs", 2, F.size("costs") - 1)).alias("block", "after"))
    walked = stored(join_same(ended, costs, ["conv_id", "block"]).withColumn("walks", _walks("turns", "after")), "walks")
    entered = F.aggregate("all", F.array(F.lit(START)), lambda found, behind: F.concat(
        found, F.array(behind[F.element_at(found, -1)])))
    states = _in_order(walked, F.col("walks.state")).select("conv_id", F.posexplode(entered).alias("block", "entry"))
    return join_same(walked, states, ["conv_id", "block"]).select(
        "conv_id", "block", "start", F.col("walks")[F.col("entry")]["letters"].alias("letters"), "cost")


def repaired(turns: DataFrame, rows: DataFrame, done: DataFrame) -> DataFrame:
    """``conv_id, pos, part, edit, role, text``: the turns of the mended conversations, in
    order of ``pos`` and ``part``, from :func:`placed` and :func:`repairs`."""
    edits = (done.select("conv_id", "start", F.posexplode(F.split("letters", " ")).alias("at", "letters"))
             .select("conv_id", (F.col("start") + F.col("at")).alias("pos"),
                     F.posexplode(F.regexp_extract_all("letters", F.lit("([IKR][ua]?)"))).alias("part", "edit")))
    role = F.when(F.endswith("edit", F.lit("u")), "user").when(F.endswith("edit", F.lit("a")), "assistant")
    inserted = edits.where(F.startswith("edit", F.lit("I"))).select(
        "conv_id", "pos", "part", F.lit("I").alias("edit"), role.alias("role"), F.lit("").alias("text"))
    # No two turns that stay are alike in role and text, as repeats are deleted.
    texts = (turns.select("conv_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
             .withColumn("text_key", F.md5(F.col("text").cast("binary"))).dropDuplicates(["conv_id", "role", "text_key"]))
    stay = join_same(edits.where(~F.startswith("edit", F.lit("I"))), rows.select("conv_id", "pos", "role", "text_key"),
                     ["conv_id", "pos"], "inner")
    stay = join_same(stay, texts, ["conv_id", "role", "text_key"], "inner").select(
        "conv_id", "pos", "part", F.left("edit", F.lit(1)).alias("edit"), F.coalesce(role, "role").alias("role"), "text")
    return stay.unionByName(inserted)


def text_digests(mended: DataFrame) -> DataFrame:
    """``conv_id, digest``: the SHA-256 of each conversation's ``role:text`` lines,
    taken turn by turn, so that no conversation is held in memory."""
    def digests(batches):
        current, digest = None, None
        for batch in batches:
            ids, found = [], []
            for conv, line in zip(batch.column("conv_id").to_pylist(), batch.column("line")):
                if digest is None or conv != current:
                    if digest:
                        ids.append(current)
                        found.append(digest.hexdigest())
                    current, digest = conv, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.as_py().encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.string())], ["conv_id", "digest"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "digest"])
    lines = (mended.repartition("conv_id").sortWithinPartitions("conv_id", "pos", "part")
             .select(F.col("conv_id").cast("long"), F.concat_ws(":", "role", "text").alias("line")))
    return lines.mapInArrow(digests, "conv_id long, digest string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """For each ``conv_id`` of ``conversations``: the faults of its ``turns``, the
    cheapest repair and a digest of the result."""
    rows = checkpointed(placed(turns))
    blocks = stored(in_blocks(rows), "blocks")
    done = stored(repairs(blocks), "repairs")
    numbers = rows.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    heads = blocks.select("conv_id", (F.col("block") - 1).alias("block"), F.left("initials", F.lit(1)).alias("next"))
    run = F.concat("initials", F.coalesce("next", F.lit("")))
    illegal = F.length(run) - 1 - F.regexp_count(run, F.lit(f"(?={'|'.join(LEGAL)})"))
    faults = (join_same(blocks, heads, ["conv_id", "block"]).groupBy("conv_id")
              .agg(*[F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated")],
                   F.sum(illegal).cast("long").alias("illegal")))
    audits = _in_order(done, F.regexp_replace("letters", "[ ua]", "")).select(
        "conv_id", F.array_join("all", "").alias("audit"))
    costs = done.where("block = 0").select("conv_id", "cost")
    out = conversations.select(F.col("conv_id").cast("long")).distinct()
    for part in (numbers, faults, costs, audits, text_digests(repaired(turns, rows, done))):
        out = join_same(out, part, ["conv_id"])
    zero = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return out.select("conv_id", *map(zero, ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                      F.coalesce("audit", F.lit("")).alias("audit"),
                      F.coalesce("digest", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
