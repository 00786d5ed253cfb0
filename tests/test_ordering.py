"""Positions and ranks from the ordering operators equal plain Python sorting,
with one group holding most rows spread over many sort tasks."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from orgyard.operators.ordering import with_group_position, with_group_rank, with_position

from .support import spark_rows


def _rows(n=3000, seed=7):
    rng = random.Random(seed)
    # Made-up (group, value, label) rows: group "hot" holds most of them,
    # values repeat so ties occur, one group is null.
    out = []
    for i in range(n):
        g = "hot" if rng.random() < 0.8 else rng.choice(["a", "b", None])
        out.append((g, rng.randint(0, 50), f"x{i:05d}"))
    return out


def test_global_position(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v int, label string").repartition(13)
    got = spark_rows(with_position(df, [F.desc("v"), F.asc("label")]).select("pos", "label"))
    want = sorted(rows, key=lambda r: (-r[1], r[2]))
    assert got == [(i + 1, r[2]) for i, r in enumerate(want)]


def test_group_position_and_rank(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v int, label string").repartition(11)
    pos = {lab: p for p, lab in spark_rows(
        with_group_position(df, ["g"], [F.desc("v"), F.asc("label")]).select("pos", "label"))}
    rank = {lab: r for r, lab in spark_rows(
        with_group_rank(df, ["g"], [F.desc("v")], ["v"], "rank").select("rank", "label"))}
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    for members in groups.values():
        ordered = sorted(members, key=lambda r: (-r[1], r[2]))
        for i, r in enumerate(ordered):
            assert pos[r[2]] == i + 1
            assert rank[r[2]] == 1 + sum(1 for o in members if o[1] > r[1])


def test_positions_are_dense_after_union_and_join(spark):
    """Three million rows, ranked twice and combined before any action."""
    df = spark.range(3_000_000).select(F.xxhash64("id").alias("v"))
    first = with_position(df.repartition(16), [F.desc("v")])
    both = first.union(with_position(df, [F.asc("v")])).groupBy("pos").count()
    n, least, most, twice = both.agg(F.count("*"), F.min("pos"), F.max("pos"), F.sum((F.col("count") == 2).cast("int"))).first()
    assert (n, least, most, twice) == (3_000_000, 1, 3_000_000, 3_000_000)
