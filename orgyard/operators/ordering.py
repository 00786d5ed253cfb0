"""Ordered positions and ranks without a single-task window.

A ``row_number()`` window with no partition (or with a hot partition key)
moves every row of that partition into one task.  These operators instead
sort with Spark's range-partitioned ``orderBy`` and number rows from per-task
counts:

1. sort globally (range partitioning spreads the rows over many tasks),
2. tag each row with its task number and its index inside the task
   (``monotonically_increasing_id`` packs both) and store the tagged rows in the
   checkpoint folder,
3. count rows per task (one small row per task), turn the counts into
   starting offsets and broadcast them back (their size is bounded by the
   number of tasks, not by the data).

Positions inside groups and competition ranks follow from group minima of the
global position, computed with ordinary partial aggregation, so a hot group is
never funnelled into one task either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orgyard.session import checkpoint_root

_INDEX_BITS = 33
_INDEX_MASK = (1 << _INDEX_BITS) - 1


def _row_hash(df: DataFrame) -> Column:
    """Deterministic last sort key: lets equal keys spread over range
    partitions while leaving the order among them arbitrary."""
    return F.xxhash64(*[F.col(c) for c in df.columns])


def with_position(df: DataFrame, order: list, name: str = "pos") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``order`` is a list of sort expressions (``F.desc('x')``, ``F.asc('y')``).
    Rows equal in every sort key get consecutive positions in an arbitrary
    order.  The result is also sorted by position within each task.
    """
    ordered = df.orderBy(*order, _row_hash(df))
    # Counted and numbered from one stored copy: a second run of the sort may
    # deal its tasks differently.
    checkpoint_root(df.sparkSession)
    tagged = (ordered.withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
              .withColumn("_task", F.shiftright("_mid", _INDEX_BITS))
              .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit(_INDEX_MASK))))
    counts = tagged.groupBy("_task").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_task", F.coalesce(F.sum("_n").over(before), F.lit(0))
                            .alias("_offset"))
    # One row per task of the sort: bounded by the partition count.
    out = tagged.join(F.broadcast(offsets), "_task")
    out = out.withColumn(name, F.col("_offset") + F.col("_idx") + F.lit(1))
    return out.drop("_mid", "_task", "_idx", "_offset")


def _join_group_minimum(df: DataFrame, keys: list, value: str, name: str) -> DataFrame:
    """Join to every row the least ``value`` of its ``keys`` group (null keys
    form their own group)."""
    renamed = [f"_k{i}" for i in range(len(keys))]
    mins = (df.groupBy(*[F.col(k).alias(r) for k, r in zip(keys, renamed)])
            .agg(F.min(value).alias(name)))
    cond = None
    for k, r in zip(keys, renamed):
        c = df[k].eqNullSafe(mins[r])
        cond = c if cond is None else cond & c
    return df.join(mins, cond, "inner").drop(*renamed)


def with_group_position(df: DataFrame, groups: list, order: list,
                        name: str = "pos") -> DataFrame:
    """Add ``name``: 1-based position of each row inside its group.

    Positions come from one global sort by ``groups`` then ``order``; the
    first global position of each group is found by aggregation and joined
    back, so even a group holding most rows is processed by many tasks.
    """
    glob = with_position(df, [F.asc_nulls_first(g) for g in groups] + list(order), "_gpos")
    out = _join_group_minimum(glob, groups, "_gpos", "_gfirst")
    return (out.withColumn(name, F.col("_gpos") - F.col("_gfirst") + F.lit(1))
            .drop("_gpos", "_gfirst"))


def with_group_rank(df: DataFrame, groups: list, order: list, tie_keys: list,
                    name: str = "rank") -> DataFrame:
    """Add ``name``: competition rank inside each group (ties share a rank,
    the next rank is skipped).  ``tie_keys`` are the columns ``order`` sorts on;
    rows equal in them tie."""
    glob = with_position(df, [F.asc_nulls_first(g) for g in groups] + list(order), "_gpos")
    out = _join_group_minimum(glob, groups, "_gpos", "_gfirst")
    out = _join_group_minimum(out, groups + tie_keys, "_gpos", "_tfirst")
    return (out.withColumn(name, F.col("_tfirst") - F.col("_gfirst") + F.lit(1))
            .drop("_gpos", "_gfirst", "_tfirst"))
