"""Equi-joins that stay balanced when one key holds a large share of rows.

Adaptive execution splits a skewed join partition by its input size, which
helps many-to-one joins.  A many-to-many join on a hot key (a user who posted
in thousands of threads, joined with itself) instead produces
``left_rows(key) * right_rows(key)`` output rows in whichever task owns the
key.  :func:`split_hot_key_join` spreads such keys:

1. find the hot keys of the left side: those with more than ``T`` rows, where
   ``T`` is at least one ``MOST_HOT_KEYS``-th of all its rows.  So there are never
   more than ``MOST_HOT_KEYS`` of them, whatever the data, and their table is
   broadcast;
2. each hot key with ``c`` left rows is split ``ceil(c / T)`` ways: its left rows
   get a deterministic salt from a row hash, its right rows are replicated once
   per salt;
3. the join runs on ``(key, salt)``, so the hot key's output is produced by
   ``s`` tasks.  Cold keys keep salt 0 and are not replicated.

:func:`frequent_keys` finds the hot keys without counting every key, for tables
with so many distinct ones that the counts would be a costly shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_HOT_ROWS = 2_000
MOST_HOT_KEYS = 10_000
#: A sketch finds the keys that hold more than one such part of the rows, and keeps
#: count of ten times as many.
MOST_FREQUENT_KEYS = 1_000


def hot_keys(df: DataFrame, key: str, min_hot_rows: int = MIN_HOT_ROWS,
             most_hot_keys: int = MOST_HOT_KEYS) -> DataFrame:
    """``(key, _split)`` for the keys with more than ``min_hot_rows`` rows and
    more than one ``most_hot_keys``-th of all rows, so fewer than that many."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    least = F.greatest(F.lit(float(min_hot_rows)), total / F.lit(most_hot_keys))
    return (counts.where(F.col("_n") > least)
            .select(key, F.ceil(F.col("_n") / least).cast("int").alias("_split")))


def frequent_keys(df: DataFrame, key: str, min_hot_rows: int = MIN_HOT_ROWS) -> DataFrame:
    """``(key, _split)`` as from :func:`hot_keys`, found in one scan: each task sends
    on a sketch of bounded size.  Its counts may be a little off, which moves no row
    of a join to a wrong result, only the number of ways that a key is split."""
    found = df.agg(F.count(F.lit(1)).alias("_rows"), F.expr(
        f"approx_top_k(`{key}`, {MOST_FREQUENT_KEYS}, {10 * MOST_FREQUENT_KEYS})").alias("_found"))
    least = F.greatest(F.lit(float(min_hot_rows)), F.col("_rows") / F.lit(MOST_FREQUENT_KEYS))
    return (found.select(least.alias("_least"), F.explode("_found").alias("_key"))
            .where("_key.item is not null and _key.count > _least")
            .select(F.col("_key.item").alias(key), F.ceil(F.col("_key.count") / F.col("_least")).cast("int").alias("_split")))


def split_hot_key_join(left: DataFrame, right: DataFrame, key: str | list[str], how: str = "inner",
                       min_hot_rows: int = MIN_HOT_ROWS,
                       hot: DataFrame | None = None) -> DataFrame:
    """``left.join(right, key, how)`` with hot keys of ``left`` split.

    ``how`` is ``inner`` or ``left`` (every left row keeps exactly one salt,
    so left-preserving joins stay correct).  Key nulls never match, as in a
    plain equi-join.  Of several key columns, the first tells the hot keys.
    ``hot`` may pass a table from :func:`frequent_keys`, or from :func:`hot_keys`
    computed earlier (for a left side that is joined many times, such as a
    history table joined once per micro-batch).
    """
    keys = [key] if isinstance(key, str) else list(key)
    if hot is None:
        hot = hot_keys(left, keys[0], min_hot_rows=min_hot_rows)
    hot = F.broadcast(hot)
    salt = F.when(F.col("_split").isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.col("_split")))
    l2 = left.join(hot, keys[0], "left").withColumn("_salt", salt.cast("int")).drop("_split")
    fan = F.when(F.col("_split").isNull(), F.array(F.lit(0))).otherwise(
        F.sequence(F.lit(0), F.col("_split") - 1))
    r2 = right.join(hot, keys[0], "left").withColumn("_salt", F.explode(fan)).drop("_split")
    return l2.join(r2, [*keys, "_salt"], how).drop("_salt")
