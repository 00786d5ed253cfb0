"""Each thread's most related threads: busy users, ties and agreement with plain counts."""

from __future__ import annotations

import random
from threading import Timer

import pytest
from pyspark.sql import functions as F

from orgyard.operators.cooccurrence import top_related

from .support import spark_rows


def _plain(pairs: set, k: int) -> list:
    users: dict = {}
    for thread, user in pairs:
        users.setdefault(thread, set()).add(user)
    out = []
    for t in users:
        shared = sorted((-len(users[t] & users[o]), o) for o in users if o != t and users[t] & users[o])
        out += [(t, i + 1, o, -n) for i, (n, o) in enumerate(shared[:k])]
    return sorted(out)


@pytest.mark.parametrize("busy_users", [1, 3, 8])
def test_lists_do_not_depend_on_which_users_are_busy(spark, busy_users):
    rng = random.Random(busy_users)
    pairs = {(f"t{i}", f"u{u}") for u in range(5) for i in range(40) if rng.random() < 0.8 / (u + 1)}
    pairs |= {(f"t{rng.randint(1, 40)}", f"u{rng.randint(5, 40)}") for _ in range(90)}
    got = top_related(spark.createDataFrame(sorted(pairs), "thread_id string, user_id string"), 4, busy_users)
    assert spark_rows(got) == _plain(pairs, 4)


def test_a_user_in_very_many_threads_does_not_pair_them_all(spark):
    """The user's threads make 1.2 billion pairs; 10 rows for each thread are wanted."""
    threads = spark.range(50_000).select(F.format_string("t%05d", "id").alias("thread_id"), F.lit("u1").alias("user_id"))
    stop = Timer(90, spark.sparkContext.cancelAllJobs)
    stop.start()
    try:
        got = top_related(threads, 10).agg(F.count(F.lit(1)), F.max("related_id"), F.max("shared_users")).first()
    finally:
        stop.cancel()
    assert tuple(got) == (500_000, "t00010", 1)
