"""Forum jobs: known answers on a small post log and agreement with SQL on
the sample tables."""

from __future__ import annotations

import os
import re
import tempfile

import pytest

from orgyard.operators import cooccurrence as C
from orgyard.plans import threads as T

from . import fixtures as fx
from .conftest import data_root
from .support import assert_same_rows, duck, spark_rows


def test_related_threads_small_in_order(spark):
    got = [tuple(r) for r in T.related_threads(fx.posts(spark), "t1").orderBy("pos").collect()]
    assert got == [(1, "t1", 3), (2, "t2", 2), (3, "t10", 1), (4, "t9", 1)]


@pytest.mark.parametrize("seed", ["t404", None, "  "])
def test_unknown_or_missing_seed_is_empty(spark, seed):
    assert T.related_threads(fx.posts(spark), seed).count() == 0


def test_staged_job_round_trips(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="orgyard-test-"), "run")
    ranked = T.related_threads_staged(spark, fx.posts(spark), out, "t1")
    assert [tuple(r) for r in ranked.orderBy("pos").collect()] == \
        [(1, "t1", 3), (2, "t2", 2), (3, "t10", 1), (4, "t9", 1)]
    lines = [r.value for r in spark.read.text(os.path.join(out, "ranked")).collect()]
    assert lines == ["t1\t3", "t2\t2", "t10\t1", "t9\t1"]


def _within(e, x):
    return abs(e - x) <= 0.15 * x + 1, abs(e - x) <= max(1, 0.05 * x)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_approximate_counts_within_bounds(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    exact = dict(spark_rows(T.thread_user_counts_job(spark, folder).select("thread_id", "users")))
    est = dict(spark_rows(T.thread_user_counts_approx_job(spark, folder)))
    assert set(exact) == set(est)
    checks = [_within(est[t], exact[t]) for t in exact]
    assert all(a for a, _ in checks)
    assert sum(b for _, b in checks) >= 0.95 * len(checks)
    rel = {t: n for _, t, n in spark_rows(T.related_threads_job(spark, folder))}
    rel_est = {t: n for _, t, n in spark_rows(T.related_threads_approx_job(spark, folder))}
    assert set(rel) == set(rel_est)
    checks = [_within(rel_est[t], rel[t]) for t in rel]
    assert all(a for a, _ in checks)
    assert sum(b for _, b in checks) >= 0.95 * len(checks)


def test_daily_activity_takes_more_tasks_for_more_posts(spark):
    posts = fx.posts(spark, [(f"t{i % 7}", f"u{i}") for i in range(200)])
    few, many = T.thread_daily_activity(posts), T.thread_daily_activity(posts, rows_per_task=10)
    assert spark_rows(few) == spark_rows(many)
    assert re.search(r"thread_id\S*, day\S*, 21\)", many._jdf.queryExecution().executedPlan().toString())


def test_shared_users_over_several_tasks(spark, monkeypatch):
    """Users in many threads, whose lists go to many tasks, give the same pairs and ranks."""
    pairs = [(f"t{i}", u) for i in range(40) for u in ["all", f"u{i % 3}", f"v{i % 7}"]]
    users = {t: {u for s, u in pairs if s == t} for t, _ in pairs}
    monkeypatch.setattr(C, "MEETINGS_PER_TASK", 100)
    monkeypatch.setattr(C, "MANY_PARTS", 3)
    posts = fx.posts(spark, pairs + pairs[:20])
    assert sorted(map(tuple, T.thread_pair_shared_users(posts).collect())) == sorted(
        (a, b, len(users[a] & users[b])) for a in users for b in users if a < b)
    seeds = spark.createDataFrame([("t1",), (" t7 ",), ("t7",), ("none",), (None,)], "thread_id string")
    ranked = lambda s: sorted((-len(users[s] & users[t]), t) for t in users)
    assert sorted(map(tuple, T.related_threads_batch(posts, seeds).collect())) == [
        (s, i, t, -n) for s in ("t1", "t7") for i, (n, t) in enumerate(ranked(s), 1)]


CASES = [
    (T.related_threads_cohort_job, T.RELATED_THREADS_COHORT_SQL),
    (T.related_threads_job, T.RELATED_THREADS_SQL),
    (T.related_threads_report_job, T.RELATED_THREADS_REPORT_SQL),
    (T.related_threads_batch_job, T.RELATED_THREADS_BATCH_SQL),
    (T.thread_user_counts_job, T.THREAD_USER_COUNTS_SQL),
    (T.user_thread_counts_job, T.USER_THREAD_COUNTS_SQL),
    (T.posts_dedup_job, T.POSTS_DEDUP_SQL),
    (T.thread_pair_shared_users_job, T.THREAD_PAIR_SHARED_USERS_SQL),
    (T.thread_top_related_job, T.THREAD_TOP_RELATED_SQL),
    (T.late_posts_job, T.LATE_POSTS_SQL),
    (T.thread_daily_activity_job, T.THREAD_DAILY_ACTIVITY_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, folder_name):
    folder = os.path.join(data_root(), folder_name)
    assert_same_rows(job(spark, folder), duck(folder), sql)



def test_day_buckets_ignore_session_time_zone(spark, sf01):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        shifted = spark_rows(T.thread_daily_activity_job(spark, sf01))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert shifted == spark_rows(T.thread_daily_activity_job(spark, sf01))
