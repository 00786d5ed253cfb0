"""Trends, retention, communities, pay bands and the pay pattern."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from orgyard import schemas
from orgyard.plans import  trends
from .conftest import data_root
from .support import assert_same_rows, duck

FOLDERS = ["sf0.01", "odd"]
CASES = [(trends.trending_threads_job, trends.TRENDING_THREADS_SQL), (trends.user_retention_job, trends.USER_RETENTION_SQL)]


@pytest.mark.parametrize("folder_name", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, folder_name):
    folder = os.path.join(data_root(), folder_name)
    assert_same_rows(job(spark, folder), duck(folder), sql)


def test_a_user_who_stays_changes_a_thread_twice(spark):
    """Posts on 300 days in a row: users change on the first day and a week after the last."""
    day = dt.datetime(2015, 3, 1, 12)
    rows = [("t1", "u1", day + dt.timedelta(days=i), day + dt.timedelta(days=i)) for i in range(300)]
    posts = spark.createDataFrame(rows, schemas.POSTS)
    first, end = day.date(), (day + dt.timedelta(days=306)).date()
    assert sorted(map(tuple, trends.weekly_changes(posts).collect())) == [("t1", first, 1), ("t1", end, -1)]
    assert trends.trending_threads(posts).count() == 7


def _plain_communities(pairs, rounds):
    links = sorted(set(pairs))
    of = {"t": {t: t for t, _ in links}, "u": {}}
    degree = Counter(t for t, _ in links) + Counter(u for _, u in links)

    def turn(side, labels):
        into, size = defaultdict(Counter), Counter()
        for t, u in links:
            me, other = (u, t) if side == "u" else (t, u)
            into[me][labels[other]] += 1
            size[labels[other]] += 1
        return {me: min(c, key=lambda name: (degree[me] * size[name] - len(links) * c[name], name)) for me, c in into.items()}
    for _ in range(rounds):
        of["u"] = turn("u", of["t"])
        threads = turn("t", of["u"])
        if threads == of["t"]:
            break
        of["t"] = threads
    return of["t"]
