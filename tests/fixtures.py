"""Small hand-made tables (invented for the tests) with known answers."""

from __future__ import annotations

import datetime as dt

from orgyard import schemas

D = dt.date

# empno, ename, job, mgr, hiredate, sal, comm, deptno
EMP_ROWS = [
    (1, "ADA", "CHIEF", None, D(1981, 11, 17), 5000, None, 10),
    (2, "JUNE", "LEAD", 1, D(1981, 4, 2), 2975, None, 20),
    (3, "BORIS", "LEAD", 1, D(1981, 5, 1), 2850, None, 30),
    (4, "CLEO", "LEAD", 1, D(1981, 6, 9), 2450, None, 10),
    (5, "DEV", "ANALYST", 2, D(1987, 4, 19), 3000, None, 20),
    (6, "ELI", "ANALYST", 2, D(1981, 12, 3), 3000, 0, 20),
    (7, "FAY", "CLERK", 6, D(1980, 12, 17), 800, None, 20),
    (8, "GUS", "SALES", 3, D(1981, 2, 20), 1600, 300, 30),
    (9, "jade", "SALES", 3, D(1981, 2, 20), 1250, 1400, 30),
]

DEPT_ROWS = [
    (10, "FINANCE", "NORTHPORT"),
    (20, "LABS", "EASTVALE"),
    (30, "RETAIL", "NORTHPORT"),
    (40, "LOGISTICS", "WESTBAY"),
]

# thread_id, user_id (times are filled in by ``posts``)
POST_PAIRS = [
    ("t1", "u1"), ("t1", "u1"), ("t2", "u1"), ("t2", "u1"), ("t10", "u1"),
    ("t1", "u2"), ("t2", "u2"), ("t9", "u2"), ("t1", "u3"), ("t2", "u4"), ("t3", "u4"),
]


def emp(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else EMP_ROWS, schemas.EMP)


def dept(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else DEPT_ROWS, schemas.DEPT)


def posts(spark, pairs=None):
    base = dt.datetime(2015, 3, 1, 12, 0, 0)
    rows = [(t, u, base + dt.timedelta(minutes=i), base + dt.timedelta(minutes=i, seconds=5))
            for i, (t, u) in enumerate(pairs if pairs is not None else POST_PAIRS)]
    return spark.createDataFrame(rows, schemas.POSTS)
