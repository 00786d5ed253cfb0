"""Declared schemas of the tables the jobs read.

Tables are always read with these schemas (never inferred), so a column that
changes type upstream fails the read instead of silently changing results.
"""

from pyspark.sql import types as T

EMP = T.StructType([
    T.StructField("empno", T.LongType()),
    T.StructField("ename", T.StringType()),
    T.StructField("job", T.StringType()),
    T.StructField("mgr", T.LongType()),
    T.StructField("hiredate", T.DateType()),
    T.StructField("sal", T.LongType()),
    T.StructField("comm", T.LongType()),
    T.StructField("deptno", T.LongType()),
])

DEPT = T.StructType([
    T.StructField("deptno", T.LongType()),
    T.StructField("dname", T.StringType()),
    T.StructField("loc", T.StringType()),
])

POSTS = T.StructType([
    T.StructField("thread_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

REC_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("thread_id", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

LANDED_LINES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Typed rows produced by landed-text ingest.
EMP_LINES = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("line_no", T.LongType())]
    + list(EMP.fields))
DEPT_LINES = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("line_no", T.LongType())]
    + list(DEPT.fields))
POST_LINES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("thread_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
])

TABLES = {
    "emp": EMP,
    "dept": DEPT,
    "posts": POSTS,
    "rec_requests": REC_REQUESTS,
    "landed_lines": LANDED_LINES,
}
