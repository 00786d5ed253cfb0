"""Text sinks: exact write-then-read round trips in fresh folders."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from orgyard.sources.sinks import STAGE_NULL, read_tsv, write_lines, write_tsv

from .support import spark_rows


def test_tsv_round_trip_with_nulls_and_dates(spark):
    rows = [(1, "A B", None, dt.date(1981, 2, 20)), (5, "null", 1, None), (2, None, 7, None), (None, "ǰ+x", -3, None)]
    df = spark.createDataFrame(rows, "id bigint, name string, n bigint, d date")
    out = os.path.join(tempfile.mkdtemp(prefix="orgyard-sink-"), "t")
    write_tsv(df, out, null_text=STAGE_NULL)
    back = read_tsv(spark, out, "id bigint, name string, n bigint, d date")
    assert spark_rows(back) == spark_rows(df)
    with pytest.raises(Exception):
        write_tsv(df, out)


def test_lines_keep_order(spark):
    df = spark.range(0, 500, numPartitions=7).selectExpr("CAST(id AS STRING) AS line") \
        .orderBy("id")
    out = os.path.join(tempfile.mkdtemp(prefix="orgyard-sink-"), "l")
    write_lines(df, out)
    files = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    lines = []
    for f in files:
        with open(os.path.join(out, f)) as fh:
            lines += fh.read().splitlines()
    assert lines == [str(i) for i in range(500)]
