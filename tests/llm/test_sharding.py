"""Shards against a plain Python version of the published jumps."""

import os
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orgyard.llm import sharding
from orgyard.llm.sharding import in_shards, jump_shard, shard_of, sharding_job, write_shards


def plain_jump(key, shards):
    key, at, after = key % (1 << 64), -1, 0
    while after < shards:
        at = after
        key = (key * 2862933555777941757 + 1) % (1 << 64)
        after = int((at + 1) * ((1 << 31) / ((key >> 33) + 1)))
    return at


KEYS = [0, 1, -1, 2, 42, 2201, 2202, 1 << 62, -(1 << 63), (1 << 63) - 1, *range(1000, 1400, 7)]


@pytest.mark.parametrize("shards", [1, 2, 16, 17, 1000, 100_001])
def test_equals_the_published_jumps(spark, shards):
    got = spark.createDataFrame([(k,) for k in KEYS], "key long").select("key", jump_shard(F.col("key"), shards).alias("s"))
    assert {r.key: r.s for r in got.collect()} == {k: plain_jump(k, shards) for k in KEYS}


def test_long_chains_of_jumps_go_on(spark, monkeypatch):
    monkeypatch.setattr(sharding, "FIRST_JUMPS", 1)
    got = spark.createDataFrame([(k,) for k in KEYS], "key long").select("key", jump_shard(F.col("key"), 500).alias("s"))
    assert {r.key: r.s for r in got.collect()} == {k: plain_jump(k, 500) for k in KEYS}


def test_more_shards_move_rows_only_into_new_ones(spark):
    moved = (spark.range(20_000).select(shard_of("id", 16).alias("old"), shard_of("id", 20).alias("new"))
             .groupBy("old", "new").count().collect())
    assert all(r.new == r.old or r.new >= 16 for r in moved)
    assert 0.17 < sum(r["count"] for r in moved if r.new != r.old) / 20_000 < 0.23
    sizes = Counter()
    for r in moved:
        sizes[r.new] += r["count"]
    assert len(sizes) == 20 and min(sizes.values()) > 800 and max(sizes.values()) < 1200


def odd_rows(spark):
    rows = [(None, "x", 1, "a"), (None, None, 2, None), (5, "", None, "b"), (5, "", None, "b"), (7, "long " * 200_000, 3, None)]
    return spark.createDataFrame(rows + [(i, "t", i, "c") for i in range(100, 400)], "doc_id long, text string, shard int, slot string")


def test_slots_have_no_gaps_and_rows_stay_whole(spark):
    rows = odd_rows(spark)
    dealt = in_shards(rows, "doc_id", 4)
    got = dealt.collect()
    assert Counter(r.row for r in got) == Counter(rows.collect())
    for shard in range(4):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    assert len({r.shard for r in got if r.row.doc_id == 5}) == len({r.shard for r in got if r.row.doc_id is None}) == 1
    assert in_shards(rows.limit(0), "doc_id").count() == 0


def test_shards_are_written_in_order(spark, tmp_path):
    out = str(tmp_path / "shards")
    write_shards(in_shards(odd_rows(spark), "doc_id", 4), out)
    assert sorted(os.listdir(out))[-4:] == [f"shard={i}" for i in range(4)]
    assert spark.read.parquet(out).count() == 305


def test_sample_documents(spark, sf01):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(sf01, "documents.parquet")).collect()}
    got = sharding_job(spark, sf01)
    assert got.dtypes == [("doc_id", "bigint"), ("size", "bigint"), ("text_crc32", "bigint"), ("law", "string"),
                          ("shard", "int"), ("slot", "bigint"), ("grown_shard", "int")]
    rows = got.collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
        d: (len(t.encode()) + 1, zlib.crc32(t.encode())) for d, t in docs.items()}
    assert all(r.grown_shard in (r.shard, 16) and 0 <= r.shard < 16 for r in rows)
