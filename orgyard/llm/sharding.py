"""Rows dealt to numbered shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone, so no table
of ranges has to be kept.  The key seeds a sequence of pseudo-random jumps from
shard to shard, each further up; the last one below the number of shards is the
row's place.  With one shard more, only the rows whose next jump lands exactly
there move, about one in ``shards + 1``, and all of them into the new shard.

The jumps are the published ones (the same multiplier and the same 31 random
bits), so any other implementation finds a row by its hashed key.  All steps are
built-in Spark functions; the 64-bit product that wraps around is taken in
decimals, as whole numbers that overflow are errors in Spark.

Inside each shard, rows are numbered without gaps from one distributed sort, so
that a shard is never gathered in one task.

Defined results: rows with equal keys share a shard; a null key is a key like
any other; rows that repeat each other get a number each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orgyard.llm.common import read
from orgyard.operators.ordering import with_group_position

SHARDS = 16
#: Multiplier of the random sequence.
MULTIPLIER = 2862933555777941757
#: Jumps tried at first.  A key takes about ln(shards), and hardly any takes more.
FIRST_JUMPS = 64


def _whole(value: int) -> Column:
    return F.lit(str(value)).cast("decimal(20,0)")


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0, of a 64-bit ``key`` among ``shards``."""
    if shards < 1:
        raise ValueError("at least one shard is needed")
    state = "struct<shard:bigint,next:bigint,seed:decimal(20,0)>"

    def jump(at: Column, _: Column) -> Column:
        seed = ((at["seed"] * _whole(MULTIPLIER) + F.lit(1)) % _whole(1 << 64)).cast("decimal(20,0)")
        return F.transform(F.array(seed), lambda s: F.struct(
            at["next"].alias("shard"),
            F.floor((at["next"] + 1) * (F.lit(float(1 << 31)) / (
                ((s - s % _whole(1 << 33)) / _whole(1 << 33)).cast("double") + 1))).alias("next"),
            s.alias("seed")).cast(state))[0]

    def jumps(start: Column, most: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(most)), start, lambda at, i: F.when(
            at["next"] < shards, jump(at, i)).otherwise(at))

    unsigned = key.cast("decimal(20,0)") + F.when(key < 0, _whole(1 << 64)).otherwise(_whole(0))
    start = F.struct(F.lit(-1).alias("shard"), F.lit(0).alias("next"), unsigned.alias("seed")).cast(state)
    # Every jump leads at least one shard up, so ``shards`` jumps are always enough.
    return F.transform(F.array(jumps(start, min(shards, FIRST_JUMPS))), lambda at: F.when(
        at["next"] < shards, jumps(at, shards)["shard"]).otherwise(at["shard"]))[0].cast("int")


def shard_of(key: str, shards: int) -> Column:
    """The shard of a row by its column ``key``, of any type."""
    return jump_shard(F.xxhash64(key), shards)


def in_shards(rows: DataFrame, key: str, shards: int = SHARDS) -> DataFrame:
    """``row, shard, slot``: each row with its shard and its number there, from 0
    in the order of ``key``."""
    dealt = rows.select(F.struct(*rows.columns).alias("row"), F.col(key).alias("key"), shard_of(key, shards).alias("shard"))
    numbered = with_group_position(dealt, ["shard"], [F.asc_nulls_first("key")], "slot")
    return numbered.select("row", "shard", (F.col("slot") - 1).alias("slot"))


def write_shards(dealt: DataFrame, path: str) -> None:
    """Write the rows of :func:`in_shards` to a new folder, with one folder for
    each shard and its rows in the order of their slots."""
    (dealt.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def sharding_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size, checksum, shard and slot, and its shard if there
    were one more."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return in_shards(docs, "doc_id").select(
        "row.*", F.lit("key").alias("law"), "shard", "slot", shard_of("row.doc_id", SHARDS + 1).alias("grown_shard"))
