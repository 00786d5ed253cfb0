"""Near-duplicate groups by SimHash fingerprints, compared exactly in tiles.

Words are runs without ASCII white space, A-Z lower-cased.  Every ``words``
consecutive words make a shingle (a shorter text is one shingle), hashed with
XXH64, seed 42.  A bit of the 64-bit fingerprint is set if more than half of
the shingle hashes have it.  Documents whose fingerprints differ in at most
``radius`` bits are linked; a group is everything reachable over links.

Equal fingerprints are merged first, so thousands of copies are one row.  The
distinct fingerprints are sorted by their number of set bits, and inside that
by the numbers in their four quarters, and packed into tiles.  Two tiles are
compared only if these counts allow a pair within the radius: an exact test,
since each differing bit changes a count by one.  The comparison is one numpy
exclusive-or with bit counts per pair of tiles, spread over all tasks, and
reports the links needed to connect what it found, not every pair.  Work grows
with the square of the distinct fingerprints, divided by what the counts skip.
A group or fingerprint with a large share of all rows is split over several tasks.

Defined results: a null or blank text has fingerprint zero, linked like any
other; rows that repeat a ``doc_id`` are documents of their own; a group's id
is its smallest non-null ``doc_id`` (null if it has none).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orgyard.llm.common import checkpointed, read
from orgyard.llm.components import connected_components
from orgyard.operators.skew import frequent_keys, split_hot_key_join

WORDS = 4
RADIUS = 4
TILE = 8192
_SEED = 42
_CHUNK = 1 << 16


def fingerprint(text: bytes | None, words: int = WORDS) -> int:
    """The fingerprint of one text, as a signed 64-bit integer."""
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    ends = np.cumsum(lengths + 1) - 1
    width = min(words, len(parts))
    starts = (ends - lengths)[:len(parts) - width + 1].tolist()
    stops = ends[width - 1:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), _CHUNK):
        hashes = np.array([digest(joined[a:b], _SEED) for a, b in
                           zip(starts[at:at + _CHUNK], stops[at:at + _CHUNK])], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts)).view(">i8")[0])


def with_fingerprint(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``row`` (the document as it came) and its ``fp``."""
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(x.as_py(), words) for x in texts], pa.int64())
    return docs.select(F.struct(*docs.columns).alias("row"),
                       fingerprints(F.col("text").cast("binary")).alias("fp"))


def _quarters(fps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(fps.view(np.uint16).reshape(-1, 4))


def _tiles(size: int):
    """Pack sorted fingerprints of equal bit count into tiles with the range
    of their quarters' counts."""
    def pack(batches):
        held = np.empty(0, np.int64)
        for batch in batches:
            held = np.concatenate([held, batch.column(0).to_numpy(zero_copy_only=False)])
            counts = np.bitwise_count(held.view(np.uint64))
            while len(held):
                n = min(size, int(np.searchsorted(counts, counts[0], "right")))
                if n == len(held) and n < size:
                    break  # the next batch may go on with this tile
                yield tile(held[:n], int(counts[0]))
                held, counts = held[n:], counts[n:]
        if len(held):
            yield tile(held, int(np.bitwise_count(held[:1].view(np.uint64))[0]))

    def tile(fps: np.ndarray, ones: int) -> pa.RecordBatch:
        q = _quarters(fps).astype(int)
        return pa.RecordBatch.from_pylist([{
            "tile": int(fps[0]), "ones": ones, "low": q.min(0).tolist(),
            "high": q.max(0).tolist(), "fps": fps.tobytes()}], schema=schema)

    schema = pa.schema([("tile", pa.int64()), ("ones", pa.int32()), ("low", pa.list_(pa.int32())),
                        ("high", pa.list_(pa.int32())), ("fps", pa.binary())])
    return pack


def tile_links(a: np.ndarray, b: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Pairs of ``a`` and ``b`` within ``radius`` bits that connect all such
    pairs: no more of them than there are fingerprints."""
    label = np.arange(len(a) + len(b))  # of a's, then b's fingerprints
    bits_a, bits_b = a.view(np.uint64), b.view(np.uint64)  # bitwise_count drops signs
    found, step = [], max(1, (1 << 17) // len(b))
    for at in range(0, len(a), step):
        near = np.bitwise_count(bits_a[at:at + step, None] ^ bits_b[None, :]) <= radius
        for i in np.flatnonzero(near.any(1)):
            hits = np.flatnonzero(near[i])
            roots, first = np.unique(label[len(a) + hits], return_index=True)
            new = roots != label[at + i]
            if new.any():
                found += [(int(a[at + i]), int(b[j])) for j in hits[first[new]]]
                label[np.isin(label, roots[new])] = label[at + i]
    return found


def _compare(radius: int):
    def compare(batches):
        for batch in batches:
            links = []
            for a, b in zip(batch.column("a"), batch.column("b")):
                links += tile_links(np.frombuffer(a.as_buffer(), np.int64),
                                    np.frombuffer(b.as_buffer(), np.int64), radius)
            links = [x for x in links if x[0] != x[1]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in links], pa.int64()),
                 pa.array([x[1] for x in links], pa.int64())], ["u", "v"])
    return compare


def fingerprint_links(fps: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """``u, v``: links that connect the distinct fingerprints (column ``fp``)
    lying within ``radius`` bits of each other."""
    quarter = [F.bit_count(F.shiftrightunsigned("fp", 16 * i).bitwiseAND(F.lit(0xFFFF)))
               for i in range(4)]
    order = [F.bit_count("fp"), *quarter, F.col("fp")]
    tiles = checkpointed(
        fps.repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(_tiles(tile), "tile long, ones int, low array<int>, high array<int>, fps binary"))
    # A tile meets those with as many set bits as its own, or up to radius more.
    left = tiles.select(F.col("tile").alias("x"), F.col("low").alias("xl"), F.col("high").alias("xh"),
                        F.explode(F.sequence("ones", F.col("ones") + radius)).alias("ones"),
                        F.col("ones").alias("own"))
    right = tiles.select(F.col("tile").alias("y"), F.col("low").alias("yl"),
                         F.col("high").alias("yh"), "ones")
    apart = sum((F.greatest(F.lit(0), F.col("xl")[i] - F.col("yh")[i], F.col("yl")[i] - F.col("xh")[i])
                 for i in range(4)), F.lit(0))
    pairs = (left.join(right, "ones").where((apart <= radius) & ((F.col("own") < F.col("ones"))
                                                                 | (F.col("x") <= F.col("y"))))
             .select("x", "y"))
    a = tiles.select(F.col("tile").alias("x"), F.col("fps").alias("a"))
    b = tiles.select(F.col("tile").alias("y"), F.col("fps").alias("b"))
    return (pairs.join(a, "x").join(b, "y").select("a", "b").repartition(F.xxhash64("a", "b"))
            .mapInArrow(_compare(radius), "u long, v long"))


def _groups(docs: DataFrame, words: int, radius: int) -> DataFrame:
    """``doc_id, text_key, fp, component_id, root`` per document; two groups may
    share a ``component_id`` if rows repeat it, but never a ``root``."""
    marked = checkpointed(with_fingerprint(docs.select("doc_id", "text"), words)
                          .select(F.col("row.doc_id").cast("long").alias("doc_id"),
                                  F.xxhash64("row.text").alias("text_key"), "fp"))
    least = marked.groupBy("fp").agg(F.min("doc_id").alias("least"))
    roots = checkpointed(connected_components(fingerprint_links(least.select("fp"), radius)))
    linked = checkpointed(least.join(roots, least["fp"] == roots["node"], "left")
                          .select("fp", "least", F.coalesce("root", "fp").alias("root")))
    ids = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    members = (split_hot_key_join(linked, ids, "root", hot=frequent_keys(linked, "root"))
               .select("fp", "component_id", "root"))
    return (split_hot_key_join(marked, members, "fp", hot=frequent_keys(marked, "fp"))
            .select("doc_id", "text_key", "fp", "component_id", "root"))


def near_duplicate_groups(docs: DataFrame, words: int = WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id, text_key, fp, component_id`` per document."""
    return _groups(docs, words, radius).drop("root")


def one_of_each_group(docs: DataFrame, words: int = WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of the smallest
    ``doc_id``, then of the least text hash."""
    key = F.xxhash64("doc_id", "text_key").alias("key")
    kept = (_groups(docs, words, radius).groupBy("root")
            .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("m"))
            .select("m.doc_id", "m.text_key").select(key, F.col("doc_id").alias("kept_id")))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.xxhash64("text").alias("text_key")).withColumn("key", key)
    repeat = F.row_number().over(Window.partitionBy("key", "doc_id", "text_key").orderBy("key"))
    return (rows.join(kept, "key").where(F.col("doc_id").eqNullSafe(F.col("kept_id")))
            .withColumn("repeat", repeat).where("repeat = 1").select("row.*"))


def simhash_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                         "component_id")
