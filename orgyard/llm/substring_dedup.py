"""Removal of passages that an earlier document already has.

A word goes if some ``window`` consecutive words around it also stand, word by
word, in a document with a smaller ``doc_id``.  Words are runs without ASCII
white space.

Texts are cut into content-defined blocks, and equal blocks are joined on their
hashes.  This stands in for relative Lempel-Ziv parsing, whose greedy matches need
the reference text at hand; here no match is extended word by word:

1. **Reference.**  Every text is cut into overlapping blocks.  Where a block
   begins and ends depends on the words there alone (on which of the short word
   groups in reach has the least hash), so a repeated passage is cut alike
   wherever it stands.  All distinct blocks are indexed with the smallest
   document that holds them.
2. **Factors.**  A document's factors are its runs of blocks that the index
   knows from smaller documents.  A block is never shorter than the window and
   overlaps the next one by all but one word of it, so every window inside a
   factor is a repeat.
3. **Factor boundaries.**  Where a passage begins, ends or was edited, a block
   has words of both sides and matches as a whole nowhere.  Its windows are
   compared one by one, but only in blocks whose least word group also occurs
   with other surroundings.  This is complete: the smallest document with some
   window has it in a block of its own, and every other block with this window
   has the same least word group.

Only hashes of blocks (about one per twenty words) and of boundary windows are
shuffled, always aggregated to a minimum first, so thousands of copies cost a
row per block each and never meet in pairs.  The rows of a passage that very many
documents share are split over several tasks when they look up that minimum.

Defined results: a null text has no words; rows that repeat a ``doc_id`` are
one document and don't take words from each other; a document without
``doc_id`` keeps all its words and takes none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orgyard.llm.common import join_same, read, stored
from orgyard.operators.skew import frequent_keys, split_hot_key_join

WINDOW = 50
GROUP = 12
_BASE = 0x9E3779B97F4A7C15


class _Hasher:
    """Hashes of any run of a text's words, from sums of powers modulo 2^64."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def spans(self, words: list[bytes]):
        n = len(words)
        if len(self.up) <= n:
            powers = [np.full(2 * n, b, np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64))]
            self.up, self.down = (np.concatenate([[np.uint64(1)], np.multiply.accumulate(p)]) for p in powers)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, n)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * self.up[:n], dtype=np.uint64)])
        return lambda a, b: (sums[b] - sums[a]) * self.down[a]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _least(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        x = np.minimum(x[:-reach], x[reach:])
        reach *= 2
    return np.minimum(x[:len(x) - (width - reach)], x[width - reach:])


def cut(words: list[bytes], hasher: _Hasher, window: int, group: int):
    """``first, count, anchor, block``: the first window and the number of
    windows of each block, the hash of its least word group, and its own."""
    if len(words) < window:
        return [np.empty(0, np.uint64)] * 4
    span = hasher.spans(words)
    at = np.arange(len(words) - group + 1)
    least = _least(_mixed(span(at, at + group)), window - group + 1)
    first = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    end = np.concatenate([first[1:], [len(least)]])
    return first, end - first, least[first], span(first, end - 1 + window)


def _signed(arrays: list, kind=np.int64) -> pa.Array:
    return pa.array(np.concatenate(arrays).astype(np.uint64).view(np.int64).astype(kind) if arrays else
                    np.empty(0, kind))


def _blocks(window: int, group: int):
    names = ["doc_id", "text_key", "first", "windows", "anchor", "block"]

    def blocks(batches):
        hasher = _Hasher()
        for batch in batches:
            found, sizes = [], []
            for text in batch.column(2):
                found.append(cut((text.as_py() or b"").split(), hasher, window, group))
                sizes.append(len(found[-1][0]))
            ids = [pa.array(np.repeat(c.to_numpy(zero_copy_only=False), sizes)) for c in batch.columns[:2]]
            first, count, anchor, block = zip(*found) if found else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [*ids, _signed(first, np.int32), _signed(count, np.int32), _signed(anchor), _signed(block)], names)
    return blocks


def _windows(window: int):
    """Hashes of the windows of the given blocks, one row each."""
    names = ["doc_id", "text_key", "start", "anchor", "hash"]

    def windows(batches):
        hasher, unzip = _Hasher(), zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for doc, key, text, blocks in zip(*(c for c in batch.columns)):
                span = hasher.spans(unzip(text.as_py()).split())
                rows = blocks.values.flatten()
                first, count, anchor = (r.to_numpy(zero_copy_only=False) for r in rows)
                start = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(start), doc.as_py())), pa.array(np.full(len(start), key.as_py())),
                     pa.array(start.astype(np.int32)), pa.array(np.repeat(anchor, count)),
                     _signed([span(start, start + window)])], names)
    return windows


@F.arrow_udf(T.BinaryType())
def _zipped(texts: pa.Array) -> pa.Array:
    pack = zstandard.ZstdCompressor(level=1).compress
    return pa.array([pack(x.as_py() or b"") for x in texts], pa.binary())


def _kept(window: int):
    @F.arrow_udf(T.StructType().add("text", "string").add("n_words", "long").add("n_removed", "long"))
    def kept(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        unzip, out = zstandard.ZstdDecompressor().decompress, []
        for text, spans in zip(texts, repeats):
            words = unzip(text.as_py()).split()
            left = words
            if spans.is_valid:
                first, count = (r.to_numpy(zero_copy_only=False) for r in spans.values.flatten())
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, first, 1)
                np.add.at(edges, first + count + window - 1, -1)
                left = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            out.append((b" ".join(left).decode(), len(words), len(words) - len(left)))
        text, n_words, n_removed = zip(*out) if out else [[]] * 3
        return pa.StructArray.from_arrays(
            [pa.array(text, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
            ["text", "n_words", "n_removed"])
    return kept


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW, group: int = GROUP) -> DataFrame:
    """``doc_id, text, n_words, n_removed`` for every row of ``docs``: the words
    left, joined by one space, the number before, and the number removed."""
    key = F.xxhash64("text").alias("text_key")
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), key,
                         F.col("text").cast("binary").alias("text"))
    blocks = stored(source.where("doc_id is not null").mapInArrow(
        _blocks(window, group),
        "doc_id long, text_key long, first int, windows int, anchor long, block long"), "blocks")
    index = blocks.groupBy("anchor", "block").agg(F.min("doc_id").alias("holder"))
    varied = (index.groupBy("anchor").agg(F.min("block").alias("a"), F.max("block").alias("b"))
              .where("a <> b").select("anchor"))
    known = split_hot_key_join(blocks, index, ["block", "anchor"], hot=frequent_keys(blocks, "block"))
    factors = known.where("doc_id > holder").select("doc_id", "text_key", "first", "windows")
    own = known.where("doc_id = holder")
    boundary = (split_hot_key_join(own, varied, "anchor", hot=frequent_keys(blocks, "anchor")).groupBy("doc_id", "text_key")
                .agg(F.collect_list(F.struct("first", "windows", "anchor")).alias("blocks")))
    texts = source.select("doc_id", "text_key", _zipped("text").alias("text"))
    windows = stored(texts.join(boundary, ["doc_id", "text_key"]).mapInArrow(
        _windows(window), "doc_id long, text_key long, start int, anchor long, hash long"), "windows")
    earliest = (windows.groupBy("anchor", "hash").agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("last"))
                .where("holder < last").drop("last"))
    met = split_hot_key_join(windows, earliest, ["hash", "anchor"], hot=frequent_keys(windows, "hash"))
    repeats = (met.where("doc_id > holder")
               .select("doc_id", "text_key", F.col("start").alias("first"), F.lit(1).alias("windows")))
    spans = (factors.union(repeats).groupBy("doc_id", "text_key")
             .agg(F.collect_list(F.struct("first", "windows")).alias("spans")))
    return (join_same(texts, spans, ["doc_id", "text_key"])
            .select("doc_id", _kept(window)("text", "spans").alias("kept"))
            .select("doc_id", "kept.*"))


def substring_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, the repeated ones removed, and a digest of the rest."""
    return (drop_repeated_passages(read(spark, folder, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))
