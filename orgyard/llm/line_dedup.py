"""Removal of lines that many documents share.

A line's key is the line without white space at its ends, A-Z lower-cased.  A
key of at least ``min_chars`` code points that occurs in at least ``min_docs``
documents keeps its lines only in the largest ``doc_id`` that holds it.

Each long enough line becomes a 128-bit hash with its document and position.
The hashes are range-partitioned and sorted by hash, document (largest first)
and position, so one pass over a partition sees a key's keeper first and the
lines to drop after it.  The range bounds include the document, so a line that
a third of all documents share is spread over many tasks; the few keys at
partition edges are settled from one small summary per partition.  The result
is one compressed bitmap per document that loses lines; texts stay where they
are until :func:`without_lines` applies the bitmaps.

Defined results: a null or empty text is one empty line; rows that repeat a
``doc_id`` count as one document; a null ``doc_id`` counts as a document
smaller than all others; documents without a bitmap keep every line.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orgyard.llm.common import checkpointed, join_same, read, text_key

MIN_CHARS = 20
MIN_DOCS = 3


def _line_keys(min_chars: int):
    @F.arrow_udf("array<struct<key: binary, line: int>>")
    def keys(texts: pa.Array) -> pa.Array:
        hashes, lines, offsets = [], [], [0]
        for text in texts.to_pylist():
            for number, line in enumerate((text or b"").split(b"\n")):
                # bytes.strip and bytes.lower act on ASCII only
                key = line.strip().lower()
                if len(key) >= 4 * min_chars or (
                        len(key) >= min_chars and len(key.decode()) >= min_chars):
                    hashes.append(xxhash.xxh3_128_digest(key))
                    lines.append(number)
            offsets.append(len(lines))
        rows = pa.StructArray.from_arrays(
            [pa.array(hashes, pa.binary()), pa.array(lines, pa.int32())], ["key", "line"])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows)
    return keys


def _rows(batches):
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _rank(doc):
    return (doc is not None, doc or 0)


def _edge_docs(min_docs: int):
    """The first and the last key of a partition, each with its largest
    ``min_docs`` documents there."""
    def edges(batches):
        first, key, docs, out = None, None, [], []
        for k, doc, _, _ in _rows(batches):
            if k != key:
                if key is not None and first is None:
                    first = (key, docs)
                key, docs = k, []
            if len(docs) < min_docs and doc not in docs:
                docs.append(doc)
        out = [x for x in (first, (key, docs) if key is not None else None) if x]
        if out:
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in out], pa.binary()),
                 pa.array([d for _, d in out], pa.list_(pa.int64()))], ["key", "docs"])
    return edges


def _dropped(edges: dict, min_docs: int):
    """Stream sorted hashes; emit the lines that an earlier, larger document
    keeps.  ``edges`` has the largest documents of keys at partition edges."""
    def drop(batches):
        key, docs, waiting, out = None, [], [], []
        for k, doc, text, line in _rows(batches):
            if k != key:
                key, docs, waiting = k, list(edges.get(k, ())), []
            if doc not in docs and len(docs) < min_docs:
                docs.append(doc)
            if doc == docs[0]:
                continue
            waiting.append((doc, text, line))  # of one document at most
            if len(docs) >= min_docs:
                out += waiting
                waiting = []
            if len(out) >= 50_000:
                yield _drop_batch(out)
                out = []
        if out:
            yield _drop_batch(out)
    return drop


def _drop_batch(rows: list) -> pa.RecordBatch:
    doc, text, line = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(doc, pa.int64()), pa.array(text, pa.int64()), pa.array(line, pa.int32())],
        ["doc_id", "text_key", "line"])


@F.arrow_udf(T.BinaryType())
def _bitmap(dropped: pa.Array) -> pa.Array:
    """Compressed bits, one per line up to the last dropped one; 1 is kept."""
    out = []
    for lines in dropped.to_pylist():
        keep = np.ones(max(lines) // 8 * 8 + 8, dtype=bool)  # whole bytes
        keep[lines] = False
        out.append(zlib.compress(np.packbits(keep).tobytes(), 1))
    return pa.array(out, pa.binary())


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS,
                 min_docs: int = MIN_DOCS) -> DataFrame:
    """``doc_id, text_key, keep``: a bitmap for each text that loses lines."""
    hashes = (docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"),
                          F.explode(_line_keys(min_chars)(F.col("text").cast("binary"))).alias("l"))
              .select("l.key", "doc_id", "text_key", "l.line"))
    order = [F.asc("key"), F.desc_nulls_last("doc_id"), F.asc("line")]
    ordered = checkpointed(hashes.repartitionByRange(*order).sortWithinPartitions(*order))
    # Two rows per partition at most, whatever the data.
    edges: dict = {}
    for row in ordered.mapInArrow(_edge_docs(min_docs), "key binary, docs array<long>").collect():
        edges.setdefault(bytes(row.key), set()).update(row.docs)
    edges = {k: sorted(v, key=_rank, reverse=True)[:min_docs] for k, v in edges.items()}
    dropped = ordered.mapInArrow(_dropped(edges, min_docs),
                                 "doc_id long, text_key long, line int")
    return (dropped.groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("lines"))
            .select("doc_id", "text_key", _bitmap("lines").alias("keep")))


@F.arrow_udf(T.StructType().add("text", "string").add("n_lines", "long").add("n_dropped", "long"))
def _kept(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    kept, n_lines, n_dropped = [], [], []
    for text, bitmap in zip(texts.to_pylist(), bitmaps.to_pylist()):
        lines = (text or "").split("\n")
        n_lines.append(len(lines))
        if bitmap is not None:
            bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
            lines = [x for i, x in enumerate(lines) if i >= len(bits) or bits[i]]
        n_dropped.append(n_lines[-1] - len(lines))
        kept.append("\n".join(lines) if text is not None else None)
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.string()), pa.array(n_lines, pa.int64()),
         pa.array(n_dropped, pa.int64())], ["text", "n_lines", "n_dropped"])


def without_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``row`` (a document as it came) and ``kept`` (its ``text`` without the
    dropped lines, ``n_lines`` before, ``n_dropped``)."""
    left = docs.select(F.struct(*docs.columns).alias("row"),
                       F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"))
    return (join_same(left, bitmaps, ["doc_id", "text_key"])
            .select("row", _kept("row.text", "keep").alias("kept")))


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS,
                      min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` with shared lines removed from ``text``; other columns as they were."""
    done = without_lines(docs, keep_bitmaps(docs, min_chars, min_docs))
    return done.select(*[_replaced(c) for c in docs.columns])


def _replaced(name: str) -> Column:
    source = F.col("kept.text") if name == "text" else F.col("row").getField(name)
    return source.alias(name)


def line_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines before, lines dropped, and a digest of what is left."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    done = without_lines(docs, keep_bitmaps(docs))
    return done.select("row.doc_id", "kept.n_lines", "kept.n_dropped",
                       F.sha2(F.coalesce("kept.text", F.lit("")), 256).alias("kept_sha256"))
