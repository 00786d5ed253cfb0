"""Byte-level BPE token ids of whole texts, and texts back from ids.

Each distinct pre-token (word) of the corpus is encoded once, not at each of
its places:

1. Documents are packed in blocks of a few megabytes.  Of each block, only its
   distinct words leave the task, packed by a hash of the word.
2. One task gets all requests for a word, encodes it on first sight and
   answers every block that asked.
3. Each block meets its answers, and each text's ids are put together by
   position.

So the shuffles carry every text once, compressed, and each word once per
block, however often it occurs; a very common word is one entry per block.  If
a lost executor's block comes back with other documents, its words are encoded
where they are missing, so the ids are always right.

Defined results: a null text is encoded as an empty one; rows that repeat a
``doc_id`` are encoded row by row; nothing in a text is a special token.
"""

from __future__ import annotations

import base64
import os
import struct

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orgyard.llm.common import read

#: The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
BLOCK_BYTES = 8 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file (``base64 id`` per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _pack(parts: list[bytes]) -> bytes:
    sizes = np.fromiter(map(len, parts), "<u4", len(parts))
    data = struct.pack("<I", len(parts)) + sizes.tobytes() + b"".join(parts)
    return zstandard.ZstdCompressor(level=3).compress(data)


def _unpack(packed: bytes) -> list[bytes]:
    data = zstandard.ZstdDecompressor().decompress(packed)
    n = struct.unpack_from("<I", data)[0]
    ends = (4 + 4 * n + np.cumsum(np.frombuffer(data, "<u4", n, 4), dtype=np.int64)).tolist()
    return [data[a:b] for a, b in zip([4 + 4 * n, *ends], ends)]


def _blocks(batches, size: int):
    """``ids, texts`` of blocks of about ``size`` bytes of text."""
    for batch in batches:
        ids, texts, held = [], [], 0
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py() or b""
            ids.append(doc)
            texts.append(text)
            held += len(text)
            if held >= size:
                yield ids, texts
                ids, texts, held = [], [], 0
        if ids:
            yield ids, texts


def _block_key(ids: list, texts: list[bytes]) -> bytes:
    key = xxhash.xxh3_128(repr(ids))
    for text in texts:
        key.update(text)
    return key.digest()


def _texts(size: int):
    def texts(batches):
        for ids, rows in _blocks(batches, size):
            yield pa.RecordBatch.from_arrays(
                [pa.array([_block_key(ids, rows)], pa.binary()),
                 pa.array([ids], pa.list_(pa.int64())), pa.array([_pack(rows)], pa.binary())],
                ["block", "doc_ids", "texts"])
    return texts


def _requests(size: int, buckets: int, pattern: str):
    def requests(batches):
        words_of = regex.compile(pattern).findall
        for ids, rows in _blocks(batches, size):
            words = set()
            for text in rows:
                words.update(words_of(text.decode()))
            by_bucket: dict[int, list] = {}
            for word in sorted(words):
                word = word.encode()
                by_bucket.setdefault(xxhash.xxh32_intdigest(word) % buckets, []).append(word)
            yield pa.RecordBatch.from_arrays(
                [pa.array([_block_key(ids, rows)] * len(by_bucket), pa.binary()),
                 pa.array(list(by_bucket), pa.int32()),
                 pa.array(map(_pack, by_bucket.values()), pa.binary())], ["block", "bucket", "words"])
    return requests


def _answers(ranks: dict, pattern: str, most: int = 16 << 20):
    """Encodes requested words, with ``most`` bytes of known ones kept at hand."""
    def answers(batches):
        encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        known: dict[bytes, bytes] = {}
        held = 0
        for batch in batches:
            ids = []
            for packed in batch.column("words"):
                found = []
                for word in _unpack(packed.as_py()):
                    if word not in known:
                        if held >= most:  # a word may then be encoded again
                            known.clear()
                            held = 0
                        known[word] = np.array(encoding.encode_ordinary(word.decode()), "<u4").tobytes()
                        held += len(word) + len(known[word])
                    found.append(known[word])
                ids.append(_pack(found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("block"), batch.column("words"), pa.array(ids, pa.binary())],
                ["block", "words", "ids"])
    return answers


def _assemble(ranks: dict, pattern: str, with_text: bool):
    """Ids of a block's texts from the answers to its words, and the texts that
    the ids stand for, if wanted."""
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("decoded", pa.binary())][:2 + with_text])
    tokens = _token_table(ranks) if with_text else []

    def assemble(texts: pa.Table, answers: pa.Table) -> pa.Table:
        code: dict[str, int] = {}
        parts: list[bytes] = []
        for words, ids in zip(answers.column("words"), answers.column("ids")):
            code.update(zip((w.decode() for w in _unpack(words.as_py())), range(len(parts), 1 << 62)))
            parts += _unpack(ids.as_py())
        words_of, encoding, docs, found = regex.compile(pattern).findall, None, [], []
        spelled = []
        for ids, packed in zip(texts.column("doc_ids"), texts.column("texts")):
            docs += ids.as_py()
            for text in _unpack(packed.as_py()):
                words = words_of(text.decode())
                for word in set(words).difference(code):
                    encoding = encoding or tiktoken.Encoding(
                        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
                    code[word] = len(parts)
                    parts.append(np.array(encoding.encode_ordinary(word), "<u4").tobytes())
                spelled.append(np.fromiter(map(code.__getitem__, words), np.int32, len(words)))
        flat = np.frombuffer(b"".join(parts), "<i4")
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        starts = np.cumsum(sizes) - sizes
        for words in spelled:
            n = sizes[words]
            shift = np.repeat(starts[words] - (np.cumsum(n) - n), n)
            found.append(flat[shift + np.arange(len(shift))])
        offsets = np.cumsum([0, *map(len, found)])
        ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                       pa.array(np.concatenate(found) if found else [], pa.int32()))
        columns = [pa.array(docs, pa.int64()), ids]
        if with_text:
            columns.append(pa.array((b"".join(map(tokens.__getitem__, x.tolist())) for x in found), pa.binary()))
        return pa.Table.from_arrays(columns, schema=schema)
    return assemble


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN,
           block_bytes: int = BLOCK_BYTES, with_text: bool = False) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs`` (``doc_id``, ``text``), and with
    ``with_text`` also ``decoded``, the bytes that the ids stand for."""
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    texts = source.mapInArrow(_texts(block_bytes), "block binary, doc_ids array<long>, texts binary")
    answers = (source.mapInArrow(_requests(block_bytes, buckets, pattern),
                                 "block binary, bucket int, words binary")
               .repartition(buckets, "bucket").select("block", "words")
               .mapInArrow(_answers(ranks, pattern), "block binary, words binary, ids binary"))
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _assemble(ranks, pattern, with_text), "doc_id long, ids array<int>" + ", decoded binary" * with_text)


def _token_table(ranks: dict[bytes, int]) -> list[bytes]:
    """Each id's bytes, by id."""
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def decoded(ids: str, ranks: dict[bytes, int]) -> Column:
    """The bytes that an array of token ids stands for."""
    table = _token_table(ranks)

    @F.arrow_udf(T.BinaryType())
    def decode(column: pa.Array) -> pa.Array:
        return pa.array([None if x is None else b"".join(map(table.__getitem__, x.tolist()))
                         for x in _each(column)], pa.binary())
    return decode(ids)


def _each(column: pa.ListArray):
    values, offsets = column.values.to_numpy(zero_copy_only=False), column.offsets.to_pylist()
    for i, missing in enumerate(column.is_null().to_pylist()):
        yield None if missing else values[offsets[i]:offsets[i + 1]]


@F.arrow_udf(T.BinaryType())
def packed_ids(column: pa.Array) -> pa.Array:
    """Token ids as little-endian unsigned 32-bit integers."""
    return pa.array([None if x is None else x.astype("<u4").tobytes() for x in _each(column)], pa.binary())


def byte_bpe_job(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Per document: its number of tokens, a digest of the ids, and a digest of
    the text decoded from them.  ``vocabulary`` is a rank file; by default the
    one in the folder that TOKENIZER_DIR names."""
    ranks = read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    ids = encode(read(spark, folder, "documents"), ranks)
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(packed_ids("ids"), 256).alias("ids_sha256"),
                      F.sha2(decoded("ids", ranks), 256).alias("decoded_sha256"))
