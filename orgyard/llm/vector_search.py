"""Nearest neighbours by inner product, with learned partitions.

1. A bounded sample of the vectors is linked to its nearest neighbours, and
   this graph is cut into parts of equal size with few links between them.
2. A small classifier learns which parts a vector's neighbours are in.
3. Every vector of the table goes to its most probable part.  A query goes to
   several: as many as some vectors kept out of the fit, each compared with the
   whole table, need to find ``recall`` of their true neighbours.
4. In each part, blocks of queries meet blocks of vectors in one matrix
   product; each block sends on only the ``k`` best of each query.

Scores are computed in double precision on the original vectors.  Vectors
without structure have neighbours in nearly all parts, and then the search
reads most of the table: the recall is held, not the speed.

Defined results: ids and vectors that are null, and vectors that are zero, have
null or non-finite parts or another length than most, take no part; rows that
repeat an id are one vector (the least); equal scores go by the smaller id.
Of equal vectors only the ``k + 1`` smallest ids can be in a result, so the
others are not searched.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orgyard.llm.common import checkpointed, read

NEAREST = 20
SAMPLE = 4000
#: Vectors of the sample that measure the recall instead of being learnt from.
HELD_OUT = 256
RECALL = 0.97
PART_ROWS = 6144
MOST_PARTS = 256
BLOCK = 8192


def neighbour_graph(x: np.ndarray, links: int) -> np.ndarray:
    """The nearest ``links`` other rows of each row, nearest first."""
    out = np.empty((len(x), links), np.int64)
    for at in range(0, len(x), 512):
        scores = x[at:at + 512] @ x.T
        scores[np.arange(len(scores)), at + np.arange(len(scores))] = -np.inf
        near = np.argpartition(-scores, links - 1, axis=1)[:, :links]
        out[at:at + 512] = np.take_along_axis(
            near, np.argsort(-np.take_along_axis(scores, near, 1), axis=1, kind="stable"), 1)
    return out


def balanced_parts(graph: np.ndarray, x: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """A part for each node, none over 5 % larger than the mean, with few links
    between parts: nodes move to where most of their neighbours are, those
    that gain most first, while there is room."""
    n, rng = len(graph), np.random.default_rng(0)
    room = int(np.ceil(1.05 * n / parts))
    pull = x @ x[rng.permutation(n)[:parts]].T  # the first round gathers around random nodes
    for _ in range(rounds):
        order, free = np.argsort(-pull.max(1), kind="stable"), np.full(parts, room)
        part = np.empty(n, np.int64)
        for i in order:
            part[i] = best = np.argmax(np.where(free > 0, pull[i], -np.inf))
            free[best] -= 1
        pull = _shares(part[graph], parts) + _shares(part[:, None], parts) / 20
    return part


def _shares(of: np.ndarray, parts: int) -> np.ndarray:
    return np.stack([(of == p).mean(1) for p in range(parts)], 1)


def _routes(x: np.ndarray, model: np.ndarray) -> np.ndarray:
    """The parts of each row, most probable first."""
    return np.argsort(-(x @ model), axis=1, kind="stable")


def learn_parts(x: np.ndarray, parts: int, k: int = NEAREST) -> np.ndarray:
    """The weights of the classifier, a column for each part."""
    links = min(k, len(x) - 1)
    if parts < 2 or links < 1:
        return np.zeros((x.shape[1], 1))
    graph = neighbour_graph(x, links)
    target = _shares(balanced_parts(graph, x, parts)[graph], parts)
    model, step = np.zeros((x.shape[1], parts)), np.zeros((x.shape[1], parts))
    scale = len(x) * max(np.square(x).sum(1).mean(), 1e-300)
    for _ in range(300):  # softmax regression on the neighbours' shares
        logits = x @ model
        odds = np.exp(logits - logits.max(1, keepdims=True))
        step = 0.9 * step + x.T @ (target - odds / odds.sum(1, keepdims=True)) * (8 / scale)
        model += step
    return model


def _matrix(column) -> np.ndarray:
    """Rows of equal length, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def best_of_block(query_ids, queries, ids, vectors, k: int):
    """``query, id, score`` of each query's ``k`` best, ties to smaller ids."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    out = []
    for at in range(0, len(queries), 256):
        q, own = queries[at:at + 256], query_ids[at:at + 256]
        scores = q @ vectors.T
        scores[own[:, None] == ids[None, :]] = -np.inf
        least = np.full(len(q), -np.inf)
        if len(ids) > k:
            least = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k]
            least = least - 1e-9 * np.maximum(1, np.abs(least))  # products differ in their last bits
        row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        exact = (q[row] * vectors[column]).sum(1)
        by = np.lexsort((ids[column], -exact, row))
        row, column, exact = row[by], column[by], exact[by]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        out.append((own[row[place < k]], ids[column[place < k]], exact[place < k]))
    return [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0)] * 3


def _search(k: int):
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not len(queries) or not len(vectors):
            return schema.empty_table()
        found = best_of_block(queries.column("query_id").to_numpy(), _matrix(queries.column("query")),
                              vectors.column("vec_id").to_numpy(), _matrix(vectors.column("v")), k)
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(found, schema)], schema=schema)
    return search


def parts_needed(vectors: DataFrame, ids: np.ndarray, x: np.ndarray, model: np.ndarray, recall: float,
                 k: int = NEAREST) -> int:
    """How many parts a query must go to: measured on the vectors ``x`` with their
    ``ids``, whose true neighbours are looked up among all ``vectors``."""
    def near(batches):
        best = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)]
        for batch in batches:
            stock, v = batch.column("vec_id").to_numpy(), _matrix(batch.column("v"))
            query, other, score = best_of_block(ids, x, stock, v, k)
            order = np.argsort(stock)
            part = _routes(v, model)[order[np.searchsorted(stock, other, sorter=order)], 0]
            best = [np.concatenate(c) for c in zip(best, (query, other, score, part))]
            by = np.lexsort((best[1], -best[2], best[0]))
            best = [c[by] for c in best]
            first = np.arange(len(by)) - np.searchsorted(best[0], best[0]) < k
            best = [c[first] for c in best]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best], ["query_id", "vec_id", "score", "part"])

    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = (vectors.select("vec_id", "v").mapInArrow(near, "query_id long, vec_id long, score double, part long")
             .withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)
             .select("query_id", "part").toArrow())  # k rows for each of a fixed number of queries
    if not len(found):
        return 1
    place = np.argsort(_routes(x, model), axis=1)  # of each part, for each query
    order = np.argsort(ids)
    row = order[np.searchsorted(ids, found.column("query_id").to_numpy(), sorter=order)]
    needed = np.sort(place[row, found.column("part").to_numpy()])
    return 1 + int(needed[int(np.ceil(recall * len(needed))) - 1])


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, v``: the vectors that take part, one for each id."""
    value = F.col("embedding")
    good = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("v"))
            .where("vec_id is not null and v is not null").where(
        F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
        & F.exists("v", lambda c: c != 0)).groupBy("vec_id").agg(F.min("v").alias("v")))
    good = checkpointed(good)
    size = good.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("v") == (size.n if size else 0))


def nearest(vectors: DataFrame, every: int = 20, k: int = NEAREST, sample: int = SAMPLE,
            recall: float = RECALL, part_rows: int = PART_ROWS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest of each vector whose
    id is divisible by ``every``, among all others."""
    good = usable(vectors)
    drawn = good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toArrow()
    parts = min(MOST_PARTS, max(1, len(drawn) // 16), -(-good.count() // part_rows))
    x, held = _matrix(drawn.column("v")), min(HELD_OUT, len(drawn) // 4)
    model, probes = learn_parts(x[held:], parts, k) if len(x) else np.zeros((0, 1)), 1
    if model.shape[1] > 1:
        probes = parts_needed(good, drawn.column("vec_id").to_numpy()[:held], x[:held], model, recall, k)

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def routes(v: pa.Array) -> pa.Array:
        return pa.array(list(_routes(_matrix(v), model)[:, :probes].astype(np.int32)) if len(v) else [],
                        pa.list_(pa.int32()))

    routed = checkpointed(good.withColumn("parts", routes("v")))
    copies = Window.partitionBy("v").orderBy("vec_id")
    stock = (routed.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
             .select("vec_id", "v", F.col("parts")[0].alias("part")))
    asked = routed.where(F.col("vec_id") % every == 0).select("vec_id", "v", F.explode("parts").alias("part"))
    # Large parts are dealt in blocks; there is one row for each part at most.
    blocks = lambda df, name: df.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name))
    grid = F.broadcast(checkpointed(blocks(stock, "rows").join(blocks(asked, "columns"), "part")))
    spread = lambda own, other: (F.pmod(F.xxhash64("vec_id"), own).cast("int"),
                                 F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
    own, other = spread(F.col("rows"), "columns")
    stock = stock.join(grid, "part").select("vec_id", "v", "part", own.alias("row"), other.alias("column"))
    own, other = spread(F.col("columns"), "rows")
    asked = asked.join(grid, "part").select(
        F.col("vec_id").alias("query_id"), F.col("v").alias("query"), F.col("part").alias("in_part"),
        own.alias("in_column"), other.alias("in_row"))
    found = asked.groupBy("in_part", "in_row", "in_column").cogroup(stock.groupBy("part", "row", "column")).applyInArrow(
        _search(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def vector_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest(read(spark, folder, "embeddings"))
