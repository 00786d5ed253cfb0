"""Whitening of embeddings from an exact covariance.

Entries are read as whole numbers, in steps of 1/64, so that sums and
cross-products are exact and do not depend on how rows are dealt to tasks:

1. In each block of rows, every dimension is shifted by its least value and cut
   into bit planes; 64 rows of a plane are one word.
2. For two planes, the set bits of their words' AND are the rows with both bits.
   Summed with the weights of the bits, they are the dimensions' cross-product.
   A dimension of ones, added in front, makes the sums and the count part of the
   same table.
3. The totals are centred as whole numbers and only then divided.  Their
   eigenvectors turn and scale each row, in a second pass.

What reaches the driver is one number for each pair of dimensions, however many
rows there are.

Defined results: vectors that are null, that hold nulls or entries that are not
finite or beyond ``LARGEST``, or that have another length than most, are left
out; rows that repeat an id are whitened each; directions in which the vectors
don't vary have no component.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orgyard.llm.common import read

STEPS, OFFSET = 64, 1_000_000
COMPONENTS = 32
LARGEST = float(1 << 50)
#: Least share of the variance that tells a direction from rounding.
LEAST_SHARE = 1e-11


def whole_numbers(entries: np.ndarray) -> np.ndarray:
    """Entries as whole steps."""
    return np.floor(STEPS * entries.astype(np.float64)).astype(np.int64) + OFFSET


def cross_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` of whole numbers, exactly, as Python integers."""
    low = x.min(axis=0)
    x = (x - low).T
    dims, rows = x.shape
    bits = max(1, int(x.max()).bit_length())
    planes = np.zeros((bits, dims, -(-rows // 64) * 8), np.uint8)
    for bit in range(bits):
        planes[bit, :, :-(-rows // 8)] = np.packbits((x >> bit & 1).astype(np.uint8), axis=1)
    planes = planes.reshape(bits * dims, -1).view(np.uint64)
    both = np.zeros((len(planes), len(planes)), np.int64)
    for i, plane in enumerate(planes):
        both[i, i:] = both[i:, i] = np.bitwise_count(plane & planes[i:]).sum(axis=1, dtype=np.int64)
    both = both.reshape(bits, dims, bits, dims)
    shifted = sum(both[a, :, b].astype(object) << (a + b) for a in range(bits) for b in range(bits))
    sums = sum(both[a, :, a].diagonal().astype(object) << a for a in range(bits))
    low = low.astype(object)
    return shifted + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _with_ones(x: np.ndarray) -> np.ndarray:
    return np.concatenate([np.ones((len(x), 1), x.dtype), x], axis=1)


def _summed(vectors: DataFrame, of_block, number: str, arrow: pa.DataType) -> np.ndarray:
    """The sum of ``of_block(matrix)``, a symmetric matrix, over all blocks of
    ``vector``, the only column."""
    def totals(batches):
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + of_block(_matrix(batch.column(0)))
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(len(total))
            values = [Decimal(v) if isinstance(v, int) else v for v in total[i, j].tolist()]
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(values, arrow)],
                                             ["i", "j", "value"])
    cells = (vectors.mapInArrow(totals, f"i int, j int, value {number}").groupBy("i", "j")
             .agg(F.sum("value").alias("value")).collect())
    out = np.zeros((max((c.j for c in cells), default=-1) + 1,) * 2, object if number != "double" else float)
    for c in cells:
        out[c.i, c.j] = out[c.j, c.i] = c.value if number == "double" else int(c.value)
    return out


@dataclass
class Whitening:
    """Count, sums and components (columns of ``directions``, with their
    variances and shares of the whole) of a table of vectors."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def scaled(self, x: np.ndarray) -> np.ndarray:
        """Whole numbers projected on the components, each with variance 1."""
        base = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([s % self.n / self.n for s in self.sums])
        return ((x - base) - rest) @ self.directions / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int]:
        """Each row's squared distance from the mean, times n squared, exactly."""
        base = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([s % self.n for s in self.sums], np.int64)
        x = x - base
        most = self.n * (int(np.abs(x).max(initial=0)) + 1)
        kind = np.int64 if most * most * max(1, x.shape[1]) < 1 << 62 else object
        return ((x.astype(kind) * self.n - rest.astype(kind)) ** 2).sum(axis=1).tolist()


def usable(vector: str, length: int) -> Column:
    """Whether a vector has this length and only finite entries."""
    fine = F.forall(F.col(vector), lambda c: c.isNotNull() & F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    return F.coalesce((F.size(vector) == length) & fine, F.lit(False))


def usual_length(rows: DataFrame, vector: str) -> int:
    """The most common length, the greater of equally common ones; 0 if none."""
    lengths = (rows.where(F.size(vector) > 0).groupBy(F.size(vector).alias("length")).count()
               .orderBy(F.desc("count"), F.desc("length")).first())
    return lengths.length if lengths else 0


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of all rows of ``vectors`` (one column, all usable), or None
    where there are none."""
    totals = _summed(vectors, lambda x: cross_products(_with_ones(whole_numbers(x))), "decimal(38,0)", pa.decimal128(38, 0))
    if not len(totals):
        return None
    n, sums = totals[0, 0], totals[0, 1:]
    centred = n * totals[1:, 1:] - np.outer(sums, sums)
    covariance = np.array([[v / (n * n) for v in row] for row in centred.tolist()], np.float64)
    variances, directions = np.linalg.eigh(covariance)
    whole = np.trace(covariance)
    kept = [k for k in np.argsort(-variances, kind="stable")[:components] if variances[k] > LEAST_SHARE * whole]
    return Whitening(n, sums, directions[:, kept], variances[kept], variances[kept] / (whole or 1))


def whiten(rows: DataFrame, how: Whitening, vector: str) -> DataFrame:
    """``row, deviation, whitened``: usable rows with their exact squared
    distance from the mean (times n squared) and their components."""
    def scaled(batches):
        for batch in batches:
            x = whole_numbers(_matrix(batch.column("vector")))
            z = how.scaled(x)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(map(Decimal, how.deviations(x)), pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(np.arange(len(z) + 1, dtype=np.int32) * z.shape[1], z.ravel())],
                ["row", "deviation", "whitened"])
    packed = rows.select(F.struct(*rows.columns).alias("row"), F.col(vector).alias("vector"))
    return packed.mapInArrow(scaled, T.StructType([
        packed.schema["row"], T.StructField("deviation", T.DecimalType(38, 0)),
        T.StructField("whitened", T.ArrayType(T.DoubleType()))]))


def identity_error(whitened: DataFrame) -> float:
    """Largest entry of the covariance of ``whitened`` less the identity, measured
    on all its rows."""
    totals = _summed(whitened.select("whitened"), lambda z: _with_ones(z).T @ _with_ones(z), "double", pa.float64())
    if len(totals) < 2:
        return 0.0
    means = totals[0, 1:] / totals[0, 0]
    covariance = totals[1:, 1:] / totals[0, 0] - np.outer(means, means)
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def whitening_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each usable embedding and component."""
    rows = read(spark, folder, "embeddings").select("vec_id", "embedding")
    rows = rows.where(usable("embedding", usual_length(rows, "embedding")))
    how = fit(rows.select("embedding"))
    if how is None:
        n, explained, error = 0, [], 0.0
        done = rows.select(F.struct("vec_id").alias("row"), F.lit(0).alias("deviation"),
                           F.array().cast("array<double>").alias("whitened"))
    else:
        done = whiten(rows, how, "embedding")
        n, explained, error = how.n, how.explained.tolist(), identity_error(done)
    shares = F.array(*map(F.lit, explained)).cast("array<double>")
    return (done.select("row.vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
                    F.col("deviation").cast("long").alias("deviation"), "whitened",
                    F.get(shares, "at").alias("explained"), F.lit(error).alias("identity_error")))
