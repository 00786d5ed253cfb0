"""Exact sums against plain integers, and components against a plain solution."""

import math
import os
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orgyard.llm.whitening import cross_products, fit, identity_error, usable, usual_length, whiten, whitening_job


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 200), st.integers(1, 5), st.sampled_from([1, 100, 10**6, 10**15]), st.integers(0, 10**6))
def test_cross_products_are_exact(rows, dims, size, seed):
    x = np.random.default_rng(seed).integers(-size, size + 1, (rows, dims))
    want = [[sum(int(a) * int(b) for a, b in zip(x[:, i], x[:, j])) for j in range(dims)] for i in range(dims)]
    assert cross_products(x).tolist() == want


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, v array<float>, row string, whitened int")


def test_odd_vectors_are_left_out(spark):
    good = [(i % 7, [float(i % 5), -i / 3, 2.0], "a", None) for i in range(40)]
    bad = [(1, None, "b", 1), (2, [1.0, None, 2.0], "b", 1), (3, [1.0, math.nan, 2.0], "b", 1), (4, [], "b", 1),
           (5, [1.0, -math.inf, 2.0], "b", 1), (6, [1.0, 2.0], "b", 1), (7, [1e30, 0.0, 0.0], "b", 1), (None, [1.0, 1.0, 1.0], "a", 1)]
    rows = vectors(spark, good + bad)
    kept = rows.where(usable("v", usual_length(rows, "v")))
    how = fit(kept.select("v"))
    assert how.n == 41 and len(how.variances) == 3
    assert {r.row.row for r in whiten(kept, how, "v").collect()} == {"a"}


def test_flat_and_missing_vectors(spark):
    same = vectors(spark, [(i, [1.0, 2.0], "a", 1) for i in range(5)])
    how = fit(same.select("v"))
    assert how.n == 5 and len(how.variances) == 0
    done = whiten(same, how, "v")
    assert [len(r.whitened) for r in done.collect()] == [0] * 5 and identity_error(done) == 0.0
    assert usual_length(same.limit(0), "v") == 0 and fit(same.limit(0).select("v")) is None


@pytest.mark.parametrize("table", ["sf01", "odd"])
def test_sample_vectors_against_a_plain_solution(spark, request, table):
    folder = request.getfixturevalue(table)
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(os.path.join(folder, "embeddings.parquet")).collect()
            if r.embedding and all(c is not None and math.isfinite(c) for c in r.embedding)]
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for _, v in rows], object)
    n, sums = len(x), x.sum(axis=0)
    deviation = {(i, int(((n * r - sums) ** 2).sum())) for (i, _), r in zip(rows, x)}
    centred = np.array([[float(Fraction(int(n * c - s), n)) for c, s in zip(r, sums)] for r in x])
    e = np.linalg.eigvalsh(centred.T @ centred / n)[::-1]
    got = whitening_job(spark, folder).toPandas()
    assert len(got) == 32 * n and set(got.n) == {n} and got.identity_error.max() < 1e-9
    assert set(zip(got.vec_id, got.deviation)) == deviation
    shares = got.groupby("component").explained.first()
    assert list(shares.index) == list(range(1, 33)) and np.allclose(shares, e[:32] / e.sum(), rtol=1e-9)
    z = got[got.component == 1].sort_values(["vec_id", "whitened"]).whitened
    assert abs(float((z ** 2).mean()) - 1) < 1e-9
    # Whitened rows span the plane of the first components, whatever their signs.
    wide = got.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened")
    if len({i for i, _ in rows}) == n:
        order = np.argsort([i for i, _ in rows])
        back = centred[order].T @ wide.to_numpy() / n
        assert np.allclose((back ** 2).sum(axis=0), e[:32], rtol=1e-6)
