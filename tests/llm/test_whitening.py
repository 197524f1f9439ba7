"""Whitening, against an eigendecomposition of the covariance of all distinct vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from playrank.llm.vectors import fixed_point, sound
from playrank.llm.whitening import fit_whitening, whiten

VECTORS = "vec_id bigint, embedding array<float>, x string"


def vectors(n=300, size=6, rank=6, spread=1.0):
    rng = np.random.default_rng(5)
    wide = rng.normal(size=(n, rank)) * spread ** np.arange(rank) @ rng.normal(size=(rank, size)) + 3
    rows = [(i, v.tolist(), "a") for i, v in enumerate(wide)]
    rows += [(n + i, wide[1].tolist(), "copy") for i in range(200)]
    odd = [None, [], [math.nan] * size, [None] + [1.0] * (size - 1), [math.inf] * size, [1.0]]
    return rows + [(9000 + i, v, None) for i, v in enumerate(odd)] + [(None, wide[2].tolist(), None)]


def prepared(spark, rows):
    df = spark.createDataFrame(rows, VECTORS)
    return df.where(sound(F.col("embedding"))).select("vec_id", fixed_point(F.col("embedding")).alias("x"))


@pytest.mark.parametrize(("rank", "spread"), [(6, 1.0), (6, 0.2), (3, 1.0)])
def test_same_as_eigenvectors(spark, rank, spread):
    df = prepared(spark, vectors(rank=rank, spread=spread))
    fit = fit_whitening(df, 4)
    rows = [(i, np.array(x)) for i, x in df.collect() if len(x) == 6]
    x = np.unique([v for _, v in rows], axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert fit.n == len(x) and fit.error < 1e-9
    assert np.allclose(fit.explained, values[:4] / values.sum(), rtol=1e-9)
    found = whiten(df, fit).collect()
    assert len(found) == len(rows)
    want = {i: (int(((fit.n * v - x.sum(axis=0)) ** 2).sum()), (v - x.mean(axis=0)) @ axes[:, :4] / np.sqrt(values[:4])) for i, v in rows}
    signs = np.sign(np.array(found[0][2]) * want[found[0][0]][1])
    for i, deviation, whitened in found:
        assert deviation == want[i][0]
        assert np.allclose(whitened, want[i][1] * signs, atol=1e-6)


def test_flat_directions_and_large_numbers(spark):
    df = spark.createDataFrame([(i, [i * 3_000_000_000, 7, 0]) for i in range(5)], "vec_id bigint, x array<bigint>")
    fit = fit_whitening(df, 4)
    found = {r[0]: r for r in whiten(df, fit).collect()}
    assert fit.components.shape == (3, 1) and found[2]["deviation"] == 0 and found[0]["deviation"] is None


def test_tables_without_variation(spark):
    one = spark.createDataFrame([(1, [1, 2]), (2, [1, 2])], "vec_id bigint, x array<bigint>")
    assert [r["whitened"] for r in whiten(one, fit_whitening(one, 4)).collect()] == [[], []]
    empty = one.limit(0)
    assert fit_whitening(empty, 4) is None and whiten(empty, None).count() == 0
