"""Hard negatives, against all scores of each anchor, and how much of the tree a search can skip."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from playrank.llm import hard_negatives
from playrank.llm.hard_negatives import mine_negatives
from playrank.llm.split_tree import SplitTree

ROWS = "vec_id bigint, label int, x array<bigint>, score string"


def rows_of(size, n=600):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, size)) * 40
    x = np.floor(centres[rng.integers(0, 12, n)] + rng.normal(size=(n, size)) * 12).astype(int)
    rows = [(i, int(rng.integers(0, 4)), v.tolist(), "a") for i, v in enumerate(x)]
    rows += [(n + i, i % 2, rows[7][2], "copy") for i in range(150)]
    rows += [(5000, None, [1] * size, "b"), (5010, 1, None, "b"), (None, 1, [1] * size, "b"), (5020, 1, [1, 2], "b"),
             (5030, 9, rows[1][2], "only one of its label"), (5040, 1, [0] * size, "b")]
    return rows + rows[:3]


def expected(rows, anchors, low=50, high=95):
    rows = sorted({(i, label, tuple(x)) for i, label, x, _ in rows if i is not None and label is not None and x and len(x) > 2})
    ids, labels, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    out = set()
    for a in np.flatnonzero([i % anchors == 0 for i in ids]):
        scores = x @ x[a]
        ranked = np.lexsort((ids, -scores))
        for p in [k for k in ranked if labels[k] == labels[a] and k != a][:5]:
            fits = [k for k in ranked if labels[k] != labels[a] and low * scores[p] <= 100 * scores[k] <= high * scores[p]]
            out |= {(ids[a], ids[p], rank, ids[k], scores[p], scores[k]) for rank, k in enumerate(fits[:3], 1)}
    return {tuple(map(int, r)) for r in out}


@pytest.mark.parametrize(("size", "leaf", "block"), [(3, 20, 20_000), (16, 60, 50), (16, 4000, 20_000)])
def test_same_as_all_scores(spark, monkeypatch, size, leaf, block):
    monkeypatch.setattr(hard_negatives, "LEAF", leaf)
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS", block)
    rows = rows_of(size)
    found = mine_negatives(spark.createDataFrame(rows, ROWS), F.col("vec_id") % 10 == 0).collect()
    want = expected(rows, 10)
    assert len(want) > 300 and {tuple(r) for r in found} == want and len(found) == len(want)


def test_narrow_windows_skip_most_leaves():
    x = np.array([r[2] for r in rows_of(3, 4000)[:4000]], float)
    x = np.floor(x / np.linalg.norm(x, axis=1, keepdims=True) * 256)
    tree = SplitTree(x[:1000], float(np.sqrt((x * x).sum(axis=1).max())), 0.02)
    leaves = tree.leaves(x)
    tree.set_ranges(list(tree.ranges(iter([(x, leaves)]))))
    scores = x[:50] @ x.T
    lows = np.sort(scores, axis=1)[:, -20:-19]
    visited = {(q, leaf) for leaf, alive in tree.visits(x[:50], lows, np.full((50, 1), scores.max())) for q in np.flatnonzero(alive[:, 0])}
    assert {(q, leaves[k]) for q, k in np.argwhere(scores >= lows)} <= visited
    assert len(visited) < 50 * len(tree.paths) / 3


def test_few_or_no_rows(spark):
    one = spark.createDataFrame([(0, 1, [3, 4], "x"), (10, 1, [3, 4], "x")], ROWS)
    assert mine_negatives(one, F.col("vec_id") % 10 == 0).count() == 0
    assert mine_negatives(one.limit(0), F.col("vec_id") % 10 == 0).count() == 0
