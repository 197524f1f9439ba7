"""Nearest sparse vectors, against the cosines of all pairs, ties included."""

import numpy as np
import pytest

from playrank.llm import block_index
from playrank.llm.block_index import BlockMaxIndex

MOST = 15


def sparse(n, terms, seed=3):
    """Vectors with very common and very rare terms, in groups that share some, with copies and a blank one."""
    rng = np.random.default_rng(seed)
    dense = np.zeros((n, terms))
    for row in dense[1:]:
        group = rng.integers(0, 4)
        at = np.concatenate([rng.integers(10 * group, 10 * group + 10, 6), (terms * rng.random(8) ** 2).astype(int)])
        row[at] = rng.random(len(at)) + 0.1
    dense[n // 2 : n // 2 + 30] = dense[5]
    return (dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def indexed(dense):
    rows, terms = np.nonzero(dense)
    return BlockMaxIndex(rows, terms, dense[rows, terms], *dense.shape)


@pytest.mark.parametrize("common", [30, 2, 10**9])
def test_same_as_all_cosines(monkeypatch, common):
    monkeypatch.setattr(block_index, "COMMON", common)
    dense = sparse(900, 400)
    index = indexed(dense)
    queries = [(np.flatnonzero(v), v[np.flatnonzero(v)].astype(float)) for v in np.vstack([dense[:60], sparse(40, 400, 8)])]
    for left_out in (None, list(range(100))):
        for k, (found, cosines) in enumerate(index.nearest(queries, MOST, left_out)):
            at, weights = queries[k]
            want = (dense[:, at].astype(float) @ weights).round(12)
            if left_out:
                want[k] = 0
            best = [r for r in np.lexsort((np.arange(900), -want)) if want[r] > 0][:MOST]
            assert found.tolist() == best and np.allclose(cosines, want[best])


def test_most_blocks_are_skipped(monkeypatch):
    monkeypatch.setattr(block_index, "COMMON", 30)
    rng = np.random.default_rng(1)
    dense = np.zeros((6400, 400), np.float32)  # vectors of 5 kinds, each with terms of its own
    for row in dense:
        row[20 * rng.integers(0, 5) + rng.integers(0, 20, 8)] = rng.random(8) + 0.1
    index, worked_out = indexed(dense / np.linalg.norm(dense, axis=1, keepdims=True)), []

    class Counted(np.ndarray):
        def __getitem__(self, at):
            worked_out.append(at)
            return np.asarray(super().__getitem__(at))

    assert index.peaks.shape[1] == 100
    index.blocks = index.blocks.view(Counted)
    for v in dense[:40]:
        assert len(next(index.nearest([(np.flatnonzero(v), v[np.flatnonzero(v)].astype(float))], MOST))[0]) == MOST
    assert len(worked_out) < 40 * 100 / 3


def test_without_vectors():
    empty = BlockMaxIndex(np.zeros(0, int), np.zeros(0, int), np.zeros(0), 0, 5)
    assert [len(found) for found, _ in empty.nearest([(np.array([1]), np.array([1.0]))], MOST)] == [0]
