"""Similar vectors, against the cosine of all pairs."""

import random

import numpy as np
import pytest
from test_near_duplicates import groups

from playrank.llm import embedding_links
from playrank.llm.embedding_links import link_embeddings

VECTORS = "vec_id bigint, embedding array<float>, same string"


def vectors(n, size=12):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 1) for _ in range(size)], "x") for i in range(n)]
    for i in range(n, 2 * n):
        near = rows[rng.randint(0, n // 4)][1]
        rows.append((i, [3 * x + rng.gauss(0, rng.choice([0, 0.1, 0.5, 0.9])) for x in near], "y"))
    rows += [(5000 + i, rows[1][1], "copy") for i in range(30)]
    odd = [None, [], [0.0] * size, [float("nan")] + [1.0] * (size - 1), [None] + [1.0] * (size - 1), [float("inf")] * size, [1.0, 2.0]]
    return rows + [(9000 + i, v, None) for i, v in enumerate(odd)] + [(None, rows[1][1], "z")]


@pytest.mark.parametrize("block", [20_000, 40])
def test_same_as_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_links, "BLOCK", block)
    rows = vectors(200)
    found = link_embeddings(spark.createDataFrame(rows, VECTORS), 0.95)
    sound = [(i, v) for i, v, _ in rows if i is not None and v and len(v) == 12 and None not in v and np.isfinite(v).all() and any(v)]
    x = np.array([v for _, v in sound], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    close = x @ x.T >= 0.95
    ids = [i for i, _ in sound]
    want = groups([r[0] for r in rows if r[0] is not None], [(ids[a], ids[b]) for a, b in np.argwhere(close)])
    links = dict(zip(ids, (close.sum(axis=1) - 1).tolist()))
    got = found.collect()
    assert len(got) == len(rows) and max(links.values()) > 30
    for i, n, component, kept in got:
        if i is not None:
            assert (n, component, kept) == (links.get(i, 0), want[i], want[i] == i)
        else:
            assert (n, component, kept) == (0, None, True)


def test_empty_table(spark):
    assert link_embeddings(spark.createDataFrame([], VECTORS)).count() == 0
