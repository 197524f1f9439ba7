"""Recommendations and negative draws in corners: equal scores, silent users, nearly full held-out sets."""

import random
import shutil
from collections import Counter

import numpy as np
import pytest
from playrank.operators.evaluate import item_index, sample_negatives

FACTORS = "id int, features array<float>"


@pytest.fixture(scope="module")
def factors():
    """60 items with equal factors, 40 others; user 1 likes the equal ones, user 2 tells nothing."""
    rng = random.Random(4)
    items = {i: [1.0, 1.0] for i in range(60)} | {i: [rng.uniform(-1, 0.9), rng.uniform(-1, 0.9)] for i in range(60, 100)}
    users = {1: [0.5, 0.5], 2: [0.0, 0.0], 3: [-0.3, 0.8], 4: [0.7, -0.2]}
    return users, items


def brute_force(factors, n, played=()):
    users, items = factors
    out = set()
    for u, f in users.items():
        scored = sorted((-round(sum(a * b for a, b in zip(f, g)), 6), i) for i, g in items.items() if (u, i) not in played)
        out |= {(u, rank, i) for rank, (_, i) in enumerate(scored[:n], 1)}
    return out


def ranked(df):
    return {(r.user, r["rank"], r.item) for r in df.collect()}


def test_every_user_gets_as_many_negatives_as_held_out_items(spark):
    held = [(1, i) for i in range(45)] + [(2, i) for i in range(50)] + [(3, 7)] + [(u, i) for u in range(10, 400) for i in (0, 25, 49)]
    index = item_index(spark.createDataFrame([(0, i) for i in range(50)], "user int, item int"))
    rows = sample_negatives(spark.createDataFrame(held, "user int, item int"), index).collect()
    assert Counter(r.user for r in rows) == Counter({u: n for u, n in Counter(u for u, _ in held).items() if u != 2})
    assert not {(r.user, r.item) for r in rows} & set(held)
    assert {r.item for r in rows if r.user == 1} <= {45, 46, 47, 48, 49}
    drawn = Counter(r.item for r in rows if r.user >= 10)
    mean = 390 * 3 / 47
    assert len(drawn) == 47 and all(abs(n - mean) < 5 * mean**0.5 for n in drawn.values())
