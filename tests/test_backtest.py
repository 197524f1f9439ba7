"""Backtests equal a plain count over every listener's full list of artists."""

import random
from collections import defaultdict

from playrank.operators.evaluate import popular_picks
from playrank.plans.recommender import backtest_into
from playrank.sources.store import VersionedStore


def made_up_plays(seed, n):
    rnd = random.Random(seed)
    return sorted({(rnd.randint(1, 12), rnd.randint(1, 30) if rnd.random() < 0.6 else rnd.randint(1, 8)) for _ in range(n)})


def test_popular_picks_and_report(spark, tmp_path):
    rnd = random.Random(3)
    history = [(u, i, float(rnd.randint(1, 3))) for u, i in made_up_plays(1, 120)]
    later = made_up_plays(2, 60) + [(1, 99), (77, 1)]  # an artist and a listener without history
    old = spark.createDataFrame(history, "user int, item int, rating double")
    new = spark.createDataFrame(later + later[:5], "user int, item int")

    totals, own = defaultdict(float), defaultdict(set)
    for u, i, r in history:
        totals[i] += r
        own[u].add(i)
    ranking = sorted(totals, key=lambda i: (-totals[i], i))
    picks = {u: [i for i in ranking if i not in own[u]][:5] for u in own}
    first = {(u, i) for u, i in later if u in own and i not in own[u]}
    want = {(u, i) for u, i in first if i in picks[u]}
    asked = spark.createDataFrame(sorted(first), "user int, item int")
    assert {(r.user, r.item) for r in popular_picks(old, asked).collect()} == want and want

    report = {r.user: r for r in backtest_into(old, new, str(tmp_path)).collect()}
    assert set(report) == {u for u, _ in later if u in own}
    for u, r in report.items():
        mine = {i for v, i in first if v == u}
        assert r.new_artists == len(mine) and r.popular_hits == len([i for v, i in want if v == u])
        assert 0 <= r.model_hits <= min(5, r.new_artists)
    info = VersionedStore(spark, f"{tmp_path}/backtests").latest()["info"]
    assert info["users"] == len(report)
    assert abs(info["mean_popular_hits"] - sum(r.popular_hits for r in report.values()) / len(report)) < 1e-9
