"""Hand-worked cases of aliasing, refresh, AUC, sampling, ALS quality and recommendation."""

import datetime as dt
import time

from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F
from playrank.operators import evaluate as ev
from playrank.operators.ratings import resolve_aliases, sum_ratings
from playrank.plans.recommender import read_snapshot, refresh_into
from playrank.sources.store import VersionedStore

UTC = dt.timezone.utc
CUT = dt.datetime(2018, 1, 16, tzinfo=UTC)


def ratings(spark, rows):
    return spark.createDataFrame(rows, "user int, item int, rating double")


def aliases(spark):
    return spark.createDataFrame([(11, 10), (12, 11)], "alias_id int, canonical_id int")


def test_refresh_aliases_each_play_once_and_is_idempotent(spark, tmp_path):
    root = str(tmp_path / "store")
    history = sum_ratings(resolve_aliases(ratings(spark, [(1, 10, 3.0), (1, 11, 2.0), (2, 12, 4.0)]), aliases(spark)))
    VersionedStore(spark, root + "/snapshots").publish(history)
    events = spark.createDataFrame([
        (1, 1, 11, 100, CUT),
        (2, 1, 11, 100, CUT + dt.timedelta(hours=1)),
        (3, 3, 20, 101, CUT + dt.timedelta(hours=2)),
        (3, 3, 20, 101, CUT + dt.timedelta(hours=2)),
        (4, 3, 20, 101, CUT + dt.timedelta(hours=3)),
        (5, 4, None, 101, CUT + dt.timedelta(hours=3)),
        (6, 4, 20, 101, None),
    ], "event_id bigint, user_id int, artist_id int, music_id int, update_time timestamp")
    assert refresh_into(spark, events, aliases(spark), root) == 2
    got = sorted(tuple(r) for r in read_snapshot(spark, root).collect())
    assert got == [(1, 10, 6.0), (2, 11, 4.0), (3, 20, 2.0)]
    assert refresh_into(spark, events, aliases(spark), root) is None
    assert sorted(tuple(r) for r in read_snapshot(spark, root).collect()) == got
    assert VersionedStore(spark, root + "/snapshots").latest()["version"] == 2


def test_refresh_split_into_runs_matches_single_run(spark, tmp_path):
    base = ratings(spark, [(1, 10, 1.0)])
    rows = [(i, i % 3, 10 + i % 4, 1, CUT + dt.timedelta(minutes=i)) for i in range(1, 40)]
    events = spark.createDataFrame(rows, "event_id bigint, user_id int, artist_id int, music_id int, update_time timestamp")
    one, many = str(tmp_path / "one"), str(tmp_path / "many")
    for root in (one, many):
        VersionedStore(spark, root + "/snapshots").publish(base)
    refresh_into(spark, events, aliases(spark), one)
    for hi in (10, 25, 40):
        refresh_into(spark, events.where(F.col("event_id") < hi), aliases(spark), many)
    a = sorted(tuple(r) for r in read_snapshot(spark, one).collect())
    b = sorted(tuple(r) for r in read_snapshot(spark, many).collect())
    assert a == b


def test_auc_hand_worked(spark):
    pos = spark.createDataFrame([(1, 0.9), (1, 0.4), (2, 0.2), (3, 0.8)], "user int, score double")
    neg = spark.createDataFrame([(1, 0.4), (1, 0.1), (2, 0.7)], "user int, score double")
    per = {r["user"]: r["auc"] for r in ev.per_user_auc(pos, neg).collect()}
    assert per == {1: 0.75, 2: 0.0}
    assert ev.mean_auc(ev.per_user_auc(pos, neg)) == 0.375


def test_auc_matches_pair_count_on_random_scores(spark):
    import random

    rnd = random.Random(3)
    pos = [(u, round(rnd.random(), 2)) for u in range(6) for _ in range(rnd.randint(1, 30))]
    neg = [(u, round(rnd.random(), 2)) for u in range(6) for _ in range(rnd.randint(0, 30))]
    got = {r["user"]: r["auc"] for r in ev.per_user_auc(
        spark.createDataFrame(pos, "user int, score double"), spark.createDataFrame(neg, "user int, score double")).collect()}
    want = {}
    for u in range(6):
        p = [s for x, s in pos if x == u]
        n = [s for x, s in neg if x == u]
        if p and n:
            want[u] = sum(1 for a in p for b in n if a > b) / (len(p) * len(n))
    assert got.keys() == want.keys()
    for u in want:
        assert abs(got[u] - want[u]) < 1e-12


def test_item_index_is_dense(spark):
    r = ratings(spark, [(u, i, 1.0) for u in range(5) for i in range(0, 300, 3)])
    idx = sorted(row["idx"] for row in ev.item_index(r, buckets=7).collect())
    assert idx == list(range(100))


def test_negative_sampling_properties(spark):
    held = spark.createDataFrame([(u, i) for u in range(20) for i in range(u % 7 + 1)] + [(99, i) for i in range(30)],
                                 "user int, item int")
    index = ev.item_index(ratings(spark, [(0, i, 1.0) for i in range(40)]))
    a = ev.sample_negatives(held, index, seed=5)
    rows = a.collect()
    per_user = {}
    for r in rows:
        per_user.setdefault(r["user"], []).append((r["draw"], r["item"]))
    for u in range(20):
        draws = sorted(per_user[u])
        assert [d for d, _ in draws] == list(range(u % 7 + 1))
        assert all(item >= u % 7 + 1 for _, item in draws)
    # 30 of 40 held out: at least half, so fewer than 30 is allowed, but never a held-out item.
    assert all(item >= 30 for _, item in per_user.get(99, []))
    b = ev.sample_negatives(held, index, seed=5)
    assert sorted(tuple(r) for r in b.collect()) == sorted(tuple(r) for r in rows)


def planted(spark):
    rows = []
    for u in range(200):
        for i in range(200):
            if u % 10 == i % 10:
                rows.append((u, i))
    df = spark.createDataFrame(rows, "user int, item int")
    keep = F.pmod(ev.pair_hash(seed=7), F.lit(10)) < 7
    return df.where(keep).select("user", "item", F.lit(5.0).alias("rating"))


def test_export_recommendations_text_and_parquet(spark, tmp_path):
    from playrank.plans.recommender import export_recommendations

    recs = spark.createDataFrame([(1, 1, 10, 0.5, "A, b (c)"), (1, 2, 11, 0.25, None)],
                                 "user int, rank int, item int, score double, name string")
    p = export_recommendations(recs, str(tmp_path), "parquet")
    assert sorted(tuple(r) for r in spark.read.parquet(p).collect()) == sorted(tuple(r) for r in recs.collect())
    t = export_recommendations(recs, str(tmp_path), "text")
    assert p != t
    assert sorted(r[0] for r in spark.read.text(t).collect()) == ["1\t1\t10\t0.5\tA, b (c)", "1\t2\t11\t0.25\t"]


def test_store_survives_a_failed_publish_and_reads_versions(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path / "s"))
    first = spark.createDataFrame([(1, 1, 1.0)], "user int, item int, rating double")
    assert store.publish(first) == 1

    def broken(path):
        first.write.parquet(path)
        raise RuntimeError("lost before the pointer moved")

    try:
        store.publish_with(broken)
    except RuntimeError:
        pass
    assert store.latest()["version"] == 1
    second = spark.createDataFrame([(2, 2, 2.0)], "user int, item int, rating double")
    assert store.publish(second) == 2
    assert [tuple(r) for r in store.read().collect()] == [(2, 2, 2.0)]
    assert [tuple(r) for r in store.read(version=1).collect()] == [(1, 1, 1.0)]


def test_build_records_dropped_lines_in_manifest(spark, tmp_path):
    from playrank.plans.recommender import build_training_set_into

    import os

    root = str(tmp_path / "run")
    data = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    build_training_set_into(spark, data, root)
    info = VersionedStore(spark, root + "/snapshots").latest()["info"]
    lines = spark.read.parquet(os.path.join(data, "play_lines.parquet"))
    from playrank.sources.text import count_dropped_play_lines

    assert info["dropped"] == count_dropped_play_lines(lines)
    assert info["lines"] == lines.count()


def test_nightly_rerun_without_new_plays_publishes_no_snapshot(spark, tmp_path):
    import os

    from playrank.plans.recommender import nightly_recommendation_run

    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    root = str(tmp_path / "nightly")
    first = nightly_recommendation_run(spark, data, root=root, grid=[(4, 1.0, 1.0)])
    versions = VersionedStore(spark, root + "/snapshots").manifest().count()
    second = nightly_recommendation_run(spark, data, root=root, grid=[(4, 1.0, 1.0)])
    assert VersionedStore(spark, root + "/snapshots").manifest().count() == versions == 2
    assert VersionedStore(spark, root + "/models").manifest().count() == 2
    users = read_snapshot(spark, root).select("user").distinct().count()
    items = read_snapshot(spark, root).select("item").distinct().count()
    rows = first.collect()
    assert len(rows) == users * min(5, items)
    by_user = {}
    for r in rows:
        by_user.setdefault(r["user"], []).append((r["rank"], r["score"]))
    for ranks in by_user.values():
        scores = [s for _, s in sorted(ranks)]
        assert scores == sorted(scores, reverse=True)
    assert second.count() == first.count()
