"""Approximate activity queries against their exact counterparts, and slices against brute force."""

import datetime as dt

from conftest import data_root
from playrank.plans import activity


def test_approximate_counts_within_tolerance(spark):
    d = str(data_root() / "odd")
    exact_days = {r["day"]: (r["listeners"], r["plays"]) for r in activity.daily_active_listeners(spark, d).collect()}
    approx_days = {r["day"]: (r["listeners"], r["plays"]) for r in activity.approx_daily_listeners(spark, d).collect()}
    assert exact_days.keys() == approx_days.keys()
    for day, (listeners, plays) in exact_days.items():
        assert abs(approx_days[day][0] - listeners) <= 0.05 * listeners
        assert approx_days[day][1] == plays
    popularity = {r["artist_id"]: r for r in activity.artist_popularity(spark, d).collect()}
    approx = {r["artist_id"]: r["listeners"] for r in activity.approx_artist_listeners(spark, d).collect()}
    assert approx.keys() == popularity.keys()
    for a, r in popularity.items():
        assert abs(approx[a] - r["listeners"]) <= 0.05 * r["listeners"]
    total = sum(r["plays"] for r in popularity.values())
    heavy = {r["artist_id"]: r["plays"] for r in activity.approx_heavy_artists(spark, d).collect()}
    for a, r in popularity.items():
        if r["plays"] >= 0.005 * total:
            assert a in heavy and abs(heavy[a] - r["plays"]) <= 0.1 * r["plays"]
        if r["plays"] < 0.004 * total:
            assert a not in heavy


def test_ranked_slice_all_modes_match_python(spark):
    rows = [(u, e, e * 10, dt.datetime(2018, 1, 1)) for u in range(4) for e in range(u * 7 + 1)]
    df = spark.createDataFrame(rows, "user_id int, event_id bigint, artist_id int, update_time timestamp")
    for start, stop in [(-10, -1), (0, 2), (1, -2), (-3, 5), (2, 1)]:
        got = sorted((r["user_id"], r["pos"], r["event_id"])
                     for r in activity.ranked_slice(df, ["user_id"], "event_id", start, stop, chunk_width=3).collect())
        want = []
        for u in range(4):
            ids = sorted(e for x, e, _, _ in rows if x == u)
            n = len(ids)
            lo = start if start >= 0 else n + start
            hi = stop if stop >= 0 else n + stop
            want += [(u, p, ids[p]) for p in range(max(lo, 0), min(hi, n - 1) + 1)]
        assert got == sorted(want), (start, stop)


def test_approx_distinct_is_close_in_groups_of_any_size(spark):
    from pyspark.sql import functions as F

    df = spark.range(200_000).select((F.col("id") % 3).alias("k"), F.when(F.col("id") % 3 == 0, F.col("id") % 50)
                                      .otherwise(F.col("id")).alias("v"))
    got = {r["k"]: r["n"] for r in activity.approx_distinct(df, "k", "v").collect()}
    assert abs(got[0] - 50) <= 2
    for k in (1, 2):
        exact = df.where(F.col("k") == k).select("v").distinct().count()
        assert abs(got[k] - exact) <= 0.05 * exact


def test_profile_deals_ranges_of_plays_to_tasks_of_their_own(spark, tmp_path):
    rows = [(i * 250_000, 1, 2, 3, dt.datetime(2018, 1, 1 + i % 3, tzinfo=dt.timezone.utc)) for i in range(20)]
    spark.createDataFrame(rows, "event_id bigint, user_id int, artist_id int, music_id int, update_time timestamp").write.parquet(
        f"{tmp_path}/play_events.parquet")
    found = activity.listener_activity_profile(spark, str(tmp_path))
    assert "], 20" in next(x for x in found._jdf.queryExecution().analyzed().toString().splitlines() if "RepartitionByExpression" in x)
    assert found.select("plays", "late_plays").first() == (20, 12)
