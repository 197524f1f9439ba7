"""Device transitions, station levels and region roll-ups on hand-made rows, and the
balanced ordering helpers against plain windows."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from playrank.operators import fleet as fl
from playrank.operators.ordering import number_chunk, positions, previous_values, running_sums

UTC = dt.timezone.utc
EVENT_SCHEMA = "msg_id bigint, device string, status int, soc int, event_time timestamp, received_at timestamp"


def events(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_monthly_transitions_hand_worked(spark):
    statuses = [2, 1, 1, 4, 4, 1, 3, 5]
    rows = []
    for i, s in enumerate(statuses):
        month = 1 if i < 4 else 2
        t = dt.datetime(2018, month, 3 + i, tzinfo=UTC)
        rows.append((i, "d1", s, 50, t, t))
    got = {r["month"]: (r["faults"], r["offlines"], r["fulls"]) for r in fl.monthly_transitions(events(spark, rows)).collect()}
    assert got == {"2018-01": (1, 1, 0), "2018-02": (1, 0, 1)}


def test_station_levels_and_district_rollup(spark):
    t = dt.datetime(2018, 1, 1, tzinfo=UTC)
    state = spark.createDataFrame(
        [("a1", 1, 10, t, 1), ("a2", 2, 10, t, 2), ("b1", 1, 10, t, 3), ("b2", 4, 10, t, 4), ("b3", 5, 10, t, 5),
         ("c1", 3, 10, t, 6), ("x9", 1, 10, t, 7)],
        "device string, status int, soc int, event_time timestamp, msg_id bigint")
    devices = spark.createDataFrame(
        [("a1", "a"), ("a2", "a"), ("b1", "b"), ("b2", "b"), ("b3", "b"), ("c1", "c"), ("x9", None), ("n1", "d")],
        "device_code string, station_id string")
    stations = spark.createDataFrame(
        [(s, "110000", "110100", "110101") for s in "abcd"],
        "station_id string, province_code string, city_code string, district_code string")
    counts = fl.station_counts(state, devices, stations)
    levels = {r["station_id"]: (r["total"], r["faults"], r["level"]) for r in fl.station_levels(counts).collect()}
    assert levels == {"a": (2, 1, 2), "b": (3, 1, 1), "c": (1, 0, 0), "d": (0, 0, None)}
    roll = {(r["level"], r["code"]): tuple(r)[2:] for r in fl.region_rollup(counts, stations).collect()}
    assert roll[("district", "110101")] == (6, 2, 1, 4, 1, 1)
    assert roll[("province", "110000")] == (6, 2, 1, 4, 1, 1)


def test_status_decoding_reasons(spark):
    t = dt.datetime(2018, 1, 1, tzinfo=UTC)
    # Payloads are invented for the test, including deliberately broken ones.
    msgs = spark.createDataFrame([
        (1, "pile.status", '{"pileCode":"P1","runSta":"0002","soc":"66","time":1514768724608}', t),
        (2, "pile.status", '{"pileCode":"P1","runSta":', t),
        (3, "pile.status", '{"runSta":"0001","time":1}', t),
        (4, "pile.status", '{"pileCode":"P2","runSta":"0009","time":1}', t),
        (5, "pile.status", '{"pileCode":"P2","runSta":"0001"}', t),
        (6, "Pile.Status", '{"pileCode":"P2","runSta":"0001","time":5}', t),
        (7, "pile.status", '{"pileCode":"P3","runSta":"0004","soc":12.5,"time":7,"extra":{"a":1}}', t),
        (7, "pile.status", '{"pileCode":"P3","runSta":"0004","soc":12.5,"time":7,"extra":{"a":1}}', t),
    ], "msg_id bigint, channel string, payload string, received_at timestamp")
    d = {r["msg_id"]: r for r in fl.status_messages(msgs).collect()}
    assert sorted(d) == [1, 2, 3, 4, 5, 7]
    assert [d[i]["reason"] for i in (1, 2, 3, 4, 5, 7)] == [None, "bad json", "no device", "bad status", "no time", None]
    assert (d[1]["device"], d[1]["status"], d[1]["soc"]) == ("P1", 2, 66)
    assert d[7]["soc"] is None and d[7]["status"] == 4


def _random_events(spark, n=400, devices=3):
    rnd = random.Random(11)
    base = dt.datetime(2018, 1, 1, tzinfo=UTC)
    rows = []
    for i in range(n):
        t = base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 3))
        rows.append((i, f"d{rnd.randint(0, devices - 1)}", rnd.randint(1, 5), 1, t, t))
    return events(spark, rows)


def test_previous_values_equal_plain_lag_across_small_chunks(spark):
    ev = _random_events(spark)
    got = previous_values(ev, ["device"], ["event_time", "msg_id"], F.floor(F.unix_seconds("event_time") / 1800), ["status"])
    w = Window.partitionBy("device").orderBy("event_time", "msg_id")
    want = ev.withColumn("lag", F.lag("status").over(w)).withColumn("first", F.row_number().over(w) == 1)
    a = {r["msg_id"]: (r["prev_status"], r["prev_exists"]) for r in got.collect()}
    b = {r["msg_id"]: (r["lag"], not r["first"]) for r in want.collect()}
    assert a == b


def test_running_sums_and_positions_equal_plain_windows(spark):
    ev = _random_events(spark).withColumn("v", F.col("status") - 2)
    chunk = F.floor(F.unix_seconds("event_time") / 3600)
    got = running_sums(ev, ["device"], ["event_time", "msg_id"], chunk, ["v"])
    w = Window.partitionBy("device").orderBy("event_time", "msg_id").rowsBetween(Window.unboundedPreceding, 0)
    want = ev.withColumn("c", F.sum("v").over(w))
    assert {r["msg_id"]: r["cum_v"] for r in got.collect()} == {r["msg_id"]: r["c"] for r in want.collect()}
    pos = positions(ev, ["device"], ["msg_id"], number_chunk("msg_id", 17))
    wp = Window.partitionBy("device").orderBy("msg_id")
    want_pos = ev.withColumn("p", F.row_number().over(wp) - 1)
    assert {r["msg_id"]: r["pos"] for r in pos.collect()} == {r["msg_id"]: r["p"] for r in want_pos.collect()}


def test_station_level_changes_match_sequential_replay(spark):
    ev = _random_events(spark, n=300, devices=6)
    devices = spark.createDataFrame([(f"d{i}", "s" + str(i % 2)) for i in range(6)], "device_code string, station_id string")
    stations = spark.createDataFrame([("s0", "1", "2", "3"), ("s1", "1", "2", "")],
                                     "station_id string, province_code string, city_code string, district_code string")
    got = sorted((r["station_id"], r["msg_id"], r["old_level"], r["new_level"], r["faults"], r["total"])
                 for r in fl.station_level_changes(ev, devices, stations).collect())
    rows = sorted(ev.collect(), key=lambda r: (r["event_time"], r["msg_id"]))
    current, last_level, want = {}, {}, []
    for r in rows:
        st = "s" + str(int(r["device"][1:]) % 2)
        current.setdefault(st, {})[r["device"]] = r["status"]
        total = len(current[st])
        faults = sum(1 for s in current[st].values() if s == 1)
        level = 0 if faults == 0 else (2 if faults / total >= 0.5 else 1)
        if last_level.get(st, "none") != level:
            want.append((st, r["msg_id"], last_level.get(st), level, faults, total))
        last_level[st] = level
    assert got == sorted(want)


def test_busy_timelines_are_cut_at_quantiles_and_keep_results(spark):
    from playrank.operators.ordering import row_chunks

    # d0 sends most of its messages within one hour
    ev = _random_events(spark, n=400, devices=3).unionByName(spark.range(1000).select(
        (F.col("id") + 10_000).alias("msg_id"), F.lit("d0").alias("device"), (F.col("id") % 5 + 1).cast("int").alias("status"),
        F.timestamp_millis(F.lit(1_514_764_800_000) + F.col("id") * 7).alias("event_time")), allowMissingColumns=True)
    d, chunk = row_chunks(ev, ["device"], "event_time", 250)
    sizes = {(r["device"], r["_part"]): r["count"] for r in d.groupBy("device", "_part").count().collect()}
    assert len([1 for device, _ in sizes if device == "d0"]) >= 4 and max(sizes.values()) < 400
    assert len([1 for device, _ in sizes if device == "d1"]) == 1
    got = previous_values(d, ["device"], ["event_time", "msg_id"], chunk, ["status"])
    w = Window.partitionBy("device").orderBy("event_time", "msg_id")
    want = ev.withColumn("lag", F.lag("status").over(w))
    assert {r["msg_id"]: r["prev_status"] for r in got.collect()} == {r["msg_id"]: r["lag"] for r in want.collect()}
    assert row_chunks(ev, ["device"], "event_time", 10_000)[1] is None


def test_status_durations_split_at_midnight(spark):
    at = dt.datetime(2018, 1, 1)
    rows = [(1, "A", 2, at.replace(hour=23)), (2, "A", 2, at.replace(hour=23, minute=30)), (3, "A", 1, at + dt.timedelta(hours=25)),
            (4, "B", 1, at), (5, "C", 3, at), (6, "C", 4, at), (7, "C", 5, at + dt.timedelta(days=3))]
    ev = spark.createDataFrame(rows, "msg_id bigint, device string, status int, event_time timestamp")
    got = {(r["device"], r["day"].day, r["status"]): r["millis"] for r in fl.status_durations(ev).collect()}
    assert got == {("A", 1, 2): 3_600_000, ("A", 2, 2): 3_600_000, **{("C", d, 4): 86_400_000 for d in (1, 2, 3)}}
