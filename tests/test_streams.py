"""Streams over several micro-batches, with a stop and restart, equal their batch twins."""

import datetime as dt
import random

from pyspark.sql import functions as F

from playrank.operators import fleet as fl
from playrank.plans.recommender import read_snapshot, refresh_into
from playrank.sources.store import VersionedStore
from playrank.streaming import devices as live
from playrank.streaming.refresh import start_refresh_stream

UTC = dt.timezone.utc
CUT = dt.datetime(2018, 1, 16, tzinfo=UTC)
PLAY_SCHEMA = "event_id bigint, user_id int, artist_id int, music_id int, update_time timestamp"
MSG_SCHEMA = "msg_id bigint, channel string, payload string, received_at timestamp"


def land(spark, rows, schema, folder, files, key):
    """Write rows as ``files`` Parquet files in key order, as they would land over time."""
    df = spark.createDataFrame(rows, schema)
    n = len(rows)
    bounds = [sorted(r[0] for r in rows)[i * n // files] for i in range(files)] + [10**12]
    for i in range(files):
        part = df.where((F.col(key) >= bounds[i]) & (F.col(key) < bounds[i + 1]))
        part.coalesce(1).write.mode("append").parquet(folder)
    return df


def test_refresh_stream_with_restart_equals_batch(spark, tmp_path):
    rnd = random.Random(2)
    rows = []
    for i in range(1, 301):
        t = CUT + dt.timedelta(hours=rnd.randint(-48, 48))
        rows.append((i, rnd.randint(1, 9), rnd.choice([10, 11, 12, 20, None]), 1, t))
    rows += [rows[5], rows[77], rows[150]]
    aliases = spark.createDataFrame([(11, 10), (12, 11)], "alias_id int, canonical_id int")
    history = spark.createDataFrame([(1, 10, 2.0), (2, 20, 1.0)], "user int, item int, rating double")
    batch_root, stream_root = str(tmp_path / "batch"), str(tmp_path / "stream")
    landing = str(tmp_path / "landing")
    for root in (batch_root, stream_root):
        VersionedStore(spark, root + "/snapshots").publish(history)
    all_events = spark.createDataFrame(rows, PLAY_SCHEMA)
    refresh_into(spark, all_events, aliases, batch_root)

    first = rows[:150]
    land(spark, first, PLAY_SCHEMA, landing, 3, "event_id")
    stream = spark.readStream.schema(PLAY_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    start_refresh_stream(spark, stream, aliases, stream_root).awaitTermination()
    land(spark, rows[150:], PLAY_SCHEMA, landing, 3, "event_id")
    stream = spark.readStream.schema(PLAY_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    start_refresh_stream(spark, stream, aliases, stream_root).awaitTermination()

    a = sorted(tuple(r) for r in read_snapshot(spark, batch_root).collect())
    b = sorted(tuple(r) for r in read_snapshot(spark, stream_root).collect())
    assert a == b
    versions = VersionedStore(spark, stream_root + "/snapshots").manifest().count()
    assert versions >= 3


def test_plays_count_once_across_batch_stream_and_replay(spark, tmp_path):
    at = CUT + dt.timedelta(hours=1)
    rows = [(i, i % 3, 10, 1, at) for i in range(1, 31)]
    aliases = spark.createDataFrame([], "alias_id int, canonical_id int")
    events, root = spark.createDataFrame(rows, PLAY_SCHEMA), str(tmp_path / "store")
    VersionedStore(spark, root + "/snapshots").publish(spark.createDataFrame([(0, 10, 1.0)], "user int, item int, rating double"))

    late = events.where("event_id > 20")  # files land out of id order
    assert refresh_into(spark, late, aliases, root, batch_id=0) == 2
    assert refresh_into(spark, events.where("event_id > 12"), aliases, root) == 3
    assert refresh_into(spark, late, aliases, root, batch_id=0) is None
    assert refresh_into(spark, events.where("event_id <= 14"), aliases, root, batch_id=1) == 4
    assert refresh_into(spark, events, aliases, root) is None
    assert {tuple(r) for r in read_snapshot(spark, root).collect()} == {(0, 10, 11.0), (1, 10, 10.0), (2, 10, 10.0)}


def test_folded_ids_are_compacted(spark, tmp_path, monkeypatch):
    from playrank.plans import recommender

    monkeypatch.setattr(recommender, "COMPACTED", 3)
    aliases, root = spark.createDataFrame([], "alias_id int, canonical_id int"), str(tmp_path / "store")
    store = VersionedStore(spark, root + "/snapshots")
    store.publish(spark.createDataFrame([(0, 10, 1.0)], "user int, item int, rating double"))
    for i in range(1, 6):
        one = spark.createDataFrame([(i, 1, 10, 1, CUT + dt.timedelta(hours=1))], PLAY_SCHEMA)
        assert refresh_into(spark, one, aliases, root) == i + 1
    assert len(recommender.folded_events(store).inputFiles()) <= 3
    assert {r.event_id for r in recommender.folded_events(store).collect()} == {1, 2, 3, 4, 5}


def _messages(n=240):
    # Status payloads made up for the test, with late readings and one redelivery.
    rnd = random.Random(4)
    base = dt.datetime(2018, 1, 1, tzinfo=UTC)
    rows = []
    for i in range(1, n + 1):
        dev = rnd.choice(["P1", "P2", "P3", "P4"])
        late = rnd.random() < 0.2
        t = base + dt.timedelta(minutes=i * 10 - (rnd.randint(100, 3000) if late else 0))
        ms = int(t.timestamp() * 1000)
        payload = f'{{"pileCode":"{dev}","runSta":"000{rnd.randint(1, 5)}","soc":{rnd.randint(0, 100)},"time":{ms}}}'
        rows.append((i, "pile.status", payload, base + dt.timedelta(minutes=i * 10)))
    rows.append(rows[20])
    rows.append((n + 1, "pile.alarm", '{"chargingPileNum":"P1"}', base))
    return rows


def test_device_tracking_over_batches_equals_sequential_replay(spark, tmp_path):
    rows = _messages()
    landing, root = str(tmp_path / "landing"), str(tmp_path / "track")
    land(spark, rows[:120], MSG_SCHEMA, landing, 2, "msg_id")
    s = spark.readStream.schema(MSG_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    live.start_tracking(spark, s, root).awaitTermination()
    land(spark, rows[120:], MSG_SCHEMA, landing, 2, "msg_id")
    s = spark.readStream.schema(MSG_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    live.start_tracking(spark, s, root).awaitTermination()
    got = {r["device"]: (r["status"], r["applied"], r["dropped"], r["faults"], r["offlines"], r["fulls"])
           for r in live.tracked_states(spark, root).collect()}
    decoded = sorted(fl.decode_status(spark.createDataFrame(rows, MSG_SCHEMA)).collect(), key=lambda r: r["msg_id"])
    kept = {}
    for r in decoded:
        k = kept.setdefault(r["device"], {"key": None, "status": None, "applied": 0, "dropped": 0, 1: 0, 4: 0, 5: 0})
        key = (r["event_time"], r["msg_id"])
        if k["key"] is not None and key <= k["key"]:
            k["dropped"] += 1
            continue
        if k["status"] != r["status"] and r["status"] in (1, 4, 5):
            k[r["status"]] += 1
        k.update(key=key, status=r["status"])
        k["applied"] += 1
    want = {d: (k["status"], k["applied"], k["dropped"], k[1], k[4], k[5]) for d, k in kept.items()}
    assert got == want
    assert sum(v[2] for v in want.values()) > 0


def test_live_rollup_after_each_run_equals_batch_on_rows_seen(spark, tmp_path):
    rows = _messages(160)
    devices = spark.createDataFrame([("P1", "s1"), ("P2", "s1"), ("P3", "s2"), ("P4", "s2")], "device_code string, station_id string")
    stations = spark.createDataFrame([("s1", "110000", "110100", "110101"), ("s2", "110000", "110200", "110201")],
                                     "station_id string, province_code string, city_code string, district_code string")
    landing, root = str(tmp_path / "landing"), str(tmp_path / "live")

    def batch_figures(seen):
        events = fl.decode_status(spark.createDataFrame(seen, MSG_SCHEMA))
        counts = fl.station_counts(fl.latest_state(events), devices, stations)
        return sorted(tuple(r) for r in fl.region_rollup(counts, stations).collect())

    for upto in (60, 161):
        prior = 0 if upto == 60 else 60
        land(spark, rows[prior:upto], MSG_SCHEMA, landing, 2, "msg_id")
        s = spark.readStream.schema(MSG_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        live.start_live_rollup(spark, s, devices, stations, root).awaitTermination()
        assert sorted(tuple(r) for r in live.published_regions(spark, root).collect()) == batch_figures(rows[:upto])


def test_rollup_changes_equal_a_recount_in_any_batch_order(spark, tmp_path):
    rows = _messages(120)
    devices = spark.createDataFrame([("P1", "s1"), ("P2", "s1"), ("P3", "s2"), ("P4", "unknown")], "device_code string, station_id string")
    stations = spark.createDataFrame([("s1", "110000", "110100", "110101"), ("s2", "110000", "110200", None), ("s3", "120000", "120100", "")],
                                     "station_id string, province_code string, city_code string, district_code string")
    random.Random(8).shuffle(rows)
    seen, root = [], str(tmp_path / "live")
    for batch_id, (start, end) in enumerate([(0, 10), (10, 70), (60, 122)]):  # some messages come twice
        batch = spark.createDataFrame(rows[start:end], MSG_SCHEMA)
        seen += rows[start:end]
        live.rollup_batch(spark, batch, batch_id, devices, stations, root)
        live.rollup_batch(spark, batch, batch_id, devices, stations, root)  # a replay
        state = fl.latest_state(fl.decode_status(spark.createDataFrame(seen, MSG_SCHEMA)))
        want = fl.region_rollup(fl.station_counts(state, devices, stations), stations)
        assert sorted(tuple(r) for r in live.published_regions(spark, root).collect()) == sorted(tuple(r) for r in want.collect())
    assert VersionedStore(spark, f"{root}/states").manifest().count() == 3


def test_tracking_counts_redelivered_messages_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(live, "COMPACTED", 2)
    monkeypatch.setattr(live, "MESSAGE_RANGE", 7)  # several ordering ranges per device
    rows, split, whole = _messages(60), str(tmp_path / "split"), str(tmp_path / "whole")
    for batch_id, (start, end) in enumerate([(0, 25), (15, 40), (10, 45), (0, 62)]):
        live.track_batch(spark, spark.createDataFrame(rows[start:end], MSG_SCHEMA), batch_id, split)
    live.track_batch(spark, spark.createDataFrame(rows, MSG_SCHEMA), 0, whole)
    got, want = (sorted(tuple(r) for r in live.tracked_states(spark, root).collect()) for root in (split, whole))
    assert got == want and sum(r[4] + r[5] for r in got) == 60
    assert 0 < live.tracked_states(spark, split, changed_only=True).count() <= 4
