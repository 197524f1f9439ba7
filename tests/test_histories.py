"""Station histories against a change-by-change replay, and availability against a second-by-second one."""

import datetime as dt
import random

import pytest

from playrank.operators import fleet, registry

UTC = dt.timezone.utc
START = dt.datetime(2018, 1, 30, tzinfo=UTC)
CHANGES = "change_id bigint, entity string, op string, entity_key string, payload string, changed_at timestamp"


def made_up_changes(rng, n=260):
    """Changes made up for the test: ties, deletes, re-adds, unknown keys, blank and missing stations, one busy device."""
    rows = []
    for i in range(n):
        key = rng.choice(["D0", "D0", "D0", "D1", "D2", "D3", "D9"])
        station = rng.choice(['"S1"', '"S2"', '"S3"', '""', "null"])
        payload = rng.choice([f'{{"station_id":{station}}}', f'{{"station_id":{station}}}', '{"name":"x"}'])
        op = rng.choice(["add", "edit", "edit", "EDIT", "delete"])
        rows.append((i, "pile", op, key, None if op == "delete" else payload, START + dt.timedelta(minutes=rng.randint(0, 90) * 60)))
    return rows + rows[:5]


def replay(base, rows):
    """``{key: [(station, from, to)]}``, one change after the other."""
    import json

    state, out = dict(base), {k: [[v, None, None]] for k, v in base.items()}
    for _, _, op, key, payload, at in sorted(set(rows), key=lambda r: (r[5], r[0])):
        new = json.loads(payload or "{}").get("station_id")
        if op.lower() == "delete":
            state.pop(key, None)
        elif op.lower() == "add":
            state[key] = new
        elif key in state and new:
            state[key] = new
        spans = out.setdefault(key, [])
        if spans and spans[-1][1] == at:  # an earlier change of the same instant doesn't count
            spans.pop()
        elif spans:
            spans[-1][2] = at
        spans.append([state.get(key), at, None])
    merged = {}
    for key, spans in out.items():
        for station, begin, end in spans:
            kept = merged.setdefault(key, [])
            if kept and kept[-1][0] == station:
                kept[-1][2] = end
            else:
                kept.append([station, begin, end])
    return {k: [tuple(s) for s in v if s[0] is not None] for k, v in merged.items() if any(s[0] is not None for s in v)}


def history_of(spark, base, rows):
    df = spark.createDataFrame(list(base.items()), "device_code string, station_id string")
    return registry.field_history(df, spark.createDataFrame(rows, CHANGES), "pile", "device_code", "station_id")


@pytest.mark.parametrize("chunk_rows", [1_000_000, 20])
def test_history_equals_replay(spark, monkeypatch, chunk_rows):
    monkeypatch.setattr(registry, "CHUNK_ROWS", chunk_rows)
    base, rows = {"D0": "S1", "D1": None, "D2": "S2", "D4": "S2"}, made_up_changes(random.Random(8))
    got = {}
    for r in sorted(history_of(spark, base, rows).collect()):
        span = tuple(t and t.astimezone(UTC) for t in (r.valid_from, r.valid_to))
        got.setdefault(r.device_code, []).append((r.station_id, *span))
        assert r.period == len(got[r.device_code])
    assert got == replay(base, rows) and len(got["D0"]) > 10


@pytest.mark.parametrize("chunk_rows", [1_000_000, 20])
def test_availability_equals_replay(spark, monkeypatch, chunk_rows):
    monkeypatch.setattr(registry, "CHUNK_ROWS", chunk_rows)
    monkeypatch.setattr(fleet, "CHUNK_ROWS", chunk_rows)
    rng = random.Random(9)
    base, rows = {"D0": "S1", "D1": None, "D2": "S2", "D4": "S2"}, made_up_changes(rng, 60)
    events = [(i, rng.choice(["D0", "D0", "D1", "D2", "D3", "D4", "D8"]), START + dt.timedelta(minutes=rng.randint(0, 80) * 60), rng.randint(1, 5))
              for i in range(150)]
    found = fleet.station_availability(
        spark.createDataFrame(events, "msg_id bigint, device string, event_time timestamp, status int"), history_of(spark, base, rows))

    hours, spans = {}, replay(base, rows)
    for device in {e[1] for e in events}:
        mine = sorted((e for e in events if e[1] == device), key=lambda e: (e[2], e[0]))
        at = mine[0][2]
        while at < mine[-1][2]:  # everything happens on the hour
            status = [e for e in mine if e[2] <= at][-1][3]
            for station, begin, end in spans.get(device, []):
                if (begin is None or begin <= at) and (end is None or at < end):
                    hours.setdefault((station, at.strftime("%Y-%m")), []).append(status)
            at += dt.timedelta(hours=1)
    want = {k: (3600.0 * len(v), v.count(1) / len(v), v.count(4) / len(v)) for k, v in hours.items()}
    got = {(r.station_id, r.month): (r.observed_seconds, r.fault_rate, r.offline_rate) for r in found.collect()}
    assert {m for _, m in want} == {"2018-01", "2018-02"}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)
