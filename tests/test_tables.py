"""Registries, trees and form cleaning on hand-made rows."""

import datetime as dt
import json
from playrank.operators import hierarchy as hi
from playrank.operators.registry import apply_changes, patch_rows

UTC = dt.timezone.utc


def test_apply_changes_matches_sequential_fold(spark):
    import random

    rnd = random.Random(5)
    base_rows = [(f"k{i}", f"n{i}", f"s{i}", "01", float(i)) for i in range(6)]
    base = spark.createDataFrame(base_rows, "device_code string, name string, station_id string, equip_cate string, cap double")
    changes, cid = [], 0
    t0 = dt.datetime(2018, 1, 1, tzinfo=UTC)
    for _ in range(120):
        cid += 1
        key = f"k{rnd.randint(0, 8)}"
        op = rnd.choice(["add", "ADD", "edit", "Edit", "edit", "delete"])
        payload = None
        if op.lower() != "delete":
            fields = {}
            for f in ("name", "station_id", "cap"):
                roll = rnd.random()
                if roll < 0.3:
                    continue
                fields[f] = "" if roll < 0.4 else (rnd.randint(1, 99) if f == "cap" else f"{f}-{cid}")
            payload = json.dumps(fields)
        t = t0 + dt.timedelta(seconds=rnd.randint(0, 40))
        changes.append((cid, "pile", op, key, payload, t))
    changes.append(changes[10])
    ch = spark.createDataFrame(changes, "change_id bigint, entity string, op string, entity_key string, payload string, changed_at timestamp")
    got = {r["device_code"]: tuple(r)[1:] for r in apply_changes(
        base, ch, "pile", "device_code", ["name", "station_id", "cap"], {"cap": "double"}).collect()}
    reg = {k: {"name": n, "station_id": s, "equip_cate": e, "cap": c} for k, n, s, e, c in base_rows}
    for cid_, _, op, key, payload, t in sorted(set(changes), key=lambda c: (c[5], c[0])):
        op = op.lower()
        p = json.loads(payload) if payload else {}
        if op == "add":
            reg[key] = {"name": p.get("name"), "station_id": p.get("station_id"), "equip_cate": None,
                        "cap": float(p["cap"]) if p.get("cap") not in (None, "") else None}
        elif op == "edit" and key in reg:
            for f in ("name", "station_id", "cap"):
                if p.get(f) not in (None, ""):
                    reg[key][f] = float(p[f]) if f == "cap" else p[f]
        elif op == "delete":
            reg.pop(key, None)
    want = {k: (v["name"], v["station_id"], v["equip_cate"], v["cap"]) for k, v in reg.items()}
    assert got == want


def test_patch_rows_uses_latest_edit_only(spark):
    base = spark.createDataFrame([("a", "n", "s", 1.0), ("b", "m", "t", 2.0)], "device_code string, name string, station_id string, cap double")
    t = dt.datetime(2018, 1, 1, tzinfo=UTC)
    ch = spark.createDataFrame([
        (1, "pile", "edit", "a", '{"name":"x","cap":9}', t),
        (2, "pile", "EDIT", "a", '{"name":"","station_id":"q"}', t + dt.timedelta(seconds=1)),
        (3, "pile", "edit", "z", '{"name":"y"}', t),
    ], "change_id bigint, entity string, op string, entity_key string, payload string, changed_at timestamp")
    got = {r["device_code"]: tuple(r)[1:] for r in patch_rows(base, ch, "pile", "device_code", ["name", "station_id", "cap"], {"cap": "double"}).collect()}
    assert got == {"a": ("n", "q", 1.0, True), "b": ("m", "t", 2.0, False)}


def nodes(spark):
    rows = [("a", None, "A", 1), ("b", "a", "B", 2), ("c", "b", "C", 1), ("d", "zz", "D", 1), ("x", "y", "X", 1),
            ("y", "x", "Y", 1), ("e", "a", "E", 1), ("f", "", "F", 3)]
    return spark.createDataFrame(rows, "id string, parent_id string, name string, position int")


def test_forest_and_ancestors(spark):
    forest = {r["id"]: r for r in hi.build_forest(nodes(spark)).collect()}
    assert sorted(forest) == ["a", "b", "c", "d", "e", "f"]
    assert forest["c"]["depth"] == 2 and forest["c"]["path"] == ["a", "b", "c"] and forest["c"]["root"] == "a"
    assert forest["a"]["children"] == ["e", "b"]
    anc = {}
    for r in hi.ancestors(nodes(spark)).collect():
        anc.setdefault(r["id"], {})[r["ancestor"]] = r["distance"]
    assert anc["c"] == {"c": 0, "b": 1, "a": 2}
    assert anc["x"] == {"x": 0, "y": 1}
    docs = {r["root"]: (r["nodes"], json.loads(r["tree"])) for r in hi.tree_documents(nodes(spark), hi.build_forest(nodes(spark))).collect()}
    assert docs["a"][0] == 4
    assert docs["a"][1] == {"id": "a", "name": "A", "children": [
        {"id": "e", "name": "E", "children": []},
        {"id": "b", "name": "B", "children": [{"id": "c", "name": "C", "children": []}]}]}


def form(spark, **fields):
    cols = ["contact_name", "phone", "postcode", "mobile", "email_text", "birth_date", "ticket_range", "amount_total",
            "amount_a", "amount_b", "amount_c", "remark", "submitted"]
    row = tuple([1] + [fields.get(c) for c in cols])
    return spark.createDataFrame([row], "record_id bigint, " + ", ".join(f"{c} string" for c in cols))


def test_walks_double_and_end_in_cycles(spark):
    chain = [(f"n{i:04d}", f"n{i - 1:04d}" if i else None) for i in range(300)]
    loop = [("x", "y"), ("y", "z"), ("z", "x"), ("into", "x"), ("self", "self")]
    tree = spark.createDataFrame([(i, p, i, 0) for i, p in chain + loop], "id string, parent_id string, name string, position int")
    parent = dict(chain + loop)
    want = set()
    for node in parent:
        seen, at = [], node
        while at is not None and at not in seen:
            seen.append(at)
            at = parent[at]
        want |= {(node, a, d) for d, a in enumerate(seen)}
    assert {tuple(r) for r in hi.ancestors(tree).collect()} == want
    assert {tuple(r) for r in hi.ancestors(tree, max_depth=2).collect()} == {w for w in want if w[2] <= 2}
    deepest = hi.build_forest(tree).orderBy("depth", ascending=False).first()
    assert (deepest["id"], deepest["root"], deepest["depth"]) == ("n0299", "n0000", 299) and deepest["path"][1] == "n0001"
    assert hi.build_forest(tree).count() == 300
