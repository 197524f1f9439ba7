"""Training sets from text exports and callers' own tables, strict loads, code labels and stored models."""

import gzip

import pytest

from playrank.operators import fleet as fl
from playrank.plans import recommender as rec
from playrank.sources.store import VersionedStore
from playrank.sources.text import all_play_lines


def test_text_exports_plain_and_gzipped(spark, tmp_path):
    (tmp_path / "plays").mkdir()
    (tmp_path / "plays" / "a.txt").write_text("1 10 3\n1 x 3\n2 11 1 \r\n")
    (tmp_path / "plays" / "b.txt.gz").write_bytes(gzip.compress(b"1 10 2\n1 12 1"))
    (tmp_path / "artists.gz").write_bytes(gzip.compress("10\tÉcho\n10\tZebra\nnonsense\n12\t\n".encode()))
    (tmp_path / "aliases").write_text("11\t10\n7\n")
    root = str(tmp_path / "store")
    got = rec.import_exports(spark, str(tmp_path / "plays"), str(tmp_path / "artists.gz"), str(tmp_path / "aliases"), root)
    assert {tuple(r) for r in got.collect()} == {(1, 10, 5.0, "Zebra"), (2, 10, 1.0, "Zebra"), (1, 12, 1.0, "")}
    assert VersionedStore(spark, f"{root}/snapshots").latest()["info"]["dropped"] == {"plays": 1, "artists": 1, "aliases": 1}


def test_callers_table(spark, tmp_path):
    rows = [("1", 5.0, 2.0), ("1", 5.0, 0.5), ("1.5", 5.0, 1.0), ("3000000000", 1.0, 1.0), ("2", 1.5, 1.0), ("2", 6.0, float("nan")), (None, 1.0, 1.0)]
    source = spark.createDataFrame(rows, "who string, what double, how double")
    got = rec.import_table(source, str(tmp_path / "a"), "who", "what", "how")
    assert [tuple(r) for r in got.collect()] == [(1, 5, 2.5)]
    reasons = spark.read.parquet(str(tmp_path / "a" / "quarantine-*")).groupBy("reason").count().collect()
    assert {r["reason"]: r["count"] for r in reasons} == {"bad user": 2, "bad item": 1, "bad rating": 1, "missing value": 1}
    with pytest.raises(ValueError, match="bad|missing"):
        rec.import_table(source, str(tmp_path / "b"), "who", "what", "how", strict=True)
    assert not (tmp_path / "b").exists()


def test_strict_load_names_the_bad_line(spark):
    good = spark.createDataFrame([("1 10 3",), ("1 10 3 ",)], "line string")
    assert [tuple(r) for r in all_play_lines(good).collect()] == [(1, 10, 3.0)] * 2
    with pytest.raises(ValueError, match="1 x 3"):
        all_play_lines(good.union(spark.createDataFrame([("1 x 3",)], "line string")))
    assert all_play_lines(good.limit(0)).count() == 0


def test_labels_of_any_code_domain(spark):
    orders = spark.createDataFrame([("A", 1), ("A", 1), ("B", 1), ("C", 2), ("X", 2)], "device string, code int")
    devices = spark.createDataFrame([("A", "s"), ("B", "s"), ("C", None)], "device_code string, station_id string")
    entries = spark.createDataFrame([("WO", 1, "open"), ("AC", 2, "other")], "domain string, code int, label string")
    assert {tuple(r) for r in fl.order_board(orders, devices, entries).collect()} == {("s", 1, "open", 3, 2), (None, 2, None, 2, 2)}


def test_a_stored_model_serves_without_training(spark, tmp_path):
    root, folder = str(tmp_path / "store"), tmp_path / "tables"
    ratings = spark.createDataFrame([(u, i, 1.0 + (u + i) % 3) for u in range(12) for i in range(20) if (u * i) % 4], rec.RATINGS_SCHEMA)
    VersionedStore(spark, f"{root}/snapshots").publish(ratings)
    spark.createDataFrame([("3\tname",)], "line string").write.parquet(f"{folder}/artist_lines.parquet")
    users = spark.createDataFrame([(3,), (5,), (99,)], "user int")
    first = rec.serve_recommendations(spark, str(folder), root, users, grid=[(2, 0.1, 1.0)]).collect()
    again = rec.serve_recommendations(spark, str(folder), root, users.where("user = 3"), grid=[(2, 0.1, 1.0)]).collect()
    assert VersionedStore(spark, f"{root}/models").latest()["version"] == 1
    assert {r.user for r in first} == {3, 5} and len(first) == 10
    assert sorted((r["rank"], r.item) for r in again) == sorted((r["rank"], r.item) for r in first if r.user == 3)
