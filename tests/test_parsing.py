"""Dirty-line handling of the text parsers and the "(id,name)" round trip."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from playrank.sources import text


def lines(spark, rows):
    return spark.createDataFrame([(r,) for r in rows], "line string")


def test_play_lines_keep_only_three_clean_tokens(spark):
    # Malformed export lines made up for the test.
    df = lines(spark, ["1 10 3", "1 10 3 ", "1 10", "1  10 3", "1 x 3", "", "1\t10\t3", "1 10 12.0",
                       "2147483648 1 1", " 1 10 3", "1 10 0", "1 10 3 4", "7 8 1.5"])
    got = sorted(tuple(r) for r in text.parse_play_lines(df).collect())
    assert got == [(1, 10, 0.0), (1, 10, 3.0), (1, 10, 3.0), (1, 10, 12.0), (7, 8, 1.5)]
    assert text.count_dropped_play_lines(df) == 8


def test_strict_play_lines_fail_and_name_the_line(spark):
    ok = lines(spark, ["1 10 3", "2 20 1"])
    assert text.parse_play_lines(ok, strict=True).count() == 2
    bad = lines(spark, ["1 10 3", "1 x 3"])
    with pytest.raises((PySparkException, CapturedException, Exception)) as err:
        text.parse_play_lines(bad, strict=True).collect()
    assert "1 x 3" in str(err.value)


def test_artist_lines(spark):
    df = lines(spark, ["10\t Alpha ", "11\tA\tB", "12\t", "no tab", "x\tName", " 13\tName", "2147483648\tName",
                       "14\tSalt, Pepper (live)", "15\t雨山"])
    got = sorted(tuple(r) for r in text.parse_artist_lines(df).collect())
    assert got == [(10, "Alpha"), (11, "A\tB"), (12, ""), (14, "Salt, Pepper (live)"), (15, "雨山")]


def test_alias_lines_keep_smallest_canonical(spark):
    df = lines(spark, ["11\t10", "\t10", "11\t", "12\t11", "12\t9", "13\t13", "14\t1\t2", "x\t1", "15\t10", "15\t10"])
    got = sorted(tuple(r) for r in text.parse_alias_lines(df).collect())
    assert got == [(11, 10), (12, 9), (13, 13), (15, 10)]


def test_pair_text_round_trip(spark, tmp_path):
    from playrank.plans.recommender import artist_pair_text_into

    rows = [(14, "Salt, Pepper (live)"), (15, ""), (16, "A\tB"), (16, "A\tB"), (17, "(x),)"), (18, "雨,山)")]
    df = spark.createDataFrame(rows, "item int, name string")
    back = artist_pair_text_into(spark, df, str(tmp_path / "pairs"))
    assert sorted(back.select("line").rdd.map(lambda r: r[0]).collect()) == sorted(
        f"({i},{n})" for i, n in rows)
    parsed = text.parse_pair_text(back.select("line"))
    assert sorted(tuple(r) for r in parsed.collect()) == sorted(rows)
