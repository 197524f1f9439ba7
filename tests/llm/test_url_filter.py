"""URL rules and the model behind them."""

import pytest

from playrank.llm.queries import URL_RULES, url_verdicts
from playrank.llm.url_filter import judge, train

PAGES = "page_id bigint, url string, host string"
CASES = [
    ("http://a.example.net/x", "a.example.net", "/x", "net/", "block"),
    ("HTTPS://Example.NET/en/1?q=/de/", "example.net", "/en/1", "example.net/en/", "allow"),
    ("http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
    ("http://notexample.com/de/1", "notexample.com", "/de/1", None, None),
    ("x://www.example.com/de/#f", "www.example.com", "/de/", "example.com/de/", "block"),
    ("http://b.org/fr/1", "b.org", "/fr/1", "org/fr/", "allow"),
    ("http://b.org", "b.org", "", None, None), ("http://net?x", "net", "", None, None),
    ("no scheme/net/", "", "", None, None), (None, "", "", None, None), ("", "", "", None, None),
]


@pytest.fixture(scope="module")
def model(spark):
    # invented hosts
    rows = [(f"http://{a}-{b}.example/{c}", int(a in ("casino", "pills"))) for a in ("casino", "pills", "garden", "museum")
            for b in ("one", "two", "best") for c in ("a", "b/c")]
    return train(spark.createDataFrame(rows, "url string, block int"))


def test_rules(spark, model):
    rows = [(i, c[0], "clash") for i, c in enumerate(CASES)]
    for r in judge(spark.createDataFrame(rows, PAGES), model, URL_RULES).collect():
        _, host, path, rule, verdict = CASES[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if rule else r.verdict in ("allow", "block")


def test_model_judges_unseen_hosts(spark, model):
    rows = [(1, "http://my-casino.example/x", ""), (2, "http://old-museum.example/x", "")]
    assert {r.page_id: r.verdict for r in judge(spark.createDataFrame(rows, PAGES), model, []).collect()} == {1: "block", 2: "allow"}
    assert judge(spark.createDataFrame([], PAGES), model, URL_RULES).count() == 0


def test_works_after_rows_were_observed(spark, model):
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    seen = Observation("rows")
    spark.range(3).observe(seen, F.count("*").alias("n")).count()
    assert seen.get["n"] == 3
    fresh = train(spark.createDataFrame([("http://casino.example", 1), ("http://garden.example", 0)], "url string, block int"))
    assert judge(spark.createDataFrame([(1, "http://casino.example/", "")], PAGES), fresh, []).cache().count() == 1


def test_query_tells_labelled_kinds_apart(spark, tmp_path):
    rows = [(1, "https://casino-slots.example/free-spins"), (2, "https://library.example/history/catalogue")]
    spark.createDataFrame(rows, "page_id bigint, url string").write.parquet(f"{tmp_path}/pages.parquet")
    assert {r.page_id: r.verdict for r in url_verdicts(spark, str(tmp_path)).collect()} == {1: "block", 2: "allow"}
