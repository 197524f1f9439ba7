"""Which pages to fetch, judged by URL alone: explicit rules first, else a trained model.

The model is a logistic regression on hashed character n-grams of host and path, trained
from a small table of labelled URLs. Everything is made of DataFrame operations and Spark ML.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playrank.session import run_folder

#: Lengths of the character n-grams, and the number of hashed features.
SIZES = (3, 4, 5)
FEATURES = 1 << 16

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is a host and the beginning of a path, such as ``example.org/docs/``."""

    pattern: str
    verdict: str

    @property
    def host(self) -> str:
        return self.pattern.partition("/")[0]

    @property
    def path(self) -> str:
        return self.pattern[len(self.host) :]


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Struct of size, pattern and verdict of the longest fitting rule, or null.

    A rule fits its host and all subdomains. Of equally long rules, the last by pattern wins.
    """
    fits = [
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
               F.struct(F.lit(len(r.pattern)).alias("size"), F.lit(r.pattern).alias("pattern"),
                        F.lit(r.verdict).alias("verdict")))
        for r in rules
    ]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<size:int,pattern:string,verdict:string>")


def grams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, told apart by their first character."""

    def of(text: Column, mark: str, size: int) -> Column:
        framed = F.concat(F.lit("^"), text, F.lit("$"))
        starts = F.sequence(F.lit(1), F.greatest(F.length(framed) - (size - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(framed, i, F.lit(size))))

    return F.concat(*[of(text, mark, n) for text, mark in ((host, "h"), (path, "p")) for n in SIZES])


def _features(urls: DataFrame) -> DataFrame:
    named = urls.withColumn("_grams", grams(F.col("_host"), F.col("_path")))
    return HashingTF(inputCol="_grams", outputCol="_features", numFeatures=FEATURES, binary=True).transform(named)


def train(examples: DataFrame) -> LogisticRegressionModel:
    """Fit the model on a small table of ``url`` and ``block`` (1 to block, 0 to allow)."""
    rows = examples.select(host_of(F.col("url")).alias("_host"), path_of(F.col("url")).alias("_path"),
                           F.col("block").cast("double").alias("label"))
    model = LogisticRegression(featuresCol="_features", regParam=0.01, maxIter=50).fit(_features(rows).coalesce(1))
    path = run_folder(examples.sparkSession, "url-filter")
    model.write().save(path)  # a loaded model is free of the training summary, which holds the session and can't go to tasks
    return LogisticRegressionModel.load(path)


def judge(pages: DataFrame, model: LogisticRegressionModel, rules: list[Rule], id_column: str = "page_id",
          url_column: str = "url") -> DataFrame:
    """``host``, ``path``, ``rule``, ``verdict`` (block or allow) and the model's ``score`` for every row.

    The longest fitting rule decides; where none fits, a score of 0.5 or more blocks. A null URL, or one
    without ``://``, has an empty host and path and is left to the model. Repeated rows are judged alike.
    """
    url = F.col(url_column)
    named = pages.select(F.col(id_column), host_of(url).alias("_host"), path_of(url).alias("_path"))
    scored = model.transform(_features(named)).withColumn("_score", vector_to_array("probability")[1])
    rule = longest_rule(F.col("_host"), F.col("_path"), rules)
    return scored.select(id_column, F.col("_host").alias("host"), F.col("_path").alias("path"), rule.alias("_rule"),
                         F.col("_score").alias("score")).select(
        id_column, "host", "path", F.col("_rule.pattern").alias("rule"),
        F.coalesce("_rule.verdict", F.when(F.col("score") >= 0.5, "block").otherwise("allow")).alias("verdict"),
        "score")
