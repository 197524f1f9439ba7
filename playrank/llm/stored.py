"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from playrank.llm.memory import release
from playrank.session import run_folder


#: Tells Spark to delete a query's shuffle files as soon as it has ended.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, a query's shuffle files go when it ends; don't run the same frame twice."""
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a new folder and read it back.

    Later steps start from the files: a lost executor costs them nothing, no step is computed
    twice, and joins deal the rows out anew, so that adaptive execution can split hot keys. The
    step's shuffle files are deleted at once instead of filling the executors' disks.
    """
    spark, path = df.sparkSession, run_folder(df.sparkSession, name)
    with short_lived_shuffles(spark):
        df.write.parquet(path)
    release()
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` is called so."""
    while name.lower() in (c.lower() for c in df.columns):
        name = f"_{name}"
    return name
