"""From raw documents to packed training sequences, in stages.

Each stage takes what the one before it kept and hands its own decisions on: toxic documents go,
one document of each group of near duplicates stays, passages that earlier documents have too are
cut out, documents with benchmark passages go, and the rest is packed. Every stage's result is
written as Parquet in the shared work folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playrank.llm import near_duplicates, packing, phrase_index, repeats, toxicity
from playrank.llm.queries import held_out, table, tokenizer_file
from playrank.llm.stored import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: Words of a passage that must repeat to be cut out; shorter common phrases stay.
PASSAGE = 50


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored 0.5 or more by their nearest labelled examples."""
    docs = docs.select(COLUMNS)
    examples = toxicity.learn(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels").where(~held_out("doc_id")))
    return toxicity.drop_toxic(docs, examples)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of all documents that share 80% of their 5-word shingles."""
    return near_duplicates.keep_one_of_each(docs.select(COLUMNS))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too; documents of which nothing is left go."""
    left = repeats.remove_repeats(docs.select(COLUMNS), PASSAGE)
    changed = F.when(F.col("n_removed") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return left.where("n_removed = 0 or n_removed < n_words").withColumn("n_chars", changed).select(COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a 10-word passage of a benchmark item."""
    docs = docs.select(COLUMNS)
    found = phrase_index.find_contamination(docs, table(spark, sf_dir, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of at most 4096 ids."""
    return packing.pack_documents(docs.select(COLUMNS), tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
