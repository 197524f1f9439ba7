"""The corpus operators applied to whole tables of a Parquet folder.

Each function takes ``(spark, data_dir)`` and returns a DataFrame with one row per document,
page, vector or piece. Digest columns that sum up long outputs are derived here; the operators
return the texts, spans and ids themselves.
"""

from __future__ import annotations

import csv
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playrank.llm import embedding_links, licenses, main_text, near_duplicates, packing, phrase_index, repeats, toxicity, url_filter, warc, whitening
from playrank.llm.vectors import fixed_point, sound
from playrank.session import ensure_checkpoint_dir, run_folder

#: Hosts and paths that are always blocked or allowed; the longest fitting rule decides.
URL_RULES = [
    url_filter.Rule("net/", "block"),
    url_filter.Rule("example.net/en/", "allow"),
    url_filter.Rule("example.com/de/", "block"),
    url_filter.Rule("org/fr/", "allow"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page, without all that surrounds it."""
    return main_text.extract_main_text(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def held_out(doc_id: str) -> Column:
    """A fixed fifth of the labels that nothing is learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labels."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    scored = toxicity.score_toxicity(docs, toxicity.learn(docs, labels.where(~held_out("doc_id"))))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 13-word passages that earlier documents have too."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\t-\r ]{2,}|[\t-\r]", " "))
    return repeats.remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents share at least 80% of their 4-word shingles, and which of each group to keep."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"), size=4)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold 10-word passages of benchmark items, how many words, and of which items."""
    found = phrase_index.find_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which vectors have a cosine of at least 0.95 with others, and which of each group to keep."""
    return embedding_links.link_embeddings(table(spark, data_dir, "embeddings"), 0.95)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents carry licence notices, where, and how far these restrict reuse."""
    return licenses.scan_licenses(table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to keep by URL: fixed rules, then a model trained on the labelled examples."""
    with (Path(__file__).parent / "url_examples.csv").open(newline="") as file:
        examples = [(r["url"], int(r["block"])) for r in csv.DictReader(file)]
    model = url_filter.train(spark.createDataFrame(examples, "url string, block int"))
    return url_filter.judge(table(spark, data_dir, "pages"), model, URL_RULES)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as WARC, then read all records back through the index."""
    root = run_folder(spark, "warc")
    index = warc.write_archives(table(spark, data_dir, "pages"), root)
    return warc.read_records(index, root).select(
        "page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences of at most 4096 ids, one row per piece of a document."""
    pieces = packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along the four directions in which they vary most, each scaled to a deviation of 1."""
    found = table(spark, data_dir, "embeddings").where(sound(F.col("embedding"))).select(
        "vec_id", fixed_point(F.col("embedding")).alias("x"))
    fit = whitening.fit_whitening(found, 4)
    n, shares, error = (fit.n, fit.explained.tolist(), fit.error) if fit else (0, [], 0.0)
    explained = F.array(*map(F.lit, shares)) if shares else F.lit(None).cast("array<double>")
    return whitening.whiten(found, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(explained, "at").alias("explained"), F.lit(error).alias("identity_error"))
