"""Passages of test items in a corpus, found through a positional inverted index.

The index stores where each term of the test items stands in the corpus: sorted lists of
(term, document, position), in one segment per task. A term is a word, or a run of a few words,
whose lists are much shorter. A phrase starts from its rarest term. Each place of that term
proposes a start, and a start remains if the lists of all other terms, moved by the terms'
offsets, hold it too. With some slop, terms may also stand a few places off.

Everything is made of DataFrame operations. Tables of the test items are stored first, so Spark
knows their size: it sends small ones to every task and shuffles by key otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playrank.llm.stored import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SEPARATORS = "".join(chr(b) for b in range(128) if not chr(b).isalnum())

#: Stands after the last word of every document; its position is the document's length.
END = ""


def words_of(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, with A-Z lower-cased; none for null."""
    plain = F.trim(F.translate(F.coalesce(text, F.lit("")), _UPPER + _SEPARATORS, _LOWER + " " * len(_SEPARATORS)))
    return F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, " +"))


def phrases_of(items: DataFrame, width: int, id_column: str, text_column: str) -> DataFrame:
    """``phrase``, ``words`` and ``items``: all runs of ``width`` words, or the whole of a shorter item."""
    found = items.select(F.col(id_column).alias("item"), words_of(F.col(text_column)).alias("_all")).where("size(_all) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("_all") - (width - 1), F.lit(1)))
    runs = found.select("item", "_all", F.explode(starts).alias("_at")).select(
        "item", F.slice("_all", F.col("_at"), F.lit(width)).alias("words"))
    return stored(runs.groupBy("words").agg(F.collect_set("item").alias("items"))
                  .withColumn("phrase", F.monotonically_increasing_id()), "phrases")


def terms_of(words: Column, run: int) -> Column:
    """The runs of ``run`` words that start at each word but the last ones, joined by spaces."""
    if run == 1:
        return words
    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (run - 1), F.lit(0)))
    return F.transform(starts, lambda word, i: F.concat_ws(" ", word, *[F.get(words, i + k) for k in range(1, run)]))


def vocabulary_of(phrases: DataFrame, run: int = 1) -> DataFrame:
    """``name`` and ``term`` (a number) of all terms of the phrases, and of documents' ends."""
    names = phrases.select(F.explode(terms_of(F.col("words"), run)).alias("name")).distinct()
    end = phrases.sparkSession.createDataFrame([(END, -1)], "name string, term bigint")
    return stored(names.withColumn("term", F.monotonically_increasing_id()).union(end), "phrases")


def build_index(docs: DataFrame, vocabulary: DataFrame, run: int = 1, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Store ``term``, ``doc`` and ``position`` of the vocabulary's terms and of documents' ends."""
    words = docs.select(F.col(id_column).alias("doc"), words_of(F.col(text_column)).alias("words"))
    terms = terms_of(F.col("words"), run)
    short = F.array_repeat(F.lit(None).cast("string"), F.size("words") - F.size(terms))  # the last words start no run
    places = words.select("doc", F.posexplode(F.concat(terms, short, F.array(F.lit(END)))).alias("position", "name"))
    return stored(places.join(vocabulary, "name").select("term", "doc", "position")
                  .sortWithinPartitions("term", "doc", "position"), "postings")


def find_phrases(index: DataFrame, phrases: DataFrame, vocabulary: DataFrame, run: int = 1, slop: int = 0) -> DataFrame:
    """``doc``, ``phrase``, ``start`` and ``end`` (exclusive) of every place where a phrase's words stand.

    ``run`` is the index's. With ``slop`` 0 the words stand consecutively and in order. Otherwise each
    term may be up to ``slop`` places away from where the phrase's rarest term puts it, and a
    place reaches from the first to the last of its words.
    """
    parts = phrases.select("phrase", F.posexplode(terms_of(F.col("words"), run)).alias("offset", "name"))
    counts = index.groupBy("term").agg(F.count("*").alias("frequency"))
    parts = stored(parts.join(vocabulary, "name").join(counts, "term", "left").drop("name"), "phrases")
    by_rarity = Window.partitionBy("phrase").orderBy(F.col("frequency").asc_nulls_first(), "offset")
    rarest = stored(parts.withColumn("_rank", F.row_number().over(by_rarity))
                    .where("_rank = 1 and frequency is not null").select("phrase", "offset", "term"), "phrases")
    sizes = parts.groupBy("phrase").agg(F.count("*").alias("size"))

    starts = (index.join(rarest, "term")
              .select("doc", "phrase", (F.col("position") - F.col("offset")).alias("at"))
              .where(F.col("doc").isNotNull() & (F.col("at") >= -slop)))
    wanted = (starts.join(parts, "phrase")
              .select("*", F.explode(F.sequence(F.lit(-slop), F.lit(slop))).alias("_away"))
              .withColumn("position", F.col("at") + F.col("offset") + F.col("_away")))
    met = wanted.join(index, ["term", "doc", "position"])
    return (met.groupBy("doc", "phrase", "at")
            .agg(F.count_distinct("offset").alias("_met"), F.min("position").alias("start"),
                 (F.max("position") + run).alias("end"))
            .join(sizes, "phrase").where("_met = size").select("doc", "phrase", "start", "end"))


def find_contamination(docs: DataFrame, items: DataFrame, width: int = 10, id_column: str = "doc_id",
                       text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """For every row of ``docs``, the words and items of test passages of ``width`` words in it.

    An item with fewer words, but at least one, counts as a whole. Returns the id, ``n_words``,
    ``n_hit`` (words inside any passage), ``items`` (ids of items with such passages, sorted as
    strings) and ``contaminated``.

    A null or empty text has no words; without items nothing is contaminated. Repeated rows are
    copies of one document, and repeated items one item. Documents without an id are never matched;
    items without one count for ``n_hit`` only.
    """
    phrases = phrases_of(items, width, item_column, text_column)
    pairs, single = phrases.where("size(words) > 1"), phrases.where("size(words) = 1")
    vocabulary = vocabulary_of(pairs, 2)
    index = build_index(docs, vocabulary, 2, id_column, text_column)
    found = find_phrases(index.where("term >= 0"), pairs, vocabulary, 2)
    if not single.isEmpty():
        words = vocabulary_of(single)
        found = found.union(find_phrases(build_index(docs, words, 1, id_column, text_column), single, words))
    found = stored(found, "phrases")

    before = Window.partitionBy("doc").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    hits = (found.select("doc", "start", "end").distinct().select("doc", F.greatest(fresh, F.lit(0)).alias("_fresh"))
            .groupBy("doc").agg(F.sum("_fresh").alias("n_hit")))
    named = (found.select("doc", "phrase").distinct().join(phrases.select("phrase", F.explode("items").alias("item")), "phrase")
             .groupBy("doc").agg(F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items")))
    lengths = index.where("term = -1").select("doc", F.col("position").cast("bigint").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("bigint")
    return (lengths.join(hits, "doc", "left").join(named, "doc", "left")
            .select(F.col("doc").alias(id_column), "n_words", n_hit.alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    (n_hit > 0).alias("contaminated")))
