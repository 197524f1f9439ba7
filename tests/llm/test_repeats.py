"""Passages removed from later documents, against a direct search for every window."""

import hashlib

import numpy as np
from corpus import DOCS, SPACED, documents
from pyspark.sql import functions as F

from playrank.llm.queries import without_repeated_passages
from playrank.llm.repeats import decode_gaps, encode_gaps, remove_repeats


def expected(rows, width):
    words = {i: SPACED.findall(t or "") for i, t in rows if i is not None}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - width + 1):
            first.setdefault(tuple(words[i][k : k + width]), i)
    kept = {}
    for i, w in words.items():
        gone = [False] * len(w)
        for k in range(len(w) - width + 1):
            if first[tuple(w[k : k + width])] < i:
                gone[k : k + width] = [True] * width
        kept[i] = [x for x, g in zip(w, gone) if not g]
    return words, kept


def test_gaps_round_trip():
    for values in ([], [0], [5, 5, 260, 261, 99_999], [254, 509, 510]):
        assert decode_gaps(encode_gaps(np.array(values, np.int64))).tolist() == values


def test_same_as_direct_search(spark):
    rows = documents()
    words, kept = expected(rows, 13)
    found = remove_repeats(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows)
    for doc, text, n_words, n_removed in found:
        if doc is None:
            assert n_removed == 0
        else:
            assert (SPACED.findall(text or ""), n_words, n_removed) == (kept[doc], len(words[doc]), len(words[doc]) - len(kept[doc]))
    assert sum(r.n_removed for r in found) > 200


def test_text_between_kept_words_stays_and_other_columns_pass(spark):
    shared = " ".join(f"s{i}" for i in range(13))
    rows = [(1, f"a\n{shared}", "x", 7), (2, f"b  c\t{shared} d\n\ne", "y", 8), (3, None, None, None)]
    found = remove_repeats(spark.createDataFrame(rows, DOCS + ", covered string, n_words int"))
    assert found.columns == ["doc_id", "text", "covered", "n_words", "n_removed"]
    assert {tuple(r) for r in found.collect()} == {
        (1, f"a\n{shared}", "x", 14, 0), (2, "b  c\td\n\ne", "y", 17, 13), (3, None, None, 0, 0)}


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], DOCS)).count() == 0


def test_digest_of_kept_words(spark, tmp_path):
    rows = documents(seed=4)
    spark.createDataFrame(rows, DOCS).withColumn("lang", F.lit("en")).write.parquet(f"{tmp_path}/documents.parquet")
    _, kept = expected(rows, 13)
    for doc, _, _, digest in without_repeated_passages(spark, str(tmp_path)).where("doc_id is not null").collect():
        assert digest == hashlib.sha256(" ".join(kept[doc]).encode()).hexdigest()
