"""Toxicity scores: held-out accuracy, exact neighbours and odd rows."""

import random

import pyarrow as pa
from corpus import DOCS, sentence

from playrank.llm.text import WordHasher
from playrank.llm.toxicity import STEMS, Terms, drop_toxic, learn, score_toxicity

INSULTS = ["grumbloid", "snarfwit", "blatherling", "nincompuff"]  # made-up insults


def texts(n, seed=1):
    rng = random.Random(seed)
    rows, labels = [], []
    for i in range(n):
        words, toxic = sentence(rng, 60).split(" "), int(rng.random() < 0.3)
        for _ in range(3 * toxic):
            words[rng.randrange(60)] = rng.choice(INSULTS) + rng.choice(["", "s", "ish"])
        rows.append((i, " ".join(words)))
        labels.append((i, toxic))
    return rows, labels


def test_held_out_accuracy_and_odd_rows(spark):
    rows, labels = texts(500)
    docs = spark.createDataFrame(rows + [(900, None), (901, ""), (None, "snarfwit grumbloid"), (3, rows[3][1])], DOCS)
    known = spark.createDataFrame([x for x in labels if x[0] % 5] + [(None, 1), (7, None), (8000, 1), labels[6]], "doc_id bigint, toxic int")
    examples = learn(docs, known)
    found = score_toxicity(docs.selectExpr("*", "'x' as score"), examples).collect()
    scores = {r.doc_id: r.score for r in found}
    assert len(found) == 504 and all(0 <= s <= 1 for s in scores.values())
    wrong = [i for i, toxic in labels if i % 5 == 0 and (scores[i] >= 0.5) != bool(toxic)]
    assert len(wrong) <= 3
    assert scores[900] == scores[901] < 0.5 < scores[None]
    kept = {r.doc_id for r in drop_toxic(docs, examples).collect()}
    assert kept == {i for i, s in scores.items() if s < 0.5}


def test_without_labels_or_documents(spark):
    docs, none = spark.createDataFrame([(1, "a b")], DOCS), spark.createDataFrame([], "doc_id bigint, toxic int")
    examples = learn(docs, none)
    assert score_toxicity(docs, examples).count() == 1
    assert score_toxicity(docs.limit(0), examples).count() == 0


def test_terms():
    found = Terms(pa.array(["Abcdef-\u201cÉtat\u201d abc", None, "état ABCDE 12"]), WordHasher())
    assert found.rows.tolist() == [0, 0, 0, 2, 2] and found.words[1] == found.words[3]
    at, codes = found.stems(STEMS[0])
    assert at.tolist() == [0, 1, 3, 4] and codes[0] == codes[3] != codes[1] == codes[2]


def test_copies_and_rare_insults_find_their_examples(spark):
    rows, labels = texts(300)
    rng = random.Random(5)

    def prose(n):
        return " ".join("".join(rng.choices("aeioulmnrst", k=3)) for _ in range(n))

    odd = [(1000 + i, prose(40), 1) for i in range(4)]  # labelled toxic, without any insult
    rare = [(1010 + i, prose(8) + " wugglepot", 1) for i in range(3)]  # a made-up insult in three texts only
    rows += [(i, text) for i, text, _ in odd + rare]
    examples = learn(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels + [(i, t) for i, _, t in odd + rare], "doc_id bigint, toxic int"))
    assert len(examples.ids) == len(rows)
    for i, text, _ in odd:
        assert examples.score(text)[1][0] == i
    assert {1010, 1011, 1012} <= set(examples.score("you wugglepot")[1][:3])
