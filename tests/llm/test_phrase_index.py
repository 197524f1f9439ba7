"""Benchmark passages in documents, against a direct search."""

from corpus import ALNUM, DOCS, FOLD, documents

from playrank.llm.phrase_index import build_index, find_contamination, find_phrases, phrases_of, vocabulary_of

ITEMS = "item_id bigint, text string"


def words(text):
    return ALNUM.findall((text or "").translate(FOLD))


def test_same_as_direct_search(spark):
    docs = documents(seed=9)
    texts = [t for i, t in docs if t and i is not None and 20 < len(t.split()) < 200]
    items = [(i, "-".join(texts[i].split()[3:18]).upper()) for i in range(9)]
    items += [(20, "again, AND again"), (21, "One"), (22, None), (23, "..."), (24, "Ä"), (24, "Ä"), (None, texts[5]), (10, items[1][1])]
    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).update(() if item is None else (item,))
    sizes = {len(w) for w in windows}
    want = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for k in range(len(w) - n + 1):
                if (window := tuple(w[k : k + n])) in windows:
                    hit.update(range(k, k + n))
                    found |= windows[window]
        want[doc] = (len(w), len(hit), sorted(map(str, found)), bool(hit))
    frame = find_contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS))
    got = frame.collect()
    assert len(got) == len(docs) and sum(r.contaminated for r in got) > 9
    for doc, *found in got:
        if doc is not None:
            assert tuple(found) == want[doc]
        else:
            assert found[1:] == [0, [], False]


def test_proximity(spark):
    docs = spark.createDataFrame([(1, "red old brick house"), (2, "red brick big house"), (3, "house of red brick"), (4, "red house")], DOCS)
    phrases = phrases_of(spark.createDataFrame([(7, "red brick house")], ITEMS), 10, "item_id", "text")
    known = vocabulary_of(phrases)
    index = build_index(docs, known)

    def found(slop):
        return {(r.doc, r.start, r.end) for r in find_phrases(index.where("term >= 0"), phrases, known, slop=slop).collect()}

    assert found(0) == set()
    assert {d for d, _, _ in found(1)} == {1, 2}
    assert (1, 0, 4) in found(1)


def test_no_documents_or_no_items(spark):
    docs, none = spark.createDataFrame([(1, "a b"), (2, None)], DOCS), spark.createDataFrame([], ITEMS)
    assert {tuple(r) for r in find_contamination(docs, none).select("doc_id", "n_words", "n_hit").collect()} == {(1, 2, 0), (2, 0, 0)}
    assert find_contamination(docs.limit(0), spark.createDataFrame([(1, "a b")], ITEMS)).count() == 0
