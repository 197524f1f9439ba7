"""Groups of near duplicates, against the comparison of all pairs of shingle sets."""

from itertools import combinations

import pytest
from corpus import DOCS, FOLD, SPACED, documents

from playrank.llm.components import connected_components
from playrank.llm.near_duplicates import keep_one_of_each, near_duplicates


def groups(nodes, links):
    parent = {n: n for n in nodes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def shingles(text, size):
    words = SPACED.findall((text or "").translate(FOLD))
    if 0 < len(words) < size:
        return {tuple(words)}
    return {tuple(words[k : k + size]) for k in range(len(words) - size + 1)}


@pytest.mark.parametrize("size", [4, 5])
def test_same_as_all_pairs(spark, size):
    rows = documents(seed=size, n=80)
    sets = {i: shingles(t, size) for i, t in rows if i is not None}
    links = [(a, b) for a, b in combinations(sorted(sets), 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = groups(sets, links)
    found = near_duplicates(spark.createDataFrame(rows, DOCS), size).collect()
    assert len(found) == len(rows) and len(links) > 10
    for doc, n, component, kept in found:
        if doc is None:
            assert component is None and kept
        else:
            assert (n, component, kept) == (len(sets[doc]), want[doc], want[doc] == doc)


def test_a_large_group_of_near_copies_with_stragglers(spark):
    base = [f"b{i}" for i in range(60)]
    rows = [(i, " ".join(base[:k] + [f"v{i}"] + base[k + 1 :])) for i in range(150) for k in [i % 60]]
    sets = {i: shingles(t, 5) for i, t in rows}
    want = groups(sets, [(a, b) for a, b in combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])])
    found = near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: r.component_id for r in found} == want


def test_one_of_each_group_stays(spark):
    text = " ".join(f"t{i}" for i in range(40))
    rows = [(1, text, "a"), (1, text, "a"), (2, text + " end", "b"), (3, "other words", None), (None, text, "c"), (5, None, "d"), (6, "", "e")]
    kept = keep_one_of_each(spark.createDataFrame(rows, DOCS + ", kept string"))
    assert kept.columns == ["doc_id", "text", "kept"]
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3, 5, 6]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_components_of_paths_rings_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (102, 102), (None, 7)]
    links += [(200, 201 + i) for i in range(50)] + [(300, 301), (301, 300)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "x bigint, y bigint")).collect()))
    nodes = {n for link in links for n in link if n is not None}
    want = groups(nodes, [x for x in links if None not in x])
    assert {n: found.get(n, n) for n in nodes} == want
