"""Licence phrases and expressions."""

import pytest
from corpus import ALNUM, DOCS, FOLD

from playrank.llm.licenses import BASE_PHRASES, evaluate, identifiers, parse_expression, scan_licenses, scan_text

TEXTS = [
    None, "", "CC-BY", "cc by cc by, CC (BY)", "ccby cc byte", "All rights\nreserved. GNU General Public  License!",
    "Éall rights reserved", "x " * 50_000 + "cc by", "Licensed under the Apache License", "permission is hereby granted, free of charge",
]


def test_places_match_a_direct_search(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(2, "CC-BY"), (None, "cc by")]
    found = scan_licenses(spark.createDataFrame(rows, DOCS).selectExpr("*", "'x' as labels"))
    assert found.count() == len(rows)
    for r in found.where("doc_id is not null").collect():
        words = ALNUM.findall((TEXTS[r.doc_id] or "").translate(FOLD))
        places = {p: [k for k in range(len(words)) if words[k : k + len(p.split())] == p.split()] for p in BASE_PHRASES}
        at = sorted(k for found in places.values() for k in found)
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(at), min(at, default=None), max(at, default=None))
        assert r.base_labels == ",".join(sorted(BASE_PHRASES[p] for p, k in places.items() if k))
        assert 0 <= r.score <= 1 and set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""}


@pytest.mark.parametrize(("text", "postfix", "named"), [
    ("MIT OR Apache-2.0 AND BSD-3-Clause */", ["mit", "apache-2.0", "bsd-3-clause", "and", "or"], {"mit", "apache-2.0", "bsd-3-clause"}),
    ("(MIT OR Apache-2.0) AND ISC", ["mit", "apache-2.0", "or", "isc", "and"], {"mit", "apache-2.0", "isc"}),
    ("GPL-2.0-only WITH Classpath-exception-2.0", ["gpl-2.0-only", "classpath-exception-2.0", "with"], {"gpl-2.0-only"}),
    ("MIT OR", ["mit"], {"mit"}), ("((", [], set()), ("and", [], set()), ("", [], set()),
])
def test_expressions(text, postfix, named):
    assert parse_expression(text) == postfix
    assert identifiers(postfix) == named


def test_a_choice_is_as_free_as_its_freest_side():
    assert evaluate(parse_expression("GPL-3.0 OR MIT")) < evaluate(parse_expression("GPL-3.0 AND MIT")) == evaluate(["gpl-3.0"])


@pytest.mark.parametrize(("text", "score"), [
    ("Under the Mozilla Public License", 0.4), ("Creative Commons", 0.5), ("Creative Commons, CC BY 4.0", 0.2),
    ("Public domain", 0.0), ("No notice", 0.0), ("SPDX-License-Identifier: MIT OR GPL-3.0", 0.1),
])
def test_notices_count_for_the_score(text, score):
    assert scan_text(text.encode())["score"] == score


def test_tags_add_labels(spark):
    text = "// SPDX-License-Identifier: MIT OR GPL-2.0-only\n// All rights reserved"
    row = scan_licenses(spark.createDataFrame([(1, text)], DOCS)).first()
    assert (row.base_labels, row.labels, row.score) == ("reserved", "gpl-2.0-only,mit,reserved", 1.0)
    assert scan_licenses(spark.createDataFrame([], DOCS)).count() == 0
