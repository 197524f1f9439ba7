"""Licence statements in texts: notice phrases, identifier tags and licence expressions.

One Aho-Corasick pass over a text's words finds all notice phrases. Where the words of an
``SPDX-License-Identifier`` tag occur, the expression after each tag is read with a
shunting-yard parser and evaluated to how far it restricts reuse.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from playrank.llm.text import PUNCTUATION, map_texts

#: Phrases whose places are counted and reported, with their labels.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Further notice phrases; these add labels only.
NOTICE_PHRASES = {
    "apache license": "apache",
    "mit license": "mit",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "creative commons": "cc",
    "public domain": "public-domain",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
}
TAG = "spdx license identifier"
TAG_LINE = re.compile(r"SPDX-License-Identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
BINDING = {"or": 1, "and": 2, "with": 3}

#: How far a licence restricts reuse, by the beginning of its label or identifier; others count as 0.5.
RESTRICTION = {
    "cc0": 0.0, "public-domain": 0.0, "unlicense": 0.0, "mit": 0.1, "bsd": 0.1, "isc": 0.1, "apache": 0.1,
    "cc-by-nc": 0.8, "cc-by-nd": 0.8, "cc-by-sa": 0.5, "cc-by": 0.2, "mpl": 0.4, "lgpl": 0.5, "gpl": 0.7,
    "agpl": 0.8, "reserved": 1.0,
}

_FOLD = bytes(32 if b in PUNCTUATION else b + 32 if 65 <= b <= 90 else b for b in range(256))


def restriction(name: str) -> float:
    found = [k for k in RESTRICTION if name.startswith(k)]
    return RESTRICTION[max(found, key=len)] if found else 0.5


def parse_expression(text: str) -> list[str]:
    """Postfix form of the licence expression that ``text`` begins with; empty if there is none.

    ``with`` binds tightest, then ``and``, then ``or``. Reading stops at the first word that
    can't continue the expression, so a comment's end or prose after it does no harm.
    """
    out: list[str] = []
    waiting: list[str] = []
    operand = True  # whether an operand comes next
    for token in TOKEN.findall(text):
        word = token.lower()
        if word == "(" and operand:
            waiting.append(word)
        elif word == ")" and not operand and "(" in waiting:
            while (top := waiting.pop()) != "(":
                out.append(top)
        elif word in BINDING and not operand:
            while waiting and BINDING.get(waiting[-1], 0) >= BINDING[word]:
                out.append(waiting.pop())
            waiting.append(word)
            operand = True
        elif operand and word not in BINDING and word[0].isalnum():
            out.append(word)
            operand = False
        else:
            break
    if operand:  # nothing, or an operator without its right side
        while waiting and waiting[-1] == "(":
            waiting.pop()
        if waiting:
            waiting.pop()
    return out + [x for x in reversed(waiting) if x != "("]


def evaluate(postfix: list[str]) -> float:
    """Restriction of an expression: a choice takes the freest, a union the strictest side."""
    values: list[float] = []
    for token in postfix:
        if token not in BINDING:
            values.append(restriction(token))
            continue
        right, left = values.pop(), values.pop()
        values.append(min(left, right) if token == "or" else max(left, right) if token == "and"
                      else max(0.0, left - 0.2))
    return values[0] if values else 0.0


def identifiers(postfix: list[str]) -> set[str]:
    """Licences named in an expression, without the exceptions after ``with``."""
    stack: list[set[str]] = []
    for token in postfix:
        if token in BINDING:
            right, left = stack.pop(), stack.pop()
            stack.append(left if token == "with" else left | right)
        else:
            stack.append({token})
    return stack[0] if stack else set()


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {**NOTICE_PHRASES, **BASE_PHRASES, TAG: ""}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: bytes) -> dict:
    """Licence statements of one UTF-8 text."""
    tokens = text.translate(_FOLD).split()
    joined = f" {b' '.join(tokens).decode()} "
    places: list[int] = []
    base: set[str] = set()
    notices: set[str] = set()
    more: set[str] = set()
    scores = [0.0]
    gaps = at = 0
    for end, phrase in _automaton().iter(joined):
        gaps, at = gaps + joined.count(" ", at, end + 1), end + 1
        if phrase in BASE_PHRASES:
            places.append(gaps - 2 - phrase.count(" "))
            base.add(BASE_PHRASES[phrase])
        elif phrase in NOTICE_PHRASES:
            notices.add(NOTICE_PHRASES[phrase])
            more.add(NOTICE_PHRASES[phrase])
        elif phrase == TAG and "" not in more:
            more.add("")
            for line in TAG_LINE.findall(text.decode()):
                expression = parse_expression(line)
                more |= identifiers(expression)
                scores.append(evaluate(expression))
    more.discard("")
    if any(x.startswith("cc") and x != "cc" for x in base | more):
        notices.discard("cc")  # the text says which Creative Commons licence it means
    return {
        "n_words": len(tokens),
        "n_base": len(places),
        "first_word": min(places, default=None),
        "last_word": max(places, default=None),
        "base_labels": ",".join(sorted(base)),
        "labels": ",".join(sorted(base | more)),
        "score": max(scores + [restriction(x) for x in base | notices]),
    }


SCHEMA = ("n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
          "labels string, score double")


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence statements of every text, one row per input row.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. Returns the
    id, ``n_words``, the number of places of base phrases (``n_base``) with the smallest and largest
    word they start at, ``base_labels``, all ``labels`` and a ``score`` from 0 (no statement, or
    free to use) to 1 (all rights reserved). A null text counts as empty: no words, no labels,
    score 0. Repeated rows are scanned one by one; a null id is kept.
    """

    def results(texts: pa.Array) -> dict:
        rows = [scan_text(x or b"") for x in texts.cast(pa.binary()).to_pylist()]
        return {k: [r[k] for r in rows] for k in rows[0]} if rows else {}

    return map_texts(docs, id_column, text_column, SCHEMA, results)
