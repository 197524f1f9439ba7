"""Small corpora made up for the tests, with the odd rows that real ones have."""

from __future__ import annotations

import random
import re

DOCS = "doc_id bigint, text string"
SPACED = re.compile("[^\x20\x09-\x0d]+")
ALNUM = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(f"w{rng.randint(0, 400)}" for _ in range(n))


def documents(seed: int = 1, n: int = 60) -> list[tuple]:
    """Documents with copies, near copies, shared passages, empty, null, short and very long texts."""
    rng = random.Random(seed)
    rows = [(i, sentence(rng, rng.randint(5, 120))) for i in range(n)]
    for i in range(n, n + 25):
        words = rows[rng.randint(0, n - 1)][1].split(" ")
        for _ in range(rng.choice([0, 1, 1, 2, 6])):
            words[rng.randrange(len(words))] = f"x{rng.randint(0, 9)}"
        rows.append((i, " ".join(words)))
    passage = sentence(rng, 30)
    rows += [(i, f"{sentence(rng, 7)}\n{passage} \t {sentence(rng, 9)}") for i in range(n + 25, n + 35)]
    rows += [(n + 40, None), (n + 41, ""), (n + 42, " \n\t "), (n + 43, "one"), (n + 44, "One"), (n + 45, "Ä ä é É"),
             (n + 46, "again and " * 3000), (n + 47, sentence(rng, 30_000)), (None, rows[3][1]), (None, None)]
    rows += [rows[3], rows[3]]  # repeated rows
    rng.shuffle(rows)
    return rows


def as_set(df) -> set:
    return {tuple(r) for r in df.collect()}
