"""Hashes of words."""

import pyarrow as pa

from playrank.llm.text import WordHasher, words


def test_long_words_with_mirrored_letters_differ():
    pattern = "".join("ab"[k.bit_count() % 2] for k in range(1024))  # made up: polynomials modulo 2^64 can't tell it from its mirror image
    mirrored = pattern.translate(str.maketrans("ab", "ba"))
    hashes = WordHasher()(words(pa.array([pattern, mirrored, pattern])))
    assert hashes[0] == hashes[2] != hashes[1]
    folded = WordHasher(fold_case=True)(words(pa.array([pattern, pattern.upper()])))
    assert folded[0] == folded[1]
