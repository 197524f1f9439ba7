"""Packed sequences hold every token once and need next to no padding."""

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from corpus import DOCS, documents
from tokenizers import Tokenizer

from playrank.llm.packing import LevelPacker, WordTokenizer, pack_documents
from playrank.llm.queries import tokenizer_file

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabulary files")


@pytest.mark.parametrize("width", [64, 4096])
def test_every_token_once(spark, width):
    odd = ["it's 12é́ <|endoftext|> x<|startoftext|>", "\u3000 a\u00a0b", "İ ΟΔΟΣ ß"]
    rows = documents(seed=2) + [(900 + i, t) for i, t in enumerate(odd)]
    rows = [(i, t) for i, t in dict.fromkeys(rows) if i is not None]
    pieces = pack_documents(spark.createDataFrame(rows, DOCS + "").selectExpr("*", "1 as start"), tokenizer_file("word_bpe_49k.json"), width)
    plain = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pieces.collect():
        docs[p.doc_id].append((p.start, np.frombuffer(p.token_ids, "<u4").tolist(), p.doc_tokens))
        sequences[p.sequence_id].append((p.offset, p.length))
    for doc, text in rows:
        want, at = plain.encode(text or "", add_special_tokens=False).ids + [2], 0
        for start, ids, total in sorted(docs[doc]):
            assert (ids, total, start) == (want[at : at + len(ids)], len(want), at)
            at += len(ids)
        assert at == len(want)
    for found in sequences.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at
            at += length
        assert at <= width and at & (at - 1) == 0


def word_tokenizer():
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        return WordTokenizer(file.read())


def test_cut_words_give_the_ids_of_whole_texts():
    # Texts made up for the test from signs at which words may or may not be cut.
    signs = [*"aZsrtJ19'.,<|>-_ \n\x01é\u0301\u030c\u0338İ中²", "<|endoftext|>", "'re", "'s", None]
    rng, encode = np.random.default_rng(3), word_tokenizer()
    plain = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    for size in [1, 2, 3, 12] * 25:
        texts = ["".join(s or "" for s in rng.choice(np.array(signs, object), size)) for _ in range(60)]
        want = [e.ids + [2] for e in plain.encode_batch(texts, add_special_tokens=False)]
        assert [ids.tolist() for ids in encode(pa.array(texts), 2)] == want


def test_punctuation_makes_no_new_words():
    encode = word_tokenizer()
    encode(pa.array([f"{word}{sign} ({word})" for word in ("tree", "Baum", "árbol", "x86") for sign in ",.;:!?"]), 2)
    assert len(encode.known) == 6 + 8  # tree, Baum, árbol, (árbol, x and 86; signs. Nothing is cut beside other letters than ASCII ones


def test_levels_fill_windows_online():
    packer, rng, closed = LevelPacker(100), np.random.default_rng(0), 0
    for i in range(3000):
        closed += len(list(packer.add(i, np.zeros(rng.integers(1, 60), np.uint32))))
    assert packer.counts.sum() < 40 and closed > 800  # few windows stay open


def test_empty_table_and_repeated_rows(spark):
    assert pack_documents(spark.createDataFrame([], DOCS), tokenizer_file("word_bpe_49k.json")).count() == 0
    twice = pack_documents(spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], DOCS), tokenizer_file("word_bpe_49k.json"))
    assert twice.agg({"length": "sum"}).first()[0] == 5
