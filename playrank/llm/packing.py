"""Pack tokenised documents into training sequences with little padding.

Each task packs the documents of its own partition online, so nothing is shuffled. Whole
windows are cut off long documents. What remains of a document goes to the fill level that
makes the sum of squared counts of partly filled windows smallest (the sum-of-squares rule
of online bin packing), with the counts kept in an array by level. Windows still open at
the end are joined and cut anew; the last tokens go to sequences whose lengths are powers
of two, which need no padding.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from playrank.llm.text import WordHasher, slices, words

#: Distinct words a task remembers the tokens of, before it starts anew.
REMEMBERED = 500_000
#: Text tokenised at once; new words of a larger slice are merged into the known ones less often.
TOKENISED_BYTES = 2 << 20
#: How CLIP's tokenizer and its kin split texts: contractions, runs of letters, single digits, runs of anything else.
LETTER_RUNS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Keeps words apart that are encoded together.
STOP = "\x01"
#: Words encoded together; longer texts take the tokenizer more time a word.
JOINED = 50
#: Output rows sent back at once.
ROWS = 2_000


class WordTokenizer:
    """Token ids of texts from a tokenizer that never joins words across ASCII white space.

    Each distinct word is encoded once and looked up by its hash afterwards. If the tokenizer splits
    texts by ``LETTER_RUNS``, words are cut where it always cuts them, so that far fewer are distinct.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core a task; threads would each hold memory
        self.tokenizer = Tokenizer.from_str(definition)
        self.marks = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.kinds = self._kinds(json.loads(definition).get("pre_tokenizer"))
        self.hasher = WordHasher()
        stop = self.tokenizer.encode(STOP, add_special_tokens=False).ids
        self.stop = stop[0] if len(stop) == 1 else None
        self._forget()

    def _kinds(self, splitter: dict | None) -> np.ndarray | None:
        """ASCII letters, digits and punctuation apart, but for apostrophes and what special tokens are made of."""
        first = ((splitter or {}).get("pretokenizers") or [splitter or {}])[0]
        if first.get("pattern") != {"Regex": LETTER_RUNS} or not first.get("invert"):
            return None
        kinds = np.zeros(256, np.uint8)
        for byte in range(33, 127):
            kinds[byte] = 1 if chr(byte).isalpha() else 2 if chr(byte).isdigit() else 3
        kinds[[ord("'"), *(byte for mark in self.marks for byte in mark if kinds[byte] != 1)]] = 0
        return kinds

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.n = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, fresh: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some words, and how many each has.

        Many words are encoded at once, kept apart by a control character with an id of its own.
        """
        if self.stop is not None:
            joined = [f" {STOP} ".join([*fresh[i : i + JOINED], ""]) for i in range(0, len(fresh), JOINED)]
            found = self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)
            ids = np.concatenate([np.array(e.ids, np.uint32) for e in found])
            stops = np.flatnonzero(ids == self.stop)
            if len(stops) == len(fresh):  # no word has this id itself
                return ids[ids != self.stop], np.diff(stops, prepend=-1) - 1
        found = [e.ids for e in self.tokenizer.encode_batch_fast(fresh, add_special_tokens=False)]
        return np.array([i for x in found for i in x], np.uint32), np.array([len(x) for x in found], np.int64)

    def _learn(self, hashes: np.ndarray, fresh: list[str]) -> None:
        ids, n = self._encode(fresh)
        at = len(self.ids) + np.cumsum(n) - n
        self.ids = np.concatenate([self.ids, ids])
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")  # merges two sorted runs
        self.known = known[order]
        self.at = np.concatenate([self.at, at])[order]
        self.n = np.concatenate([self.n, n])[order]

    def __call__(self, texts: pa.Array, end_id: int) -> list[np.ndarray]:
        found = words(texts, kinds=self.kinds)
        distinct, first, inverse = np.unique(self.hasher(found), return_index=True, return_inverse=True)
        place = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = place < len(self.known)
        new[inside] = self.known[place[inside]] != distinct[inside]
        if new.any():
            if len(self.known) + int(new.sum()) > REMEMBERED:
                self._forget()
                new[:] = True
            data, at = found.data.tobytes(), first[new]
            self._learn(distinct[new], [data[s:e].decode() for s, e in zip(found.starts[at], found.ends[at])])
            place = np.searchsorted(self.known, distinct)
        n = self.n[place][inverse]
        ends = np.cumsum(n)
        flat = self.ids[np.repeat(self.at[place][inverse] - (ends - n), n) + np.arange(ends[-1] if len(ends) else 0)]
        cuts = np.concatenate([[0], ends])[found.first]
        return [np.append(flat[a:b], np.uint32(end_id)) for a, b in zip(cuts[:-1], cuts[1:])]


class LevelPacker:
    """Online packing by the sum-of-squares rule; yields closed sequences as lists of pieces."""

    def __init__(self, width: int):
        self.width = width
        self.counts = np.zeros(width + 1, np.int64)
        self.open: list[list[list]] = [[] for _ in range(width)]

    def add(self, doc: object, ids: np.ndarray) -> Iterator[list]:
        whole = len(ids) - len(ids) % self.width
        for at in range(0, whole, self.width):
            yield [(doc, at, ids[at : at + self.width], len(ids))]
        if whole < len(ids):
            yield from self._place((doc, whole, ids[whole:], len(ids)))

    def _place(self, piece: tuple) -> Iterator[list]:
        size = len(piece[2])
        here, there = self.counts[: self.width - size + 1], self.counts[size:]
        growth = 2 * (there - here) + 2
        growth[-1] = 1 - 2 * here[-1]  # the window is filled and no longer counts
        growth[here == 0] = np.iinfo(np.int64).max
        growth[0] = 2 * self.counts[size] + 1  # a new window
        level = len(growth) - 1 - int(np.argmin(growth[::-1]))  # among equals, the fullest
        window = self.open[level].pop() if level else []
        self.counts[level] -= bool(level)
        window.append(piece)
        if level + size == self.width:
            yield window
        else:
            self.open[level + size].append(window)
            self.counts[level + size] += 1

    def finish(self) -> Iterator[list]:
        """Join what is still open and cut it into full windows, then into powers of two."""
        pieces = [p for level in reversed(self.open) for window in level for p in window]
        left = sum(len(p[2]) for p in pieces)
        room, window = self._next(left), []
        for doc, start, ids, total in pieces:
            while len(ids):
                part = ids[:room]
                window.append((doc, start, part, total))
                start, ids, room, left = start + len(part), ids[room:], room - len(part), left - len(part)
                if not room:
                    yield window
                    room, window = self._next(left), []
        self.__init__(self.width)

    def _next(self, left: int) -> int:
        return self.width if left >= self.width else 1 << left.bit_length() >> 1


SCHEMA = ("start bigint, length bigint, token_ids binary, doc_tokens bigint, sequence_id bigint, "
          "`offset` bigint")


@lru_cache(1)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def pack_documents(docs: DataFrame, tokenizer_file: str, width: int = 4096, end_id: int = 2,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token sequences of at most ``width`` ids that hold every document, one row per piece.

    ``width`` is a power of two. Each document's ids are followed by ``end_id``. Returns the id,
    ``start`` (ids of the document before the piece), ``length``, ``token_ids`` (little-endian
    unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. A sequence is
    ``width`` long, or a smaller power of two. A null or empty text is the end id alone; repeated
    rows and null ids are packed like any other row.

    ``tokenizer_file`` is read on the driver, once, and sent to the tasks as text.
    """
    if width < 1 or width & (width - 1):
        raise ValueError("width must be a power of two")
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    full = f"`{id_column}` {docs.schema[id_column].dataType.simpleString()}, {SCHEMA}"
    target = to_arrow_schema(StructType.fromDDL(full))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = _tokenizer(definition.value), LevelPacker(width)
        sequence = TaskContext.get().partitionId() << 32
        rows: list[tuple] = []

        def put(window: list) -> None:
            nonlocal sequence
            offset = 0
            for doc, start, ids, total in window:
                rows.append((doc, start, len(ids), ids.astype("<u4").tobytes(), total, sequence, offset))
                offset += len(ids)
            sequence += 1

        def batch() -> pa.RecordBatch:
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), target)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, schema=target)

        for part in slices(batches, text_column, TOKENISED_BYTES):
            for doc, ids in zip(part.column(id_column).to_pylist(), encode(part.column(text_column), end_id)):
                for window in packer.add(doc, ids):
                    put(window)
                if len(rows) >= ROWS:
                    yield batch()
        for window in packer.finish():
            put(window)
            if len(rows) >= ROWS:
                yield batch()
        if rows:
            yield batch()

    return docs.select(id_column, text_column).mapInArrow(run, full)
