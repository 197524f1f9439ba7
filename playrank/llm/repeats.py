"""Passages that earlier documents have too, found exactly and removed.

A passage is a run of ``window`` words. A first pass counts all windows in a count-min sketch:
each task sends the cells it touched, the cells are merged range by range, and what comes back
is one bit per cell that tells whether it was touched more than once. The sketch can only
overestimate, so a second pass groups exactly the windows whose cells were all touched more than
once and loses none. Windows are compared by 128 bits of hash.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from playrank.llm import text as t
from playrank.llm.stored import free_name, short_lived_shuffles, stored

#: Rows of the sketch; a window's estimate is the smallest count among its cells.
ROWS = 2
#: Ranges that the cells of a sketch row are merged in.
RANGES = 512
#: Bounds on a sketch row's size as a power of two. A task holds ROWS bits for every cell. Beyond the
#: upper bound more windows than needed reach the exact pass; its results stay the same.
LEAST_BITS, MOST_BITS = 20, 31
#: Windows a task counts before it sends their cells on.
WINDOWS = 4_000_000


def encode_gaps(values: np.ndarray) -> bytes:
    """Sorted non-negative integers as the gaps between them, mostly one byte each."""
    gaps = np.diff(values.astype(np.int64), prepend=0)
    ends = np.cumsum(gaps // 255 + 1) - 1
    out = np.full(ends[-1] + 1 if len(ends) else 0, 255, np.uint8)
    out[ends] = gaps % 255
    return out.tobytes()


def decode_gaps(data: bytes) -> np.ndarray:
    found = np.frombuffer(data, np.uint8)
    return np.cumsum(found, dtype=np.int64)[found != 255]


def _window_hashes(texts: pa.Array, width: int, hasher: t.WordHasher) -> tuple[t.Words, np.ndarray, list[np.ndarray]]:
    """Words, the word each window starts at, and a hash of all windows for each sketch row."""
    found = t.words(texts)
    hashes = hasher(found)
    both = [t.windows(hashes, found.first, width, seed) for seed in range(ROWS)]
    return found, both[0][1], [h for h, _ in both]


class RepeatedCells:
    """For each sketch row, which cells were touched more than once."""

    def __init__(self, bits: int, ranges: dict[int, bytes]):
        self.bits, self.ranges = bits, ranges
        self.maps: list[np.ndarray] = []

    def unpack(self) -> list[np.ndarray]:
        """Bitmaps by row, unpacked once in each Python worker."""
        if not self.maps:
            size = (1 << self.bits) // RANGES // 8
            self.maps = [np.zeros(RANGES * size, np.uint8) for _ in range(ROWS)]
            while self.ranges:  # each part is freed as soon as it is unpacked
                key, packed = self.ranges.popitem()
                row, k = divmod(key, RANGES)
                self.maps[row][k * size : (k + 1) * size] = np.frombuffer(zlib.decompress(packed), np.uint8)
        return self.maps

    def __call__(self, hashes: list[np.ndarray]) -> np.ndarray:
        """Places of the windows that may be repeated."""
        at = np.arange(len(hashes[0]))
        for cells, values in zip(self.unpack(), hashes):
            cell = values[at] >> np.uint64(64 - self.bits)
            at = at[(cells[cell >> np.uint64(3)] >> (7 - (cell & np.uint64(7))).astype(np.uint8)) & 1 == 1]
        return at


def count_windows(docs: DataFrame, width: int, text_column: str = "text") -> RepeatedCells:
    """Merge the tasks' sketches of all windows and keep which cells were touched more than once."""
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    bits = min(MOST_BITS, max(LEAST_BITS, (size // 2).bit_length()))  # about four cells a word
    span = (1 << bits) // RANGES

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, rows, n = t.WordHasher(), [[] for _ in range(ROWS)], 0

        def send() -> Iterator[pa.RecordBatch]:
            for row, parts in enumerate(rows):
                cells = np.sort(np.concatenate(parts))
                cells = cells[np.concatenate([[True, True], cells[2:] != cells[:-2]])[: len(cells)]]
                cuts = np.searchsorted(cells, np.arange(RANGES + 1) * span)
                filled = np.flatnonzero(np.diff(cuts))
                packed = [encode_gaps(cells[cuts[k] : cuts[k + 1]] - np.uint32(k * span)) for k in filled]
                yield pa.RecordBatch.from_arrays([pa.array(filled + row * RANGES, pa.int32()), pa.array(packed, pa.binary())],
                                                 names=["range", "cells"])
                parts.clear()

        for part in t.slices(batches, text_column):
            _, at, hashes = _window_hashes(part.column(text_column), width, hasher)
            for row, values in zip(rows, hashes):
                row.append((values >> np.uint64(64 - bits)).astype(np.uint32))
            n += len(at)
            if n >= WINDOWS:
                yield from send()
                n = 0
        if n:
            yield from send()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, once, again = None, np.zeros(span, bool), np.zeros(span, bool)

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([current], pa.int32()), pa.array([zlib.compress(np.packbits(again).tobytes(), 1)], pa.binary())],
                names=["range", "cells"])

        for batch in batches:
            for key, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                if key != current:
                    if current is not None:
                        yield done()
                    current = key
                    once[:], again[:] = False, False
                cells = decode_gaps(data.as_py())
                again[cells[once[cells]]] = True
                again[cells[1:][cells[1:] == cells[:-1]]] = True
                once[cells] = True
        if current is not None:
            yield done()

    merged = (docs.select(text_column).mapInArrow(sketch, "range int, cells binary").repartition("range")
              .sortWithinPartitions("range").mapInArrow(merge, "range int, cells binary"))
    with short_lived_shuffles(docs.sparkSession):
        return RepeatedCells(bits, {r["range"]: bytes(r["cells"]) for r in merged.collect()})  # at most ROWS << MOST_BITS bits


def repeated_windows(docs: DataFrame, width: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and ``starts`` (word numbers) of the windows that a document with a smaller id has too."""
    filter_ = docs.sparkSession.sparkContext.broadcast(count_windows(docs, width, text_column))
    kind = docs.schema[id_column].dataType
    schema = StructType.fromDDL("h0 bigint, h1 bigint, start int").add("id", kind)
    target = to_arrow_schema(schema)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, repeated = t.WordHasher(), filter_.value
        for part in t.slices(batches, text_column):
            found, start, hashes = _window_hashes(part.column(text_column), width, hasher)
            at = repeated(hashes)
            text = np.searchsorted(found.first, start[at], side="right") - 1
            columns = [pa.array(h[at].view(np.int64)) for h in hashes]
            columns += [pa.array((start[at] - found.first[text]).astype(np.int32)), part.column(id_column).take(pa.array(text))]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, target)], schema=target)

    found = docs.where(F.col(id_column).isNotNull()).select(id_column, text_column).mapInArrow(candidates, schema)
    first = found.groupBy("h0", "h1").agg(F.min("id").alias("first"), F.max("id").alias("_last"))
    first = stored(first.where("first < _last").drop("_last"), "repeats")
    starts = stored(found.join(first, ["h0", "h1"]).where("first < id")
                    .groupBy("id").agg(F.collect_list("start").alias("starts")), "repeats")
    filter_.unpersist()  # the bitmaps have served and take much of a worker's memory
    return starts


def remove_repeats(docs: DataFrame, width: int = 13, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the words of passages that a document with a smaller id has too.

    A word (a run of anything but ASCII white space) goes if it lies in a run of ``width`` words that
    also occurs in an earlier document. Windows are judged on the given texts, not on what is left of
    them. Returns all columns, with the rest in ``text_column`` and the white space before each word
    that stays, and adds ``n_words`` and ``n_removed``, replacing columns of these names.

    A null text stays null and has no words. Repeated rows are copies of one document and keep the
    same words. A row without an id keeps its text, and nothing is removed because of it.
    """
    docs = docs.drop("n_words", "n_removed")
    covered, key = free_name(docs, "covered"), free_name(docs, "covered_id")
    starts = repeated_windows(docs, width, id_column, text_column).toDF(key, covered)
    joined = docs.join(starts, docs[id_column] == starts[key], "left").drop(key)
    schema = StructType([*docs.schema.fields, StructField("n_words", LongType()), StructField("n_removed", LongType())])
    target = to_arrow_schema(schema)
    names = docs.columns
    place = names.index(text_column)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in t.slices(batches, text_column):
            texts = part.column(text_column)
            found, lists = t.words(texts), part.column(covered)
            removed = np.zeros(part.num_rows, np.int64)
            changed: dict[int, str] = {}
            for row in np.flatnonzero(lists.is_valid()):
                a, b = found.first[row], found.first[row + 1]
                edges = np.zeros(b - a + 1, np.int64)
                at = np.unique(lists[int(row)].values.to_numpy())
                np.add.at(edges, at, 1)
                np.add.at(edges, np.minimum(at + width, b - a), -1)
                gone = np.cumsum(edges[:-1]) > 0
                removed[row] = gone.sum()
                changed[int(row)] = keep_words(found, row, ~gone)
            if changed:
                rest = texts.to_pylist()
                for row, value in changed.items():
                    rest[row] = value
                texts = pa.array(rest, target[place].type)
            columns = [part.column(name) for name in names]
            columns[place] = texts
            columns += [pa.array(found.counts.astype(np.int64)), pa.array(removed)]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, target)], schema=target)

    return joined.mapInArrow(cut, schema)


def keep_words(found: t.Words, row: int, keep: np.ndarray) -> str:
    """The text of ``row`` without the other words and the white space after them."""
    a, b = found.first[row], found.first[row + 1]
    begins, end = found.starts[a:b], found.offsets[row + 1]
    until = np.append(begins[1:], end)
    edges = np.flatnonzero(np.diff(keep.astype(np.int8), prepend=0, append=0))
    spans = [(begins[i], until[j - 1]) for i, j in zip(edges[::2], edges[1::2])]
    return b"".join(found.data[i:j].tobytes() for i, j in spans).decode()
