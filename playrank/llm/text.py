"""Words of whole text columns, found and hashed with array operations on UTF-8 bytes.

A word is a maximal run of bytes outside a set of ASCII separators, so every byte of a
multi-byte character belongs to a word. Texts are never decoded: the functions work on
the value buffer of an Arrow column, a slice at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playrank.llm.memory import release

#: ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space.
SPACES = bytes([9, 10, 11, 12, 13, 32])
#: Everything in ASCII but digits and letters.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())
#: Text handled at once by a task, small enough for caches; a longer single text is still handled whole.
SLICE_BYTES = 1 << 19

#: Bytes from which on a word gets a digest.
LONG_WORD = 256

_STEP = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_STEP, -1, 1 << 64)


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds at most ``limit`` bytes, or one row, in each.

    Before the first and after the last one, the task's process gives up memory that it no longer uses.
    """
    release()
    for batch in batches:
        _, offsets = value_buffer(batch.column(column))
        at, n = 0, batch.num_rows
        while at < n:
            to = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
            to = min(n, max(to, at + 1))
            yield batch.slice(at, to - at)
            at = to
        del batch, offsets
    release()


def value_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the offsets of its rows in them; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    n, kind = len(column), np.int64 if wide else np.int32
    if n == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(n + 1, np.int64)
    ends = np.frombuffer(offsets, kind)[column.offset : column.offset + n + 1].astype(np.int64)
    values = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data is not None else np.zeros(0, np.uint8)
    return values, ends - ends[0]


@dataclass
class Words:
    """Words of some texts: byte spans, and for each text the range of its words."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """For each word, the row number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def words(column: pa.Array, separators: bytes = SPACES, kinds: np.ndarray | None = None) -> Words:
    """Words of a string column.

    ``kinds`` numbers the 256 bytes. Words are also cut between two bytes of different kinds, unless one has kind 0.
    """
    data, offsets = value_buffer(column)
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    within = inside[data]
    before, after = np.zeros_like(within), np.zeros_like(within)
    before[1:], after[:-1] = within[:-1], within[1:]
    if kinds is not None:
        kind = kinds[data]
        joined = (kind[1:] == kind[:-1]) | (kind[1:] == 0) | (kind[:-1] == 0)
        before[1:] &= joined
        after[:-1] &= joined
    edges = offsets[1:-1]
    before[edges[edges < len(data)]] = False
    after[edges[edges > 0] - 1] = False
    starts = np.flatnonzero(within & ~before)
    ends = np.flatnonzero(within & ~after) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


class WordHasher:
    """64-bit hashes of words; equal words get equal hashes in every task and session.

    A word's hash is a polynomial over random values of its bytes, read off running sums
    over the whole buffer, then mixed. Very long words could be made to share such a hash, so
    they get a digest instead. ``fold_case`` treats A-Z as a-z.
    """

    def __init__(self, fold_case: bool = False):
        self.fold_case = fold_case
        self.values = np.random.default_rng(7919).integers(0, 1 << 64, 256, np.uint64, endpoint=False)
        if fold_case:
            self.values[65:91] = self.values[97:123]
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n + 1:
            size = max(n + 1, 2 * len(self.powers))
            for name, step in (("powers", _STEP), ("inverses", _INVERSE)):
                table = np.full(size, step, np.uint64)
                table[0] = 1
                setattr(self, name, np.multiply.accumulate(table))

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Running sums over a buffer, from which :meth:`spans` reads hashes."""
        self._grow(len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[: len(data)], out=sums[1:])
        return sums

    def spans(self, data: np.ndarray, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of byte spans."""
        sizes = ends - starts
        hashes = mix((sums[ends] - sums[starts]) * self.inverses[starts] + sizes.astype(np.uint64))
        for k in np.flatnonzero(sizes > LONG_WORD):
            word = data[starts[k] : ends[k]].tobytes()
            digest = blake2b(word.lower() if self.fold_case else word, digest_size=8).digest()
            hashes[k] = int.from_bytes(digest, "little")
        return hashes

    def __call__(self, found: Words) -> np.ndarray:
        return self.spans(found.data, self.sums(found.data), found.starts, found.ends)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def windows(hashes: np.ndarray, first: np.ndarray, width: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within one text, and the word each run starts at."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    factors = np.random.default_rng(104729 + seed).integers(0, 1 << 64, width, np.uint64, endpoint=False) | np.uint64(1)
    out = np.zeros(n, np.uint64)
    for k, factor in enumerate(factors):
        out += hashes[k : k + n] * factor
    inside = np.zeros(len(hashes) + 1, np.int32)  # runs that would leave their text
    counts = np.diff(first)
    np.add.at(inside, np.maximum(first[:-1], first[1:] - width + 1)[counts > 0], 1)
    np.add.at(inside, first[1:][counts > 0], -1)
    at = np.flatnonzero(np.cumsum(inside[:n]) == 0)
    return mix(out[at]), at


def map_texts(df: DataFrame, kept: str | list[str], text_column: str, schema: str, results: Callable[..., dict],
              limit: int = SLICE_BYTES) -> DataFrame:
    """Apply ``results(texts)`` to slices of a text column, keeping each row's id or a few columns.

    ``results`` returns one value list per result column, in row order. Only the kept columns and the
    results come back, so other columns of ``df`` can't clash with them. ``schema`` names the results.
    """
    kept = [kept] if isinstance(kept, str) else kept
    full = ", ".join([*(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in kept), schema])
    target = to_arrow_schema(StructType.fromDDL(full))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_column, limit):
            found = results(part.column(text_column))
            columns = [part.column(f.name).cast(f.type) if f.name in kept else pa.array(found[f.name], f.type) for f in target]
            yield pa.RecordBatch.from_arrays(columns, schema=target)

    return df.select(*kept, text_column).mapInArrow(run, full)
