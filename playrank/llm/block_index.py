"""Exact nearest neighbours by cosine among sparse vectors, through an inverted index with block maxima.

Vectors are sorted so that similar ones are neighbours, and cut into blocks. Terms that few vectors have are looked up
in their posting lists. For common terms, whose lists would be long, the index holds each block's largest
weight. Together they bound every cosine in a block from above, so that a query works out
its best blocks first, then only those whose bound reaches the last of its neighbours so far.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

#: Vectors of a block.
BLOCK = 64
#: Terms of more than one in COMMON vectors are common.
COMMON = 10
#: Vectors around which similar ones are gathered.
PIVOTS = 64
#: Blocks that each query works out before it skips any.
FIRST = 8
#: Allowed for rounding where products of matrices are compared.
SLACK = 1e-5


def ranges(begin: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The numbers from each ``begin`` on, ``n`` of each, one range after the other."""
    return np.repeat(begin - (np.cumsum(n) - n), n) + np.arange(n.sum())


class BlockMaxIndex:
    """Vectors given as ``rows``, ``terms`` and ``weights`` of their entries, none of them negative."""

    def __init__(self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, size: int, n_terms: int):
        found = np.bincount(terms, minlength=n_terms)
        common = np.flatnonzero(found * COMMON > size)
        self.common = np.full(n_terms, -1, np.int32)  # numbers of the common terms among themselves
        self.common[common] = np.arange(len(common))
        often = self.common[terms] >= 0

        order = np.flatnonzero(often)[np.argsort(rows[often], kind="stable")]
        self.vectors = np.argsort(self._nearest_pivots(rows[order], self.common[terms[order]], weights[order], size, len(common)),
                                  kind="stable").astype(np.int32)
        places = np.empty(size, np.int32)
        places[self.vectors] = np.arange(size, dtype=np.int32)
        rows = places[rows]

        order = np.flatnonzero(often)[np.argsort(rows[often], kind="stable")]
        self.starts = np.searchsorted(rows[order], np.arange(size + 1))
        self.words, self.shares = self.common[terms[order]], weights[order].astype(np.float32)
        rows, terms, weights = rows[~often], terms[~often], weights[~often]
        order = np.argsort(terms, kind="stable")
        self.rows, self.weights = rows[order], weights[order].astype(np.float32)
        self.cuts = np.concatenate([[0], np.cumsum(np.where(self.common < 0, found, 0))])

    @staticmethod
    def _nearest_pivots(rows: np.ndarray, words: np.ndarray, weights: np.ndarray, size: int, n_words: int) -> np.ndarray:
        """Which of some evenly spread vectors is most like each one, by their common terms."""
        starts = np.searchsorted(rows, np.arange(size + 1))

        def dense(begin: int, end: int) -> np.ndarray:
            out, part = np.zeros((end - begin, n_words), np.float32), slice(starts[begin], starts[end])
            out[rows[part] - begin, words[part]] = weights[part]
            return out

        pivots = np.vstack([np.zeros((0, n_words), np.float32), *(dense(k, k + 1) for k in range(0, size, -(-size // PIVOTS) or 1))])
        near = [(dense(k, min(k + 1024, size)) @ pivots.T).argmax(axis=1) for k in range(0, size, 1024)]
        return np.concatenate([np.zeros(0, int), *near])

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("blocks", "peaks")}

    @cached_property
    def blocks(self) -> np.ndarray:
        """Weights by block, common term and vector."""
        size = len(self.vectors)
        out = np.zeros((-(-size // BLOCK), self.common.max(initial=-1) + 1, BLOCK), np.float32)
        of = np.repeat(np.arange(size), np.diff(self.starts))
        out[of // BLOCK, self.words, of % BLOCK] = self.shares
        return out

    @cached_property
    def peaks(self) -> np.ndarray:
        """The largest weight of each common term in each block."""
        return np.ascontiguousarray(self.blocks.max(axis=2).T) if len(self.vectors) else np.zeros((0, 0), np.float32)

    def nearest(self, queries: Sequence[tuple[np.ndarray, np.ndarray]], most: int,
                left_out: Sequence[int] | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Numbers and cosines of the nearest vectors for each of some queries (terms and weights), nearest first.

        Equally near ones come by number, and those without a common term not at all. ``left_out`` names one vector to ignore for each query.
        """
        size, (n_blocks, n_common, _) = len(self.vectors), self.blocks.shape
        if not size:
            yield from ((np.zeros(0, np.int32), np.zeros(0)) for _ in queries)
            return
        known, rare = np.zeros((len(queries), n_common), np.float32), np.zeros((len(queries), n_blocks * BLOCK))
        for row, sums, (at, weights) in zip(known, rare, queries):
            often = self.common[at] >= 0
            row[self.common[at[often]]] = weights[often]
            at, weights = at[~often], weights[~often]
            n = self.cuts[at + 1] - self.cuts[at]
            listed = ranges(self.cuts[at], n)
            sums[:] = np.bincount(self.rows[listed], np.repeat(weights, n) * self.weights[listed], len(sums))
        about = np.full((len(queries), n_blocks, BLOCK), -1.0, np.float32)
        in_blocks = rare.reshape(about.shape)
        bounds = in_blocks.max(axis=2) + known @ self.peaks
        hidden = None
        if left_out is not None:
            places = np.empty(size, np.int64)
            places[self.vectors] = np.arange(size)
            hidden = np.arange(len(queries)), places[list(left_out)]

        def work_out(chosen: np.ndarray) -> None:
            for block in np.flatnonzero(chosen.any(axis=0)):
                of = np.flatnonzero(chosen[:, block])
                about[of, block] = in_blocks[of, block] + known[of] @ self.blocks[block]
            if hidden:
                about.reshape(len(queries), -1)[hidden] = -1

        best = np.argpartition(-bounds, min(FIRST, n_blocks) - 1, axis=1)[:, :FIRST]
        first = np.zeros(bounds.shape, bool)
        np.put_along_axis(first, best, True, axis=1)
        work_out(first)
        so_far = np.take_along_axis(about, best[:, :, None], axis=1).reshape(len(queries), -1)
        least = np.maximum(np.sort(so_far, axis=1)[:, -most], 0) if so_far.shape[1] >= most else np.zeros(len(queries))
        work_out(~first & (bounds > 0) & (bounds >= least[:, None] - SLACK))

        # products of matrices are rounded differently from batch to batch, so the nearest are worked out again
        for row, sums, close, enough in zip(known, rare, about.reshape(len(queries), -1), least):
            found = np.flatnonzero(close >= max(enough - SLACK, 1e-12))
            if len(found) > most:
                found = found[close[found] >= np.partition(close[found], -most)[-most] - SLACK]
            n = self.starts[found + 1] - self.starts[found]
            entries = ranges(self.starts[found], n)
            parts = row[self.words[entries]].astype(float) * self.shares[entries]
            cosines = sums[found] + np.bincount(np.repeat(np.arange(len(found)), n), parts, len(found))
            best = np.lexsort((self.vectors[found], -cosines.round(12)))[:most]
            yield self.vectors[found[best]], cosines[best]
