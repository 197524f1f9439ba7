"""Near-duplicate vectors by cosine similarity, found exactly.

On the unit sphere a cosine bound is a distance bound. Each vector belongs to the cell of its
nearest pivot. By the triangle inequality, two vectors within the bound of which one lies in
another cell can't be far from the border between the cells, so each vector is copied to those
later cells whose border it is near enough to, and every cell is then compared on its own. A cell
with many vectors is cut into blocks that meet each other in pairs, each pair in a task's own
group, so that no group outgrows a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playrank.llm.components import connected_components
from playrank.llm.stored import stored

#: Pivots, drawn from the vectors. More cells mean smaller ones, but more copies.
PIVOTS = 32
#: Vectors in a block.
BLOCK = 20_000
#: Added to distances before they exclude a cell, for rounding.
SLACK = 1e-9


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, in double precision."""
    wide = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares can't overflow or vanish
    return wide / np.sqrt((wide * wide).sum(axis=1, keepdims=True))


def near_cells(vectors: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Home cell of each unit vector, and a table of the cells it must be compared in.

    A vector y of cell q is nearer to q than to p. If x of cell p is within ``reach`` of y, then x is
    at most ``reach`` beyond the plane halfway between p and q. Only cells after the home cell
    get copies, since a pair needs to meet once.
    """
    squares = np.maximum(0, 2 - 2 * vectors @ pivots.T)
    home = squares.argmin(axis=1)
    between = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T))[home]
    beyond = squares - squares[np.arange(len(vectors)), home][:, None]
    needed = beyond <= 2 * between * (reach + SLACK) + SLACK
    return home, needed & (np.arange(len(pivots)) >= home[:, None])


def compare_block(ids: np.ndarray, vectors: np.ndarray, copies: np.ndarray, side: np.ndarray, own: np.ndarray,
                  least: float) -> pd.DataFrame:
    """Links among unit vectors that meet in one group; ``ids`` ascend.

    Returns, for each linked vector, how many other rows it is linked with here (``links``) and the
    smallest id of its group of linked vectors here (``least``). Two visitors from other cells aren't
    compared, and where two sides meet, only vectors of different sides are.
    """
    counts = np.zeros(len(ids), np.int64)
    group = np.arange(len(ids))

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    def link(left: np.ndarray, right: np.ndarray) -> None:
        same = left is right
        for at in range(0, len(left), 512):
            close = vectors[left[at : at + 512]] @ vectors[right].T >= least
            for row in np.flatnonzero(close.any(axis=1)):
                a, b = left[at + row], right[close[row]]
                b = b[b > a] if same else b
                counts[a] += copies[b].sum()
                counts[b] += copies[a]
                for other in np.unique(group[b]):
                    x, y = root(a), root(other)
                    group[max(x, y)] = min(x, y)

    here, away = [np.flatnonzero((side == k) & own) for k in (0, 1)], [np.flatnonzero((side == k) & ~own) for k in (0, 1)]
    if side.any():
        link(here[0], np.concatenate([here[1], away[1]]))
        link(away[0], here[1])
    else:
        link(here[0], here[0])
        link(here[0], away[0])
    linked = np.flatnonzero(counts)
    return pd.DataFrame({"id": ids[linked], "links": counts[linked], "least": ids[[root(i) for i in linked]]})


def link_embeddings(vectors: DataFrame, least: float = 0.95, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Vectors with a cosine of at least ``least`` are linked. ``n_links`` counts the other vectors linked
    directly, ``component_id`` is the smallest id reachable by links, and ``kept`` tells whether that
    is the vector's own.

    Vectors that are null, empty or all zero, or hold null or non-finite components, are linked with
    nothing; nor are vectors of different lengths. Repeated rows count as vectors of their own with
    the same id. A row without an id links nothing, and its component is null.
    """
    vector = F.col(vector_column)
    sound = (F.col(id_column).isNotNull() & vector.isNotNull() & F.exists(vector, lambda x: x != 0)
             & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != math.inf)))
    rows = vectors.select(F.col(id_column).alias("id"), vector.alias("vector"), F.coalesce(sound, F.lit(False)).alias("sound"))
    known = rows.where("sound").select("id", "vector")
    distinct = stored(known.groupBy("vector").agg(F.min("id").alias("same"), F.count("*").alias("copies")), "embeddings")
    reach = math.sqrt(max(0.0, 2 - 2 * least))

    # pivots: a bounded sample, the vectors with the smallest hashes
    sample = distinct.orderBy(F.xxhash64("vector"), "same").limit(PIVOTS).select("vector").collect()
    by_size: dict[int, list] = {}
    for row in sample:
        by_size.setdefault(len(row["vector"]), []).append(row["vector"])
    pivots = {n: unit(np.array(found, float)) for n, found in by_size.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array(batch.column("vector").value_lengths())
            for size in np.unique(lengths):
                at = np.flatnonzero(lengths == size)
                part = batch.take(pa.array(at))
                flat = part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(at), size)
                centres = pivots.get(int(size), np.eye(1, int(size)))
                home, needed = near_cells(unit(flat.astype(float)), centres, reach)
                row, cell = np.nonzero(needed)
                copied = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [copied.column("same"), copied.column("copies"), copied.column("vector"),
                     pa.array(np.full(len(row), size, np.int32)), pa.array(cell.astype(np.int32)), pa.array(cell == home[row])],
                    names=["same", "copies", "vector", "size", "cell", "own"])

    kind, of = distinct.schema["vector"].dataType.simpleString(), distinct.schema["same"].dataType.simpleString()
    placed = stored(distinct.mapInArrow(place, f"same {of}, copies bigint, vector {kind}, size int, cell int, own boolean"),
                    "embeddings")
    cells = placed.groupBy("size", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("same"), F.col("blocks")).cast("int")
    meetings = (placed.join(F.broadcast(cells), ["size", "cell"]).withColumn("block", block)  # a row for each pivot
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                .select("same", "copies", "vector", "own", "size", "cell", F.least("block", "other").alias("low"),
                        F.greatest("block", "other").alias("high"), (F.col("block") > F.col("other")).cast("int").alias("side")))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("same")
        return compare_block(frame["same"].to_numpy(), unit(np.stack(frame["vector"]).astype(float)), frame["copies"].to_numpy(),
                             frame["side"].to_numpy(), frame["own"].to_numpy(), least)

    linked = stored(meetings.groupBy("size", "cell", "low", "high").applyInPandas(compare, f"id {of}, links bigint, least {of}"),
                    "embeddings")
    groups = connected_components(linked.where("id != least").select("id", "least"))
    counts = linked.groupBy("id").agg(F.sum("links").alias("links")).toDF("same", "links")

    of_copies = stored(distinct.join(counts, "same", "left").join(groups.toDF("same", "component"), "same", "left")
                       .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                               F.coalesce("component", "same").alias("component")), "embeddings")
    found = known.join(of_copies, "vector").select("id", "links", "component").union(
        rows.where("not sound").select("id", F.lit(0).cast("bigint"), "id"))
    return found.select(F.col("id").alias(id_column), F.col("links").alias("n_links"), F.col("component").alias("component_id"),
                        F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"))
