"""Hard negatives for contrastive training: vectors of other labels that score nearly as high as a positive.

All vectors are spread over the leaves of a :class:`~playrank.llm.split_tree.SplitTree`. An anchor visits only leaves
whose distance ranges meet the rings it searches, first for its best positives, then for the window of scores
below each of them. Leaves are searched whole, in blocks of vectors and of anchors, so results are
exact however many rows share a leaf, and each task has one pair of blocks in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playrank.llm.split_tree import SplitTree
from playrank.llm.stored import stored
from playrank.llm.vectors import matrices, usual_length

#: Vectors that the tree's split points are drawn from.
SAMPLE = 4096
#: Vectors that a leaf should hold at least, as far as the sample tells.
LEAF = 4000
#: Vectors and anchors of a block.
BLOCK, ANCHORS = 20_000, 2_000


def percent(score: Column, share: int) -> Column:
    """``share`` percent of whole numbers, rounded down exactly."""
    hundredfold = score * share
    return ((hundredfold - F.pmod(hundredfold, F.lit(100))).cast("decimal(20,0)") / 100).cast("bigint")


def padded(lists: pa.Array, width: int, fill: int) -> np.ndarray:
    """Lists of numbers as rows of a matrix."""
    out = np.full((len(lists), width), fill, np.int64)
    counts = np.array(lists.value_lengths(), np.int64)
    out[np.arange(width) < counts[:, None]] = lists.flatten().to_numpy()
    return out


def best_in_windows(scores: np.ndarray, lows: list[int], highs: list[int], most: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each window, the places of its ``most`` highest scores, equal ones by place."""
    within = np.flatnonzero((scores >= min(lows)) & (scores <= max(highs)))
    order = within[np.argsort(-scores[within], kind="stable")]
    falling = -scores[order]
    for number, (low, high) in enumerate(zip(lows, highs)):
        begin = np.searchsorted(falling, -high)
        end = np.searchsorted(falling, -low, side="right")
        yield number, order[begin : min(end, begin + most)]


def search(tree: SplitTree, placed: DataFrame, queries: DataFrame, most: int, same: bool, everywhere: bool = True) -> DataFrame:
    """The ``most`` highest scores in each window of each query among vectors of the same or of other labels.

    ``queries`` has ``id, label, x, lows, highs``. Returns ``anchor, number, id, score, rank``, where ``number`` is the
    place of the window. Without ``everywhere``, only the leaf that would hold the query itself is searched.
    """
    kind = queries.schema["id"].dataType.simpleString()

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in matrices(batches, "x"):
            width = max(1, int(np.array(part.column("lows").value_lengths()).max(initial=1)))
            lows, highs = padded(part.column("lows"), width, 1), padded(part.column("highs"), width, 0)
            if everywhere:
                found = tree.visits(x, lows, highs)
            else:
                home = tree.leaves(x)
                found = ((leaf, (home == leaf)[:, None] & (lows <= highs)) for leaf in np.unique(home))
            for leaf, alive in found:
                rows = np.flatnonzero(alive.any(axis=1))
                if len(rows):
                    windows = alive[rows] @ (1 << np.arange(width))
                    yield pa.RecordBatch.from_arrays(
                        [*part.take(pa.array(rows)).columns, pa.array(np.full(len(rows), leaf, np.int32)), pa.array(windows)],
                        names=[*part.schema.names, "leaf", "windows"])

    of_label = queries.schema["label"].dataType.simpleString()
    visits = stored(queries.select("id", "label", "x", "lows", "highs").mapInArrow(
        visit, f"id {kind}, label {of_label}, x array<bigint>, lows array<bigint>, highs array<bigint>, leaf int, windows bigint"),
        "negatives")

    # a row for each leaf, of which there are no more than vectors in the sample
    blocks = F.broadcast(placed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).join(
        visits.groupBy("leaf").agg(F.ceil(F.count("*") / ANCHORS).cast("int").alias("groups")), "leaf"))
    block, group = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"), F.pmod(F.xxhash64("id"), F.col("groups")).cast("int")
    rows = placed.join(blocks, "leaf").select("id", "label", "x", "leaf", block.alias("block"),
                                              F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group"))
    anchors = visits.join(blocks, "leaf").select("id", "label", "x", "lows", "highs", "windows", "leaf", group.alias("group"),
                                                 F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    exact = np.float64 if tree.longest**2 < 1 << 53 else np.int64

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        left = left.sort_by("id")
        found: list[tuple] = []
        if left.num_rows and right.num_rows:
            x, y = (t.column("x").combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1).astype(exact) for t in (left, right))
            labels, ids = left.column("label").combine_chunks().dictionary_encode(), left.column("id").combine_chunks()
            codes, names, numbers = labels.indices.to_numpy(), labels.dictionary.to_pylist(), ids.to_pylist()
            impossible = np.iinfo(np.int64).min
            for begin in range(0, len(y), 64):
                scores = (y[begin : begin + 64] @ x.T).astype(np.int64)
                for of, query in zip(scores, right.slice(begin, 64).to_pylist()):
                    fits = codes == (names.index(query["label"]) if query["label"] in names else -1)
                    of = np.where(fits == same, of, impossible)
                    if same:
                        of[pc.equal(ids, pa.scalar(query["id"], ids.type)).to_numpy(zero_copy_only=False)] = impossible
                    alive = [k for k in range(len(query["lows"])) if query["windows"] >> k & 1]
                    for k, places in best_in_windows(of, [query["lows"][k] for k in alive], [query["highs"][k] for k in alive], most):
                        found += [(query["id"], alive[k], numbers[p], int(of[p])) for p in places]
        anchor, number, partner, score = zip(*found) if found else ([], [], [], [])
        return pa.table({"anchor": pa.array(anchor, right.schema.field("id").type), "number": pa.array(number, pa.int32()),
                         "id": pa.array(partner, right.schema.field("id").type), "score": pa.array(score, pa.int64())})

    keys = ["leaf", "block", "group"]
    found = rows.groupBy(*keys).cogroup(anchors.groupBy(*keys)).applyInArrow(meet, f"anchor {kind}, number int, id {kind}, score bigint")
    rank = F.row_number().over(Window.partitionBy("anchor", "number").orderBy(F.desc("score"), "id"))
    return stored(found.withColumn("rank", rank).where(F.col("rank") <= most), "negatives")


def mine_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
                   id_column: str = "vec_id", label_column: str = "label", vector_column: str = "x") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows that ``anchors`` chooses.

    Vectors hold whole numbers, and a score is an inner product. For each of an anchor's ``positives`` best rows of
    its own label come the ``negatives`` best rows of other labels that score between ``window`` percent of the positive,
    ranked from 1. Equal scores are ranked by id. At most 62 positives can be asked for.

    Rows without an id, a label or a vector take no part, nor do vectors of another length than most. Of several rows with
    one id, the one with the smallest label and vector counts. Anchors without positives, and positives
    without negatives in their window, have no rows. Vectors must be shorter than 2^28, so that 64 bits hold a hundred times their scores.
    """
    known = vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & F.col(vector_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.struct(F.col(label_column).alias("label"), F.col(vector_column).alias("x"), anchors.alias("anchor")).alias("row"))
    rows = stored(known.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "negatives")
    size, n = usual_length(rows, "x")
    rows = rows.where(F.size("x") == size)
    length = F.sqrt(F.aggregate("x", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    longest = rows.agg(F.max(length)).first()[0] or 1.0
    if longest >= 1 << 28:
        raise ValueError("vectors are too long for exact scores")
    longest *= 1 + 1e-12
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("x").collect()
    tree = SplitTree(np.array([r["x"] for r in sample], float).reshape(len(sample), size), longest, LEAF / max(n, 1))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in matrices(batches, "x"):
            yield part.append_column("leaf", pa.array(tree.leaves(x).astype(np.int32)))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(tree.ranges((x, part.column("leaf").to_numpy()) for part, x in matrices(batches, "x")))
        columns = zip(*found) if found else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int32()] * 3 + [pa.float64()] * 2)],
                                         names=["node", "point", "part", "low", "high"])

    kind, of_label = (rows.schema[c].dataType.simpleString() for c in ("id", "label"))
    placed = stored(rows.mapInArrow(place, f"id {kind}, label {of_label}, x array<bigint>, anchor boolean, leaf int"), "negatives")
    ranges = placed.select("x", "leaf").mapInArrow(measure, "node int, point int, part int, low double, high double")
    tree.set_ranges([tuple(r) for r in ranges.groupBy("node", "point", "part").agg(F.min("low"), F.max("high")).collect()])

    chosen = placed.where("anchor").select("id", "label", "x")
    most = F.lit(int(longest**2) + 1).cast("bigint")
    anywhere = chosen.select("*", F.array(-most).alias("lows"), F.array(most).alias("highs"))
    first = search(tree, placed, anywhere, positives, same=True, everywhere=False)
    least = first.groupBy(F.col("anchor").alias("id")).agg(F.min("score").alias("least"), F.count("*").alias("n"))
    bound = F.when(F.col("n") == positives, F.col("least")).otherwise(-most)
    close = search(tree, placed, anywhere.join(least, "id", "left").withColumn("lows", F.array(bound)), positives, same=True)

    low, high = window
    windows = close.select(F.col("anchor").alias("id"), "rank",
                           (-percent(-F.col("score"), low)).alias("low"), percent(F.col("score"), high).alias("high"))
    by_rank = F.array_sort(F.collect_list(F.struct("rank", "low", "high")))  # no more than ``positives``
    sought = chosen.join(windows.groupBy("id").agg(by_rank.alias("w")), "id").select("id", "label", "x", F.col("w.low").alias("lows"), F.col("w.high").alias("highs"))
    hard = search(tree, placed, sought, negatives, same=False)
    pairs = close.select("anchor", (F.col("rank") - 1).alias("number"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(pairs, ["anchor", "number"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
