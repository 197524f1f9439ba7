"""Order-dependent building blocks that stay balanced when one key is very hot.

A window partitioned only by a key sends every row of that key to one task. When one
listener, device or station holds a large share of all rows, that task becomes the
whole job. The functions here split each key's ordered rows into *chunks* (a caller
supplied column that is monotone in the order, such as an hour bucket of the event
time or a range of sequence numbers), work inside ``(key, chunk)`` windows, and carry
what crosses a chunk boundary through a small per-chunk summary table whose size is
bounded by the number of chunks, not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CHUNK = "_chunk"
# The most chunks that one key's timeline is cut into.
QUANTILES = 1000


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    Counting is one cheap job over a dimension-sized table. Beyond the bound the
    frame is returned unmarked and the join stays a shuffled (sort-merge) join.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def positions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    chunk: Column,
    out: str = "pos",
) -> DataFrame:
    """Add the exact 0-based position of each row within its key, by ``order``.

    ``chunk`` must not decrease along ``order`` within a key. Only rows of one
    ``(key, chunk)`` are sorted together; offsets of earlier chunks come from a
    per-chunk count table.
    """
    keys = list(keys)
    d = df.withColumn(_CHUNK, chunk)
    w_in = Window.partitionBy(*keys, _CHUNK).orderBy(*_cols(order))
    d = d.withColumn("_rn", F.row_number().over(w_in))
    counts = d.groupBy(*keys, _CHUNK).agg(F.count(F.lit(1)).alias("_n"))
    w_chunks = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, _CHUNK, F.coalesce(F.sum("_n").over(w_chunks), F.lit(0)).alias("_off"))
    return (
        d.join(offsets, [*keys, _CHUNK])
        .withColumn(out, (F.col("_off") + F.col("_rn") - 1).cast("bigint"))
        .drop(_CHUNK, "_rn", "_off")
    )


def previous_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    chunk: Column | None,
    values: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + v`` holding the value of ``v`` on the previous row of the key.

    The first row of a key gets nulls, and ``prefix + 'exists'`` tells whether a
    previous row exists at all. ``order`` must be unique within a key. Without a
    ``chunk``, each key is sorted as a whole.
    """
    keys, values = list(keys), list(values)
    order_cols = _cols(order)
    if chunk is None:
        w = Window.partitionBy(*keys).orderBy(*order_cols)
        return df.withColumns({prefix + v: F.lag(v).over(w) for v in values} | {prefix + "exists": F.row_number().over(w) > 1})
    d = df.withColumn(_CHUNK, chunk)
    w_in = Window.partitionBy(*keys, _CHUNK).orderBy(*order_cols)
    d = d.withColumn("_first_in_chunk", F.row_number().over(w_in) == 1)
    for v in values:
        d = d.withColumn(prefix + v, F.lag(v).over(w_in))
    last = d.groupBy(*keys, _CHUNK).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*order_cols)).alias("_last")
    )
    w_chunks = Window.partitionBy(*keys).orderBy(_CHUNK)
    carry = last.select(*keys, _CHUNK, F.lag("_last").over(w_chunks).alias("_carry"))
    d = d.join(carry, [*keys, _CHUNK])
    for v in values:
        d = d.withColumn(
            prefix + v,
            F.when(F.col("_first_in_chunk"), F.col("_carry")[v]).otherwise(F.col(prefix + v)),
        )
    exists = ~F.col("_first_in_chunk") | F.col("_carry").isNotNull()
    return d.withColumn(prefix + "exists", exists).drop(_CHUNK, "_first_in_chunk", "_carry")


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    chunk: Column | None,
    values: Sequence[str],
    prefix: str = "cum_",
) -> DataFrame:
    """Add inclusive running sums ``prefix + v`` of each ``v`` within the key, by ``order``.

    Without a ``chunk``, each key is sorted as a whole.
    """
    keys, values = list(keys), list(values)
    if chunk is None:
        w = Window.partitionBy(*keys).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumns({prefix + v: F.sum(v).over(w) for v in values})
    d = df.withColumn(_CHUNK, chunk)
    w_in = Window.partitionBy(*keys, _CHUNK).orderBy(*_cols(order)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    for v in values:
        d = d.withColumn("_in_" + v, F.sum(v).over(w_in))
    totals = d.groupBy(*keys, _CHUNK).agg(*[F.sum(v).alias("_tot_" + v) for v in values])
    w_chunks = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, _CHUNK, *[F.coalesce(F.sum("_tot_" + v).over(w_chunks), F.lit(0)).alias("_off_" + v) for v in values]
    )
    d = d.join(offsets, [*keys, _CHUNK])
    for v in values:
        d = d.withColumn(prefix + v, F.col("_off_" + v) + F.col("_in_" + v))
    drop = [_CHUNK] + [p + v for v in values for p in ("_in_", "_off_")]
    return d.drop(*drop)


def running_last(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    chunk: Column | None,
    values: Sequence[str],
    prefix: str = "last_",
) -> DataFrame:
    """Add ``prefix + v``: the last non-null ``v`` of the key up to and including this row, by ``order``.

    A value that may itself be null can be wrapped in a struct. Without a ``chunk``, each key is sorted as a whole.
    """
    keys, values, order_cols = list(keys), list(values), _cols(order)
    if chunk is None:
        w = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumns({prefix + v: F.last(v, ignorenulls=True).over(w) for v in values})
    d = df.withColumn(_CHUNK, chunk)
    w_in = Window.partitionBy(*keys, _CHUNK).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumns({"_in_" + v: F.last(v, ignorenulls=True).over(w_in) for v in values})
    ends = d.groupBy(*keys, _CHUNK).agg(
        *[F.max_by(v, F.when(F.col(v).isNotNull(), F.struct(*order_cols))).alias("_end_" + v) for v in values])
    w_chunks = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.select(*keys, _CHUNK, *[F.last("_end_" + v, ignorenulls=True).over(w_chunks).alias("_carry_" + v) for v in values])
    d = d.join(carry, [*keys, _CHUNK])
    d = d.withColumns({prefix + v: F.coalesce("_in_" + v, "_carry_" + v) for v in values})
    return d.drop(_CHUNK, *[p + v for v in values for p in ("_in_", "_carry_")])


def prior_max(df: DataFrame, keys: Sequence[str], order: str, value: str, chunk: Column) -> DataFrame:
    """Add ``prior_max``: the largest ``value`` over all rows of the key that come earlier by ``order``.

    Rows are ordered inside chunks; each chunk's maximum is carried to later ones through a table
    with one row per chunk. ``value`` may be a struct, which compares field by field.
    """
    d = df.withColumn(_CHUNK, chunk)
    before = Window.partitionBy(*keys, _CHUNK).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_in", F.max(value).over(before))
    chunks_before = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = d.groupBy(*keys, _CHUNK).agg(F.max(value).alias("_m")).select(*keys, _CHUNK, F.max("_m").over(chunks_before).alias("_before"))
    return d.join(carry, [*keys, _CHUNK]).withColumn("prior_max", F.greatest("_in", "_before")).drop(_CHUNK, "_in", "_before")


def number_chunk(value: str | Column, width: int | float) -> Column:
    """Chunk id of a number: ``floor(value / width)``; nulls fall in their own chunk."""
    col = F.col(value) if isinstance(value, str) else value
    return F.floor(col / F.lit(width))


def row_chunks(df: DataFrame, keys: Sequence[str], ts: str, target_rows: int = 1_000_000,
               out: str = "_part") -> tuple[DataFrame, Column | None]:
    """Cut the timelines of keys with more than ``target_rows`` rows at quantiles of their own times.

    Returns the frame and the chunk column to pass on, or the frame as it is and None if no key
    is that busy. Other keys keep one chunk, and rows of one instant stay together.
    """
    keys, micros = list(keys), F.unix_micros(F.col(ts))
    busy = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > target_rows).checkpoint(eager=True)
    if busy.isEmpty():
        return df, None
    steps = [i / QUANTILES for i in range(1, QUANTILES)]
    chunks = F.least(F.ceil(F.col("_n") / F.lit(target_rows)), F.lit(QUANTILES)).cast("int")
    cuts = df.join(busy, keys).groupBy(*keys, chunks.alias("_k")).agg(F.percentile_approx(micros, steps).alias("_at"))
    chosen = F.transform(F.sequence(F.lit(1), F.col("_k") - 1),
                         lambda j: F.get("_at", (j * F.lit(QUANTILES) / F.col("_k")).cast("int") - 1))
    cuts = cuts.select(*keys, chosen.alias("_cuts")).checkpoint(eager=True)
    passed = F.coalesce(F.size(F.filter("_cuts", lambda cut: cut <= micros)), F.lit(0))
    return df.join(cuts, keys, "left").withColumn(out, F.when(F.col("_cuts").isNull(), 0).otherwise(passed)).drop(
        "_cuts"), F.col(out)
