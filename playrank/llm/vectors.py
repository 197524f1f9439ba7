"""Columns of vectors: which are sound, whole-number components, and matrices of a task's rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows whose matrices are multiplied at once.
ROWS = 4096


def sound(vector: Column) -> Column:
    """Whether a vector is there and holds no null or non-finite component."""
    return F.coalesce(vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))


def fixed_point(vector: Column, scale: int = 256) -> Column:
    """Components as whole numbers of 1/``scale``, rounded down, so that sums over any rows are exact."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def matrices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of a column of equally long vectors without nulls, as matrices."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            yield part, part.column(column).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def usual_length(vectors: DataFrame, column: str) -> tuple[int, int]:
    """The most frequent length (of equally frequent ones the largest) and the number of vectors that have it; zeros without vectors."""
    counts = vectors.groupBy(F.size(column).alias("size")).agg(F.count("*").alias("n"))
    found = counts.where("size > 0").orderBy(F.desc("n"), F.desc("size")).first()
    return (found["size"], found["n"]) if found else (0, 0)
