"""Lookup by example and text search as plain predicates that Parquet scans can push down."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def example_condition(criteria: Mapping[str, Any]) -> Column | None:
    """AND of ``column = value`` for each criterion whose value is given, non-null and non-empty."""
    conds = [F.col(k) == F.lit(v) for k, v in criteria.items() if v is not None and v != ""]
    return reduce(lambda a, b: a & b, conds) if conds else None


def filter_by_example(df: DataFrame, criteria: Mapping[str, Any]) -> DataFrame:
    """Rows matching every present criterion; with no criterion left, all rows."""
    cond = example_condition(criteria)
    return df if cond is None else df.where(cond)


def search_text(df: DataFrame, col: str, term: str | None, mode: str = "substring") -> DataFrame:
    """Rows whose ``col`` starts with, ends with or contains ``term`` (case-sensitive).

    The term is trimmed of characters up to U+0020 first; an empty term filters nothing.
    """
    t = (term or "")
    stripped = "".join(t).strip("".join(chr(c) for c in range(0x21)))
    if stripped == "":
        return df
    c = F.col(col)
    if mode == "prefix":
        cond = c.startswith(stripped)
    elif mode == "suffix":
        cond = c.endswith(stripped)
    elif mode == "substring":
        cond = c.contains(stripped)
    else:
        raise ValueError(f"unknown search mode {mode!r}")
    return df.where(cond)
