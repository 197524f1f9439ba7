"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["play_lines", "clean_play_lines", "artist_lines", "alias_lines", "tracks", "play_events", "stations", "devices",
          "device_messages", "registry_changes", "org_nodes", "subscriptions", "form_records"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def duck_rows(data_dir: Path, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    # A non-UTC zone shows that the SQL files do not depend on the session zone.
    con.execute("SET TimeZone = 'Asia/Shanghai'")
    for t in TABLES:
        p = data_dir / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def diff(spark_df, data_dir: Path, sql: str, limit: int = 5) -> list[str]:
    cols, expected = duck_rows(data_dir, sql)
    got_cols = spark_df.columns
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        problems.append(f"columns differ: spark {got_cols} vs sql {cols}")
        return problems
    got = Counter(tuple(norm(x) for x in r) for r in spark_df.collect())
    want = Counter(tuple(norm(x) for x in r) for r in expected)
    if got != want:
        extra = list((got - want).elements())[:limit]
        missing = list((want - got).elements())[:limit]
        problems.append(f"rows differ: spark {sum(got.values())} vs sql {sum(want.values())}; "
                        f"only in spark {extra}; only in sql {missing}")
    return problems
