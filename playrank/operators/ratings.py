"""Ratings: alias resolution, merging and the play streams that feed the training set."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playrank.operators.ordering import bounded_broadcast

# Alias and artist maps are catalogue-sized; above this many rows they are joined by shuffle.
BROADCAST_ROWS = 2_000_000


def resolve_aliases(df: DataFrame, aliases: DataFrame, col: str = "item",
                    broadcast_rows: int | None = BROADCAST_ROWS) -> DataFrame:
    """Replace ``col`` by its canonical id when it is an alias id; one hop only.

    ``aliases`` must hold one row per ``alias_id`` (see ``parse_alias_lines``), so the
    left join never multiplies rows. A canonical id that is itself an alias is not
    followed. The alias map is broadcast when its row count is within
    ``broadcast_rows``; otherwise the join is shuffled on the id.
    """
    a = aliases.select(F.col("alias_id").alias("_alias_id"), F.col("canonical_id").alias("_canonical_id"))
    if broadcast_rows is not None:
        a = bounded_broadcast(a, broadcast_rows)
    out = df.join(a, df[col] == a["_alias_id"], "left")
    return out.withColumn(col, F.coalesce(F.col("_canonical_id"), F.col(col))).drop(
        "_alias_id", "_canonical_id"
    ).select(*df.columns)


def sum_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (user, item) with the summed rating; combines map-side before the shuffle."""
    return ratings.groupBy("user", "item").agg(F.sum("rating").alias("rating"))


def merge_ratings(history: DataFrame, increment: DataFrame) -> DataFrame:
    """UNION ALL of history and increment, then the sum of ratings per (user, item)."""
    cols = ["user", "item", "rating"]
    return sum_ratings(history.select(*cols).unionByName(increment.select(*cols)))


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id``; rows sharing an event id are replayed copies."""
    return events.dropDuplicates(["event_id"])


def _utc(ts: dt.datetime | str | None):
    if ts is None:
        return None
    if isinstance(ts, str):
        ts = dt.datetime.fromisoformat(ts)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return F.lit(ts).cast("timestamp")


def plays_since(events: DataFrame, after: dt.datetime | str, until: dt.datetime | str | None = None,
                item_col: str = "artist_id") -> DataFrame:
    """New plays as unit ratings: ``event_id, user, item, rating``.

    Keeps events strictly after ``after`` (and at or before ``until`` when given),
    with a non-null item, one per event id. The item is taken as stored.
    """
    d = events.where((F.col("update_time") > _utc(after)) & F.col(item_col).isNotNull())
    if until is not None:
        d = d.where(F.col("update_time") <= _utc(until))
    return distinct_events(d.select("event_id", "user_id", item_col, "update_time")).select(
        "event_id",
        F.col("user_id").alias("user"),
        F.col(item_col).alias("item"),
        F.lit(1.0).alias("rating"),
    )


def to_ratings(df: DataFrame, user: str = "user", item: str = "item", rating: str = "rating") -> DataFrame:
    """A caller's columns as ``user int, item int, rating double`` and a ``reason`` where they don't fit.

    Nothing is rounded or cut: ids must be whole numbers within 32 bits and the rating finite.
    """
    def whole(name: str) -> Column:
        number = F.col(name).try_cast("decimal(38,18)")
        return F.when(number == F.floor(number), number.try_cast("int"))

    value = F.col(rating).try_cast("double")
    finite = F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value)
    reason = (F.when(F.col(user).isNull() | F.col(item).isNull() | F.col(rating).isNull(), "missing value")
              .when(whole(user).isNull(), "bad user").when(whole(item).isNull(), "bad item").when(finite.isNull(), "bad rating"))
    return df.select(whole(user).alias("user"), whole(item).alias("item"), finite.alias("rating"), reason.alias("reason"),
                     F.to_json(F.struct(F.col(user).alias("user"), F.col(item).alias("item"), F.col(rating).alias("rating")),
                               {"ignoreNullFields": "false"}).alias("source"))
