"""Site activity jobs over recorded plays and the track catalogue.

Plays are the ``play_events`` rows, one per ``event_id`` (rows sharing an event id
are replayed copies). Artist ids are mapped to canonical ids one hop where a job
says so. Per-listener ordering work is split into event-id ranges so that one very
active account does not land in a single task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playrank.functions.calendar import calendar_keys, filter_days, utc_date
from playrank.functions.search import filter_by_example, search_text
from playrank.operators.ordering import number_chunk, positions, previous_values, prior_max, row_chunks
from playrank.operators.ratings import distinct_events, plays_since, resolve_aliases
from playrank.plans.recommender import CUTOFF, aliases, artists, events
from playrank.session import run_folder
from playrank.sources import text
from playrank.sources.store import path_exists
from playrank.sources.tables import SCHEMAS, read_table

# Event ids per ordering range; bounds the rows of one listener sorted in one task.
EVENT_RANGE = 1_000_000
# The most tasks that ranges of event ids are dealt to.
MOST_TASKS = 10_000


def _canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    d = distinct_events(events(spark, data_dir).where(F.col("artist_id").isNotNull()))
    return resolve_aliases(d, aliases(spark, data_dir), col="artist_id")


def plays_since_cutoff(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Unit ratings of the plays recorded strictly after ``cutoff``; artist as stored."""
    return plays_since(events(spark, data_dir), cutoff)


def plays_in_days(spark: SparkSession, data_dir: str, first: str | None = "2018-01-01",
                  last: str | None = "2018-01-31") -> DataFrame:
    """Plays whose time falls in the whole UTC days ``first`` .. ``last``; either end optional."""
    return distinct_events(filter_days(events(spark, data_dir), "update_time", first, last))


def top_artists_per_user(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Each listener's ``n`` most played canonical artists, ties to the smaller artist id.

    The ``rank <= n`` filter over a row-number window lets Spark keep only the top
    rows per listener in each task before the shuffle.
    """
    counts = _canonical(spark, data_dir).groupBy("user_id", "artist_id").agg(F.count(F.lit(1)).alias("plays"))
    w = Window.partitionBy("user_id").orderBy(F.col("plays").desc(), F.col("artist_id").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select(
        "user_id", F.col("rank").cast("int"), "artist_id", F.col("plays").cast("bigint"))


def artist_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, distinct listeners, first and last play per canonical artist."""
    return _canonical(spark, data_dir).groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"),
        F.min("update_time").alias("first_play"), F.max("update_time").alias("last_play"))


def weekly_artist_chart(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most played artists of each week, with last week's rank and the number of weeks in the chart.

    Weeks begin on Monday, UTC. Ties go to the smaller artist id.
    """
    week = F.trunc(utc_date("update_time"), "week").alias("week")
    plays = _canonical(spark, data_dir).where("update_time is not null").groupBy(week, "artist_id").agg(F.count(F.lit(1)).alias("plays"))
    best = Window.partitionBy("week").orderBy(F.col("plays").desc(), "artist_id")
    chart = plays.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    weeks = Window.partitionBy("artist_id").orderBy("week")
    follows = F.lag("week").over(weeks) == F.date_sub("week", 7)
    chart = chart.withColumns({"last_rank": F.when(follows, F.lag("rank").over(weeks)), "weeks": F.row_number().over(weeks)})
    names = text.artist_names(artists(spark, data_dir)).withColumnRenamed("item", "artist_id")
    return chart.join(names, "artist_id", "left").select("week", "rank", "artist_id", "name", "plays", "last_rank", "weeks")


# Longest pause between two plays, in minutes, for the later one to follow the earlier.
PAUSE = 30


def next_track_suggestions(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """For each track, the ``n`` others that most listeners played right after it.

    Only catalogue tracks count. A play follows the listener's play before it if it begins within
    ``PAUSE`` minutes. Ties go to the track that follows more often, then to the smaller id.
    """
    tracks = read_table(spark, data_dir, "tracks").select("id", "music_name")
    plays = distinct_events(events(spark, data_dir).where("update_time is not null and music_id is not null"))
    plays = plays.join(tracks.select(F.col("id").alias("music_id")), "music_id", "left_semi").select(
        "user_id", "event_id", "music_id", "update_time").checkpoint(eager=True)
    d, chunk = row_chunks(plays, ["user_id"], "update_time")
    d = previous_values(d, ["user_id"], ["update_time", "event_id"], chunk, ["music_id", "update_time"])
    soon = F.unix_micros("update_time") - F.unix_micros("prev_update_time") <= PAUSE * 60_000_000
    pairs = d.where(F.col("prev_exists") & soon & (F.col("music_id") != F.col("prev_music_id")))
    per_listener = pairs.groupBy(F.col("prev_music_id").alias("track_id"), F.col("music_id").alias("next_id"), "user_id").agg(
        F.count(F.lit(1)).alias("_n"))
    counts = per_listener.groupBy("track_id", "next_id").agg(F.count(F.lit(1)).alias("listeners"), F.sum("_n").alias("times"))
    best = Window.partitionBy("track_id").orderBy(F.col("listeners").desc(), F.col("times").desc(), "next_id")
    top = counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    return top.join(tracks.withColumnRenamed("id", "next_id"), "next_id").select(
        "track_id", "rank", "next_id", "music_name", "listeners", "times")


def daily_active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listeners and plays per UTC day of play."""
    d = distinct_events(events(spark, data_dir).where(F.col("update_time").isNotNull()))
    return d.groupBy(utc_date("update_time").alias("day")).agg(
        F.count_distinct("user_id").alias("listeners"), F.count(F.lit(1)).alias("plays"))


# Registers of a sketch as a power of two; at 14, the relative error is below 1% in groups of any size.
SKETCH_SIZE = 14


def approx_distinct(df: DataFrame, key: str, value: str, size: int = SKETCH_SIZE) -> DataFrame:
    """``key, n``: distinct non-null ``value`` per key, estimated by sketches merged across tasks."""
    sketch = F.hll_sketch_agg(value, size)
    return df.groupBy(key).agg(F.hll_sketch_estimate(sketch).alias("n"))


def approx_daily_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: listeners estimated by sketches, exact plays."""
    d = distinct_events(events(spark, data_dir).where(F.col("update_time").isNotNull()))
    sketch = F.hll_sketch_agg("user_id", SKETCH_SIZE)
    return d.groupBy(utc_date("update_time").alias("day")).agg(
        F.hll_sketch_estimate(sketch).alias("listeners"), F.count(F.lit(1)).alias("plays"))


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per canonical artist: listeners estimated by sketches.

    Copies of an event carry the same listener, so no event de-duplication is needed.
    """
    d = events(spark, data_dir).where(F.col("artist_id").isNotNull()).select("user_id", "artist_id")
    d = resolve_aliases(d, aliases(spark, data_dir), col="artist_id")
    return approx_distinct(d, "artist_id", "user_id").withColumnRenamed("n", "listeners")


def approx_heavy_artists(spark: SparkSession, data_dir: str, share: float = 0.005,
                         slack: float = 0.1) -> DataFrame:
    """Artists with at least ``share`` of all plays.

    Play counts per artist are combined map-side, so the shuffle carries at most one
    row per artist per task; the counts are then exact, which meets any tolerance.
    Artists down to ``share * (1 - slack)`` are reported too.
    """
    counts = _canonical(spark, data_dir).groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("plays")).checkpoint(eager=True)
    total = counts.agg(F.sum("plays")).first()[0] or 0
    return counts.where(F.col("plays") >= F.lit(total * share * (1 - slack))).select(
        "artist_id", F.col("plays").cast("bigint"))


def ranked_slice(df: DataFrame, keys: list[str], order: str, start: int, stop: int,
                 chunk_width: int = EVENT_RANGE) -> DataFrame:
    """Rows at 0-based positions ``start`` .. ``stop`` (inclusive) of each key, by ``order``.

    Negative bounds count from the end (-1 is the last row); bounds are clipped.
    Adds ``pos``, the position in the key's full list.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    if start < 0 and stop < 0:
        # Only the last -start rows can qualify: a bounded top-k per key.
        w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
        tail = df.withColumn("_rd", F.row_number().over(w)).where(F.col("_rd") <= -start)
        d = tail.join(counts, keys).withColumn("pos", (F.col("_n") - F.col("_rd")).cast("bigint"))
    elif start >= 0 and stop >= 0:
        w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
        head = df.withColumn("_ra", F.row_number().over(w)).where(F.col("_ra") <= stop + 1)
        d = head.join(counts, keys).withColumn("pos", (F.col("_ra") - 1).cast("bigint"))
    else:
        d = positions(df, keys, [order], number_chunk(order, chunk_width)).join(counts, keys)
    lo = F.lit(start) if start >= 0 else F.col("_n") + start
    hi = F.lit(stop) if stop >= 0 else F.col("_n") + stop
    return d.where((F.col("pos") >= F.greatest(lo, F.lit(0))) & (F.col("pos") <= hi)).drop(
        "_n", "_rd", "_ra")


def ranked_play_slice(spark: SparkSession, data_dir: str, start: int = -10, stop: int = -1) -> DataFrame:
    """Each listener's plays at positions ``start`` .. ``stop`` in arrival (event id) order."""
    d = distinct_events(events(spark, data_dir)).select("user_id", "event_id", "artist_id", "update_time")
    return ranked_slice(d, ["user_id"], "event_id", start, stop).select(
        "user_id", "pos", "event_id", "artist_id", "update_time")


def play_calendar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day, month and ISO week keys, weekday and day bounds in UTC for every play."""
    d = distinct_events(events(spark, data_dir).select("event_id", "update_time"))
    return calendar_keys(d, "update_time").drop("update_time")


def track_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per catalogue track, zero for unplayed tracks, with the canonical artist."""
    plays = distinct_events(events(spark, data_dir).where(F.col("music_id").isNotNull()))
    counts = plays.groupBy(F.col("music_id").alias("id")).agg(F.count(F.lit(1)).alias("_p"))
    tracks = resolve_aliases(read_table(spark, data_dir, "tracks").select("id", "music_name", "artist_id"),
                             aliases(spark, data_dir), col="artist_id")
    return tracks.join(counts, "id", "left").select(
        "id", "music_name", "artist_id", F.coalesce("_p", F.lit(0)).cast("bigint").alias("plays"))


def listener_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listener: plays, distinct artists and tracks, first and last play, late plays.

    A play is late when some play with a smaller event id (of any listener) has a
    later time.
    """
    played, ids = events(spark, data_dir), number_chunk("event_id", EVENT_RANGE // 4)
    first, last = played.agg(F.min(ids), F.max(ids)).first()
    d = distinct_events(played).repartition(min((last or 0) - (first or 0) + 1, MOST_TASKS), ids)  # a task sorts few ranges, however many plays there are
    d = prior_max(d, [], "event_id", "update_time", ids)
    late = F.col("update_time").isNotNull() & (F.col("update_time") < F.col("prior_max"))
    return d.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("artist_id").alias("artists"),
        F.count_distinct("music_id").alias("tracks"),
        F.min("update_time").alias("first_play"),
        F.max("update_time").alias("last_play"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_plays"),
    )


# Track length typed as "m:ss": one or two digit minutes, two digit seconds below 60.
LENGTH_PATTERN = r"\A([0-9]{1,2}):([0-5][0-9])\z"


def catalogue_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks with a null, aliased or unknown artist or an unparseable length, problems listed in order."""
    tracks = read_table(spark, data_dir, "tracks").select("id", "artist_id", "music_length")
    al = aliases(spark, data_dir)
    known = artists(spark, data_dir).select(F.col("item").alias("_known")).distinct()
    d = tracks.join(al.select(F.col("alias_id").alias("artist_id"), F.col("canonical_id").alias("_canon")),
                    "artist_id", "left")
    d = d.withColumn("_resolved", F.coalesce("_canon", "artist_id"))
    d = d.join(known, d["_resolved"] == known["_known"], "left")
    length_ok = F.coalesce(F.col("music_length").rlike(LENGTH_PATTERN), F.lit(False))
    problems = F.array_compact(F.array(
        F.when(F.col("artist_id").isNull(), F.lit("null_artist")),
        F.when(F.col("_canon").isNotNull(), F.lit("alias_artist")),
        F.when(F.col("artist_id").isNotNull() & F.col("_known").isNull(), F.lit("unknown_artist")),
        F.when(~length_ok, F.lit("bad_length")),
    ))
    seconds = F.when(
        length_ok,
        F.regexp_extract("music_length", LENGTH_PATTERN, 1).cast("int") * 60
        + F.regexp_extract("music_length", LENGTH_PATTERN, 2).cast("int"),
    )
    return d.select("id", problems.alias("problems"), seconds.alias("length_seconds")).where(
        F.size("problems") > 0)


def catalogue_search(spark: SparkSession, data_dir: str,
                     criteria: Mapping[str, Any] | None = None) -> DataFrame:
    """Catalogue tracks matching every given, non-null, non-empty criterion by equality."""
    if criteria is None:
        criteria = {"music_name": "Echo", "artist_id": None, "artist_name": ""}
    return filter_by_example(read_table(spark, data_dir, "tracks"), criteria)


def track_text_search(spark: SparkSession, data_dir: str, term: str = " echo ",
                      mode: str = "substring") -> DataFrame:
    """Catalogue tracks whose title starts with, ends with or contains ``term``."""
    found = search_text(read_table(spark, data_dir, "tracks"), "music_name", term, mode)
    return found.select("id", "music_name", F.lit(mode).alias("mode"))


def _stored_ids(spark: SparkSession, table: str) -> DataFrame | None:
    if not path_exists(spark, table):
        return None
    return spark.read.schema(SCHEMAS["play_events"]).parquet(table).select("event_id")


def append_new_events(spark: SparkSession, source: DataFrame, table: str, ranges: int = 4) -> int:
    """Append the plays of ``source`` not yet in the Parquet table ``table``.

    The source is processed in ``ranges`` consecutive event-id ranges; each range is
    de-duplicated by event id and anti-joined with the ids already stored, so a rerun
    or an overlapping batch appends nothing. Returns the number of rows appended.
    """
    bounds = source.agg(F.min("event_id"), F.max("event_id")).first()
    if bounds[0] is None:
        return 0
    lo, hi = int(bounds[0]), int(bounds[1])
    step = max(1, -(-(hi - lo + 1) // ranges))
    added = 0
    for r in range(ranges):
        a, b = lo + r * step, lo + (r + 1) * step
        within = (F.col("event_id") >= a) & (F.col("event_id") < b)
        part = distinct_events(source.where(within))
        stored = _stored_ids(spark, table)
        if stored is not None:
            part = part.join(stored.where(within), "event_id", "left_anti")
        part = part.checkpoint(eager=True)
        n = part.count()
        if n:
            part.write.mode("append").parquet(table)
            added += n
    return added


def record_play_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the site's plays to a managed table and return the table."""
    table = run_folder(spark, "record_play_events") + "/plays"
    append_new_events(spark, events(spark, data_dir), table)
    return spark.read.schema(SCHEMAS["play_events"]).parquet(table)
