"""Live device state: per-device tracking that drops late readings, and station and region figures.

Both jobs handle one micro-batch at a time and keep what they know in versioned tables. A version
names the micro-batch it took in, so a replayed one changes nothing.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playrank.operators import fleet as fl
from playrank.operators.ordering import number_chunk, prior_max
from playrank.sources.store import VersionedStore, folded_events

READING = "struct<event_time: timestamp, msg_id: bigint, status: int, soc: int>"
TRACKED_SCHEMA = (f"device string, reading {READING}, applied bigint, dropped bigint, faults bigint, offlines bigint, "
                  "fulls bigint, changed boolean")
COUNTERS = ["applied", "dropped", "faults", "offlines", "fulls"]
# Message ids per ordering range; bounds the rows of one device sorted together.
MESSAGE_RANGE = 1_000_000
# Micro-batches after which the ids of all applied messages are written together.
COMPACTED = 50


def _taken_in(latest: dict | None, batch_id: int) -> bool:
    return latest is not None and latest["batch_id"] is not None and batch_id <= latest["batch_id"]


def advance(events: DataFrame, kept: DataFrame) -> DataFrame:
    """Apply new status events to the kept device states, as if one by one in message-id order.

    An event counts as applied when its (event time, message id) is greater than that of every event
    applied before, which is the running maximum; others are dropped. ``changed`` marks devices with new events.
    """
    readings = events.select("device", "msg_id", F.struct("event_time", "msg_id", "status", "soc").cast(READING).alias("reading"))
    d = prior_max(readings, ["device"], "msg_id", "reading", number_chunk("msg_id", MESSAGE_RANGE))
    d = d.join(kept.select("device", F.col("reading").alias("_kept")), "device", "left")
    d = d.withColumn("_last", F.greatest("prior_max", "_kept"))
    applied = F.col("_last").isNull() | (F.col("reading") > F.col("_last"))
    status = F.col("reading.status")
    entry = applied & (F.col("_last").isNull() | (status != F.col("_last.status")))
    new = d.groupBy("device").agg(
        F.max("reading").alias("reading"), F.count_if(applied).alias("applied"), F.count_if(~applied).alias("dropped"),
        F.count_if(entry & (status == fl.FAULT)).alias("faults"), F.count_if(entry & (status == fl.OFFLINE)).alias("offlines"),
        F.count_if(entry & (status == fl.FULL)).alias("fulls"), F.lit(True).alias("changed"))
    return new.unionByName(kept.withColumn("changed", F.lit(False))).groupBy("device").agg(
        F.max("reading").alias("reading"), *[F.sum(c).alias(c) for c in COUNTERS], F.max("changed").alias("changed"))


def track_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Publish the device states after a micro-batch of messages; redelivered messages count once."""
    store = VersionedStore(spark, f"{root}/tracked")
    latest = store.latest()
    if _taken_in(latest, batch_id):
        return
    new, known = fl.decode_status(batch), folded_events(store, "msg_id")
    if known is not None:
        low, high = batch.agg(F.min("msg_id"), F.max("msg_id")).first()
        new = new.join(known.where(F.col("msg_id").between(low, high)), "msg_id", "left_anti")
    new = new.checkpoint(eager=True)
    kept = spark.createDataFrame([], TRACKED_SCHEMA) if latest is None else store.read(TRACKED_SCHEMA)
    compact = known is None or (latest["version"] + 1) % COMPACTED == 0
    ids = new.select("msg_id") if known is None or not compact else new.select("msg_id").union(known)

    def write(path: str) -> None:
        ids.repartitionByRange("msg_id").sortWithinPartitions("msg_id").write.parquet(path + "_events")
        advance(new, kept).write.parquet(path)

    store.publish_with(write, batch_id=batch_id, info={"source": "tracking", "events": "all" if compact else "new"})


def start_tracking(spark: SparkSession, messages: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Keep every device's state and counters below ``root`` current as messages arrive."""
    writer = messages.writeStream.foreachBatch(lambda df, batch_id: track_batch(spark, df, batch_id, root)).option(
        "checkpointLocation", f"{root}/_stream")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def tracked_states(spark: SparkSession, root: str, changed_only: bool = False) -> DataFrame:
    """Current state and counters per device, or only of devices with events in the last micro-batch."""
    states = VersionedStore(spark, f"{root}/tracked").read(TRACKED_SCHEMA)
    return (states.where("changed") if changed_only else states).select(
        "device", "reading.status", "reading.soc", "reading.event_time", *COUNTERS)


STATES_SCHEMA = "device string, status int, soc int, event_time timestamp, msg_id bigint"
COUNTS = ["faults", "free", "charging", "offline", "total"]
COUNTS_SCHEMA = "station_id string, " + ", ".join(f"{c} bigint" for c in COUNTS)
REGION_FIGURES = ["devices", "faulty", "offline", "stations", "general_alarms", "critical_alarms"]
REGIONS_SCHEMA = "level string, code string, " + ", ".join(f"{c} bigint" for c in REGION_FIGURES)


def moved_counts(old: DataFrame, new: DataFrame, devices: DataFrame) -> DataFrame:
    """``station_id`` and by how much its counts change when ``new`` device states take the place of ``old`` ones."""
    signed = old.select("device", "status", F.lit(-1).alias("_n")).unionByName(new.select("device", "status", F.lit(1).alias("_n")))
    placed = signed.join(devices.select(F.col("device_code").alias("device"), "station_id"), "device")
    of = {"faults": fl.FAULT, "free": fl.FREE, "charging": fl.CHARGING, "offline": fl.OFFLINE}
    return placed.groupBy("station_id").agg(
        *[F.sum(F.when(F.col("status") == code, F.col("_n")).otherwise(0)).alias(c) for c, code in of.items()], F.sum("_n").alias("total"))


def moved_regions(regions: DataFrame, old: DataFrame, new: DataFrame, stations: DataFrame) -> DataFrame:
    """``regions`` after the counts of some stations went from ``old`` to ``new``."""
    gone = fl.region_rollup(old, stations).select("level", "code", *[(-F.col(c)).alias(c) for c in REGION_FIGURES])
    return regions.unionByName(gone).unionByName(fl.region_rollup(new, stations)).groupBy("level", "code").agg(
        *[F.sum(c).alias(c) for c in REGION_FIGURES])


def rollup_batch(spark: SparkSession, batch: DataFrame, batch_id: int, devices: DataFrame, stations: DataFrame,
                 root: str, recount: bool = False) -> None:
    """Merge a micro-batch into the device states and publish station and region figures.

    Only devices with a newer state move the figures: their old share is taken off and the new one
    added. ``recount`` works the figures out from all states instead, as needed when the registries changed.
    """
    store = VersionedStore(spark, f"{root}/states")
    latest = store.latest()
    if _taken_in(latest, batch_id):
        return
    fresh = fl.latest_state(fl.decode_status(batch, once=False))
    known = spark.createDataFrame([], STATES_SCHEMA) if latest is None else store.read(STATES_SCHEMA)
    if latest is None or recount:
        current = fl.latest_state(known.unionByName(fresh)).checkpoint(eager=True)
        counts = fl.station_counts(current, devices, stations).checkpoint(eager=True)
        regions = fl.region_rollup(counts, stations)
    else:
        old = known.join(fresh.select("device"), "device", "left_semi").checkpoint(eager=True)
        new = fl.latest_state(old.unionByName(fresh)).checkpoint(eager=True)
        current = known.join(new.select("device"), "device", "left_anti").unionByName(new)
        before = spark.read.schema(COUNTS_SCHEMA).parquet(latest["path"] + "_stations")
        moved = moved_counts(old, new, devices).where(" or ".join(f"{c} <> 0" for c in COUNTS)).checkpoint(eager=True)
        counts = before.unionByName(moved.join(before.select("station_id"), "station_id", "left_semi")).groupBy("station_id").agg(
            *[F.sum(c).alias(c) for c in COUNTS]).checkpoint(eager=True)
        touched = [c.join(moved.select("station_id"), "station_id", "left_semi") for c in (before, counts)]
        regions = moved_regions(spark.read.schema(REGIONS_SCHEMA).parquet(latest["path"] + "_regions"), *touched, stations)

    def write(path: str) -> None:
        current.write.parquet(path)
        fl.station_levels(counts).join(counts.select("station_id", "free", "charging", "offline"),
                                       "station_id").write.parquet(path + "_stations")
        regions.write.parquet(path + "_regions")

    store.publish_with(write, batch_id=batch_id, info={"source": "live_rollup"})


def start_live_rollup(spark: SparkSession, messages: DataFrame, devices: DataFrame, stations: DataFrame,
                      root: str, available_now: bool = True) -> StreamingQuery:
    """Keep station and region figures current as status messages arrive.

    Each start counts everything once, with the registries as they are then; later micro-batches only add changes.
    """
    runs = count()
    writer = messages.writeStream.foreachBatch(
        lambda df, batch_id: rollup_batch(spark, df, batch_id, devices, stations, root, recount=next(runs) == 0)).option(
        "checkpointLocation", f"{root}/_stream")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def published_regions(spark: SparkSession, root: str) -> DataFrame:
    """Region figures of the latest published micro-batch."""
    return spark.read.parquet(VersionedStore(spark, f"{root}/states").path_of() + "_regions")
