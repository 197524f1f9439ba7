"""Charging-fleet jobs over the message log and the station and device registries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playrank.operators import fleet as fl
from playrank.operators.registry import apply_changes, field_history, patch_rows
from playrank.session import run_folder
from playrank.sources.store import VersionedStore
from playrank.sources.tables import read_table


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "device_messages")


def status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.decode_status(_messages(spark, data_dir))


def _latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.latest_state(fl.decode_status(_messages(spark, data_dir), once=False))


def _registries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "devices"), read_table(spark, data_dir, "stations")


def decode_status_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed status events; undecodable messages go to a quarantine table with a reason.

    The quarantine rows and the per-reason counts are written below a run folder.
    """
    decoded = fl.status_messages(_messages(spark, data_dir)).checkpoint(eager=True)
    folder = run_folder(spark, "decode_status_messages")
    fl.quarantine(decoded).write.parquet(folder + "/quarantine")
    decoded.groupBy(F.coalesce("reason", F.lit("ok")).alias("reason")).count().write.parquet(folder + "/report")
    return decoded.where(F.col("reason").isNull()).select(
        "msg_id", "device", "status", "soc", "event_time", "received_at")


def status_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status messages per decoding outcome: "ok" or the reason a message was quarantined."""
    decoded = fl.status_messages(_messages(spark, data_dir))
    return decoded.groupBy(F.coalesce("reason", F.lit("ok")).alias("reason")).agg(
        F.count(F.lit(1)).alias("messages"))


def device_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current status, charge level and reading time per reporting device."""
    return _latest_state(spark, data_dir)


def device_status_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed status deltas per event for station counters."""
    return fl.status_deltas(status_events(spark, data_dir))


def device_monthly_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries into fault, offline and full per device and UTC month."""
    return fl.monthly_transitions(status_events(spark, data_dir))


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    devices, stations = _registries(spark, data_dir)
    return fl.station_counts(_latest_state(spark, data_dir), devices, stations)


def station_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, current device statuses counted."""
    return _counts(spark, data_dir)


def station_alarm_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, fault share and alarm level."""
    return fl.station_levels(_counts(spark, data_dir))


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device, fault, offline, station and alarm counts per province, city and district."""
    _, stations = _registries(spark, data_dir)
    return fl.region_rollup(_counts(spark, data_dir), stations)


def locate_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status events with station and region codes."""
    devices, stations = _registries(spark, data_dir)
    return fl.locate_events(status_events(spark, data_dir), devices, stations)


def region_monthly_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly fault, offline and full entries per province, city and district."""
    devices, stations = _registries(spark, data_dir)
    return fl.region_monthly_transitions(fl.monthly_transitions(status_events(spark, data_dir)), devices, stations)


def device_status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time each device spent in each status, by UTC day, for availability reports."""
    return fl.status_durations(status_events(spark, data_dir))


def station_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of station alarm-level changes in event order."""
    devices, stations = _registries(spark, data_dir)
    return fl.station_level_changes(status_events(spark, data_dir), devices, stations)


def export_device_state_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current device state as keyed JSON documents."""
    return fl.state_documents(_latest_state(spark, data_dir))


def decode_alarm_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed alarm rows; undecodable alarm messages are written to a quarantine table."""
    decoded = fl.alarm_messages(_messages(spark, data_dir)).checkpoint(eager=True)
    folder = run_folder(spark, "decode_alarm_messages")
    fl.quarantine(decoded).write.parquet(folder + "/quarantine")
    return decoded.where(F.col("reason").isNull()).select(*fl.ALARM_COLUMNS)


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    devices, _ = _registries(spark, data_dir)
    return fl.label_faults(fl.decode_alarms(_messages(spark, data_dir)), devices, fl.fault_dictionary(spark))


def label_fault_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fault label per alarm from the AC or DC dictionary of its device."""
    return _labelled(spark, data_dir).select("msg_id", "device", "domain", "code", "label")


def alarm_counts_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly alarms and affected devices per fault domain and code."""
    return fl.alarm_counts(_labelled(spark, data_dir))


def channel_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, redeliveries, undecodable payloads and devices per channel and UTC day."""
    return fl.channel_daily_stats(_messages(spark, data_dir))


# ----------------------------------------------------------------------------- registries

DEVICE_FIELDS = ["name", "station_id", "cap"]
STATION_FIELDS = ["name", "address"]


def _publish_registry(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    store = VersionedStore(spark, run_folder(spark, job))
    store.publish(df)
    return store.read()


def current_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device registry after the pile changes, published as a new table version."""
    devices = read_table(spark, data_dir, "devices").select("device_code", "name", "station_id", "equip_cate", "cap")
    changes = read_table(spark, data_dir, "registry_changes")
    out = apply_changes(devices, changes, "pile", "device_code", DEVICE_FIELDS, {"cap": "double"})
    return _publish_registry(spark, out, "current_devices")


def current_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station registry after the station changes, published as a new table version."""
    stations = read_table(spark, data_dir, "stations").select(
        "station_id", "name", "address", "province_code", "city_code", "district_code")
    changes = read_table(spark, data_dir, "registry_changes")
    out = apply_changes(stations, changes, "station", "station_id", STATION_FIELDS)
    return _publish_registry(spark, out, "current_stations")


def patch_device_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices with each key's latest edit applied where its fields are present and non-empty."""
    devices = read_table(spark, data_dir, "devices").select("device_code", "name", "station_id", "cap")
    changes = read_table(spark, data_dir, "registry_changes")
    return patch_rows(devices, changes, "pile", "device_code", DEVICE_FIELDS, {"cap": "double"})


def device_station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which station each device belonged to, and when, through all registry changes."""
    return field_history(read_table(spark, data_dir, "devices"), read_table(spark, data_dir, "registry_changes"), "pile", "device_code",
                         "station_id")


def station_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly observed device time per station and its shares in fault and offline, following devices that move."""
    return fl.station_availability(status_events(spark, data_dir), device_station_history(spark, data_dir))
