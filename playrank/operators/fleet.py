"""Charging-fleet state: decoding status and alarm messages, device state, station and region figures.

Device order is (event time, message id). Order-dependent steps (previous status,
running station counters) cut the timelines of very busy devices and stations into
chunks (see :mod:`playrank.operators.ordering`), so a device that sends a large
share of all messages is still spread over many tasks. Current state comes from a
``max_by`` aggregate, which combines map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playrank.functions.calendar import DAY_MICROS, month_key, period_key, utc_date
from playrank.operators.ordering import (
    bounded_broadcast,
    previous_values,
    row_chunks,
    running_last,
    running_sums,
)

STATUS_CHANNEL = "pile.status"
ALARM_CHANNEL = "pile.alarm"
# Status codes sent as runSta: "0001" fault, "0002" free, "0003" charging, "0004" offline, "0005" full.
STATUS_CODES = {"0001": 1, "0002": 2, "0003": 3, "0004": 4, "0005": 5}
FAULT, FREE, CHARGING, OFFLINE, FULL = 1, 2, 3, 4, 5
# Alarm level thresholds: critical when at least this share of a station's devices is faulty.
CRITICAL_SHARE = 0.5
# Rows of one device or station that are sorted together; busier ones are cut into chunks.
CHUNK_ROWS = 1_000_000
# Registry tables (stations, devices) above this many rows are joined by shuffle.
DIMENSION_BROADCAST_ROWS = 1_000_000

STATUS_JSON = "pileCode variant, runSta string, soc string, time string"
ALARM_JSON = (
    "chargingPileNum string, chargingPileInterfaceNum string, faultStatus string, warningStatus string, "
    "indexValue array<map<string,string>>, status string, sampTime string, faultWarningNum string, "
    "indexNum string, value string"
)
# The largest number of microseconds that a timestamp holds.
MAX_MICROS = (1 << 63) - 1
INTEGER_TEXT = r"\A-?[0-9]+\z"
ORDER = ["event_time", "msg_id"]


def parse_json(col: str | Column, schema: str) -> Column:
    """Parse the text of one JSON object with a declared schema; null for anything else.

    The text is read as an array's only element, so that text after the object is an error too.
    """
    text = F.col(col) if isinstance(col, str) else col
    found = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<struct<{schema}>>")
    return F.when((F.size(found) == 1) & text.rlike(r"\}\s*\z"), found[0])


def integer_field(text: Column, type_name: str) -> Column:
    """A JSON number or digit string as an integer type; anything else null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(type_name))


def time_field(text: Column, unit: int) -> Column:
    """A number of ``unit`` microseconds since the epoch as a timestamp; null if none can hold it."""
    number = integer_field(text, "bigint")
    return F.when(number.between(-(MAX_MICROS // unit), MAX_MICROS // unit), F.timestamp_micros(number * unit))


def status_messages(messages: DataFrame, once: bool = True) -> DataFrame:
    """Every ``pile.status`` message, with decoded fields and a ``reason`` (null when valid).

    Redelivered copies are dropped after decoding, when rows are narrow: only undecodable
    ones keep their payload. Where copies do no harm, ``once=False`` saves that shuffle.
    """
    # Filters on the fields aren't pushed below the explode, where they would parse each payload again.
    d = messages.where(F.col("channel") == STATUS_CHANNEL).select(
        "*", F.explode_outer(F.array(parse_json("payload", STATUS_JSON))).alias("_j"))
    device = F.when(F.schema_of_variant(F.col("_j.pileCode")) == "STRING",
                    F.try_variant_get(F.col("_j.pileCode"), "$", "string"))
    code_map = F.create_map(*[x for k, v in STATUS_CODES.items() for x in (F.lit(k), F.lit(v))])
    status = code_map[F.col("_j.runSta")]
    time = time_field(F.col("_j.time"), 1_000)
    reason = (
        F.when(F.col("_j").isNull(), "bad json")
        .when(F.coalesce(device, F.lit("")) == "", "no device")
        .when(status.isNull(), "bad status")
        .when(time.isNull(), "no time")
    )
    out = d.select(
        "msg_id", "channel", F.when(reason.isNotNull(), F.col("payload")).alias("payload"), "received_at",
        device.alias("device"),
        status.cast("int").alias("status"),
        integer_field(F.col("_j.soc"), "int").alias("soc"),
        time.alias("event_time"),
        reason.alias("reason"),
    )
    return out.dropDuplicates(["msg_id"]) if once else out


def decode_status(messages: DataFrame, once: bool = True) -> DataFrame:
    """Valid status events: ``msg_id, device, status, soc, event_time, received_at``."""
    return status_messages(messages, once).where(F.col("reason").isNull()).select(
        "msg_id", "device", "status", "soc", "event_time", "received_at")


def quarantine(decoded: DataFrame) -> DataFrame:
    """Rows that failed decoding, with their reason."""
    return decoded.where(F.col("reason").isNotNull()).select("msg_id", "channel", "payload", "received_at", "reason")


def latest_state(events: DataFrame) -> DataFrame:
    """Per device, the values of its last event by (event time, message id); copies do no harm."""
    last = F.max_by(F.struct("status", "soc", "event_time", "msg_id"), F.struct(*ORDER))
    return events.groupBy("device").agg(last.alias("_s")).select(
        "device", "_s.status", "_s.soc", "_s.event_time", "_s.msg_id")


def with_previous(events: DataFrame, values: tuple[str, ...] = ("status",)) -> DataFrame:
    """Add ``prev_exists`` and the previous ``values`` per device in (event time, message id) order.

    Only the timelines of very busy devices are cut into chunks (see :func:`playrank.operators.ordering.row_chunks`).
    """
    d, chunk = row_chunks(events.checkpoint(eager=True), ["device"], "event_time", CHUNK_ROWS)
    d = previous_values(d, ["device"], ORDER, chunk, values)
    return d if chunk is None else d.drop("_part")


def status_durations(events: DataFrame) -> DataFrame:
    """Per device, UTC day and status: milliseconds from each event to the device's next one.

    Time that crosses midnight is split between the days. A device's last event adds none.
    """
    d = with_previous(events, ("status", "event_time")).where("prev_exists")
    begin, end = F.unix_micros("prev_event_time"), F.unix_micros("event_time")
    days = F.sequence(F.floor(begin / DAY_MICROS), F.floor((end - 1) / DAY_MICROS))
    spans = d.where(end > begin).select("device", F.col("prev_status").alias("status"), begin.alias("_from"), end.alias("_to"),
                                        F.explode(days).alias("_day"))
    within = F.least("_to", (F.col("_day") + 1) * DAY_MICROS) - F.greatest("_from", F.col("_day") * DAY_MICROS)
    return spans.groupBy("device", F.date_from_unix_date(F.col("_day").cast("int")).alias("day"), "status").agg(
        (F.sum(within) / 1000).cast("bigint").alias("millis"))


def status_deltas(events: DataFrame) -> DataFrame:
    """Per event: (previous status, -1) when there is one, and (own status, +1); codes 1..4 only."""
    d = with_previous(events)
    rows = F.array(
        F.struct(F.col("prev_status").alias("status"), F.lit(-1).alias("delta"), F.col("prev_exists").alias("_on")),
        F.struct(F.col("status").alias("status"), F.lit(1).alias("delta"), F.lit(True).alias("_on")),
    )
    return (
        d.select("msg_id", "device", "event_time", F.explode(rows).alias("_r"))
        .where(F.col("_r._on") & F.col("_r.status").between(1, 4))
        .select("msg_id", "device", "event_time", F.col("_r.status").cast("int").alias("status"),
                F.col("_r.delta").cast("int").alias("delta"))
    )


def with_entries(events: DataFrame) -> DataFrame:
    """Add ``entry``: the event's status differs from the device's previous one, or it is the first."""
    d = with_previous(events)
    return d.withColumn("entry", ~F.col("prev_exists") | (F.col("status") != F.col("prev_status")))


def monthly_transitions(events: DataFrame, layout: str = "yyyy-MM") -> DataFrame:
    """Per device and UTC period (a month by default): entries into fault (1), offline (4) and full (5).

    ``layout`` is any period key layout of :func:`playrank.functions.calendar.period_key`;
    the period column keeps the name ``month``.
    """
    d = with_entries(events)
    period = month_key("event_time") if layout == "yyyy-MM" else period_key("event_time", layout)
    return d.groupBy("device", period.alias("month")).agg(
        F.count_if(F.col("entry") & (F.col("status") == FAULT)).alias("faults"),
        F.count_if(F.col("entry") & (F.col("status") == OFFLINE)).alias("offlines"),
        F.count_if(F.col("entry") & (F.col("status") == FULL)).alias("fulls"),
    )


def device_stations(devices: DataFrame, stations: DataFrame) -> DataFrame:
    """``device, station_id`` and the station's region codes, for devices of known stations."""
    st = bounded_broadcast(
        stations.select("station_id", "province_code", "city_code", "district_code"), DIMENSION_BROADCAST_ROWS)
    return devices.select(F.col("device_code").alias("device"), "station_id").join(st, "station_id")


def station_counts(state: DataFrame, devices: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station of ``stations``: devices currently in status 1..4 and the total with any status."""
    placed = state.join(
        bounded_broadcast(devices.select(F.col("device_code").alias("device"), "station_id"),
                          DIMENSION_BROADCAST_ROWS), "device")
    counts = placed.groupBy("station_id").agg(
        F.count_if(F.col("status") == FAULT).alias("faults"),
        F.count_if(F.col("status") == FREE).alias("free"),
        F.count_if(F.col("status") == CHARGING).alias("charging"),
        F.count_if(F.col("status") == OFFLINE).alias("offline"),
        F.count(F.lit(1)).alias("total"),
    )
    out = stations.select("station_id").join(counts, "station_id", "left")
    return out.select("station_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                      for c in ("faults", "free", "charging", "offline", "total")])


def alarm_level(faults: Column, total: Column, critical_share: float = CRITICAL_SHARE) -> Column:
    """Null without devices; 0 without faults; 2 at a fault share of at least ``critical_share``; else 1."""
    rate = F.try_divide(faults.cast("double"), total.cast("double"))
    return (F.when(total == 0, F.lit(None))
            .when(faults == 0, F.lit(0))
            .when(rate >= F.lit(critical_share), F.lit(2))
            .otherwise(F.lit(1))).cast("int")


def station_levels(counts: DataFrame, critical_share: float = CRITICAL_SHARE) -> DataFrame:
    """Fault share and alarm level per station."""
    rate = F.when(F.col("total") > 0, F.col("faults") / F.col("total").cast("double"))
    return counts.select("station_id", "total", "faults", rate.alias("fault_rate"),
                         alarm_level(F.col("faults"), F.col("total"), critical_share).alias("level"))


def region_levels(prefix: str = "") -> Column:
    """Array of (level, code) for a row's province, city and non-empty district codes."""
    def col(name: str) -> Column:
        return F.col(prefix + name)
    district = F.when(F.coalesce(col("district_code"), F.lit("")) != "",
                      F.struct(F.lit("district").alias("level"), col("district_code").alias("code")))
    return F.array_compact(F.array(
        F.struct(F.lit("province").alias("level"), col("province_code").alias("code")),
        F.struct(F.lit("city").alias("level"), col("city_code").alias("code")),
        district,
    ))


def region_rollup(counts: DataFrame, stations: DataFrame) -> DataFrame:
    """Device, fault, offline, station and alarm counts per province, city and district code."""
    lv = station_levels(counts).withColumnRenamed("level", "_alarm").join(
        counts.select("station_id", "offline"), "station_id")
    st = stations.select("station_id", "province_code", "city_code", "district_code")
    d = lv.join(st, "station_id").select("*", F.explode(region_levels()).alias("_r"))
    return d.groupBy(F.col("_r.level").alias("level"), F.col("_r.code").alias("code")).agg(
        F.sum("total").cast("bigint").alias("devices"),
        F.sum("faults").cast("bigint").alias("faulty"),
        F.sum("offline").cast("bigint").alias("offline"),
        F.count(F.lit(1)).alias("stations"),
        F.count_if(F.col("_alarm") == 1).alias("general_alarms"),
        F.count_if(F.col("_alarm") == 2).alias("critical_alarms"),
    )


def locate_events(events: DataFrame, devices: DataFrame, stations: DataFrame) -> DataFrame:
    """Status events with station and region codes; events of unknown or unplaced devices dropped."""
    return events.join(device_stations(devices, stations), "device").select(
        "msg_id", "device", "station_id", "province_code", "city_code", "district_code", "status", "event_time")


def region_monthly_transitions(transitions: DataFrame, devices: DataFrame, stations: DataFrame) -> DataFrame:
    """Monthly entries summed per province, city and district, with contributing devices."""
    d = transitions.join(device_stations(devices, stations), "device")
    d = d.select("*", F.explode(region_levels()).alias("_r"))
    return d.groupBy("month", F.col("_r.level").alias("level"), F.col("_r.code").alias("code")).agg(
        F.sum("faults").cast("bigint").alias("faults"),
        F.sum("offlines").cast("bigint").alias("offlines"),
        F.sum("fulls").cast("bigint").alias("fulls"),
        F.count_distinct("device").alias("devices"),
    )


def station_level_changes(events: DataFrame, devices: DataFrame, stations: DataFrame) -> DataFrame:
    """Station alarm-level changes as events are applied in (event time, message id) order.

    Each event moves its station's totals: a device's first event adds one device,
    and the fault count changes by (new is fault) - (old is fault). Running sums of
    these deltas per station give the figures after every event, and a change is
    emitted where the level differs from the previous event's level.
    """
    placed = events.join(device_stations(devices, stations).select("device", "station_id"), "device")
    d = with_previous(placed)
    d = d.select(
        "station_id", "msg_id", "event_time",
        F.when(F.col("prev_exists"), 0).otherwise(1).alias("d_total"),
        ((F.col("status") == FAULT).cast("int")
         - F.coalesce((F.col("prev_status") == FAULT).cast("int"), F.lit(0))).alias("d_faults"),
    )
    d, chunk = row_chunks(d.checkpoint(eager=True), ["station_id"], "event_time", CHUNK_ROWS)
    d = running_sums(d, ["station_id"], ORDER, chunk, ["d_total", "d_faults"])
    d = d.withColumn("level", alarm_level(F.col("cum_d_faults"), F.col("cum_d_total")))
    d = previous_values(d, ["station_id"], ORDER, chunk, ["level"])
    changed = F.col("prev_level").isNull() | (F.col("prev_level") != F.col("level"))
    return d.where(changed).select(
        "station_id", "msg_id", "event_time", F.col("prev_level").alias("old_level"),
        F.col("level").alias("new_level"), F.col("cum_d_faults").cast("bigint").alias("faults"),
        F.col("cum_d_total").cast("bigint").alias("total"))


def station_availability(events: DataFrame, history: DataFrame) -> DataFrame:
    """Per station and UTC month: seconds in which its devices were observed, and their shares in fault and offline.

    A device is observed from its first to its last event, in the status of its latest one. ``history`` tells where it was
    (``device_code, period, station_id, valid_from, valid_to``). Events and moves form one timeline per device, so that
    each piece of time is found by one sort, however often a device reports or moves.
    """
    events = events.select("device", "msg_id", "event_time", "status").checkpoint(eager=True)
    seen = events.groupBy("device").agg(F.min("event_time").alias("_first"), F.max("event_time").alias("_last"))
    moves = history.withColumnRenamed("device_code", "device").join(seen, "device").select(
        "device", "_first", "_last", F.explode(F.array(
            F.struct(F.coalesce("valid_from", "_first").alias("at"), (F.col("period") * 2).alias("seq"), F.struct("station_id").alias("place")),
            F.struct(F.col("valid_to").alias("at"), (F.col("period") * 2 + 1).alias("seq"),
                     F.struct(F.lit(None).cast("string").alias("station_id")).alias("place")),
        )).alias("_m"))
    moves = moves.where(F.col("_m.at") < F.col("_last")).select(
        "device", F.greatest("_first", "_m.at").alias("at"), F.lit(0).alias("kind"), F.col("_m.seq").cast("bigint").alias("seq"),
        F.lit(None).cast("int").alias("status"), F.col("_m.place").alias("place"))
    timeline = moves.unionByName(events.select(
        "device", F.col("event_time").alias("at"), F.lit(1).alias("kind"), F.col("msg_id").alias("seq"), "status",
        F.lit(None).cast("struct<station_id: string>").alias("place")))
    order = ["at", "kind", "seq"]
    d, chunk = row_chunks(timeline, ["device"], "at", CHUNK_ROWS)
    d = running_last(d, ["device"], order, chunk, ["status", "place"])
    d = previous_values(d, ["device"], order, chunk, ["at", "last_status", "last_place"])
    begin, end = F.unix_micros("prev_at"), F.unix_micros("at")
    d = d.where((end > begin) & F.col("prev_last_place.station_id").isNotNull() & F.col("prev_last_status").isNotNull())

    months = F.months_between(F.trunc(utc_date("at"), "MM"), F.trunc(utc_date("prev_at"), "MM")).cast("int")
    d = d.select(F.col("prev_last_place.station_id").alias("station_id"), F.col("prev_last_status").alias("status"), begin.alias("_from"),
                 end.alias("_to"), F.trunc(utc_date("prev_at"), "MM").alias("_month"), F.explode(F.sequence(F.lit(0), months)).alias("_k"))
    month = F.add_months("_month", F.col("_k"))
    within = (F.least("_to", F.unix_date(F.add_months("_month", F.col("_k") + 1)) * F.lit(DAY_MICROS))
              - F.greatest("_from", F.unix_date(month) * F.lit(DAY_MICROS)))
    d = d.select("station_id", "status", F.date_format(month, "yyyy-MM").alias("month"), within.alias("_micros")).where("_micros > 0")
    total = F.sum("_micros")

    def share(status: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("status") == status, F.col("_micros"))), F.lit(0)) / total

    return d.groupBy("station_id", "month").agg((total / 1_000_000).alias("observed_seconds"), share(FAULT).alias("fault_rate"),
                                                share(OFFLINE).alias("offline_rate"))


def iso_utc_text(ts: Column) -> Column:
    """ISO-8601 text of an instant in UTC with microseconds, e.g. 2018-01-02T03:04:05.000000Z."""
    micros = F.unix_micros(ts)
    of_day = F.pmod(micros, F.lit(DAY_MICROS))
    d = utc_date(ts)
    return F.when(ts.isNotNull(), F.format_string(
        "%04d-%02d-%02dT%02d:%02d:%02d.%06dZ", F.year(d), F.month(d), F.dayofmonth(d),
        (of_day / 3_600_000_000).cast("int"), (F.pmod(of_day, F.lit(3_600_000_000)) / 60_000_000).cast("int"),
        (F.pmod(of_day, F.lit(60_000_000)) / 1_000_000).cast("int"), F.pmod(of_day, F.lit(1_000_000))))


def state_documents(state: DataFrame) -> DataFrame:
    """``key, value`` JSON documents of device state; null fields are written as null."""
    doc = F.to_json(F.struct("device", "status", "soc", iso_utc_text(F.col("event_time")).alias("event_time"),
                             "msg_id"), {"ignoreNullFields": "false"})
    return state.select(F.col("device").alias("key"), doc.alias("value"))


# ----------------------------------------------------------------------------- alarms

def alarm_messages(messages: DataFrame) -> DataFrame:
    """Every ``pile.alarm`` message once, decoded, with ``reason`` null when valid."""
    d = messages.where(F.col("channel") == ALARM_CHANNEL).withColumn("_j", parse_json("payload", ALARM_JSON))
    reason = (F.when(F.col("_j").isNull(), "bad json")
              .when(F.coalesce(F.col("_j.chargingPileNum"), F.lit("")) == "", "no device"))

    def entry(e: Column) -> Column:
        return F.struct(integer_field(e["key"], "int").alias("key"), integer_field(e["value"], "smallint").alias("value"))

    index_value = F.transform(
        F.col("_j.indexValue"),
        lambda m: F.map_from_entries(F.filter(F.transform(F.map_entries(m), entry), lambda e: e["key"].isNotNull())),
    )
    fault = integer_field(F.col("_j.faultStatus"), "bigint").cast("string")
    return d.select(
        "msg_id", "channel", F.when(reason.isNotNull(), F.col("payload")).alias("payload"), "received_at",
        F.col("_j.chargingPileNum").alias("device"),
        integer_field(F.col("_j.chargingPileInterfaceNum"), "smallint").alias("interface_num"),
        fault.alias("fault_status"),
        integer_field(F.col("_j.warningStatus"), "smallint").alias("warning_status"),
        index_value.alias("index_value"),
        integer_field(F.col("_j.status"), "smallint").alias("status"),
        time_field(F.col("_j.sampTime"), 1_000_000).alias("samp_time"),
        integer_field(F.col("_j.faultWarningNum"), "bigint").alias("fault_warning_num"),
        integer_field(F.col("_j.indexNum"), "int").alias("index_num"),
        integer_field(F.col("_j.value"), "smallint").alias("value"),
        reason.alias("reason"),
    ).dropDuplicates(["msg_id"])


ALARM_COLUMNS = ["msg_id", "device", "interface_num", "fault_status", "warning_status", "index_value", "status",
                 "samp_time", "fault_warning_num", "index_num", "value"]


def decode_alarms(messages: DataFrame) -> DataFrame:
    return alarm_messages(messages).where(F.col("reason").isNull()).select(*ALARM_COLUMNS)


def fault_dictionary(spark, ac_codes: int = 21, dc_codes: int = 40) -> DataFrame:
    """A code dictionary ``domain, code, label`` with labels "AC-n" and "DC-n" for codes 0..max."""
    ac = spark.range(ac_codes + 1).select(F.lit("AC").alias("domain"), F.col("id").cast("int").alias("code"))
    dc = spark.range(dc_codes + 1).select(F.lit("DC").alias("domain"), F.col("id").cast("int").alias("code"))
    d = ac.unionByName(dc)
    return d.withColumn("label", F.concat_ws("-", "domain", F.col("code").cast("string")))


def label_codes(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``label`` for each row's ``domain`` and ``code`` from a dictionary (domain, code, label) of any domains."""
    entries = dictionary.select("domain", "code", "label").dropDuplicates(["domain", "code"])
    return df.join(entries, ["domain", "code"], "left")


def order_board(orders: DataFrame, devices: DataFrame, dictionary: DataFrame, domain: str = "WO") -> DataFrame:
    """Work orders (``device``, ``code``) per station and status code, with the code's label.

    Orders of unknown or unplaced devices form a group without a station.
    """
    placed = orders.join(devices.select(F.col("device_code").alias("device"), "station_id"), "device", "left")
    counts = placed.groupBy("station_id", "code").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("device").alias("devices"))
    return label_codes(counts.withColumn("domain", F.lit(domain)), dictionary).select(
        "station_id", "code", "label", "orders", "devices")


def label_faults(alarms: DataFrame, devices: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Fault label per alarm from the dictionary of the device's AC ("01") or DC ("02") type."""
    dev = bounded_broadcast(devices.select(F.col("device_code").alias("device"), "equip_cate"),
                            DIMENSION_BROADCAST_ROWS)
    d = alarms.join(dev, "device", "left")
    domain = F.when(F.col("equip_cate") == "01", "AC").when(F.col("equip_cate") == "02", "DC")
    code = F.when(F.col("fault_status").rlike(INTEGER_TEXT), F.col("fault_status").try_cast("int"))
    d = d.select("msg_id", "device", "samp_time", domain.alias("domain"), code.alias("code"))
    return label_codes(d, dictionary).select("msg_id", "device", "domain", "code", "label", "samp_time")


def alarm_counts(labelled: DataFrame) -> DataFrame:
    """Alarms and distinct devices per UTC month, domain and code; nulls form their own groups."""
    month = F.when(F.col("samp_time").isNotNull(), month_key("samp_time"))
    return labelled.groupBy(month.alias("month"), "domain", "code").agg(
        F.count(F.lit(1)).alias("alarms"), F.count_distinct("device").alias("devices"))


def channel_daily_stats(messages: DataFrame) -> DataFrame:
    """Per channel and UTC day of receipt: messages, redeliveries, undecodable payloads, devices."""
    day = utc_date("received_at").alias("day")
    raw = messages.groupBy("channel", day).agg(F.count(F.lit(1)).alias("_rows"))
    j = parse_json("payload", "pileCode string, chargingPileNum string")
    parsed = messages.select("msg_id", "channel", day, j.alias("_j"))
    dev = F.coalesce(F.nullif(F.col("_j.pileCode"), F.lit("")), F.nullif(F.col("_j.chargingPileNum"), F.lit("")))
    once = parsed.select("msg_id", "channel", "day", F.col("_j").isNull().alias("bad"), dev.alias("device")).dropDuplicates(
        ["msg_id"])
    agg = once.groupBy("channel", "day").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("bad").alias("bad_json"),
        F.count_distinct("device").alias("devices"))
    return agg.join(raw, ["channel", "day"]).select(
        "channel", "day", "messages", (F.col("_rows") - F.col("messages")).alias("redelivered"),
        "bad_json", "devices")
