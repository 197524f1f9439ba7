"""Registry maintenance: applying add, edit and delete records, and bulk patches by key.

Changes of one key are applied in (changed_at, change_id) order. The final row of a
key only depends on its last add or delete (a reset) and on the edits after it, so
the whole fold is a few grouped ``max_by`` aggregates that combine map-side, with no
per-key sequential loop and no sort of one key's full history in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playrank.operators.ordering import previous_values, row_chunks, running_last, running_sums

# Changes of one key that are sorted together; keys with more are cut into chunks.
CHUNK_ROWS = 1_000_000


def _present(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


def change_log(changes: DataFrame, entity: str, fields: Sequence[str]) -> DataFrame:
    """Changes of ``entity``, one per change id, with lower-cased op and payload fields as text."""
    schema = ", ".join(f"{f} string" for f in fields)
    d = changes.where(F.col("entity") == entity).dropDuplicates(["change_id"])
    return d.select(
        F.col("entity_key").alias("key"), F.lower("op").alias("op"), "changed_at", "change_id",
        F.from_json("payload", schema).alias("_p"),
    ).where(F.col("op").isin("add", "edit", "delete"))


def apply_changes(base: DataFrame, changes: DataFrame, entity: str, key: str, fields: Sequence[str],
                  casts: dict[str, str] | None = None) -> DataFrame:
    """Registry after applying ``changes`` of ``entity`` to ``base`` keyed by ``key``.

    add: the key exists with ``fields`` from the payload (missing ones null) and the
    other columns null. edit of an existing key: each field that is present, non-null
    and non-empty replaces the old value; edit of a missing key does nothing. delete
    removes the key. ``casts`` gives Spark types for payload fields that are not text.
    """
    casts = casts or {}
    fields = list(fields)
    log = change_log(changes, entity, fields)
    order = F.struct("changed_at", "change_id")
    resets = log.where(F.col("op") != "edit").groupBy("key").agg(
        F.max_by(F.struct("op", "changed_at", "change_id", "_p"), order).alias("_r"))
    edits = log.where(F.col("op") == "edit").join(
        resets.select("key", F.col("_r.changed_at").alias("_rt"), F.col("_r.change_id").alias("_rid")), "key", "left")
    after = F.col("_rt").isNull() | (F.struct("changed_at", "change_id") > F.struct("_rt", "_rid"))
    edits = edits.where(after)
    latest_field = [
        F.max_by(F.col("_p")[f], F.when(_present(F.col("_p")[f]), order)).alias("_e_" + f) for f in fields
    ]
    # max_by ignores rows whose ordering value is null, so only present values compete.
    per_key_edits = edits.groupBy("key").agg(*latest_field)

    cols = base.columns
    b = base.withColumnRenamed(key, "key").withColumn("_in_base", F.lit(True))
    d = b.join(resets, "key", "full").join(per_key_edits, "key", "left")
    reset_op = F.col("_r.op")
    exists = F.when(reset_op == "delete", False).when(reset_op == "add", True).otherwise(
        F.coalesce(F.col("_in_base"), F.lit(False)))

    def typed(c: Column, name: str) -> Column:
        return c.try_cast(casts[name]) if name in casts else c

    out = []
    for c in cols:
        if c == key:
            out.append(F.col("key").alias(key))
            continue
        if c in fields:
            start = F.when(reset_op == "add", typed(F.col("_r._p")[c], c)).otherwise(F.col(c))
            out.append(F.coalesce(typed(F.col("_e_" + c), c), start).alias(c))
        else:
            out.append(F.when(reset_op == "add", F.lit(None)).otherwise(F.col(c)).cast(base.schema[c].dataType).alias(c))
    return d.where(exists).select(*out)


def patch_rows(base: DataFrame, changes: DataFrame, entity: str, key: str, fields: Sequence[str],
               casts: dict[str, str] | None = None) -> DataFrame:
    """Apply each key's latest edit: present, non-empty fields replace old values.

    Keys not in ``base`` are ignored; ``patched`` tells which rows had an edit.
    """
    casts = casts or {}
    log = change_log(changes, entity, fields).where(F.col("op") == "edit")
    # The struct wrapper keeps an edit whose payload is null visible as a patch.
    latest = log.groupBy("key").agg(
        F.max_by(F.struct("_p"), F.struct("changed_at", "change_id")).alias("_patch"))
    d = base.withColumnRenamed(key, "key").join(latest, "key", "left")
    out = [F.col("key").alias(key)]
    for c in base.columns:
        if c == key:
            continue
        if c in fields:
            v = F.col("_patch")["_p"][c]
            v2 = v.try_cast(casts[c]) if c in casts else v
            out.append(F.coalesce(F.when(_present(v), v2), F.col(c)).cast(base.schema[c].dataType).alias(c))
        else:
            out.append(F.col(c))
    out.append(F.col("_patch").isNotNull().alias("patched"))
    return d.select(*out)


def field_history(base: DataFrame, changes: DataFrame, entity: str, key: str, field: str) -> DataFrame:
    """When each key had which value of ``field``: ``key, period, field, valid_from, valid_to``.

    ``base`` is the registry before all ``changes``, which follow the rules of :func:`apply_changes`. A row is a
    longest unbroken stretch with one non-null value. It begins at ``valid_from`` (null if the value held
    before the key's first change) and ends just before ``valid_to`` (null if it still holds). Of several changes at one
    instant only the final state counts.
    """
    log = change_log(changes, entity, [field])
    value, reset = F.col("_p")[field], F.col("op") != "edit"
    # A reset sets the value, null or not; an edit only a value that is there.
    log = log.select("key", "changed_at", "change_id", F.when(reset, F.col("op")).alias("_op"),
                     F.when(reset | _present(value), F.struct(value.alias("v"))).alias("_set"))
    known = base.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.lit(None).cast("timestamp").alias("changed_at"), F.lit(None).cast("bigint").alias("change_id"),
        F.lit("add").alias("_op"), F.struct(F.col(field).alias("v")).alias("_set"))
    order = ["changed_at", "change_id"]
    d, chunk = row_chunks(log.union(known).checkpoint(eager=True), ["key"], "changed_at", CHUNK_ROWS)
    d = running_last(d, ["key"], order, chunk, ["_op", "_set"])
    part = [] if chunk is None else ["_part"]
    held = F.struct(F.when(F.col("last__op") == "add", F.col("last__set.v")).alias("v"))
    d = d.groupBy("key", "changed_at", *part).agg(F.max_by(held, F.coalesce("change_id", F.lit(-1))).alias("_held"))
    d = d.select("key", "changed_at", *part, F.col("_held.v").alias("value"))

    d = previous_values(d, ["key"], ["changed_at"], chunk, ["value"])
    d = d.where(~F.col("prev_exists") | ~F.col("value").eqNullSafe(F.col("prev_value"))).select("key", "changed_at", *part, "value")
    # Each change ends the stretch before it; the last stretch of a key is still open.
    ended = previous_values(d, ["key"], ["changed_at"], chunk, ["value", "changed_at"]).where("prev_exists").select(
        "key", *part, F.col("prev_value").alias("value"), F.col("prev_changed_at").alias("valid_from"), F.col("changed_at").alias("valid_to"))
    last = d.groupBy("key").agg(F.max_by(F.struct(*part, "value", "changed_at"), F.struct("changed_at")).alias("_l")).select(
        "key", *[F.col("_l")[p].alias(p) for p in part], "_l.value", F.col("_l.changed_at").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"))
    stretches = ended.union(last).where("value is not null").withColumn("one", F.lit(1))
    numbered = running_sums(stretches, ["key"], ["valid_from"], chunk, ["one"])
    return numbered.select(F.col("key").alias(key), F.col("cum_one").cast("int").alias("period"), F.col("value").alias(field),
                           "valid_from", "valid_to")
