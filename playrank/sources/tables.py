"""Typed readers for the tables the jobs consume.

Every table is read with a declared schema, so a file whose columns drift fails at
the scan instead of deep inside a job, and Parquet scans only fetch the columns a
query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playrank.session import ensure_checkpoint_dir

SCHEMAS: dict[str, str] = {
    "play_lines": "line string",
    "clean_play_lines": "line string",
    "artist_lines": "line string",
    "alias_lines": "line string",
    "tracks": (
        "id int, music_name string, music_length string, artist_id int, artist_name string, img_path string"
    ),
    "play_events": "event_id bigint, user_id int, artist_id int, music_id int, update_time timestamp",
    "stations": (
        "station_id string, name string, org_id string, province_code string, city_code string, "
        "district_code string, address string, lat string, lng string, open_at string, close_at string"
    ),
    "devices": (
        "device_code string, name string, station_id string, equip_cate string, cap double, "
        "made_at timestamp, life_years int"
    ),
    "device_messages": "msg_id bigint, channel string, payload string, received_at timestamp",
    "registry_changes": (
        "change_id bigint, entity string, op string, entity_key string, payload string, changed_at timestamp"
    ),
    "org_nodes": "id string, parent_id string, name string, position int",
    "subscriptions": (
        "session_id string, operator string, org_code string, channel_pattern string, subscribed_at timestamp"
    ),
    "form_records": (
        "record_id bigint, contact_name string, phone string, postcode string, mobile string, "
        "email_text string, birth_date string, ticket_range string, amount_total string, amount_a string, "
        "amount_b string, amount_c string, remark string, submitted string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Tables whose rows are parsed with text, JSON or pattern work right after the scan.
PARSE_HEAVY = {"play_lines", "clean_play_lines", "artist_lines", "alias_lines", "device_messages", "form_records", "registry_changes"}


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cores when the scan yields fewer partitions than cores.

    A small table stored as one row group is scanned by one task; a round-robin
    repartition lets the parsing that follows use every core. Large tables already
    scan in many partitions and are returned unchanged, with no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from the Parquet folder ``data_dir`` with its declared schema.

    Jobs cut long plans with ``checkpoint()``, so the session's checkpoint folder is
    made available here, where every job starts.
    """
    ensure_checkpoint_dir(spark)
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return spread(df) if name in PARSE_HEAVY else df


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzip-compressed text exports as one ``line`` per row; lines end at LF, CR or CRLF."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Scan a relational table in ``partitions`` parallel ranges of ``partition_column``.

    Filters and projections applied to the result are pushed into the generated
    ``WHERE`` clauses by Spark's JDBC source.
    """
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=properties or {},
    )


def append_jdbc_table(df: DataFrame, url: str, table: str, batch_size: int = 1000,
                      properties: dict[str, str] | None = None) -> None:
    """Append rows to a relational table in batched inserts, one connection per partition."""
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    df.write.jdbc(url, table, mode="append", properties=props)


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None,
                max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of the Parquet files that land under its path.

    A micro-batch takes up to so many files, or files of up to so many bytes but at least one.

    The path is given as a one-name pattern so that a table held as a single file and
    a table held as a folder of part files are both accepted by the file source.
    """
    ensure_checkpoint_dir(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}[.]parquet")
