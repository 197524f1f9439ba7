"""Parsers for the raw text exports: play counts, artists, aliases and "(id,name)" pairs.

All parsing is done with built-in column expressions, so it runs inside whole-stage
code generation and is split across tasks like any scan. Each parser takes a frame
with one string column ``line`` (see :func:`playrank.sources.tables.read_text_lines`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A token of ASCII digits only; values must also fit a signed 32-bit int.
DIGITS = r"\A[0-9]+\z"
# A plain decimal count such as "12" or "12.0".
DECIMAL = r"\A[0-9]+(\.[0-9]+)?\z"


def int32_token(tok: Column) -> Column:
    """The int value of an all-digit token that fits int32, else null."""
    return F.when(tok.rlike(DIGITS), tok.try_cast("int"))


def trim_controls(col: Column) -> Column:
    """Remove characters up to U+0020 from both ends."""
    return F.regexp_replace(col, r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")


# A whole play line: user, item and a decimal count split by single spaces, trailing spaces allowed.
PLAY_LINE = r"\A([0-9]+) ([0-9]+) ([0-9]+(?:\.[0-9]+)?) *\z"


def _play_tokens(lines: DataFrame) -> DataFrame:
    user = F.regexp_extract("line", PLAY_LINE, 1).try_cast("int")
    item = F.regexp_extract("line", PLAY_LINE, 2).try_cast("int")
    rating = F.regexp_extract("line", PLAY_LINE, 3).try_cast("double")
    d = lines.select("line", F.col("line").rlike(PLAY_LINE).alias("_m"), user.alias("_u"), item.alias("_i"),
                     rating.alias("_r"))
    valid = F.col("_m") & F.col("_u").isNotNull() & F.col("_i").isNotNull() & F.col("_r").isNotNull()
    return d.select(
        "line",
        F.when(valid, F.col("_u")).alias("user"),
        F.when(valid, F.col("_i")).alias("item"),
        F.when(valid, F.col("_r")).alias("rating"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def play_line_validity(lines: DataFrame) -> DataFrame:
    """Every input line with its parsed fields and a ``valid`` flag."""
    return _play_tokens(lines)


def parse_play_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse "user item count" lines into ``user int, item int, rating double``.

    Trailing spaces are removed, then the line must split at single spaces into
    exactly three tokens: two int32 digit strings and a decimal count. Other lines
    are dropped; with ``strict`` the first bad line fails the job and names the line.
    """
    d = _play_tokens(lines)
    if strict:
        d = d.withColumn(
            "valid",
            F.when(F.col("valid"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("malformed play line: "), F.to_json(F.struct("line"))))
            ),
        )
    return d.where("valid").select("user", "item", "rating")


def all_play_lines(lines: DataFrame) -> DataFrame:
    """Every line parsed; raises before any row is returned if one is malformed, and quotes it."""
    bad = _play_tokens(lines).where(~F.col("valid")).first()
    if bad is not None:
        raise ValueError(f"malformed play line: {bad['line']!r}")
    return parse_play_lines(lines, strict=True)


def count_dropped_play_lines(lines: DataFrame) -> int:
    """Number of lines that :func:`parse_play_lines` drops."""
    return _play_tokens(lines).where(~F.col("valid")).count()


def parse_artist_lines(lines: DataFrame) -> DataFrame:
    """Parse "id TAB name" lines into ``item int, name string``.

    The line is cut at its first tab; the id must be an int32 digit string; the
    name keeps further tabs and loses characters up to U+0020 at both ends. An
    empty name is kept; a line without a tab is dropped.
    """
    pos = F.instr("line", "\t")
    id_tok = F.substring_index("line", "\t", 1)
    item = int32_token(id_tok)
    name = trim_controls(F.expr("substring(line, instr(line, '\t') + 1)"))
    return lines.where((pos > 0) & item.isNotNull()).select(item.alias("item"), name.alias("name"))


def parse_alias_lines(lines: DataFrame) -> DataFrame:
    """Parse "alias TAB canonical" lines into one ``canonical_id`` per ``alias_id``.

    Lines must split at tabs into exactly two int32 digit strings. When an alias has
    several lines the smallest canonical id wins. Chains are kept as given (one hop);
    self-maps are kept. The aggregation combines map-side, so a repeated alias costs
    one row per task before the shuffle.
    """
    return valid_alias_lines(lines).groupBy("alias_id").agg(F.min("canonical_id").alias("canonical_id"))


def valid_alias_lines(lines: DataFrame) -> DataFrame:
    """``alias_id, canonical_id`` of every well-formed alias line."""
    toks = F.split("line", "\t", -1)
    return lines.select(
        F.when(F.size(toks) == 2, int32_token(F.get(toks, 0))).alias("alias_id"),
        F.when(F.size(toks) == 2, int32_token(F.get(toks, 1))).alias("canonical_id"),
    ).where(F.col("alias_id").isNotNull() & F.col("canonical_id").isNotNull())


def artist_names(artists: DataFrame) -> DataFrame:
    """One display name per item: the smallest by code point when an id repeats."""
    return artists.groupBy("item").agg(F.min("name").alias("name"))


def to_pair_text(artists: DataFrame) -> DataFrame:
    """Format ``item, name`` rows as "(id,name)" lines, keeping the item for reference."""
    line = F.concat(F.lit("("), F.col("item").cast("string"), F.lit(","), F.col("name"), F.lit(")"))
    return artists.select("item", line.alias("line"))


PAIR_LINE = r"(?s)\A\(([0-9]+),(.*)\)\z"


def pair_item(line: Column) -> Column:
    """The id of a "(id,name)" line: the digits after the bracket, up to the first comma."""
    return F.when(line.rlike(PAIR_LINE), F.regexp_extract(line, PAIR_LINE, 1).try_cast("int"))


def pair_name(line: Column) -> Column:
    """The name of a "(id,name)" line: everything between the first comma and the final bracket."""
    return F.when(line.rlike(PAIR_LINE), F.regexp_extract(line, PAIR_LINE, 2))


def parse_pair_text(lines: DataFrame) -> DataFrame:
    """Read "(id,name)" lines back into ``item, name``; other lines are dropped."""
    return lines.select(pair_item(F.col("line")).alias("item"), pair_name(F.col("line")).alias("name")).where(
        F.col("item").isNotNull())


def read_pair_lines(spark, folder: str) -> DataFrame:
    """Read a folder of "(id,name)" text lines, split at newlines only."""
    return spark.read.option("lineSep", "\n").text(folder).withColumnRenamed("value", "line")
