"""Beacon log line parsing and validation.

A line is ``client_ip|epoch_seconds.mmm|server:port|/log.gif?key=value&...``.
Parsing happens in two steps, each adding a ``reject_reason`` (null when the
line passes):

1. :func:`parse_log_lines` splits the line into address, server time and
   request (``blank``, ``field_count``, ``bad_time``, ``bad_ip``).
2. :func:`extract_params` decodes the query string into a parameter map and
   promotes the standard event fields (``bad_escape``, ``no_en``, ``no_uid``).

Both are narrow column projections: no shuffle, and the input columns (log
folder, topic partition and offset, ...) pass through unchanged, so the same
code serves folders, tables and streams.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.ip import ipv4_to_long
from clickweave.functions.text import split_dropping_trailing_empty, strip_control
from clickweave.functions.time import seconds_text_to_millis

# Reasons, in the order they are checked; each refused line gets the first.
REJECT_REASONS = ("blank", "field_count", "bad_time", "bad_ip", "bad_escape", "no_en", "no_uid")

# Event fields promoted from the parameter map.
PROMOTED = ("en", "uid", "sid", "b_n", "os_n", "kw", "gid")


def parse_log_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``ip``, ``access_time`` (epoch ms), ``request`` and ``reject_reason``.

    Intermediate values get their own columns so each is computed once per
    line; the optimizer keeps them as separate projections.
    """
    df = (
        lines.withColumn("_line", strip_control(F.coalesce(F.col(value_col), F.lit(""))))
        .withColumn("_fields", split_dropping_trailing_empty(F.col("_line"), "|"))
        .withColumn("_ip_text", strip_control(F.get("_fields", 0)))
        .withColumn("_time_text", strip_control(F.get("_fields", 1)))
        .withColumn("_request", strip_control(F.get("_fields", 3)))
        .withColumn("_ms", seconds_text_to_millis(F.col("_time_text")))
        .withColumn("_ipn", ipv4_to_long(F.col("_ip_text")))
    )
    reason = (
        F.when(F.col("_line") == "", "blank")
        .when(F.size("_fields") != 4, "field_count")
        .when(F.col("_ms").isNull(), "bad_time")
        .when(F.col("_ipn").isNull(), "bad_ip")
    )
    df = df.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    return (
        df.withColumn("ip", F.when(ok, F.col("_ip_text")))
        .withColumn("access_time", F.when(ok, F.col("_ms")))
        .withColumn("request", F.when(ok, F.col("_request")))
        .drop("_line", "_fields", "_ip_text", "_time_text", "_request", "_ms", "_ipn")
    )


# A request with exactly one '?' (trailing '?'s aside) followed by a non-empty
# query string; anything else carries no parameters.
QUERY_STRING = r"^[^?]*\?([^?]+)\?*$"


def _query_items(request: Column) -> Column:
    """The ``[key, value]`` pairs of the query string, undecoded, in order.

    Each '&' item must split on '=' into exactly two pieces once trailing
    empty pieces are dropped: ``a=`` and ``b=1=2`` vanish, ``c=3=`` is kept.
    """
    query = F.regexp_extract(request, QUERY_STRING, 1)
    items = F.transform(F.split(query, "&"), lambda it: split_dropping_trailing_empty(it, "="))
    return F.filter(items, lambda kv: F.size(kv) == 2)


def _decoded(item: Column) -> Column:
    """The URL-decoded item; null when a '%' is not followed by two hex digits
    (the decoder itself would read ``%+c`` as a number).  Most items have no
    escape, which is much faster to find than to decode."""
    return F.when(~item.contains("%"), F.replace(item, F.lit("+"), F.lit(" "))).when(
        ~item.rlike("%(?![0-9A-Fa-f]{2})"), F.try_url_decode(item))


def _params(items: Column) -> Column:
    """A map of the decoded items.  The last of repeated keys wins; they are
    rare, so only lines that have some look for later items of the same key."""
    def is_last(item: Column, at: Column) -> Column:
        return ~F.exists(F.slice(items, at + 2, F.size(items)), lambda later: later["k"] == item["k"])

    keys = F.transform(items, lambda item: item["k"])
    unique = F.size(F.array_distinct(keys)) == F.size(keys)
    return F.when(unique, F.map_from_entries(items)).otherwise(F.map_from_entries(F.filter(items, is_last)))


def extract_params(parsed: DataFrame) -> DataFrame:
    """Decode the query string of lines without a reject reason.

    Adds ``params`` (map, the last of repeated keys wins) and the promoted
    columns ``en uid sid b_n os_n kw gid``; ``uid`` falls back to ``uuid``, and
    a search without ``kw`` takes its keyword from ``gid``.  Sets
    ``reject_reason`` to ``bad_escape``, ``no_en`` or ``no_uid``.  Lines that
    were already refused keep their reason and get null parameters.

    Keys and values are decoded as UTF-8 with '+' as a space; a malformed '%'
    escape refuses the line.  Each stage reads the previous one's columns
    once or twice, which keeps the plan small when filters on
    ``reject_reason`` are pushed down through it.
    """
    pending = F.col("reject_reason").isNull()
    df = parsed.withColumn("_kv", F.when(pending, _query_items(F.col("request"))))
    df = df.withColumn("_dec", F.transform(
        "_kv", lambda kv: F.struct(_decoded(kv[0]).alias("k"), _decoded(kv[1]).alias("v"))))
    df = df.withColumn(
        "_bad", F.coalesce(F.exists("_dec", lambda x: x["k"].isNull() | x["v"].isNull()), F.lit(False)))
    df = df.withColumn("params", F.when(~F.col("_bad"), _params(F.col("_dec"))))
    p = F.col("params")

    def get(key: str) -> Column:
        return F.try_element_at(p, F.lit(key))

    df = df.withColumn("en", get("en")).withColumn("uid", F.coalesce(get("uid"), get("uuid")))
    moves = F.coalesce((F.col("en") == "e_s") & get("kw").isNull(), F.lit(False))
    df = (
        df.withColumn("sid", get("sid"))
        .withColumn("b_n", get("b_n"))
        .withColumn("os_n", get("os_n"))
        .withColumn("_kw_moves", moves)
        .withColumn("kw", F.when(F.col("_kw_moves"), get("gid")).otherwise(get("kw")))
        .withColumn("gid", F.when(F.col("_kw_moves"), F.lit(None).cast("string")).otherwise(get("gid")))
    )
    reason = F.coalesce(
        F.col("reject_reason"),
        F.when(F.col("_bad"), F.lit("bad_escape")),
        F.when(F.col("en").isNull(), F.lit("no_en")),
        F.when(F.col("uid").isNull(), F.lit("no_uid")),
    )
    return df.withColumn("reject_reason", reason).drop("_kv", "_dec", "_bad", "_kw_moves")


def observed(df: DataFrame, observation=None) -> DataFrame:
    """``df`` with an observation of its line and reject counts.

    An :class:`~pyspark.sql.Observation` or a name (for streaming queries).
    Besides reporting counts without another pass, the observation keeps
    filters on ``reject_reason`` above the parsing projections, where each
    value is computed once per line.
    """
    name = observation if observation is not None else f"beacon_lines_{uuid.uuid4().hex}"
    return df.observe(
        name,
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
    )


def classify_lines(lines: DataFrame, value_col: str = "value", observation=None) -> DataFrame:
    """Both parsing steps: every line with its reason and, if accepted, its
    fields, observed as in :func:`observed`."""
    return observed(extract_params(parse_log_lines(lines, value_col)), observation)


def accepted(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reject_reason").isNull())


def rejected(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reject_reason").isNotNull())


def without_texts(classified: DataFrame) -> DataFrame:
    """Classified lines to keep for several uses: without the raw request, and
    with the raw line only where it was refused.  The parsed fields hold the
    rest."""
    return classified.withColumn("value", F.when(F.col("reject_reason").isNotNull(), F.col("value"))).drop("request")
