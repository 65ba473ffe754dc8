"""Session reports and sessionization by an idle gap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.rounding import half_up_ratio
from clickweave.functions.text import not_blank

# Session-duration buckets: label, first and last whole second (inclusive).
DURATION_BUCKETS = (
    ("1s_3s", 0, 3), ("4s_6s", 4, 6), ("7s_9s", 7, 9), ("10s_30s", 10, 30), ("30s_60s", 31, 60),
    ("1m_3m", 61, 180), ("3m_10m", 181, 600), ("10m_30m", 601, 1800), ("30m", 1801, None),
)
# Page-view depth buckets: label, first and last page view (inclusive).
STEP_BUCKETS = (
    ("1_3", 1, 3), ("4_6", 4, 6), ("7_9", 7, 9), ("10_30", 10, 30), ("30_60", 31, 60), ("60", 61, None),
)

IDLE_GAP_MS = 120_000
CHUNK_MS = 3_600_000


def seconds_between(first: Column, last: Column) -> Column:
    return F.floor((last - first) / F.lit(1000)).cast("long")


def _ordered_values(cond: Column, time: Column, value: Column) -> Column:
    """Values of the rows meeting ``cond``, in time order, ties by value."""
    pairs = F.array_sort(F.collect_list(F.when(cond, F.struct(time.alias("t"), value.alias("v")))))
    return F.transform(pairs, lambda x: x["v"])


def session_summary(events: DataFrame) -> DataFrame:
    """One row per non-null ``sid``: location of the earliest event (ties:
    smallest ``row_key``), ``visit_length`` in whole seconds, ``step_length``
    (page views), searched ``keywords`` and carted ``goods_ids`` in time order.

    A single partial/final aggregate on ``sid``; the lists hold only searches
    and cart adds of the session.
    """
    ev = events.where(F.col("sid").isNotNull())
    at = F.col("access_time")
    return ev.groupBy("sid").agg(
        F.min_by(F.struct("country", "province", "city"), F.struct(at, F.col("row_key"))).alias("_loc"),
        seconds_between(F.min(at), F.max(at)).alias("visit_length"),
        F.count_if(F.col("en") == "e_pv").alias("step_length"),
        _ordered_values((F.col("en") == "e_s") & not_blank(F.col("kw")), at, F.col("kw")).alias("keywords"),
        _ordered_values((F.col("en") == "e_ad") & not_blank(F.col("gid")), at, F.col("gid")).alias("goods_ids"),
    ).select(
        "sid", "_loc.country", "_loc.province", "_loc.city",
        "visit_length", "step_length", "keywords", "goods_ids",
    )


def session_lengths(events: DataFrame, *by: str) -> DataFrame:
    """``visit_length`` and ``step_length`` of each session within each value
    of ``by``: a session that spans several values is cut at their bounds."""
    at = F.col("access_time")
    return events.where(F.col("sid").isNotNull()).groupBy(*by, "sid").agg(
        seconds_between(F.min(at), F.max(at)).alias("visit_length"),
        F.count_if(F.col("en") == "e_pv").alias("step_length"))


def landing_pages(events: DataFrame) -> DataFrame:
    """Per page (a URL without query and fragment): views, visitors, sessions
    that enter and leave the site there, and those whose only event it is.

    Each session shrinks to its first and last page view before the pages are
    counted.  A session that spans midnight stays whole.
    """
    en = F.col("en")
    paged = events.withColumn("page", F.coalesce(F.regexp_extract("url", "^[^?#]*", 0), F.lit("")))
    view = F.when(en == "e_pv", F.struct("access_time", "row_key", "page"))
    ends = paged.where(F.col("sid").isNotNull()).groupBy("sid").agg(
        F.min(view).alias("first"), F.max(view).alias("last"), F.count(F.lit(1)).alias("events")).where(F.col("first").isNotNull())
    sides = F.array(
        F.struct(F.col("first.page").alias("page"), F.lit(1).alias("entry"), F.lit(0).alias("exit"), (F.col("events") == 1).cast("int").alias("bounce")),
        F.struct(F.col("last.page").alias("page"), F.lit(0).alias("entry"), F.lit(1).alias("exit"), F.lit(0).alias("bounce")))
    turns = ends.select(F.inline(sides)).groupBy("page").agg(
        F.sum("entry").alias("entries"), F.sum("exit").alias("exits"), F.sum("bounce").alias("bounces"))
    views = paged.where(en == "e_pv").groupBy("page").agg(F.count(F.lit(1)).alias("views"), F.count_distinct("uid").alias("visitors"))
    return views.join(turns, "page", "left").select(
        "page", "views", "visitors", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("entries", "exits", "bounces")])


def _in_bucket(col: Column, lo: int, hi: int | None) -> Column:
    return (col >= lo) if hi is None else col.between(lo, hi)


def bucket_counts(sessions: DataFrame, col: str, buckets) -> DataFrame:
    """Sessions per bucket of ``col`` (one global aggregate), empty buckets as 0."""
    c = F.col(col)
    counts = sessions.agg(*[F.count_if(_in_bucket(c, lo, hi)).alias(f"b{i}")
                            for i, (_, lo, hi) in enumerate(buckets)])
    rows = F.array(*[F.struct(F.lit(label).alias("bucket"), F.col(f"b{i}").alias("sessions"))
                     for i, (label, _, _) in enumerate(buckets)])
    return counts.select(F.inline(rows))


def duration_histogram(sessions: DataFrame) -> DataFrame:
    return bucket_counts(sessions, "visit_length", DURATION_BUCKETS)


def depth_histogram(sessions: DataFrame) -> DataFrame:
    return bucket_counts(sessions, "step_length", STEP_BUCKETS)


SHARE_COLUMNS = tuple([f"time_{label}" for label, _, _ in DURATION_BUCKETS]
                      + [f"step_{label}" for label, _, _ in STEP_BUCKETS])


def aggr_stat(sessions: DataFrame, *by: str) -> DataFrame:
    """Session count and each bucket's share of it, exact half up to 2 places,
    overall or per value of ``by``."""
    v, s = F.col("visit_length"), F.col("step_length")
    aggs = [F.count(F.lit(1)).alias("session_count")]
    aggs += [F.count_if(_in_bucket(v, lo, hi)).alias(f"_t{i}") for i, (_, lo, hi) in enumerate(DURATION_BUCKETS)]
    aggs += [F.count_if(_in_bucket(s, lo, hi)).alias(f"_s{i}") for i, (_, lo, hi) in enumerate(STEP_BUCKETS)]
    counts = sessions.groupBy(*by).agg(*aggs)
    d = F.col("session_count")
    cols = [*by, d]
    cols += [half_up_ratio(F.col(f"_t{i}"), d).alias(f"time_{label}") for i, (label, _, _) in enumerate(DURATION_BUCKETS)]
    cols += [half_up_ratio(F.col(f"_s{i}"), d).alias(f"step_{label}") for i, (label, _, _) in enumerate(STEP_BUCKETS)]
    return counts.select(*cols)


def session_averages(sessions: DataFrame, *by: str) -> DataFrame:
    """Mean duration and depth, overall or per value of ``by``."""
    agg = sessions.groupBy(*by).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("visit_length").alias("_v"),
        F.sum("step_length").alias("_s"),
    )
    d = F.col("sessions")
    return agg.select(
        *by, d,
        half_up_ratio(F.coalesce(F.col("_v"), F.lit(0)), d).alias("avg_visit_length"),
        half_up_ratio(F.coalesce(F.col("_s"), F.lit(0)), d).alias("avg_step_length"),
    )


def sessionize(events: DataFrame, gap_ms: int = IDLE_GAP_MS, chunk_ms: int = CHUNK_MS,
               user: str = "uid", time: str = "access_time") -> DataFrame:
    """Add ``session_start`` and ``session_id`` by the idle-gap rule.

    Per user, events ordered by time form a session until the next event
    comes more than ``gap_ms`` after the previous one (an equal gap stays).
    ``session_id`` is the user, '_' and the session's first time.

    A single window per user would put a very active user's whole history in
    one task.  Instead the timeline is cut into ``chunk_ms`` chunks: sessions
    are found inside each (user, chunk) in parallel, a small per-chunk summary
    is stitched per user (a session continues across a chunk boundary when
    the gap there is small enough, possibly over many chunks), and the
    stitched starts are joined back on (user, chunk), the key the events are
    already partitioned by.  The result equals the single-window one.
    """
    t = F.col(time)
    # Rows without a user or a time belong to no session.
    ev = events.where(F.col(user).isNotNull() & t.isNotNull())
    ev = ev.withColumn("_chunk", F.floor(t / F.lit(chunk_ms)).cast("long"))
    w = Window.partitionBy(user, "_chunk").orderBy(time)
    ev = ev.withColumn("_prev", F.lag(t).over(w))
    ev = ev.withColumn("_new", F.col("_prev").isNull() | ((t - F.col("_prev")) > gap_ms))
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ev = ev.withColumn("_local_start", F.max(F.when(F.col("_new"), t)).over(upto))

    chunks = ev.groupBy(user, "_chunk").agg(
        F.min(t).alias("_first"),
        F.max(t).alias("_last"),
        F.max("_local_start").alias("_last_local_start"),
        F.count_if("_new").alias("_n_local"),
    )
    cw = Window.partitionBy(user).orderBy("_chunk")
    chunks = chunks.withColumn("_prev_last", F.lag("_last").over(cw))
    chunks = chunks.withColumn(
        "_connects", F.coalesce((F.col("_first") - F.col("_prev_last")) <= gap_ms, F.lit(False))
    )
    reset = (F.col("_n_local") > 1) | ~F.col("_connects")
    chunks = chunks.withColumn(
        "_last_start",
        F.last(F.when(reset, F.col("_last_local_start")), ignorenulls=True).over(
            cw.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    chunks = chunks.withColumn(
        "_first_start",
        F.when(F.col("_connects"), F.lag("_last_start").over(cw)).otherwise(F.col("_first")),
    ).select(user, "_chunk", "_first", "_first_start")

    out = ev.join(chunks, [user, "_chunk"])
    start = F.when(F.col("_local_start") == F.col("_first"), F.col("_first_start")).otherwise(F.col("_local_start"))
    out = out.withColumn("session_start", start)
    out = out.withColumn("session_id", F.concat(F.col(user), F.lit("_"), F.col("session_start").cast("string")))
    return out.drop("_chunk", "_prev", "_new", "_local_start", "_first", "_first_start")


def idle_sessions(events: DataFrame, gap_ms: int = IDLE_GAP_MS) -> DataFrame:
    """Per rebuilt session: ``visit_length`` and ``step_length``."""
    s = sessionize(events, gap_ms)
    at = F.col("access_time")
    return s.groupBy("session_id").agg(
        seconds_between(F.min(at), F.max(at)).alias("visit_length"),
        F.count_if(F.col("en") == "e_pv").alias("step_length"),
    )
