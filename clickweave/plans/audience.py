"""Visitor counts over the stored events, sessionization and visitor history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators import audience, history, parse, sessions, visitors
from clickweave.runtime import configure, work_dir
from clickweave.sources import tables


def _events(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_event_log(spark, root)


def daily_uv(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct visitors per day."""
    configure(spark)
    return audience.daily_uv(_events(spark, root))


def daily_uv_feed(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The daily visitor series as chart records, also written as JSON lines."""
    configure(spark)
    feed = audience.daily_uv_feed(audience.daily_uv(_events(spark, root)))
    target = target or f"{work_dir(spark, 'daily_uv_feed')}/uv"
    feed.select("record").write.mode("overwrite").text(target)
    return feed


def classify_platform(spark: SparkSession, root: str) -> DataFrame:
    """Platform of each stored event with a user agent."""
    configure(spark)
    return audience.classify_platform(_events(spark, root))


def daily_platform_uv(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitors per day and platform."""
    configure(spark)
    return audience.daily_platform_uv(_events(spark, root))


def approx_daily_uv(spark: SparkSession, root: str) -> DataFrame:
    """Sketched distinct visitors per day."""
    configure(spark)
    return audience.approx_daily_uv(_events(spark, root))


def approx_province_uv(spark: SparkSession, root: str) -> DataFrame:
    """Sketched distinct visitors per province."""
    configure(spark)
    return audience.approx_province_uv(_events(spark, root))


def heavy_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Visitors holding at least 1% of a day's stored events."""
    configure(spark)
    return audience.heavy_visitors(_events(spark, root))


def sessionize(spark: SparkSession, root: str) -> DataFrame:
    """Sessions rebuilt from each visitor's event times by the idle rule."""
    configure(spark)
    ev = _events(spark, root).select("row_key", "uid", "access_time")
    return sessions.sessionize(ev).select("row_key", "uid", "access_time", "session_id")


def _history(spark: SparkSession, root: str) -> DataFrame:
    """(access_time, uid, en) of stored events, accepted log lines and accepted
    topic records.  Acceptance does not depend on location, so no range join."""
    stored = _events(spark, root).select("access_time", "uid", "en")
    logs = parse.accepted(parse.classify_lines(tables.read_access_log(spark, root)))
    topic = parse.accepted(parse.classify_lines(tables.read_topic_table(spark, root)))
    return stored.unionByName(logs.select("access_time", "uid", "en")).unionByName(
        topic.select("access_time", "uid", "en"))


def first_visits(spark: SparkSession, root: str) -> DataFrame:
    """Each visitor's first appearance over the whole history."""
    configure(spark)
    return history.first_visits(_history(spark, root))


def launch_vs_first_visit(spark: SparkSession, root: str) -> DataFrame:
    """Per day, launch events against visitors first seen that day."""
    configure(spark)
    return history.launch_vs_first_visit(_history(spark, root))


def visitor_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per week of first visits, the visitors that come back in later weeks."""
    configure(spark)
    return history.visitor_retention(_history(spark, root))


def landing_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages by which visitors enter and leave, and which turn them away."""
    configure(spark)
    return sessions.landing_pages(_events(spark, root))


def active_visitors(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Distinct visitors of each day, and of the 7 and 30 days up to it.  The
    visitor log is kept under ``path``, where later days can be recorded alone."""
    configure(spark)
    log = visitors.VisitorLog(spark, path or work_dir(spark, "visitor_log"))
    log.record(_history(spark, root))
    return log.active_visitors()


# DuckDB statements of what the visitor queries return, over the tables
# registered as views under their names.

EVENT_DAYS_CTE = """
ev AS (
    SELECT row_key, TRY_CAST(access_time AS BIGINT) AS t,
           DATE '1970-01-01' + CAST(floor(TRY_CAST(access_time AS BIGINT) / 86400000) AS INTEGER) AS day,
           uid, en, pl, b_usa, province,
           CASE WHEN b_usa IS NULL THEN NULL
                WHEN contains(lower(b_usa), 'ios') THEN 'ios'
                WHEN contains(lower(b_usa), 'android') THEN 'android'
                WHEN contains(lower(b_usa), 'windows') OR contains(lower(b_usa), 'linux') THEN 'pc'
                ELSE 'other' END AS agent_platform
    FROM event_log
)
"""

DAILY_UV_SQL = "WITH " + EVENT_DAYS_CTE + "SELECT day, count(DISTINCT uid)::BIGINT AS uv FROM ev GROUP BY day"

DAILY_UV_FEED_SQL = "WITH " + EVENT_DAYS_CTE + """
SELECT strftime(day, '%Y-%m-%d') AS day,
       '{"day":"' || strftime(day, '%Y-%m-%d') || '","uvCount":"' || CAST(count(DISTINCT uid) AS VARCHAR) || '"}'
         AS record
FROM ev GROUP BY ev.day
"""

CLASSIFY_PLATFORM_SQL = "WITH " + EVENT_DAYS_CTE + """
SELECT row_key, pl, agent_platform AS platform FROM ev WHERE b_usa IS NOT NULL
"""

DAILY_PLATFORM_UV_SQL = "WITH " + EVENT_DAYS_CTE + """
SELECT day, CASE WHEN b_usa IS NOT NULL THEN agent_platform ELSE pl END AS platform,
       count(DISTINCT uid)::BIGINT AS uv
FROM ev GROUP BY ALL
"""

HEAVY_VISITORS_SQL = "WITH " + EVENT_DAYS_CTE + """,
v AS (SELECT day, uid, count(*) AS events FROM ev GROUP BY ALL),
d AS (SELECT day, count(*) AS n FROM ev GROUP BY ALL)
SELECT v.day, v.uid, v.events::BIGINT AS events, v.events / d.n AS share
FROM v JOIN d USING (day) WHERE v.events / d.n >= 0.01
"""

SESSIONIZE_SQL = "WITH " + EVENT_DAYS_CTE + """,
f AS (
    SELECT row_key, uid, t,
           CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > 120000 THEN 1 ELSE 0 END AS nw
    FROM ev WINDOW w AS (PARTITION BY uid ORDER BY t)
),
g AS (SELECT *, sum(nw) OVER (PARTITION BY uid ORDER BY t ROWS UNBOUNDED PRECEDING) AS grp FROM f)
SELECT row_key, uid, t AS access_time, uid || '_' || CAST(min(t) OVER (PARTITION BY uid, grp) AS VARCHAR) AS session_id
FROM g
"""

LANDING_PAGES_SQL = """
WITH ev AS (
    SELECT sid, uid, en, TRY_CAST(access_time AS BIGINT) AS t, row_key,
           coalesce(regexp_extract(url, '^[^?#]*'), '') AS page
    FROM event_log
), s AS (
    SELECT sid, count(*) AS n,
           first(page ORDER BY t, row_key) FILTER (WHERE en = 'e_pv') AS entry,
           last(page ORDER BY t, row_key) FILTER (WHERE en = 'e_pv') AS leave
    FROM ev WHERE sid IS NOT NULL GROUP BY sid HAVING count(*) FILTER (WHERE en = 'e_pv') > 0
), v AS (SELECT page, count(*) AS views, count(DISTINCT uid) AS visitors FROM ev WHERE en = 'e_pv' GROUP BY page)
SELECT page, views, visitors,
       (SELECT count(*) FROM s WHERE entry = page) AS entries,
       (SELECT count(*) FROM s WHERE leave = page) AS exits,
       (SELECT count(*) FROM s WHERE entry = page AND n = 1) AS bounces
FROM v
"""
