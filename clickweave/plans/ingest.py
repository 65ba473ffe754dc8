"""Beacon log ingestion: parsing, validation, geolocation and their audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave.functions.time import utc_day
from clickweave.operators import geo, parse
from clickweave.runtime import configure, work_dir
from clickweave.sources import tables

EVENT_COLUMNS = ("access_time", "day", "ip", "en", "uid", "sid", "b_n", "os_n", "kw", "gid",
                 "country", "province", "city")


def classified_lines(spark: SparkSession, root: str, day=None) -> DataFrame:
    return parse.classify_lines(tables.read_access_log(spark, root, day))


def range_index(spark: SparkSession, root: str) -> geo.RangeIndex:
    return geo.build_range_index(geo.parse_ip_rules(tables.read_ip_rule_lines(spark, root)))


def accepted_events(classified: DataFrame, index: geo.RangeIndex) -> DataFrame:
    """Accepted lines as geolocated events, keeping any pass-through columns."""
    ok = parse.accepted(classified).withColumn("day", utc_day(F.col("access_time")))
    return geo.geolocate(ok, index)


def parse_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every log line split into address, server time and request, with its structural reason."""
    configure(spark)
    df = parse.parse_log_lines(tables.read_access_log(spark, root))
    return df.select("log_day", "value", "ip", "access_time", "request", "reject_reason")


def extract_params(spark: SparkSession, root: str) -> DataFrame:
    """Structurally valid lines with their decoded parameters and promoted fields."""
    configure(spark)
    df = parse.observed(parse.parse_log_lines(tables.read_access_log(spark, root)))
    df = parse.extract_params(df.where(F.col("reject_reason").isNull()))
    return df.select("log_day", "value", "params", *parse.PROMOTED, "reject_reason")


def reject_quarantine(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every refused line with its reason, written to a quarantine table
    partitioned by log folder and returned from it."""
    configure(spark)
    target = target or f"{work_dir(spark, 'reject_quarantine')}/quarantine"
    rejects = parse.rejected(classified_lines(spark, root)).select("log_day", "value", "reject_reason")
    rejects.write.mode("overwrite").partitionBy("log_day").parquet(target)
    return spark.read.schema(rejects.schema).parquet(target).select("log_day", "value", "reject_reason")


def geolocate_events(spark: SparkSession, root: str) -> DataFrame:
    """Accepted lines as typed events with country, province and city."""
    configure(spark)
    events = accepted_events(classified_lines(spark, root), range_index(spark, root))
    return events.select("log_day", *EVENT_COLUMNS)


def parse_ip_rules(spark: SparkSession, root: str) -> DataFrame:
    """The address-range file as typed ranges."""
    configure(spark)
    return geo.parse_ip_rules(tables.read_ip_rule_lines(spark, root))


def validate_ip_rules(spark: SparkSession, root: str) -> DataFrame:
    """Overlapping pairs and inverted ranges of the address-range file."""
    configure(spark)
    return geo.rule_conflicts(geo.parse_ip_rules(tables.read_ip_rule_lines(spark, root)))


def audit_counts(classified: DataFrame) -> DataFrame:
    """Lines read, refused and accepted per log folder, in one aggregate."""
    return classified.groupBy("log_day").agg(
        F.count(F.lit(1)).alias("input_lines"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
    ).withColumn("output_rows", F.col("input_lines") - F.col("rejected"))


def etl_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per log folder: lines read, refused, accepted, and distinct event keys.

    One pass over the parsed lines: a single aggregate counts lines and
    rejects and the distinct (access_time, uid, en) keys of accepted lines.
    Geolocation does not change counts, so the audit skips the range join.
    """
    configure(spark)
    ok = F.col("reject_reason").isNull()
    key = F.when(ok, F.struct("access_time", "uid", "en"))
    return classified_lines(spark, root).groupBy("log_day").agg(
        F.count(F.lit(1)).alias("input_lines"),
        F.count_if(~ok).alias("rejected"),
        F.count_distinct(key).alias("distinct_events"),
    ).select("log_day", "input_lines", "rejected",
             (F.col("input_lines") - F.col("rejected")).alias("output_rows"), "distinct_events")


def reject_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    """Refused lines per folder and reason, with their share of the folder.

    Lines are counted per (folder, reason) in one pass, accepted lines under
    a null reason; folder totals are a window sum over those few rows.
    """
    configure(spark)
    per_reason = classified_lines(spark, root).groupBy("log_day", "reject_reason").agg(
        F.count(F.lit(1)).alias("lines"))
    total = F.sum("lines").over(Window.partitionBy("log_day"))
    return per_reason.withColumn("share", F.col("lines") / total).where(
        F.col("reject_reason").isNotNull()).select("log_day", "reject_reason", "lines", "share")


def late_line_summary(spark: SparkSession, root: str) -> DataFrame:
    """Accepted lines per folder by how many days after the event they landed."""
    configure(spark)
    ok = parse.accepted(classified_lines(spark, root))
    late = F.datediff(F.col("log_day"), utc_day(F.col("access_time")))
    return ok.groupBy("log_day", late.alias("days_late")).agg(F.count(F.lit(1)).alias("events"))


def geo_miss_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per event day, the share of accepted events no address range matched."""
    configure(spark)
    events = accepted_events(classified_lines(spark, root), range_index(spark, root))
    return events.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("country") == geo.UNKNOWN).alias("unmatched"),
    ).withColumn("unmatched_share", F.col("unmatched") / F.col("events"))


# DuckDB statements of what the ingestion queries return, over the tables
# registered as views under their names.  They restate the parsing rules
# with DuckDB's own string and list functions.

BEACON_LINES_SQL = r"""
lines AS MATERIALIZED (
    SELECT row_number() OVER () AS rid, log_day, value,
           regexp_replace(coalesce(value, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line
    FROM access_log
),
fields AS (
    SELECT *, string_split(regexp_replace(line, '\|+$', ''), '|') AS f FROM lines
),
parts AS (
    SELECT rid, log_day, value, line, len(f) AS n,
           regexp_replace(coalesce(f[1], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS ip_text,
           regexp_replace(coalesce(f[2], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS time_text,
           regexp_replace(coalesce(f[4], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS req
    FROM fields
),
parsed AS MATERIALIZED (
    SELECT rid, log_day, value, req,
           TRY_CAST(regexp_extract(time_text, '^([0-9]+)', 1)
                    || left(regexp_extract(time_text, '\.([0-9]+)$', 1) || '000', 3) AS BIGINT) AS ms,
           CASE
             WHEN line = '' THEN 'blank'
             WHEN n <> 4 THEN 'field_count'
             WHEN NOT regexp_full_match(time_text, '[0-9]+(\.[0-9]+)?')
                  OR TRY_CAST(regexp_extract(time_text, '^([0-9]+)', 1)
                              || left(regexp_extract(time_text, '\.([0-9]+)$', 1) || '000', 3) AS BIGINT) IS NULL
               THEN 'bad_time'
             WHEN NOT regexp_full_match(ip_text, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
                  OR len(list_filter(string_split(ip_text, '.'), lambda o: CAST(o AS INTEGER) > 255)) > 0
               THEN 'bad_ip'
           END AS parse_reason,
           ip_text
    FROM parts
),
kvs AS (
    SELECT rid, list_filter(
             list_transform(string_split(regexp_extract(req, '^[^?]*\?([^?]+)\?*$', 1), '&'),
                            lambda it: string_split(regexp_replace(it, '=+$', ''), '=')),
             lambda kv: len(kv) = 2) AS items
    FROM parsed WHERE parse_reason IS NULL
),
items AS (
    SELECT rid, unnest(items) AS kv, generate_subscripts(items, 1) AS pos FROM kvs
),
decoded AS (
    SELECT rid, pos,
           regexp_matches(regexp_replace(kv[1], '%[0-9A-Fa-f]{2}', '', 'g'), '%')
             OR regexp_matches(regexp_replace(kv[2], '%[0-9A-Fa-f]{2}', '', 'g'), '%') AS bad,
           TRY(url_decode(replace(kv[1], '+', ' '))) AS k,
           TRY(url_decode(replace(kv[2], '+', ' '))) AS v
    FROM items
),
params AS (
    SELECT rid, bool_or(bad) AS bad,
           arg_max(v, pos) FILTER (WHERE k = 'en') AS en,
           arg_max(v, pos) FILTER (WHERE k = 'uid') AS uid_p,
           arg_max(v, pos) FILTER (WHERE k = 'uuid') AS uuid_p,
           arg_max(v, pos) FILTER (WHERE k = 'sid') AS sid,
           arg_max(v, pos) FILTER (WHERE k = 'b_n') AS b_n,
           arg_max(v, pos) FILTER (WHERE k = 'os_n') AS os_n,
           arg_max(v, pos) FILTER (WHERE k = 'kw') AS kw_p,
           arg_max(v, pos) FILTER (WHERE k = 'gid') AS gid_p,
           count(*) FILTER (WHERE k = 'kw') AS kw_n
    FROM decoded GROUP BY rid
),
beacon AS (
    SELECT p.rid, p.log_day, p.value,
           coalesce(p.parse_reason,
                    CASE WHEN coalesce(q.bad, false) THEN 'bad_escape'
                         WHEN q.en IS NULL THEN 'no_en'
                         WHEN coalesce(q.uid_p, q.uuid_p) IS NULL THEN 'no_uid' END) AS reject_reason,
           p.ip_text AS ip, p.ms AS access_time, p.req AS request,
           q.en, coalesce(q.uid_p, q.uuid_p) AS uid, q.sid, q.b_n, q.os_n,
           CASE WHEN q.en = 'e_s' AND coalesce(q.kw_n, 0) = 0 THEN q.gid_p ELSE q.kw_p END AS kw,
           CASE WHEN q.en = 'e_s' AND coalesce(q.kw_n, 0) = 0 THEN NULL ELSE q.gid_p END AS gid
    FROM parsed p LEFT JOIN params q USING (rid)
),
rules AS (
    SELECT DISTINCT CAST(string_split(value, '|')[3] AS BIGINT) AS start_ip,
           CAST(string_split(value, '|')[4] AS BIGINT) AS end_ip,
           string_split(value, '|')[6] AS country,
           string_split(value, '|')[7] AS province,
           string_split(value, '|')[8] AS city
    FROM ip_rules
),
accepted AS (
    SELECT b.*, DATE '1970-01-01' + CAST(floor(b.access_time / 86400000) AS INTEGER) AS day,
           (CAST(string_split(b.ip, '.')[1] AS BIGINT) * 16777216 + CAST(string_split(b.ip, '.')[2] AS BIGINT) * 65536
            + CAST(string_split(b.ip, '.')[3] AS BIGINT) * 256 + CAST(string_split(b.ip, '.')[4] AS BIGINT)) AS ipn
    FROM beacon b WHERE b.reject_reason IS NULL
),
located AS (
    SELECT a.*, coalesce(r.country, 'unknown') AS country, coalesce(r.province, 'unknown') AS province,
           coalesce(r.city, 'unknown') AS city
    FROM accepted a LEFT JOIN rules r ON a.ipn BETWEEN r.start_ip AND r.end_ip
)
"""

PARSE_LOG_LINES_SQL = "WITH " + BEACON_LINES_SQL + r"""
SELECT log_day, value,
       CASE WHEN reject_reason IS NULL OR reject_reason IN ('bad_escape', 'no_en', 'no_uid') THEN ip END AS ip,
       CASE WHEN reject_reason IS NULL OR reject_reason IN ('bad_escape', 'no_en', 'no_uid') THEN access_time END
         AS access_time,
       CASE WHEN reject_reason IS NULL OR reject_reason IN ('bad_escape', 'no_en', 'no_uid') THEN request END
         AS request,
       CASE WHEN reject_reason IN ('bad_escape', 'no_en', 'no_uid') THEN NULL ELSE reject_reason END AS reject_reason
FROM beacon
"""

REJECT_QUARANTINE_SQL = "WITH " + BEACON_LINES_SQL + """
SELECT log_day, value, reject_reason FROM beacon WHERE reject_reason IS NOT NULL
"""

GEOLOCATE_EVENTS_SQL = "WITH " + BEACON_LINES_SQL + """
SELECT log_day, access_time, day, ip, en, uid, sid, b_n, os_n, kw, gid, country, province, city FROM located
"""

ETL_AUDIT_SQL = "WITH " + BEACON_LINES_SQL + """
SELECT log_day, count(*)::BIGINT AS input_lines,
       count(*) FILTER (WHERE reject_reason IS NOT NULL)::BIGINT AS rejected,
       count(*) FILTER (WHERE reject_reason IS NULL)::BIGINT AS output_rows,
       count(DISTINCT CASE WHEN reject_reason IS NULL THEN (access_time, uid, en) END)::BIGINT AS distinct_events
FROM beacon GROUP BY log_day
"""

REJECT_REASON_SUMMARY_SQL = "WITH " + BEACON_LINES_SQL + """
, totals AS (SELECT log_day, count(*) AS n FROM beacon GROUP BY log_day)
SELECT b.log_day, b.reject_reason, count(*)::BIGINT AS lines, count(*) / any_value(t.n) AS share
FROM beacon b JOIN totals t USING (log_day)
WHERE b.reject_reason IS NOT NULL GROUP BY b.log_day, b.reject_reason
"""

LATE_LINE_SUMMARY_SQL = "WITH " + BEACON_LINES_SQL + """
SELECT log_day, CAST(log_day - day AS INTEGER) AS days_late, count(*)::BIGINT AS events
FROM accepted GROUP BY ALL
"""

GEO_MISS_SUMMARY_SQL = "WITH " + BEACON_LINES_SQL + """
SELECT day, count(*)::BIGINT AS events, count(*) FILTER (WHERE country = 'unknown')::BIGINT AS unmatched,
       count(*) FILTER (WHERE country = 'unknown') / count(*) AS unmatched_share
FROM located GROUP BY day
"""

PARSE_IP_RULES_SQL = """
SELECT CAST(string_split(value, '|')[3] AS BIGINT) AS start_ip, CAST(string_split(value, '|')[4] AS BIGINT) AS end_ip,
       string_split(value, '|')[6] AS country, string_split(value, '|')[7] AS province,
       string_split(value, '|')[8] AS city
FROM ip_rules
"""

VALIDATE_IP_RULES_SQL = """
WITH r AS MATERIALIZED (
    SELECT row_number() OVER () AS id, CAST(string_split(value, '|')[3] AS BIGINT) AS s,
           CAST(string_split(value, '|')[4] AS BIGINT) AS e
    FROM ip_rules
)
SELECT 'overlap' AS kind,
       CASE WHEN a.s < b.s OR (a.s = b.s AND a.e <= b.e) THEN a.s ELSE b.s END AS start_ip_a,
       CASE WHEN a.s < b.s OR (a.s = b.s AND a.e <= b.e) THEN a.e ELSE b.e END AS end_ip_a,
       CASE WHEN a.s < b.s OR (a.s = b.s AND a.e <= b.e) THEN b.s ELSE a.s END AS start_ip_b,
       CASE WHEN a.s < b.s OR (a.s = b.s AND a.e <= b.e) THEN b.e ELSE a.e END AS end_ip_b
FROM r a JOIN r b ON a.id < b.id AND a.s <= b.e AND b.s <= a.e AND a.s <= a.e AND b.s <= b.e
UNION ALL
SELECT 'inverted', s, e, NULL, NULL FROM r WHERE s > e
"""
