"""Report tasks: each task's JSON parameter names a half-open time window;
the reports summarise the stored events inside it."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from clickweave.operators import audience, panes, products, sessions, store, tasks
from clickweave.runtime import configure, materialize, work_dir
from clickweave.sinks import task_results
from clickweave.sources import tables


def task_windows(spark: SparkSession, root: str) -> DataFrame:
    return tasks.task_window(tables.read_tasks(spark, root))


def task_window(spark: SparkSession, root: str) -> DataFrame:
    """Each task's window in epoch milliseconds, or why it cannot be used."""
    configure(spark)
    return task_windows(spark, root)


def pick_task(spark: SparkSession, root: str, task_id: int | None) -> tasks.TaskRange:
    """The given task, or else the lowest usable one."""
    windows = task_windows(spark, root)
    if task_id is None:
        ids = tasks.valid_task_ids(windows)
        if not ids:
            raise ValueError("the task table has no usable task")
        task_id = ids[0]
    return tasks.resolve_task(windows, task_id)


def events_of(spark: SparkSession, root: str, task: tasks.TaskRange, store_path: str | None = None) -> DataFrame:
    """The task's events from ``event_log``, or from the event store at
    ``store_path``, where only the days of the task are read."""
    if store_path is None:
        return tasks.task_events(tables.read_event_log(spark, root), task)
    events = store.scan_events(spark, store_path, task.start_ms, task.end_ms)
    return events.withColumn("row_key", F.concat_ws("_", *store.STORE_KEY)).select(*tasks.ANALYSIS_COLUMNS)


def _with_task(df: DataFrame, task: tasks.TaskRange) -> DataFrame:
    return df.select(F.lit(task.task_id).cast("long").alias("task_id"), *df.columns)


def _task_job(build, tagged: bool = True, result_table: str | None = None):
    """A job for one task; ``result_table`` jobs replace the task's rows in
    that table (under ``target``, by default a fresh work folder) and return
    what the table now holds for the task."""
    def job(spark: SparkSession, root: str, task_id: int | None = None, target: str | None = None) -> DataFrame:
        configure(spark)
        task = pick_task(spark, root, task_id)
        out = build(spark, root, task)
        if result_table is None:
            return _with_task(out, task) if tagged else out
        path = f"{target or work_dir(spark, result_table)}/{result_table}"
        task_results.replace_task_result(out, path, task.task_id)
        table = task_results.read_task_results(spark, path, task_results.result_schema(out))
        return table.where(F.col("task_id") == F.lit(task.task_id))

    job.__doc__ = build.__doc__
    job.__name__ = build.__name__.lstrip("_")
    return job


def _task_events(spark, root, task):
    """The task's events as typed analysis columns."""
    return events_of(spark, root, task)


def _session_summary(spark, root, task):
    """One summary row per session of the task."""
    return sessions.session_summary(events_of(spark, root, task))


def _duration_histogram(spark, root, task):
    """Sessions per duration bucket."""
    return sessions.duration_histogram(sessions.session_summary(events_of(spark, root, task)))


def _depth_histogram(spark, root, task):
    """Sessions per page-view depth bucket."""
    return sessions.depth_histogram(sessions.session_summary(events_of(spark, root, task)))


def _session_aggr_stat(spark, root, task):
    """Session count and bucket shares."""
    return sessions.aggr_stat(sessions.session_summary(events_of(spark, root, task)))


def _session_averages(spark, root, task):
    """Mean duration and depth of the task's sessions."""
    return sessions.session_averages(sessions.session_summary(events_of(spark, root, task)))


def _resessionized_aggr_stat(spark, root, task):
    """Session report over sessions rebuilt by the two-minute idle rule."""
    return sessions.aggr_stat(sessions.idle_sessions(events_of(spark, root, task)))


def _daily_new_users(spark, root, task):
    """Launch events per day of the task."""
    return audience.daily_new_users(events_of(spark, root, task))


def _province_uv(spark, root, task):
    """Distinct visitors per province over the task."""
    return audience.province_uv(events_of(spark, root, task))


def _daily_browser_uv(spark, root, task):
    """Distinct visitors per day and browser over the task."""
    return audience.daily_browser_uv(events_of(spark, root, task))


def _goods(spark, root):
    return products.read_goods(tables.read_goods_table(spark, root))


def _category_events(spark, root, task):
    """Task events naming a catalog product, with the product's category."""
    return products.category_events(events_of(spark, root, task), _goods(spark, root))


def _category_counts(spark, root, task):
    """Views, carts, orders and payments per category."""
    return products.category_counts(products.category_events(events_of(spark, root, task), _goods(spark, root)))


def _top5_category(spark, root, task):
    """The five leading categories of the task."""
    counts = products.category_counts(products.category_events(events_of(spark, root, task), _goods(spark, root)))
    return products.top_categories(counts)


def _city_cart_counts(spark, root, task):
    """Cart adds per province, city and product."""
    return products.city_cart_counts(events_of(spark, root, task))


def _province_cart_counts(spark, root, task):
    """Cart adds per province and product with contributing cities."""
    return products.province_cart_counts(products.city_cart_counts(events_of(spark, root, task)))


def _area_top3_product(spark, root, task):
    """The three most carted products per province."""
    return products.area_top_products(
        products.province_cart_counts(products.city_cart_counts(events_of(spark, root, task))))


def _unmatched_goods_ids(spark, root, task):
    """Product references of cart, order and payment events missing from the catalog."""
    return products.unmatched_goods_ids(events_of(spark, root, task), _goods(spark, root))


task_events = _task_job(_task_events, tagged=False)
session_summary = _task_job(_session_summary)
duration_histogram = _task_job(_duration_histogram)
depth_histogram = _task_job(_depth_histogram)
session_aggr_stat = _task_job(_session_aggr_stat, result_table="session_aggr_stat")
session_averages = _task_job(_session_averages)
resessionized_aggr_stat = _task_job(_resessionized_aggr_stat)
daily_new_users = _task_job(_daily_new_users)
province_uv = _task_job(_province_uv)
daily_browser_uv = _task_job(_daily_browser_uv)
category_events = _task_job(_category_events, tagged=False)
category_counts = _task_job(_category_counts)
top5_category = _task_job(_top5_category, result_table="top5_category")
city_cart_counts = _task_job(_city_cart_counts)
province_cart_counts = _task_job(_province_cart_counts)
area_top3_product = _task_job(_area_top3_product, result_table="area_top3_product")
unmatched_goods_ids = _task_job(_unmatched_goods_ids)


def read_goods(spark: SparkSession, root: str) -> DataFrame:
    """Goods-to-category lookup inside the valid id range."""
    configure(spark)
    return _goods(spark, root)


# Tables written by one report run, with the report that fills each.
WRITTEN_TABLES = ("session_aggr_stat", "top5_category", "area_top3_product")
DELIVERED_TABLES = ("session_averages", "daily_new_users", "province_uv", "daily_browser_uv")

RUN_SCHEMA = StructType([
    StructField("task_id", LongType(), False),
    StructField("table_name", StringType(), False),
    StructField("rows_written", LongType(), False),
])


def report_frames(spark: SparkSession, root: str, task: tasks.TaskRange,
                  store_path: str | None = None) -> tuple[dict[str, DataFrame], DataFrame]:
    """Every report of one task over one persisted scan of its events."""
    ev = events_of(spark, root, task, store_path).persist(StorageLevel.MEMORY_AND_DISK)
    sess = sessions.session_summary(ev)
    cat = products.category_counts(products.category_events(ev, _goods(spark, root)))
    top3 = products.area_top_products(products.province_cart_counts(products.city_cart_counts(ev)))
    return {
        "session_aggr_stat": sessions.aggr_stat(sess),
        "top5_category": products.top_categories(cat),
        "area_top3_product": top3,
        "session_averages": sessions.session_averages(sess),
        "daily_new_users": audience.daily_new_users(ev),
        "province_uv": audience.province_uv(ev),
        "daily_browser_uv": audience.daily_browser_uv(ev),
    }, ev


def write_task_reports(spark: SparkSession, root: str, task: tasks.TaskRange, target: str,
                       store_path: str | None = None) -> list[tuple]:
    """Replace the task's rows in every result table under ``target``."""
    frames, ev = report_frames(spark, root, task, store_path)
    out = []
    try:
        for name, df in frames.items():
            task_results.replace_task_result(df, f"{target}/{name}", task.task_id)
            if name in WRITTEN_TABLES:
                out.append((task.task_id, name, task_results.rows_of_task(spark, f"{target}/{name}", task.task_id)))
    finally:
        ev.unpersist()
    return out


def run_task_reports(spark: SparkSession, root: str, task_id: int | None = None,
                     target: str | None = None, store_path: str | None = None) -> DataFrame:
    """Run every report of one task and write its result tables.

    The events come from ``event_log``, or from the event store at
    ``store_path`` that the daily ETL fills.  A task with an unusable parameter
    fails before anything is written.
    Returns ``task_id, table_name, rows_written`` for the three result tables.
    """
    configure(spark)
    task = pick_task(spark, root, task_id)
    target = target or work_dir(spark, "task_reports")
    return spark.createDataFrame(write_task_reports(spark, root, task, target, store_path), RUN_SCHEMA)


def run_all_task_reports(spark: SparkSession, root: str, target: str | None = None,
                         store_path: str | None = None) -> DataFrame:
    """Run the reports of every usable task; list unusable tasks as
    ``invalid_task`` rows with nothing written.  Events come from ``event_log``
    or from the event store at ``store_path`` and are read once for all tasks."""
    configure(spark)
    target = target or work_dir(spark, "task_reports")
    windows = task_windows(spark, root).collect()
    usable = [tasks.TaskRange(int(w["task_id"]), int(w["start_ms"]), int(w["end_ms"])) for w in windows if w["valid"]]
    cut = panes.panes_of(usable)
    events = tables.read_event_log(spark, root) if store_path is None else store.read_store(spark, store_path)
    summaries = materialize(panes.summarise(spark, events, cut))
    out = [(int(w["task_id"]), "invalid_task", 0) for w in windows if not w["valid"]]
    for name, report in panes.reports(spark, summaries, usable, cut, _goods(spark, root)).items():
        rows = task_results.replace_task_results(report, f"{target}/{name}", [t.task_id for t in usable])
        if name in WRITTEN_TABLES:
            out += [(t.task_id, name, rows.get(t.task_id, 0)) for t in usable]
    return spark.createDataFrame(sorted(out), RUN_SCHEMA)


def replace_task_result(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write each usable task's top-3 products into one table, ascending, then
    rerun the lowest task; the table keeps each task's rows exactly once."""
    configure(spark)
    target = target or f"{work_dir(spark, 'replace_task_result')}/area_top3_product"
    windows = task_windows(spark, root)
    ids = tasks.valid_task_ids(windows)
    schema = None
    for tid in ids + ids[:1]:
        task = tasks.resolve_task(windows, tid)
        df = _area_top3_product(spark, root, task)
        schema = task_results.result_schema(df)
        task_results.replace_task_result(df, target, tid)
    if schema is None:
        schema = task_results.result_schema(_area_top3_product(spark, root, tasks.TaskRange(0, 0, 0)))
    return task_results.read_task_results(spark, target, schema)


def task_report_window_compare(spark: SparkSession, root: str) -> DataFrame:
    """Every usable task's session shares beside those of one week earlier."""
    configure(spark)
    return tasks.window_compare(tables.read_event_log(spark, root), task_windows(spark, root))


# DuckDB statements of what the task reports return for the lowest usable
# task, over the tables registered as views under their names.

TASK_WINDOW_SQL = r"""
WITH p AS (
    SELECT task_id,
           CASE WHEN json_valid(task_param) AND TRY(json_type(task_param)) = 'OBJECT'
                THEN TRY(json_extract_string(task_param, '$.startDate')) END AS sd,
           CASE WHEN json_valid(task_param) AND TRY(json_type(task_param)) = 'OBJECT'
                THEN TRY(json_extract_string(task_param, '$.endDate')) END AS ed
    FROM spark_task
), m AS (
    SELECT task_id,
           CASE WHEN regexp_full_match(sd, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN epoch_us(try_strptime(sd, '%Y-%m-%d %H:%M:%S')) // 1000 END AS s,
           CASE WHEN regexp_full_match(ed, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN epoch_us(try_strptime(ed, '%Y-%m-%d %H:%M:%S')) // 1000 END AS e
    FROM p
)
SELECT CAST(task_id AS BIGINT) AS task_id, (s IS NOT NULL AND e IS NOT NULL) AS valid,
       CASE WHEN s IS NOT NULL AND e IS NOT NULL THEN s END AS start_ms,
       CASE WHEN s IS NOT NULL AND e IS NOT NULL THEN e END AS end_ms
FROM m
"""

TASK_EVENTS_CTE = "WITH tw AS (" + TASK_WINDOW_SQL + r"""),
t AS (SELECT * FROM tw WHERE valid ORDER BY task_id LIMIT 1),
ev AS (
    SELECT t.task_id, e.row_key, TRY_CAST(e.access_time AS BIGINT) AS access_time,
           DATE '1970-01-01' + CAST(floor(TRY_CAST(e.access_time AS BIGINT) / 86400000) AS INTEGER) AS day,
           e.uid, e.sid, e.en, e.b_n, e.os_n, e.kw, e.gid, e.country, e.province, e.city
    FROM event_log e, t
    WHERE TRY_CAST(e.access_time AS BIGINT) >= t.start_ms AND TRY_CAST(e.access_time AS BIGINT) < t.end_ms
),
goods_ok AS (SELECT CAST(goods_id AS BIGINT) AS goods_id, CAST(cat_id AS INTEGER) AS cat_id
             FROM goods WHERE goods_id > 0 AND goods_id < 2147483647),
sess AS (
    SELECT task_id, sid,
           first(country ORDER BY access_time, row_key) AS country,
           first(province ORDER BY access_time, row_key) AS province,
           first(city ORDER BY access_time, row_key) AS city,
           (max(access_time) - min(access_time)) // 1000 AS visit_length,
           count(*) FILTER (WHERE en = 'e_pv')::BIGINT AS step_length,
           coalesce(list(kw ORDER BY access_time, kw) FILTER (WHERE en = 'e_s' AND regexp_matches(kw, '\S')),
                    []::VARCHAR[]) AS keywords,
           coalesce(list(gid ORDER BY access_time, gid) FILTER (WHERE en = 'e_ad' AND regexp_matches(gid, '\S')),
                    []::VARCHAR[]) AS goods_ids
    FROM ev WHERE sid IS NOT NULL GROUP BY task_id, sid
),
idle AS (
    SELECT task_id, uid, access_time, en,
           CASE WHEN lag(access_time) OVER w IS NULL OR access_time - lag(access_time) OVER w > 120000
                THEN 1 ELSE 0 END AS nw
    FROM ev WINDOW w AS (PARTITION BY uid ORDER BY access_time)
),
idle_sess AS (
    SELECT task_id, uid, grp, (max(access_time) - min(access_time)) // 1000 AS visit_length,
           count(*) FILTER (WHERE en = 'e_pv')::BIGINT AS step_length
    FROM (SELECT *, sum(nw) OVER (PARTITION BY uid ORDER BY access_time ROWS UNBOUNDED PRECEDING) AS grp FROM idle)
    GROUP BY task_id, uid, grp
),
city_carts AS (
    SELECT task_id, province, city, gid, count(*)::BIGINT AS cart_count
    FROM ev WHERE en = 'e_ad' AND regexp_matches(gid, '\S') GROUP BY ALL
),
prov_carts AS (
    SELECT task_id, province, gid, sum(cart_count)::BIGINT AS cart_count,
           coalesce(array_to_string(list_sort(list_distinct(list(city) FILTER (WHERE city IS NOT NULL AND city <> '')))
                                    , ','), '') AS city_infos
    FROM city_carts GROUP BY ALL
),
cat_events AS (
    SELECT ev.task_id, ev.row_key, ev.en, g.cat_id FROM ev JOIN goods_ok g ON ev.gid = CAST(g.goods_id AS VARCHAR)
    WHERE regexp_matches(ev.gid, '\S')
),
cat_counts AS (
    SELECT task_id, cat_id, count(*) FILTER (WHERE en = 'e_pv')::BIGINT AS click_count,
           count(*) FILTER (WHERE en = 'e_ad')::BIGINT AS cart_count,
           count(*) FILTER (WHERE en = 'e_ord')::BIGINT AS order_count,
           count(*) FILTER (WHERE en = 'e_pay')::BIGINT AS pay_count
    FROM cat_events GROUP BY ALL
)
"""


def _share(n: str, d: str = "d") -> str:
    return f"CASE WHEN {d} > 0 THEN ((200 * {n} + {d}) // (2 * {d})) / 100.0 END"


_DURATION_BOUNDS = [("1s_3s", 0, 3), ("4s_6s", 4, 6), ("7s_9s", 7, 9), ("10s_30s", 10, 30), ("30s_60s", 31, 60),
                    ("1m_3m", 61, 180), ("3m_10m", 181, 600), ("10m_30m", 601, 1800), ("30m", 1801, None)]
_STEP_BOUNDS = [("1_3", 1, 3), ("4_6", 4, 6), ("7_9", 7, 9), ("10_30", 10, 30), ("30_60", 31, 60), ("60", 61, None)]


def _cond(col: str, lo: int, hi) -> str:
    return f"{col} >= {lo}" if hi is None else f"{col} BETWEEN {lo} AND {hi}"


def _aggr_stat_sql(source: str) -> str:
    counts = ", ".join(
        [f"count(*) FILTER (WHERE {_cond('visit_length', lo, hi)}) AS t_{i}" for i, (_, lo, hi) in enumerate(_DURATION_BOUNDS)]
        + [f"count(*) FILTER (WHERE {_cond('step_length', lo, hi)}) AS s_{i}" for i, (_, lo, hi) in enumerate(_STEP_BOUNDS)])
    shares = ", ".join(
        [f"{_share(f't_{i}')} AS time_{label}" for i, (label, _, _) in enumerate(_DURATION_BOUNDS)]
        + [f"{_share(f's_{i}')} AS step_{label}" for i, (label, _, _) in enumerate(_STEP_BOUNDS)])
    return TASK_EVENTS_CTE + f""",
c AS (SELECT count(*) AS d, {counts} FROM {source})
SELECT (SELECT task_id FROM t) AS task_id, d::BIGINT AS session_count, {shares} FROM c
"""


def _histogram_sql(col: str, bounds) -> str:
    rows = " UNION ALL ".join(
        f"SELECT {i} AS o, '{label}' AS bucket, count(*) FILTER (WHERE {_cond(col, lo, hi)})::BIGINT AS sessions FROM sess"
        for i, (label, lo, hi) in enumerate(bounds))
    return TASK_EVENTS_CTE + f"SELECT (SELECT task_id FROM t) AS task_id, bucket, sessions FROM ({rows})"


TASK_EVENTS_SQL = TASK_EVENTS_CTE + """
SELECT row_key, access_time, day, uid, sid, en, b_n, os_n, kw, gid, country, province, city FROM ev
"""
SESSION_SUMMARY_SQL = TASK_EVENTS_CTE + "SELECT * FROM sess"
DURATION_HISTOGRAM_SQL = _histogram_sql("visit_length", _DURATION_BOUNDS)
DEPTH_HISTOGRAM_SQL = _histogram_sql("step_length", _STEP_BOUNDS)
SESSION_AGGR_STAT_SQL = _aggr_stat_sql("sess")
RESESSIONIZED_AGGR_STAT_SQL = _aggr_stat_sql("idle_sess")
SESSION_AVERAGES_SQL = TASK_EVENTS_CTE + f"""
, c AS (SELECT count(*) AS d, coalesce(sum(visit_length), 0) AS v, coalesce(sum(step_length), 0) AS s FROM sess)
SELECT (SELECT task_id FROM t) AS task_id, d::BIGINT AS sessions, {_share('v')} AS avg_visit_length,
       {_share('s')} AS avg_step_length FROM c
"""
DAILY_NEW_USERS_SQL = TASK_EVENTS_CTE + """
SELECT task_id, day, count(*)::BIGINT AS nu FROM ev WHERE en = 'e_l' GROUP BY ALL
"""
PROVINCE_UV_SQL = TASK_EVENTS_CTE + """
SELECT task_id, province, count(DISTINCT uid)::BIGINT AS uv FROM ev GROUP BY ALL
"""
DAILY_BROWSER_UV_SQL = TASK_EVENTS_CTE + """
SELECT task_id, day, b_n, count(DISTINCT uid)::BIGINT AS uv FROM ev GROUP BY ALL
"""
READ_GOODS_SQL = """
SELECT CAST(goods_id AS BIGINT) AS goods_id, CAST(cat_id AS INTEGER) AS cat_id
FROM goods WHERE goods_id > 0 AND goods_id < 2147483647
"""
CATEGORY_EVENTS_SQL = TASK_EVENTS_CTE + "SELECT row_key, en, cat_id FROM cat_events"
CATEGORY_COUNTS_SQL = TASK_EVENTS_CTE + "SELECT * FROM cat_counts"
TOP5_CATEGORY_SQL = TASK_EVENTS_CTE + """
SELECT task_id, cat_id AS category_id, click_count, cart_count, order_count, pay_count FROM cat_counts
ORDER BY click_count DESC, cart_count DESC, order_count DESC, pay_count DESC, cat_id LIMIT 5
"""
CITY_CART_COUNTS_SQL = TASK_EVENTS_CTE + "SELECT * FROM city_carts"
PROVINCE_CART_COUNTS_SQL = TASK_EVENTS_CTE + "SELECT * FROM prov_carts"
AREA_TOP3_PRODUCT_SQL = TASK_EVENTS_CTE + """
SELECT task_id, province, gid AS product_id, cart_count, city_infos FROM (
    SELECT *, row_number() OVER (PARTITION BY province ORDER BY cart_count DESC, gid) AS r FROM prov_carts
) WHERE r <= 3
"""
UNMATCHED_GOODS_IDS_SQL = TASK_EVENTS_CTE + """
SELECT task_id, gid, count(*)::BIGINT AS events FROM ev
WHERE en IN ('e_ad', 'e_ord', 'e_pay') AND regexp_matches(gid, '\\S')
  AND gid NOT IN (SELECT CAST(goods_id AS VARCHAR) FROM goods_ok)
GROUP BY ALL
"""

def _share_sql(col: str, lo: int, hi: int | None) -> str:
    return f"floor((count(*) FILTER (WHERE {_cond(col, lo, hi)}) * 200 + count(*)) / (2 * count(*))) / 100"


_SHARES_SQL = ", ".join([f"{_share_sql('v', lo, hi)} AS time_{label}" for label, lo, hi in _DURATION_BOUNDS]
                        + [f"{_share_sql('s', lo, hi)} AS step_{label}" for label, lo, hi in _STEP_BOUNDS])

TASK_REPORT_WINDOW_COMPARE_SQL = "WITH tw AS (" + TASK_WINDOW_SQL + f"""),
r AS (SELECT task_id, e, start_ms - e * 604800000 AS lo, end_ms - e * 604800000 AS hi
      FROM tw, (VALUES (0), (1)) AS x(e) WHERE valid),
ses AS (
    SELECT task_id, e, sid, (max(t) - min(t)) // 1000 AS v, count(*) FILTER (WHERE en = 'e_pv') AS s
    FROM r JOIN (SELECT *, TRY_CAST(access_time AS BIGINT) AS t FROM event_log) ON t >= lo AND t < hi
    WHERE sid IS NOT NULL GROUP BY ALL
),
n AS (SELECT task_id, e, count(*) AS n FROM ses GROUP BY ALL),
h AS (UNPIVOT (SELECT task_id, e, {_SHARES_SQL} FROM ses GROUP BY task_id, e)
      ON COLUMNS(* EXCLUDE (task_id, e)) INTO NAME bucket VALUE share),
b AS (SELECT unnest({[f"time_{b[0]}" for b in _DURATION_BOUNDS] + [f"step_{b[0]}" for b in _STEP_BOUNDS]}) AS bucket)
SELECT tw.task_id, b.bucket, coalesce(n0.n, 0) AS session_count, coalesce(n1.n, 0) AS earlier_session_count,
       h0.share, h1.share AS earlier_share, round(h0.share - h1.share, 2) AS share_change
FROM tw CROSS JOIN b
LEFT JOIN n n0 ON n0.task_id = tw.task_id AND n0.e = 0
LEFT JOIN n n1 ON n1.task_id = tw.task_id AND n1.e = 1
LEFT JOIN h h0 ON h0.task_id = tw.task_id AND h0.e = 0 AND h0.bucket = b.bucket
LEFT JOIN h h1 ON h1.task_id = tw.task_id AND h1.e = 1 AND h1.bucket = b.bucket
WHERE tw.valid
"""
