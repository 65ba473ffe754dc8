"""Report tasks: their JSON time windows and the events each one selects."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.time import utc_day, utc_text_to_millis
from clickweave.operators import sessions

TASK_PARAM_SCHEMA = "startDate: string, endDate: string"

# The typed analysis columns of a task's events.
ANALYSIS_COLUMNS = ("row_key", "access_time", "day", "uid", "sid", "en", "b_n", "os_n", "kw", "gid",
                    "country", "province", "city")

WEEK_MS = 604_800_000


def task_window(tasks: DataFrame) -> DataFrame:
    """``task_id, valid, start_ms, end_ms`` for every task.

    The parameter must be a JSON object whose ``startDate`` and ``endDate`` are
    ``yyyy-MM-dd HH:mm:ss`` texts, read as UTC; the window is half open.
    """
    # Read as the only item of an array: anything beside one object spoils it.
    items = F.from_json(F.concat(F.lit("["), "task_param", F.lit("]")), f"array<struct<{TASK_PARAM_SCHEMA}>>",
                        {"allowSingleQuotes": "false"})
    p = F.when((F.size(items) == 1) & F.col("task_param").rlike(r"\A\s*\{[\s\S]*\}\s*\z"), F.get(items, 0))
    df = tasks.select(
        "task_id",
        utc_text_to_millis(p["startDate"]).alias("_start"),
        utc_text_to_millis(p["endDate"]).alias("_end"),
    )
    valid = F.col("_start").isNotNull() & F.col("_end").isNotNull()
    return df.select(
        F.col("task_id").cast("long").alias("task_id"),
        valid.alias("valid"),
        F.when(valid, F.col("_start")).alias("start_ms"),
        F.when(valid, F.col("_end")).alias("end_ms"),
    )


@dataclass(frozen=True)
class TaskRange:
    task_id: int
    start_ms: int
    end_ms: int


def resolve_task(windows: DataFrame, task_id: int) -> TaskRange:
    """The window of one task; an unknown or unusable task is an error."""
    rows = windows.where(F.col("task_id") == F.lit(task_id)).collect()
    if not rows:
        raise ValueError(f"unknown report task {task_id}")
    row = rows[0]
    if not row["valid"]:
        raise ValueError(f"report task {task_id} has an unusable parameter")
    return TaskRange(int(row["task_id"]), int(row["start_ms"]), int(row["end_ms"]))


def valid_task_ids(windows: DataFrame) -> list[int]:
    """Ids of the usable tasks, ascending (a task table is small)."""
    return [int(r["task_id"]) for r in windows.where("valid").select("task_id").orderBy("task_id").collect()]


def task_events(events: DataFrame, task: TaskRange) -> DataFrame:
    """Events with ``start_ms <= access_time < end_ms``, as analysis columns.

    The bounds are literals, so on a day-partitioned store the ``day`` filter
    prunes partitions and the time filter is pushed into the scan.
    """
    at = F.col("access_time")
    sel = events
    if task.start_ms < task.end_ms and "day" in events.columns:
        first = utc_day(F.lit(task.start_ms))
        last = utc_day(F.lit(task.end_ms - 1))
        sel = sel.where(F.col("day").between(first, last))
    sel = sel.where((at >= F.lit(task.start_ms)) & (at < F.lit(task.end_ms)))
    return sel.withColumn("day", utc_day(at)).select(*ANALYSIS_COLUMNS)


def window_compare(events: DataFrame, windows: DataFrame) -> DataFrame:
    """Each usable task's session shares beside those of the window one week
    earlier: a row per task and share column of the session report.

    All windows are served by one pass: they are listed by the days they cover
    and joined to the events on the day.
    """
    usable = windows.where("valid").select("task_id", "start_ms", "end_ms")
    spans = usable.withColumn("earlier", F.explode(F.array(F.lit(False), F.lit(True)))).select(
        "task_id", "earlier", *[(F.col(c) - F.when(F.col("earlier"), WEEK_MS).otherwise(0)).alias(c)
                                for c in ("start_ms", "end_ms")])
    days = spans.where("start_ms < end_ms").withColumn(
        "day", F.explode(F.sequence(utc_day(F.col("start_ms")), utc_day(F.col("end_ms") - 1))))
    at = F.col("access_time")
    inside = events.select("day", "access_time", "sid", "en").join(days, "day").where(
        (at >= F.col("start_ms")) & (at < F.col("end_ms")))
    stats = sessions.aggr_stat(sessions.session_lengths(inside, "task_id", "earlier"), "task_id", "earlier")

    def side(earlier: bool, prefix: str) -> DataFrame:
        return stats.where(F.col("earlier") == F.lit(earlier)).select(
            "task_id", F.col("session_count").alias(f"{prefix}session_count"),
            F.struct(*sessions.SHARE_COLUMNS).alias(f"_{prefix}shares"))

    both = usable.join(side(False, ""), "task_id", "left").join(side(True, "earlier_"), "task_id", "left")
    rows = F.array(*[F.struct(F.lit(c).alias("bucket"), F.col("_shares")[c].alias("share"),
                              F.col("_earlier_shares")[c].alias("earlier_share")) for c in sessions.SHARE_COLUMNS])
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("session_count", "earlier_session_count")]
    return both.select("task_id", *counts, F.explode(rows).alias("_row")).select(
        "task_id", "_row.bucket", "session_count", "earlier_session_count", "_row.share", "_row.earlier_share",
        F.round(F.col("_row.share") - F.col("_row.earlier_share"), 2).alias("share_change"))
