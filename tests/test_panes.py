"""Reports of all tasks at once against the reports of each task alone."""

from __future__ import annotations

from clickweave.operators import panes
from clickweave.operators.tasks import TaskRange
from clickweave.plans import reports
from clickweave.sources import tables

DAY = 86_400_000
START = 1_760_572_800_000  # 2025-10-16


def test_panes_cut_at_every_bound():
    cut = panes.panes_of([TaskRange(1, 0, 10), TaskRange(2, 5, 20), TaskRange(3, 30, 40), TaskRange(4, 7, 7), TaskRange(5, 0, 10)])
    assert cut.bounds == [(0, 0, 5), (1, 5, 10), (2, 10, 20), (4, 30, 40)]
    assert sorted(cut.members) == [(0, 1), (0, 5), (1, 1), (1, 2), (1, 5), (2, 2), (4, 3)]


def test_every_table_equals_single_runs(spark, small_root):
    tasks = [TaskRange(7, START, START + 3 * DAY), TaskRange(8, START + DAY + 5_000_000, START + 4 * DAY),
             TaskRange(9, START + DAY, START + DAY), TaskRange(11, START - 400 * DAY, START - 399 * DAY)]
    cut = panes.panes_of(tasks)
    summaries = panes.summarise(spark, tables.read_event_log(spark, small_root), cut)
    assert summaries._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
    got = panes.reports(spark, summaries.persist(), tasks, cut, reports._goods(spark, small_root))
    names, rows = list(got), {name: df.collect() for name, df in got.items()}
    for task in tasks:
        alone, events = reports.report_frames(spark, small_root, task)
        assert list(alone) == names
        for name, df in alone.items():
            assert got[name].drop("task_id").columns == df.columns
            own = [tuple(r)[1:] for r in rows[name] if r["task_id"] == task.task_id]
            assert sorted(own, key=repr) == sorted(map(tuple, df.collect()), key=repr), (name, task)
        events.unpersist()
    summaries.unpersist()
