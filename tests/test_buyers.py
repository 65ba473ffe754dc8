"""Chances of an order against what visitors then did."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickweave.functions.time import MS_PER_DAY
from clickweave.operators import buyers
from clickweave.sources import tables
from tests.conftest import data_dir

CUTOFF = 1_761_436_800_000  # 2025-10-26
SCHEMA = "uid string, en string, access_time long"


def ranking_quality(scored: list[tuple[float, bool]]) -> float:
    """The area under the ROC curve, ties counting half."""
    above = ties = 0
    hits, misses = ([s for s, hit in scored if hit is kind] for kind in (True, False))
    for hit in hits:
        above += sum(hit > miss for miss in misses)
        ties += sum(hit == miss for miss in misses)
    return (above + ties / 2) / (len(hits) * len(misses))


def test_chances_match_the_orders_that_follow(spark):
    events = tables.read_event_log(spark, data_dir("sf0.1")).select("uid", "en", "access_time")
    before = F.col("access_time") < CUTOFF
    ordered = (F.col("en") == "e_ord") & ~before & (F.col("access_time") < CUTOFF + buyers.WEEK_MS)
    seen = events.groupBy("uid").agg(F.count_if(before).alias("rows"), F.max(ordered).alias("ordered")).where("rows > 0")
    chances = {r.uid: r.probability for r in buyers.likely_buyers(events, CUTOFF).collect()}
    truth = {r.uid: (r["rows"], r.ordered) for r in seen.collect()}
    assert chances.keys() == truth.keys() and all(0 <= p <= 1 for p in chances.values())
    buying = sum(hit for _, hit in truth.values())
    assert buying / 2 <= sum(chances.values()) <= buying * 2
    by_rows = ranking_quality(list(truth.values()))
    assert ranking_quality([(p, truth[uid][1]) for uid, p in chances.items()]) >= by_rows - 0.05
    again = buyers.likely_buyers(events.where(before).repartition(7), CUTOFF)
    assert {r.uid: r.probability for r in again.collect()} == chances


@pytest.mark.parametrize("days, orders, want", [
    (20, [], {"a": 0, "b": 0}),  # nobody has ordered yet
    (3, ["a"], {"a": 0.5, "b": 0.5}),  # too short a history to learn from
])
def test_equal_chances_without_anything_to_learn(spark, days, orders, want):
    # Made-up events, some without a visitor or a time.
    rows = [(uid, "e_pv", CUTOFF - day * MS_PER_DAY) for uid in "ab" for day in range(1, days + (uid == "a"))]
    rows += [(uid, "e_ord", CUTOFF - 1) for uid in orders] + [("late", "e_ord", CUTOFF), (None, "e_pv", 1), ("a", None, None)]
    got = buyers.likely_buyers(spark.createDataFrame(rows, SCHEMA), CUTOFF).collect()
    assert {r.uid: r.probability for r in got} == want


def test_no_events(spark):
    assert buyers.likely_buyers(spark.createDataFrame([], SCHEMA), CUTOFF).collect() == []
