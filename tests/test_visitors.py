"""The visitor log against counts over all events."""

from __future__ import annotations

import datetime as dt
import random

from clickweave.operators import visitors
from clickweave.operators.history import first_visits

DAY = 86_400_000


def test_days_recorded_one_by_one(spark, scratch):
    draw = random.Random(2)
    events = [(d * DAY + draw.randrange(DAY), f"u{int(draw.paretovariate(0.7)) % 400}") for d in (0, 1, 2, 5, 9, 40) for _ in range(200)]
    log = visitors.VisitorLog(spark, f"{scratch}/log")
    frames = [spark.createDataFrame([e for e in events if e[0] // DAY in days], "access_time long, uid string") for days in ((1, 2), (0, 9), (5,), (40,))]
    for frame in [*frames, frames[1]]:  # the last one again
        log.record(frame)
    numbers = [r["number"] for r in log.register.read().collect()]
    assert len(numbers) == len(set(numbers)) == len({uid for _, uid in events})
    whole = spark.createDataFrame(events, "access_time long, uid string")
    assert sorted(map(tuple, log.first_visits().collect())) == sorted(map(tuple, first_visits(whole).collect()))
    on = {}
    for at, uid in events:
        on.setdefault(at // DAY, set()).add(uid)
    expected = [(dt.date(1970, 1, 1) + dt.timedelta(d), *(len(set().union(*(on.get(d - i, set()) for i in range(n)))) for n in (1, 7, 30))) for d in sorted(on)]
    assert sorted(map(tuple, log.active_visitors().collect())) == expected


def test_known_visitors_keep_their_numbers(spark, scratch):
    log = visitors.VisitorLog(spark, f"{scratch}/log")
    log.record(spark.createDataFrame([(5, "a"), (6, "b")], "access_time long, uid string"))
    before = {r["uid"]: r["number"] for r in log.register.read().collect()}
    log.record(spark.createDataFrame([(4, "b"), (DAY, "c")], "access_time long, uid string"))
    after = {r["uid"]: (r["number"], r["first_access_time"]) for r in log.register.read().collect()}
    assert {uid: after[uid][0] for uid in before} == before
    assert after["b"][1] == 4
    assert log.record(spark.createDataFrame([], "access_time long, uid string")) == []
