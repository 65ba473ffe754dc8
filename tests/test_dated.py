"""A new edition of the address file arrives while the stream runs."""

from __future__ import annotations

import pytest

from clickweave.operators import geo
from clickweave.streaming import dated

CHANGE = 1_762_128_000_000


def rule(city):
    # A made-up range over all of 10.0.0.0/8.
    return [("|".join(["10.0.0.0", "10.255.255.255", "167772160", "184549375", "Asia", "C", "P", city, "", "", "", "", "", "", ""]),)]


def test_each_event_keeps_the_places_of_its_time(spark, scratch):
    topic, editions = f"{scratch}/topic", f"{scratch}/editions"
    schema = "partition int, offset long, value string"

    def deliver(offset, *times):
        # Made-up beacon lines.
        rows = [(0, offset + i, f"10.0.0.1|{t // 1000}.000|shop.test|/b.gif?en=e_pv&uid=u1") for i, t in enumerate(times)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(topic)

    deliver(0, CHANGE - 1000)
    with pytest.raises(FileNotFoundError):
        dated.Editions(spark, editions).place(spark.createDataFrame([(1, "10.0.0.1")], "access_time long, ip string"))
    dated.publish_edition(spark.createDataFrame(rule("Old"), "value string"), editions, 0)
    query = dated.start_dated_locations(spark, spark.readStream.schema(schema).parquet(topic), editions, scratch, trigger="0 seconds")
    try:
        query.processAllAvailable()
        dated.publish_edition(spark.createDataFrame(rule("New"), "value string"), editions, CHANGE)
        deliver(1, CHANGE + 5000, CHANGE - 5000, CHANGE)
        query.processAllAvailable()
    finally:
        query.stop()
    got = {r["offset"]: (r["edition"], r["city"]) for r in dated.dated_locations(spark, scratch).collect()}
    assert got == {0: (1, "Old"), 1: (2, "New"), 2: (1, "Old"), 3: (2, "New")}
    assert geo.UNKNOWN not in {r["country"] for r in dated.dated_locations(spark, scratch).collect()}
