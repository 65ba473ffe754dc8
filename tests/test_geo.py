"""Address-range file parsing, validation and the range join.

The rule lines are made up for these tests, some deliberately overlapping,
inverted or malformed.
"""

from __future__ import annotations

import pytest
from clickweave.operators import geo


def rule_line(lo, hi, country, province, city):
    return f"a|b|{lo}|{hi}|c|{country}|{province}|{city}|d|e|f|g|h|i|j"


def test_range_table_lookup(spark):
    # Seven ranges of ten addresses each; probes on both ends and outside.
    lines = [(rule_line(10 * i + 1, 10 * i + 10, "C", f"P{i + 1}", ""),) for i in range(7)]
    rules = geo.parse_ip_rules(spark.createDataFrame(lines, "value string"))
    probes = {1: "P1", 10: "P1", 11: "P2", 70: "P7", 0: "unknown", 71: "unknown"}
    ev = spark.createDataFrame([(f"0.0.0.{p}",) for p in probes], "ip string")
    got = {r["ip"]: r["province"] for r in geo.geolocate(ev, geo.build_range_index(rules)).collect()}
    assert got == {f"0.0.0.{p}": v for p, v in probes.items()}


def test_matches_brute_force_on_wide_and_narrow_rules(spark):
    # Ranges crossing /16 and /24 boundaries, in no particular order.
    spans = [(167772160, 167837695), (167837696, 167837700), (167900000, 168000000), (168000001, 168000001),
             (10, 20), (16777215, 16777216)]
    rules = spark.createDataFrame([(s, e, "C", f"P{s}", "x") for s, e in spans],
                                  "start_ip long, end_ip long, country string, province string, city string")
    addrs = [167772160, 167837695, 167837696, 167837701, 167950000, 168000001, 168000002, 15, 16777216, 3]
    ips = [".".join(str((a >> s) & 255) for s in (24, 16, 8, 0)) for a in addrs]
    ev = spark.createDataFrame([(ip,) for ip in ips], "ip string")
    got = {r["ip"]: r["province"] for r in geo.geolocate(ev, geo.build_range_index(rules)).collect()}
    for a, ip in zip(addrs, ips):
        hits = [f"P{s}" for s, e in spans if s <= a <= e]
        assert got[ip] == (hits[0] if hits else "unknown")


def test_conflicts_listed_and_refused(spark):
    lines = [rule_line(1, 10, "A", "", ""), rule_line(5, 20, "B", "", ""), rule_line(30, 40, "C", "", ""),
             rule_line(30, 40, "C", "", ""), rule_line(50, 45, "D", "", "")]
    rules = geo.parse_ip_rules(spark.createDataFrame([(v,) for v in lines], "value string"))
    got = sorted(tuple(r) for r in geo.rule_conflicts(rules).collect())
    assert got == [("inverted", 50, 45, None, None), ("overlap", 1, 10, 5, 20), ("overlap", 30, 40, 30, 40)]
    with pytest.raises(ValueError):
        geo.build_range_index(rules)


def test_identical_lines_are_one_rule(spark):
    lines = [rule_line(1, 10, "A", "p", "c"), rule_line(1, 10, "A", "p", "c")]
    rules = geo.parse_ip_rules(spark.createDataFrame([(v,) for v in lines], "value string"))
    ev = spark.createDataFrame([("0.0.0.5",)], "ip string")
    assert geo.geolocate(ev, geo.build_range_index(rules)).count() == 1


def test_malformed_rule_line_fails(spark):
    rules = geo.parse_ip_rules(spark.createDataFrame([("1|2|x|4",)], "value string"))
    with pytest.raises(Exception):
        rules.collect()


def test_plan_has_no_nested_loop(spark):
    rules = spark.createDataFrame([(1, 10, "C", "P", "X")],
                                  "start_ip long, end_ip long, country string, province string, city string")
    ev = spark.createDataFrame([("0.0.0.5",)], "ip string")
    plan = geo.geolocate(ev, geo.build_range_index(rules))._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "HashJoin" in plan


def test_empty_fields_stay_empty(spark):
    rules = geo.parse_ip_rules(spark.createDataFrame([(rule_line(1, 10, "A", "", "City "),)], "value string"))
    r = rules.first()
    assert (r["province"], r["city"]) == ("", "City ")


def test_shuffle_join_beyond_the_broadcast_bound(spark, small_root, monkeypatch):
    lines = spark.read.parquet(f"{small_root}/ip_rules.parquet")
    events = spark.read.parquet(f"{small_root}/event_log.parquet").select("ip")
    rules = geo.parse_ip_rules(lines)
    broadcast = geo.build_range_index(rules)
    assert broadcast.broadcast
    monkeypatch.setattr(geo, "BROADCAST_MAX_ROWS", 0)
    shuffled = geo.build_range_index(rules)
    assert not shuffled.broadcast
    a = geo.geolocate(events, broadcast)
    b = geo.geolocate(events, shuffled)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    plan = b._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
