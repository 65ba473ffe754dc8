"""Beacon line parsing and parameter extraction on lines built here.

All lines below are made up for these tests; many are deliberately
malformed (bad times, addresses and escapes).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clickweave.operators import parse, tasks

DAY = dt.date(2025, 11, 2)
Q = "/log.gif?en=e_pv&uid=u1"


def classify(spark, values):
    df = spark.createDataFrame([(DAY, v) for v in values], "log_day date, value string")
    return {r["value"]: r for r in parse.classify_lines(df).collect()}


def test_time_is_exact_milliseconds(spark):
    rows = classify(spark, [f"1.2.3.4|1539825800.145|s:80|{Q}", f"1.2.3.4|1.001|s:80|{Q}",
                            f"1.2.3.4|7|s:80|{Q}", f"1.2.3.4|2.5|s:80|{Q}", f"1.2.3.4|2.1239|s:80|{Q}"])
    got = sorted(r["access_time"] for r in rows.values())
    assert got == [1001, 2123, 2500, 7000, 1539825800145]


def test_structural_rejects(spark):
    lines = {
        "": "blank",
        " \t\r": "blank",
        f"1.2.3.4|1.0|{Q}": "field_count",
        f"1.2.3.4|1.0|s:80|x|{Q}": "field_count",
        "1.2.3.4|1.0|s:80|": "field_count",
        f"1.2.3.4|abc|s:80|{Q}": "bad_time",
        f"1.2.3.4||s:80|{Q}": "bad_time",
        f"1.2.x.4|1.0|s:80|{Q}": "bad_ip",
        f"1.2.3.256|1.0|s:80|{Q}": "bad_ip",
        f"1.2.3|1.0|s:80|{Q}": "bad_ip",
        f"::1|1.0|s:80|{Q}": "bad_ip",
        f"1.2.3.4|1.0|s:80|{Q}|": None,
        f" \t1.2.3.4 | 1.0 |s:80| {Q} \r": None,
    }
    rows = classify(spark, list(lines))
    for value, reason in lines.items():
        assert rows[value]["reject_reason"] == reason, value


def test_trailing_pipe_keeps_request(spark):
    rows = classify(spark, [f"1.2.3.4|1.0|s:80|{Q}|"])
    r = next(iter(rows.values()))
    assert r["request"] == Q and r["ip"] == "1.2.3.4" and r["access_time"] == 1000


def params_of(spark, request):
    rows = classify(spark, [f"1.2.3.4|1.0|s:80|{request}"])
    return next(iter(rows.values()))


def test_last_duplicate_wins(spark):
    assert params_of(spark, "/l?en=e_pv&uid=u&a=1&a=2")["params"]["a"] == "2"
    p = params_of(spark, "/l?a=1&en=e_s&b=4&uid=u&a=2&en=e_pv&a=3")["params"]
    assert p == {"a": "3", "b": "4", "en": "e_pv", "uid": "u"}


def test_parsing_leaves_the_session_as_it_was(spark):
    before = spark.conf.get("spark.sql.mapKeyDedupPolicy")
    params_of(spark, "/l?en=e_pv&uid=u&a=1&a=2")
    assert spark.conf.get("spark.sql.mapKeyDedupPolicy") == before == "EXCEPTION"


def test_items_need_exactly_two_pieces(spark):
    p = params_of(spark, "/l?en=e_pv&uid=u&a=&b=1=2&c=3=&d&=v&")["params"]
    assert p == {"en": "e_pv", "uid": "u", "c": "3", "": "v"}


def test_decoding(spark):
    p = params_of(spark, "/l?en=e_pv&uid=u&kw=a+b%E4%B8%AD")["params"]
    assert p["kw"] == "a b中"
    bad_utf8 = params_of(spark, "/l?en=e_pv&uid=u&kw=%FF%FE")["params"]
    assert bad_utf8["kw"] == "��"


def test_query_string_shape(spark):
    assert params_of(spark, "/l?en=e_pv&uid=u?")["params"]["uid"] == "u"
    assert params_of(spark, "/l?en=e_pv&uid=u?b=2")["reject_reason"] == "no_en"
    assert params_of(spark, "/l")["reject_reason"] == "no_en"


def test_bad_escape_and_missing_fields(spark):
    assert params_of(spark, "/l?en=e_pv&uid=u&kw=%zz")["reject_reason"] == "bad_escape"
    assert params_of(spark, "/l?en=e_pv&uid=u&kw=abc%")["reject_reason"] == "bad_escape"
    assert params_of(spark, "/l?uid=u")["reject_reason"] == "no_en"
    assert params_of(spark, "/l?en=e_pv")["reject_reason"] == "no_uid"
    r = params_of(spark, "/l?en=e_pv&uid=u&kw=%zz")
    assert r["params"] is None and r["en"] is None


def test_promotion(spark):
    r = params_of(spark, "/l?en=e_s&uuid=u1&gid=shoes")
    assert (r["uid"], r["kw"], r["gid"]) == ("u1", "shoes", None)
    r = params_of(spark, "/l?en=e_s&uid=a&uuid=b&kw=k&gid=g")
    assert (r["uid"], r["kw"], r["gid"]) == ("a", "k", "g")
    r = params_of(spark, "/l?en=E_PV&uid=u&ip=9.9.9.9&access_time=5")
    assert r["reject_reason"] is None and r["en"] == "E_PV"


def test_server_fields_win_over_parameters(spark):
    r = params_of(spark, "/l?en=e_pv&uid=u&ip=9.9.9.9&access_time=5")
    assert r["ip"] == "1.2.3.4" and r["access_time"] == 1000
    assert r["params"]["ip"] == "9.9.9.9"


def test_each_line_gets_one_reason(spark):
    values = ["", f"1.2.3.4|x|s|{Q}", f"1.2.3.4|1.0|s:80|{Q}", "a|b"]
    df = spark.createDataFrame([(DAY, v) for v in values], "log_day date, value string")
    c = parse.classify_lines(df)
    assert parse.accepted(c).count() + parse.rejected(c).count() == len(values)
    assert c.where(F.col("reject_reason").isNotNull() & F.col("reject_reason").isin(*parse.REJECT_REASONS)).count() == 3


def test_escapes_need_two_hex_digits(spark):
    rows = classify(spark, [f"1.2.3.4|1.0|s:80|{Q}&kw=100%+cotton", f"1.2.3.4|1.0|s:80|{Q}&kw=100%25+cotton"])
    assert sorted((r["reject_reason"] or "", r["kw"] or "") for r in rows.values()) == [("", "100% cotton"), ("bad_escape", "")]


def test_times_beyond_the_date_range_are_refused(spark):
    rows = classify(spark, [f"1.2.3.4|1539825800145000|s:80|{Q}", f"1.2.3.4|253402300799.999|s:80|{Q}"])
    assert sorted(r["reject_reason"] or "" for r in rows.values()) == ["", "bad_time"]


def test_task_parameters_must_be_one_json_object(spark):
    good = '{"startDate": "2025-10-01 00:00:00", "endDate": "2025-10-02 00:00:00"}'
    params = [good, f" {good}\n", good + " x", good + good, f"{good},{good}", good.replace('"', "'"), "[]", "x", None]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(params)], "task_id long, task_param string")
    assert [r.task_id for r in tasks.task_window(df).where("valid").orderBy("task_id").collect()] == [0, 1]


def test_kept_lines_hold_the_raw_text_only_if_refused(spark):
    lines = spark.createDataFrame([(DAY, "junk"), (DAY, f"1.2.3.4|7|s:80|{Q}")], "log_day date, value string")
    kept = parse.without_texts(parse.classify_lines(lines))
    assert "request" not in kept.columns
    assert {(r["value"], r["reject_reason"], r["uid"]) for r in kept.collect()} == {
        ("junk", "field_count", None), (None, None, "u1")}
