import datetime as dt

import pytest
from pyspark.sql import functions as F

from market_lake.functions.json_text import is_single_json_value, to_price
from market_lake.functions.times import compact_ts, format_wire_ts, parse_iso_ts, parse_wire_ts
from market_lake.operators.bronze import glob_to_regex

UTC = dt.timezone.utc

WIRE = [
    ("2024-03-01T10:00:00.000Z", dt.datetime(2024, 3, 1, 10)),
    ("2024-03-01T10:00:00.1Z", dt.datetime(2024, 3, 1, 10, 0, 0, 100000)),
    ("2024-03-01T10:00:00.123+02", dt.datetime(2024, 3, 1, 8, 0, 0, 123000)),
    ("2024-03-01T10:00:00.123-0500", dt.datetime(2024, 3, 1, 15, 0, 0, 123000)),
    ("2024-03-01T10:00:00.123+02:00", None),
    ("2024-03-01T10:00:00Z", None),
    ("2024-03-01T10:00:00.123456Z", None),
    ("2024-03-01T10:00:00.123", None),
    (" 2024-03-01T10:00:00.000Z", None),
    ("2024-02-30T10:00:00.000Z", None),
    ("2024-03-01", None),
    ("20240301T100000000000Z", None),
    ("", None),
    (None, None),
]

ISO = [
    ("2024-03-01", dt.datetime(2024, 3, 1)),
    ("2024-03-01T10:00", dt.datetime(2024, 3, 1, 10)),
    ("2024-03-01 10:00:05", dt.datetime(2024, 3, 1, 10, 0, 5)),
    ("2024-03-01T10:00:00.123456Z", dt.datetime(2024, 3, 1, 10, 0, 0, 123456)),
    ("2024-03-01T01:00:00+02:00", dt.datetime(2024, 2, 29, 23)),
    ("2024-03-01T10:00+02:00", dt.datetime(2024, 3, 1, 8)),
    ("2024-03-01T10:00:00-05", dt.datetime(2024, 3, 1, 15)),
    ("2024-03-01T10:00:00.5+0130", dt.datetime(2024, 3, 1, 8, 30, 0, 500000)),
    ("2024-03-01T10:00:00", dt.datetime(2024, 3, 1, 10)),
    (" 2024-03-01T10:00:00Z", None),
    ("20240301T100000Z", None),
    ("2024-13-01", None),
    ("2024-03-01T25:00", None),
    ("yesterday", None),
    ("0", None),
]


def _eval(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


@pytest.mark.parametrize("parser,cases", [(parse_wire_ts, WIRE), (parse_iso_ts, ISO)], ids=["wire", "iso"])
def test_time_parsers(spark, parser, cases):
    got = _eval(spark, [c[0] for c in cases], parser)
    for (text, want), value in zip(cases, got):
        assert value == want, (text, value, want)


def test_time_formats(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 10, 15, 0, 123456),)], "t timestamp")
    r = df.select(format_wire_ts("t").alias("w"), compact_ts("t").alias("c")).first()
    assert (r.w, r.c) == ("2024-03-01T10:15:00.123Z", "20240301T101500123456Z")


def test_single_json_value(spark):
    cases = {
        '{"a":1}': True, ' {"a":1}\n': True, "[1,2]": True, "42": True, "null": True, '"x"': True,
        '{"a":1} x': False, '{"a":1,"a":2}': False, '{"a":{"b":1,"b":2}}': False, '{"a":NaN}': False,
        "﻿{}": False, "": False, "   ": False, "{bad": False, '{"a":1}{"b":2}': False,
    }
    got = _eval(spark, list(cases), is_single_json_value)
    assert dict(zip(cases, got)) == cases


def test_price_text(spark):
    cases = ["0.12", " 0.5 ", "1e-1", "NaN", "Infinity", "-inf", "abc", "", "1_000", None]
    got = _eval(spark, cases, to_price)
    assert got[:3] == [0.12, 0.5, 0.1]
    assert got[3] != got[3] and got[4] == float("inf") and got[5] == float("-inf")
    assert got[6:] == [None, None, None, None]


def test_glob():
    import re

    rx = re.compile(glob_to_regex("xlm_*.json"))
    assert rx.match("xlm_.json") and rx.match("xlm_v1_1.json")
    assert not rx.match("XLM_a.json") and not rx.match("xlm_a.json.bak") and not rx.match("_xlm_a.json")
