"""Hand-written cases at the edges of the reading rules."""

import datetime as dt

from pyspark.sql import functions as F

from market_lake.functions.json_text import is_single_json_value
from market_lake.functions.times import parse_iso_ts, parse_wire_ts
from market_lake.operators import bronze, gold, serving
from market_lake.sources.snapshots import newest_complete


def test_one_json_value_and_nothing_else(spark):
    cases = {
        b'{"a":1}': True, b' [1,2]\n': True, b'"x"': True, b"0": True, b"[]": True, b'{"a":1}] junk': False, b'{"a":1}]': False,
        b"1],[2": False, b"1,2": False, b"": False, b"{} {}": False, b'{"a":"\xff"}': False,
    }  # made up for the test
    rows = spark.createDataFrame([(bytearray(c),) for c in cases], "body binary").select(is_single_json_value(F.col("body").cast("string")))
    assert [r[0] for r in rows.collect()] == list(cases.values())


def test_times_end_where_the_text_ends(spark):
    rows = spark.createDataFrame([("2024-03-01",), ("2024-03-01\n",), ("2024-03-01T00:00:00.000Z",), ("2024-03-01T00:00:00.000Z\n",)], "t string")
    got = rows.select(parse_iso_ts("t").isNotNull(), parse_wire_ts("t").isNotNull()).collect()
    assert [tuple(r) for r in got] == [(True, False), (False, False), (True, True), (False, False)]


def test_file_names_match_as_a_whole(spark):
    names = ["xlm_a.json", "xlm_a\nb.json", "xlm_a.json\n", "xlm_a.jsonx"]
    rows = spark.createDataFrame([(n, "{}", dt.datetime(2024, 3, 1)) for n in names], "source_file string, body string, file_mtime timestamp")
    assert {r.source_file for r in bronze.scan_landing(rows).collect()} == set(names[:2])


def test_tail_orders_equal_times_by_the_other_keys(spark):
    rows = spark.createDataFrame([(1, "c"), (1, "a"), (1, "b"), (0, "z")], "t int, k string")
    assert [(r.position, r.k) for r in serving.tail_rows(rows, "t", 2, ("k",)).collect()] == [(1, "b"), (2, "c")]


def test_reader_opens_the_newest_complete_run(spark, tmp_path):
    for run, files in {"T__1": ["_SUCCESS", "a.parquet"], "T__2": ["_SUCCESS", "a.parquet"], "T__3": ["_SUCCESS"], "T__4": ["a.parquet"]}.items():
        (tmp_path / run).mkdir()
        for name in files:
            (tmp_path / run / name).write_text("")
    root = str(tmp_path)
    assert newest_complete(spark, root, "T") == "T__2"
    assert newest_complete(spark, root, "T", before="2") == "T__1"
    assert newest_complete(spark, root, "T", pin_run="3") is None


def test_distinct_traders_within_five_percent(spark):
    tx = spark.range(20_000 * 20).select((F.col("id") % 20_000 + F.floor(F.col("id") / 20_000) * 1_000_003).alias("user_id"), F.timestamp_seconds(F.floor(F.col("id") / 20_000) * 86_400).alias("event_ts"))
    assert all(abs(r.traders - 20_000) <= 1000 for r in gold.approx_distinct_traders_daily(tx).collect())
