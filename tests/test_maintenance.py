"""Repair, quarantine, outages and expiry, against plain Python over whole tables
and against small rows made up for the test."""

import datetime as dt
import json
import math
import os
from bisect import bisect_right
from collections import Counter

import pytest

from pyspark.sql import functions as F

from market_lake.functions.times import format_wire_ts
from market_lake.operators import bronze, feeds, market, silver, snapshots
from market_lake.plans import from_sources as q


def at(minutes: float) -> dt.datetime:
    return dt.datetime(2024, 3, 1) + dt.timedelta(minutes=minutes)


@pytest.fixture(params=["odd", "sf0.001"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_market_price_is_the_newest_at_or_before_each_trade(spark, root):
    trades, ticks = q.silver_transactions(spark, root).collect(), q.silver_ticks(spark, root).collect()
    best = {}
    for t in ticks:
        if 0 < t.last_price < math.inf:
            best[t.event_ts] = min(best.get(t.event_ts, (0, "")), (-t.last_price, t.exchange))
    times, want = sorted(best), Counter()
    for t in trades:
        i = bisect_right(times, t.event_ts) - 1
        found = i >= 0 and t.event_ts - times[i] <= dt.timedelta(hours=2)
        want[t.transaction_id, t.event_ts, *((times[i], best[times[i]][1], -best[times[i]][0]) if found else (None,) * 3)] += 1
    got = q.trades_against_market(spark, root).collect()
    assert Counter((r.transaction_id, r.event_ts, r.market_ts, r.market_exchange, r.market_price) for r in got) == want


def test_market_lookback_includes_both_edges(spark):
    ticks = spark.createDataFrame([(at(0), "b", 2.0), (at(0), "a", 2.0), (at(0), "c", 1.0), (at(400), "a", float("nan"))], "event_ts timestamp, exchange string, last_price double")
    times = spark.createDataFrame([(at(m),) for m in (-1, 0, 59, 120, 120.1, 400)], "event_ts timestamp")
    got = {r.event_ts: (r.market_exchange, r.market_price) for r in market.market_at(times, ticks).collect()}
    assert got == {at(m): ("a", 2.0) for m in (0, 59, 120)}


def test_every_record_is_in_silver_or_rejected(spark, root):
    rejected = q.silver_rejects(spark, root).collect()
    assert all(r.reasons for r in rejected)
    count = Counter(r.source for r in rejected)
    trades, ticks = q._table(spark, root, "trade_records"), q._table(spark, root, "tick_envelopes")
    assert count["trade"] + q.silver_transactions(spark, root).count() == trades.count()
    assert count["tick"] + q.silver_ticks(spark, root).count() == ticks.count()
    for r in rejected:
        assert json.loads(r.record)["event_ts"] == r.event_ts


def test_rejects_name_every_failed_condition(spark):
    trades = spark.createDataFrame([(None, None, "soon", at(0))], "transaction_id string, price_usd double, event_ts string, arrived_at timestamp")
    ticks = spark.createDataFrame([(None, None, None, None, at(0))], "exchange string, event_ts string, parsed struct<last_price:double,quote_symbol:string,parse_error:string>, schema_version string, arrived_at timestamp")
    got = {r.source: r.reasons for r in silver.rejected_records(trades, ticks).collect()}
    assert got == {"trade": ["no_id", "bad_time", "no_price"], "tick": ["wrong_version", "bad_time", "no_exchange", "no_price"]}


def test_reparsed_ticks_ignore_stored_values(spark):
    ddl = "asset_symbol string, exchange string, url string, event_ts string, parsed struct<last_price:double,quote_symbol:string,parse_error:string>, response string, schema_version string"
    time = spark.range(1).select(format_wire_ts(F.timestamp_seconds(F.lit(1709251200)))).first()[0]
    rows = [
        ("XLM", " Binance", "u", time, (9.0, "X", "broken"), '{"lastPrice":"0.5"}', "api_v1"),
        ("XLM", "okx", "u", time, None, '{"data":[{"last":"0.25"}]}', "api_v1"),
        ("XLM", "okx", "u", time, (1.0, "USDT", None), "<html>", "api_v1"),
        ("XLM", "okx", "u", time, None, '{"data":[{"last":"0.25"}]}', "v0"),
    ]
    got = silver.reparse_ticks(spark.createDataFrame(rows, ddl)).collect()
    assert sorted((r.exchange, r.last_price, r.quote_symbol, r.parse_error, r.stored_price) for r in got) == [
        (" Binance", 0.5, "USDT", None, 9.0), ("okx", 0.25, "USDT", None, None)]


def test_outages_join_over_midnight_and_end_at_recovery(spark):
    day = 24 * 60
    polls = [("a", 0, True), ("a", day - 1, False), ("a", day, False), ("a", day, False), ("a", 3 * day, False), ("a", 3 * day + 1, True),
             ("a", 3 * day + 2, False), ("a", 3 * day + 2, True), (None, 5, False), ("b", 1, True)]
    rows = spark.createDataFrame([(e, at(m), ok) for e, m, ok in polls], "exchange string, event_ts timestamp, passed boolean")
    got = {tuple(r) for r in feeds.feed_outages(rows).collect()}
    assert got == {("a", at(day - 1), at(3 * day), at(3 * day + 1), 3), (None, at(5), at(5), None, 1)}


def test_flapping_feed_merges_two_runs_a_day(spark):
    day = 24 * 60
    polls = [(d * day + m, m % 3 == 1) for d in range(4) for m in range(30)]
    polls += [(4 * day + m, False) for m in range(5)]
    rows = spark.createDataFrame([("a", at(m), ok) for m, ok in polls], "exchange string, event_ts timestamp, passed boolean")
    want = []
    for i, (m, ok) in enumerate(polls):
        if not ok and (i == 0 or polls[i - 1][1]):
            end = next((j for j in range(i, len(polls)) if polls[j][1]), len(polls))
            want.append(("a", at(m), at(polls[end - 1][0]), at(polls[end][0]) if end < len(polls) else None, end - i))
    assert sorted(map(tuple, feeds.feed_outages(rows).collect())) == want
    single = rows.selectExpr("exchange", "to_date(event_ts) day", "event_ts started_at", "event_ts ended_at", "not passed failed", "1L polls")
    runs = feeds.day_runs(single)
    assert (runs.count(), runs.where("joins or next_at is null").count()) == (4 * 21 + 1, 4 * 2 + 1)


def test_outages_hold_every_failed_poll_once(spark, root):
    polls = {}
    for r in q.validate_feed(spark, root).collect():
        polls[r.exchange, r.event_ts] = polls.get((r.exchange, r.event_ts), False) or r.passed
    want, before = [], (None, True)
    for (exchange, ts), ok in sorted(polls.items(), key=lambda p: (p[0][0] or "", p[0][1])):
        if not ok and before != (exchange, False):
            want.append((exchange, ts))
        before = exchange, ok
    got = q.feed_outages(spark, root).collect()
    assert sorted((r.exchange or "", r.started_at) for r in got) == sorted((e or "", t) for e, t in want)
    assert sum(r.failed_polls for r in got) == sum(not ok for ok in polls.values())


def test_expired_runs_have_enough_newer_complete_ones(spark):
    files = ["xlm_daily/_SUCCESS", "xlm_daily__9", "other__1/_SUCCESS", "other__1/a.parquet"]
    for stamp in "1346":
        files += [f"xlm_daily__{stamp}/_SUCCESS", f"xlm_daily__{stamp}/a.parquet"]
    files += ["xlm_daily__2/_temporary/a.parquet", "xlm_daily__5/a.parquet", "xlm_daily__7/a.parquet"]
    listing = spark.createDataFrame([(f, 10) for f in files], "path string, size_bytes bigint")
    got = {(r.folder, r.run_stamp, r.files, r.bytes) for r in snapshots.expired_snapshots(listing, keep=2).collect()}
    assert got == {("xlm_daily__1", "1", 2, 20), ("xlm_daily__2", "2", 1, 10), ("xlm_daily__3", "3", 2, 20)}


def test_expiry_leaves_readers_their_folders(spark, root):
    listing = q._table(spark, root, "export_files")
    gone = {r.folder for r in q.expire_snapshots(spark, root).collect()}
    rest = spark.createDataFrame([r for r in listing.collect() if r.path.split("/")[0] not in gone], listing.schema)
    assert snapshots.choose_snapshots(rest).collect() and not snapshots.expired_snapshots(rest).collect()
    assert set(snapshots.choose_snapshots(rest).collect()) == set(snapshots.choose_snapshots(listing).collect())


def test_landing_keeps_all_that_bronze_does_not_hold(spark, root):
    files = q._table(spark, root, "landing_files").distinct()
    left = q.clear_landing(spark, root)
    moved = bronze.classify_landing(bronze.scan_landing(files)).where("status = 'moved'")
    assert left.count() + moved.count() == files.count()
    assert left.where("scanned").count() == bronze.scan_landing(files).count() - moved.count()
    assert left.join(moved, ["source_file", "file_mtime", "body"]).isEmpty()


def test_sample_tables_number_their_last_rows(spark, root):
    rows = q.report_tables(spark, root).collect()
    count = Counter(r.table_name for r in rows)
    assert count["xlm_hourly"] == min(25, q.trades_hourly(spark, root).count())
    assert count["xlm_daily"] == min(25, q.daily_in_range(spark, root).count())
    for name, n in count.items():
        own = sorted((r for r in rows if r.table_name == name), key=lambda r: r.position)
        assert [r.position for r in own] == list(range(1, n + 1)) and [r.ts for r in own] == sorted(r.ts for r in own)
    assert {r.exchange for r in rows if r.table_name.startswith("xlm_price")} <= set(q.TABLE_EXCHANGES)
