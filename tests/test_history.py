"""Jobs that look back: repeated trades, late records, the market minute by minute,
and what became of each file. Small rows are made up for the tests."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, normalized, spark_rows
from market_lake import schemas
from market_lake.operators import gold, market, silver, tracing
from market_lake.plans import from_sources as q
from market_lake.plans import price_days
from market_lake.plans import reference_sql as ref

CASES = [
    ("unique_trades", ref.UNIQUE_TRADES_SQL),
    ("daily_revisions", ref.DAILY_REVISIONS_SQL),
    ("market_price_by_minute", ref.MARKET_PRICE_BY_MINUTE_SQL),
    ("update_price_days", ref.UPDATE_PRICE_DAYS_SQL),
]


def at(minutes: float) -> dt.datetime:
    return dt.datetime(2024, 3, 1) + dt.timedelta(minutes=minutes)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, sf, name, sql):
    root = os.path.join(data_dir, sf)
    assert_same_rows(getattr(q, name)(spark, root), root, sql)


def test_blank_ids_name_no_trade(spark):
    rows = [(i, u, None, 1.0, None, None, at(0), "v1", a and at(a)) for i, u, a in
            [("a", 1, 5), ("a", 2, 5), ("a", 9, 4), ("a ", 1, 1), (" ", 1, 1), (" ", 1, 9), (" ", 2, 1), ("", None, 1), ("", None, None)]]
    got = silver.unique_trades(spark.createDataFrame(rows, f"{schemas.SILVER_TRANSACTION_DDL}, arrived_at timestamp")).collect()
    assert {(r.transaction_id, r.user_id, r.deliveries) for r in got} == {("a", 2, 3), ("a ", 1, 1), (" ", 1, 2), (" ", 2, 1), ("", None, 2)}
    assert len(got) == 5


def test_last_revision_is_the_current_report(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    revisions = q.daily_revisions(spark, root)
    last = revisions.where(F.col("run_day") == revisions.select(F.max("run_day")).scalar()).drop("run_day", "added")
    assert normalized(spark_rows(last)) == normalized(spark_rows(q.trades_daily(spark, root)))


def test_days_without_any_price_are_not_reported(spark):
    day = 24 * 60
    rows = [("a", None, at(0), at(0)), ("b", 2.0, at(0), at(2 * day)), (None, 4.0, None, at(2 * day)), ("c", 9.0, at(0), None)]
    found = spark.createDataFrame(rows, "transaction_id string, price_usd double, event_ts timestamp, arrived_at timestamp")
    got = gold.daily_revisions(found.withColumns({"volume_xlm": F.lit(None).cast("double"), "notional_usd": F.lit(1.0)})).collect()
    assert [tuple(r) for r in got] == [(dt.date(2024, 3, 3), at(0), 2.5, None, 2.0, 2, 2)]


def test_silent_exchange_counts_for_two_hours_over_midnight(spark):
    late = 24 * 60 - 1
    rows = [("a", at(late), 1.0), ("a", at(late), 3.0), ("b", at(late + 60), 5.0), ("b", at(late + 120), 5.0), ("b", at(late + 120.5), 6.0), ("c", at(late), float("nan"))]
    ticks = spark.createDataFrame(rows, "exchange string, event_ts timestamp, last_price double")
    got = {r.minute_ts: (r.price, r.exchanges) for r in market.price_by_minute(ticks).collect()}
    assert got == {at(late): (3.0, 1), at(late + 60): (4.0, 2), at(late + 120): (6.0, 1)}
    exact = market.price_by_minute(ticks.where(F.col("last_price") < 6)).collect()
    assert {r.minute_ts: r.exchanges for r in exact}[at(late + 120)] == 2


def test_every_file_ends_somewhere(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    rows = q.trace_landing(spark, root).collect()
    fates = Counter(r.fate for r in rows)
    assert fates["counted"] == q.landing_to_country_daily(spark, root).agg(F.sum("tx_count")).first()[0]
    assert fates["counted"] + fates["unknown_user"] == q.silver_transactions_from_landing(spark, root).count()
    assert fates["tick"] == q.silver_ticks_from_landing(spark, root).count()
    files = {(r.source_file, r.file_mtime) for r in q.scan_landing(spark, root).select("source_file", "file_mtime").collect()}
    assert {(r.source_file, r.file_mtime) for r in rows} == files
    assert fates["skipped"] == q.ingest_summary(spark, root).first().skipped


def test_records_are_numbered_in_text_order(spark):
    trade = '{"transaction_id":"%s","user_id":%s,"price_usd":1,"event_ts":"2024-03-01T00:00:00.000Z"}'
    tick = '{"exchange":"okx","parsed":{"last_price":1},"schema_version":"api_v1","event_ts":"2024-03-01T00:00:00.000Z"}'
    bodies = {"a": f"[1,{trade % ('x', 1)},null,{trade % ('y', 2)},{tick},{{}}]", "b": trade % ("z", "null"), "c": "[]", "d": "7", "e": "{", "f": "null", "g": None}
    files = spark.createDataFrame([(n, b, at(0)) for n, b in bodies.items()], "source_file string, body string, file_mtime timestamp")
    users = spark.createDataFrame([(1, "FR"), (1, "DE"), (None, "US")], schemas.USERS_DDL)
    got = {(r.source_file, r.record_no, r.transaction_id, r.fate) for r in tracing.trace_files(files, users).collect()}
    assert got == {
        ("a", 1, "x", "counted"), ("a", 2, "y", "unknown_user"), ("a", 3, None, "tick"), ("a", 4, None, "dropped"), ("b", 1, "z", "unknown_user"),
        ("c", None, None, "no_record"), ("d", None, None, "no_record"), ("f", None, None, "no_record"), ("e", None, None, "skipped"), ("g", None, None, "skipped"),
    }


def test_price_batches_touch_only_their_days(spark, tmp_path):
    lake, day = str(tmp_path / "lake"), 24 * 60
    ddl = "exchange string, quote_symbol string, event_ts timestamp, last_price double"
    first = spark.createDataFrame([("a", None, at(0), 1.0), ("a", "USD", at(day), 2.0)], ddl)
    second = spark.createDataFrame([("a", None, at(5), 3.0), ("b", None, at(70), 8.0)], ddl)
    assert price_days.add_ticks(spark, first, lake, 1) == ["2024-03-01", "2024-03-02"]
    before = {r.day: r.folder for r in price_days.read_manifest(spark, lake).collect()}
    assert price_days.add_ticks(spark, second, lake, 2) == ["2024-03-01"]
    assert price_days.add_ticks(spark, second, lake, 2) == []
    assert price_days.add_ticks(spark, second.limit(0), lake, 3) == []
    after = {r.day: r.folder for r in price_days.read_manifest(spark, lake).collect()}
    assert after["2024-03-02"] == before["2024-03-02"] and after["2024-03-01"] != before["2024-03-01"]
    both = first.unionByName(second)
    for grain, want in (("day", gold.prices_daily_by_exchange(both)), ("hour", gold.prices_hourly_by_exchange(both))):
        assert normalized(spark_rows(price_days.read_prices(spark, lake, grain).drop("new_ticks"))) == normalized(spark_rows(want))
    assert {(r.exchange, r.new_ticks) for r in price_days.read_prices(spark, lake, "day", batch=2).collect()} == {("a", 1), ("b", 1)}
