"""Small hand-built cases for the rules that are easy to get subtly wrong.
All rows below are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from market_lake.operators import bronze, dimension, gold, serving, silver
from market_lake.plans import views

RAW = (
    "transaction_id string, user_id bigint, asset_symbol string, price_usd double, volume_xlm double, "
    "notional_usd double, event_ts string, schema_version string"
)
TRADES = [
    ("t1", 1, "XLM", 0.1, 100.0, 10.0, "2024-03-01T10:15:00.000Z", "v1"),
    ("t2", 2, "XLM", 0.2, 50.0, 10.0, "2024-03-01T10:45:00.000Z", "v1"),
    ("t2", 2, "XLM", 0.2, 50.0, 10.0, "2024-03-01T10:45:00.000Z", "v1"),
    ("t3", 1, "XLM", None, 10.0, None, "2024-03-01T23:59:59.999Z", "v1"),
    ("t4", 999, "XLM", 0.3, 200.0, 60.0, "2024-03-02T00:00:00.000Z", "v1"),
    (None, 3, "XLM", 0.4, 10.0, 4.0, "2024-03-02T01:00:00.000Z", "v1"),
    ("t6", 3, "XLM", 0.3, 10.0, 3.0, "2024-03-02T01:00:00Z", "v1"),
]
USERS = [(1, "BR"), (2, "US"), (3, "DE"), (4, "GB"), (5, "IN"), (6, "JP"), (7, "CA"), (8, "FR"), (9, "ES"), (10, "MX")]


@pytest.fixture()
def tx(spark):
    return silver.clean_transactions(spark.createDataFrame(TRADES, RAW))


@pytest.fixture()
def users(spark):
    return spark.createDataFrame(USERS, "user_id bigint, country_code string")


def rows(df, *cols):
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(round(v, 6) if isinstance(v, float) else v for v in r))
    return sorted(out, key=repr)


def test_mean_is_taken_before_filters(tx):
    got = {r.transaction_id: r.price_usd for r in tx.collect()}
    assert set(got) == {"t1", "t2", "t3", "t4"}
    assert got["t3"] == pytest.approx(0.25)
    assert tx.count() == 5


def test_hourly_daily_and_country_rollups(tx, users):
    h = rows(gold.trades_hourly(tx), F.hour("hour_ts"), "avg_price_usd", "total_volume_xlm", "total_notional_usd", "tx_count")
    assert h == sorted([(10, 0.166667, 200.0, 30.0, 3), (23, 0.25, 10.0, None, 1), (0, 0.3, 200.0, 60.0, 1)], key=repr)
    d = rows(gold.trades_daily(tx), F.dayofmonth("day_ts"), "avg_price_usd", "total_volume_xlm", "total_notional_usd", "tx_count")
    assert d == [(1, 0.1875, 210.0, 30.0, 4), (2, 0.3, 200.0, 60.0, 1)]
    c = rows(gold.trades_by_country_daily(tx, users), F.dayofmonth("day_ts"), "country_code", "avg_price_usd",
             "total_volume_xlm", "total_notional_usd", "tx_count")
    assert c == [(1, "BR", 0.175, 110.0, 10.0, 2), (1, "US", 0.2, 100.0, 20.0, 2)]


def test_period_kpis_use_mean_of_daily_means(tx, users):
    k = serving.period_kpis(gold.trades_daily(tx), "2024-03-01", "2024-03-02").first()
    assert (k.days, k.tx_count, k.total_volume_xlm, k.total_notional_usd) == (2, 5, 410.0, 90.0)
    assert k.avg_price_usd == pytest.approx(0.24375)
    empty = serving.period_kpis(gold.trades_daily(tx), "2025-01-01", "2025-01-02").first()
    assert (empty.days, empty.tx_count, empty.total_volume_xlm, empty.avg_price_usd) == (0, 0, 0.0, None)
    top = serving.top_countries(gold.trades_by_country_daily(tx, users), 10).collect()
    assert [(r["rank"], r.country_code) for r in top] == [(1, "US"), (2, "BR")]


def test_sql_views_equal_dataframe_rollups(spark, tx, users):
    v = views.register_gold_views(spark, tx, users)
    for name, df in (
        ("gold_xlm_hourly", gold.trades_hourly(tx)),
        ("gold_xlm_daily", gold.trades_daily(tx)),
        ("gold_xlm_by_country_daily", gold.trades_by_country_daily(tx, users)),
    ):
        assert v[name].columns == df.columns
        assert rows(v[name], *df.columns) == rows(df, *df.columns)


def test_upsert_from_seed_users(spark, users):
    updates = spark.createDataFrame([(2, "CA"), (11, "IT")], "user_id bigint, country_code string")
    accepted, _ = dimension.check_updates(updates)
    out = {r.user_id: r.country_code for r in dimension.upsert_dimension(users, accepted).collect()}
    assert len(out) == 11 and out[2] == "CA" and out[11] == "IT"


ENV = (
    "asset_symbol string, exchange string, url string, event_ts string, "
    "parsed struct<last_price:double,quote_symbol:string,parse_error:string>, response string, schema_version string"
)
TICKS = [
    ("okx", "2024-03-01T07:59:59.999Z", 0.10, None),
    ("binance", "2024-03-01T08:00:00.000Z", 0.12, None),
    ("binance", "2024-03-01T08:30:00.000Z", 0.14, None),
    ("kraken", "2024-03-01T10:00:00.000Z", 0.13, None),
    ("binance", "2024-03-01T11:00:00.000Z", None, None),
    ("bybit", "2024-03-01T09:00:00.000Z", 0.15, "bybit_missing_list"),
]


def test_recent_window_and_latest_prices(spark):
    env = spark.createDataFrame(
        [("XLM", ex, "u", ts, (p, "USDT", e), "{}", "api_v1") for ex, ts, p, e in TICKS], ENV
    )
    ticks = silver.clean_ticks(env)
    assert ticks.count() == 4
    recent = serving.recent_ticks(ticks)
    assert recent.count() == 3
    latest = {r.exchange: r.last_price for r in serving.latest_price_by_exchange(recent).collect()}
    assert latest == {"binance": 0.14, "kraken": 0.13}
    b = gold.prices_hourly_by_exchange(ticks).where("exchange = 'binance'").first()
    assert (b.avg_price, b.min_price, b.max_price, b.tick_count) == (pytest.approx(0.13), 0.12, 0.14, 2)


def test_landing_outcomes_and_cap(spark):
    mtime = dt.datetime(2024, 4, 5, tzinfo=dt.timezone.utc)
    files = spark.createDataFrame(
        [
            ("xlm_a.json", '{"event_ts":"2024-03-01T10:00:00.000Z"}', mtime),
            ("xlm_b.json", '{"event_ts":"2024-03-01T01:00:00+02:00"}', mtime),
            ("xlm_c.json", '{"event_ts":"junk"}', mtime),
            ("xlm_d.json", "[1,2]", mtime),
            ("xlm_e.json", "{bad", mtime),
            ("xlm_f.json", '{"a":1} x', mtime),
            ("other.json", "{}", mtime),
        ],
        "source_file string, body string, file_mtime timestamp",
    )
    scanned = bronze.scan_landing(files)
    out = {r.source_file: (r.status, r.year, r.month, r.day) for r in bronze.file_outcomes(scanned).collect()}
    assert out == {
        "xlm_a.json": ("moved", "2024", "03", "01"),
        "xlm_b.json": ("moved", "2024", "02", "29"),
        "xlm_c.json": ("moved", "2024", "04", "05"),
        "xlm_d.json": ("moved", "2024", "04", "05"),
        "xlm_e.json": ("skipped", None, None, None),
        "xlm_f.json": ("skipped", None, None, None),
    }
    s = bronze.ingest_summary(bronze.file_outcomes(scanned)).first()
    assert (s.scanned, s.moved, s.skipped) == (6, 4, 2)
    capped = [r.source_file for r in bronze.limit_batch(scanned, 2).orderBy("position").collect()]
    assert capped == ["xlm_a.json", "xlm_b.json"]


def test_ordering_tails_and_previews_on_small_tables(spark, tx, users):
    by_country = gold.trades_by_country_daily(tx, users)
    ordered = [(r.day_ts.day, r.country_code) for r in serving.order_by_time(by_country, "day_ts", ["country_code"]).collect()]
    assert ordered == [(1, "BR"), (1, "US")]
    tail = serving.tail_rows(gold.trades_hourly(tx), "hour_ts", 25).collect()
    assert [r.position for r in tail] == [1, 2, 3] and tail[0].hour_ts < tail[-1].hour_ts
    first = serving.preview(tx, [F.col("event_ts").asc(), F.col("transaction_id").asc()], 2).collect()
    assert [r.transaction_id for r in first] == ["t1", "t2"]
    assert serving.filter_exchanges(tx.withColumn("exchange", F.lit("okx")), []).count() == 0
    assert serving.filter_exchanges(tx.withColumn("exchange", F.lit("okx")), None).count() == tx.count()
