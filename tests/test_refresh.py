"""One stream that keeps silver and gold, against the batch jobs."""

import os

import pytest

from market_lake import schemas
from market_lake.operators import gold, silver
from market_lake.plans.ingest_job import landing_to_bronze
from market_lake.plans.silver_job import bronze_records

from helpers import normalized, spark_rows


def batch_tables(raw, envelopes, users):
    trades, ticks = silver.clean_transactions(raw), silver.clean_ticks(envelopes)
    return {
        schemas.SILVER_TRANSACTIONS: trades,
        schemas.SILVER_TICKS: ticks,
        schemas.GOLD_HOURLY: gold.trades_hourly(trades),
        schemas.GOLD_DAILY: gold.trades_daily(trades),
        schemas.GOLD_BY_COUNTRY_DAILY: gold.trades_by_country_daily(trades, users),
        schemas.GOLD_PRICE_HOURLY: gold.prices_hourly_by_exchange(ticks),
        schemas.GOLD_PRICE_DAILY: gold.prices_daily_by_exchange(ticks),
    }


def assert_equal_tables(got, expected):
    assert got.keys() == expected.keys()
    for name, df in expected.items():
        assert got[name].columns == df.columns, name
        assert normalized(spark_rows(got[name])) == normalized(spark_rows(df)), name


@pytest.fixture(scope="module")
def bronze(spark, data_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("bronze"))
    landing_to_bronze(spark, spark.read.parquet(os.path.join(data_dir, "odd", "landing_files.parquet")), path)
    return path


@pytest.fixture(scope="module")
def users(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "odd", "users.parquet"))


def test_trades_without_any_price_drop_out(spark, users):
    raw = spark.createDataFrame([("a", 1, "XLM", None, 1.0, None, "2024-03-01T10:00:00.000Z", "v1")], schemas.RAW_TRANSACTION_DDL)
    sums = gold.trade_sums(silver.parse_event_time(raw))
    assert gold.trades_from_sums(sums, "hour").count() == gold.trades_from_sums(sums, "day", users).count() == 0


def test_bodies_are_parsed_once(spark, bronze):
    raw, envelopes = bronze_records(spark, bronze)
    for df in (silver.clean_ticks(envelopes), raw):
        assert df._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1
