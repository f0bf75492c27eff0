"""Silver kept by day against the job that cleans all of bronze."""

import os

from market_lake.operators import silver
from market_lake.plans import daily_silver
from market_lake.plans.ingest_job import landing_to_bronze
from market_lake.plans.silver_job import bronze_records

from helpers import normalized, spark_rows


def trade(number, time, price):
    return f"xlm_v1_{number}.json", f'{{"transaction_id":"t{number}","price_usd":{price},"event_ts":"{time}","schema_version":"v1"}}'


def test_each_run_equals_a_full_run(spark, data_dir, tmp_path):
    files = spark.read.parquet(os.path.join(data_dir, "odd", "landing_files.parquet"))
    bronze, lake = str(tmp_path / "bronze"), str(tmp_path / "lake")
    for part in (files.where("pmod(xxhash64(source_file), 3) = 0"), files):
        landing_to_bronze(spark, part, bronze)
        assert daily_silver.refresh_days(spark, bronze, lake)
        raw, envelopes = bronze_records(spark, bronze)
        for got, expected in (
            (daily_silver.read_trades(spark, lake), silver.clean_transactions(raw)),
            (daily_silver.read_ticks(spark, lake), silver.clean_ticks(envelopes)),
        ):
            assert got.columns == expected.columns
            assert normalized(spark_rows(got)) == normalized(spark_rows(expected))
    assert daily_silver.refresh_days(spark, bronze, lake) == []


def test_new_records_rewrite_their_day_only(spark, tmp_path):
    def land(*rows):
        listing = spark.createDataFrame(rows, "source_file string, body string").selectExpr("*", "timestamp'2024-04-01' AS file_mtime")
        landing_to_bronze(spark, listing, bronze)
        return daily_silver.refresh_days(spark, bronze, lake)

    bronze, lake = str(tmp_path / "bronze"), str(tmp_path / "lake")
    assert daily_silver.read_trades(spark, lake).count() == 0
    first = land(trade(1, "2024-03-01T10:00:00.000Z", 0.2), trade(2, "2024-03-02T10:00:00.000Z", "null"), trade(3, "2024-03-03T01:00:00.000Z", 0.2))
    assert first == ["2024-03-01", "2024-03-02", "2024-03-03"]
    before = {r.day: r.folder for r in daily_silver.read_manifest(spark, lake).collect()}
    assert land(trade(4, "2024-03-03T09:00:00.000Z", 0.5)) == ["2024-03-03"]
    after = {r.day: r.folder for r in daily_silver.read_manifest(spark, lake).collect()}
    assert [d for d in after if after[d] != before[d]] == ["2024-03-03"]
    # The missing price of a day that wasn't rewritten follows the new mean.
    assert {r.transaction_id: round(r.price_usd, 6) for r in daily_silver.read_trades(spark, lake).collect()} == {"t1": 0.2, "t2": 0.3, "t3": 0.2, "t4": 0.5}
    recent = daily_silver.read_trades(spark, lake, since="2024-03-03 08:00:00", until="2024-03-03 10:00:00")
    assert [r.transaction_id for r in recent.collect()] == ["t4"]
    assert {os.path.basename(os.path.dirname(f)) for f in recent.inputFiles()} == {"part=2024-03-03"}
