"""Round trips through storage: snapshots, bronze passes and plan checks."""

import datetime as dt
import os

import pytest

from market_lake.plans import from_sources as q
from market_lake.plans import ingest_job
from market_lake.sources import snapshots


def test_reader_prefers_unsuffixed_then_newest_complete_run(spark, tmp_path):
    root = str(tmp_path / "export")
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,)], "x int")
    snapshots.write_snapshot(a, root, "xlm_daily", "20240301T000000000000Z")
    snapshots.write_snapshot(b, root, "xlm_daily", "20240302T000000000000Z")
    os.makedirs(os.path.join(root, "xlm_daily__20240303T000000000000Z"))
    assert [r.x for r in snapshots.read_latest_snapshot(spark, root, "xlm_daily").collect()] == [2]
    pinned = snapshots.read_latest_snapshot(spark, root, "xlm_daily", pin_run="20240301T000000000000Z")
    assert [r.x for r in pinned.collect()] == [1]
    with pytest.raises(Exception):
        snapshots.write_snapshot(a, root, "xlm_daily", "20240302T000000000000Z")
    spark.createDataFrame([(9,)], "x int").write.parquet(os.path.join(root, "xlm_daily"))
    assert [r.x for r in snapshots.read_latest_snapshot(spark, root, "xlm_daily").collect()] == [9]
    with pytest.raises(FileNotFoundError):
        snapshots.read_latest_snapshot(spark, root, "xlm_hourly")
    assert snapshots.read_latest_snapshot(spark, root, "xlm_hourly", optional=True) is None


def test_a_pass_opens_only_the_days_it_files(spark, tmp_path):
    def files(*days):
        rows = [(f"xlm_v1_{d}.json", f'{{"event_ts":"2024-03-{d}T10:00:00.000Z"}}') for d in days]
        return spark.createDataFrame(rows, "source_file string, body string").selectExpr("*", "timestamp'2024-04-01' AS file_mtime")

    path = str(tmp_path / "bronze")
    ingest_job.landing_to_bronze(spark, files("01", "02", "03"), path)
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")  # else the plan's text ends before the last day
    try:
        filed = ingest_job.already_filed(spark, files("02", "04"), path)
        assert [r.source_file for r in filed.collect()] == ["xlm_v1_02.json"]
        assert "2024-03-04" in _plan(filed).split("PartitionFilters:")[1].split("PushedFilters:")[0]
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert ingest_job.landing_to_bronze(spark, files("02", "04"), path).scanned == 1


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    plan = _plan(q.prices_daily_by_exchange(spark, root))
    assert "EqualTo(schema_version,api_v1)" in plan
    assert "response" not in plan.split("ReadSchema:")[1].split("\n")[0]
    for name in ("silver_transactions", "trades_by_country_daily", "normalize_responses", "assign_partition"):
        p = _plan(getattr(q, name)(spark, root))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p, name


def test_daily_range_prunes_row_groups(spark, tmp_path):
    df = spark.range(0, 1000).selectExpr("timestamp_seconds(id * 86400) AS day_ts", "id AS tx_count")
    df.write.parquet(str(tmp_path / "d"))
    from market_lake.operators import serving

    sel = serving.filter_date_range(spark.read.parquet(str(tmp_path / "d")), "day_ts", dt.date(1970, 1, 5), "1970-01-06")
    assert sel.count() == 2
    assert "GreaterThanOrEqual(day_ts" in _plan(sel)


def test_json_tree_scans(spark, tmp_path):
    from market_lake import schemas
    from market_lake.sources.json_files import scan_json_inferred, scan_json_typed

    day = tmp_path / "year=2024" / "month=03" / "day=01"
    day.mkdir(parents=True)
    (day / "xlm_v1_a.json").write_text('{"transaction_id":"t1","user_id":1,"price_usd":"0.5","event_ts":"x"}\n')
    (day / "xlm_api_b.json").write_text('{"exchange":"okx","parsed":{"last_price":0.1}}\n')
    typed = scan_json_typed(spark, str(tmp_path), schemas.RAW_TRANSACTION_DDL).collect()
    assert len(typed) == 2 and {r.transaction_id for r in typed} == {"t1", None}
    inferred = scan_json_inferred(spark, str(tmp_path))
    assert {"transaction_id", "exchange", "parsed"} <= set(inferred.columns)
