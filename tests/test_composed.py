"""Composed jobs checked against the batch answers they must reproduce."""

import json
import os

import pytest
from pyspark.sql import functions as F

from market_lake import schemas
from market_lake.operators import silver
from market_lake.plans import from_sources as q


@pytest.fixture()
def root(data_dir):
    return os.path.join(data_dir, "odd")


def test_inferred_bronze_schema_covers_both_record_kinds(spark, root):
    inferred = q.infer_bronze_schema(spark, root)
    assert {"transaction_id", "user_id", "exchange", "parsed", "schema_version"} <= set(inferred.columns)
    records = silver.records_from_bodies(q._moved_bodies(spark, root))
    typed = silver.raw_transactions_from_records(records)
    assert inferred.where(F.col("transaction_id").isNotNull()).count() == typed.where("transaction_id IS NOT NULL").count()


def test_report_sections_equal_direct_reports(spark, root):
    rows = q.dashboard_view(spark, root).collect()
    sections = {}
    for r in rows:
        sections.setdefault(r.section, []).append(json.loads(r.row))
    assert {"latest_prices", "kpis", "top_countries", "tail_hourly", "export_folders"} <= set(sections)
    kpi = q.period_kpis(spark, root).first()
    got = sections["kpis"][0]
    assert got["tx_count"] == kpi.tx_count and got["days"] == kpi.days
    assert got["total_volume_xlm"] == pytest.approx(kpi.total_volume_xlm)
    from market_lake.operators import serving

    period_top = serving.top_countries(q.trades_by_country_daily(spark, root), 10, q.REPORT_START, q.REPORT_END)
    assert [c["country_code"] for c in sorted(sections["top_countries"], key=lambda c: c["rank"])] == [
        r.country_code for r in period_top.orderBy("rank").collect()
    ]
    assert len(sections["tail_hourly"]) == min(25, q.trades_hourly(spark, root).count())


def test_refresh_cycle_ends_with_the_whole_landing_filed(spark, root):
    res = q.refresh_cycle(spark, root).collect()
    assert all(r.ok for r in res) and {r.cycle for r in res} == {1, 2, 3}
    last = [r for r in res if r.cycle == 3 and r.stage == "silver"][0].detail
    want_tx = q.silver_transactions_from_landing(spark, root).count()
    want_ticks = q.silver_ticks_from_landing(spark, root).count()
    assert f"'{schemas.SILVER_TRANSACTIONS}': {want_tx}" in last and f"'{schemas.SILVER_TICKS}': {want_ticks}" in last
    ingested = sum(int(r.detail.split("scanned=")[1].split(",")[0]) for r in res if r.stage == "ingest")
    assert ingested == q.scan_landing(spark, root).count()
