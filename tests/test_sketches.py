"""Approximate aggregates checked against exact answers computed in Spark."""

import os

import pytest
from pyspark.sql import functions as F

from market_lake.functions.times import bucket
from market_lake.plans import from_sources as q


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_traders_within_five_percent(spark, data_dir, sf):
    root = os.path.join(data_dir, sf)
    tx = q.silver_transactions(spark, root)
    exact = tx.groupBy(bucket(F.col("event_ts"), "day").alias("day_ts")).agg(
        F.countDistinct("user_id").alias("exact"), F.count(F.lit(1)).alias("n")
    )
    got = q.approx_distinct_traders_daily(spark, root).join(exact, "day_ts", "full")
    rows = got.collect()
    assert rows and all(r.traders is not None and r.exact is not None for r in rows)
    for r in rows:
        assert abs(r.traders - r.exact) <= 0.05 * r.exact
        assert r.rows == r.n


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_price_quantiles_meet_rank_bounds(spark, data_dir, sf):
    root = os.path.join(data_dir, sf)
    keys = ["day_ts", "exchange", "quote_symbol"]
    ticks = q.silver_ticks(spark, root).withColumn("day_ts", bucket(F.col("event_ts"), "day"))
    est = q.approx_price_quantiles_daily(spark, root)
    joined = ticks.join(est, [ticks[k].eqNullSafe(est[k]) for k in keys]).select(
        *[ticks[k] for k in keys], "last_price", "p50", "p95", "tick_count"
    )
    stats = joined.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.first("tick_count").alias("tick_count"),
        *[F.sum((F.col("last_price") <= F.col(p)).cast("int")).alias(f"le_{p}") for p in ("p50", "p95")],
        *[F.sum((F.col("last_price") < F.col(p)).cast("int")).alias(f"lt_{p}") for p in ("p50", "p95")],
    )
    rows = stats.collect()
    assert len(rows) == est.count() == q.prices_daily_by_exchange(spark, root).count()
    for r in rows:
        assert r.n == r.tick_count
        for p, qv in (("p50", 0.5), ("p95", 0.95)):
            assert r[f"le_{p}"] / r.n >= qv - 0.01 - 1e-9
            assert r[f"lt_{p}"] / r.n <= qv + 0.01 + 1e-9
