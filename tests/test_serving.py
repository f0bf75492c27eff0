import os

import pytest

from market_lake.plans import from_sources as q
from market_lake.plans import reference_sql as ref

from helpers import assert_same_rows

CASES = [
    ("period_kpis", ref.PERIOD_KPIS_SQL),
    ("country_totals", ref.COUNTRY_TOTALS_SQL),
    ("top_countries", ref.TOP_COUNTRIES_SQL),
    ("date_bounds", ref.DATE_BOUNDS_SQL),
    ("distinct_exchanges", ref.DISTINCT_EXCHANGES_SQL),
    ("daily_in_range", ref.DAILY_IN_RANGE_SQL),
    ("tail_hourly", ref.TAIL_HOURLY_SQL),
    ("price_series_by_exchange", ref.PRICE_SERIES_BY_EXCHANGE_SQL),
    ("recent_ticks", ref.RECENT_TICKS_SQL),
    ("latest_price_by_exchange", ref.LATEST_PRICE_BY_EXCHANGE_SQL),
    ("ticks_for_exchanges", ref.TICKS_FOR_EXCHANGES_SQL),
    ("prices_daily_in_range", ref.PRICES_DAILY_IN_RANGE_SQL),
    ("coerce_tick_times", ref.COERCE_TICK_TIMES_SQL),
    ("preview_silver_trades", ref.PREVIEW_SILVER_TRADES_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, sf, name, sql):
    root = os.path.join(data_dir, sf)
    assert_same_rows(getattr(q, name)(spark, root), root, sql)
