import os

import pytest

from market_lake.plans import from_sources as q
from market_lake.plans import reference_sql as ref

from helpers import assert_same_rows

CASES = [
    ("silver_row_counts", ref.SILVER_ROW_COUNTS_SQL),
    ("write_snapshot", ref.WRITE_SNAPSHOT_SQL),
    ("latest_snapshot", ref.LATEST_SNAPSHOT_SQL),
    ("landing_to_country_daily", ref.LANDING_TO_COUNTRY_DAILY_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, sf, name, sql):
    root = os.path.join(data_dir, sf)
    assert_same_rows(getattr(q, name)(spark, root), root, sql)
