import os

import pytest

from market_lake.operators import dimension
from market_lake.plans import from_sources as q
from market_lake.plans import reference_sql as ref

from helpers import assert_same_rows

CASES = [
    ("upsert_users", ref.UPSERT_USERS_SQL),
    ("country_daily_after_upsert", ref.COUNTRY_DAILY_AFTER_UPSERT_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, sf, name, sql):
    root = os.path.join(data_dir, sf)
    assert_same_rows(getattr(q, name)(spark, root), root, sql)


def test_upsert_inserts_replaces_rejects_and_is_idempotent(spark):
    current = spark.createDataFrame([(1, "BR"), (2, "US"), (3, "DE")], "user_id bigint, country_code string")
    updates = spark.createDataFrame(
        [(2, "CA"), (2, "CA"), (11, "IT"), (None, "FR"), (3, None), (5, "ES"), (5, "PT"), (1, " br")],
        "user_id bigint, country_code string",
    )
    accepted, rejected = dimension.check_updates(updates)
    once = dimension.upsert_dimension(current, accepted)
    twice = dimension.upsert_dimension(once, accepted)
    want = {(1, " br"), (2, "CA"), (3, "DE"), (11, "IT")}
    assert {tuple(r) for r in once.collect()} == want
    assert {tuple(r) for r in twice.collect()} == want
    reasons = sorted((r.user_id if r.user_id is not None else -1, r.reason) for r in rejected.collect())
    assert reasons == [(-1, "null_key"), (3, "null_value"), (5, "conflicting_values"), (5, "conflicting_values")]
