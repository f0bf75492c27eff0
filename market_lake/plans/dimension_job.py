"""Applying a batch of user changes to the stored user dimension.

The dimension lives as run snapshots ``users__<run id>`` under a root; a
batch writes a whole new version next to the old ones and its rejected rows
as ``users_rejects__<run id>``.  Readers load the newest complete version, so
they see the dimension before or after a batch, never half of it, and the
same batch applied again writes an identical version.
"""

from pyspark.sql import DataFrame, SparkSession

from ..operators import dimension
from ..sources.snapshots import new_run_id, read_latest_snapshot, write_snapshot

USERS = "users"
REJECTS = "users_rejects"


def apply_user_updates(
    spark: SparkSession, root: str, updates: DataFrame, run_id: str | None = None, initial: DataFrame | None = None
) -> str:
    """Upsert ``updates`` into the newest users version under ``root``
    (``initial`` when there is none yet) and publish the result; returns
    the run id."""
    run_id = run_id or new_run_id()
    current = read_latest_snapshot(spark, root, USERS, optional=True, schema="user_id bigint, country_code string")
    if initial is not None and current.isEmpty():
        current = initial
    accepted, rejected = dimension.check_updates(updates)
    write_snapshot(rejected, root, REJECTS, run_id)
    write_snapshot(dimension.upsert_dimension(current, accepted), root, USERS, run_id)
    return run_id


def read_users(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version of the user dimension."""
    return read_latest_snapshot(spark, root, USERS)
