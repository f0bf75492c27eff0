"""The batch jobs over real folders."""

import os
from market_lake.plans import dimension_job
from market_lake.sources.snapshots import list_export_root
from market_lake.operators.snapshots import choose_snapshots


def test_user_dimension_versions(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    users = spark.read.parquet(os.path.join(root, "users.parquet"))
    updates = spark.read.parquet(os.path.join(root, "user_updates.parquet"))
    dim = str(tmp_path / "dim")
    dimension_job.apply_user_updates(spark, dim, updates, "20240301T000000000000Z", initial=users)
    first = {tuple(r) for r in dimension_job.read_users(spark, dim).collect()}
    dimension_job.apply_user_updates(spark, dim, updates, "20240302T000000000000Z")
    second = {tuple(r) for r in dimension_job.read_users(spark, dim).collect()}
    assert first == second
    assert len(first) == len({k for k, _ in first})
    rejects = spark.read.parquet(f"{dim}/users_rejects__20240302T000000000000Z")
    assert rejects.where("reason IS NULL").count() == 0


def test_failed_stage_is_recorded_and_the_cycle_goes_on(spark, data_dir, tmp_path):
    from market_lake.plans import refresh

    root = os.path.join(data_dir, "odd")
    users = spark.read.parquet(os.path.join(root, "users.parquet"))
    broken = spark.createDataFrame([("xlm_a.json",)], "source_file string")
    places = [str(tmp_path / d) for d in ("b", "l", "e")]
    # Without a bronze table there is nothing to build silver from.
    first = {r.stage: r.ok for r in refresh.run_cycle(spark, 1, broken, *places, users)}
    assert first == {"ingest": False, "silver": False, "gold": False}
    landing = spark.read.parquet(os.path.join(root, "landing_files.parquet"))
    assert all(r.ok for r in refresh.run_cycle(spark, 2, landing, *places, users))
    third = {r.stage: r.ok for r in refresh.run_cycle(spark, 3, broken, *places, users)}
    assert third == {"ingest": False, "silver": True, "gold": True}
