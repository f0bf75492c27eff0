"""The scheduled refresh: ingest, silver, gold, repeated; a failed stage is
recorded and the cycle goes on, as the sequential loop it replaces did."""

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from . import gold_job, ingest_job, silver_job


@dataclass(frozen=True)
class StageResult:
    cycle: int
    stage: str
    ok: bool
    detail: str


def run_cycle(
    spark: SparkSession, cycle: int, landing, bronze_path: str, lake: str, export_root: str,
    users: DataFrame, max_files: int | None = None,
) -> list[StageResult]:
    """One cycle: an ingest pass (of at most ``max_files`` files, if given), the silver job over all of bronze,
    then the gold job.  Each stage's error is caught and reported."""
    results = []

    def stage(name, fn):
        try:
            detail = fn()
            results.append(StageResult(cycle, name, True, str(detail)))
        except Exception as e:
            results.append(StageResult(cycle, name, False, f"{type(e).__name__}: {e}"))

    stage("ingest", lambda: ingest_job.landing_to_bronze(spark, landing, bronze_path, max_files=max_files))

    def silver():
        raw_tx, envelopes = silver_job.bronze_records(spark, bronze_path)
        return silver_job.write_silver(spark, raw_tx, envelopes, lake, export_root=export_root)

    stage("silver", silver)
    stage("gold", lambda: sorted(gold_job.silver_to_gold(spark, lake, users, export_root)))
    return results


def run_cycles(
    spark: SparkSession, landing, bronze_path: str, lake: str, export_root: str, users: DataFrame,
    cycles: int, interval_seconds: float = 60.0, max_files: int | None = None,
) -> list[StageResult]:
    """Run ``cycles`` cycles, sleeping ``interval_seconds`` between them."""
    out = []
    for i in range(cycles):
        out.extend(run_cycle(spark, i + 1, landing, bronze_path, lake, export_root, users, max_files))
        if i + 1 < cycles:
            time.sleep(interval_seconds)
    return out


def results_frame(spark: SparkSession, results: list[StageResult]) -> DataFrame:
    return spark.createDataFrame(
        [(r.cycle, r.stage, r.ok, r.detail) for r in results], "cycle int, stage string, ok boolean, detail string"
    )
