"""The batch ingest job: one pass from the landing folder into bronze."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import bronze
from ..sources.landing import read_bronze, read_landing_folder, write_bronze


@dataclass(frozen=True)
class IngestResult:
    """Counters one pass reports."""

    scanned: int
    moved: int
    skipped: int


def plan_pass(
    files: DataFrame, existing: DataFrame | None, pattern: str = bronze.DEFAULT_PATTERN, max_files: int | None = None
) -> DataFrame:
    """The files one pass takes, with their outcome: scanned files not yet in
    bronze, capped to the first ``max_files`` in name order when given."""
    scanned = bronze.not_yet_ingested(bronze.scan_landing(files, pattern), existing)
    if max_files is not None:
        scanned = bronze.limit_batch(scanned, max_files).drop("position")
    return bronze.file_outcomes(scanned)


def already_filed(spark: SparkSession, files: DataFrame, bronze_path: str, pattern: str = bronze.DEFAULT_PATTERN) -> DataFrame | None:
    """The part of bronze that can hold any of ``files``: rejected files, and
    the days that these files belong to. Spark skips the folders of other days."""
    existing = read_bronze(spark, bronze_path)
    if existing is None:
        return None
    day = F.concat_ws("-", "year", "month", "day")
    days = bronze.assign_partition(files.where(bronze.is_scanned(pattern))).select(day).distinct().collect()
    return existing.where((F.col("status") == "skipped") | day.isin([d for d, in days]))


def landing_to_bronze(
    spark: SparkSession,
    landing,
    bronze_path: str,
    pattern: str = bronze.DEFAULT_PATTERN,
    max_files: int | None = None,
    dry_run: bool = False,
) -> IngestResult:
    """Run one ingest pass.

    ``landing`` is a landing folder path or an already listed landing
    DataFrame.  Files already in bronze (same name, time and body) are
    skipped, so a second pass adds nothing; landing files are left in place.
    A dry run writes nothing.  The counters are taken while writing, from the
    same pass over the files.
    """
    from pyspark.sql import Observation

    files = read_landing_folder(spark, landing, pattern) if isinstance(landing, str) else landing
    existing = already_filed(spark, files, bronze_path, pattern)
    outcomes = plan_pass(files, existing, pattern, max_files)
    if dry_run:
        row = bronze.ingest_summary(outcomes).first()
        return IngestResult(int(row["scanned"]), int(row["moved"]), int(row["skipped"]))
    obs = Observation("ingest")
    metrics = [
        F.count(F.lit(1)).alias("scanned"),
        F.count_if(F.col("status") == "moved").alias("moved"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
    ]
    write_bronze(outcomes, bronze_path, observe=(obs, metrics))
    got = obs.get
    return IngestResult(int(got["scanned"]), int(got["moved"]), int(got["skipped"]))
