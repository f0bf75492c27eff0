"""The silver job: raw trades and tick envelopes to the two silver tables."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import silver
from ..session import ensure_utc
from ..sources.landing import read_bronze
from ..sources.snapshots import new_run_id, write_snapshot
from ..sources.tables import read_table, write_table


def bronze_records(spark: SparkSession, bronze_path: str) -> tuple[DataFrame, DataFrame]:
    """Raw trades and tick envelopes read with declared schemas from the
    moved bodies of the bronze table (no inference pass; the ``status``
    partition filter prunes the skipped files).  A missing bronze table is an
    error, so that it never empties silver."""
    b = read_bronze(spark, bronze_path, optional=False)
    records = silver.records_from_bodies(b.where(F.col("status") == "moved"))
    return silver.raw_transactions_from_records(records), silver.envelopes_from_records(records)


def write_silver(
    spark: SparkSession,
    raw_transactions: DataFrame,
    envelopes: DataFrame,
    lake: str,
    fmt: str = "parquet",
    export_root: str | None = None,
    run_id: str | None = None,
) -> dict[str, int]:
    """Clean and replace ``xlm_transactions`` and ``xlm_price_ticks`` (as new
    versions under ``lake``), export
    a run snapshot of the ticks from the written table, and return the rows
    written per table, counted while writing.

    Each task sorts its rows by event time before writing, so Parquet
    row-group statistics let time-range filters (recent ticks, report
    periods) skip row groups; the sort is local and adds no shuffle."""
    ensure_utc(spark)
    run_id = run_id or new_run_id()
    counts = {}
    for name, df in (
        (schemas.SILVER_TRANSACTIONS, silver.clean_transactions(raw_transactions)),
        (schemas.SILVER_TICKS, silver.clean_ticks(envelopes)),
    ):
        obs = Observation(name)
        counted = df.observe(obs, F.count(F.lit(1)).alias("n")).sortWithinPartitions("event_ts")
        write_table(counted, lake, name, fmt, run_id)
        counts[name] = int(obs.get.get("n", 0) or 0)
    if export_root is not None:
        ticks = read_table(spark, lake, schemas.SILVER_TICKS, fmt)
        write_snapshot(ticks, export_root, schemas.SILVER_TICKS, run_id)
    return counts


def row_counts(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """The counts a silver run reports, as ``table_name, row_count`` rows."""
    return spark.createDataFrame(sorted(counts.items()), "table_name string, row_count bigint")


def run_silver(
    spark: SparkSession, bronze_path: str, lake: str, export_root: str | None = None, fmt: str = "parquet",
    run_id: str | None = None,
) -> dict[str, int]:
    """The silver job over a bronze table: read the moved bodies with
    declared schemas, write both silver tables and report their row counts."""
    raw_tx, envelopes = bronze_records(spark, bronze_path)
    return write_silver(spark, raw_tx, envelopes, lake, fmt, export_root, run_id)
