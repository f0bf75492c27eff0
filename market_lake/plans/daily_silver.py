"""Silver kept by day: a run cleans only the bronze days that changed.

The table's state is one small manifest, written anew by each run as its last
step. It names the folder that holds each bronze day, so a reader sees the
state before a run or after it, never a mix. Prices are stored as they came,
because the mean that fills missing ones moves with every new trade; the
manifest holds each day's price total, and readers fill the current mean.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import silver
from ..session import ensure_utc
from ..sources.landing import read_bronze
from ..sources.snapshots import new_run_id, read_latest_snapshot, write_snapshot

MANIFEST = "silver_days"
#: For each bronze day its folder, what the day's files looked like, the times
#: its trades and ticks span, and its price total.
MANIFEST_DDL = (
    "day string, folder string, files bigint, bytes bigint, first_trade timestamp, last_trade timestamp, "
    "first_tick timestamp, last_tick timestamp, price_sum double, priced bigint"
)
DAY = ("year", "month", "day")


def bronze_days(spark: SparkSession, bronze_path: str) -> dict[str, tuple[int, int]]:
    """Number and size of the files of each bronze day, from the storage's listing."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    pattern = hadoop.Path(f"{bronze_path.rstrip('/')}/status=moved/year=*/month=*/day=*")
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = {}
    for status in files.globStatus(pattern) or []:
        day = "-".join(part.split("=")[1] for part in status.getPath().toString().split("/")[-3:])
        size = files.getContentSummary(status.getPath())
        found[day] = size.getFileCount(), size.getLength()
    return found


def read_manifest(spark: SparkSession, lake: str) -> DataFrame:
    """The state of the silver days; empty before the first run."""
    return read_latest_snapshot(spark, lake, MANIFEST, optional=True, schema=MANIFEST_DDL)


def refresh_days(spark: SparkSession, bronze_path: str, lake: str, run_id: str | None = None) -> list[str]:
    """Clean the bronze days that are new or have other files than at the last
    run, and return them. Other days are neither read nor written."""
    ensure_utc(spark)
    run_id = run_id or new_run_id()
    known = read_manifest(spark, lake)
    seen = {r.day: (r.files, r.bytes) for r in known.select("day", "files", "bytes").collect()}
    now = bronze_days(spark, bronze_path)
    changed = sorted(day for day, size in now.items() if seen.get(day) != size)
    if not changed:
        return []
    # Partition filters, so Spark opens the folders of these days only.
    wanted = spark.createDataFrame([(*day.split("-"), day, *now[day]) for day in changed], "year string, month string, day string, part string, files bigint, bytes bigint")
    own = F.concat_ws("-", *DAY)
    bodies = read_bronze(spark, bronze_path, optional=False).where((F.col("status") == "moved") & own.isin(changed))
    records = silver.records_from_bodies(bodies.select("body", own.alias("part")), keep=["part"]).persist()
    folder = f"{lake.rstrip('/')}/{MANIFEST}-{run_id}"
    try:
        trades = silver.parse_event_time(silver.raw_transactions_from_records(records, keep=["part"]))
        ticks = silver.clean_ticks(silver.envelopes_from_records(records, keep=["part"]), keep=["part"])
        prices = trades.groupBy("part").agg(F.sum("price_usd").alias("price_sum"), F.count("price_usd").alias("priced"))
        kept = silver.require_fields(trades, ["transaction_id", "event_ts"])
        state = wanted.select("part", "files", "bytes").join(prices, "part", "left")
        for name, rows, kind in ((schemas.SILVER_TRANSACTIONS, kept, "trade"), (schemas.SILVER_TICKS, ticks, "tick")):
            # A crowded day is split over several tasks, each writing its rows in time order.
            rows.hint("rebalance", "part").sortWithinPartitions("part", "event_ts").write.partitionBy("part").parquet(f"{folder}/{name}")
            span = rows.groupBy("part").agg(F.min("event_ts").alias(f"first_{kind}"), F.max("event_ts").alias(f"last_{kind}"))
            state = state.join(span, "part", "left")
        state = state.withColumn("folder", F.lit(folder)).withColumnRenamed("part", "day").select(*known.columns)
        write_snapshot(known.where(~F.col("day").isin(changed)).unionByName(state).coalesce(1), lake, MANIFEST, run_id)
    finally:
        records.unpersist()
    return changed


def _rows(spark: SparkSession, days: DataFrame, table: str, kind: str, schema: str, since, until) -> DataFrame:
    first, last = F.col(f"first_{kind}"), F.col(f"last_{kind}")
    days = days.where(first.isNotNull())
    if since is not None:
        days = days.where(last >= F.lit(since))
    if until is not None:
        days = days.where(first < F.lit(until))
    folders = [f"{r.folder}/{table}/part={r.day}" for r in days.select("day", "folder").collect()]
    if not folders:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*folders)
    if since is not None:
        rows = rows.where(F.col("event_ts") >= F.lit(since))
    return rows if until is None else rows.where(F.col("event_ts") < F.lit(until))


def read_trades(spark: SparkSession, lake: str, since=None, until=None) -> DataFrame:
    """Silver trades from ``since`` up to before ``until``; only days with such trades are opened."""
    days = read_manifest(spark, lake)
    mean = days.select(F.try_divide(F.sum("price_sum"), F.sum("priced"))).scalar()
    trades = _rows(spark, days, schemas.SILVER_TRANSACTIONS, "trade", schemas.SILVER_TRANSACTION_DDL, since, until)
    return silver.require_fields(silver.impute_mean(trades, "price_usd", mean), ["price_usd"])


def read_ticks(spark: SparkSession, lake: str, since=None, until=None) -> DataFrame:
    """Silver price ticks from ``since`` up to before ``until``."""
    return _rows(spark, read_manifest(spark, lake), schemas.SILVER_TICKS, "tick", schemas.SILVER_TICK_DDL, since, until)
