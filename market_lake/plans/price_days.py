"""Published exchange prices kept by day: new ticks replace only their days.

Hourly and daily prices follow from the same stored sums, one folder for each
day and change. A small manifest, written anew as the last step of each run,
names the current folder of every day. So readers see all days of a batch or
none, and both tables always agree.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import gold
from ..session import ensure_utc
from ..sources.snapshots import new_run_id, read_latest_snapshot, write_snapshot

MANIFEST = "price_days"
#: For each day its folder and the batch that last changed it.
MANIFEST_DDL = "day string, folder string, batch bigint"
#: ``new_ticks`` are those that came with the day's last batch.
SUMS_DDL = f"{schemas.TICK_SUMS_DDL}, new_ticks bigint"


def read_manifest(spark: SparkSession, lake: str) -> DataFrame:
    """The days published so far."""
    return read_latest_snapshot(spark, lake, MANIFEST, optional=True, schema=MANIFEST_DDL)


def _read_sums(spark: SparkSession, days: DataFrame) -> DataFrame:
    folders = [f"{r.folder}/day={r.day}" for r in days.collect()]
    return spark.read.schema(SUMS_DDL).parquet(*folders) if folders else spark.createDataFrame([], SUMS_DDL)


def add_ticks(spark: SparkSession, ticks: DataFrame, lake: str, batch: int, run_id: str | None = None) -> list[str]:
    """Add a batch of silver ticks to the published prices and return the days
    it changed.

    Batches are numbered upwards. One that was added before, as after a restart,
    changes nothing. Neither does one without ticks.
    """
    ensure_utc(spark)
    run_id = run_id or new_run_id()
    known = read_manifest(spark, lake)
    if (known.agg(F.max("batch")).first()[0] or 0) >= batch:
        return []
    new = gold.tick_sums(ticks).withColumn("new_ticks", F.col("ticks")).persist()
    day = F.date_format("hour_ts", "yyyy-MM-dd")
    try:
        changed = sorted(r.day for r in new.select(day.alias("day")).distinct().collect())
        if not changed:
            return []
        old = _read_sums(spark, known.where(F.col("day").isin(changed))).withColumn("new_ticks", F.lit(0).cast("bigint"))
        folder = f"{lake.rstrip('/')}/{MANIFEST}-{run_id}"
        merged = gold.merge_tick_sums(old.unionByName(new), also=["new_ticks"]).withColumn("day", day)
        merged.hint("rebalance", "day").write.partitionBy("day").parquet(folder)
    finally:
        new.unpersist()
    state = spark.createDataFrame([(d, folder, batch) for d in changed], MANIFEST_DDL)
    write_snapshot(known.where(~F.col("day").isin(changed)).unionByName(state).coalesce(1), lake, MANIFEST, run_id)
    return changed


def read_prices(spark: SparkSession, lake: str, grain: str, batch: int | None = None) -> DataFrame:
    """Published prices per UTC hour or day, exchange and quote currency, with
    the ticks that came with each day's last batch. Given a ``batch``, only the
    days that it was the last to change."""
    days = read_manifest(spark, lake)
    return gold.prices_from_sums(_read_sums(spark, days if batch is None else days.where(F.col("batch") == batch)), grain, also=["new_ticks"])
