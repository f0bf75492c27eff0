"""What became of each landing file, for finding records that a report lacks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import variants as V
from . import bronze, silver


def trace_files(files: DataFrame, users: DataFrame) -> DataFrame:
    """The fate of every record of the scanned landing files.

    ``record_no`` counts a file's JSON objects from 1. A file without any has
    one row, without number and id. The fates are ``skipped`` (not valid JSON),
    ``no_record``, ``counted`` (a trade in the measures per country),
    ``unknown_user`` (a silver trade that these leave out), ``tick`` (a silver
    price tick) and ``dropped``.

    Each body is parsed once. Spark broadcasts the user ids if they are few,
    and otherwise splits heavy traders in the join.
    """
    moved = F.col("status") == "moved"
    own = ["source_file", "file_mtime", "status"]
    values = bronze.classify_landing(files).select(*own, F.explode(F.array(F.when(moved, F.try_parse_json("body")))).alias("value"))
    v = F.col("value")
    items = F.when(V.is_object(v), F.array(v)).otherwise(F.filter(V.as_array(v), V.is_object))
    records = values.select(*own, F.posexplode_outer(items).alias("at", "record"))
    own += ["at", "record"]
    ticks = silver.flatten_ticks(silver.envelopes_from_records(records, own), own)
    is_tick = (F.col("schema_version") == "api_v1") & silver.is_valid_tick()
    own += ["is_tick"]
    trades = silver.parse_event_time(silver.raw_transactions_from_records(ticks.withColumn("is_tick", is_tick), own))
    mean = trades.select(F.avg("price_usd")).scalar()
    is_trade = F.col("transaction_id").isNotNull() & F.col("event_ts").isNotNull() & F.coalesce("price_usd", mean).isNotNull()
    known = users.select(F.col("user_id"), F.lit(True).alias("known")).where(F.col("user_id").isNotNull()).distinct()
    fate = (
        F.when(~moved, "skipped")
        .when(F.col("record").isNull(), "no_record")
        .when(is_trade & F.col("known"), "counted")
        .when(is_trade, "unknown_user")
        .when(F.col("is_tick"), "tick")
        .otherwise("dropped")
    )
    return trades.join(known, "user_id", "left").select(
        "source_file", "file_mtime", (F.col("at") + 1).alias("record_no"), "transaction_id", fate.alias("fate")
    )
