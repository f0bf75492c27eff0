"""Streaming price ticks: live price buckets, latest price and the recent
window, from tick envelopes arriving in any order of event time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import bucket
from ..operators.gold import tick_measures
from ..operators.serving import latest_price_by_exchange, recent_ticks
from ..operators.silver import clean_ticks
from .common import publish_version, read_published, start_merged_aggregate, trigger_kwargs


def start_price_buckets(
    envelopes: DataFrame,
    grain: str,
    out_root: str,
    name: str,
    checkpoint: str,
    trigger: str | None = "availableNow",
    watermark: str | None = None,
):
    """Keep per-bucket price measures per exchange and quote currency.

    Spark's state store holds one (sum, count, min, max) row per bucket,
    exchange and quote, so late ticks update their own bucket; each batch
    merges the buckets it changed into the published table.  With a
    ``watermark`` (such as ``"2 days"``) state older than it is dropped and
    later ticks for it are ignored; without one nothing is dropped.
    """
    ticks = clean_ticks(envelopes)
    col = {"hour": "hour_ts", "day": "day_ts"}[grain]
    if watermark is not None:
        ticks = ticks.withWatermark("event_ts", watermark)
        key = F.window("event_ts", f"1 {grain}")
        agg = ticks.groupBy(key, "exchange", "quote_symbol").agg(*tick_measures())
        agg = agg.select(F.col("window.start").alias(col), *[c for c in agg.columns if c != "window"])
    else:
        agg = ticks.groupBy(bucket(F.col("event_ts"), grain).alias(col), "exchange", "quote_symbol").agg(
            *tick_measures()
        )
    return start_merged_aggregate(agg, [col, "exchange", "quote_symbol"], out_root, name, checkpoint, trigger)


def start_latest_price(envelopes: DataFrame, out_root: str, name: str, checkpoint: str,
                       trigger: str | None = "availableNow"):
    """Keep the newest tick per exchange by event time (not arrival).

    The state is the greatest (time, price) per exchange and quote currency;
    each batch picks per exchange across its few quotes with the batch tie
    rules, so a late, older tick never replaces the latest one.
    """
    ticks = clean_ticks(envelopes)
    best = ticks.groupBy("exchange", "quote_symbol").agg(
        F.max(F.struct("event_ts", "last_price")).alias("_top")
    )

    def publish(state: DataFrame, batch_id: int) -> None:
        flat = state.select("exchange", "_top.event_ts", "_top.last_price", "quote_symbol")
        publish_version(latest_price_by_exchange(flat), out_root, name, batch_id)

    return (
        best.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_kwargs(trigger))
        .start()
    )


def start_recent_ticks(envelopes: DataFrame, out_root: str, name: str, checkpoint: str,
                       lookback_hours: int = 2, trigger: str | None = "availableNow"):
    """Keep the ticks of the last ``lookback_hours`` before the newest event
    time seen.  Each batch merges its valid ticks into the previous window
    and trims it, so the kept state is only the window itself; a late tick
    older than the window never enters it."""
    spark = envelopes.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        fresh = clean_ticks(batch)
        previous = read_published(spark, out_root, name, before_batch=batch_id)
        window = fresh if previous is None else previous.unionByName(fresh)
        publish_version(recent_ticks(window, lookback_hours), out_root, name, batch_id)

    return (
        envelopes.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_kwargs(trigger))
        .start()
    )



