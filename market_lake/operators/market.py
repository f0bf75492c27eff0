"""Trades beside the market: the exchange price in force at each trade."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _hour(ts: Column) -> Column:
    return F.floor(F.unix_seconds(ts) / 3600)


def sound_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks with a finite price above 0."""
    return ticks.where((F.col("last_price") > 0) & (F.col("last_price") < float("inf")))


def market_at(times: DataFrame, ticks: DataFrame, lookback_hours: int = 2) -> DataFrame:
    """The newest tick at or before each time, at most the lookback older.

    ``times`` has one column ``event_ts``. Returns the distinct times that
    have such a tick, with ``market_ts``, ``market_exchange`` and
    ``market_price``. Only finite prices above 0 count. Of ticks at one time
    the highest price counts, then the exchange first in binary order.

    Ticks are reduced to one per time, and the newest of each hour is carried
    into the hours that may look back to it. So every hour is solved on its
    own, over distinct times only, however many trades fall into it.
    """
    sound = sound_ticks(ticks)
    best = F.min(F.struct((-F.col("last_price")).alias("below"), "exchange")).alias("best")
    points = sound.groupBy("event_ts").agg(best).select(
        _hour(F.col("event_ts")).alias("hour"),
        "event_ts",
        F.struct(
            F.col("event_ts").alias("market_ts"),
            F.col("best.exchange").alias("market_exchange"),
            (-F.col("best.below")).alias("market_price"),
        ).alias("tick"),
    )
    newest = points.groupBy("hour").agg(F.max("tick").alias("tick"))
    carried = newest.select(
        F.explode(F.sequence(F.col("hour") + 1, F.col("hour") + lookback_hours)).alias("hour"),
        F.col("tick.market_ts").alias("event_ts"), "tick",
    )
    asked = times.distinct().select(_hour(F.col("event_ts")).alias("hour"), "event_ts", F.lit(True).alias("asked"))
    rows = asked.unionByName(points.unionByName(carried), allowMissingColumns=True)
    # The default frame takes in all rows of the same time.
    so_far = F.max("tick").over(Window.partitionBy("hour").orderBy("event_ts"))
    oldest = F.col("event_ts") - F.make_dt_interval(F.lit(0), F.lit(lookback_hours))
    return rows.withColumn("tick", so_far).where(F.col("asked") & (F.col("tick.market_ts") >= oldest)).select("event_ts", "tick.*")


def trades_against_market(trades: DataFrame, ticks: DataFrame, lookback_hours: int = 2) -> DataFrame:
    """Every silver trade with the market tick of its moment and the ratio of
    its price to the market's; these are null without a tick."""
    market = market_at(trades.select("event_ts"), ticks, lookback_hours)
    return trades.join(market, "event_ts", "left").select(
        "transaction_id", "user_id", "event_ts", "price_usd", "volume_xlm", "notional_usd",
        "market_ts", "market_exchange", "market_price", (F.col("price_usd") / F.col("market_price")).alias("price_ratio"),
    )


def price_by_minute(ticks: DataFrame, lookback_hours: int = 2) -> DataFrame:
    """One market price for each UTC minute with a tick: the median over the
    exchanges, each with its newest price.

    An exchange that falls silent keeps its last price until it is older than
    the lookback, counted from the minute's newest tick. Of an exchange's
    prices at one time the highest counts.

    Ticks are reduced to the last of each exchange and minute. These are then
    carried into the minutes up to the exchange's next one, so rows grow with
    minutes and exchanges, not with ticks.
    """
    minute, lookback = F.make_dt_interval(mins=F.lit(1)), F.make_dt_interval(hours=F.lit(lookback_hours))
    newest = F.max(F.struct("event_ts", "last_price")).alias("tick")
    last = sound_ticks(ticks).groupBy(F.date_trunc("minute", "event_ts").alias("minute_ts"), "exchange").agg(newest)
    # Each day is followed on its own; what it carries into the next one meets newer ticks below.
    following = F.lead("minute_ts").over(Window.partitionBy("exchange", F.to_date("minute_ts")).orderBy("minute_ts"))
    held = last.withColumn("until", F.least(following - minute, F.col("minute_ts") + lookback)).select(
        F.explode(F.sequence("minute_ts", "until", minute)).alias("minute_ts"), "exchange", "tick"
    )
    asked = last.groupBy("minute_ts").agg(F.max("tick.event_ts").alias("now"))
    current = held.join(asked, "minute_ts").where(F.col("tick.event_ts") >= F.col("now") - lookback)
    prices = current.groupBy("minute_ts", "exchange").agg(F.max("tick").getField("last_price").alias("price"))
    return prices.groupBy("minute_ts").agg(
        F.median("price").alias("price"), F.min("price").alias("min_price"), F.max("price").alias("max_price"), F.count(F.lit(1)).alias("exchanges")
    )
