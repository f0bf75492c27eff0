"""Gold rollups: time-bucketed trade and price measures.

Every rollup is one hash aggregation that Spark splits into a map-side partial
and a final step, so the shuffle carries one row per bucket and task whatever
the input size or key skew.  Buckets are UTC hours or days (the caller's
session must be in UTC); empty buckets are not filled.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import bucket

TRADE_MEASURES = ("avg_price_usd", "total_volume_xlm", "total_notional_usd", "tx_count")
TICK_MEASURES = ("avg_price", "min_price", "max_price", "tick_count")


def _bucket_name(grain: str) -> str:
    return {"hour": "hour_ts", "day": "day_ts"}[grain]


def trade_measures():
    """Plain mean price, summed volume and notional (null when all null) and
    a row count that includes repeated rows and rows with null amounts."""
    return [
        F.avg("price_usd").alias("avg_price_usd"),
        F.sum("volume_xlm").alias("total_volume_xlm"),
        F.sum("notional_usd").alias("total_notional_usd"),
        F.count(F.lit(1)).alias("tx_count"),
    ]


def tick_measures():
    """Mean, minimum, maximum and count of ``last_price``."""
    return [
        F.avg("last_price").alias("avg_price"),
        F.min("last_price").alias("min_price"),
        F.max("last_price").alias("max_price"),
        F.count(F.lit(1)).alias("tick_count"),
    ]


def rollup(df: DataFrame, grain: str, keys=(), measures=None, ts_col: str = "event_ts") -> DataFrame:
    """Aggregate ``measures`` per time bucket of ``grain`` and extra ``keys``."""
    name = _bucket_name(grain)
    return df.groupBy(bucket(F.col(ts_col), grain).alias(name), *keys).agg(*(measures or trade_measures()))


def trades_hourly(tx: DataFrame) -> DataFrame:
    """Trade measures per UTC hour."""
    return rollup(tx, "hour")


def trades_daily(tx: DataFrame) -> DataFrame:
    """Trade measures per UTC day."""
    return rollup(tx, "day")


def enrich_with_users(tx: DataFrame, users: DataFrame) -> DataFrame:
    """Attach ``country_code`` by an inner match on ``user_id``.

    No broadcast hint: Spark broadcasts the dimension when its size is known
    to be small, and adaptive execution switches to a broadcast at run time
    when the shuffled dimension turns out small; otherwise it stays a
    sort-merge join, which scales with the dimension.
    """
    joined = tx.join(users.select("user_id", "country_code"), on="user_id", how="inner")
    return joined.select(*tx.columns, "country_code")


def trades_by_country_daily(tx: DataFrame, users: DataFrame) -> DataFrame:
    """Trade measures per UTC day and trader country.

    Trades are first reduced to one partial row per (user, day), so the join
    with the dimension moves days x active users rows instead of every trade,
    and a single heavy trader costs one row per day.  Sums and counts of the
    partials give exactly the measures of the joined rows.
    """
    partial = tx.groupBy("user_id", bucket(F.col("event_ts"), "day").alias("day_ts")).agg(
        F.sum("price_usd").alias("_price_sum"),
        F.count("price_usd").alias("_price_n"),
        F.sum("volume_xlm").alias("_volume"),
        F.sum("notional_usd").alias("_notional"),
        F.count(F.lit(1)).alias("_rows"),
    )
    joined = enrich_with_users(partial, users)
    return joined.groupBy("day_ts", "country_code").agg(
        F.try_divide(F.sum("_price_sum"), F.sum("_price_n")).alias("avg_price_usd"),
        F.sum("_volume").alias("total_volume_xlm"),
        F.sum("_notional").alias("total_notional_usd"),
        F.sum("_rows").alias("tx_count"),
    )


def trade_sums(tx: DataFrame) -> DataFrame:
    """What the trades of each hour and trader add up to.

    Sums of any parts of the trades can be merged, and every trade table
    follows from them (``trades_from_sums``). ``priced`` counts the trades that
    have a price, so a mean for the others can be filled in later. Trades
    without a time only count towards that mean.
    """
    hour = bucket(F.col("event_ts"), "hour")
    return tx.groupBy(hour.alias("hour_ts"), F.when(hour.isNotNull(), F.col("user_id")).alias("user_id")).agg(
        F.sum("price_usd").alias("price_sum"),
        F.count("price_usd").alias("priced"),
        F.sum("volume_xlm").alias("volume"),
        F.sum("notional_usd").alias("notional"),
        F.count(F.lit(1)).alias("trades"),
    )


def merge_trade_sums(sums: DataFrame) -> DataFrame:
    """Sums of several parts of the trades as one."""
    return sums.groupBy("hour_ts", "user_id").agg(*[F.sum(c).alias(c) for c in ("price_sum", "priced", "volume", "notional", "trades")])


def trades_from_sums(sums: DataFrame, grain: str, users: DataFrame | None = None) -> DataFrame:
    """Trade measures per UTC hour or day, and per country when ``users`` is given.

    A trade without a price counts with the mean of all prices. A heavy trader
    brings one row per bucket to the join with the users, however many trades
    there are.
    """
    name = _bucket_name(grain)
    mean = sums.select(F.try_divide(F.sum("price_sum"), F.sum("priced"))).scalar()
    timed = sums.where(F.col("hour_ts").isNotNull() & mean.isNotNull()).withColumn("hour_ts", bucket(F.col("hour_ts"), grain))
    keys = [F.col("hour_ts").alias(name)]
    if users is not None:
        timed = enrich_with_users(merge_trade_sums(timed), users)
        keys.append(F.col("country_code"))
    prices = F.coalesce(F.sum("price_sum"), F.lit(0.0)) + F.coalesce(mean, F.lit(0.0)) * F.sum(F.col("trades") - F.col("priced"))
    return timed.groupBy(*keys).agg(
        F.try_divide(prices, F.sum("trades")).alias("avg_price_usd"),
        F.sum("volume").alias("total_volume_xlm"),
        F.sum("notional").alias("total_notional_usd"),
        F.sum("trades").alias("tx_count"),
    )


def tick_sums(ticks: DataFrame) -> DataFrame:
    """What the ticks of each hour, exchange and quote currency add up to."""
    return ticks.groupBy(bucket(F.col("event_ts"), "hour").alias("hour_ts"), "exchange", "quote_symbol").agg(
        F.sum("last_price").alias("price_sum"), F.min("last_price").alias("min_price"), F.max("last_price").alias("max_price"), F.count(F.lit(1)).alias("ticks")
    )


def merge_tick_sums(sums: DataFrame, grain: str = "hour", also=()) -> DataFrame:
    """Sums of several parts of the ticks as one, per UTC hour or day.
    ``also`` names further columns to add up."""
    return sums.groupBy(bucket(F.col("hour_ts"), grain).alias("hour_ts"), "exchange", "quote_symbol").agg(
        F.sum("price_sum").alias("price_sum"), F.min("min_price").alias("min_price"), F.max("max_price").alias("max_price"), F.sum("ticks").alias("ticks"),
        *[F.sum(c).alias(c) for c in also],
    )


def prices_from_sums(sums: DataFrame, grain: str, also=()) -> DataFrame:
    """Tick measures per UTC hour or day, exchange and quote currency.
    ``also`` names further columns to add up."""
    return merge_tick_sums(sums, grain, also).select(
        F.col("hour_ts").alias(_bucket_name(grain)),
        "exchange",
        "quote_symbol",
        (F.col("price_sum") / F.col("ticks")).alias("avg_price"),
        "min_price",
        "max_price",
        F.col("ticks").alias("tick_count"),
        *also,
    )


def prices_hourly_by_exchange(ticks: DataFrame, extra_keys=()) -> DataFrame:
    """Tick measures per UTC hour, exchange and quote currency.  USD and USDT
    stay apart; ``extra_keys`` (such as ``asset_symbol``) serve multi-asset data."""
    return rollup(ticks, "hour", ["exchange", "quote_symbol", *extra_keys], tick_measures())


def prices_daily_by_exchange(ticks: DataFrame, extra_keys=()) -> DataFrame:
    """Tick measures per UTC day, exchange and quote currency."""
    return rollup(ticks, "day", ["exchange", "quote_symbol", *extra_keys], tick_measures())


def approx_distinct_traders_daily(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null traders per day, with the
    exact row count.  The sketch is a fixed-size partial aggregate, so memory
    does not grow with the number of traders."""
    return tx.groupBy(bucket(F.col("event_ts"), "day").alias("day_ts")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("traders"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_price_quantiles_daily(ticks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of the tick price per day,
    exchange and quote currency (Greenwald-Khanna summaries merged across
    tasks; relative rank error about ``1 / accuracy``)."""
    return ticks.groupBy(
        bucket(F.col("event_ts"), "day").alias("day_ts"), "exchange", "quote_symbol"
    ).agg(
        F.percentile_approx("last_price", 0.5, accuracy).alias("p50"),
        F.percentile_approx("last_price", 0.95, accuracy).alias("p95"),
        F.count(F.lit(1)).alias("tick_count"),
    )


def vwap_daily(tx: DataFrame) -> DataFrame:
    """Volume-weighted average price per UTC day, next to the plain mean the
    gold tables carry.  Rows without a volume do not weigh in; a day whose
    volumes are all missing has a null VWAP."""
    weighted = F.when(F.col("volume_xlm").isNotNull(), F.col("price_usd") * F.col("volume_xlm"))
    return tx.groupBy(bucket(F.col("event_ts"), "day").alias("day_ts")).agg(
        F.try_divide(F.sum(weighted), F.sum(F.when(F.col("price_usd").isNotNull(), F.col("volume_xlm"))))
        .alias("vwap_usd"),
        F.avg("price_usd").alias("avg_price_usd"),
        F.sum("volume_xlm").alias("total_volume_xlm"),
        F.count(F.lit(1)).alias("tx_count"),
    )


def exchange_spread_hourly(prices_hourly: DataFrame) -> DataFrame:
    """Cross-venue dislocation per UTC hour and quote currency: how many
    exchanges quoted, their lowest and highest hourly mean price and the
    spread between them."""
    return prices_hourly.groupBy("hour_ts", "quote_symbol").agg(
        F.count(F.lit(1)).alias("exchanges"),
        F.min("avg_price").alias("low_avg_price"),
        F.max("avg_price").alias("high_avg_price"),
        (F.max("avg_price") - F.min("avg_price")).alias("spread"),
    )


def duplicate_trades_daily(tx: DataFrame) -> DataFrame:
    """Data quality per UTC day: rows, distinct trade ids and rows that repeat
    an id already seen that day.  Counting runs in two aggregation steps
    (per day and id, then per day), so a heavily repeated id costs one row
    per task."""
    per_id = tx.groupBy(bucket(F.col("event_ts"), "day").alias("day_ts"), "transaction_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_id.groupBy("day_ts").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.sum(F.col("_n") - 1).cast("bigint").alias("repeated_rows"),
    )


def daily_revisions(records: DataFrame) -> DataFrame:
    """What the daily trade measures said on each day that records arrived.

    ``records`` are raw trades with their time parsed and their ``arrived_at``.
    A day's run sees all records that arrived until its end, and fills missing
    prices with their mean. ``added`` counts the trades a day has gained since
    the run before.

    Records are reduced once, to sums per day of arrival and day of trade; all
    runs follow from running totals over these few rows.
    """
    kept = F.col("transaction_id").isNotNull() & F.col("event_ts").isNotNull()
    parts = records.where(F.col("arrived_at").isNotNull()).groupBy(
        F.to_date("arrived_at").alias("run_day"), F.when(kept, bucket(F.col("event_ts"), "day")).alias("day_ts")
    ).agg(
        F.sum("price_usd").alias("prices"),
        F.count("price_usd").alias("priced"),
        F.sum("volume_xlm").alias("total_volume_xlm"),
        F.sum("notional_usd").alias("total_notional_usd"),
        F.count(F.lit(1)).alias("tx_count"),
    )
    runs = parts.groupBy("run_day").agg(F.sum("prices").alias("prices"), F.sum("priced").alias("priced"))
    until = Window.orderBy("run_day")  # one row a day
    runs = runs.select("run_day", F.try_divide(F.sum("prices").over(until), F.sum("priced").over(until)).alias("mean"))
    per_day = Window.partitionBy("day_ts").orderBy("run_day")
    totals = [F.sum(c).over(per_day).alias(c) for c in ("prices", "priced", "total_volume_xlm", "total_notional_usd", "tx_count")]
    states = parts.where(F.col("day_ts").isNotNull()).select("day_ts", "run_day", F.lead("run_day").over(per_day).alias("next"), *totals)
    # A state holds in every run until the day's next records arrive.
    last = F.coalesce(F.date_sub("next", 1), runs.select(F.max("run_day")).scalar())
    seen = states.withColumn("run_day", F.explode(F.sequence("run_day", last))).join(runs.where(F.col("mean").isNotNull()), "run_day")
    prices = F.coalesce("prices", F.lit(0.0)) + F.col("mean") * (F.col("tx_count") - F.col("priced"))
    return seen.select(
        "run_day",
        "day_ts",
        (prices / F.col("tx_count")).alias("avg_price_usd"),
        "total_volume_xlm",
        "total_notional_usd",
        "tx_count",
        (F.col("tx_count") - F.coalesce(F.lag("tx_count").over(per_day), F.lit(0))).alias("added"),
    )
