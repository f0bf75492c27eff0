"""Serving operators: the report's filters, headline figures and samples.

They work on gold (and silver tick) tables and return small lazy DataFrames
for any front end.  Ranges compare the bare timestamp column with literal
bounds so that the filter reaches the Parquet scan.  ``None`` as a selection
means "everything" and an empty selection means "nothing", everywhere.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import parse_iso_ts


def _day(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def _midnight(d: dt.date) -> Column:
    return F.to_timestamp(F.lit(d.isoformat()))


def filter_date_range(df: DataFrame, col: str, start=None, end=None) -> DataFrame:
    """Keep whole UTC days from ``start`` to ``end``, both included:
    ``start 00:00 <= col < end + 1 day 00:00``.  A missing bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= _midnight(_day(start)))
    if end is not None:
        cond = cond & (F.col(col) < _midnight(_day(end) + dt.timedelta(days=1)))
    return df.where(cond)


def filter_exchanges(df: DataFrame, exchanges=None) -> DataFrame:
    """Keep rows whose exchange is one of ``exchanges`` exactly; ``None``
    keeps all rows and an empty selection keeps none."""
    if exchanges is None:
        return df
    exchanges = list(exchanges)
    if not exchanges:
        return df.where(F.lit(False))
    return df.where(F.col("exchange").isin(exchanges))


def recent_ticks(ticks: DataFrame, lookback_hours: int = 2) -> DataFrame:
    """Ticks at or after the newest tick time (of any exchange) minus the
    lookback.  The newest time is a scalar subquery in the same plan."""
    newest = ticks.select(F.max("event_ts")).scalar()
    return ticks.where(F.col("event_ts") >= newest - F.make_dt_interval(F.lit(0), F.lit(lookback_hours)))


def latest_price_by_exchange(ticks: DataFrame) -> DataFrame:
    """The newest tick of each exchange; ties go to the higher price, then to
    the quote currency ascending with nulls last.

    ``row_number() = 1`` lets Spark insert a per-partition group limit before
    the shuffle, so a dominant exchange sends one row per task, not all of
    its ticks.
    """
    w = Window.partitionBy("exchange").orderBy(
        F.col("event_ts").desc(), F.col("last_price").desc(), F.col("quote_symbol").asc_nulls_last()
    )
    return (
        ticks.select("exchange", "event_ts", "last_price", "quote_symbol")
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def period_kpis(daily: DataFrame, start=None, end=None) -> DataFrame:
    """One row of headline figures over the selected days: day count, trade
    count, volume and notional (0 when nothing is summed) and the unweighted
    mean of the daily mean prices (null when no day is selected)."""
    sel = filter_date_range(daily, "day_ts", start, end)
    return sel.agg(
        F.count(F.lit(1)).alias("days"),
        F.coalesce(F.sum("tx_count"), F.lit(0)).cast("bigint").alias("tx_count"),
        F.coalesce(F.sum("total_volume_xlm"), F.lit(0.0)).alias("total_volume_xlm"),
        F.coalesce(F.sum("total_notional_usd"), F.lit(0.0)).alias("total_notional_usd"),
        F.avg("avg_price_usd").alias("avg_price_usd"),
    )


def country_totals(by_country: DataFrame, start=None, end=None) -> DataFrame:
    """Notional, volume and trade count per country over the selected days;
    sums of nothing are 0."""
    sel = filter_date_range(by_country, "day_ts", start, end)
    return sel.groupBy("country_code").agg(
        F.coalesce(F.sum("total_notional_usd"), F.lit(0.0)).alias("total_notional_usd"),
        F.coalesce(F.sum("total_volume_xlm"), F.lit(0.0)).alias("total_volume_xlm"),
        F.coalesce(F.sum("tx_count"), F.lit(0)).cast("bigint").alias("tx_count"),
    )


def _ranked(df: DataFrame, order, n: int, name: str) -> DataFrame:
    """The first ``n`` rows in ``order`` numbered from 1.  The limit runs
    first (a top-k per task), so the numbering window sees only ``n`` rows."""
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(name), *df.columns)


def top_countries(by_country: DataFrame, n: int = 10, start=None, end=None) -> DataFrame:
    """The ``n`` countries with the most notional, ranked from 1; ties by
    country code ascending."""
    totals = country_totals(by_country, start, end)
    return _ranked(totals, [F.col("total_notional_usd").desc(), F.col("country_code").asc()], n, "rank")


def date_bounds(daily: DataFrame) -> DataFrame:
    """First and last day with data; both null for an empty table."""
    return daily.agg(
        F.to_date(F.min("day_ts")).alias("first_day"),
        F.to_date(F.max("day_ts")).alias("last_day"),
    )


def distinct_exchanges(prices: DataFrame) -> DataFrame:
    """Distinct non-null exchanges, numbered in ascending order."""
    ex = prices.select("exchange").where(F.col("exchange").isNotNull()).distinct()
    return ex.select(F.row_number().over(Window.orderBy("exchange")).cast("int").alias("position"), "exchange")


def tail_rows(df: DataFrame, key: str, n: int = 25, ties=()) -> DataFrame:
    """The ``n`` rows with the greatest ``key``, numbered oldest first.
    Rows with equal keys are ordered by the columns ``ties``."""
    order = [F.col(c) for c in (key, *ties)]
    last = df.orderBy(*(c.desc() for c in order)).limit(n)
    return last.select(F.row_number().over(Window.orderBy(*(c.asc() for c in order))).cast("int").alias("position"), *df.columns)


#: Columns of a sample row that tables name differently, and their names there.
SAMPLE_NAMES = {
    "ts": ("hour_ts", "day_ts", "event_ts"),
    "price": ("avg_price_usd", "avg_price", "last_price"),
    "row_count": ("tx_count", "tick_count"),
}
#: Columns of a sample row, with their types.
SAMPLE_COLUMNS = {
    "ts": "timestamp", "country_code": "string", "exchange": "string", "quote_symbol": "string", "price": "double", "min_price": "double",
    "max_price": "double", "total_volume_xlm": "double", "total_notional_usd": "double", "row_count": "bigint",
}


def sample_tables(tables: dict[str, DataFrame], n: int = 25) -> DataFrame:
    """The last ``n`` rows of each table in one common shape, oldest first.
    Columns that a table lacks are null."""
    out = None
    for name, df in tables.items():
        found = {c: next((x for x in SAMPLE_NAMES.get(c, (c,)) if x in df.columns), None) for c in SAMPLE_COLUMNS}
        shaped = df.select(*[(F.col(found[c]) if found[c] else F.lit(None)).cast(t).alias(c) for c, t in SAMPLE_COLUMNS.items()])
        last = tail_rows(shaped, "ts", n, ("country_code", "exchange", "quote_symbol", "price"))
        last = last.select(F.lit(name).alias("table_name"), "*")
        out = last if out is None else out.unionByName(last)
    return out


def preview(df: DataFrame, order, n: int = 10) -> DataFrame:
    """The first ``n`` rows in a fixed order, numbered from 1."""
    return _ranked(df, order, n, "position")


def series(df: DataFrame, x: str, y: str, by=()) -> DataFrame:
    """The data behind a chart: ``x``, the series keys and ``y``."""
    return df.select(x, *by, y)


def coerce_time(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Read a time column leniently (any ISO date or date-time, UTC when no
    zone) into ``dst`` and drop rows whose time cannot be read."""
    return df.withColumn(dst, parse_iso_ts(F.col(src))).where(F.col(dst).isNotNull())


def order_by_time(df: DataFrame, time_col: str, keys=()) -> DataFrame:
    """Ascending by time, then by the given keys (country, exchange, quote),
    for serving; stored files keep no order."""
    return df.orderBy(F.col(time_col).asc(), *[F.col(k).asc_nulls_last() for k in keys])
