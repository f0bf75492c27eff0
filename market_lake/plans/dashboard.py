"""One refresh of the market report, served from the newest snapshots.

Every section is a small lazy DataFrame over the exported gold tables (and
the exported silver ticks), so any front end can render it.  Gold tables are
read from the folder a reader should use; ``pin_run`` keeps all sections on
one run.  A missing ticks snapshot leaves the price sections empty; a missing
gold snapshot is an error.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import serving
from ..sources.snapshots import read_latest_snapshot


def report(
    spark: SparkSession,
    export_root: str,
    start=None,
    end=None,
    exchanges=None,
    top_n: int = 10,
    tail_n: int = 25,
    pin_run: str | None = None,
) -> dict[str, DataFrame]:
    """The report's sections by name.  Without a range the whole span of
    the daily table is shown (its first and last day)."""
    def gold(name):
        return read_latest_snapshot(spark, export_root, name, pin_run=pin_run)

    hourly, daily, by_country = gold(schemas.GOLD_HOURLY), gold(schemas.GOLD_DAILY), gold(schemas.GOLD_BY_COUNTRY_DAILY)
    price_hourly = read_latest_snapshot(spark, export_root, schemas.GOLD_PRICE_HOURLY, optional=True, pin_run=pin_run,
                                        schema="hour_ts timestamp, exchange string, quote_symbol string, avg_price double, "
                                        "min_price double, max_price double, tick_count bigint")
    price_daily = read_latest_snapshot(spark, export_root, schemas.GOLD_PRICE_DAILY, optional=True, pin_run=pin_run,
                                       schema="day_ts timestamp, exchange string, quote_symbol string, avg_price double, "
                                       "min_price double, max_price double, tick_count bigint")
    ticks = read_latest_snapshot(spark, export_root, schemas.SILVER_TICKS, optional=True, pin_run=pin_run,
                                 schema=schemas.SILVER_TICK_DDL)
    if start is None or end is None:
        bounds = serving.date_bounds(daily).first()
        start = start if start is not None else bounds["first_day"]
        end = end if end is not None else bounds["last_day"]
    recent = serving.recent_ticks(ticks)
    return {
        "latest_prices": serving.latest_price_by_exchange(serving.filter_exchanges(recent, exchanges)),
        "live_ticks": serving.series(serving.filter_exchanges(recent, exchanges), "event_ts", "last_price", ("exchange",)),
        "kpis": serving.period_kpis(daily, start, end),
        "top_countries": serving.top_countries(by_country, top_n, start, end),
        "daily_price": serving.series(serving.filter_date_range(daily, "day_ts", start, end), "day_ts", "avg_price_usd"),
        "daily_volume": serving.series(serving.filter_date_range(daily, "day_ts", start, end), "day_ts", "total_volume_xlm"),
        "price_daily_by_exchange": serving.filter_exchanges(
            serving.filter_date_range(price_daily, "day_ts", start, end), exchanges),
        "price_hourly_by_exchange": serving.series(
            serving.filter_exchanges(serving.filter_date_range(price_hourly, "hour_ts", start, end), exchanges),
            "hour_ts", "avg_price", ("exchange", "quote_symbol")),
        "tail_hourly": serving.tail_rows(hourly, "hour_ts", tail_n),
        "tail_daily": serving.tail_rows(serving.filter_date_range(daily, "day_ts", start, end), "day_ts", tail_n),
        "tail_by_country_daily": serving.tail_rows(
            serving.filter_date_range(by_country, "day_ts", start, end), "day_ts", tail_n, ("country_code",)),
        "tail_price_daily": serving.tail_rows(
            serving.filter_exchanges(serving.filter_date_range(price_daily, "day_ts", start, end), exchanges),
            "day_ts", tail_n, ("exchange", "quote_symbol")),
        "tail_ticks": serving.tail_rows(
            serving.filter_exchanges(recent, exchanges), "event_ts", tail_n, ("exchange", "quote_symbol", "last_price")),
    }


def report_rows(sections: dict[str, DataFrame]) -> DataFrame:
    """All sections as one table of ``section, row`` (each row as JSON)."""
    out = None
    for name, df in sections.items():
        rows = df.select(F.lit(name).alias("section"), F.to_json(F.struct(*df.columns)).alias("row"))
        out = rows if out is None else out.unionByName(rows)
    return out
