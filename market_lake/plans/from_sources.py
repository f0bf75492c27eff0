"""Each report and job of the lake, run over a folder of source tables.

Every function takes a session and the folder holding the source tables
(``trade_records``, ``tick_envelopes``, ``exchange_responses``,
``landing_files``, ``users``, ``user_updates``, ``export_files``, each stored
as ``<name>.parquet``) and returns a lazy DataFrame.  Jobs that must write
(bronze, snapshots, streams) write into a fresh folder under the session's
shared checkpoint folder and return what they read back.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.times import day_start
from ..operators import bronze, dimension, feeds, gold, market, serving, silver, tracing
from ..operators import snapshots as snapshot_ops
from ..session import ensure_utc, new_run_dir
from ..sources import snapshots
from ..sources.landing import read_bronze
from ..sources.tables import read_table, source_table, write_table
from ..streaming.common import arrival_slices
from . import daily_silver, dashboard, gold_job, ingest_job, price_days, refresh, silver_job


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return source_table(ensure_utc(spark), root, name)


def silver_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Silver trades cleaned from the raw trade records."""
    return silver.clean_transactions(_table(spark, root, "trade_records"))


def silver_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Silver price ticks cleaned from the tick envelopes."""
    return silver.clean_ticks(_table(spark, root, "tick_envelopes"))


def trades_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Gold hourly trade measures."""
    return gold.trades_hourly(silver_transactions(spark, root))


def trades_daily(spark: SparkSession, root: str) -> DataFrame:
    """Gold daily trade measures."""
    return gold.trades_daily(silver_transactions(spark, root))


def enrich_with_users(spark: SparkSession, root: str) -> DataFrame:
    """Silver trades with their trader's country."""
    return gold.enrich_with_users(silver_transactions(spark, root), _table(spark, root, "users"))


def trades_by_country_daily(spark: SparkSession, root: str) -> DataFrame:
    """Gold daily trade measures per country."""
    return gold.trades_by_country_daily(silver_transactions(spark, root), _table(spark, root, "users"))


def prices_hourly_by_exchange(spark: SparkSession, root: str) -> DataFrame:
    """Gold hourly price measures per exchange and quote currency."""
    return gold.prices_hourly_by_exchange(silver_ticks(spark, root))


def prices_daily_by_exchange(spark: SparkSession, root: str) -> DataFrame:
    """Gold daily price measures per exchange and quote currency."""
    return gold.prices_daily_by_exchange(silver_ticks(spark, root))


def approx_distinct_traders_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct traders per day."""
    return gold.approx_distinct_traders_daily(silver_transactions(spark, root))


def approx_price_quantiles_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated daily median and 95th percentile price per exchange."""
    return gold.approx_price_quantiles_daily(silver_ticks(spark, root))


# Report defaults: the period shown and the exchange selections of the charts.
REPORT_START = "2024-03-04"
REPORT_END = "2024-03-17"
CHART_EXCHANGES = ("binance", "kraken")
LIVE_EXCHANGES = ("kraken", "okx")
TABLE_EXCHANGES = ("binance", "okx", "bybit")


def period_kpis(spark: SparkSession, root: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Headline figures over the report period."""
    return serving.period_kpis(trades_daily(spark, root), start, end)


def country_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per-country totals over all days."""
    return serving.country_totals(trades_by_country_daily(spark, root))


def top_countries(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ten countries with the most notional."""
    return serving.top_countries(trades_by_country_daily(spark, root), n)


def date_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First and last trading day."""
    return serving.date_bounds(trades_daily(spark, root))


def distinct_exchanges(spark: SparkSession, root: str) -> DataFrame:
    """Exchanges offered by the price filter."""
    return serving.distinct_exchanges(prices_daily_by_exchange(spark, root))


def daily_in_range(spark: SparkSession, root: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Daily trade rows of the report period."""
    return serving.filter_date_range(trades_daily(spark, root), "day_ts", start, end)


def tail_hourly(spark: SparkSession, root: str, n: int = 25) -> DataFrame:
    """The latest hourly rows, oldest first."""
    return serving.tail_rows(trades_hourly(spark, root), "hour_ts", n)


def price_series_by_exchange(
    spark: SparkSession, root: str, start=REPORT_START, end=REPORT_END, exchanges=CHART_EXCHANGES
) -> DataFrame:
    """Hourly mean price per selected exchange over the report period."""
    hourly = serving.filter_date_range(prices_hourly_by_exchange(spark, root), "hour_ts", start, end)
    hourly = serving.filter_exchanges(hourly, exchanges)
    return serving.series(hourly, "hour_ts", "avg_price", by=("exchange", "quote_symbol"))


def recent_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Silver ticks of the last two hours before the newest tick."""
    return serving.recent_ticks(silver_ticks(spark, root))


def latest_price_by_exchange(spark: SparkSession, root: str) -> DataFrame:
    """Newest price per exchange within the recent window."""
    return serving.latest_price_by_exchange(recent_ticks(spark, root))


def ticks_for_exchanges(spark: SparkSession, root: str, exchanges=LIVE_EXCHANGES) -> DataFrame:
    """Recent ticks of the selected exchanges (window fixed over all of them)."""
    return serving.filter_exchanges(recent_ticks(spark, root), exchanges)


def prices_daily_in_range(
    spark: SparkSession, root: str, start=REPORT_START, end=REPORT_END, exchanges=TABLE_EXCHANGES
) -> DataFrame:
    """Daily exchange prices of the report period and selection."""
    daily = serving.filter_date_range(prices_daily_by_exchange(spark, root), "day_ts", start, end)
    return serving.filter_exchanges(daily, exchanges)


def coerce_tick_times(spark: SparkSession, root: str) -> DataFrame:
    """Tick envelopes with leniently read times; unreadable times dropped."""
    env = _table(spark, root, "tick_envelopes").select(
        "exchange", "event_ts", F.col("parsed.last_price").alias("last_price")
    )
    return serving.coerce_time(env, "event_ts", "event_utc").select("exchange", "event_utc", "last_price")


def preview_silver_trades(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first silver trades in a fixed, total order."""
    tx = silver_transactions(spark, root)
    order = [F.col(c).asc_nulls_first() for c in (
        "event_ts", "transaction_id", "user_id", "price_usd", "volume_xlm",
        "notional_usd", "asset_symbol", "schema_version",
    )]
    return serving.preview(tx, order, n)


def normalize_responses(spark: SparkSession, root: str) -> DataFrame:
    """Captured exchange responses normalised to prices and error codes."""
    return feeds.normalize_responses(_table(spark, root, "exchange_responses"))


def build_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Captured responses wrapped as tick envelopes."""
    return feeds.build_envelopes(_table(spark, root, "exchange_responses"))


def validate_feed(spark: SparkSession, root: str) -> DataFrame:
    """One validation row per captured response."""
    return feeds.validate_feed(normalize_responses(spark, root))


def feed_summary(spark: SparkSession, root: str) -> DataFrame:
    """Feed health counters per exchange and day."""
    return feeds.feed_summary(validate_feed(spark, root))


def capture_envelopes_json(spark: SparkSession, root: str) -> DataFrame:
    """Write envelopes built from the captured responses as JSON lines into
    a fresh landing folder and read them back with the envelope schema."""
    path = new_run_dir(spark, "landing")
    feeds.write_json_records(build_envelopes(spark, root), path)
    return spark.read.schema(schemas.TICK_ENVELOPE_DDL).json(path)


def _scanned(spark: SparkSession, root: str) -> DataFrame:
    return bronze.scan_landing(_table(spark, root, "landing_files"), bronze.DEFAULT_PATTERN)


def scan_landing(spark: SparkSession, root: str) -> DataFrame:
    """Top-level landing files matching the ingest pattern, each once."""
    return _scanned(spark, root)


def assign_partition(spark: SparkSession, root: str) -> DataFrame:
    """Valid landing files with their payload time and bronze date parts."""
    moved = bronze.classify_landing(_scanned(spark, root)).where(F.col("status") == "moved")
    return bronze.assign_partition(moved).select(
        "source_file", "file_mtime", "body", "event_utc", "from_payload", "year", "month", "day"
    )


def plan_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Dry run of an ingest pass into an empty bronze: files and targets."""
    return bronze.plan_ingest(_scanned(spark, root))


def ingest_capped_pass(spark: SparkSession, root: str, max_files: int = 200) -> DataFrame:
    """The files a pass capped at ``max_files`` takes, and how each ends."""
    taken = bronze.limit_batch(_scanned(spark, root), max_files)
    out = bronze.file_outcomes(taken, keep=("position",))
    return out.select("position", "source_file", "file_mtime", "status", "year", "month", "day")


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Scanned, moved and skipped counts of an uncapped pass."""
    return bronze.ingest_summary(bronze.file_outcomes(_scanned(spark, root)))


def landing_to_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Run one ingest pass into a fresh bronze table and read it back."""
    path = new_run_dir(spark, "bronze")
    ingest_job.landing_to_bronze(spark, _table(spark, root, "landing_files"), path)
    return read_bronze(spark, path, optional=False)


def _moved_bodies(spark: SparkSession, root: str) -> DataFrame:
    return bronze.classify_landing(_scanned(spark, root)).where(F.col("status") == "moved")


def silver_transactions_from_landing(spark: SparkSession, root: str) -> DataFrame:
    """Silver trades read straight from the valid landing bodies."""
    records = silver.records_from_bodies(_moved_bodies(spark, root))
    return silver.clean_transactions(silver.raw_transactions_from_records(records))


def silver_ticks_from_landing(spark: SparkSession, root: str) -> DataFrame:
    """Silver price ticks read straight from the valid landing bodies."""
    records = silver.records_from_bodies(_moved_bodies(spark, root))
    return silver.clean_ticks(silver.envelopes_from_records(records))


def silver_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows one silver run writes per table, counted during the writes."""
    lake = new_run_dir(spark, "lake")
    counts = silver_job.write_silver(
        spark, _table(spark, root, "trade_records"), _table(spark, root, "tick_envelopes"), lake
    )
    return silver_job.row_counts(spark, counts)


def landing_to_country_daily(spark: SparkSession, root: str) -> DataFrame:
    """Landing files through bronze, silver and gold to daily measures per
    country, writing each layer on the way in one session."""
    work = new_run_dir(spark, "lake")
    bronze_path, lake, export = f"{work}/bronze", f"{work}/lake", f"{work}/export"
    ingest_job.landing_to_bronze(spark, _table(spark, root, "landing_files"), bronze_path)
    raw_tx, envelopes = silver_job.bronze_records(spark, bronze_path)
    silver_job.write_silver(spark, raw_tx, envelopes, lake, export_root=export)
    gold_job.silver_to_gold(spark, lake, _table(spark, root, "users"), export)
    return read_table(spark, lake, schemas.GOLD_BY_COUNTRY_DAILY)


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot folder a reader loads per exported table."""
    return snapshot_ops.choose_snapshots(_table(spark, root, "export_files"))


def write_snapshot(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Export daily trade measures as a run snapshot in a fresh export root
    and read them back from the folder a reader would choose."""
    export = new_run_dir(spark, "export")
    snapshots.write_snapshot(trades_daily(spark, root), export, schemas.GOLD_DAILY, run_id or snapshots.new_run_id())
    return snapshots.read_latest_snapshot(spark, export, schemas.GOLD_DAILY)


def silver_to_gold(spark: SparkSession, root: str) -> DataFrame:
    """Run the silver and gold jobs into a fresh lake and list what the gold
    job published: one row per table with its snapshot and row count."""
    work = new_run_dir(spark, "lake")
    lake, export = f"{work}/lake", f"{work}/export"
    silver_job.write_silver(
        spark, _table(spark, root, "trade_records"), _table(spark, root, "tick_envelopes"), lake, export_root=export
    )
    gold_job.silver_to_gold(spark, lake, _table(spark, root, "users"), export)
    return snapshot_ops.choose_snapshots(snapshots.list_export_root(spark, export))


def silver_by_day(spark: SparkSession, root: str, passes: int = 3) -> DataFrame:
    """Silver trades of a lake whose landing folder fills up between runs; each
    run files the new files and cleans only the days they belong to."""
    work = new_run_dir(ensure_utc(spark), "silver-by-day")
    for files in arrival_slices(_table(spark, root, "landing_files"), "file_mtime", passes):
        ingest_job.landing_to_bronze(spark, files, f"{work}/bronze")
        daily_silver.refresh_days(spark, f"{work}/bronze", f"{work}/lake")
    return daily_silver.read_trades(spark, f"{work}/lake")


def infer_bronze_schema(spark: SparkSession, root: str) -> DataFrame:
    """Exploratory read of the valid landing bodies with one JSON schema
    inferred across trade and tick records."""
    work = new_run_dir(spark, "infer")
    _moved_bodies(spark, root).select(F.to_json(F.try_parse_json("body")).alias("value")).write.text(work)
    return spark.read.option("samplingRatio", "1.0").json(work)


def upsert_users(spark: SparkSession, root: str) -> DataFrame:
    """The user dimension after applying the batch of user updates."""
    accepted, _ = dimension.check_updates(_table(spark, root, "user_updates"))
    return dimension.upsert_dimension(_table(spark, root, "users"), accepted)


def country_daily_after_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Daily measures per country with the upserted dimension."""
    return gold.trades_by_country_daily(silver_transactions(spark, root), upsert_users(spark, root))


def dashboard_view(spark: SparkSession, root: str) -> DataFrame:
    """One refresh of the market report: the silver and gold jobs publish
    snapshots into a fresh export root, and every report section is read
    from the newest snapshots; one row per section row, as JSON."""
    work = new_run_dir(spark, "report")
    lake, export = f"{work}/lake", f"{work}/export"
    silver_job.write_silver(
        spark, _table(spark, root, "trade_records"), _table(spark, root, "tick_envelopes"), lake, export_root=export
    )
    gold_job.silver_to_gold(spark, lake, _table(spark, root, "users"), export)
    sections = dashboard.report(spark, export, REPORT_START, REPORT_END)
    sections["export_folders"] = snapshot_ops.choose_snapshots(_table(spark, root, "export_files"))
    return dashboard.report_rows(sections)


def refresh_cycle(spark: SparkSession, root: str, cycles: int = 3) -> DataFrame:
    """The scheduled cycle over a landing folder that fills up between
    cycles (the landing listing replayed in file-time order): ingest, silver
    and gold per cycle, with each stage's outcome."""
    work = new_run_dir(spark, "cycle")
    landing = f"{work}/landing"
    users = _table(spark, root, "users")
    results = []
    for i, part in enumerate(arrival_slices(_table(spark, root, "landing_files"), "file_mtime", cycles)):
        part.write.mode("append").parquet(landing)
        results.extend(refresh.run_cycle(
            spark, i + 1, spark.read.parquet(landing), f"{work}/bronze", f"{work}/lake", f"{work}/export", users,
            max_files=None,
        ))
    return refresh.results_frame(spark, results)


def vwap_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily volume-weighted average trade price."""
    return gold.vwap_daily(silver_transactions(spark, root))


def exchange_spread_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly spread of mean prices across exchanges per quote currency."""
    return gold.exchange_spread_hourly(prices_hourly_by_exchange(spark, root))


def duplicate_trades_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts of repeated trade ids in silver."""
    return gold.duplicate_trades_daily(silver_transactions(spark, root))


def clear_landing(spark: SparkSession, root: str) -> DataFrame:
    """File landing into a fresh bronze table and list what must stay in
    landing: every other file is safely in bronze and may be removed."""
    path = new_run_dir(spark, "bronze")
    files = _table(spark, root, "landing_files")
    ingest_job.landing_to_bronze(spark, files, path)
    return bronze.left_in_landing(files, read_bronze(spark, path, optional=False))


def reparse_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Price ticks read anew from the stored raw responses, published as the
    silver tick table of a fresh lake, beside the prices stored before."""
    ticks = silver.reparse_ticks(_table(spark, root, "tick_envelopes"))
    write_table(ticks.select(*silver.TICK_COLUMNS), new_run_dir(spark, "lake"), schemas.SILVER_TICKS)
    return ticks


def trades_against_market(spark: SparkSession, root: str) -> DataFrame:
    """Silver trades beside the exchange price in force at their moment."""
    return market.trades_against_market(silver_transactions(spark, root), silver_ticks(spark, root))


def silver_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The records that silver drops, written to a quarantine table with
    their reasons and read back."""
    lake = new_run_dir(spark, "lake")
    rejected = silver.rejected_records(_table(spark, root, "trade_records"), _table(spark, root, "tick_envelopes"))
    write_table(rejected, lake, schemas.SILVER_REJECTS)
    return read_table(spark, lake, schemas.SILVER_REJECTS)


def report_tables(
    spark: SparkSession, root: str, start=REPORT_START, end=REPORT_END, exchanges=TABLE_EXCHANGES, n: int = 25
) -> DataFrame:
    """The report's sample tables: the last rows of each rollup and of the
    recent ticks, within the period and exchanges chosen."""
    def days(df):
        return serving.filter_date_range(df, "day_ts", start, end)

    return serving.sample_tables({
        schemas.GOLD_HOURLY: trades_hourly(spark, root),
        schemas.GOLD_DAILY: days(trades_daily(spark, root)),
        schemas.GOLD_BY_COUNTRY_DAILY: days(trades_by_country_daily(spark, root)),
        schemas.GOLD_PRICE_DAILY: prices_daily_in_range(spark, root, start, end, exchanges),
        schemas.SILVER_TICKS: ticks_for_exchanges(spark, root, exchanges),
    }, n)


def feed_outages(spark: SparkSession, root: str) -> DataFrame:
    """When each exchange feed was down, and when it recovered."""
    return feeds.feed_outages(validate_feed(spark, root))


def expire_snapshots(spark: SparkSession, root: str, keep: int = 2) -> DataFrame:
    """Snapshot folders that newer runs have made superfluous."""
    return snapshot_ops.expired_snapshots(_table(spark, root, "export_files"), keep)


def unique_trades(spark: SparkSession, root: str) -> DataFrame:
    """Each silver trade once however often it was delivered, written as a
    table beside silver and read back."""
    tx = silver.clean_transactions(_table(spark, root, "trade_records"), keep=["arrived_at"])
    lake = new_run_dir(spark, "lake")
    write_table(silver.unique_trades(tx), lake, schemas.UNIQUE_TRADES)
    return read_table(spark, lake, schemas.UNIQUE_TRADES)


def daily_revisions(spark: SparkSession, root: str) -> DataFrame:
    """What the daily trade report said on each past day."""
    return gold.daily_revisions(silver.parse_event_time(_table(spark, root, "trade_records")))


def market_price_by_minute(spark: SparkSession, root: str) -> DataFrame:
    """The median price over all exchanges, minute by minute."""
    return market.price_by_minute(silver_ticks(spark, root))


def trace_landing(spark: SparkSession, root: str) -> DataFrame:
    """What became of every record in the landing files."""
    return tracing.trace_files(_scanned(spark, root), _table(spark, root, "users"))


def update_price_days(spark: SparkSession, root: str, published_at: str = "2024-03-25") -> DataFrame:
    """Publish exchange prices from the ticks that arrived before a day, add
    all others as a new batch, and return the days that this changed."""
    envelopes, lake = _table(spark, root, "tick_envelopes"), new_run_dir(spark, "lake")
    early = F.coalesce(F.col("arrived_at") < day_start(published_at), F.lit(False))
    for batch, part in enumerate((envelopes.where(early), envelopes.where(~early)), 1):
        price_days.add_ticks(spark, silver.clean_ticks(part), lake, batch)
    return price_days.read_prices(spark, lake, "day", batch=2)
