"""Declared schemas of the lake's records and tables.

Declaring schemas avoids an inference pass over raw JSON and keeps empty inputs
typed, so an empty bronze gives empty silver instead of a missing column.
"""

from pyspark.sql.types import StructType

#: A raw trade record as it arrives in a ``v1`` JSON file.
RAW_TRANSACTION_DDL = (
    "transaction_id string, user_id bigint, asset_symbol string, price_usd double, "
    "volume_xlm double, notional_usd double, event_ts string, schema_version string"
)

#: The price fields the producer extracted from an exchange response.
PARSED_DDL = "struct<last_price:double,quote_symbol:string,parse_error:string>"

#: An ``api_v1`` tick envelope, with the raw exchange response kept as text.
TICK_ENVELOPE_DDL = (
    "asset_symbol string, exchange string, url string, event_ts string, "
    f"parsed {PARSED_DDL}, response string, schema_version string"
)

#: A captured exchange response, one per poll of one venue.
RESPONSE_DDL = "exchange string, url string, event_ts timestamp, fetch_ok boolean, response string"

#: One file found in the landing folder.
LANDING_FILE_DDL = "source_file string, body string, file_mtime timestamp"

#: The bronze table: landing files with their ingest status and date partition.
BRONZE_DDL = (
    "source_file string, body string, file_mtime timestamp, status string, "
    "year string, month string, day string"
)

#: The user dimension.
USERS_DDL = "user_id bigint, country_code string"

#: Silver trades.
SILVER_TRANSACTION_DDL = (
    "transaction_id string, user_id bigint, asset_symbol string, price_usd double, "
    "volume_xlm double, notional_usd double, event_ts timestamp, schema_version string"
)

#: Silver price ticks.
SILVER_TICK_DDL = (
    "asset_symbol string, exchange string, url string, event_ts timestamp, "
    "last_price double, quote_symbol string, parse_error string, schema_version string"
)

#: Mergeable sums of trades and of ticks, from which all gold tables follow.
TRADE_SUMS_DDL = (
    "hour_ts timestamp, user_id bigint, price_sum double, priced bigint, volume double, notional double, trades bigint"
)
TICK_SUMS_DDL = (
    "hour_ts timestamp, exchange string, quote_symbol string, price_sum double, min_price double, max_price double, ticks bigint"
)

#: A file listing of an export folder.
LISTING_DDL = "path string, size_bytes bigint, modified_at timestamp"

#: Names of the silver and gold tables.
SILVER_TRANSACTIONS = "xlm_transactions"
SILVER_TICKS = "xlm_price_ticks"
SILVER_REJECTS = "xlm_rejects"
UNIQUE_TRADES = "xlm_unique_transactions"
TRADE_SUMS = "xlm_trade_sums"
TICK_SUMS = "xlm_tick_sums"
GOLD_HOURLY = "xlm_hourly"
GOLD_DAILY = "xlm_daily"
GOLD_BY_COUNTRY_DAILY = "xlm_by_country_daily"
GOLD_PRICE_HOURLY = "xlm_price_hourly_by_exchange"
GOLD_PRICE_DAILY = "xlm_price_daily_by_exchange"

#: Tables the export folder holds snapshots of.
EXPORTED_TABLES = (
    GOLD_HOURLY,
    GOLD_DAILY,
    GOLD_BY_COUNTRY_DAILY,
    GOLD_PRICE_HOURLY,
    GOLD_PRICE_DAILY,
    SILVER_TICKS,
)


def struct_of(ddl: str) -> StructType:
    """Turn a column DDL string into a ``StructType``."""
    return StructType.fromDDL(ddl)
