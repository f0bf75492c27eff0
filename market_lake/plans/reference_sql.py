"""Reference SQL for the lake's reports, written for DuckDB over the source
tables registered as views under their own names.

Each constant states, independently of the Spark code, what one report
returns; the tests run both and compare the rows.  Times are computed as
naive UTC values and returned as ``TIMESTAMPTZ`` so that no session time
zone changes a bucket.
"""

# Strict wire time: date 'T' time, 1-3 fraction digits, Z / +hh / +hhmm.
_WIRE_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,3}(Z|[+-]\d{2}(\d{2})?)$"
# Lenient ISO time; groups: date, hour, minute, second, fraction, zone.
_ISO_RE = (
    r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?"
    r"(Z|[+-]\d{2}(?::?\d{2})?)?)?$"
)


def _iso_canonical(x: str, regex: str) -> str:
    """SQL text turning a matching ISO string into a canonical zoned literal."""
    def g(i: int) -> str:
        return f"regexp_extract({x}, '{regex}', {i})"

    zone = g(6)
    return (
        f"(CASE WHEN {x} IS NOT NULL AND regexp_matches({x}, '{regex}') THEN "
        f"{g(1)} || ' ' || coalesce(nullif({g(2)}, ''), '00') || ':' || coalesce(nullif({g(3)}, ''), '00')"
        f" || ':' || coalesce(nullif({g(4)}, ''), '00') || '.' || rpad({g(5)}, 6, '0') || "
        f"CASE WHEN {zone} IN ('', 'Z') THEN '+00:00' "
        f"WHEN length({zone}) = 3 THEN {zone} || ':00' "
        f"WHEN length({zone}) = 5 THEN substr({zone}, 1, 3) || ':' || substr({zone}, 4, 2) "
        f"ELSE {zone} END END)"
    )


# The wire regex has no groups of the ISO shape, so strict times are checked
# with the wire regex and then read with the lenient canonical form.
def wire_ts_utc(x: str) -> str:
    """Naive-UTC timestamp of a strict wire time, else NULL."""
    return (
        f"(CASE WHEN regexp_matches({x}, '{_WIRE_RE}') THEN "
        f"try_cast({_iso_canonical(x, _ISO_RE)} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END)"
    )


def iso_ts_utc(x: str) -> str:
    """Naive-UTC timestamp of a lenient ISO time, else NULL."""
    return f"(try_cast({_iso_canonical(x, _ISO_RE)} AS TIMESTAMPTZ) AT TIME ZONE 'UTC')"


def tz(x: str) -> str:
    """Naive UTC value back to TIMESTAMPTZ."""
    return f"timezone('UTC', {x})"


SILVER_TRANSACTIONS_CTE = f"""
silver_tx_raw AS (
  SELECT transaction_id, CAST(user_id AS BIGINT) AS user_id, asset_symbol,
         coalesce(price_usd, (SELECT avg(price_usd) FROM trade_records)) AS price_usd,
         volume_xlm, notional_usd, {wire_ts_utc('event_ts')} AS ts_utc, schema_version
  FROM trade_records
),
silver_tx AS (
  SELECT * FROM silver_tx_raw
  WHERE transaction_id IS NOT NULL AND ts_utc IS NOT NULL AND price_usd IS NOT NULL
)"""

SILVER_TICKS_CTE = f"""
silver_ticks AS (
  SELECT asset_symbol, exchange, url, ts_utc, last_price, quote_symbol, parse_error, schema_version
  FROM (
    SELECT asset_symbol, exchange, url, {wire_ts_utc('event_ts')} AS ts_utc,
           parsed.last_price AS last_price, parsed.quote_symbol AS quote_symbol,
           parsed.parse_error AS parse_error, schema_version
    FROM tick_envelopes WHERE schema_version = 'api_v1'
  )
  WHERE ts_utc IS NOT NULL AND exchange IS NOT NULL AND last_price IS NOT NULL AND parse_error IS NULL
)"""

_TRADE_MEASURES = """avg(price_usd) AS avg_price_usd, sum(volume_xlm) AS total_volume_xlm,
  sum(notional_usd) AS total_notional_usd, CAST(count(*) AS BIGINT) AS tx_count"""

_TICK_MEASURES = """avg(last_price) AS avg_price, min(last_price) AS min_price,
  max(last_price) AS max_price, CAST(count(*) AS BIGINT) AS tick_count"""

SILVER_TRANSACTIONS_SQL = f"""WITH {SILVER_TRANSACTIONS_CTE}
SELECT transaction_id, user_id, asset_symbol, price_usd, volume_xlm, notional_usd,
       {tz('ts_utc')} AS event_ts, schema_version FROM silver_tx"""

SILVER_TICKS_SQL = f"""WITH {SILVER_TICKS_CTE}
SELECT asset_symbol, exchange, url, {tz('ts_utc')} AS event_ts, last_price, quote_symbol,
       parse_error, schema_version FROM silver_ticks"""

TRADES_HOURLY_SQL = f"""WITH {SILVER_TRANSACTIONS_CTE}
SELECT {tz("date_trunc('hour', ts_utc)")} AS hour_ts, {_TRADE_MEASURES}
FROM silver_tx GROUP BY date_trunc('hour', ts_utc)"""

TRADES_DAILY_CTE = f"""{SILVER_TRANSACTIONS_CTE},
daily AS (
  SELECT date_trunc('day', ts_utc) AS day_utc, {_TRADE_MEASURES}
  FROM silver_tx GROUP BY date_trunc('day', ts_utc)
)"""

TRADES_DAILY_SQL = f"""WITH {TRADES_DAILY_CTE}
SELECT {tz('day_utc')} AS day_ts, avg_price_usd, total_volume_xlm, total_notional_usd, tx_count
FROM daily"""

ENRICH_WITH_USERS_SQL = f"""WITH {SILVER_TRANSACTIONS_CTE}
SELECT t.transaction_id, t.user_id, t.asset_symbol, t.price_usd, t.volume_xlm, t.notional_usd,
       {tz('t.ts_utc')} AS event_ts, t.schema_version, u.country_code
FROM silver_tx t JOIN users u ON t.user_id = u.user_id"""

BY_COUNTRY_CTE = f"""{SILVER_TRANSACTIONS_CTE},
by_country AS (
  SELECT date_trunc('day', t.ts_utc) AS day_utc, u.country_code, {_TRADE_MEASURES}
  FROM silver_tx t JOIN users u ON t.user_id = u.user_id
  GROUP BY date_trunc('day', t.ts_utc), u.country_code
)"""

TRADES_BY_COUNTRY_DAILY_SQL = f"""WITH {BY_COUNTRY_CTE}
SELECT {tz('day_utc')} AS day_ts, country_code, avg_price_usd, total_volume_xlm,
       total_notional_usd, tx_count FROM by_country"""

PRICES_HOURLY_CTE = f"""{SILVER_TICKS_CTE},
prices_hourly AS (
  SELECT date_trunc('hour', ts_utc) AS hour_utc, exchange, quote_symbol, {_TICK_MEASURES}
  FROM silver_ticks GROUP BY date_trunc('hour', ts_utc), exchange, quote_symbol
)"""

PRICES_HOURLY_BY_EXCHANGE_SQL = f"""WITH {PRICES_HOURLY_CTE}
SELECT {tz('hour_utc')} AS hour_ts, exchange, quote_symbol, avg_price, min_price, max_price,
       tick_count FROM prices_hourly"""

PRICES_DAILY_CTE = f"""{SILVER_TICKS_CTE},
prices_daily AS (
  SELECT date_trunc('day', ts_utc) AS day_utc, exchange, quote_symbol, {_TICK_MEASURES}
  FROM silver_ticks GROUP BY date_trunc('day', ts_utc), exchange, quote_symbol
)"""

PRICES_DAILY_BY_EXCHANGE_SQL = f"""WITH {PRICES_DAILY_CTE}
SELECT {tz('day_utc')} AS day_ts, exchange, quote_symbol, avg_price, min_price, max_price,
       tick_count FROM prices_daily"""

_PERIOD = "day_utc >= TIMESTAMP '2024-03-04' AND day_utc < TIMESTAMP '2024-03-18'"

PERIOD_KPIS_SQL = f"""WITH {TRADES_DAILY_CTE}
SELECT CAST(count(*) AS BIGINT) AS days, CAST(coalesce(sum(tx_count), 0) AS BIGINT) AS tx_count,
       coalesce(sum(total_volume_xlm), 0.0) AS total_volume_xlm,
       coalesce(sum(total_notional_usd), 0.0) AS total_notional_usd,
       avg(avg_price_usd) AS avg_price_usd
FROM daily WHERE {_PERIOD}"""

COUNTRY_TOTALS_CTE = f"""{BY_COUNTRY_CTE},
totals AS (
  SELECT country_code, coalesce(sum(total_notional_usd), 0.0) AS total_notional_usd,
         coalesce(sum(total_volume_xlm), 0.0) AS total_volume_xlm,
         CAST(coalesce(sum(tx_count), 0) AS BIGINT) AS tx_count
  FROM by_country GROUP BY country_code
)"""

COUNTRY_TOTALS_SQL = f"""WITH {COUNTRY_TOTALS_CTE}
SELECT country_code, total_notional_usd, total_volume_xlm, tx_count FROM totals"""

TOP_COUNTRIES_SQL = f"""WITH {COUNTRY_TOTALS_CTE}
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_notional_usd DESC, country_code ASC) AS INTEGER) AS rank,
         country_code, total_notional_usd, total_volume_xlm, tx_count FROM totals
) WHERE rank <= 10"""

DATE_BOUNDS_SQL = f"""WITH {TRADES_DAILY_CTE}
SELECT CAST(min(day_utc) AS DATE) AS first_day, CAST(max(day_utc) AS DATE) AS last_day FROM daily"""

DISTINCT_EXCHANGES_SQL = f"""WITH {PRICES_DAILY_CTE}
SELECT CAST(row_number() OVER (ORDER BY exchange) AS INTEGER) AS position, exchange
FROM (SELECT DISTINCT exchange FROM prices_daily WHERE exchange IS NOT NULL)"""

DAILY_IN_RANGE_SQL = f"""WITH {TRADES_DAILY_CTE}
SELECT {tz('day_utc')} AS day_ts, avg_price_usd, total_volume_xlm, total_notional_usd, tx_count
FROM daily WHERE {_PERIOD}"""

TAIL_HOURLY_SQL = f"""WITH {SILVER_TRANSACTIONS_CTE},
hourly AS (
  SELECT date_trunc('hour', ts_utc) AS hour_utc, {_TRADE_MEASURES}
  FROM silver_tx GROUP BY date_trunc('hour', ts_utc)
),
last_hours AS (SELECT * FROM hourly ORDER BY hour_utc DESC LIMIT 25)
SELECT CAST(row_number() OVER (ORDER BY hour_utc) AS INTEGER) AS position, {tz('hour_utc')} AS hour_ts,
       avg_price_usd, total_volume_xlm, total_notional_usd, tx_count FROM last_hours"""

PRICE_SERIES_BY_EXCHANGE_SQL = f"""WITH {PRICES_HOURLY_CTE}
SELECT {tz('hour_utc')} AS hour_ts, exchange, quote_symbol, avg_price FROM prices_hourly
WHERE hour_utc >= TIMESTAMP '2024-03-04' AND hour_utc < TIMESTAMP '2024-03-18'
  AND exchange IN ('binance', 'kraken')"""

RECENT_TICKS_CTE = f"""{SILVER_TICKS_CTE},
recent AS (
  SELECT * FROM silver_ticks
  WHERE ts_utc >= (SELECT max(ts_utc) FROM silver_ticks) - INTERVAL 2 HOUR
)"""

_TICK_OUT = f"""asset_symbol, exchange, url, {tz('ts_utc')} AS event_ts, last_price, quote_symbol,
       parse_error, schema_version"""

RECENT_TICKS_SQL = f"""WITH {RECENT_TICKS_CTE}
SELECT {_TICK_OUT} FROM recent"""

LATEST_PRICE_BY_EXCHANGE_SQL = f"""WITH {RECENT_TICKS_CTE}
SELECT exchange, {tz('ts_utc')} AS event_ts, last_price, quote_symbol FROM (
  SELECT *, row_number() OVER (PARTITION BY exchange
           ORDER BY ts_utc DESC, last_price DESC, quote_symbol ASC NULLS LAST) AS rn
  FROM recent
) WHERE rn = 1"""

TICKS_FOR_EXCHANGES_SQL = f"""WITH {RECENT_TICKS_CTE}
SELECT {_TICK_OUT} FROM recent WHERE exchange IN ('kraken', 'okx')"""

PRICES_DAILY_IN_RANGE_SQL = f"""WITH {PRICES_DAILY_CTE}
SELECT {tz('day_utc')} AS day_ts, exchange, quote_symbol, avg_price, min_price, max_price, tick_count
FROM prices_daily WHERE {_PERIOD} AND exchange IN ('binance', 'okx', 'bybit')"""

COERCE_TICK_TIMES_SQL = f"""SELECT exchange, {tz('ts_utc')} AS event_utc, last_price FROM (
  SELECT exchange, {iso_ts_utc('event_ts')} AS ts_utc, parsed.last_price AS last_price
  FROM tick_envelopes
) WHERE ts_utc IS NOT NULL"""

PREVIEW_SILVER_TRADES_SQL = f"""WITH {SILVER_TRANSACTIONS_CTE},
first_rows AS (
  SELECT * FROM silver_tx ORDER BY ts_utc ASC NULLS FIRST, transaction_id ASC NULLS FIRST,
    user_id ASC NULLS FIRST, price_usd ASC NULLS FIRST, volume_xlm ASC NULLS FIRST,
    notional_usd ASC NULLS FIRST, asset_symbol ASC NULLS FIRST, schema_version ASC NULLS FIRST
  LIMIT 10
)
SELECT CAST(row_number() OVER (ORDER BY ts_utc ASC NULLS FIRST, transaction_id ASC NULLS FIRST,
    user_id ASC NULLS FIRST, price_usd ASC NULLS FIRST, volume_xlm ASC NULLS FIRST,
    notional_usd ASC NULLS FIRST, asset_symbol ASC NULLS FIRST, schema_version ASC NULLS FIRST) AS INTEGER)
    AS position, transaction_id, user_id, asset_symbol, price_usd, volume_xlm, notional_usd,
    {tz('ts_utc')} AS event_ts, schema_version
FROM first_rows"""

# A string holding a number (sign, decimal or exponent form, NaN, Infinity).
_NUMBER_TEXT_RE = r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[nN][aA][nN]|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])\s*$"


def _price(j: str) -> str:
    """SQL reading a JSON value (DuckDB JSON) as a lenient price."""
    return (
        f"(CASE WHEN json_type({j}) = 'VARCHAR' AND regexp_matches({j} ->> '$', '{_NUMBER_TEXT_RE}') "
        f"THEN try_cast(trim({j} ->> '$') AS DOUBLE) "
        f"WHEN json_type({j}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast({j} ->> '$' AS DOUBLE) END)"
    )


NORMALIZED_CTE = f"""
resp AS (
  SELECT lower(trim(exchange)) AS exchange, url, event_ts, fetch_ok, response,
         CASE WHEN json_valid(response) AND json_type(CAST(response AS JSON)) = 'OBJECT'
              THEN CAST(response AS JSON) END AS j
  FROM exchange_responses
),
parts AS (
  SELECT *,
    j -> '$.result' AS k_result,
    (j -> '$.result') -> ('$."' || json_keys(j -> '$.result')[1] || '"') AS k_ticker,
    j -> '$.data' AS o_data,
    j -> '$.result' AS b_result
  FROM resp
),
norm AS (
  SELECT exchange, url, event_ts, fetch_ok, response,
  CASE
    WHEN exchange IS NULL OR exchange NOT IN ('binance', 'kraken', 'okx', 'bybit') THEN 'unknown_exchange'
    WHEN j IS NULL THEN 'payload_not_dict'
    WHEN exchange = 'kraken' AND json_type(j, '$.error') = 'ARRAY' AND json_array_length(j, '$.error') > 0
      THEN 'kraken_error=''' || CASE WHEN json_type(j, '$.error[0]') = 'VARCHAR' THEN j ->> '$.error[0]'
                                      ELSE CAST(j -> '$.error[0]' AS VARCHAR) END || ''''
    WHEN exchange = 'kraken' AND NOT coalesce(json_type(k_result) = 'OBJECT' AND len(json_keys(k_result)) > 0, false)
      THEN 'kraken_missing_result'
    WHEN exchange = 'kraken' AND coalesce(json_type(k_ticker), '') <> 'OBJECT' THEN 'kraken_ticker_not_dict'
    WHEN exchange = 'kraken' AND NOT coalesce(json_type(k_ticker, '$.c') = 'ARRAY' AND json_array_length(k_ticker, '$.c') > 0, false)
      THEN 'kraken_missing_close'
    WHEN exchange = 'okx' AND NOT coalesce(json_type(o_data) = 'ARRAY' AND json_array_length(o_data) > 0, false)
      THEN 'okx_missing_data'
    WHEN exchange = 'okx' AND coalesce(json_type(o_data, '$[0]'), '') <> 'OBJECT' THEN 'okx_data0_not_dict'
    WHEN exchange = 'bybit' AND coalesce(json_type(b_result), '') <> 'OBJECT' THEN 'bybit_missing_result'
    WHEN exchange = 'bybit' AND NOT coalesce(json_type(b_result, '$.list') = 'ARRAY' AND json_array_length(b_result, '$.list') > 0, false)
      THEN 'bybit_missing_list'
    WHEN exchange = 'bybit' AND coalesce(json_type(b_result, '$.list[0]'), '') <> 'OBJECT' THEN 'bybit_list0_not_dict'
  END AS parse_error,
  CASE exchange
    WHEN 'binance' THEN {_price("j -> '$.lastPrice'")}
    WHEN 'kraken' THEN {_price("k_ticker -> '$.c[0]'")}
    WHEN 'okx' THEN {_price("o_data -> '$[0].last'")}
    WHEN 'bybit' THEN {_price("b_result -> '$.list[0].lastPrice'")}
  END AS raw_price,
  CASE exchange WHEN 'kraken' THEN 'USD' ELSE 'USDT' END AS raw_quote
  FROM parts
),
normalized AS (
  SELECT exchange, url, event_ts, fetch_ok, response, parse_error,
         CASE WHEN parse_error IS NULL THEN raw_price END AS last_price,
         CASE WHEN parse_error IS NULL THEN raw_quote END AS quote_symbol
  FROM norm
)"""

NORMALIZE_RESPONSES_SQL = f"""WITH {NORMALIZED_CTE}
SELECT exchange, event_ts, fetch_ok, last_price, quote_symbol, parse_error FROM normalized"""

VALIDATED_CTE = f"""{NORMALIZED_CTE},
validated AS (
  SELECT exchange, event_ts, fetch_ok, last_price, parse_error,
         coalesce(fetch_ok, false) AND last_price IS NOT NULL AND parse_error IS NULL AS passed
  FROM normalized
)"""

VALIDATE_FEED_SQL = f"""WITH {VALIDATED_CTE}
SELECT exchange, event_ts, fetch_ok, last_price, parse_error, passed FROM validated"""

FEED_SUMMARY_SQL = f"""WITH {VALIDATED_CTE}
SELECT exchange, CAST(timezone('UTC', event_ts) AS DATE) AS day, CAST(count(*) AS BIGINT) AS scanned,
       CAST(count(*) FILTER (WHERE fetch_ok) AS BIGINT) AS succeeded,
       CAST(count(*) FILTER (WHERE NOT fetch_ok) AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE NOT passed) AS BIGINT) AS validate_failed
FROM validated GROUP BY exchange, CAST(timezone('UTC', event_ts) AS DATE)"""

BUILD_ENVELOPES_SQL = f"""WITH {NORMALIZED_CTE}
SELECT 'XLM' AS asset_symbol, exchange, url,
       strftime(timezone('UTC', event_ts), '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS event_ts,
       {{'last_price': last_price, 'quote_symbol': quote_symbol, 'parse_error': parse_error}} AS parsed,
       response, 'api_v1' AS schema_version
FROM normalized"""

# A landing body is valid when it is one strict JSON value: DuckDB's parser
# rejects trailing text and byte-order marks but accepts repeated keys and
# bare NaN/Infinity, so those are tested separately (keys at the top level
# and in the nested parsed/response objects).
_BARE_NON_NUMBER = r"[:\[,]\s*-?(NaN|Infinity)\s*[,}\]]"


def _unique_keys(j: str) -> str:
    return f"coalesce(len(json_keys({j})) = len(list_distinct(json_keys({j}))), true)"


SCANNED_CTE = r"""
scanned AS (
  SELECT DISTINCT source_file, body, file_mtime FROM landing_files
  WHERE source_file NOT LIKE '%/%' AND regexp_matches(source_file, '^xlm_.*\.json$')
)"""

OUTCOMES_CTE = f"""{SCANNED_CTE},
classified AS (
  SELECT *,
    CASE WHEN json_valid(body) AND NOT regexp_matches(body, '{_BARE_NON_NUMBER}')
          AND {_unique_keys("CAST(body AS JSON)")}
          AND {_unique_keys("CAST(body AS JSON) -> '$.parsed'")}
          AND {_unique_keys("CAST(body AS JSON) -> '$.response'")}
         THEN 'moved' ELSE 'skipped' END AS status
  FROM scanned
),
dated AS (
  SELECT *,
    CASE WHEN status = 'moved' AND json_type(CAST(body AS JSON)) = 'OBJECT'
          AND json_type(CAST(body AS JSON), '$.event_ts') = 'VARCHAR'
         THEN {iso_ts_utc("(CAST(body AS JSON) ->> '$.event_ts')")} END AS event_naive
  FROM classified
),
outcomes AS (
  SELECT source_file, body, file_mtime, status, event_naive,
    CASE WHEN status = 'moved' THEN strftime(coalesce(event_naive, timezone('UTC', file_mtime)), '%Y') END AS year,
    CASE WHEN status = 'moved' THEN strftime(coalesce(event_naive, timezone('UTC', file_mtime)), '%m') END AS month,
    CASE WHEN status = 'moved' THEN strftime(coalesce(event_naive, timezone('UTC', file_mtime)), '%d') END AS day
  FROM dated
)"""

SCAN_LANDING_SQL = f"""WITH {SCANNED_CTE}
SELECT source_file, body, file_mtime FROM scanned"""

ASSIGN_PARTITION_SQL = f"""WITH {OUTCOMES_CTE}
SELECT source_file, file_mtime, body, {tz('event_naive')} AS event_utc, event_naive IS NOT NULL AS from_payload,
       year, month, day
FROM outcomes WHERE status = 'moved'"""

PLAN_INGEST_SQL = f"""WITH {OUTCOMES_CTE}
SELECT source_file, file_mtime, 'year=' || year || '/month=' || month || '/day=' || day || '/' || source_file AS target
FROM outcomes WHERE status = 'moved'"""

INGEST_CAPPED_PASS_SQL = f"""WITH {OUTCOMES_CTE},
taken AS (SELECT * FROM outcomes ORDER BY source_file, file_mtime, body LIMIT 200)
SELECT CAST(row_number() OVER (ORDER BY source_file, file_mtime, body) AS INTEGER) AS position,
       source_file, file_mtime, status, year, month, day
FROM taken"""

INGEST_SUMMARY_SQL = f"""WITH {OUTCOMES_CTE}
SELECT CAST(count(*) AS BIGINT) AS scanned, CAST(count(*) FILTER (WHERE status = 'moved') AS BIGINT) AS moved,
       CAST(count(*) FILTER (WHERE status = 'skipped') AS BIGINT) AS skipped
FROM outcomes"""

LANDING_TO_BRONZE_SQL = f"""WITH {OUTCOMES_CTE}
SELECT source_file, body, file_mtime, status, year, month, day FROM outcomes"""


def _field(rec: str, path: str, kind: str) -> str:
    if kind == "string":
        return f"CASE WHEN json_type({rec}, '{path}') = 'VARCHAR' THEN {rec} ->> '{path}' END"
    if kind == "integer":
        return f"CASE WHEN json_type({rec}, '{path}') IN ('BIGINT', 'UBIGINT') THEN CAST({rec} ->> '{path}' AS BIGINT) END"
    return (
        f"CASE WHEN json_type({rec}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
        f"THEN CAST({rec} ->> '{path}' AS DOUBLE) END"
    )


RECORDS_CTE = f"""{OUTCOMES_CTE},
bodies AS (SELECT CAST(body AS JSON) AS j FROM outcomes WHERE status = 'moved'),
records AS (
  SELECT j AS rec FROM bodies WHERE json_type(j) = 'OBJECT'
  UNION ALL
  SELECT e AS rec FROM (SELECT unnest(CAST(j AS JSON[])) AS e FROM bodies WHERE json_type(j) = 'ARRAY')
  WHERE json_type(e) = 'OBJECT'
)"""

_TX_FIELDS = (
    ("transaction_id", "string"),
    ("user_id", "integer"),
    ("asset_symbol", "string"),
    ("price_usd", "number"),
    ("volume_xlm", "number"),
    ("notional_usd", "number"),
    ("event_ts", "string"),
    ("schema_version", "string"),
)

SILVER_TRANSACTIONS_FROM_LANDING_CTE = f"""{RECORDS_CTE},
landing_tx AS (
  SELECT {", ".join(f"{_field('rec', '$.' + n, k)} AS {n}" for n, k in _TX_FIELDS)} FROM records
),
landing_silver_raw AS (
  SELECT transaction_id, user_id, asset_symbol,
         coalesce(price_usd, (SELECT avg(price_usd) FROM landing_tx)) AS price_usd,
         volume_xlm, notional_usd, {wire_ts_utc('event_ts')} AS ts_utc, schema_version
  FROM landing_tx
),
landing_silver AS (
  SELECT * FROM landing_silver_raw
  WHERE transaction_id IS NOT NULL AND ts_utc IS NOT NULL AND price_usd IS NOT NULL
)"""

SILVER_TRANSACTIONS_FROM_LANDING_SQL = f"""WITH {SILVER_TRANSACTIONS_FROM_LANDING_CTE}
SELECT transaction_id, user_id, asset_symbol, price_usd, volume_xlm, notional_usd,
       {tz('ts_utc')} AS event_ts, schema_version FROM landing_silver"""

SILVER_TICKS_FROM_LANDING_SQL = f"""WITH {RECORDS_CTE},
env AS (
  SELECT {_field('rec', '$.asset_symbol', 'string')} AS asset_symbol,
         {_field('rec', '$.exchange', 'string')} AS exchange,
         {_field('rec', '$.url', 'string')} AS url,
         {_field('rec', '$.event_ts', 'string')} AS event_ts,
         {_field('rec', '$.parsed.last_price', 'number')} AS last_price,
         {_field('rec', '$.parsed.quote_symbol', 'string')} AS quote_symbol,
         {_field('rec', '$.parsed.parse_error', 'string')} AS parse_error,
         {_field('rec', '$.schema_version', 'string')} AS schema_version
  FROM records
),
t AS (
  SELECT asset_symbol, exchange, url, {wire_ts_utc('event_ts')} AS ts_utc, last_price, quote_symbol,
         parse_error, schema_version
  FROM env WHERE schema_version = 'api_v1'
)
SELECT asset_symbol, exchange, url, {tz('ts_utc')} AS event_ts, last_price, quote_symbol, parse_error,
       schema_version
FROM t WHERE ts_utc IS NOT NULL AND exchange IS NOT NULL AND last_price IS NOT NULL AND parse_error IS NULL"""

LANDING_TO_COUNTRY_DAILY_SQL = f"""WITH {SILVER_TRANSACTIONS_FROM_LANDING_CTE}
SELECT {tz("date_trunc('day', t.ts_utc)")} AS day_ts, u.country_code, {_TRADE_MEASURES}
FROM landing_silver t JOIN users u ON t.user_id = u.user_id
GROUP BY date_trunc('day', t.ts_utc), u.country_code"""

SILVER_ROW_COUNTS_SQL = f"""WITH {SILVER_TRANSACTIONS_CTE}, {SILVER_TICKS_CTE}
SELECT 'xlm_transactions' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM silver_tx
UNION ALL
SELECT 'xlm_price_ticks', CAST(count(*) AS BIGINT) FROM silver_ticks"""

WRITE_SNAPSHOT_SQL = TRADES_DAILY_SQL

LATEST_SNAPSHOT_SQL = r"""WITH files AS (
  SELECT path, size_bytes, split_part(path, '/', 1) AS folder,
         path LIKE '%.parquet' AND NOT list_bool_or(list_transform(string_split(path, '/'), lambda s: s LIKE '\_%' ESCAPE '\'))
           AND len(string_split(path, '/')) > 1 AS is_data,
         path = split_part(path, '/', 1) || '/_SUCCESS' AS is_marker
  FROM export_files
),
folders AS (
  SELECT folder, CAST(count(*) FILTER (WHERE is_data) AS BIGINT) AS data_files,
         CAST(coalesce(sum(size_bytes) FILTER (WHERE is_data), 0) AS BIGINT) AS data_bytes,
         bool_or(is_marker) AS has_marker
  FROM files GROUP BY folder
),
named AS (
  SELECT *,
    CASE WHEN folder IN ('xlm_hourly', 'xlm_daily', 'xlm_by_country_daily', 'xlm_price_hourly_by_exchange',
                         'xlm_price_daily_by_exchange', 'xlm_price_ticks') THEN folder
         WHEN strpos(folder, '__') > 0 THEN substr(folder, 1, strpos(folder, '__') - 1) END AS table_name,
    CASE WHEN strpos(folder, '__') > 0 AND folder NOT IN ('xlm_hourly', 'xlm_daily', 'xlm_by_country_daily',
              'xlm_price_hourly_by_exchange', 'xlm_price_daily_by_exchange', 'xlm_price_ticks')
         THEN substr(folder, strpos(folder, '__') + 2) END AS run_stamp
  FROM folders WHERE data_files > 0 AND has_marker
)
SELECT table_name, folder, run_stamp, data_files, data_bytes FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY run_stamp DESC NULLS FIRST) AS rn
  FROM named WHERE table_name IN ('xlm_hourly', 'xlm_daily', 'xlm_by_country_daily',
                                  'xlm_price_hourly_by_exchange', 'xlm_price_daily_by_exchange', 'xlm_price_ticks')
) WHERE rn = 1"""

UPSERTED_USERS_CTE = """
upd AS (
  SELECT DISTINCT user_id, country_code FROM user_updates WHERE user_id IS NOT NULL AND country_code IS NOT NULL
),
accepted AS (SELECT user_id, min(country_code) AS country_code FROM upd GROUP BY user_id HAVING count(*) = 1),
upserted AS (
  SELECT user_id, country_code FROM users WHERE user_id NOT IN (SELECT user_id FROM accepted)
  UNION ALL
  SELECT user_id, country_code FROM accepted
)"""

UPSERT_USERS_SQL = f"""WITH {UPSERTED_USERS_CTE}
SELECT user_id, country_code FROM upserted"""

COUNTRY_DAILY_AFTER_UPSERT_SQL = f"""WITH {UPSERTED_USERS_CTE}, {SILVER_TRANSACTIONS_CTE}
SELECT {tz("date_trunc('day', t.ts_utc)")} AS day_ts, u.country_code, {_TRADE_MEASURES}
FROM silver_tx t JOIN upserted u ON t.user_id = u.user_id
GROUP BY date_trunc('day', t.ts_utc), u.country_code"""

STREAM_LATEST_PRICE_BY_EXCHANGE_SQL = f"""WITH {SILVER_TICKS_CTE}
SELECT exchange, {tz('ts_utc')} AS event_ts, last_price, quote_symbol FROM (
  SELECT *, row_number() OVER (PARTITION BY exchange
           ORDER BY ts_utc DESC, last_price DESC, quote_symbol ASC NULLS LAST) AS rn
  FROM silver_ticks
) WHERE rn = 1"""

VWAP_DAILY_SQL = f"""WITH {SILVER_TRANSACTIONS_CTE}
SELECT {tz("date_trunc('day', ts_utc)")} AS day_ts,
       sum(price_usd * volume_xlm) / sum(volume_xlm) AS vwap_usd,
       avg(price_usd) AS avg_price_usd, sum(volume_xlm) AS total_volume_xlm,
       CAST(count(*) AS BIGINT) AS tx_count
FROM silver_tx GROUP BY date_trunc('day', ts_utc)"""

EXCHANGE_SPREAD_HOURLY_SQL = f"""WITH {PRICES_HOURLY_CTE}
SELECT {tz('hour_utc')} AS hour_ts, quote_symbol, CAST(count(*) AS BIGINT) AS exchanges,
       min(avg_price) AS low_avg_price, max(avg_price) AS high_avg_price,
       max(avg_price) - min(avg_price) AS spread
FROM prices_hourly GROUP BY hour_utc, quote_symbol"""

DUPLICATE_TRADES_DAILY_SQL = f"""WITH {SILVER_TRANSACTIONS_CTE}
SELECT {tz("date_trunc('day', ts_utc)")} AS day_ts, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT transaction_id) AS BIGINT) AS distinct_ids,
       CAST(count(*) - count(DISTINCT transaction_id) AS BIGINT) AS repeated_rows
FROM silver_tx GROUP BY date_trunc('day', ts_utc)"""

_RECORDS = f"""SELECT transaction_id, CAST(user_id AS BIGINT) AS user_id, asset_symbol, price_usd, volume_xlm, notional_usd,
         {wire_ts_utc('event_ts')} AS ts_utc, schema_version, arrived_at FROM trade_records"""

UNIQUE_TRADES_SQL = f"""WITH records AS ({_RECORDS}),
silver AS (
  SELECT * REPLACE (coalesce(price_usd, (SELECT avg(price_usd) FROM trade_records)) AS price_usd) FROM records
  WHERE transaction_id IS NOT NULL AND ts_utc IS NOT NULL
),
named AS (
  SELECT *, CASE WHEN trim(transaction_id) = '' THEN
    row(user_id, asset_symbol, price_usd, volume_xlm, notional_usd, ts_utc, schema_version) END AS unnamed
  FROM silver WHERE price_usd IS NOT NULL
)
SELECT transaction_id, user_id, asset_symbol, price_usd, volume_xlm, notional_usd, {tz('ts_utc')} AS event_ts, schema_version,
       CAST(count(*) OVER (PARTITION BY transaction_id, unnamed) AS BIGINT) AS deliveries
FROM named
QUALIFY row_number() OVER (
  PARTITION BY transaction_id, unnamed
  ORDER BY arrived_at DESC NULLS LAST, ts_utc DESC, user_id DESC NULLS LAST, price_usd DESC, volume_xlm DESC NULLS LAST,
           notional_usd DESC NULLS LAST, asset_symbol DESC NULLS LAST, schema_version DESC NULLS LAST
) = 1"""

DAILY_REVISIONS_SQL = f"""WITH records AS ({_RECORDS}),
runs AS (SELECT DISTINCT CAST(arrived_at AS DATE) AS run_day FROM records WHERE arrived_at IS NOT NULL),
seen AS (
  SELECT run_day, r.*, avg(price_usd) OVER (PARTITION BY run_day) AS mean
  FROM runs JOIN records r ON CAST(r.arrived_at AS DATE) <= run_day
),
daily AS (
  SELECT run_day, date_trunc('day', ts_utc) AS day_utc, avg(coalesce(price_usd, mean)) AS avg_price_usd,
         sum(volume_xlm) AS total_volume_xlm, sum(notional_usd) AS total_notional_usd, CAST(count(*) AS BIGINT) AS tx_count
  FROM seen WHERE transaction_id IS NOT NULL AND ts_utc IS NOT NULL AND mean IS NOT NULL GROUP BY ALL
)
SELECT run_day, {tz('day_utc')} AS day_ts, avg_price_usd, total_volume_xlm, total_notional_usd, tx_count,
       tx_count - coalesce(lag(tx_count) OVER (PARTITION BY day_utc ORDER BY run_day), 0) AS added
FROM daily"""

MARKET_PRICE_BY_MINUTE_SQL = f"""WITH {SILVER_TICKS_CTE},
sound AS (SELECT exchange, ts_utc, last_price FROM silver_ticks WHERE last_price > 0 AND isfinite(last_price)),
minutes AS (SELECT date_trunc('minute', ts_utc) AS minute_utc, max(ts_utc) AS newest FROM sound GROUP BY ALL),
current AS (
  SELECT minute_utc, last_price
  FROM minutes JOIN sound ON ts_utc BETWEEN newest - INTERVAL 2 HOUR AND newest
  QUALIFY row_number() OVER (PARTITION BY minute_utc, exchange ORDER BY ts_utc DESC, last_price DESC) = 1
)
SELECT {tz('minute_utc')} AS minute_ts, median(last_price) AS price, min(last_price) AS min_price, max(last_price) AS max_price,
       CAST(count(*) AS BIGINT) AS exchanges
FROM current GROUP BY minute_utc"""

UPDATE_PRICE_DAYS_SQL = f"""WITH ticks AS (
  SELECT date_trunc('day', {wire_ts_utc('event_ts')}) AS day_utc, exchange, parsed.quote_symbol AS quote_symbol,
         parsed.last_price AS last_price, NOT coalesce(arrived_at < TIMESTAMP '2024-03-25', false) AS is_new
  FROM tick_envelopes WHERE schema_version = 'api_v1' AND parsed.parse_error IS NULL
),
valid AS (SELECT * FROM ticks WHERE day_utc IS NOT NULL AND exchange IS NOT NULL AND last_price IS NOT NULL)
SELECT {tz('day_utc')} AS day_ts, exchange, quote_symbol, {_TICK_MEASURES}, CAST(count(*) FILTER (WHERE is_new) AS BIGINT) AS new_ticks
FROM valid WHERE day_utc IN (SELECT day_utc FROM valid WHERE is_new) GROUP BY day_utc, exchange, quote_symbol"""
