"""Exchange feed normalisation: raw ticker responses to prices.

One rule per exchange reads the last price and quote currency out of that
venue's response shape, or names the first check that failed.  All rules are
column expressions combined in one ``CASE`` on the exchange, so a mixed feed
is normalised in a single pass, and adding a venue means adding one rule.

The response text is parsed once into a ``VARIANT``.  Text that is not exactly
one strict JSON value (malformed or truncated text, HTML pages, trailing
text, repeated keys, bare ``NaN``) counts as a non-object.  Kraken's ticker
is the first key of ``result`` in document order, which only the raw text
keeps, so that key is read from the text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import variants as V
from ..functions.json_text import canonical_label, first_key, is_single_json_value, json_at
from ..functions.times import format_wire_ts

PARSED_FIELDS = ("last_price", "quote_symbol", "parse_error")


def _ok(price: Column, quote: str) -> Column:
    return F.struct(price.alias("last_price"), F.lit(quote).alias("quote_symbol"),
                    F.lit(None).cast("string").alias("parse_error"))


def _fail(code) -> Column:
    code = F.lit(code) if isinstance(code, str) else code
    return F.struct(F.lit(None).cast("double").alias("last_price"),
                    F.lit(None).cast("string").alias("quote_symbol"), code.alias("parse_error"))


def binance_rule(v: Column) -> Column:
    """Price ``lastPrice``, quote USDT; a missing or odd price is null, no error."""
    return _ok(V.as_price(V.at(v, "$.lastPrice")), "USDT")


def kraken_rule(v: Column, text: Column) -> Column:
    """Price ``c[0]`` of the first ticker under ``result``, quote USD."""
    errors = V.as_array(V.at(v, "$.error"))
    result = V.at(v, "$.result")
    ticker = V.as_object(result)[first_key(json_at(text, "$.result"))]
    close = V.as_array(V.at(ticker, "$.c"))
    return (
        F.when(F.coalesce(F.size(errors) > 0, F.lit(False)),
               _fail(F.concat(F.lit("kraken_error='"), V.as_text(errors[0]), F.lit("'"))))
        .when(~V.is_nonempty_object(result), _fail("kraken_missing_result"))
        .when(~V.is_object(ticker), _fail("kraken_ticker_not_dict"))
        .when(~F.coalesce(F.size(close) > 0, F.lit(False)), _fail("kraken_missing_close"))
        .otherwise(_ok(V.as_price(close[0]), "USD"))
    )


def okx_rule(v: Column) -> Column:
    """Price ``data[0].last``, quote USDT."""
    data = V.as_array(V.at(v, "$.data"))
    first = data[0]
    return (
        F.when(~F.coalesce(F.size(data) > 0, F.lit(False)), _fail("okx_missing_data"))
        .when(~V.is_object(first), _fail("okx_data0_not_dict"))
        .otherwise(_ok(V.as_price(V.at(first, "$.last")), "USDT"))
    )


def bybit_rule(v: Column) -> Column:
    """Price ``result.list[0].lastPrice``, quote USDT."""
    result = V.at(v, "$.result")
    items = V.as_array(V.at(result, "$.list"))
    first = items[0]
    return (
        F.when(~V.is_object(result), _fail("bybit_missing_result"))
        .when(~F.coalesce(F.size(items) > 0, F.lit(False)), _fail("bybit_missing_list"))
        .when(~V.is_object(first), _fail("bybit_list0_not_dict"))
        .otherwise(_ok(V.as_price(V.at(first, "$.lastPrice")), "USDT"))
    )


def parse_payload(text: Column) -> Column:
    """The response as a ``VARIANT`` when it is exactly one strict JSON value."""
    return F.when(is_single_json_value(text), F.try_parse_json(text))


def parse_response(exchange: Column, text: Column, v: Column | None = None) -> Column:
    """The ``parsed`` struct (last_price, quote_symbol, parse_error) of one
    response, for an already canonical exchange label.  ``v`` is the parsed
    payload when already computed."""
    if v is None:
        v = parse_payload(text)
    known = exchange.isin("binance", "kraken", "okx", "bybit")
    return (
        F.when(~F.coalesce(known, F.lit(False)), _fail("unknown_exchange"))
        .when(~V.is_object(v), _fail("payload_not_dict"))
        .when(exchange == "binance", binance_rule(v))
        .when(exchange == "kraken", kraken_rule(v, text))
        .when(exchange == "okx", okx_rule(v))
        .otherwise(bybit_rule(v))
    )


def with_parsed(responses: DataFrame) -> DataFrame:
    """Responses with a canonical ``exchange`` and their ``parsed`` struct.
    The payload is parsed once into its own column, so every rule reads the
    same binary value instead of parsing the text again."""
    ex = canonical_label(F.col("exchange"))
    parsed = (
        responses.withColumn("exchange", ex)
        .withColumn("_payload", parse_payload(F.col("response")))
        .withColumn("parsed", parse_response(F.col("exchange"), F.col("response"), F.col("_payload")))
    )
    return parsed.drop("_payload")


def normalize_responses(responses: DataFrame) -> DataFrame:
    """One row per response: exchange, time, fetch flag and the parsed price
    fields, with the first failed check as ``parse_error``."""
    return with_parsed(responses).select(
        "exchange", "event_ts", "fetch_ok", *[F.col(f"parsed.{f}").alias(f) for f in PARSED_FIELDS]
    )


def build_envelopes(responses: DataFrame, asset_symbol: str = "XLM") -> DataFrame:
    """Wrap each response as an ``api_v1`` tick envelope: parsed fields,
    endpoint, wire-formatted time and the raw response text unchanged."""
    return with_parsed(responses).select(
        F.lit(asset_symbol).alias("asset_symbol"),
        "exchange",
        "url",
        format_wire_ts(F.col("event_ts")).alias("event_ts"),
        "parsed",
        "response",
        F.lit("api_v1").alias("schema_version"),
    )


def validate_feed(normalized: DataFrame) -> DataFrame:
    """One report row per response; ``passed`` when the fetch succeeded, a
    price came out (NaN counts) and no parse error was found."""
    passed = (
        F.coalesce(F.col("fetch_ok"), F.lit(False))
        & F.col("last_price").isNotNull()
        & F.col("parse_error").isNull()
    )
    return normalized.select("exchange", "event_ts", "fetch_ok", "last_price", "parse_error", passed.alias("passed"))


def feed_summary(validated: DataFrame, by=None) -> DataFrame:
    """Feed health per exchange and UTC day (or per the ``by`` columns, such
    as a polling round id): responses scanned, fetches that succeeded and
    failed, and validations that failed."""
    keys = by if by is not None else [F.col("exchange"), F.to_date("event_ts").alias("day")]
    return validated.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("scanned"),
        F.count_if(F.col("fetch_ok")).alias("succeeded"),
        F.count_if(~F.col("fetch_ok")).alias("failed"),
        F.count_if(~F.col("passed")).alias("validate_failed"),
    )


def _runs(polls: DataFrame, *keys: str) -> DataFrame:
    """Merge neighbouring polls (or runs of them) with the same outcome, where
    ``joins`` says that nothing is missing between one and the one before."""
    w = Window.partitionBy(*keys).orderBy("started_at")
    turn = F.when(F.col("joins") & (F.lag("failed").over(w) == F.col("failed")), 0).otherwise(1)
    numbered = polls.withColumn("turn", turn).withColumn("run", F.sum("turn").over(w))
    return numbered.groupBy(*keys, "run").agg(
        F.first("failed").alias("failed"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("polls").alias("polls"),
        F.max("next_at").alias("next_at"),
    ).drop("run")


def day_runs(polls: DataFrame) -> DataFrame:
    """Runs of polls within each day, with the start of the day's next run.
    Only a day's first run (``joins``) and its last one (no ``next_at``) can
    go on in another day."""
    runs = _runs(polls.withColumns({"joins": F.lit(True), "next_at": F.lit(None).cast("timestamp")}), "exchange", "day")
    w = Window.partitionBy("exchange", "day").orderBy("started_at")
    return runs.withColumns({"joins": F.row_number().over(w) == 1, "next_at": F.lead("started_at").over(w)})


def feed_outages(validated: DataFrame) -> DataFrame:
    """Unbroken runs of failed polls per exchange, with the first poll that
    passed afterwards (null while the feed is down).

    Responses of one exchange at one time are one poll, which fails when none
    of them passed. Runs are found per day, and only each day's first and last
    are merged across days, so a busy or flapping exchange never puts all its
    polls or runs into one task.
    """
    polls = validated.groupBy("exchange", F.col("event_ts").alias("started_at")).agg((~F.bool_or("passed")).alias("failed"))
    polls = polls.select("exchange", F.to_date("started_at").alias("day"), "started_at", F.col("started_at").alias("ended_at"),
                         "failed", F.lit(1).cast("bigint").alias("polls"))
    runs = day_runs(polls)
    inside = ~F.col("joins") & F.col("next_at").isNotNull()
    after = F.lead("started_at").over(Window.partitionBy("exchange").orderBy("started_at"))
    merged = _runs(runs.where(~inside), "exchange").withColumn("next_at", F.coalesce("next_at", after))
    runs = merged.unionByName(runs.where(inside).drop("day", "joins"))
    return runs.where("failed").select(
        "exchange", "started_at", F.col("ended_at").alias("last_failed_at"), F.col("next_at").alias("recovered_at"), F.col("polls").alias("failed_polls")
    )


class FeedValidationError(RuntimeError):
    """Raised when a validated feed holds a failing response."""


def assert_feed_passed(validated: DataFrame) -> None:
    """Fail the run when any response failed validation; only the first
    failing row is fetched."""
    bad = validated.where(~F.col("passed")).limit(1).collect()
    if bad:
        r = bad[0]
        raise FeedValidationError(
            f"feed validation failed: exchange={r['exchange']} fetch_ok={r['fetch_ok']} "
            f"last_price={r['last_price']} parse_error={r['parse_error']}"
        )


def write_json_records(df: DataFrame, path: str) -> None:
    """Write records as compact UTF-8 JSON lines, keeping null fields."""
    df.write.mode("append").option("ignoreNullFields", "false").json(path)
