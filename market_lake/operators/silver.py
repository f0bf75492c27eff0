"""Silver cleaning: typed, filtered trades and price ticks.

The trade rules run in a fixed order that matters for the result: the mean
price used for imputation is taken over every input row *before* any row is
dropped, then rows without an id or a readable time are removed, then any row
whose price is still null (only possible when no price exists at all).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import variants as V
from ..functions.json_text import canonical_label
from ..functions.times import parse_wire_ts
from .feeds import parse_payload, parse_response

TRANSACTION_COLUMNS = (
    "transaction_id",
    "user_id",
    "asset_symbol",
    "price_usd",
    "volume_xlm",
    "notional_usd",
    "event_ts",
    "schema_version",
)

TICK_COLUMNS = (
    "asset_symbol",
    "exchange",
    "url",
    "event_ts",
    "last_price",
    "quote_symbol",
    "parse_error",
    "schema_version",
)


def parse_event_time(df: DataFrame, col: str = "event_ts") -> DataFrame:
    """Replace the wire time string by a timestamp; unreadable times are null."""
    return df.withColumn(col, parse_wire_ts(F.col(col)))


def impute_mean(df: DataFrame, col: str, mean: Column | None = None) -> DataFrame:
    """Fill null values of ``col`` with ``mean``, by default the mean of the
    column over the whole of ``df``.

    The default mean is a scalar subquery inside the same plan, so no value is
    collected to the driver and the caller can pass a mean kept elsewhere
    (for example running totals of a stream).
    """
    if mean is None:
        mean = df.select(F.avg(col)).scalar()
    return df.withColumn(col, F.coalesce(F.col(col), mean))


def require_fields(df: DataFrame, cols) -> DataFrame:
    """Drop rows where any of ``cols`` is null; empty strings are kept."""
    return df.dropna(how="any", subset=list(cols))


def clean_transactions(raw: DataFrame, mean: Column | None = None, keep=()) -> DataFrame:
    """Raw trade records to silver trades.

    Strict time parse, mean-price imputation over all input rows, then the
    id and time filters and the still-null price filter.  The notional is not
    recomputed and repeated records all stay.  ``keep`` names further columns
    to carry along.
    """
    typed = raw.select(
        F.col("transaction_id").cast("string"),
        F.col("user_id").cast("bigint"),
        F.col("asset_symbol").cast("string"),
        F.col("price_usd").cast("double"),
        F.col("volume_xlm").cast("double"),
        F.col("notional_usd").cast("double"),
        F.col("event_ts").cast("string"),
        F.col("schema_version").cast("string"),
        *keep,
    )
    if mean is None:
        mean = typed.select(F.avg("price_usd")).scalar()
    out = impute_mean(parse_event_time(typed), "price_usd", mean)
    out = require_fields(out, ["transaction_id", "event_ts"])
    return require_fields(out, ["price_usd"]).select(*TRANSACTION_COLUMNS, *keep)


def unique_trades(tx: DataFrame) -> DataFrame:
    """Each trade once, with the number of silver rows it stands for.

    ``tx`` holds silver trades and the ``arrived_at`` of their records. Of the
    rows with one id the last to arrive stays; ties go to the greatest values,
    so the result doesn't depend on the order of rows. A blank id names no
    trade: such rows are only the same when all their columns are. Repeats are
    merged before the shuffle, so a trade delivered very often costs one row a
    task.
    """
    others = [c for c in TRANSACTION_COLUMNS if c != "transaction_id"]
    order = ["arrived_at", "event_ts", "user_id", "price_usd", "volume_xlm", "notional_usd", "asset_symbol", "schema_version"]
    unnamed = F.when(F.trim("transaction_id") == "", F.struct(*others))
    found = tx.groupBy("transaction_id", unnamed.alias("unnamed")).agg(F.max(F.struct(*order)).alias("last"), F.count(F.lit(1)).alias("deliveries"))
    return found.select("transaction_id", "last.*", "deliveries").select(*TRANSACTION_COLUMNS, "deliveries")


def route_by_version(df: DataFrame, version: str) -> DataFrame:
    """Keep records whose ``schema_version`` is exactly ``version``."""
    return df.where(F.col("schema_version") == F.lit(version))


def flatten_ticks(envelopes: DataFrame, keep=()) -> DataFrame:
    """Lift the parsed price fields to top-level columns, parse the time and
    drop the raw response.  A null ``parsed`` gives null fields; ``keep`` names
    further columns to carry along."""
    return envelopes.select(
        F.col("asset_symbol").cast("string"),
        F.col("exchange").cast("string"),
        F.col("url").cast("string"),
        parse_wire_ts(F.col("event_ts").cast("string")).alias("event_ts"),
        F.col("parsed.last_price").cast("double").alias("last_price"),
        F.col("parsed.quote_symbol").cast("string").alias("quote_symbol"),
        F.col("parsed.parse_error").cast("string").alias("parse_error"),
        F.col("schema_version").cast("string"),
        *keep,
    )


def is_valid_tick() -> Column:
    """Whether a flattened tick has a time, an exchange and a price, and no
    parse error.  A NaN price is not null and counts."""
    return (
        F.col("event_ts").isNotNull()
        & F.col("exchange").isNotNull()
        & F.col("last_price").isNotNull()
        & F.col("parse_error").isNull()
    )


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Keep valid ticks only."""
    return ticks.where(is_valid_tick())


def clean_ticks(envelopes: DataFrame, keep=()) -> DataFrame:
    """Tick envelopes to silver price ticks: ``api_v1`` only, flattened, valid."""
    return filter_valid_ticks(flatten_ticks(route_by_version(envelopes, "api_v1"), keep))


def reparse_ticks(envelopes: DataFrame) -> DataFrame:
    """Silver price ticks read anew from the stored raw responses, so that a
    corrected price rule also reaches history.  The price the envelope held
    before stays beside the new one as ``stored_price``."""
    current = (
        route_by_version(envelopes, "api_v1")
        .withColumn("stored_price", F.col("parsed.last_price").cast("double"))
        .withColumn("payload", parse_payload(F.col("response")))
        .drop("parsed")
    )
    parsed = parse_response(canonical_label(F.col("exchange")), F.col("response"), F.col("payload"))
    # As a generated row the rules run once, not again for each field and filter.
    current = current.select("*", F.explode(F.array(parsed)).alias("parsed"))
    return filter_valid_ticks(flatten_ticks(current, keep=["stored_price"]))


def _rejects(df: DataFrame, source: str, conditions: dict[str, Column]) -> DataFrame:
    whole = F.to_json(F.struct("*"), {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    reasons = F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in conditions.items()]))
    found = df.select(F.lit(source).alias("source"), "arrived_at", "event_ts", reasons.alias("reasons"), whole.alias("record"))
    return found.where(F.size("reasons") > 0)


def rejected_records(transactions: DataFrame, envelopes: DataFrame) -> DataFrame:
    """The trade records and tick envelopes that silver drops, each with all
    conditions it fails and the whole record as JSON, for repair and replay.

    A missing price rejects a trade only when no trade has a price, because
    the mean fills it otherwise.
    """
    bad_time = parse_wire_ts(F.col("event_ts")).isNull()
    mean = transactions.select(F.avg("price_usd")).scalar()
    trades = _rejects(transactions, "trade", {
        "no_id": F.col("transaction_id").isNull(),
        "bad_time": bad_time,
        "no_price": F.coalesce(F.col("price_usd"), mean).isNull(),
    })
    ticks = _rejects(envelopes, "tick", {
        "wrong_version": ~F.col("schema_version").eqNullSafe("api_v1"),
        "bad_time": bad_time,
        "no_exchange": F.col("exchange").isNull(),
        "no_price": F.col("parsed.last_price").isNull(),
        "parse_error": F.col("parsed.parse_error").isNotNull(),
    })
    return trades.unionByName(ticks)


def records_from_bodies(bodies: DataFrame, body_col: str = "body", keep=()) -> DataFrame:
    """One ``record`` (a parsed JSON object) per JSON object body, and one
    per object element of a top-level array body; other bodies give none.
    ``keep`` names further columns to carry along."""
    # As a generated row the text is parsed once, not again for each use.
    values = bodies.select(*keep, F.explode(F.array(F.try_parse_json(F.col(body_col)))).alias("value"))
    v = F.col("value")
    items = F.when(V.is_object(v), F.array(v)).when(V.as_array(v).isNotNull(), V.as_array(v))
    return values.select(*keep, F.explode(items).alias("record")).where(V.is_object(F.col("record")))


def _typed_field(record, path: str, kind: str):
    x = V.at(record, path)
    k = V.kind(x)
    if kind == "string":
        return F.when(k == "STRING", F.try_variant_get(x, "$", "string"))
    if kind == "integer":
        return F.when(k.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.try_variant_get(x, "$", "bigint"))
    return F.when(k.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"),
                  F.try_variant_get(x, "$", "double"))


#: Declared JSON kinds of the trade record fields.
TRANSACTION_FIELDS = (
    ("transaction_id", "string"),
    ("user_id", "integer"),
    ("asset_symbol", "string"),
    ("price_usd", "number"),
    ("volume_xlm", "number"),
    ("notional_usd", "number"),
    ("event_ts", "string"),
    ("schema_version", "string"),
)


def raw_transactions_from_records(records: DataFrame, keep=()) -> DataFrame:
    """Trade fields read by exact name from JSON records; a missing field or a
    value of another JSON kind (such as a quoted number) is null."""
    r = F.col("record")
    return records.select(*[_typed_field(r, f"$.{n}", k).alias(n) for n, k in TRANSACTION_FIELDS], *keep)


def envelopes_from_records(records: DataFrame, keep=()) -> DataFrame:
    """Tick envelope fields read by exact name from JSON records (the nested
    response is not read)."""
    r = F.col("record")
    parsed = F.struct(
        _typed_field(r, "$.parsed.last_price", "number").alias("last_price"),
        _typed_field(r, "$.parsed.quote_symbol", "string").alias("quote_symbol"),
        _typed_field(r, "$.parsed.parse_error", "string").alias("parse_error"),
    )
    return records.select(
        *[_typed_field(r, f"$.{n}", "string").alias(n) for n in ("asset_symbol", "exchange", "url", "event_ts")],
        parsed.alias("parsed"),
        _typed_field(r, "$.schema_version", "string").alias("schema_version"),
        *keep,
    )
