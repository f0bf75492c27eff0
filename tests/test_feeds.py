import os

import pytest

from market_lake.operators import feeds
from market_lake.plans import from_sources as q
from market_lake.plans import reference_sql as ref

from helpers import assert_same_rows

CASES = [
    ("normalize_responses", ref.NORMALIZE_RESPONSES_SQL),
    ("validate_feed", ref.VALIDATE_FEED_SQL),
    ("feed_summary", ref.FEED_SUMMARY_SQL),
    ("build_envelopes", ref.BUILD_ENVELOPES_SQL),
]

FAILED = '{"error":"URLError: x","exchange":"e","url":"u"}'

# Hand-written payloads, one per rule and failure code.
PAYLOADS = [
    ("binance", '{"lastPrice":"0.12"}', 0.12, "USDT", None),
    ("binance", '{"lastPrice":"abc"}', None, "USDT", None),
    ("binance", FAILED, None, "USDT", None),
    ("binance", "[]", None, None, "payload_not_dict"),
    ("binance", '{"lastPrice":0.5}', 0.5, "USDT", None),
    ("binance", '{"lastPrice":true}', None, "USDT", None),
    ("binance", '{"lastPrice":"1e-1"}', 0.1, "USDT", None),
    ("binance", '{"lastPrice":"0.1"} trailing', None, None, "payload_not_dict"),
    ("binance", "<html>502</html>", None, None, "payload_not_dict"),
    ("kraken", '{"error":[],"result":{"XXLMZUSD":{"c":["0.12","5"]}}}', 0.12, "USD", None),
    ("kraken", '{"result":{"ZZ":{"c":["0.2"]},"AA":{"c":["0.1"]}}}', 0.2, "USD", None),
    ("kraken", '{"error":["EQuery:Unknown asset pair"]}', None, None, "kraken_error='EQuery:Unknown asset pair'"),
    ("kraken", '{"error":[7]}', None, None, "kraken_error='7'"),
    ("kraken", '{"error":[],"result":{}}', None, None, "kraken_missing_result"),
    ("kraken", FAILED, None, None, "kraken_missing_result"),
    ("kraken", '{"result":{"X":1}}', None, None, "kraken_ticker_not_dict"),
    ("kraken", '{"result":{"X":{"c":[]}}}', None, None, "kraken_missing_close"),
    ("okx", '{"data":[{"last":"0.12"}]}', 0.12, "USDT", None),
    ("okx", '{"data":[]}', None, None, "okx_missing_data"),
    ("okx", FAILED, None, None, "okx_missing_data"),
    ("okx", '{"data":[1]}', None, None, "okx_data0_not_dict"),
    ("bybit", '{"result":{"list":[{"lastPrice":"0.12"}]}}', 0.12, "USDT", None),
    ("bybit", FAILED, None, None, "bybit_missing_result"),
    ("bybit", '{"result":{}}', None, None, "bybit_missing_list"),
    ("bybit", '{"result":{"list":["x"]}}', None, None, "bybit_list0_not_dict"),
    ("other", "{}", None, None, "unknown_exchange"),
    (None, "{}", None, None, "unknown_exchange"),
    (" Okx", '{"data":[{"last":"NaN"}]}', float("nan"), "USDT", None),
]


def test_every_rule_and_code(spark):
    import datetime as dt
    import math

    rows = [(ex, "u", dt.datetime(2024, 3, 1), True, body) for ex, body, *_ in PAYLOADS]
    df = spark.createDataFrame(rows, "exchange string, url string, event_ts timestamp, fetch_ok boolean, response string")
    got = [tuple(r) for r in feeds.normalize_responses(df).select("last_price", "quote_symbol", "parse_error").collect()]
    for (ex, body, price, quote, err), (gp, gq, ge) in zip(PAYLOADS, got):
        assert (gq, ge) == (quote, err), (ex, body, gq, ge)
        if price is None:
            assert gp is None, (ex, body, gp)
        elif math.isnan(price):
            assert math.isnan(gp)
        else:
            assert gp == pytest.approx(price), (ex, body, gp)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, sf, name, sql):
    root = os.path.join(data_dir, sf)
    assert_same_rows(getattr(q, name)(spark, root), root, sql)


def test_validation_failure_stops_the_run(spark, data_dir):
    validated = q.validate_feed(spark, os.path.join(data_dir, "odd"))
    with pytest.raises(feeds.FeedValidationError):
        feeds.assert_feed_passed(validated)
    feeds.assert_feed_passed(validated.where("passed"))


def test_envelopes_round_trip_through_json_lines(spark, data_dir):
    df = q.capture_envelopes_json(spark, os.path.join(data_dir, "odd"))
    back = {(r.exchange, r.event_ts, r.response) for r in df.collect()}
    built = {(r.exchange, r.event_ts, r.response) for r in q.build_envelopes(spark, os.path.join(data_dir, "odd")).collect()}
    assert back == built
    assert df.where("url IS NULL").count() == q.build_envelopes(spark, os.path.join(data_dir, "odd")).where("url IS NULL").count()
