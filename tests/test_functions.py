from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import array, col, expr

from tallyworks.functions.dates import day_of, parse_iso, seconds_between
from tallyworks.functions.json_values import json_preview
from tallyworks.functions.numbers import prorate_amount
from tallyworks.functions.page_values import cover_payload, build_title_payload
from tallyworks.functions.text import website_host, whole_number


def check(spark, column_fn, cases, data_type="string"):
    df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
    assert dict(df.select("value", column_fn(col("value"))).collect()) == cases


def test_parse_iso_converts_to_utc(spark):
    cases = {
        "2025-03-09": datetime(2025, 3, 9),
        "2025-03-09T23:30:00.250-05:00": datetime(2025, 3, 10, 4, 30, 0, 250_000),
        "2025-03-10T00:10+05:30": datetime(2025, 3, 9, 18, 40),
        "2025-09-28T02:30:00Z": datetime(2025, 9, 28, 2, 30),
        "2025-09-28T02:30": datetime(2025, 9, 28, 2, 30),
        "2025-02-30": None,
        "2025": None,
        "2025-03-09 10:00:00": None,
    }
    check(spark, parse_iso, cases)


def test_local_date_accounts_for_dst(spark):
    cases = {
        datetime(2025, 1, 10, 4, 30): date(2025, 1, 9),
        datetime(2025, 7, 10, 4, 30): date(2025, 7, 10),
    }
    check(
        spark, lambda value: day_of(value, "America/New_York"), cases, "timestamp_ntz"
    )


def test_seconds_between_ignores_dst_in_session_time_zone(spark):
    start = expr("timestamp_ntz'2025-09-28 01:00:00'")
    cases = {datetime(2025, 9, 28, 4, 0, 0, 1): Decimal("10800.000001")}
    check(spark, lambda value: seconds_between(start, value), cases, "timestamp_ntz")


def test_prorate_amount_rounds_half_to_even(spark):
    halves = {
        "0.05": "0.02",
        "0.07": "0.04",
        "-0.05": "-0.02",
        "9999999999999999.97": "4999999999999999.98",
    }
    cases = {Decimal(amount): Decimal(half) for amount, half in halves.items()}
    check(spark, lambda value: prorate_amount(value, 15, 30), cases, "decimal(18,2)")


def test_website_host_normalizes_user_entered_urls(spark):
    cases = {
        " HTTPS://WWW.A.example:80/x": "a.example",
        "www.www.a.example?q": "www.a.example",
        "http://": None,
    }
    check(spark, website_host, cases)


def test_whole_number_accepts_up_to_nine_ascii_digits(spark):
    check(
        spark,
        whole_number,
        {"007": 7, "1234567890": None, "5\n": None, " 5": None, "-5": None, "٣": None},
    )


def test_payloads_are_compact_json_with_fixed_key_order(spark):
    title_payload = '{"properties":{"A.b":{"title":[{"type":"text","text":{"content":"é\\"\\n/"}}]}}}'
    check(
        spark, lambda value: build_title_payload("A.b", value), {'é"\n/': title_payload}
    )
    check(
        spark,
        cover_payload,
        {"a?b=1&c": '{"cover":{"type":"external","external":{"url":"a?b=1&c"}}}'},
    )


def test_json_preview_truncates_by_characters_not_bytes(spark):
    check(spark, lambda value: json_preview(array(value), 4), {"🚧🚧🚧": '["🚧🚧'})
