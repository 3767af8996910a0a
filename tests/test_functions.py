"""Test column expressions against equivalent plain Python calculations."""

import hashlib
import hmac
import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, collect_rows
from tillworks.functions import dates
from tillworks.functions.money import Money
from tillworks.functions.parsing import count_fields
from tillworks.functions.pseudonyms import hmac_sha256
from tillworks.functions.text import words
from tillworks.session import settings


def rounded(value: Decimal, precision: str) -> Decimal:
    return value.quantize(Decimal(precision), ROUND_HALF_UP)


def sum_money_by_key(spark, rows):
    amounts_df = create_df(spark, "key int, amount double, copies bigint", rows)
    total = Money.from_double("amount").times("copies").sum().to_double()
    return amounts_df.groupBy("key").agg(total)


def test_money_sums_equal_decimal_sums(spark):
    rng = random.Random(1)
    rows, exact_totals = [], defaultdict(Decimal)
    for _ in range(5000):
        amount = round(
            rng.uniform(-1, 1) * 10 ** rng.randint(-2, 10), rng.randint(0, 8)
        )
        key, copies = rng.randrange(2000), rng.randint(1, 4)
        rows.append((key, amount, copies))
        exact_totals[key] += rounded(Decimal(repr(amount)), "1e-6") * copies

    expected = {
        key: float(rounded(total, "0.01")) for key, total in exact_totals.items()
    }
    assert dict(collect_rows(sum_money_by_key(spark, rows))) == expected


def test_half_cents_round_away_from_zero(spark):
    cases = {
        1.005: 1.01,
        -1.005: -1.01,
        2.675: 2.68,
        0.004999: 0.0,
        -0.005: -0.01,
        None: 0.0,
    }
    totals_df = sum_money_by_key(
        spark, [(key, amount, 1) for key, amount in enumerate(cases)]
    )
    assert sorted(collect_rows(totals_df)) == list(enumerate(cases.values()))


def test_non_finite_amounts_follow_floating_point_rules(spark):
    groups = [(nan, 1.0), (inf, 1.0), (inf, -inf), (1e300, 1.0)]
    rows = [(key, amount, 1) for key, group in enumerate(groups) for amount in group]
    assert_same_rows(sum_money_by_key(spark, rows), enumerate([nan, inf, nan, 1e300]))


def test_mean_rounds_half_up(spark):
    amounts_df = create_df(spark, "amount double", [(1.0,), (1.01,)])
    assert (
        amounts_df.agg(Money.from_double("amount").sum().mean_to_double("2")).first()[0]
        == 1.01
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_timestamp_arithmetic_ignores_session_time_zone(spark, zone):
    # The first timestamp does not exist in New York (daylight saving gap).
    timestamps = [datetime(2024, 3, 10, 2, 30), datetime(1969, 12, 31, 23, 59, 59, 1)]
    epoch = datetime(1970, 1, 1)
    bucket_width = timedelta(minutes=7)
    expected = [
        (
            dates.to_micros(t - epoch),
            (t - epoch) // bucket_width,
            datetime(*t.timetuple()[:4]),
        )
        for t in timestamps
    ]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        result_df = create_df(spark, "t timestamp_ntz", zip(timestamps)).select(
            dates.epoch_micros("t"),
            dates.time_bucket("t", bucket_width),
            dates.hour_start("t"),
        )
        assert (
            list(zip(*result_df.toDF("a", "b", "c").toArrow().to_pydict().values()))
            == expected
        )


def test_count_fields_ignores_quoted_delimiters(spark):
    cases = {
        "a": 1,
        "a|": 2,
        '"a|b"|c': 2,
        r'"a\"|b"|c': 2,
        '12"|b|3"': 3,
        '""|""': 2,
        "é|ß": 2,
    }
    lines_df = create_df(spark, "line string", zip(cases))
    assert (
        dict(collect_rows(lines_df.select("line", count_fields(F.col("line"), "|"))))
        == cases
    )


def test_tokenization_ignores_case_and_punctuation(spark):
    tokens = (
        spark.range(1)
        .select(words(F.lit('Straße, STRASSE|2-pack 12" ковёр')))
        .first()[0]
    )
    assert tokens == ["STRASSE", "STRASSE", "2", "PACK", "12", "КОВЁР"]


# These secrets are dummy test values.
@pytest.mark.parametrize("secret", ["made-up secret", "ü" * 50])
def test_hmac_matches_stdlib_and_keeps_key_out_of_query_plans(spark, secret):
    texts = ["a@b.example", "zoë", ""]
    tokens_df = create_df(spark, "text string", zip([*texts, None])).select(
        hmac_sha256(spark, F.col("text"), secret)
    )
    expected = [
        hmac.new(secret.encode(), t.encode(), hashlib.sha256).hexdigest() for t in texts
    ]
    assert collect_rows(tokens_df) == list(zip([*expected, None]))

    plans = tokens_df._jdf.queryExecution().toString()
    assert secret not in plans
    assert "36363636" not in plans


def test_hmac_rejects_empty_secret(spark):
    with pytest.raises(ValueError, match="secret"):
        hmac_sha256(spark, F.lit("text"), "")
