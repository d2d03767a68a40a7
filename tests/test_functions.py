import hashlib
import random
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.tables import at
from tillhouse.functions import casts
from tillhouse.functions.keys import instant_text, surrogate_key
from tillhouse.functions.money import (
    MONEY_TYPE,
    cents,
    difference,
    mean_cents,
    safe_divide,
)
from tillhouse.functions.text import title_case
from tillhouse.functions.times import to_naive_utc, to_utc, to_utc_date, week_start

WORD_DELIMITERS = ' \t\n\x0b\f\r[]{}()/|\\<>!?@"^#$&~_,.:;*%+-'


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    return session


def apply_to_values(spark, function, data_type, values) -> dict:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(
        zip(values, (row[0] for row in df.select(function(df.value)).collect()))
    )


def test_title_case_examples(spark):
    expected = {
        "sugar-free GUM": "Sugar-Free Gum",
        "joe's ÉCO-mart": "Joe's Éco-Mart",
        "éclair (mini)": "Éclair (Mini)",
        "7UP": "7up",
        " two  spaces - kept ": " Two  Spaces - Kept ",
        "no\xa0break": "No\xa0break",
        "": "",
        None: None,
    }
    assert apply_to_values(spark, title_case, "string", expected) == expected


def test_title_case_matches_reference_implementation(spark):
    rng = random.Random(0)
    alphabet = WORD_DELIMITERS + "'=`\xa07茶🍵" + "aBéÑкФ" * 6
    texts = [
        "".join(rng.choices(alphabet, k=rng.choice((1, 5, 30, 3000))))
        for _ in range(300)
    ]
    expected = {
        text: "".join(
            char.upper() if prev_char in WORD_DELIMITERS else char.lower()
            for prev_char, char in zip(" " + text, text)
        )
        for text in texts
    }
    assert apply_to_values(spark, title_case, "string", expected) == expected


def test_surrogate_keys(spark):
    midnight = instant_text(F.lit("2025-01-01").cast("timestamp_ntz"))
    sale = (
        F.lit(2824),
        F.lit("GreenGrocer Plaza"),
        midnight,
        F.lit("onions"),
        F.lit("produce"),
    )
    keys_df = spark.range(1).select(
        surrogate_key(F.lit(2824)),
        surrogate_key(F.lit(None)),
        surrogate_key(F.lit("Onions"), F.lit("Produce")),
        surrogate_key(*sale),
        surrogate_key(F.lit(""), F.lit("é")),
    )
    assert tuple(keys_df.first()) == (
        "b030afbb3a8af8fb0759241c97466ee4",
        "f14cc5cdce0420f4a5a6b6d9d7b85f39",
        "0101501378b7a4fca2d1c9d727bcffac",
        "8bf7c30e807b50e7cb21eb2958d2308a",
        hashlib.md5("-é".encode()).hexdigest(),
    )


def test_timestamp_format_uses_shortest_of_0_3_or_6_fractional_digits(spark):
    expected = {
        at("2025-03-09 02:30"): "2025-03-09 02:30:00+00",
        at("2025-01-01 09:30:00.25"): "2025-01-01 09:30:00.250+00",
        at("2025-01-01 09:30:00.123"): "2025-01-01 09:30:00.123+00",
        at("2025-01-01 09:30:00.1234"): "2025-01-01 09:30:00.123400+00",
        at("2025-01-01 09:30:00.000001"): "2025-01-01 09:30:00.000001+00",
        None: None,
    }
    assert apply_to_values(spark, instant_text, "timestamp_ntz", expected) == expected


@pytest.mark.parametrize(
    ("convert", "kind", "expected"),
    [
        (
            casts.to_identifier,
            "double",
            {2824.0: "2824", 12345678.0: "12345678", 1.5: "1.5"},
        ),
        (
            casts.to_identifier,
            "string",
            {" 71.0 ": "71", "71.00": "71.00", "C-71.0": "C-71.0"},
        ),
        (
            casts.to_whole,
            "double",
            {2.5: 3, -2.5: -3, 4.0: 4, 0.49999999999999994: 0, 1e19: None},
        ),
        (
            casts.to_whole,
            "string",
            {"+007": 7, "-2.5": -3, "1e3": None, "9" * 19: None, "": None},
        ),
        (
            casts.to_money,
            "double",
            {0.1 + 0.2: Decimal("0.3"), 5e-10: Decimal("1e-9"), 1e30: None},
        ),
        (casts.to_money, "string", {" 1.50 ": Decimal("1.5"), "1,5": None, "$2": None}),
        (
            casts.to_instant,
            "string",
            {
                "2024-02-29": at("2024-02-29"),
                "2025-01-01T00:10:00.5+05:30": at("2024-12-31 18:40:00.5"),
                "2025-03-09 02:30:00Z": at("2025-03-09 02:30"),
                "2025-02-29": None,
                "01/02/2025": None,
            },
        ),
        (casts.to_instant, "date", {date(2025, 1, 1): at("2025-01-01"), None: None}),
    ],
)
def test_casts(session, convert, kind, expected):
    assert (
        apply_to_values(session, lambda value: convert(value, kind), kind, expected)
        == expected
    )


def test_strict_cast_error_includes_column_and_value(session):
    df = session.createDataFrame([("3",), (None,), ("three",)], "quantity string")
    cast_expr = casts.cast_strict(casts.to_whole, "quantity", "string")
    with pytest.raises(PySparkException, match="cannot convert quantity: three"):
        df.select(cast_expr).collect()


def test_cents_rounds_half_away_from_zero(spark):
    pairs = (
        ("1.005", "1.01"),
        ("-1.005", "-1.01"),
        ("2.004999999", "2.00"),
        ("0.025", "0.03"),
    )
    expected = {Decimal(amount): Decimal(rounded) for amount, rounded in pairs}
    assert apply_to_values(spark, cents, MONEY_TYPE, expected) == expected


def test_means_are_rounded_only_once(session):
    cases = [
        (sign * (Decimal("1.005") * count + offset), count)
        for sign in (1, -1)
        for count in (1, 3, 7, 10**6, 10**12)
        for offset in (Decimal("-1e-9"), 0, Decimal("1e-9"))
    ]
    df = session.createDataFrame([*cases, (None, 0)], f"total {MONEY_TYPE}, n bigint")
    means = [mean for (mean,) in df.select(mean_cents("total", "n")).collect()]
    expected = [
        (total / count).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for total, count in cases
    ]
    assert means == [*expected, None]


def test_difference_preserves_scale_and_division_by_zero_returns_null(session):
    one, epsilon = (F.lit(text).cast(MONEY_TYPE) for text in ("1", "0.000000001"))
    row = (
        session.range(1)
        .select(difference(one, epsilon), safe_divide(one, F.lit(0)))
        .first()
    )
    assert tuple(row) == (Decimal("0.999999999"), None)


def test_dates_use_utc_regardless_of_session_time_zone(spark):
    expected = {datetime(2025, 1, 2, 0, 30, tzinfo=UTC): date(2025, 1, 2)}
    assert (
        apply_to_values(
            spark, lambda value: to_utc_date(to_utc(value)), "timestamp", expected
        )
        == expected
    )
    utc_plus_5 = timezone(timedelta(hours=5))
    assert to_naive_utc(datetime(2025, 1, 2, tzinfo=utc_plus_5)) == at(
        "2025-01-01 19:00"
    )


def test_weeks_start_on_monday(spark):
    expected = {
        date(2025, 1, 5): date(2024, 12, 30),
        date(2025, 1, 6): date(2025, 1, 6),
    }
    assert apply_to_values(spark, week_start, "date", expected) == expected
