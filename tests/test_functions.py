"""Tests for column functions, using plain Python arithmetic and parsing as the reference."""

from __future__ import annotations

import csv
import itertools
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickledger import Settings
from clickledger.functions import campaigns, csv_fields, dates, encodings, money
from clickledger.functions.display import format_report_column
from clickledger.functions.ratios import ratio_columns
from tests.inputs import make_df

X = "x"


def evaluate(spark, expression, values, data_type="string", column_name=X):
    df = make_df(spark, f"{column_name} {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]


def exact_ratios(clicks, cost, goals, transactions, revenue, corrected):
    def truncate_to_two_decimals(value):
        return Fraction(math.trunc(value * 100), 100)

    cost, revenue = Fraction(cost), Fraction(revenue)
    if corrected:
        cpc = truncate_to_two_decimals(cost / clicks) if clicks else None
    else:
        cpc = truncate_to_two_decimals(cost / (clicks + Fraction(1, 10**8)))
    return (
        cpc,
        truncate_to_two_decimals(Fraction(100 * goals, clicks)) if clicks else 0,
        math.trunc(cost / (goals or 1)),
        truncate_to_two_decimals(cost / (transactions or (1 if corrected else 100))),
        truncate_to_two_decimals(1000 * cost / revenue) if revenue else 0,
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("corrected", [False, True])
def test_ratios_are_exact_for_zero_and_extreme_values(
    spark, configure, corrected, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    rng = random.Random(1)

    def sample_integer(digits=18):
        value = rng.randrange(-(10**digits), 10**digits) >> rng.randrange(64)
        return rng.choice([0, 1, -1, 50, value, value])

    def sample_amount(digits):
        return Decimal(sample_integer(digits)).scaleb(-2)

    cases = [
        (
            sample_integer(),
            sample_amount(20),
            sample_integer(),
            sample_integer(),
            sample_amount(20) if corrected else sample_integer(),
        )
        for _ in range(3000)
    ]
    schema = (
        "clicks bigint, cost decimal(38,2), goals bigint, transactions bigint, revenue "
    )
    totals_df = make_df(
        spark, schema + ("decimal(38,2)" if corrected else "bigint"), cases
    )
    results = totals_df.repartition(2).withColumns(ratio_columns(corrected)).collect()
    assert len(results) == len(cases)
    for row in results:
        assert row[5:] == exact_ratios(*row[:5], corrected), row


@pytest.mark.parametrize(
    ("corrected", "expected"),
    [(False, ["1.99", "500000000.00"]), (True, ["2.00", None])],
)
def test_cpc_with_exact_division_and_zero_clicks(spark, corrected, expected):
    totals_df = make_df(spark, "cost decimal(38,2), clicks bigint", [(100, 50), (5, 0)])
    rows = totals_df.select(ratio_columns(corrected)["cpc"].cast("string")).collect()
    assert [cpc for (cpc,) in rows] == expected


def test_truncate_rounds_toward_zero(spark):
    amounts = map(Decimal, ["0.29", "10.909", "-10.909", "-0.004"])
    truncated = evaluate(spark, money.truncate(F.col(X), 2), amounts, "decimal(18,6)")
    assert truncated == list(map(Decimal, ["0.29", "10.90", "-10.90", "0"]))


@pytest.mark.parametrize("kind", ["decimal(18,6)", "decimal(38,6)"])
def test_markup_is_never_rounded_up(spark, kind):
    gross_cost = money.gross_cost(F.col(X), Settings().markups)
    boundary_net_cost = Decimal("0.030303")
    assert evaluate(spark, gross_cost, [boundary_net_cost], kind) == [Decimal("0.03")]


def test_parse_date_accepts_only_valid_year_month_day_strings(spark):
    valid = dict.fromkeys(["2020-03-05", "2020-3-5"], date(2020, 3, 5))
    valid["2020-2-29"] = date(2020, 2, 29)
    invalid = [
        *(
            "2021-02-29",
            "2020-06-31",
            "2020-13-01",
            "0000-01-01",
            "2020-03",
            "20-03-05",
        ),
        *(
            "2020-003-05",
            "05.03.2020",
            " 2020-03-05",
            "2020-03-05 ",
            "2020-03-05\n",
            "+2020-03-05",
        ),
        *("2020-03-05T", "2020-03-05 00:00:00", "２０２０-03-05", "", None),
    ]
    parsed = evaluate(spark, dates.parse_date(F.col(X)), [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


@pytest.mark.parametrize(
    "first_day", [date(2020, 3, 5), date(2020, 10, 11), date(2021, 1, 1)]
)
def test_pushdown_filter_keeps_in_range_dates_in_every_format(spark, first_day):
    days = dates.date_range(first_day, first_day + timedelta(days=400))
    date_strings = [
        f"{day.year}-{day.month:0{month_width}}-{day.day:0{day_width}}"
        for day, month_width, day_width in itertools.product(days, (1, 2), (1, 2))
    ]
    midnight_strings = [
        text[:i] + dates.MIDNIGHT + text[i:] for text in date_strings for i in range(11)
    ]
    assert all(
        evaluate(spark, dates.may_be_on_or_after(F.col(X), first_day), date_strings)
    )

    predicate = dates.may_be_on_or_after(F.col(X), first_day, with_midnight=True)
    day_before = f"{first_day - timedelta(days=1)}{dates.MIDNIGHT}"
    assert evaluate(spark, predicate, [day_before, *midnight_strings]) == [False] + [
        True
    ] * len(midnight_strings)


def test_arrival_at_or_after_report_cutoff_is_late(spark):
    is_late = dates.is_late_arrival(F.lit(date(2021, 3, 13)), F.col(X), 9)
    arrivals = [datetime(2021, 3, 14, 8, 59, 59, 999999), datetime(2021, 3, 14, 9)]
    arrivals += [
        datetime(2021, 3, 13, 23),
        datetime(2021, 3, 15),
        datetime(2021, 3, 1, 12),
    ]
    assert evaluate(spark, is_late, arrivals, "timestamp_ntz") == [
        False,
        True,
        False,
        True,
        False,
    ]


@pytest.mark.parametrize(
    ("floor_cps", "expected"),
    [
        (False, ["12", "14", "13", "-0", "1,234,568", "1,000", None]),
        (True, ["12", "13", "12", "-1", "1,234,567", "999", None]),
    ],
)
def test_cps_formatting_rounds_half_to_even_or_floors(spark, floor_cps, expected):
    values = [
        *map(Decimal, ["12.50", "13.50", "12.75", "-0.30", "1234567.50", "999.50"]),
        None,
    ]
    formatted = format_report_column("cps_y", floor_cps)
    assert evaluate(spark, formatted, values, "decimal(38,2)", "cps_y") == expected


def test_cost_formatting_keeps_two_decimals_at_any_magnitude(spark):
    values = map(Decimal, ["0", "-0.05", "999.9", "-1000", "12345678901234567890.12"])
    formatted = evaluate(
        spark, format_report_column("cost"), values, "decimal(38,2)", "cost"
    )
    assert formatted == [
        "0.00",
        "-0.05",
        "999.90",
        "-1,000.00",
        "12,345,678,901,234,567,890.12",
    ]


@pytest.mark.parametrize(
    ("corrected", "expected"),
    [(False, [True, True, True, False]), (True, [False, True, True, False])],
)
def test_blocklist_matches_substrings_unless_corrected(spark, corrected, expected):
    is_blocked = campaigns.is_blocked(F.col(X), Settings(corrected=corrected))
    assert (
        evaluate(spark, is_blocked, ["yd_workout", "yd_rko_1", "рко", "yd_card"])
        == expected
    )


@pytest.mark.parametrize(
    ("corrected", "unclassified", "classified"),
    [
        (False, ["нд", "НД ", "Фонды"], ["Карта"]),
        (True, ["нд"], ["НД ", "Фонды", "Брендовые", "Карта"]),
    ],
)
def test_brand_campaigns_are_classified_only_when_corrected(
    spark, corrected, unclassified, classified
):
    labels = ["нд", "НД ", "Фонды", "Брендовые", "Карта"]
    cases = {
        campaigns.is_unclassified: unclassified,
        campaigns.is_classified: classified,
    }
    for predicate, expected in cases.items():
        mask = evaluate(
            spark, predicate(F.col(X), Settings(corrected=corrected)), labels
        )
        assert list(itertools.compress(labels, mask)) == expected


def test_missing_campaign_name_tokens_are_null(spark):
    tokens = F.array(*campaigns.parse_campaign_name(F.col(X)).values())
    assert evaluate(spark, tokens, ["a_b_c_d_e_f", "yd_misc", "a__c_", ""]) == [
        ["b", "d", "e"],
        ["misc", None, None],
        ["", "", None],
        [None, None, None],
    ]


@pytest.mark.parametrize("encoding", [encodings.WINDOWS_1251, encodings.UTF_8])
def test_decode_matches_python_for_arbitrary_bytes(spark, encoding):
    # Fuzz with random bytes to cover the different kinds of invalid byte sequence.
    rng = random.Random(2)
    contents = [
        bytes(range(256)),
        b"",
        *(rng.randbytes(rng.randrange(9)) for _ in range(2000)),
    ]
    encodings.allow_windows_1251(spark)
    decoded = evaluate(spark, encodings.decode(F.col(X), encoding), contents, "binary")
    assert decoded == [
        content.decode(encoding, errors="replace") for content in contents
    ]


def test_flags_only_characters_outside_windows_1251(spark):
    texts = [f"a{chr(code)}я" for code in [*range(0x2200), 0xFFFD, 0x1F331]] + [
        "aё" * 100_000
    ]
    flagged = evaluate(spark, encodings.has_non_windows_1251_chars(F.col(X)), texts)
    assert flagged == [
        len(text.encode("cp1251", errors="ignore")) < len(text) for text in texts
    ]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.text('a; "я\\'), min_size=1), min_size=20), st.booleans())
def test_quoted_fields_round_trip(spark, records, quote_all):
    def quote_field(text):
        return (
            '"' + text.replace('"', '""') + '"'
            if quote_all or set(text) & set(';"')
            else text
        )

    lines = [";".join(map(quote_field, record)) for record in records]
    fields = csv_fields.split_fields(F.col(X))
    assert evaluate(spark, fields, lines) == records


def test_split_fields_allows_embedded_quotes_and_rejects_malformed_quoting(spark):
    valid_lines = ['5" disk;b', '"' + 'a""' * 50_000 + '";b']
    malformed_lines = ['"a;b', 'a;"b""', '"a"b;c', '"']
    fields = csv_fields.split_fields(F.col(X))
    expected = [*csv.reader(valid_lines, delimiter=";"), *[None] * len(malformed_lines)]
    assert evaluate(spark, fields, valid_lines + malformed_lines) == expected


def test_numeric_parsers_reject_malformed_values_overflow_and_precision_loss(spark):
    counts = {"3": 3, "3.00": 3, "-007": -7, "-0": 0, "9223372036854775807": 2**63 - 1}
    amounts = {
        "-1.5": Decimal("-1.5"),
        ".5": Decimal("0.5"),
        "0.1234560": Decimal("0.123456"),
    }
    always_invalid = [
        "--",
        "-",
        ".",
        "1,5",
        " 1",
        "1 ",
        "1\n",
        "+1",
        "1e3",
        "1 000",
        "9" * 60,
        "0.1234567",
    ]
    for parse, valid, invalid in (
        (
            csv_fields.parse_count,
            counts,
            ["2.5", "9223372036854775808", *always_invalid],
        ),
        (csv_fields.parse_amount, amounts, ["1000000000000", *always_invalid]),
    ):
        parsed = evaluate(spark, parse(F.col(X)), [*valid, *invalid])
        assert parsed == [*valid.values(), *[None] * len(invalid)]
