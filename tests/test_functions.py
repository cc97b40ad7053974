"""Edge case tests for parsing and exact arithmetic. Malformed inputs are synthetic."""

import itertools
import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pyarrow as pa
import pytest

from tallyhouse.functions import exact, parsing, periods, rules, text
from tests.support import at, values


def evaluate(spark, sql: str, **columns) -> list:
    return values(spark.createDataFrame(pa.table(columns)), sql)


def divide_half_up(numerator: Decimal, denominator: Decimal) -> Decimal:
    with localcontext(prec=80):
        return (numerator / denominator).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_to_money_rounds_half_away_from_zero(spark):
    cases = {
        "5.": "5.00",
        ".5": "0.50",
        "+1.2E+03": "1200.00",
        "1e-0002": "0.01",
        "\t 7\r\n\x0b\x0c": "7.00",
        "2.005": "2.01",
        "-2.005": "-2.01",
        "2.00499999999999999999999999999999999999999999": "2.00",
        "0" * 60 + "1": "1.00",
        "99999999.994": "99999999.99",
        "0e50": "0.00",
        "1e-2147483647": "0.00",
    }
    assert evaluate(spark, parsing.to_money("raw"), raw=list(cases)) == [
        Decimal(value) for value in cases.values()
    ]


def test_to_money_returns_null_for_invalid_or_overflowing_input(spark):
    invalid = [
        None,
        "",
        " ",
        ".",
        "-",
        "e5",
        "1e",
        "$5",
        "1,200.00",
        "(7)",
        "20%",
        "NaN",
        "1d",
        "1 2",
        "0x10",
    ]
    non_ascii = ["５", "٣", "\x015", "5\xa0"]
    overflowing = ["99999999.995", "1e400", "1e2147483647", "1e99999999999"]
    assert set(
        evaluate(spark, parsing.to_money("raw"), raw=invalid + non_ascii + overflowing)
    ) == {None}


def test_to_money_matches_reference_grammar_on_short_strings(spark):
    grammar = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)
    inputs = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product("05.+-e \x01d５", repeat=length)
    ]

    def reference_parse(raw: str) -> Decimal | None:
        number = Decimal(raw) if grammar.fullmatch(raw) else None
        return (
            divide_half_up(number, Decimal(1))
            if number is not None and abs(number) < 10**8
            else None
        )

    assert evaluate(spark, parsing.to_money("raw"), raw=inputs) == list(
        map(reference_parse, inputs)
    )


def test_to_bigint_avoids_double_rounding(spark):
    cases = {
        "34.5": 35,
        "34.495": 34,
        "-0.5": -1,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
    }
    assert evaluate(spark, parsing.to_bigint("raw"), raw=list(cases)) == list(
        cases.values()
    )


def test_to_date_accepts_only_valid_month_day_year_dates(spark):
    valid = {
        "1/4/2020": date(2020, 1, 4),
        " 02/29/2020  ": date(2020, 2, 29),
        "10/10/1582": date(1582, 10, 10),
    }
    out_of_range = ["2/29/2021", "13/1/2020", "0/1/2020", "1/1/0000"]
    invalid = [
        *out_of_range,
        None,
        "",
        "1/4/20",
        "1/4/20200",
        "2020-01-04",
        "1/4/2020\n",
    ]
    actual = evaluate(spark, parsing.to_date("raw"), raw=[*valid, *invalid])
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_ratio_is_exact_near_half_cent_boundary(spark):
    large = 10**15
    pairs = [
        (1, 200),
        (-1, 200),
        (1, -200),
        (1, 201),
        (large - 1, 200 * large),
        (large + 1, 200 * large),
        (9 * large, 1),
    ]
    numerators, denominators = zip(*pairs)
    expected = [
        divide_half_up(Decimal(numerator), Decimal(denominator))
        for numerator, denominator in pairs
    ]
    assert (
        evaluate(
            spark, exact.ratio("top", "bottom"), top=numerators, bottom=denominators
        )
        == expected
    )


def test_ratio_returns_null_when_undefined_or_overflowing(spark):
    assert (
        evaluate(
            spark,
            exact.ratio("top", "bottom"),
            top=[1, None, 1, 2**62],
            bottom=[0, 1, None, 1],
        )
        == [None] * 4
    )


def test_margins_and_aggregates_match_decimal_arithmetic(spark):
    rng = random.Random(1)

    def random_amount(min_cents: int) -> Decimal:
        limit = 10 ** rng.randint(1, 10) - 1
        return Decimal(rng.randint(max(min_cents, -limit), limit)).scaleb(-2)

    sales = [Decimal("0.01"), *(random_amount(1) for _ in range(3000))]
    profits = [
        Decimal("-99999999.99"),
        *(random_amount(-(10**10)) for _ in range(3000)),
    ]
    margins = [
        divide_half_up(100 * profit, revenue) for profit, revenue in zip(profits, sales)
    ]
    assert (
        evaluate(
            spark, rules.profit_margin("profit", "sales"), profit=profits, sales=sales
        )
        == margins
    )
    assert evaluate(spark, exact.total("margin"), margin=margins) == [sum(margins)]
    assert evaluate(spark, exact.mean("margin"), margin=margins) == [
        divide_half_up(sum(margins), Decimal(len(margins)))
    ]


def test_month_diff_counts_month_boundaries(spark):
    starts = [date(2022, 1, 31), date(2021, 12, 1)]
    ends = [date(2022, 2, 1), date(2021, 12, 31)]
    assert evaluate(
        spark, periods.month_diff("start", "stop"), start=starts, stop=ends
    ) == [1, 0]


def test_utc_month_start_ignores_session_time_zone(spark):
    instants = [
        at("2024-02-01"),
        at("2024-01-31T23:59:59.999999"),
        at("1969-12-31T23:59:59.5"),
    ]
    months = [date(2024, 2, 1), date(2024, 1, 1), date(1969, 12, 1)]
    assert (
        evaluate(spark, periods.utc_month_start("instant"), instant=instants) == months
    )


@pytest.mark.parametrize(
    "value",
    [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "a\nb\t\\u0041 %_ 😀",
        "",
        None,
        -3,
        1e-20,
    ],
)
def test_literal_round_trip(spark, value):
    assert values(spark.range(1), text.literal(value)) == [value]


def test_rules_accept_custom_thresholds_and_keywords(spark):
    assert evaluate(
        spark,
        rules.TENURE_SEGMENTS.of("months", null_label="Unknown"),
        months=[None, 49],
    ) == [
        "Unknown",
        "48+ Months",
    ]
    assert evaluate(
        spark,
        rules.product_category("name", {"chat": "Talk"}),
        name=["Team Chat", "Storage"],
    ) == [
        "Talk",
        "Other",
    ]
    flag_expr = rules.record_flag("1", "profit", high_loss_below=-5)
    assert evaluate(spark, flag_expr, profit=[-5, -6]) == ["NORMAL", "HIGH_LOSS"]
