"""Tests for scalar SQL expressions against Python's exact arithmetic, dates and CSV reader."""

import csv
import math
import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

import pytest

from tests.builders import arrow_table, price_feed_row
from tickerloom.functions import csv_text, dates, numbers
from tickerloom.functions.sql import literal
from tickerloom.schema import MONEY, PRICE_FEED


def evaluate(spark, expression, data_type, *inputs):
    """Evaluate a SQL expression for each row of the input columns, named x and y."""
    columns = dict.fromkeys("xy"[: len(inputs)], data_type)
    rows = [dict(zip(columns, row)) for row in zip(*inputs)]
    df = spark.createDataFrame(arrow_table(columns, rows))
    return [row[0] for row in df.selectExpr(expression).collect()]


def round_half_up(value: Fraction, places: int) -> Fraction:
    units = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Fraction(units if value >= 0 else -units, 10**places)


@pytest.mark.parametrize(
    ("rule", "factor", "places"),
    [(numbers.ratio, 1, 2), (numbers.percent, 100, 2), (numbers.percent, 100, 1)],
)
def test_division_avoids_double_rounding_near_ties(spark, rule, factor, places):
    rng = random.Random(0)
    cents = [(10**20 - 1, 1), (1, 10**20 - 1), (0, -5)]
    for _ in range(500):
        half_units = 2 * factor * 10**places
        multiple = rng.randrange(1, 10 ** rng.randrange(1, 16))
        tie = multiple * rng.randrange(-half_units + 1, half_units, 2)
        cents += [
            (tie + offset, half_units * multiple * rng.choice([1, -1]))
            for offset in (-1, 0, 1)
        ]
    numerators, denominators = (
        [Decimal(value).scaleb(-2) for value in column] for column in zip(*cents)
    )

    results = evaluate(spark, rule("x", "y", places), MONEY, numerators, denominators)

    assert results == [
        round_half_up(factor * Fraction(num, denom), places) for num, denom in cents
    ]


def test_division_returns_null_for_null_operand_or_zero_divisor(spark):
    results = evaluate(
        spark, numbers.ratio("x", "y"), MONEY, [1, None, 1], [0, 1, None]
    )
    assert results == [None, None, None]


def test_too_many_decimal_places_raises():
    with pytest.raises(ValueError, match="5 places"):
        numbers.percent("x", "y", places=5)


def test_as_money_rounds_from_shortest_decimal_representation(spark):
    rng = random.Random(0)
    doubles = [10.005, -2.675, 1.005, 1e-300, 2.82879384806159e17, 999999999999999872.0]
    doubles += [rng.uniform(-1, 1) * 10 ** rng.randrange(19) for _ in range(3000)]
    doubles += [float(f"{rng.randrange(10**12)}.125") for _ in range(500)]

    with localcontext(prec=40):
        expected = [
            Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP) for x in doubles
        ]
    assert evaluate(spark, numbers.as_money("x"), "double", doubles) == expected


def test_as_money_returns_null_for_non_finite_or_out_of_range_doubles(spark):
    doubles = [None, math.nan, math.inf, -math.inf, 1e18, -1e18, 2.5e21]
    assert evaluate(spark, numbers.as_money("x"), "double", doubles) == [None] * len(
        doubles
    )


def test_fits_price_is_consistent_with_as_price(spark):
    limit = 99999999.995
    doubles = [
        0.0,
        limit,
        -limit,
        math.nextafter(limit, 0),
        math.nextafter(limit, 1e9),
        math.inf,
    ]
    matches_expr = (
        f"({numbers.fits_price('x')}) = ({numbers.as_price('x')} IS NOT NULL)"
    )
    assert all(evaluate(spark, matches_expr, "double", [*doubles, math.nan]))


def test_parse_decimal_accepts_only_plain_numbers(spark):
    # The malformed values are synthetic.
    cases = {
        "1e3": "1000.00",
        " 12 ": "12.00",
        "+.5": "0.50",
        "-7.": "-7.00",
        "1.005": "1.01",
        "0e50": "0.00",
        "1e-999999999": "0.00",
        "999999999999999999.994": "999999999999999999.99",
        **dict.fromkeys(
            ["999999999999999999.995", "1e30", "1e999999999999", "1,000", "$5"]
        ),
        **dict.fromkeys(
            ["1.5d", "NaN", "inf", "", " ", ".", "1e", "\t1", "1\n", "١٢", None]
        ),
    }
    parsed = evaluate(
        spark, f"string({numbers.parse_decimal('x')})", "string", list(cases)
    )
    assert dict(zip(cases, parsed)) == cases


def test_parse_bigint_rounds_directly_to_integer(spark):
    texts = [
        "1234.0",
        "0.495",
        "-0.5",
        "9223372036854775807.4",
        "9223372036854775807.5",
    ]
    parsed = evaluate(spark, numbers.parse_bigint("x"), "string", texts)
    assert parsed == [1234, 0, -1, 2**63 - 1, None]


def test_bar_date_uses_exchange_utc_offset(spark):
    days = [date(2024, 1, 2), date(1969, 12, 31)]
    bars = [
        price_feed_row("AAA", day, 1.0, offset)
        for day in days
        for offset in (540, 0, -720)
    ]
    feed_df = spark.createDataFrame(arrow_table(PRICE_FEED.columns, bars))
    local_dates = feed_df.selectExpr(
        dates.local_date("bar_time", "utc_offset_min")
    ).collect()
    assert [row[0] for row in local_dates] == [days[0]] * 3 + [days[1]] * 3


def test_parse_date_accepts_only_valid_iso_dates(spark):
    texts = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        " 2024-02-29",
        "2024-02-29T00",
        "0000-01-01",
    ]
    parsed = evaluate(spark, dates.parse_date("x"), "string", texts)
    assert parsed == [date(2024, 2, 29), None, None, None, None, None]


def test_weekdays_between_matches_brute_force_count(spark):
    starts = [date(1969, 12, 20) + timedelta(days) for days in range(21)]
    date_ranges = [
        (start, start + timedelta(days)) for start in starts for days in range(1, 20)
    ]
    expected = [
        sum((start + timedelta(n)).weekday() < 5 for n in range(1, (end - start).days))
        for start, end in date_ranges
    ]
    assert (
        evaluate(spark, dates.weekdays_between("x", "y"), "date", *zip(*date_ranges))
        == expected
    )


def test_split_cells_matches_stdlib_csv_reader(spark):
    long_cell = '"' + "x," * 50_000 + '",y'
    lines = ["a,b", ",,", ' a ,"b,c",', '"","""",x', '"a""b""",5" disk', long_cell]
    cells = evaluate(spark, csv_text.split_cells("x"), "string", lines)
    assert cells == list(csv.reader(lines))


def test_single_line_text_round_trips_through_csv(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices('a," \\é', k=rng.randrange(6))) for _ in range(300)]
    line_expr = csv_text.format_line(f"array({csv_text.escape_cell('x')}, 'end')")
    cells_expr = csv_text.split_cells(csv_text.first_line(line_expr))
    assert evaluate(spark, cells_expr, "string", texts) == [
        [text, "end"] for text in texts
    ]


def test_line_breaks_and_backslashes_round_trip_through_csv(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("nr\\\\\n\r,", k=rng.randrange(8))) for _ in range(1000)
    ]
    cells_expr = csv_text.split_cells(
        csv_text.first_line(f"concat({csv_text.escape_cell('x')}, ',end')")
    )
    escaped = evaluate(spark, csv_text.cell_at(cells_expr, "0"), "string", texts)
    assert evaluate(spark, csv_text.unescape_cell("x"), "string", escaped) == texts


def test_empty_lines_are_skipped(spark):
    bodies = ["", "\r\n\n", "\n\r\na\r\n\r\nb", "a\rb\n"]
    assert evaluate(spark, csv_text.split_lines("x"), "string", bodies) == [
        [],
        [],
        ["a", "b"],
        ["a\rb"],
    ]
    assert evaluate(spark, csv_text.first_line("x"), "string", bodies) == [
        "",
        "",
        "a",
        "a\rb",
    ]


def test_sql_literal_preserves_special_characters(spark):
    texts = [
        "it's",
        "back\\slash\\",
        "\\n",
        "50%_",
        "${env:HOME}",
        "two\nlines",
        "\\u0041",
        "",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts
