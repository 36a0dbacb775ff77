"""Exact decimal arithmetic. Results are rounded once, half away from zero."""

from __future__ import annotations

from tickerloom.schema import MONEY, PRICE

# Result type for exact sums and for quotients.
WIDE_DECIMAL = "decimal(38,2)"

# Spark rounds the quotient of two decimals of precision 38 to this many places.
_QUOTIENT_SCALE = 6

# The smallest magnitude that overflows a price column after rounding.
PRICE_OVERFLOW = "99999999.995"

_DIGITS = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_NUMBER = rf"^ *{_DIGITS}(?:[eE][+-]?[0-9]+)? *\z"


def ratio(numerator: str, divisor: str, places: int = 2) -> str:
    """Divide two amounts or counts. Return null for a null operand or a zero divisor."""
    return _decimal_divide(numerator, divisor, places, factor=1)


def percent(part: str, whole: str, places: int = 2) -> str:
    """Return ``part`` as a percentage of ``whole``, with the null handling of :func:`ratio`."""
    return _decimal_divide(part, whole, places, factor=100)


def growth_percent(current: str, previous: str, places: int = 2) -> str:
    """Return the percentage change from ``previous`` to ``current``."""
    return percent(f"({current}) - ({previous})", previous, places)


def mean_price(total: str, count: str) -> str:
    """Return the mean as a price. Spark's ``avg`` would round to six places first, then to cents."""
    return f"CAST({ratio(total, count)} AS {PRICE})"


def as_wide_decimal(amount: str) -> str:
    """Cast an amount to the decimal type used for sums and differences."""
    return f"CAST({amount} AS {WIDE_DECIMAL})"


def _decimal_divide(numerator: str, divisor: str, places: int, factor: int) -> str:
    # Dividing and then rounding would round twice: 1.0049996 becomes 1.005000, then 1.01.
    # Scale the divisor so that Spark's division rounds at the requested decimal place.
    shift = 10 ** (_QUOTIENT_SCALE - places)
    if places < 0 or shift < factor:
        raise ValueError(f"Cannot round this quotient exactly to {places} places.")
    scaled_quotient = f"try_divide({as_wide_decimal(numerator)}, {as_wide_decimal(divisor)} * {shift // factor})"
    return f"CAST({scaled_quotient} * {shift} AS decimal(38,{places}))"


def is_finite(value: str) -> str:
    """Check that a double is neither NaN nor infinite. Spark orders NaN above infinity."""
    return f"abs({value}) < double('Infinity')"


def clamp(value: str, limit: float) -> str:
    """Clamp a value to ``[-limit, limit]``, preserving nulls."""
    return (
        f"CASE WHEN {value} > {limit}D THEN {limit}D "
        f"WHEN {value} < -{limit}D THEN -{limit}D ELSE {value} END"
    )


def safe_divide(numerator: str, divisor: str) -> str:
    """Divide as doubles without rounding. Return null for a null operand or a zero divisor."""
    return f"try_divide(double({numerator}), double({divisor}))"


def quantile(sorted_values: str, probability: float) -> str:
    """Interpolate a quantile of a small ascending array of doubles. Return null if it is empty."""
    index = f"((size({sorted_values}) - 1) * {probability}D)"
    lower, upper = (
        f"get({sorted_values}, int({round_fn}({index})))"
        for round_fn in ("floor", "ceil")
    )
    return f"({lower} + ({upper} - {lower}) * ({index} - floor({index})))"


def format_double(value: str) -> str:
    """Format a double as the shortest decimal string that round-trips.

    Before Java 19 the JVM prints extra digits between 10^16 and 10^18. In that range, use the
    integer with the most trailing zeros that converts back to the same double.
    """
    integer = f"bigint({value})"
    rounding_cases = " ".join(
        f"WHEN double(round({integer}, {places})) = {value} THEN round({integer}, {places})"
        for places in (-3, -2, -1)
    )
    return (
        f"IF(abs({value}) BETWEEN 1e16 AND 1e18, "
        f"string(CASE {rounding_cases} ELSE {integer} END), string({value}))"
    )


def as_money(value: str) -> str:
    """Round a double to cents. Return null if it is not finite or overflows a money column."""
    # Most amounts are integers, which can skip the slow intermediate cast to string.
    is_integer = f"abs({value}) < 1e15 AND {value} = rint({value})"
    return (
        f"CASE WHEN {is_integer} THEN try_cast(bigint({value}) AS {MONEY}) "
        f"WHEN {fits_money(value)} THEN try_cast({format_double(value)} AS {MONEY}) END"
    )


def fits_money(value: str) -> str:
    """Check that a double fits a money column. Cheaper than casting it."""
    return f"abs({value}) < 1e18"


def as_price(value: str) -> str:
    """Round a double to cents. Return null if it is not finite or overflows a price column."""
    return f"try_cast({value} AS {PRICE})"


def fits_price(value: str) -> str:
    """Check that a number, rounded to cents, fits a price column. Cheaper than rounding it."""
    return f"abs({value}) < {PRICE_OVERFLOW}"


def is_number(text: str) -> str:
    """Match ASCII digits with an optional sign, decimal point, exponent and surrounding spaces."""
    return f"({text} RLIKE r'{_NUMBER}')"


def parse_decimal(text: str, data_type: str = MONEY) -> str:
    """Parse and round a string directly to a decimal. Return null if invalid or out of range."""
    parsed = f"try_cast({text} AS {data_type})"
    # The decimal cast rejects 0e50 and would process every digit of 1e-999999999.
    rounds_to_zero = f"(contains({text}, 'e') OR contains({text}, 'E')) AND abs(double({text})) < 1e-9"
    return f"IF({is_number(text)}, IF({rounds_to_zero}, CAST(0 AS {data_type}), {parsed}), NULL)"


def parse_bigint(text: str) -> str:
    """Parse and round a string to a bigint. Return null if invalid or out of range."""
    return f"try_cast({parse_decimal(text, 'decimal(19,0)')} AS bigint)"
