"""Parse raw strings into numbers and dates. Invalid values become null instead of failing the job."""

_DIGITS = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)"

# Spark's cast alone would accept non-ASCII digits and control characters, and it hangs or fails on
# exponents in the millions.
_NUMBER = rf"^\s*+{_DIGITS}(?:[eE][+-]?+0*\d{{1,4}})?\s*+\z"

# Values that are zero at any scale but that the cast cannot handle: zero with a large exponent, or an underflow.
_ZERO_OR_UNDERFLOW = rf"^\s*+(?:[+-]?+(?:0++\.?+0*+|\.0++)[eE][+-]?+\d++|{_DIGITS}[eE]-0*+\d{{5,}}+)\s*+\z"

_MONTH_DAY_YEAR = r"^ *+\d\d?+/\d\d?+/(?!0000)\d{4} *+\z"


def to_decimal(text: str, precision: int, scale: int) -> str:
    """Parse a decimal, rounding half away from zero. A sign, exponent and surrounding whitespace are allowed.

    Most values are plain numbers and take a fast path that skips the regexes, which cost more than the cast. With
    an exponent appended, an ASCII string that starts with a visible character casts only if it is a plain number.
    """
    dtype = f"DECIMAL({precision}, {scale})"
    fast_path = f"if({text} >= '+' AND length({text}) = octet_length({text}), concat({text}, 'e0'), NULL)"
    fallback = f"CASE WHEN {text} RLIKE r'{_ZERO_OR_UNDERFLOW}' THEN '0' WHEN {text} RLIKE r'{_NUMBER}' THEN {text} END"
    return (
        f"coalesce(try_cast({fast_path} AS {dtype}), try_cast({fallback} AS {dtype}))"
    )


def to_money(text: str) -> str:
    """Parse a monetary amount below one hundred million, rounded to the cent."""
    return to_decimal(text, 10, 2)


def to_bigint(text: str, precision: int = 19) -> str:
    """Parse a decimal as a bigint of up to ``precision`` digits, rounding once: '34.5' is 35, '34.495' is 34."""
    return f"try_cast({to_decimal(text, precision, 0)} AS BIGINT)"


def to_date(text: str) -> str:
    """Parse a valid month/day/year date with optional padding and a four-digit year.

    The string is reordered and cast because, unlike a format pattern, the cast does not depend on the
    session time zone or time parser policy.
    """
    year = f"rtrim(substring_index({text}, '/', -1))"
    month_and_day = f"replace(ltrim(substring_index({text}, '/', 2)), '/', '-')"
    return f"try_cast(if({text} RLIKE r'{_MONTH_DAY_YEAR}', concat({year}, '-', {month_and_day}), NULL) AS DATE)"
