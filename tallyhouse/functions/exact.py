"""Sums, means and ratios that are exact to the cent and independent of partitioning.

Results are ``decimal(18,2)``, rounded once, half away from zero. Empty sums, division by zero and
overflow all return null.
"""


def as_report_decimal(value: str) -> str:
    """Cast a number to the decimal type used in reports."""
    return f"try_cast({value} AS DECIMAL(18, 2))"


def to_cents(amount: str) -> str:
    """Convert a decimal with scale 2 and precision up to 15 to integer cents.

    Spark sums bigints several times faster than the high-precision decimals a decimal sum requires.
    """
    return f"CAST(rint(CAST({amount} AS DOUBLE) * 100) AS BIGINT)"


def from_cents(cents: str) -> str:
    """Convert integer cents to a report decimal."""
    return as_report_decimal(f"({cents}) * 0.01")


def total(amount: str) -> str:
    """Return an aggregate expression that sums an order line or subscriber amount."""
    return from_cents(f"try_sum({to_cents(amount)})")


def sum_cents(amount: str) -> str:
    """Return an aggregate expression that sums in cents, for subtotals that are re-aggregated. Nulls count as 0."""
    return f"coalesce(sum({to_cents(amount)}), 0)"


def mean(amount: str) -> str:
    """Return an aggregate expression that averages an order line or subscriber amount."""
    return ratio(f"try_sum({to_cents(amount)}) * 0.01", f"count({amount})")


def wide_mean(value: str) -> str:
    """Return an aggregate expression that averages values whose precision or scale is too high for ``mean``."""
    return ratio(f"sum(CAST({value} AS DECIMAL(24, 4)))", f"count({value})")


def ratio(numerator: str, denominator: str, factor: int = 1) -> str:
    """Compute ``factor * numerator / denominator`` for integers and decimals with scale up to 4.

    High-precision decimal division rounds to six places, and rounding again can be off by a cent.
    Truncating the quotient to three places first avoids this double rounding.
    """
    scaled = f"try_multiply(try_cast({numerator} AS DECIMAL(38, 4)), {1000 * factor})"
    return as_report_decimal(
        f"try_divide({scaled} - try_mod({scaled}, {denominator}), {denominator}) * 0.001"
    )


def percent(numerator: str, denominator: str) -> str:
    """Return ``numerator`` as a percentage of ``denominator``."""
    return ratio(numerator, denominator, factor=100)


def growth_percent(value: str, order: str) -> str:
    """Return the percent change from the previous row. The window is unpartitioned, so use with one row per period."""
    previous = f"lag({value}) OVER (ORDER BY {order})"
    return percent(f"{value} - {previous}", previous)
