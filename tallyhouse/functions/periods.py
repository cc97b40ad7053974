"""Date arithmetic that does not depend on the session time zone."""


def month_start(date: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date}, 'MONTH')"


def utc_month_start(timestamp: str) -> str:
    """Return the first day of a timestamp's month in UTC."""
    return month_start(
        f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS INT))"
    )


def month_diff(start_date: str, end_date: str) -> str:
    """Count the month boundaries between two dates: 31 January to 1 February is 1."""
    return f"(12 * (year({end_date}) - year({start_date})) + month({end_date}) - month({start_date}))"


def quarter_label(date: str) -> str:
    """Format a date's quarter, e.g. 'Q3-2022'."""
    return f"concat('Q', quarter({date}), '-', year({date}))"
