"""Exact profiling of raw string columns before cleaning. Comparisons are case- and whitespace-sensitive."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.parsing import to_date, to_bigint
from tallyhouse.functions.text import literal, quoted
from tallyhouse.operators.frames import extend, project, union_by_name, aggregate_by

_INTEGER_DIGITS = 18


def aggregate_per_column(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = (), **measures: str
) -> DataFrame:
    """Compute ``measures`` per column and ``by`` group in one scan. ``{0}`` in a measure is the column placeholder."""

    def build_profile(column: str) -> str:
        fields = ", ".join(
            f"{sql.format(quoted(column))} AS {name}" for name, sql in measures.items()
        )
        return f"struct({literal(column)} AS column_name, {fields})"

    return project(
        aggregate_by(
            rows, by, profiles=f"array({', '.join(map(build_profile, columns))})"
        ),
        "inline(profiles)",
    )


def union_table_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table reports, tagging each row with its ``table_name``."""
    return union_by_name(
        project(report, f"{literal(name)} AS table_name", "*")
        for name, report in reports.items()
    )


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table."""
    return union_table_reports(
        {
            name: aggregate_by(rows, row_count="count(*)")
            for name, rows in tables.items()
        }
    )


def preview_rows(
    rows: DataFrame, limit: int = 5, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``limit`` rows. The selection is non-deterministic without ``order_by``."""
    return (rows.orderBy(*map(quoted, order_by)) if order_by else rows).limit(limit)


def null_profile(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's null count and the total row count. Blank strings do not count as null."""
    return aggregate_per_column(
        rows, columns, total_rows="count(*)", null_count="count(*) - count({0})"
    )


def count_combinations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows for each distinct combination of values in ``columns``."""
    return aggregate_by(rows, columns, row_count="count(*)")


def trace_cleaning(
    rows: DataFrame,
    clean_fn: Callable[..., DataFrame],
    raw_columns: Sequence[str],
    cleaned_columns: Sequence[str],
) -> DataFrame:
    """Apply ``clean_fn`` and count each combination of raw and cleaned values. Raw columns appear as ``raw_<name>``."""
    aliases = {f"raw_{name}": name for name in raw_columns}
    return count_combinations(
        clean_fn(extend(rows, **aliases), keep=list(aliases)),
        [*aliases, *cleaned_columns],
    )


def duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that occur in more than one row. Nulls are treated as equal."""
    return aggregate_by(rows, keys, appearance_count="count(*)").filter(
        "appearance_count > 1"
    )


def distinct_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute value counts for each column in one scan."""
    values = rows.unpivot([], list(map(quoted, columns)), "column_name", "raw_value")
    return count_combinations(values, ["column_name", "raw_value"])


def unparseable_numbers(rows: DataFrame, column: str) -> DataFrame:
    """Return row counts for values of ``column`` that cannot be parsed as numbers, including null."""
    return count_combinations(
        rows.filter(f"{to_bigint(quoted(column), _INTEGER_DIGITS)} IS NULL"), [column]
    )


def profile_date_values(rows: DataFrame, column: str) -> DataFrame:
    """Return each distinct string in a date column with its length, row count and whether it parses as a date."""
    quoted_column = quoted(column)
    measures = (
        f"length({quoted_column}) AS date_length",
        "row_count",
        f"{to_date(quoted_column)} IS NOT NULL AS is_readable",
    )
    return project(count_combinations(rows, [column]), quoted_column, *measures)


def numeric_ranges(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with the min, max and mean of each column's parseable values, rounded to integers first."""
    parsed = project(
        rows,
        **{column: to_bigint(quoted(column), _INTEGER_DIGITS) for column in columns},
    )
    aggregates = {
        "min": "min({0})",
        "max": "max({0})",
        "avg": "try_divide(double(sum(CAST({0} AS DECIMAL(28, 0)))), count({0}))",
    }
    measures = {
        f"{stat}_{name}": sql.format(quoted(name))
        for name in columns
        for stat, sql in aggregates.items()
    }
    return aggregate_by(parsed, **measures)
