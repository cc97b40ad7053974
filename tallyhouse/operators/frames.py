"""Helpers for building DataFrames from named SQL expressions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import quoted


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{sql} AS {quoted(name)}" for name, sql in expressions.items()]


def project(rows: DataFrame, /, *kept: str, **derived: str) -> DataFrame:
    """Select the ``kept`` expressions, followed by the ``derived`` expressions aliased to their keyword names."""
    return rows.selectExpr(*kept, *_alias_expressions(derived))


def extend(rows: DataFrame, /, **derived: str) -> DataFrame:
    """Append the ``derived`` columns to the existing ones."""
    return project(rows, "*", **derived)


def aggregate_by(
    rows: DataFrame, keys: Sequence[str] = (), /, **measures: str
) -> DataFrame:
    """Group by ``keys`` and compute ``measures``. Without keys, return exactly one row of global aggregates."""
    if not keys:
        return project(rows, **measures)
    return rows.groupBy(*map(quoted, keys)).agg(
        *map(F.expr, _alias_expressions(measures))
    )


def prevent_filter_pushdown(rows: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown for downstream filters on ``columns``, leaving the data unchanged.

    Spark would otherwise inline a column's parsing expression into the filter, parsing every row twice
    for a predicate that the scan cannot use. A generator acts as an optimizer barrier.
    """
    column_list = ", ".join(map(quoted, columns))
    return rows.selectExpr(
        f"* EXCEPT ({column_list})", f"inline(array(struct({column_list})))"
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine DataFrames of at most one row each into a single row. Empty inputs contribute nulls."""
    unioned = union_by_name(dfs)
    return aggregate_by(
        unioned, **{name: f"max({quoted(name)})" for name in unioned.columns}
    )
