"""Join helpers for skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import extend, project

# Target number of rows per salt bucket of a hot key.
ROWS_PER_SALT = 1000
MAX_SALTS = 1 << 16
# Maximum number of keys to salt. Any key beyond this limit holds less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
# Maximum row count for broadcasting a table with a few numeric columns.
MAX_BROADCAST_ROWS = 200_000


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_expr: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a materialized lookup table, salting hot keys to mitigate skew.

    ``lookup_df`` must have one row per key and a ``copies`` column with that key's row count in ``df``. Rows with a
    hot key are distributed across tasks by hashing ``salt_expr``.
    """
    hot_keys_df = (
        lookup_df.filter(f"copies > {ROWS_PER_SALT}")
        .orderBy(F.desc("copies"), join_key)
        .limit(MAX_HOT_KEYS)
    )
    salt_counts_df = F.broadcast(
        project(
            hot_keys_df,
            join_key,
            _salts=f"int(least(ceil(copies / {ROWS_PER_SALT}), {MAX_SALTS}))",
        )
    )
    salted_df = extend(
        df.join(salt_counts_df, join_key, "left"),
        _salt=f"pmod(hash({salt_expr}), coalesce(_salts, 1))",
    )
    replicated_df = extend(
        lookup_df.join(salt_counts_df, join_key, "left"),
        _salt="explode(sequence(0, coalesce(_salts, 1) - 1))",
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [join_key, "_salt"], how)
        .drop("_salt")
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is within the limit. Expects a materialized table of a few numeric columns."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df
