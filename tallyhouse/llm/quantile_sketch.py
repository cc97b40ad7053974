"""A mergeable quantile sketch stored as DataFrame rows of counts in logarithmically spaced buckets.

This is DDSketch (Masson, Rim and Lee, VLDB 2019). Sketches merge by adding their counts, so Spark builds them
with partial aggregation, a hot key is spread across its buckets, and the result is deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.operators.frames import extend, project, aggregate_by

RELATIVE_ERROR = 0.005
# Smaller values are clamped to this minimum, which limits a sketch to a few thousand buckets.
MIN_VALUE = 1e-4

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch of a non-negative column per key, as a ``weight`` for each ``bucket``. Nulls are ignored."""
    bucket_expr = f"int(ceil(log({_GAMMA}D, greatest({value_col}, {MIN_VALUE}D))))"
    return merge(
        project(
            df.filter(f"{value_col} IS NOT NULL"),
            *keys,
            bucket=bucket_expr,
            weight="1L",
        ),
        keys,
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll sketches up to coarser keys, or merge a union of several runs. Equivalent to sketching all values at once."""
    return aggregate_by(sketches, [*keys, "bucket"], weight="sum(weight)")


def quantiles(sketches: DataFrame, keys: Sequence[str], **ranks: float) -> DataFrame:
    """Return each key's total ``weight`` and an approximate quantile column for each named rank between 0 and 1."""
    partition_by = f"PARTITION BY {', '.join(keys)}"
    cdf = extend(
        sketches,
        reached=f"sum(weight) OVER ({partition_by} ORDER BY bucket) / sum(weight) OVER ({partition_by})",
    )
    bucket_value = f"2 * pow({_GAMMA}D, bucket) / {1 + _GAMMA}D"
    quantile_exprs = {
        name: f"min({bucket_value}) FILTER (WHERE reached >= {rank}D)"
        for name, rank in ranks.items()
    }
    return aggregate_by(cdf, keys, weight="sum(weight)", **quantile_exprs)
