"""Running totals and lag/lead values over window partitions that may be too large for a single task."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import extend, project, union_by_name, aggregate_by
from tallyhouse.sources.scratch import materialize

HEAVY_KEY_ROWS = 50_000


@dataclass(frozen=True)
class SequenceSpec:
    """Window calculations partitioned by ``keys`` and sorted ascending by ``order``, which must be unique per key.

    Each mapping goes from output column name to SQL expression: ``running`` sums the expression through the
    current row, while ``previous`` and ``following`` take its lag and lead.
    """

    keys: Sequence[str]
    order: Sequence[str]
    running: Mapping[str, str] = field(default_factory=dict)
    previous: Mapping[str, str] = field(default_factory=dict)
    following: Mapping[str, str] = field(default_factory=dict)


SequenceEvaluator = Callable[[DataFrame, SequenceSpec], DataFrame]


def _window(keys: Sequence[str], order: Sequence[str], frame: str = "") -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return f"OVER ({partition_clause}ORDER BY {', '.join(order)} {frame})"


def walk_whole(rows: DataFrame, walk: SequenceSpec) -> DataFrame:
    """Evaluate the spec with standard window functions, processing all rows for a key in a single task."""
    window = _window(walk.keys, walk.order)
    running_window = _window(walk.keys, walk.order, "ROWS UNBOUNDED PRECEDING")
    return extend(
        rows,
        **{
            name: f"sum({expr}) {running_window}" for name, expr in walk.running.items()
        },
        **{name: f"lag({expr}) {window}" for name, expr in walk.previous.items()},
        **{name: f"lead({expr}) {window}" for name, expr in walk.following.items()},
    )


def walk_in_blocks(
    rows: DataFrame, walk: SequenceSpec, blocks: int | None = None
) -> DataFrame:
    """Evaluate the spec with at most one block of rows per task. Matches ``walk_whole`` if summed values are non-null.

    Rows are range-partitioned into evenly sized blocks, by default one per shuffle partition, and materialized to keep
    the boundaries stable. Each block is evaluated independently, then adjusted with carryovers from the other blocks.
    """
    sort_columns = [*walk.keys, *walk.order]
    partitioned_df = (
        rows.repartitionByRange(blocks, *sort_columns)
        if blocks
        else rows.repartitionByRange(*sort_columns)
    )
    blocks_df = materialize(
        extend(partitioned_df, _block="spark_partition_id()"), "blocks"
    )

    block_keys = [*walk.keys, "_block"]
    window = _window(block_keys, walk.order)
    running_window = _window(block_keys, walk.order, "ROWS UNBOUNDED PRECEDING")
    partial_df = extend(
        blocks_df,
        **{
            name: f"sum({expr}) {running_window}" for name, expr in walk.running.items()
        },
        **{
            name: f"lag({_wrap_in_struct(expr)}) {window}"
            for name, expr in walk.previous.items()
        },
        **{
            name: f"lead({_wrap_in_struct(expr)}) {window}"
            for name, expr in walk.following.items()
        },
    )
    join_condition = F.expr(
        " AND ".join(f"inside.{name} <=> outside.{name}" for name in block_keys)
    )
    joined_df = partial_df.alias("inside").join(
        F.broadcast(_compute_block_carryovers(blocks_df, walk)).alias("outside"),
        join_condition,
        "left",
    )
    return project(
        joined_df,
        *(f"inside.{name}" for name in rows.columns),
        **{
            name: f"inside.{name} + coalesce(outside.{name}, 0)"
            for name in walk.running
        },
        **{
            name: f"coalesce(inside.{name}, outside.{name}).value"
            for name in (*walk.previous, *walk.following)
        },
    )


def _wrap_in_struct(expr: str) -> str:
    """Wrap an expression in a struct so that lag/lead can distinguish a null value from a missing row."""
    return f"named_struct('value', {expr})"


def _compute_block_carryovers(blocks_df: DataFrame, walk: SequenceSpec) -> DataFrame:
    """Compute running total offsets and boundary lag/lead values for keys that span multiple blocks.

    Each block boundary splits at most one key, so the result has at most two rows per boundary.
    """
    sort_key = f"struct({', '.join(walk.order)})"
    block_summaries_df = aggregate_by(
        blocks_df,
        [*walk.keys, "_block"],
        **{name: f"sum({expr})" for name, expr in walk.running.items()},
        **{
            name: f"max_by({_wrap_in_struct(expr)}, {sort_key})"
            for name, expr in walk.previous.items()
        },
        **{
            name: f"min_by({_wrap_in_struct(expr)}, {sort_key})"
            for name, expr in walk.following.items()
        },
    )
    window = _window(walk.keys, ["_block"])
    preceding_window = _window(
        walk.keys, ["_block"], "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return project(
        block_summaries_df,
        *walk.keys,
        "_block",
        _is_split=f"coalesce(lag(_block) {window}, lead(_block) {window}) IS NOT NULL",
        **{name: f"sum({name}) {preceding_window}" for name in walk.running},
        **{name: f"lag({name}) {window}" for name in walk.previous},
        **{name: f"lead({name}) {window}" for name in walk.following},
    ).filter("_is_split")


def heavy_keys(rows: DataFrame, key: str, min_rows: int = HEAVY_KEY_ROWS) -> DataFrame:
    """Return the non-null keys with at least ``min_rows`` rows.

    The result is materialized so that Spark can choose a broadcast join based on its actual size.
    """
    key_counts_df = aggregate_by(rows, [key], size="count(*)").filter(
        f"size >= {min_rows} AND {key} IS NOT NULL"
    )
    return materialize(key_counts_df.select(key), "heavy-keys")


def apply_with_skew_handling(
    rows: DataFrame,
    key: str,
    heavy_keys_df: DataFrame,
    transform: Callable[[DataFrame, SequenceEvaluator], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to all rows, evaluating heavy keys in blocks and all other keys with standard windows."""
    if heavy_keys_df.isEmpty():
        return transform(rows, walk_whole)
    regular_df, skewed_df = (
        rows.join(heavy_keys_df.toDF(key), key, how)
        for how in ("left_anti", "left_semi")
    )
    return union_by_name(
        [transform(regular_df, walk_whole), transform(skewed_df, walk_in_blocks)]
    )
