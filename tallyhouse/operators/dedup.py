"""Deduplicate records, keeping the latest version of each.

The latest row is selected with an aggregate, so partial aggregation runs before the shuffle and even a
heavily skewed key shuffles only one row per task.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.functions.text import is_blank, quoted
from tallyhouse.operators.cleaning import drop_blank_keys
from tallyhouse.operators.frames import extend, project, union_by_name, aggregate_by
from tallyhouse.sources.tables import ORDER_LINE_COLUMNS, SUBSCRIBER_COLUMNS


def deduplicate(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row that sorts last for each key, with the key's row count as ``appearance_count``.

    Rows are compared by ``order_by`` and then by the remaining columns in order, with nulls first, so
    the result does not depend on input order.
    """
    sort_columns = dict.fromkeys(
        map(quoted, [*order_by, *(name for name in rows.columns if name not in keys)])
    )
    latest = aggregate_by(
        rows,
        keys,
        _winner=f"max(struct({', '.join(sort_columns)}))",
        appearance_count="count(*)",
    )
    columns = [
        quoted(name) if name in keys else f"_winner.{quoted(name)}"
        for name in rows.columns
    ]
    return project(latest, *columns, "appearance_count")


def latest_versions(
    rows: DataFrame, keys: Sequence[str], time_column: str, tie_break: str
) -> DataFrame:
    """Return the latest row per key by ``time_column``, breaking ties by the greatest ``tie_break``.

    Intended for wide rows with few versions per key. Unlike ``deduplicate``, this uses a ranking window, so
    unused columns can be pruned before the shuffle. Tie-break values are shuffled only for null times and
    for the time range in which a first pass over the key and time columns found ties.
    """
    ties = aggregate_by(rows, [*keys, time_column], _versions="count(*)").filter(
        "_versions > 1"
    )
    ts = quoted(time_column)
    tie_range = aggregate_by(
        ties, span=f"struct(min({ts}) AS earliest, max({ts}) AS latest)"
    ).scalar()
    tie_break_expr = f"if({ts} IS NULL OR {ts} BETWEEN _ties.earliest AND _ties.latest, {quoted(tie_break)}, NULL)"
    candidates = extend(rows.withColumn("_ties", tie_range), _tie_break=tie_break_expr)
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(map(quoted, keys))} ORDER BY {ts} DESC, _tie_break DESC)"
    return project(
        extend(candidates, _place=rank_expr).filter("_place = 1"),
        *map(quoted, rows.columns),
    )


def first_arrivals(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key, emitting one row when a key is first seen. State never expires.

    Spark shuffles streaming rows to the state store without partial aggregation. Each Arrow batch is
    therefore deduplicated first, so that a hot key does not overload one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream.mapInArrow(
        deduplicate_batches, stream.schema.toNullable()
    ).dropDuplicates(list(keys))


def deduplicate_subscribers(raw: DataFrame) -> DataFrame:
    """Return the most recently loaded raw record per id. Ids are matched exactly, and blank ids are dropped."""
    records = project(
        drop_blank_keys(raw, "customerid"), *SUBSCRIBER_COLUMNS, "loaded_at"
    )
    return deduplicate(records, ["customerid"], ["loaded_at"])


def latest_lines(raw: DataFrame) -> DataFrame:
    """Return the most recently loaded raw record per ``line`` (the trimmed row id)."""
    versions = project(
        drop_blank_keys(raw, "row_id"),
        *ORDER_LINE_COLUMNS,
        "loaded_at",
        line="trim(row_id)",
    )
    return deduplicate(versions, ["line"], ["loaded_at"])


def deduplicate_sales(raw: DataFrame) -> DataFrame:
    """Return the latest version of each order line. Rows without a row id cannot be matched, so all are retained."""
    unmatched = project(
        raw.filter(is_blank("row_id")),
        *ORDER_LINE_COLUMNS,
        "loaded_at",
        appearance_count="1L",
    )
    return union_by_name([latest_lines(raw).drop("line"), unmatched])
