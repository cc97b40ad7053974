"""Helpers for running NumPy code on size-bounded Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.shipping import ship_library

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays are several times larger than the input text, so process text in slices of this size.
SLICE_BYTES = 1 << 20


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields plain sequences of columns in schema order."""
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(spark_schema, prefers_large_types=use_large_types)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            arrays = [
                (
                    column.cast(field.type)
                    if isinstance(column, pa.Array)
                    else pa.array(column, field.type)
                )
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        # Workers are reused across tasks, and Arrow would otherwise retain its peak memory through later stages.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, converting null text to an empty string and replacing invalid UTF-8."""
    return documents.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(coalesce(text, '')) AS text"
    )


def batch_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return index ranges of consecutive items whose sizes sum to about ``target_size``. Items are never split."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    ).tolist()
    return zip(starts, [*starts[1:], len(sizes)])


def rebatch_by_text_size(batches: Batches, size: int = SLICE_BYTES) -> Batches:
    """Split batches so that each holds about ``size`` bytes in its ``text`` column."""
    for batch in batches:
        for start, end in batch_ranges(
            pc.binary_length(batch["text"]).to_numpy(), size
        ):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Batches, key: str
) -> Iterator[tuple[pa.RecordBatch, list[tuple[int, int]]]]:
    """Yield batches of complete groups, along with each group's row range.

    The input must be sorted by the numeric ``key``, and groups must be of bounded size.
    """

    def concat_with_ranges(
        parts: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, list[tuple[int, int]]]:
        combined = pa.concat_batches(parts)
        starts = np.flatnonzero(is_first(combined[key].to_numpy())).tolist()
        return combined, list(zip(starts, [*starts[1:], len(combined)]))

    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = int(np.flatnonzero(is_first(batch[key].to_numpy()))[-1])
        if last_group_start:
            yield concat_with_ranges([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield concat_with_ranges(pending)


def is_first(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    return np.concatenate(
        [np.ones(min(len(values), 1), bool), values[1:] != values[:-1]]
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indexes of the given ranges."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the offsets of a list array. Null lists are treated as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)


def replace_at(
    values: pa.Array, positions: np.ndarray, replacements: pa.Array
) -> pa.Array:
    """Return a copy of ``values`` with ``replacements`` at the given positions."""
    take_indexes = np.arange(len(values))
    take_indexes[positions] = len(values) + np.arange(len(replacements))
    return pa.concat_arrays([values, replacements]).take(take_indexes)


def build_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from offsets and a byte buffer, without copying the bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_string_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string array."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    binary = strings.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
