"""Tests for overwriting a partitioned table."""

import time
from pathlib import Path

import pyarrow as pa

from tests.support import values


def test_partition_files_are_opened_before_input_is_exhausted(spark, warehouse):
    table_dir = Path(warehouse.path("gold", "numbers"))

    def emit_rows_then_open_file_count(batches):
        for _ in range(5):
            yield pa.record_batch(
                {"part": [0, 1, 2] * 10_000, "open_files": [0] * 30_000}
            )
        deadline = time.monotonic() + 20
        while (
            file_count := len(list(table_dir.rglob("*.parquet")))
        ) < 3 and time.monotonic() < deadline:
            time.sleep(0.1)
        yield pa.record_batch({"part": [0], "open_files": [file_count]})

    df = spark.range(0, 1, 1, 1).mapInArrow(
        emit_rows_then_open_file_count, "part long, open_files long"
    )
    stored_df = warehouse.replace("gold", "numbers", df, partition_by=["part"])
    assert values(stored_df, "count(*)", "max(open_files)") == [(150_001, 3)]


def test_no_rows_are_lost_when_partitions_exceed_concurrent_writers(spark, warehouse):
    df = spark.range(0, 210, 1, 1).selectExpr("nullif(id % 70, 0) AS part", "id")
    stored_df = warehouse.replace("gold", "numbers", df, partition_by=["part"])
    assert values(stored_df.orderBy("id")) == values(df)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None
