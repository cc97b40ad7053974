"""Test how a failed write affects the rest of a refresh. All failures are simulated."""

import pytest
from pyspark.errors import PySparkException

from tallyhouse.jobs.silver import SILVER_TABLES, build_silver
from tests.support import line, make_raw_df, make_subscriber, values


@pytest.mark.parametrize(
    ("failing", "counts"), [(0, [1, 1]), (1, [2, 1])], ids=["subscribers", "lines"]
)
def test_failed_write_aborts_run_and_next_run_succeeds(
    spark, warehouse, failing, counts
):
    def make_raw_tables(row_count: int) -> list:
        subscribers_df = make_raw_df(
            spark, "raw_subscribers", [make_subscriber()] * row_count
        )
        return [
            subscribers_df,
            make_raw_df(spark, "raw_order_lines", [line()] * row_count),
        ]

    build_silver(warehouse, *make_raw_tables(1))
    tables = make_raw_tables(2)
    tables[failing] = tables[failing].filter(
        "assert_true(rand() > 1, 'disk full') IS NULL"
    )
    with pytest.raises(PySparkException, match="disk full"):
        build_silver(warehouse, *tables)
    assert [warehouse.read("silver", name).count() for name in SILVER_TABLES] == counts
    assert [
        df.count() for df in build_silver(warehouse, *make_raw_tables(3)).values()
    ] == [3, 3]


def test_cleaning_is_split_into_several_tasks_per_core(spark, warehouse, tmp_path):
    num_files = 4 * spark.sparkContext.defaultParallelism
    path = str(tmp_path / "raw")
    single_line_df = make_raw_df(spark, "raw_order_lines", [line()]).hint("broadcast")
    spark.range(0, num_files, 1, num_files).crossJoin(single_line_df).drop(
        "id"
    ).write.parquet(path)
    silver = build_silver(
        warehouse,
        make_raw_df(spark, "raw_subscribers", [make_subscriber()]),
        spark.read.parquet(path),
    )
    assert (
        len(silver["clean_sales"].inputFiles())
        == silver["clean_sales"].count()
        == num_files
    )
