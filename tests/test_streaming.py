"""Test streaming jobs against their batch equivalents across multiple micro-batches, restarts and batch replays."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.operators import revenue, star
from tallyhouse.sources.tables import stream_table, table_path
from tallyhouse.streaming.distinct_lines import DistinctLines
from tallyhouse.streaming.high_loss_alerts import HighLossAlerts
from tallyhouse.streaming.monthly_revenue import MonthlyRevenue
from tallyhouse.streaming.revenue_star import RevenueStar
from tallyhouse.streaming.risk_watchlist import RiskWatchlist
from tests.awkward import make_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    get_parquet_file_stats,
    remove_last_commit,
    line,
    make_clean_lines_df,
    make_raw_df,
    make_subscriber,
    update,
    values,
    write_data,
)

LINES = make_edge_case_tables()["raw_order_lines"]


@pytest.fixture
def run_twice(spark, warehouse, tmp_path):
    """Run a job on one batch, remove its checkpoint commit to simulate a crash, then restart with a second batch."""

    def run(job_class, first_batch, second_batch):
        input_dir = Path(table_path(str(tmp_path), job_class.source))
        input_dir.mkdir()
        for batch_index, rows in enumerate([first_batch, second_batch]):
            if batch_index:
                remove_last_commit(warehouse, job_class.name)
            pq.write_table(
                make_arrow_table(job_class.source, rows),
                input_dir / f"{batch_index}.parquet",
            )
            job = job_class(warehouse)
            job.catch_up(
                stream_table(spark, str(tmp_path), job_class.source), state_partitions=2
            )
        return job

    return run


def test_streaming_star_schema_matches_batch(spark, run_twice):
    job = run_twice(RevenueStar, LINES[:100], LINES[100:])
    lines_df = make_clean_lines_df(spark, LINES)
    fact_df = job.read().drop("loaded_at")
    assert_same_rows(
        fact_df, star.with_dimension_keys(lines_df).select(*fact_df.columns)
    )
    for name, table in job.dimensions.items():
        assert_same_rows(table.read(), getattr(star, name)(lines_df))


def test_streaming_monthly_revenue_matches_batch(spark, run_twice):
    monthly_df = (
        run_twice(MonthlyRevenue, LINES[:100], LINES[100:]).read().drop("line_count")
    )
    assert_same_rows(
        monthly_df,
        revenue.monthly_revenue_trend(make_clean_lines_df(spark, LINES)).select(
            *monthly_df.columns
        ),
    )


def test_streams_single_file_table(spark, warehouse, tmp_path):
    stream_df = stream_table(
        spark,
        write_data(tmp_path, {"raw_order_lines": [line(), line()]}),
        "raw_order_lines",
    )
    assert values(MonthlyRevenue(warehouse).catch_up(stream_df)) == [
        (2022, 1, 2, 1, 200, 20, 10)
    ]


def test_running_stream_restates_month_for_late_arriving_line(
    spark, warehouse, tmp_path
):
    input_dir = table_path(str(tmp_path), "raw_order_lines")
    job = MonthlyRevenue(warehouse)
    make_raw_df(spark, "raw_order_lines", [line()]).write.parquet(input_dir)
    query = job.start(
        stream_table(spark, str(tmp_path), "raw_order_lines"), every="1 second"
    )
    try:
        query.processAllAvailable()
        assert values(job.read(), "total_orders", "monthly_revenue") == [(1, 100)]
        make_raw_df(
            spark, "raw_order_lines", [line(loaded_at=at("2025-01-01"))]
        ).write.mode("append").parquet(input_dir)
        query.processAllAvailable()
        assert values(job.read(), "total_orders", "monthly_revenue") == [(1, 200)]
    finally:
        query.stop()


def test_drops_only_exact_duplicates(spark, run_twice):
    first_batch = [line(), line(), line(city=None), line(row_id=None, order_date=None)]
    redelivered_rows = [row | {"loaded_at": at("2030-01-01")} for row in first_batch]
    second_batch = [
        *redelivered_rows,
        line(city=""),
        line(city="null"),
        line(sales="1"),
    ]
    expected_df = (
        make_raw_df(spark, "raw_order_lines", first_batch + second_batch)
        .drop("loaded_at")
        .distinct()
    )
    assert_same_rows(
        run_twice(DistinctLines, first_batch, second_batch).read(), expected_df
    )


def test_incremental_deduplication_does_not_scan_stored_lines(
    spark, warehouse, tmp_path
):
    input_dir = Path(table_path(str(tmp_path), "raw_order_lines"))
    job = DistinctLines(warehouse)
    input_dir.mkdir()

    def process_batch(file_name: str, rows: list[dict]):
        pq.write_table(make_arrow_table("raw_order_lines", rows), input_dir / file_name)
        query = job.start(
            stream_table(spark, str(tmp_path), "raw_order_lines"), state_partitions=2
        )
        query.awaitTermination()
        return query.lastProgress.stateOperators[0]

    process_batch(
        "history.parquet", [line(row_id=str(row_id)) for row_id in range(2000)]
    )
    for stored_file in get_parquet_file_stats(job.table.path):
        stored_file.write_text("deliberately unreadable")
    state = process_batch(
        "small.parquet", [line(row_id="new"), *[line(row_id="7")] * 500]
    )
    assert (
        state.numRowsTotal,
        state.numRowsUpdated,
        state.customMetrics["numDroppedDuplicateRows"],
    ) == (2001, 1, 1)


def test_high_loss_alert_aggregates_lines_across_batches(run_twice):
    first_batch = [
        line(profit="300"),
        line(customer_id=None, order_date=None, profit="-2000"),
    ]
    second_batch = [
        line(profit="-1500"),
        line(profit="-5000", sales="0"),
        line(customer_id=None, order_date="bad", profit="-3000"),
        line(customer_id="calm", profit="-1000"),
    ]
    alerts_df = (
        run_twice(HighLossAlerts, first_batch, second_batch).read().drop("order_month")
    )
    assert set(values(alerts_df)) == {
        ("c1", 1, -1500, -1500, -6200),
        (None, 2, -5000, -3000, -5000),
    }


def test_watchlist_reflects_latest_record_per_subscriber(spark, warehouse, run_twice):
    snapshot_rows = [
        make_subscriber("stays"),
        make_subscriber("leaves"),
        make_subscriber("joins", contract="One year"),
    ]
    RiskWatchlist(warehouse).start_from(
        make_raw_df(spark, "raw_subscribers", snapshot_rows)
    )
    first_batch = [
        update(1, "2024-05-01", "leaves", churn="Yes"),
        update(2, "2024-05-01", "passes"),
    ]
    second_batch = [
        update(3, "2024-04-01", "leaves"),
        update(4, "2024-05-01", "passes", monthlycharges="65"),
        update(5, "2024-01-01", "joins", internetservice="Fiber optic"),
    ]
    job = run_twice(RiskWatchlist, first_batch, second_batch)
    job.start_from(make_raw_df(spark, "raw_subscribers", snapshot_rows))
    assert sorted(
        values(job.read(), "customer_id", "risk_score", "changed_at IS NULL")
    ) == [
        ("joins", 100, False),
        ("stays", 90, True),
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
