"""Test that approximate queries match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tallyhouse.plans import estimates
from tallyhouse.plans.definitions import load_sql_definitions
from tallyhouse.sources.tables import (
    ORDER_LINE_COLUMNS,
    SCHEMAS,
    read_table,
    table_path,
)
from tests.awkward import make_edge_case_tables
from tests.support import run_sql, sample_data_dir, values, write_data


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, spark, tmp_path_factory):
    """Write the test dataset, splitting the sample into several files to exercise sketch merging across tasks."""
    data_dir = tmp_path_factory.mktemp(request.param)
    if request.param == "awkward":
        return write_data(data_dir, make_edge_case_tables())
    for name in SCHEMAS:
        read_table(spark, sample_data_dir("sf0.01"), name).repartition(4).write.parquet(
            table_path(str(data_dir), name)
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def lines(folder):
    return run_sql(load_sql_definitions()["clean_sales"], folder).to_pylist()


def approx_estimate(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2 if exact else 0)


def test_unique_customers_and_orders(spark, folder, lines):
    lines_by_region_period = defaultdict(list)
    for line in lines:
        if line["order_date"] and line["region"]:
            for period in (
                f"{line['order_date']:%Y-%m}",
                f"{line['order_date']:%Y}",
                "all",
            ):
                lines_by_region_period[line["region"], period].append(line)

    def expect_distinct_count(rows, column):
        return approx_estimate(len({line[column] for line in rows} - {None, ""}))

    assert {
        row[:2]: row[2:]
        for row in values(estimates.approx_unique_customers(spark, folder))
    } == {
        key: (
            len(rows),
            expect_distinct_count(rows, "customer_id"),
            expect_distinct_count(rows, "order_id"),
        )
        for key, rows in lines_by_region_period.items()
    }


def test_quantiles_are_observed_values_within_rank_error(spark, folder, lines):
    distributions = defaultdict(list)
    for line in lines:
        for measure in ("sales_amount", "profit_margin_pct"):
            if line[measure] is not None:
                distributions[line["product_category"], measure].append(line[measure])

    rows = values(estimates.approx_deal_size_quantiles(spark, folder))
    assert len(rows) == 6 * len(distributions)
    for category, measure, percentile, count, value in rows:
        sorted_values = sorted(distributions[category, measure])
        ranks = range(
            bisect_left(sorted_values, value) + 1,
            bisect_right(sorted_values, value) + 1,
        )
        assert count == len(sorted_values)
        assert any(
            abs(rank - count * percentile / 100) <= 0.002 * count + 1 for rank in ranks
        )


def test_column_cardinality(spark, folder):
    rows = values(estimates.approx_column_cardinality(spark, folder))
    assert len(rows) == 40
    for table, column, *actual_stats in rows:
        texts = (
            pq.read_table(table_path(folder, table), columns=[column])[column]
            .drop_null()
            .to_pylist()
        )
        blank_count = sum(not text.strip(" ") for text in texts)
        assert actual_stats == [
            len(texts),
            blank_count,
            max(map(len, texts), default=None),
            approx_estimate(len(set(texts))),
        ]


def test_frequent_values(spark, folder):
    raw_table = pq.read_table(table_path(folder, "raw_order_lines"))
    exact_counts = Counter(
        (name, text)
        for name in ORDER_LINE_COLUMNS
        for text in raw_table[name].drop_null().to_pylist()
    )
    approx_counts = {
        row[:2]: row[2]
        for row in values(estimates.approx_frequent_values(spark, folder))
    }

    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * raw_table.num_rows
    } <= approx_counts.keys()
    for key, count in approx_counts.items():
        assert exact_counts[key] >= 0.005 * raw_table.num_rows
        assert abs(count - exact_counts[key]) <= 0.005 * raw_table.num_rows
