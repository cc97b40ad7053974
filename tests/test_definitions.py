"""Test every named query on each dataset, comparing it with its reference SQL definition where one exists."""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.plans.catalog import discover_queries
from tallyhouse.plans.definitions import load_sql_definitions
from tests.support import assert_same_rows, run_sql

QUERIES = discover_queries()
DEFINITIONS = load_sql_definitions()


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, since a single query on tables this small leaves most cores idle."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=6)
    yield {name: pool.submit(run_query, name) for name in dict.fromkeys(query_names)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() & DEFINITIONS.keys()))
def test_query_matches_sql_definition(results, data_dir, name):
    assert_same_rows(results[name].result(), run_sql(DEFINITIONS[name], data_dir))


@pytest.mark.parametrize(
    ("name", "key", "rows"),
    [
        ("fact_revenue", "revenue_key", DEFINITIONS["revenue_rows"]),
        (
            "fact_churn",
            "churn_key",
            f"FROM ({DEFINITIONS['subscriber_records']}) WHERE source = 'extract'",
        ),
    ],
    ids=["fact_revenue", "fact_churn"],
)
def test_fact_has_each_clean_row_once_with_unique_surrogate_key(
    results, data_dir, name, key, rows
):
    fact = results[name].result()
    measures = fact.drop_columns(key)
    source_sql = f"SELECT *, 'CUST-' || customer_id AS customer_key FROM ({rows})"
    assert_same_rows(
        measures,
        run_sql(
            f"SELECT {', '.join(measures.column_names)} FROM ({source_sql})", data_dir
        ),
    )
    assert len(set(fact[key].to_pylist()) - {None}) == fact.num_rows


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("approx_column_cardinality", ["table_name", "column_name"]),
        ("approx_deal_size_quantiles", ["product_category", "measure", "percentile"]),
        ("approx_frequent_values", ["column_name", "raw_value"]),
        ("approx_unique_customers", ["region", "period"]),
        ("churn_model", ["customer_id"]),
        ("churn_reason_codes", ["customer_id", "reason_rank"]),
        ("predicted_lifetime_value", ["customer_id"]),
        ("product_recommendations", ["customer_id", "offer_rank"]),
        ("revenue_forecast", ["region", "month_start"]),
        ("subscriber_segments", ["customer_id"]),
    ],
)
def test_estimate_has_unique_keys_and_finite_values(results, name, key):
    table = results[name].result()
    assert table.group_by(key).aggregate([]).num_rows == table.num_rows
    assert all(
        math.isfinite(value)
        for row in table.to_pylist()
        for value in row.values()
        if isinstance(value, float)
    )
