"""Tests for physical plan properties that affect job scalability."""

import re

import pytest

from tallyhouse.operators import star
from tallyhouse.operators.quality import split_by_quality
from tallyhouse.plans import inputs
from tallyhouse.plans.catalog import discover_queries
from tallyhouse.sources.landing import SUBSCRIBERS, read_regular_files
from tests.support import write_landing_file, sample_data_dir

# Methods with more bytes of bytecode than this are interpreted rather than JIT-compiled by the JVM.
JIT_METHOD_SIZE_LIMIT = 8000


def method_size(single_stage_plan: str) -> int:
    (size,) = re.findall(r"maxMethodCodeSize:(\d+)", single_stage_plan)
    return int(size)


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def plan_of(spark, explain):
    return lambda name: explain(
        discover_queries()[name](spark, sample_data_dir("sf0.001"))
    )


@pytest.mark.parametrize(
    ("clean", "fact"),
    [(inputs.lines, star.fact_revenue), (inputs.subscribers, star.fact_churn)],
)
def test_cleaning_and_facts_use_single_codegen_stage(spark, explain, clean, fact):
    clean_df = clean(spark, sample_data_dir("sf0.001"))
    for df in (clean_df, fact(clean_df)):
        assert not re.search("Exchange|Join|Python", explain(df))
        assert method_size(explain(df, "codegen")) < JIT_METHOD_SIZE_LIMIT


def test_loading_and_quarantine_stay_under_jit_limit(spark, explain, tmp_path):
    path = write_landing_file(tmp_path, "subscribers", "a.csv", "header")
    raw_df = inputs.raw_lines(spark, sample_data_dir("sf0.001"))
    for df in (
        read_regular_files(spark, [str(path)], SUBSCRIBERS),
        *split_by_quality(raw_df),
    ):
        assert method_size(explain(df, "codegen")) < JIT_METHOD_SIZE_LIMIT


def test_kpi_prunes_columns_and_parses_dates_once(plan_of):
    plan = plan_of("monthly_revenue_trend")
    assert (
        "ReadSchema: struct<order_id:string,order_date:string,sales:string,profit:string>"
        in plan
    )
    assert plan.count("RLIKE(order_date") == 1


@pytest.mark.parametrize("name", ["top_customers", "high_risk_watchlist"])
def test_top_n_queries_avoid_full_sort(plan_of, name):
    assert "TakeOrderedAndProject" in plan_of(name)


def test_profit_leaks_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("profit_leaks"))


@pytest.mark.parametrize("name", ["deduplicate_sales", "deduplicate_subscribers"])
def test_deduplication_uses_partial_aggregation(plan_of, name):
    plan = plan_of(name)
    assert "partial_max" in plan
    assert "Window" not in plan


@pytest.mark.parametrize(
    "name",
    ["executive_summary", "check_relationships", "revenue_cube", "trailing_revenue"],
)
def test_reports_prone_to_fan_out_avoid_joins(plan_of, name):
    assert not re.search("Join|CartesianProduct", plan_of(name))
