"""Approximate aggregations using bounded-size sketches. Every row is scanned, but only the sketches are shuffled.

Each scan task emits one sketch per group, and a large table has hundreds of thousands of tasks.
Sketches are therefore merged in two stages: within a fixed number of salt buckets (``lane``), then across buckets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.exact import to_cents, from_cents
from tallyhouse.operators.cleaning import filter_dated_lines
from tallyhouse.operators.frames import extend, project, union_by_name, aggregate_by
from tallyhouse.operators.profiling import aggregate_per_column

_SALT_BUCKETS = 512

# 2^14 HyperLogLog registers give a standard error of 0.8% using at most 16 kB.
_REGISTER_BITS = 14

# KLL sketch size parameter (k): gives a rank error below 0.1% using about 100 kB.
_QUANTILE_SIZE = 4096


def _with_salt(df: DataFrame) -> DataFrame:
    return extend(df, lane=f"spark_partition_id() % {_SALT_BUCKETS}")


def _distinct_sketch(column: str) -> str:
    """Build an aggregate expression for a HyperLogLog sketch of the column, ignoring nulls and empty strings."""
    return f"hll_sketch_agg(CAST({column} AS BINARY), {_REGISTER_BITS})"


def _merge_summaries(summaries_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return aggregate_by(
        summaries_df,
        keys,
        line_count="sum(line_count)",
        customers="hll_union_agg(customers)",
        orders="hll_union_agg(orders)",
    )


def monthly_summaries(lines: DataFrame) -> DataFrame:
    """Compute the line count and HyperLogLog sketches of customers and orders per region and month."""
    keys = ["region", "year", "month"]
    partial_df = aggregate_by(
        _with_salt(
            extend(
                filter_dated_lines(lines, "region"),
                year="year(order_date)",
                month="month(order_date)",
            )
        ),
        [*keys, "lane"],
        line_count="count(*)",
        customers=_distinct_sketch("customer_id"),
        orders=_distinct_sketch("order_id"),
    )
    return _merge_summaries(partial_df, keys)


def unique_customers(summaries_df: DataFrame) -> DataFrame:
    """Estimate distinct customers and orders per region by month, year and 'all', using only ``monthly_summaries``."""
    periods_expr = "array(format_string('%04d-%02d', year, month), format_string('%04d', year), 'all')"
    return project(
        _merge_summaries(
            extend(summaries_df, period=f"explode({periods_expr})"),
            ["region", "period"],
        ),
        "* EXCEPT (customers, orders)",
        approx_customers="hll_sketch_estimate(customers)",
        approx_orders="hll_sketch_estimate(orders)",
    )


def deal_size_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate sales and margin percentiles per product category. Each is an observed value near the true rank."""
    measures = ["sales_amount", "profit_margin_pct"]
    cents_df = project(
        lines, "product_category", **{name: to_cents(name) for name in measures}
    )
    keys = ["product_category", "measure"]
    partial_df = aggregate_by(
        _with_salt(cents_df.unpivot("product_category", measures, "measure", "value")),
        [*keys, "lane"],
        filled="count(value)",
        sketch=f"kll_sketch_agg_bigint(value, {_QUANTILE_SIZE})",
    )
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    quantiles_df = aggregate_by(
        partial_df.filter("filled > 0"),
        keys,
        value_count="sum(filled)",
        found=f"kll_sketch_get_quantile_bigint(kll_merge_agg_bigint(sketch, {_QUANTILE_SIZE}), array({fractions}))",
    )
    explode_expr = f"explode(map_from_arrays(array({', '.join(map(str, percentiles))}), found)) AS (percentile, value)"
    return project(
        project(quantiles_df, "*", explode_expr),
        *keys,
        "percentile",
        "value_count",
        approx_value=from_cents("value"),
    )


def column_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each string column: exact non-null count, blank count and max length, plus approximate distinct count."""
    measures = {
        "filled": "count({0})",
        "blanks": "count_if(trim({0}) = '')",
        "longest": "max(length({0}))",
        "sketch": f"hll_sketch_agg(nvl2({{0}}, xxhash64({{0}}), NULL), {_REGISTER_BITS})",
    }
    partial_df = aggregate_per_column(_with_salt(df), columns, by=["lane"], **measures)
    zero_counts_df = aggregate_per_column(df.limit(0), columns, **measures)
    return aggregate_by(
        union_by_name([partial_df, zero_counts_df]),
        ["column_name"],
        non_null_count="sum(filled)",
        blank_count="sum(blanks)",
        max_length="max(longest)",
        approx_distinct="hll_sketch_estimate(hll_union_agg(sketch))",
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Return each column's values with a relative frequency of at least ``support``, and none below half of it.

    The sketch tracks enough counters to keep the frequency error below a quarter of ``support`` regardless
    of row order, so a threshold of three quarters of ``support`` separates the two groups.
    """
    top_k = int(2 / support) + 1
    num_counters = int(20 / support)
    sketch_template = f"approx_top_k_accumulate({{0}}, {num_counters})"
    partial_df = aggregate_per_column(
        _with_salt(df),
        columns,
        by=["lane"],
        lane_rows="count(*)",
        sketch=sketch_template,
    )
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k})"
    )
    merged_df = aggregate_by(
        partial_df, ["column_name"], all_rows="sum(lane_rows)", top=top_k_expr
    )
    candidates_df = project(
        merged_df, "column_name", "all_rows", "inline(top) AS (raw_value, approx_count)"
    )
    return candidates_df.filter(
        f"raw_value IS NOT NULL AND approx_count >= {0.75 * support}D * all_rows"
    ).drop("all_rows")
