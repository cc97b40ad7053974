"""Data quality checks for order lines and star schemas. Checks report issues without failing the pipeline."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyhouse.functions.exact import from_cents, percent, sum_cents
from tallyhouse.functions.periods import month_start
from tallyhouse.functions.text import is_blank
from tallyhouse.operators.cleaning import clean_sales
from tallyhouse.operators.dedup import deduplicate_sales
from tallyhouse.operators.frames import (
    prevent_filter_pushdown,
    extend,
    project,
    union_by_name,
    aggregate_by,
)
from tallyhouse.operators.star import HAS_GEOGRAPHY

# Conditions under which a report would drop or miscount a cleaned line. Zeros, refunds and duplicates are not failures.
LINE_CHECKS = {
    "missing_order": is_blank("order_id"),
    "missing_customer": is_blank("customer_id"),
    "missing_product": is_blank("product_name"),
    "missing_place": " OR ".join(map(is_blank, ["country", "city", "region"])),
    "bad_date": "order_date IS NULL",
    "bad_sales": "sales_amount IS NULL",
    "bad_quantity": "quantity IS NULL",
    "bad_discount": "discount_rate IS NULL",
    "bad_profit": "profit_amount IS NULL",
}


def record_flag_counts(lines: DataFrame) -> DataFrame:
    """Count cleaned order lines per quality flag."""
    return aggregate_by(lines, ["record_flag"], row_count="count(*)")


def split_by_quality(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw order lines into valid rows (cleaned) and rejected rows (raw, with their failure ``reasons``)."""
    lines = clean_sales(
        extend(raw_df, as_loaded="struct(*)"), keep=["loaded_at", "as_loaded"]
    )
    reason_exprs = ", ".join(
        f"if({condition}, '{reason}', NULL)"
        for reason, condition in LINE_CHECKS.items()
    )
    checked_df = prevent_filter_pushdown(
        extend(lines, reasons=f"concat_ws(',', {reason_exprs})"), "reasons"
    )
    valid_df = checked_df.filter("reasons = ''").drop("as_loaded", "reasons")
    return valid_df, project(
        checked_df.filter("reasons != ''"), "as_loaded.*", "reasons"
    )


def reconcile_kpi_revenue(lines: DataFrame) -> DataFrame:
    """Report line counts and revenue with and without each dimension key, and for all three keys combined."""
    coverage_df = aggregate_by(
        extend(
            lines,
            dated="order_date IS NOT NULL",
            named="product_name IS NOT NULL",
            placed=HAS_GEOGRAPHY,
        ),
        ["dated", "named", "placed"],
        lines="count(*)",
        sales=sum_cents("sales_amount"),
    )
    requirements = {
        "date": "dated",
        "product": "named",
        "geography": "placed",
        "all": "(dated AND named AND placed)",
    }

    def build_totals_sql(prefix: str, condition: str) -> str:
        count_expr, sales_expr = (
            f"coalesce(sum({name}) FILTER (WHERE {condition}), 0)"
            for name in ("lines", "sales")
        )
        return f"{count_expr} AS {prefix}_lines, {from_cents(sales_expr)} AS {prefix}_revenue"

    struct_exprs = ", ".join(
        f"struct('{name}' AS requirement, {build_totals_sql('covered', condition)}, {build_totals_sql('dropped', f'NOT {condition}')})"
        for name, condition in requirements.items()
    )
    return project(
        aggregate_by(coverage_df, requirements=f"array({struct_exprs})"),
        "inline(requirements)",
    )


def repeated_line_impact(raw_df: DataFrame) -> DataFrame:
    """Measure how much duplicate and corrected raw lines overstate KPI revenue in each order month.

    ``reported`` counts every row, as the KPIs do, while ``current`` counts only the latest version of each line.
    A date correction moves the line to the new month; lines without a date are grouped under a null month.
    """

    def aggregate_monthly(lines: DataFrame, label: str) -> DataFrame:
        cleaned_df = extend(clean_sales(lines), month_start=month_start("order_date"))
        return aggregate_by(
            cleaned_df,
            ["month_start"],
            **{f"{label}_lines": "count(*)", label: sum_cents("sales_amount")},
        )

    monthly_df = union_by_name(
        [
            aggregate_monthly(raw_df, "reported"),
            aggregate_monthly(deduplicate_sales(raw_df), "current"),
        ]
    )
    sum_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("reported_lines", "current_lines", "reported", "current")
    }
    return project(
        aggregate_by(monthly_df, ["month_start"], **sum_exprs),
        "* EXCEPT (reported, current)",
        reported_revenue=from_cents("reported"),
        current_revenue=from_cents("current"),
        overstated_revenue=from_cents("reported - current"),
        overstated_pct=percent("reported - current", "current"),
    )


def check_foreign_keys(
    fact_df: DataFrame, dimensions: Mapping[str, tuple[DataFrame, str]]
) -> DataFrame:
    """Count null foreign keys, orphaned fact rows and duplicate dimension keys, with one row per ``dimension``.

    The fact table is scanned once, and fact and dimension rows are counted per key in a single aggregation.
    Avoiding a join prevents skew from hot keys and fan-out from duplicate keys.
    """
    foreign_key_exprs = ", ".join(
        f"('{name}' AS dimension, string({key}) AS key)"
        for name, (_, key) in dimensions.items()
    )
    key_dfs = [project(fact_df, f"inline(array({foreign_key_exprs}))", is_fact="true")]
    for name, (dimension_df, key) in dimensions.items():
        key_dfs.append(
            project(
                dimension_df,
                dimension=f"'{name}'",
                key=f"string({key})",
                is_fact="false",
            )
        )
        key_dfs.append(
            fact_df.sparkSession.sql(f"VALUES ('{name}') AS even_if_empty(dimension)")
        )
    key_counts_df = aggregate_by(
        union_by_name(key_dfs),
        ["dimension", "key"],
        uses="count_if(is_fact)",
        definitions="count_if(NOT is_fact)",
    )
    is_duplicate_key = "key IS NOT NULL AND definitions > 1"

    def count_fact_rows(condition: str) -> str:
        return f"coalesce(sum(uses) FILTER (WHERE {condition}), 0)"

    report_df = aggregate_by(
        key_counts_df,
        ["dimension"],
        fact_rows=count_fact_rows("true"),
        null_key_rows=count_fact_rows("key IS NULL"),
        orphan_rows=count_fact_rows("key IS NOT NULL AND definitions = 0"),
        duplicated_keys=f"count_if({is_duplicate_key})",
        ambiguous_rows=count_fact_rows(is_duplicate_key),
    )
    return extend(report_df, passed="orphan_rows = 0 AND duplicated_keys = 0")
