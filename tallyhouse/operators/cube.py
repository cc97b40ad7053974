"""Revenue cube over the dashboard's filter dimensions, with exact distinct counts.

A plain cube with two distinct counts expands every line 48 times. To avoid this, sums are rolled up from
the finest grain, and each id is pre-aggregated to one row per year, region and segment, with the few
product categories encoded as a bitmask. Ids with a single such row cannot be double-counted, so their
counts are additive; only the remaining ids are deduplicated at each grouping level.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import rules
from tallyhouse.functions.exact import as_report_decimal, ratio, total
from tallyhouse.functions.text import case_when, literal
from tallyhouse.operators.frames import extend, project, union_by_name, aggregate_by
from tallyhouse.operators.revenue import PROFIT, REVENUE

# Each dimension's bit in the ``rolled_up`` grouping id. Only the category has bounded cardinality.
_GROUPING_BITS = {"order_year": 8, "region": 4, "product_category": 2, "segment": 1}
_UNBOUNDED_DIMENSIONS = ("order_year", "region", "segment")
_CATEGORIES = dict.fromkeys([*rules.CATEGORY_KEYWORDS.values(), rules.OTHER_CATEGORY])
_CATEGORY_BITS = {
    category: 1 << position for position, category in enumerate(_CATEGORIES)
}


def revenue_cube(lines: DataFrame) -> DataFrame:
    """Aggregate revenue measures over all 16 grouping sets of year, region, category and segment.

    ``rolled_up`` is the grouping id: those dimensions contribute 8, 4, 2 and 1 respectively when rolled
    up, which distinguishes subtotals from null values; 15 is the grand total.
    """
    partial_aggregates = union_by_name([_sums(lines), _count_distinct_ids(lines)])
    keys = ["rolled_up", *_GROUPING_BITS]
    return aggregate_by(
        partial_aggregates,
        keys,
        line_count="max(line_count)",
        total_orders="coalesce(sum(ids) FILTER (WHERE is_order), 0)",
        unique_customers="coalesce(sum(ids) FILTER (WHERE NOT is_order), 0)",
        total_revenue=as_report_decimal("max(revenue)"),
        total_profit=as_report_decimal("max(profit)"),
        avg_margin_pct=ratio("max(margin)", "max(margins)"),
    )


def _sums(lines: DataFrame) -> DataFrame:
    measures = {
        "line_count": "count(*)",
        "revenue": REVENUE,
        "profit": PROFIT,
        "margin": total("profit_margin_pct"),
        "margins": "count(profit_margin_pct)",
    }
    sum_exprs = [F.expr(f"sum({name}) AS {name}") for name in measures]
    base_cells = aggregate_by(lines, list(_GROUPING_BITS), **measures)
    return base_cells.cube(*_GROUPING_BITS).agg(
        F.expr("CAST(grouping_id() AS INT) AS rolled_up"), *sum_exprs
    )


def _count_distinct_ids(lines: DataFrame) -> DataFrame:
    """Return partial order and customer counts that sum to each cube cell's distinct counts."""
    category_structs = ", ".join(
        f"({literal(name)}, {bit})" for name, bit in _CATEGORY_BITS.items()
    )
    any_category = f"(NULL, {sum(_CATEGORY_BITS.values())})"
    categories = (
        f"inline(array({category_structs}, {any_category})) AS (product_category, bit)"
    )
    return project(
        project(_roll_up(_preaggregate_ids(lines)), "*", categories).filter(
            "bought & bit != 0"
        ),
        *_GROUPING_BITS,
        "is_order",
        "ids",
        rolled_up=f"level + if(product_category IS NULL, {_GROUPING_BITS['product_category']}, 0)",
    )


def _preaggregate_ids(lines: DataFrame) -> DataFrame:
    """Count ids per year, region, segment and category bitmask (``bought``).

    Ids that span multiple years, regions or segments keep their own rows, keyed by ``spread_id``.
    """
    bit = case_when(
        [
            (f"product_category = {literal(name)}", bit)
            for name, bit in _CATEGORY_BITS.items()
        ],
        None,
    )
    bit = f"coalesce({bit}, raise_error(concat('Not a category of the current rules: ', product_category)))"
    unpivot_expr = "stack(2, true, order_id, false, customer_id) AS (is_order, id)"
    ids = project(
        extend(lines, bit=bit), *_UNBOUNDED_DIMENSIONS, "bit", unpivot_expr
    ).filter("id IS NOT NULL")
    id_masks = aggregate_by(
        ids, ["is_order", "id", *_UNBOUNDED_DIMENSIONS], bought="bit_or(bit)"
    )
    tagged_ids = extend(
        id_masks,
        spread_id="if(count(*) OVER (PARTITION BY id, is_order) > 1, id, NULL)",
    )
    return aggregate_by(
        tagged_ids,
        ["is_order", "spread_id", *_UNBOUNDED_DIMENSIONS, "bought"],
        ids="count(*)",
    )


def _roll_up(id_counts: DataFrame) -> DataFrame:
    """Roll id counts up to each grouping ``level`` of year, region and segment, counting each ``spread_id`` once."""
    levels = ", ".join(
        str(level)
        for level in range(16)
        if not level & _GROUPING_BITS["product_category"]
    )
    expanded = project(
        extend(id_counts, level=f"explode(array({levels}))"),
        f"* EXCEPT ({', '.join(_UNBOUNDED_DIMENSIONS)})",
        **{
            name: f"if(level & {_GROUPING_BITS[name]} = 0, {name}, NULL)"
            for name in _UNBOUNDED_DIMENSIONS
        },
        pool="if(spread_id IS NULL, bought, NULL)",
    )
    cell_keys = ["is_order", "level", *_UNBOUNDED_DIMENSIONS]
    deduplicated = aggregate_by(
        expanded,
        [*cell_keys, "spread_id", "pool"],
        bought="bit_or(bought)",
        ids="if(spread_id IS NULL, sum(ids), 1)",
    )
    return aggregate_by(deduplicated, [*cell_keys, "bought"], ids="sum(ids)")
