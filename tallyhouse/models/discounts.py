"""Per-product least-squares regression of margin on discount rate, computed in a single aggregation."""

from pyspark.sql import DataFrame

from tallyhouse.operators.frames import prevent_filter_pushdown, extend, aggregate_by
from tallyhouse.operators.products import filter_valid_margin_lines

_EPSILON = 1e-9


def discount_margin_fit(lines: DataFrame) -> DataFrame:
    """Regress margin on discount rate per product, and add the break-even discount where the slope is negative.

    The fit is null for a product sold at a single rate, and ``r_squared`` is null when the margin is constant.
    """
    points = extend(
        filter_valid_margin_lines(lines),
        rate="double(discount_rate)",
        margin="double(profit_margin_pct)",
    )

    def build_regression_expr(agg_func: str, condition: str = "true") -> str:
        value = f"{agg_func}(margin, rate)"
        return f"if(min(rate) < max(rate) AND {condition}, if(abs({value}) <= {_EPSILON}, 0D, {value}), NULL)"

    fits = aggregate_by(
        prevent_filter_pushdown(points, "rate", "margin").filter("rate IS NOT NULL"),
        ["product_name"],
        line_count="count(*)",
        slope=build_regression_expr("regr_slope"),
        intercept=build_regression_expr("regr_intercept"),
        r_squared=build_regression_expr(
            "regr_r2", condition="min(margin) < max(margin)"
        ),
    )
    return extend(fits, break_even_discount="if(slope < 0, -intercept / slope, NULL)")
