"""Six-month revenue forecast per region: a trend-adjusted annual total, allocated to months by seasonal share.

The model uses a region's full history with exponentially decaying yearly weights, and treats months without
order lines as zero revenue. Data that precedes a gap of more than a year is excluded. Each region's seasonal
shares are averaged with the global shares to stabilise small regions. With less than a year of history, the
forecast falls back to the region's mean monthly revenue.
"""

from pyspark.sql import DataFrame

from tallyhouse.functions.exact import from_cents, sum_cents
from tallyhouse.operators.cleaning import filter_dated_lines
from tallyhouse.operators.frames import extend, project, aggregate_by
from tallyhouse.sources.scratch import materialize

HORIZON_MONTHS = 6
YEARLY_DECAY = 0.7
MAX_GAP_MONTHS = 12

# Monthly revenue is capped at this multiple of the region's median to limit the effect of one-off spikes.
OUTLIER_FACTOR = 4
_SERIES_PARTITION = "PARTITION BY region, kind"


def forecast_revenue(lines: DataFrame) -> DataFrame:
    """Return twelve rows per region: an out-of-sample 'backtest' of the last six months, and six 'future' months.

    ``baseline_revenue`` is a naive benchmark: the mean of the twelve months up to the forecast origin.
    """
    dated = extend(
        filter_dated_lines(lines, "region"),
        month="12 * year(order_date) + month(order_date) - 1",
    )
    monthly_sales = materialize(
        aggregate_by(dated, ["region", "month"], sales=sum_cents("sales_amount")),
        "months",
    )
    latest_month = aggregate_by(
        monthly_sales, latest="coalesce(max(month), 0)"
    ).first()["latest"]
    origins = f"stack(2, 'backtest', {latest_month - HORIZON_MONTHS}, 'future', {latest_month}) AS (kind, origin)"

    annual_forecast = "(last_year + yearly_growth)"
    regional_share = _seasonal_share("same_months", "all_months")
    all_regions_window = "OVER (PARTITION BY kind, ahead)"
    global_share = _seasonal_share(
        f"sum(same_months) {all_regions_window}",
        f"sum(all_months) {all_regions_window}",
    )
    forecast = f"if(span >= 12, {annual_forecast} * ({regional_share} + {global_share}) / 2, last_year / span)"
    return project(
        _build_forecast_inputs(project(monthly_sales, "*", origins)),
        "region",
        month_start="make_date((origin + ahead) DIV 12, (origin + ahead) % 12 + 1, 1)",
        kind="kind",
        actual_revenue=from_cents("if(kind = 'backtest', actual, NULL)"),
        forecast_revenue=f"greatest({forecast}, 0) / 100",
        baseline_revenue="baseline / 100",
    )


def _build_forecast_inputs(monthly_sales: DataFrame) -> DataFrame:
    """Aggregate the forecast inputs, in cents, for each region, origin and forecast step (``ahead``).

    ``span`` is the length of the region's history in months. ``same_months`` is the weighted revenue for the target
    calendar month, and ``all_months`` is the weighted revenue of the years containing those months.
    """
    with_age = extend(monthly_sales, age="origin - month")
    previous_age = f"coalesce(lag(if(age >= 0, age, NULL)) OVER ({_SERIES_PARTITION} ORDER BY age), age)"
    cutoff_age = (
        f"min(if(gap > {MAX_GAP_MONTHS}, age, NULL)) OVER ({_SERIES_PARTITION})"
    )
    flagged = extend(
        extend(with_age, gap=f"age - {previous_age} - 1"),
        is_stray=f"age >= {cutoff_age}",
    )
    outlier_cap = f"{OUTLIER_FACTOR} * median(if(age >= 0 AND sales > 0, sales, NULL)) OVER ({_SERIES_PARTITION})"
    history = extend(
        _fill_missing_months(flagged.filter("is_stray IS NOT TRUE")),
        usual=f"least(sales, {outlier_cap})",
    )

    # Years are counted back from the origin. A partial oldest year is padded with the months that follow it.
    year_total = f"sum(usual) OVER ({_SERIES_PARTITION}, floor(age / 12))"
    oldest_year_total = (
        f"sum(if(age >= greatest(span - 12, 0), usual, 0)) OVER ({_SERIES_PARTITION})"
    )
    weighted = extend(
        history,
        weight=f"if(age >= 0 AND span >= 12, pow({YEARLY_DECAY}, age DIV 12), 0)",
        year_total=f"if(age DIV 12 < span DIV 12, {year_total}, {oldest_year_total})",
        growth=f"usual - lead(usual, 12) OVER ({_SERIES_PARTITION} ORDER BY age)",
    )
    return aggregate_by(
        extend(weighted, ahead=f"explode(sequence(1, {HORIZON_MONTHS}))"),
        ["region", "kind", "origin", "span", "ahead"],
        actual="sum(if(age = -ahead, sales, 0))",
        baseline="sum(if(age BETWEEN 0 AND 11, sales, 0)) / 12",
        last_year="sum(if(age BETWEEN 0 AND 11, usual, 0))",
        yearly_growth="12 * coalesce(sum(weight * growth), 0) / greatest(sum(nvl2(growth, weight, 0)), 12)",
        all_months="sum(if((age + ahead) % 12 = 0, weight * year_total, 0))",
        same_months="sum(if((age + ahead) % 12 = 0, weight * usual, 0))",
    )


def _fill_missing_months(monthly_sales: DataFrame) -> DataFrame:
    """Return one row per ``age`` from the end of the horizon back to the series' first month, zero-filling gaps."""
    series = aggregate_by(
        monthly_sales,
        ["region", "kind", "origin"],
        span="greatest(max(age), 0) + 1",
        sold="map_from_entries(collect_list(struct(age, sales)))",
    )
    month_spine = extend(series, age=f"explode(sequence(-{HORIZON_MONTHS}, span - 1))")
    return project(month_spine, "* EXCEPT (sold)", sales="coalesce(sold[age], 0)")


def _seasonal_share(month_total: str, year_total: str) -> str:
    return f"if({year_total} > 0, least(greatest({month_total} / {year_total}, 0), 1), 1 / 12)"


def backtest_error(forecasts: DataFrame) -> DataFrame:
    """Return the backtest's actual revenue and the total absolute error of the forecast and the naive baseline."""
    return aggregate_by(
        forecasts.filter("kind = 'backtest'"),
        actual_revenue="sum(actual_revenue)",
        forecast_error="sum(abs(forecast_revenue - actual_revenue))",
        baseline_error="sum(abs(baseline_revenue - actual_revenue))",
    )
