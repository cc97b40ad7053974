"""Business rules for segments, product labels, quality flags, lifetime value and churn risk.

Each rule uses the first matching condition, and nulls fall through to the default label.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from tallyhouse.functions.exact import to_cents, as_report_decimal
from tallyhouse.functions.text import Label, case_when, literal, slugify


@dataclass(frozen=True)
class Bands:
    """Bucketing rule that maps ordered conditions on a value, such as ``"<= 12"``, to labels."""

    tests: Mapping[str, Label]
    otherwise: Label

    def of(self, value: str, null_label: Label = None) -> str:
        """Build a CASE expression that labels the value. If set, ``null_label`` is used for nulls."""
        cases = [
            (f"{value} {condition}", label) for condition, label in self.tests.items()
        ]
        if null_label is not None:
            cases.append((f"{value} IS NULL", null_label))
        return case_when(cases, self.otherwise)


# Labels and thresholds used in business reporting.
MONTH_TO_MONTH = "Month-to-month"
TWO_YEAR = "Two year"
FIBER = "Fiber optic"
HIGH_RISK = "High Risk"
GOLD_SUFFIX = " - GOLD"
HIGH_LOSS_BELOW = -1000
SENIOR_CITIZEN = Bands({"= '1'": "Yes", "= '0'": "No"}, "Unknown")
TENURE_SEGMENTS = Bands(
    {"<= 12": "0-12 Months", "<= 24": "13-24 Months", "<= 48": "25-48 Months"},
    "48+ Months",
)
VALUE_SEGMENTS = Bands({"< 35": "Low Value", "< 65": "Mid Value"}, "High Value")
REVENUE_TIERS = Bands({"= 0": "Free/Zero", "< 100": "Low", "< 1000": "Medium"}, "High")
PROFITABILITY = Bands(
    {"< 0": "Unprofitable", "< 10": "Low Margin", "< 25": "Healthy"}, "High Margin"
)
CATEGORY_KEYWORDS = {
    "MARKETING": "Marketing",
    "STORAGE": "Infrastructure",
    "DATABASE": "Infrastructure",
    "ANALYTICS": "Analytics",
    "FINANCE": "Finance",
    "SUPPORT": "Support",
    "CONNECTOR": "Integration",
}
OTHER_CATEGORY = "Other"

# Churn risk score components, each with its input column and point bands.
RISK_POINTS = {
    "contract_points": ("contract_type", Bands({f"= '{MONTH_TO_MONTH}'": 40}, 0)),
    "tenure_points": ("tenure_months", Bands({"<= 12": 30, "<= 24": 15}, 0)),
    "charge_points": ("monthly_charges", Bands({"> 65": 20, "> 35": 10}, 0)),
    "internet_points": ("internet_service", Bands({f"= '{FIBER}'": 10}, 0)),
}


def product_tier(name: str) -> str:
    """Return 'Gold' for the gold edition of a product, otherwise 'Standard'."""
    return case_when(
        [(f"endswith(upper({name}), {literal(GOLD_SUFFIX)})", "Gold")], "Standard"
    )


def product_category(name: str, keywords: Mapping[str, str] = CATEGORY_KEYWORDS) -> str:
    """Return the category of the first keyword that matches the name as a case-insensitive substring."""
    cases = [
        (f"contains(upper({name}), {literal(keyword.upper())})", label)
        for keyword, label in keywords.items()
    ]
    return case_when(cases, OTHER_CATEGORY)


def profit_margin(profit: str, sales: str) -> str:
    """Return profit as a percentage of sales, or 0 when sales are zero, negative or null."""
    scaled_margin = (
        f"if({sales} > 0, {to_cents(profit)} * 100000 DIV {to_cents(sales)}, 0)"
    )
    return as_report_decimal(f"{scaled_margin} * 0.001")


def record_flag(sales: str, profit: str, high_loss_below: int = HIGH_LOSS_BELOW) -> str:
    """Flag zero-sales and high-loss order lines for review. Flagged lines remain in all tables and reports."""
    return case_when(
        [
            (f"{sales} = 0", "ZERO_SALES"),
            (f"{profit} < {high_loss_below}", "HIGH_LOSS"),
        ],
        "NORMAL",
    )


def is_churned(churn_flag: str) -> str:
    """Return 1 if the cleaned churn flag is YES, otherwise 0."""
    return case_when([(f"{churn_flag} = 'YES'", 1)], 0)


def annual_revenue(monthly_charges: str) -> str:
    """Annualize the current monthly charges."""
    return as_report_decimal(f"{monthly_charges} * 12")


def lost_annual_revenue(monthly_charges: str, churned: str) -> str:
    """Return the annual revenue lost to churn, or 0 for an active subscriber."""
    return f"if({churned} = 1, {annual_revenue(monthly_charges)}, {as_report_decimal('0')})"


def customer_ltv(
    monthly_charges: str, tenure: str, total_charges: str, churned: str
) -> str:
    """Return lifetime value to date: total charges if churned, otherwise current monthly charges times tenure."""
    return as_report_decimal(
        f"if({churned} = 1, {total_charges}, {monthly_charges} * {tenure})"
    )


def churn_risk_segment(
    contract: str,
    tenure: str,
    charges: str,
    high_tenure: int = 12,
    high_charge: int = 65,
    medium_tenure: int = 24,
) -> str:
    """Classify churn risk. New month-to-month subscribers are at risk, especially with high monthly charges."""
    is_month_to_month = f"{contract} = {literal(MONTH_TO_MONTH)}"
    cases = [
        (
            f"{is_month_to_month} AND {tenure} <= {high_tenure} AND {charges} > {high_charge}",
            HIGH_RISK,
        ),
        (f"{is_month_to_month} AND {tenure} <= {medium_tenure}", "Medium Risk"),
    ]
    return case_when(cases, "Low Risk")


def risk_points(
    components: Mapping[str, tuple[str, Bands]] = RISK_POINTS,
) -> dict[str, str]:
    """Return each risk score component by name, as an expression over clean subscriber columns."""
    return {name: bands.of(column) for name, (column, bands) in components.items()}


def risk_score(components: Mapping[str, tuple[str, Bands]] = RISK_POINTS) -> str:
    """Compute the churn risk score (0 to 100) from clean subscriber columns."""
    return "(" + " + ".join(risk_points(components).values()) + ")"


def customer_key(customer_id: str) -> str:
    """Build the customer dimension key."""
    return f"concat('CUST-', {customer_id})"


def product_key(name: str) -> str:
    """Build the product dimension key. Names that differ only in case share a key."""
    return f"concat('PROD-', {slugify(name)})"


def geography_key(country: str, city: str) -> str:
    """Build the geography dimension key."""
    return f"concat('GEO-', {slugify(country)}, '-', {slugify(city)})"
