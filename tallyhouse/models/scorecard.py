"""Logistic regression scorecard that expresses log-odds as additive per-attribute contributions in plain SQL."""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, astuple, dataclass
from string import whitespace

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import literal
from tallyhouse.operators.frames import (
    prevent_filter_pushdown,
    extend,
    project,
    aggregate_by,
)
from tallyhouse.operators.profiling import distinct_values, aggregate_per_column
from tallyhouse.sources.scratch import materialized

# Minimum number of examples for a category to get its own coefficient.
MIN_EXAMPLES = 20
# The regression supports at most 4,096 features. Beyond this per-attribute cap, the least frequent values count as rare.
MAX_CATEGORIES = 200
# Buckets for missing and rare values. Capitalised so they cannot collide with real values, which are lowercased.
MISSING, RARE = "(Missing)", "(Rare value)"
_POOLED_CODES = {MISSING: -1, RARE: 0}


@dataclass(frozen=True)
class Term:
    """A model feature: a SQL expression deriving a non-null double from an attribute, and its typical value."""

    attribute: str
    sql: str
    typical: float


@dataclass(frozen=True)
class Labels:
    """Categorical encoder holding the value counts of each attribute. Ignores case and surrounding whitespace.

    Missing values get their own coefficient, and rare or unseen values share another. Both are relative to the
    typical row, so neither inherits the effect of another category.
    """

    examples: dict[str, dict[str, int]]

    @classmethod
    def of(cls, df: DataFrame, attributes: Sequence[str]) -> "Labels":
        def bucket_rare_values(counts: DataFrame, is_rare: str) -> DataFrame:
            value = f"if(raw_value != '{MISSING}' AND {is_rare}, '{RARE}', raw_value)"
            bucketed = project(counts, "column_name", "row_count", raw_value=value)
            return aggregate_by(
                bucketed, ["column_name", "raw_value"], row_count="sum(row_count)"
            )

        normalized = project(
            df,
            **{
                name: f"coalesce({_normalize_label(name)}, '{MISSING}')"
                for name in attributes
            },
        )
        frequent = bucket_rare_values(
            distinct_values(normalized, attributes), f"row_count < {MIN_EXAMPLES}"
        )
        rank = "row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, raw_value)"
        value_counts: dict[str, dict[str, int]] = {name: {} for name in attributes}
        for name, value, count in sorted(
            bucket_rare_values(frequent, f"{rank} > {MAX_CATEGORIES}").collect()
        ):
            value_counts[name][value] = count
        return cls(value_counts)

    def coded(self, df: DataFrame) -> DataFrame:
        """Add the ``<attribute>_code`` columns used by the terms. Known categories are indexed from 1."""
        codes = {}
        for name in self.examples:
            categories = f"array({', '.join(map(literal, self._known(name)))})"
            codes[f"{name}_code"] = (
                f"coalesce(array_position({categories}, {_normalize_label(name)}), {_POOLED_CODES[MISSING]})"
            )
        return prevent_filter_pushdown(extend(df, **codes), *codes)

    def terms(self) -> list[Term]:
        """Build a one-hot term for each non-constant category and bucket.

        For missing or rare values, each category's indicator is imputed with that category's relative frequency.
        """
        terms = []
        for name, value_counts in self.examples.items():
            known_counts = self._known(name)
            for code, count in enumerate(
                known_counts.values() if len(known_counts) > 1 else [], 1
            ):
                share = count / sum(known_counts.values())
                terms.append(
                    Term(
                        name,
                        f"if({name}_code > 0, double({name}_code = {code}), {literal(share)})",
                        share,
                    )
                )
            bucket_codes = [
                code
                for bucket, code in _POOLED_CODES.items()
                if bucket in value_counts and len(value_counts) > 1
            ]
            terms += [
                Term(name, f"double({name}_code = {code})", 0.0)
                for code in bucket_codes
            ]
        return terms

    def weighed_as(self, name: str) -> str:
        """Return SQL for an encoded attribute's display value: the original value, or its missing or rare bucket."""
        when_clauses = " ".join(
            f"WHEN {code} THEN {literal(bucket)}"
            for bucket, code in _POOLED_CODES.items()
        )
        return (
            f"CASE {name}_code {when_clauses} ELSE {name} END"
            if name in self.examples
            else f"string({name})"
        )

    def _known(self, name: str) -> dict[str, int]:
        return {
            value: count
            for value, count in self.examples[name].items()
            if value not in _POOLED_CODES
        }


@dataclass(frozen=True)
class Scorecard:
    """A fitted model: a typical row's log-odds and one coefficient per term. Scores rows encoded by ``labels``."""

    labels: Labels
    baseline: float
    weights: dict[Term, float]

    def to_json(self) -> str:
        weights = [(astuple(term), weight) for term, weight in self.weights.items()]
        return json.dumps(
            {
                "labels": asdict(self.labels),
                "baseline": self.baseline,
                "weights": weights,
            }
        )

    @classmethod
    def from_json(cls, text: str) -> "Scorecard":
        payload = json.loads(text)
        weights = {Term(*term): weight for term, weight in payload["weights"]}
        return cls(Labels(**payload["labels"]), payload["baseline"], weights)

    def contributions(self) -> dict[str, str]:
        """Return SQL for each attribute's contribution to the log-odds, relative to the baseline."""
        parts: dict[str, list[str]] = {}
        for term, weight in self.weights.items():
            parts.setdefault(term.attribute, []).append(
                f"{literal(weight)} * ({term.sql} - {literal(term.typical)})"
            )
        return {
            attribute: f"({' + '.join(terms)})" for attribute, terms in parts.items()
        }

    def log_odds(self, without: str | None = None) -> str:
        """Return SQL for a row's log-odds, optionally excluding the attribute named by ``without``."""
        parts = [
            sql
            for attribute, sql in self.contributions().items()
            if attribute != without
        ]
        return f"({' + '.join([literal(self.baseline), *parts])})"


def sigmoid(log_odds: str) -> str:
    """Return SQL that converts log-odds to a probability."""
    return f"(1 / (1 + exp(-({log_odds}))))"


def _normalize_label(column: str) -> str:
    return f"nullif(lower(btrim({column}, {literal(whitespace + chr(0xA0))})), '')"


def build_numeric_terms(df: DataFrame, attributes: Sequence[str]) -> list[Term]:
    """Build a linear and a log term per numeric attribute, clipping outliers and imputing nulls with the median."""
    percentiles = "percentile_approx(CAST({0} AS DOUBLE), array(0.01, 0.5, 0.99), 500)"
    non_constant = aggregate_per_column(df, attributes, spread=percentiles).filter(
        "spread[0] < spread[2]"
    )
    terms = []
    for name, (low, median, high) in non_constant.collect():
        value = f"least(greatest(coalesce(CAST({name} AS DOUBLE), {literal(median)}), {literal(low)}), {literal(high)})"
        terms += [
            Term(name, value, median),
            Term(name, f"log1p({value} - {literal(low)})", math.log1p(median - low)),
        ]
    return terms


def fit_scorecard(
    examples: DataFrame,
    encoder: Labels,
    extra_terms: Sequence[Term],
    penalty: float = 5.0,
) -> Scorecard:
    """Fit a binomial regression on ``examples``, where ``weight`` is the trial count and ``label`` the event rate.

    With few features, iteratively reweighted least squares (IRLS) converges in a few passes, whereas gradient
    methods need dozens. The ridge ``penalty`` is fixed relative to the summed loss, so its effect shrinks with
    more data. If there are no terms or either class is absent, the model predicts the smoothed base rate.
    """
    examples = encoder.coded(examples)
    terms = [*encoder.terms(), *extra_terms]
    feature_array = (
        f"CAST(array({', '.join(term.sql for term in terms)}) AS ARRAY<DOUBLE>)"
    )
    features = array_to_vector(F.expr(feature_array)).alias("features")
    with materialized(
        examples.select("label", "weight", features), "vectors"
    ) as vectors:
        totals = aggregate_by(
            vectors,
            seen="coalesce(sum(weight), 0D)",
            events="coalesce(sum(weight * label), 0D)",
        )
        trials, events = totals.first()
        if not terms or not 0 < events < trials:
            return Scorecard(
                encoder, math.log((events + 0.5) / (trials - events + 0.5)), {}
            )
        reg_param = penalty / (events * (1 - events / trials))
        regression = GeneralizedLinearRegression(
            family="binomial", weightCol="weight", regParam=reg_param, tol=0.01
        )
        model = regression.fit(vectors)
    weights = dict(zip(terms, model.coefficients.toArray().tolist()))
    baseline = model.intercept + sum(
        weight * term.typical for term, weight in weights.items()
    )
    return Scorecard(encoder, baseline, weights)
