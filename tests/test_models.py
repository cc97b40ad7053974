"""Tests for the ML models, using holdout sample data and synthetic data with known ground truth."""

import random
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import GeneralizedLinearRegression

from tallyhouse.jobs import scoring
from tallyhouse.models import churn, forecast, lifetime, recommendations, segments
from tallyhouse.plans import predictions
from tallyhouse.plans.definitions import load_sql_definitions
from tallyhouse.sources.landing import SUBSCRIBERS
from tallyhouse.sources.warehouse import Warehouse
from tests.awkward import make_edge_case_tables
from tests.support import (
    make_csv_text,
    write_landing_file,
    line,
    make_clean_lines_df,
    make_raw_df,
    run_sql,
    sample_data_dir,
    make_subscriber,
    make_clean_subscribers_df,
    values,
    write_data,
)


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_churn_model_outperforms_rule_based_score_on_holdout(spark, warehouse):
    scored_pdf = predictions.churn_model(
        spark, sample_data_dir("sf0.01"), warehouse.location
    ).toPandas()
    labelled_pdf = scored_pdf.dropna(subset="label")
    holdout_pdf = labelled_pdf[labelled_pdf.is_holdout]
    aucs = {
        name: area_under_roc(holdout_pdf[name], holdout_pdf.label)
        for name in ("churn_probability", "risk_score")
    }

    assert scored_pdf.churn_probability.between(0, 1).all()
    assert 0.15 <= len(holdout_pdf) / len(labelled_pdf) <= 0.25
    assert aucs["churn_probability"] > aucs["risk_score"]
    assert holdout_pdf.churn_probability.mean() == pytest.approx(
        holdout_pdf.label.mean(), abs=0.04
    )
    reported_aucs = values(
        warehouse.read("reports", "churn_model_quality"), "ranking", "area_under_roc"
    )
    assert dict(reported_aucs) == pytest.approx(aucs, abs=1e-3)


def make_voucher_churn_subscribers(count: int) -> list[dict]:
    rng = random.Random(11)
    rows = []
    for i in range(count):
        method = rng.choice(["Card", "Card", "it's a voucher"])
        churn_label = (
            "Yes" if rng.random() < (0.1 if method == "Card" else 0.6) else "No"
        )
        rows.append(
            make_subscriber(
                f"s{i}",
                paymentmethod=method,
                partner=rng.choice("YN"),
                churn=churn_label,
            )
        )
    return rows


def test_holdout_labels_do_not_leak_into_training(spark):
    rows = [
        *make_voucher_churn_subscribers(300),
        make_subscriber(
            "odd", paymentmethod=None, tenuremonths="9e18", churn="Pending"
        ),
    ]
    scored_df = churn.score_subscribers(make_clean_subscribers_df(spark, rows))
    holdout_ids = set(values(scored_df.where("is_holdout"), "customer_id"))
    relabelled_rows = [
        row | {"churn": "Yes"} if row["customerid"] in holdout_ids else row
        for row in rows
    ]
    rescored_df = churn.score_subscribers(
        make_clean_subscribers_df(spark, relabelled_rows)
    )
    before, after = (
        dict(values(df, "customer_id", "churn_probability"))
        for df in (scored_df, rescored_df)
    )
    assert after == pytest.approx(before, abs=1e-6)


def test_single_class_training_data_gives_constant_probability(spark):
    scored_df = churn.score_subscribers(
        make_clean_subscribers_df(spark, [make_subscriber(f"s{i}") for i in range(20)])
    )
    (probability,) = set(values(scored_df, "churn_probability"))
    assert 0 < probability < 0.1


@pytest.mark.parametrize("count", [3, 40])
def test_perfectly_separable_subscribers_get_finite_predictions(spark, count):
    rows = [
        make_subscriber(
            f"s{i}", monthlycharges=str(i**3), tenuremonths="0" if i < 2 else "30"
        )
        | {"churn": "Yes" if i < 2 else "No"}
        for i in range(count)
    ]
    subscribers_df = make_clean_subscribers_df(spark, rows)
    assert all(
        0 <= probability <= 1
        for probability in values(
            churn.score_subscribers(subscribers_df), "churn_probability"
        )
    )
    remaining_months = values(
        lifetime.predict_lifetime_value(subscribers_df), "expected_remaining_months"
    )
    assert all(0 <= months <= 60 for months in remaining_months)


def test_known_churn_driver_is_top_reason_code(spark):
    rows = make_voucher_churn_subscribers(1500)
    reasons_df = churn.reason_codes(make_clean_subscribers_df(spark, rows))
    high_impact_df = reasons_df.where("probability_increase > 0.1")
    active_voucher_ids = [
        row["customerid"]
        for row in rows
        if row["paymentmethod"] != "Card" and row["churn"] == "No"
    ]
    assert sorted(
        values(
            high_impact_df, "customer_id", "reason_rank", "attribute", "attribute_value"
        )
    ) == [
        (customer_id, 1, "payment_method", "it's a voucher")
        for customer_id in sorted(active_voucher_ids)
    ]
    assert set(values(reasons_df, "customer_id")) == {
        row["customerid"] for row in rows if row["churn"] == "No"
    }


def test_reason_codes_attribute_effects_to_correct_category(spark):
    def make_cohort(contract: str | None, count: int, churn_rate: float) -> list[dict]:
        labels = ["Yes" if i < churn_rate * count else "No" for i in range(count)]
        return [
            make_subscriber(f"{contract}-{i}", contract=contract, churn=label)
            for i, label in enumerate(labels)
        ]

    common_rows = make_cohort("Month-to-month", 1200, 0.5) + make_cohort(
        "Two year", 800, 0.05
    )
    variant_rows = (
        make_cohort("two year", 3, 0)
        + make_cohort("TWO YEAR\t", 3, 0)
        + make_cohort("MONTH-TO-MONTH", 3, 0)
    )
    rows = (
        common_rows
        + variant_rows
        + make_cohort(None, 4, 0)
        + make_cohort("Trial", 15, 0.9)
        + make_cohort("Weekly", 1, 0)
    )
    reasons_df = churn.reason_codes(make_clean_subscribers_df(spark, rows)).where(
        "attribute = 'contract_type'"
    )
    effects = dict(values(reasons_df, "attribute_value", "log_odds_increase"))
    assert effects.keys() == {"Month-to-month", "MONTH-TO-MONTH", "(Rare value)"}
    assert (
        effects["Month-to-month"]
        == effects["MONTH-TO-MONTH"]
        != effects["(Rare value)"]
    )


def test_saved_model_scores_each_new_file_once_and_matches_trained_model(
    spark, warehouse, tmp_path
):
    rows = make_voucher_churn_subscribers(300)
    scoring.store_churn_model(warehouse, make_raw_df(spark, "raw_subscribers", rows))
    expected = dict(
        values(
            churn.score_subscribers(make_clean_subscribers_df(spark, rows)),
            "customer_id",
            "churn_probability",
        )
    )

    unseen_row = make_subscriber(
        "unseen",
        paymentmethod="Barter",
        contract="",
        monthlycharges="n/a",
        churn="Maybe",
    )
    for name in ("monday.csv", "tuesday.csv", "tuesday.csv"):
        write_landing_file(
            tmp_path,
            "subscribers",
            name,
            make_csv_text(SUBSCRIBERS, *rows[:50], make_subscriber(" "), unseen_row),
        )
        scores_df = scoring.score_new_files(
            Warehouse(spark, warehouse.location), str(tmp_path)
        )

    assert Counter(values(scores_df, "file_name")) == {
        "monday.csv": 51,
        "tuesday.csv": 51,
    }
    for name, label, probability in values(
        scores_df, "customer_id", "label", "churn_probability"
    ):
        assert (
            (label is None and 0 < probability < 1)
            if name == "unseen"
            else probability == pytest.approx(expected[name])
        )
    assert values(warehouse.read("reports", "new_scores_quality"), "labelled_rows") == [
        50,
        50,
    ]


def test_predicted_lifetimes_match_known_hazard_rates(spark):
    rng = random.Random(2)
    hazards = {"Month-to-month": 0.05, "Two year": 0.01}
    rows = []
    for i in range(8000):
        contract, observed_months = rng.choice(list(hazards)), rng.randint(0, 90)
        tenure = next(
            (
                month
                for month in range(observed_months)
                if rng.random() < hazards[contract]
            ),
            observed_months,
        )
        churn_label = "Yes" if tenure < observed_months else "No"
        rows.append(
            make_subscriber(
                f"s{i}", contract=contract, tenuremonths=str(tenure), churn=churn_label
            )
        )
    rows.append(make_subscriber("odd", tenuremonths="-4", monthlycharges=None))
    predicted_pdf = (
        lifetime.predict_lifetime_value(make_clean_subscribers_df(spark, rows))
        .toPandas()
        .set_index("customer_id")
    )

    assert len(predicted_pdf) == sum(row["churn"] == "No" for row in rows)
    assert predicted_pdf.expected_future_revenue["odd"] is None
    for contract, group in predicted_pdf.drop("odd").groupby("contract_type"):
        expected_months = sum(
            (1 - hazards[contract]) ** month for month in range(1, 61)
        )
        assert group.expected_remaining_months.mean() == pytest.approx(
            expected_months, rel=0.08
        )
        assert float(group.expected_future_revenue.mean()) == pytest.approx(
            70 * expected_months, rel=0.08
        )


@pytest.fixture
def training_set(monkeypatch) -> dict:
    """Capture the row count, dense vector size, cache status and file sizes of the regression's training data."""
    stats = {}
    original_fit = GeneralizedLinearRegression.fit

    def spy_fit(estimator, train_df):
        paths = [Path(urlparse(uri).path) for uri in train_df.inputFiles()]
        row_count = train_df.count()
        stats.update(
            rows=row_count,
            dense_bytes=8 * row_count * len(train_df.first().features),
            is_cached=train_df.is_cached,
        )
        stats.update(files={path: path.stat().st_size for path in paths})
        return original_fit(estimator, train_df)

    monkeypatch.setattr(GeneralizedLinearRegression, "fit", spy_fit)
    return stats


def assert_compact_and_temporary(training_set: dict) -> None:
    assert not training_set["is_cached"]
    assert 0 < sum(training_set["files"].values()) < training_set["dense_bytes"] / 4
    assert not any(path.exists() for path in training_set["files"])


def make_long_tenure_subscribers(count: int) -> list[dict]:
    return [
        make_subscriber(
            f"s{i}",
            tenuremonths="50",
            paymentmethod=f"Bank {i % 10}",
            churn="No" if i % 3 else "Yes",
        )
        for i in range(count)
    ]


def test_lifetime_model_trains_on_every_reached_tenure_stage_from_compact_files(
    spark, training_set
):
    predicted_df = lifetime.predict_lifetime_value(
        make_clean_subscribers_df(spark, make_long_tenure_subscribers(3000))
    )
    assert (training_set["rows"], predicted_df.count()) == (6 * 3000, 2000)
    assert_compact_and_temporary(training_set)


def test_reason_code_model_trains_on_every_subscriber_from_compact_files(
    spark, training_set
):
    reasons_df = churn.reason_codes(
        make_clean_subscribers_df(spark, make_long_tenure_subscribers(3000))
    )
    assert (training_set["rows"], reasons_df.where("reason_rank = 1").count()) == (
        3000,
        2000,
    )
    assert_compact_and_temporary(training_set)


@pytest.mark.parametrize(
    ("query", "scored"),
    [
        (predictions.churn_reason_codes, 200),
        (predictions.predicted_lifetime_value, 200),
        (predictions.churn_model, 300),
        (predictions.subscriber_segments, 300),
    ],
)
def test_deduplication_scales_up_shuffle_partitions_for_large_input(
    spark, tmp_path, query, scored
):
    # Use long, random synthetic IDs so that a small number of rows takes up 20 MB.
    rng = random.Random(3)
    data_dir = tmp_path / "100% raw"
    rows = [
        row | {"customerid": rng.randbytes(33_000).hex()}
        for row in make_long_tenure_subscribers(300)
    ]
    data_dir.mkdir()
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)

    result_df = query(session, write_data(data_dir, {"raw_subscribers": rows}))
    assert len(result_df.inputFiles()) == 3
    assert values(result_df, "count(DISTINCT customer_id)") == [scored]
    assert (
        session.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        is None
    )


@pytest.mark.parametrize("kind", ["sample", "awkward"])
def test_segments_converge_with_lower_inertia_than_tenure_bands(spark, tmp_path, kind):
    data_dir = (
        sample_data_dir("sf0.01")
        if kind == "sample"
        else write_data(tmp_path, make_edge_case_tables())
    )
    segments_pdf = (
        predictions.subscriber_segments(spark, data_dir)
        .toPandas()
        .set_index("customer_id")
        .astype(float)
    )
    assert (
        segments_pdf.segment_id.isna()
        == segments_pdf.drop(columns="segment_id").isna().any(axis=1)
    ).all()
    features = segments_pdf.dropna().drop(columns="segment_id")
    segment_ids = segments_pdf.segment_id.dropna()
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(segment_ids).mean()

    def compute_inertia(labels):
        return (
            ((scaled_features - scaled_features.groupby(labels).transform("mean")) ** 2)
            .sum()
            .sum()
        )

    nearest_ids = 1 + (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2).argmin(axis=1)
    assert list(centroids.index) == [1, 2, 3, 4]
    assert centroids.monthly_charges.is_monotonic_increasing
    assert (nearest_ids == segment_ids).mean() >= 0.99
    assert compute_inertia(segment_ids) <= compute_inertia(
        np.digitize(features.tenure_months, [12.5, 24.5, 48.5])
    )


@pytest.mark.parametrize("distinct", [1, 3, 4, 6])
def test_segment_count_is_capped_by_distinct_points(spark, distinct):
    rows = [
        make_subscriber(f"s{i}", totalcharges=f"{i % distinct}.1") for i in range(30)
    ]
    segment_ids = set(
        values(
            segments.subscriber_segments(make_clean_subscribers_df(spark, rows)),
            "segment_id",
        )
    )
    assert segment_ids == set(range(1, min(distinct, 4) + 1))


def test_forecast_outperforms_flat_baseline(spark, warehouse):
    forecast_df = predictions.revenue_forecast(
        spark, sample_data_dir("sf0.1"), warehouse.location
    )
    assert set(Counter(values(forecast_df, "region", "kind")).values()) == {6}
    metrics = warehouse.read("reports", "revenue_forecast_error").first()
    assert metrics.forecast_error < 0.5 * metrics.baseline_error


def test_forecast_captures_seasonality_without_backtest_leakage(spark):
    months = [(year, month) for year in range(2020, 2024) for month in range(1, 13)]
    seasonal_rows = [
        line(order_date=f"{month}/1/{year}", sales=str(month)) for year, month in months
    ]
    outlier_rows = [
        line(order_date="1/1/1970", sales="9999"),
        line(order_date="12/5/2023", sales="988"),
    ]
    new_region_rows = [
        line(region="New", order_date="12/1/2023"),
        line(region="Refunds", order_date="3/1/2023", sales="-9"),
    ]
    forecast_pdf = (
        forecast.forecast_revenue(
            make_clean_lines_df(spark, seasonal_rows + outlier_rows + new_region_rows)
        )
        .toPandas()
        .sort_values("month_start")
    )
    backtest_pdf = forecast_pdf[
        (forecast_pdf.kind == "backtest") & (forecast_pdf.region == "North")
    ]

    assert len(forecast_pdf) == 36
    assert (forecast_pdf.forecast_revenue >= 0).all()
    assert [str(month) for month in forecast_pdf.month_start.unique()[[0, -1]]] == [
        "2023-07-01",
        "2024-06-01",
    ]
    assert list(backtest_pdf.actual_revenue) == [7, 8, 9, 10, 11, 1000]
    assert list(backtest_pdf.forecast_revenue) == pytest.approx([7, 8, 9, 10, 11, 12])
    assert (
        list(forecast_pdf[forecast_pdf.region == "New"].forecast_revenue)
        == [0] * 6 + [100] * 6
    )


def test_forecast_uses_earliest_valid_month_and_ignores_outlier_date(spark):
    def run_forecast(rows: list[dict]) -> list[float]:
        return values(
            forecast.forecast_revenue(make_clean_lines_df(spark, rows)).orderBy(
                "month_start"
            ),
            "forecast_revenue",
        )

    trend_rows = [
        line(order_date=f"{i % 12 + 1}/1/{2018 + i // 12}", sales=str(1000 + 10 * i))
        for i in range(2, 72)
    ]
    reference = run_forecast(trend_rows)
    assert reference == pytest.approx([1000 + 10 * i for i in range(66, 78)], rel=0.02)
    assert run_forecast([line(order_date="1/1/1970"), *trend_rows]) == pytest.approx(
        reference, rel=1e-12
    )
    assert all(
        abs(a - b) > 0.01
        for a, b in zip(
            run_forecast([trend_rows[0] | {"sales": "1"}, *trend_rows[1:]]), reference
        )
    )


def test_one_off_spike_is_not_treated_as_seasonality(spark):
    flat_rows = [
        line(order_date=f"{month}/1/{year}")
        for year in range(2020, 2024)
        for month in range(1, 13)
    ]
    lines_df = make_clean_lines_df(
        spark, [*flat_rows, line(order_date="3/3/2023", sales="1000000")]
    )
    assert max(values(forecast.forecast_revenue(lines_df), "forecast_revenue")) < 300


def test_recommendations_exclude_owned_products_and_outperform_popularity_baseline(
    spark, warehouse
):
    data_dir = sample_data_dir("sf0.01")
    valid_filter = "customer_id != '' AND product_name != '' AND order_date IS NOT NULL"
    sql = f"SELECT customer_id, product_key, order_year FROM ({load_sql_definitions()['revenue_rows']}) WHERE {valid_filter}"
    purchases = run_sql(sql, data_dir).to_pylist()
    holdout_year = max(row["order_year"] for row in purchases)
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    for row in purchases:
        (holdout_purchases if row["order_year"] == holdout_year else train_purchases)[
            row["customer_id"]
        ].add(row["product_key"])
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_offers = {
        customer_id: [product for product in popular_products if product not in owned][
            :3
        ]
        for customer_id, owned in train_purchases.items()
    }
    baseline_hits = sum(
        len(holdout_purchases[customer_id].intersection(offered))
        for customer_id, offered in baseline_offers.items()
    )

    offers = values(
        predictions.product_recommendations(spark, data_dir, warehouse.location)
    )
    assert sorted(row[:2] for row in offers) == sorted(
        (customer_id, rank + 1)
        for customer_id, owned in train_purchases.items()
        for rank in range(min(3, len(buyer_counts) - len(owned)))
    )
    for customer_id, _, product, bought_later in offers:
        assert product in buyer_counts.keys() - train_purchases[customer_id]
        assert bought_later == (product in holdout_purchases[customer_id])
    model_hits = sum(row[-1] for row in offers)
    assert model_hits > baseline_hits
    assert values(
        warehouse.read("reports", "recommendation_hits"), "model_hits", "baseline_hits"
    ) == [(model_hits, baseline_hits)]


def test_customer_without_peers_falls_back_to_popular_products(spark):
    purchases = {"a": "PQ", "b": "PQR", "c": "PQRS", "loner": "P"}
    rows = [
        line(
            customer_id=customer_id,
            product=product,
            industry=None if customer_id == "loner" else "Retail",
        )
        for customer_id, products in purchases.items()
        for product in products
    ]
    lines_df = make_clean_lines_df(
        spark, [*rows, line(customer_id="loner", product="r", order_date="1/1/2023")]
    )
    offers_df = recommendations.select_model_offers(
        recommendations.backtest_offers(lines_df)
    )
    assert sorted(values(offers_df.where("customer_id IN ('c', 'loner')"))) == [
        ("loner", 1, "PROD-Q", False),
        ("loner", 2, "PROD-R", True),
        ("loner", 3, "PROD-S", False),
    ]
