"""Train and store the churn model once, then score subscriber files incrementally as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.functions import rules
from tallyhouse.functions.text import literal
from tallyhouse.models import churn
from tallyhouse.models.scorecard import Scorecard, sigmoid
from tallyhouse.operators.cleaning import clean_subscribers
from tallyhouse.operators.dedup import deduplicate_subscribers
from tallyhouse.operators.frames import extend
from tallyhouse.sources.landing import SUBSCRIBERS, IngestionTable
from tallyhouse.sources.warehouse import Warehouse

_SCORES_SCHEMA = "file_name string, customer_id string, label int, risk_score int, churn_probability double"


def store_churn_model(warehouse: Warehouse, raw_subscribers: DataFrame) -> DataFrame:
    """Train on each subscriber's latest record, overwrite the stored model, and report its holdout AUC."""
    model, scored = churn.train_and_score(
        clean_subscribers(deduplicate_subscribers(raw_subscribers))
    )
    warehouse.replace(
        "models",
        "churn",
        warehouse.spark.sql(f"SELECT {literal(model.to_json())} AS model"),
    )
    return warehouse.report(
        "churn_model_quality", churn.evaluate_auc(scored.filter("is_holdout"))
    )


def score_new_files(warehouse: Warehouse, landing_dir: str) -> DataFrame:
    """Score unprocessed subscriber files, append the results, and return all stored scores.

    Requires only the stored model. Also reports the AUC of the model and the rule-based score on the new records.
    """
    model = Scorecard.from_json(warehouse.read("models", "churn").first().model)

    def score_records(df: DataFrame) -> DataFrame:
        return extend(
            model.labels.coded(clean_subscribers(df, keep=["file_name"])),
            label=churn.CHURN_LABEL,
            risk_score=rules.risk_score(),
            churn_probability=sigmoid(model.log_odds()),
        )

    scores_table = IngestionTable(
        warehouse.spark,
        warehouse.path("live", "churn_scores"),
        StructType.fromDDL(_SCORES_SCHEMA),
    )
    new_scores = scores_table.load_new_files(landing_dir, SUBSCRIBERS, score_records)
    if new_scores.inputFiles():
        warehouse.report("new_scores_quality", churn.evaluate_auc(new_scores))
    return scores_table.read()
