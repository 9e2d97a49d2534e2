"""Estimate the probability that a company has failed, based on its latest accounts."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from ledgerloom.models.features import with_balance_sheet_features
from ledgerloom.models.holdout import Evaluated, data_role, filter_by_split
from ledgerloom.operators.filings import get_latest_filings
from ledgerloom.operators.register import get_current_entries, has_status
from ledgerloom.schemas import AMOUNTS
from ledgerloom.storage.scratch import materialize

FAILED_STATUSES = ("dissolved", "liquidation", "administration")

_METRIC_NAME = "share of failed-active pairs in the right order"
_BASELINE_AUC = 0.5


def predict_failure(
    filings_df: DataFrame, register_df: DataFrame, model_dir: str
) -> Evaluated:
    """Fit and save a logistic regression on the latest amounts, and predict a `failure_score` for every filer.

    The register is used only for labels. If the training set does not contain both classes, no model
    is trained and every score is 0.5.
    """
    label = when(has_status(*FAILED_STATUSES), True).when(has_status("active"), False)
    labels_df = get_current_entries(register_df).select(
        "company_key", label.alias("failed")
    )
    companies_df = (
        get_latest_filings(filings_df)
        .select("company_key", *AMOUNTS)
        .join(labels_df, "company_key", "left")
    )
    output_cols = ["company_key", "data_role", "failed"]
    companies_df = with_balance_sheet_features(
        companies_df.withColumn("data_role", data_role(col("failed")))
    )
    companies_df = materialize(
        companies_df.select(*output_cols, "features"), "company-features"
    )

    train_df = filter_by_split(companies_df, "train").withColumn(
        "label", col("failed").cast("double")
    )
    if train_df.select("failed").distinct().count() < 2:
        predictions_df = companies_df.select(
            *output_cols, lit(_BASELINE_AUC).alias("failure_score")
        )
    else:
        LogisticRegression(regParam=0.01, maxIter=15).fit(train_df).save(model_dir)
        # Reload the model: a newly fitted one references the session via its summary, which can break task serialization.
        model = LogisticRegressionModel.load(model_dir)
        score = vector_to_array(col("probability"))[1]
        predictions_df = model.transform(companies_df).select(
            *output_cols, score.alias("failure_score")
        )
    return Evaluated(
        _METRIC_NAME,
        _compute_roc_auc(filter_by_split(predictions_df, "test")),
        _BASELINE_AUC,
        predictions_df,
    ).logged()


def _compute_roc_auc(scored_df: DataFrame) -> float | None:
    """Return the exact area under the ROC curve, or None if either class is missing."""
    if scored_df.select("failed").distinct().count() < 2:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="failure_score", numBins=0
    )
    return evaluator.evaluate(
        scored_df.withColumn("label", col("failed").cast("double"))
    )
