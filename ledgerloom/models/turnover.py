"""Estimate turnover from the balance sheet for the many filings that do not report it."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, lit, log, percentile_approx, when

from ledgerloom.models.features import clip, with_balance_sheet_features
from ledgerloom.models.holdout import Evaluated, data_role, filter_by_split
from ledgerloom.operators.filings import get_keyed_filings
from ledgerloom.schemas import AMOUNTS
from ledgerloom.storage.scratch import materialize

# Bound on log values, which keeps them finite and their exponentiated estimates finite and positive.
_MAX_LOG = 40.0


def estimate_turnover(filings_df: DataFrame, model_dir: str) -> Evaluated:
    """Fit and save a ridge regression of log turnover, and estimate turnover for all filings with current assets.

    The metric is mean absolute log error; the baseline always predicts the training median. If the
    training set is empty, no model is trained and the estimate falls back to current assets.
    """
    turnover = col("turnover_gross_operating_revenue")
    reported_turnover = when(turnover > 0, turnover)
    output_cols = ["filing_seq", "company_key", "data_role", "reported_turnover"]
    df = get_keyed_filings(filings_df).filter(col("current_assets") > 0)
    df = df.withColumns(
        {
            "data_role": data_role(reported_turnover),
            "reported_turnover": reported_turnover,
        }
    )
    df = materialize(
        df.select(*output_cols, *AMOUNTS).hint("rebalance"), "filing-amounts"
    )
    df = with_balance_sheet_features(df).withColumn(
        "label", clip(log("reported_turnover"), _MAX_LOG)
    )

    train_df = filter_by_split(df, "train")
    [median] = train_df.agg(percentile_approx("label", 0.5)).first()
    if median is None:
        scored_df = df.withColumn("prediction", log("current_assets"))
    else:
        # The normal equation solver needs only one pass over the data, regardless of its size.
        model = LinearRegression(regParam=0.01, solver="normal").fit(train_df)
        model.save(model_dir)
        scored_df = model.transform(df)
    scored_df = scored_df.withColumn("prediction", clip(col("prediction"), _MAX_LOG))

    def mean_abs_error(prediction):
        return avg(F.abs(prediction - col("label")))

    metrics = (
        filter_by_split(scored_df, "test")
        .agg(mean_abs_error(col("prediction")), mean_abs_error(lit(median)))
        .first()
    )
    predictions_df = scored_df.select(
        *output_cols, exp("prediction").alias("estimated_turnover")
    )
    return Evaluated("mean absolute log error", *metrics, predictions_df).logged()
