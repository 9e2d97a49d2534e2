"""Predict a company's SIC section using naive Bayes on the words in its name.

The model is a table with one row per word and names are scored with a join, so the vocabulary is never truncated.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    avg,
    bround,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    get,
    lit,
    log,
    split,
    transform,
)

from ledgerloom.functions.sic import main_section
from ledgerloom.functions.text import is_blank, plain_name
from ledgerloom.models.holdout import Evaluated, data_role, filter_by_split
from ledgerloom.operators.frames import create_local_df
from ledgerloom.operators.register import get_current_entries
from ledgerloom.operators.skew import skew_join
from ledgerloom.schemas import DOUBLE, INT, TEXT, struct_of
from ledgerloom.storage.scratch import materialize

# Smoothing pseudo-count per word, distributed by the class priors, so that rare words have little influence.
_PRIOR_STRENGTH = 20.0
_SECTIONS_SCHEMA = struct_of(place=INT, section=TEXT, log_share=DOUBLE)


def predict_sections(register_df: DataFrame, model_dir: str) -> Evaluated:
    """Fit and save the model, and predict a section for every named company.

    The metric is accuracy; the baseline always predicts the most frequent training section. If the
    training set is empty, no model is trained and the predictions are null.
    """
    named_df = get_current_entries(register_df).filter(
        ~is_blank(col("entity_current_legal_name"))
    )
    named_df = named_df.withColumn("actual_section", main_section(col("sic_codes")))
    output_cols = ["company_key", "data_role", "actual_section"]
    companies_df = named_df.withColumn("data_role", data_role(col("actual_section")))
    companies_df = materialize(
        companies_df.select(*output_cols, "entity_current_legal_name"), "company-names"
    )

    train_df = filter_by_split(companies_df, "train")
    class_counts = dict(train_df.groupBy("actual_section").count().collect())
    if not class_counts:
        null_prediction = lit(None).cast("string").alias("predicted_section")
        return Evaluated(
            "accuracy", None, None, companies_df.select(*output_cols, null_prediction)
        ).logged()
    sections = sorted(
        class_counts, key=lambda section: (-class_counts[section], section)
    )
    _save_model(
        train_df,
        {
            section: class_counts[section] / sum(class_counts.values())
            for section in sections
        },
        model_dir,
    )
    predictions_df = materialize(
        with_predicted_section(companies_df, model_dir), "predicted-sections"
    )

    def accuracy(prediction):
        return avg((col("actual_section") == prediction).cast("double"))

    metrics_df = filter_by_split(predictions_df, "test").agg(
        accuracy(col("predicted_section")), accuracy(sections[0])
    )
    return Evaluated(
        "accuracy",
        *metrics_df.first(),
        predictions_df.select(*output_cols, "predicted_section"),
    ).logged()


def with_predicted_section(companies_df: DataFrame, model_dir: str) -> DataFrame:
    """Deduplicate `companies_df` and add `predicted_section` from a saved model, breaking ties by highest prior."""
    spark = companies_df.sparkSession
    sections = sorted(
        spark.read.schema(_SECTIONS_SCHEMA).parquet(f"{model_dir}/sections").collect()
    )
    words_df = skew_join(
        _words(companies_df), spark.read.parquet(f"{model_dir}/words"), ["word"], "left"
    )
    scores = array(
        *(
            F.sum(coalesce(col("lifts")[row.place], lit(0.0))) + row.log_share
            for row in sections
        )
    )
    rounded_scores = transform(scores, lambda score: bround(score, 9))
    scored_df = words_df.groupBy(*companies_df.columns).agg(
        rounded_scores.alias("scores")
    )
    best_index = array_position("scores", array_max("scores")).cast("int") - 1
    return scored_df.withColumn(
        "predicted_section", get(lit([row.section for row in sections]), best_index)
    ).drop("scores")


def _words(companies_df: DataFrame) -> DataFrame:
    words = array_distinct(split(plain_name(col("entity_current_legal_name")), " "))
    return companies_df.withColumn("word", explode_outer(words))


def _save_model(train_df: DataFrame, priors: dict[str, float], folder: str) -> None:
    """Write the section log priors and each word's `lifts`, the smoothed log of P(section | word) / P(section)."""

    def log_lift(section, prior):
        company_count = count_if(col("actual_section") == section)
        return log(
            (company_count / prior + _PRIOR_STRENGTH) / (count("*") + _PRIOR_STRENGTH)
        )

    log_lifts = array(*(log_lift(section, prior) for section, prior in priors.items()))
    _words(train_df).groupBy("word").agg(log_lifts.alias("lifts")).write.parquet(
        f"{folder}/words"
    )
    sections = [
        (index, section, math.log(prior))
        for index, (section, prior) in enumerate(priors.items())
    ]
    create_local_df(train_df.sparkSession, sections, _SECTIONS_SCHEMA).coalesce(
        1
    ).write.parquet(f"{folder}/sections")
