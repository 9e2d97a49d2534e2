"""Shared utilities for supervised models: the train/test split by company and holdout evaluation results."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, right, when

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluated:
    """A model's predictions, with its test set `score` and the score of a naive `baseline`.

    Both scores are None when there is no test data.
    """

    measure: str
    score: float | None
    baseline: float | None
    predictions: DataFrame = field(repr=False)

    def logged(self) -> "Evaluated":
        """Log the model and baseline scores and return self."""
        log.info(
            "%s on the test rows: %s (baseline %s)",
            self.measure,
            self.score,
            self.baseline,
        )
        return self


def data_role(label: Column) -> Column:
    """Return `unlabelled` for a null label, otherwise `test` for a fifth of companies and `train` for the rest.

    The split uses the last digit of the company key, so it is deterministic and no company is in both sets.
    """
    is_test = right("company_key", lit(1)).isin("0", "5")
    return when(label.isNull(), "unlabelled").when(is_test, "test").otherwise("train")


def filter_by_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows whose `data_role` equals `split`."""
    return df.filter(col("data_role") == split)
