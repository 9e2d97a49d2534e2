"""Model features derived from a filing's ten amounts. Features are never null or infinite."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    exp,
    get,
    greatest,
    lit,
    log1p,
    size,
    sort_array,
    transform,
    when,
)

from ledgerloom.schemas import AMOUNTS

# Amounts and ratios beyond these bounds are data entry errors and would distort a model.
_MAX_AMOUNT = 1e13
_MAX_RATIO = 3.0


def clip(value: Column, bound: float) -> Column:
    """Clip `value` to `[-bound, bound]`, preserving nulls."""
    return when(value > bound, bound).when(value < -bound, -bound).otherwise(value)


def with_balance_sheet_features(filings_df: DataFrame) -> DataFrame:
    """Add a `features` vector with each amount's log magnitude, sign, ratio to assets and missing-value indicator.

    Missing magnitudes are imputed with the filing's median, so that they do not make a company look small.
    """
    amounts = transform(array(*AMOUNTS), lambda amount: clip(amount, _MAX_AMOUNT))
    magnitudes = transform("_amounts", lambda amount: log1p(F.abs(amount)))
    sorted_magnitudes = sort_array(array_compact("_sizes"))
    median_magnitude = coalesce(
        get(sorted_magnitudes, (size(sorted_magnitudes) / 2).cast("int")), lit(0.0)
    )

    def get_abs_amount(name):
        return F.abs(col("_amounts")[AMOUNTS.index(name)])

    assets = get_abs_amount("current_assets") + coalesce(
        get_abs_amount("tangible_fixed_assets"), lit(0.0)
    )
    scale = greatest(coalesce(assets, exp("_typical_size")), lit(1.0))
    zero = lit(0.0)
    features = concat(
        array("_typical_size"),
        transform("_sizes", lambda magnitude: coalesce(magnitude, "_typical_size")),
        transform(
            "_amounts",
            lambda amount: coalesce(clip(amount / col("_scale"), _MAX_RATIO), zero),
        ),
        transform(
            "_amounts", lambda amount: coalesce((amount < 0).cast("double"), zero)
        ),
        transform("_amounts", lambda amount: amount.isNull().cast("double")),
    )
    return (
        filings_df.withColumn("_amounts", amounts)
        .withColumn("_sizes", magnitudes)
        .withColumn("_typical_size", median_magnitude)
        .withColumn("_scale", scale)
        .select(*filings_df.columns, array_to_vector(features).alias("features"))
    )
