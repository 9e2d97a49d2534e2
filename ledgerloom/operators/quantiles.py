"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, rint

from ledgerloom.functions.amounts import signed_log

# Each bin has a relative width of about 0.1%.
_BINS_PER_LOG_UNIT = 1024


def exact_median(
    df: DataFrame, keys: Sequence[str], amount_col: str, median_col: str
) -> DataFrame:
    """Compute the exact median of the non-null `amount_col` values per group, omitting all-null groups.

    Spark's built-in `median` holds all of a group's values in memory. This instead uses a logarithmic
    histogram to find the bins containing the middle values, and sorts only the distinct values in those bins.
    The keys must not be null.
    """
    value_counts = (
        df.filter(col(amount_col).isNotNull())
        .groupBy(*keys, amount_col)
        .agg(count("*").alias("weight"))
    )
    value_counts = value_counts.withColumn(
        "bin", rint(signed_log(col(amount_col)) * _BINS_PER_LOG_UNIT)
    )

    group_window = Window.partitionBy(*keys)
    bins = value_counts.groupBy(*keys, "bin").agg(F.sum("weight").alias("weight"))
    bins = bins.withColumns(
        {
            "total": F.sum("weight").over(group_window),
            "reach": F.sum("weight").over(group_window.orderBy("bin")),
        }
    )
    count_below = col("reach") - col("weight")
    contains_median = (2 * col("reach") >= col("total")) & (
        2 * count_below <= col("total")
    )
    median_bins = bins.filter(contains_median).select(
        *keys, "bin", "total", count_below.alias("below_bin")
    )

    bin_window = Window.partitionBy(*keys, "bin").orderBy(amount_col)
    middle_values = (
        value_counts.join(median_bins, [*keys, "bin"])
        .withColumn("reach", col("below_bin") + F.sum("weight").over(bin_window))
        .filter(contains_median)
    )
    return middle_values.groupBy(*keys).agg(avg(amount_col).alias(median_col))
