"""Compact summaries of large tables: distinct company counts, amount quantiles and frequent concepts."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    when,
)

from ledgerloom.operators.facts import filter_named_facts
from ledgerloom.operators.filings import get_keyed_filings
from ledgerloom.periods import HALF_YEAR, HalfYear, half_year_label, in_half_years
from ledgerloom.schemas import AMOUNTS

# 2**14 registers: at most 16 KiB per sketch, and a standard error below one percent.
HLL_LG_CONFIG_K = 14
PERCENTILES = (1, 25, 50, 75, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
MIN_CONCEPT_SHARE = 0.0015


def save_company_sketches(filings: DataFrame, folder: str) -> DataFrame:
    """Save and return one row per half-year with its filing count and a HyperLogLog sketch of company keys."""
    sketches = (
        get_keyed_filings(filings)
        .groupBy(*HALF_YEAR)
        .agg(
            count("*").alias("filing_count"),
            hll_sketch_agg("company_key", HLL_LG_CONFIG_K).alias("companies"),
        )
    )
    sketches.write.parquet(folder)
    return filings.sparkSession.read.schema(sketches.schema).parquet(folder)


def estimate_company_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct company counts from the sketches per half-year, per year and overall (`all`)."""
    periods = sketches.rollup(*HALF_YEAR).agg(*_sketch_aggregates())
    label = when(col("store_year").isNull(), "all").otherwise(half_year_label())
    return periods.select(
        label.alias("period_label"), "filing_count", "approx_companies"
    )


def estimate_company_count_for_periods(
    sketches: DataFrame, half_years: Collection[HalfYear]
) -> DataFrame:
    """Merge the sketches of the given half-years into one row with the estimated distinct company count."""
    return sketches.filter(in_half_years(half_years)).agg(*_sketch_aggregates())


def amount_quantiles(filings: DataFrame) -> DataFrame:
    """Compute approximate percentiles per amount column and `store_year`, using one mergeable sketch each."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    aggs = [
        struct(
            count(name).alias("value_count"),
            percentile_approx(name, probabilities, QUANTILE_ACCURACY).alias("amounts"),
        ).alias(name)
        for name in AMOUNTS
    ]
    by_year = (
        filings.groupBy("store_year")
        .agg(*aggs)
        .unpivot("store_year", list(AMOUNTS), "amount_name", "spread")
    )
    percentile_map = map_from_arrays(lit(list(PERCENTILES)), "spread.amounts")
    return by_year.select(
        "*", explode(percentile_map).alias("percent_point", "approx_amount")
    ).select(
        "store_year",
        "amount_name",
        "percent_point",
        "spread.value_count",
        "approx_amount",
    )


def frequent_concepts(
    facts: DataFrame, min_share: float = MIN_CONCEPT_SHARE
) -> DataFrame:
    """Return the concepts that make up at least `min_share` of all facts.

    The counts are exact: partial aggregation emits one count per concept per task, which is cheaper than
    merging every task's frequency sketch on a single node.
    """
    counts = (
        filter_named_facts(facts)
        .groupBy("concept")
        .agg(count("*").alias("approx_count"))
    )
    counts = counts.withColumn(
        "total_facts", counts.agg(F.sum("approx_count")).scalar()
    )
    return counts.filter(col("approx_count") >= min_share * col("total_facts"))


def _sketch_aggregates() -> list[Column]:
    return [
        F.sum("filing_count").alias("filing_count"),
        hll_sketch_estimate(hll_union_agg("companies")).alias("approx_companies"),
    ]
