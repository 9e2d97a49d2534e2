"""Anomaly scoring of filing amounts against company and sector baselines."""

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    exp,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    signum,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerloom.analytics.sectors import UNKNOWN_SECTION
from ledgerloom.functions.identifiers import (
    PLACEHOLDER_NUMBER,
    canonical_number,
    padded_number,
)
from ledgerloom.functions.text import plain_name
from ledgerloom.operators.filings import filing_key, get_keyed_filings
from ledgerloom.operators.ranking import keep_last
from ledgerloom.operators.register import get_primary_sections
from ledgerloom.operators.skew import skew_join
from ledgerloom.schemas import AMOUNTS
from ledgerloom.storage.scratch import materialize

REVIEW_THRESHOLD = 6.0

# Minimum number of filings needed for the median to identify an outlier.
_MIN_HISTORY = 3
# A company number filed under more names than this does not identify one company, so its history is ignored.
_MAX_NAMES = 5
# Lower bound on the spread in natural log units: amounts are expected to vary by roughly 50% either way.
_MIN_SPREAD = 0.5
# Factors that convert the MAD and IQR to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826
_IQR_TO_SIGMA = 1 / 1.349


def score_filings(filings: DataFrame, register: DataFrame) -> DataFrame:
    """Score each filing that has a company key by its most anomalous amount.

    Scores are robust z-scores of log magnitudes, based on medians so that outliers do not mask each
    other. `history_score` uses the company's own baseline and `sector_score` that of its SIC section.
    `ratio_score` compares the amount's ratios to the filing's other amounts with the section's ratios.

    `unusual_score` is `history_score` when there is enough history, so that a company is not flagged
    just for being large, and otherwise the greater of the other two. `needs_review` flags high scores,
    and `likely_cause` indicates whether the amount is off by a factor of about 1,000, as happens when a
    scale attribute is ignored. A filing with no non-zero amounts scores 0.
    """
    log_amounts = transform(
        "amounts", lambda amount: when(F.abs(amount) < math.inf, log(F.abs(amount)))
    )
    # Keep histories separate for companies whose digit keys collide.
    company = coalesce(
        filing_key(canonical_number), padded_number(col("company_key"))
    ).alias("company")
    name_hash = xxhash64(plain_name(col("entity_current_legal_name"))).alias("name")
    amounts_df = get_keyed_filings(filings).select(
        "filing_seq",
        "company_key",
        company,
        "filing_date",
        name_hash,
        array(*AMOUNTS).alias("amounts"),
    )
    amounts_df = materialize(amounts_df.hint("rebalance"), "filing-amounts").withColumn(
        "sizes", log_amounts
    )
    company_stats = _compute_company_baselines(amounts_df).join(
        get_primary_sections(register), "company_key", "left"
    )
    company_stats = materialize(
        company_stats.fillna({"sic_section": UNKNOWN_SECTION}), "company-norms"
    )
    # Safe to broadcast: there is only one row per SIC section.
    sector_stats = broadcast(_compute_sector_baselines(company_stats))
    joined_df = skew_join(amounts_df, company_stats, ["company", "company_key"]).join(
        sector_stats, "sic_section"
    )
    joined_df = joined_df.withColumn(
        "odd_ratios", transform("sizes", _second_most_anomalous_ratio)
    )

    def score_amount(size, index):
        company_baseline = col("own")[index]
        sector_baseline = col("sector")[index]
        history_score = F.abs(size - company_baseline.usual) / company_baseline.spread
        sector_score = F.abs(size - sector_baseline.usual) / sector_baseline.spread
        ratio = col("odd_ratios")[index]
        peer_estimate = when(ratio.score > sector_score, ratio.usual).otherwise(
            sector_baseline.usual
        )
        return struct(
            coalesce(history_score, greatest(sector_score, ratio.score)).alias("score"),
            index.alias("index"),
            history_score.alias("history_score"),
            sector_score.alias("sector_score"),
            ratio.score.alias("ratio_score"),
            when(company_baseline.spread.isNotNull(), company_baseline.usual)
            .otherwise(peer_estimate)
            .alias("usual"),
        )

    amount_scores = F.filter(
        transform("sizes", score_amount), lambda amount: amount.score.isNotNull()
    )
    top_anomaly = col("worst")
    score = coalesce(top_anomaly.score, lit(0.0))
    log_deviation = F.abs(get("sizes", top_anomaly.index) - top_anomaly.usual)
    cause = when(F.abs(log_deviation - math.log(1000)) < 1, "thousandfold").otherwise(
        "outlier"
    )
    return joined_df.withColumn("worst", array_max(amount_scores)).select(
        "filing_seq",
        "company_key",
        "filing_date",
        "sic_section",
        get(lit(list(AMOUNTS)), top_anomaly.index).alias("amount_name"),
        get("amounts", top_anomaly.index).alias("amount"),
        exp(top_anomaly.usual).alias("usual_size"),
        top_anomaly.history_score.alias("history_score"),
        top_anomaly.sector_score.alias("sector_score"),
        top_anomaly.ratio_score.alias("ratio_score"),
        score.alias("unusual_score"),
        (score >= REVIEW_THRESHOLD).alias("needs_review"),
        when(score >= REVIEW_THRESHOLD, cause).alias("likely_cause"),
    )


def _compute_company_baselines(amounts_df: DataFrame) -> DataFrame:
    """Compute each company's baselines as the array `own`, with one element per amount.

    Each element holds the median log magnitude (`usual`) and, given enough history, its `spread`.
    """
    # Deduplicate by company and date so that the number of dates bounds the collected history.
    versions = keep_last(
        amounts_df, ["company", "company_key", "filing_date"], ["filing_seq"]
    )
    is_single_company = (F.size(collect_set("name")) <= _MAX_NAMES) & (
        col("company_key") != PLACEHOLDER_NUMBER
    )
    history = when(is_single_company, collect_list("sizes")).alias("history")
    histories = versions.groupBy("company", "company_key").agg(history)

    def get_sorted_history(index):
        return sort_array(
            array_compact(transform("history", lambda log_amounts: log_amounts[index]))
        )

    def compute_baseline(values):
        deviations = sort_array(
            transform(values, lambda size: F.abs(size - _median(values)))
        )
        spread = greatest(_MAD_TO_SIGMA * _median(deviations), lit(_MIN_SPREAD))
        return struct(
            _median(values).alias("usual"),
            when(F.size(values) >= _MIN_HISTORY, spread).alias("spread"),
        )

    history_by_amount = transform(lit(list(range(len(AMOUNTS)))), get_sorted_history)
    return histories.select(
        "company",
        "company_key",
        transform(history_by_amount, compute_baseline).alias("own"),
    )


def _compute_sector_baselines(company_stats: DataFrame) -> DataFrame:
    """Compute the median (`usual`) and `spread` of each log amount and pairwise log ratio per SIC section.

    Each company contributes one observation.
    """

    def compute_baseline(value):
        quartiles = percentile_approx(value, [0.25, 0.5, 0.75], 1000)
        spread = greatest(
            _IQR_TO_SIGMA * (quartiles[2] - quartiles[0]), lit(_MIN_SPREAD)
        )
        return struct(quartiles[1].alias("usual"), spread.alias("spread"))

    medians = [col("own")[index].usual for index in range(len(AMOUNTS))]
    ratios = array(
        *(
            compute_baseline(first - second)
            for first, second in combinations(medians, 2)
        )
    )
    return company_stats.groupBy("sic_section").agg(
        array(*map(compute_baseline, medians)).alias("sector"), ratios.alias("ratios")
    )


def _second_most_anomalous_ratio(size: Column, index: Column) -> Column:
    """Return an amount's second-highest ratio `score` and the log magnitude expected from that ratio (`usual`).

    The highest is skipped because a single anomalous ratio may be caused by the other amount.
    """

    def score_ratio(other_size, other_index):
        low = least(index, other_index)
        high = greatest(index, other_index)
        # Index of (low, high) in the lexicographically ordered list of pairs.
        baseline = get(
            "ratios", (low * (2 * len(AMOUNTS) - low - 3) / 2).cast("int") + high - 1
        )
        expected = when(
            other_index != index,
            other_size + signum(other_index - index) * baseline.usual,
        )
        return struct(
            (F.abs(size - expected) / baseline.spread).alias("score"),
            expected.alias("usual"),
        )

    return sort_array(transform("sizes", score_ratio), asc=False)[1]


def _median(sorted_arr: Column) -> Column:
    last = F.size(sorted_arr) - 1
    return (
        get(sorted_arr, floor(last / 2).cast("int"))
        + get(sorted_arr, ceil(last / 2).cast("int"))
    ) / 2
