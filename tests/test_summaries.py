"""Tests that approximate aggregates are within their error bounds of the exact results."""

from collections import defaultdict

from ledgerloom.analytics.summaries import (
    PERCENTILES,
    estimate_company_count_for_periods,
    save_company_sketches,
)
from ledgerloom.periods import HalfYear
from ledgerloom.plans.companies import approx_amount_quantiles, approx_company_counts
from ledgerloom.schemas import AMOUNTS
from ledgerloom.sources.tables import Tables
from tests.support import read_rows, run_sql, values


def is_within_tolerance(estimate, keys):
    return abs(estimate - len(set(keys))) <= max(2, 0.05 * len(set(keys)))


def test_approx_company_counts_are_within_tolerance(spark, data_dir):
    keys_by_period = defaultdict(list)
    for row in run_sql(data_dir, "_keyed_filings"):
        for label in (
            f"{row['store_year']}-{row['store_half']}",
            str(row["store_year"]),
            "all",
        ):
            keys_by_period[label].append(row["company_key"])
    counts = values(
        approx_company_counts(spark, data_dir),
        "period_label",
        "filing_count",
        "approx_companies",
    )
    assert [(label, filing_count) for label, filing_count, _ in counts] == sorted(
        (label, len(keys_by_period[label])) for label in keys_by_period
    )
    assert all(
        is_within_tolerance(estimate, keys_by_period[label])
        for label, _, estimate in counts
    )


def test_saved_sketches_estimate_counts_for_arbitrary_period_range(
    spark, awkward_dir, tmp_path
):
    save_company_sketches(
        Tables(spark, awkward_dir).read("filings"), str(tmp_path / "sketches")
    )
    periods = [HalfYear(2023, "H2"), HalfYear(2024, "H1")]
    filing_count, estimate = estimate_company_count_for_periods(
        spark.read.parquet(str(tmp_path / "sketches")), periods
    ).first()
    keyed_filings = run_sql(awkward_dir, "_keyed_filings")
    keys = [
        row["company_key"]
        for row in keyed_filings
        if (row["store_year"], row["store_half"]) in periods
    ]
    assert filing_count == len(keys) and is_within_tolerance(estimate, keys)


def test_approx_amount_quantiles_are_within_tolerance(spark, data_dir):
    amounts = defaultdict(list)
    for row in read_rows(data_dir, "filings"):
        for name in (name for name in AMOUNTS if row[name] is not None):
            amounts[row["store_year"], name].append(row[name])
    quantiles = approx_amount_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in quantiles) == sorted(
        (*key, percentile) for key in amounts for percentile in PERCENTILES
    )
    for year, name, percentile, count, estimate in quantiles:
        exact_values = amounts[year, name]
        assert count == len(exact_values) and estimate in exact_values
        assert (
            sum(amount < estimate for amount in exact_values)
            <= (percentile / 100 + 0.005) * count + 1
        )
        assert (
            sum(amount <= estimate for amount in exact_values)
            >= (percentile / 100 - 0.005) * count - 1
        )
