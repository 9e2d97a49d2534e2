"""Derive company keys and filing dates, and select the latest filing per company."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ledgerloom.functions.dates import coalesce_dates
from ledgerloom.functions.identifiers import (
    NumberNormalizer,
    digit_key,
    coalesce_keys,
    has_key,
    with_company_key,
)
from ledgerloom.operators.ranking import keep_last

NUMBER_COLUMNS = ("registered_number", "company_id")


def filing_key(normalizer: NumberNormalizer = digit_key) -> Column:
    """Derive the company key from `registered_number`, falling back to `company_id` if that yields no key."""
    return coalesce_keys(normalizer, *map(col, NUMBER_COLUMNS))


def filing_date() -> Column:
    """Return the first valid date among the balance sheet date, period end and report date."""
    return coalesce_dates("balance_sheet_date", "period_end", "report_date")


def get_keyed_filings(
    filings: DataFrame, normalizer: NumberNormalizer = digit_key
) -> DataFrame:
    """Add `company_key` and a nullable `filing_date`, dropping filings that have no key."""
    return with_company_key(filings, normalizer, *map(col, NUMBER_COLUMNS)).withColumn(
        "filing_date", filing_date()
    )


def get_keyless_filings(filings: DataFrame) -> DataFrame:
    """Return the filings with no company key, which `get_keyed_filings` drops."""
    return filings.filter(~has_key(digit_key, *map(col, NUMBER_COLUMNS)))


def get_load_order_column(filings: DataFrame) -> str:
    """Return the name of the sequence column: `filing_seq` for stored filings, `arrival_seq` for a feed."""
    return "filing_seq" if "filing_seq" in filings.columns else "arrival_seq"


def get_latest_per_company(keyed_filings: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest filing per company and `extra_keys`. Null dates rank lowest; ties keep the last loaded."""
    return keep_last(
        keyed_filings,
        ["company_key", *extra_keys],
        ["filing_date", get_load_order_column(keyed_filings)],
    )


def get_latest_filings(
    filings: DataFrame, normalizer: NumberNormalizer = digit_key
) -> DataFrame:
    """Return each company's latest filing, without forward-filling nulls from older filings."""
    return get_latest_per_company(get_keyed_filings(filings, normalizer))


def get_latest_versions(keyed_filings: DataFrame) -> DataFrame:
    """Keep the last loaded filing per company and date, as it amends earlier versions. Drop undated filings."""
    dated_filings = keyed_filings.filter(col("filing_date").isNotNull())
    return keep_last(
        dated_filings,
        ["company_key", "filing_date"],
        [get_load_order_column(keyed_filings)],
    )
