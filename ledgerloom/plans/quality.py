"""Data quality queries for the stored filings and the register."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.analytics import quality, recovery
from ledgerloom.models.unusual import score_filings
from ledgerloom.plans.trial import REPORTING_DATE
from ledgerloom.sources.tables import Tables


def company_number_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every raw company number with the three normalized forms used as join keys."""
    return quality.profile_company_numbers(Tables(spark, data_dir).read("filings"))


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every date string in the stored and incoming filings with its parsed date."""
    tables = Tables(spark, data_dir)
    return quality.profile_date_strings(
        tables.read("filings"), tables.read("incoming_filings")
    )


def archive_load_status(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Count the volumes that are stored, pending, missed, unreadable or not yet due per landed day and month."""
    inputs = map(
        Tables(spark, data_dir).read,
        ("account_archives", "filings", "incoming_filings"),
    )
    return quality.archive_load_status(*inputs, as_of)


def register_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the filers with a register entry and the unsearchable filings per half-year."""
    tables = Tables(spark, data_dir)
    return quality.register_coverage(
        tables.read("filings"), tables.read("company_register")
    )


def digit_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies whose search keys collide because their numbers differ only in letters."""
    tables = Tables(spark, data_dir)
    return quality.find_key_collisions(
        tables.read("filings"), tables.read("company_register")
    )


def field_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each field's fill rate per archive month."""
    return quality.fill_rates(Tables(spark, data_dir).read("filings"))


def balance_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored filings whose balance sheet does not reconcile."""
    return quality.find_balance_failures(Tables(spark, data_dir).read("filings"))


def restated_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored amounts that are restated by the incoming filings."""
    tables = Tables(spark, data_dir)
    return quality.find_restatements(
        tables.read("filings"), tables.read("incoming_filings")
    )


def name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filings whose company name does not match the register."""
    tables = Tables(spark, data_dir)
    return quality.name_mismatches(
        tables.read("filings"), tables.read("company_register")
    )


def recover_company_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match filings with a missing or placeholder company number to the register by name."""
    tables = Tables(spark, data_dir)
    return recovery.recover_numbers(
        tables.read("filings"), tables.read("company_register")
    )


def unusual_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each filing against its company's history and sector, flagging likely errors for review."""
    tables = Tables(spark, data_dir)
    return score_filings(tables.read("filings"), tables.read("company_register"))
