"""Queries that analyse company histories, sectors and relationships."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.analytics import history, networks, sectors, summaries
from ledgerloom.plans.trial import REPORTING_DATE, output_folder
from ledgerloom.sources.tables import Tables
from ledgerloom.storage.exports import write_json_lines
from ledgerloom.storage.scratch import materialize


def register_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's names, statuses and postcodes with their validity periods."""
    return history.build_register_history(
        Tables(spark, data_dir).read("company_register")
    )


def filing_register_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each filing to its company's register entry as of the filing date, without look-ahead."""
    tables = Tables(spark, data_dir)
    return history.join_register_as_of_filing(
        tables.read("filings"), tables.read("company_register")
    )


def filing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each company's consecutive filings."""
    return history.filing_changes(Tables(spark, data_dir).read("filings"))


def overdue_filers(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Find active companies whose next accounts are overdue, taking unmerged filings into account."""
    tables = Tables(spark, data_dir)
    filing_tables = tables.read("filings"), tables.read("incoming_filings")
    return history.overdue_filers(
        tables.read("company_register"), as_of, *filing_tables
    )


def company_dossier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one nested record per company and export the records as JSON Lines."""
    tables = Tables(spark, data_dir)
    records = materialize(
        history.build_company_records(
            tables.read("filings"), tables.read("company_register")
        ),
        "dossiers",
    )
    write_json_lines(records, output_folder(spark, "dossiers"))
    return records


def sector_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum filing amounts by SIC section and year, with a total for each year."""
    tables = Tables(spark, data_dir)
    return sectors.sector_totals(
        tables.read("filings"), tables.read("company_register")
    )


def top_companies_by_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 active companies in each SIC section by latest shareholder funds."""
    tables = Tables(spark, data_dir)
    return sectors.largest_companies(
        tables.read("filings"), tables.read("company_register")
    )


def approx_company_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct filer counts per half-year, per year and overall from saved sketches."""
    filings = Tables(spark, data_dir).read("filings")
    return summaries.estimate_company_counts(
        summaries.save_company_sketches(filings, output_folder(spark, "sketches"))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each amount per year, to suggest bounds for search filters."""
    return summaries.amount_quantiles(Tables(spark, data_dir).read("filings"))


def shared_officer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of companies that share officers, excluding mass nominees."""
    return networks.shared_officer_pairs(
        Tables(spark, data_dir).read("company_register")
    )


def officer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies into connected components of the shared-officer graph."""
    return networks.group_by_shared_officers(
        Tables(spark, data_dir).read("company_register")
    )


def insolvency_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's distance, via shared officers, to a company in liquidation or administration."""
    return networks.compute_insolvency_distances(
        Tables(spark, data_dir).read("company_register")
    )


def similar_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company pairs with near-duplicate names, such as affiliates, successors and imitators."""
    return networks.find_similar_names(Tables(spark, data_dir).read("company_register"))


def namesake_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies whose names differ only in case, punctuation or legal suffix."""
    return networks.find_duplicate_names(
        Tables(spark, data_dir).read("company_register")
    )
