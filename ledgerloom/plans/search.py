"""Queries that search companies and their filings."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.identifiers import canonical_number
from ledgerloom.jobs.search import export_saved_searches, export_search
from ledgerloom.operators import register as register_rules
from ledgerloom.operators import search as searching
from ledgerloom.operators.enrich import ENTRY_FIELDS
from ledgerloom.operators.filings import get_latest_filings
from ledgerloom.operators.search import (
    ENTRY_COLUMNS,
    AmountBounds,
    PredicateBuilder,
    Search,
)
from ledgerloom.plans.trial import output_folder
from ledgerloom.schemas import AMOUNTS, FILINGS, amount_columns
from ledgerloom.sources.tables import Tables
from ledgerloom.storage.warehouse import Warehouse

LIQUID_MANUFACTURERS_SEARCH = Search(
    company_status="active",
    sic_section="C",
    amounts=(AmountBounds("current_assets", low=100_000),),
)
LOW_FUNDS_SEARCH = Search(
    name="limited",
    incorporated_from=date(2005, 1, 1),
    incorporated_to=date(2020, 12, 31),
    amounts=(AmountBounds("shareholder_funds", high=50_000),),
    latest_only=False,
)


def company_search(
    spark: SparkSession, data_dir: str, search: Search = LIQUID_MANUFACTURERS_SEARCH
) -> DataFrame:
    """Run and export a search, by default for active manufacturers with latest current assets of 100,000 or more."""
    tables = Tables(spark, data_dir)
    filings = tables.filings_with_all_amounts()
    results = export_search(
        filings, tables.read("company_register"), search, output_folder(spark, "search")
    )
    filing_columns = (
        "filing_seq",
        "filing_date",
        "filed_legal_name",
        "run_code",
        *amount_columns(FILINGS),
    )
    return results.select("company_id", *ENTRY_COLUMNS, *filing_columns)


def company_search_all_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all filings with low or negative shareholder funds for limited companies incorporated 2005 to 2020."""
    return company_search(spark, data_dir, LOW_FUNDS_SEARCH)


def run_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all saved searches and export the first page of results and total match count for each."""
    tables = Tables(spark, data_dir)
    inputs = (
        tables.filings_with_all_amounts(),
        tables.read("company_register"),
        tables.read("search_requests"),
    )
    return export_saved_searches(*inputs, output_folder(spark, "saved-searches"))


def latest_filing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's latest filing across all half-year partitions."""
    return get_latest_filings(Tables(spark, data_dir).read("filings")).select(
        "company_key",
        "filing_seq",
        "filing_date",
        "run_code",
        "entity_current_legal_name",
        *AMOUNTS,
    )


def latest_filing_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest filing per canonical company number, which treats `SC123456` and `00123456` as distinct."""
    return get_latest_filings(
        Tables(spark, data_dir).read("filings"), canonical_number
    ).select(
        "company_key",
        "filing_seq",
        "filing_date",
        "run_code",
        "entity_current_legal_name",
        *AMOUNTS,
    )


def unique_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's current register entry, with legacy columns coalesced into the current ones."""
    return _read_current_entries(spark, data_dir).select(
        "company_key", "entry_seq", *ENTRY_FIELDS, "last_updated"
    )


def sic_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's SIC codes and their sections, flagging the primary one."""
    return register_rules.explode_sic_codes(_read_current_entries(spark, data_dir))


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company types and statuses available as search facets."""
    return register_rules.facet_counts(_read_current_entries(spark, data_dir))


def section_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SIC sections available as search facets, with their titles."""
    return register_rules.section_counts(_read_current_entries(spark, data_dir))


def search_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the companies whose name contains the search text, for each saved search with a name filter."""
    return _find_matching_companies(
        spark, data_dir, Search.by_name, "entity_current_legal_name"
    )


def search_by_sic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching companies for each saved search that filters on SIC codes or section."""
    return _find_matching_companies(spark, data_dir, Search.by_sic, "sic_codes")


def search_by_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching companies for each saved search that filters on type, status or incorporation date."""
    output_columns = ("company_type", "company_status", "incorporation_date")
    return _find_matching_companies(
        spark, data_dir, Search.by_attributes, *output_columns
    )


def search_by_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching filings for each saved search that specifies a company number."""
    tables = Tables(spark, data_dir)
    matches = searching.find_filings_by_number(
        tables.read("filings"), tables.read("search_requests")
    )
    return matches.select(
        "request_id",
        "filing_seq",
        "company_key",
        "registered_number",
        "filing_date",
        "current_assets",
    )


def look_up_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the filings and register with their lookup key, then look up each saved search's company by that key."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output_folder(spark, "keyed-store"))
    with warehouse.commits.begin() as commit:
        warehouse.filings.replace(tables.read("filings"), commit=commit)
        warehouse.register.replace(tables.read("company_register"), commit=commit)
    stored_tables = warehouse.filings.read(), warehouse.register.read()
    filing_columns = (
        "filing_seq",
        "company_key",
        "registered_number",
        "filing_date",
        "current_assets",
    )
    matches = searching.look_up_companies(
        *stored_tables, tables.read("search_requests")
    )
    return matches.select(
        "request_id", *filing_columns, "entity_current_legal_name", "company_status"
    )


def search_by_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching filings for each saved search that sets amount bounds."""
    tables = Tables(spark, data_dir)
    filings = tables.filings_with_all_amounts()
    searches = searching.saved_searches(
        tables.read("search_requests"), amount_columns(filings.schema)
    )
    get_candidates = partial(searching.candidate_filings, filings)
    matches = searching.with_matching_filing_searches(
        get_candidates, searches, Search.by_amounts
    )
    return searching.explode_request_ids(matches).select(
        "request_id", "filing_seq", "company_key"
    )


def _read_current_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return register_rules.get_current_entries(
        Tables(spark, data_dir).read("company_register")
    )


def _find_matching_companies(
    spark: SparkSession, data_dir: str, criterion: PredicateBuilder, *shown: str
) -> DataFrame:
    tables = Tables(spark, data_dir)
    companies = searching.get_searchable_companies(tables.read("company_register"))
    searches = searching.saved_searches(tables.read("search_requests"))
    matches = searching.with_matching_searches(companies, searches, criterion)
    return searching.explode_request_ids(matches).select(
        "request_id", "company_key", *shown
    )
