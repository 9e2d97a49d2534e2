"""Aggregate and rank company accounts by SIC section."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    year,
)

from ledgerloom.functions.sic import distinct_sections
from ledgerloom.operators.filings import (
    get_keyed_filings,
    get_latest_filings,
    get_latest_per_company,
)
from ledgerloom.operators.quantiles import exact_median
from ledgerloom.operators.ranking import top_k
from ledgerloom.operators.register import (
    get_current_entries,
    has_status,
    get_primary_sections,
)
from ledgerloom.storage.scratch import materialize

UNKNOWN_SECTION = "unknown"
ALL_SECTIONS = "all"
TOP_COMPANIES = 50


def sector_totals(filings: DataFrame, register: DataFrame) -> DataFrame:
    """Compute company counts, totals and exact median assets by year and primary section, with a yearly rollup.

    Each company is counted once per year, using its latest accounts for that year.
    """
    filings_with_year = get_keyed_filings(filings).withColumn(
        "account_year", year("filing_date")
    )
    latest_per_year = get_latest_per_company(filings_with_year, "account_year").dropna(
        subset="account_year"
    )
    accounts = latest_per_year.join(
        get_primary_sections(register), "company_key", "left"
    ).select(
        "account_year",
        "sic_section",
        "current_assets",
        "cash_bank_in_hand",
        "shareholder_funds",
    )
    sections = array(coalesce("sic_section", lit(UNKNOWN_SECTION)), lit(ALL_SECTIONS))
    accounts = materialize(accounts, "yearly-accounts").withColumn(
        "sic_section", explode(sections)
    )

    keys = ["account_year", "sic_section"]
    totals = accounts.groupBy(*keys).agg(
        count("*").alias("company_count"),
        count_if(col("shareholder_funds") < 0).alias("negative_funds"),
        F.sum("current_assets").alias("total_current_assets"),
        F.sum("cash_bank_in_hand").alias("total_cash"),
    )
    return totals.join(
        exact_median(accounts, keys, "current_assets", "median_current_assets"),
        keys,
        "left",
    )


def largest_companies(
    filings: DataFrame, register: DataFrame, k: int = TOP_COMPANIES
) -> DataFrame:
    """Return the top `k` active companies in each section, ranked by their latest shareholder funds.

    A company is ranked in every section that one of its SIC codes belongs to.
    """
    funds = get_latest_filings(filings).select(
        "company_key", "filing_date", "shareholder_funds"
    )
    active_companies = get_current_entries(register).filter(has_status("active"))
    members = active_companies.join(
        funds.dropna(subset="shareholder_funds"), "company_key"
    ).select(
        explode(distinct_sections(col("sic_codes"))).alias("sic_section"),
        "company_key",
        "entity_current_legal_name",
        "filing_date",
        "shareholder_funds",
    )
    members = materialize(members, "section-members")
    counts = members.groupBy("sic_section").agg(count("*").alias("section_companies"))
    top = top_k(
        members,
        ["sic_section"],
        [desc("shareholder_funds"), "company_key"],
        k,
        "size_rank",
    )
    return top.join(counts, "sic_section").select(
        "sic_section", "size_rank", *members.columns[1:], "section_companies"
    )
