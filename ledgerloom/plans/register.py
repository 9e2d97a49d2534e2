"""Queries that parse API responses and populate the register from them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from ledgerloom.analytics.quality import failed_lookups
from ledgerloom.functions.identifiers import KEY_NORMALIZERS, canonical_number
from ledgerloom.jobs import register_fill
from ledgerloom.operators import enrich
from ledgerloom.operators.enrich import ENTRY_FIELDS
from ledgerloom.operators.frames import union_all
from ledgerloom.periods import HALF_YEAR, in_half_years, recent_half_years
from ledgerloom.plans.trial import (
    REPORTING_DATE,
    read_rewritten_partitions,
    create_sandbox_warehouse,
)
from ledgerloom.sources.responses import get_latest_responses, with_officers
from ledgerloom.sources.tables import Tables

# Number of lookups between writes during a register backfill.
FILL_BATCH_SIZE = 300


def scan_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid profile for each requested company number, in the register schema."""
    entries = enrich.build_entries_from_responses(
        Tables(spark, data_dir).read("api_responses")
    )
    return entries.select("registered_number", *ENTRY_FIELDS, "last_updated")


def overlay_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Override each profile's status, codes and address with its matching name search result."""
    entries = enrich.build_entries_from_responses(
        Tables(spark, data_dir).read("api_responses"), canonical_number
    )
    return entries.select(
        "registered_number", "hit_position", *ENTRY_FIELDS, "last_updated"
    )


def collect_officers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each company's officer names from its paginated API responses."""
    return with_officers(
        get_latest_responses(Tables(spark, data_dir).read("api_responses"), "officers")
    )


def retry_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lookups that never succeeded, with the failure reason."""
    return failed_lookups(Tables(spark, data_dir).read("api_responses"))


def half_year_filers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each half-year's filers by canonical number, with the raw number the register will use."""
    filers = enrich.get_distinct_filers(
        Tables(spark, data_dir).read("filings"), "canonical"
    )
    return filers.select(
        *HALF_YEAR,
        col("number_key").alias("canonical_number"),
        "first_spelling",
        "filing_count",
    )


def missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filers missing from their half-year's register partition, by digit key and by canonical number."""
    tables = Tables(spark, data_dir)
    filings = tables.read("filings")
    register = tables.read("company_register")
    missing = union_all(
        enrich.find_unregistered_filers(filings, register, form).withColumn(
            "key_form", lit(form)
        )
        for form in KEY_NORMALIZERS
    )
    return missing.select(
        *HALF_YEAR, "key_form", "number_key", "first_spelling", "filing_count"
    )


def unseen_ids(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Find company numbers in recent half-years that the daily sync has not processed."""
    tables = Tables(spark, data_dir)
    recent = tables.read("filings").filter(in_half_years(recent_half_years(as_of)))
    return enrich.find_unseen_numbers(recent, tables.seen_ids)


def register_refresh(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Backfill the register from the monthly snapshot, then from profiles, and return the added entries."""
    tables = Tables(spark, data_dir)
    inputs = tables.read("snapshot_archives"), tables.read("api_responses")
    report = register_fill.refresh_register(
        create_sandbox_warehouse(tables, "register-refresh"), *inputs, as_of
    )
    number_col = col("number_key").alias("canonical_number")
    return report.added.select(
        *HALF_YEAR,
        number_col,
        "registered_number",
        "filled_from",
        *ENTRY_FIELDS,
        "last_updated",
    )


def register_bulk_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the register from profiles only, using digit keys, and return the added entries."""
    tables = Tables(spark, data_dir)
    report = register_fill.fill_from_profiles(
        create_sandbox_warehouse(tables, "register-fill"), tables.read("api_responses")
    )
    return report.added.select(
        *HALF_YEAR, "registered_number", "requested_id", *ENTRY_FIELDS, "last_updated"
    )


def resume_register_fill(
    spark: SparkSession, data_dir: str, first_batch: int = FILL_BATCH_SIZE
) -> DataFrame:
    """Stop a register backfill after one batch, resume it, and return the entries added by both runs."""
    tables = Tables(spark, data_dir)
    warehouse = create_sandbox_warehouse(tables, "register-resume")
    responses = tables.read("api_responses")
    first_run = register_fill.fill_from_profiles(warehouse, responses, cap=first_batch)
    register_fill.fill_from_profiles(warehouse, responses)

    join_keys = [*HALF_YEAR, "registered_number"]
    added = read_rewritten_partitions(warehouse.register).filter(
        col("entry_seq").isNull()
    )
    with_run_no = added.join(
        first_run.added.select(*join_keys, lit(1).alias("run_no")), join_keys, "left"
    ).fillna({"run_no": 2})
    return with_run_no.select(
        *join_keys,
        "run_no",
        "entity_current_legal_name",
        "company_status",
        "last_updated",
    )


def register_daily_sync(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Add a register entry with officers for each new filer and return the added entries."""
    tables = Tables(spark, data_dir)
    added = register_fill.sync_new_filers(
        create_sandbox_warehouse(tables, "register-sync"),
        tables.read("api_responses"),
        as_of,
    )
    return added.select(
        "registered_number", *HALF_YEAR, *ENTRY_FIELDS, "officers", "last_updated"
    )


def upsert_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all fetched profiles into the register and return the rewritten partitions."""
    tables = Tables(spark, data_dir)
    warehouse = create_sandbox_warehouse(tables, "merge-profiles")
    register_fill.merge_profiles(warehouse, tables.read("api_responses"))
    return read_rewritten_partitions(warehouse.register).select(
        *HALF_YEAR,
        "registered_number",
        when(col("entry_seq").isNull(), "incoming").otherwise("stored").alias("origin"),
        "entry_seq",
        "entity_current_legal_name",
        "company_type",
        "company_status",
        "sic_codes",
        "officers",
        "registered_office_postcode",
        "last_updated",
    )
