"""Daily pipeline: ingest the new archive, then sync the register."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from ledgerloom.jobs.ingest import ingest_day
from ledgerloom.jobs.register_fill import sync_new_filers
from ledgerloom.operators.filings import get_keyed_filings, get_latest_filings
from ledgerloom.operators.register import get_current_entries, get_keyed_entries
from ledgerloom.periods import HALF_YEAR
from ledgerloom.storage.warehouse import Warehouse


def run_day(
    warehouse: Warehouse,
    volumes: DataFrame,
    concept_map: DataFrame,
    responses: DataFrame,
    as_of: date,
) -> DataFrame:
    """Run ingestion and register sync, and return the current search result for each company that filed.

    Each stage reads the previous stage's saved output, and both are safe to rerun. `filing_is_new` is false
    where late-arriving accounts did not supersede newer ones. Register columns are null if there is no entry.
    """
    ingest_report = ingest_day(warehouse, volumes, concept_map, as_of)
    synced_entries = sync_new_filers(warehouse, responses, as_of)

    from_this_archive = (col("loaded_by") == "daily") & col("run_code").isin(
        ingest_report.periods_loaded
    )
    filers = get_keyed_filings(warehouse.filings.read().filter(from_this_archive))
    filings = get_latest_filings(warehouse.filings.read()).select(
        "company_key",
        "filing_date",
        "current_assets",
        from_this_archive.eqNullSafe(True).alias("filing_is_new"),
    )
    filings = filings.join(filers.select("company_key").distinct(), "company_key")

    entry_key = ["registered_number", *HALF_YEAR]
    entries = get_current_entries(warehouse.register.read()).withColumn(
        "has_entry", lit(True)
    )
    search_results = filings.join(entries, "company_key", "left")
    synced_entries = get_keyed_entries(synced_entries).select(
        "company_key", *entry_key, lit(True).alias("was_synced")
    )
    return search_results.join(
        synced_entries, ["company_key", *entry_key], "left"
    ).select(
        col("company_key").alias("company_id"),
        "filing_date",
        "current_assets",
        "filing_is_new",
        "entity_current_legal_name",
        "company_status",
        when(col("has_entry"), col("was_synced").isNotNull()).alias("entry_is_new"),
    )
