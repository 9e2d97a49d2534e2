"""Queries that load filings into the store's half-year partitions and return the results."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, when

from ledgerloom.functions.dates import parse_date
from ledgerloom.jobs import adopt, filing_merge, ingest, upkeep
from ledgerloom.jobs.daily import run_day
from ledgerloom.jobs.filing_merge import MergeReport
from ledgerloom.operators import merge
from ledgerloom.operators.filings import get_keyed_filings, get_latest_filings
from ledgerloom.periods import HALF_YEAR, recent_half_years
from ledgerloom.plans.trial import (
    REPORTING_DATE,
    output_folder,
    read_rewritten_partitions,
    create_sandbox_warehouse,
)
from ledgerloom.schemas import AMOUNTS, LOOKUP_KEY
from ledgerloom.sources.published import list_downloaded
from ledgerloom.sources.tables import Tables
from ledgerloom.storage.warehouse import Warehouse

# Two runs on partial input, one on the complete input, and a final no-op rerun.
RUN_TIMES = (
    datetime(2025, 3, 5, tzinfo=UTC),
    datetime(2025, 3, 15, tzinfo=UTC),
    None,
    None,
)


def daily_ingest(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Ingest the latest daily archive and return the rewritten partitions."""
    tables = Tables(spark, data_dir)
    warehouse = create_sandbox_warehouse(tables, "daily-ingest")
    return _read_ingested_filings(
        warehouse, ingest.ingest_day(warehouse, *_read_archives_and_map(tables), as_of)
    )


def monthly_bulk_ingest(
    spark: SparkSession,
    data_dir: str,
    year: int = 2024,
    months: Sequence[int] = range(1, 13),
) -> DataFrame:
    """Backfill a year from its monthly archives and return the rewritten partitions."""
    tables = Tables(spark, data_dir)
    warehouse = create_sandbox_warehouse(tables, "monthly-ingest")
    return _read_ingested_filings(
        warehouse,
        ingest.ingest_months(warehouse, *_read_archives_and_map(tables), year, months),
    )


def year_bundle_ingest(
    spark: SparkSession,
    data_dir: str,
    year: int = 2009,
    months: Sequence[int] = range(1, 7),
) -> DataFrame:
    """Backfill months of a year that was published as one bundle of daily archives."""
    return monthly_bulk_ingest(spark, data_dir, year, months)


def catch_up_store(
    spark: SparkSession,
    data_dir: str,
    year: int = 2024,
    months: Sequence[int] = range(1, 13),
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Run a catch-up load from a year's monthly archives, the pending feed and all daily archives to date.

    Return the rewritten partitions, with each row's load source and a flag for each company's latest filing.
    """
    tables = Tables(spark, data_dir)
    warehouse = create_sandbox_warehouse(tables, "catch-up")
    pending = tables.read("incoming_filings")
    report = ingest.catch_up_store(
        warehouse, *_read_archives_and_map(tables), year, months, pending, as_of
    )
    latest = get_latest_filings(warehouse.filings.read()).select(
        "filing_seq", "company_key"
    )
    return (
        read_rewritten_partitions(warehouse.filings)
        .join(latest, "filing_seq", "left")
        .select(
            *HALF_YEAR,
            "registered_number",
            merge.key_date().alias("key_date"),
            "filing_seq",
            when(report.merged.brought(), col("loaded_by"))
            .otherwise("stored")
            .alias("loaded_by"),
            col("company_key").isNotNull().alias("is_latest"),
            "run_code",
            "zip_url",
            "entity_current_legal_name",
            *AMOUNTS,
        )
    )


def store_change_log(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime | None] = RUN_TIMES,
    year: int = 2024,
    months: Sequence[int] = range(1, 13),
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Run a catch-up load on the same store for each of `run_times` and return the change log.

    Each run sees the input that landed before its cutoff, or all input if the cutoff is None. It applies only new data
    and logs each `added` or `replaced` filing by half-year, company number and date, with the lineage of both versions.
    """
    tables = Tables(spark, data_dir)
    warehouse, (volumes, concept_map) = create_sandbox_warehouse(
        tables, "change-log"
    ), _read_archives_and_map(tables)
    run_numbers = []
    for cutoff in run_times:
        landed = (
            volumes if cutoff is None else volumes.filter(col("landed_at") < cutoff)
        )
        feed = tables.read("incoming_filings")
        received = feed if cutoff is None else feed.filter(col("received_at") < cutoff)
        report = ingest.catch_up_store(
            warehouse,
            landed,
            concept_map,
            year,
            months,
            received,
            as_of,
            check_map=False,
        )
        run_numbers.append(report.merged.run_no or 0)
    # Renumber by position in `run_times`, because the warehouse does not count no-op runs.
    run_no = array_position(lit(run_numbers), col("run_no")).cast("int").alias("run_no")
    version_cols = ("loaded_by", "run_code", "zip_url", "arrival_seq", "current_assets")
    return warehouse.changes.read().select(
        run_no,
        *HALF_YEAR,
        "registered_number",
        "key_date",
        "change_kind",
        *version_cols,
        *map("previous_{}".format, version_cols),
    )


def daily_cycle(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Run the daily ingest and register sync, and return the search results for that day's filers."""
    tables = Tables(spark, data_dir)
    inputs = map(tables.read, ("account_archives", "concept_map", "api_responses"))
    return run_day(create_sandbox_warehouse(tables, "daily-cycle"), *inputs, as_of)


def rejected_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct incoming filings that a merge rejects, with the rejection reason."""
    incoming = Tables(spark, data_dir).read("incoming_filings")
    rejects = merge.build_reject_records(incoming.filter(~merge.has_number()))
    return rejects.select(
        "arrival_seq",
        "reject_reason",
        "parse_error",
        "company_id",
        "run_code",
        "zip_url",
    ).distinct()


def route_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming filing's half-year partition and the date it was derived from."""
    incoming = Tables(spark, data_dir).read("incoming_filings")
    deduplicated = incoming.select(
        "arrival_seq", "balance_sheet_date", "period_end", "run_code", "received_at"
    ).distinct()
    return merge.assign_incoming_partitions(deduplicated).select(
        "arrival_seq", "route_date", "routed_by", *HALF_YEAR
    )


def upsert_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming filings into the store and return the rewritten partitions."""
    tables = Tables(spark, data_dir)
    warehouse = create_sandbox_warehouse(tables, "merge-filings")
    report = filing_merge.merge_feed(warehouse, tables.read("incoming_filings"))
    return _merged(warehouse, report, "source_seq", "run_code")


def feed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming filings into the store and return the change log of added and replaced filings."""
    tables = Tables(spark, data_dir)
    warehouse = create_sandbox_warehouse(tables, "feed-changes")
    filing_merge.merge_feed(warehouse, tables.read("incoming_filings"))
    version_cols = (
        "arrival_seq",
        "current_assets",
        "previous_filing_seq",
        "previous_current_assets",
    )
    return warehouse.changes.read().select(
        *HALF_YEAR, "registered_number", "key_date", "change_kind", *version_cols
    )


def upsert_filings_batch_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming filings using one date key column per partition, and count the merged rows."""
    tables = Tables(spark, data_dir)
    warehouse = create_sandbox_warehouse(tables, "merge-on-one-date")
    report = filing_merge.merge_feed_on_one_date(
        warehouse, tables.read("incoming_filings")
    )
    raw_key_date = when(col("key_column") == "period_end", col("period_end")).otherwise(
        col("balance_sheet_date")
    )
    return _with_lineage(
        read_rewritten_partitions(warehouse.filings, merge.AUDIT_SCHEMA), report
    ).select(
        *HALF_YEAR,
        "registered_number",
        parse_date(raw_key_date).alias("key_date"),
        "key_column",
        "origin",
        "source_seq",
        "current_assets",
        "merged_rows",
    )


def rebuild_half_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the store, correcting partition assignments and deduplicating across company number variants."""
    target = Warehouse(spark, output_folder(spark, "rebuild"))
    filing_merge.rebuild_store(Tables(spark, data_dir).read("filings"), target)
    return get_keyed_filings(
        read_rewritten_partitions(target.filings, merge.AUDIT_SCHEMA)
    ).select(
        "filing_seq",
        *HALF_YEAR,
        "company_key",
        "filing_date",
        "moved",
        "merged_rows",
        "current_assets",
    )


def merge_after_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed, rebuild into a new warehouse, replay the feed there, and return all its filings.

    The rebuilt warehouse tracks which input was already applied, so the replay does not reintroduce duplicates.
    """
    tables = Tables(spark, data_dir)
    source = create_sandbox_warehouse(tables, "before-rebuild")
    target = Warehouse(spark, output_folder(spark, "rebuild"))
    report = filing_merge.merge_feed(source, tables.read("incoming_filings"))
    upkeep.rebuild_warehouse(source, target)
    filing_merge.merge_feed(target, tables.read("incoming_filings"))
    return get_keyed_filings(
        _with_lineage(
            read_rewritten_partitions(target.filings, merge.AUDIT_SCHEMA), report
        )
    ).select(
        *HALF_YEAR,
        "company_key",
        "filing_date",
        "origin",
        "source_seq",
        "merged_rows",
        "current_assets",
    )


def audit_store(
    spark: SparkSession,
    data_dir: str,
    year: int = 2024,
    months: Sequence[int] = range(1, 13),
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Run a catch-up load, reconcile against the control tables, and return checked and failed counts per rule."""
    tables = Tables(spark, data_dir)
    warehouse = create_sandbox_warehouse(tables, "audit")
    ingest.catch_up_store(
        warehouse,
        *_read_archives_and_map(tables),
        year,
        months,
        tables.read("incoming_filings"),
        as_of,
    )
    return upkeep.audit_control_tables(warehouse)


def adopt_published(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Bootstrap a warehouse from downloaded Parquet files, regardless of column types, and return its filings."""
    warehouse = Warehouse(spark, output_folder(spark, "adopt"))
    listing = list_downloaded(
        *map(Tables(spark, data_dir).read, ("published_files", "release_assets"))
    )
    adopt.import_published_files(warehouse, listing, as_of)
    internal_cols = (
        "loaded_by",
        "arrival_seq",
        "received_at",
        "member_ord",
        LOOKUP_KEY,
    )
    return warehouse.filings.read(extra_columns=True).drop(*internal_cols)


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the filings a merge of the incoming feed would receive, reject, add and replace per half-year."""
    tables = Tables(spark, data_dir)
    return merge.compute_merge_metrics(
        tables.read("filings"),
        merge.assign_incoming_partitions(tables.read("incoming_filings")),
    )


def scan_half_years(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Write all filings to half-year partitions and read back the latest four, with parsed dates."""
    store = Warehouse(spark, output_folder(spark, "publish")).filings
    store.replace(Tables(spark, data_dir).read("filings"))
    return store.read(recent_half_years(as_of)).select(
        "filing_seq",
        *HALF_YEAR,
        "registered_number",
        *(
            parse_date(col(name)).alias(name)
            for name in ("balance_sheet_date", "period_end")
        ),
        "current_assets",
        "turnover_gross_operating_revenue",
        "profit_loss_for_period",
    )


def _read_archives_and_map(tables: Tables) -> tuple[DataFrame, DataFrame]:
    return tables.read("account_archives"), tables.read("concept_map")


def _read_ingested_filings(
    warehouse: Warehouse, report: ingest.IngestReport
) -> DataFrame:
    return _merged(warehouse, report.merged, "run_code", "zip_url")


def _merged(warehouse: Warehouse, report: MergeReport, *lineage_cols: str) -> DataFrame:
    return _with_lineage(read_rewritten_partitions(warehouse.filings), report).select(
        *HALF_YEAR,
        "registered_number",
        merge.key_date().alias("key_date"),
        "origin",
        *lineage_cols,
        "entity_current_legal_name",
        *AMOUNTS,
    )


def _with_lineage(filings: DataFrame, report: MergeReport) -> DataFrame:
    """Add each row's origin (loaded by this run or already stored) and its source sequence number."""
    return filings.withColumns(
        {
            "origin": when(report.brought(), "incoming").otherwise("stored"),
            "source_seq": when(report.brought(), col("arrival_seq")).otherwise(
                col("filing_seq")
            ),
        }
    )
