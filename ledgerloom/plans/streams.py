"""Queries that read an input table as a stream and return the table that the stream maintains."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.merge import key_date
from ledgerloom.periods import HALF_YEAR
from ledgerloom.plans.trial import output_folder
from ledgerloom.schemas import AMOUNTS
from ledgerloom.sources.tables import Tables
from ledgerloom.storage.warehouse import Warehouse
from ledgerloom.streaming import concepts, filings, lookups


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every daily archive into an empty warehouse and return its filings. No volume is deferred."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output_folder(spark, "stream-ingest"))
    volumes = tables.stream("account_archives")
    filings.ingest_daily_archives(
        volumes, tables.read("concept_map"), warehouse, check_map=False
    )
    return warehouse.filings.read().select(
        *HALF_YEAR,
        "registered_number",
        key_date().alias("key_date"),
        "run_code",
        "zip_url",
        "entity_current_legal_name",
        *AMOUNTS,
    )


def stream_new_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue previously unseen company numbers and return the work queue."""
    tables = Tables(spark, data_dir)
    output_dir = output_folder(spark, "new-numbers")
    return filings.queue_new_numbers(
        tables.stream("incoming_filings"), tables.seen_ids, output_dir
    )


def stream_latest_filing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each company's latest filing as new filings arrive."""
    tables = Tables(spark, data_dir)
    output_dir = output_folder(spark, "latest-filings")
    return filings.track_latest_filings(
        tables.stream("incoming_filings"), tables.read("filings"), output_dir
    )


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each match between an incoming filing and a saved search."""
    tables = Tables(spark, data_dir)
    static_dfs = tables.read("company_register"), tables.read("search_requests")
    return filings.raise_search_alerts(
        tables.stream("incoming_filings"), *static_dfs, output_folder(spark, "alerts")
    )


def stream_register_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update register entries from profile, search and officer API responses."""
    responses = Tables(spark, data_dir).stream("api_responses")
    return lookups.track_register_entries(
        responses, output_folder(spark, "register-updates")
    )


def stream_fetch_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate register lookups by hour, including throttled and failed requests."""
    responses = Tables(spark, data_dir).stream("api_responses")
    return lookups.track_fetch_rates(responses, output_folder(spark, "fetch-rates"))


def stream_concept_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each archive's concept counts and samples incrementally as its facts are loaded."""
    facts = Tables(spark, data_dir).stream("account_facts")
    return concepts.track_concept_profile(
        facts, output_folder(spark, "concept-profile")
    )
