"""Queries that inspect landed archives and published files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerloom.analytics import history
from ledgerloom.jobs.concept_report import report_concepts
from ledgerloom.jobs.ingest import unpack_archives
from ledgerloom.jobs.preflight import validate_concept_map
from ledgerloom.jobs.register_fill import import_snapshots
from ledgerloom.operators.frames import union_all
from ledgerloom.plans.trial import REPORTING_DATE, output_folder
from ledgerloom.sources import catalogue, published, snapshots
from ledgerloom.sources.archives import validate_volumes
from ledgerloom.sources.tables import Tables


def choose_archives(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Select the archive volumes for the daily ingest, each monthly backfill and the register refresh."""
    tables = Tables(spark, data_dir)
    requests_by_table = {
        "account_archives": [
            catalogue.build_daily_request(as_of),
            *catalogue.build_backfill_requests(as_of),
        ],
        "snapshot_archives": [catalogue.build_snapshot_request(as_of)],
    }
    volumes = union_all(
        catalogue.candidates(tables.read(name), requests)
        for name, requests in requests_by_table.items()
    )
    return catalogue.choose(
        volumes,
        [request for requests in requests_by_table.values() for request in requests],
    ).listing()


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack all account archives into a documents table and list each document's size and checksum."""
    volumes = Tables(spark, data_dir).read("account_archives")
    documents = unpack_archives(volumes, output_folder(spark, "documents"))
    return documents.select(
        "zip_url", "doc_no", "member_path", "size_bytes", "sha256_hex"
    )


def bundle_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents in the yearly bundles with the run code and source URL a backfill would assign."""
    documents = catalogue.list_bundled_documents(
        Tables(spark, data_dir).read("account_archives")
    )
    return documents.select("run_code", "zip_url", "member_path", "size_bytes")


def validate_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every landed accounts volume so that corrupt downloads can be retried."""
    return validate_volumes(Tables(spark, data_dir).read("account_archives"))


def ingest_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the concept map finds company numbers in each landed volume, suggesting candidates if not."""
    return validate_concept_map(
        *map(Tables(spark, data_dir).read, ("account_archives", "concept_map"))
    ).volumes


def archive_concept_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each archive's concepts by frequency with sample values, and write them to report files."""
    return report_concepts(
        Tables(spark, data_dir).read("account_archives"),
        output_folder(spark, "concept-report"),
    )


def conform_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records in the zipped register snapshots, conformed to the register schema."""
    volumes = Tables(spark, data_dir).read("snapshot_archives")
    return import_snapshots(volumes, output_folder(spark, "snapshot-problems"))


def snapshot_changes(
    spark: SparkSession,
    data_dir: str,
    old_month: str = "2025-01",
    new_month: str = "2025-02",
) -> DataFrame:
    """Return the companies added, removed or changed between two monthly snapshots."""
    volumes = Tables(spark, data_dir).read("snapshot_archives")

    def read_snapshot(month):
        month_volumes = volumes.filter(col("zip_url").endswith(f"-{month}-01.zip"))
        return snapshots.conform_records(snapshots.scan_snapshots(month_volumes))

    return history.diff_snapshots(read_snapshot(old_month), read_snapshot(new_month))


def classify_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each published Parquet file's table and half-year from its release label."""
    return published.classify_assets(Tables(spark, data_dir).read("release_assets"))
