"""Initialize a warehouse from published Parquet files, one per table and half-year."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when, year

from ledgerloom.functions.dates import utc_day
from ledgerloom.operators.merge import key_date
from ledgerloom.periods import half_of
from ledgerloom.sources.published import inspect_published, read_published
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def import_published_files(
    warehouse: Warehouse, listing: DataFrame, as_of: date
) -> DataFrame:
    """Import the listed files into an empty warehouse, keeping every row and column, and return the skipped files.

    A skipped file's `problem` is `unplaced` if it belongs to neither table, or `unreadable` if it cannot be read.
    If a file's label has no half-year, its rows are partitioned by their own date, falling back to `as_of`.
    """
    if warehouse.filings.exists() or warehouse.register.exists():
        raise ValueError(
            f"{warehouse.root} already holds tables; adopt published files into a new folder"
        )
    inspected_files = materialize(inspect_published(listing), "published-files")
    skip_reason = when(col("table_kind").isNull(), "unplaced").when(
        col("columns").isNull(), "unreadable"
    )
    skipped_files = inspected_files.select("url", skip_reason.alias("problem")).dropna()
    if skipped_count := skipped_files.count():
        log.warning(
            "%d files are unreadable or belong to neither table, and are left out",
            skipped_count,
        )
    targets = {
        "financials": (warehouse.filings, key_date()),
        "metadata": (warehouse.register, utc_day(col("last_updated"))),
    }
    for table_kind, (table, record_date) in targets.items():
        partition_date = coalesce(record_date, lit(as_of))
        partition_columns = {
            "store_year": coalesce("store_year", year(partition_date)),
            "store_half": coalesce("store_half", half_of(partition_date)),
        }
        table.replace(
            read_published(listing, inspected_files, table_kind).withColumns(
                partition_columns
            )
        )
    return skipped_files
