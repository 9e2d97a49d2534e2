"""Scratch output locations and the fixed reporting date for named queries."""

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.schemas import extend_schema
from ledgerloom.sources.tables import Tables
from ledgerloom.storage.half_years import HalfYearTable
from ledgerloom.storage.scratch import new_scratch_path
from ledgerloom.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Named queries use a fixed date instead of the system clock so that their results are reproducible.
REPORTING_DATE = date(2025, 3, 17)


def output_folder(spark: SparkSession, name: str) -> str:
    """Return a new scratch path for the output of one query run."""
    output_dir = new_scratch_path(spark, name)
    log.info("%s writes to %s", name, output_dir)
    return output_dir


def create_sandbox_warehouse(tables: Tables, name: str) -> Warehouse:
    """Create a copy-on-write warehouse over `tables` that stores only what a job changes."""
    return Warehouse(tables.spark, output_folder(tables.spark, name), base=tables)


def read_rewritten_partitions(
    table: HalfYearTable, extra_columns: StructType = StructType()
) -> DataFrame:
    """Read only the half-year partitions that a job has written to a sandbox warehouse table."""
    return replace(
        table, schema=extend_schema(table.schema, extra_columns), base=None
    ).read()
