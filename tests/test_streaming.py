"""Tests that streaming results match batch results regardless of arrival order or crashes."""

import os
import time
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.sources.tables import Tables
from ledgerloom.sources.volumes import stream_landed_volumes
from ledgerloom.storage.batch_table import BatchTable
from ledgerloom.storage.commits import CommitLog
from ledgerloom.streaming import concepts, filings, lookups
from tests.support import (
    accounts_zip,
    make_arrow_table,
    list_data_files,
    land_volumes,
    collect_metric_values,
    values,
)

# Maps each stream's SQL query name to its job, streaming source table and static tables.
STREAMS = {
    "stream_new_ids": (filings.queue_new_numbers, "incoming_filings", ["seen_ids"]),
    "stream_latest_filing": (
        filings.track_latest_filings,
        "incoming_filings",
        ["filings"],
    ),
    "stream_search_alerts": (
        filings.raise_search_alerts,
        "incoming_filings",
        ["company_register", "search_requests"],
    ),
    "stream_register_updates": (lookups.track_register_entries, "api_responses", []),
    "stream_fetch_rates": (lookups.track_fetch_rates, "api_responses", []),
    "stream_concept_profile": (concepts.track_concept_profile, "account_facts", []),
}


def crash_after(target, method_name):
    """Patch a write to succeed and then fail the stream before it commits the batch, forcing a replay."""
    original_write = getattr(target, method_name)

    def write_then_crash(*args):
        original_write(*args)
        raise InterruptedError

    return patch.object(target, method_name, write_then_crash)


def backdate(path, days):
    os.utime(path, (time.time() - days * 86_400,) * 2)


def test_new_id_batch_does_not_shuffle_previously_queued_or_seen_ids(
    spark, tmp_path, large_inputs
):
    (landing := tmp_path / "incoming_filings.parquet").mkdir()
    seen_ids = spark.range(0, 100_000, 2).selectExpr("string(id) AS company_id")
    original_write = BatchTable.write
    shuffle_record_counts = []

    def land_and_run(name, numbers):
        pq.write_table(
            make_arrow_table(
                "incoming_filings", [{"registered_number": n} for n in numbers]
            ),
            landing / name,
        )
        stream = Tables(spark, str(tmp_path)).stream("incoming_filings")
        return values(
            filings.queue_new_numbers(stream, seen_ids, f"{tmp_path}/out"),
            "registered_number",
        )

    def spy_write(table, batch_df, batch_id):
        shuffle_record_counts.extend(
            collect_metric_values(batch_df, "Exchange", "shuffleRecordsWritten")
        )
        assert not any(table.path in path for path in batch_df.inputFiles())
        original_write(table, batch_df, batch_id)

    first_result = land_and_run(
        "0.parquet", [*map(str, range(5000)), *["hot"] * 30_000]
    )
    assert first_result == sorted([*map(str, range(1, 5000, 2)), "hot"])
    with patch.object(BatchTable, "write", spy_write):
        second_result = land_and_run(
            "1.parquet", ["1", "2", "hot", "9000", "9001", "9001", "", None]
        )
    assert (
        second_result == sorted([*first_result, "9001", ""])
        and max(shuffle_record_counts) <= 3
    )


def test_ingests_late_and_out_of_order_archives(
    spark, warehouse, concept_map, tmp_path
):
    def land_and_run(contents):
        volumes = stream_landed_volumes(
            spark, land_volumes(tmp_path / "landing", contents)
        )
        filings.ingest_daily_archives(volumes, concept_map, warehouse)

    newer_archive = accounts_zip(
        ("01", "2024-03-31", 2), ("02", None, 5), (None, "2024-03-31")
    )
    with crash_after(CommitLog, "finish"), pytest.raises(StreamingQueryException):
        land_and_run({"v1/Accounts_Bulk_Data-2025-03-15.zip": newer_archive})
    land_and_run({"v2/Accounts_Bulk_Data-2025-03-15.zip": b"deliberately corrupt"})
    undated_filing_files = list_data_files(
        Path(warehouse.filings.path, "store_year=2025")
    )
    land_and_run(
        {
            "v1/Accounts_Bulk_Data-2025-03-14.zip": accounts_zip(
                ("01", "2024-03-31", 1), ("03", "1995-09-30", 3)
            ),
            "v1/Accounts_Monthly_Data-March2025.zip": accounts_zip(
                ("04", "2024-03-31", 4)
            ),
        }
    )
    stored_rows = values(
        warehouse.filings.read(), "registered_number", "store_year", "current_assets"
    )
    assert stored_rows == [("01", 2024, 2), ("02", 2025, 5), ("03", 1995, 3)]
    assert warehouse.rejects.read().count() == 1
    assert (
        list_data_files(Path(warehouse.filings.path, "store_year=2025"))
        == undated_filing_files
    )


def test_archive_table_stream_reads_files_regardless_of_modification_time(
    spark, warehouse, concept_map, tmp_path
):
    (landing := tmp_path / "account_archives.parquet").mkdir()
    for part in range(2):
        volume = {
            "zip_url": f"{part}/Accounts_Bulk_Data-2025-03-15.zip",
            "zip_bytes": accounts_zip((part,)),
        }
        pq.write_table(
            make_arrow_table("account_archives", [volume]), landing / f"{part}.parquet"
        )
        backdate(landing / f"{part}.parquet", days=30 * part)
        filings.ingest_daily_archives(
            Tables(spark, str(tmp_path)).stream("account_archives"),
            concept_map,
            warehouse,
        )
    assert values(warehouse.filings.read(), "registered_number") == ["0", "1"]


def test_corrupt_downloads_are_recorded_and_loaded_after_redownload(
    warehouse, concept_map, tmp_path
):
    names = [f"v{volume}/Accounts_Bulk_Data-2025-03-15.zip" for volume in range(3)]

    def land_and_run(*contents):
        filings.ingest_landing_folder(
            land_volumes(tmp_path / "in box", dict(zip(names, contents))),
            concept_map,
            warehouse,
        )

    land_and_run(b"deliberately corrupt", b"", accounts_zip(("03",)))
    assert warehouse.unreadable_volumes.read().count() == 2
    land_and_run(accounts_zip(("01",)), accounts_zip(("02",)))
    assert values(warehouse.filings.read(), "registered_number") == ["01", "02", "03"]
    assert warehouse.unreadable_volumes.read().isEmpty()
    files_before = list_data_files(warehouse.root)
    land_and_run()
    assert list_data_files(warehouse.root) == files_before
