"""Test the output and reports of the filing ingestion jobs, including interrupted runs and corrupt input."""

from datetime import UTC, date, datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from ledgerloom.jobs import filing_merge, ingest
from ledgerloom.jobs.preflight import RefusedBatchError, validate_concept_map
from ledgerloom.operators.filings import get_latest_filings
from ledgerloom.periods import HalfYear
from ledgerloom.session import session_settings
from ledgerloom.sources.concept_map import build_concept_map
from ledgerloom.sources.volumes import list_landed_volumes
from ledgerloom.storage.half_years import HalfYearTable
from ledgerloom.storage.warehouse import Warehouse
from ledgerloom.streaming.filings import ingest_landing_folder
from tests.support import (
    accounts_zip,
    assert_same_rows,
    list_data_files,
    land_volumes,
    collect_rows,
    table,
    values,
    make_volumes_df,
    count_shuffles_with_column,
)

TODAY = date(2025, 3, 17)


def make_filings_df(spark, *filings):
    columns = (
        "registered_number",
        "balance_sheet_date",
        "current_assets",
        "store_year",
    )
    rows = [
        {**dict(zip(columns, filing)), "filing_seq": seq, "store_half": "H1"}
        for seq, filing in enumerate(filings)
    ]
    return table(spark, "filings", rows)


def feed(spark, *filings):
    metadata = {
        "run_code": "2025-03-15",
        "received_at": datetime(2025, 3, 15, tzinfo=UTC),
    }
    return table(
        spark,
        "incoming_filings",
        [{**metadata, **row, "arrival_seq": seq} for seq, row in enumerate(filings)],
    )


def test_daily_ingest_is_idempotent_across_interruptions_and_reruns(
    spark, warehouse, concept_map, tmp_path
):
    warehouse.filings.replace(
        make_filings_df(
            spark, ("01", "2024-03-31", 1.0, 2024), ("02", "2020-03-31", 2.0, 2020)
        )
    )
    unaffected_files = list_data_files(f"{warehouse.filings.path}/store_year=2020")
    archives = {
        "v1/Accounts_Bulk_Data-2025-03-15.zip": accounts_zip(
            ("01", "31 March 2024"), ("03", None, 3), (), (" ",)
        ),
        "v2/Accounts_Bulk_Data-2025-03-15.zip": b"deliberately corrupt",
        "v1/Accounts_Bulk_Data-2025-03-14.zip": accounts_zip(("04", "2024-03-31", 4)),
    }
    volumes_df = list_landed_volumes(
        spark, land_volumes(tmp_path / "landing", archives)
    )
    with patch.object(
        HalfYearTable, "replace", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        ingest.ingest_day(warehouse, volumes_df, concept_map, TODAY)

    report = ingest.ingest_day(warehouse, volumes_df, concept_map, TODAY)
    received_counts = {HalfYear(2024, "H1"): 1, HalfYear(2025, "H1"): 1}
    assert report == ingest.IngestReport(
        ["2025-03-15"], [], 1, filing_merge.MergeReport(received_counts, rejected=2)
    )
    merged_df = warehouse.filings.read()
    assert values(merged_df, "registered_number", "current_assets") == [
        ("01", None),
        ("02", 2),
        ("03", 3),
    ]
    first_run_rows = collect_rows(merged_df)

    ingest.ingest_day(warehouse, volumes_df, concept_map, TODAY)
    assert_same_rows(warehouse.filings.read(), first_run_rows)
    assert values(warehouse.rejects.read(), "member_ord", "reject_reason") == [
        ([2], "no_number"),
        ([3], "no_number"),
    ]
    assert warehouse.unreadable_volumes.read().count() == 1
    assert (
        list_data_files(f"{warehouse.filings.path}/store_year=2020") == unaffected_files
    )


def test_periods_without_an_archive_are_reported_and_write_nothing(
    spark, warehouse, concept_map
):
    volumes_df = make_volumes_df(
        spark, {"v1/Accounts_Bulk_Data-2025-03-12.zip": accounts_zip(("01",))}
    )
    assert ingest.ingest_day(
        warehouse, volumes_df, concept_map, TODAY
    ).periods_without_data == ["2025-03-17"]
    backfill_report = ingest.ingest_months(
        warehouse, volumes_df, concept_map, 2024, [3, 1]
    )
    assert backfill_report.periods_without_data == ["2024-03", "2024-01"]
    assert not list_data_files(warehouse.root)


@pytest.mark.parametrize("months", [[], [0], [13]])
def test_backfill_rejects_empty_or_invalid_months(
    spark, warehouse, concept_map, months
):
    with pytest.raises(ValueError, match="month"):
        ingest.ingest_months(
            warehouse, make_volumes_df(spark, {}), concept_map, 2024, months
        )


def test_merge_preserves_extra_target_columns(spark, warehouse):
    warehouse.filings.replace(
        make_filings_df(spark, ("01", "2024-03-31", 1.0, 2024)).withColumn(
            "staff_costs", lit(9.0)
        )
    )
    filing_merge.merge_feed(
        warehouse, feed(spark, {"registered_number": "02", "period_end": "31.3.24"})
    )
    merged_df = warehouse.filings.read(extra_columns=True)
    assert values(merged_df, "registered_number", "staff_costs") == [
        ("01", 9.0),
        ("02", None),
    ]


def test_merge_does_not_overwrite_corrupt_partition(spark, warehouse):
    warehouse.filings.replace(make_filings_df(spark, ("01", "2024-03-31", 1.0, 2024)))
    Path(
        f"{warehouse.filings.path}/store_year=2024/store_half=H1/part-9.parquet"
    ).write_bytes(b"deliberately corrupt")
    files_before = list_data_files(warehouse.filings.path)
    ignore_corrupt_conf = {"spark.sql.files.ignoreCorruptFiles": "true"}
    with session_settings(spark, ignore_corrupt_conf), pytest.raises(
        Exception, match="part-9"
    ):
        filing_merge.merge_feed(
            warehouse,
            feed(spark, {"registered_number": "02", "period_end": "2024-03-31"}),
        )
    assert list_data_files(warehouse.filings.path) == files_before


def test_only_single_date_merge_deduplicates_filings_with_null_date_key(
    spark, tmp_path
):
    incoming_df = feed(
        spark,
        {"registered_number": "A", "period_end": "2024-01-31"},
        {"registered_number": "A", "period_end": "2024-02-29"},
        {"registered_number": "B", "balance_sheet_date": "2024-03-31"},
    )
    for job, expected_seqs in (
        (filing_merge.merge_feed, [0, 1, 2]),
        (filing_merge.merge_feed_on_one_date, [1, 2]),
    ):
        warehouse = Warehouse(spark, str(tmp_path / job.__name__))
        job(warehouse, incoming_df)
        assert values(warehouse.filings.read(), "arrival_seq") == expected_seqs


def test_rebuild_accounts_for_every_row_and_is_stable(spark, tmp_path):
    filings_df = make_filings_df(
        spark,
        ("01", "2024-03-31", 1.0, 2024),
        ("1", "31/03/2024", 2.0, 2019),
        ("n/a", None, 3.0, 2019),
    )
    first, second = (
        Warehouse(spark, str(tmp_path / name)) for name in ("first", "second")
    )
    filing_merge.rebuild_store(filings_df, first)
    rebuilt_df = first.filings.read(extra_columns=True)
    assert values(rebuilt_df, "filing_seq", "store_year", "moved", "merged_rows") == [
        (1, 2024, True, 2)
    ]
    assert values(first.rejects.read(), "filing_seq") == [2]

    filing_merge.rebuild_store(rebuilt_df, second)
    assert values(
        second.filings.read(extra_columns=True), "filing_seq", "moved", "merged_rows"
    ) == [(1, False, 1)]
    with pytest.raises(ValueError, match="already holds"):
        filing_merge.rebuild_store(filings_df, first)


@pytest.mark.parametrize(
    "loaders", ["feed stream", "feed batch", "batch feed", "stream feed"]
)
def test_later_load_takes_precedence_across_loaders(
    spark, warehouse, concept_map, tmp_path, loaders
):
    def run_loader(loader, filings):
        landing_dir = land_volumes(
            tmp_path / loader,
            {"Accounts_Bulk_Data-2025-03-16.zip": accounts_zip(*filings)},
        )
        if loader == "feed":
            columns = ("registered_number", "balance_sheet_date", "current_assets")
            filing_merge.merge_feed(
                warehouse,
                feed(spark, *(dict(zip(columns, filing)) for filing in filings)),
            )
        elif loader == "batch":
            ingest.ingest_day(
                warehouse, list_landed_volumes(spark, landing_dir), concept_map, TODAY
            )
        else:
            ingest_landing_folder(landing_dir, concept_map, warehouse)

    first_loader, second_loader = loaders.split()
    original_filings = [("01", "2024-03-31", 1.0), ("002", "2024-03-31", 1.0)]
    warehouse.filings.replace(make_filings_df(spark, ("03", "2024-03-31", 0.0, 2024)))
    run_loader(first_loader, original_filings)
    run_loader(second_loader, [("01", "2024-03-31", 2.0), ("2", "2024-03-31", 2.0)])
    run_loader(first_loader, original_filings)
    filings_df = warehouse.filings.read()
    assert values(filings_df, "filing_seq", "registered_number") == [
        (0, "03"),
        (2, "002"),
        (3, "01"),
        (4, "2"),
    ]
    assert values(get_latest_filings(filings_df), "company_key", "current_assets") == [
        ("1", 2),
        ("2", 2),
        ("3", 0),
    ]


def test_merge_into_deduplicated_partition_shuffles_only_batch_keys(
    spark, warehouse, large_inputs
):
    def merge_batch(*numbers):
        rows = (
            {
                "registered_number": number,
                "period_end": "2024-03-31",
                "current_assets": 5.0,
            }
            for number in numbers
        )
        filing_merge.merge_feed(warehouse, feed(spark, *rows))

    existing_df = make_filings_df(
        spark, *((str(number % 50), "2024-03-31", 1.0, 2024) for number in range(60))
    )
    warehouse.filings.replace(existing_df)
    merge_batch("1")
    original_replace = HalfYearTable.replace
    captured = []

    def replace_spy(store, ranked, unchanged, **kwargs):
        captured.extend(
            [
                values(ranked, "registered_number"),
                unchanged.count(),
                count_shuffles_with_column(unchanged, "debtors"),
            ]
        )
        original_replace(store, ranked, unchanged, **kwargs)

    with patch.object(HalfYearTable, "replace", replace_spy):
        merge_batch("2", "new")
    assert captured == [["2", "new"], 49, 0]
    assert values(warehouse.filings.read(), "current_assets") == [1.0] * 48 + [5.0] * 3
    warehouse.filings.append(existing_df, [HalfYear(2024, "H1")])
    merge_batch("3")
    assert warehouse.filings.read().count() == 51


def test_batch_is_rejected_when_concept_map_matches_no_company_number(
    spark, warehouse, concept_map, tmp_path
):
    archives = [
        accounts_zip(("01234567", "2024-03-31"), (" ",), (None, "n/a"), ()),
        accounts_zip(()),
        b"deliberately corrupt",
    ]
    landing_dir = land_volumes(
        tmp_path / "in",
        {
            f"{i}/Accounts_Bulk_Data-2025-03-15.zip": archive
            for i, archive in enumerate(archives)
        },
    )
    volumes_df = list_landed_volumes(spark, landing_dir)
    wrong_map = build_concept_map(spark, {"company_id": ["other:Number"]})
    expected_rest = [("no_facts", 0, 0, 0, []), ("unreadable", 0, 0, 0, [])]
    for candidate_map, expected_first in (
        (concept_map, ("ok", 3, 2, 1, [])),
        (wrong_map, ("map_mismatch", 3, 0, 0, ["bus:Number"])),
    ):
        report = validate_concept_map(volumes_df, candidate_map)
        assert [row[1:] for row in values(report.volumes, *report.volumes.columns)] == [
            expected_first,
            *expected_rest,
        ]
        assert (report.refused, report.proposed_concepts) == (
            candidate_map is wrong_map,
            expected_first[-1],
        )

    with pytest.raises(RefusedBatchError, match="bus:Number"):
        ingest.ingest_day(warehouse, volumes_df, wrong_map, TODAY)
    assert not list_data_files(warehouse.root)
    ingest_landing_folder(landing_dir, wrong_map, warehouse)
    assert values(warehouse.quarantine.read(), "proposed_concepts") == [["bus:Number"]]
    assert not warehouse.filings.exists()
    assert values(warehouse.rejects.read(), "tagged") == [
        False
    ], "only the volume without facts is not held"
    ingest_landing_folder(landing_dir, concept_map, warehouse)
    assert values(warehouse.filings.read(), "registered_number") == ["01234567"]
    with pytest.raises(ValueError, match="company_id"):
        build_concept_map(spark, {})


def test_catch_up_is_idempotent_after_interruption(spark, warehouse, concept_map):
    def make_archive(*numbers):
        return accounts_zip(*((number, "2024-03-31") for number in numbers))

    archives = {
        "Accounts_Monthly_Data-May2024.zip": make_archive("m", "f", "d", None),
        "Accounts_Bulk_Data-2019-01-05.zip": make_archive("d", "later", None),
        "Accounts_Bulk_Data-2025-03-17.zip": make_archive("later"),
        "Accounts_Bulk_Data-2025-03-18.zip": make_archive("future"),
        "broken/Accounts_Bulk_Data-2025-03-17.zip": b"deliberately corrupt",
    }
    pending_df = feed(
        spark,
        *(
            {"registered_number": number, "period_end": "2024-03-31"}
            for number in ("f", "d", None)
        ),
    )
    args = (
        warehouse,
        make_volumes_df(spark, archives),
        concept_map,
        2024,
        [5],
        pending_df,
        TODAY,
    )
    with patch.object(
        HalfYearTable, "replace", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        ingest.catch_up_store(*args)
    new_loads = [
        ("monthly", 3),
        ("feed", 2),
        ("daily 2019-01-05", 2),
        ("daily 2025-03-17", 1),
    ]
    for expected in (new_loads, []):
        report = ingest.catch_up_store(*args)
        assert values(
            warehouse.filings.read(), "filing_seq", "registered_number", "loaded_by"
        ) == [
            (0, "m", "monthly"),
            (3, "f", "feed"),
            (5, "d", "daily"),
            (7, "later", "daily"),
        ]
        assert [
            (load.name, *load.received.values()) for load in report.merged.loads
        ] == expected
        assert (report.unreadable_volumes, warehouse.rejects.read().count()) == (1, 3)
