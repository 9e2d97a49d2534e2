"""Tests for the output, reports and crash recovery of the jobs that populate the register."""

import json
from datetime import UTC, date, datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, raise_error, when

from ledgerloom.jobs import register_fill
from ledgerloom.jobs.daily import run_day
from ledgerloom.periods import HalfYear
from ledgerloom.storage.append_only import AppendOnlyTable
from ledgerloom.storage.half_years import HalfYearTable
from ledgerloom.storage.scratch import materialize
from tests.support import (
    accounts_zip,
    assert_same_rows,
    list_data_files,
    collect_rows,
    table,
    values,
    make_volumes_df,
    count_shuffles_with_column,
    make_zip,
)

TODAY = date(2025, 3, 17)
NAME = "entity_current_legal_name"


@pytest.fixture
def filed(spark, warehouse):
    """A warehouse with five filers, of which only the first is registered."""
    partition = {"store_year": 2024, "store_half": "H1"}
    numbers = ["00100001", " 100002", "00100003", "00100004", "00100005"]
    rows = [
        {**partition, "filing_seq": seq, "registered_number": number}
        for seq, number in enumerate(numbers)
    ]
    warehouse.filings.replace(table(spark, "filings", rows))
    entry = {**partition, "entry_seq": 0, "registered_number": "100001", NAME: "Stored"}
    warehouse.register.replace(table(spark, "company_register", [entry]))
    return warehouse


@pytest.fixture
def responses(spark):
    """Mock API responses: profiles for all filers but the last, plus a search hit and officers for the third."""
    bodies = [
        (
            f"0010000{n}",
            "profile",
            {"company_name": "Fetched", "company_status": "active"},
        )
        for n in "12349"
    ]
    bodies += [
        (
            "00100003",
            "search",
            {"items": [{"company_number": "00100003", "company_status": "dissolved"}]},
        ),
        ("00100003", "officers", {"items": [{"name": "DOE, Jo"}]}),
    ]
    metadata = {
        "http_status": 200,
        "start_index": 0,
        "fetched_at": datetime(2025, 3, 1, tzinfo=UTC),
    }
    rows = [
        {
            **metadata,
            "response_id": index,
            "requested_id": number,
            "endpoint": endpoint,
            "body_text": json.dumps(body),
        }
        for index, (number, endpoint, body) in enumerate(bodies)
    ]
    return table(spark, "api_responses", rows)


def counts(report):
    return (
        report.needed,
        report.from_snapshot,
        report.from_profiles,
        report.failed_lookups,
        report.register_size,
    )


def test_refresh_prefers_snapshot_and_reruns_fill_only_missing_entries(
    spark, filed, responses
):
    snapshot_zip = make_zip(
        ("list.csv", "CompanyNumber,CompanyName\n00100001,Listed\n00100002,Listed\n")
    )
    snapshots = make_volumes_df(
        spark, {"BasicCompanyDataAsOneFile-2025-02-01.zip": snapshot_zip}
    )
    capped_report = register_fill.refresh_register(
        filed, snapshots, responses, TODAY, lookup_cap=1, use_search_hits=False
    )
    assert counts(capped_report) == (4, 1, 1, 0, 3)
    assert counts(
        register_fill.refresh_register(filed, snapshots, responses, TODAY)
    ) == (2, 0, 1, 1, 4)
    assert values(
        filed.register.read(), "registered_number", NAME, "company_status"
    ) == [
        (" 100002", "Listed", None),
        ("00100003", "Fetched", "active"),
        ("00100004", "Fetched", "active"),
        ("100001", "Stored", None),
    ]
    files_before = list_data_files(filed.root)
    assert counts(
        register_fill.refresh_register(filed, snapshots, responses, TODAY)
    ) == (1, 0, 0, 1, 4)
    assert list_data_files(filed.root) == files_before


def test_refresh_falls_back_to_profiles_when_snapshot_is_unreadable(
    spark, filed, responses
):
    snapshots = make_volumes_df(
        spark, {"BasicCompanyDataAsOneFile-2025-03-01.zip": b"deliberately corrupt"}
    )
    assert counts(
        register_fill.refresh_register(filed, snapshots, responses, TODAY)
    ) == (4, 0, 3, 1, 4)


def test_bulk_fill_reports_half_years_without_filings(filed, responses):
    requested_periods = [HalfYear(2024, "H1"), HalfYear(2019, "H2")]
    report = register_fill.fill_from_profiles(filed, responses, requested_periods)
    assert (counts(report), report.half_years_without_filings) == (
        (4, 0, 3, 1, 4),
        requested_periods[1:],
    )
    assert list(filed.register.saved_half_years()) == requested_periods[:1]
    assert register_fill.fill_from_profiles(filed, responses).added.isEmpty()


@pytest.mark.parametrize("job", ["fill", "refresh"])
def test_keys_without_profiles_do_not_block_capped_runs(spark, filed, responses, job):
    responses = responses.filter("requested_id >= '00100004'")
    for _ in range(2):
        if job == "fill":
            register_fill.fill_from_profiles(filed, responses, cap=2)
        else:
            register_fill.refresh_register(
                filed, make_volumes_df(spark, {}), responses, TODAY, lookup_cap=2
            )
    assert values(filed.register.read(), NAME) == ["Fetched", "Stored"]


def test_daily_run_recovers_from_crash_before_seen_ids_are_saved(
    spark, filed, responses, concept_map
):
    volumes = make_volumes_df(
        spark,
        {
            "Accounts_Bulk_Data-2025-03-17.zip": accounts_zip(
                ("00100009", "2024-12-31", 9)
            )
        },
    )
    with patch.object(
        AppendOnlyTable, "add", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        run_day(filed, volumes, concept_map, responses, TODAY)
    register_after_crash = collect_rows(filed.register.read())

    result_df = run_day(filed, volumes, concept_map, responses, TODAY)
    assert values(result_df, "company_id", "filing_is_new", NAME, "entry_is_new") == [
        ("100009", True, "Fetched", True)
    ]
    assert_same_rows(filed.register.read(), register_after_crash)
    assert dict(values(filed.register.read(), "registered_number", "officers"))[
        "00100003"
    ] == ["DOE, Jo"]
    assert values(filed.seen_ids.read(), "company_id") == [
        "00100001",
        "00100003",
        "00100004",
        "00100009",
    ]

    files_before = list_data_files(filed.root)
    assert register_fill.sync_new_filers(filed, responses, TODAY).isEmpty()
    assert list_data_files(filed.root) == files_before


def test_unreadable_seen_ids_table_is_treated_as_empty(filed, responses):
    Path(filed.seen_ids.path).mkdir()
    Path(filed.seen_ids.path, "part-0.parquet").write_bytes(b"deliberately corrupt")
    assert register_fill.sync_new_filers(filed, responses, TODAY).count() == 3
    assert filed.seen_ids.read().count() == 3


def test_merge_profiles_is_idempotent(filed, responses):
    assert register_fill.merge_profiles(filed, responses) == {HalfYear(2025, "H1"): 5}
    rows_after_first_merge = collect_rows(filed.register.read())
    register_fill.merge_profiles(filed, responses)
    assert_same_rows(filed.register.read(), rows_after_first_merge)


def test_sync_parses_only_responses_for_unseen_ids(spark, filed, responses):
    filed.seen_ids.add(table(spark, "seen_ids", [{"company_id": "00100001"}]))
    is_unseen_filer = col("requested_id").isin("00100003", "00100004")
    guarded_body = when(is_unseen_filer, col("body_text")).otherwise(
        raise_error("a body was read in vain")
    )
    guarded_responses = materialize(responses, "responses").withColumn(
        "body_text", guarded_body
    )
    synced_df = register_fill.sync_new_filers(filed, guarded_responses, TODAY)
    assert values(synced_df, "registered_number", "company_status") == [
        ("00100003", "dissolved"),
        ("00100004", "active"),
    ]


def test_register_merge_shuffles_only_batch_keys_and_duplicate_keys(
    spark, filed, responses, large_inputs
):
    def add_entries(*numbers):
        base_row = {"store_year": 2025, "store_half": "H1", NAME: "Stored"}
        rows = [
            {**base_row, "entry_seq": seq, "registered_number": number}
            for seq, number in enumerate(numbers)
        ]
        filed.register.append(
            table(spark, "company_register", rows), [HalfYear(2025, "H1")]
        )

    def merge_and_get_ranked_keys(number):
        original_replace = HalfYearTable.replace
        ranked_keys = []

        def spy_replace(register, rows, unchanged, **options):
            assert not count_shuffles_with_column(unchanged, NAME)
            ranked_keys.extend(values(rows, "registered_number"))
            original_replace(register, rows, unchanged, **options)

        with patch.object(HalfYearTable, "replace", spy_replace):
            register_fill.merge_profiles(
                filed, responses.filter(col("requested_id") == number)
            )
        return ranked_keys

    add_entries(
        "00100001", "00100002", "twice", "twice", None, None, *map(str, range(50))
    )
    assert merge_and_get_ranked_keys("00100001") == [None, "00100001", "twice"]
    assert merge_and_get_ranked_keys("00100009") == ["00100009"]
    add_entries("7")
    assert merge_and_get_ranked_keys("00100002") == ["00100002", "7"]
    assert (
        values(filed.register.read([HalfYear(2025, "H1")]), NAME)
        == ["Fetched"] * 3 + ["Stored"] * 52
    )
