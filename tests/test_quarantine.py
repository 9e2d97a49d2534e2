"""Volumes that do not match the concept map are quarantined without blocking others and load once the map is fixed."""

from pathlib import Path

import pytest

from ledgerloom.jobs import ingest
from ledgerloom.jobs.quarantine import (
    list_daily_documents,
    load_daily_volumes,
    with_outcomes,
)
from ledgerloom.sources.volumes import list_landed_volumes, stream_landed_volumes
from ledgerloom.storage.warehouse import Warehouse
from ledgerloom.streaming.filings import ingest_daily_archives
from tests.brute_force import TODAY
from tests.support import (
    make_accounts_document,
    list_data_files,
    land_volumes,
    crash_at_move,
    values,
    make_zip,
)

MISFIT, MIXED, SOUND, BROKEN = (
    f"Accounts_Bulk_Data-2025-03-{day}.zip" for day in (13, 14, 15, 16)
)


def make_current_document(number, assets):
    return f"{number}.html", make_accounts_document(number, "2024-03-31", assets)


def make_legacy_document(number, assets):
    """Build a document whose company number is tagged with a concept missing from the stale map."""
    return f"old-{number}.html", make_accounts_document(
        number, "2024-03-31", assets
    ).replace("bus:Number", "old:Number")


CONTENTS = {
    MISFIT: make_zip(
        make_legacy_document("00100001", 1),
        make_legacy_document("00100002", 1),
        ("empty.html", ""),
    ),
    MIXED: make_zip(
        make_legacy_document("00100003", 2),
        (
            "in.zip",
            make_zip(
                make_current_document("00100003", 3),
                make_current_document("00100004", 3),
                make_legacy_document("00100004", 4),
            ),
        ),
        make_current_document(" ", 0),
    ),
    SOUND: make_zip(make_current_document("00100001", 5), ("empty.html", "")),
    BROKEN: b"deliberately corrupt",
}
EXPECTED_WITH_STALE_MAP = {
    "store": [("00100001", 5), ("00100003", 3), ("00100004", 3)],
    "rejects": [(MIXED, [0]), (MIXED, [1, 2]), (MIXED, [2]), (SOUND, [1])],
    "held": [MISFIT],
}
EXPECTED_WITH_FULL_MAP = {
    "store": [("00100001", 5), ("00100002", 1), ("00100003", 3), ("00100004", 4)],
    "rejects": [(MISFIT, [2]), (MIXED, [2]), (SOUND, [1])],
    "held": [],
}


@pytest.fixture
def stale_map(concept_map):
    return concept_map.filter("NOT concept <=> 'old:Number'")


@pytest.fixture
def landing(tmp_path):
    return land_volumes(tmp_path / "landing", CONTENTS)


def read_warehouse_state(warehouse):
    rejects = values(warehouse.rejects.read(), "zip_url", "member_ord")
    return {
        "store": values(
            warehouse.filings.read(), "registered_number", "current_assets"
        ),
        "rejects": [(Path(url).name, member_ord) for url, member_ord in rejects],
        "held": [
            Path(url).name for url in values(warehouse.quarantine.read(), "zip_url")
        ],
    }


def counts(report):
    return (
        report.loaded_volumes,
        report.held_volumes,
        report.reopened_volumes,
        report.unreadable_volumes,
    )


def test_replay_reads_only_failed_documents_and_ranks_them_in_source_order(
    spark, warehouse, landing, stale_map, concept_map
):
    def make_inaccessible(*names):
        """Rename the files so the volumes stay listed but opening one fails the job."""
        for name in names:
            Path(landing, name).rename(Path(landing, f"{name}.locked"))

    volumes = list_landed_volumes(spark, landing)
    documents = list_daily_documents(volumes)
    assert set(values(with_outcomes(warehouse, documents), "outcome")) == {"waiting"}
    assert counts(load_daily_volumes(warehouse, volumes, stale_map)) == (2, 1, 0, 1)
    assert read_warehouse_state(warehouse) == EXPECTED_WITH_STALE_MAP
    assert values(
        warehouse.quarantine.read(), "tagged_documents", "proposed_concepts"
    ) == [(2, ["old:Number"])]

    make_inaccessible(SOUND, BROKEN)
    replay_report = load_daily_volumes(warehouse, volumes, concept_map)
    assert (counts(replay_report), replay_report.merged.total_received) == (
        (1, 0, 1, 1),
        4,
    )
    assert read_warehouse_state(warehouse) == EXPECTED_WITH_FULL_MAP
    outcomes = [
        outcome
        for *_, outcome in values(
            with_outcomes(warehouse, documents), "zip_url", "doc_no", "outcome"
        )
    ]
    assert outcomes == [
        *("superseded", "stored", "rejected"),
        *("superseded", "stored", "superseded", "stored", "rejected"),
        *("stored", "rejected"),
    ]

    make_inaccessible(MISFIT, MIXED)
    files_before = list_data_files(warehouse.root)
    map_without_debtors = concept_map.filter("field_name != 'debtors'")
    assert counts(load_daily_volumes(warehouse, volumes, map_without_debtors)) == (
        0,
        0,
        0,
        1,
    )
    assert list_data_files(warehouse.root) == files_before


def test_streaming_one_volume_at_a_time_matches_batch_load(
    spark, warehouse, tmp_path, stale_map
):
    for name in (MISFIT, SOUND, MIXED):
        stream = stream_landed_volumes(
            spark, land_volumes(tmp_path / "landing", {name: CONTENTS[name]})
        )
        ingest_daily_archives(stream, stale_map, warehouse)
    assert read_warehouse_state(warehouse) == EXPECTED_WITH_STALE_MAP


def test_rerun_after_crash_does_not_lose_or_duplicate_rows(
    spark, warehouse, landing, stale_map, concept_map
):
    volumes = list_landed_volumes(spark, landing)
    for crash_step, active_map, expected in (
        (3, stale_map, EXPECTED_WITH_STALE_MAP),
        (5, concept_map, EXPECTED_WITH_FULL_MAP),
    ):
        with crash_at_move(crash_step), pytest.raises(InterruptedError):
            load_daily_volumes(warehouse, volumes, active_map)
        assert counts(
            load_daily_volumes(Warehouse(spark, warehouse.root), volumes, active_map)
        ) == (0, 0, 0, 1)
        assert read_warehouse_state(warehouse) == expected
    assert (
        warehouse.applied_volumes.read().count(),
        warehouse.unreadable_volumes.read().count(),
    ) == (3, 1)


def test_volume_has_one_quarantine_entry_until_released(
    spark, warehouse, tmp_path, stale_map
):
    volumes = list_landed_volumes(
        spark, land_volumes(tmp_path / "landing", {MISFIT: CONTENTS[MISFIT]})
    )
    for active_map in (stale_map, stale_map.replace("bus:Number", "other:Number")):
        assert counts(load_daily_volumes(warehouse, volumes, active_map)) == (
            0,
            1,
            0,
            0,
        )
    assert read_warehouse_state(warehouse) == {
        "store": [],
        "rejects": [],
        "held": [MISFIT],
    }
    load_daily_volumes(warehouse, volumes, active_map, check_map=False)
    assert read_warehouse_state(warehouse) == {
        "store": [],
        "rejects": [(MISFIT, [index]) for index in range(3)],
        "held": [],
    }


def test_volume_loaded_by_another_job_is_removed_from_quarantine(
    spark, warehouse, tmp_path, stale_map, concept_map
):
    volumes = list_landed_volumes(
        spark, land_volumes(tmp_path / "landing", {MISFIT: CONTENTS[MISFIT]})
    )
    load_daily_volumes(warehouse, volumes, stale_map)
    ingest.ingest_day(warehouse, volumes, concept_map, TODAY)
    assert read_warehouse_state(warehouse) == {
        "store": [("00100001", 1), ("00100002", 1)],
        "rejects": [(MISFIT, [2])],
        "held": [],
    }
