"""Tests for auditing, compacting and rebuilding a warehouse loaded by multiple runs."""

import shutil
from pathlib import Path

import pytest

from ledgerloom.cli import main
from ledgerloom.jobs.filing_merge import merge_feed, upsert_filings
from ledgerloom.jobs.ingest import ingest_months
from ledgerloom.jobs.intake import get_new_arrivals
from ledgerloom.jobs.quarantine import load_daily_volumes
from ledgerloom.jobs.upkeep import audit_control_tables, compact_control_tables
from ledgerloom.plans.loading import audit_store
from ledgerloom.storage.commits import ConflictError
from ledgerloom.storage.warehouse import Warehouse
from tests.support import (
    accounts_zip,
    assert_same_rows,
    list_data_files,
    crash_at_move,
    table,
    values,
    make_volumes_df,
    make_zip,
)
from tests.test_change_log import DAILY, DAY, assets, feed

ARRIVALS = [
    (1, "007", DAY, 1.0),
    (2, "8", DAY, 2.0),
    (3, None, DAY, 3.0),
    (4, "7", DAY, 4.0),
    (5, "n/a", DAY, 5.0),
]
LANDED = {
    DAILY: accounts_zip(("8", DAY, 80)),
    f"misfit/{DAILY}": accounts_zip((None, DAY, 1)),
    f"broken/{DAILY}": b"deliberately corrupt",
    "archive/Accounts_Monthly_Data-JanuaryToDecember2009.zip": make_zip(
        ("Accounts_Bulk_Data-2009-01-05.zip", accounts_zip(("9", "2008-03-31", 9)))
    ),
}


@pytest.fixture(scope="module")
def loaded(spark, concept_map, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("loaded")))
    merge_feed(warehouse, feed(spark, *ARRIVALS))
    load_daily_volumes(warehouse, make_volumes_df(spark, LANDED), concept_map)
    ingest_months(warehouse, make_volumes_df(spark, LANDED), concept_map, 2009, [1])
    entry = {"registered_number": "7", "store_year": 2024, "store_half": "H1"}
    warehouse.register.replace(table(spark, "company_register", [entry]))
    warehouse.seen_ids.add(table(spark, "seen_ids", [{"company_id": "7"}]))
    return warehouse


def copy_warehouse(target, source, without=()):
    shutil.copytree(source.root, target.root, ignore=shutil.ignore_patterns(*without))


def get_audit_failures(warehouse):
    return dict(
        values(audit_control_tables(warehouse).filter("failed > 0"), "rule", "failed")
    )


def test_loaded_warehouse_passes_all_audit_rules(loaded):
    assert values(
        audit_control_tables(loaded), "rule", "checked", "failed", "example"
    ) == [
        ("arrival_applied_once", 5, 0, None),
        ("arrival_is_recorded", 3, 0, None),
        ("filing_is_logged", 5, 0, None),
        ("run_is_listed", 3, 0, None),
        ("volume_applied_once", 2, 0, None),
        ("volume_is_recorded", 2, 0, None),
        ("winner_is_stored", 5, 0, None),
    ]


def test_full_table_catch_up_passes_all_audit_rules(spark, data_dir):
    audit_results = audit_store(spark, data_dir).collect()
    assert (
        audit_results
        and [result for result in audit_results if result.failed or not result.checked]
        == []
    )


def test_audit_detects_missing_directories(loaded, warehouse):
    copy_warehouse(warehouse, loaded, without=["store_year=2008", "applied_*", "runs"])
    failed_rules = (
        "arrival_is_recorded, run_is_listed, volume_is_recorded, winner_is_stored"
    )
    with pytest.raises(SystemExit, match=f": {failed_rules}$"):
        main(["audit", "--warehouse", warehouse.root])


def test_audit_detects_duplicate_files_and_missing_change_log(loaded, warehouse):
    copy_warehouse(warehouse, loaded, without=["changes"])
    for path in list(Path(warehouse.root).glob("applied_*/part-*")):
        shutil.copy(path, path.with_name(f"again-{path.name}"))
    assert get_audit_failures(warehouse) == {
        "arrival_applied_once": 5,
        "volume_applied_once": 2,
        "filing_is_logged": 5,
    }


def test_audit_passes_when_load_crashes_after_commit(spark, loaded, warehouse):
    copy_warehouse(warehouse, loaded)
    with crash_at_move(1), pytest.raises(InterruptedError):
        merge_feed(warehouse, feed(spark, (6, "8", DAY, 6.0)))
    assert assets(warehouse)["8"] == 6 and not get_audit_failures(warehouse)


def test_concurrent_loads_do_not_lose_filings(spark, warehouse):
    conflicting_feed = feed(spark, (1, "7", DAY, 1.0))
    with pytest.raises(ConflictError), warehouse.begin_run() as run:
        upsert_filings(run, get_new_arrivals(run, conflicting_feed))
        merge_feed(warehouse, feed(spark, (2, "8", DAY, 2.0)))
    assert merge_feed(warehouse, conflicting_feed).run_no == 2
    assert assets(warehouse) == {"7": 1, "8": 2} and not get_audit_failures(warehouse)


def test_compaction_preserves_rows_when_interrupted(loaded, warehouse):
    copy_warehouse(warehouse, loaded)
    with crash_at_move(2), pytest.raises(InterruptedError):
        compact_control_tables(warehouse)
    main(["compact", "--warehouse", warehouse.root])
    for name in (
        "runs",
        "changes",
        "applied_volumes",
        "applied_arrivals",
        "rejects",
        "quarantine",
    ):
        assert_same_rows(getattr(warehouse, name).read(), getattr(loaded, name).read())
        assert len(list_data_files(getattr(warehouse, name).path)) == 1


def test_loads_resume_after_rebuild_without_reintroducing_duplicates(
    spark, loaded, warehouse, concept_map
):
    main(["rebuild", "--warehouse", loaded.root, "--out", warehouse.root])
    assert values(warehouse.rejects.read(), "arrival_seq") == [3, 5]
    for name in ("register", "seen_ids", "quarantine", "unreadable_volumes"):
        assert_same_rows(getattr(warehouse, name).read(), getattr(loaded, name).read())

    assert (
        load_daily_volumes(
            warehouse, make_volumes_df(spark, LANDED), concept_map
        ).merged.run_no
        is None
    )
    report = merge_feed(warehouse, feed(spark, *ARRIVALS, (6, "8", DAY, 6.0)))
    assert (report.run_no, report.total_received) == (4, 1)
    assert report.numbers.start > max(values(loaded.changes.read(), "filing_seq"))
    assert assets(warehouse) == {"7": 4, "8": 6, "9": 9} and not get_audit_failures(
        warehouse
    )
