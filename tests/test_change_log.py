"""Incremental runs apply each volume and feed record exactly once and record changes in the change log."""

from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, lit

from ledgerloom.jobs import ingest, intake
from ledgerloom.jobs.filing_merge import merge_feed
from ledgerloom.operators.facts import filings_from_facts
from ledgerloom.sources.archives import UnpackOptions, parse_documents
from ledgerloom.sources.volumes import list_landed_volumes
from ledgerloom.storage.half_years import HalfYearTable
from ledgerloom.storage.scratch import materialize
from tests.brute_force import TODAY
from tests.support import (
    make_accounts_document,
    accounts_zip,
    list_data_files,
    land_volumes,
    crash_at_move,
    table,
    values,
    make_volumes_df,
    count_shuffles_with_column,
    make_zip,
)

DAILY = "Accounts_Bulk_Data-2025-03-15.zip"
MONTHLY = "Accounts_Monthly_Data-May2024.zip"
DAY = "2024-03-31"


def feed(spark, *arrivals):
    """Build a feed DataFrame from (arrival sequence, company number, balance sheet date, assets) tuples."""
    columns = (
        "arrival_seq",
        "registered_number",
        "balance_sheet_date",
        "current_assets",
    )
    metadata = {"run_code": "2025-02", "received_at": datetime(2025, 2, 20, tzinfo=UTC)}
    return table(
        spark,
        "incoming_filings",
        [metadata | dict(zip(columns, arrival)) for arrival in arrivals],
    )


def assets(warehouse):
    return dict(values(warehouse.filings.read(), "registered_number", "current_assets"))


def changes(warehouse):
    return values(
        warehouse.changes.read(),
        "run_no",
        "registered_number",
        "loaded_by",
        "previous_loaded_by",
    )


def with_read_counter(df, counter):
    """Wrap a DataFrame so that every read adds its row count to an accumulator."""

    def count_rows(batches):
        for batch in batches:
            counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def test_second_catch_up_preserves_amendments_and_reads_only_new_volumes(
    spark, warehouse, concept_map, tmp_path
):
    def catch_up(volumes, *arrivals):
        return ingest.catch_up_store(
            warehouse, volumes, concept_map, 2024, [5], feed(spark, *arrivals), TODAY
        ).merged

    landed = {
        DAILY: accounts_zip(("a", DAY, 999), ()),
        f"archive/{MONTHLY}": accounts_zip(("m", "2020-03-31", 1)),
    }
    feed_rows = [(10, "a", DAY, 1.0), (11, None, DAY, 1.0)]
    catch_up(
        list_landed_volumes(spark, land_volumes(tmp_path / "in", landed)), *feed_rows
    )
    amended_files = list_data_files(f"{warehouse.filings.path}/store_year=2024")

    preferred = {MONTHLY: accounts_zip(("a", DAY, 2), ("b", "2021-03-31", 2))}
    volumes = list_landed_volumes(spark, land_volumes(tmp_path / "in", preferred))
    for name in landed:
        Path(tmp_path, "in", name).rename(Path(tmp_path, "in", f"{name}.locked"))
    feed_rows += [(12, "a", DAY, 3.0), (13, "b", "2021-03-31", 3.0), feed_rows[1]]
    second_run = catch_up(volumes, *feed_rows)
    assert (second_run.run_no, second_run.total_received, second_run.rejected) == (
        2,
        4,
        0,
    )
    assert assets(warehouse) == {"a": 999, "b": 3, "m": 1}
    assert changes(warehouse) == [
        (1, "a", "daily", None),
        (1, "m", "monthly", None),
        (2, "b", "feed", None),
    ]
    assert list_data_files(f"{warehouse.filings.path}/store_year=2024") == amended_files
    assert warehouse.rejects.read().count() == 2

    files_before = list_data_files(warehouse.root)
    assert (
        catch_up(volumes, *feed_rows).run_no is None
        and list_data_files(warehouse.root) == files_before
    )


def test_out_of_order_arrival_is_applied_without_overwriting_newer_records(
    spark, warehouse, concept_map
):
    def catch_up(*arrivals):
        ingest.catch_up_store(
            warehouse,
            make_volumes_df(spark, {}),
            concept_map,
            2024,
            [5],
            feed(spark, *arrivals),
            TODAY,
        )

    catch_up((1, "b", DAY, 1.0), (9, "a", DAY, 9.0))
    catch_up((5, "a", DAY, 5.0), *[(6, "b", DAY, 1.0)] * 2, (9, "a", DAY, 9.0))
    assert assets(warehouse) == {"a": 9, "b": 1}
    second_run_changes = warehouse.changes.read().filter("run_no = 2")
    assert values(
        second_run_changes, "change_kind", "arrival_seq", "previous_arrival_seq"
    ) == [("replaced", 6, 1)]
    assert values(warehouse.applied_arrivals.read(), "arrival_seq", "run_no") == [
        (1, 1),
        (5, 2),
        (6, 2),
        (9, 1),
    ]


def test_incremental_catch_up_scans_feed_and_store_twice(
    spark, warehouse, concept_map, large_inputs
):
    arrivals = [(seq, str(seq % 40), DAY, 1.0) for seq in range(45)]
    merge_feed(warehouse, feed(spark, *arrivals[:40]))
    feed_counter = spark.sparkContext.accumulator(0)
    store_counter = spark.sparkContext.accumulator(0)
    incoming = with_read_counter(
        materialize(feed(spark, *arrivals), "feed"), feed_counter
    )
    volumes = make_volumes_df(spark, {DAILY: accounts_zip(("a", DAY, 9))})
    read = HalfYearTable.read
    with patch.object(
        HalfYearTable,
        "read",
        lambda *args, **kwargs: with_read_counter(read(*args, **kwargs), store_counter),
    ):
        ingest.catch_up_store(
            warehouse, volumes, concept_map, 2024, [5], incoming, TODAY
        )
    # Two scans each: the feed for late and new rows, the store for conflicting and non-conflicting rows.
    assert (feed_counter.value, store_counter.value) == (2 * 45, 2 * 40)
    assert len(assets(warehouse)) == 41 and len(changes(warehouse)) == 46


def test_catch_up_handles_null_keys_duplicates_and_refetched_volume(
    spark, warehouse, concept_map
):
    def catch_up(landed, *arrivals):
        volumes = make_volumes_df(spark, landed)
        incoming = feed(spark, *arrivals)
        return ingest.catch_up_store(
            warehouse, volumes, concept_map, 2024, [5], incoming, TODAY
        ).merged.run_no

    # The corrupt volume is synthetic test data.
    landed = {MONTHLY: accounts_zip(("m", None, 1), ()), DAILY: b"no ZIP"}
    feed_rows = [(1, "a", None, 1.0), (2, None, None, None), (3, " ", DAY, 1.0)] * 2
    assert (
        catch_up(landed, *feed_rows) == 1
        and warehouse.unreadable_volumes.read().count() == 1
    )
    landed[DAILY] = accounts_zip(("b", None, 7))
    feed_rows += [(4, "a", "never", None), (5, "b", None, 5.0)] * 2
    assert [
        catch_up(landed, *feed_rows),
        catch_up(landed, *feed_rows),
        catch_up(landed),
    ] == [2, None, None]
    assert assets(warehouse) == {"a": None, "b": 7, "m": 1}
    first_run = [(1, "a", "feed", None), (1, "m", "monthly", None)]
    second_run = [(2, "a", "feed", "feed")]
    assert changes(warehouse) == [*first_run, *second_run, (2, "b", "daily", None)]
    assert values(warehouse.rejects.read(), "arrival_seq") == [None, 2, 3]
    assert values(warehouse.applied_arrivals.read(), "arrival_seq") == [1, 2, 3, 4, 5]
    assert warehouse.unreadable_volumes.read().isEmpty()


@pytest.mark.parametrize("kept", [[], [0], [3]])
def test_record_table_is_saved_if_any_partition_is_nonempty(spark, warehouse, kept):
    df = (
        spark.range(4, numPartitions=4)
        .toDF("arrival_seq")
        .filter(col("arrival_seq").isin(kept))
    )
    with warehouse.commits.begin() as commit:
        warehouse.applied_arrivals.append(df, commit)
    assert warehouse.applied_arrivals.is_saved() == bool(kept)
    assert values(warehouse.applied_arrivals.read(), "arrival_seq") == kept


def test_runs_interrupted_mid_commit_are_logged_once(spark, warehouse):
    arrivals = []
    for run, step in enumerate([0, 2, 4]):
        arrivals += [(2 * run, "a", DAY, float(run)), (2 * run + 1, None, DAY, 0.0)]
        with crash_at_move(step), pytest.raises(InterruptedError):
            merge_feed(warehouse, feed(spark, *arrivals))
        merge_feed(warehouse, feed(spark, *arrivals))
    assert changes(warehouse) == [
        (1, "a", "feed", None),
        (2, "a", "feed", "feed"),
        (3, "a", "feed", "feed"),
    ]
    assert (assets(warehouse), values(warehouse.rejects.read(), "arrival_seq")) == (
        {"a": 2},
        [1, 3, 5],
    )


def test_bundle_is_ingested_by_month_and_reloaded_on_request(
    spark, warehouse, concept_map
):
    def backfill(months, mapping, **options):
        return ingest.ingest_months(
            warehouse, volumes, mapping, 2009, months, **options
        ).merged.total_received

    daily_zips = [
        (f"Accounts_Bulk_Data-2009-0{month}-05.zip", accounts_zip((month, DAY, month)))
        for month in (1, 2, 3)
    ]
    volumes = make_volumes_df(
        spark,
        {
            "archive/Accounts_Monthly_Data-JanuaryToDecember2009.zip": make_zip(
                *daily_zips
            )
        },
    )
    assert (
        backfill([1], concept_map.filter("field_name != 'current_assets'"))
        == backfill([1, 2], concept_map)
        == 1
    )
    assert assets(warehouse) == {"1": None, "2": 2}
    assert backfill([1], concept_map, reload=True) == 1 and assets(warehouse) == {
        "1": 1,
        "2": 2,
    }


def test_new_rows_are_shuffled_twice(spark, warehouse, large_inputs):
    incoming = materialize(
        feed(spark, *((7 * n, str(n % 9), DAY, 1.0) for n in range(50))), "feed"
    )
    with patch.object(
        HalfYearTable, "replace", side_effect=InterruptedError
    ) as mock_replace:
        with patch(
            "ledgerloom.operators.ranking.materialize"
        ) as mock_materialize, pytest.raises(InterruptedError):
            merge_feed(warehouse, incoming)
    # The second shuffle repartitions the deduplicated rows by half-year.
    assert (
        count_shuffles_with_column(mock_replace.call_args.args[0], "debtors") == 1
        and not mock_materialize.called
    )


def test_arrival_seq_accepts_full_long_range_but_not_null(spark, warehouse):
    merge_feed(
        warehouse,
        feed(
            spark,
            (2**63 - 1, "a", DAY, 3.0),
            (-(2**63), "b", DAY, 1.0),
            (0, "a", DAY, 2.0),
        ),
    )
    assert values(warehouse.filings.read(), "filing_seq", "current_assets") == [
        (0, 1),
        (2, 3),
    ]
    with pytest.raises(Exception, match="needs an arrival_seq"):
        merge_feed(warehouse, feed(spark, (None, "c", DAY, 1.0)))


@pytest.mark.filterwarnings("ignore:Duplicate name")
@pytest.mark.parametrize("held_in", ["files", "cells"])
def test_positions_preserve_document_order_across_slices_and_nested_zips(
    spark, warehouse, concept_map, tmp_path, large_inputs, held_in
):
    def make_nested_zip(depth):
        document = ("a.html", make_accounts_document("01"))
        members = [
            document,
            ("b.html", make_accounts_document()),
            ("notes/", ""),
            document,
            ("bad.zip", "deliberately corrupt"),
        ]
        return (
            make_zip(*[*members, ("in.ZIP", make_nested_zip(depth - 1))] * 3, document)
            if depth
            else make_zip(*members)
        )

    contents = {f"{volume}.zip": make_nested_zip(2) for volume in "ab"}
    if held_in == "files":
        volumes = list_landed_volumes(spark, land_volumes(tmp_path / "in", contents))
    else:
        volumes = materialize(make_volumes_df(spark, contents), "volumes")
    metadata = {"run_code": lit("2025-03-15"), "loaded_by": lit("daily")}
    documents = parse_documents(volumes, UnpackOptions(slice_bytes=500)).withColumns(
        metadata
    )
    with warehouse.begin_run() as run:
        filings = run.keep(
            filings_from_facts(
                documents, concept_map, ["member_ord", "stretch", "loaded_by"]
            ),
            "parsed",
        )
        staged = intake.stage_archive_load(run, filings, col("run_code")).filter(
            "registered_number = '01'"
        )
        positions = [
            position
            for *_, position in values(staged, "zip_url", "member_ord", "place")
        ]
    assert len(positions) == 92 and positions == sorted(set(positions))
