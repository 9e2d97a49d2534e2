"""Test the queries that read ZIP files, markup or CSV against brute-force reference implementations."""

import hashlib
import re
from collections import Counter, defaultdict
from datetime import UTC, date, datetime

import pytest

from ledgerloom.analytics.history import SNAPSHOT_DIFF_COLUMNS
from ledgerloom.jobs.quarantine import trace_map_change
from ledgerloom.plans import archives, extraction, loading, register, streams
from ledgerloom.sources.tables import Tables
from tests import brute_force as slow
from tests.support import assert_same_rows, read_rows, run_sql, table

MONTHS_OF_2024 = [f"2024-{month:02d}" for month in range(1, 13)]


def assert_matches_expected(actual_df, expected):
    """Assert that rows match on the columns of `actual_df`. Columns missing from an expected row must be null."""
    expected = [{name: row.get(name) for name in actual_df.columns} for row in expected]
    assert expected
    assert_same_rows(actual_df, expected)


def test_extract_facts(spark, data_dir):
    expected = [
        {
            "doc_id": row["doc_id"],
            "fact_ord": ordinal,
            "fact_tag": tag,
            "concept": concept,
            "fact_text": text,
        }
        for row in read_rows(data_dir, "account_documents")
        for ordinal, (tag, concept, text) in enumerate(slow.facts(row["doc_bytes"]), 1)
    ]
    assert_matches_expected(extraction.extract_facts(spark, data_dir), expected)


def test_filing_rows(spark, data_dir):
    concept_map = read_rows(data_dir, "concept_map")
    expected = [
        {
            **row,
            **slow.filing(row["doc_bytes"], concept_map),
            "file_type": "html",
            "failed": row["doc_bytes"] is None,
        }
        for row in read_rows(data_dir, "account_documents")
    ]
    assert_matches_expected(
        extraction.filing_rows(spark, data_dir).drop("parse_error"), expected
    )


def test_archive_members(spark, data_dir):
    expected = [
        {
            "zip_url": volume["zip_url"],
            "doc_no": doc_no,
            "member_path": path,
            "size_bytes": len(content),
            "sha256_hex": hashlib.sha256(content).hexdigest(),
        }
        for volume in read_rows(data_dir, "account_archives")
        for doc_no, (path, content) in enumerate(slow.documents(volume["zip_bytes"]), 1)
    ]
    assert_matches_expected(archives.archive_members(spark, data_dir), expected)


def test_bundle_documents(spark, data_dir):
    expected = [
        {
            "run_code": match[2],
            "zip_url": f"{volume['zip_url']}::{match[1]}",
            "member_path": path,
            "size_bytes": len(data),
        }
        for volume in read_rows(data_dir, "account_archives")
        if "JanuaryToDecember" in volume["zip_url"]
        for path, data in slow.documents(volume["zip_bytes"])
        if (
            match := re.match(
                r"([^:]*accounts_bulk_data-(\d{4}-\d\d-\d\d)\.zip)::",
                path,
                re.IGNORECASE,
            )
        )
    ]
    assert_matches_expected(archives.bundle_documents(spark, data_dir), expected)


def test_validate_archives(spark, data_dir):
    expected = []
    for volume in read_rows(data_dir, "account_archives"):
        members = [
            (path, data)
            for path, data in slow.walk(volume["zip_bytes"])
            if not path.endswith("/")
        ]
        sizes = [len(data) for _, data in slow.documents(volume["zip_bytes"])]
        inner_zips = [
            slow.open_zip(data)
            for path, data in members
            if path.lower().endswith(".zip")
        ]
        checks = {
            "unreadable": not slow.open_zip(volume["zip_bytes"]),
            "damaged": None in inner_zips,
            "empty": not sizes,
        }
        expected.append(
            {
                "zip_url": volume["zip_url"],
                "verdict": next(
                    (verdict for verdict, failed in checks.items() if failed), "ok"
                ),
                "document_count": len(sizes),
                "empty_documents": sizes.count(0),
                "unpacked_bytes": sum(sizes),
                "inner_zips": len(inner_zips),
                "corrupt_inner_zips": inner_zips.count(None),
                "skipped_members": len(members) - len(sizes) - len(inner_zips),
            }
        )
    assert_matches_expected(archives.validate_archives(spark, data_dir), expected)


def test_choose_archives(spark, data_dir):
    volumes = read_rows(data_dir, "account_archives") + read_rows(
        data_dir, "snapshot_archives"
    )
    expected = [
        {
            "job_name": job,
            "period_code": period,
            "zip_url": volume["zip_url"],
            "found_in": location,
        }
        for job, period, location, volume in slow.select_volumes(volumes)
    ]
    assert_matches_expected(archives.choose_archives(spark, data_dir), expected)


def test_archive_concept_report(spark, data_dir):
    counts, sample_texts = defaultdict(Counter), {}
    for volume in sorted(
        read_rows(data_dir, "account_archives"), key=lambda volume: volume["zip_url"]
    ):
        archive_name = volume["zip_url"].split("/")[-1]
        for path, content in slow.walk(volume["zip_bytes"]):
            if "::" not in path and path.lower().endswith((".html", ".xml")):
                for _, concept, text in slow.facts(content, ["name"]):
                    counts[archive_name][concept] += 1
                    sample_texts.setdefault((archive_name, concept), text)
    expected = [
        {
            "archive_name": archive_name,
            "concept": concept,
            "fact_count": count,
            "value_kind": slow.kind_of(sample_texts[archive_name, concept]),
            "sample_text": sample_texts[archive_name, concept][:120],
            "frequency_rank": rank,
        }
        for archive_name, concept_counts in counts.items()
        for rank, (concept, count) in enumerate(concept_counts.most_common(), 1)
    ]
    assert_matches_expected(archives.archive_concept_report(spark, data_dir), expected)


def test_conform_snapshot(spark, data_dir):
    expected = slow.snapshot_records(read_rows(data_dir, "snapshot_archives"))
    assert_matches_expected(archives.conform_snapshot(spark, data_dir), expected)


def read_snapshot_records(data_dir, month):
    volumes = [
        row
        for row in read_rows(data_dir, "snapshot_archives")
        if row["zip_url"].endswith(f"{month}-01.zip")
    ]
    records = {
        slow.canonicalize_number(record["registered_number"]): record
        for record in slow.snapshot_records(volumes)
    }
    records.pop(None, None)
    return records


def test_snapshot_changes(spark, data_dir):
    before = read_snapshot_records(data_dir, "2025-01")
    after = read_snapshot_records(data_dir, "2025-02")
    expected = []
    for number in before.keys() | after.keys():
        old, new = before.get(number, {}), after.get(number, {})
        changed_fields = [
            name
            for name in SNAPSHOT_DIFF_COLUMNS
            if old and new and old[name] != new[name]
        ]
        if changed_fields or not (old and new):
            expected.append(
                {
                    "canonical_number": number,
                    "change_kind": (
                        "changed" if changed_fields else "added" if new else "removed"
                    ),
                    "changed_fields": changed_fields,
                    "old_status": old.get("company_status"),
                    "new_status": new.get("company_status"),
                }
            )
    assert_matches_expected(archives.snapshot_changes(spark, data_dir), expected)


def test_register_refresh(spark, data_dir):
    metadata = {
        "filled_from": "snapshot",
        "last_updated": datetime(2025, 3, 17, tzinfo=UTC),
    }
    profiles = run_sql(data_dir, "overlay_search_hits")
    sources = {
        row["registered_number"]: {**row, "filled_from": "profile"} for row in profiles
    }
    sources.update(
        {
            number: {**record, **metadata}
            for number, record in read_snapshot_records(data_dir, "2025-02").items()
        }
    )
    expected = [
        {
            **sources[key],
            **row,
            "canonical_number": key,
            "registered_number": row["first_spelling"],
        }
        for row in run_sql(data_dir, "missing_ids")
        if row["key_form"] == "canonical" and (key := row["number_key"]) in sources
    ]
    assert_matches_expected(register.register_refresh(spark, data_dir), expected)


def brute_force_ingest(data_dir, job, periods, fallback_date):
    selected_archives = slow.select_archives(
        read_rows(data_dir, "account_archives"), job, periods
    )
    return slow.ingest(
        read_rows(data_dir, "filings"),
        selected_archives,
        read_rows(data_dir, "concept_map"),
        fallback_date,
    )


@pytest.mark.parametrize(
    "query, job, periods, fallback",
    [
        (loading.daily_ingest, "daily", None, slow.TODAY),
        (loading.monthly_bulk_ingest, "monthly", MONTHS_OF_2024, date(2024, 1, 15)),
        (
            loading.year_bundle_ingest,
            "monthly",
            [f"2009-{month:02d}" for month in range(1, 7)],
            date(2009, 1, 15),
        ),
    ],
    ids=["day", "months", "bundle"],
)
def test_ingest(spark, data_dir, query, job, periods, fallback):
    assert_matches_expected(
        query(spark, data_dir), brute_force_ingest(data_dir, job, periods, fallback)
    )


def read_daily_archives(data_dir):
    return [
        (day, volume["zip_url"], volume["zip_bytes"])
        for volume in read_rows(data_dir, "account_archives")
        if slow.read_date(
            day := volume["zip_url"]
            .partition("/Accounts_Bulk_Data-")[2]
            .removesuffix(".zip")
        )
    ]


def test_stream_ingest(spark, data_dir):
    expected = slow.ingest(
        [], read_daily_archives(data_dir), read_rows(data_dir, "concept_map")
    )
    assert_matches_expected(streams.stream_ingest(spark, data_dir), expected)


def brute_force_outcomes(data_dir, concept_map):
    """Map each (zip_url, doc_no) to its outcome and stored row when all daily archives are ingested with one map."""
    id_concepts = {
        row["concept"] for row in concept_map if row["field_name"] == "company_id"
    }
    outcomes, accepted = {}, []
    for day, url, content in read_daily_archives(data_dir):
        documents = [document for _, document in slow.documents(content)]
        concepts = {
            concept for document in documents for _, concept, _ in slow.facts(document)
        }
        is_quarantined = concepts and not concepts & id_concepts
        accepted += [] if is_quarantined else [(day, url, content)]
        for doc_no, document in enumerate(documents, 1):
            registered_number = slow.filing(document, concept_map)["registered_number"]
            outcomes[url, doc_no] = (
                "held"
                if is_quarantined
                else "superseded" if registered_number else "rejected"
            ), {}
    return outcomes | {
        (row["zip_url"], row["doc_no"]): ("stored", row)
        for row in slow.ingest([], accepted, concept_map)
    }


def test_replay_matches_fresh_load_with_corrected_concept_map(
    spark, data_dir, warehouse
):
    full_map = read_rows(data_dir, "concept_map")
    stale_map = [
        row
        for row in full_map
        if row["field_name"] != "company_id" or row["concept_rank"] == 1
    ]
    first_outcomes = brute_force_outcomes(data_dir, stale_map)
    expected = [
        {
            **row,
            "zip_url": url,
            "doc_no": doc_no,
            "first_outcome": first_outcomes[url, doc_no][0],
            "final_outcome": outcome,
        }
        for (url, doc_no), (outcome, row) in brute_force_outcomes(
            data_dir, full_map
        ).items()
    ]
    map_dfs = (table(spark, "concept_map", rows) for rows in (stale_map, full_map))
    trace_df = trace_map_change(
        warehouse, Tables(spark, data_dir).read("account_archives"), *map_dfs
    )
    filing_columns = (
        f"filing.{name}"
        for name in ("store_year", "store_half", "registered_number", "current_assets")
    )
    assert_matches_expected(
        trace_df.select(
            "zip_url", "doc_no", "first_outcome", "final_outcome", *filing_columns
        ),
        expected,
    )


def test_ingest_preflight(spark, data_dir):
    concept_map = read_rows(data_dir, "concept_map")
    expected = []
    id_concepts = {
        row["concept"]
        for row in run_sql(data_dir, "_map")
        if row["field_name"] == "company_id"
    }
    for volume in read_rows(data_dir, "account_archives"):
        contents = [content for _, content in slow.documents(volume["zip_bytes"])]
        tagged_docs = [
            facts for content in contents if (facts := list(slow.facts(content)))
        ]
        unmapped_docs = [
            facts
            for facts in tagged_docs
            if not id_concepts & {concept for _, concept, _ in facts}
        ]
        checks = {
            "unreadable": not slow.open_zip(volume["zip_bytes"]),
            "no_facts": not tagged_docs,
            "map_mismatch": unmapped_docs == tagged_docs,
        }
        proposed_concepts = {
            concept
            for facts in unmapped_docs
            for tag, concept, text in facts
            if tag == "nonNumeric" and slow.canonicalize_number(text)
        }
        expected.append(
            {
                "zip_url": volume["zip_url"],
                "verdict": next(
                    (verdict for verdict, failed in checks.items() if failed), "ok"
                ),
                "tagged_documents": len(tagged_docs),
                "mapped_documents": len(tagged_docs) - len(unmapped_docs),
                "loadable_documents": sum(
                    bool(slow.filing(content, concept_map)["registered_number"])
                    for content in contents
                ),
                "proposed_concepts": sorted(proposed_concepts),
            }
        )
    assert_matches_expected(archives.ingest_preflight(spark, data_dir), expected)


def test_daily_cycle(spark, data_dir):
    def partition_key(row):
        return row["store_year"], row["store_half"]

    merged_rows = brute_force_ingest(data_dir, "daily", None, slow.TODAY)
    affected_partitions = set(map(partition_key, merged_rows))
    filings = merged_rows + [
        row
        for row in slow.to_stored_rows(read_rows(data_dir, "filings"))
        if partition_key(row) not in affected_partitions
    ]
    for row in filings:
        row["company_key"] = slow.digit_key(row["registered_number"], row["company_id"])
        row["filing_date"] = row["key_date"] or slow.read_date(row.get("report_date"))
    filings.sort(key=lambda row: (row["filing_date"] or date.min, row["loaded"]))
    latest_filings = {row["company_key"]: row for row in filings}

    unseen_numbers = {
        row["registered_number"]
        for row in filings
        if (2023, "H2") <= partition_key(row) <= (2025, "H1")
    }
    unseen_numbers -= {row["company_id"] for row in read_rows(data_dir, "seen_ids")}
    synced_rows = [
        {
            **row,
            "company_key": slow.digit_key(row["registered_number"]),
            "rank": (True, row["registered_number"]),
        }
        for row in run_sql(data_dir, "_corrected_profiles")
        if row["form"] == "exact" and row["registered_number"] in unseen_numbers
    ]
    rewritten_rows = [
        row
        for row in read_rows(data_dir, "company_register")
        if synced_rows and partition_key(row) == (2025, "H1")
    ]
    rewritten_rows.sort(key=lambda row: row["entry_seq"])
    latest_seq_by_number = {
        row["registered_number"]: row.get("entry_seq")
        for row in rewritten_rows + synced_rows
    }
    replaced_seqs = {row["entry_seq"] for row in rewritten_rows} - set(
        latest_seq_by_number.values()
    )
    entries = [
        {**row, "rank": (False, row["entry_seq"])}
        for row in run_sql(data_dir, "_entries")
    ]
    entries = [
        row for row in entries if row["entry_seq"] not in replaced_seqs
    ] + synced_rows
    entries.sort(
        key=lambda row: (
            row["last_updated"] or datetime(1900, 1, 1, tzinfo=UTC),
            row["rank"],
        )
    )
    current_entries = {
        row["company_key"]: {**row, "entry_is_new": row["rank"][0]} for row in entries
    }

    expected = [
        {
            **current_entries.get(key, {}),
            "company_id": key,
            "filing_date": latest_filings[key]["filing_date"],
            "current_assets": latest_filings[key]["current_assets"],
            "filing_is_new": latest_filings[key]["origin"] == "incoming",
        }
        for key in {
            row["company_key"] for row in merged_rows if row["origin"] == "incoming"
        }
        - {None}
    ]
    assert_matches_expected(loading.daily_cycle(spark, data_dir), expected)
