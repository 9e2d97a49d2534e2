"""End-to-end CLI tests, from ingesting landed files to exporting search results."""

import csv
import io
import json

import pytest

from ledgerloom.cli import main
from tests.support import (
    accounts_zip,
    land_volumes,
    table,
    read_folder_text,
    values,
    make_zip,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_ingest_then_search_and_run_named_query(spark, tmp_path):
    # Synthetic API response.
    response = {
        "response_id": 1,
        "endpoint": "profile",
        "requested_id": "00100002",
        "http_status": 200,
        "fetched_at": "2025-03-16T10:00:00Z",
        "body_text": json.dumps({"company_name": "Fetched Ltd"}),
    }
    concepts = {
        "company_id": ["bus:Number"],
        "balance_sheet_date": ["bus:Date"],
        "current_assets": ["core:Assets"],
    }
    snapshot_csv = (
        "CompanyNumber,CompanyName\n00100001,Listed Ltd\n00100003,Small Ltd\n"
    )
    inputs = {
        "in/Accounts_Monthly_Data-May2024.zip": accounts_zip(
            ("00100001", "2023-12-31", 50), ("00100003", None, 1)
        ),
        "in/Accounts_Bulk_Data-2025-03-17.zip": accounts_zip(
            ("00100002", "2024-12-31", 70)
        ),
        "in/BasicCompanyDataAsOneFile-2025-03-01.zip": make_zip(
            ("list.csv", snapshot_csv)
        ),
        "answers.jsonl": json.dumps(response).encode(),
        "concepts.json": json.dumps(concepts).encode(),
    }
    root = land_volumes(tmp_path, inputs)
    store_args = ["--warehouse", f"{root}/warehouse"]
    archive_args = ["--archives", f"{root}/in", "--concepts", f"{root}/concepts.json"]
    lookup_args = ["--responses", f"{root}/answers.jsonl", "--as-of", "2025-03-17"]
    main(
        [
            "ingest-months",
            *store_args,
            *archive_args,
            "--year",
            "2024",
            "--months",
            "5",
            "6",
        ]
    )
    main(["run-day", *store_args, *archive_args, *lookup_args])
    main(
        [
            "refresh-register",
            *store_args,
            *lookup_args,
            "--snapshots",
            f"{root}/in",
            "--half-years",
            "2023-H2",
            "2024-H1",
        ]
    )
    main(
        [
            "search",
            *store_args,
            "--name",
            "LTD",
            "--amount",
            "current_assets",
            "10",
            "",
            "--out",
            f"{root}/found",
        ]
    )

    results = csv.DictReader(io.StringIO(read_folder_text(tmp_path / "found")))
    assert {row["company_id"]: row["entity_current_legal_name"] for row in results} == {
        "100001": "Listed Ltd",
        "100002": "Fetched Ltd",
    }

    main(
        [
            "query",
            "latest_filing",
            "--tables",
            f"{root}/warehouse",
            "--save",
            f"{root}/latest",
        ]
    )
    latest = values(
        spark.read.parquet(f"{root}/latest"), "company_key", "current_assets"
    )
    assert latest == [("100001", 50), ("100002", 70), ("100003", 1)]


def test_preflight_rejects_mismatched_map_and_catch_up_succeeds_with_valid_map(
    spark, tmp_path
):
    inputs = {
        "in/Accounts_Bulk_Data-2025-03-01.zip": accounts_zip(("00100001",)),
        "in/Accounts_Bulk_Data-2025-03-18.zip": accounts_zip(("00100002",)),
        "wrong.json": b'{"company_id": ["other:Number"]}',
        "right.json": b'{"company_id": ["bus:Number"]}',
    }
    root = land_volumes(tmp_path, inputs)
    table(spark, "incoming_filings", []).write.parquet(f"{root}/feed")
    table(spark, "filings", [{"registered_number": "0"}]).write.parquet(
        f"{root}/old/data-2024-H1-financials"
    )
    with pytest.raises(SystemExit, match="bus:Number"):
        main(
            [
                "preflight",
                "--archives",
                f"{root}/in",
                "--concepts",
                f"{root}/wrong.json",
                "--out",
                f"{root}/verdicts",
            ]
        )
    assert read_folder_text(tmp_path / "verdicts").count("map_mismatch") == 2

    store_args = [
        "--warehouse",
        f"{root}/warehouse",
        "--concepts",
        f"{root}/right.json",
    ]
    backlog_args = [
        "--year",
        "2024",
        "--months",
        "1",
        "--feed",
        f"{root}/feed",
        "--as-of",
        "2025-03-17",
    ]
    main(["adopt", *store_args[:2], "--published", f"{root}/old"])
    main(["catch-up", *store_args, "--archives", f"{root}/in", *backlog_args])
    main(["ingest-landed", *store_args, "--landing", f"{root}/in"])
    stored = values(
        spark.read.parquet(f"{root}/warehouse/filings"),
        "filing_seq",
        "registered_number",
    )
    assert [number for _, number in stored] == ["0", "00100001", "00100002"]


def test_trace_follows_document_from_quarantine_to_store(tmp_path):
    inputs = {
        "in/Accounts_Bulk_Data-2025-03-01.zip": accounts_zip(("00100001",)),
        "held.json": b'{"company_id": ["other:Number"]}',
        "stored.json": b'{"company_id": ["bus:Number"]}',
    }
    root = land_volumes(tmp_path, inputs)
    path_args = ["--warehouse", f"{root}/warehouse", "--archives", f"{root}/in"]
    for outcome in ("held", "stored"):
        main(["replay", *path_args, "--concepts", f"{root}/{outcome}.json"])
        main(["trace", *path_args, "--out", f"{root}/{outcome}"])
        [row] = csv.DictReader(io.StringIO(read_folder_text(tmp_path / outcome)))
        assert (row["member_path"], row["outcome"]) == ("0.html", outcome)


def test_missing_table_exits_with_error_message(tmp_path):
    with pytest.raises(SystemExit, match="no filings"):
        main(["search", "--warehouse", str(tmp_path), "--out", str(tmp_path / "found")])
