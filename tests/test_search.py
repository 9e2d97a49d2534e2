"""Tests for single searches, search exports, and saved searches that need multiple passes."""

import csv
import io
from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException

from ledgerloom.jobs.search import (
    export_saved_searches,
    export_search,
    load_search_tables,
)
from ledgerloom.operators import ranking
from ledgerloom.operators import search as searching
from ledgerloom.operators.register import get_current_entries, section_counts
from ledgerloom.operators.search import AmountBounds, Search, find_filings
from ledgerloom.plans.search import (
    company_search,
    run_saved_searches,
    search_by_amounts,
)
from ledgerloom.sources.tables import MissingTableError
from tests.support import make_df, explain_plan, table, read_folder_text, values

SPECIAL_CHARS_NAME = ' ΟΔΟΣ "Café", A\\B\nLtd '


@pytest.fixture
def filings(spark):
    rows = [
        ("00123456", "2023-03-31", 500.0),
        ("123456", "2024-03-31", 5.0),
        ("SC123456", "2022-03-31", 7.0),
        ("9", None, 900.0),
    ]
    columns = ("registered_number", "balance_sheet_date", "current_assets")
    return table(
        spark,
        "filings",
        [
            {**dict(zip(columns, row)), "filing_seq": seq}
            for seq, row in enumerate(rows)
        ],
    )


@pytest.fixture
def register(spark):
    rows = [
        ("SC123456", "Northern", ["62020"]),
        ("00123456", SPECIAL_CHARS_NAME, ["10110 - Meat", "33200", "62020"]),
    ]
    columns = ("registered_number", "entity_current_legal_name", "sic_codes")
    return table(
        spark,
        "company_register",
        [{**dict(zip(columns, row)), "entry_seq": seq} for seq, row in enumerate(rows)],
    )


def test_filters_apply_after_selecting_latest_filing(filings, register):
    min_amount_search = Search(
        amounts=(
            AmountBounds("current_assets", low=100),
            AmountBounds("staff_costs", low=1),
        )
    )
    assert find_filings(filings, register, min_amount_search).isEmpty()
    assert values(
        find_filings(filings, register, replace(min_amount_search, latest_only=False)),
        "filing_seq",
    ) == [0]


def test_increasing_row_cap_only_adds_rows(filings, register):
    pages = [
        values(
            find_filings(filings, register, Search(latest_only=False, row_cap=cap)),
            "filing_seq",
        )
        for cap in (0, 2, 9)
    ]
    assert pages == [[], [0, 1], [0, 1, 2]]


def test_canonical_key_distinguishes_companies_with_same_digits(filings, register):
    columns = ("company_id", "filing_seq", "entity_current_legal_name")
    assert values(
        find_filings(filings, register, Search(number="sc123456")), *columns
    ) == [("123456", 1, SPECIAL_CHARS_NAME)]
    canonical_search = Search(number="sc123456", key_form="canonical")
    assert values(find_filings(filings, register, canonical_search), *columns) == [
        ("SC123456", 2, "Northern")
    ]


def test_export_preserves_special_characters_and_does_not_overwrite(
    filings, register, tmp_path
):
    export_search(filings, register, Search(name='σ "CAFÉ'), str(tmp_path / "out"))
    [row] = csv.DictReader(io.StringIO(read_folder_text(tmp_path / "out")))
    assert (row["entity_current_legal_name"], row["sic_codes"]) == (
        SPECIAL_CHARS_NAME,
        '["10110 - Meat","33200","62020"]',
    )
    with pytest.raises(AnalysisException, match="already exists"):
        export_search(filings, register, Search(), str(tmp_path / "out"))


def test_search_error_identifies_missing_table(spark, warehouse, tmp_path):
    warehouse.filings.replace(
        table(spark, "filings", [{"store_year": 2024, "store_half": "H1"}])
    )
    with pytest.raises(MissingTableError, match="found no register in"):
        load_search_tables(warehouse)
    with pytest.raises(MissingTableError, match="filings is missing"):
        company_search(spark, str(tmp_path))


def test_multi_pass_saved_searches_export_all_results_in_order(
    spark, filings, register, tmp_path
):
    requests = table(
        spark,
        "search_requests",
        [{"request_id": cap, "latest_only": False, "row_cap": cap} for cap in range(4)],
    )
    with patch.object(searching, "SEARCHES_PER_PASS", 2):
        pages = export_saved_searches(
            filings, register, requests, str(tmp_path / "pages")
        )
    assert values(pages, "request_id", "total_matches") == [
        (cap, 3) for cap in (1, 2, 2, 3, 3, 3)
    ]
    page = csv.DictReader(
        io.StringIO(read_folder_text(tmp_path / "pages/request_id=3"))
    )
    assert [row["result_no"] for row in page] == ["1", "2", "3"]


def test_reads_register_with_legacy_schema(spark):
    legacy_df = make_df(
        spark,
        "CompanyNumber string, type string, status string",
        [("007", "ltd", "active"), ("n/a", "", "")],
    )
    assert values(
        get_current_entries(legacy_df),
        "company_key",
        "company_type",
        "company_status",
        "sic_codes",
    ) == [("7", "ltd", "active", None)]


def test_company_is_counted_once_per_sic_section(register):
    assert values(
        section_counts(get_current_entries(register)),
        "sic_section",
        "section_title",
        "company_count",
    ) == [
        ("C", "Manufacturing", 1),
        ("J", "Information and communication", 1),
    ]


def test_full_ranking_is_used_only_for_large_row_caps(
    spark, filings, register, tmp_path
):
    requests = [
        {"request_id": cap, "latest_only": False, "row_cap": cap} for cap in (2, 5000)
    ]
    with patch.object(ranking, "with_rank", wraps=ranking.with_rank) as with_rank_spy:
        pages = export_saved_searches(
            filings,
            register,
            table(spark, "search_requests", requests),
            str(tmp_path / "out"),
        )
    assert values(pages, "request_id", "result_no", "total_matches") == [
        (2, 1, 3),
        (2, 2, 3),
        (5000, 1, 3),
        (5000, 2, 3),
        (5000, 3, 3),
    ]
    [call] = with_rank_spy.call_args_list
    assert "= 5000)" in explain_plan(
        call.args[0]
    ) and "request_ids:array<bigint>" in explain_plan(call.args[0])


def test_profit_and_loss_filter_applies_when_column_exists(
    spark, filings, register, tmp_path
):
    bounds = [{"amount_name": "staff_costs", "min_text": "10", "max_text": None}]
    request = {
        "request_id": 1,
        "latest_only": False,
        "row_cap": 9,
        "amount_bounds": bounds,
    }
    filings.selectExpr("*", "current_assets AS staff_costs").write.parquet(
        f"{tmp_path}/filings.parquet"
    )
    register.write.parquet(f"{tmp_path}/company_register.parquet")
    table(spark, "search_requests", [request]).write.parquet(
        f"{tmp_path}/search_requests.parquet"
    )
    criteria = Search(amounts=(AmountBounds("staff_costs", low=10),), latest_only=False)
    assert values(company_search(spark, str(tmp_path), criteria), "current_assets") == [
        500
    ]
    assert values(run_saved_searches(spark, str(tmp_path)), "current_assets") == [500]
    assert search_by_amounts(spark, str(tmp_path)).count() == 2
