"""Tests of the named queries on small synthetic inputs with hand-computed expected results."""

import json
from datetime import UTC, date, datetime
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from ledgerloom.plans import companies
from ledgerloom.plans.index import named_queries
from ledgerloom.sources.tables import TABLE_SCHEMAS
from tests.support import (
    accounts_zip,
    make_arrow_table,
    read_folder_text,
    values,
    make_zip,
)

COLUMN_ALIASES = {
    "number": "registered_number",
    "name": "entity_current_legal_name",
    "day": "balance_sheet_date",
    "assets": "current_assets",
    "funds": "shareholder_funds",
    "status": "company_status",
}
DEFAULT_VALUES = {
    "store_year": 2024,
    "store_half": "H1",
    "run_code": "2024-05",
    "fact_tag": "nonFraction",
    "http_status": 200,
}


def rows(columns, *records):
    return [
        dict(zip((COLUMN_ALIASES.get(name, name) for name in columns.split()), record))
        for record in records
    ]


def moment(day, hour=0):
    return datetime(2024, 1, day, hour, tzinfo=UTC)


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given tables. Each table's first column and `fact_ord` default to a 1-based row number."""

    def run_query(query, output_columns=None, **tables):
        for name, records in tables.items():
            columns = TABLE_SCHEMAS[name].names
            filled = [
                {**DEFAULT_VALUES, "fact_ord": n, columns[0]: n, **record}
                for n, record in enumerate(records, 1)
            ]
            filled = [
                {column: record.get(column) for column in columns} for record in filled
            ]
            pq.write_table(make_arrow_table(name, filled), tmp_path / f"{name}.parquet")
        result = named_queries()[query](spark, str(tmp_path))
        return values(
            result, *(output_columns.split() if output_columns else result.columns)
        )

    return run_query


def test_officer_pagination_stops_before_failed_page_and_after_partial_page(run):
    def make_page(*names, full=False):
        return json.dumps(
            {
                "items": [{"name": name} for name in names]
                + [{}] * (100 - len(names)) * full
            }
        )

    pages = [
        ("short", 0, make_page("B", "", "A", "B")),
        ("short", 100, make_page("unread")),
    ]
    pages += [
        ("gap", 0, make_page("A", full=True)),
        ("gap", 100, "cut off {"),
        ("gap", 200, make_page("unread")),
    ]
    pages += [
        ("six", start, make_page(f"P{start}", full=True))
        for start in range(0, 600, 100)
    ] + [("odd", 50, make_page("X"))]
    responses = rows(
        "endpoint requested_id start_index body_text",
        *(("officers", *page) for page in pages),
    )
    assert run("collect_officers", api_responses=responses) == [
        ("gap", ["A"], 1),
        ("odd", [], 0),
        ("short", ["B", "A"], 1),
        ("six", ["P0", "P100", "P200", "P300", "P400"], 5),
    ]


def test_response_body_must_be_single_complete_json_object(run):
    invalid = [
        '{"company_name":"x"}] junk}',
        "{},{}",
        "{} x",
        "[{}]",
        '{"a":',
        "{}]",
        "null",
        "",
        '{},{"seal":"0"}]',
    ]
    bodies = [*invalid, " {}\n", '{"seal":[1],"a":"}]"}']
    responses = rows(
        "endpoint requested_id body_text", *(("profile", body, body) for body in bodies)
    )
    assert run("retry_worklist", "requested_id reason", api_responses=responses) == [
        (body, "bad_body") for body in sorted(invalid)
    ]


def test_retry_reason_uses_latest_response(run):
    attempts = [
        ("a", 429, moment(2)),
        ("a", 404, moment(1)),
        ("b", 404, moment(1)),
        ("c", None, moment(1)),
        ("d", 503, None),
    ]
    responses = rows(
        "endpoint requested_id http_status fetched_at",
        *(("profile", *attempt) for attempt in attempts),
    )
    assert run(
        "retry_worklist",
        "requested_id attempts reason worth_retry",
        api_responses=responses,
    ) == [
        ("a", 2, "rate_limited", True),
        ("b", 1, "not_found", False),
        ("c", 1, "no_answer", True),
        ("d", 1, "http_error", True),
    ]


def test_oversized_character_reference_does_not_drop_fact(run):
    markup = f'<nonNumeric name="a">x&#{"9" * 5000};y&#{"0" * 5000}65;</nonNumeric>'
    documents = [{"doc_bytes": markup.encode()}]
    assert run("extract_facts", "concept fact_text", account_documents=documents) == [
        ("a", "x\ufffdyA")
    ]


def test_classifies_release_assets(run):
    assets = rows(
        "download_url asset_name tag_name release_title",
        ("a", "x.PARQUET", "data_2024-h2_Metadata", "Financials 2001 H1"),
        ("a", "x.parquet", "data-2020-H1-financials", None),
        ("b", "x.parquet", "", "Financial 2022 H2 and 2023 H1"),
        ("c/meta/FINANCE", "x.parquet", "v2024-H1-metadata", None),
        ("d", "x.parquet", None, None),
        ("e", "x.csv", "data-2020-H1-financials", None),
    )
    assert run("classify_assets", release_assets=assets) == [
        ("a", 1, "metadata", 2024, "H2"),
        ("b", 3, "financials", 2023, "H1"),
        ("c/meta/FINANCE", 4, "financials", None, None),
        ("d", 5, None, None, None),
    ]


def test_load_status_is_determined_per_volume(run):
    valid_zip = accounts_zip(("1",))
    daily_name = "Accounts_Bulk_Data-{}.zip".format
    bundle = "Accounts_Monthly_Data-JanuaryToDecember{}.zip"
    volumes = rows(
        "zip_url zip_bytes",
        (f"1/{daily_name('2025-03-14')}", valid_zip),
        (f"2/{daily_name('2025-03-14')}", valid_zip),
        (f"1/{daily_name('2025-03-15')}", valid_zip),
        (f"2/{daily_name('2025-03-15')}", make_zip()),
        (daily_name("2025-03-16"), b"deliberately corrupt"),
        (daily_name("2025-03-18"), valid_zip),
        ("Accounts_Monthly_Data-May2024.zip", valid_zip),
        (bundle.format(2008), b""),
        (
            bundle.format(2009),
            make_zip(
                (daily_name("2009-01-05"), valid_zip),
                (daily_name("2009-01-06"), valid_zip),
                (daily_name("2009-01-07"), "?"),
            ),
        ),
    )
    stored = rows(
        "zip_url",
        [f"1/{daily_name('2025-03-14')}"],
        [f"{bundle.format(2009)}::{daily_name('2009-01-05')}"],
        ["elsewhere"],
    )
    pending = rows("zip_url", [f"1/{daily_name('2025-03-15')}"])
    columns = "run_code load_status missed_volumes"
    assert run(
        "archive_load_status",
        columns,
        account_archives=volumes,
        filings=stored,
        incoming_filings=pending,
    ) == [
        ("2008", "unreadable", 0),
        ("2009-01-05", "stored", 0),
        ("2009-01-06", "missed", 1),
        ("2009-01-07", "unreadable", 0),
        ("2024-05", "missed", 1),
        ("2025-03-14", "partly_loaded", 1),
        ("2025-03-15", "waiting", 0),
        ("2025-03-16", "unreadable", 0),
        ("2025-03-18", "not_due", 0),
    ]


def test_partition_routing_and_projected_merge_metrics(run):
    received_at = datetime(2025, 6, 30, 23, 30, tzinfo=UTC)
    incoming = rows(
        "number day period_end run_code received_at",
        ("1", "31 March 2024", "2020-12-31", "2025-03-15", received_at),
        ("2", "31/02/2024", "1.1.24", "2025-03-15", received_at),
        (" ", None, None, "2024-11", received_at),
        ("3", None, "n/a", "2024-13", received_at),
    )
    assert run("route_filings", incoming_filings=incoming) == [
        (1, date(2024, 3, 31), "balance_sheet_date", 2024, "H1"),
        (2, date(2024, 1, 1), "period_end", 2024, "H1"),
        (3, date(2024, 11, 15), "fallback", 2024, "H2"),
        (4, date(2025, 6, 30), "fallback", 2025, "H1"),
    ]
    assert run(
        "load_metrics",
        filings=rows("number day", ("1", "2024-03-31"), ("9", None), ("9", "n/a")),
    ) == [
        (2024, "H1", 2, 0, 0, 2, 1, 1, 3, 3),
        (2024, "H2", 1, 1, 0, 0, 0, 0, 0, 0),
        (2025, "H1", 1, 0, 0, 1, 1, 0, 0, 1),
    ]


def test_facets_and_searches_use_only_current_entries(run):
    register = rows(
        "number status company_type incorporation_date sic_codes name",
        ("01", "dissolved", "plc", None, ["01110"], "Old"),
        ("1", "active", "ltd", "2020-01-31", ["62020 - IT", "10110"], "A. & B. Ltd"),
        ("2", "Active", "", "01/02/2020", ["6202"], "a b LIMITED"),
        ("3", "active", None, None, None, "Old"),
    )
    assert run("facet_values", company_register=register) == [
        ("company_status", "Active", 1, 1),
        ("company_status", "active", 2, 2),
        ("company_type", "", 1, 1),
        ("company_type", "ltd", 1, 2),
    ]
    assert run("namesake_groups") == [("1", "A B", "1", 2), ("2", "A B", "1", 2)]
    sic_requests = rows(
        "sic_text sic_section",
        ("62; 62020", "C"),
        ("6202,01110", "(any)"),
        (None, "A"),
        (" ", None),
    )
    assert run(
        "search_by_sic", "request_id company_key", search_requests=sic_requests
    ) == [(1, "1"), (2, "2")]
    filters = [
        ("active", None, "31/01/2020"),
        ("(any)", "2020-02-01", None),
        (None, None, "2020-01-31"),
        (None, None, "2021-02-30"),
    ]
    attribute_requests = rows("status date_from date_to", *filters)
    assert run(
        "search_by_attributes",
        "request_id company_key",
        search_requests=attribute_requests,
    ) == [(1, "1"), (1, "3"), (2, "2"), (3, "1")]


def test_shared_officer_pairs_exclude_nominees(run):
    register = [(str(number), ["NOMINEE"]) for number in range(1, 22)]
    register += [("10", ["B", "A", " "]), ("9", ["A", "C", "A"])]
    assert run(
        "shared_officer_pairs", company_register=rows("number officers", *register)
    ) == [("10", "9", ["A"], 1 / 3)]


def test_normalizes_company_numbers_and_dates(run):
    filings = rows(
        "number company_id day",
        ("sc123456", "SC 123456", "01/02/2024"),
        (" 54321", "sc123456", "31March2024"),
    )
    assert run("company_number_forms", filings=filings) == [
        (" 54321", "54321", "00054321", None, 1),
        ("SC 123456", "123456", "SC 123456", "00123456", 1),
        ("sc123456", "123456", "sc123456", "SC123456", 2),
    ]
    assert run(
        "normalize_dates", incoming_filings=rows("period_end", ["01/02/2024"])
    ) == [("01/02/2024", date(2024, 2, 1), 2), ("31March2024", None, 1)]
    assert run(
        "digit_key_collisions",
        company_register=rows("companynumber", ["NI123456"], ["00054321"]),
    ) == [("123456", ["00123456", "NI123456", "SC123456"], 2, 1)]


def test_coverage_and_fill_rates(run):
    filings = rows(
        "number assets parse_error",
        ("1", 0.0, None),
        ("01", None, None),
        ("2", 5.0, None),
        ("3", 1.0, None),
        (None, 1.0, "E: x"),
    )
    register = rows("number store_half", ("1", "H1"), ("2", "H2"))
    assert run("register_coverage", filings=filings, company_register=register) == [
        (2024, "H1", 5, 1, 3, 1, 2, 2, 2 / 3)
    ]
    rates = run("field_fill_rates")
    assert len(rates) == 15
    assert {
        ("2024-05", "current_assets", 4, 1, 3, 0.75),
        ("2024-05", "debtors", 4, 1, 0, 0),
    } < set(rates)


def test_balance_checks_allow_one_pound_tolerance_and_skip_nulls(run):
    columns = (
        "number assets creditors_due_within_one_year net_current_assets_liabilities"
    )
    filings = rows(
        columns, ("1", 10.0, 4.0, 7.0), ("2", 10.0, 4.0, 7.5), ("3", 10.0, None, 0.0)
    )
    assert run("balance_checks", filings=filings) == [(2, "net_current", "2", 7.5, 6.0)]


def test_restatements_compare_latest_versions(run):
    stored = rows(
        "number day assets funds",
        ("1", "2024-03-31", 9.0, 9.0),
        ("1", "2024-03-31", 1.0, 2.0),
    )
    incoming = rows(
        "number day assets funds",
        ("001", "31.3.24", 1.0, None),
        ("1", "2023-03-31", 5.0, 5.0),
    )
    assert run("restated_filings", filings=stored, incoming_filings=incoming) == [
        ("1", date(2024, 3, 31), "shareholder_funds", 2, 1, 2.0, None)
    ]


def test_name_matching_detects_mismatches_and_recovers_company_numbers(run):
    long_name = "X" * 70 + "Y" * 70
    entries = [
        ("1", "Café Ltd"),
        ("1", "Cafés PLC"),
        ("2", "Tool"),
        ("3", "Toil"),
        ("99999999", "Sample"),
        ("4", long_name),
    ]
    filings = [
        ("1", "CAFÉ limited"),
        ("1", "cafés"),
        (None, "Tool Ltd."),
        ("n/a", "Tol"),
        ("99999999", "Cafée"),
    ]
    filings += [
        (None, "Sample"),
        (None, "Ltd"),
        (None, long_name[1:]),
        (None, "Z" + long_name[2:]),
    ]
    tables = {
        "filings": rows("number name", *filings),
        "company_register": rows("number name", *entries),
    }
    assert run("name_mismatches", **tables)[0] == (
        1,
        "1",
        "CAFÉ limited",
        "Cafés PLC",
        1,
        True,
    )
    assert run(
        "recover_company_numbers",
        "filing_seq candidate_count edit_distance recovered_key",
    ) == [
        (3, 1, 0, "2"),
        (4, 2, 1, None),
        (5, 1, 1, "1"),
        (6, 0, None, None),
        (8, 1, 1, "4"),
        (9, 0, None, None),
    ]


def test_concept_map_maintenance_queries(run):
    concept_map = rows(
        "field_name map_layer concept_rank concept",
        ("debtors", "default", 1, "a:Debtors"),
        ("debtors", "override", 1, "b:Debtors"),
    )
    facts = rows(
        "doc_id run_code concept fact_text scale_attr sign_attr",
        (1, "2024-01-05", "b:Debtors", "2", "3", "-"),
        (1, "2024-01-05", "a:Debtors", "1", None, None),
        (2, "2024-03", "a:Debtors", "4", "3", None),
        (3, "2024-03", "", "5", None, None),
    )
    assert run("unmapped_concepts", account_facts=facts, concept_map=concept_map) == [
        ("a:Debtors", 2, 2, ["debtors"], 1)
    ]
    assert run("concept_map_impact") == [
        (1, "debtors", "switched", "a:Debtors", "1", "b:Debtors", "2"),
        (2, "debtors", "lost", "a:Debtors", "4", None, None),
    ]
    assert run("concept_drift") == [
        ("2024-03", "a:Debtors", 1, 1, 0.5, 1.0, "continued"),
        ("2024-03", "b:Debtors", 0, 1, 0.0, 1.0, "vanished"),
    ]
    assert run("misread_amounts") == [(1, "debtors", 1, 2.0, -2000.0)]
    assert run("top_concepts") == [
        ("2024-01", 1, "b:Debtors", 1, 0.5),
        ("2024-01", 2, "a:Debtors", 1, 0.5),
        ("2024-03", 1, "a:Debtors", 1, 1.0),
    ]
    fact_rows = [
        (1, "nonNumeric", "n", "now", "x"),
        (1, "nonFraction", "b:Debtors", "last", "7"),
        (1, "nonFraction", "b:Debtors", "now", "8"),
    ]
    facts = rows("doc_id fact_tag concept context_ref fact_text", *fact_rows)
    assert run("prior_year_amounts", account_facts=facts) == [
        (1, "debtors", 2, "last", "now", 7.0, 8.0)
    ]


def test_sector_aggregates_count_each_company_once_per_year(run):
    filings = rows(
        "number day assets funds",
        ("1", "2024-01-31", 100.0, 100.0),
        ("1", "2024-06-30", 1.0, -1.0),
        ("2", "2024-06-30", 4.0, 5.0),
        ("3", "2024-06-30", None, None),
    )
    register = rows(
        "number status sic_codes",
        ("1", "ACTIVE", ["10110", "41100"]),
        ("2", "active", ["10120"]),
    )
    assert run("sector_totals", filings=filings, company_register=register) == [
        (2024, "C", 2, 1, 5.0, None, 2.5),
        (2024, "all", 3, 1, 5.0, None, 2.5),
        (2024, "unknown", 1, 0, None, None, None),
    ]
    assert run(
        "top_companies_by_section",
        "sic_section size_rank company_key section_companies",
    ) == [("C", 1, "2", 2), ("C", 2, "1", 2), ("F", 1, "1", 1)]


def test_company_history_queries(run, tmp_path):
    register = rows(
        "number name status last_updated officers incorporation_date",
        ("1", "A", "Active", moment(1), ["Z"], None),
        ("1", "A", "active", moment(2), None, None),
        ("1", "B", "active", moment(10, 23), ["Y", ""], None),
        ("2", "C", "active", None, None, "2023-05-31"),
    )
    filings = rows(
        "number day assets funds",
        ("1", "2023-12-31", -4.0, 0.0),
        ("1", "2024-01-10", 2.0, -3.0),
        ("1", None, 0.0, 0.0),
    )
    assert run(
        "register_history",
        company_register=register,
        filings=filings,
        incoming_filings=[],
    ) == [
        ("1", 1, "A", "active", None, moment(1), moment(10, 23), 2),
        ("1", 2, "B", "active", None, moment(10, 23), None, 1),
    ]
    assert run("filing_register_asof", "filing_seq entry_seq entry_age_days") == [
        (1, None, None),
        (2, 3, 0),
    ]
    assert run(
        "filing_changes",
        "filing_seq gap_days assets_growth funds_change turned_negative",
    ) == [(1, None, None, None, False), (2, 10, 1.5, -3.0, True)]
    assert run("overdue_filers") == [("2", "C", None, date(2025, 2, 28), 17)]

    with patch.object(companies, "output_folder", return_value=str(tmp_path / "out")):
        assert run("company_dossier", "company_key filing_count") == [
            ("1", 3),
            ("2", 0),
        ]
    written = {
        record["company_key"]: record
        for record in map(json.loads, read_folder_text(tmp_path / "out").splitlines())
    }
    assert (
        written["1"]["other_names"],
        written["1"]["all_officers"],
        written["2"]["accounts"],
    ) == (["A"], ["Y", "Z"], [])
    assert written["1"]["accounts"][0] == {
        "filing_date": "2024-01-10",
        "current_assets": 2.0,
        "shareholder_funds": -3.0,
    }
