"""Test company lookups that use the lookup key stored in the warehouse."""

import re
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from ledgerloom.jobs.search import load_search_tables
from ledgerloom.operators import search
from ledgerloom.operators.search import Search, find_filings_by_number, find_filings
from ledgerloom.periods import HALF_YEAR
from ledgerloom.schemas import LOOKUP_KEY
from ledgerloom.session import session_settings
from ledgerloom.sources.tables import Tables
from ledgerloom.storage.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    list_data_files,
    collect_metric_values,
    explain_plan,
    table,
    values,
)

COMPANIES, YEARS = 20_000, 3


@pytest.fixture(scope="module")
def stocked(spark, tmp_path_factory):
    """Return a warehouse with one filing per company per year and one register entry per company.

    The input rows are unsorted, and the two tables format company numbers differently.
    """
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("stocked")))
    base_df = spark.range(COMPANIES * YEARS).selectExpr(
        "id",
        f"id * 7919 % {COMPANIES} AS n",
        f"int(2020 + id DIV {COMPANIES}) AS store_year",
        "'H1' AS store_half",
    )
    filings_df = base_df.selectExpr(
        "id AS filing_seq", "lpad(n, 8, '0') AS registered_number", *HALF_YEAR
    )
    register_df = base_df.filter("store_year = 2020").selectExpr(
        "id AS entry_seq", "'SC' || n AS companynumber", *HALF_YEAR
    )
    with session_settings(
        spark, {"parquet.block.size": "30000"}
    ), warehouse.commits.begin() as commit:
        warehouse.filings.replace(filings_df, commit=commit)
        warehouse.register.replace(register_df, commit=commit)
    return warehouse


def make_search_requests(spark, *numbers):
    rows = [
        {"request_id": i, "latest_only": False, "number_text": text}
        for i, text in enumerate(numbers)
    ]
    return table(spark, "search_requests", rows)


def test_canonical_number_lookup_skips_most_row_groups(stocked):
    matches_df = Search(number="no. 012345", key_form="canonical").narrow(
        stocked.filings.read()
    )
    assert re.search(
        rf"PushedFilters: .*EqualTo\({LOOKUP_KEY},12345\)", explain_plan(matches_df)
    )
    assert (
        YEARS
        == matches_df.count()
        <= sum(collect_metric_values(matches_df, "Scan parquet", "numOutputRows"))
        < COMPANIES * YEARS / 10
    )


def test_rows_with_different_canonical_and_digit_keys_match_either(spark, warehouse):
    number_variants = [
        ("SC123456 (2)", None),
        ("12", "sc123456"),
        ("SC123456", "9"),
        ("00123456", None),
        ("SC000000", "5"),
    ]
    partition = {"store_year": 2024, "store_half": "H1"}
    filings = [
        {
            "filing_seq": seq,
            "registered_number": registered_number,
            "company_id": company_id,
            **partition,
        }
        for seq, (registered_number, company_id) in enumerate(number_variants)
    ]
    entries = [
        {"registered_number": number, **partition}
        for number in ("SC123456/2", "SC000000")
    ]
    warehouse.filings.replace(table(spark, "filings", filings))
    warehouse.register.replace(table(spark, "company_register", entries))
    cases = {
        ("sc123456", "canonical"): [0, 1, 2],
        ("SC000000", "canonical"): [4],
        ("1234562", "digit"): [0],
    }
    for (number, key_form), expected in cases.items():
        matches_df = find_filings(
            *load_search_tables(warehouse),
            Search(number=number, latest_only=False, key_form=key_form),
        )
        assert values(matches_df, "filing_seq") == expected


def test_lookup_filter_is_pushed_down_and_skips_most_row_groups(stocked):
    tables = load_search_tables(stocked)
    criteria = Search(number="no. 012345", latest_only=False)
    matches_df = find_filings(*tables, criteria)
    assert (
        len(
            re.findall(
                rf"PushedFilters: .*EqualTo\({LOOKUP_KEY},12345\)",
                explain_plan(matches_df),
            )
        )
        == 2
    )
    assert (
        0
        < sum(collect_metric_values(matches_df, "Scan parquet", "numOutputRows"))
        < COMPANIES * (YEARS + 1) / 10
    )
    assert matches_df.count() == YEARS
    assert_same_rows(
        matches_df, find_filings(*(df.drop(LOOKUP_KEY) for df in tables), criteria)
    )


def test_files_are_sorted_and_skipped_for_missing_key_within_range(stocked):
    for path in list_data_files(stocked.filings.path):
        keys = pq.ParquetFile(path).read([LOOKUP_KEY])[0].to_pylist()
        assert keys == sorted(keys) and keys[0] == ""
    missing_key_df = Search(number="1234567").narrow(stocked.filings.read())
    assert collect_metric_values(missing_key_df, "Scan parquet", "numOutputRows") == [
        0,
        0,
    ]


def test_saved_search_numbers_are_pushed_down_up_to_key_limit(spark, stocked):
    filings_df = Tables(spark, stocked.root).read("filings")
    requests_df = make_search_requests(spark, "77", "0077", "sc 5", "n/a")
    pushdown_df = find_filings_by_number(filings_df, requests_df)
    assert (
        re.search(rf"PushedFilters: .*In\({LOOKUP_KEY}", explain_plan(pushdown_df))
        and pushdown_df.count() == 3 * YEARS
    )
    with patch.object(search, "MOST_PUSHED_KEYS", 1):
        assert_same_rows(find_filings_by_number(filings_df, requests_df), pushdown_df)
    assert find_filings_by_number(
        filings_df, make_search_requests(spark, "n/a")
    ).isEmpty()


def test_lookup_finds_rows_written_with_missing_or_stale_key(spark, warehouse):
    def make_filing_df(year, **fields):
        return table(
            spark,
            "filings",
            [{**fields, "filing_seq": year, "store_year": year, "store_half": "H1"}],
        )

    make_filing_df(1, registered_number="07").write.partitionBy(*HALF_YEAR).parquet(
        warehouse.filings.path
    )
    warehouse.filings.replace(
        make_filing_df(2, registered_number="n/a", company_id="7").withColumn(
            LOOKUP_KEY, lit("8")
        )
    )
    assert values(
        find_filings_by_number(
            warehouse.filings.read(), make_search_requests(spark, "7")
        ),
        "filing_seq",
    ) == [1, 2]
