"""Test the physical plan properties that determine how the jobs scale."""

import re

import pytest

from ledgerloom.operators.search import (
    find_filings_for_companies,
    find_companies,
    find_filings,
)
from ledgerloom.plans import extraction, register, search
from ledgerloom.session import session_settings
from ledgerloom.sources.tables import Tables
from ledgerloom.storage.scratch import materialize
from tests.support import assert_same_rows, explain_plan, collect_rows

pytestmark = pytest.mark.usefixtures("large_inputs")


def operators(df):
    return re.findall(r"^\(\d+\) (\w+)", explain_plan(df), re.MULTILINE)


def test_search_shuffles_each_table_once_after_window_group_limit(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    matches_df = find_filings(
        tables.read("filings"),
        tables.read("company_register"),
        search.LIQUID_MANUFACTURERS_SEARCH,
    )
    plan_nodes = " ".join(operators(matches_df))
    assert (
        plan_nodes.count("Exchange")
        == plan_nodes.count("WindowGroupLimit Exchange")
        == 2
    )
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", plan_nodes)


def test_small_company_set_is_broadcast_to_filter_filings_before_shuffle(
    spark, data_root
):
    tables = Tables(spark, str(data_root / "sf0.01"))
    criteria = search.LIQUID_MANUFACTURERS_SEARCH
    filings_df = tables.read("filings")
    register_df = tables.read("company_register")
    expected = collect_rows(find_filings(filings_df, register_df, criteria))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        matches_df = find_filings_for_companies(
            filings_df,
            materialize(find_companies(register_df, criteria), "companies"),
            criteria,
        )
        plan_nodes = operators(matches_df)
        assert plan_nodes.index("BroadcastHashJoin") < plan_nodes.index("Exchange")
        assert_same_rows(matches_df, expected)


@pytest.mark.parametrize(
    "query",
    [register.overlay_search_hits, register.collect_officers, extraction.first_fact],
)
def test_query_uses_one_scan_and_one_shuffle(spark, awkward_dir, query):
    plan_nodes = operators(query(spark, awkward_dir))
    assert plan_nodes.count("Scan") == plan_nodes.count("Exchange") == 1


def test_resolve_fields_broadcasts_concept_map(spark, awkward_dir):
    assert "BroadcastHashJoin" in operators(
        extraction.resolve_fields(spark, awkward_dir)
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    plan = explain_plan(register.unseen_ids(spark, awkward_dir))
    assert re.search(r"PushedFilters: .*EqualTo\(store_half,H1\)", plan)
    assert (
        "ReadSchema: struct<filing_seq:bigint,registered_number:string,store_year:int,store_half:string>"
        in plan
    )


def test_saved_searches_use_no_joins(spark, awkward_dir):
    assert not any(
        "Join" in node or "Cartesian" in node
        for node in operators(search.search_by_name(spark, awkward_dir))
    )
