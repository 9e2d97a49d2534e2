"""Tests that every named query expressible in SQL returns the same rows as its SQL equivalent."""

import os
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest

from ledgerloom.operators import facts
from ledgerloom.plans import sql
from ledgerloom.plans.index import named_queries
from ledgerloom.session import session_settings
from tests.support import LARGE_INPUT_SETTINGS, assert_same_rows, collect_rows, run_sql


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward_dir):
    """Yield futures for the DataFrame and SQL results of each selected test case.

    Cases run concurrently because a single small query leaves most cores idle.
    """

    def run_case(table_set, name):
        session = spark.newSession()
        input_dir = (
            awkward_dir
            if table_set == "awkward"
            else f"{os.environ['TEST_DATA_DIR']}/{table_set}"
        )
        with session_settings(
            session, LARGE_INPUT_SETTINGS if table_set == "awkward" else {}
        ):
            return collect_rows(named_queries()[name](session, input_dir)), run_sql(
                input_dir, name
            )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["table_set"], case["name"]): pool.submit(run_case, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", ["first_fact", "concept_drift", "unmapped_concepts"])
def test_results_match_sql_when_documents_exceed_in_memory_fact_limit(
    spark, awkward_dir, name
):
    with patch.object(facts, "FACTS_IN_MEMORY", 5):
        assert_same_rows(
            named_queries()[name](spark, awkward_dir), run_sql(awkward_dir, name)
        )
