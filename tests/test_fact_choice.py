"""Edge-case and shuffle-size tests for fact deduplication and field resolution."""

import pytest
from pyspark.sql.functions import col, format_number, lit, pmod, posexplode, xxhash64

from ledgerloom.operators.facts import (
    FACTS_IN_MEMORY,
    deduplicate_facts,
    resolve_field_facts,
)
from ledgerloom.sources.concept_map import STANDARD_CONCEPTS, build_concept_map
from ledgerloom.storage.scratch import materialize
from tests.support import (
    make_df,
    collect_metric_values,
    values,
    count_shuffles_with_column,
)

pytestmark = pytest.mark.usefixtures("large_inputs")

FACTS_SCHEMA = (
    "doc_id long, concept string, fact_ord int, fact_tag string, fact_text string"
)


@pytest.fixture
def many_facts(spark):
    """Synthetic facts for 2,000 documents, each tagging every standard concept with an arbitrary amount."""
    concepts = lit(
        [
            concept
            for field_concepts in STANDARD_CONCEPTS.values()
            for concept in field_concepts
        ]
    )
    documents = spark.range(2000, numPartitions=2).toDF("doc_id")
    facts = documents.select(
        "doc_id", posexplode(concepts).alias("fact_ord", "concept")
    )
    amount = format_number(pmod(xxhash64("doc_id", "fact_ord"), lit(1_000_000)), 0)
    return materialize(
        facts.withColumns({"fact_tag": lit("nonFraction"), "fact_text": amount}),
        "facts",
    )


def shuffled_bytes(df):
    return sum(collect_metric_values(df, "Exchange", "shuffleBytesWritten"))


def test_deduplicate_facts_limits_shuffle_bytes_per_fact(many_facts):
    assert 0 < shuffled_bytes(deduplicate_facts(many_facts)) / many_facts.count() < 22


@pytest.mark.parametrize("last", [9, FACTS_IN_MEMORY + 1])
def test_deduplicate_facts_handles_null_empty_and_duplicate_rows(spark, last):
    rows = [
        (1, "a", 1, "nonNumeric", "x"),
        (1, "a", 2, "nonFraction", None),
        (1, "a", last, "nonFraction", "x"),
        (1, "A", 3, "fraction", " "),
        (1, "A", 4, "nonNumeric", ""),
        (1, "", 5, "nonFraction", "1"),
        (1, None, 6, "nonFraction", "1"),
        (2, "a", None, None, None),
        (None, "a", 1, "nonNumeric", "y"),
    ]
    deduplicated = deduplicate_facts(make_df(spark, FACTS_SCHEMA, rows * 2))
    assert values(deduplicated, *deduplicated.columns) == [
        (None, "a", 1, "nonNumeric", "y", 1, 1),
        (1, "A", 3, "fraction", " ", 2, 2),
        (1, "a", 2, "nonFraction", None, 3, 1),
        (2, "a", None, None, None, 1, 0),
    ]
    assert deduplicate_facts(make_df(spark, FACTS_SCHEMA, [])).isEmpty()


def test_nonblank_resolution_limits_shuffle_bytes_per_fact(spark, many_facts):
    resolved = resolve_field_facts(
        many_facts, build_concept_map(spark, {"company_id": ["n"]}), skip_blank=True
    )
    projected = resolved.select(
        "doc_id", "field_name", "concept", "fact_ord", "fact_text", "amount"
    )
    assert 0 < shuffled_bytes(projected) / many_facts.count() < 35
    assert not count_shuffles_with_column(projected, "fact_tag")


def test_skewed_document_is_reduced_before_shuffle(spark, many_facts):
    skewed = many_facts.withColumns(
        {"doc_id": col("doc_id") % 2, "fact_ord": 100 * col("doc_id") + col("fact_ord")}
    )
    resolved = resolve_field_facts(
        skewed, build_concept_map(spark, {"company_id": ["n"]}), skip_blank=True
    )
    assert (
        max(collect_metric_values(resolved, "Exchange", "shuffleRecordsWritten"))
        < many_facts.count() / 100
    )


def test_concept_rank_ties_are_broken_by_tag_and_position(spark):
    entries = [("debtors", "default", 1, concept) for concept in "ab"]
    concept_map = make_df(
        spark,
        "field_name string, map_layer string, concept_rank int, concept string",
        entries,
    )
    rows = [(1, "a", 1, "nonNumeric", "1"), (1, "b", 2, "nonFraction", "2")]
    rows += [(2, "a", 2, "nonFraction", "3"), (2, "b", 1, "nonFraction", "4")]
    assert values(
        resolve_field_facts(
            make_df(spark, FACTS_SCHEMA, rows), concept_map, skip_blank=True
        ),
        "amount",
    ) == [2, 4]


@pytest.mark.parametrize("map_is_large", [False, True])
def test_nonblank_resolution_handles_null_empty_and_duplicate_rows(
    spark, monkeypatch, map_is_large
):
    if map_is_large:
        monkeypatch.setattr("ledgerloom.operators.facts._MAX_BROADCAST_MAP_BYTES", 0)
    concept_map = build_concept_map(
        spark, {"company_id": ["b"], "debtors": ["a", "b", "c"]}
    )
    rows = [
        (1, "a", 1, "nonNumeric", "1"),
        (1, "a", 2, "nonFraction", "\u2003"),
        (1, "a", 3, "nonFraction", "3"),
        (1, "b", 4, "nonFraction", "-"),
        (1, "c", 5, "nonFraction", "5"),
        (2, "a", 1, "nonFraction", None),
        (2, "b", 2, "nonFraction", ""),
        (2, None, 3, "nonFraction", "3"),
        (2, "", 4, "nonFraction", "4"),
        (None, "c", None, None, " 7 "),
    ]
    resolved = resolve_field_facts(
        make_df(spark, FACTS_SCHEMA, rows * 2), concept_map, skip_blank=True
    )
    assert values(
        resolved, "doc_id", "field_name", "concept", "fact_ord", "fact_text", "amount"
    ) == [
        (None, "debtors", "c", None, " 7 ", 7),
        (1, "company_id", "b", 4, "-", None),
        (1, "debtors", "b", 4, "-", None),
    ]
    empty_df = make_df(spark, FACTS_SCHEMA, [])
    assert resolve_field_facts(empty_df, concept_map, skip_blank=True).isEmpty()
    assert resolved.dtypes == resolve_field_facts(empty_df, concept_map).dtypes
