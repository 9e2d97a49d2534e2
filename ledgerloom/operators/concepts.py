"""Frequency counts and sample values for the concepts tagged in filings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    struct,
    substring,
)

from ledgerloom.functions.amounts import value_kind
from ledgerloom.functions.dates import run_month
from ledgerloom.functions.text import null_if_empty, trimmed
from ledgerloom.operators.facts import documents_are_small, filter_named_facts
from ledgerloom.operators.ranking import top_k

SAMPLE_LENGTH = 120
TOP_CONCEPTS = 30
# Sentinel for the total over all documents; safe because real concepts are never empty.
ALL_DOCUMENTS = ""


def profile_concepts(
    facts: DataFrame,
    group_by: Sequence[str] = (),
    order_by: Sequence[str] = ("doc_id", "fact_ord"),
    *aggs: Column
) -> DataFrame:
    """Return the `fact_count` and a sample of the first fact for each concept and `group_by` group.

    The first fact is the minimum by the `order_by` columns, whose values are kept in the `first_seen`
    struct, so the result is independent of row order. `aggs` are additional aggregate expressions.
    Streaming DataFrames are also supported.
    """
    profiles = (
        filter_named_facts(facts)
        .groupBy("concept", *group_by)
        .agg(
            count("*").alias("fact_count"),
            F.min(struct(*order_by, "fact_text")).alias("first_seen"),
            *aggs
        )
    )
    text = col("first_seen.fact_text")
    return profiles.withColumns(
        {
            "value_kind": value_kind(text),
            "sample_text": substring(
                coalesce(trimmed(text), lit("")), 1, SAMPLE_LENGTH
            ),
            "first_seen": col("first_seen").dropFields("fact_text"),
        }
    )


def count_documents_per_concept(
    facts: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Count distinct documents as `doc_count` for each concept and `group_by` group.

    The `ALL_DOCUMENTS` row counts every document in the group, regardless of its concepts.
    """
    if documents_are_small(facts):
        # Shuffle one row per document instead of one per document and concept.
        docs = facts.groupBy("doc_id", *group_by).agg(
            collect_set(null_if_empty(col("concept"))).alias("concepts")
        )
        doc_concepts = docs.select(
            explode(array_append("concepts", ALL_DOCUMENTS)).alias("concept"), *group_by
        )
    else:
        concepts = explode(array("concept", lit(ALL_DOCUMENTS))).alias("concept")
        doc_concepts = (
            facts.select("doc_id", concepts, *group_by)
            .dropna(subset="concept")
            .distinct()
        )
    return doc_concepts.groupBy("concept", *group_by).agg(count("*").alias("doc_count"))


def monthly_top_concepts(facts: DataFrame, k: int = TOP_CONCEPTS) -> DataFrame:
    """Return each month's `k` most frequent concepts and their share of facts, breaking ties by first occurrence."""
    counts = (
        filter_named_facts(facts)
        .groupBy("concept", run_month(col("run_code")).alias("run_month"))
        .agg(
            count("*").alias("fact_count"),
            F.min(struct("doc_id", "fact_ord")).alias("first_seen"),
        )
    )
    totals = counts.groupBy("run_month").agg(F.sum("fact_count").alias("month_facts"))
    top_concepts = top_k(
        counts, ["run_month"], [desc("fact_count"), "first_seen"], k, "frequency_rank"
    )
    share = col("fact_count") / col("month_facts")
    return top_concepts.join(totals, "run_month").select(
        "run_month",
        "frequency_rank",
        "concept",
        "fact_count",
        share.alias("fact_share"),
    )
