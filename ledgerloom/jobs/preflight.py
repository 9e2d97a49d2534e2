"""Validate a concept map against landed volumes before loading them.

Sources use different concept names for the company number. If the map lacks the right name, an unchecked ingest
would reject every filing and still succeed.
"""

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    lit,
    sort_array,
    when,
)

from ledgerloom.operators.facts import filings_from_facts
from ledgerloom.operators.merge import has_number
from ledgerloom.sources.archives import parse_documents
from ledgerloom.sources.volumes import with_readable_flag
from ledgerloom.storage.scratch import materialize, staged

log = logging.getLogger(__name__)

# Maximum number of concepts to list in a message. The per-volume results include all of them.
_MAX_PROPOSED_CONCEPTS = 20


class RefusedBatchError(ValueError):
    """Raised when a batch has tagged documents but none contains a mapped company number concept."""

    def __init__(self, proposed_concepts: list[str]):
        self.proposed_concepts = proposed_concepts
        super().__init__(
            "no document has a concept that the map lists for company_id, so nothing is loaded; "
            f"concepts that seem to hold a company number: {', '.join(proposed_concepts) or 'none'}"
        )


@dataclass(frozen=True)
class PreflightReport:
    """Whether an ingest would reject the batch, the most frequent concepts to add, and the per-volume results."""

    refused: bool
    proposed_concepts: list[str]
    volumes: DataFrame = field(repr=False)


def validate_concept_map(volumes: DataFrame, concept_map: DataFrame) -> PreflightReport:
    """Count the documents per volume that are tagged, have a mapped number concept, and have a company number.

    A volume's `verdict` is `unreadable`, `no_facts`, `map_mismatch` or `ok`. Its `proposed_concepts` are
    concepts whose value looks like a company number, taken from documents with no mapped number concept.
    """
    documents = parse_documents(volumes).withColumn(
        "run_code", lit(None).cast("string")
    )
    parsed = filings_from_facts(documents, concept_map, ["member_ord"])
    status = (
        when(~col("readable"), "unreadable")
        .when(col("tagged_documents") == 0, "no_facts")
        .when(is_mismatch(), "map_mismatch")
        .otherwise("ok")
    )
    with staged(
        parsed.select(
            "zip_url", "tagged", "mapped", "registered_number", "number_concepts"
        ),
        "tried",
    ) as parsed:
        results = (
            with_readable_flag(volumes)
            .join(compute_map_coverage(parsed), "zip_url", "left")
            .fillna(0)
        )
        concepts = coalesce("proposed_concepts", array()).alias("proposed_concepts")
        count_cols = ("tagged_documents", "mapped_documents", "loadable_documents")
        results = materialize(
            results.select("zip_url", status.alias("verdict"), *count_cols, concepts),
            "preflight",
        )
        report = PreflightReport(
            is_batch_rejected(parsed), top_proposed_concepts(parsed), results
        )
    log.log(logging.WARNING if report.refused else logging.INFO, "%s", report)
    return report


def compute_map_coverage(filings: DataFrame) -> DataFrame:
    """Compute the document counts and `proposed_concepts` per `zip_url` that `validate_concept_map` reports."""
    conditions = {
        "tagged": col("tagged"),
        "mapped": col("mapped"),
        "loadable": has_number(),
    }
    counts = (
        count_if(condition).alias(f"{name}_documents")
        for name, condition in conditions.items()
    )
    concepts = sort_array(collect_set("concept")).alias("proposed_concepts")
    proposed = _explode_proposed_concepts(filings).groupBy("zip_url").agg(concepts)
    return filings.groupBy("zip_url").agg(*counts).join(proposed, "zip_url", "left")


def is_mismatch() -> Column:
    """Return a predicate for `compute_map_coverage` rows with tagged documents but no mapped number concept."""
    return (col("tagged_documents") > 0) & (col("mapped_documents") == 0)


def is_batch_rejected(filings: DataFrame) -> bool:
    """Return whether some parsed documents are `tagged` but none is `mapped`."""
    return filings.filter("mapped").isEmpty() and not filings.filter("tagged").isEmpty()


def top_proposed_concepts(filings: DataFrame) -> list[str]:
    """Return the concepts that most often contain a company number in unmapped documents."""
    counts = _explode_proposed_concepts(filings).groupBy("concept").count()
    return [
        row.concept
        for row in counts.orderBy(desc("count"), "concept").take(_MAX_PROPOSED_CONCEPTS)
    ]


def _explode_proposed_concepts(filings: DataFrame) -> DataFrame:
    return filings.filter(~col("mapped")).select(
        "zip_url", explode("number_concepts").alias("concept")
    )
