"""Queries that analyse tagged concepts and the concept-to-field map."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.analytics import concept_upkeep, summaries
from ledgerloom.models.concept_fields import suggest_fields
from ledgerloom.operators.concepts import (
    count_documents_per_concept,
    monthly_top_concepts,
    profile_concepts,
)
from ledgerloom.sources.tables import Tables


def concept_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each concept's fact and document counts, with the type and a preview of its first value."""
    facts = Tables(spark, data_dir).read("account_facts")
    profile = profile_concepts(facts).join(
        count_documents_per_concept(facts), "concept"
    )
    return profile.select(
        "concept", "fact_count", "doc_count", "value_kind", "sample_text"
    )


def top_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most frequent concepts per month."""
    return monthly_top_concepts(Tables(spark, data_dir).read("account_facts"))


def frequent_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find concepts that account for a significant share of all facts."""
    return summaries.frequent_concepts(Tables(spark, data_dir).read("account_facts"))


def concept_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month changes in each concept's usage."""
    return concept_upkeep.concept_drift(Tables(spark, data_dir).read("account_facts"))


def unmapped_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unmapped concepts and the coverage gained by mapping those with a known name."""
    return concept_upkeep.unmapped_concepts(*_read_facts_and_map(spark, data_dir))


def concept_map_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extracted values changed by the concept map's overrides."""
    return concept_upkeep.override_impact(*_read_facts_and_map(spark, data_dir))


def misread_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find extracted amounts that are wrong because scale and sign attributes are ignored."""
    return concept_upkeep.misread_amounts(*_read_facts_and_map(spark, data_dir))


def prior_year_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find extracted amounts that belong to the prior year because contexts are ignored."""
    return concept_upkeep.prior_year_amounts(*_read_facts_and_map(spark, data_dir))


def suggest_concept_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely target field for each unmapped concept, with supporting evidence."""
    return suggest_fields(*_read_facts_and_map(spark, data_dir))


def _read_facts_and_map(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return tables.read("account_facts"), tables.read("concept_map")
