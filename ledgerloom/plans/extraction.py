"""Queries that extract facts from documents and map them to filing fields."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import facts
from ledgerloom.operators.sizing import spread
from ledgerloom.sources import markup
from ledgerloom.sources.tables import Tables

_FIELD_VALUE_COLUMNS = (
    "doc_id",
    "field_name",
    "concept",
    "fact_ord",
    "fact_text",
    "amount",
)


def extract_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row per tagged fact from every document, tolerating malformed markup."""
    documents = (
        Tables(spark, data_dir).read("account_documents").select("doc_id", "doc_bytes")
    )
    return markup.extract_facts(spread(documents)).drop("parse_error")


def filing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one wide filing row per document, or an error row if extraction fails."""
    tables = Tables(spark, data_dir)
    documents = spread(tables.read("account_documents"))
    return facts.filings_from_documents(
        documents, tables.read("concept_map"), ["doc_id"]
    )


def first_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate facts by document and concept, and count the discarded values."""
    return facts.deduplicate_facts(Tables(spark, data_dir).read("account_facts"))


def map_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each fact to every filing field it can populate."""
    tables = Tables(spark, data_dir)
    return facts.map_facts_to_fields(
        tables.read("account_facts"), tables.read("concept_map")
    )


def resolve_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each document's field values from the highest-priority concepts present."""
    tables = Tables(spark, data_dir)
    return facts.resolve_field_facts(
        tables.read("account_facts"), tables.read("concept_map")
    ).select(*_FIELD_VALUE_COLUMNS)


def resolve_nonblank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve field values like `resolve_fields`, but skip concepts with blank values."""
    tables = Tables(spark, data_dir)
    resolved = facts.resolve_field_facts(
        tables.read("account_facts"), tables.read("concept_map"), skip_blank=True
    )
    return resolved.select(*_FIELD_VALUE_COLUMNS)


def clean_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the display text of every numeric fact into a number."""
    return facts.parse_fact_amounts(Tables(spark, data_dir).read("account_facts"))
