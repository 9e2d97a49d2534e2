"""Streaming concept profiling over facts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerloom.operators.concepts import profile_concepts
from ledgerloom.streaming.runner import maintain_table


def track_concept_profile(facts: DataFrame, folder: str) -> DataFrame:
    """Incrementally update each archive's concept counts and samples in `folder`, and return them."""
    profile = profile_concepts(facts, ["run_code"]).select(
        "run_code",
        "concept",
        "fact_count",
        col("first_seen.doc_id").alias("first_doc_id"),
        "value_kind",
        "sample_text",
    )
    return maintain_table(profile, folder, ["concept", "run_code"])
