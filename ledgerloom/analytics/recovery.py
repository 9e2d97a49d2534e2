"""Match filings to companies by name when the company number is missing or invalid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, when

from ledgerloom.functions.identifiers import PLACEHOLDER_NUMBER
from ledgerloom.functions.text import plain_name
from ledgerloom.operators.filings import filing_key
from ledgerloom.operators.near_misses import find_single_edit_pairs
from ledgerloom.operators.register import get_keyed_entries
from ledgerloom.operators.skew import skew_join
from ledgerloom.storage.scratch import materialize


def recover_numbers(filings: DataFrame, register: DataFrame) -> DataFrame:
    """Find candidate companies for each filing that has a name but a missing or placeholder company key.

    Candidates are companies that have ever had the same normalized name, falling back to an edit distance of 1.
    `recovered_key` is set only if there is exactly one candidate.
    """
    name = col("entity_current_legal_name")
    normalized = plain_name(name).alias("plain")
    has_name = col("plain") != ""
    keyless = filings.filter(
        coalesce(filing_key(), lit(PLACEHOLDER_NUMBER)) == PLACEHOLDER_NUMBER
    )
    keyless = materialize(
        keyless.select("filing_seq", name.alias("filed_name"), normalized).filter(
            has_name
        ),
        "lost-filings",
    )
    lookup = (
        get_keyed_entries(register)
        .filter(col("company_key") != PLACEHOLDER_NUMBER)
        .select(normalized, "company_key")
    )
    lookup = materialize(lookup.filter(has_name).distinct(), "name-bearers")

    filed_names = keyless.select("plain").distinct()
    known_names = lookup.select("plain").distinct()
    exact_matches = lookup.join(filed_names, "plain", "left_semi").withColumn(
        "edit_distance", lit(0)
    )
    fuzzy_matches = materialize(
        find_single_edit_pairs(filed_names.subtract(known_names), known_names),
        "near-names",
    )
    fuzzy_matches = skew_join(
        lookup.withColumnRenamed("plain", "known"), fuzzy_matches, ["known"]
    )
    count = count_distinct("company_key")
    candidates = (
        exact_matches.union(fuzzy_matches.select("typed", "company_key", lit(1)))
        .groupBy("plain", "edit_distance")
        .agg(
            count.alias("candidate_count"),
            when(count == 1, F.min("company_key")).alias("recovered_key"),
        )
    )
    joined = skew_join(
        keyless, materialize(candidates, "name-candidates"), ["plain"], "left"
    ).fillna({"candidate_count": 0})
    return joined.select(
        "filing_seq", "filed_name", "candidate_count", "edit_distance", "recovered_key"
    )
