"""Find companies missing from the register and build candidate entries to backfill them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, nullif, struct

from ledgerloom.functions.identifiers import (
    KEY_NORMALIZERS,
    NumberNormalizer,
    canonical_number,
)
from ledgerloom.operators.filings import get_load_order_column
from ledgerloom.operators.ranking import keep_last
from ledgerloom.periods import HALF_YEAR
from ledgerloom.sources.responses import (
    get_latest_responses,
    with_officers,
    with_profile,
    with_search_hit,
)

# Company fields common to snapshot records and fetched profiles.
ENTRY_FIELDS = (
    "entity_current_legal_name",
    "company_type",
    "company_status",
    "incorporation_date",
    "sic_codes",
    "registered_office_postcode",
    "registered_office_post_town",
)

FILER_KEY = (*HALF_YEAR, "number_key")


def get_distinct_filers(filings: DataFrame, key_format: str) -> DataFrame:
    """Return the distinct `number_key` values per half-year, from both company number columns.

    `key_format` is `digit` or `canonical`. `first_spelling` is the key's earliest raw value, with
    `registered_number` taking precedence over `company_id`. `filing_count` counts each filing once per key.
    """
    normalizer = KEY_NORMALIZERS[key_format]
    keyed_filings = filings.withColumns(
        {
            "first_key": normalizer(col("registered_number")),
            "second_key": normalizer(col("company_id")),
        }
    )

    def build_occurrence(rank, key, column):
        sort_key = struct(
            lit(rank).alias("rank"),
            get_load_order_column(filings),
            col(column).alias("spelling"),
        )
        return struct(key.alias("number_key"), sort_key.alias("seen"))

    occurrences = array(
        build_occurrence(1, col("first_key"), "registered_number"),
        build_occurrence(2, nullif("second_key", "first_key"), "company_id"),
    )
    return (
        keyed_filings.select(*HALF_YEAR, inline(occurrences))
        .filter(col("number_key").isNotNull())
        .groupBy("number_key", *HALF_YEAR)
        .agg(
            F.min("seen").spelling.alias("first_spelling"),
            count("*").alias("filing_count"),
        )
    )


def find_unregistered_filers(
    filings: DataFrame, register: DataFrame, key_format: str
) -> DataFrame:
    """Return the distinct filers whose key matches no `registered_number` in the register for the same half-year."""
    key = KEY_NORMALIZERS[key_format](col("registered_number"))
    register_keys = register.select(key.alias("number_key"), *HALF_YEAR).distinct()
    return get_distinct_filers(filings, key_format).join(
        register_keys, register_keys.columns, "left_anti"
    )


def find_unseen_numbers(filings: DataFrame, seen_ids: DataFrame) -> DataFrame:
    """Return the raw `registered_number` values in `filings` that have no exact match in `seen_ids`."""
    numbers = (
        filings.filter(col("registered_number").isNotNull())
        .groupBy("registered_number")
        .agg(
            count("*").alias("filing_count"),
            F.min("filing_seq").alias("first_filing_seq"),
        )
    )
    seen_numbers = seen_ids.select(col("company_id").alias("registered_number"))
    return numbers.join(seen_numbers, "registered_number", "left_anti")


def prioritize_filers(
    pending_filers: DataFrame, failures: DataFrame, limit: int
) -> DataFrame:
    """Select up to `limit` filers for a run, each with its count of previous `failures`.

    Filers with the fewest failures come first, so that repeated runs eventually cover the whole backlog.
    """
    failure_counts = failures.groupBy(*FILER_KEY).agg(count("*").alias("failures"))
    candidates = pending_filers.join(failure_counts, list(FILER_KEY), "left").fillna(
        {"failures": 0}
    )
    return candidates.orderBy("failures", *FILER_KEY).limit(limit)


def build_entries_from_responses(
    responses: DataFrame,
    hit_normalizer: NumberNormalizer | None = None,
    officers: bool = False,
) -> DataFrame:
    """Build one register entry per `requested_id` that has a usable profile.

    If `hit_normalizer` is given, correct each entry using the search hit whose normalized number matches.
    """
    endpoints = [
        "profile",
        *(["search"] if hit_normalizer else []),
        *(["officers"] if officers else []),
    ]
    entries = with_profile(get_latest_responses(responses, *endpoints))
    if hit_normalizer:
        entries = with_search_hit(entries, hit_normalizer)
    return with_officers(entries) if officers else entries


def filter_numbered_records(records: DataFrame) -> DataFrame:
    """Add `canonical_number` to snapshot records and drop those where it is null."""
    normalized_df = records.withColumn(
        "canonical_number", canonical_number(col("registered_number"))
    )
    return normalized_df.filter(col("canonical_number").isNotNull())


def get_latest_snapshot_entries(records: DataFrame) -> DataFrame:
    """Return the latest snapshot record for each `canonical_number`."""
    return keep_last(
        filter_numbered_records(records), ["canonical_number"], ["zip_url", "record_no"]
    )
