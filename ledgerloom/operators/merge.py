"""Assign incoming rows to half-year partitions and upsert them into the stored rows."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    find_in_set,
    lit,
    regexp_substr,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import BooleanType

from ledgerloom.functions.dates import coalesce_dates, parse_date, utc_day
from ledgerloom.functions.text import is_blank
from ledgerloom.operators.filings import get_keyed_filings
from ledgerloom.operators.frames import conform_to_schema, union_all
from ledgerloom.operators.ranking import keep_last, keep_last_with_count
from ledgerloom.periods import (
    HALF_YEAR,
    HalfYear,
    half_of,
    in_half_years,
    with_half_year,
)
from ledgerloom.schemas import COMPANY_REGISTER, LOADED_FILINGS, LONG, TEXT, struct_of

# The registered number comes first because Spark sorts fastest on a high-cardinality leading column.
MERGE_KEY = ("registered_number", "key_date", *HALF_YEAR)

# Precedence of loads merged together, lowest first. Daily loads are further ordered by date.
LOAD_KINDS = ("monthly", "feed", "daily")
# Ordering within a load kind: arrival order for feeds; period, volume and member for archives.
ORDER_IN_LOAD = ("arrival_seq", "run_code", "zip_url", "member_ord")
# Columns recorded in the change log for both the new and the previous version of a key.
LOGGED_COLUMNS = (
    "filing_seq",
    "loaded_by",
    "run_code",
    "zip_url",
    "member_ord",
    "arrival_seq",
    "current_assets",
)

# Audit columns added by the two merge strategies that can lose filings.
AUDIT_SCHEMA = struct_of(merged_rows=LONG, key_column=TEXT, moved=BooleanType())


def key_date() -> Column:
    """Return the date that, together with the exact registered number, identifies a filing's set of accounts."""
    return coalesce_dates("balance_sheet_date", "period_end")


def has_number() -> Column:
    """Check that a filing has a registered number. Without one, unrelated filings would collide on the merge key."""
    return ~is_blank(col("registered_number"))


def assign_partitions(filings: DataFrame, fallback_date: Column) -> DataFrame:
    """Assign each filing a half-year partition by balance sheet date, then period end, then `fallback_date`.

    Adds the chosen date as `route_date` and its source as `routed_by`. There is no cutoff for late-arriving filings.
    """
    balance_sheet = parse_date(col("balance_sheet_date"))
    period_end = parse_date(col("period_end"))
    source = when(balance_sheet.isNotNull(), "balance_sheet_date").when(
        period_end.isNotNull(), "period_end"
    )
    routed = filings.withColumns(
        {
            "route_date": coalesce(balance_sheet, period_end, fallback_date),
            "routed_by": source.otherwise("fallback"),
        }
    )
    return with_half_year(routed, col("route_date"))


def assign_incoming_partitions(incoming: DataFrame) -> DataFrame:
    """Assign partitions to a feed. Undated filings use their archive month's 15th, or else the date received."""
    mid_month = parse_date(
        concat(regexp_substr("run_code", lit(r"^[0-9]{4}-[0-9]{2}\z")), lit("-15"))
    )
    return assign_partitions(incoming, coalesce(mid_month, utc_day(col("received_at"))))


def merge_filings(
    stored: DataFrame, new: DataFrame, by_origin: bool = False
) -> DataFrame:
    """Upsert filings, keeping one entire row per half-year, registered number and key date.

    New rows take precedence over stored ones, with ties broken by the highest `filing_seq`. With `by_origin`,
    load time is ignored: the last row by `LOAD_KINDS` and `ORDER_IN_LOAD` is kept, and rows with no load rank lowest.
    """
    combined = _union_stored_and_new(stored, new).withColumn("key_date", key_date())
    return keep_last(combined, MERGE_KEY, [_precedence(by_origin), "filing_seq"]).drop(
        "is_new", "key_date"
    )


def get_merge_changes(
    stored: DataFrame, new: DataFrame, by_origin: bool = False
) -> DataFrame:
    """Return the keys that `merge_filings` would insert or replace, even if the values are unchanged.

    `change_kind` is `added` or `replaced`. It is followed by the `LOGGED_COLUMNS` of the new row, then those of the
    stored row prefixed with `previous_`. A null `loaded_by` is reported as `stored`. Only these columns are shuffled.
    """
    combined = (
        _union_stored_and_new(stored, new)
        .withColumn("key_date", key_date())
        .fillna({"loaded_by": "stored"})
    )
    version = struct(_precedence(by_origin).alias("precedence"), *LOGGED_COLUMNS)
    is_new = col("is_new")
    latest_versions = combined.groupBy(*MERGE_KEY).agg(
        F.max(when(is_new, version)).alias("winner"),
        F.max(when(~is_new, version)).alias("previous"),
    )
    winner = col("winner")
    previous = col("previous")
    return latest_versions.filter(previous.isNull() | (winner > previous)).select(
        *MERGE_KEY,
        when(previous.isNull(), "added").otherwise("replaced").alias("change_kind"),
        *(f"winner.{name}" for name in LOGGED_COLUMNS),
        *(previous[name].alias(f"previous_{name}") for name in LOGGED_COLUMNS),
    )


def merge_on_single_date_column(
    stored: DataFrame, new: DataFrame, by_balance_sheet: Collection[HalfYear]
) -> DataFrame:
    """Merge using the legacy rule: one date column per half-year, with no fallback to the other.

    Half-years in `by_balance_sheet` are keyed on the balance sheet date, the rest on the period end. Filings
    that share a registered number and lack that date collapse into one row, as reported by `merged_rows`.
    """
    uses_balance_sheet = in_half_years(by_balance_sheet)
    date_text = when(uses_balance_sheet, col("balance_sheet_date")).otherwise(
        col("period_end")
    )
    combined = union_all([stored, new]).withColumn("key_date", date_text)
    combined = combined.withColumn("key_date", parse_date(col("key_date")))
    merged = keep_last_with_count(combined, MERGE_KEY, ["filing_seq"], "merged_rows")
    key_column = when(uses_balance_sheet, "balance_sheet_date").otherwise("period_end")
    return merged.withColumn("key_column", key_column).drop("key_date")


def reassign_and_deduplicate_filings(filings: DataFrame) -> DataFrame:
    """Reassign filings with a company key to their date's half-year, keeping the latest per key and date.

    `moved` flags retained rows that changed partition. `merged_rows` is the row count before deduplication.
    """
    year = coalesce(F.year("filing_date"), "store_year")
    half = coalesce(half_of(col("filing_date")), "store_half")
    moved = (year != col("store_year")) | (half != col("store_half"))
    reassigned = get_keyed_filings(filings).withColumns(
        {"moved": moved, "store_year": year, "store_half": half}
    )
    latest = keep_last_with_count(
        reassigned,
        ["company_key", "filing_date", *HALF_YEAR],
        ["filing_seq"],
        "merged_rows",
    )
    return latest.drop("company_key", "filing_date")


def merge_entries(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert register entries, keeping the latest per half-year and exact number. New entries take precedence."""
    combined = _union_stored_and_new(stored, conform_to_schema(new, COMPANY_REGISTER))
    order = ["is_new", col("entry_seq").isNull(), "entry_seq", "last_updated"]
    return keep_last(combined, ["registered_number", *HALF_YEAR], order).drop("is_new")


def compute_merge_metrics(stored: DataFrame, routed: DataFrame) -> DataFrame:
    """Count incoming rows, and the keys a merge would add or replace, for each half-year in `routed`."""
    is_new = col("is_new")
    key_counts = (
        _union_stored_and_new(stored, routed)
        .groupBy(*HALF_YEAR, "registered_number", key_date())
        .agg(
            count_if(is_new).alias("received"),
            count_if(is_new & col("parse_error").isNotNull()).alias("errors"),
            count_if(~is_new).alias("stored"),
        )
    )
    is_accepted = (col("received") > 0) & has_number()
    was_stored = col("stored") > 0
    merged_key_count = when(bool_or(is_accepted), count_if(is_accepted | was_stored))
    metrics = key_counts.groupBy(*HALF_YEAR).agg(
        F.sum("received").alias("received_rows"),
        F.sum(when(is_accepted, 0).otherwise(col("received"))).alias("rejected_rows"),
        F.sum("errors").alias("error_rows"),
        count_distinct(when(is_accepted, col("registered_number"))).alias(
            "distinct_numbers"
        ),
        count_if(is_accepted & ~was_stored).alias("added_keys"),
        count_if(is_accepted & was_stored).alias("replaced_keys"),
        F.sum("stored").alias("rows_before"),
        coalesce(merged_key_count, F.sum("stored")).alias("rows_after"),
    )
    return metrics.filter(col("received_rows") > 0)


def build_reject_records(filings: DataFrame) -> DataFrame:
    """Build records for rejected filings, with a `reject_reason` and a `reject_id` hashed from their origin."""
    rejects = conform_to_schema(filings, LOADED_FILINGS).drop("place")
    origin = to_json(
        struct("filing_seq", "arrival_seq", "checksum", "zip_url", "member_ord")
    )
    reason = when(col("parse_error").isNotNull(), "parse_error").otherwise("no_number")
    return rejects.withColumns(
        {"reject_id": sha2(origin, 256), "reject_reason": reason}
    )


def _precedence(by_origin: bool) -> Column:
    kind_rank = find_in_set("loaded_by", lit(",".join(LOAD_KINDS)))
    return (
        when(kind_rank > 0, struct(kind_rank.alias("kind"), *ORDER_IN_LOAD))
        if by_origin
        else col("is_new")
    )


def _union_stored_and_new(stored: DataFrame, new: DataFrame) -> DataFrame:
    return union_all(
        [stored.withColumn("is_new", lit(False)), new.withColumn("is_new", lit(True))]
    )
