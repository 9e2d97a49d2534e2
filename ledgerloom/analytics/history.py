"""Company change history: register versions, snapshot diffs and period-over-period comparisons of accounts."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    datediff,
    equal_null,
    explode,
    lag,
    last,
    lit,
    lower,
    max_by,
    sort_array,
    struct,
    try_divide,
    when,
)

from ledgerloom.functions.dates import utc_day
from ledgerloom.functions.identifiers import canonical_number
from ledgerloom.functions.text import is_blank
from ledgerloom.operators.filings import (
    get_keyed_filings,
    get_latest_versions,
    get_load_order_column,
)
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.ranking import (
    keep_last,
    neighbours_by_slices,
    neighbours_by_window,
)
from ledgerloom.operators.register import (
    get_current_entries,
    entry_order,
    has_status,
    get_keyed_entries,
)
from ledgerloom.operators.skew import salt_hot_keys, split_by_hot_keys

SNAPSHOT_DIFF_COLUMNS = (
    "company_status",
    "company_type",
    "entity_current_legal_name",
    "registered_office_postcode",
    "sic_codes",
)

# Twelve months to the next year end, plus a nine-month filing period.
MONTHS_UNTIL_DUE = 21


def diff_snapshots(old_records: DataFrame, new_records: DataFrame) -> DataFrame:
    """Return the companies `added`, `removed` or `changed` between two snapshots, with the changed fields."""
    records = union_all(
        [
            old_records.withColumn("is_new", lit(False)),
            new_records.withColumn("is_new", lit(True)),
        ]
    )
    records = records.withColumn(
        "canonical_number", canonical_number(col("registered_number"))
    )
    record = struct("zip_url", "record_no", *SNAPSHOT_DIFF_COLUMNS)
    record_pairs = (
        records.filter(col("canonical_number").isNotNull())
        .groupBy("canonical_number")
        .agg(
            F.max(when(~col("is_new"), record)).alias("old"),
            F.max(when(col("is_new"), record)).alias("new"),
        )
    )
    old, new = col("old"), col("new")
    in_both = old.isNotNull() & new.isNotNull()
    changed_fields = [
        when(in_both & ~old[name].eqNullSafe(new[name]), name)
        for name in SNAPSHOT_DIFF_COLUMNS
    ]
    return record_pairs.filter(~in_both | coalesce(*changed_fields).isNotNull()).select(
        "canonical_number",
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("change_kind"),
        array_compact(array(*changed_fields)).alias("changed_fields"),
        old.company_status.alias("old_status"),
        new.company_status.alias("new_status"),
    )


def build_register_history(register: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each company's name, status and postcode, with contiguous validity periods."""
    dated_entries = get_keyed_entries(register).filter(col("last_updated").isNotNull())
    regular_entries, hot_entries = split_by_hot_keys(dated_entries, ["company_key"])
    # Repartition the non-skewed keys by company so that all their windows share one shuffle.
    versions = _versions(
        regular_entries.repartition("company_key"), neighbours_by_window
    )
    return (
        versions
        if hot_entries is None
        else versions.union(_versions(hot_entries, neighbours_by_slices))
    )


def _versions(
    dated_entries: DataFrame, with_neighbours: Callable[..., DataFrame]
) -> DataFrame:
    state = struct(
        "entity_current_legal_name",
        lower("company_status").alias("company_status"),
        "registered_office_postcode",
    )
    entries = keep_last(dated_entries, ["company_key", "last_updated"], entry_order())
    entries = entries.select("company_key", "last_updated", state.alias("state"))
    version_starts = (
        with_neighbours(entries, ["company_key"], ["last_updated"], col("state"))
        .filter(~equal_null("state", "previous"))
        .select(
            *entries.columns,
            col("position").alias("entry_no"),
            col("group_size").alias("entries")
        )
    )
    versions = with_neighbours(
        version_starts,
        ["company_key"],
        ["last_updated"],
        struct("last_updated", "entry_no"),
    )
    return versions.select(
        "company_key",
        col("position").cast("int").alias("version_no"),
        "state.*",
        col("last_updated").alias("valid_from"),
        col("following.last_updated").alias("valid_to"),
        (coalesce("following.entry_no", col("entries") + 1) - col("entry_no")).alias(
            "entry_count"
        ),
    )


def join_register_as_of_filing(filings: DataFrame, register: DataFrame) -> DataFrame:
    """Join each dated filing to the latest register entry, if any, as of the end of its filing date.

    Filings and entries are unioned into one timeline per company, and the latest entry is
    forward-filled. Entries are deduplicated to one per company and day, so a hot key's filings can be
    salted across many partitions, with its entries replicated to each.
    """
    dated = (
        get_keyed_entries(register)
        .withColumn("day", utc_day(col("last_updated")))
        .dropna(subset="day")
    )
    entry = struct("entry_seq", "entity_current_legal_name", "company_status", "day")
    entries = keep_last(dated, ["company_key", "day"], entry_order()).select(
        "company_key", "day", entry.alias("entry")
    )
    filing_events = get_keyed_filings(filings).select(
        "filing_seq", "company_key", col("filing_date").alias("day")
    )
    filing_events, entries, partition_keys = salt_hot_keys(
        filing_events.dropna(subset="day"), entries, ["company_key"]
    )

    timeline = union_all([filing_events, entries]).withColumn(
        "is_filing", col("entry").isNull()
    )
    window = (
        Window.partitionBy(*partition_keys)
        .orderBy("day", "is_filing")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn("entry", last("entry", ignorenulls=True).over(window))
        .filter("is_filing")
        .select(
            "filing_seq",
            "company_key",
            col("day").alias("filing_date"),
            "entry.entry_seq",
            "entry.entity_current_legal_name",
            "entry.company_status",
            datediff("day", "entry.day").alias("entry_age_days"),
        )
    )


def filing_changes(filings: DataFrame) -> DataFrame:
    """Compute asset growth and the change in shareholder funds since each company's previous accounts."""
    # Deduplicate versions first, so each company's window partition has at most one row per calendar day.
    accounts = get_latest_versions(get_keyed_filings(filings))
    lag_cols = ("filing_date", "current_assets", "shareholder_funds")
    window = Window.partitionBy("company_key").orderBy("filing_date")
    previous = col("previous")
    growth = try_divide(
        col("current_assets") - previous.current_assets, F.abs(previous.current_assets)
    )
    turned_negative = (col("shareholder_funds") < 0) & (previous.shareholder_funds >= 0)
    return accounts.withColumn("previous", lag(struct(*lag_cols)).over(window)).select(
        "company_key",
        "filing_date",
        "filing_seq",
        "current_assets",
        "shareholder_funds",
        previous.filing_date.alias("previous_date"),
        datediff("filing_date", previous.filing_date).alias("gap_days"),
        growth.alias("assets_growth"),
        (col("shareholder_funds") - previous.shareholder_funds).alias("funds_change"),
        coalesce(turned_negative, lit(False)).alias("turned_negative"),
    )


def overdue_filers(
    register: DataFrame, as_of: date, *filing_tables: DataFrame
) -> DataFrame:
    """Return active companies whose next accounts were due before `as_of`, ignoring future-dated filings."""
    dates = union_all(
        get_keyed_filings(df).select("company_key", "filing_date")
        for df in filing_tables
    )
    non_future_date = when(col("filing_date") <= as_of, col("filing_date"))
    last_filing_dates = dates.groupBy("company_key").agg(
        F.max(non_future_date).alias("last_filing_date")
    )
    due_date = add_months(
        coalesce("last_filing_date", "incorporation_date"), MONTHS_UNTIL_DUE
    )
    active_companies = get_current_entries(register).filter(has_status("active"))
    return (
        active_companies.join(last_filing_dates, "company_key", "left")
        .filter(due_date < as_of)
        .select(
            "company_key",
            "entity_current_legal_name",
            "last_filing_date",
            due_date.alias("due_date"),
            datediff(lit(as_of), due_date).alias("days_overdue"),
        )
    )


def build_company_records(filings: DataFrame, register: DataFrame) -> DataFrame:
    """Build one nested record per company with its current entry, other names, officers and accounts.

    Values are deduplicated before the shuffle, so a task's data per company is bounded by the output record.
    """
    name = col("entity_current_legal_name")
    entries = get_keyed_entries(register)
    register_summary = entries.groupBy("company_key").agg(
        max_by(struct(name, "company_status"), struct(*entry_order())).alias("current"),
        collect_set(name).alias("names"),
    )
    officers = entries.select("company_key", explode("officers").alias("officer"))
    officers = (
        officers.filter(~is_blank(col("officer")))
        .groupBy("company_key")
        .agg(collect_set("officer").alias("officers"))
    )
    accounts = struct("filing_date", "current_assets", "shareholder_funds")
    filing_summary = (
        get_keyed_filings(filings)
        .groupBy("company_key", "filing_date")
        .agg(
            max_by(accounts, get_load_order_column(filings)).alias("accounts"),
            count("*").alias("filings"),
        )
        .groupBy("company_key")
        .agg(
            collect_list(when(col("filing_date").isNotNull(), col("accounts"))).alias(
                "accounts"
            ),
            F.sum("filings").alias("filings"),
        )
    )

    def sort_or_empty(values, ascending=True):
        return sort_array(coalesce(values, array()), ascending)

    return (
        register_summary.join(officers, "company_key", "left")
        .join(filing_summary, "company_key", "full")
        .select(
            "company_key",
            col("current").isNotNull().alias("registered"),
            "current.*",
            sort_or_empty(
                array_except("names", array("current.entity_current_legal_name"))
            ).alias("other_names"),
            sort_or_empty("officers").alias("all_officers"),
            sort_or_empty("accounts", ascending=False).alias("accounts"),
            coalesce("filings", lit(0)).alias("filing_count"),
        )
    )
