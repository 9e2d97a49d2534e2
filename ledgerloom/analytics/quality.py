"""Data quality checks for stored filings, the register and the lookups that populate it."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    equal_null,
    explode,
    get,
    inline,
    least,
    length,
    levenshtein,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from ledgerloom.functions.dates import parse_date, run_month
from ledgerloom.functions.identifiers import canonical_number, digit_key, padded_number
from ledgerloom.functions.text import is_blank, plain_name
from ledgerloom.operators import filings as filing_rules
from ledgerloom.operators import register as register_rules
from ledgerloom.operators.filings import (
    filing_key,
    get_keyed_filings,
    get_latest_versions,
)
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.register import get_current_per_company, get_keyed_entries
from ledgerloom.operators.skew import skew_join
from ledgerloom.periods import HALF_YEAR
from ledgerloom.schemas import AMOUNTS, DATE_FIELDS
from ledgerloom.sources.catalogue import list_loadable_parts
from ledgerloom.sources.responses import is_valid_response

# Accounts are rounded to whole pounds, so totals may be off by one.
BALANCE_TOLERANCE = 1.0
# Possible statuses of a landed volume, in priority order.
VOLUME_STATUSES = ("not_due", "missed", "waiting", "unreadable", "stored", "empty")


def profile_company_numbers(filings: DataFrame) -> DataFrame:
    """Return each raw company number in the filings with its three normalized forms and its `occurrences`."""
    number = col("raw_number")
    return _count_occurrences(
        [filings], filing_rules.NUMBER_COLUMNS, "raw_number"
    ).select(
        number,
        digit_key(number).alias("digit_key"),
        padded_number(number).alias("padded_number"),
        canonical_number(number).alias("canonical_number"),
        "occurrences",
    )


def profile_date_strings(*filing_tables: DataFrame) -> DataFrame:
    """Return each distinct date string with its `parsed_date` (null if unparseable) and its `occurrences`."""
    date_counts = _count_occurrences(
        filing_tables, (*DATE_FIELDS, "report_date"), "date_text"
    )
    return date_counts.select(
        "date_text", parse_date(col("date_text")).alias("parsed_date"), "occurrences"
    )


def archive_load_status(
    volumes: DataFrame, filings: DataFrame, incoming: DataFrame, as_of: date
) -> DataFrame:
    """Return volume counts by status and an overall `load_status` for each landed day or month.

    A volume, or a day within a yearly bundle, is `stored` if it has a stored filing, else `waiting` if it has
    an incoming one. Otherwise it is `not_due` (before its day or the end of its month), `unreadable`,
    `empty` (no documents) or `missed`. Reloading a missed volume is safe, even if it was already loaded and
    all its filings were replaced or rejected. A period takes the first status in `VOLUME_STATUSES` found among
    its volumes, or `partly_loaded` if it has both missed volumes and volumes with filings.
    """

    def flag_source_urls(df, flag_col):
        return df.groupBy("zip_url").agg(lit(True).alias(flag_col))

    run_code = col("run_code")
    is_due = when(
        length(run_code) == len("yyyy-MM"), run_code < f"{as_of:%Y-%m}"
    ).otherwise(run_code <= str(as_of))
    status = (
        when(col("stored"), "stored")
        .when(col("waiting"), "waiting")
        .when(~is_due, "not_due")
        .when(~col("readable"), "unreadable")
        .when(col("documents") == 0, "empty")
        .otherwise("missed")
    )
    parts = list_loadable_parts(volumes).join(
        flag_source_urls(filings, "stored"), "zip_url", "left"
    )
    parts = parts.join(flag_source_urls(incoming, "waiting"), "zip_url", "left").select(
        run_code, status.alias("status")
    )
    counts = {name: count_if(col("status") == name) for name in VOLUME_STATUSES}
    partial_status = when(
        (counts["missed"] > 0) & (counts["stored"] + counts["waiting"] > 0),
        "partly_loaded",
    )
    return parts.groupBy(run_code).agg(
        coalesce(
            partial_status, *(when(count > 0, name) for name, count in counts.items())
        ).alias("load_status"),
        *(count.alias(f"{name}_volumes") for name, count in counts.items()),
    )


def register_coverage(filings: DataFrame, register: DataFrame) -> DataFrame:
    """Count the filers with a register entry and the unsearchable filings in each half-year."""
    filers = filings.groupBy(filing_key().alias("company_key"), *HALF_YEAR).agg(
        F.count("*").alias("filings")
    )
    # These sets stay small, with at most one element per half-year.
    register_periods = (
        get_keyed_entries(register)
        .groupBy("company_key")
        .agg(collect_set(struct(*HALF_YEAR)).alias("entry_halves"))
    )

    def count_filings_with_null(column):
        return F.sum(when(col(column).isNull(), col("filings")).otherwise(0))

    return (
        filers.join(register_periods, "company_key", "left")
        .groupBy(*HALF_YEAR)
        .agg(
            F.sum("filings").alias("filing_count"),
            count_filings_with_null("company_key").alias("keyless_filings"),
            F.count("company_key").alias("company_count"),
            count_if(array_contains("entry_halves", struct(*HALF_YEAR))).alias(
                "in_same_half"
            ),
            F.count("entry_halves").alias("in_any_half"),
            count_filings_with_null("entry_halves").alias("unsearchable_filings"),
            try_divide(F.count("entry_halves"), F.count("company_key")).alias(
                "coverage"
            ),
        )
    )


def find_key_collisions(filings: DataFrame, register: DataFrame) -> DataFrame:
    """Return digit keys shared by multiple companies, such as `SC123456` and `00123456`."""

    def extract_keys(df, columns, is_filing):
        canonical = [canonical_number(col(name)) for name in columns]
        normalized = df.select(array(*canonical).alias("numbers"), *columns).select(
            "numbers",
            array(
                *(
                    when(col("numbers")[i].isNotNull(), digit_key(col(name)))
                    for i, name in enumerate(columns)
                )
            ).alias("keys"),
        )
        exploded = normalized.select(
            "*", posexplode_outer("keys").alias("index", "digit_key")
        )
        # If a row has the same key in multiple columns, count only the first occurrence.
        is_first = array_position("keys", col("digit_key")) == col("index") + 1
        return exploded.filter(col("digit_key").isNotNull()).select(
            "digit_key",
            get("numbers", "index").alias("number"),
            when(is_first, is_filing).alias("is_filing"),
        )

    occurrences = extract_keys(filings, filing_rules.NUMBER_COLUMNS, True).union(
        extract_keys(register, register_rules.NUMBER_COLUMNS, False)
    )
    # Two-letter prefixes limit each key's set to a few hundred numbers.
    keys = occurrences.groupBy("digit_key").agg(
        sort_array(collect_set("number")).alias("canonical_numbers"),
        count_if("is_filing").alias("filing_count"),
        count_if(~col("is_filing")).alias("entry_count"),
    )
    return keys.filter(size("canonical_numbers") > 1)


def fill_rates(filings: DataFrame) -> DataFrame:
    """Return the fraction of parsed filings with a usable value, per load month and field."""
    fill_conditions = {
        **{
            name: ~is_blank(col(name))
            for name in ("registered_number", "entity_current_legal_name")
        },
        **{name: parse_date(col(name)).isNotNull() for name in DATE_FIELDS},
        **{name: col(name).isNotNull() for name in AMOUNTS},
    }
    is_parsed = col("parse_error").isNull()
    months = filings.groupBy(run_month(col("run_code")).alias("run_month")).agg(
        count_if(is_parsed).alias("parsed_rows"),
        F.count("parse_error").alias("error_rows"),
        *(
            count_if(is_parsed & has_value).alias(name)
            for name, has_value in fill_conditions.items()
        ),
    )
    fields = months.unpivot(
        ["run_month", "parsed_rows", "error_rows"],
        list(fill_conditions),
        "field_name",
        "filled_rows",
    )
    rate = try_divide("filled_rows", "parsed_rows").alias("fill_rate")
    return fields.select(
        "run_month", "field_name", "parsed_rows", "error_rows", "filled_rows", rate
    )


def find_balance_failures(filings: DataFrame) -> DataFrame:
    """Return one row per filing and violated balance sheet identity, skipping checks with a null operand."""
    net_current = col("net_current_assets_liabilities")
    identities = {
        "net_current": (
            net_current,
            col("current_assets") - col("creditors_due_within_one_year"),
        ),
        "total_assets": (
            col("total_assets_less_current_liabilities"),
            col("tangible_fixed_assets") + net_current,
        ),
        "funds": (
            col("shareholder_funds"),
            col("net_assets_liabilities_including_pension_asset_liability"),
        ),
    }
    checks = array(
        *(
            struct(
                lit(name).alias("check_name"),
                reported.alias("reported_amount"),
                expected.alias("expected_amount"),
            )
            for name, (reported, expected) in identities.items()
        )
    )
    return (
        filings.select("filing_seq", "registered_number", inline(checks))
        .filter(
            F.abs(col("reported_amount") - col("expected_amount")) > BALANCE_TOLERANCE
        )
        .select(
            "filing_seq",
            "check_name",
            "registered_number",
            "reported_amount",
            "expected_amount",
        )
    )


def find_restatements(filings: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return stored amounts that differ from the incoming accounts for the same company and date."""

    def get_latest_amounts(df, seq_col, output_col):
        amounts = array(*AMOUNTS).alias(output_col)
        return get_latest_versions(get_keyed_filings(df)).select(
            "company_key", "filing_date", seq_col, amounts
        )

    pairs = get_latest_amounts(filings, "filing_seq", "stored_amount").join(
        get_latest_amounts(incoming, "arrival_seq", "incoming_amount"),
        ["company_key", "filing_date"],
    )
    zipped_amounts = arrays_zip(
        lit(list(AMOUNTS)).alias("amount_name"), "stored_amount", "incoming_amount"
    )
    return (
        pairs.select(
            "company_key",
            "filing_date",
            "filing_seq",
            "arrival_seq",
            inline(zipped_amounts),
        )
        .filter(~equal_null("stored_amount", "incoming_amount"))
        .select(
            "company_key",
            "filing_date",
            "amount_name",
            "filing_seq",
            "arrival_seq",
            "stored_amount",
            "incoming_amount",
        )
    )


def name_mismatches(filings: DataFrame, register: DataFrame) -> DataFrame:
    """Return filings whose company name differs from the register's, ignoring case, punctuation and legal suffix.

    `known_name` is true if an older entry has the filed name, which suggests a name change rather
    than an incorrect company number.
    """
    name = col("entity_current_legal_name")
    normalized_name = coalesce(plain_name(name), lit(""))
    entries = get_keyed_entries(register)
    register_names = get_current_per_company(entries).select(
        "company_key",
        name.alias("register_name"),
        normalized_name.alias("register_plain"),
    )
    filed_names = get_keyed_filings(filings).select(
        "filing_seq",
        "company_key",
        name.alias("filed_name"),
        normalized_name.alias("filed_plain"),
    )
    mismatches = skew_join(filed_names, register_names, ["company_key"]).filter(
        (col("filed_plain") != col("register_plain"))
        & (least("filed_plain", "register_plain") != "")
    )
    known_names = entries.select(
        "company_key", normalized_name.alias("filed_plain"), lit(True).alias("known")
    ).distinct()
    return skew_join(
        mismatches, known_names, ["company_key", "filed_plain"], "left"
    ).select(
        "filing_seq",
        "company_key",
        "filed_name",
        "register_name",
        levenshtein("filed_plain", "register_plain").alias("edit_distance"),
        col("known").isNotNull().alias("known_name"),
    )


def failed_lookups(responses: DataFrame) -> DataFrame:
    """Return lookups with no valid response, along with the latest failure reason and whether it is retryable."""
    last_response = F.max(struct("fetched_at", "response_id", "http_status"))
    lookups = responses.groupBy("requested_id", "endpoint", "start_index").agg(
        bool_or(is_valid_response()).alias("succeeded"),
        F.count("*").alias("attempts"),
        last_response.alias("last"),
    )
    status = col("last.http_status")
    reason = (
        when(status == 404, "not_found")
        .when(status == 429, "rate_limited")
        .when(status == 200, "bad_body")
        .when(status.isNull(), "no_answer")
        .otherwise("http_error")
    )
    return lookups.filter(~col("succeeded")).select(
        col("last.response_id").alias("last_response_id"),
        "endpoint",
        "requested_id",
        "start_index",
        "attempts",
        col("last.fetched_at").alias("last_fetched_at"),
        status.alias("last_status"),
        reason.alias("reason"),
        (reason != "not_found").alias("worth_retry"),
    )


def _count_occurrences(
    tables: Iterable[DataFrame], columns: Iterable[str], output_col: str
) -> DataFrame:
    """Count occurrences of each distinct non-null string in `columns`, so that callers parse each only once."""
    values = union_all(
        df.select(explode(array(*columns)).alias(output_col)) for df in tables
    )
    return values.dropna().groupBy(output_col).agg(F.count("*").alias("occurrences"))
