"""Read the company register: coalesce legacy columns into the current schema and select each company's entry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    posexplode,
    transform,
)

from ledgerloom.functions.dates import parse_date
from ledgerloom.functions.identifiers import (
    NumberNormalizer,
    digit_key,
    with_company_key,
)
from ledgerloom.functions.sic import (
    main_section,
    section_title,
    distinct_sections,
    sic_code,
    sic_section,
)
from ledgerloom.operators.frames import get_existing_columns
from ledgerloom.operators.ranking import keep_last, with_rank
from ledgerloom.schemas import COMPANY_REGISTER

NUMBER_COLUMNS = ("registered_number", "companynumber", "company_number")

# Maps each current column to the legacy names used by other writers, in order of preference.
LEGACY_COLUMN_NAMES = {
    "entry_seq": (),
    "registered_number": (),
    "entity_current_legal_name": ("company_name",),
    "company_type": ("companycategory", "type"),
    "company_status": ("companystatus", "status"),
    "incorporation_date": ("incorporationdate", "date_of_creation"),
    "sic_codes": (),
    "officers": (),
    "registered_office_postcode": (),
    "registered_office_post_town": ("registered_office_locality",),
    "last_updated": (),
    "store_year": (),
    "store_half": (),
}

FACETS = ("company_type", "company_status")


def get_keyed_entries(
    register: DataFrame, normalizer: NumberNormalizer = digit_key
) -> DataFrame:
    """Return the entries that have a `company_key`, in the current schema. Missing columns are filled with null."""
    columns = {}
    for name, aliases in LEGACY_COLUMN_NAMES.items():
        sources = get_existing_columns(register, (name, *aliases)) or [
            lit(None).cast(COMPANY_REGISTER[name].dataType)
        ]
        columns[name] = coalesce(*sources)
    columns["incorporation_date"] = parse_date(columns["incorporation_date"])
    number_columns = get_existing_columns(register, NUMBER_COLUMNS) or [
        columns["registered_number"]
    ]
    keyed = with_company_key(register, normalizer, *number_columns)
    return keyed.select(
        "company_key", *(column.alias(name) for name, column in columns.items())
    )


def entry_order() -> list[Column | str]:
    """Return the oldest-to-newest sort order, undated first. Entries added by a job (null `entry_seq`) win ties."""
    return [
        "last_updated",
        col("entry_seq").isNull(),
        "entry_seq",
        "registered_number",
        "store_year",
        "store_half",
    ]


def get_current_per_company(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each `company_key`."""
    return keep_last(entries, ["company_key"], entry_order())


def get_current_entries(
    register: DataFrame, normalizer: NumberNormalizer = digit_key
) -> DataFrame:
    """Return each company's latest entry across all half-years. Nulls are not filled from older entries."""
    return get_current_per_company(get_keyed_entries(register, normalizer))


def has_status(*statuses: str) -> Column:
    """Check whether an entry's status is in the lowercase `statuses`. Case is ignored because it varies by source."""
    return lower("company_status").isin(*statuses)


def get_primary_sections(register: DataFrame) -> DataFrame:
    """Return each company's `sic_section`, from the first SIC code in its current entry that maps to a section."""
    return get_current_entries(register).select(
        "company_key", main_section(col("sic_codes")).alias("sic_section")
    )


def explode_sic_codes(current_entries: DataFrame) -> DataFrame:
    """Return one row per company and SIC code, with its section and a flag marking the primary one."""
    has_section = transform(
        "sic_codes", lambda raw_code: sic_section(raw_code).isNotNull()
    )
    codes = current_entries.withColumn(
        "main_position", array_position(has_section, True)
    ).select(
        "company_key", "main_position", posexplode("sic_codes").alias("index", "entry")
    )
    position = col("index") + 1
    return codes.select(
        "company_key",
        position.alias("code_position"),
        sic_code(col("entry")).alias("sic_code"),
        sic_section(col("entry")).alias("sic_section"),
        (position == col("main_position")).alias("is_main"),
    )


def section_counts(current_entries: DataFrame) -> DataFrame:
    """Return the SIC section options for search filters, with their titles and company counts."""
    sections = current_entries.select(
        explode(distinct_sections(col("sic_codes"))).alias("sic_section")
    )
    return sections.groupBy("sic_section").agg(
        section_title(col("sic_section")).alias("section_title"),
        count("*").alias("company_count"),
    )


def facet_counts(current_entries: DataFrame) -> DataFrame:
    """Return the type and status options for search filters, with their list positions and company counts."""
    facet_values = current_entries.unpivot(
        [], list(FACETS), "facet_name", "facet_value"
    ).dropna()
    counts = facet_values.groupBy("facet_name", "facet_value").agg(
        count("*").alias("company_count")
    )
    return with_rank(counts, ["facet_name"], ["facet_value"], "list_position")
