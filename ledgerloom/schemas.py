"""Declared schemas of the tables that the jobs read and write."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
TEXTS = ArrayType(TEXT)
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()

# Balance-sheet amounts extracted during ingestion.
AMOUNTS = (
    "tangible_fixed_assets",
    "debtors",
    "cash_bank_in_hand",
    "current_assets",
    "creditors_due_within_one_year",
    "net_current_assets_liabilities",
    "total_assets_less_current_liabilities",
    "net_assets_liabilities_including_pension_asset_liability",
    "called_up_share_capital",
    "shareholder_funds",
)

# Amount columns that exist on every filing but were only populated by legacy loaders.
UNEXTRACTED_AMOUNTS = (
    "average_number_employees_during_period",
    "creditors_due_after_one_year",
    "profit_loss_account_reserve",
)

# Profit-and-loss amounts that may appear in files published by legacy loaders.
PROFIT_AND_LOSS_AMOUNTS = (
    "turnover_gross_operating_revenue",
    "other_operating_income",
    "cost_sales",
    "gross_profit_loss",
    "administrative_expenses",
    "raw_materials_consumables",
    "staff_costs",
    "depreciation_other_amounts_written_off_tangible_intangible_fixed_assets",
    "other_operating_charges_format2",
    "operating_profit_loss",
    "profit_loss_on_ordinary_activities_before_tax",
    "tax_on_profit_or_loss_on_ordinary_activities",
    "profit_loss_for_period",
)

DATE_FIELDS = ("balance_sheet_date", "period_start", "period_end")
TEXT_FIELDS = ("company_id", "entity_current_legal_name", *DATE_FIELDS)


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, other: StructType) -> StructType:
    """Return `schema` with any missing fields from `other` appended, comparing names case-insensitively."""
    existing_names = {name.lower() for name in schema.names}
    return StructType(
        [
            *schema,
            *(field for field in other if field.name.lower() not in existing_names),
        ]
    )


def amount_columns(schema: StructType) -> list[str]:
    """Return the names of a filings schema's double columns, which searches can filter by range."""
    return [field.name for field in schema if field.dataType == DOUBLE]


_FILING_COLUMNS = {
    "run_code": TEXT,
    "company_id": TEXT,
    "report_date": TEXT,
    "file_type": TEXT,
    "taxonomy": TEXT,
    "balance_sheet_date": TEXT,
    "registered_number": TEXT,
    "entity_current_legal_name": TEXT,
    "company_dormant": BooleanType(),
    "period_start": TEXT,
    "period_end": TEXT,
    **dict.fromkeys(AMOUNTS + UNEXTRACTED_AMOUNTS, DOUBLE),
    "zip_url": TEXT,
    "parse_error": TEXT,
}

FILINGS = struct_of(
    filing_seq=LONG,
    **_FILING_COLUMNS,
    turnover_gross_operating_revenue=DOUBLE,
    profit_loss_for_period=DOUBLE,
    store_year=INT,
    store_half=TEXT,
)

INCOMING_FILINGS = struct_of(arrival_seq=LONG, received_at=TIMESTAMP, **_FILING_COLUMNS)

# Filings loaded by a job also record their lineage: the load type, and their position in the feed
# (`arrival_seq`) or in the archive (`member_ord`, the index at each ZIP nesting level).
STORED_FILINGS = extend_schema(
    FILINGS,
    struct_of(
        loaded_by=TEXT,
        arrival_seq=LONG,
        received_at=TIMESTAMP,
        member_ord=ArrayType(INT),
    ),
)

# Staging columns used during a load. `place` orders filings within a load type, and feed records also have a
# `checksum` of their values. Documents have a `tagged` flag and may identify the concept map used to
# read them (`map_id`).
LOADED_FILINGS = extend_schema(
    STORED_FILINGS,
    struct_of(place=LONG, checksum=LONG, tagged=BooleanType(), map_id=LONG),
)

COMPANY_REGISTER = struct_of(
    entry_seq=LONG,
    registered_number=TEXT,
    entity_current_legal_name=TEXT,
    company_type=TEXT,
    company_status=TEXT,
    incorporation_date=TEXT,
    sic_codes=TEXTS,
    officers=TEXTS,
    registered_office_postcode=TEXT,
    registered_office_post_town=TEXT,
    registered_office_locality=TEXT,
    last_updated=TIMESTAMP,
    companynumber=TEXT,
    company_number=TEXT,
    company_name=TEXT,
    companycategory=TEXT,
    companystatus=TEXT,
    incorporationdate=TEXT,
    date_of_creation=TEXT,
    store_year=INT,
    store_half=TEXT,
)

# Both warehouse tables also store a digits-only lookup key (empty if the row has none). Files are sorted by it.
LOOKUP_KEY = "lookup_key"
KEYED_FILINGS = extend_schema(STORED_FILINGS, struct_of(**{LOOKUP_KEY: TEXT}))
KEYED_REGISTER = extend_schema(COMPANY_REGISTER, struct_of(**{LOOKUP_KEY: TEXT}))

ARCHIVES = struct_of(zip_url=TEXT, landed_at=TIMESTAMP, zip_bytes=BinaryType())

ACCOUNT_DOCUMENTS = struct_of(
    doc_id=LONG, run_code=TEXT, zip_url=TEXT, member_name=TEXT, doc_bytes=BinaryType()
)

ACCOUNT_FACTS = struct_of(
    doc_id=LONG,
    fact_ord=INT,
    run_code=TEXT,
    fact_tag=TEXT,
    concept=TEXT,
    context_ref=TEXT,
    scale_attr=TEXT,
    sign_attr=TEXT,
    fact_text=TEXT,
)

CONCEPT_MAP = struct_of(field_name=TEXT, map_layer=TEXT, concept_rank=INT, concept=TEXT)

API_RESPONSES = struct_of(
    response_id=LONG,
    endpoint=TEXT,
    requested_id=TEXT,
    start_index=INT,
    http_status=INT,
    fetched_at=TIMESTAMP,
    body_text=TEXT,
)

SEEN_IDS = struct_of(company_id=TEXT)

RELEASE_ASSETS = struct_of(
    asset_id=LONG, tag_name=TEXT, release_title=TEXT, asset_name=TEXT, download_url=TEXT
)

PUBLISHED_FILES = struct_of(
    download_url=TEXT, landed_at=TIMESTAMP, file_bytes=BinaryType()
)

SEARCH_REQUESTS = struct_of(
    request_id=LONG,
    latest_only=BooleanType(),
    name_text=TEXT,
    number_text=TEXT,
    sic_text=TEXT,
    sic_section=TEXT,
    company_type=TEXT,
    company_status=TEXT,
    date_from=TEXT,
    date_to=TEXT,
    amount_bounds=ArrayType(struct_of(amount_name=TEXT, min_text=TEXT, max_text=TEXT)),
    row_cap=INT,
)
