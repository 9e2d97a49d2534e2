"""Map tagged facts to filing fields using the concept map, and resolve each field's value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_min,
    array_position,
    bool_or,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    dense_rank,
    get,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from ledgerloom.functions.amounts import parse_amount, value_kind
from ledgerloom.functions.dates import parse_date
from ledgerloom.functions.identifiers import canonical_number
from ledgerloom.functions.text import is_blank
from ledgerloom.operators.ranking import keep_first
from ledgerloom.operators.sizing import estimated_bytes
from ledgerloom.operators.skew import skew_join
from ledgerloom.schemas import AMOUNTS, TEXT_FIELDS, UNEXTRACTED_AMOUNTS
from ledgerloom.sources.markup import FactParseOptions, explode_facts, with_facts

# Large enough for tens of thousands of concepts; real maps have dozens.
_MAX_BROADCAST_MAP_BYTES = 4 << 20
# Maximum number of facts per document to collect into a single row.
FACTS_IN_MEMORY = 100_000


def filter_named_facts(facts: DataFrame) -> DataFrame:
    """Return the facts whose concept is neither null nor empty."""
    return facts.filter(col("concept") != "")


def documents_are_small(facts: DataFrame) -> bool:
    """Check whether the `fact_ord` range guarantees that each document fits in one row, which saves shuffles.

    Parquet column statistics answer this without scanning the data.
    """
    return not facts.filter(
        (col("fact_ord") < 0) | (col("fact_ord") > FACTS_IN_MEMORY)
    ).count()


def fact_order() -> list[Column]:
    """Return the sort keys for facts within a document and concept: numeric elements first, then by position."""
    return [(col("fact_tag") != "nonFraction").alias("not_numeric"), col("fact_ord")]


def field_order() -> list[Column]:
    """Return the sort keys for facts within a document and field: concept rank, then `fact_order`."""
    return [col("concept_rank"), *fact_order()]


def resolve_concept_map(concept_map: DataFrame) -> DataFrame:
    """Return the effective `field_name, concept, concept_rank` mapping; a field's overrides replace its defaults."""
    layer = col("map_layer")
    has_override = bool_or(layer == "override").over(Window.partitionBy("field_name"))
    layered_map = concept_map.withColumn(
        "layer_in_force", when(has_override, "override").otherwise("default")
    )
    effective_map = layered_map.filter(
        (layer == col("layer_in_force")) & (col("concept") != "")
    )
    return effective_map.groupBy("field_name", "concept").agg(
        F.min("concept_rank").alias("concept_rank")
    )


def join_concept_map(
    facts: DataFrame, mapping: DataFrame, how: str = "inner", on: str = "concept"
) -> DataFrame:
    """Join facts to a table derived from the concept map, broadcasting it when small to avoid a shuffle."""
    if estimated_bytes(mapping) <= _MAX_BROADCAST_MAP_BYTES:
        return facts.join(broadcast(mapping), on, how)
    return skew_join(facts, mapping, [on], how)


def map_facts_to_fields(facts: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Return one row per fact and mapped field, deduplicating facts that were loaded more than once."""
    mapped_facts = join_concept_map(facts, resolve_concept_map(concept_map))
    return mapped_facts.select(
        "doc_id", "fact_ord", "field_name", "concept", "concept_rank", "fact_text"
    ).distinct()


def deduplicate_facts(facts: DataFrame) -> DataFrame:
    """Keep the first fact by `fact_order` per document and concept, with counts of distinct facts and texts."""
    # Groups enter the shuffle sorted by these keys. Leading with concept clusters similar rows for better compression.
    keys = ("concept", "doc_id")
    structs = filter_named_facts(facts).select(
        *keys, struct(*fact_order(), "fact_tag", "fact_text").alias("fact")
    )
    if documents_are_small(facts):
        groups = structs.groupBy(*keys).agg(collect_set("fact").alias("facts"))
        texts = array_distinct(array_compact("facts.fact_text"))
        groups = groups.select(
            *keys,
            array_min("facts"),
            size("facts").cast("long"),
            size(texts).cast("long"),
        )
    else:
        groups = (
            structs.distinct()
            .groupBy(*keys)
            .agg(F.min("fact"), count("*"), count_distinct("fact.fact_text"))
        )
    count_cols = ("fact_count", "distinct_texts")
    first_fact_cols = ("first.fact_ord", "first.fact_tag", "first.fact_text")
    return groups.toDF(*keys, "first", *count_cols).select(
        "doc_id", "concept", *first_fact_cols, *count_cols
    )


def parse_fact_amounts(facts: DataFrame) -> DataFrame:
    """Parse each numeric element's displayed text into an `amount` and a `value_kind`."""
    numeric_facts = (
        facts.filter(col("fact_tag") == "nonFraction")
        .select("doc_id", "fact_ord", "fact_text")
        .distinct()
    )
    text = col("fact_text")
    return numeric_facts.select(
        "doc_id",
        "fact_ord",
        parse_amount(text).alias("amount"),
        value_kind(text).alias("value_kind"),
    )


def resolve_field_facts(
    facts: DataFrame, concept_map: DataFrame, skip_blank: bool = False
) -> DataFrame:
    """Select the top-ranked fact per document and field, parsing its text into `amount` for amount fields.

    Selection happens before parsing, so an unparseable value does not fall back to the next fact.
    With `skip_blank`, a concept whose first fact is blank is skipped in favour of the next concept.
    """
    mapping = resolve_concept_map(concept_map)
    if skip_blank:
        selected_facts = _resolve_nonblank_facts(facts, mapping)
    else:
        selected_facts = keep_first(
            join_concept_map(facts, mapping), ["doc_id", "field_name"], field_order()
        )
    is_amount = ~col("field_name").isin(*TEXT_FIELDS)
    return selected_facts.withColumn(
        "amount", when(is_amount, parse_amount(col("fact_text")))
    )


def filings_from_documents(
    documents: DataFrame,
    concept_map: DataFrame,
    id_cols: Sequence[str],
    reading: FactParseOptions = FactParseOptions(),
) -> DataFrame:
    """Parse `doc_bytes` and apply `filings_from_facts`, dropping its concept map diagnostic columns."""
    parsed_df = with_facts(
        documents.select(*id_cols, "run_code", "zip_url", "doc_bytes"), reading
    )
    return filings_from_facts(parsed_df, concept_map, id_cols).drop(
        "tagged", "mapped", "number_concepts"
    )


def filings_from_facts(
    documents: DataFrame, concept_map: DataFrame, id_cols: Sequence[str]
) -> DataFrame:
    """Pivot each parsed document into one wide filing row; `id_cols` uniquely identify a document within a volume.

    A document without facts produces a row of nulls, with the reason in `parse_error` if parsing failed.
    Amounts are as displayed: scale, sign and context attributes are not applied. The last three columns
    are concept map diagnostics: `tagged` (the document has facts), `mapped` (one of its concepts maps to
    the company number) and `number_concepts` (the concepts whose text looks like a company number).
    """
    keys = [*id_cols, "run_code", "zip_url"]
    facts = explode_facts(
        documents.select(*keys, "parse_error", "facts"), keep_factless=True
    )
    is_company_number = (col("fact_tag") == "nonNumeric") & canonical_number(
        col("fact_text")
    ).isNotNull()
    candidate = when(
        col("field_name").isNotNull(), struct(*field_order(), "field_name", "fact_text")
    )
    # The parser emits a document's facts as one row, so they safely fit in one row again and are aggregated map-side.
    agg_df = (
        join_concept_map(facts, resolve_concept_map(concept_map), "left")
        .groupBy(*keys)
        .agg(
            F.max("parse_error").alias("parse_error"),
            (count("fact_ord") > 0).alias("tagged"),
            collect_set(when(is_company_number, col("concept"))).alias(
                "number_concepts"
            ),
            sort_array(collect_list(candidate)).alias("candidates"),
        )
    )
    agg_df = agg_df.withColumns(
        {"fields": col("candidates.field_name"), "texts": col("candidates.fact_text")}
    )

    def get_top_ranked_text(field):
        return get("texts", array_position("fields", field).cast("int") - 1)

    pivoted_df = agg_df.withColumns(
        {field: get_top_ranked_text(field) for field in (*TEXT_FIELDS, *AMOUNTS)}
    )

    def parse_columns(parser, *fields):
        return [parser(col(field)).alias(field) for field in fields]

    def null_columns(data_type, *fields):
        return [lit(None).cast(data_type).alias(field) for field in fields]

    return pivoted_df.select(
        *id_cols,
        "run_code",
        "company_id",
        *null_columns("date", "report_date"),
        lit("html").alias("file_type"),
        *null_columns("string", "taxonomy"),
        *parse_columns(parse_date, "balance_sheet_date"),
        col("company_id").alias("registered_number"),
        "entity_current_legal_name",
        *null_columns("boolean", "company_dormant"),
        *parse_columns(parse_date, "period_start", "period_end"),
        *parse_columns(parse_amount, *AMOUNTS),
        *null_columns("double", *UNEXTRACTED_AMOUNTS),
        "zip_url",
        col("parse_error").isNotNull().alias("failed"),
        "parse_error",
        "tagged",
        array_contains("fields", "company_id").alias("mapped"),
        "number_concepts",
    )


def _resolve_nonblank_facts(facts: DataFrame, mapping: DataFrame) -> DataFrame:
    """Take each concept's first fact, drop the blank ones, and keep the top-ranked per document and field.

    Both ranking steps require a shuffle. To reduce shuffle size, field and concept names, which are longer than
    most fact texts, are encoded as integers, and facts are sorted by a boolean flag instead of their tag.
    """
    field_no = dense_rank().over(Window.orderBy("field_name"))
    entry_no = row_number().over(
        Window.orderBy("field_name", "concept_rank", "concept")
    )
    entries = mapping.withColumns({"_field_no": field_no, "_entry_no": entry_no})
    rank, not_numeric, position = field_order()
    candidates = (
        join_concept_map(facts, entries)
        .drop("field_name", "concept")
        .withColumn("_not_numeric", not_numeric)
    )
    # Rows enter the shuffle sorted by its keys. Putting doc_id last clusters similar rows for better compression.
    first_facts = keep_first(
        candidates, ["_entry_no", "doc_id"], ["_not_numeric", position]
    )
    nonblank_facts = first_facts.filter(~is_blank(col("fact_text")))
    selected_facts = keep_first(
        nonblank_facts, ["_field_no", "doc_id"], [rank, "_not_numeric", position]
    )
    decoded_df = join_concept_map(
        selected_facts,
        entries.select("_entry_no", "field_name", "concept"),
        on="_entry_no",
    )
    return decoded_df.select(
        "concept", *facts.drop("concept").columns, "field_name", "concept_rank"
    )
