"""Diagnostic reports for maintaining the concept map."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    equal_null,
    get,
    lead,
    lit,
    min_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    substring_index,
    when,
)

from ledgerloom.functions.amounts import parse_amount, scaled_amount
from ledgerloom.functions.dates import run_month
from ledgerloom.operators.concepts import ALL_DOCUMENTS, count_documents_per_concept
from ledgerloom.operators.facts import (
    documents_are_small,
    resolve_concept_map,
    fact_order,
    field_order,
    join_concept_map,
    filter_named_facts,
    resolve_field_facts,
)
from ledgerloom.operators.skew import skew_join
from ledgerloom.schemas import TEXT_FIELDS
from ledgerloom.storage.scratch import materialize


def local_name(concept: Column | str) -> Column:
    """Return the concept name without its namespace prefix."""
    return substring_index(concept, ":", -1)


def unmapped_concepts(facts: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Return tagged concepts that are not mapped to any field.

    `candidate_fields` lists the fields that map the same local name under another prefix. `docs_to_gain`
    counts the documents in which mapping the concept would populate a currently empty field.
    """
    mapping = resolve_concept_map(concept_map)
    fields_by_local_name = mapping.groupBy(
        local_name("concept").alias("local_name")
    ).agg(sort_array(collect_set("field_name")).alias("candidate_fields"))
    usage = _count_unmapped_facts(facts, mapping).withColumn(
        "local_name", local_name("concept")
    )
    fills_empty_field = array_size(array_except("candidate_fields", "fed_fields")) > 0
    counts = (
        join_concept_map(usage, fields_by_local_name, "left", "local_name")
        .groupBy("concept", "local_name")
        .agg(
            F.sum("facts").alias("fact_count"),
            count_if("first_in_document").alias("doc_count"),
            count_if(col("first_in_document") & fills_empty_field).alias(
                "docs_to_gain"
            ),
        )
    )
    candidates = coalesce("candidate_fields", array()).alias("candidate_fields")
    return join_concept_map(counts, fields_by_local_name, "left", "local_name").select(
        "concept", "fact_count", "doc_count", candidates, "docs_to_gain"
    )


def override_impact(facts: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Return the documents and fields where overrides change the selected fact: `gained`, `lost` or `switched`."""
    defaults = resolve_concept_map(concept_map.filter(col("map_layer") == "default"))
    ranks = (
        defaults.withColumnRenamed("concept_rank", "old_rank")
        .unionByName(
            resolve_concept_map(concept_map).withColumnRenamed(
                "concept_rank", "new_rank"
            ),
            True,
        )
        .groupBy("field_name", "concept")
        .agg(F.min("old_rank").alias("old_rank"), F.min("new_rank").alias("new_rank"))
    )
    has_rank_change = bool_or(~equal_null("old_rank", "new_rank")).over(
        Window.partitionBy("field_name")
    )
    ranks = ranks.withColumn("field_changed", has_rank_change).filter("field_changed")

    def get_top_fact(rank_col):
        return F.min(
            when(
                col(rank_col).isNotNull(),
                struct(rank_col, *fact_order(), "concept", "fact_text"),
            )
        )

    top_facts = (
        join_concept_map(facts, ranks)
        .groupBy("doc_id", "field_name")
        .agg(
            get_top_fact("old_rank").alias("old"), get_top_fact("new_rank").alias("new")
        )
    )
    old, new = col("old"), col("new")
    return top_facts.filter(~old.fact_ord.eqNullSafe(new.fact_ord)).select(
        "doc_id",
        "field_name",
        when(old.isNull(), "gained")
        .when(new.isNull(), "lost")
        .otherwise("switched")
        .alias("change_kind"),
        old.concept.alias("old_concept"),
        old.fact_text.alias("old_text"),
        new.concept.alias("new_concept"),
        new.fact_text.alias("new_text"),
    )


def concept_drift(facts: DataFrame) -> DataFrame:
    """Compare each concept's document count and share month over month, and classify its `trend`."""
    facts = facts.withColumn("run_month", run_month(col("run_code")))
    counts = materialize(
        count_documents_per_concept(facts, ["run_month"]), "concept-months"
    )
    months = counts.filter(col("concept") == ALL_DOCUMENTS)
    # This window has a single partition, but only one row per month.
    month_window = Window.partitionBy("concept").orderBy("run_month")
    months = months.select(
        "run_month",
        col("doc_count").alias("month_docs"),
        lead("run_month").over(month_window).alias("next_month"),
        (row_number().over(month_window) == 1).alias("is_first"),
    )
    usage = skew_join(
        counts.filter(col("concept") != ALL_DOCUMENTS), months, ["run_month"]
    )

    # Emit each month's usage twice: once for that month, and once as the baseline for the next.
    report_months = array(when(~col("is_first"), col("run_month")), col("next_month"))
    share = (col("doc_count") / col("month_docs")).alias("doc_share")
    usage = usage.select(
        "concept",
        "doc_count",
        share,
        posexplode(report_months).alias("age", "run_month"),
    )

    def sum_at_lag(lag, column):
        return F.sum(when(col("age") == lag, col(column)).otherwise(0))

    comparison = (
        usage.filter(col("run_month").isNotNull())
        .groupBy("run_month", "concept")
        .agg(
            sum_at_lag(0, "doc_count").alias("doc_count"),
            sum_at_lag(1, "doc_count").alias("previous_doc_count"),
            sum_at_lag(0, "doc_share").alias("doc_share"),
            sum_at_lag(1, "doc_share").alias("previous_doc_share"),
        )
    )
    trend = when(col("previous_doc_count") == 0, "appeared").when(
        col("doc_count") == 0, "vanished"
    )
    return comparison.withColumn("trend", trend.otherwise("continued"))


def misread_amounts(facts: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Return extracted amounts that their fact's scale or sign attribute would change, with the corrected value."""
    corrected = scaled_amount(col("amount"), col("scale_attr"), col("sign_attr"))
    has_scale_or_sign = col("scale_attr").isNotNull() | col("sign_attr").isNotNull()
    amounts = (
        resolve_field_facts(facts, concept_map)
        .filter(has_scale_or_sign)
        .select(
            "doc_id",
            "field_name",
            "fact_ord",
            col("amount").alias("displayed_amount"),
            corrected.alias("corrected_amount"),
        )
    )
    return amounts.filter(col("displayed_amount") != col("corrected_amount"))


def prior_year_amounts(facts: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Return extracted amounts that belong to another reporting period, usually the comparative year.

    Context ids are local to a document, so its reporting period is inferred from the context of
    its first text fact. `own_amount` is the value the field would have using only that context.
    """
    text_facts = facts.filter(
        (col("fact_tag") == "nonNumeric") & col("context_ref").isNotNull()
    )
    doc_contexts = text_facts.groupBy("doc_id").agg(
        min_by("context_ref", "fact_ord").alias("own_context")
    )
    candidates = join_concept_map(
        facts,
        resolve_concept_map(concept_map).filter(~col("field_name").isin(*TEXT_FIELDS)),
    )
    candidate = struct(*field_order(), "context_ref", "fact_text").alias("candidate")
    candidates = skew_join(
        candidates.select("doc_id", "field_name", candidate), doc_contexts, ["doc_id"]
    )
    is_current_period = col("candidate.context_ref") == col("own_context")
    fields = candidates.groupBy("doc_id", "field_name", "own_context").agg(
        F.min("candidate").alias("winner"),
        F.min(when(is_current_period, col("candidate"))).alias("own"),
    )
    return fields.filter(col("winner.context_ref") != col("own_context")).select(
        "doc_id",
        "field_name",
        "winner.fact_ord",
        "winner.context_ref",
        "own_context",
        parse_amount(col("winner.fact_text")).alias("extracted_amount"),
        parse_amount(col("own.fact_text")).alias("own_amount"),
    )


def _count_unmapped_facts(facts: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return partial counts of distinct `facts` per unmapped concept, with the document's populated `fed_fields`.

    `first_in_document` is true for exactly one row per document and concept.
    """
    labelled = join_concept_map(filter_named_facts(facts), mapping, "left")
    is_unmapped = col("field_name").isNull()
    populated_fields = collect_set("field_name").alias("fed_fields")
    if not documents_are_small(facts):
        usage = (
            labelled.filter(is_unmapped)
            .groupBy("doc_id", "concept")
            .agg(
                count_distinct("fact_ord").alias("facts"),
                lit(True).alias("first_in_document"),
            )
        )
        return skew_join(
            usage, labelled.groupBy("doc_id").agg(populated_fields), ["doc_id"]
        )

    unmapped = sort_array(
        collect_set(when(is_unmapped, struct("concept", "fact_ord")))
    ).concept
    documents = labelled.groupBy("doc_id").agg(
        populated_fields, unmapped.alias("unmapped")
    )
    is_first = ~equal_null("concept", get("unmapped", col("index") - 1))
    return documents.select(
        "*", posexplode("unmapped").alias("index", "concept")
    ).select(
        "concept",
        "fed_fields",
        lit(1).alias("facts"),
        is_first.alias("first_in_document"),
    )
