"""Report the concepts in each archive, to help keep the concept map up to date."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, translate

from ledgerloom.operators.concepts import TOP_CONCEPTS, profile_concepts
from ledgerloom.operators.ranking import top_k, with_rank
from ledgerloom.sources.archives import UnpackOptions, parse_documents
from ledgerloom.sources.markup import FactParseOptions, explode_facts
from ledgerloom.sources.volumes import archive_name
from ledgerloom.storage.exports import write_csv
from ledgerloom.storage.scratch import materialize

log = logging.getLogger(__name__)

PROFILED_MEMBERS = UnpackOptions(
    (".html", ".xml"),
    enter_zips=False,
    reading=FactParseOptions(concept_attributes=("name",)),
)


def report_concepts(
    volumes: DataFrame, folder: str, max_documents: int | None = None
) -> DataFrame:
    """Count and sample each archive's concepts, write the report files and return the ranked profile.

    Under `folder`, each archive gets `counts` (CSV by descending count), `samples` (tab-separated, in
    order of appearance) and `summary` (its most frequent concepts and its number of documents with
    facts). Set `max_documents` to limit the documents read per archive for a quick preview.
    """
    documents = parse_documents(
        volumes, replace(PROFILED_MEMBERS, first_documents=max_documents or None)
    )
    documents = documents.select(
        archive_name().alias("archive_name"), "zip_url", "member_ord", "facts"
    )
    if max_documents:
        documents = top_k(
            documents,
            ["archive_name"],
            ["zip_url", "member_ord"],
            max_documents,
            "doc_no",
        )
    facts = explode_facts(documents)
    # Every document with facts has exactly one first fact, so these counts sum to the number of such documents.
    first_fact_count = count_if(col("fact_ord") == 1).alias("opened_documents")
    profile = profile_concepts(
        facts, ["archive_name"], ["zip_url", "member_ord", "fact_ord"], first_fact_count
    )
    profile = materialize(profile, "concept-profile")
    by_frequency = [desc("fact_count"), "first_seen"]

    def write_report(name, df, order_by, columns, **options):
        sorted_df = df.orderBy("archive_name", *order_by).select(
            "archive_name", *columns
        )
        write_csv(sorted_df, f"{folder}/{name}", folder_per=["archive_name"], **options)

    kind = col("value_kind").alias("kind")
    count = col("fact_count").alias("count")
    one_line_sample = translate("sample_text", "\n", " ").alias("sample")
    write_report(
        "counts", profile, by_frequency, ["concept", kind, count, one_line_sample]
    )
    write_report(
        "samples",
        profile,
        ["first_seen"],
        ["concept", kind, "sample_text"],
        header=False,
        separator="\t",
    )
    totals = profile.groupBy("archive_name").agg(
        F.sum("opened_documents").alias("documents_with_facts")
    )
    summary = top_k(profile, ["archive_name"], by_frequency, TOP_CONCEPTS, "rank").join(
        totals, "archive_name"
    )
    write_report(
        "summary",
        summary,
        ["rank"],
        ["documents_with_facts", "rank", "concept", kind, count, one_line_sample],
    )
    log.info("concept reports written to %s", folder)

    ranked = with_rank(profile, ["archive_name"], by_frequency, "frequency_rank")
    return ranked.select(
        "archive_name",
        "concept",
        "fact_count",
        "value_kind",
        "sample_text",
        "frequency_rank",
    )
