"""Named queries that take `(spark, data_dir)` and run a corpus operator over a full table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size

from ledgerloom.llm.bpe import BpeCodec
from ledgerloom.llm.collocations import CollocationMiner
from ledgerloom.llm.decontamination import find_benchmark_items
from ledgerloom.llm.jaccard_join import JaccardJoin
from ledgerloom.llm.language_id import train_language_model
from ledgerloom.llm.line_dedup import remove_repeated_lines
from ledgerloom.llm.mixing import plan_mix
from ledgerloom.llm.quality_classifier import cotrain, passes_quality_filter
from ledgerloom.llm.quality_rules import (
    BASE_POLICY,
    compute_ablations,
    apply_policy,
    evaluate_rules,
)
from ledgerloom.llm.substring_dedup import remove_repeated_passages
from ledgerloom.llm.url_filter import UrlRule, classify_urls, train_url_model
from ledgerloom.llm.warc import build_page_index, read_chunks, write_archives
from ledgerloom.storage.scratch import materialize, new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark`, `embeddings` or `pages` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and its results under the base and prose policies."""
    ledger = materialize(
        evaluate_rules(read_table(spark, data_dir, "documents")), "rule-ledger"
    )
    results = apply_policy(ledger).withColumn("base_failed", ~BASE_POLICY.keeps)
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(
        *leading_cols, *(name for name in results.columns if name not in leading_cols)
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many documents and words each rule of each policy filters out."""
    return compute_ablations(
        materialize(
            evaluate_rules(read_table(spark, data_dir, "documents")), "rule-ledger"
        )
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages seen in earlier documents, and hash the remaining text."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document, with source weights cycling through 5, 2 and 1."""
    return plan_mix(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).allocation()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of the documents `held_out` from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    predictions = train_language_model(docs.filter(~col("held_out"))).identify(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item's id and shingle containment."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_items(docs, benchmark).select(
        "doc_id", "item_id", "containment"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC files to a new shared directory, then read them back and build a page index."""
    segments = write_archives(
        read_table(spark, data_dir, "pages"), new_scratch_path(spark, "warc")
    )
    return build_page_index(read_chunks(segments))


def page_verdicts(
    spark: SparkSession, data_dir: str, labelled_urls: DataFrame
) -> DataFrame:
    """Return each page's host, path, rule and verdict, with a score from a classifier trained on `labelled_urls`."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages"), URL_RULES, train_url_model(labelled_urls)
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen line sequences and previously seen long or frequent lines from each document."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count at 0.8 Jaccard similarity on five-word shingles."""
    return JaccardJoin().classes(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality and toxicity probabilities, and whether it passes the filter."""
    docs = read_table(spark, data_dir, "documents")
    scores = cotrain(docs, read_table(spark, data_dir, "labels")).scores()
    return docs.withColumns(scores | {"kept": passes_quality_filter(scores)}).select(
        "doc_id", *scores, "kept"
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to four words that occur at least 30 times."""
    return CollocationMiner().mine(read_table(spark, data_dir, "documents"))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    codec = BpeCodec.from_file(TOKENIZER_FILE, tokenizer_dir)
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id", codec.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )
