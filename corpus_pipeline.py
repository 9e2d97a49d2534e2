"""Five-stage pipeline that builds a training data mix from raw documents.

Each stage takes the SparkSession, the previous stage's output and the input table directory. All stages except the
last preserve the input columns, including any extra ones, and empty input produces empty output.
No stage truncates long texts.

Line deduplication removes the lines that a near-duplicate shares with its original, as well as benchmark lines that
appear in two documents. The next two stages therefore check each document twice: once using its current text,
and once using its original text, looked up by id in the `documents` table.

    spark-submit corpus_pipeline.py TABLES NEW_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ledgerloom.llm.decontamination import drop_contaminated
from ledgerloom.llm.jaccard_join import JaccardJoin
from ledgerloom.llm.line_dedup import drop_repeated_lines
from ledgerloom.llm.mixing import plan_mix
from ledgerloom.llm.quality_classifier import cotrain, passes_quality_filter
from ledgerloom.llm.queries import SOURCE_WEIGHTS, read_table
from ledgerloom.session import build_session
from ledgerloom.storage.scratch import apply_staged_steps


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality or toxic documents using a classifier co-trained on `labels`.

    Rows are scored independently, and null text is treated as empty. If there are no labels, all rows are kept.
    """
    return docs.filter(
        passes_quality_filter(
            cotrain(docs, read_table(spark, sf_dir, "labels")).scores()
        )
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeat occurrences of line sequences and of long or frequent lines, then recompute `n_chars`.

    Documents that lose all their words are dropped. Those that had no words, or have a null id, are unchanged.
    """
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep all rows with the smallest id in each near-duplicate cluster, matching before or after line dedup.

    Rows with no words or a null id are never treated as duplicates and are always kept.
    """
    return JaccardJoin().keep_one_per_class(
        docs, originals=read_table(spark, sf_dir, "documents")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row that contains a `benchmark` item before or after line dedup, regardless of its id.

    Null and empty texts never match.
    """
    benchmark, originals = (
        read_table(spark, sf_dir, name) for name in ("benchmark", "documents")
    )
    return drop_contaminated(docs, benchmark, originals=originals)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample rows to match the target source weights; `copy_no` indexes the copies of a row.

    Null is treated as a separate source. Texts with no words have zero weight but are sampled like any other.
    """
    return plan_mix(docs, SOURCE_WEIGHTS).documents(docs)


STAGES = [
    ("quality_classifier", classify_quality),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory for the next stage."""
    steps = [
        lambda docs, stage=stage: stage(spark, docs, sf_dir) for _, stage in STAGES
    ]
    return apply_staged_steps(read_table(spark, sf_dir, "documents"), steps, "corpus")


def main() -> None:
    """Run the pipeline and save the mix as Parquet."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables",
        help="a folder with the Parquet tables documents, labels and benchmark",
    )
    parser.add_argument("out", help="a new folder for the mix")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables).write.parquet(args.out)


if __name__ == "__main__":
    main()
