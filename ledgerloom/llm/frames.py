"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct, xxhash64

from ledgerloom.operators.ranking import keep_first, top_k
from ledgerloom.operators.skew import skew_join
from ledgerloom.storage.scratch import staged

DOC_KEY = ("doc_id", "version")


def doc_key() -> dict[str, Column]:
    """Return the join key for per-document results. `version` distinguishes different texts with the same id."""
    return {"doc_id": col("doc_id").cast("long"), "version": F.hash("text")}


def keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select `doc_id`, `version` and `text` for every row."""
    return docs_df.select(
        *(expr.alias(name) for name, expr in doc_key().items()), "text"
    )


def with_shuffle_hash_hint(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on the side that has one small row per key but grows with the corpus.

    The hash table is built per partition, so this side is never broadcast and the large side is never sorted.
    """
    return df.hint("shuffle_hash")


def join_results(
    docs_df: DataFrame,
    results_df: DataFrame,
    keys: Mapping[str, Column],
    columns: Callable[[Column, Column], Mapping[str, Column]] = lambda row, result: {},
    keep: Callable[[Column, Column], Column] = lambda row, result: lit(True),
) -> DataFrame:
    """Left join `docs_df` to `results_df` and return the documents that pass `keep`, with `columns` added or replaced.

    Both callbacks receive the document and its result row as structs, which avoids column name collisions between
    the two sides. The result struct is null for unmatched documents. `keys` maps each join key column of
    `results_df` to the expression that computes it from a document.
    """
    row, result = col("row"), col("found")
    left_df = docs_df.select(
        struct("*").alias("row"), *(expr.alias(name) for name, expr in keys.items())
    )
    joined_df = left_df.join(
        results_df.select(*keys, struct("*").alias("found")), list(keys), "left"
    ).filter(keep(row, result))
    updates = dict(columns(row, result))
    output_exprs = [
        updates.pop(name.lower(), row[name]) for name in docs_df.columns
    ] + list(updates.values())
    positional_df = joined_df.select(
        *(expr.alias(f"_{position}") for position, expr in enumerate(output_exprs))
    )
    return positional_df.toDF(*docs_df.columns, *updates)


@contextmanager
def with_group_summary(
    rows: DataFrame,
    keys: Sequence[str],
    summary: Mapping[str, Column],
    wanted: Column | None = None,
) -> Iterator[DataFrame]:
    """Yield `rows` joined to their group's `summary` aggregates, keeping only groups that pass `wanted`, if given.

    Unlike a window function, this handles heavily skewed groups. Summaries are partially aggregated before
    the shuffle, and because they are materialized first, adaptive query execution can split the join's hot keys.
    """
    summary_df = rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in summary.items())
    )
    with staged(
        summary_df if wanted is None else summary_df.filter(wanted), "groups"
    ) as groups_df:
        yield rows.join(with_shuffle_hash_hint(groups_df), list(keys))


@contextmanager
def sample_per_group(
    rows: DataFrame, keys: Sequence[str], count: int
) -> Iterator[DataFrame]:
    """Yield the `count` rows per group with the smallest `doc_id` hashes, numbered in a `rank` column.

    Rows are prefiltered by a hash cutoff derived from the group size, so only about `2 * count` per group are ranked.
    """
    normalized_hash = xxhash64("doc_id", *keys) / 2.0**64 + 0.5
    with staged(rows, "candidates") as candidates_df, staged(
        candidates_df.groupBy(*keys).count(), "group-sizes"
    ) as group_sizes_df:
        prefiltered_df = skew_join(candidates_df, group_sizes_df, keys).filter(
            normalized_hash * col("count") <= 2 * count + 50
        )
        yield top_k(
            prefiltered_df.drop("count"), keys, [normalized_hash], count, "rank"
        )


def select_sampled_documents(docs_df: DataFrame, sample_df: DataFrame) -> DataFrame:
    """Return one document per `doc_id` in `sample_df`. The sample is broadcast, so the caller must bound its size."""
    sampled_docs_df = docs_df.join(
        broadcast(sample_df.select("doc_id")), "doc_id", "left_semi"
    )
    return keep_first(sampled_docs_df, ["doc_id"], [xxhash64(*docs_df.columns)])
