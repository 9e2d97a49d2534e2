"""Mix sources to target weights using hash thresholds instead of a sort.

Each document gets a sampling hash of its id and text (the `lot` column). A source is repeated for as many
full epochs as fit in its target, and the remainder is filled with documents whose hash is below a threshold.
The threshold comes from a histogram of word counts by hash prefix, refining only the boundary bucket. The
hashes do not depend on the budget, so a smaller mix is always a subset of a larger one.
"""

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    floor,
    get,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    substr,
    try_divide,
    when,
    xxhash64,
)

from ledgerloom.llm.columns import split_words
from ledgerloom.llm.frames import join_results
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.skew import skew_join
from ledgerloom.storage.scratch import materialize, staged

SAMPLING_HASH_BITS = 60
BUCKET_BITS = 12

# Weights by source name (unlisted sources get 0), or a sequence assigned round-robin to the sorted sources.
Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """The result of `plan_mix`: document `sizes`, and sampling `thresholds` per source and budget."""

    sizes: DataFrame
    thresholds: DataFrame
    budgets: tuple[float, ...]
    seed: int

    def allocation(self, budget: float = 1.0) -> DataFrame:
        """Return each document's `size`, its source's size and `target`, and the words `taken` across its `copies`."""
        joined = skew_join(self.sizes, self._thresholds_of(budget), ["source_key"])
        copies = _num_copies(col("lot"), col("epochs"), col("threshold"))
        sampled_words = (copies * col("size")).alias("taken")
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "source",
            copies.alias("copies"),
        )

    def documents(self, docs: DataFrame, budget: float = 1.0) -> DataFrame:
        """Return the mixed dataset: one row per sampled copy of each document, with a 1-based `copy_no`."""

        def count_copies(row, match):
            return {
                "copy_no": _num_copies(
                    _sampling_hash(row.doc_id, row.text, self.seed),
                    match.epochs,
                    match.threshold,
                )
            }

        with_copies = join_results(
            docs,
            self._thresholds_of(budget),
            {"source_key": _source_key()},
            count_copies,
        )
        return with_copies.filter(col("copy_no") > 0).withColumn(
            "copy_no", explode(sequence(lit(1), "copy_no"))
        )

    def _thresholds_of(self, budget: float) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(
                f"the mix was planned for the budgets {self.budgets}, not for {budget}"
            )
        return self.thresholds.filter(col("budget") == budget)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Compute how much of each `source` to sample for each budget, given as a fraction of all words in `docs`.

    A budget is allocated by weight. Each source is capped at `max_epochs` times its word count, and the excess
    is redistributed to the others by weight. Each source ends up within half a document of its target. A null
    source is treated as a separate source and sorts last. A text without words has size 0. Duplicate rows are
    all counted, get the same hash and are sampled together; a null id is treated like any other id.
    Texts are never truncated, other columns are ignored, and an empty input produces an empty mix.
    """
    doc_sizes = docs.select(
        "doc_id",
        _source_key().alias("source_key"),
        F.size(split_words(col("text"))).cast("long").alias("size"),
        _sampling_hash(col("doc_id"), col("text"), seed).alias("lot"),
    )
    sizes = materialize(doc_sizes, "sizes")
    budgets = tuple(dict.fromkeys(map(float, budgets)))
    with staged(
        _allocate_budgets(sizes, weights, budgets, max_epochs), "targets"
    ) as targets:
        return MixPlan(sizes, _thresholds(sizes, targets), budgets, seed)


def _source_key() -> Column:
    """Encode the source as a non-null join key that sorts by code point, with the null source last."""
    return coalesce(concat(lit("="), col("source")), lit("~"))


def _sampling_hash(doc_id: Column, text: Column, seed: int) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(seed), doc_id, text), 64 - SAMPLING_HASH_BITS
    )


def _num_copies(sampling_hash: Column, epochs: Column, threshold: Column) -> Column:
    return epochs + (sampling_hash < threshold).cast("long")


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return coalesce(*cases, lit(0.0))
    source_index = (
        row_number().over(Window.partitionBy("budget").orderBy("source_key")) - 1
    )
    return get(lit([float(weight) for weight in weights]), source_index % len(weights))


def _allocate_budgets(
    sizes: DataFrame, weights: Weights, budgets: Sequence[float], max_epochs: int
) -> DataFrame:
    """Allocate each budget across sources by water-filling, returning one row per source and budget.

    Sources are ordered by when they reach their cap. Each source's level is the words per unit of weight if all
    earlier sources are exhausted. Redistributing the excess converges to the maximum of these levels.
    """
    key = col("source_key")
    weight = col("weight")
    size = col("source_size")
    sources = (
        sizes.groupBy(key)
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source", when(key != "~", substr(key, lit(2))))
        .withColumn("budget", explode(lit(list(budgets))))
        .withColumn("weight", _source_weight(weights))
    )
    capacity = when(weight > 0, size * max_epochs).otherwise(0)
    budget_window = Window.partitionBy("budget")
    cumulative_window = budget_window.orderBy(try_divide(capacity, weight), key)
    preceding_capacity = F.sum(capacity).over(cumulative_window) - capacity
    remaining_weight = (
        F.sum(weight).over(budget_window)
        - F.sum(weight).over(cumulative_window)
        + weight
    )
    level = try_divide(
        col("budget") * F.sum(size).over(budget_window) - preceding_capacity,
        remaining_weight,
    )
    target = least(capacity.cast("double"), weight * F.max("level").over(budget_window))
    targets = (
        sources.withColumn("level", level).withColumn("target", target).drop("level")
    )
    return targets.withColumn(
        "epochs", coalesce(floor(try_divide("target", size)), lit(0))
    )


def _thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return `targets` with the hash `threshold` below which a document gets one extra copy."""
    remainder = col("target") - col("epochs") * col("source_size")
    searches = targets.select(
        "source_key",
        "budget",
        lit(0).cast("long").alias("prefix"),
        remainder.alias("needed"),
    )
    has_single_hash = col("low") == col("high")
    threshold = col("low") + (2 * col("needed") >= col("words")).cast("long")
    with ExitStack() as stack:
        resolved = []
        for shift in range(SAMPLING_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
            boundary = stack.enter_context(
                staged(_boundary_buckets(sizes, searches, shift), "boundary")
            )
            resolved.append(
                boundary.filter(has_single_hash).select(
                    "source_key", "budget", threshold.alias("threshold")
                )
            )
            searches = boundary.filter(~has_single_hash).select(
                "source_key", "budget", "prefix", "needed"
            )
            if searches.isEmpty():
                break
        thresholds = targets.join(
            union_all(resolved), ["source_key", "budget"], "left"
        ).fillna({"threshold": 0})
        return materialize(thresholds, "thresholds")


def _boundary_buckets(sizes: DataFrame, searches: DataFrame, shift: int) -> DataFrame:
    """Extend each search's `prefix` to the bucket where the cumulative word count reaches `needed`."""
    prefixed = sizes.withColumn("prefix", shiftright("lot", shift + BUCKET_BITS))
    histogram = (
        skew_join(prefixed, searches, ["source_key", "prefix"])
        .groupBy(
            "source_key", "budget", "needed", shiftright("lot", shift).alias("prefix")
        )
        .agg(
            F.sum("size").alias("words"),
            F.min("lot").alias("low"),
            F.max("lot").alias("high"),
        )
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("source_key", "budget").orderBy("prefix")
    ) - col("words")
    remaining = histogram.withColumn("needed", col("needed") - preceding_words)
    return remaining.filter((col("needed") > 0) & (col("needed") <= col("words")))
