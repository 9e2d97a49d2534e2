"""Exact similarity self-join of texts, using the Jaccard similarity of their trigrams.

Trigrams are sorted by ascending frequency. Similar texts differ in only a few trigrams, so their first
shared trigrams fall within a short prefix of both lists. Each text is indexed by every such combination
from its prefix, and only texts that share a signature are compared (prefix filtering with k-wise
signatures; Wang, Xiao, Qin, Wang, Zhang and Ishikawa, 2016). A combination of rare trigrams stays
selective even when individual trigrams do not, and there are no false negatives.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledgerloom.operators.sizing import estimated_tasks, shuffle_partitions
from ledgerloom.operators.skew import salt_hot_keys, skew_join
from ledgerloom.storage.scratch import materialize

_SIGNATURE_GRAMS = 4
# Texts long enough to skip more trigrams have too many prefix combinations, so they use single-trigram signatures.
_MAX_SKIPPED_GRAMS = 10
# Items with the same text are paired in blocks of about this size, so no single task generates all their pairs.
_BLOCK_SIZE = 500


def find_similar_pairs(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs `id_a < id_b` of `items` (`id`, `text`) with a `similarity` of at least `threshold`.

    Texts shorter than three characters are excluded. Duplicate texts are compared only once.
    """
    if not Fraction(_SIGNATURE_GRAMS - 1, _SIGNATURE_GRAMS) < threshold < 1:
        raise ValueError(
            "the threshold must lie above 3/4, for similar texts to share a signature, and below 1"
        )
    items = materialize(items.filter(F.length("text") >= 3), "texts")
    texts = items.groupBy("text").agg(F.count("*").alias("holders"))
    gram_sets = _encode_trigrams_by_frequency(
        texts.repartition(estimated_tasks(items), "text")
    )
    gram_sets = materialize(
        gram_sets.withColumn("number", monotonically_increasing_id()), "trigram-sets"
    )
    exact_duplicates = gram_sets.filter(col("holders") > 1).select(
        *(
            col(name).alias(f"{name}_{side}")
            for side in "ab"
            for name in ("text", "holders")
        ),
        lit(1.0).alias("similarity"),
    )
    text_pairs = materialize(
        _find_similar_texts(gram_sets, threshold).unionByName(exact_duplicates),
        "text-pairs",
    )
    return _expand_to_item_pairs(text_pairs, items, gram_sets)


def _trigrams(text: str) -> Column:
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(.{3}))."), 1))


def _encode_trigrams_by_frequency(texts: DataFrame) -> DataFrame:
    """Encode each text's distinct trigrams as the sorted array `grams`, giving rarer trigrams lower codes.

    Hash collisions can only add candidates, since similarity is computed from the original texts.
    """
    grams = texts.select(
        "text", "holders", explode_outer(_trigrams("text")).alias("gram")
    )
    code = shiftleft(ceil(8 * log2("count")), 48) + shiftrightunsigned(
        xxhash64("gram"), 16
    )
    codes = materialize(
        grams.groupBy("gram").count().select("gram", code.alias("code")),
        "trigram-codes",
    )
    encoded = skew_join(grams, codes, ["gram"])
    return encoded.groupBy("text", "holders").agg(
        sort_array(collect_list("code")).alias("grams")
    )


def _find_similar_texts(gram_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs of distinct texts that meet the threshold; side `a` is the one with fewer trigrams.

    Each text has many signatures, so signature rows reference it by `number` and texts are joined back to candidates.
    """
    size = F.size("grams")
    # Minimum fraction of its trigrams that a text shares with any similar text of equal or greater size.
    min_overlap = 2 * threshold / (1 + threshold)
    max_kwise_size = int(_MAX_SKIPPED_GRAMS / (1 - threshold))
    is_short = size <= max_kwise_size
    can_match_short = _ceil_fraction(size, threshold) <= max_kwise_size
    # The smaller text of a pair sets the signature length; the larger probes with every length it could match.
    index_length = when(is_short, _SIGNATURE_GRAMS).otherwise(1)
    probe_lengths = array_distinct(
        array(index_length, when(can_match_short, _SIGNATURE_GRAMS).otherwise(1))
    )
    smaller = _build_signatures(
        gram_sets, index_length, size - _ceil_fraction(size, min_overlap), "a"
    )
    larger = _build_signatures(
        gram_sets, explode(probe_lengths), size - _ceil_fraction(size, threshold), "b"
    )

    smaller, larger, join_keys = salt_hot_keys(smaller, larger, ["signature"])
    # Force a sort-merge join: size estimates ignore the exploded signatures, so neither side is safe to broadcast.
    candidates = (
        larger.join(smaller.hint("merge"), join_keys)
        .filter(col("size_a") >= _ceil_fraction(col("size_b"), threshold))
        .filter(struct("size_a", "number_a") < struct("size_b", "number_b"))
        .select("number_a", "number_b")
        .distinct()
    )
    texts = gram_sets.select("number", "text", "holders", size.alias("size"))
    for side in "ab":
        candidates = candidates.join(
            _add_column_suffix(texts, side), f"number_{side}"
        ).drop(f"number_{side}")
    overlap = F.size(array_intersect(_trigrams("text_a"), _trigrams("text_b")))
    scored = candidates.withColumn(
        "similarity", overlap / (col("size_a") + col("size_b") - overlap)
    )
    return scored.filter(col("similarity") >= float(threshold)).drop("size_a", "size_b")


def _build_signatures(
    gram_sets: DataFrame, length: Column, spare: Column, side: str
) -> DataFrame:
    """Hash every combination of `length` prefix trigrams that skips at most `spare` trigrams."""
    combinations = gram_sets.withColumn("length", length).withColumns(
        {"spare": spare, "passed": lit(0), "signature": col("length").cast("long")}
    )
    for position in range(_SIGNATURE_GRAMS):
        is_incomplete = col("length") > position
        skip_counts = sequence(
            "passed", when(is_incomplete, col("spare")).otherwise(col("passed"))
        )
        gram = when(is_incomplete, get("grams", col("passed") + position))
        combinations = combinations.withColumn("passed", explode_outer(skip_counts))
        combinations = combinations.withColumn("signature", xxhash64("signature", gram))
    signatures = _add_column_suffix(
        combinations.select("signature", "number", F.size("grams").alias("size")), side
    )
    return signatures.withColumnRenamed(f"signature_{side}", "signature")


def _expand_to_item_pairs(
    text_pairs: DataFrame, items: DataFrame, gram_sets: DataFrame
) -> DataFrame:
    """Expand text pairs into item ID pairs, one pair of blocks at a time."""

    def get_block_count(item_count_col):
        return coalesce(ceil(col(item_count_col) / _BLOCK_SIZE), lit(1))

    frequent_texts = gram_sets.filter(col("holders") > _BLOCK_SIZE).select(
        "text", "holders"
    )
    item_blocks = (
        skew_join(items, frequent_texts, ["text"], "left")
        .groupBy(
            "text", pmod(xxhash64("id"), get_block_count("holders")).alias("block")
        )
        .agg(collect_list("id").alias("ids"))
    )
    pairs = text_pairs
    for side in "ab":
        pairs = pairs.withColumn(
            f"block_{side}",
            explode(sequence(lit(0), get_block_count(f"holders_{side}") - 1)),
        )
        pairs = pairs.join(
            _add_column_suffix(item_blocks, side), [f"text_{side}", f"block_{side}"]
        )
        # These few rows fan out heavily when exploded, so use an explicit partition count, not a size-based one.
        pairs = pairs.repartition(
            shuffle_partitions(pairs), *pairs.drop("ids_a", "ids_b").columns
        )
    pairs = pairs.withColumn("a", explode("ids_a")).withColumn("b", explode("ids_b"))
    is_unique = (col("text_a") != col("text_b")) | (col("a") < col("b"))
    return pairs.filter(is_unique).select(
        least("a", "b").alias("id_a"), greatest("a", "b").alias("id_b"), "similarity"
    )


def _add_column_suffix(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*(f"{name}_{suffix}" for name in df.columns))


def _ceil_fraction(count: Column, ratio: Fraction) -> Column:
    """Compute `ceil(count * ratio)` from integer terms, so floating-point error cannot drop a pair."""
    return floor(
        (count.cast("long") * ratio.numerator + (ratio.denominator - 1))
        / ratio.denominator
    ).cast("int")
