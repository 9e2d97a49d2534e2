"""Exact edit-distance join of strings that differ by one code point insertion, deletion or substitution.

Each known string is split into blocks and indexed once per block, keyed on its length and the text before and
after that block. A single edit affects only one block, so a string at edit distance 1 matches on that key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    left,
    levenshtein,
    lit,
    monotonically_increasing_id,
    right,
    sequence,
    xxhash64,
)

from ledgerloom.storage.scratch import materialize

# Up to this string length each block is one code point, so the alphabet size bounds the strings per key.
_MAX_BLOCKS = 48


def find_single_edit_pairs(typed: DataFrame, known: DataFrame) -> DataFrame:
    """Return all `typed, known` pairs at edit distance 1. Each input must be a single column of distinct strings."""
    typed = _with_row_ids(typed, "typed")
    known = _with_row_ids(known, "known")
    candidate_lengths = explode(
        sequence(greatest(F.length("typed") - 1, lit(1)), F.length("typed") + 1)
    )
    probe_keys = _keys(typed, "typed", candidate_lengths)
    index_keys = _keys(known, "known", F.length("known"))
    # Force a sort-merge join: size estimates ignore the exploded keys, so neither side is safe to broadcast.
    candidates = (
        probe_keys.join(index_keys.hint("merge"), "key")
        .select("typed_no", "known_no")
        .distinct()
    )
    pairs = candidates.join(typed, "typed_no").join(known, "known_no")
    return pairs.filter(levenshtein("typed", "known", 1) == 1).select("typed", "known")


def _with_row_ids(texts: DataFrame, text_col: str) -> DataFrame:
    texts = texts.toDF(text_col).filter(col(text_col) != "")
    return materialize(
        texts.withColumn(f"{text_col}_no", monotonically_increasing_id()),
        f"{text_col}-texts",
    )


def _keys(texts: DataFrame, text_col: str, known_length: Column) -> DataFrame:
    """Generate each string's join keys, one per block of a known string of length `known_length`."""
    length, start = col("length"), col("start")
    block_width = ceil(length / _MAX_BLOCKS).cast("int")
    blocks = texts.withColumn("length", known_length)
    blocks = blocks.withColumn(
        "start", explode(sequence(lit(0), length - 1, block_width))
    )
    key = xxhash64(
        length,
        start,
        left(text_col, start),
        right(text_col, length - start - block_width),
    )
    return blocks.select(f"{text_col}_no", key.alias("key"))
