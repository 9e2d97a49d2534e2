"""Prefilter a large table by a batch's join keys without shuffling the table.

The batch's keys are added to a blocked Bloom filter, where each key sets a few bits in one 64-bit word. The
non-zero words form a table of at most `BLOOM_FILTER_WORDS` rows regardless of batch size, so it can always be
broadcast. There are no false negatives. The false positive rate is about 1% at five million keys and rises as
the filter saturates, which affects performance but not correctness.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

BLOOM_FILTER_WORDS = 1 << 20
# Offsets of the 6-bit hash fields that select which bits to set. The low-order bits select the word.
_HASH_BIT_OFFSETS = (34, 40, 46, 52)


def split_by_bloom_filter(
    df: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match `batch` on `keys` and rows that definitely do not.

    The key columns must have the same types on both sides. Matching is null-safe.
    """
    key_hash = xxhash64(*keys)
    word_index = key_hash.bitwiseAND(BLOOM_FILTER_WORDS - 1)
    mask = reduce(
        Column.bitwiseOR, (_bit_mask(key_hash, offset) for offset in _HASH_BIT_OFFSETS)
    )
    bloom_filter = broadcast(
        batch.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def prefilter_by_keys(
    df: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows of `df` that match `batch` on `keys`, plus any Bloom filter false positives."""
    return split_by_bloom_filter(df, batch, keys)[0]


def bloom_anti_join(
    batch: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join `batch` with a potentially much larger `table`, prefiltering the table with a Bloom filter."""
    return batch.join(prefilter_by_keys(table, batch, keys), list(keys), "left_anti")


def bloom_semi_join(
    batch: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi join `batch` with a potentially much larger `table`, prefiltering the table with a Bloom filter."""
    return batch.join(prefilter_by_keys(table, batch, keys), list(keys), "left_semi")


def _bit_mask(key_hash: Column, offset: int) -> Column:
    bit_index = shiftright(key_hash, offset).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_index)
