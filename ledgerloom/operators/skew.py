"""Skew-aware joins for data in which one key accounts for a large share of the rows.

Placeholder company numbers and the most common concepts are such hot keys. Spark's built-in skew join
optimization skips joins whose other side was just aggregated on the same key, which is the usual case here.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from ledgerloom.operators.frames import create_local_df
from ledgerloom.operators.sizing import is_small, shuffle_partitions
from ledgerloom.schemas import LONG, struct_of

# The target salt bucket size is a quarter of an average task, with a minimum row count.
_SALT_BUCKETS_PER_TASK = 4
_MIN_SALT_BUCKET_ROWS = 100


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return a mapping of key hash to salt bucket count for keys that need more than one bucket.

    The whole table fills at most four buckets per shuffle partition, which bounds the number of
    hot keys regardless of table size.
    """
    counts = df.groupBy(xxhash64(*keys).alias("key_hash")).count()
    total = counts.agg(F.sum("count")).scalar()
    bucket_size = greatest(
        total / (_SALT_BUCKETS_PER_TASK * shuffle_partitions(df)),
        lit(_MIN_SALT_BUCKET_ROWS),
    )
    bucket_counts = counts.select(
        "key_hash", ceil(col("count") / bucket_size).alias("pieces")
    )
    return dict(bucket_counts.filter(col("pieces") > 1).collect())


def salt_hot_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys of `left`, and return both DataFrames and the join keys to use.

    The salt is a hash of each row's values, so it is deterministic across task retries. Matching
    rows of `right` are replicated to every bucket. Without hot keys, the inputs are returned unchanged.
    """
    bucket_counts = _get_salt_bucket_counts(left, keys)
    if bucket_counts is None:
        return left, right, list(keys)

    def with_salt(df, salt):
        return (
            _with_salt_bucket_counts(df, keys, bucket_counts)
            .withColumn("_salt", salt)
            .drop("_pieces")
        )

    return (
        with_salt(left, pmod(xxhash64(*left.columns), "_pieces")),
        with_salt(right, explode(sequence(lit(0), col("_pieces") - 1))),
        [*keys, "_salt"],
    )


def split_by_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into rows with regular keys and rows with hot keys (None if there are no hot keys)."""
    bucket_counts = _get_salt_bucket_counts(df, keys)
    if bucket_counts is None:
        return df, None
    with_counts = _with_salt_bucket_counts(df, keys, bucket_counts)
    is_hot = col("_pieces") > 1
    return with_counts.filter(~is_hot).drop("_pieces"), with_counts.filter(is_hot).drop(
        "_pieces"
    )


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join `left`, which may have hot keys, to `right`, which has none.

    If `right` is small, Spark is left to broadcast it; otherwise the hot keys are salted. The
    join keys must have the same types on both sides.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied partners")
    if is_small(right):
        return left.join(right, list(keys), how)
    left, right, keys = salt_hot_keys(left, right, keys)
    return left.join(right, keys, how).drop("_salt")


def _get_salt_bucket_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    hot_keys = {} if is_small(df) else find_hot_keys(df, keys)
    return (
        create_local_df(
            df.sparkSession, hot_keys.items(), struct_of(_key_hash=LONG, _pieces=LONG)
        )
        if hot_keys
        else None
    )


def _with_salt_bucket_counts(
    df: DataFrame, keys: Sequence[str], bucket_counts: DataFrame
) -> DataFrame:
    """Add each key's salt bucket count as `_pieces`. `find_hot_keys` bounds the broadcast size."""
    joined = df.withColumn("_key_hash", xxhash64(*keys)).join(
        broadcast(bucket_counts), "_key_hash", "left"
    )
    return joined.fillna({"_pieces": 1}).drop("_key_hash")
