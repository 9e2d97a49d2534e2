"""Skew-tolerant ranking and deduplication that avoid shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from ledgerloom.operators.sizing import is_small
from ledgerloom.storage.scratch import materialize

Order = Sequence[Column | str]


def top_k(
    rows: DataFrame, keys: Sequence[str], order: Order, k: int, rank: str
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based row number in the column `rank`.

    Spark also applies a `row_number` limit before the shuffle, so each task emits at most `k` rows
    for a hot key. If `k` is too large for that optimization, large inputs are ranked in range partitions.
    """
    if k <= get_window_group_limit(rows):
        ranked = rows.withColumn(
            rank, row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    else:
        ranked = with_rank(rows, keys, order, rank)
    return ranked.filter(col(rank) <= k)


def get_window_group_limit(rows: DataFrame) -> int:
    """Return the largest `k` for which `top_k` limits groups before the shuffle."""
    return int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )


def keep_first(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate on `keys`, keeping the entire first row by `order`. Null keys compare equal."""
    return top_k(rows, keys, order, 1, "_rank").drop("_rank")


def keep_last(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate on `keys`, keeping the entire last row by `order`. Nulls sort lowest."""
    return keep_first(rows, keys, [desc(column) for column in order])


def keep_last_with_count(
    rows: DataFrame, keys: Sequence[str], order: Order, count: str
) -> DataFrame:
    """Deduplicate like `keep_last`, adding each group's row count as the column `count`."""
    last_row = max_by(struct(*rows.drop(*keys, count).columns), struct(*order))
    groups = rows.groupBy(*keys).agg(
        last_row.alias("_winner"), F.count("*").alias(count)
    )
    return groups.select(*keys, "_winner.*", count)


def with_rank(
    rows: DataFrame, keys: Sequence[str], order: Order, rank: str, kind: str = "int"
) -> DataFrame:
    """Add a 1-based row number within groups of any size as the column `rank`, cast to the type `kind`."""
    with_neighbours = neighbours_by_window if is_small(rows) else neighbours_by_slices
    ranked = with_neighbours(rows, keys, order, lit(True))
    return ranked.select(*rows.columns, col("position").cast(kind).alias(rank))


def with_exclusive_running_total(
    rows: DataFrame, order: Order, amount: str, total: str
) -> DataFrame:
    """Add the sum of `amount` over all preceding rows as the column `total`. `order` must have no ties.

    Large inputs are summed per range partition, then offset by the totals of the preceding partitions.
    """
    if is_small(rows):
        return _with_slice_running_total(
            rows.withColumn("_slice", lit(0)), order, amount, total
        ).drop("_slice")
    sliced = materialize(
        rows.repartitionByRange(*order).withColumn("_slice", spark_partition_id()),
        "slices",
    )
    slice_sums = sliced.groupBy(col("_slice").alias("_range")).agg(
        F.sum(amount).alias("_sum")
    )
    offsets = _with_slice_running_total(
        slice_sums.withColumn("_slice", lit(0)), ["_range"], "_sum", "_carried"
    )
    local_totals = _with_slice_running_total(sliced, order, amount, total)
    joined = local_totals.join(
        offsets.select(col("_range").alias("_slice"), "_carried"), "_slice"
    )
    return joined.withColumn(total, col(total) + col("_carried")).drop(
        "_slice", "_carried"
    )


def neighbours_by_window(
    rows: DataFrame, keys: Sequence[str], order: Order, value: Column
) -> DataFrame:
    """Add each row's `position` and `group_size`, and the lag (`previous`) and lead (`following`) of `value`.

    Each group is processed by a single task, so use this only when groups are known to be small.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {
            "position": row_number().over(window).cast("long"),
            "previous": lag(value).over(window),
            "following": lead(value).over(window),
            "group_size": F.count("*").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )


def neighbours_by_slices(
    rows: DataFrame, keys: Sequence[str], order: Order, value: Column
) -> DataFrame:
    """Add the same columns as `neighbours_by_window`, for groups of any size. `value` must not be null.

    Range partitioning splits a skewed group into many evenly sized slices. Windows run within each
    slice, and one summary row per slice propagates counts and values across partition boundaries.
    """
    rows = rows.withColumns({"_group": struct(*keys), "_value": value})
    # Range boundaries are sampled, so materialize the slices before reading them twice.
    sliced = rows.repartitionByRange(*keys, *order).withColumn(
        "_slice", spark_partition_id()
    )
    ranked = neighbours_by_window(
        materialize(sliced, "slices"), ["_slice", "_group"], order, col("_value")
    )
    slice_stats = ranked.groupBy("_slice", "_group").agg(
        F.count("*").alias("size"),
        min_by("_value", "position").alias("first"),
        max_by("_value", "position").alias("last"),
    )
    group_window = Window.partitionBy("_group")
    ordered_window = group_window.orderBy("_slice")
    boundary = struct(
        (F.sum("size").over(ordered_window) - col("size")).alias("rows_before"),
        F.sum("size").over(group_window).alias("group_size"),
        lag("last").over(ordered_window).alias("previous"),
        lead("first").over(ordered_window).alias("following"),
    )
    joined = ranked.join(
        slice_stats.select("_slice", "_group", boundary.alias("_seam")),
        ["_slice", "_group"],
    )
    return joined.withColumns(
        {
            "position": col("position") + col("_seam.rows_before"),
            "previous": coalesce("previous", "_seam.previous"),
            "following": coalesce("following", "_seam.following"),
            "group_size": col("_seam.group_size"),
        }
    ).drop("_group", "_value", "_slice", "_seam")


def _with_slice_running_total(
    rows: DataFrame, order: Order, amount: str, total: str
) -> DataFrame:
    return rows.withColumn(
        total,
        F.sum(amount).over(Window.partitionBy("_slice").orderBy(*order)) - col(amount),
    )
