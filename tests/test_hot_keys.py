"""Test that skew-aware operators match their standard equivalents and split hot keys across tasks."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lag,
    lead,
    row_number,
    spark_partition_id,
    when,
)

from ledgerloom.operators.quantiles import exact_median
from ledgerloom.operators.ranking import (
    neighbours_by_slices,
    top_k,
    with_exclusive_running_total,
)
from ledgerloom.operators.skew import find_hot_keys, skew_join
from tests.support import assert_same_rows, make_df, values

pytestmark = pytest.mark.usefixtures("large_inputs")


@pytest.fixture
def rows(spark):
    """Return 6,000 skewed rows: a third with key 0, a third with a null key, and the rest spread over many keys."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 500)
    return spark.range(6000, numPartitions=4).select(key.alias("key"), "id")


@pytest.fixture
def partners(spark):
    return spark.range(600).select(
        (col("id") % 400).alias("key"), col("id").alias("partner")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(rows, partners, how):
    assert_same_rows(
        skew_join(rows, partners, ["key"], how), rows.join(partners, "key", how)
    )


def test_salted_join_spreads_hot_keys_across_partitions(rows, partners):
    assert list(find_hot_keys(rows, ["key"]).values()) == [11, 11]
    joined_df = skew_join(rows, partners, ["key"], "left").withColumn(
        "task", spark_partition_id()
    )
    assert (
        max(values(joined_df.filter("key = 0").groupBy("task").count(), "count"))
        < 4000 / 2
    )


def test_salted_join_rejects_full_outer_join(rows, partners):
    with pytest.raises(ValueError):
        skew_join(rows, partners, ["key"], "full")


def test_neighbours_by_slices_matches_single_window(rows):
    window = Window.partitionBy("key").orderBy(desc("id"))
    expected_df = rows.withColumns(
        {
            "position": row_number().over(window),
            "previous": lag("id").over(window),
            "following": lead("id").over(window),
            "group_size": count("*").over(Window.partitionBy("key")),
        }
    )
    assert_same_rows(
        neighbours_by_slices(rows, ["key"], [desc("id")], col("id")), expected_df
    )


def test_running_total_accumulates_across_slices(rows):
    totals_df = with_exclusive_running_total(rows, ["id"], "id", "before")
    assert values(totals_df, "id", "before") == [
        (n, n * (n - 1) // 2) for n in range(6000)
    ]


def test_top_k_is_not_truncated_for_large_k(rows):
    top_df = top_k(rows, ["key"], ["id"], 1500, "rank").filter("key IS NULL")
    assert values(top_df, "rank", "id") == [
        (rank, 3 * rank - 1) for rank in range(1, 1501)
    ]


def test_medians_are_exact(spark):
    rng = random.Random(3)
    samplers = [
        lambda: rng.gauss(0, 1e6),
        lambda: rng.choice([0.0, 0.0, 100.0]),
        lambda: 1e9 + rng.random(),
        lambda: rng.choice([None, -1e300, -1e-300, 2.0]),
    ]
    amounts = [
        (group, samplers[group % 4]())
        for group in range(120)
        for _ in range(group // 4 + 1)
    ]
    groups = defaultdict(list)
    for group, amount in amounts:
        groups[group] += [] if amount is None else [amount]
    medians_df = exact_median(
        make_df(spark, "key int, amount double", amounts), ["key"], "amount", "median"
    )
    assert dict(values(medians_df, "key", "median")) == {
        key: statistics.median(group_amounts)
        for key, group_amounts in groups.items()
        if group_amounts
    }
