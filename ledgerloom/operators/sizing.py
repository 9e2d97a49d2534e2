"""Size estimates for choosing between query plans for small and large inputs."""

from pyspark.sql import DataFrame, SparkSession

# Bytes per task for compute-intensive input: the minimum that justifies a task, and the target maximum.
_MIN_TASK_BYTES = 128 << 10
_MAX_TASK_BYTES = 64 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without reading data. It is very large when the size is unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def input_bytes(df: DataFrame) -> int:
    """Return `estimated_bytes` capped at the total size of the plan's inputs. Assumes joins do not fan out."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    leaf_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    return min(estimated_bytes(df), leaf_bytes)


def is_small(df: DataFrame) -> bool:
    """Check whether `df` is within the session's broadcast threshold, and so fits in a single task."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return threshold >= 0 and estimated_bytes(df) <= threshold


def shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions for `df`."""
    return df.sparkSession._jconf.numShufflePartitions()


def task_count(spark: SparkSession, size: int) -> int:
    """Return the number of tasks for `size` bytes of compute-intensive input, such as compressed documents."""
    return max(
        1,
        min(spark.sparkContext.defaultParallelism, size // _MIN_TASK_BYTES),
        size // _MAX_TASK_BYTES,
    )


def estimated_tasks(df: DataFrame) -> int:
    """Return `task_count` for the estimated size, capped at normal parallelism as the estimate may be far too high."""
    spark = df.sparkSession
    max_tasks = max(spark.sparkContext.defaultParallelism, shuffle_partitions(df))
    return min(max_tasks, task_count(spark, input_bytes(df)))


def spread(df: DataFrame) -> DataFrame:
    """Repartition compute-intensive input that has too few splits to use every core. Large inputs are unchanged."""
    spark = df.sparkSession
    full_parallelism_bytes = (
        spark.sparkContext.defaultParallelism * spark._jconf.filesMaxPartitionBytes()
    )
    return (
        df
        if input_bytes(df) >= full_parallelism_bytes
        else df.repartition(estimated_tasks(df))
    )
