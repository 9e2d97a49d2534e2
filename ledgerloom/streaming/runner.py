"""Helpers for running streaming queries incrementally with the availableNow trigger."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ledgerloom.session import session_settings
from ledgerloom.storage.batch_table import BatchTable

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def catch_up(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> None:
    """Pass all input since the last checkpoint to `write_batch` in micro-batches, then stop.

    An interrupted batch is replayed on the next run, so `write_batch` must be idempotent. State
    never expires, so it is stored off-heap in RocksDB unless the session configures another provider.
    Use `state_partitions` to lower the shuffle partition count when state stays small at any input size.
    """
    spark = stream.sparkSession
    settings = {_STATE_STORE: spark.conf.get(_STATE_STORE, _ROCKSDB)}
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    # A query copies the session config at startup, so the overrides are only needed for start().
    with session_settings(spark, settings):
        query = writer.foreachBatch(write_batch).trigger(availableNow=True).start()
    query.awaitTermination()


def maintain_table(
    stream: DataFrame,
    folder: str,
    keys: Sequence[str],
    state_partitions: int | None = None,
) -> DataFrame:
    """Upsert a streaming aggregate by `keys` into the table in `folder`, and return the updated table."""
    table = BatchTable(stream.sparkSession, f"{folder}/table", stream.schema, keys)
    catch_up(stream, table.write, f"{folder}/checkpoint", "update", state_partitions)
    return table.read()
