"""Streaming sink tables that write one partition per micro-batch."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ledgerloom.operators.frames import create_empty_df, union_all
from ledgerloom.operators.ranking import keep_last
from ledgerloom.schemas import LONG, struct_of, extend_schema
from ledgerloom.storage import files


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table under `path/batch_id=N`. Writes are idempotent: a replayed batch overwrites its partition.

    With `keys`, rows are upserted: the table holds the latest row per key, ranked by `order` and then
    batch ID. A batch normally writes only its own rows, so its cost is independent of table size.
    Every `compact_every` batches a full snapshot is written, and older partitions are no longer
    read. `initial` holds the table's contents before the first batch.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str] = ()
    order: Sequence[Column | str] = ()
    initial: DataFrame | None = None
    compact_every: int = 50

    def read(self, before: float = float("inf")) -> DataFrame:
        """Read the table as of the last saved batch, or as it was `before` the given batch ID."""
        live_batch_ids = self._live_batches(before)
        df = self._rows_of(live_batch_ids)
        is_compacted = len(live_batch_ids) == 1 and self._is_whole(live_batch_ids[0])
        return (df if is_compacted else self._resolved(df)).drop("batch_id")

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. Intended as a `foreachBatch` callback."""
        df = df.withColumn("batch_id", lit(batch_id).cast("long"))
        if self._is_whole(batch_id):
            df = union_all([df, self._rows_of(self._live_batches(before=batch_id))])
        writer = self._resolved(df).withColumn("batch_id", lit(batch_id)).write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite", partitionBy="batch_id"
        )

    def saved_batches(self) -> list[int]:
        """Return the sorted IDs of the batches that have a partition."""
        return sorted(
            int(folder.rpartition("=")[2])
            for folder in files.glob(self.spark, f"{self.path}/batch_id=*")
        )

    def _is_whole(self, batch_id: int) -> bool:
        return bool(self.keys) and batch_id % self.compact_every == 0

    def _live_batches(self, before: float) -> list[int]:
        """Return the saved batch IDs below `before`, starting at the latest full snapshot among them."""
        batch_ids = [batch_id for batch_id in self.saved_batches() if batch_id < before]
        snapshot_id = max(filter(self._is_whole, batch_ids), default=0)
        return [batch_id for batch_id in batch_ids if batch_id >= snapshot_id]

    def _rows_of(self, batch_ids: list[int]) -> DataFrame:
        schema = extend_schema(self.schema, struct_of(batch_id=LONG))
        dfs = [create_empty_df(self.spark, schema)]
        if batch_ids:
            reader = self.spark.read.schema(schema).option("basePath", self.path)
            dfs.append(
                reader.parquet(
                    *(f"{self.path}/batch_id={batch_id}" for batch_id in batch_ids)
                )
            )
        if self.initial is not None and not (
            batch_ids and self._is_whole(batch_ids[0])
        ):
            dfs.append(self.initial)
        return union_all(dfs)

    def _resolved(self, df: DataFrame) -> DataFrame:
        return keep_last(df, self.keys, [*self.order, "batch_id"]) if self.keys else df
