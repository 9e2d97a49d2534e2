"""Append-only streaming tables that use tiered compaction to keep reads cheap as batches accumulate."""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.operators.frames import create_empty_df
from ledgerloom.storage import files
from ledgerloom.storage.batch_table import BatchTable


@dataclass(frozen=True)
class BatchLog:
    """Stores batches as Parquet under `path/batch_id=N`, with compacted copies of older ones under `path/_merged`.

    Every `fan_in` batches are compacted into one folder sorted by `order`, every `fan_in` of those are compacted again,
    and so on. Each row is therefore copied once per tier, and a reader opens at most `fan_in` folders per tier. Folder
    names are derived from the batch ID, which avoids listing the table on each batch.

    Only batches before the one being written are compacted. A stream never replays those, so compacted folders are
    immutable. If one is missing, reads fall back to its source batches. Other readers of `path` do not see the copies.
    """

    spark: SparkSession
    path: str
    schema: StructType
    order: Sequence[str]
    fan_in: int = 16

    def __post_init__(self):
        if self.fan_in < 2:
            raise ValueError("fan_in must be at least 2")

    def read(self, before: int | None = None) -> DataFrame:
        """Read all saved batches, or only those with an ID less than `before`."""
        if before is None:
            before = max(self._batches.saved_batches(), default=-1) + 1
        return self._rows_in(self._folders(0, before))

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch, overwriting any previous attempt. Intended as a `foreachBatch` callback."""
        if self._span(batch_id) > 1 and not files.exists(
            self.spark, self._merged(batch_id)
        ):
            self._merge(batch_id)
        self._batches.write(df, batch_id)

    @property
    def _batches(self) -> BatchTable:
        return BatchTable(self.spark, self.path, self.schema)

    def _span(self, stop: int) -> int:
        """Return how many batches before `stop` are compacted together: the highest power of `fan_in` dividing it."""
        span = 1
        while stop and stop % (span * self.fan_in) == 0:
            span *= self.fan_in
        return span

    def _merged(self, stop: int) -> str:
        return f"{self.path}/_merged/{stop - self._span(stop)}-{stop - 1}"

    def _folders(self, start: int, stop: int) -> Iterator[str]:
        """Yield folders that cover each batch in `[start, stop)` once. Empty batches have no partition folder."""
        while stop > start:
            if 1 < self._span(stop) <= stop - start and files.exists(
                self.spark, self._merged(stop)
            ):
                yield self._merged(stop)
                stop -= self._span(stop)
            else:
                stop -= 1
                if files.exists(
                    self.spark, batch_path := f"{self.path}/batch_id={stop}"
                ):
                    yield batch_path

    def _rows_in(self, folders: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).options(
            recursiveFileLookup=True, ignoreCorruptFiles=False
        )
        return (
            reader.parquet(*paths)
            if (paths := list(folders))
            else create_empty_df(self.spark, self.schema)
        )

    def _merge(self, stop: int) -> None:
        df = self._rows_in(self._folders(stop - self._span(stop), stop))
        staging_path = f"{self.path}/_merged/open-{uuid.uuid4().hex}"
        df.repartitionByRange(*self.order).sortWithinPartitions(
            *self.order
        ).write.parquet(staging_path)
        files.move(self.spark, staging_path, self._merged(stop))
