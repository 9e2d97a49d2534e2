"""Append-only Parquet tables, deduplicated by key."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.operators.frames import conform_to_schema, create_empty_df
from ledgerloom.operators.key_filter import bloom_anti_join
from ledgerloom.storage import files


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table with one row per `key` and idempotent appends.

    `base` provides the initial rows. With `skip_unreadable`, corrupt files are treated
    as empty, which is suitable for state that can be rebuilt.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str
    base: DataFrame | None = None
    skip_unreadable: bool = False

    def read(self) -> DataFrame:
        """Read all rows. If the table has never been written, return `base` or an empty DataFrame."""
        if self.is_saved():
            reader = self.spark.read.option("ignoreCorruptFiles", self.skip_unreadable)
            return reader.schema(self.schema).parquet(self.path)
        return (
            create_empty_df(self.spark, self.schema) if self.base is None else self.base
        )

    def add(self, df: DataFrame) -> None:
        """Append rows whose key is not yet in the table. Rows with the same key must be identical."""
        df = conform_to_schema(df, self.schema)
        if self.is_saved():
            new_df = bloom_anti_join(
                df.dropDuplicates([self.key]), self.read(), [self.key]
            )
        else:
            new_df = df.unionByName(self.read()).dropDuplicates([self.key])
        new_df.write.parquet(self.path, mode="append", compression="snappy")

    def is_saved(self) -> bool:
        """Return whether the table has been written."""
        return bool(files.glob(self.spark, f"{self.path}/*.parquet"))
