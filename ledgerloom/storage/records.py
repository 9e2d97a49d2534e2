"""Unpartitioned Parquet tables that hold the loading jobs' metadata. They are modified only through commits."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.operators.frames import conform_to_schema, create_empty_df
from ledgerloom.operators.key_filter import bloom_semi_join, split_by_bloom_filter
from ledgerloom.storage import files
from ledgerloom.storage.commits import Commit, CommitLog


@dataclass(frozen=True)
class RecordTable:
    """An unpartitioned Parquet table that uses its parent folder's commit log. Empty appends add no files."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read all committed rows, or none if the table was never written. Unreadable files always raise an error."""
        if not (folders := self._folders()):
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.option("ignoreCorruptFiles", False)
            .schema(self.schema)
            .parquet(*folders)
        )

    def is_saved(self) -> bool:
        """Return whether the table has ever been written."""
        return bool(self._folders())

    def append(self, df: DataFrame, commit: Commit) -> None:
        """Append `df` as part of `commit`."""
        commit.stage(self.path, lambda folder: self._added(df, folder))

    def revise(self, df: DataFrame, delete_keys: DataFrame, commit: Commit) -> None:
        """Delete existing rows that match `delete_keys` on all of its columns, and insert `df`.

        The table is rewritten only if there are matches, which is rare.
        """

        def write_staged(folder: str) -> list[str]:
            if (
                not self.is_saved()
                or bloom_semi_join(
                    delete_keys, self.read(), delete_keys.columns
                ).isEmpty()
            ):
                return self._added(df, folder)
            candidates, unmatched = split_by_bloom_filter(
                self.read(), delete_keys, delete_keys.columns
            )
            retained = unmatched.unionByName(
                candidates.join(delete_keys, delete_keys.columns, "left_anti")
            )
            retained.union(conform_to_schema(df, self.schema)).write.parquet(
                folder, compression="snappy"
            )
            return [folder]

        commit.stage(self.path, write_staged)

    def compact(self, sort_columns: Sequence[str], commit: Commit) -> None:
        """Rewrite the table into as few files as its size requires, sorted by `sort_columns`."""

        def write_staged(folder: str) -> list[str]:
            sorted_df = (
                self.read()
                .repartitionByRange(*sort_columns)
                .sortWithinPartitions(*sort_columns)
            )
            sorted_df.write.parquet(folder, compression="snappy")
            return [folder]

        if self.is_saved():
            commit.stage(self.path, write_staged)

    def _folders(self) -> list[str]:
        return CommitLog(self.spark, self.path.rpartition("/")[0]).folders_of(self.path)

    def _added(self, df: DataFrame, folder: str) -> list[str]:
        conform_to_schema(df, self.schema).write.parquet(folder, compression="snappy")
        written_paths = files.glob(self.spark, f"{folder}/*.parquet")
        return (
            written_paths
            if any(files.count_parquet_rows(self.spark, path) for path in written_paths)
            else []
        )
