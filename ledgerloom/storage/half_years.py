"""Parquet tables partitioned by half-year."""

import re
from collections.abc import Callable, Collection, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from itertools import groupby
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ledgerloom.functions.identifiers import lookup_key
from ledgerloom.operators.frames import create_empty_df, get_existing_columns, union_all
from ledgerloom.operators.key_filter import split_by_bloom_filter
from ledgerloom.periods import HALF_YEAR, HalfYear, in_half_years
from ledgerloom.schemas import LOOKUP_KEY, extend_schema
from ledgerloom.storage import files
from ledgerloom.storage.commits import Commit, CommitLog

_FOLDER_GLOB = "store_year=*/store_half=*"
_FOLDER_PATTERN = re.compile(r"/store_year=(-?[0-9]+)/store_half=([^/]+)$")
# Marker file telling readers that staged folders overwrite their partitions rather than append to them.
_WHOLE_FOLDERS = "_whole"
# The Bloom filter prunes row groups even if their key range is wide, and is sized adaptively to their keys.
_BLOOM_FILTER_OPTIONS = {
    f"parquet.bloom.filter.enabled#{LOOKUP_KEY}": True,
    "parquet.bloom.filter.adaptive.enabled": True,
}


@dataclass(frozen=True)
class HalfYearTable:
    """Snappy Parquet under `path/store_year=2024/store_half=H1`, for one writer at a time.

    `base`, if given, is a read-only table that supplies the half-years that have no folder yet.
    Jobs can then run on a published table without changing it or copying more than they touch.

    The table is written by the commits of `root`, a folder above it, or else by its own. Its `number_columns`
    give a row's `lookup_key`, by which its files are sorted.
    """

    spark: SparkSession
    path: str
    schema: StructType
    base: DataFrame | None = None
    root: str | None = None
    number_columns: Sequence[str] = ()

    def saved_half_years(self) -> dict[HalfYear, str]:
        """Map each saved half-year to its partition path, reflecting any sealed but unfinished commit."""
        # List sealed partitions first, so one that is moved into place concurrently is not missed by both listings.
        sealed_path = self._commits.sealed_part(self.path)
        sealed = (
            self._folders_under(sealed_path)
            if files.exists(self.spark, f"{sealed_path}/{_WHOLE_FOLDERS}")
            else {}
        )
        return self._folders_under(self.path) | sealed

    def exists(self) -> bool:
        """Return whether the table has a base or any saved partitions."""
        return self.base is not None or bool(self.saved_half_years())

    def read(
        self,
        half_years: Collection[HalfYear] | None = None,
        extra_columns: bool = False,
    ) -> DataFrame:
        """Read the given half-years (default: all) with the declared schema, without opening other partitions.

        Columns missing from a file are null. With `extra_columns`, undeclared columns in the files are
        read too. An unreadable file always raises an error, so that a merge cannot mistake it for empty.
        """
        partitions = self.saved_half_years()
        selected_paths = sorted(
            path
            for half, path in partitions.items()
            if half_years is None or half in half_years
        )
        dfs = [create_empty_df(self.spark, self.schema)]
        for base_path, [*folders] in groupby(
            selected_paths, lambda path: _FOLDER_PATTERN.sub("", path)
        ):
            reader = self.spark.read.options(
                basePath=base_path, ignoreCorruptFiles=False, mergeSchema=True
            )
            schema = (
                extend_schema(self.schema, reader.parquet(*folders).schema)
                if extra_columns
                else self.schema
            )
            dfs.append(reader.schema(schema).parquet(*folders))
        if self.base is not None and half_years is None:
            dfs.append(self.base.filter(~in_half_years(partitions)))
        elif self.base is not None and (
            missing_half_years := set(half_years) - partitions.keys()
        ):
            dfs.append(self.base.filter(in_half_years(missing_half_years)))
        return union_all(dfs)

    def split_for_merge(
        self,
        batch_df: DataFrame,
        half_years: Collection[HalfYear],
        materialize: Callable[[DataFrame, str], DataFrame] | None = None,
    ) -> tuple[DataFrame, DataFrame | None]:
        """Split `half_years` into merge candidates and unchanged rows (`None` if none of the half-years is saved).

        Candidates have a `registered_number` that is in `batch_df`, or that is duplicated within a partition whose
        last write was not a merge. Only those keys are shuffled to find them. All rows from the base table are
        candidates, since they have not yet been written to half-year partitions.

        Selecting the candidates scans the saved partitions. With `materialize`, that scan runs once and its
        result is persisted, for callers that read it more than once.
        """
        partitions = {
            half: path
            for half, path in self.saved_half_years().items()
            if half in half_years
        }
        base_df = self.read(set(half_years) - partitions.keys())
        if not partitions:
            return base_df, None
        keys = batch_df.select("registered_number")
        if unmerged := [
            half
            for half, path in partitions.items()
            if not files.exists(self.spark, self._merge_mark(path))
        ]:
            counts = (
                self.read(unmerged).groupBy("registered_number", *HALF_YEAR).count()
            )
            keys = keys.union(
                counts.filter(col("count") > 1).select("registered_number")
            )
        candidates, unchanged = split_by_bloom_filter(
            self.read(partitions, extra_columns=True), keys, keys.columns
        )
        return (
            union_all(
                [
                    materialize(candidates, "contested") if materialize else candidates,
                    base_df,
                ]
            ),
            unchanged,
        )

    def replace(
        self,
        df: DataFrame,
        unchanged: DataFrame | None = None,
        merged: bool = False,
        commit: Commit | None = None,
    ) -> None:
        """Overwrite the partitions covered by `df` and `unchanged` with their rows, leaving other partitions intact.

        `unchanged` is for rows read from this table, which are already clustered and are not shuffled. `merged`
        marks the partitions as deduplicated. The overwrite is atomic, and is part of `commit` if one is given.
        """

        def write_staged(staging_path: str) -> list[str]:
            self._write(df, unchanged, staging_path)
            folders = files.glob(self.spark, f"{staging_path}/{_FOLDER_GLOB}")
            for folder in folders if merged else ():
                files.touch(self.spark, self._merge_mark(folder))
            files.touch(self.spark, f"{staging_path}/{_WHOLE_FOLDERS}")
            return folders

        with nullcontext(commit) if commit else self._commits.begin() as active_commit:
            active_commit.stage(self.path, write_staged)

    def append(self, df: DataFrame, half_years: Collection[HalfYear]) -> None:
        """Append `df`, whose rows must fall in `half_years`. Concurrent readers may see a partial append."""

        def write_staged(staging_path: str) -> list[str]:
            self._write(
                union_all([create_empty_df(self.spark, self.schema), df]),
                None,
                staging_path,
            )
            return files.glob(self.spark, f"{staging_path}/{_FOLDER_GLOB}/*.parquet")

        if self.base is not None and set(half_years) - self.saved_half_years().keys():
            self.replace(union_all([self.read(half_years, extra_columns=True), df]))
        else:
            with self._commits.begin() as commit:
                commit.stage(self.path, write_staged)

    @property
    def _commits(self) -> CommitLog:
        return CommitLog(self.spark, self.root or self.path)

    def _merge_mark(self, folder: str) -> str:
        """Return the merge marker path. An overwrite removes the marker; an append invalidates the size in its name."""
        return f"{folder}/_merged-{files.total_bytes(self.spark, folder)}"

    def _folders_under(self, base_path: str) -> dict[HalfYear, str]:
        matches = map(
            _FOLDER_PATTERN.search,
            files.glob(self.spark, f"{base_path}/{_FOLDER_GLOB}"),
        )
        return {
            HalfYear(int(match[1]), unquote(match[2])): match.string
            for match in matches
            if match
        }

    def _write(
        self, df: DataFrame, unchanged: DataFrame | None, staging_path: str
    ) -> None:
        # Rebalancing splits a large partition across many tasks and writes a small one as a single file.
        df = df.hint("rebalance", *HALF_YEAR)
        df = df if unchanged is None else union_all([df, unchanged])
        if number_columns := get_existing_columns(df, self.number_columns):
            df = df.withColumn(LOOKUP_KEY, lookup_key(*number_columns))
            df = df.sortWithinPartitions(*HALF_YEAR, LOOKUP_KEY)
        df.write.options(**_BLOOM_FILTER_OPTIONS).parquet(
            staging_path, partitionBy=list(HALF_YEAR), compression="snappy"
        )
