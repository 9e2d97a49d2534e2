"""Distributed recursive file listing into a DataFrame, so that no single process holds the full list."""

from collections import deque
from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_millis
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom.operators.frames import create_local_df, union_all
from ledgerloom.schemas import LONG, TEXT, struct_of
from ledgerloom.storage import files
from ledgerloom.storage.scratch import materialize

# A null length marks a folder that has not been listed yet.
_ENTRY_SCHEMA = struct_of(url=TEXT, length=LONG, modified_millis=LONG)
_BATCH_ROWS = 10_000
_TASKS_PER_CORE = 4


def list_files(
    spark: SparkSession, folder: str, suffix: str, folders_per_walk: int = 64
) -> DataFrame:
    """Recursively list `url`, `length` and `modified_at` of files under `folder` ending in `suffix`, ignoring case.

    Unlike Spark's file scans, this includes empty files. Like them, it skips files and folders whose names
    start with `.` or `_`, which writers use for in-progress output. The result is materialized, so it does not
    change as more files land.

    For each input folder, a task lists up to `folders_per_walk` folders and returns any that remain unvisited.
    These are repartitioned for the next pass, so a small tree takes one pass and a skewed one is still parallelized.
    """
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"there is no folder {folder}")
    walk = partial(_walk_all, suffix=suffix.lower(), budget=folders_per_walk)
    pending = create_local_df(
        spark, [(files.qualify_path(spark, folder),)], struct_of(url=TEXT)
    )
    pending_count = 1
    dfs = []
    while pending_count:
        repartitioned = pending.repartition(
            min(pending_count, _TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
        )
        entries = materialize(repartitioned.mapInArrow(walk, _ENTRY_SCHEMA), "listing")
        dfs.append(entries.where(col("length").isNotNull()))
        pending = entries.where(col("length").isNull()).select("url")
        pending_count = pending.count()
    return union_all(dfs).select(
        "url", "length", timestamp_millis("modified_millis").alias("modified_at")
    )


def _walk_all(
    batches: Iterator[pa.RecordBatch], suffix: str, budget: int
) -> Iterator[pa.RecordBatch]:
    entries = (
        entry
        for batch in batches
        for url in batch["url"].to_pylist()
        for entry in _walk(url, suffix, budget)
    )
    for rows in batched(entries, _BATCH_ROWS):
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(to_arrow_schema(_ENTRY_SCHEMA)))
        )


def _walk(
    root_url: str, suffix: str, budget: int
) -> Iterator[tuple[str, int | None, int | None]]:
    pending = deque([root_url])
    for _ in range(max(budget, 1)):
        folder = pending.popleft()
        for entry in files.list_folder_entries(folder):
            if entry.base_name.startswith((".", "_")):
                continue
            url = f"{folder.removesuffix('/')}/{entry.base_name}"
            if entry.type == pyarrow.fs.FileType.Directory:
                pending.append(url)
            elif entry.is_file and url.lower().endswith(suffix):
                yield url, entry.size, entry.mtime_ns and entry.mtime_ns // 1_000_000
        if not pending:
            return
    yield from ((url, None, None) for url in pending)
