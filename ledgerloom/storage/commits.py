"""Atomic commits across the Parquet tables under one folder, so a crash neither loses nor duplicates data.

A commit writes its files to its own staging folder, followed by a manifest that lists them. Renaming that folder
to `_commits/sealed` is the commit point. Before it the tables are unchanged; after it only file moves remain,
which the next writer completes if this one crashes.

`_VERSIONS` records each table's last commit. A commit is rejected if one of its tables has changed since it began,
because it would restore stale data. This optimistic check guards against overlapping jobs, but it is not a lock.

Replaced files are retained under `_replaced/`. No job reads or deletes them; apply your own retention policy.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from ledgerloom.storage import files

_MARKER = "_COMMIT"
_VERSIONS = "/_VERSIONS"


class ConflictError(RuntimeError):
    """Another job modified a table concurrently. Nothing was committed, so rerun this job."""


@dataclass(frozen=True)
class CommitLog:
    """A single-writer commit log for the tables under `root`. Requires atomic folder renames."""

    spark: SparkSession
    root: str

    @contextmanager
    def begin(self) -> Iterator["Commit"]:
        """Open a commit that is applied when the `with` block exits, or aborted if the block or any write fails."""
        self.recover()
        commit_id = uuid.uuid4().hex
        versions = self._versions()
        staging_path = files.qualify_path(
            self.spark, f"{self.root}/_commits/open-{commit_id}"
        )
        try:
            with ThreadPoolExecutor() as pool:
                commit = Commit(self, staging_path, pool)
                yield commit
            if entries := [
                entry for future in commit.writes.values() for entry in future.result()
            ]:
                versions = self._next_versions(versions, commit.writes, commit_id)
                files.write_text(
                    self.spark, f"{staging_path}/new{_VERSIONS}", json.dumps(versions)
                )
                manifest = {"name": commit_id, "entries": [*entries, _VERSIONS]}
                files.write_text(
                    self.spark, f"{staging_path}/{_MARKER}", json.dumps(manifest)
                )
                files.move(self.spark, staging_path, self._sealed)
                self.finish()
        finally:
            fs, hadoop_path = files.resolve_hadoop_path(self.spark, staging_path)
            fs.delete(hadoop_path, True)

    def recover(self) -> None:
        """Complete any sealed commit left by an interrupted writer. Only writers call this."""
        if files.exists(self.spark, self._sealed):
            self.finish()

    def finish(self) -> None:
        """Move the sealed commit's entries into place. Safe to retry after a failure at any step."""
        manifest = self._marker()
        for entry in manifest["entries"]:
            source = f"{self._sealed}/new{entry}"
            target = self.root + entry
            if files.exists(self.spark, source):
                if files.exists(self.spark, target):
                    files.move(self.spark, target, f"{self._sealed}/old{entry}")
                files.move(self.spark, source, target)
        files.move(
            self.spark, self._sealed, f"{self.root}/_replaced/{manifest['name']}"
        )

    def sealed_part(self, table_path: str) -> str:
        """Return the path of a table's data that is committed but not yet moved into place."""
        return f"{self._sealed}/new{table_path.removeprefix(self.root)}"

    def folders_of(self, table_path: str) -> list[str]:
        """Return the data folders of an unpartitioned table, reflecting any sealed but unfinished commit."""
        folders = [table_path] if files.exists(self.spark, table_path) else []
        sealed_path = self.sealed_part(table_path)
        if not files.exists(self.spark, sealed_path):
            return folders
        is_replaced = table_path.removeprefix(self.root) in self._marker()["entries"]
        return [sealed_path] if is_replaced else [*folders, sealed_path]

    @property
    def _sealed(self) -> str:
        return f"{self.root}/_commits/sealed"

    def _marker(self) -> dict:
        return json.loads(files.read_text(self.spark, f"{self._sealed}/{_MARKER}"))

    def _versions(self) -> dict[str, str]:
        path = self.root + _VERSIONS
        return (
            json.loads(files.read_text(self.spark, path))
            if files.exists(self.spark, path)
            else {}
        )

    def _next_versions(
        self, expected: dict[str, str], table_paths: Iterable[str], commit_id: str
    ) -> dict[str, str]:
        tables = [path.removeprefix(self.root) for path in table_paths]
        current = self._versions()
        if conflicts := [
            self.root + table
            for table in tables
            if current.get(table) != expected.get(table)
        ]:
            raise ConflictError(
                f"another job has meanwhile changed {', '.join(conflicts)}; run this one again"
            )
        return current | dict.fromkeys(tables, commit_id)


@dataclass(frozen=True)
class Commit:
    """A set of writes that run concurrently and commit atomically. Readers see none of them until then."""

    commits: CommitLog
    staging: str
    pool: ThreadPoolExecutor
    writes: dict[str, Future] = field(default_factory=dict)

    def stage(self, table_path: str, write_fn: Callable[[str], list[str]]) -> None:
        """Run `write_fn` asynchronously against a new staging folder for the table.

        `write_fn` returns the staged files or folders to add to the table. Each replaces any with the same name.
        """
        if table_path in self.writes:
            raise ValueError(f"{table_path} is written twice in one commit")
        prefix = f"{self.staging}/new"

        @inheritable_thread_target(self.commits.spark)
        def write_entries() -> list[str]:
            return [
                path.removeprefix(prefix)
                for path in write_fn(
                    prefix + table_path.removeprefix(self.commits.root)
                )
            ]

        self.writes[table_path] = self.pool.submit(write_entries)
