"""Commits are atomic regardless of when the writer crashes."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerloom.periods import HalfYear
from ledgerloom.sources.tables import Tables
from ledgerloom.storage.commits import CommitLog, ConflictError
from ledgerloom.storage.half_years import HalfYearTable
from ledgerloom.storage.records import RecordTable
from tests.support import list_data_files, make_df, crash_at_move, table, values

OLD_STATE = ["kept", "old", "old"], ["a", "b"]
NEW_STATE = ["added", "kept", "new", "new"], ["b", "c"]
# Sealing (1), three replaced directories and the versions (2 each), the added directory (1), and cleanup (1).
MOVE_COUNT = 11


class Store:
    """A half-year table and a record table under a shared root directory."""

    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        self.commits = CommitLog(spark, str(root))
        self.notes = HalfYearTable(
            spark, f"{root}/notes", self.note_rows().schema, root=str(root)
        )
        self.records = RecordTable(spark, f"{root}/records", self.record_rows().schema)

    def note_rows(self, *rows):
        return make_df(
            self.spark,
            "note string, store_year int, store_half string",
            [(*row, "H1") for row in rows],
        )

    def record_rows(self, *keys):
        return make_df(self.spark, "key string", [(key,) for key in keys])

    def change(self):
        with self.commits.begin() as commit:
            self.notes.replace(
                self.note_rows(("new", 1), ("new", 2), ("added", 4)), commit=commit
            )
            self.records.revise(
                self.record_rows("c"), self.record_rows("a", "z"), commit
            )

    def on_disk(self):
        """Read both tables directly from Parquet, bypassing the commit log."""
        columns = {self.notes.path: "note", self.records.path: "key"}
        return tuple(
            sorted(pq.read_table(path)[column].to_pylist())
            for path, column in columns.items()
        )


@pytest.fixture(scope="module")
def first_version(spark, tmp_path_factory):
    store = Store(spark, tmp_path_factory.mktemp("first-version"))
    with store.commits.begin() as commit:
        store.notes.replace(
            store.note_rows(("old", 1), ("old", 2), ("kept", 3)), commit=commit
        )
        store.records.append(store.record_rows("a", "b"), commit)
    return store.root


@pytest.fixture
def store(spark, first_version, tmp_path):
    return Store(spark, shutil.copytree(first_version, tmp_path / "in store"))


@pytest.mark.parametrize("step", range(MOVE_COUNT))
def test_commit_is_atomic_after_crash_at_any_step(store, step):
    with crash_at_move(step), pytest.raises(InterruptedError):
        store.change()
    expected = NEW_STATE if step else OLD_STATE
    files_at_crash = list_data_files(store.root)
    assert (
        values(store.notes.read(), "note"),
        values(store.records.read(), "key"),
    ) == expected
    assert list_data_files(store.root) == files_at_crash, "a reader must move nothing"
    for _ in range(step, MOVE_COUNT - 1 if step else 0):
        with crash_at_move(1), pytest.raises(InterruptedError):
            store.commits.recover()
    store.commits.recover()
    assert store.on_disk() == expected and not list(
        Path(store.root, "_commits").iterdir()
    )


def test_replaced_files_are_retained(store):
    files_before = {Path(path).name for path in list_data_files(store.root)}
    with crash_at_move(MOVE_COUNT):
        store.change()
    assert store.on_disk() == NEW_STATE
    assert files_before == {
        Path(path).name for path in list_data_files(store.root / "_replaced")
    }


def test_failed_write_rolls_back_entire_commit(store):
    files_before = list_data_files(store.root)
    with pytest.raises(Exception, match="on purpose"), store.commits.begin() as commit:
        store.notes.replace(store.note_rows(("new", 1)), commit=commit)
        store.records.append(
            store.record_rows("c").selectExpr("raise_error('on purpose') AS key"),
            commit,
        )
    assert list_data_files(store.root) == files_before


def test_later_concurrent_commit_to_same_table_raises_conflict(store):
    with pytest.raises(
        ConflictError, match="/records;"
    ), store.commits.begin() as pending_commit:
        store.records.append(store.record_rows("late"), pending_commit)
        store.change()
    assert store.on_disk() == NEW_STATE and not list(
        Path(store.root, "_commits").iterdir()
    )


def test_concurrent_commits_to_different_tables_succeed(store):
    with store.commits.begin() as pending_commit:
        store.records.append(store.record_rows("late"), pending_commit)
        store.notes.replace(store.note_rows(("new", 1)))
    assert store.on_disk() == (["kept", "new", "old"], ["a", "b", "late"])


@pytest.mark.parametrize("step", [1, 2, 3])
def test_records_are_read_exactly_once_after_partial_append(store, step):
    with crash_at_move(step), pytest.raises(
        InterruptedError
    ), store.commits.begin() as commit:
        store.records.append(
            store.record_rows("c", "d").repartitionByRange(2, "key"), commit
        )
    assert values(store.records.read(), "key") == ["a", "b", "c", "d"]


def test_next_writer_completes_interrupted_append(store):
    half_years = [HalfYear(1, "H1"), HalfYear(2, "H1")]
    with crash_at_move(2), pytest.raises(InterruptedError):
        store.notes.append(store.note_rows(("more", 1), ("more", 2)), half_years)
    assert values(store.notes.read(half_years), "note") == ["more", "old", "old"]
    store.notes.replace(store.note_rows(("last", 3)))
    assert store.on_disk()[0] == ["last", "more", "more", "old", "old"]


def test_record_table_is_rewritten_only_when_rows_are_deleted(store):
    files_before = list_data_files(store.records.path)
    for df in (store.record_rows(), store.record_rows("c").coalesce(1)):
        with store.commits.begin() as commit:
            store.records.revise(df, store.record_rows("z"), commit)
    assert len(list_data_files(store.records.path).items() ^ files_before.items()) == 1
    with store.commits.begin() as commit:
        store.records.revise(store.record_rows(), store.records.read(), commit)
    assert store.records.read().isEmpty()


def test_named_queries_read_all_partitions_of_interrupted_commit(spark, warehouse):
    def make_filings(code):
        return table(
            spark,
            "filings",
            [
                {"run_code": code, "store_year": year, "store_half": "H1"}
                for year in (1, 2)
            ],
        )

    warehouse.filings.replace(make_filings("old"))
    with crash_at_move(2), pytest.raises(InterruptedError):
        warehouse.filings.replace(make_filings("new"))
    assert values(Tables(spark, warehouse.root).read("filings"), "run_code") == [
        "new",
        "new",
    ]
