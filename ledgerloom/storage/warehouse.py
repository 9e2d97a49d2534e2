"""The tables maintained by the loading jobs, and the runs that update them atomically."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import DateType, StructType

from ledgerloom import schemas
from ledgerloom.operators import filings, register
from ledgerloom.operators.frames import create_local_df
from ledgerloom.operators.merge import LOGGED_COLUMNS
from ledgerloom.schemas import INT, LONG, TEXT, TEXTS, struct_of, extend_schema
from ledgerloom.sources.tables import Tables
from ledgerloom.storage.append_only import AppendOnlyTable
from ledgerloom.storage.commits import Commit, CommitLog
from ledgerloom.storage.half_years import HalfYearTable
from ledgerloom.storage.records import RecordTable
from ledgerloom.storage.scratch import staged

REJECTS_SCHEMA = extend_schema(
    struct_of(reject_id=TEXT, reject_reason=TEXT),
    StructType([column for column in schemas.LOADED_FILINGS if column.name != "place"]),
)
QUARANTINE_SCHEMA = struct_of(
    zip_url=TEXT, map_id=LONG, tagged_documents=LONG, proposed_concepts=TEXTS
)
UNREADABLE_VOLUMES_SCHEMA = struct_of(zip_url=TEXT, copy_id=TEXT)
RUNS_SCHEMA = struct_of(run_no=INT, first_seq=LONG, next_seq=LONG)
APPLIED_VOLUMES_SCHEMA = struct_of(run_no=INT, zip_url=TEXT, period_code=TEXT)
APPLIED_ARRIVALS_SCHEMA = struct_of(run_no=INT, arrival_seq=LONG, checksum=LONG)
CHANGES_SCHEMA = struct_of(
    run_no=INT,
    store_year=INT,
    store_half=TEXT,
    registered_number=TEXT,
    key_date=DateType(),
    change_kind=TEXT,
    **{
        prefix + name: schemas.STORED_FILINGS[name].dataType
        for prefix in ("", "previous_")
        for name in LOGGED_COLUMNS
    },
)
FAILED_LOOKUPS_SCHEMA = struct_of(
    attempt_id=TEXT, key_form=TEXT, store_year=INT, store_half=TEXT, number_key=TEXT
)


class Warehouse:
    """The filings, the register and their metadata tables under one root folder.

    Three tables track input that failed to load. Each entry appears once and is removed when it loads successfully:

    * `rejects`: failed documents and filings without a company number, with the reason;
    * `quarantine`: volumes that the concept map does not cover, with the concepts that appear to be missing;
    * `unreadable_volumes`: volumes that need to be downloaded again.

    Four audit tables grow with every run: `runs` records its allocated `filing_seq` range, `applied_volumes` and
    `applied_arrivals` the input it consumed, and `changes` the keys it inserted or updated.

    With `base`, the warehouse starts from those read-only tables and saves only what jobs change.
    """

    def __init__(self, spark: SparkSession, root: str, base: Tables | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self.commits = CommitLog(spark, self.root)
        self.rejects = self._records("rejects", REJECTS_SCHEMA)
        self.quarantine = self._records("quarantine", QUARANTINE_SCHEMA)
        self.unreadable_volumes = self._records(
            "unreadable_volumes", UNREADABLE_VOLUMES_SCHEMA
        )
        self.runs = self._records("runs", RUNS_SCHEMA)
        self.applied_volumes = self._records("applied_volumes", APPLIED_VOLUMES_SCHEMA)
        self.applied_arrivals = self._records(
            "applied_arrivals", APPLIED_ARRIVALS_SCHEMA
        )
        self.changes = self._records("changes", CHANGES_SCHEMA)

    @cached_property
    def filings(self) -> HalfYearTable:
        """One row per set of accounts, partitioned by the half-year of its balance sheet date."""
        return self._half_year_table(
            "filings", schemas.KEYED_FILINGS, filings.NUMBER_COLUMNS
        )

    @cached_property
    def register(self) -> HalfYearTable:
        """Company names, types, statuses, industry codes and addresses, partitioned by half-year."""
        return self._half_year_table(
            "company_register", schemas.KEYED_REGISTER, register.NUMBER_COLUMNS
        )

    @cached_property
    def failed_lookups(self) -> AppendOnlyTable:
        """One row per lookup in which a capped register backfill found no profile for a key."""
        return AppendOnlyTable(
            self.spark,
            f"{self.root}/failed_lookups",
            FAILED_LOOKUPS_SCHEMA,
            "attempt_id",
        )

    @cached_property
    def seen_ids(self) -> AppendOnlyTable:
        """The company numbers already processed by the daily sync. Losing this table only causes reprocessing."""
        path = f"{self.root}/seen_ids"
        base = self.base.seen_ids if self.base else None
        return AppendOnlyTable(
            self.spark, path, schemas.SEEN_IDS, "company_id", base, skip_unreadable=True
        )

    def recover(self) -> None:
        """Complete any commit left by an interrupted writer. Every writing job calls this first; readers never do."""
        self.commits.recover()

    @contextmanager
    def begin_run(self) -> Iterator["Run"]:
        """Recover, then start a filings load. All writes commit atomically when the `with` block exits."""
        with ExitStack() as scratch, self.commits.begin() as commit:
            run = Run(self, commit, scratch)
            yield run
            if run.number:
                summary = create_local_df(
                    self.spark,
                    [(run.number, run.numbers.start, run.numbers.stop)],
                    RUNS_SCHEMA,
                )
                self.runs.append(summary, commit)

    def _records(self, name: str, schema: StructType) -> RecordTable:
        return RecordTable(self.spark, f"{self.root}/{name}", schema)

    def _half_year_table(
        self, name: str, schema: StructType, number_columns: Sequence[str]
    ) -> HalfYearTable:
        base = self.base.read(name) if self.base and self.base.has(name) else None
        return HalfYearTable(
            self.spark, f"{self.root}/{name}", schema, base, self.root, number_columns
        )


class Run:
    """A single commit to the filings table and its metadata tables.

    The run `number` is assigned only once there is something to apply, so runs with no new input are not recorded.
    `numbers` is the range of `filing_seq` values allocated by the run.
    """

    def __init__(self, warehouse: Warehouse, commit: Commit, scratch: ExitStack):
        self.warehouse = warehouse
        self.commit = commit
        self.number: int | None = None
        self.numbers = range(0)
        self._scratch = scratch

    def keep(self, df: DataFrame, purpose: str) -> DataFrame:
        """Materialize `df` in scratch storage until the run's writes have finished."""
        return self._scratch.enter_context(staged(df, purpose))

    def reserve(self, count: int) -> int:
        """Reserve `count` values of `filing_seq` above all previous ones, and return the first."""
        self._start()
        self.numbers = range(self.numbers.start, self.numbers.stop + count)
        return self.numbers.stop - count

    def record(self, table: RecordTable, df: DataFrame) -> None:
        """Append `df` to an audit table, tagged with this run's `run_no`."""
        self._start()
        table.append(df.withColumn("run_no", lit(self.number)), self.commit)

    def _start(self) -> None:
        if self.number:
            return
        if self.warehouse.runs.is_saved():
            last_run_no, next_seq = (
                self.warehouse.runs.read()
                .agg(F.max("run_no"), F.max("next_seq"))
                .first()
            )
        else:
            last_run_no = 0
            next_seq = (
                self.warehouse.filings.read().agg(F.max("filing_seq") + 1).first()[0]
                or 0
            )
        self.number, self.numbers = last_run_no + 1, range(next_seq, next_seq)
