"""Jobs that upsert parsed filings into the store's half-year partitions, or rebuild the store.

Filings arrive in *loads*: a feed, a monthly backfill, or a daily archive. A run assigns each load the next
range of `filing_seq`, preserving the row order within the load. This column therefore both identifies and
orders stored filings. The ranges may have gaps, which avoids sorting the filings to number them consecutively.
"""

import logging
from collections import Counter
from contextlib import nullcontext
from dataclasses import dataclass, field
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count_if, lit, when

from ledgerloom.jobs.intake import ARRIVAL_KEY, DOCUMENT_KEY, get_new_arrivals
from ledgerloom.operators import merge
from ledgerloom.operators.filings import get_keyless_filings
from ledgerloom.operators.ranking import with_rank
from ledgerloom.periods import HALF_YEAR, HalfYear, count_by_half_year, in_half_years
from ledgerloom.schemas import STORED_FILINGS
from ledgerloom.storage.commits import Commit
from ledgerloom.storage.warehouse import Run, Warehouse

log = logging.getLogger(__name__)

# If a load's `place` values span more than this, fall back to ranking them to avoid exhausting `filing_seq`.
_MAX_SEQ_RANGE = 1 << 40


@dataclass(frozen=True)
class LoadStats:
    """Row counts for one load: filings received per half-year, including duplicates, and filings rejected."""

    name: str
    received: dict[HalfYear, int]
    rejected: int


@dataclass(frozen=True)
class MergeReport:
    """Counts of filings received per half-year and of filings rejected, in total and per load.

    `run_no` identifies the merge in the warehouse's control tables, and `numbers` is its `filing_seq` range.
    """

    received: dict[HalfYear, int]
    rejected: int
    loads: tuple[LoadStats, ...] = field(default=(), compare=False)
    run_no: int | None = field(default=None, compare=False)
    numbers: range = field(default=range(0), compare=False)

    @property
    def total_received(self) -> int:
        """The number of filings received across all half-years."""
        return sum(self.received.values())

    def brought(self) -> Column:
        """Return a predicate that matches the stored filings from these loads."""
        return col("filing_seq").between(self.numbers.start, self.numbers.stop - 1)


def upsert_filings(run: Run, batch: DataFrame, by_origin: bool = False) -> MergeReport:
    """Upsert `LOADED_FILINGS` into their half-years and log the changes. Reject filings without a company number.

    New filings supersede stored ones, unless ranked `by_origin` as in `merge_filings`. Only partitions in which
    a key is inserted or updated are written. Reloading a document removes its previous entry from `rejects`.
    """
    warehouse = run.warehouse
    new_filings, report = _prepare_loads(run, batch, merge.has_number())
    if report.rejected or (report.loads and warehouse.rejects.is_saved()):
        rejects = merge.build_reject_records(
            batch.filter(~merge.has_number())
        ).distinct()
        document_keys = (
            batch.filter(col("loaded_by") != "feed").select(*DOCUMENT_KEY).dropna()
        )
        warehouse.rejects.revise(rejects, document_keys, run.commit)
    if report.received:
        # Both the change log and the merge read the candidate rows.
        candidates, unaffected = warehouse.filings.split_for_merge(
            batch, report.received, run.keep
        )
        changes = merge.get_merge_changes(candidates, new_filings, by_origin)
        merged = merge.merge_filings(candidates, new_filings, by_origin)
        if by_origin and unaffected is not None:
            changes = run.keep(changes, "changes")
            in_changed_partition = in_half_years(
                count_by_half_year(changes, all=lit(True))["all"]
            )
            merged = merged.filter(in_changed_partition)
            unaffected = unaffected.filter(in_changed_partition)
        warehouse.filings.replace(merged, unaffected, merged=True, commit=run.commit)
        run.record(warehouse.changes, changes)
    for load in report.loads:
        log.info(
            "%s: %s",
            load.name,
            ", ".join(
                f"{half} received {count}" for half, count in load.received.items()
            ),
        )
    log.info(
        "%d filings received in all, %d rejected",
        report.total_received,
        report.rejected,
    )
    return report


def merge_feed(warehouse: Warehouse, incoming: DataFrame) -> MergeReport:
    """Upsert the unprocessed filings of a parsed feed, keeping the latest version per company number and date."""
    with warehouse.begin_run() as run:
        return upsert_filings(run, get_new_arrivals(run, incoming))


def merge_feed_on_one_date(warehouse: Warehouse, incoming: DataFrame) -> MergeReport:
    """Merge a feed using the legacy rule of one date column per half-year, without rejecting any rows.

    A half-year is keyed on the balance sheet date if that column is non-null in any of its incoming
    filings. This rule is lossy, so instead of a change log each saved row records its `key_column` and
    its `merged_rows`. Duplicate rows count once.
    """
    with warehouse.begin_run() as run:
        batch = get_new_arrivals(run, incoming)
        new_filings, report = _prepare_loads(run, batch.distinct(), lit(True))
        dated_counts = count_by_half_year(
            batch, dated=col("balance_sheet_date").isNotNull()
        )["dated"]
        stored = warehouse.filings.read(report.received, extra_columns=True)
        warehouse.filings.replace(
            merge.merge_on_single_date_column(stored, new_filings, dated_counts),
            commit=run.commit,
        )
        return report


def rebuild_store(
    filings: DataFrame,
    target: Warehouse,
    existing_rejects: DataFrame | None = None,
    commit: Commit | None = None,
) -> None:
    """Rewrite `filings` into their correct half-year partitions in `target`, deduplicated by company and date.

    A rebuild can empty a partition, so it writes to a new warehouse and leaves the old one for
    comparison. Each saved row records whether it `moved`, and its `merged_rows`. Filings without a company key
    are added to `existing_rejects`. Both tables are written in one commit, using `commit` if provided.
    """
    if target.filings.exists():
        raise ValueError(
            f"{target.filings.path} already holds filings; rebuild into a new folder"
        )
    rejects = merge.build_reject_records(get_keyless_filings(filings)).distinct()
    with nullcontext(commit) if commit else target.commits.begin() as txn:
        target.rejects.append(
            (
                rejects
                if existing_rejects is None
                else rejects.unionByName(existing_rejects)
            ),
            txn,
        )
        target.filings.replace(
            merge.reassign_and_deduplicate_filings(filings), commit=txn
        )


def _prepare_loads(
    run: Run, batch: DataFrame, is_valid: Column
) -> tuple[DataFrame, MergeReport]:
    """Compute load statistics and record feed arrivals. Return the valid rows with `filing_seq`, and the report."""
    kind = col("loaded_by")
    position = when(is_valid, col("place"))
    load_name = concat_ws(" ", kind, when(kind == "daily", col("run_code")))
    # One row per load and half-year.
    totals = batch.groupBy(kind, load_name.alias("load"), *HALF_YEAR).agg(
        count_if(is_valid).alias("accepted"),
        count_if(~is_valid).alias("rejected"),
        F.min(position).alias("first"),
        F.max(position).alias("last"),
    )
    totals = sorted(
        totals.collect(),
        key=lambda row: (merge.LOAD_KINDS.index(row.loaded_by), row[:4]),
    )
    loads = tuple(
        _build_load_stats(load_name, list(group))
        for load_name, group in groupby(totals, attrgetter("load"))
    )
    if any(row.loaded_by == "feed" for row in totals):
        run.record(
            run.warehouse.applied_arrivals,
            batch.filter(kind == "feed").select(*ARRIVAL_KEY).distinct(),
        )
    new_filings = _assign_filing_seq(
        run, batch.filter(is_valid), [row for row in totals if row.accepted]
    )
    received = dict(
        sorted(sum((Counter(load.received) for load in loads), Counter()).items())
    )
    return new_filings, MergeReport(
        received, sum(load.rejected for load in loads), loads, run.number, run.numbers
    )


def _build_load_stats(name: str, totals: list[Row]) -> LoadStats:
    received = {
        HalfYear(row.store_year, row.store_half): row.accepted
        for row in totals
        if row.accepted
    }
    return LoadStats(name, received, sum(row.rejected for row in totals))


def _assign_filing_seq(run: Run, df: DataFrame, totals: list[Row]) -> DataFrame:
    """Assign `filing_seq` by offsetting each load kind's `place` values into its own reserved range."""
    by_kind = {
        kind: list(group) for kind, group in groupby(totals, attrgetter("loaded_by"))
    }
    bounds = {
        kind: (min(row.first for row in group), max(row.last for row in group))
        for kind, group in by_kind.items()
    }
    if any(last - first >= _MAX_SEQ_RANGE for first, last in bounds.values()):
        df = with_rank(df, ["loaded_by"], ["place"], "rank", "long").withColumn(
            "place", col("rank")
        )
        bounds = {
            kind: (1, sum(row.accepted for row in group))
            for kind, group in by_kind.items()
        }
    seq_exprs = [
        when(
            col("loaded_by") == kind,
            col("place") - first + run.reserve(last - first + 1),
        )
        for kind, (first, last) in bounds.items()
    ]
    return df.withColumn("filing_seq", coalesce(*seq_exprs, "filing_seq")).selectExpr(
        *STORED_FILINGS.names
    )
