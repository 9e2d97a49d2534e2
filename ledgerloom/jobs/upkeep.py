"""Maintenance jobs that audit and compact a warehouse's control tables, or rebuild the warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    struct,
    substring_index,
    to_json,
    when,
)

from ledgerloom.jobs.filing_merge import rebuild_store
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.merge import MERGE_KEY, key_date
from ledgerloom.operators.ranking import keep_last
from ledgerloom.storage.records import RecordTable
from ledgerloom.storage.warehouse import Warehouse


def audit_control_tables(warehouse: Warehouse) -> DataFrame:
    """Reconcile the filings with the control tables, returning `checked` and `failed` counts for each `rule`.

    `example` is the smallest failing key. Loads maintain all of these invariants, so a failure means that files were
    lost, restored in isolation or modified by another tool, and that later loads may skip or reprocess input.

    * `winner_is_stored`: the latest filing for a key in the change log is stored exactly once under that key;
    * `filing_is_logged`: every filing stored by a load is the latest change log entry for its key;
    * `arrival_is_recorded`, `volume_is_recorded`: the source of each such filing is recorded as applied;
    * `arrival_applied_once`, `volume_applied_once`: no feed row or (volume, period) pair is recorded twice;
    * `run_is_listed`: every run referenced by the control tables is in `runs`.

    A rebuild starts a new change log, and the filings it retains count as pre-existing rather than loaded. So do
    those from a single-date merge, which writes no change log, so the filings it replaces fail the first rule.
    """
    filings = warehouse.filings.read(extra_columns=True)
    changes = warehouse.changes.read()
    arrivals = warehouse.applied_arrivals.read()
    volumes = warehouse.applied_volumes.read()
    stored = filings.withColumn("key_date", key_date())
    loaded = stored.filter(col("loaded_by").isNotNull())
    is_from_feed = col("loaded_by") == "feed"
    since_rebuild = (
        loaded.filter(col("merged_rows").isNull())
        if "merged_rows" in filings.columns
        else loaded
    )
    latest_changes = keep_last(changes, MERGE_KEY, ["run_no"])
    version_key = ("filing_seq", *MERGE_KEY)
    referenced_runs = union_all(
        df.select("run_no") for df in (changes, arrivals, volumes)
    )
    results = [
        _check_referential_integrity(
            "winner_is_stored", latest_changes, loaded, *version_key, once=True
        ),
        _check_referential_integrity(
            "filing_is_logged", since_rebuild, latest_changes, *version_key
        ),
        _check_referential_integrity(
            "arrival_is_recorded", loaded.filter(is_from_feed), arrivals, "arrival_seq"
        ),
        _check_referential_integrity(
            "volume_is_recorded",
            loaded.filter(~is_from_feed).select(_volume_url()),
            volumes,
            "zip_url",
        ),
        _check_uniqueness("arrival_applied_once", arrivals, "arrival_seq", "checksum"),
        _check_uniqueness("volume_applied_once", volumes, "zip_url", "period_code"),
        _check_referential_integrity(
            "run_is_listed", referenced_runs, warehouse.runs.read(), "run_no", once=True
        ),
    ]
    return union_all(results)


def compact_control_tables(warehouse: Warehouse) -> None:
    """Compact each control table into a few sorted files without changing any rows.

    Every run adds files that each later load must list and read. Compaction keeps that cost from growing.
    """
    with warehouse.commits.begin() as commit:
        for table, order_by in _control_tables(warehouse):
            table.compact(order_by, commit)


def rebuild_warehouse(source: Warehouse, target: Warehouse) -> None:
    """Build `target` as a drop-in replacement for `source`, with the filings rewritten by `rebuild_store`.

    The register, its job state and the control tables are copied in the same commit, so loads resume where they
    stopped: applied input is not reapplied (which would reintroduce duplicates), volumes stay quarantined, and
    no `filing_seq` is reused. Only the change log is not copied, because its keys refer to the old store.
    This job counts as a writer of `source`: it recovers any interrupted commit, and no load may run concurrently.
    """
    source.recover()
    with target.commits.begin() as commit:
        rebuild_store(
            source.filings.read(extra_columns=True),
            target,
            source.rejects.read(),
            commit,
        )
        if source.register.exists():
            target.register.replace(
                source.register.read(extra_columns=True), commit=commit
            )
        for (old, _), (new, _) in zip(
            _control_tables(source), _control_tables(target), strict=True
        ):
            if new not in (target.rejects, target.changes) and old.is_saved():
                new.append(old.read(), commit)
        for old, new in (
            (source.seen_ids, target.seen_ids),
            (source.failed_lookups, target.failed_lookups),
        ):
            RecordTable(new.spark, new.path, new.schema).append(old.read(), commit)


def _control_tables(warehouse: Warehouse) -> list[tuple[RecordTable, list[str]]]:
    """Return each control table with its lookup key columns."""
    return [
        (warehouse.runs, ["run_no"]),
        (warehouse.applied_volumes, ["zip_url"]),
        (warehouse.applied_arrivals, ["arrival_seq", "checksum"]),
        (warehouse.changes, ["run_no", "filing_seq"]),
        (warehouse.rejects, ["zip_url", "reject_id"]),
        (warehouse.quarantine, ["zip_url"]),
        (warehouse.unreadable_volumes, ["zip_url"]),
    ]


def _volume_url() -> Column:
    """Return a filing's source volume URL, stripping the nested daily ZIP suffix used in yearly bundles."""
    return substring_index("zip_url", "::", 1).alias("zip_url")


def _check_referential_integrity(
    rule: str, child: DataFrame, parent: DataFrame, *keys: str, once: bool = False
) -> DataFrame:
    """Check that every key in `child` exists in `parent`. Aggregating both sides avoids skew from hot keys."""
    combined = union_all(
        df.select(*keys, lit(df is child).alias("is_case")) for df in (child, parent)
    )
    is_child = col("is_case")
    counts = combined.groupBy(*keys).agg(
        bool_or(is_child).alias("wanted"), count_if(~is_child).alias("found")
    )
    return _summarize_check(
        rule,
        counts.filter("wanted"),
        col("found") != 1 if once else col("found") == 0,
        *keys
    )


def _check_uniqueness(rule: str, df: DataFrame, *keys: str) -> DataFrame:
    return _summarize_check(rule, df.groupBy(*keys).count(), col("count") > 1, *keys)


def _summarize_check(
    rule: str, df: DataFrame, is_violation: Column, *keys: str
) -> DataFrame:
    return df.agg(
        lit(rule).alias("rule"),
        count("*").alias("checked"),
        count_if(is_violation).alias("failed"),
        to_json(F.min(when(is_violation, struct(*keys)))).alias("example"),
    )
