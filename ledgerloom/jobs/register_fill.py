"""Jobs that backfill register entries for companies with filings.

Each job finds pending work by comparing the stored tables, so an interrupted or capped run can be resumed
by rerunning it. Capped runs record failed lookups and prioritize other keys before retrying them.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from ledgerloom.functions.dates import utc_day
from ledgerloom.functions.identifiers import (
    canonical_number,
    exact_number,
    padded_number,
)
from ledgerloom.operators import enrich
from ledgerloom.operators.enrich import ENTRY_FIELDS
from ledgerloom.operators.frames import conform_to_schema, union_all
from ledgerloom.operators.key_filter import prefilter_by_keys
from ledgerloom.operators.merge import merge_entries
from ledgerloom.operators.ranking import keep_last
from ledgerloom.operators.sizing import is_small
from ledgerloom.operators.skew import skew_join
from ledgerloom.periods import (
    HalfYear,
    count_by_half_year,
    recent_half_years,
    with_half_year,
)
from ledgerloom.schemas import COMPANY_REGISTER
from ledgerloom.sources import catalogue, snapshots
from ledgerloom.sources.volumes import has_inline_bytes
from ledgerloom.storage.exports import write_csv
from ledgerloom.storage.scratch import materialize, staged
from ledgerloom.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FillReport:
    """Summary of a register backfill. A company is counted once per half-year partition it was missing from."""

    needed: int
    from_snapshot: int
    from_profiles: int
    failed_lookups: int
    register_size: int
    half_years_without_filings: list[HalfYear]
    added: DataFrame = field(repr=False)


def refresh_register(
    warehouse: Warehouse,
    snapshot_volumes: DataFrame,
    responses: DataFrame,
    as_of: date,
    half_years: Collection[HalfYear] | None = None,
    lookup_cap: int | None = None,
    use_search_hits: bool = True,
) -> FillReport:
    """Backfill missing entries from the monthly snapshot, falling back to fetched profiles.

    Company numbers are matched in canonical form and stored as they first appeared in a filing. If no
    snapshot is readable, only profiles are used. `half_years` defaults to all partitions.
    """
    selection = catalogue.choose(
        snapshot_volumes, [catalogue.build_snapshot_request(as_of)]
    )
    if not selection.chosen:
        log.warning(
            "no readable snapshot as of %s; going on with profiles alone", as_of
        )
    missing = _find_missing_entries(
        warehouse, half_years, "canonical"
    ).withColumnRenamed("first_spelling", "registered_number")
    missing = missing.withColumn("requested_id", col("number_key"))
    volumes = selection.select(snapshot_volumes)
    records = enrich.filter_numbered_records(
        snapshots.conform_records(snapshots.scan_snapshots(volumes))
    )
    records = records.withColumnRenamed("canonical_number", "requested_id")
    records = records.withColumn(
        "last_updated", lit(datetime.combine(as_of, time(), UTC))
    )
    profiles = enrich.build_entries_from_responses(
        responses, canonical_number if use_search_hits else None
    )
    candidates = union_all(
        [
            _to_fill_candidates(records, "snapshot", "zip_url", "record_no"),
            _to_fill_candidates(profiles, "profile"),
        ]
    )
    if not is_small(volumes) or not has_inline_bytes(volumes):
        # Usually few companies are missing, so all other records can be filtered out before the shuffle.
        missing = materialize(missing, "missing-entries")
        candidates = (
            candidates.join(missing, "requested_id", "left_semi")
            if is_small(missing)
            else candidates
        )
    preferred = keep_last(
        candidates,
        ["requested_id"],
        [col("filled_from") == "snapshot", "zip_url", "record_no"],
    )
    results = materialize(
        missing.join(preferred.drop("zip_url", "record_no"), "requested_id", "left"),
        "register-refresh",
    )
    if not lookup_cap:
        return _save_fill(warehouse, results, half_years)
    in_snapshot = col("filled_from").eqNullSafe("snapshot")
    lookups = _select_next_lookups(
        warehouse, results.filter(~in_snapshot), "canonical", lookup_cap
    )
    _record_failed_lookups(warehouse, lookups, "canonical")
    return _save_fill(
        warehouse,
        union_all([results.filter(in_snapshot), lookups]),
        half_years,
        results.count(),
    )


def fill_from_profiles(
    warehouse: Warehouse,
    responses: DataFrame,
    half_years: Collection[HalfYear] | None = None,
    cap: int | None = None,
) -> FillReport:
    """Backfill missing entries from fetched profiles only, using the digit key that search joins on.

    `cap` limits the number of missing keys to look up. `half_years` defaults to all partitions.
    """
    key = col("number_key")
    lookups = _find_missing_entries(warehouse, half_years, "digit").select(
        *enrich.FILER_KEY,
        key.alias("registered_number"),
        padded_number(key).alias("requested_id"),
    )
    missing_count = None
    if cap:
        with staged(lookups, "worklist") as worklist:
            missing_count = worklist.count()
            lookups = _select_next_lookups(warehouse, worklist, "digit", cap)
        responses = skew_join(
            responses, lookups.select("requested_id"), ["requested_id"], "left_semi"
        )
    candidates = _to_fill_candidates(
        enrich.build_entries_from_responses(responses, padded_number), "profile"
    )
    results = materialize(
        lookups.join(candidates, "requested_id", "left"), "register-fill"
    )
    if cap:
        _record_failed_lookups(warehouse, results, "digit")
    return _save_fill(warehouse, results, half_years, missing_count)


def sync_new_filers(
    warehouse: Warehouse, responses: DataFrame, as_of: date
) -> DataFrame:
    """Add a register entry, including officers, for each unseen recent filer and return those entries.

    Company numbers are matched as exact strings. A number is marked as seen only after its entry is saved, so
    numbers without a profile are retried and a failure between the two writes loses no data. Responses for
    other numbers (nearly all of them after the first day) are filtered out on read, before parsing.
    """
    warehouse.recover()
    unseen = enrich.find_unseen_numbers(
        warehouse.filings.read(recent_half_years(as_of)), warehouse.seen_ids.read()
    )
    with staged(
        unseen.select(col("registered_number").alias("requested_id")), "unseen-numbers"
    ) as new_ids:
        entries = enrich.build_entries_from_responses(
            prefilter_by_keys(responses, new_ids, new_ids.columns),
            exact_number,
            officers=True,
        )
        entries = with_half_year(
            entries.join(new_ids, "requested_id", "left_semi"), lit(as_of)
        )
        entries = materialize(entries, "synced-entries")
    if added_count := entries.count():
        _replace_entries(warehouse, entries, [HalfYear.of(as_of)])
        warehouse.seen_ids.add(
            entries.select(col("registered_number").alias("company_id"))
        )
    log.info("%d new filers added to the register", added_count)
    return entries


def merge_profiles(warehouse: Warehouse, responses: DataFrame) -> dict[HalfYear, int]:
    """Upsert all fetched profiles into the half-year partition of their fetch date and return counts per partition."""
    warehouse.recover()
    entries = with_half_year(
        enrich.build_entries_from_responses(responses), utc_day(col("last_updated"))
    )
    with staged(entries, "profiles") as entries:
        counts = count_by_half_year(entries, all=lit(True))["all"]
        if counts:
            _replace_entries(warehouse, entries, counts)
    log.info("%d profiles merged into %d half-years", sum(counts.values()), len(counts))
    return counts


def import_snapshots(volumes: DataFrame, errors_folder: str) -> DataFrame:
    """Return all snapshot records with register columns. Volumes with none are listed as CSV in `errors_folder`."""
    raw = materialize(snapshots.scan_snapshots(volumes), "snapshot-records")
    write_csv(snapshots.get_snapshot_errors(raw), errors_folder)
    log.info("unreadable volumes and those without CSV are listed in %s", errors_folder)
    return snapshots.conform_records(raw)


def _find_missing_entries(
    warehouse: Warehouse, half_years: Collection[HalfYear] | None, key_form: str
) -> DataFrame:
    warehouse.recover()
    filings = warehouse.filings.read(half_years)
    register = warehouse.register.read(half_years)
    return enrich.find_unregistered_filers(filings, register, key_form).drop(
        "filing_count"
    )


def _to_fill_candidates(entries: DataFrame, source: str, *order_by: str) -> DataFrame:
    return entries.select(
        "requested_id",
        *ENTRY_FIELDS,
        "last_updated",
        lit(source).alias("filled_from"),
        *order_by,
    )


def _select_next_lookups(
    warehouse: Warehouse, worklist: DataFrame, key_form: str, cap: int
) -> DataFrame:
    failures = warehouse.failed_lookups.read().filter(col("key_form") == key_form)
    return materialize(enrich.prioritize_filers(worklist, failures, cap), "lookups")


def _record_failed_lookups(
    warehouse: Warehouse, results: DataFrame, key_form: str
) -> None:
    failed = results.filter(col("filled_from").isNull()).withColumn(
        "key_form", lit(key_form)
    )
    attempt_id = concat_ws(" ", "key_form", *enrich.FILER_KEY, "failures")
    warehouse.failed_lookups.add(failed.withColumn("attempt_id", attempt_id))


def _save_fill(
    warehouse: Warehouse,
    results: DataFrame,
    half_years: Collection[HalfYear] | None,
    missing_count: int | None = None,
) -> FillReport:
    """Append the `results` rows with a `filled_from` source. Pass `missing_count` if a cap excluded some rows."""
    source = col("filled_from")
    counts = count_by_half_year(
        results,
        snapshot=source == "snapshot",
        profile=source == "profile",
        failed=source.isNull(),
    )
    totals = {
        name: sum(per_half_year.values()) for name, per_half_year in counts.items()
    }
    added = results.filter(source.isNotNull())
    if affected_partitions := {*counts["snapshot"], *counts["profile"]}:
        warehouse.register.append(
            conform_to_schema(added, COMPANY_REGISTER), affected_partitions
        )
    report = FillReport(
        needed=sum(totals.values()) if missing_count is None else missing_count,
        from_snapshot=totals["snapshot"],
        from_profiles=totals["profile"],
        failed_lookups=totals["failed"],
        register_size=warehouse.register.read(half_years).count(),
        half_years_without_filings=[
            half
            for half in half_years or ()
            if warehouse.filings.read([half]).isEmpty()
        ],
        added=added,
    )
    for half_year in report.half_years_without_filings:
        log.warning("%s has no filings", half_year)
    log.info("%s", report)
    return report


def _replace_entries(
    warehouse: Warehouse, entries: DataFrame, half_years: Collection[HalfYear]
) -> None:
    affected, unaffected = warehouse.register.split_for_merge(entries, half_years)
    warehouse.register.replace(
        merge_entries(affected, entries), unaffected, merged=True
    )
