"""Load daily volumes incrementally, isolating bad volumes so that they are not lost and do not block others.

The concept map is validated per volume, not per batch, and a volume that does not match is quarantined in full.
Quarantined volumes and rejected documents are recorded with the ID of the map they failed under, and the first run
with a different map retries them. Filings are ranked by day, volume and member rather than by load time, so the
final tables do not depend on how the volumes are batched or when the map is fixed.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from ledgerloom.jobs import intake, preflight
from ledgerloom.jobs.filing_merge import MergeReport, upsert_filings
from ledgerloom.jobs.intake import DOCUMENT_KEY
from ledgerloom.operators.facts import resolve_concept_map
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.key_filter import prefilter_by_keys, bloom_semi_join
from ledgerloom.operators.ranking import with_rank
from ledgerloom.operators.skew import skew_join
from ledgerloom.sources.archives import UnpackOptions, unpack_documents
from ledgerloom.sources.catalogue import archive_period, is_daily_volume
from ledgerloom.sources.volumes import archive_name
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.warehouse import Run, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LandingReport:
    """Counts of the volumes that a run fully loaded, quarantined, reopened to retry rejects, or found unreadable."""

    loaded_volumes: int
    held_volumes: int
    reopened_volumes: int
    unreadable_volumes: int
    merged: MergeReport


def load_daily_volumes(
    warehouse: Warehouse,
    volumes: DataFrame,
    concept_map: DataFrame,
    check_map: bool = True,
) -> LandingReport:
    """Load all pending data from the daily archives in `volumes` in a single run.

    This covers new volumes and re-fetched unreadable ones, plus quarantined volumes and rejected documents if the
    map's company number concepts have changed since they failed. No other volume is opened. Loaded input is removed
    from `quarantine` and `rejects`. Undated filings go to the half-year partition of their archive's date. If
    `check_map` is false, nothing is quarantined and a mismatched volume's documents are rejected individually.
    """
    map_id = number_map_checksum(concept_map)
    daily = volumes.filter(is_daily_volume())
    with warehouse.begin_run() as run:
        probes = intake.probe_volumes(
            run, _exclude_quarantined(run, daily, map_id) if check_map else daily
        )
        retries = _find_retryable_documents(run, probes, map_id)
        worklist = run.keep(_build_worklist(probes, retries), "worklist")
        full_count, reopened_count = worklist.agg(
            count_if(col("members").isNull()), count("members")
        ).first()
        intake.warn_unreadable_volumes(
            run, unreadable_count := probes.filter(~col("readable")).count()
        )
        if not full_count + reopened_count:
            return LandingReport(0, 0, 0, unreadable_count, MergeReport({}, 0))

        filings = intake.read_filings(daily, worklist, concept_map).withColumn(
            "map_id", lit(map_id)
        )
        filings = run.keep(filings, "parsed-filings")
        fully_read = worklist.filter(col("members").isNull()).select("zip_url")
        mismatched = preflight.compute_map_coverage(filings).filter(
            preflight.is_mismatch() & lit(check_map)
        )
        quarantined = run.keep(
            mismatched.join(fully_read, "zip_url", "left_semi").withColumn(
                "map_id", lit(map_id)
            ),
            "held",
        )
        if quarantined_count := quarantined.count():
            log.warning(
                "%d volumes do not fit the concept map, and wait in %s",
                quarantined_count,
                warehouse.quarantine.path,
            )
        intake.record_volumes(run, worklist, quarantined if quarantined_count else None)
        if quarantined_count or reopened_count:
            accepted = skew_join(
                filings,
                fully_read.join(quarantined, "zip_url", "left_anti"),
                ["zip_url"],
                "left_semi",
            )
            # A nested ZIP is re-read in full, but only its rejected documents may be replayed.
            replayed = filings.join(retries, list(DOCUMENT_KEY), "left_semi")
            filings = run.keep(accepted.unionByName(replayed), "admitted-filings")
        merge_report = upsert_filings(
            run,
            intake.stage_archive_load(run, filings, col("run_code")),
            by_origin=True,
        )
        return LandingReport(
            full_count - quarantined_count,
            quarantined_count,
            reopened_count,
            unreadable_count,
            merge_report,
        )


def number_map_checksum(concept_map: DataFrame) -> int:
    """Return a checksum of the `company_id` concepts, the only part of the map that decides if a document loads."""
    number_concepts = resolve_concept_map(concept_map).filter(
        col("field_name") == "company_id"
    )
    return (
        number_concepts.agg(bit_xor(xxhash64("concept", "concept_rank"))).first()[0]
        or 0
    )


def list_daily_documents(volumes: DataFrame) -> DataFrame:
    """List `zip_url`, `member_ord`, `member_path` and `doc_no` of each daily archive document without extracting it."""
    documents = unpack_documents(
        volumes.filter(is_daily_volume()), UnpackOptions(read_documents=False)
    )
    listing = materialize(
        documents.select(*DOCUMENT_KEY, "member_path"), "daily-documents"
    )
    return with_rank(listing, ["zip_url"], ["member_ord"], "doc_no")


def with_outcomes(warehouse: Warehouse, documents: DataFrame) -> DataFrame:
    """Add the load `outcome` and stored `filing` from the warehouse tables to each `list_daily_documents` row.

    The outcome is `held` (its volume is quarantined), `rejected`, `stored`, `superseded` (by another version of
    the same accounts) or `waiting` (not loaded yet).
    """
    flagged = [
        table.read().select("zip_url", lit(table is warehouse.quarantine).alias("held"))
        for table in (warehouse.quarantine, warehouse.applied_volumes)
    ]
    volumes = union_all(flagged).groupBy("zip_url").agg(bool_or("held").alias("held"))
    is_document = col("member_ord").isNotNull()
    rejects = (
        warehouse.rejects.read()
        .filter(is_document)
        .select(*DOCUMENT_KEY, "reject_reason")
    )
    stored = (
        warehouse.filings.read()
        .filter(is_document)
        .select(*DOCUMENT_KEY, struct("*").alias("filing"))
    )
    joined = skew_join(documents, volumes, ["zip_url"], "left")
    joined = joined.join(rejects, list(DOCUMENT_KEY), "left").join(
        stored, list(DOCUMENT_KEY), "left"
    )
    outcome = (
        when(col("held"), "held")
        .when(col("reject_reason").isNotNull(), "rejected")
        .when(col("filing").isNotNull(), "stored")
        .when(col("held").isNotNull(), "superseded")
        .otherwise("waiting")
    )
    return joined.select(*documents.columns, outcome.alias("outcome"), "filing")


def trace_map_change(
    warehouse: Warehouse, volumes: DataFrame, old_map: DataFrame, new_map: DataFrame
) -> DataFrame:
    """Load the daily volumes with `old_map`, then replay with `new_map` to show which documents the change recovers.

    Return the `list_daily_documents` rows with their `first_outcome`, `final_outcome` and final stored `filing`.
    """
    load_daily_volumes(warehouse, volumes, old_map)
    initial = with_outcomes(warehouse, list_daily_documents(volumes)).withColumnRenamed(
        "outcome", "first_outcome"
    )
    initial = materialize(initial.drop("filing"), "first-outcomes")
    load_daily_volumes(warehouse, volumes, new_map)
    return with_outcomes(warehouse, initial).withColumnRenamed(
        "outcome", "final_outcome"
    )


def _exclude_quarantined(run: Run, volumes: DataFrame, map_id: int) -> DataFrame:
    """Filter out volumes that are already quarantined under this `map_id`."""
    if not run.warehouse.quarantine.is_saved():
        return volumes
    quarantined = run.warehouse.quarantine.read().filter(col("map_id") == map_id)
    excluded_urls = run.keep(
        bloom_semi_join(volumes.select("zip_url"), quarantined, ["zip_url"]),
        "still-held",
    )
    return volumes.join(excluded_urls, "zip_url", "left_anti")


def _find_retryable_documents(run: Run, probes: DataFrame, map_id: int) -> DataFrame:
    """Find the rejects in applied volumes to retry with this map. No map can recover a document without facts."""
    applied = probes.filter(size("applied_periods") > 0).select("zip_url")
    retryable = run.warehouse.rejects.read().filter(
        col("tagged") & ~col("map_id").eqNullSafe(map_id)
    )
    return (
        prefilter_by_keys(retryable, applied, ["zip_url"])
        .join(applied, "zip_url", "left_semi")
        .select(*DOCUMENT_KEY)
    )


def _build_worklist(probes: DataFrame, retries: DataFrame) -> DataFrame:
    """List the volumes to read, either in full or limited to `members`.

    A `members` array is smaller than the ZIP directory that the reader already holds in memory.
    """
    full_reads = probes.filter(col("readable") & (size("applied_periods") == 0)).select(
        "zip_url"
    )
    partial_reads = retries.groupBy("zip_url").agg(
        collect_set(col("member_ord")[0]).alias("members")
    )
    return union_all([full_reads, partial_reads]).withColumn(
        "periods", array(archive_period(archive_name()))
    )
