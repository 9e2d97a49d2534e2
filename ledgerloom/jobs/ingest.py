"""Jobs that ingest accounts archives into the filings table, which is partitioned by half-year.

Each job is a single warehouse run and parses only the volumes that no earlier run has applied. If the concept map
matches none of their documents, the job raises `RefusedBatchError` and leaves the warehouse unchanged.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, collect_set, lit, sha2, when

from ledgerloom.jobs import intake, preflight
from ledgerloom.jobs.filing_merge import MergeReport, upsert_filings
from ledgerloom.operators.ranking import with_rank
from ledgerloom.sources import catalogue
from ledgerloom.sources.archives import unpack_documents
from ledgerloom.storage.warehouse import Run, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """Ingest summary: the days or months now loaded, missing or unreadable input, and this run's merge results."""

    periods_loaded: list[str]
    periods_without_data: list[str]
    unreadable_volumes: int
    merged: MergeReport


def ingest_day(
    warehouse: Warehouse,
    volumes: DataFrame,
    concept_map: DataFrame,
    as_of: date,
    reload: bool = False,
) -> IngestReport:
    """Load the latest daily archive as of a date. Undated filings go to that date's half-year partition.

    The archive's filings are upserted. Set `reload` to also reprocess volumes that were already applied, so that
    a changed concept map takes effect.
    """
    return _ingest(
        warehouse,
        _ArchiveSource(
            volumes,
            concept_map,
            [catalogue.build_daily_request(as_of)],
            lit(as_of),
            reload,
        ),
    )


def ingest_months(
    warehouse: Warehouse,
    volumes: DataFrame,
    concept_map: DataFrame,
    year: int,
    months: Sequence[int],
    reload: bool = False,
) -> IngestReport:
    """Backfill months of a year in one batch, using each monthly archive or falling back to the yearly bundle.

    Undated filings go to the half-year partition of the first requested month. See `ingest_day` for `reload`.
    """
    requests = _monthly_requests(year, months)
    return _ingest(
        warehouse,
        _ArchiveSource(
            volumes, concept_map, requests, lit(date(year, months[0], 15)), reload
        ),
    )


def catch_up_store(
    warehouse: Warehouse,
    volumes: DataFrame,
    concept_map: DataFrame,
    year: int,
    months: Sequence[int],
    incoming: DataFrame,
    as_of: date,
    check_map: bool = True,
) -> IngestReport:
    """Bring a store up to date: backfill `months`, merge pending feed rows, then load each day up to `as_of`.

    The job is idempotent and can be rerun on all landed input. The result always equals running those loads once,
    in order, over the full input, so a late monthly volume or feed row never overwrites data from a daily archive.
    Volumes already applied for a month still count when a preferred one lands. Each partition is written at most once.
    If `check_map` is false, documents that do not match the map are rejected without failing the batch.
    """
    requests = [
        *_monthly_requests(year, months),
        *catalogue.build_landed_day_requests(volumes, as_of),
    ]
    fallback = when(col("loaded_by") == "daily", col("run_code")).otherwise(
        str(date(year, months[0], 15))
    )
    archives = _ArchiveSource(
        volumes, concept_map, requests, fallback, check_map=check_map
    )
    with warehouse.begin_run() as run:
        selection = archives.choose(run)
        arrivals = intake.get_new_arrivals(run, incoming)
        batch = archives.new_filings(run, selection, arrivals)
        return _build_report(
            selection,
            upsert_filings(run, arrivals if batch is None else batch, by_origin=True),
        )


def unpack_archives(volumes: DataFrame, folder: str) -> DataFrame:
    """Write all documents, with their bytes and lineage, to a Parquet table in `folder` and return a listing.

    `doc_no` numbers each volume's documents from 1, depth-first in archive order.
    """
    documents = (
        unpack_documents(volumes)
        .drop("top_member")
        .withColumn("sha256_hex", sha2("doc_bytes", 256))
    )
    documents.write.parquet(folder)
    listing = volumes.sparkSession.read.schema(
        documents.drop("doc_bytes").schema
    ).parquet(folder)
    return with_rank(listing, ["zip_url"], ["member_ord"], "doc_no")


@dataclass(frozen=True)
class _ArchiveSource:
    """A job's archive requests and read options."""

    volumes: DataFrame
    concept_map: DataFrame
    needs: list[catalogue.ArchiveRequest]
    fallback: Column
    reload: bool = False
    check_map: bool = True

    def choose(self, run: Run) -> catalogue.ArchiveSelection:
        probes = intake.probe_volumes(
            run, catalogue.candidates(self.volumes, self.needs)
        )
        selection = catalogue.choose_from_probes(probes, self.needs)
        if selection.periods_without_data:
            log.warning(
                "no readable archive for %s", ", ".join(selection.periods_without_data)
            )
        intake.warn_unreadable_volumes(run, selection.unreadable_count)
        return selection

    def new_filings(
        self,
        run: Run,
        selection: catalogue.ArchiveSelection,
        arrivals: DataFrame | None = None,
    ) -> DataFrame | None:
        """Parse and record the pending volumes in `selection` and add `arrivals`. Return None if none are pending."""
        is_pending = (
            lit(True)
            if self.reload
            else ~array_contains("applied_periods", col("period_code"))
        )
        pending = selection.listing("applied_periods").filter(is_pending)
        worklist = run.keep(
            pending.groupBy("zip_url").agg(collect_set("period_code").alias("periods")),
            "worklist",
        )
        if worklist.isEmpty():
            return None
        intake.record_volumes(run, worklist)
        filings = intake.read_filings(
            selection.select(self.volumes), worklist, self.concept_map
        )
        # Materialize once: parsing is expensive, and validation, counts, rejects and the merge all read the result.
        parsed = run.keep(filings.drop("number_concepts"), "parsed-filings")
        if self.check_map and preflight.is_batch_rejected(parsed):
            raise preflight.RefusedBatchError(preflight.top_proposed_concepts(filings))
        return intake.stage_archive_load(run, parsed, self.fallback, arrivals)


def _ingest(warehouse: Warehouse, archives: _ArchiveSource) -> IngestReport:
    with warehouse.begin_run() as run:
        selection = archives.choose(run)
        batch = archives.new_filings(run, selection)
        return _build_report(
            selection,
            MergeReport({}, 0) if batch is None else upsert_filings(run, batch),
        )


def _monthly_requests(
    year: int, months: Sequence[int]
) -> list[catalogue.ArchiveRequest]:
    if not months or not set(months) <= set(range(1, 13)):
        raise ValueError(
            f"give at least one month, each from 1 to 12; got {list(months)}"
        )
    return [
        catalogue.build_monthly_request(year, month) for month in dict.fromkeys(months)
    ]


def _build_report(
    selection: catalogue.ArchiveSelection, merge_report: MergeReport
) -> IngestReport:
    periods = [source.period_code for _, source in selection.chosen]
    return IngestReport(
        periods,
        selection.periods_without_data,
        selection.unreadable_count,
        merge_report,
    )
