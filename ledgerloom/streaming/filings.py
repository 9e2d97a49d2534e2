"""Streaming jobs for archives and filings.

Each function processes the data that has landed since its last run with the same folder, then returns.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType

from ledgerloom.jobs.quarantine import load_daily_volumes
from ledgerloom.operators import search
from ledgerloom.operators.filings import get_keyed_filings
from ledgerloom.operators.frames import conform_to_schema
from ledgerloom.operators.key_filter import bloom_anti_join
from ledgerloom.schemas import (
    FILINGS,
    LONG,
    STORED_FILINGS,
    TEXT,
    amount_columns,
    struct_of,
)
from ledgerloom.sources.volumes import list_landed_volumes, stream_landed_volumes
from ledgerloom.storage.batch_log import BatchLog
from ledgerloom.storage.batch_table import BatchTable
from ledgerloom.storage.scratch import materialize, staged
from ledgerloom.storage.warehouse import Warehouse
from ledgerloom.streaming.runner import catch_up

ALERTS_SCHEMA = struct_of(
    request_id=LONG,
    arrival_seq=LONG,
    company_key=TEXT,
    entity_current_legal_name=TEXT,
    filing_date=DateType(),
)


def ingest_daily_archives(
    volumes: DataFrame,
    concept_map: DataFrame,
    warehouse: Warehouse,
    check_map: bool = True,
) -> None:
    """Merge every daily archive into the warehouse, rewriting only the half-year partitions that a batch changes.

    Each micro-batch runs `load_daily_volumes`, so a filing from a later archive takes precedence regardless of
    arrival order, and replays are idempotent. Bad volumes do not fail the stream: those that cannot be opened go
    to `unreadable_volumes` and, with `check_map`, those that the concept map does not cover go to `quarantine`.
    """

    def process_batch(batch_df, _batch_id):
        load_daily_volumes(warehouse, batch_df, concept_map, check_map)

    catch_up(volumes, process_batch, f"{warehouse.root}/checkpoints/daily_archives")


def ingest_landing_folder(
    folder: str, concept_map: DataFrame, warehouse: Warehouse, check_map: bool = True
) -> None:
    """Run `ingest_daily_archives` on a folder, then batch-load the volumes that the file stream skips.

    A file stream ignores empty files and paths it has already seen. The final batch load replays volumes that a
    corrected concept map now covers, loads re-downloaded copies of corrupt volumes, and reports empty files.
    """
    ingest_daily_archives(
        stream_landed_volumes(warehouse.spark, folder),
        concept_map,
        warehouse,
        check_map,
    )
    load_daily_volumes(
        warehouse, list_landed_volumes(warehouse.spark, folder), concept_map, check_map
    )


def queue_new_numbers(
    incoming: DataFrame, seen_ids: DataFrame, folder: str
) -> DataFrame:
    """Append each company number not in `seen_ids` to a work queue on first arrival, and return the queue.

    Numbers are deduplicated using keyed streaming state, which never expires. A micro-batch shuffles and looks up
    only its own numbers. It never reads the queue, and `seen_ids` is filtered without being shuffled.
    """
    numbers = incoming.select("registered_number").dropna()
    seen_numbers = seen_ids.select(col("company_id").alias("registered_number"))
    work_queue = BatchLog(
        incoming.sparkSession, f"{folder}/table", numbers.schema, numbers.columns
    )

    def process_batch(batch_df, batch_id):
        with staged(batch_df, "first-arrivals") as new_numbers:
            work_queue.write(
                bloom_anti_join(new_numbers, seen_numbers, seen_numbers.columns),
                batch_id,
            )

    catch_up(
        numbers.mapInArrow(
            _deduplicate_within_batches, numbers.schema
        ).dropDuplicates(),
        process_batch,
        f"{folder}/checkpoint",
    )
    return work_queue.read()


def track_latest_filings(
    incoming: DataFrame, stored: DataFrame, folder: str
) -> DataFrame:
    """Upsert each company's latest filing into a table seeded from `stored`, and return the table.

    Late-arriving filings with an earlier date never overwrite newer ones; ties go to the incoming filing.
    """

    def summarize_filings(filings, origin, sequence_column):
        return get_keyed_filings(filings).select(
            "company_key",
            lit(origin).alias("origin"),
            col(sequence_column).alias("source_seq"),
            "filing_date",
            "entity_current_legal_name",
            "current_assets",
            "shareholder_funds",
        )

    arrivals = summarize_filings(incoming, "incoming", "arrival_seq")
    table = BatchTable(
        incoming.sparkSession,
        f"{folder}/table",
        arrivals.schema,
        keys=["company_key"],
        order=["filing_date", col("origin") == "incoming", "source_seq"],
        initial=summarize_filings(stored, "stored", "filing_seq"),
    )
    catch_up(arrivals, table.write, f"{folder}/checkpoint")
    return table.read()


def raise_search_alerts(
    incoming: DataFrame, register: DataFrame, requests: DataFrame, folder: str
) -> DataFrame:
    """Append one alert per incoming filing and matching saved search, and return all alerts.

    Alerts are deduplicated however late a filing is redelivered. This needs no streaming state: each micro-batch
    anti-joins against earlier alerts in its own `arrival_seq` range, read from the few folders of a `BatchLog`.
    """
    searches = list(search.saved_searches(requests, amount_columns(FILINGS)))
    companies = materialize(search.get_searchable_companies(register), "companies")
    table = BatchLog(
        incoming.sparkSession,
        f"{folder}/table",
        ALERTS_SCHEMA,
        ["arrival_seq", "request_id"],
    )

    def process_batch(batch_df, batch_id):
        with staged(batch_df.dropDuplicates(["arrival_seq"]), "arrivals") as arrivals:
            min_seq, max_seq = arrivals.agg(
                F.min("arrival_seq"), F.max("arrival_seq")
            ).first()
            prior_alerts = table.read(before=batch_id).filter(
                col("arrival_seq").between(min_seq, max_seq)
            )
            joined = search.join_companies(arrivals, companies, latest_only=False)
            matches = search.with_matching_searches(
                joined, searches, search.Search.by_all
            )
            alerts = search.explode_request_ids(matches).join(
                prior_alerts, ["request_id", "arrival_seq"], "left_anti"
            )
            table.write(alerts.select(*ALERTS_SCHEMA.names), batch_id)

    arrivals = get_keyed_filings(conform_to_schema(incoming, STORED_FILINGS))
    arrivals = arrivals.select(
        "arrival_seq", "company_key", "filing_date", *amount_columns(FILINGS)
    )
    catch_up(arrivals, process_batch, f"{folder}/checkpoint")
    return table.read()


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch. Streaming `dropDuplicates` alone would send every row of a hot key to one task."""
    return (
        pa.record_batch([batch[0].unique()], batch.schema.names) for batch in batches
    )
