"""Detect landed input that a warehouse has not applied yet and stage it for a merge.

A volume is identified by its URL and the period it was read for, and a feed row by its sequence number and values.
A run records its input in the same commit as the filings. Jobs are therefore idempotent: they can be rerun on all
landed input and apply each item exactly once.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    element_at,
    explode,
    lit,
    raise_error,
    xxhash64,
)

from ledgerloom.operators import merge
from ledgerloom.operators.facts import filings_from_facts
from ledgerloom.operators.frames import conform_to_schema, create_empty_df, union_all
from ledgerloom.operators.key_filter import bloom_anti_join, prefilter_by_keys
from ledgerloom.operators.ranking import with_exclusive_running_total
from ledgerloom.operators.sizing import is_small
from ledgerloom.operators.skew import skew_join
from ledgerloom.schemas import INCOMING_FILINGS, LOADED_FILINGS
from ledgerloom.sources.catalogue import parse_period_documents
from ledgerloom.sources.volumes import copy_id, with_readable_flag
from ledgerloom.storage.warehouse import Run

log = logging.getLogger(__name__)

# The checksum prevents new rows from being treated as already applied when a feed resets its sequence numbers.
ARRIVAL_KEY = ("arrival_seq", "checksum")
DOCUMENT_KEY = ("zip_url", "member_ord")


def get_new_arrivals(run: Run, incoming: DataFrame) -> DataFrame:
    """Return the feed rows that have not been applied, as `LOADED_FILINGS`. Every row must have an `arrival_seq`.

    Rows above the high-water mark are always new. For the rest, only the keys are compared with `applied_arrivals`
    to detect late-arriving rows.
    """
    arrivals = conform_to_schema(incoming, INCOMING_FILINGS).withColumn(
        "checksum", xxhash64("*")
    )
    seq = col("arrival_seq")
    if run.warehouse.applied_arrivals.is_saved():
        applied = run.warehouse.applied_arrivals.read()
        watermark = applied.agg(F.max(seq)).first()[0]
        overlap = arrivals.filter(seq <= watermark)
        arrivals = arrivals.filter((seq > watermark) | seq.isNull())
        # The checksum reads every column. Repartition by key so the filter and the join share one scan and shuffle.
        keys = overlap.select(*ARRIVAL_KEY).distinct().repartition(*ARRIVAL_KEY)
        late_keys = run.keep(
            bloom_anti_join(keys, applied, ARRIVAL_KEY), "late-arrivals"
        )
        if not late_keys.isEmpty():
            late_filings = overlap.join(late_keys, list(ARRIVAL_KEY), "left_semi")
            arrivals = arrivals.unionByName(run.keep(late_filings, "late-filings"))
    position = coalesce(seq, raise_error("every filing of a feed needs an arrival_seq"))
    routed = merge.assign_incoming_partitions(arrivals).withColumns(
        {"loaded_by": lit("feed"), "place": position}
    )
    return conform_to_schema(routed, LOADED_FILINGS)


def probe_volumes(run: Run, volumes: DataFrame) -> DataFrame:
    """Return each volume's `zip_url`, `readable` flag and the `applied_periods` it has been loaded for.

    Applied volumes and copies already known to be unreadable are not opened. The rest are probed, and
    `unreadable_volumes` is updated with the results.
    """
    warehouse = run.warehouse
    copies = volumes.withColumn("copy_id", copy_id(volumes))
    unprobed, parts = copies, []
    if warehouse.applied_volumes.is_saved() or warehouse.unreadable_volumes.is_saved():
        parts.append(
            run.keep(
                _get_known_volumes(run, copies.select("zip_url", "copy_id")),
                "known-volumes",
            )
        )
        unprobed = copies.join(parts[0], "zip_url", "left_anti")
    probes = run.keep(with_readable_flag(unprobed, "copy_id"), "volume-probes")
    warehouse.unreadable_volumes.revise(
        probes.filter(~col("readable")), probes.select("zip_url"), run.commit
    )
    parts.append(
        probes.select(
            "zip_url",
            "readable",
            array().cast("array<string>").alias("applied_periods"),
        )
    )
    return union_all(parts)


def warn_unreadable_volumes(run: Run, count: int) -> None:
    """If any volumes are unreadable, log a warning with the path of the table that lists them."""
    if count:
        log.warning(
            "%d unreadable volumes, listed in %s",
            count,
            run.warehouse.unreadable_volumes.path,
        )


def read_filings(
    volumes: DataFrame, worklist: DataFrame, concept_map: DataFrame
) -> DataFrame:
    """Parse the volumes in `worklist` with `filings_from_facts`, limited to the listed `periods` and `members`."""
    documents = parse_period_documents(volumes.join(worklist, "zip_url"))
    return filings_from_facts(
        documents, concept_map, ["member_ord", "stretch", "loaded_by"]
    )


def stage_archive_load(
    run: Run, filings: DataFrame, fallback: Column, arrivals: DataFrame | None = None
) -> DataFrame:
    """Stage materialized `read_filings` output as `LOADED_FILINGS`, partitioning undated filings by `fallback`.

    `place` is derived from an offset per segment (`stretch`), so only the few segments per volume are sorted, not
    the filings. New feed `arrivals` are materialized in the same table so that no merge step recomputes the union.
    """
    index = element_at("member_ord", -1)
    segment_key = ["zip_url", "stretch"]
    order_by = ["loaded_by", "run_code", *segment_key]
    sizes = (
        filings.filter(merge.has_number())
        .groupBy(*order_by)
        .agg(
            F.min(index).alias("first"), (F.max(index) - F.min(index) + 1).alias("size")
        )
    )
    offset = (col("before") - col("first")).alias("shift")
    offsets = run.keep(
        with_exclusive_running_total(sizes, order_by, "size", "before").select(
            *segment_key, offset
        ),
        "stretches",
    )
    positioned = skew_join(filings, offsets, segment_key, "left").withColumn(
        "place", index + col("shift")
    )
    batch = conform_to_schema(
        merge.assign_partitions(positioned, fallback.cast("date")), LOADED_FILINGS
    )
    batch = batch if arrivals is None else arrivals.union(batch)
    return (
        batch
        if is_small(offsets) and arrivals is None
        else run.keep(batch, "placed-filings")
    )


def record_volumes(
    run: Run, worklist: DataFrame, quarantined: DataFrame | None = None
) -> None:
    """Record each `worklist` volume as applied, once per period, or quarantine it if it is in `quarantined`."""
    table = run.warehouse.applied_volumes
    quarantine = run.warehouse.quarantine
    applied = (
        worklist
        if quarantined is None
        else worklist.join(quarantined, "zip_url", "left_anti")
    )
    applied = applied.select("zip_url", explode("periods").alias("period_code"))
    run.record(
        table,
        (
            bloom_anti_join(applied, table.read(), applied.columns)
            if table.is_saved()
            else applied
        ),
    )
    if quarantined is not None or quarantine.is_saved():
        still_quarantined = (
            create_empty_df(quarantine.spark, quarantine.schema)
            if quarantined is None
            else quarantined
        )
        quarantine.revise(still_quarantined, worklist.select("zip_url"), run.commit)


def _get_known_volumes(run: Run, copies: DataFrame) -> DataFrame:
    """Look up recorded volumes, matching applied ones by URL and unreadable ones by URL and `copy_id`."""
    applied = run.warehouse.applied_volumes.read().withColumn("applied", lit(True))
    recorded = prefilter_by_keys(
        union_all([applied, run.warehouse.unreadable_volumes.read()]),
        copies,
        ["zip_url"],
    )
    is_match = (col("zip_url") == col("landed_url")) & (
        col("applied") | (col("copy_id") == col("landed_id"))
    )
    known = recorded.join(copies.toDF("landed_url", "landed_id"), is_match)
    return known.groupBy("zip_url").agg(
        (F.count("period_code") > 0).alias("readable"),
        collect_set("period_code").alias("applied_periods"),
    )
