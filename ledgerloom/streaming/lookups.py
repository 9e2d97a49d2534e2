"""Streaming aggregations over company register API responses.

Each function incrementally processes new input since its last run with the same folder, then returns.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, window

from ledgerloom.functions.identifiers import canonical_number
from ledgerloom.operators.enrich import ENTRY_FIELDS, build_entries_from_responses
from ledgerloom.streaming.runner import maintain_table


def track_register_entries(responses: DataFrame, folder: str) -> DataFrame:
    """Upsert one register row per company and return the table. Responses may arrive out of order.

    The state holds each company's latest valid response per lookup. Rows are rebuilt from that state,
    so no values from superseded responses are retained.
    """
    entries = build_entries_from_responses(responses, canonical_number, officers=True)
    entries = entries.select(
        "registered_number", *ENTRY_FIELDS, "officers", "last_updated"
    )
    return maintain_table(entries, folder, ["registered_number"])


def track_fetch_rates(responses: DataFrame, folder: str) -> DataFrame:
    """Update response counts by endpoint, outcome and UTC hour, and return the table."""
    status = col("http_status")
    hourly_counts = responses.groupBy(
        "endpoint", window("fetched_at", "1 hour").start.alias("hour_start")
    ).agg(
        count("*").alias("response_count"),
        count_if(status == 200).alias("ok_count"),
        count_if(status == 404).alias("not_found_count"),
        count_if(status == 429).alias("throttled_count"),
        count_if(status.isNull() | ~status.isin(200, 404, 429)).alias("failed_count"),
    )
    rates = hourly_counts.withColumn(
        "throttled_share", col("throttled_count") / col("response_count")
    )
    # State size grows with the number of hourly windows, not with response volume.
    return maintain_table(rates, folder, ["endpoint", "hour_start"], state_partitions=4)
