"""Read monthly register snapshots, which are zipped CSV files with varying headers."""

import csv
import io
import re
import zipfile
from collections.abc import Iterator
from functools import partial
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerloom.functions.dates import parse_date
from ledgerloom.functions.sic import combine_codes
from ledgerloom.functions.text import null_if_empty
from ledgerloom.operators.sizing import estimated_tasks
from ledgerloom.schemas import LONG, TEXT, struct_of
from ledgerloom.sources.volumes import (
    CORRUPT_ZIP_ERRORS,
    map_volumes,
    split_by_size,
    repartition_volumes,
    to_batches,
)
from ledgerloom.storage.scratch import materialize

# Candidate snapshot headers for each output column, in order of preference.
HEADERS = {
    "registered_number": ("CompanyNumber",),
    "entity_current_legal_name": ("CompanyName",),
    "company_type": ("CompanyCategory", "CompanyType"),
    "company_status": ("CompanyStatus",),
    "incorporation_date": ("IncorporationDate",),
    "sic_1": ("SICCode.SicText_1",),
    "sic_2": ("SICCode.SicText_2",),
    "sic_3": ("SICCode.SicText_3",),
    "sic_4": ("SICCode.SicText_4",),
    "registered_office_postcode": ("RegAddress.PostCode",),
    "registered_office_post_town": ("RegAddress.PostTown",),
}

RAW_RECORDS_SCHEMA = struct_of(
    zip_url=TEXT, problem=TEXT, record_no=LONG, **dict.fromkeys(HEADERS, TEXT)
)

_CHUNK_SCHEMA = struct_of(
    zip_url=TEXT, problem=TEXT, first_record_no=LONG, header=TEXT, records=TEXT
)

# Volumes above this size are parsed in parallel, in chunks of this many characters.
CHUNK_SIZE = 4 << 20
_MAX_FIELD_CHARS = 2**31 - 1
# Matches one CSV record. Quoted fields may contain newlines, but a quote only opens one at the start of a field.
_RECORD_PATTERN = re.compile(r"""(?:[^"\r\n]++|(?<![^,\r\n])"(?:[^"]++|"")*+"?|")++""")


def scan_snapshots(volumes_df: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Read the first CSV file in each volume as string columns, with a 1-based `record_no`.

    Each volume yields either all its records or one error row with `problem` set to `unreadable` or
    `no_csv`. Compressed data is not splittable, so each volume is decompressed once, by a single task.
    For large volumes, that task only finds record boundaries and the chunks are parsed in parallel.
    """
    small_df, large_df = split_by_size(volumes_df, chunk_size)
    read_chunks = partial(_read_chunks, size=chunk_size)

    def parse_volume(volume, archive):
        chunks = list(read_chunks(volume, archive))
        for chunk in [chunk for chunk in chunks if chunk.problem] or chunks:
            yield from chunk.rows()

    def parse_chunks(batches):
        chunks = (
            _Chunk(**batch.slice(index, 1).to_pylist()[0])
            for batch in batches
            for index in range(len(batch))
        )
        return to_batches(
            (row for chunk in chunks for row in chunk.rows()), RAW_RECORDS_SCHEMA
        )

    records_df = map_volumes(
        repartition_volumes(small_df), parse_volume, RAW_RECORDS_SCHEMA
    )
    if large_df is None:
        return records_df
    chunks_df = materialize(
        map_volumes(
            repartition_volumes(large_df),
            read_chunks,
            _CHUNK_SCHEMA,
            sized_by="records",
        ),
        "snapshot-chunks",
    )
    errors_df = chunks_df.filter(col("problem").isNotNull())
    filtered_chunks_df = chunks_df.join(errors_df, "zip_url", "left_anti").union(
        errors_df
    )
    return records_df.union(
        filtered_chunks_df.repartition(estimated_tasks(chunks_df)).mapInArrow(
            parse_chunks, RAW_RECORDS_SCHEMA
        )
    )


def get_snapshot_errors(raw_df: DataFrame) -> DataFrame:
    """Return the volumes that `scan_snapshots` could not read, with the reason."""
    return raw_df.filter(col("problem").isNotNull()).select("zip_url", "problem")


def conform_records(raw_df: DataFrame) -> DataFrame:
    """Map `scan_snapshots` records to register columns. Empty strings become null, but `NA` is kept as a string."""

    def empty_to_null(name):
        return null_if_empty(col(name)).alias(name)

    return raw_df.filter(col("problem").isNull()).select(
        "zip_url",
        "record_no",
        *map(
            empty_to_null,
            (
                "registered_number",
                "entity_current_legal_name",
                "company_type",
                "company_status",
            ),
        ),
        parse_date(col("incorporation_date")).alias("incorporation_date"),
        combine_codes(*map(col, ("sic_1", "sic_2", "sic_3", "sic_4"))).alias(
            "sic_codes"
        ),
        *map(
            empty_to_null, ("registered_office_postcode", "registered_office_post_town")
        ),
    )


class _Chunk(NamedTuple):
    """Complete CSV records with their header, or a `problem` that invalidates all chunks of the volume."""

    zip_url: str
    problem: str | None
    first_record_no: int | None = None
    header: str | None = None
    records: str | None = None

    def rows(self) -> Iterator[tuple]:
        if self.problem:
            yield self.zip_url, self.problem, None, *[None] * len(HEADERS)
            return
        stream = io.StringIO(f"{self.header}\n{self.records}", newline="")
        for record_no, values in enumerate(
            _parse_selected_fields(stream), self.first_record_no
        ):
            yield self.zip_url, None, record_no, *values


def _read_chunks(
    volume: dict, archive: zipfile.ZipFile | None, size: int
) -> Iterator[_Chunk]:
    url = volume["zip_url"]
    members = archive.infolist() if archive else ()
    csv_member = next(
        (member for member in members if member.filename.lower().endswith(".csv")), None
    )
    if csv_member is None:
        yield _Chunk(url, "no_csv" if archive else "unreadable")
        return
    try:
        with io.TextIOWrapper(
            archive.open(csv_member), "utf-8-sig", "replace", newline=""
        ) as stream:
            header, record_no = None, 1
            for records in _read_record_blocks(stream, size):
                header = header or records.pop(0)
                yield _Chunk(url, None, record_no, header, "\n".join(records))
                record_no += len(records)
    except CORRUPT_ZIP_ERRORS:
        yield _Chunk(url, "unreadable")


def _read_record_blocks(stream: io.TextIOBase, size: int) -> Iterator[list[str]]:
    """Yield raw CSV records about `size` characters at a time, carrying partial records over to the next block."""
    remainder = ""
    while block := stream.read(max(size, len(remainder))):
        *records, remainder = _RECORD_PATTERN.findall(f"{remainder}{block}.")
        remainder = remainder.removesuffix(".")
        if records:
            yield records
    if remainder:
        yield [remainder]


def _parse_selected_fields(stream: io.TextIOBase) -> Iterator[tuple]:
    csv.field_size_limit(_MAX_FIELD_CHARS)
    records = filter(None, csv.reader(stream))
    header = next(records, [])
    column_indices = {
        _normalize_header(name): index for index, name in enumerate(header)
    }
    # Pad records with nulls to cover both short records and columns missing from the header.
    padding = [None] * (len(header) + 1)
    select_fields = itemgetter(
        *(
            next(
                (
                    column_indices[key]
                    for key in map(_normalize_header, names)
                    if key in column_indices
                ),
                -1,
            )
            for names in HEADERS.values()
        )
    )
    return (select_fields(record + padding) for record in records)


def _normalize_header(name: str) -> str:
    return "".join(filter(str.isalnum, name.lower()))
