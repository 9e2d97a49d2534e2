"""List and read volumes, the landed ZIP files that make up an archive.

Jobs accept volumes as a DataFrame with one of two schemas:

* `zip_url, landed_at, zip_length`: files of any size, which tasks read directly from storage.
* `zip_url, landed_at, zip_bytes`: files stored inline in a table.
"""

import io
import lzma
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import IO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    least,
    length,
    lit,
    substring_index,
    unix_millis,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, StructType

from ledgerloom.operators.frames import get_existing_columns
from ledgerloom.operators.sizing import input_bytes, spread, task_count
from ledgerloom.schemas import TEXT, struct_of, extend_schema
from ledgerloom.storage import files
from ledgerloom.storage.listing import list_files

# Exceptions that `zipfile` raises for corrupt, encrypted or unsupported content. `StorageError` is
# excluded so that it fails the task, which Spark then retries.
CORRUPT_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    OSError,
    EOFError,
    RuntimeError,
    ValueError,
    OverflowError,
)

_FILE_COLUMNS = ("zip_url", "landed_at", "zip_length")
_TYPICAL_DIRECTORY_BYTES = 1 << 20
_BATCH_ROWS = 10_000
_BATCH_BYTES = 16 << 20


def list_landed_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Run a distributed, recursive listing of the ZIP files currently under `folder`, including empty files."""
    return (
        list_files(spark, folder, ".zip")
        .select("url", "modified_at", "length")
        .toDF(*_FILE_COLUMNS)
    )


def stream_landed_volumes(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream ZIP files as they land under `folder`. Each file must appear atomically, e.g. via a rename."""
    reader = spark.readStream.format("binaryFile").schema(
        "path string, modificationTime timestamp, length long, content binary"
    )
    reader = reader.options(
        recursiveFileLookup=True,
        pathGlobFilter="*.[zZ][iI][pP]",
        maxFilesPerTrigger=files_per_batch,
    )
    listing_df = reader.options(**files.ANY_FILE_AGE).load(folder)
    return listing_df.select("path", "modificationTime", "length").toDF(*_FILE_COLUMNS)


def archive_name() -> Column:
    """Return a volume's archive name, which is the last segment of its URL."""
    return substring_index("zip_url", "/", -1)


def has_inline_bytes(volumes_df: DataFrame) -> bool:
    """Return whether the volumes are stored inline in `zip_bytes` rather than as files."""
    return "zip_bytes" in volumes_df.columns


def copy_id(volumes_df: DataFrame) -> Column:
    """Return an ID that distinguishes repeated downloads of a volume, or null if the landing time is unknown."""
    landed_at = (
        unix_millis("landed_at") if "landed_at" in volumes_df.columns else lit(None)
    )
    return when(
        landed_at.isNotNull(),
        concat_ws(" ", landed_at, *get_existing_columns(volumes_df, ["zip_length"])),
    )


def repartition_volumes(
    volumes_df: DataFrame, max_bytes_per_file: int | None = None
) -> DataFrame:
    """Repartition volumes based on their total size, counting at most `max_bytes_per_file` for each file."""
    if has_inline_bytes(volumes_df):
        return spread(volumes_df)
    count, total_bytes = volumes_df.agg(
        F.count("*"), F.sum(least("zip_length", lit(max_bytes_per_file)))
    ).first()
    return (
        volumes_df.repartition(
            min(count, task_count(volumes_df.sparkSession, total_bytes))
        )
        if count
        else volumes_df
    )


def split_by_size(
    volumes_df: DataFrame, max_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split volumes into those up to `max_bytes` and those above. The latter is None if known to be empty."""
    is_large = (
        length("zip_bytes") if has_inline_bytes(volumes_df) else col("zip_length")
    ) > max_bytes
    all_small = (
        input_bytes(volumes_df) <= max_bytes
        if has_inline_bytes(volumes_df)
        else volumes_df.where(is_large).isEmpty()
    )
    return (
        (volumes_df, None)
        if all_small
        else (volumes_df.where(~is_large), volumes_df.where(is_large))
    )


def with_readable_flag(volumes_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return `zip_url`, whether the volume is `readable` as a ZIP, and `passthrough_columns`, without decompressing."""

    def check_readable(volume, archive):
        yield volume["zip_url"], archive is not None, *(
            volume[name] for name in passthrough_columns
        )

    # Check inline volumes in their existing partitions, which is cheaper than shuffling their bytes.
    partitioned_df = (
        volumes_df
        if has_inline_bytes(volumes_df)
        else repartition_volumes(volumes_df, _TYPICAL_DIRECTORY_BYTES)
    )
    schema = extend_schema(
        struct_of(zip_url=TEXT, readable=BooleanType()),
        volumes_df.select(*passthrough_columns).schema,
    )
    return map_volumes(partitioned_df, check_readable, schema)


def map_volumes(
    volumes_df: DataFrame,
    read_volume: Callable[[dict, zipfile.ZipFile | None], Iterable[tuple]],
    schema: StructType,
    sized_by: str | None = None,
) -> DataFrame:
    """Apply `read_volume` to each volume and its open ZIP (None if unreadable), and return the resulting rows.

    Rows are emitted in bounded batches, so a decompressed volume never has to fit in memory.
    `sized_by` names the column containing each row's payload or its size in bytes.
    """

    def iter_rows(batches):
        for batch in batches:
            for index in range(batch.num_rows):
                [volume] = batch.slice(index, 1).to_pylist()
                with _open_volume(volume) as stream:
                    yield from read_volume(volume, open_zip(stream))

    return volumes_df.drop("landed_at").mapInArrow(
        lambda batches: to_batches(iter_rows(batches), schema, sized_by), schema
    )


def to_batches(
    rows: Iterable[tuple], schema: StructType, sized_by: str | None = None
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches, bounded by row count and by the total size of the `sized_by` column."""
    row_type = pa.struct(to_arrow_schema(schema))
    size_index = sized_by and schema.names.index(sized_by)
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        if sized_by:
            batch_bytes += (
                len(row[size_index])
                if isinstance(row[size_index], bytes | str)
                else row[size_index] or 0
            )
        if len(batch) >= _BATCH_ROWS or batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_struct_array(pa.array(batch, row_type))
            batch, batch_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_struct_array(pa.array(batch, row_type))


def open_zip(stream: IO[bytes]) -> zipfile.ZipFile | None:
    """Open a seekable stream as a ZIP file, or return None if it is not a valid ZIP."""
    try:
        return zipfile.ZipFile(stream)
    except CORRUPT_ZIP_ERRORS:
        return None


def _open_volume(volume: dict) -> IO[bytes]:
    return (
        io.BytesIO(volume["zip_bytes"])
        if "zip_bytes" in volume
        else files.open_file(volume["zip_url"])
    )
