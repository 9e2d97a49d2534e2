"""Write pages to WARC 1.1 archives and read archives into a DataFrame of payload chunks.

The reader never buffers a whole record: it streams each payload as rows keyed by `record_id` and `chunk_no`, with
a running length and SHA-256. A record's last chunk therefore describes the full payload, and no shuffle is needed
to combine the chunks.

Each record is a separate gzip member, so an archive is splittable at any record boundary. The writer stores split
offsets in a *segments* table, which the reader uses to distribute a file across tasks. Files stay hidden until
Spark has committed that table, so orphaned files from failed tasks are never visible.

A page is normally written by the task that reads it. Only candidate duplicates, selected by a bounded-size Bloom
filter, are joined to their original. The join key is salted in proportion to the total bytes of a payload's copies.
"""

import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    pmod,
    regexp_substr,
    sequence,
    sha2,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.operators.key_filter import split_by_bloom_filter
from ledgerloom.operators.sizing import task_count
from ledgerloom.storage import files
from ledgerloom.storage.scratch import materialize, staged

CHUNK_BYTES = 1 << 20
SEGMENT_BYTES = 8 << 20
FILE_BYTES = 1 << 30
_BATCH_BYTES = 4 << 20
_BYTES_PER_KEY = 32 << 20
_SEGMENTS_SCHEMA = pa.schema(
    {"path": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_CHUNKS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to_record": pa.string(),
        "declared_digest": pa.string(),
    }
)
# The WARC standard's profile URI for a revisit record with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Arrow error prefixes that indicate a corrupt gzip stream rather than an I/O failure.
_INFLATION_ERRORS = ("Truncated compressed stream", "zlib inflate failed")


class DamagedArchiveError(ValueError):
    """Raised when an archive is truncated or is not a valid WARC file."""


def write_archives(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Write one record per row of `pages_df` to a new `folder` and return the segments table.

    The payload is `html` encoded as UTF-8, or empty if null. Identical payloads of at least `min_revisit_bytes` are
    deduplicated: the lowest `page_id` is written as a response and the rest as revisits. Duplicate rows each get
    a record, and all are responses if they have the lowest ID. A row with a null ID is always a response. A null URL
    is written as `about:blank`, and spaces, control characters and invalid UTF-8 in a URL are percent-encoded.
    Pages are never truncated, other columns are ignored, and empty input produces no archive files.
    """
    spark = pages_df.sparkSession
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{folder} exists already")
    fs.mkdirs(hadoop_path)
    folder = files.qualify_path(spark, folder)
    payload = coalesce(col("html").cast("binary"), lit(b""))
    df = pages_df.select(
        col("page_id").cast("long"), col("url").cast("binary"), payload.alias("payload")
    )
    df = df.withColumns(
        {"digest": sha2("payload", 256), "checksum": xxhash64("payload")}
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with staged(
        _find_duplicate_payloads(df, min_revisit_bytes), "repeated-payloads"
    ) as duplicates_df:
        write_partition = partial(
            _write_files, folder=folder, date=date, segment_bytes=segment_bytes
        )
        written_df = _with_originals(df, duplicates_df).mapInArrow(
            write_partition, from_arrow_schema(_SEGMENTS_SCHEMA)
        )
        written_df.write.parquet(f"{folder}/segments")
    segments_df = spark.read.schema(from_arrow_schema(_SEGMENTS_SCHEMA)).parquet(
        f"{folder}/segments"
    )
    segments_df.where(col("offset") == 0).select("path").mapInArrow(
        _publish_files, "path string"
    ).count()
    return segments_df


def segments_from_listing(listing_df: DataFrame) -> DataFrame:
    """Return one segment per file in a `binaryFile` listing, for archives that have no segments table."""
    return listing_df.select("path", lit(0).cast("long").alias("offset"), "length")


def read_chunks(segments_df: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read all record payloads in chunks of at most `chunk_bytes`, each with its record's main headers.

    HTTP headers are excluded from the payload. An empty payload, as in a revisit, yields one empty
    chunk. Files ending in `.gz` are decompressed. A corrupt archive fails the job.
    """
    num_segments, total_bytes = segments_df.agg(count("*"), F.sum("length")).first()
    num_tasks = max(
        1, min(num_segments, 4 * task_count(segments_df.sparkSession, total_bytes or 0))
    )
    return segments_df.repartition(num_tasks).mapInArrow(
        partial(_read_files, size=chunk_bytes), from_arrow_schema(_CHUNKS_SCHEMA)
    )


def build_page_index(chunks_df: DataFrame) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to` per response or revisit.

    Length and digest are computed from the payload as read. A revisit takes them from the referenced response,
    whose page ID is `refers_to`; they are null if that response is missing. `intact` is whether the digest matches
    the record's declared hex SHA-256, or null if none is declared. `n_chunks` is the record's own chunk
    count. A record without a numeric `Page-ID` has a null `page_id`.
    """
    is_page = col("is_last") & col("record_type").isin("response", "revisit")
    records_df = materialize(chunks_df.where(is_page).drop("data"), "warc-records")
    is_response = col("record_type") == "response"
    payload_stats = struct("page_id", "bytes_so_far", "digest_so_far").alias("measured")
    responses_df = (
        records_df.where(is_response)
        .select(col("record_id").alias("refers_to_record"), payload_stats)
        .distinct()
    )
    revisits_df = records_df.where(~is_response).join(
        materialize(responses_df, "warc-responses"), "refers_to_record", "left"
    )
    declared_sha256 = regexp_substr(
        lower("declared_digest"), lit("(?<=^sha-?256:)[0-9a-f]{64}$")
    )
    return (
        records_df.where(is_response)
        .select("*", payload_stats)
        .unionByName(revisits_df)
        .select(
            "page_id",
            col("measured.bytes_so_far").alias("payload_bytes"),
            col("measured.digest_so_far").alias("payload_digest"),
            "record_type",
            when(~is_response, col("measured.page_id")).alias("refers_to"),
            "url",
            (col("chunk_no") + 1).alias("n_chunks"),
            (declared_sha256 == col("measured.digest_so_far")).alias("intact"),
        )
    )


def _find_duplicate_payloads(df: DataFrame, min_bytes: int) -> DataFrame:
    """Return each duplicated payload with its `original` page and required number of salt buckets (`keys`)."""
    return (
        df.where(col("page_id").isNotNull() & (F.length("payload") >= min_bytes))
        .groupBy("digest", "checksum")
        .agg(
            F.min(struct("page_id", "url")).alias("original"),
            F.max("page_id").alias("last_id"),
            ceil(
                F.sum(F.length("payload") + F.length("digest")) / _BYTES_PER_KEY
            ).alias("keys"),
        )
        .where(col("last_id") > col("original.page_id"))
        .drop("last_id")
    )


def _with_originals(df: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    """Add an `original` column with the page that each row revisits, or null for a response."""
    candidates_df, unique_df = split_by_bloom_filter(df, duplicates_df, ["checksum"])
    # Few payloads need multiple salt buckets, so this side is small. Spark checks its size before broadcasting it.
    hot_keys_df = (
        duplicates_df.where(col("keys") > 1)
        .groupBy("digest")
        .agg(F.max("keys").alias("keys"))
    )
    salt = pmod(xxhash64("page_id", "url"), coalesce("keys", lit(1)))
    salted_df = candidates_df.join(
        materialize(hot_keys_df, "crowded-payloads"), "digest", "left"
    ).withColumn("salt", salt)
    originals_df = duplicates_df.select(
        "digest", "original", explode(sequence(lit(0), col("keys") - 1)).alias("salt")
    )
    original = when(col("page_id") > col("original.page_id"), col("original"))
    joined_df = salted_df.join(originals_df, ["digest", "salt"], "left").withColumn(
        "original", original
    )
    return joined_df.unionByName(unique_df, allowMissingColumns=True).drop(
        "checksum", "keys", "salt"
    )


def _staging_path(path: str) -> str:
    folder, _, name = path.rpartition("/")
    return f"{folder}/.{name}.part"


def _publish_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            files.publish_file(_staging_path(path), path)
        yield batch


def _iter_pages(batch: pa.RecordBatch) -> Iterator[dict]:
    """Yield each row of `batch` with its payload as a zero-copy buffer."""
    for page, payload in zip(
        batch.drop_columns(["payload"]).to_pylist(), batch["payload"]
    ):
        yield page | {"payload": payload.as_buffer()}


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write a partition to staged archive files and yield their segments.

    Each task attempt uses unique file names, so a speculative or zombie attempt cannot corrupt committed files.
    """
    pages = (page for batch in batches for page in _iter_pages(batch))
    page = next(pages, None)
    while page:
        path, offsets = f"{folder}/pages-{uuid.uuid4().hex}.warc.gz", [0]
        with files.create_file(_staging_path(path)) as out:
            while page and offsets[-1] < FILE_BYTES:
                compressor = zlib.compressobj(level=1, wbits=31)
                for chunk in _serialize_record(page, date):
                    out.write(compressor.compress(chunk))
                out.write(compressor.flush())
                page = next(pages, None)
                if not page or out.tell() - offsets[-1] >= segment_bytes:
                    offsets.append(out.tell())
        segments = [
            {"path": path, "offset": start, "length": stop - start}
            for start, stop in zip(offsets, offsets[1:])
        ]
        yield pa.RecordBatch.from_pylist(segments, _SEGMENTS_SCHEMA)


def _serialize_record(page: dict, date: str) -> Iterator[bytes]:
    """Serialize a page as a WARC record, yielding the payload in chunks."""

    def make_record_id(target_page: dict) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((target_page['page_id'], target_page['url'], page['digest']))).urn}>"

    original = page["original"]
    size = len(page["payload"])
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    payload = memoryview(b"" if original else page["payload"])
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(page["url"] or b"about:blank"),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": original and _REVISIT_PROFILE,
        "WARC-Refers-To": original and make_record_id(original),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_headers) + len(payload),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    yield f"WARC/1.1\r\n{header_lines}\r\n{http_headers}".encode()
    yield from (
        payload[start : start + CHUNK_BYTES]
        for start in range(0, len(payload), CHUNK_BYTES)
    )
    yield b"\r\n\r\n"


def _escape_target_uri(url: bytes) -> str:
    """Percent-encode spaces, control characters and invalid UTF-8 bytes, which round-trip as lone surrogates."""
    text = url.decode(errors="surrogateescape")
    return re.sub(
        r"[\x00-\x20\x7f\udc80-\udcff]",
        lambda match: quote(match[0], errors="surrogateescape"),
        text,
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for segment in (segment for batch in batches for segment in batch.to_pylist()):
        for chunk in _read_segment_chunks(size=size, **segment):
            rows.append(chunk)
            buffered_bytes += len(chunk["data"]) + 1000
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _CHUNKS_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _CHUNKS_SCHEMA)


def _read_segment_chunks(
    path: str, offset: int, length: int, size: int
) -> Iterator[dict]:
    with files.open_range(path, offset, length) as raw:
        stream = io.BufferedReader(
            pa.CompressedInputStream(raw, "gzip") if path.endswith(".gz") else raw,
            1 << 16,
        )
        try:
            while line := stream.readline(64):
                if line.startswith(b"WARC/"):
                    yield from _read_record_chunks(stream, size, path)
                elif line.strip():
                    raise DamagedArchiveError(
                        f"{path} has {line!r} where a record should start"
                    )
        except OSError as error:
            if str(error).startswith(_INFLATION_ERRORS):
                raise DamagedArchiveError(
                    f"{path} cannot be inflated: {error}"
                ) from error
            raise


def _read_record_chunks(
    stream: io.BufferedReader, size: int, path: str
) -> Iterator[dict]:
    headers = _read_headers(stream)
    if not headers.get("content-length", "").isdecimal():
        raise DamagedArchiveError(f"a record in {path} has no length")
    remaining_bytes = int(headers["content-length"])
    if headers.get("content-type", "").startswith("application/http"):
        while line := stream.readline(min(remaining_bytes, CHUNK_BYTES)):
            remaining_bytes -= len(line)
            if line in (b"\r\n", b"\n"):
                break
    id_match = re.fullmatch("-?[0-9]{1,19}", headers.get("page-id", ""))
    record = {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "page_id": (
            int(id_match[0])
            if id_match and -(2**63) <= int(id_match[0]) < 2**63
            else None
        ),
        "url": headers.get("warc-target-uri"),
        "refers_to_record": headers.get("warc-refers-to"),
        "declared_digest": headers.get("warc-payload-digest"),
    }
    digest = hashlib.sha256()
    for chunk_no, start in enumerate(range(0, max(remaining_bytes, 1), size)):
        stop = min(start + size, remaining_bytes)
        data = stream.read(stop - start)
        if len(data) < stop - start:
            raise DamagedArchiveError(
                f"{path} ends inside the record {record['record_id']}"
            )
        digest.update(data)
        progress = {"bytes_so_far": stop, "digest_so_far": digest.hexdigest()}
        yield record | progress | {
            "chunk_no": chunk_no,
            "is_last": stop == remaining_bytes,
            "data": data,
        }


def _read_headers(stream: io.BufferedReader) -> dict[str, str]:
    """Parse headers up to the first empty line. Leading whitespace marks a continuation line."""
    headers, name = {}, ""
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t":
            headers[name] = f"{headers.get(name, '')} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip(" \t")
    return headers
