"""Extract ZIP volumes of accounts into DataFrames of members, documents and facts."""

import copy
import io
import re
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType

from ledgerloom.operators.sizing import estimated_tasks
from ledgerloom.schemas import INT, LONG, TEXT, struct_of, extend_schema
from ledgerloom.sources.markup import FactReader, FactParseOptions
from ledgerloom.sources.volumes import (
    CORRUPT_ZIP_ERRORS,
    has_inline_bytes,
    map_volumes,
    open_zip,
    split_by_size,
    repartition_volumes,
)

MEMBERS_SCHEMA = struct_of(
    zip_url=TEXT,
    top_member=TEXT,
    member_ord=ArrayType(INT),
    member_path=TEXT,
    size_bytes=LONG,
    kind=TEXT,
    read_error=TEXT,
)
_SPLITS_SCHEMA = struct_of(
    zip_url=TEXT,
    only=TEXT,
    members=ArrayType(INT),
    first_index=INT,
    zip_bytes=BinaryType(),
)

# Nested ZIPs above this size are streamed from the parent archive instead of loaded into memory.
_IN_MEMORY_ZIP_BYTES = 256 << 20
# Every task reading a compressed nested ZIP decompresses all of it, so more parallelism would not help.
_TASKS_PER_COMPRESSED_ZIP = 16
# Spark's size limit for a single binary value.
_MAX_CELL_BYTES = 2**31 - 16


class DocumentTooLargeError(Exception):
    """Raised when a valid document is too large to load. Fails the job to avoid silent data loss."""


@dataclass(frozen=True)
class UnpackOptions:
    """Options controlling which ZIP members count as documents and what is extracted from them."""

    suffixes: tuple[str, ...] = (".html", ".xhtml", ".htm")
    enter_zips: bool = True
    read_documents: bool = True
    # If set, parse each document in the task that extracts it and return `facts` instead of `doc_bytes`.
    reading: FactParseOptions | None = None
    # Split each volume across tasks in slices of this many compressed bytes.
    slice_bytes: int = 32 << 20
    # Maximum number of documents per slice, used to sample the first documents.
    first_documents: int | None = None


def list_members(
    volumes: DataFrame,
    rules: UnpackOptions = UnpackOptions(),
    only: Column | None = None,
) -> DataFrame:
    """Return one row per volume and one per member at any nesting depth, excluding directories.

    `kind` is `volume` or `unreadable` for volume rows, and `document`, `inner_zip`, `corrupt_zip` or
    `skipped` for member rows. A ZIP that contains itself is treated as corrupt. `member_ord` holds the member's
    index at each nesting level, so it sorts depth-first. Top-level members can be filtered by a per-volume regex
    in `only` and by a list of indexes in an optional `members` column. Excluded members are skipped
    without being extracted.

    Parsed documents also have a `stretch` column: the first `member_ord` in their run of consecutive siblings,
    where runs are delimited by nested ZIPs. Per-run counts are then enough to number all documents in order.
    """
    member_indexes = (
        col("members") if "members" in volumes.columns else lit(None).cast("array<int>")
    )
    tasks = volumes.withColumns(
        {"only": lit(only).cast("string"), "members": member_indexes}
    )
    if has_inline_bytes(volumes):
        tasks = _split_zip_blobs(tasks, rules.slice_bytes)
    else:
        slices = sequence(lit(0), floor(col("zip_length") / rules.slice_bytes))
        tasks = repartition_volumes(
            tasks.withColumn("slice_no", explode(slices)), rules.slice_bytes
        )
    reader = FactReader(rules.reading) if rules.reading else None
    fields = (
        {"facts": rules.reading.facts_type, "stretch": ArrayType(INT)}
        if reader
        else {"doc_bytes": BinaryType()}
    )
    read_rows = partial(_read_volume_rows, rules=rules, reader=reader)
    return map_volumes(
        tasks,
        read_rows,
        extend_schema(MEMBERS_SCHEMA, struct_of(**fields)),
        sized_by="size_bytes",
    )


def unpack_documents(
    volumes: DataFrame,
    rules: UnpackOptions = UnpackOptions(),
    only: Column | None = None,
) -> DataFrame:
    """Extract the documents from `volumes`. Unreadable documents have null content and a `read_error`."""
    return (
        list_members(volumes, rules, only)
        .filter(col("kind") == "document")
        .drop("kind")
    )


def parse_documents(
    volumes: DataFrame,
    rules: UnpackOptions = UnpackOptions(),
    only: Column | None = None,
) -> DataFrame:
    """Return documents with their `facts` or `parse_error`. Decompressed bytes stay within the extracting task."""
    options = replace(rules, reading=rules.reading or FactParseOptions())
    return unpack_documents(volumes, options, only).withColumnRenamed(
        "read_error", "parse_error"
    )


def validate_volumes(volumes: DataFrame) -> DataFrame:
    """Return each volume's member counts and validation status: `unreadable`, `damaged`, `empty` or `ok`."""
    kind = col("kind")
    is_document = kind == "document"
    counts = {
        "document_count": count_if(is_document),
        "empty_documents": count_if(is_document & (col("size_bytes") == 0)),
        "unpacked_bytes": F.sum(when(is_document, col("size_bytes")).otherwise(0)),
        "inner_zips": count_if(kind.isin("inner_zip", "corrupt_zip")),
        "corrupt_inner_zips": count_if(kind == "corrupt_zip"),
        "skipped_members": count_if(kind == "skipped"),
    }
    status = (
        when(bool_or(kind == "unreadable"), "unreadable")
        .when(counts["corrupt_inner_zips"] > 0, "damaged")
        .when(counts["document_count"] == 0, "empty")
        .otherwise("ok")
    )
    members = list_members(volumes, UnpackOptions(read_documents=False))
    return members.groupBy("zip_url").agg(
        status.alias("verdict"), *(count.alias(name) for name, count in counts.items())
    )


def _split_zip_blobs(volumes: DataFrame, size: int) -> DataFrame:
    """Split large inline ZIPs into smaller ones and repartition, since binary values do not support range reads."""
    small, large = split_by_size(
        volumes.withColumn("first_index", lit(0)).select(*_SPLITS_SCHEMA.names), size
    )
    if large is None:
        return repartition_volumes(small)
    splits = map_volumes(
        large, partial(_cut, size=size), _SPLITS_SCHEMA, sized_by="zip_bytes"
    )
    return repartition_volumes(small).union(
        splits.repartition(estimated_tasks(volumes), "zip_url", "first_index")
    )


def _cut(volume: dict, archive: zipfile.ZipFile | None, size: int) -> Iterator[tuple]:
    """Split a volume into ZIPs of about `size` bytes, copying members in order without decompressing them."""
    content = volume["zip_bytes"]
    members = archive.infolist() if archive else []
    metadata = volume["zip_url"], volume["only"], volume["members"]
    if not members or not all(
        0 <= member.header_offset < len(content) for member in members
    ):
        yield *metadata, 0, content
        return
    end_offsets = dict(
        pairwise([*sorted({member.header_offset for member in members}), len(content)])
    )
    buffer, split_members = io.BytesIO(), []
    for count, member in enumerate(members, 1):
        split_members.append(copy.copy(member))
        split_members[-1].header_offset = buffer.tell()
        buffer.write(content[member.header_offset : end_offsets[member.header_offset]])
        if buffer.tell() >= size or count == len(members):
            with zipfile.ZipFile(buffer, "w") as split_zip:
                split_zip.filelist.extend(split_members)
            yield *metadata, count - len(split_members), buffer.getvalue()
            buffer, split_members = io.BytesIO(), []


class _Member(NamedTuple):
    """A ZIP member at any nesting depth. `start` and `length` give its approximate byte range in the volume."""

    archive: zipfile.ZipFile
    info: zipfile.ZipInfo
    around: tuple[zipfile.ZipInfo, ...]
    place: list[int]
    stretch_start: int
    start: int
    length: int

    def children(self, inner_zip: zipfile.ZipFile) -> Iterator["_Member"]:
        ancestors = (*self.around, self.info)
        for index, run_start, child in _iter_zip_entries(inner_zip):
            start, end = (
                self.length
                * min(max(offset, 0), self.info.file_size)
                // self.info.file_size
                for offset in (
                    child.header_offset,
                    child.header_offset + child.compress_size,
                )
            )
            yield _Member(
                inner_zip,
                child,
                ancestors,
                [*self.place, index],
                run_start,
                self.start + start,
                end - start,
            )

    def open_as_zip(self) -> zipfile.ZipFile | None:
        if any(
            (ancestor.CRC, ancestor.file_size) == (self.info.CRC, self.info.file_size)
            for ancestor in self.around
        ):
            return None
        try:
            in_memory = self.info.file_size <= _IN_MEMORY_ZIP_BYTES
            return open_zip(
                io.BytesIO(self.archive.read(self.info))
                if in_memory
                else self.archive.open(self.info)
            )
        except CORRUPT_ZIP_ERRORS:
            return None


def _iter_zip_entries(
    archive: zipfile.ZipFile, first_index: int = 0
) -> Iterator[tuple[int, int, zipfile.ZipInfo]]:
    """Yield `(index, run_start, info)` for each member. A new run of members starts after each nested ZIP."""
    run_start = first_index
    for index, info in enumerate(archive.infolist(), first_index):
        yield index, run_start, info
        if info.filename.lower().endswith(".zip"):
            run_start = index + 1


def _iter_top_level_members(
    volume: dict, archive: zipfile.ZipFile, slice_bytes: int
) -> Iterator[_Member]:
    """Yield the selected top-level members. Inline ZIPs have no `zip_length`, so all members fall in slice 0."""
    zip_length = volume.get("zip_length", 0)
    name_pattern = volume["only"]
    indexes = None if volume["members"] is None else set(volume["members"])
    for index, run_start, info in _iter_zip_entries(
        archive, volume.get("first_index", 0)
    ):
        if (indexes is None or index in indexes) and (
            name_pattern is None or re.search(name_pattern, info.filename)
        ):
            start = min(max(info.header_offset, 0), zip_length)
            max_length = (
                zip_length
                if info.compress_type == zipfile.ZIP_STORED
                else _TASKS_PER_COMPRESSED_ZIP * slice_bytes
            )
            length = min(info.compress_size, zip_length - start, max_length)
            yield _Member(archive, info, (), [index], run_start, start, length)


def _walk_members(
    roots: Iterator[_Member], slice_no: int, rules: UnpackOptions
) -> Iterator[tuple[_Member, str]]:
    """Traverse nested ZIPs depth-first, yielding `(member, kind)` for members that start in the given slice."""
    stack = [roots]
    while stack:
        if (member := next(stack[-1], None)) is None:
            stack.pop()
            continue
        name = member.info.filename.lower()
        first_slice = member.start // rules.slice_bytes
        if (
            name.endswith("/")
            or not first_slice
            <= slice_no
            <= (member.start + member.length) // rules.slice_bytes
        ):
            continue
        kind = "document" if name.endswith(rules.suffixes) else "skipped"
        if rules.enter_zips and name.endswith(".zip"):
            inner_zip = member.open_as_zip()
            kind = "inner_zip" if inner_zip else "corrupt_zip"
            stack.append(member.children(inner_zip) if inner_zip else iter(()))
        if first_slice == slice_no:
            yield member, kind


def _read_volume_rows(
    volume: dict,
    archive: zipfile.ZipFile | None,
    rules: UnpackOptions,
    reader: FactReader | None,
) -> Iterator[tuple]:
    """Yield the rows for a whole volume, one split of an inline ZIP, or one slice of a file."""
    url = volume["zip_url"]
    slice_no = volume.get("slice_no", 0)
    document_count = 0
    null_content = (None,) * (3 if reader else 2)
    if not slice_no and not volume.get("first_index"):
        yield url, None, [], None, None, (
            "unreadable" if archive is None else "volume"
        ), *null_content
    for member, kind in (
        _walk_members(
            _iter_top_level_members(volume, archive, rules.slice_bytes), slice_no, rules
        )
        if archive
        else ()
    ):
        path_parts = [info.filename for info in (*member.around, member.info)]
        content = null_content
        if kind == "document" and rules.read_documents:
            run_start_field = (
                [[*member.place[:-1], member.stretch_start]] if reader else []
            )
            content = *_read_document(member, reader, url), *run_start_field
        yield url, path_parts[0], member.place, "::".join(
            path_parts
        ), member.info.file_size, kind, *content
        document_count += kind == "document"
        if document_count == rules.first_documents:
            return


def _read_document(
    member: _Member, reader: FactReader | None, url: str
) -> tuple[str | None, bytes | list | None]:
    """Return `(error, content)` for a document. Content is parsed facts if `reader` is given, otherwise raw bytes."""
    try:
        content = member.archive.read(member.info)
    except CORRUPT_ZIP_ERRORS as error:
        return f"{type(error).__name__}: {error}", None
    except MemoryError as error:
        raise DocumentTooLargeError(
            f"{member.info.filename} in {url} does not fit in a task's memory"
        ) from error
    if reader:
        return None, reader.facts(content)
    if len(content) > _MAX_CELL_BYTES:
        raise DocumentTooLargeError(
            f"{member.info.filename} in {url} is too large for a table's cell"
        )
    return None, content
