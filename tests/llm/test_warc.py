"""Test WARC write/read round trips. All pages are synthetic, and some archives are deliberately corrupted."""

import gzip
import hashlib
import re
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest

from ledgerloom.llm import warc
from ledgerloom.llm.warc import (
    build_page_index,
    read_chunks,
    segments_from_listing,
    write_archives,
)
from ledgerloom.session import session_settings
from tests.llm.corpora import TextGenerator
from tests.support import make_df, values

EXTERNAL_WARC = (
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:a>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID:\r\n <urn:b>\r\nContent-Type: application/http\r\n"
    b"Content-Length: 24\r\n\r\nHTTP/1.1 200 OK\r\n\r\nhello\r\n\r\n"
)


def make_pages_df(spark, rows):
    return make_df(spark, "page_id long, url string, html string", rows).selectExpr(
        "*", "1 digest", "2 original"
    )


def digest(html):
    return hashlib.sha256((html or "").encode()).hexdigest()


def test_duplicate_payloads_of_at_least_100_bytes_refer_to_lowest_page_id(
    spark, large_inputs, tmp_path
):
    large = "é" * 50
    small = "x" * 99
    warc_like = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 9
    rows = [
        (7, "u7", large),
        (3, None, large),
        (3, None, large),
        (5, "a\r\nb: c", large),
        (None, "u", large),
    ]
    rows += [
        (1, "u1", small),
        (2, "u2", small),
        (8, "u8", None),
        (9, "u9", ""),
        (0, "u0", warc_like),
        (4, "u4", warc_like),
    ]
    index_df = build_page_index(
        read_chunks(
            write_archives(make_pages_df(spark, rows), str(tmp_path / "100% new"))
        )
    )
    assert values(
        index_df,
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ) == [
        (None, 100, digest(large), "response", None),
        (0, len(warc_like), digest(warc_like), "response", None),
        (1, 99, digest(small), "response", None),
        (2, 99, digest(small), "response", None),
        (3, 100, digest(large), "response", None),
        (3, 100, digest(large), "response", None),
        (4, len(warc_like), digest(warc_like), "revisit", 0),
        (5, 100, digest(large), "revisit", 3),
        (7, 100, digest(large), "revisit", 3),
        (8, 0, digest(None), "response", None),
        (9, 0, digest(""), "response", None),
    ]
    assert {"about:blank", "a%0D%0Ab:%20c"} < set(values(index_df, "url")) and all(
        values(index_df, "intact")
    )


def test_large_payload_is_read_in_chunks_with_running_digests(spark, tmp_path):
    html_by_id = {
        page_id: TextGenerator(page_id).text(400_000 if page_id == 0 else 200)
        for page_id in range(40)
    }
    pages_df = make_pages_df(
        spark, [(page_id, "u", text) for page_id, text in html_by_id.items()]
    ).coalesce(1)
    segments_df = write_archives(pages_df, str(tmp_path / "out"), segment_bytes=3000)
    assert segments_df.count() > 3 == 2 + segments_df.select("path").distinct().count()
    payloads = dict.fromkeys(html_by_id, b"")
    for chunk in (
        read_chunks(segments_df, 100_000).orderBy("page_id", "chunk_no").collect()
    ):
        payloads[chunk.page_id] += chunk.data
        assert len(chunk.data) <= 100_000 and chunk.bytes_so_far == len(
            payloads[chunk.page_id]
        )
        assert (
            chunk.digest_so_far == hashlib.sha256(payloads[chunk.page_id]).hexdigest()
        )
        assert chunk.is_last == (
            chunk.digest_so_far == digest(html_by_id[chunk.page_id])
        )
    assert payloads == {page_id: text.encode() for page_id, text in html_by_id.items()}
    [archive] = Path(tmp_path / "out").glob("*.warc.gz")
    assert (
        gzip.decompress(archive.read_bytes()).count(
            b"WARC/1.1\r\nWARC-Type: response\r\n"
        )
        == 40
    )


def test_unique_pages_are_not_shuffled_and_skewed_duplicates_are_repartitioned(
    spark, large_inputs, tmp_path
):
    duplicate_ids = range(100, 400)
    html = "<p>Not found</p>" * 20
    rows = [(i, "u", TextGenerator(i).text(50) if i % 2 else None) for i in range(100)]
    make_pages_df(spark, rows + [(i, "u", html) for i in duplicate_ids]).coalesce(
        1
    ).write.parquet(f"{tmp_path}/pages")
    with patch.object(warc, "_BYTES_PER_KEY", 5000), session_settings(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ):
        segments_df = write_archives(
            spark.read.parquet(f"{tmp_path}/pages"), f"{tmp_path}/out"
        )
    archives = [
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("out/*.warc.gz")
    ]
    unique_ids, *duplicate_groups = sorted(
        [int(page_id) for page_id in re.findall(rb"Page-ID: (\d+)", archive)]
        for archive in archives
    )
    assert (
        unique_ids == list(range(100))
        and max(map(len, duplicate_groups)) < len(duplicate_ids) / 2
    )
    index_df = build_page_index(read_chunks(segments_df))
    assert values(index_df, "page_id", "refers_to") == [
        (i, 100 if i > 100 else None) for i in range(400)
    ]


def test_publish_is_idempotent_and_raises_on_missing_file(tmp_path):
    (tmp_path / ".a.warc.part").write_bytes(EXTERNAL_WARC)
    list(
        warc._publish_files(
            [pa.record_batch({"path": [f"file:{tmp_path}/a.warc"]})] * 2
        )
    )
    assert [(file.name, file.read_bytes()) for file in tmp_path.iterdir()] == [
        ("a.warc", EXTERNAL_WARC)
    ]
    with pytest.raises(OSError):
        list(
            warc._publish_files(
                [pa.record_batch({"path": [f"file:{tmp_path}/b.warc"]})]
            )
        )


def test_output_of_lost_task_is_not_published(spark, tmp_path):
    original_write = warc._write_files

    def write_twice_but_report_once(batches, **options):
        batches = list(batches)
        list(original_write(batches, **options))
        return original_write(batches, **options)

    with patch.object(warc, "_write_files", write_twice_but_report_once):
        segments_df = write_archives(
            make_pages_df(spark, [(1, "u", "x")]), str(tmp_path / "out")
        )
    assert len(list(tmp_path.glob("out/*.warc.gz"))) == 1 and values(
        read_chunks(segments_df), "data"
    ) == [b"x"]


def test_reads_external_archives_and_rejects_corrupt_archives(spark, tmp_path):
    def write_and_read(name, content):
        (tmp_path / name).write_bytes(content)
        listing_df = spark.read.format("binaryFile").load(str(tmp_path / name))
        return values(
            read_chunks(segments_from_listing(listing_df)), "record_id", "data"
        )

    expected = [("<urn:a>", b"abc"), ("<urn:b>", b"hello")]
    assert (
        write_and_read("a.warc", EXTERNAL_WARC)
        == write_and_read("b.warc.gz", gzip.compress(EXTERNAL_WARC))
        == expected
    )
    corrupt_archives = {
        "cut.warc": EXTERNAL_WARC[:-7],
        "junk.warc": b"junk\n" + EXTERNAL_WARC,
    }
    corrupt_archives |= {
        "cut.warc.gz": gzip.compress(EXTERNAL_WARC)[:-20],
        "plain.warc.gz": EXTERNAL_WARC,
    }
    for name, content in corrupt_archives.items():
        with pytest.raises(Exception, match=f"DamagedArchiveError: .*{name}"):
            write_and_read(name, content)


def test_intact_is_null_without_declared_sha256(spark, tmp_path):
    digests = [
        "sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N",
        f"SHA256:{digest('hello').upper()}",
        f"sha256:{digest('x')}",
    ]
    headers = [
        f"Page-ID: {page_id}\r\nWARC-Payload-Digest: {value}"
        for page_id, value in enumerate(digests)
    ]
    records = (
        EXTERNAL_WARC.replace(b"warc-type", f"{header}\r\nwarc-type".encode())
        for header in [*headers, "Page-ID: home"]
    )
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    index_df = build_page_index(
        read_chunks(
            segments_from_listing(
                spark.read.format("binaryFile").load(str(tmp_path / "a.warc"))
            )
        )
    )
    assert values(index_df, "page_id", "intact") == [
        (None, None),
        (0, None),
        (1, True),
        (2, False),
    ]


def test_invalid_utf8_is_preserved_in_payload_and_escaped_in_url(spark, tmp_path):
    pages_df = make_df(
        spark,
        "page_id long, url binary, html binary",
        [(1, b"http://\xc3\xa9/\xe9 x", b"caf\xe9")],
    )
    pages_df = pages_df.selectExpr("page_id", "string(url) url", "string(html) html")
    chunks_df = read_chunks(write_archives(pages_df, str(tmp_path / "out")))
    assert values(chunks_df, "url", "data") == [("http://é/%E9%20x", b"caf\xe9")]


def test_empty_input_writes_no_records_and_existing_output_dir_raises(spark, tmp_path):
    assert build_page_index(
        read_chunks(write_archives(make_pages_df(spark, []), str(tmp_path / "out")))
    ).isEmpty()
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(spark, []), str(tmp_path / "out"))
