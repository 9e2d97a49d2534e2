"""Tests for table behaviour under partial writes, replays and file corruption."""

import io
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerloom.jobs.adopt import import_published_files
from ledgerloom.periods import HalfYear
from ledgerloom.sources.published import list_downloaded, list_published
from ledgerloom.storage import files, scratch
from ledgerloom.storage.batch_table import BatchTable
from ledgerloom.storage.half_years import HalfYearTable
from tests.support import list_data_files, make_df, table, values

NOTES_SCHEMA = "note string, store_year int, store_half string"
EARLY = HalfYear(2024, "H1")
LATE = HalfYear(2024, "H2")


def notes(spark, *rows):
    return make_df(
        spark, NOTES_SCHEMA, [(note, *half_year) for note, half_year in rows]
    )


def test_overwriting_one_partition_leaves_other_partitions_unchanged(spark, tmp_path):
    notes_table = HalfYearTable(spark, str(tmp_path), notes(spark).schema)
    notes_table.replace(notes(spark, ("old", EARLY), ("kept", LATE)))
    files_before = list_data_files(tmp_path / "store_year=2024/store_half=H2")
    notes_table.replace(notes(spark, ("new", EARLY)))
    assert values(notes_table.read(), "note") == ["kept", "new"]
    assert list_data_files(tmp_path / "store_year=2024/store_half=H2") == files_before
    assert all(path.endswith(".snappy.parquet") for path in list_data_files(tmp_path))
    assert all(
        "store_half=H1" in path for path in notes_table.read([EARLY]).inputFiles()
    )


def test_unwritten_partitions_fall_back_to_base_table(spark, tmp_path):
    base_df = notes(spark, ("early", EARLY), ("late", LATE))
    notes_table = HalfYearTable(spark, str(tmp_path), base_df.schema, base_df)
    for note in ("added", "added again"):
        notes_table.append(notes(spark, (note, EARLY)), [EARLY])
    assert list(notes_table.saved_half_years()) == [EARLY]
    assert values(notes_table.read(), "note") == [
        "added",
        "added again",
        "early",
        "late",
    ]


def test_batch_table_writes_are_idempotent_and_reads_start_at_last_compaction(
    spark, tmp_path
):
    def make_batch(*pairs):
        return make_df(spark, "key string, version int", pairs)

    updates = BatchTable(
        spark,
        str(tmp_path),
        make_batch().schema,
        ["key"],
        ["version"],
        make_batch(("a", 5), ("z", 0)),
        2,
    )
    assert values(updates.read(), "key", "version") == [("a", 5), ("z", 0)]
    for batch_id, batch in enumerate(
        [
            make_batch(("a", 1), ("b", 1)),
            make_batch(("b", 2)),
            make_batch(),
            make_batch(("a", 6), ("b", 0)),
        ]
    ):
        updates.write(batch, batch_id)
        updates.write(batch, batch_id)
    assert values(updates.read(), "key", "version") == [("a", 6), ("b", 2), ("z", 0)]
    assert {Path(path).parent.name for path in updates.read().inputFiles()} == {
        "batch_id=2",
        "batch_id=3",
    }


def test_staged_data_is_written_to_shared_folder_and_cleaned_up(spark):
    with scratch.staged(spark.range(3), "numbers") as staged_df:
        path = files.qualify_path(spark, staged_df.inputFiles()[0])
        assert staged_df.count() == 3 and path.startswith(
            files.qualify_path(spark, scratch.get_shared_folder(spark))
        )
    assert not files.exists(spark, path)


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_imports_published_files_with_different_schemas(spark, warehouse, tmp_path):
    number_col = "registrar_registered_number"
    published_files = {
        "data-2024-H1-financials/a.parquet": {
            number_col: ["01", "02"],
            "date": [None, None],
            "debtors": [1, 2],
        },
        "Financials 2023 H2/a+b.parquet": {
            number_col: ["03"],
            "date": ["2023-09-30"],
            "staff_costs": [7.5],
        },
        "v1.0/financials.parquet": {
            number_col: ["04"],
            "period_end": ["31 March 2019"],
            "error": ["ValueError: x"],
        },
        "v1.0/other.parquet": {number_col: ["05"]},
        "data_2024_h2_metadata/a.parquet": {
            number_col: ["01"],
            "sic_codes": [["62020"]],
            "officers": [[]],
        },
        "v2.0/meta.parquet": {
            "CompanyNumber": ["02"],
            "sic_codes": ["10110"],
            "last_updated": ["2022-06-30T23:30:00"],
        },
    }
    for path, columns in published_files.items():
        (tmp_path / "releases" / path).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), tmp_path / "releases" / path)
    (tmp_path / "releases/v2.0/meta cut off.parquet").write_bytes(
        b"PAR1 deliberately corrupt"
    )
    listing = list_published(spark, str(tmp_path / "releases"))
    assert values(
        import_published_files(warehouse, listing, date(2025, 3, 17)), "problem"
    ) == ["unplaced", "unreadable"]

    filings = warehouse.filings.read(extra_columns=True)
    selected_columns = (
        "registered_number",
        "store_year",
        "report_date",
        "debtors",
        "staff_costs",
        "parse_error",
    )
    assert values(filings, *selected_columns) == [
        ("01", 2024, None, 1.0, None, None),
        ("02", 2024, None, 2.0, None, None),
        ("03", 2023, "2023-09-30", None, 7.5, None),
        ("04", 2019, None, None, None, "ValueError: x"),
    ]
    assert [
        number for _, number in values(filings, "filing_seq", "registered_number")
    ] == ["03", "01", "02", "04"]
    register = warehouse.register.read()
    assert values(
        register,
        "store_year",
        "store_half",
        "companynumber",
        "sic_codes",
        "last_updated",
    ) == [
        (2022, "H1", "02", ["10110"], datetime(2022, 6, 30, 23, 30, tzinfo=UTC)),
        (2024, "H2", None, ["62020"], None),
    ]
    with pytest.raises(ValueError, match="already holds"):
        import_published_files(warehouse, listing, date(2025, 3, 17))


def test_downloaded_files_are_cast_to_declared_schema(spark, warehouse):
    def make_parquet(**columns):
        pq.write_table(pa.table(columns), buffer := io.BytesIO(), row_group_size=2)
        return buffer.getvalue()

    contents = {
        "a": make_parquet(
            COMPANY_ID=[1, 2, 3, 4, 5], debtors=["1,234", "(500)", "nan", " 12 ", "1e3"]
        ),
        "b": make_parquet(
            company_id=["6"],
            debtors=[Decimal("2.50")],
            period_end=pa.array([10**18], pa.timestamp("ns")),
        ),
        "c": make_parquet(
            company_id=["7"],
            debtors=[float("nan")],
            period_end=[date(2024, 3, 31)],
            note=[8],
        ),
        "d": b"",
        "unlisted": make_parquet(company_id=["9"]),
    }
    downloads = table(
        spark,
        "published_files",
        [{"download_url": url, "file_bytes": data} for url, data in contents.items()],
    )
    asset_metadata = {
        "tag_name": "data-2024-H1-financials",
        "asset_name": "part.parquet",
    }
    assets = table(
        spark,
        "release_assets",
        [{**asset_metadata, "asset_id": 1, "download_url": url} for url in "abcd"],
    )
    skipped_df = import_published_files(
        warehouse, list_downloaded(downloads, assets), date(2025, 3, 17)
    )
    assert values(skipped_df, "url", "problem") == [
        ("d", "unreadable"),
        ("unlisted", "unplaced"),
    ]
    imported_rows = values(
        warehouse.filings.read(extra_columns=True),
        "filing_seq",
        "company_id",
        "debtors",
        "period_end",
        "note",
    )
    assert [row[1:] for row in imported_rows] == [
        *(
            (str(number), amount, None, None)
            for number, amount in enumerate([1234, -500, None, 12, 1000], 1)
        ),
        ("6", 2.5, "2001-09-09", None),
        ("7", None, "2024-03-31", "8"),
    ]
