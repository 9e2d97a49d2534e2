"""Classify published Parquet files by table and half-year, and read them as a single table."""

import io
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    lower,
    nanvl,
    regexp_extract,
    sequence,
    split_part,
    substr,
    upper,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField

from ledgerloom import schemas
from ledgerloom.functions.amounts import parse_amount
from ledgerloom.functions.dates import parse_utc_timestamp
from ledgerloom.functions.text import null_if_empty
from ledgerloom.operators.ranking import keep_first, with_rank
from ledgerloom.operators.sizing import spread, task_count
from ledgerloom.schemas import (
    DOUBLE,
    LONG,
    TEXT,
    TEXTS,
    TIMESTAMP,
    struct_of,
    extend_schema,
)
from ledgerloom.storage import files
from ledgerloom.storage.listing import list_files

PUBLISHED_TABLES = {"financials": schemas.FILINGS, "metadata": schemas.COMPANY_REGISTER}
# Maps published column names to warehouse column names. Published files also prefix
# `registered_number` with the registrar's name.
PUBLISHED_COLUMN_RENAMES = {"date": "report_date", "error": "parse_error"}

# The two label formats, lowercased: `data-2024-h2-metadata` and `financials 2023 h1`.
_TAG_PATTERN = r"(?U)(?:^|[\s_-])([0-9]{4})[\s_-]*(h[12])[\s_-]*(financials?|metadata)(?:\z|[\s_-])"
_TITLE_PATTERN = r"(?sU)\b(financials?|metadata)\b.*\b([0-9]{4})\b.*\b(h[12])\b"

_MAX_ROWS_PER_FILE = 1 << 36
# Target split size when distributing a file's row groups across tasks.
_PART_BYTES = 64 << 20
_HALF_YEAR_SCHEMA = struct_of(store_year=schemas.INT, store_half=TEXT)


def with_table_kind_and_half_year(
    df: DataFrame, label: Column, url: Column
) -> DataFrame:
    """Add the `table_kind` (`financials` or `metadata`) and half-year parsed from `label`.

    If the label cannot be parsed, the half-year is null and the kind is inferred from `url`, or null if that fails.
    """
    label, url = lower(label), lower(url)

    def extract_group(tag_group, title_group):
        return coalesce(
            null_if_empty(regexp_extract(label, _TAG_PATTERN, tag_group)),
            null_if_empty(regexp_extract(label, _TITLE_PATTERN, title_group)),
        )

    kind_hint = coalesce(extract_group(3, 1), url)
    return df.withColumns(
        {
            "table_kind": when(kind_hint.contains("financ"), "financials").when(
                kind_hint.contains("meta"), "metadata"
            ),
            "store_year": extract_group(1, 2).cast("int"),
            "store_half": upper(extract_group(2, 3)),
        }
    )


def classify_assets(assets_df: DataFrame) -> DataFrame:
    """Deduplicate Parquet release assets by URL and classify each by the first label it is listed under."""
    parquet_df = assets_df.where(col("asset_name").rlike(r"(?i)\.parquet\z"))
    deduplicated_df = keep_first(parquet_df, ["download_url"], ["asset_id"])
    label = coalesce(null_if_empty(col("tag_name")), "release_title")
    classified_df = with_table_kind_and_half_year(
        deduplicated_df, label, col("download_url")
    )
    return classified_df.select(
        "download_url", "asset_id", "table_kind", "store_year", "store_half"
    )


def list_published(spark: SparkSession, folder: str) -> DataFrame:
    """List the Parquet files under `folder` and classify each by its parent folder name.

    `file_no` is assigned in path order, so it does not depend on which task listed each file.
    """
    files_df = list_files(spark, folder, ".parquet").select(
        "url", "length", lit(0).alias("all")
    )
    listing_df = with_rank(files_df, ["all"], ["url"], "file_no", "long").withColumn(
        "file_no", col("file_no") - 1
    )
    listing_df = listing_df.drop("all")
    relative_path = substr("url", lit(len(files.qualify_path(spark, folder)) + 1))
    return with_table_kind_and_half_year(
        listing_df, split_part(relative_path, lit("/"), lit(-2)), relative_path
    )


def list_downloaded(downloads_df: DataFrame, assets_df: DataFrame) -> DataFrame:
    """List files stored in a table, like `list_published`, classifying them by their release assets."""
    classified_df = downloads_df.select("download_url").join(
        classify_assets(assets_df).drop("asset_id"), "download_url", "left"
    )
    ranked_df = with_rank(
        classified_df, ["table_kind"], ["download_url"], "file_no", "long"
    )
    listing_df = downloads_df.select("download_url", "file_bytes").join(
        ranked_df, "download_url"
    )
    return listing_df.withColumnRenamed("download_url", "url")


def inspect_published(listing_df: DataFrame) -> DataFrame:
    """Return each file's `url`, `table_kind` and `columns` (null for invalid Parquet), reading only footers."""

    def read_footers(batches):
        for file in _iter_file_rows(batches):
            with _open_parquet(file) as parquet:
                columns = parquet and list(_column_indices(parquet.schema_arrow))
            yield pa.RecordBatch.from_pylist(
                [file | {"columns": columns}], to_arrow_schema(schema)
            )

    schema = struct_of(url=TEXT, table_kind=TEXT, columns=TEXTS)
    return _repartition_by_size(listing_df).mapInArrow(read_footers, schema)


def read_published(
    listing_df: DataFrame, inspected_df: DataFrame, table_kind: str
) -> DataFrame:
    """Load all readable files of `table_kind` into one DataFrame, with IDs assigned in file and row order.

    The writers inferred types separately for each file, so Spark cannot merge the schemas.
    Tasks therefore read every value as a string, and Spark casts it to the declared type. Undeclared
    columns remain strings. The half-year is null if no label specified one.
    """
    matches_kind = col("table_kind") == table_kind
    source_columns = [
        name
        for (name,) in sorted(
            inspected_df.where(matches_kind)
            .select(explode("columns"))
            .distinct()
            .collect()
        )
    ]
    amounts_schema = struct_of(
        **{
            name: DOUBLE
            for name in schemas.PROFIT_AND_LOSS_AMOUNTS
            if name in source_columns
        }
    )
    target_schema = extend_schema(
        extend_schema(PUBLISHED_TABLES[table_kind], amounts_schema),
        struct_of(**dict.fromkeys(source_columns, TEXT)),
    )
    text_schema = struct_of(
        **{
            field.name: TEXTS if field.dataType == TEXTS else TEXT
            for field in target_schema
        }
    )
    read_schema = extend_schema(
        extend_schema(struct_of(**{target_schema.names[0]: LONG}), _HALF_YEAR_SCHEMA),
        text_schema,
    )

    num_splits = (
        floor(col("length") / _PART_BYTES) + 1
        if "length" in listing_df.columns
        else lit(1)
    )
    splits_df = listing_df.where(matches_kind).withColumn("parts", num_splits)
    splits_df = splits_df.withColumn("part", explode(sequence(lit(0), num_splits - 1)))
    raw_df = _repartition_by_size(splits_df).mapInArrow(
        partial(_read_as_text, schema=to_arrow_schema(read_schema)), read_schema
    )
    return raw_df.select(*map(_cast_to_field_type, target_schema))


def _repartition_by_size(files_df: DataFrame) -> DataFrame:
    if "file_bytes" in files_df.columns:
        return spread(files_df)
    estimated_bytes = files_df.agg(F.sum(least("length", lit(_PART_BYTES)))).first()[0]
    return files_df.repartition(task_count(files_df.sparkSession, estimated_bytes or 0))


def _cast_to_field_type(field: StructField) -> Column:
    column = col("`" + field.name.replace("`", "``") + "`")
    if field.dataType == DOUBLE:
        return nanvl(
            coalesce(column.try_cast(DOUBLE), parse_amount(column)), lit(None)
        ).alias(field.name)
    if field.dataType == TIMESTAMP:
        return parse_utc_timestamp(column).alias(field.name)
    return column.try_cast(field.dataType).alias(field.name)


def _iter_file_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    )


@contextmanager
def _open_parquet(file: dict) -> Iterator[pq.ParquetFile | None]:
    with (
        io.BytesIO(file["file_bytes"])
        if "file_bytes" in file
        else files.open_file(file["url"])
    ) as stream:
        try:
            parquet = pq.ParquetFile(stream)
        except (pa.ArrowInvalid, OSError):
            parquet = None
        yield parquet


def _column_indices(schema: pa.Schema) -> dict[str, int]:
    """Map warehouse column names to source indices, skipping null-typed and pandas index columns."""
    columns = (
        (field.name.lower(), index)
        for index, field in enumerate(schema)
        if not pa.types.is_null(field.type)
    )
    return {
        (
            "registered_number"
            if name.endswith("_registered_number")
            else PUBLISHED_COLUMN_RENAMES.get(name, name)
        ): index
        for name, index in columns
        if not name.startswith("__index_level_")
    }


def _read_as_text(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for file in _iter_file_rows(batches):
        with _open_parquet(file) as parquet:
            for row_group in range(
                file["part"], parquet.num_row_groups if parquet else 0, file["parts"]
            ):
                column_indices = _column_indices(parquet.schema_arrow)
                row_offset = sum(
                    parquet.metadata.row_group(prior_group).num_rows
                    for prior_group in range(row_group)
                )
                next_id = file["file_no"] * _MAX_ROWS_PER_FILE + row_offset
                for batch in parquet.iter_batches(
                    10_000, [row_group], use_threads=False
                ):
                    columns = {
                        name: _cast_to_text(batch[index], schema.field(name))
                        for name, index in column_indices.items()
                    }
                    columns |= {
                        name: [file[name]] * len(batch)
                        for name in _HALF_YEAR_SCHEMA.names
                    }
                    columns[schema.names[0]] = range(
                        next_id, next_id := next_id + len(batch)
                    )
                    null_columns = {
                        field.name: pa.nulls(len(batch), field.type) for field in schema
                    }
                    yield pa.record_batch(null_columns | columns, schema=schema)


def _cast_to_text(values: pa.Array, target_field: pa.Field) -> pa.Array:
    """Cast values to the target field's string or list-of-strings type.

    Dates stored as timestamps are truncated to the date. Scalars are wrapped in a list where one is expected.
    """
    if pa.types.is_timestamp(values.type) and target_field.name != "last_updated":
        values = values.cast(pa.date32())
    if pa.types.is_list(target_field.type) and not pa.types.is_nested(values.type):
        return pa.ListArray.from_arrays(
            range(len(values) + 1), values.cast(pa.string()), mask=values.is_null()
        )
    if pa.types.is_nested(values.type) and not pa.types.is_list(target_field.type):
        return pa.array(
            [None if value is None else str(value) for value in values.to_pylist()],
            pa.string(),
        )
    return values.cast(target_field.type)
