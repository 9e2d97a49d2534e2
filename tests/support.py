"""Helpers for building test input and comparing results. All generated data is synthetic."""

import contextlib
import io
import math
import re
import zipfile
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.operators.frames import create_local_df
from ledgerloom.plans import sql
from ledgerloom.sources.tables import TABLE_SCHEMAS
from ledgerloom.storage import files

# Force every size check onto the large-input path, and prevent shuffle partitions from being coalesced.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_df(spark, ddl, rows):
    """Create a DataFrame from tuples and a DDL schema."""
    return create_local_df(spark, rows, StructType.fromDDL(ddl))


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts using the named input table's schema. Missing columns are null."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    assert {column for row in rows for column in row} <= set(schema.names)
    return pa.Table.from_pylist(rows, schema)


def table(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(result):
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def values(df, *columns):
    """Collect the given columns as sorted tuples, or as sorted values for a single column."""
    rows = [
        tuple(row[name] for name in columns)
        for row in collect_rows(df.select(*columns))
    ]
    return [row if len(columns) > 1 else row[0] for row in sorted(rows, key=_sort_key)]


def evaluate(spark, column_fn, texts):
    """Evaluate a column expression on each text and return the results in input order."""
    input_df = make_df(spark, "place int, text string", list(enumerate(texts)))
    return [
        value
        for _, value in sorted(
            input_df.select("place", column_fn(col("text"))).collect()
        )
    ]


def run_sql(data_dir, query_name):
    """Run a query's SQL version in DuckDB against the tables in `data_dir` and return the rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in TABLE_SCHEMAS:
                parquet_path = f"{path}/*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{parquet_path}')"
                )
        return pa.table(conn.sql(sql.build_statement(query_name))).to_pylist()


def assert_same_rows(actual, expected):
    """Assert that columns and rows match, ignoring row order and allowing for floating-point error."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    if actual and expected:
        assert list(actual[0]) == list(expected[0])
    actual, expected = (sorted(rows, key=_sort_key) for rows in (actual, expected))
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _is_close(actual_row[name], expected_row[name]) for name in actual_row
        ), f"\n{actual_row}\nis not\n{expected_row}"
    assert len(actual) == len(expected)


def explain_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def collect_metric_values(df, node_prefix, metric):
    """Execute `df` and return `metric` for each physical plan node whose name starts with `node_prefix`."""

    def walk_plan(node):
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for i in range(node.children().size()):
            yield from walk_plan(node.children().apply(i))

    df.collect()
    nodes = walk_plan(df._jdf.queryExecution().executedPlan())
    return [
        node.metrics().apply(metric).value()
        for node in nodes
        if node.nodeName().startswith(node_prefix)
    ]


def count_shuffles_with_column(df, column):
    """Count the shuffles in the query plan whose input includes `column`."""
    return sum(
        f"{column}#" in columns
        for columns in re.findall(r"\) Exchange\nInput .*", explain_plan(df))
    )


def crash_at_move(move_index):
    """Patch `files.move` to raise InterruptedError instead of performing the move at zero-based `move_index`."""
    original_move, completed_moves = files.move, []

    def move_or_raise(*args):
        if len(completed_moves) == move_index:
            raise InterruptedError
        completed_moves.append(args[1:])
        original_move(*args)

    return patch.object(files, "move", move_or_raise)


def list_data_files(folder):
    """Map the path of each data file under `folder` to its modification time."""
    return {str(path): path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


def read_folder_text(folder):
    """Concatenate the contents of the data files in `folder`, ordered by file name."""
    return "".join(
        path.read_bytes().decode("utf-8")
        for path in sorted(Path(folder).glob("part-*"))
    )


def make_zip(*members, compression=zipfile.ZIP_DEFLATED):
    """The bytes of a ZIP file of (name, content) pairs."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def make_accounts_document(company_number=None, filing_date=None, assets=None):
    """Build a minimal accounts document tagged with concepts from the edge-case dataset's concept map."""
    facts = {
        "bus:Number": company_number,
        "bus:Date": filing_date,
        "core:Assets": assets,
    }
    tags = (
        f'<ix:nonNumeric name="{name}">{text}</ix:nonNumeric>'
        for name, text in facts.items()
        if text is not None
    )
    return f"<html>{''.join(tags)}</html>"


def accounts_zip(*filings):
    """Build a ZIP archive with one document per (company_number, filing_date, assets) tuple."""
    return make_zip(
        *(
            (f"{i}.html", make_accounts_document(*filing))
            for i, filing in enumerate(filings)
        )
    )


def make_volumes_df(spark, contents):
    """Create an `account_archives` DataFrame from a mapping of paths like `v1/archive/name.zip` to bytes."""
    rows = [
        {"zip_url": f"https://bulk.example/{path}", "zip_bytes": content}
        for path, content in contents.items()
    ]
    return table(spark, "account_archives", rows)


def land_volumes(folder, contents):
    """Write archive volumes as files under `folder` and return the folder path."""
    for path, content in contents.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)


def _is_close(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9)
    return actual == expected


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    return 1, value.timestamp() if isinstance(value, datetime) else value
