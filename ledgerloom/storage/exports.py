"""CSV and JSON exports for consumers outside Spark. Exports never overwrite an existing folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_json
from pyspark.sql.types import ArrayType, MapType, StructType


def write_csv(
    df: DataFrame,
    folder: str,
    folder_per: Sequence[str] = (),
    header: bool = True,
    separator: str = ",",
) -> None:
    """Write UTF-8 CSV with quotes escaped by doubling, values untrimmed and nested columns serialized as JSON.

    `folder_per` lists the partition columns. Sort order is preserved when the files of a
    partition are read in filename order.
    """
    nested_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, ArrayType | MapType | StructType)
    ]
    df.withColumns({name: to_json(name) for name in nested_columns}).write.partitionBy(
        *folder_per
    ).csv(
        folder,
        header=header,
        sep=separator,
        encoding="UTF-8",
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_json_lines(df: DataFrame, folder: str) -> None:
    """Write one JSON object per line, including null fields so that every record has the same keys."""
    df.write.json(folder, ignoreNullFields=False)
