"""Read a folder of input tables, each stored as a Parquet file or folder named `<table>.parquet`.

Warehouse folders are also supported; their tables are named without the suffix.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom import schemas
from ledgerloom.operators.frames import create_empty_df
from ledgerloom.storage import files
from ledgerloom.storage.commits import CommitLog
from ledgerloom.storage.half_years import HalfYearTable

TABLE_SCHEMAS = {
    "account_archives": schemas.ARCHIVES,
    "account_documents": schemas.ACCOUNT_DOCUMENTS,
    "account_facts": schemas.ACCOUNT_FACTS,
    "api_responses": schemas.API_RESPONSES,
    "company_register": schemas.COMPANY_REGISTER,
    "concept_map": schemas.CONCEPT_MAP,
    "filings": schemas.FILINGS,
    "incoming_filings": schemas.INCOMING_FILINGS,
    "published_files": schemas.PUBLISHED_FILES,
    "release_assets": schemas.RELEASE_ASSETS,
    "search_requests": schemas.SEARCH_REQUESTS,
    "seen_ids": schemas.SEEN_IDS,
    "snapshot_archives": schemas.ARCHIVES,
}
HALF_YEAR_SCHEMAS = {
    "filings": schemas.KEYED_FILINGS,
    "company_register": schemas.KEYED_REGISTER,
}
WAREHOUSE_SCHEMAS = TABLE_SCHEMAS | HALF_YEAR_SCHEMAS


class MissingTableError(LookupError):
    """Raised when a required table does not exist."""


@dataclass(frozen=True)
class Tables:
    """Reads the tables in a folder using their declared schemas."""

    spark: SparkSession
    folder: str

    def has(self, name: str) -> bool:
        """Return whether the table exists in the folder."""
        return any(
            files.exists(self.spark, f"{self.folder}/{entry}")
            for entry in (f"{name}.parquet", name)
        )

    def read(self, name: str, **options: object) -> DataFrame:
        """Read the full table. Columns missing from its files are null."""
        entry, schema = self._find(name)
        return self._read(entry, schema, **options)

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read the table as a stream that processes each file once."""
        entry, schema = self._find(name)
        reader = self.spark.readStream.schema(schema).options(
            maxFilesPerTrigger=files_per_batch, **files.ANY_FILE_AGE
        )
        # The file stream source rejects a single-file path, but accepts a glob that matches a file or folder.
        return reader.parquet(f"{self.folder}/{{{entry}}}")

    def filings_with_all_amounts(self) -> DataFrame:
        """Read the filings, including profit-and-loss amount columns that may exist in only some files."""
        entry, schema = self._find("filings")
        available_columns = schemas.amount_columns(
            self.spark.read.parquet(f"{self.folder}/{entry}", mergeSchema=True).schema
        )
        amount_columns = [
            name
            for name in map(str.lower, available_columns)
            if name in schemas.PROFIT_AND_LOSS_AMOUNTS
        ]
        schema = schemas.extend_schema(
            schema, schemas.struct_of(**dict.fromkeys(amount_columns, schemas.DOUBLE))
        )
        return self._read(entry, schema)

    @property
    def seen_ids(self) -> DataFrame:
        """The daily sync state. Missing or corrupt files are treated as empty."""
        if not self.has("seen_ids"):
            return create_empty_df(self.spark, schemas.SEEN_IDS)
        return self.read("seen_ids", ignoreCorruptFiles=True)

    def _read(self, entry: str, schema: StructType, **options: object) -> DataFrame:
        path = f"{self.folder}/{entry}"
        if entry in HALF_YEAR_SCHEMAS and files.exists(
            self.spark, CommitLog(self.spark, self.folder).sealed_part(path)
        ):
            return HalfYearTable(self.spark, path, schema, root=self.folder).read()
        return self.spark.read.options(**options).schema(schema).parquet(path)

    def _find(self, name: str) -> tuple[str, StructType]:
        for entry, schemas_by_table in (
            (f"{name}.parquet", TABLE_SCHEMAS),
            (name, WAREHOUSE_SCHEMAS),
        ):
            if files.exists(self.spark, f"{self.folder}/{entry}"):
                return entry, schemas_by_table[name]
        raise MissingTableError(f"the table {name} is missing from {self.folder}")
