"""The command line: one sub-command per job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom import schemas
from ledgerloom.functions.identifiers import KEY_NORMALIZERS
from ledgerloom.jobs import (
    adopt,
    concept_report,
    daily,
    filing_merge,
    ingest,
    preflight,
    register_fill,
    search,
    upkeep,
)
from ledgerloom.jobs.quarantine import (
    list_daily_documents,
    load_daily_volumes,
    with_outcomes,
)
from ledgerloom.operators.search import AmountBounds, Search
from ledgerloom.periods import HalfYear
from ledgerloom.plans.index import named_queries
from ledgerloom.session import build_session
from ledgerloom.sources.concept_map import build_concept_map, load_overrides
from ledgerloom.sources.published import list_published
from ledgerloom.sources.responses import read_json_responses
from ledgerloom.sources.tables import MissingTableError, Tables
from ledgerloom.sources.volumes import list_landed_volumes
from ledgerloom.storage.exports import write_csv
from ledgerloom.storage.warehouse import Warehouse
from ledgerloom.streaming.filings import ingest_landing_folder

_VOLUMES_HELP = "a folder of ZIP files, or a .parquet table of them"

OPTIONS = {
    "--warehouse": {
        "required": True,
        "help": "the folder of the tables that the jobs maintain",
    },
    "--base": {"help": "a folder of read-only tables that the warehouse starts from"},
    "--archives": {"required": True, "help": _VOLUMES_HELP},
    "--snapshots": {"required": True, "help": _VOLUMES_HELP},
    "--landing": {"required": True, "help": "the folder in which ZIP files land"},
    "--responses": {
        "required": True,
        "help": "JSON lines, or a .parquet table, of the web service's answers",
    },
    "--feed": {"required": True, "help": "a Parquet table of parsed filings"},
    "--published": {
        "required": True,
        "help": "a folder with one sub-folder of Parquet files per release",
    },
    "--concepts": {
        "required": True,
        "help": "a .json or .yaml file of each field's concepts, or a whole .parquet map",
    },
    "--no-map-check": {
        "action": "store_true",
        "help": "reject documents that the map does not fit, and go on",
    },
    "--reload": {
        "action": "store_true",
        "help": "also read the volumes that were applied before",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the day to take for today (default: today in UTC)",
    },
    "--year": {"type": int, "required": True},
    "--months": {
        "type": int,
        "nargs": "+",
        "required": True,
        "choices": range(1, 13),
        "metavar": "MONTH",
    },
    "--half-years": {
        "type": HalfYear.parse,
        "nargs": "+",
        "help": "such as 2024-H1 (default: all)",
    },
    "--cap": {
        "type": int,
        "help": "stop after this many lookups, or documents per archive",
    },
    "--no-search-hits": {
        "action": "store_true",
        "help": "do not correct profiles from name searches",
    },
    "--out": {"required": True, "help": "a new folder for the result"},
    "--tables": {"required": True, "help": "a folder of input tables, or a warehouse"},
    "--save": {
        "help": "a new folder for the result as Parquet (default: show its first rows)"
    },
}

SEARCH_OPTIONS = {
    "--name": {"help": "part of the registered name; %% and _ are wildcards"},
    "--number": {"help": "the company number, in any spelling"},
    "--sic-codes": {
        "help": "codes separated by commas, of which the company must have one"
    },
    "--sic-section": {"help": "a letter from A to U"},
    "--company-type": {},
    "--company-status": {},
    "--incorporated-from": {"type": date.fromisoformat},
    "--incorporated-to": {"type": date.fromisoformat},
    "--amount": {
        "dest": "amounts",
        "nargs": 3,
        "action": "append",
        "metavar": ("COLUMN", "MIN", "MAX"),
        "help": "inclusive limits, '' for none; may be repeated",
    },
    "--all-filings": {
        "dest": "latest_only",
        "action": "store_false",
        "help": "not only each company's latest",
    },
    "--row-cap": {"type": int, "help": "keep only the first so many results"},
    "--key-form": {
        "choices": list(KEY_NORMALIZERS),
        "default": "digit",
        "help": "how company numbers are matched",
    },
}


class Commands:
    """The sub-commands, each a method whose docstring is its help text."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options

    def adopt(self) -> None:
        """Start a warehouse from published Parquet files."""
        listing = list_published(self.spark, self.options.published)
        adopt.import_published_files(self._warehouse(), listing, self._as_of()).show(
            truncate=False
        )

    def ingest_day(self) -> None:
        """Load the newest daily archive."""
        ingest.ingest_day(*self._ingest_inputs(), self._as_of(), self.options.reload)

    def ingest_months(self) -> None:
        """Backfill months from monthly archives or year bundles."""
        ingest.ingest_months(
            *self._ingest_inputs(),
            self.options.year,
            self.options.months,
            self.options.reload,
        )

    def ingest_landed(self) -> None:
        """Load every daily archive that has landed since the last run."""
        check_map = not self.options.no_map_check
        ingest_landing_folder(
            self.options.landing, self._concept_map(), self._warehouse(), check_map
        )

    def replay(self) -> None:
        """Load held volumes and rejected documents under a mended map, along with any new daily volume."""
        load_daily_volumes(
            *self._ingest_inputs(), check_map=not self.options.no_map_check
        )

    def trace(self) -> None:
        """Write as CSV whether each document of the daily archives is stored, superseded, rejected, held or waiting."""
        outcomes = with_outcomes(
            self._warehouse(),
            list_daily_documents(self._volumes(self.options.archives)),
        )
        write_csv(
            outcomes.select(
                "zip_url", "doc_no", "member_path", "outcome", "filing.filing_seq"
            ),
            self.options.out,
        )

    def catch_up(self) -> None:
        """Apply what is new of some months, the feed and the daily archives so far, which rank in that order."""
        backfill = (self.options.year, self.options.months)
        check_map = not self.options.no_map_check
        ingest.catch_up_store(
            *self._ingest_inputs(), *backfill, self._feed(), self._as_of(), check_map
        )

    def preflight(self) -> None:
        """Try the concept map on archives without loading them, and write each volume's verdict as CSV."""
        report = preflight.validate_concept_map(
            self._volumes(self.options.archives), self._concept_map()
        )
        write_csv(report.volumes, self.options.out)
        if report.refused:
            raise preflight.RefusedBatchError(report.proposed_concepts)

    def merge_feed(self) -> None:
        """Merge a table of parsed filings into the store."""
        filing_merge.merge_feed(self._warehouse(), self._feed())

    def rebuild(self) -> None:
        """Copy a warehouse to a new folder, with its filings in their proper half-years and without repeats."""
        upkeep.rebuild_warehouse(
            self._warehouse(), Warehouse(self.spark, self.options.out)
        )

    def audit(self) -> None:
        """Hold the stored filings against the log and the record of applied input, and fail if they disagree."""
        verdicts = upkeep.audit_control_tables(self._warehouse()).collect()
        for rule, checked, failed, example in verdicts:
            print(
                f"{rule}: {failed} of {checked} failed"
                + (f", such as {example}" if failed else "")
            )
        if broken := sorted(verdict.rule for verdict in verdicts if verdict.failed):
            raise SystemExit(f"the books do not match the store: {', '.join(broken)}")

    def compact(self) -> None:
        """Merge the many small files that runs have added to the warehouse's books."""
        upkeep.compact_control_tables(self._warehouse())

    def refresh_register(self) -> None:
        """Fill missing register entries from the monthly snapshot, then from profiles."""
        register_fill.refresh_register(
            self._warehouse(),
            self._volumes(self.options.snapshots),
            self._responses(),
            self._as_of(),
            half_years=self.options.half_years,
            lookup_cap=self.options.cap,
            use_search_hits=not self.options.no_search_hits,
        )

    def fill_register(self) -> None:
        """Fill missing register entries from profiles alone."""
        register_fill.fill_from_profiles(
            self._warehouse(),
            self._responses(),
            self.options.half_years,
            self.options.cap,
        )

    def sync_register(self) -> None:
        """Add a register entry with officers for each newly seen filer."""
        register_fill.sync_new_filers(
            self._warehouse(), self._responses(), self._as_of()
        )

    def run_day(self) -> None:
        """Load the newest daily archive, then sync the register."""
        daily.run_day(*self._ingest_inputs(), self._responses(), self._as_of())

    def search(self) -> None:
        """Search companies and export the matches as CSV."""
        form = {
            field.name: getattr(self.options, field.name) for field in fields(Search)
        }
        form["amounts"] = tuple(
            AmountBounds(*bounds) for bounds in form["amounts"] or ()
        )
        search.export_search(
            *search.load_search_tables(self._warehouse()),
            Search(**form),
            self.options.out,
        )

    def concept_report(self) -> None:
        """Count and sample the concepts tagged in archives."""
        concept_report.report_concepts(
            self._volumes(self.options.archives), self.options.out, self.options.cap
        )

    def query(self) -> None:
        """Run a named query on a folder of tables."""
        result = named_queries()[self.options.query_name](
            self.spark, self.options.tables
        )
        if self.options.save:
            result.write.parquet(self.options.save)
        else:
            result.show()

    def _as_of(self) -> date:
        return self.options.as_of or datetime.now(UTC).date()

    def _warehouse(self) -> Warehouse:
        base = Tables(self.spark, self.options.base) if self.options.base else None
        return Warehouse(self.spark, self.options.warehouse, base)

    def _ingest_inputs(self) -> tuple[Warehouse, DataFrame, DataFrame]:
        return (
            self._warehouse(),
            self._volumes(self.options.archives),
            self._concept_map(),
        )

    def _volumes(self, path: str) -> DataFrame:
        if _is_table(path):
            return self.spark.read.schema(schemas.ARCHIVES).parquet(path)
        return list_landed_volumes(self.spark, path)

    def _feed(self) -> DataFrame:
        return self.spark.read.schema(schemas.INCOMING_FILINGS).parquet(
            self.options.feed
        )

    def _responses(self) -> DataFrame:
        if _is_table(self.options.responses):
            return self.spark.read.schema(schemas.API_RESPONSES).parquet(
                self.options.responses
            )
        return read_json_responses(self.spark, self.options.responses)

    def _concept_map(self) -> DataFrame:
        path = self.options.concepts
        if _is_table(path):
            return self.spark.read.schema(schemas.CONCEPT_MAP).parquet(path)
        return build_concept_map(self.spark, load_overrides(path))


def build_parser() -> argparse.ArgumentParser:
    """The parser of all sub-commands."""
    parser = argparse.ArgumentParser(
        prog="ledgerloom", description="Load, reconcile and search company accounts."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(run: Callable[[Commands], None], *flags: str) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for flag in flags:
            command.add_argument(flag, **(OPTIONS | SEARCH_OPTIONS)[flag])
        return command

    store = ("--warehouse", "--base")
    add(Commands.adopt, "--warehouse", "--published", "--as-of").set_defaults(base=None)
    load = (*store, "--archives", "--concepts")
    add(Commands.ingest_day, *load, "--as-of", "--reload")
    add(Commands.ingest_months, *load, "--year", "--months", "--reload")
    add(Commands.ingest_landed, *store, "--landing", "--concepts", "--no-map-check")
    add(Commands.replay, *load, "--no-map-check")
    add(Commands.trace, *store, "--archives", "--out")
    add(
        Commands.catch_up,
        *load,
        "--year",
        "--months",
        "--feed",
        "--as-of",
        "--no-map-check",
    )
    add(Commands.preflight, "--archives", "--concepts", "--out")
    add(Commands.merge_feed, *store, "--feed")
    add(Commands.rebuild, *store, "--out")
    add(Commands.audit, *store)
    add(Commands.compact, *store)
    fill = (*store, "--responses", "--half-years", "--cap")
    add(Commands.refresh_register, *fill, "--snapshots", "--as-of", "--no-search-hits")
    add(Commands.fill_register, *fill)
    add(Commands.sync_register, *store, "--responses", "--as-of")
    add(Commands.run_day, *load, "--responses", "--as-of")
    add(Commands.search, *store, "--out", *SEARCH_OPTIONS)
    add(Commands.concept_report, "--archives", "--out", "--cap")
    add(Commands.query, "--tables", "--save").add_argument(
        "query_name",
        choices=list(named_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one sub-command on the active session, or on a new one. Jobs report through the log."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    try:
        options.run(
            Commands(SparkSession.getActiveSession() or build_session(), options)
        )
    except (MissingTableError, preflight.RefusedBatchError) as error:
        raise SystemExit(str(error)) from error


def _is_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")
