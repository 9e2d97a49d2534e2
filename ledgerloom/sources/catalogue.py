"""Archive naming conventions and selection of the landed archive to load for a day or month."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count_if,
    find_in_set,
    format_string,
    lit,
    regexp_extract,
    regexp_substr,
    size,
    when,
)

from ledgerloom.functions.dates import ISO_DATE, MONTH_NAMES, parse_date
from ledgerloom.functions.text import null_if_empty
from ledgerloom.operators.frames import create_local_df
from ledgerloom.schemas import TEXT, struct_of
from ledgerloom.sources.archives import UnpackOptions, list_members, parse_documents
from ledgerloom.sources.volumes import archive_name, with_readable_flag
from ledgerloom.storage.scratch import materialize

# The registrar's archive filename templates, and the years published as annual bundles.
DAILY_ARCHIVE = "Accounts_Bulk_Data-{day}.zip"
MONTHLY_ARCHIVE = "Accounts_Monthly_Data-{month}{year}.zip"
YEAR_BUNDLE = "Accounts_Monthly_Data-JanuaryToDecember{year}.zip"
SNAPSHOT = "BasicCompanyDataAsOneFile-{month}-01.zip"
ARCHIVE_FOLDER = "archive/"
BUNDLED_YEARS = (2008, 2009)

LOOKBACK_DAYS = 5

_MAX_PUSHED_NAMES = 32


def _pattern(template: str, **parts: str) -> str:
    return template.replace(".", r"\.").format(**parts)


_DAILY_PATTERN = _pattern(DAILY_ARCHIVE, day=f"({ISO_DATE})")
_MONTHLY_PATTERN = _pattern(
    MONTHLY_ARCHIVE, month=f"({'|'.join(MONTH_NAMES)})", year="([0-9]{4})"
)
_BUNDLE_PATTERN = _pattern(YEAR_BUNDLE, year="[0-9]{4}")


class ArchiveSource(NamedTuple):
    """A candidate archive for a period, with the accepted locations of its volumes."""

    period_code: str
    places: tuple[str, ...]


class ArchiveRequest(NamedTuple):
    """A job's request for one period, resolved to the first of `sources` that has a readable volume."""

    job_name: str
    sources: tuple[ArchiveSource, ...]


def build_daily_request(as_of: date) -> ArchiveRequest:
    """Request the latest daily archive in the lookback window ending `as_of`; non-working days have none."""
    days = [
        (as_of - timedelta(days=offset)).isoformat() for offset in range(LOOKBACK_DAYS)
    ]
    return ArchiveRequest(
        "daily",
        tuple(
            _source_with_archive_fallback(day, DAILY_ARCHIVE.format(day=day))
            for day in days
        ),
    )


def build_landed_day_requests(volumes: DataFrame, as_of: date) -> list[ArchiveRequest]:
    """Build one request for each day up to and including `as_of` that has a landed volume, oldest first."""
    days = (
        volumes.select(_daily_date().alias("day"))
        .filter(col("day") <= as_of)
        .distinct()
    )
    return [
        ArchiveRequest(
            "daily",
            (_source_with_archive_fallback(day, DAILY_ARCHIVE.format(day=day)),),
        )
        for (day,) in sorted(days.select(col("day").cast("string")).collect())
    ]


def build_monthly_request(year: int, month: int) -> ArchiveRequest:
    """Request a monthly archive, trying the primary location, then the archive folder, then any annual bundle."""
    name = MONTHLY_ARCHIVE.format(month=MONTH_NAMES[month - 1], year=year)
    locations = [name, ARCHIVE_FOLDER + name]
    if year in BUNDLED_YEARS:
        locations.append(ARCHIVE_FOLDER + YEAR_BUNDLE.format(year=year))
    return ArchiveRequest(
        "monthly",
        tuple(
            ArchiveSource(f"{year}-{month:02d}", (location,)) for location in locations
        ),
    )


def build_snapshot_request(as_of: date) -> ArchiveRequest:
    """Request the register snapshot for the month of `as_of`, falling back to the previous month."""
    months = [
        f"{day:%Y-%m}" for day in (as_of, as_of.replace(day=1) - timedelta(days=1))
    ]
    return ArchiveRequest(
        "snapshot",
        tuple(
            _source_with_archive_fallback(month, SNAPSHOT.format(month=month))
            for month in months
        ),
    )


def build_backfill_requests(as_of: date) -> list[ArchiveRequest]:
    """Build one request per month, from the first published month to the last complete month before `as_of`."""
    month_indexes = range(12 * BUNDLED_YEARS[0], 12 * as_of.year + as_of.month - 1)
    return [
        build_monthly_request(index // 12, index % 12 + 1) for index in month_indexes
    ]


def candidates(volumes: DataFrame, requests: Iterable[ArchiveRequest]) -> DataFrame:
    """Filter `volumes` to those matching `requests`, using only name and location."""
    return _filter_by_source_locations(
        volumes, (source for request in requests for source in request.sources)
    )


@dataclass(frozen=True)
class ArchiveSelection:
    """The `(job name, source)` pairs selected for a set of requests, plus missing periods and probe results."""

    chosen: list[tuple[str, ArchiveSource]]
    periods_without_data: list[str]
    unreadable_count: int
    probes: DataFrame

    def listing(self, *extra_columns: str) -> DataFrame:
        """List the readable volumes of the selected archives, with one row per volume, job and period.

        `extra_columns` names additional columns from `probes` to include.
        """
        rows = [
            (job, source.period_code, location)
            for job, source in self.chosen
            for location in source.places
        ]
        schema = struct_of(job_name=TEXT, period_code=TEXT, place=TEXT)
        # Small enough to broadcast: at most two rows per request.
        selected_sources = broadcast(
            create_local_df(self.probes.sparkSession, rows, schema)
        )
        found_in = (
            when(_is_bundle(), "bundle")
            .when(col("place").startswith(ARCHIVE_FOLDER), "archive")
            .otherwise("primary")
        )
        volumes = (
            self.probes.filter("readable")
            .withColumn("place", _volume_location())
            .join(selected_sources, "place")
        )
        return volumes.select(
            "job_name",
            "period_code",
            "zip_url",
            found_in.alias("found_in"),
            *extra_columns,
        )

    def select(self, volumes: DataFrame) -> DataFrame:
        """Filter `volumes` to those belonging to the selected archives."""
        return _filter_by_source_locations(
            volumes, (source for _, source in self.chosen)
        )


def choose(volumes: DataFrame, requests: Sequence[ArchiveRequest]) -> ArchiveSelection:
    """Probe the candidate volumes and select the first source with a readable volume for each request."""
    return choose_from_probes(
        materialize(with_readable_flag(candidates(volumes, requests)), "volume-probes"),
        requests,
    )


def choose_from_probes(
    probes: DataFrame, requests: Sequence[ArchiveRequest]
) -> ArchiveSelection:
    """Select sources like `choose`, using existing probe results (`zip_url` and `readable` for each candidate)."""
    # Safe to collect: at most one row per requested location.
    location_stats = (
        probes.groupBy(_volume_location().alias("place"))
        .agg(
            bool_or("readable").alias("available"),
            count_if(~col("readable")).alias("unreadable"),
        )
        .collect()
    )
    available = {row.place for row in location_stats if row.available}
    selected_sources, missing_periods = [], []
    for request in requests:
        if source := next(
            (src for src in request.sources if available.intersection(src.places)), None
        ):
            selected_sources.append((request.job_name, source))
        else:
            missing_periods.append(request.sources[0].period_code)
    return ArchiveSelection(
        selected_sources,
        missing_periods,
        sum(row.unreadable for row in location_stats),
        probes,
    )


def parse_period_documents(volumes: DataFrame) -> DataFrame:
    """Parse documents and add lineage columns, setting `loaded_by` to the archive type (`daily` or `monthly`).

    Each volume's `periods` column lists the periods to load. For bundles, only those months are extracted.
    """
    member_pattern = "(?i)" + _pattern(DAILY_ARCHIVE, day="(?:%s)-[0-9]{2}") + r"\Z"
    member_filter = when(
        _is_bundle(), format_string(member_pattern, array_join("periods", "|"))
    )
    load_type = when(archive_name().rlike(rf"^{_DAILY_PATTERN}\z"), "daily").otherwise(
        "monthly"
    )
    return with_lineage(
        parse_documents(volumes, only=member_filter).withColumn("loaded_by", load_type)
    )


def is_daily_volume() -> Column:
    """Return whether a volume is named as a daily archive with a valid date."""
    return _daily_date().isNotNull()


def list_bundled_documents(volumes: DataFrame) -> DataFrame:
    """List the documents in the daily archives of all annual bundles, without reading their content."""
    daily_pattern = lit(rf"(?i){_DAILY_PATTERN}\Z")
    members = list_members(
        volumes.filter(_is_bundle()),
        UnpackOptions(read_documents=False),
        only=daily_pattern,
    )
    return with_lineage(members.filter(col("kind") == "document"))


def list_loadable_parts(volumes: DataFrame) -> DataFrame:
    """List each daily or monthly volume and each day in a bundle, keyed by the lineage columns of its filings.

    `readable` indicates whether it can be opened, and `documents` is its document count. An unreadable bundle
    uses its year as `run_code`.
    """
    kind, depth = col("kind"), size("member_ord")
    is_corrupt = (kind == "unreadable") | (
        _is_bundle() & (kind == "corrupt_zip") & (depth == 1)
    )
    year = when(
        _is_bundle() & (kind == "unreadable"),
        regexp_substr(archive_name(), lit("[0-9]{4}")),
    )
    members = list_members(volumes, UnpackOptions(read_documents=False)).withColumns(
        {"broken": is_corrupt, "year": year}
    )
    parts = with_lineage(members).groupBy(
        "zip_url", coalesce("run_code", "year").alias("run_code")
    )
    is_readable = ~bool_or("broken")
    document_count = count_if(kind == "document")
    return parts.agg(
        is_readable.alias("readable"), document_count.alias("documents")
    ).dropna()


def archive_period(name: Column) -> Column:
    """Extract the day or month from a daily or monthly archive name, or null for any other name."""
    day = null_if_empty(regexp_extract(name, rf"(?i){_DAILY_PATTERN}\z", 1))
    month = find_in_set(
        regexp_extract(name, _MONTHLY_PATTERN, 1), lit(",".join(MONTH_NAMES))
    )
    year = regexp_extract(name, _MONTHLY_PATTERN, 2)
    return coalesce(day, when(month > 0, format_string("%s-%02d", year, month)))


def with_lineage(documents: DataFrame) -> DataFrame:
    """Add `run_code`, the day or month of the source archive, to extracted documents.

    Documents in an annual bundle get the date of their nested daily archive, and `bundle::member` as `zip_url`.
    """
    name = when(_is_bundle(), col("top_member")).otherwise(archive_name())
    url = when(_is_bundle(), concat_ws("::", "zip_url", "top_member")).otherwise(
        col("zip_url")
    )
    with_source = documents.withColumns({"source_name": name, "zip_url": url})
    return with_source.withColumn("run_code", archive_period(col("source_name"))).drop(
        "source_name", "top_member"
    )


def _source_with_archive_fallback(period_code: str, name: str) -> ArchiveSource:
    return ArchiveSource(period_code, (name, ARCHIVE_FOLDER + name))


def _volume_location() -> Column:
    """Extract a volume's archive name from `zip_url`, including the archive folder prefix if present."""
    return regexp_extract("zip_url", rf"(?:^|/)((?:{ARCHIVE_FOLDER})?[^/]*+)\z", 1)


def _daily_date() -> Column:
    return parse_date(regexp_extract(archive_name(), rf"^{_DAILY_PATTERN}\z", 1))


def _is_bundle() -> Column:
    return archive_name().rlike(rf"^{_BUNDLE_PATTERN}\z")


def _filter_by_source_locations(
    volumes: DataFrame, sources: Iterable[ArchiveSource]
) -> DataFrame:
    locations = sorted({location for source in sources for location in source.places})
    names = sorted({location.removeprefix(ARCHIVE_FOLDER) for location in locations})
    if len(names) <= _MAX_PUSHED_NAMES:
        # Unlike the exact match below, this predicate is pushed down, so the Parquet reader can skip ZIP bytes.
        volumes = volumes.filter(
            reduce(or_, map(col("zip_url").endswith, names), lit(False))
        )
    return volumes.filter(_volume_location().isin(locations))
