"""Search companies and their filings, running either a single search or a batch of saved searches in one pass."""

import re
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce
from itertools import batched
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    arrays_overlap,
    coalesce,
    col,
    explode_outer,
    like,
    lit,
    size,
    transform,
    when,
)

from ledgerloom.functions.dates import ISO_DATE
from ledgerloom.functions.identifiers import (
    KEY_NORMALIZERS,
    digit_key,
    with_company_key,
)
from ledgerloom.functions.sic import distinct_sections, sic_code
from ledgerloom.functions.text import WHITE_SPACE, fold_case
from ledgerloom.operators.filings import (
    NUMBER_COLUMNS,
    filing_key,
    get_keyed_filings,
    get_latest_per_company,
    get_load_order_column,
)
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.register import get_current_entries
from ledgerloom.operators.sizing import is_small
from ledgerloom.operators.skew import skew_join
from ledgerloom.schemas import LOOKUP_KEY, amount_columns

ENTRY_COLUMNS = (
    "entity_current_legal_name",
    "company_type",
    "company_status",
    "incorporation_date",
    "sic_codes",
)

# Placeholder value of a drop-down field with no selection.
ANY_CHOICE = "(any)"
# Saved searches are compiled to expressions; this many are evaluated per scan of the candidates.
SEARCHES_PER_PASS = 200
# Above this many lookup keys, predicate pushdown skips few row groups, so the full table is joined instead.
MOST_PUSHED_KEYS = 1000

_DECIMAL = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")


class AmountBounds(NamedTuple):
    """Inclusive bounds on one amount column, given as numbers or raw user input."""

    column: str
    low: float | str | None = None
    high: float | str | None = None


@dataclass(frozen=True)
class Search:
    """Criteria from a search form. Fields may hold raw user input; null or blank fields are treated as unset.

    Each `by_` method returns the predicate for one group of fields, or None if none of them is set.
    Null values never satisfy a predicate, and an unparseable bound matches nothing.
    """

    name: str | None = None
    number: str | None = None
    sic_codes: str | None = None
    sic_section: str | None = None
    company_type: str | None = None
    company_status: str | None = None
    incorporated_from: date | str | None = None
    incorporated_to: date | str | None = None
    amounts: tuple[AmountBounds, ...] = ()
    latest_only: bool = True
    row_cap: int | None = None
    # The "canonical" form distinguishes `SC123456` from `00123456`, but misses numbers stored without leading zeros.
    key_form: str = "digit"

    @classmethod
    def from_request(cls, request: Row) -> "Search":
        """Build a search from a `search_requests` row."""
        return cls(
            name=request.name_text,
            number=request.number_text,
            sic_codes=request.sic_text,
            sic_section=request.sic_section,
            company_type=request.company_type,
            company_status=request.company_status,
            incorporated_from=request.date_from,
            incorporated_to=request.date_to,
            amounts=tuple(
                AmountBounds(*bounds)
                for bounds in request.amount_bounds or ()
                if bounds
            ),
            latest_only=request.latest_only,
            row_cap=request.row_cap,
        )

    def limited_to(self, columns: Collection[str]) -> "Search":
        """Return a copy that keeps only the amount bounds on `columns`."""
        return replace(
            self,
            amounts=tuple(
                bounds for bounds in self.amounts if bounds.column in columns
            ),
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        """Pre-filter filings or register entries by their stored lookup key, if the search has a company number."""
        key = coalesce(
            digit_key(KEY_NORMALIZERS[self.key_form](lit(self.number))), lit("")
        )
        return filter_by_lookup_keys(
            df, [key] if _normalize_input(self.number) else None
        )

    def by_name(self) -> Column | None:
        """Match a case-insensitive substring of the registered name; `%` and `_` are wildcards."""
        if not (text := _normalize_input(self.name)):
            return None
        return like(
            "folded_name", fold_case(lit("%" + text.replace("\\", "\\\\") + "%"))
        )

    def by_number(self) -> Column | None:
        """Match on the normalized company number, ignoring formatting differences."""
        if not _normalize_input(self.number):
            return None
        return col("company_key") == KEY_NORMALIZERS[self.key_form](lit(self.number))

    def by_sic(self) -> Column | None:
        """Match companies that have any of the listed SIC codes and a code in the selected section."""
        conditions = []
        if codes := re.findall(f"[^,;{WHITE_SPACE}]+", self.sic_codes or ""):
            conditions.append(arrays_overlap("plain_codes", lit(codes)))
        if _is_selected(self.sic_section):
            conditions.append(array_contains("sections", self.sic_section))
        return _all_of(conditions)

    def by_attributes(self) -> Column | None:
        """Match the exact type and status, and an incorporation date within the `yyyy-MM-dd` bounds."""
        choices = {
            "company_type": self.company_type,
            "company_status": self.company_status,
        }
        conditions = [
            col(column) == choice
            for column, choice in choices.items()
            if _is_selected(choice)
        ]
        if (start_date := _parse_date_bound(self.incorporated_from)) is not None:
            conditions.append(col("incorporation_date") >= start_date)
        if (end_date := _parse_date_bound(self.incorporated_to)) is not None:
            conditions.append(col("incorporation_date") <= end_date)
        return _all_of(conditions)

    def by_amounts(self) -> Column | None:
        """Match filings whose amounts are within all bounds."""
        return _all_of(
            [
                col(column) >= _parse_amount_bound(low)
                for column, low, _ in self.amounts
                if _normalize_input(low)
            ]
            + [
                col(column) <= _parse_amount_bound(high)
                for column, _, high in self.amounts
                if _normalize_input(high)
            ]
        )

    def by_all(self) -> Column:
        """Combine all active predicates with AND. An empty search matches everything."""
        conditions = (
            self.by_name(),
            self.by_number(),
            self.by_sic(),
            self.by_attributes(),
            self.by_amounts(),
        )
        return _all_of(
            [
                lit(True),
                *(condition for condition in conditions if condition is not None),
            ]
        )


PredicateBuilder = Callable[[Search], Column | None]


def saved_searches(
    requests: DataFrame, amounts: Collection[str] = ()
) -> Iterator[tuple[int, Search]]:
    """Yield `(request_id, search)` for each saved search, ignoring bounds on columns not in `amounts`."""
    for request in requests.toLocalIterator():
        yield request.request_id, Search.from_request(request).limited_to(amounts)


def filter_by_lookup_keys(
    df: DataFrame, keys: Sequence[Column | str] | None
) -> DataFrame:
    """Return a superset of the rows matching the lookup `keys` (all rows if None), with `LOOKUP_KEY` dropped.

    On warehouse tables, the filter is pushed down to Parquet Bloom filters and the min/max ranges of sorted pages.
    Rows stored without a key are always kept. They are scanned separately because Bloom filters cannot exclude nulls.
    """
    if keys is not None and LOOKUP_KEY in df.columns:
        df = df.filter(col(LOOKUP_KEY).isin(*keys)).union(
            df.filter(col(LOOKUP_KEY).isNull())
        )
    return df.drop(LOOKUP_KEY)


def get_searchable_companies(register: DataFrame, key_form: str = "digit") -> DataFrame:
    """Return each company's current entry, with the derived columns used by the name and SIC predicates."""
    return get_current_entries(register, KEY_NORMALIZERS[key_form]).select(
        "company_key",
        *ENTRY_COLUMNS,
        fold_case(col("entity_current_legal_name")).alias("folded_name"),
        transform("sic_codes", sic_code).alias("plain_codes"),
        distinct_sections(col("sic_codes")).alias("sections"),
    )


def candidate_filings(
    filings: DataFrame, latest_only: bool, key_form: str = "digit"
) -> DataFrame:
    """Return the filings to search. With `latest_only`, each company's latest is selected before any filtering."""
    keyed = get_keyed_filings(filings, KEY_NORMALIZERS[key_form])
    keyed = keyed.withColumnRenamed("entity_current_legal_name", "filed_legal_name")
    return get_latest_per_company(keyed) if latest_only else keyed


def join_companies(
    candidates: DataFrame, companies: DataFrame, latest_only: bool
) -> DataFrame:
    """Inner join candidate filings to their companies, dropping filings with no register entry."""
    if latest_only:
        return candidates.join(companies, "company_key")
    return skew_join(candidates, companies, ["company_key"])


def find_filings(filings: DataFrame, register: DataFrame, search: Search) -> DataFrame:
    """Return the matching filings as `company_id`, the register entry columns, then the filing columns.

    `row_cap` is applied after sorting by company and load order, so raising it only adds rows.
    """
    return find_filings_for_companies(filings, find_companies(register, search), search)


def find_companies(register: DataFrame, search: Search) -> DataFrame:
    """Return the current register entries that satisfy the search's company-level predicates."""
    conditions = (
        search.by_number(),
        search.by_attributes(),
        search.by_name(),
        search.by_sic(),
    )
    companies = get_searchable_companies(search.narrow(register), search.key_form)
    return _apply_filters(companies, *conditions).select("company_key", *ENTRY_COLUMNS)


def find_filings_for_companies(
    filings: DataFrame, companies: DataFrame, search: Search
) -> DataFrame:
    """Return the same result as `find_filings`, given the output of `find_companies`."""
    search, filings = search.limited_to(amount_columns(filings.schema)), search.narrow(
        filings
    )
    if is_small(companies) and not is_small(filings):
        # The keys are small enough to broadcast, so the semi join drops other companies' filings before any shuffle.
        join_key = filing_key(KEY_NORMALIZERS[search.key_form])
        filings = filings.join(
            companies.select("company_key"), join_key == col("company_key"), "left_semi"
        )
    candidates = candidate_filings(filings, search.latest_only, search.key_form)
    candidates = _apply_filters(candidates, search.by_number(), search.by_amounts())
    matches = join_companies(candidates, companies, search.latest_only)
    if search.row_cap is not None:
        matches = matches.orderBy("company_key", get_load_order_column(filings)).limit(
            max(search.row_cap, 0)
        )
    filing_columns = candidates.drop("company_key", *NUMBER_COLUMNS).columns
    return matches.select(
        col("company_key").alias("company_id"), *ENTRY_COLUMNS, *filing_columns
    )


def with_matching_searches(
    candidates: DataFrame,
    searches: Iterable[tuple[int, Search]],
    build_predicate: PredicateBuilder,
) -> DataFrame:
    """Return the candidates that match at least one search, with the `request_ids` of the matching searches.

    Searches for which `build_predicate` returns None are skipped. Predicates are compiled into the candidate
    scan, so only matches leave that stage. A candidate appears once for each batch of searches it matches in.
    """
    conditions = (
        (request_id, build_predicate(search)) for request_id, search in searches
    )
    match_ids = (
        when(condition, lit(request_id))
        for request_id, condition in conditions
        if condition is not None
    )
    # Remove nulls with `array_except`: unlike `array_compact`, it keeps the predicates in generated code.
    null_array = array(lit(None).cast("bigint"))
    batch_results = [
        candidates.withColumn(
            "request_ids", array_except(array(*batch).cast("array<bigint>"), null_array)
        )
        for batch in batched(match_ids, SEARCHES_PER_PASS)
    ]
    if not batch_results:
        return candidates.limit(0).withColumn("request_ids", null_array)
    return union_all(batch_results).filter(size("request_ids") > 0)


def with_matching_filing_searches(
    get_candidates: Callable[[bool], DataFrame],
    searches: Iterable[tuple[int, Search]],
    build_predicate: PredicateBuilder,
) -> DataFrame:
    """Apply `with_matching_searches`, evaluating each search against `get_candidates(search.latest_only)`."""
    groups = {True: [], False: []}
    for request_id, search in searches:
        groups[search.latest_only].append((request_id, search))
    return union_all(
        with_matching_searches(get_candidates(latest), group, build_predicate)
        for latest, group in groups.items()
    )


def explode_request_ids(matches: DataFrame) -> DataFrame:
    """Explode `request_ids` into one row per match and `request_id`."""
    return matches.withColumn("request_id", explode_outer("request_ids")).drop(
        "request_ids"
    )


def find_filings_by_number(filings: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each saved search that has a company number to that company's filings (latest or all, per `latest_only`)."""
    matches = skew_join(
        get_keyed_filings(_filter_by_requested_keys(filings, requests)),
        _get_requested_keys(requests),
        ["company_key"],
    )
    # When all filings are requested, each gets a unique deduplication key, so one scan serves both kinds of search.
    dedup_key = when(~col("latest_only"), col(get_load_order_column(filings)))
    return get_latest_per_company(
        matches.withColumn("own_group", dedup_key), "request_id", "own_group"
    ).drop("own_group")


def look_up_companies(
    filings: DataFrame, register: DataFrame, requests: DataFrame
) -> DataFrame:
    """Left join the output of `find_filings_by_number` to the `ENTRY_COLUMNS` of each company's current entry."""
    matches = find_filings_by_number(filings, requests).withColumnRenamed(
        "entity_current_legal_name", "filed_legal_name"
    )
    entries = get_current_entries(_filter_by_requested_keys(register, requests)).select(
        "company_key", *ENTRY_COLUMNS
    )
    return skew_join(matches, entries, ["company_key"], "left")


def _get_requested_keys(requests: DataFrame) -> DataFrame:
    keyed_requests = with_company_key(requests, digit_key, col("number_text"))
    return keyed_requests.select("company_key", "request_id", "latest_only")


def _filter_by_requested_keys(df: DataFrame, requests: DataFrame) -> DataFrame:
    if LOOKUP_KEY not in df.columns:
        return df
    keys = [
        key
        for (key,) in _get_requested_keys(requests)
        .select("company_key")
        .distinct()
        .take(MOST_PUSHED_KEYS + 1)
    ]
    return filter_by_lookup_keys(df, keys if len(keys) <= MOST_PUSHED_KEYS else None)


def _normalize_input(value: object) -> str:
    return "" if value is None else str(value).strip(WHITE_SPACE)


def _is_selected(choice: str | None) -> bool:
    return bool(_normalize_input(choice)) and choice != ANY_CHOICE


def _parse_date_bound(value: date | str | None) -> Column | None:
    return (
        lit(str(value)).try_cast("date") if re.fullmatch(ISO_DATE, str(value)) else None
    )


def _parse_amount_bound(value: float | str) -> Column:
    text = _normalize_input(value)
    return lit(float(text) if _DECIMAL.fullmatch(text) else None)


def _all_of(conditions: list[Column]) -> Column | None:
    return reduce(and_, conditions) if conditions else None


def _apply_filters(df: DataFrame, *conditions: Column | None) -> DataFrame:
    return reduce(
        lambda acc, condition: acc if condition is None else acc.filter(condition),
        conditions,
        df,
    )
