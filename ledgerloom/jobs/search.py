"""Jobs that run searches and export their results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from ledgerloom.operators import search as searching
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.ranking import get_window_group_limit, top_k
from ledgerloom.operators.search import Search
from ledgerloom.operators.sizing import is_small
from ledgerloom.schemas import amount_columns
from ledgerloom.sources.tables import MissingTableError
from ledgerloom.storage.exports import write_csv
from ledgerloom.storage.scratch import materialize, staged
from ledgerloom.storage.warehouse import Warehouse


def load_search_tables(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Read all partitions of the filings and register tables. Raise `MissingTableError` if either is missing."""
    tables = {"filings": warehouse.filings, "register": warehouse.register}
    if missing := [
        f"no {name} in {table.path}"
        for name, table in tables.items()
        if not table.exists()
    ]:
        raise MissingTableError(
            f"search needs filings and a register, but found {' and '.join(missing)}"
        )
    return warehouse.filings.read(extra_columns=True), warehouse.register.read(
        extra_columns=True
    )


def export_search(
    filings: DataFrame, register: DataFrame, search: Search, folder: str
) -> DataFrame:
    """Run a search, write its result to `folder` as CSV, and return it."""
    companies = searching.find_companies(register, search)
    if not is_small(filings):
        # Most searches match few companies, but size estimates only reflect that after materialization.
        companies = materialize(companies, "companies")
    results = materialize(
        searching.find_filings_for_companies(filings, companies, search),
        "search-results",
    )
    write_csv(results, folder)
    return results


def export_saved_searches(
    filings: DataFrame, register: DataFrame, requests: DataFrame, folder: str
) -> DataFrame:
    """Run all saved searches in one batch, computing the first page and total match count for each.

    The pages are written as CSV to `folder/request_id=<id>` and returned.
    """
    searches = list(
        searching.saved_searches(
            requests.filter(col("row_cap") > 0), amount_columns(filings.schema)
        )
    )
    filter_cols = {bounds.column for _, search in searches for bounds in search.amounts}
    companies = materialize(searching.get_searchable_companies(register), "companies")

    def get_candidates(latest_only):
        df = searching.candidate_filings(filings, latest_only)
        df = df.select(
            "company_key",
            "filing_seq",
            "filing_date",
            *sorted({"current_assets", *filter_cols}),
        )
        return searching.join_companies(df, companies, latest_only)

    output_cols = (
        "company_key",
        "filing_seq",
        "entity_current_legal_name",
        "company_status",
        "filing_date",
        "current_assets",
    )
    matches = searching.with_matching_filing_searches(
        get_candidates, searches, Search.by_all
    )
    with staged(matches.select("request_ids", *output_cols), "matches") as matches:
        hits = searching.explode_request_ids(matches)
        totals = hits.groupBy("request_id").agg(count("*").alias("total_matches"))
        top_hits = _limit_hits_per_request(
            hits, {request_id: search.row_cap for request_id, search in searches}
        )
        pages = top_hits.join(
            totals.join(requests.select("request_id", "row_cap"), "request_id"),
            "request_id",
        )
        pages = pages.filter(col("result_no") <= col("row_cap"))
        pages = materialize(
            pages.select("request_id", "result_no", *output_cols, "total_matches"),
            "pages",
        )
    write_csv(
        pages.orderBy("request_id", "result_no"), folder, folder_per=["request_id"]
    )
    return pages


def _limit_hits_per_request(hits: DataFrame, limits: dict[int, int]) -> DataFrame:
    """Return at least the first page of hits for each request, ranked in `result_no`.

    Large limits require a full ranking, so requests with small limits are ranked separately to avoid that cost.
    """
    threshold = get_window_group_limit(hits)
    order_by = ["company_key", "filing_seq"]
    large_request_ids = [
        request_id for request_id, limit in limits.items() if limit > threshold
    ]
    is_large = col("request_id").isin(large_request_ids)
    max_small_limit = max(
        (limit for limit in limits.values() if limit <= threshold), default=0
    )
    parts = [
        top_k(
            hits.filter(~is_large),
            ["request_id"],
            order_by,
            max_small_limit,
            "result_no",
        )
    ]
    if large_request_ids:
        parts.append(
            top_k(
                hits.filter(is_large),
                ["request_id"],
                order_by,
                max(limits.values()),
                "result_no",
            )
        )
    return union_all(parts)
