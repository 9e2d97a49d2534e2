"""Read landed responses from the company register API.

A single aggregation keeps the latest valid response for each of a company's lookups. The profile,
search hit and officers are then derived from that one row, so no join is needed and the same code
runs in batch and streaming jobs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    flatten,
    from_json,
    lit,
    ltrim,
    nullif,
    size,
    struct,
    transform,
    try_element_at,
    try_variant_get,
    when,
    xxhash64,
)

from ledgerloom.functions.dates import parse_date
from ledgerloom.functions.identifiers import NumberNormalizer
from ledgerloom.functions.text import null_if_empty
from ledgerloom.schemas import API_RESPONSES

OFFICERS_PER_PAGE = 100
OFFICER_PAGES = 5

_ADDRESS_FIELD = (
    "registered_office_address struct<postal_code: string, locality: string>"
)
# `sic_codes` is usually an array but sometimes a single string, so it is parsed as a variant.
_CORRECTABLE_FIELDS = f"company_status string, sic_codes variant, {_ADDRESS_FIELD}"
PROFILE_BODY_SCHEMA = (
    f"company_name string, type string, date_of_creation string, {_CORRECTABLE_FIELDS}"
)
SEARCH_BODY_SCHEMA = (
    f"items array<struct<company_number string, {_CORRECTABLE_FIELDS}>>"
)
OFFICERS_BODY_SCHEMA = "items array<struct<name: string>>"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PAGE_COLUMNS = tuple(f"officers_{page}_body" for page in range(OFFICER_PAGES))


def read_json_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read responses landed as JSON Lines, one envelope per line."""
    return (
        spark.read.schema(API_RESPONSES)
        .json(path)
        .filter(col("requested_id").isNotNull())
    )


def is_valid_response() -> Column:
    """Check that a response has status 200 and its body is exactly one complete JSON object. Never null."""
    # `from_json` ignores anything after the first value, so wrap the body in an array and append a sentinel
    # that is only reached if there is no trailing content. Using the body's own hash means it cannot be spoofed.
    body = col("body_text")
    sentinel = xxhash64("body_text").cast("string")
    wrapped_body = concat(lit("["), body, lit(',{"seal":"'), sentinel, lit('"}]'))
    parsed_sentinels = from_json(
        wrapped_body, "array<struct<seal: string>>", _STRICT_JSON_OPTIONS
    ).seal
    is_object = ltrim(body, lit(" \t\r\n")).startswith("{") & (
        F.slice(parsed_sentinels, 2, 2) == array(sentinel)
    )
    return coalesce((col("http_status") == 200) & is_object, lit(False))


def get_latest_responses(responses_df: DataFrame, *endpoints: str) -> DataFrame:
    """Return the latest valid response bodies for each `requested_id` with a response from `endpoints`.

    The `profile` endpoint produces `profile_body` and `last_updated`, `search` produces `search_body`,
    and `officers` produces one column per page. Columns are null where there is no valid response.
    """
    endpoint = col("endpoint")

    def get_latest(condition):
        return F.max(when(condition, col("answer")))

    aggregations = {
        "profile": {
            "profile_body": get_latest(endpoint == "profile").body_text,
            "last_updated": get_latest(endpoint == "profile").fetched_at,
        },
        "search": {"search_body": get_latest(endpoint == "search").body_text},
        "officers": {
            name: get_latest(
                (endpoint == "officers")
                & (col("start_index") == page * OFFICERS_PER_PAGE)
            ).body_text
            for page, name in enumerate(_PAGE_COLUMNS)
        },
    }
    return (
        responses_df.filter(endpoint.isin(*endpoints))
        .withColumn(
            "answer",
            when(is_valid_response(), struct("fetched_at", "response_id", "body_text")),
        )
        .groupBy("requested_id")
        .agg(
            *(
                expr.alias(name)
                for endpoint_name in endpoints
                for name, expr in aggregations[endpoint_name].items()
            )
        )
    )


def with_profile(responses_df: DataFrame) -> DataFrame:
    """Filter to rows with a profile and parse its fields into register columns."""
    profiles_df = responses_df.filter(col("profile_body").isNotNull())
    profiles_df = profiles_df.withColumn(
        "profile", from_json("profile_body", PROFILE_BODY_SCHEMA)
    )
    profile = col("profile")
    return profiles_df.withColumns(
        {
            "registered_number": col("requested_id"),
            "entity_current_legal_name": profile.company_name,
            "company_type": profile.type,
            "company_status": profile.company_status,
            "incorporation_date": parse_date(profile.date_of_creation),
            "sic_codes": _as_list(profile.sic_codes, lone=_as_text(profile.sic_codes)),
            "registered_office_postcode": profile.registered_office_address.postal_code,
            "registered_office_post_town": profile.registered_office_address.locality,
        }
    ).drop("profile", "profile_body")


def with_search_hit(profiles_df: DataFrame, normalizer: NumberNormalizer) -> DataFrame:
    """Override status, SIC codes and address from the first search hit that matches the company number.

    Numbers are compared after applying `normalizer`. Null or empty fields in the hit keep the profile's value.
    Profiles without a name are left unchanged because they were never searched for. `hit_position` is 1-based.
    """
    search_body = when(col("entity_current_legal_name") != "", col("search_body"))
    matches = transform(
        "hits",
        lambda hit: normalizer(hit.company_number) == normalizer(col("requested_id")),
    )
    hit = try_element_at("hits", col("hit_position"))
    sic_codes = _as_list(hit.sic_codes, lone=null_if_empty(_as_text(hit.sic_codes)))
    overrides = {
        "company_status": null_if_empty(hit.company_status),
        "sic_codes": when(size(sic_codes) > 0, sic_codes),
        "registered_office_postcode": null_if_empty(
            hit.registered_office_address.postal_code
        ),
        "registered_office_post_town": null_if_empty(
            hit.registered_office_address.locality
        ),
    }
    return (
        profiles_df.withColumn(
            "hits", from_json(search_body, SEARCH_BODY_SCHEMA)["items"]
        )
        .withColumn(
            "hit_position", nullif(array_position(matches, True).cast("int"), lit(0))
        )
        .withColumns({name: coalesce(value, name) for name, value in overrides.items()})
        .drop("hits", "search_body")
    )


def with_officers(responses_df: DataFrame) -> DataFrame:
    """Add the distinct `officers` in order of appearance, and the `pages_read` count.

    Pagination stops before a page with no valid response, or after a page that is not full.
    """

    def parse_names(body):
        names = from_json(body, OFFICERS_BODY_SCHEMA)["items"]["name"]
        return when(body.isNotNull(), coalesce(names, array()))

    is_last_page = transform(
        "pages", lambda page: page.isNull() | (array_size(page) < OFFICERS_PER_PAGE)
    )
    last_page = array_position(array_append(is_last_page, True), True).cast("int")
    names = F.filter(flatten("pages"), lambda name: name != "")
    return (
        responses_df.withColumn("pages", transform(array(*_PAGE_COLUMNS), parse_names))
        .withColumn("pages", array_compact(F.slice("pages", 1, last_page)))
        .withColumns({"officers": array_distinct(names), "pages_read": size("pages")})
        .drop("pages", *_PAGE_COLUMNS)
    )


def _as_text(value: Column) -> Column:
    return try_variant_get(value, "$", "string")


def _as_list(value: Column, lone: Column) -> Column:
    """Return `value` if it is a JSON array; otherwise wrap the scalar `lone` in an array, empty if it is null."""
    return coalesce(
        try_variant_get(value, "$", "array<string>"), array_compact(array(lone))
    )
