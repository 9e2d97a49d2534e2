"""Parse dates entered by filers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_from_unix_date,
    floor,
    lit,
    substring,
    try_to_date,
    unix_seconds,
    when,
)

from ledgerloom.functions.text import trimmed

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

ISO_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Accepted date formats: each validation regex maps to the Spark datetime pattern that parses it.
DAY_FIRST_FORMATS = {
    ISO_DATE: "yyyy-MM-dd",
    "[0-9]{1,2} [A-Za-z]{4,9} [0-9]{4}": "d MMMM yyyy",
    "[0-9]{1,2} [A-Za-z]{3} [0-9]{4}": "d MMM yyyy",
    "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}": "d/M/yyyy",
    r"[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}": "d.M.yyyy",
    r"[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{2}": "d.M.yy",
}

# Spark's calendar has a year 0, which other readers of the tables do not accept.
_NOT_YEAR_ZERO = "(?!.*0000)"
_SPACES = r"\p{IsWhite_Space}*+"
_SECONDS_PER_DAY = 86_400


def parse_date(text: Column, formats: Mapping[str, str] = DAY_FIRST_FORMATS) -> Column:
    """Parse a date such as `2024-03-31`, `31 March 2024`, `31 Mar 2024`, `31/03/2024`, `31.3.2024` or `31.3.24`.

    The format is detected per value; unrecognized text and invalid dates return null. All formats
    share one parser, because a branch for each makes the generated code too large for the JVM to
    compile. This requires a `spark.sql.legacy.timeParserPolicy` other than `LEGACY`.
    """
    combined_regex = rf"^{_SPACES}{_NOT_YEAR_ZERO}(?:{'|'.join(formats)}){_SPACES}\z"
    combined_format = "".join(f"[{pattern}]" for pattern in formats.values())
    # Most values are in ISO format, for which a cast is several times faster.
    return when(
        text.rlike(rf"^{_NOT_YEAR_ZERO}{ISO_DATE}\z"), text.try_cast("date")
    ).when(text.rlike(combined_regex), try_to_date(trimmed(text), combined_format))


def coalesce_dates(*columns: str) -> Column:
    """Return the first valid date parsed from the given string columns."""
    return coalesce(*(parse_date(col(name)) for name in columns))


def parse_utc_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp, assuming UTC unless it has an offset. Return null if it is invalid."""
    return coalesce(
        concat(text, lit("Z")).try_cast("timestamp"), text.try_cast("timestamp")
    )


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def run_month(run_code: Column) -> Column:
    """Extract the `yyyy-MM` prefix of a daily or monthly run code."""
    return substring(run_code, 1, len("yyyy-MM"))
