"""Standard Industrial Classification (SIC) codes and their sections."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    get,
    lit,
    map_from_arrays,
    nullif,
    regexp_substr,
    size,
    substring,
    transform,
    try_element_at,
    when,
)

from ledgerloom.functions.text import trimmed

# The sections of UK SIC 2007: letter, first division, last division and title.
SECTIONS = (
    ("A", 1, 3, "Agriculture, forestry and fishing"),
    ("B", 5, 9, "Mining and quarrying"),
    ("C", 10, 33, "Manufacturing"),
    ("D", 35, 35, "Electricity, gas, steam and air conditioning supply"),
    (
        "E",
        36,
        39,
        "Water supply, sewerage, waste management and remediation activities",
    ),
    ("F", 41, 43, "Construction"),
    (
        "G",
        45,
        47,
        "Wholesale and retail trade; repair of motor vehicles and motorcycles",
    ),
    ("H", 49, 53, "Transportation and storage"),
    ("I", 55, 56, "Accommodation and food service activities"),
    ("J", 58, 63, "Information and communication"),
    ("K", 64, 66, "Financial and insurance activities"),
    ("L", 68, 68, "Real estate activities"),
    ("M", 69, 75, "Professional, scientific and technical activities"),
    ("N", 77, 82, "Administrative and support service activities"),
    ("O", 84, 84, "Public administration and defence; compulsory social security"),
    ("P", 85, 85, "Education"),
    ("Q", 86, 88, "Human health and social work activities"),
    ("R", 90, 93, "Arts, entertainment and recreation"),
    ("S", 94, 96, "Other service activities"),
    (
        "T",
        97,
        98,
        "Activities of households as employers; undifferentiated goods- and services-producing activities"
        " of households for own use",
    ),
    ("U", 99, 99, "Activities of extraterritorial organisations and bodies"),
)

_NO_SECTION = "-"
_LETTER_BY_DIVISION = "".join(
    next(
        (letter for letter, first, last, _ in SECTIONS if first <= division <= last),
        _NO_SECTION,
    )
    for division in range(100)
)


def sic_code(entry: Column) -> Column:
    """Return the leading four- or five-digit code of a stored entry such as `62020 - Consultancy`, or null."""
    return regexp_substr(trimmed(entry), lit("^[0-9]{4,5}(?![0-9])"))


def sic_section(entry: Column) -> Column:
    """Return the section letter for the first two digits of a code or stored entry, or null if there is none."""
    division = substring(sic_code(entry), 1, 2).cast("int")
    return nullif(
        substring(lit(_LETTER_BY_DIVISION), division + 1, 1), lit(_NO_SECTION)
    )


def section_title(letter: Column) -> Column:
    """Look up the title for a section letter."""
    letters, _, _, titles = zip(*SECTIONS)
    return try_element_at(
        map_from_arrays(lit(list(letters)), lit(list(titles))), letter
    )


def distinct_sections(entries: Column) -> Column:
    """Return the distinct sections of a company's codes, in order of first appearance."""
    return array_distinct(array_compact(transform(entries, sic_section)))


def main_section(entries: Column) -> Column:
    """Return the first non-null section among a company's codes."""
    return get(distinct_sections(entries), 0)


def combine_codes(*entries: Column) -> Column:
    """Combine code columns into an array of trimmed, non-blank codes, keeping duplicates. Return null if empty."""
    codes = F.filter(array(*map(trimmed, entries)), lambda code: code != "")
    return when(size(codes) > 0, codes)
