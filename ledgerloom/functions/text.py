"""String helpers for trimming, blank checks and name normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    trim,
    upper,
)

# Every character with the Unicode property White_Space.
WHITE_SPACE = (
    " \t\n\x0b\x0c\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

LEGAL_SUFFIXES = ("LTD", "LIMITED", "PLC", "LLP")


def trimmed(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's `trim` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only whitespace. The result is never null."""
    return text.isNull() | ~text.rlike(r"\P{IsWhite_Space}")


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def fold_case(text: Column) -> Column:
    """Lowercase text for matching, replacing Greek final sigma with the regular sigma so that substrings match."""
    return replace(lower(text), lit("ς"), lit("σ"))


def plain_name(name: Column) -> Column:
    """Uppercase a company name and strip its punctuation and legal suffix: `A. & B. Ltd` becomes `A B`."""
    words = trim(regexp_replace(upper(name), r"[^\p{L}\p{Nd}]+", " "))
    return regexp_replace(words, rf"(?:^| )(?:{'|'.join(LEGAL_SUFFIXES)})\z", "")
