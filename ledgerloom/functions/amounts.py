"""Parse the displayed text of a fact as a numeric amount."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import log1p, regexp_replace, signum, translate, when

from ledgerloom.functions.text import trimmed

_DIGITS = "[0-9]++(?:_[0-9]++)*+"
_FLOAT_LITERAL = rf"(?i)^[+-]?(?:(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:e[+-]?{_DIGITS})?|nan|inf|infinity)\z"
_PARENTHESIZED_PATTERN = r"(?s)^\p{IsWhite_Space}*+\(.*\)\p{IsWhite_Space}*+\z"


def parse_amount(text: Column) -> Column:
    """Parse a displayed amount: `£1,234.50` is 1234.5 and `(500)` is -500; `-` and `1.2.3` are null."""
    value = regexp_replace(text, r"[^0-9.-]+", "").try_cast("double")
    # Adding zero normalizes -0.0 to 0.0.
    return value * when(text.rlike(_PARENTHESIZED_PATTERN), -1.0).otherwise(1.0) + 0.0


def value_kind(text: Column) -> Column:
    """Return `numeric` if the text is a float literal after removing commas and spaces, otherwise `text`.

    Stricter than `parse_amount`: `(5)` and `£5` are text.
    """
    return when(
        translate(trimmed(text), ", ", "").rlike(_FLOAT_LITERAL), "numeric"
    ).otherwise("text")


def scaled_amount(amount: Column, scale: Column, sign: Column) -> Column:
    """Apply a fact's `scale` (a power of ten) and `sign` attributes to its displayed amount."""
    exponent = when(scale.rlike(r"^-?[0-9]{1,2}\z"), scale.try_cast("int")).otherwise(0)
    return amount * F.pow(10.0, exponent) * when(sign == "-", -1.0).otherwise(1.0)


def signed_log(amount: Column) -> Column:
    """Apply a log transform that preserves sign and ordering, and maps zero to zero."""
    return signum(amount) * log1p(F.abs(amount))
