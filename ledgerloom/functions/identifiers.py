"""Three ways to normalize company numbers entered by filers into join keys.

They are not interchangeable: ` sc012345` has the digit key `12345`, the padded form `sc012345` and
the canonical number `SC012345`. Each normalizer is idempotent.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lpad,
    regexp_replace,
    regexp_substr,
    upper,
    when,
)

from ledgerloom.functions.text import null_if_empty, trimmed

NumberNormalizer = Callable[[Column], Column]

NUMBER_LENGTH = 8
# Default value in filing templates until the filer enters a real number.
PLACEHOLDER_NUMBER = "99999999"

# Matches a whole word of two letters and six digits, or of six to eight digits.
_COMPANY_NUMBER = r"(?<![\p{L}0-9_])(?:[A-Z]{2}[0-9]{6}|[0-9]{6,8})(?![\p{L}0-9_])"


def digit_key(number: Column) -> Column:
    """Strip non-digits and leading zeros, returning null if nothing remains.

    This is the most lenient normalizer, but distinct companies such as `SC123456` and `00123456` collide.
    """
    return null_if_empty(regexp_replace(number, r"^[^1-9]+|[^0-9]+", ""))


def padded_number(number: Column) -> Column:
    """Format a number for profile requests: trim it and, if it is all digits, zero-pad it to eight."""
    text = trimmed(number)
    needs_padding = text.rlike(rf"^[0-9]{{1,{NUMBER_LENGTH - 1}}}\z")
    return when(needs_padding, lpad(text, NUMBER_LENGTH, "0")).when(text != "", text)


def canonical_number(number: Column) -> Column:
    """Return the first well-formed company number, uppercased and zero-padded to eight characters, or null."""
    return lpad(regexp_substr(upper(number), lit(_COMPANY_NUMBER)), NUMBER_LENGTH, "0")


def exact_number(number: Column) -> Column:
    """Return the number unchanged, for jobs that match on exact text."""
    return number


def has_key(normalizer: NumberNormalizer, *numbers: Column) -> Column:
    """Check whether `normalizer` yields a key for any of `numbers`, without building the key where possible."""
    concatenated = concat_ws(" ", *numbers)
    return (
        concatenated.rlike("[1-9]")
        if normalizer is digit_key
        else normalizer(concatenated).isNotNull()
    )


def coalesce_keys(normalizer: NumberNormalizer, *numbers: Column) -> Column:
    """Return the first non-null normalized key among `numbers`."""
    *preferred, fallback = numbers
    return normalizer(
        coalesce(
            *(when(has_key(normalizer, number), number) for number in preferred),
            fallback,
        )
    )


def lookup_key(*numbers: Column) -> Column:
    """Return the digits shared by a row's digit key and canonical number, as a single key for lookups by either.

    The key is empty if there are no digits. It is null in the rare case that the two disagree, such as
    `01234567 (2)`, so every lookup must also scan the rows with a null key.
    """
    digits = coalesce(coalesce_keys(digit_key, *numbers), lit(""))
    canonical = coalesce_keys(canonical_number, *numbers)
    return when(
        coalesce(regexp_replace(canonical, "^[^1-9]+", "") == digits, lit(True)), digits
    )


def with_company_key(
    df: DataFrame, normalizer: NumberNormalizer, *numbers: Column
) -> DataFrame:
    """Add `company_key` from the first of `numbers` that yields a key, and drop rows without one."""
    # The fallback never applies. It marks the key as non-nullable, so that joins do not
    # recompute it just for a null check.
    key = coalesce(coalesce_keys(normalizer, *numbers), lit(""))
    return df.filter(has_key(normalizer, *numbers)).withColumn("company_key", key)


KEY_NORMALIZERS: dict[str, NumberNormalizer] = {
    "digit": digit_key,
    "canonical": canonical_number,
}
