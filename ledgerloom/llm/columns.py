"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    regexp_extract_all,
    sequence,
    transform,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once instead of per element inside an array lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace, preserving order."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def index_range(count: Column) -> Column:
    """Return the integers from 0 to `count - 1`, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )
