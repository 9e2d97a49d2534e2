"""Half-year periods, used to partition filings and register entries."""

import re
from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, lit, month, when

HALF_YEAR = ("store_year", "store_half")
RECENT_HALF_YEARS = 4


class HalfYear(NamedTuple):
    """January to June (`H1`) or July to December (`H2`) of a year."""

    year: int
    half: str

    @classmethod
    def of(cls, day: date) -> "HalfYear":
        """Return the half-year containing `day`."""
        return cls(day.year, "H1" if day.month <= 6 else "H2")

    @classmethod
    def parse(cls, label: str) -> "HalfYear":
        """Parse a label such as `2024-H1`."""
        match = re.fullmatch(r"([0-9]{4})-(H[12])", label)
        if not match:
            raise ValueError(f"expected a half-year like 2024-H1, got {label!r}")
        return cls(int(match[1]), match[2])

    def __str__(self) -> str:
        return f"{self.year}-{self.half}"


def recent_half_years(as_of: date, count: int = RECENT_HALF_YEARS) -> list[HalfYear]:
    """Return the last `count` half-years, newest first, starting with the one containing `as_of`."""
    latest_index = 2 * as_of.year + (as_of.month > 6)
    return [
        HalfYear(index // 2, f"H{index % 2 + 1}")
        for index in range(latest_index, latest_index - count, -1)
    ]


def half_of(date_col: Column) -> Column:
    """Return `H1` or `H2` for a date, or null if the date is null."""
    return when(month(date_col) <= 6, "H1").when(month(date_col) > 6, "H2")


def with_half_year(df: DataFrame, date_col: Column) -> DataFrame:
    """Add the half-year partition columns derived from `date_col`."""
    return df.withColumns(
        {"store_year": F.year(date_col), "store_half": half_of(date_col)}
    )


def half_year_label() -> Column:
    """Format a row's half-year as a label such as `2024-H1`."""
    return concat_ws("-", *HALF_YEAR)


def in_half_years(half_years: Iterable[HalfYear]) -> Column:
    """Build a partition filter for `half_years` that can be pushed down to the Parquet scan."""
    half_years = sorted(half_years)
    condition = lit(False)
    for half in sorted({period.half for period in half_years}):
        years = [period.year for period in half_years if period.half == half]
        condition |= (col("store_half") == half) & col("store_year").isin(years)
    return condition


def count_by_half_year(
    df: DataFrame, **conditions: Column
) -> dict[str, dict[HalfYear, int]]:
    """Count the rows matching each named condition per half-year, omitting zero counts.

    All conditions are counted in one pass, and only one row per half-year is collected.
    """
    counts = [count_if(condition).alias(name) for name, condition in conditions.items()]
    totals = sorted(df.groupBy(*HALF_YEAR).agg(*counts).collect())
    return {
        name: {
            HalfYear(row.store_year, row.store_half): row[name]
            for row in totals
            if row[name]
        }
        for name in conditions
    }
