"""Strict date parsing, date ranges and month windows for selecting a run's input files."""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_add,
    lit,
    raise_error,
    substring,
    substring_index,
    trunc,
    try_to_date,
    when,
)

from lastro.functions.columns import ColumnOrName, as_column

ISO_FORMAT = "yyyy-M-d"
DAY_FIRST_FORMAT = "d/M/yyyy"

# Day 0 for spreadsheet serial dates.
SPREADSHEET_EPOCH = date(1899, 12, 30)

# Allowed digits for each pattern field. Spark's parsers are more lenient and also accept year 0.
_FIELD_REGEXES = {
    "yyyy": r"(?!0000)\d{4}",
    "MM": r"\d\d",
    "M": r"\d\d?",
    "dd": r"\d\d",
    "d": r"\d\d?",
}


def parse_date_with_format(text: ColumnOrName, pattern: str) -> Column:
    """Parse a date with a numeric Spark pattern; null unless the entire untrimmed text matches."""
    text = as_column(text)
    parsed = (
        text.try_cast("date") if pattern == ISO_FORMAT else try_to_date(text, pattern)
    )
    return when(text.rlike(_date_pattern_to_regex(pattern)), parsed)


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a year-month-day date, returning null if invalid."""
    return parse_date_with_format(text, ISO_FORMAT)


def parse_date(
    text: ColumnOrName, patterns: Sequence[str], *, strict: bool = False
) -> Column:
    """Parse a date with the first matching pattern.

    If none matches, return null, or raise an error when ``strict`` is set.
    """
    attempts = [parse_date_with_format(text, pattern) for pattern in patterns]
    if strict:
        error_prefix = lit(f"No date format among {', '.join(patterns)} fits:")
        attempts.append(raise_error(concat_ws(" ", error_prefix, text)))
    return coalesce(*attempts)


def matching_format_position(text: ColumnOrName, patterns: Sequence[str]) -> Column:
    """Return the 1-based position of the first matching pattern, or null if none matches."""
    matches = [
        parse_date_with_format(text, pattern).isNotNull() for pattern in patterns
    ]
    return coalesce(
        *(
            when(is_match, position)
            for position, is_match in enumerate(matches, start=1)
        )
    )


def parse_spreadsheet_date(cell: ColumnOrName) -> Column:
    """Parse a cell containing a day-first date, an ISO date or a five-digit serial date."""
    cell = as_column(cell)
    serial_number = when(cell.rlike(r"^\d{5}\z"), cell.try_cast("int"))
    return coalesce(
        parse_date(cell, [DAY_FIRST_FORMAT, ISO_FORMAT]),
        date_add(lit(SPREADSHEET_EPOCH), serial_number),
    )


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def parse_file_month(file_name: ColumnOrName) -> Column:
    """Parse the ``YYYYMM`` before the file extension as a month start date, or null if absent."""
    return parse_date_with_format(_extract_month_suffix(file_name), "yyyyMM")


def shift_months(day: date, months: int) -> date:
    """Shift ``day`` by ``months`` months and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class MonthWindow:
    """An inclusive range of calendar months. ``first`` and ``last`` are month start dates."""

    first: date
    last: date

    @classmethod
    def ending(
        cls, run_date: date, months: int, skipped_months: int = 0
    ) -> "MonthWindow":
        """Create a lookback window of ``months`` months ending in the run date's month.

        ``skipped_months`` shifts the window back without shortening it; negative values are treated
        as 0. The window is empty if ``months`` is 0.
        """
        last = shift_months(run_date, -max(skipped_months, 0))
        return cls(shift_months(last, 1 - months), last)

    def months(self) -> list[date]:
        """Return the first day of each month in ascending order."""
        num_months = (
            (self.last.year - self.first.year) * 12
            + self.last.month
            - self.first.month
            + 1
        )
        return [shift_months(self.first, offset) for offset in range(num_months)]

    def has_file(self, file_name: ColumnOrName = "file_name") -> Column:
        """Check whether the month in a file name falls within the window.

        The exact match is combined with a looser pushdown predicate so Parquet can skip row groups.
        """
        year_months = [f"{month:%Y%m}" for month in self.months()]
        months_per_year = Counter(ym[:4] for ym in year_months)
        substrings = sorted(
            {ym[:4] if months_per_year[ym[:4]] == 12 else ym for ym in year_months}
        )
        pushdown_filter = reduce(
            or_, map(as_column(file_name).contains, substrings), lit(False)
        )
        return _extract_month_suffix(file_name).isin(year_months) & pushdown_filter


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range. A bound of None leaves that side unbounded."""

    start: date | None = None
    end: date | None = None

    def with_start(self, start: date | None) -> "DateRange":
        """Return a copy with a new start, moving the end up to it if the end is earlier."""
        return DateRange(
            start, max(start, self.end) if start and self.end else self.end
        )

    def with_end(self, end: date | None) -> "DateRange":
        """Return a copy with a new end, moving the start back to it if the start is later."""
        return DateRange(
            min(self.start, end) if self.start and end else self.start, end
        )

    def contains(self, date_col: ColumnOrName) -> Column:
        """Check whether the date is in range. A fully unbounded range also matches null dates."""
        after_start = as_column(date_col) >= self.start if self.start else lit(True)
        before_end = as_column(date_col) <= self.end if self.end else lit(True)
        return after_start & before_end


ALL_DATES = DateRange()


def _extract_month_suffix(file_name: ColumnOrName) -> Column:
    stem = substring_index(substring_index(file_name, ".", -2), ".", 1)
    return when(as_column(file_name).contains("."), substring(stem, -6, 6)).otherwise(
        ""
    )


def _date_pattern_to_regex(pattern: str) -> str:
    parts = []
    for token in re.finditer(r"([A-Za-z])\1*|.", pattern):
        if token[1] and token[0] not in _FIELD_REGEXES:
            raise ValueError(
                f"Unsupported field {token[0]!r} in date format {pattern!r}"
            )
        parts.append(_FIELD_REGEXES.get(token[0], re.escape(token[0])))
    return rf"^{''.join(parts)}\z"
