"""Numeric parsing for filings and rounding for output. Invalid values yield null, not errors."""

import math
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    nanvl,
    nullif,
    regexp_replace,
    rint,
    rtrim,
    substring,
    translate,
    try_divide,
    when,
)

from lastro.functions.columns import ColumnOrName, as_column

# Spark's cast alone would also accept NaN, inf and Java literals such as 1d and 0x1p3.
_NUMBER_PATTERN = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    # Modulo infinity preserves finite values and turns infinities into NaN. Unlike a conditional,
    # it references a potentially expensive ``number`` expression only once.
    return nanvl(as_column(number) % math.inf, lit(None))


def parse_plain_number(text: ColumnOrName) -> Column:
    """Parse a finite number, allowing a sign, decimal point, exponent and whitespace padding."""
    return finite_or_null(_try_cast_double(as_column(text)))


def parse_locale_number(text: ColumnOrName) -> Column:
    """Parse a number, using Brazilian notation if it contains a comma: ``1.234,56`` is 1234.56."""
    text = as_column(text)
    ptbr_number = _try_cast_double(translate(text, ",.", "."))
    return finite_or_null(
        when(text.contains(","), ptbr_number).otherwise(_try_cast_double(text))
    )


def to_long_or_zero(number: ColumnOrName) -> Column:
    """Cast to bigint, truncating toward zero. Return 0 for null or on 64-bit overflow."""
    truncated = as_column(number).try_cast("bigint")
    # No double equals the maximum bigint: the cast returns it only for 2**63, which overflows.
    return coalesce(nullif(truncated, lit(2**63 - 1)), lit(0))


def round_like_numpy(number: ColumnOrName, decimals: int) -> Column:
    """Round a double for publication by scaling, rounding half to even and scaling back.

    Unlike ``round`` and ``bround``, this matches numpy and pandas: 2.675 rounds to 2.68 and
    0.125 to 0.12. The result is never negative zero.
    """
    number = as_column(number)
    scale = 10.0**decimals
    return when(
        F.abs(number) < 2.0**53, rint(number * scale) / scale + 0.0
    ).otherwise(number)


def format_decimal(number: ColumnOrName) -> Column:
    """Format a double as its shortest round-trip string, such as ``912345678.9`` or ``100.0``.

    Scientific notation is used only for nonzero magnitudes below 0.0001 or at least 10^16:
    ``1e-05``, ``1.5e+16``.
    """
    number = as_column(number)
    magnitude = F.abs(number)
    text = number.cast("string")
    unpadded = rtrim(text.try_cast("decimal(38, 21)").cast("string"), lit("0"))
    fixed_point = regexp_replace(unpadded, r"\.$", ".0")
    candidates = (
        format_string(f"%.{decimals}e", number) for decimals in (0, 14, 15, 16)
    )
    scientific = coalesce(
        *(
            when(candidate.try_cast("double") == number, candidate)
            for candidate in candidates
        )
    )
    return (
        when(
            ((magnitude >= 1e-3) & (magnitude < 1e7))
            | (magnitude == 0)
            | (magnitude >= math.inf),
            text,
        )
        .when((magnitude >= 1e-4) & (magnitude < 1e16), fixed_point)
        .when(number.isNotNull(), regexp_replace(scientific, r"\.?0*e", "e"))
    )


def total(number: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(number), lit(0))


def percent_of(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null on division by zero."""
    return try_divide(numerator, denominator) * 100


def relative_change(value: ColumnOrName, baseline: ColumnOrName) -> Column:
    """Return the fractional change from ``baseline``, or null if ``baseline`` is null or 0."""
    return try_divide(value, baseline) - 1


def _try_cast_double(text: Column) -> Column:
    # Fast path: nearly all values end in a digit, and hexadecimal is the only such input the cast
    # would wrongly accept. Skipping the regex for these values cuts parsing cost by a third.
    ends_in_digit = substring(text, -1, 1).isin(*string.digits)
    can_skip_regex = ends_in_digit & ~text.contains("x") & ~text.contains("X")
    return when(can_skip_regex | text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
