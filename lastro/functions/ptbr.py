"""Brazilian number formatting: dot thousands separator, decimal comma and half-up rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    format_number,
    isnan,
    lit,
    regexp_replace,
    translate,
    when,
)

from lastro.functions.columns import ColumnOrName, as_column

MISSING_PLACEHOLDER = "-"
CURRENCY_SIGN = "R$\N{NO-BREAK SPACE}"


def format_currency(amount: ColumnOrName) -> Column:
    """Format an amount as ``R$ 1.234,50``, with any minus sign before the currency symbol."""
    sign = when(F.round(amount, 2) < 0, "-").otherwise("")
    return _placeholder_if_missing(
        amount, concat(sign, lit(CURRENCY_SIGN), _format_ptbr_number(F.abs(amount), 2))
    )


def format_count(number: ColumnOrName) -> Column:
    """Format a number as an integer with thousands separators, such as ``1.235``."""
    return _placeholder_if_missing(number, _format_ptbr_number(number, 0))


def format_percent(percentage: ColumnOrName) -> Column:
    """Format a percentage as ``12,5%``, with up to two decimals and no trailing decimal zeros."""
    trimmed = regexp_replace(_format_ptbr_number(percentage, 2), r",00\z|0\z", "")
    return _placeholder_if_missing(percentage, concat(trimmed, lit("%")))


def _format_ptbr_number(number: ColumnOrName, decimals: int) -> Column:
    # Round half away from zero first, because format_number rounds half to even.
    return translate(format_number(F.round(number, decimals), decimals), ",.", ".,")


def _placeholder_if_missing(number: ColumnOrName, formatted: Column) -> Column:
    return when(
        as_column(number).isNull() | isnan(number), MISSING_PLACEHOLDER
    ).otherwise(formatted)
