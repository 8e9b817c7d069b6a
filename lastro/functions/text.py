"""Column expressions for normalizing fund ids, handling missing values and building report labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    lpad,
    regexp_replace,
    regexp_substr,
    replace,
    url_decode,
    when,
)

from lastro.functions.columns import ColumnOrName, as_column

FUND_ID_DIGITS = 14

# Placeholders that the primary monthly filing uses for missing values in text fields.
MISSING_MARKERS = ("", "N/A", "n/a", "NA", "NaN", "nan", "NULL", "null", "None")

# Default report labels for positions with no issuer or no asset type.
NO_ISSUER = "Sem emissor"
UNCLASSIFIED = "Não classificado"


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null. Values are not trimmed, so whitespace is not empty."""
    text = as_column(text)
    return when(text != "", text)


def first_non_empty(*cols: ColumnOrName) -> Column:
    """Return the first value that is neither null nor empty, or null if there is none."""
    return coalesce(*map(null_if_empty, cols))


def null_if_missing(text: ColumnOrName) -> Column:
    """Convert values that exactly match one of ``MISSING_MARKERS`` to null."""
    text = as_column(text)
    return when(~text.isin(*MISSING_MARKERS), text)


def percent_decode(text: ColumnOrName) -> Column:
    """Decode percent escapes such as ``%3B``. Unlike form decoding, this preserves plus signs."""
    return url_decode(replace(text, lit("+"), lit("%2B")))


def extract_digits(text: ColumnOrName) -> Column:
    """Extract the digits 0-9 without padding. Null or digit-free input gives an empty string."""
    return regexp_replace(coalesce(text, lit("")), r"\D", "")


def filing_fund_id() -> Column:
    """Extract the fund id from a regulatory filing row, preferring the newer column if populated."""
    return extract_digits(coalesce(null_if_empty("cnpj_fundo_classe"), "cnpj_fundo"))


def spreadsheet_fund_id(cell: ColumnOrName) -> Column:
    """Extract the fund id from a spreadsheet cell, restoring leading zeros for numeric cells."""
    numeric_cell = regexp_substr(cell, lit(rf"^\d{{1,{FUND_ID_DIGITS}}}(?=(\.0)?\z)"))
    return coalesce(lpad(numeric_cell, FUND_ID_DIGITS, "0"), extract_digits(cell))


def is_well_formed_id(fund_id: ColumnOrName) -> Column:
    """Check that a normalized fund id has the expected length. Check digits are not validated."""
    return length(fund_id) == FUND_ID_DIGITS


def fund_label(name: ColumnOrName = "nome", fund_id: ColumnOrName = "cnpj") -> Column:
    """Format a fund as ``name (id)``, treating a null name as empty."""
    return concat(coalesce(name, lit("")), _in_parentheses(fund_id))


def asset_label(
    issuer: ColumnOrName = "emissor", code: ColumnOrName = "isin"
) -> Column:
    """Format an asset as ``issuer (code)``, or just the issuer if it has no code."""
    return concat_ws(
        "",
        first_non_empty(issuer, lit(NO_ISSUER)),
        _in_parentheses(null_if_empty(code)),
    )


def asset_key(issuer: ColumnOrName = "emissor", code: ColumnOrName = "isin") -> Column:
    """Return the key that identifies an asset over time: its code, falling back to its label."""
    return coalesce(null_if_empty(code), asset_label(issuer, code))


def asset_type_label(asset_type: ColumnOrName = "tipo_ativo") -> Column:
    """Return the asset type, or ``UNCLASSIFIED`` if it is null or empty."""
    return first_non_empty(asset_type, lit(UNCLASSIFIED))


def _in_parentheses(text: ColumnOrName) -> Column:
    return concat(lit(" ("), text, lit(")"))
