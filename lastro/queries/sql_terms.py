"""DuckDB expression builders for parsing, rounding and formatting in the SQL queries."""


def extract_digits(expr: str) -> str:
    """Strip non-digit characters, treating null as an empty string."""
    return f"regexp_replace(coalesce({expr}, ''), '[^0-9]', '', 'g')"


FUND_ID = extract_digits("coalesce(nullif(cnpj_fundo_classe, ''), cnpj_fundo)")
FILE_MONTH = (
    r"try_strptime(regexp_extract(file_name, '(\d{6})\.[^.]*$', 1), '%Y%m')::date"
)


def iso_date(expr: str) -> str:
    """Parse a year-month-day date, returning null if invalid."""
    return _parse_date(expr, r"\d{4}-\d\d?-\d\d?", "%Y-%m-%d")


def day_first_date(expr: str) -> str:
    """Parse a day/month/year date, returning null if invalid."""
    return _parse_date(expr, r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y")


def plain_number(expr: str) -> str:
    """Parse a finite number that uses a decimal point, returning null if invalid."""
    regex = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
    parsed = f"try_cast({expr} AS double)"
    return f"if(regexp_full_match({expr}, '{regex}') AND isfinite({parsed}), {parsed}, NULL)"


def locale_number(expr: str) -> str:
    """Parse a finite number that uses a decimal point or comma, returning null if invalid."""
    return plain_number(
        f"if(contains({expr}, ','), translate({expr}, ',.', '.'), {expr})"
    )


def truncated_count(expr: str) -> str:
    """Parse a plain number and truncate it toward zero, defaulting to 0 if invalid."""
    return f"coalesce(try_cast(trunc({plain_number(expr)}) AS bigint), 0)"


def round_half_even(expr: str, scale: int) -> str:
    """Round to ``scale`` decimal places by applying half-even rounding to the scaled double."""
    return f"(round_even(({expr}) * 1e{scale}, 0) / 1e{scale} + 0)"


def month_start(expr: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"date_trunc('month', {expr})::date"


def format_number_ptbr(expr: str, scale: int) -> str:
    """Format a number in pt-BR notation, rounding its decimal value half away from zero."""
    rounded = f"round(({expr})::varchar::decimal(38, 18), {scale})"
    return f"translate(format('{{:,.{scale}f}}', {rounded}::double), ',.', '.,')"


def format_brl(expr: str) -> str:
    """Format an amount as Brazilian reais, preserving nulls."""
    return f"if({expr} < 0, '-', '') || 'R$' || chr(160) || {format_number_ptbr(f'abs({expr})', 2)}"


def _parse_date(expr: str, regex: str, date_format: str) -> str:
    parsed = f"try_strptime({expr}, '{date_format}')::date"
    return f"CASE WHEN regexp_full_match({expr}, '{regex}') THEN {parsed} END"
