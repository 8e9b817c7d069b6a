"""Conform raw filing lines to typed schemas. Each step maps one line to one row without filtering.

``keep`` lists passthrough columns, such as a line ID or file name, which come first in the output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode,
    lit,
    rint,
    when,
)

from lastro.functions.dates import parse_iso_date, parse_spreadsheet_date
from lastro.functions.numbers import (
    parse_locale_number,
    parse_plain_number,
    to_long_or_zero,
)
from lastro.functions.text import (
    filing_fund_id,
    null_if_empty,
    first_non_empty,
    spreadsheet_fund_id,
    null_if_missing,
)
from lastro.schemas import EXCHANGE, EXTRAS, HOLDER_BUCKET_PREFIX, REGULATOR

# Source columns for an asset's issuer and code across portfolio layouts, most specific first.
ISSUER_FIELDS = (
    "emissor",
    "ds_ativo",
    "ds_ativo_exterior",
    "nm_fundo_classe_subclasse_cota",
    "emissor_ligado",
)
CODE_FIELDS = ("cd_isin", "cd_ativo", "cd_ativo_bv_merc")

# Parses a numeric field: ``parse_plain_number``, or ``parse_locale_number`` for decimal commas.
NumberParser = Callable[[str], Column]


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like ``df.where(condition)`` but block predicate pushdown, for newly parsed columns.

    Spark pushes a regular filter below the projection by duplicating the parsing expressions,
    which doubles the scan cost without skipping any data. A generator that emits zero or one row
    is not pushed down.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(1))))).drop("_kept")


def get_passthrough_columns(lines: DataFrame) -> list[str]:
    """Return the ``keep`` columns needed to pass through any extra source columns."""
    return [EXTRAS] if EXTRAS in lines.columns else []


def flatten_extras(df: DataFrame) -> DataFrame:
    """Flatten the struct of extra source columns into trailing top-level columns.

    Blank or colliding names get underscores appended. Collisions are checked case-insensitively,
    matching how Spark resolves column names.
    """
    if EXTRAS not in df.columns:
        return df
    typed_columns = df.drop(EXTRAS).columns
    output_names = typed_columns.copy()
    for header in df.schema[EXTRAS].dataType.names:
        while not header or header.lower() in map(str.lower, output_names):
            header += "_"
        output_names.append(header)
    return df.select(*typed_columns, f"{EXTRAS}.*").toDF(*output_names)


def daily_filings(
    lines: DataFrame, *keep: str, number: NumberParser = parse_plain_number
) -> DataFrame:
    """Conform daily filing lines to the daily schema.

    The filing spec uses decimal points, so values with a decimal comma parse to null. Pass
    ``number=parse_locale_number`` to accept commas.
    """
    return lines.select(
        *keep,
        *_filing_key_columns("data_cotacao"),
        number("vl_total").alias("valor_total"),
        number("vl_quota").alias("valor_cota"),
        number("vl_patrim_liq").alias("patrimonio_liquido"),
        number("captc_dia").alias("captacoes"),
        number("resg_dia").alias("resgates"),
        to_long_or_zero(number("nr_cotst")).alias("numero_cotistas"),
        lit(REGULATOR).alias("fonte"),
    )


def exchange_quotes(df: DataFrame, *keep: str) -> DataFrame:
    """Conform exchange spreadsheet rows to the daily schema, with null flows and holder counts."""
    null_amount = lit(None).cast("double")
    return df.select(
        *keep,
        spreadsheet_fund_id("cnpj_do_fundo").alias("cnpj"),
        parse_spreadsheet_date("data_de_referencia").alias("data_cotacao"),
        null_amount.alias("valor_total"),
        parse_locale_number("valor_da_cota").alias("valor_cota"),
        parse_locale_number("patrimonio_liquido").alias("patrimonio_liquido"),
        null_amount.alias("captacoes"),
        null_amount.alias("resgates"),
        lit(None).cast("bigint").alias("numero_cotistas"),
        lit(EXCHANGE).alias("fonte"),
    )


def monthly_holdings(
    lines: DataFrame, *keep: str, number: NumberParser = parse_plain_number
) -> DataFrame:
    """Parse holdings from the primary monthly filing, preferring the more specific asset type."""
    return lines.select(
        *keep,
        *_filing_key_columns("data_referencia"),
        coalesce(null_if_missing("tp_ativo"), null_if_missing("tp_aplic")).alias(
            "tipo_ativo"
        ),
        null_if_missing("emissor").alias("emissor"),
        null_if_missing("cod_isin").alias("isin"),
        number("vl_merc_pos_final").alias("valor_mercado"),
        number("qt_pos_final").alias("quantidade"),
        lit(REGULATOR).alias("fonte"),
    )


def monthly_holders(
    lines: DataFrame, *keep: str, number: NumberParser = parse_plain_number
) -> DataFrame:
    """Parse holder lines from the primary monthly filing, without summing across holder classes."""
    return lines.select(
        *keep,
        *_filing_key_columns("data_referencia"),
        to_long_or_zero(number("qt_cotistas")).alias("numero_cotistas"),
        number("vl_patrim_liq").alias("patrimonio_liquido"),
        lit(REGULATOR).alias("fonte"),
    )


def portfolio_lines(lines: DataFrame, *keep: str) -> DataFrame:
    """Conform all portfolio layouts to one schema: asset type, issuer, code and market value."""
    return lines.select(
        *keep,
        *_filing_key_columns("data_referencia"),
        coalesce(null_if_empty("tp_ativo"), "tp_aplic").alias("tipo_ativo"),
        first_non_empty(*ISSUER_FIELDS).alias("emissor"),
        first_non_empty(*CODE_FIELDS).alias("isin"),
        parse_locale_number("vl_merc_pos_final").alias("valor_mercado"),
    )


def net_asset_lines(lines: DataFrame, *keep: str) -> DataFrame:
    """Parse month-end net-asset lines from the portfolio archives."""
    return lines.select(
        *keep,
        *_filing_key_columns("data_referencia"),
        parse_locale_number("vl_patrim_liq").alias("patrimonio_liquido"),
    )


def conform_holder_profiles(lines: DataFrame, *keep: str) -> DataFrame:
    """Parse holder profiles, summing each line's buckets and rounding half to even.

    Buckets come from the ``nr_cotst_`` columns, or from the ``holder_buckets`` array when the lines
    were decoded from files with different headers.
    """
    has_bucket_array = "holder_buckets" in lines.columns
    buckets = (
        col("holder_buckets") if has_bucket_array else array(bucket_columns(lines))
    )
    holder_count = aggregate(
        buckets, lit(0.0), lambda acc, x: acc + bucket_holder_count(x)
    )
    return lines.select(
        *keep,
        *_filing_key_columns("data_referencia"),
        to_long_or_zero(rint(holder_count)).alias("numero_cotistas"),
    )


def bucket_columns(profiles: DataFrame) -> list[str]:
    """Return the names of the holder count columns, one per holder type."""
    return [name for name in profiles.columns if name.startswith(HOLDER_BUCKET_PREFIX)]


def bucket_holder_count(bucket: Column) -> Column:
    """Parse a bucket's holder count, treating null and unparseable values as 0."""
    return coalesce(parse_locale_number(bucket), lit(0.0))


def _filing_key_columns(date_alias: str) -> Sequence[Column]:
    return filing_fund_id().alias("cnpj"), parse_iso_date("dt_comptc").alias(date_alias)
