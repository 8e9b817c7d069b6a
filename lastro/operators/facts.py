"""Build the three fact tables: daily quotes, monthly holdings and monthly holders.

Inputs are typed rows from :mod:`lastro.operators.conform`. ``funds`` is the watchlist, or None for
the whole market. The watchlist filter is applied first so that, when Spark can broadcast it, only
the fund id is parsed for rows of other funds.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, max_by, try_sum

from lastro.operators.conform import filter_without_pushdown
from lastro.operators.dimensions import filter_registered_funds, with_fund_attributes
from lastro.schemas import (
    ASSET_KEY,
    FUND_ATTRIBUTES,
    FUND_DAY_KEY,
    PORTFOLIO_KEY,
    REGULATOR,
)

QUOTE_VALUE_COLUMNS = (
    "valor_cota",
    "patrimonio_liquido",
    "captacoes",
    "resgates",
    "numero_cotistas",
)


def filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a date, a positive NAV and non-null net assets (even zero or negative)."""
    return filter_without_pushdown(quotes, _is_valid_quote())


def filter_valid_quotes_with_id(quotes: DataFrame) -> DataFrame:
    """Keep valid quotes with a non-empty fund id."""
    return filter_without_pushdown(quotes, _is_valid_quote() & (col("cnpj") != ""))


def daily_fact(
    filings: DataFrame, exchange_quotes: DataFrame | None, funds: DataFrame | None
) -> DataFrame:
    """Union the valid quotes from registered funds' filings with all valid exchange quotes.

    Rows are not deduplicated: a fund-day that is repeated, refiled or in both sources has several
    rows.
    """
    fact = filter_valid_quotes(filter_registered_funds(filings, funds))
    if exchange_quotes is None:
        return fact
    return fact.unionByName(
        filter_valid_quotes(exchange_quotes), allowMissingColumns=True
    )


def build_enriched_daily_fact(
    filings: DataFrame, exchange_quotes: DataFrame, funds: DataFrame
) -> DataFrame:
    """Build :func:`daily_fact` with fund attributes, added by the join that applies the watchlist."""
    enriched_filings = with_fund_attributes(
        filings, funds, *FUND_ATTRIBUTES, how="inner"
    )
    enriched_exchange = with_fund_attributes(exchange_quotes, funds, *FUND_ATTRIBUTES)
    return daily_fact(enriched_filings, enriched_exchange, None)


def current_quotes(filings: DataFrame) -> DataFrame:
    """Deduplicate valid quotes, keeping the highest ``line_id`` for each fund and day.

    The result has at most one row per fund and day, so windows partitioned by fund are safe from
    skew regardless of how many lines a fund filed.
    """
    return (
        filter_valid_quotes_with_id(filings)
        .groupBy(*FUND_DAY_KEY)
        .agg(
            F.max("line_id").alias("line_id"),
            *(
                max_by(column, "line_id").alias(column)
                for column in QUOTE_VALUE_COLUMNS
            ),
            count("*").alias("versions"),
        )
    )


def filter_long_positions(lines: DataFrame) -> DataFrame:
    """Keep holdings lines with a fund id, a date and a positive market value."""
    return filter_without_pushdown(lines, _is_long_position())


def filter_valid_positions(lines: DataFrame) -> DataFrame:
    """Keep long positions with a non-null asset type, issuer and code."""
    return filter_without_pushdown(
        lines, reduce(and_, map(isnotnull, ASSET_KEY), _is_long_position())
    )


def filter_valid_net_assets(lines: DataFrame) -> DataFrame:
    """Keep net-asset lines with a fund id, a date and a non-null value of any sign."""
    return filter_without_pushdown(
        lines, _has_fund_and_date() & col("patrimonio_liquido").isNotNull()
    )


def filter_valid_profiles(lines: DataFrame) -> DataFrame:
    """Keep holder profiles with a fund id and a date."""
    return filter_without_pushdown(lines, _has_fund_and_date())


def sum_holdings_by_archive(
    lines: DataFrame, funds: DataFrame | None, *, keep_undescribed: bool = False
) -> DataFrame:
    """Sum the lots of each long position within its archive. Shorts are dropped, not netted.

    Positions without a type, issuer or code are also dropped, unless ``keep_undescribed`` is set.
    """
    registered = filter_registered_funds(lines, funds)
    positions = (
        filter_long_positions(registered)
        if keep_undescribed
        else filter_valid_positions(registered)
    )
    return positions.groupBy(*PORTFOLIO_KEY, *ASSET_KEY, "file_name").agg(
        F.sum("valor_mercado").alias("valor_mercado")
    )


def holdings_fact(
    lines: DataFrame, funds: DataFrame | None, *, keep_undescribed: bool = False
) -> DataFrame:
    """Build the holdings fact from portfolio archives, with one row per position and archive."""
    positions = sum_holdings_by_archive(lines, funds, keep_undescribed=keep_undescribed)
    return positions.drop("file_name").withColumn("fonte", lit(REGULATOR))


def sum_net_assets_by_archive(lines: DataFrame) -> DataFrame:
    """Sum each fund's month-end net assets within each archive."""
    return (
        filter_valid_net_assets(lines)
        .groupBy("file_name", *PORTFOLIO_KEY)
        .agg(F.sum("patrimonio_liquido").alias("patrimonio_liquido"))
    )


def sum_holder_counts(profiles: DataFrame) -> DataFrame:
    """Sum holder counts by fund and date across all valid profile lines."""
    return (
        filter_valid_profiles(profiles)
        .groupBy(*PORTFOLIO_KEY)
        .agg(try_sum("numero_cotistas").alias("numero_cotistas"))
    )


def holders_fact(
    profiles: DataFrame, net_asset_lines: DataFrame, funds: DataFrame | None
) -> DataFrame:
    """Build the holders fact by left-joining holder counts to net assets on fund and exact date.

    Net assets without a matching holder count are dropped. If no registered fund has a valid
    profile, the net assets are instead returned with a holder count of 0.
    """
    net_assets = sum_net_assets_by_archive(net_asset_lines)
    if filter_registered_funds(filter_valid_profiles(profiles), funds).isEmpty():
        fact = net_assets.withColumn("numero_cotistas", lit(0).cast("bigint"))
    else:
        fact = sum_holder_counts(profiles).join(net_assets, list(PORTFOLIO_KEY), "left")
    return filter_registered_funds(fact, funds).select(
        *PORTFOLIO_KEY,
        "numero_cotistas",
        "patrimonio_liquido",
        lit(REGULATOR).alias("fonte"),
    )


def build_primary_holdings_fact(
    holdings: DataFrame, funds: DataFrame | None
) -> DataFrame:
    """Build the holdings fact from the primary monthly filing's long positions, unaggregated."""
    return filter_without_pushdown(
        filter_registered_funds(holdings, funds), col("valor_mercado") > 0
    )


def build_primary_holders_fact(
    holders: DataFrame, funds: DataFrame | None
) -> DataFrame:
    """Build the holders fact from the primary monthly filing's dated lines, unaggregated."""
    return filter_without_pushdown(
        filter_registered_funds(holders, funds), col("data_referencia").isNotNull()
    )


def _is_valid_quote() -> Column:
    return (
        col("data_cotacao").isNotNull()
        & (col("valor_cota") > 0)
        & col("patrimonio_liquido").isNotNull()
    )


def _has_fund_and_date() -> Column:
    return (col("cnpj") != "") & col("data_referencia").isNotNull()


def _is_long_position() -> Column:
    return _has_fund_and_date() & (col("valor_mercado") > 0)
