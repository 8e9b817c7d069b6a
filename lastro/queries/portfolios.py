"""Queries for the allocation charts and holdings tables of all funds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lastro import schemas
from lastro.functions.dates import ALL_DATES, DateRange
from lastro.operators import conform, dashboard, facts, portfolio
from lastro.plans.history import History
from lastro.queries import sql_terms as sql
from lastro.queries.cleaning import MONTHLY_HOLDINGS_SQL
from lastro.queries.staging import FUNDS_SQL, HOLDINGS_FACT_SQL

MID_2024 = date(2024, 6, 30)
YEAR_2024 = DateRange(date(2024, 1, 1), date(2024, 12, 31))

_PORTFOLIO_TOTAL = "sum(valor_mercado) OVER (PARTITION BY cnpj, data_referencia)"


def allocation_share_by_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each fund's monthly allocation by asset type, as market value and percentage."""
    return portfolio.compute_share_by_type(History(spark, sf_dir).holding_lots)


TYPE_SHARES_SQL = f"""
SELECT *, {sql.round_half_even(f"coalesce(valor_mercado / nullif({_PORTFOLIO_TOTAL}, 0), 0) * 100", 2)} AS percentual
FROM (SELECT cnpj, data_referencia, tipo_ativo,
             {sql.round_half_even("sum(valor_mercado)", 2)} AS valor_mercado
      FROM ({HOLDINGS_FACT_SQL}) GROUP BY ALL)
"""


def allocation_share_by_asset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each position's portfolio weight per fund and date."""
    return portfolio.compute_share_by_asset(History(spark, sf_dir).holdings_fact)


ASSET_SHARES_SQL = f"""
SELECT cnpj, data_referencia, tipo_ativo, emissor, isin,
       {sql.round_half_even("valor_mercado", 2)} AS valor_mercado,
       {sql.round_half_even(f"valor_mercado / {_PORTFOLIO_TOTAL} * 100", 4)} AS percentual
FROM ({HOLDINGS_FACT_SQL})
"""


def latest_holdings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each fund's latest holdings, with their weights and the portfolio total."""
    return portfolio.latest_holdings(History(spark, sf_dir).holdings_fact)


LATEST_HOLDINGS_SQL = f"""
SELECT cnpj, data_referencia, tipo_ativo, emissor, isin,
       {sql.round_half_even("valor_mercado", 2)} AS valor_mercado,
       {sql.round_half_even(f"valor_mercado / {_PORTFOLIO_TOTAL} * 100", 2)} AS percentual,
       {sql.round_half_even(_PORTFOLIO_TOTAL, 2)} AS total
FROM ({HOLDINGS_FACT_SQL})
QUALIFY data_referencia = max(data_referencia) OVER (PARTITION BY cnpj)
"""


def top_holdings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten positions in each fund's latest portfolio, with the portfolio total."""
    return portfolio.get_top_holdings(History(spark, sf_dir).holdings_fact)


TOP_HOLDINGS_SQL = f"""
SELECT cnpj,
       row_number() OVER (PARTITION BY cnpj ORDER BY {sql.round_half_even("valor_mercado", 2)} DESC,
                          isin, emissor, tipo_ativo)::int AS rank_no,
       data_referencia, tipo_ativo, emissor, isin,
       {sql.round_half_even("valor_mercado", 2)} AS valor_mercado,
       {sql.round_half_even(f"valor_mercado / {_PORTFOLIO_TOTAL} * 100", 2)} AS percentual,
       {sql.round_half_even(_PORTFOLIO_TOTAL, 2)} AS total
FROM (SELECT * FROM ({HOLDINGS_FACT_SQL})
      QUALIFY data_referencia = max(data_referencia) OVER (PARTITION BY cnpj))
QUALIFY rank_no <= 10
"""


def holdings_on_date(
    spark: SparkSession, sf_dir: str, day: date = MID_2024
) -> DataFrame:
    """Return each fund's ranked holdings on ``day``, falling back to its latest portfolio."""
    return portfolio.get_holdings_on_date(History(spark, sf_dir).holdings_fact, day)


HOLDINGS_ON_DATE_SQL = f"""
SELECT cnpj,
       row_number() OVER (PARTITION BY cnpj ORDER BY percentual DESC, valor_mercado DESC,
                          isin, emissor, tipo_ativo) AS rank_no,
       data_referencia, data_referencia <> '{MID_2024}' AS is_fallback, tipo_ativo, emissor, isin,
       valor_mercado, percentual
FROM (SELECT * FROM ({ASSET_SHARES_SQL})
      QUALIFY rank() OVER (PARTITION BY cnpj
                           ORDER BY data_referencia <> '{MID_2024}', data_referencia DESC) = 1)
"""


def allocation_timeline(
    spark: SparkSession, sf_dir: str, period: DateRange = ALL_DATES
) -> DataFrame:
    """Build a dense grid of dates and asset types per fund for the stacked allocation chart."""
    return portfolio.build_allocation_timeline(
        allocation_share_by_type(spark, sf_dir), period
    )


ALLOCATION_TIMELINE_SQL = f"""
WITH points AS (
    SELECT cnpj, data_referencia, if(tipo_ativo = '', 'Não classificado', tipo_ativo) AS tipo_ativo,
           sum(percentual) AS percentual
    FROM ({TYPE_SHARES_SQL}) GROUP BY 1, 2, 3)
SELECT cnpj, data_referencia, tipo_ativo, coalesce(percentual, 0) AS percentual
FROM (SELECT DISTINCT cnpj, data_referencia FROM points)
JOIN (SELECT DISTINCT cnpj, tipo_ativo FROM points) USING (cnpj)
LEFT JOIN points USING (cnpj, data_referencia, tipo_ativo)
"""


def top_assets_with_other(
    spark: SparkSession, sf_dir: str, period: DateRange = YEAR_2024
) -> DataFrame:
    """Return weight series for each fund's top eight assets in a period, plus an "other" bucket."""
    return portfolio.get_top_assets_with_other(
        History(spark, sf_dir).holdings_fact, period
    )


TOP_ASSETS_SQL = f"""
WITH shown AS (
    SELECT * FROM ({ASSET_SHARES_SQL})
    QUALIFY year(data_referencia) = 2024
         OR NOT bool_or(year(data_referencia) = 2024) OVER (PARTITION BY cnpj)),
ranked AS (
    SELECT cnpj, isin,
           first(emissor || ' (' || isin || ')'
                 ORDER BY data_referencia, emissor || ' (' || isin || ')') AS label,
           least(row_number() OVER (PARTITION BY cnpj
                                    ORDER BY {sql.round_half_even("sum(percentual)", 4)} DESC, isin),
                 9)::int AS series_no
    FROM shown GROUP BY cnpj, isin),
series AS (
    SELECT DISTINCT cnpj, series_no, if(series_no < 9, isin, NULL) AS isin,
           if(series_no < 9, label, 'Outros') AS label FROM ranked),
points AS (
    SELECT cnpj, series_no, data_referencia, sum(percentual) AS percentual
    FROM shown JOIN ranked USING (cnpj, isin) GROUP BY ALL)
SELECT cnpj, series_no, data_referencia, isin, label, coalesce(percentual, 0) AS percentual
FROM series JOIN (SELECT DISTINCT cnpj, data_referencia FROM shown) USING (cnpj)
LEFT JOIN points USING (cnpj, series_no, data_referencia)
"""


def holdings_report_ptbr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report holdings from the primary filing with display labels and pt-BR number formatting."""
    history = History(spark, sf_dir)
    holdings = conform.monthly_holdings(history.table(schemas.MONTHLY_HOLDING_LINES))
    return dashboard.build_holdings_report(
        facts.filter_long_positions(holdings), history.funds
    )


HOLDINGS_REPORT_SQL = f"""
SELECT cnpj, data_referencia, concat(nome, ' (', cnpj, ')') AS fund_label,
       coalesce(isin, label) AS asset_key, label AS asset_label,
       {sql.format_brl("valor_mercado")} AS value_text,
       coalesce({sql.format_number_ptbr("quantidade", 0)}, '-') AS quantity_text,
       rtrim(rtrim({sql.format_number_ptbr("share", 2)}, '0'), ',') || '%' AS share_text
FROM (SELECT *, valor_mercado / {_PORTFOLIO_TOTAL} * 100 AS share,
             concat(coalesce(emissor, 'Sem emissor'), ' (' || isin || ')') AS label
      FROM ({MONTHLY_HOLDINGS_SQL}) JOIN ({FUNDS_SQL}) USING (cnpj)
      WHERE data_referencia IS NOT NULL AND valor_mercado > 0)
"""
