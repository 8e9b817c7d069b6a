"""Queries for fund returns, risk and flows across the market."""

from pyspark.sql import DataFrame, SparkSession

from lastro.analytics import performance, risk
from lastro.operators import series
from lastro.plans.history import History
from lastro.queries import sql_terms as sql
from lastro.queries.cleaning import CURRENT_QUOTES_SQL
from lastro.queries.staging import FUNDS_SQL

QUOTE_RETURNS_SQL = f"""
SELECT *, valor_cota / lag(valor_cota) OVER days - 1 AS day_return,
       lag(patrimonio_liquido) OVER days AS weight,
       1 - valor_cota / max(valor_cota) OVER days AS drawdown
FROM ({CURRENT_QUOTES_SQL}) WINDOW days AS (PARTITION BY cnpj ORDER BY data_cotacao)
"""


def fund_monthly_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the monthly close, return and flows for each fund."""
    return performance.compute_monthly_performance(
        History(spark, sf_dir).current_quotes
    )


MONTHLY_PERFORMANCE_SQL = f"""
WITH closes AS (
    SELECT cnpj, {sql.month_start("data_cotacao")} AS report_month, count(*) AS quote_days,
           max(data_cotacao) AS close_date, last(valor_cota ORDER BY data_cotacao) AS valor_cota,
           last(patrimonio_liquido ORDER BY data_cotacao) AS patrimonio_liquido,
           last(numero_cotistas ORDER BY data_cotacao) AS numero_cotistas,
           coalesce(sum(captacoes), 0) AS captacoes, coalesce(sum(resgates), 0) AS resgates
    FROM ({CURRENT_QUOTES_SQL}) GROUP BY 1, 2)
SELECT c.*, (c.valor_cota / p.valor_cota - 1) * 100 AS return_pct
FROM closes c LEFT JOIN closes p
  ON p.cnpj = c.cnpj AND p.report_month = c.report_month - INTERVAL 1 MONTH
"""


def manager_league_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank managers by net assets each month, including their market share and flows."""
    history = History(spark, sf_dir)
    monthly = performance.compute_monthly_performance(history.current_quotes)
    return performance.rank_managers(monthly, history.funds)


MANAGER_LEAGUE_SQL = f"""
SELECT *,
       CASE WHEN sum(patrimonio_liquido) OVER market > 0
            THEN patrimonio_liquido / sum(patrimonio_liquido) OVER market * 100 END AS share_pct,
       rank() OVER (market ORDER BY {sql.round_half_even("patrimonio_liquido", 2)} DESC) AS rank_no
FROM (SELECT report_month, gestora, count(*) AS funds,
             sum(patrimonio_liquido) AS patrimonio_liquido, sum(captacoes) AS captacoes,
             sum(resgates) AS resgates
      FROM ({MONTHLY_PERFORMANCE_SQL}) JOIN ({FUNDS_SQL}) USING (cnpj) GROUP BY ALL)
WINDOW market AS (PARTITION BY report_month)
"""


def peer_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank funds by monthly return within each ANBIMA class."""
    history = History(spark, sf_dir)
    monthly = performance.compute_monthly_performance(history.current_quotes)
    return performance.rank_peers(monthly, history.funds)


PEER_RANKING_SQL = f"""
SELECT cnpj, report_month, classe_anbima, return_pct, count(*) OVER peer_group AS peers,
       rank() OVER (peer_group ORDER BY {sql.round_half_even("return_pct", 8)} DESC) AS rank_no,
       median(return_pct) OVER peer_group AS peer_median_pct
FROM ({MONTHLY_PERFORMANCE_SQL}) JOIN ({FUNDS_SQL}) USING (cnpj)
WHERE return_pct IS NOT NULL AND classe_anbima <> ''
WINDOW peer_group AS (PARTITION BY report_month, classe_anbima)
"""


def fund_risk_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each fund's total return, volatility and maximum drawdown over its full history."""
    return risk.compute_risk_profiles(History(spark, sf_dir).current_quotes)


RISK_PROFILES_SQL = f"""
SELECT cnpj, count(*) AS quote_days, min(data_cotacao) AS first_date,
       max(data_cotacao) AS last_date,
       arg_max(valor_cota, data_cotacao) / arg_min(valor_cota, data_cotacao) - 1 AS total_return,
       stddev_samp(day_return) * sqrt(252) AS volatility, max(drawdown) AS max_drawdown,
       first(data_cotacao ORDER BY drawdown DESC, data_cotacao) AS trough_date
FROM ({QUOTE_RETURNS_SQL}) GROUP BY cnpj
"""


def rolling_risk_return(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute trailing one-month volatility and twelve-month return per fund and day."""
    return risk.compute_rolling_risk_return(History(spark, sf_dir).current_quotes)


ROLLING_RISK_RETURN_SQL = f"""
WITH quotes AS ({QUOTE_RETURNS_SQL})
SELECT q.cnpj, q.data_cotacao,
       CASE WHEN count(q.day_return) OVER recent = 21
            THEN stddev_samp(q.day_return) OVER recent * sqrt(252) END AS volatility_21,
       base.data_cotacao AS base_date, q.valor_cota / base.valor_cota - 1 AS return_12m
FROM quotes q ASOF LEFT JOIN quotes base
  ON q.cnpj = base.cnpj AND (q.data_cotacao - INTERVAL 1 YEAR)::date >= base.data_cotacao
WINDOW recent AS (PARTITION BY q.cnpj ORDER BY q.data_cotacao ROWS 20 PRECEDING)
"""


def category_return_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compound asset-weighted daily returns into a performance index for each fund category."""
    history = History(spark, sf_dir)
    returns = performance.get_valid_returns(history.current_quotes, history.funds)
    return performance.compute_category_index(returns)


USABLE_RETURNS_SQL = f"""
SELECT * FROM ({QUOTE_RETURNS_SQL}) JOIN ({FUNDS_SQL}) USING (cnpj)
WHERE weight > 0 AND day_return BETWEEN -0.5 AND 0.5
"""
CATEGORY_INDEX_SQL = f"""
SELECT *, 100 * product(1 + day_return) OVER (PARTITION BY categoria_cvm ORDER BY data_cotacao)
          AS index_level
FROM (SELECT categoria_cvm, data_cotacao, count(*) AS funds,
             sum(weight * day_return) / sum(weight) AS day_return
      FROM ({USABLE_RETURNS_SQL}) GROUP BY ALL)
"""


def fund_category_beta(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Regress each fund's daily returns on its category index to get alpha, beta and R-squared."""
    history = History(spark, sf_dir)
    returns = performance.get_valid_returns(history.current_quotes, history.funds)
    return performance.compute_category_betas(returns)


CATEGORY_BETAS_SQL = f"""
SELECT cnpj, count(*) AS observations, regr_intercept(f.day_return, c.day_return) AS alpha,
       regr_slope(f.day_return, c.day_return) AS beta,
       corr(f.day_return, c.day_return) ** 2 AS r_squared
FROM ({USABLE_RETURNS_SQL}) f JOIN ({CATEGORY_INDEX_SQL}) c
  ON f.data_cotacao = c.data_cotacao AND f.categoria_cvm IS NOT DISTINCT FROM c.categoria_cvm
GROUP BY cnpj
HAVING count(*) >= 20 AND count(DISTINCT f.day_return) > 1 AND count(DISTINCT c.day_return) > 1
"""


def detect_quote_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect outliers in each fund's daily NAV returns, such as decimal point errors."""
    return risk.quote_anomalies(History(spark, sf_dir).current_quotes)


QUOTE_ANOMALIES_SQL = f"""
SELECT cnpj, data_cotacao, valor_cota, day_return, deviation / spread AS score
FROM (SELECT *, median(abs(deviation)) OVER (PARTITION BY cnpj) AS spread,
             count(day_return) OVER (PARTITION BY cnpj) AS n
      FROM (SELECT *, day_return - median(day_return) OVER (PARTITION BY cnpj) AS deviation
            FROM ({QUOTE_RETURNS_SQL})))
WHERE n >= 20 AND spread >= 1e-12 AND abs(deviation / spread) > 10
"""


def approx_return_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate the median and tail quantiles of daily returns per fund category and month."""
    history = History(spark, sf_dir)
    returns = series.compute_daily_returns(history.registered_quotes)
    return performance.compute_return_quantiles(returns, history.funds)
