"""Queries for the dashboard's fund list, summaries and time series."""

from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lastro.functions.dates import DateRange
from lastro.operators import dashboard, documents, series
from lastro.operators.dimensions import filter_registered_funds
from lastro.plans.history import History
from lastro.queries import portfolios, staging
from lastro.queries import sql_terms as sql
from lastro.schemas import FUND_DAY_KEY, PORTFOLIO_KEY

GENERATED_AT = datetime(2025, 1, 1, 5, tzinfo=timezone.utc)
LARGEST_FUND = "00731954000954"
SEARCHES = (" ACOES ", "crédito", "0009", "00.731", "zzz", "")
PERIODS = (
    DateRange(date(2024, 1, 1), date(2024, 6, 30)),
    DateRange(start=date(2024, 7, 1)),
    DateRange(end=date(2023, 12, 31)),
    DateRange(end=date(2024, 2, 1)).with_start(date(2024, 3, 15)),
)

_DAILY_ORDER = (
    "data_cotacao, fonte, valor_cota, patrimonio_liquido, numero_cotistas NULLS FIRST"
)
_HOLDERS_ORDER = "data_referencia, numero_cotistas, patrimonio_liquido NULLS FIRST"
_IS_LAST_ROW = "row_number() OVER (PARTITION BY cnpj ORDER BY {}) = count(*) OVER (PARTITION BY cnpj)"


def daily_returns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build each registered fund's published daily series, including daily returns."""
    return series.compute_daily_returns(History(spark, sf_dir).registered_quotes)


DAILY_RETURNS_SQL = f"""
SELECT cnpj, row_number() OVER days AS seq, data_cotacao,
       {sql.round_half_even("valor_cota", 6)} AS valor_cota,
       {sql.round_half_even("patrimonio_liquido", 2)} AS patrimonio_liquido,
       coalesce(numero_cotistas, 0) AS numero_cotistas,
       {sql.round_half_even("coalesce(valor_cota / lag(valor_cota) OVER days - 1, 0) * 100", 4)}
       AS retorno_pct
FROM ({staging.DAILY_FACT_SQL}) WHERE {staging.IS_REGISTERED}
WINDOW days AS (PARTITION BY cnpj ORDER BY {_DAILY_ORDER})
"""


def holders_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build each registered fund's published monthly series of holder counts and net assets."""
    return series.build_holders_series(History(spark, sf_dir).holders_fact)


HOLDERS_SERIES_SQL = f"""
SELECT cnpj, row_number() OVER (PARTITION BY cnpj ORDER BY {_HOLDERS_ORDER}) AS seq,
       data_referencia, numero_cotistas,
       {sql.round_half_even("coalesce(patrimonio_liquido, 0)", 2)} AS patrimonio_liquido
FROM ({staging.HOLDERS_FACT_SQL})
"""


def latest_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest valid daily quote for each registered fund."""
    history = History(spark, sf_dir)
    return filter_registered_funds(
        series.latest_snapshot(history.market_quotes), history.funds
    )


LATEST_SNAPSHOT_SQL = f"""
SELECT cnpj, data_cotacao, {sql.round_half_even("valor_cota", 6)} AS valor_cota,
       {sql.round_half_even("patrimonio_liquido", 2)} AS patrimonio_liquido, numero_cotistas
FROM (SELECT * FROM ({staging.DAILY_FACT_SQL}) WHERE {staging.IS_REGISTERED}
      QUALIFY {_IS_LAST_ROW.format(_DAILY_ORDER)})
"""


def latest_holders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest monthly holder count and net assets for each registered fund."""
    return series.get_latest_holders(History(spark, sf_dir).holders_fact)


LATEST_HOLDERS_SQL = f"""
SELECT cnpj, data_referencia, numero_cotistas,
       {sql.round_half_even("patrimonio_liquido", 2)} AS patrimonio_liquido
FROM (SELECT * FROM ({staging.HOLDERS_FACT_SQL}) QUALIFY {_IS_LAST_ROW.format(_HOLDERS_ORDER)})
"""


def ordered_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Nest the daily and holder series as date-ordered arrays, one row per fund."""
    history = History(spark, sf_dir)
    return documents.nest_series(
        history.funds,
        daily=documents.daily_records(history.registered_quotes),
        cotistas=documents.build_holder_records(history.holders_fact),
    )


NESTED_SERIES_SQL = f"""
SELECT cnpj, coalesce(daily, []) AS daily, coalesce(cotistas, []) AS cotistas
FROM ({staging.FUNDS_SQL})
LEFT JOIN (SELECT cnpj, list(struct_pack(data := data_cotacao::varchar, valor_cota,
                  patrimonio_liquido, numero_cotistas, retorno_pct) ORDER BY seq) AS daily
           FROM ({DAILY_RETURNS_SQL}) GROUP BY cnpj) USING (cnpj)
LEFT JOIN (SELECT cnpj, list(struct_pack(data := data_referencia::varchar, numero_cotistas,
                  patrimonio_liquido) ORDER BY seq) AS cotistas
           FROM ({HOLDERS_SERIES_SQL}) GROUP BY cnpj) USING (cnpj)
"""


def ordered_series_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Nest the daily and holder series as date-ordered arrays, one row per fund and year."""
    history = History(spark, sf_dir)
    return documents.nest_series_by_year(
        daily=documents.daily_records(history.registered_quotes),
        cotistas=documents.build_holder_records(history.holders_fact),
    )


YEARLY_SERIES_SQL = f"""
SELECT cnpj, year, [r FOR r IN daily IF r.data[:4]::int = year] AS daily,
       [r FOR r IN cotistas IF r.data[:4]::int = year] AS cotistas
FROM (SELECT *, unnest(list_distinct([r.data[:4]::int FOR r IN daily]
                                     || [r.data[:4]::int FOR r IN cotistas])) AS year
      FROM ({NESTED_SERIES_SQL}))
"""


def fund_index(
    spark: SparkSession, sf_dir: str, generated_at: datetime = GENERATED_AT
) -> DataFrame:
    """Build the dashboard index with each fund's attributes, document path and record counts."""
    index_df = documents.build_fund_index(History(spark, sf_dir).countable_facts)
    return index_df.withColumn(
        "generated_at", lit(documents.format_timestamp(generated_at))
    )


FUND_INDEX_SQL = f"""
SELECT cnpj, row_number() OVER (ORDER BY entry_no) AS list_no, f.* EXCLUDE (cnpj, entry_no),
       'funds/' || cnpj || '.json' AS dataset_path,
       coalesce(daily.n, 0) AS daily_records, coalesce(holders.n, 0) AS cotistas_records,
       cnpj IN (SELECT cnpj FROM ({staging.HOLDINGS_FACT_SQL})) AS has_carteira,
       '2025-01-01T05:00:00Z' AS generated_at
FROM ({staging.REGISTERED_FUNDS_SQL}) f
LEFT JOIN (SELECT cnpj, count(*) AS n FROM ({staging.DAILY_FACT_SQL}) GROUP BY cnpj) daily
  USING (cnpj)
LEFT JOIN (SELECT cnpj, count(*) AS n FROM ({staging.HOLDERS_FACT_SQL}) GROUP BY cnpj) holders
  USING (cnpj)
"""


def fund_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each fund's name, description and latest metrics in Brazilian number format."""
    history = History(spark, sf_dir)
    return dashboard.build_fund_summaries(
        history.funds, history.market_quotes, history.holders_fact
    )


FUND_SUMMARY_SQL = f"""
SELECT cnpj, coalesce(nullif(nome, ''), cnpj) AS title,
       concat_ws(' · ', cnpj, coalesce(nullif(categoria_cvm, ''), '-'),
                 coalesce(nullif(gestora, ''), '-')) AS subtitle,
       coalesce(data_cotacao::varchar, '-') AS date_text,
       coalesce({sql.format_brl("valor_cota")}, '-') AS nav_text,
       coalesce({sql.format_brl("s.patrimonio_liquido")}, '-') AS net_assets_text,
       coalesce({sql.format_number_ptbr("coalesce(h.numero_cotistas, s.numero_cotistas)", 0)}, '-')
       AS holders_text
FROM ({staging.FUNDS_SQL})
LEFT JOIN ({LATEST_SNAPSHOT_SQL}) s USING (cnpj) LEFT JOIN ({LATEST_HOLDERS_SQL}) h USING (cnpj)
"""


def series_date_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute date coverage per fund and series, used for date filter bounds and options."""
    facts = History(spark, sf_dir).countable_facts
    dates_by_series = {
        "daily": facts.quotes.select(*FUND_DAY_KEY),
        "cotistas": facts.holders.select(*PORTFOLIO_KEY),
        "holdings": facts.holdings.select(*PORTFOLIO_KEY),
    }
    return series.compute_date_coverage(facts.funds, dates_by_series)


DATE_COVERAGE_SQL = f"""
SELECT cnpj, series, count(filed) AS date_count, min(filed) AS first_date, max(filed) AS last_date,
       coalesce(list(filed ORDER BY filed) FILTER (filed IS NOT NULL), []) AS dates
FROM (SELECT cnpj, unnest(['daily', 'cotistas', 'holdings']) AS series FROM ({staging.FUNDS_SQL}))
LEFT JOIN (SELECT cnpj, 'daily' AS series, data_cotacao AS filed FROM ({staging.DAILY_FACT_SQL})
           UNION SELECT cnpj, 'cotistas', data_referencia FROM ({staging.HOLDERS_FACT_SQL})
           UNION SELECT cnpj, 'holdings', data_referencia FROM ({staging.HOLDINGS_FACT_SQL}))
  USING (cnpj, series)
GROUP BY cnpj, series
"""


def filter_date_range(
    spark: SparkSession, sf_dir: str, periods: Sequence[DateRange] = PERIODS
) -> DataFrame:
    """Filter every fund's daily series to each period, preserving the published returns."""
    returns_df = daily_returns(spark, sf_dir).drop(
        "patrimonio_liquido", "numero_cotistas"
    )
    return dashboard.filter_by_date_ranges(returns_df, "data_cotacao", periods)


RETURNS_IN_PERIODS_SQL = f"""
SELECT range_no, cnpj, seq, data_cotacao, valor_cota, retorno_pct
FROM ({DAILY_RETURNS_SQL})
JOIN (VALUES (1, DATE '2024-01-01', DATE '2024-06-30'), (2, DATE '2024-07-01', DATE 'infinity'),
             (3, DATE '-infinity', DATE '2023-12-31'), (4, DATE '2024-03-15', DATE '2024-03-15'))
     periods(range_no, first_day, last_day) ON data_cotacao BETWEEN first_day AND last_day
"""


def lookup_fund(
    spark: SparkSession, sf_dir: str, fund_id: str = LARGEST_FUND
) -> DataFrame:
    """Return all records the dashboard plots for a fund, or no rows for an unregistered ID."""
    return dashboard.get_fund_records(History(spark, sf_dir).dashboard_facts, fund_id)


FUND_RECORDS_SQL = f"""
SELECT cnpj, series, coalesce(data_cotacao, data_referencia) AS record_date, tipo_ativo, emissor,
       isin, numero_cotistas, amount, coalesce(retorno_pct, percentual) AS pct
FROM (SELECT *, 'daily' AS series, valor_cota AS amount FROM ({DAILY_RETURNS_SQL})
      UNION ALL BY NAME
      SELECT *, 'cotistas' AS series, patrimonio_liquido AS amount FROM ({HOLDERS_SERIES_SQL})
      UNION ALL BY NAME
      SELECT *, 'carteira_por_tipo' AS series, valor_mercado AS amount
      FROM ({portfolios.TYPE_SHARES_SQL})
      UNION ALL BY NAME
      SELECT *, 'carteira_por_ativo' AS series, valor_mercado AS amount
      FROM ({portfolios.ASSET_SHARES_SQL}))
WHERE cnpj = '{LARGEST_FUND}'
"""


def search_funds(
    spark: SparkSession, sf_dir: str, search_terms: Sequence[str] = SEARCHES
) -> DataFrame:
    """Find registered funds matching each search term by name or ID, ignoring case and accents."""
    return dashboard.search_funds(History(spark, sf_dir).funds, search_terms)


SEARCH_HITS_SQL = f"""
SELECT search_no, cnpj, nome
FROM ({staging.FUNDS_SQL})
JOIN (VALUES (1, 'acoes'), (2, 'credito'), (3, '0009'), (4, '00.731'), (5, 'zzz'), (6, ''))
     searches(search_no, term)
  ON contains(lower(strip_accents(coalesce(nome, ''))), term) OR contains(cnpj, term)
"""
