"""Queries for the dimensions and facts of the star schema."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lastro import schemas
from lastro.functions.dates import MonthWindow
from lastro.operators import dimensions, monthly_source
from lastro.operators.summaries import compute_control_totals
from lastro.plans import ingest, star_schema
from lastro.plans.history import History
from lastro.queries import cleaning
from lastro.queries import sql_terms as sql
from lastro.session import for_each_table
from lastro.sinks.datasets import write_parquet
from lastro.sources.tables import read_table
from lastro.storage import materialize, new_scratch_path

log = logging.getLogger(__name__)

MONTHLY_RUN = star_schema.RunSettings(date(2025, 1, 1), months=24)
UPCOMING_RUN_MONTHS = MonthWindow(date(2024, 12, 1), date(2027, 6, 1))


def dim_fundo(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the fund dimension from the manual registry, reporting rejected and malformed IDs."""
    registry = read_table(spark, sf_dir, schemas.REGISTRY)
    return ingest.ingest_registry(registry, new_scratch_path(spark, "registry"))


REGISTERED_FUNDS_SQL = f"""
SELECT * FROM (SELECT * REPLACE ({sql.extract_digits("cnpj")} AS cnpj) FROM fund_registry)
WHERE cnpj <> ''
QUALIFY entry_no = min(entry_no) OVER (PARTITION BY cnpj)
"""
FUNDS_SQL = f"SELECT * EXCLUDE (entry_no) FROM ({REGISTERED_FUNDS_SQL})"
IS_REGISTERED = f"cnpj IN (SELECT cnpj FROM ({FUNDS_SQL}))"


def dim_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the manager, CVM category and ANBIMA class dimensions, numbered in sort order."""
    return dimensions.build_numbered_segments(History(spark, sf_dir).funds)


SEGMENTS_SQL = f"""
WITH funds AS ({FUNDS_SQL})
SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY segment) AS sort_no
FROM (SELECT 'dim_gestora' AS table_name, gestora AS segment FROM funds
      UNION SELECT 'dim_categoria_cvm', categoria_cvm FROM funds
      UNION SELECT 'dim_classe_anbima', classe_anbima FROM funds)
WHERE segment <> ''
"""


def daily_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the full daily fact table: valid quotes from registered funds and the exchange."""
    return History(spark, sf_dir).daily_fact


DAILY_FACT_SQL = f"""
SELECT * FROM (SELECT * EXCLUDE (line_id) FROM ({cleaning.DAILY_FILINGS_SQL}) WHERE {IS_REGISTERED}
               UNION ALL ({cleaning.EXCHANGE_QUOTES_SQL}))
WHERE {cleaning.VALID_QUOTE}
"""


def holdings_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the full holdings fact table: registered funds' long positions, summed per archive."""
    return History(spark, sf_dir).holdings_fact


HOLDINGS_BY_ARCHIVE_SQL = f"""
SELECT cnpj, data_referencia, tipo_ativo, emissor, isin, file_name,
       sum(valor_mercado) AS valor_mercado
FROM ({cleaning.PORTFOLIO_LINES_SQL})
WHERE {IS_REGISTERED} AND data_referencia IS NOT NULL AND valor_mercado > 0
  AND tipo_ativo IS NOT NULL AND emissor IS NOT NULL AND isin IS NOT NULL
GROUP BY ALL
"""
HOLDINGS_FACT_SQL = (
    f"SELECT * EXCLUDE (file_name), 'CVM' AS fonte FROM ({HOLDINGS_BY_ARCHIVE_SQL})"
)


def holders_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the full holders fact table: holder counts and net assets of registered funds."""
    return History(spark, sf_dir).holders_fact


HOLDERS_FACT_SQL = f"""
WITH counts AS (SELECT * FROM ({cleaning.HOLDER_COUNTS_SQL}) WHERE {IS_REGISTERED}),
     amounts AS (SELECT * FROM ({cleaning.NET_ASSETS_SQL}) WHERE {IS_REGISTERED})
SELECT cnpj, data_referencia, numero_cotistas, patrimonio_liquido, 'CVM' AS fonte
FROM counts LEFT JOIN amounts USING (cnpj, data_referencia)
UNION ALL
SELECT cnpj, data_referencia, 0, patrimonio_liquido, 'CVM'
FROM amounts WHERE NOT EXISTS (SELECT * FROM counts)
"""


def first_available_source(
    spark: SparkSession,
    sf_dir: str,
    run_months: MonthWindow = UPCOMING_RUN_MONTHS,
    months: int = 24,
) -> DataFrame:
    """Select the holdings source for each monthly run: the primary filing or a fallback window."""
    history = History(spark, sf_dir)
    table_names = (*monthly_source.PRIMARY_TABLES, *monthly_source.FALLBACK_TABLES)
    raw_tables = {table: history.table(table) for table in table_names}
    calendar = monthly_source.build_source_calendar(
        raw_tables, history.funds, run_months, months
    )
    sources = materialize(calendar, "sources")
    if no_source_count := sources.filter(
        col("source") == monthly_source.NO_SOURCE
    ).count():
        log.warning("No monthly source has data for %d of the runs.", no_source_count)
    return sources


SOURCE_CALENDAR_SQL = f"""
WITH filed AS (
    SELECT 'primary' AS source, {sql.FILE_MONTH} AS file_month
    FROM (SELECT file_name FROM inf_mensal_carteira UNION SELECT file_name FROM inf_mensal_cotistas)
    UNION
    SELECT 'fallback', {sql.FILE_MONTH}
    FROM (SELECT file_name, cnpj FROM ({HOLDINGS_BY_ARCHIVE_SQL})
          UNION SELECT file_name, cnpj FROM ({cleaning.NET_ASSETS_SQL})
          UNION SELECT file_name, {sql.FUND_ID} FROM perfil_mensal
                WHERE {sql.iso_date("dt_comptc")} IS NOT NULL)
    WHERE {IS_REGISTERED}),
runs AS (SELECT (DATE '2024-12-01' + to_months(n::int))::date AS run_month FROM range(31) t(n)),
windows AS (
    SELECT *, (run_month - to_months(skipped_months + 23))::date AS first_month,
           (run_month - to_months(skipped_months))::date AS last_month,
           if(skipped_months = 0, 'primary', 'fallback') AS source
    FROM (SELECT run_month, unnest([0, 3, 4, 5, 6]) AS skipped_months FROM runs)),
chosen AS (
    SELECT * FROM windows w
    WHERE EXISTS (SELECT * FROM filed f
                  WHERE f.source = w.source AND file_month BETWEEN first_month AND last_month)
    QUALIFY skipped_months = min(skipped_months) OVER (PARTITION BY run_month))
SELECT run_month, coalesce(source, 'none') AS source, skipped_months, first_month, last_month
FROM runs LEFT JOIN chosen USING (run_month)
"""


def build_star_schema(
    spark: SparkSession, sf_dir: str, run: star_schema.RunSettings = MONTHLY_RUN
) -> DataFrame:
    """Write a run's seven staging tables from the raw tables and return their control totals."""
    registry = read_table(spark, sf_dir, schemas.REGISTRY)
    star = star_schema.build_star_schema(
        star_schema.make_parquet_line_source(spark, sf_dir), registry, run
    )
    output_dir = new_scratch_path(spark, schemas.STAGING)
    written = for_each_table(
        star.tables(), lambda name, df: write_parquet(df, f"{output_dir}/{name}")
    )
    return compute_control_totals(written).drop("zero_led_ids")
