"""Queries for the curated layer and the reports by category, manager and report group."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lastro import schemas
from lastro.analytics.holders import compute_holder_mix
from lastro.operators import curated
from lastro.plans import publish, refresh, versions
from lastro.plans.history import History
from lastro.queries import sql_terms as sql
from lastro.queries.staging import DAILY_FACT_SQL, FUNDS_SQL
from lastro.session import run_concurrently
from lastro.storage import job_scratch, new_scratch_path


def enrich_quotes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join daily quotes with fund attributes into a denormalized reporting table."""
    return curated.enriched_quotes(History(spark, sf_dir).attributed_quotes, None)


ENRICHED_QUOTES_SQL = f"""
SELECT cnpj, data_cotacao, valor_cota, patrimonio_liquido, fonte, funds.* EXCLUDE (cnpj)
FROM ({DAILY_FACT_SQL}) LEFT JOIN ({FUNDS_SQL}) funds USING (cnpj)
"""


def curated_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily mean NAV and total net assets per CVM category on demand."""
    return curated.aggregate_by_segment(
        History(spark, sf_dir).attributed_quotes, None, "categoria_cvm"
    )


CATEGORY_DAYS_SQL = f"""
SELECT data_cotacao, categoria_cvm, avg(valor_cota) AS valor_cota,
       sum(patrimonio_liquido) AS patrimonio_liquido
FROM ({ENRICHED_QUOTES_SQL}) GROUP BY ALL
"""


def build_curated_layer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the three curated CSV datasets and return their union."""
    with job_scratch():
        tables = refresh.build_curated_tables(
            History(spark, sf_dir).attributed_quotes, None
        )
        written = publish.write_layer(
            tables, new_scratch_path(spark, "layers"), schemas.CURATED
        )
    labeled_dfs = (
        df.select(lit(table).alias("table_name"), "*").withColumnRenamed(
            schemas.CURATED_TABLES[table], "segment"
        )
        for table, df in written.items()
    )
    return reduce(DataFrame.union, labeled_dfs)


SEGMENT_DAYS_SQL = f"""
WITH quotes AS ({ENRICHED_QUOTES_SQL})
SELECT table_name, data_cotacao, segment, avg(valor_cota) AS valor_cota,
       sum(patrimonio_liquido) AS patrimonio_liquido
FROM (SELECT 'curated_cotas_por_categoria' AS table_name, categoria_cvm AS segment, * FROM quotes
      UNION ALL SELECT 'curated_cotas_por_gestora', gestora, * FROM quotes
      UNION ALL SELECT 'curated_cotas_por_grupo_looker', grupo_looker, * FROM quotes)
GROUP BY ALL
"""


def compare_curated_versions(
    spark: SparkSession,
    sf_dir: str,
    old_run: date = date(2024, 12, 1),
    new_run: date = date(2025, 1, 1),
    output: str | None = None,
) -> DataFrame:
    """Write versioned curated tables for two runs and return the rows that differ."""
    history = History(spark, sf_dir)
    output_dir = output or new_scratch_path(spark, "versions")
    raw_tables = history.table(schemas.DAILY_LINES), history.table(
        schemas.EXCHANGE_ROWS
    )
    write = partial(versions.write_version, *raw_tables, history.funds)
    run_concurrently(
        spark,
        *(partial(write, run_date, output_dir) for run_date in {old_run, new_run}),
    )
    old_df, new_df = (
        versions.read_version(spark, output_dir, run_date)
        for run_date in (old_run, new_run)
    )
    return versions.compare_versions(old_df, new_df)


def _version_sql(run_date: str) -> str:
    cutoff_filter = f"epoch(landed_at) < epoch(DATE '{run_date}' + 1)"
    return f"""
    WITH inf_diario AS (
        FROM main.inf_diario WHERE {cutoff_filter}
        AND {sql.FILE_MONTH} BETWEEN DATE '{run_date}' - INTERVAL 23 MONTH AND DATE '{run_date}'),
    b3_planilhas AS (FROM main.b3_planilhas WHERE {cutoff_filter})
    FROM ({SEGMENT_DAYS_SQL})"""


VERSION_CHANGES_SQL = f"""
SELECT coalesce(o.table_name, n.table_name) AS table_name,
       coalesce(o.data_cotacao, n.data_cotacao) AS data_cotacao,
       coalesce(o.segment, n.segment) AS segment,
       CASE WHEN o.table_name IS NULL THEN 'added' WHEN n.table_name IS NULL THEN 'removed'
            WHEN abs(o.valor_cota - n.valor_cota) > 1e-9 * greatest(o.valor_cota, n.valor_cota)
              OR abs(o.patrimonio_liquido - n.patrimonio_liquido)
                 > 1e-9 * greatest(abs(o.patrimonio_liquido), abs(n.patrimonio_liquido))
            THEN 'restated' END AS change_kind,
       o.valor_cota AS old_nav, n.valor_cota AS new_nav,
       o.patrimonio_liquido AS old_net_assets, n.patrimonio_liquido AS new_net_assets
FROM ({_version_sql("2024-12-01")}) o FULL JOIN ({_version_sql("2025-01-01")}) n
  ON o.table_name = n.table_name AND o.data_cotacao = n.data_cotacao
 AND o.segment IS NOT DISTINCT FROM n.segment
WHERE change_kind IS NOT NULL
"""


def segment_scorecards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the month-over-month change in mean NAV and net assets for each segment."""
    return curated.build_scorecards(
        curated.aggregate_daily_segments(History(spark, sf_dir).attributed_quotes, None)
    )


SCORECARDS_SQL = f"""
WITH closes AS (
    SELECT table_name, segment, {sql.month_start("data_cotacao")} AS report_month, data_cotacao,
           valor_cota, patrimonio_liquido
    FROM ({SEGMENT_DAYS_SQL})
    QUALIFY data_cotacao = max(data_cotacao) OVER (PARTITION BY table_name, segment, report_month))
SELECT c.*, (c.valor_cota / p.valor_cota - 1) * 100 AS nav_change_pct,
       CASE WHEN p.patrimonio_liquido >= 0.005
            THEN (c.patrimonio_liquido / p.patrimonio_liquido - 1) * 100
       END AS net_assets_change_pct
FROM closes c LEFT JOIN closes p
  ON p.table_name = c.table_name AND p.segment IS NOT DISTINCT FROM c.segment
 AND p.report_month = c.report_month - INTERVAL 1 MONTH
"""


def manager_category_drilldown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate daily metrics by category and manager, with subtotals and the market total."""
    history = History(spark, sf_dir)
    return curated.build_drilldown(history.daily_fact, history.funds)


DRILLDOWN_SQL = f"""
SELECT data_cotacao,
       CASE grouping(categoria_cvm, gestora) WHEN 3 THEN 'total' WHEN 2 THEN 'manager'
            WHEN 1 THEN 'category' ELSE 'category_manager' END AS drill_level,
       categoria_cvm, gestora, count(DISTINCT cnpj) AS funds, avg(valor_cota) AS valor_cota,
       sum(patrimonio_liquido) AS patrimonio_liquido
FROM ({ENRICHED_QUOTES_SQL})
GROUP BY data_cotacao, CUBE (categoria_cvm, gestora)
"""


def holder_mix_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Break down holders by investor type for each fund category and month."""
    history = History(spark, sf_dir)
    return compute_holder_mix(history.table(schemas.PROFILE_LINES), history.funds)


HOLDER_MIX_SQL = f"""
WITH cells AS (
    SELECT {sql.FUND_ID} AS cnpj, {sql.month_start(sql.iso_date("dt_comptc"))} AS report_month,
           replace(header, 'nr_cotst_', '') AS bucket, {sql.locale_number("cell")} AS holders
    FROM perfil_mensal UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS('^nr_cotst_'))))
SELECT *,
       holders / nullif(sum(holders) OVER (PARTITION BY report_month, categoria_cvm), 0) * 100
       AS share_pct
FROM (SELECT report_month, categoria_cvm, bucket, coalesce(sum(holders), 0) AS holders
      FROM cells JOIN ({FUNDS_SQL}) USING (cnpj) WHERE report_month IS NOT NULL GROUP BY ALL)
"""
