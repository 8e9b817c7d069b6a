"""Data quality queries for filings: rejected rows, malformed IDs, gaps and reconciliation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lastro import schemas
from lastro.functions.dates import DAY_FIRST_FORMAT, ISO_FORMAT
from lastro.operators import dimensions, facts, quality
from lastro.operators.monthly_source import FALLBACK_TABLES
from lastro.plans.history import History
from lastro.queries import cleaning
from lastro.queries import sql_terms as sql
from lastro.queries.staging import IS_REGISTERED
from lastro.sinks.datasets import write_parquet
from lastro.sources.tables import read_table
from lastro.storage import new_scratch_path

DAILY_NUMERIC_FIELDS = (
    "vl_total",
    "vl_quota",
    "vl_patrim_liq",
    "captc_dia",
    "resg_dia",
    "nr_cotst",
)


def coerce_dates_multi_format(
    spark: SparkSession,
    sf_dir: str,
    patterns: Sequence[str] = (DAY_FIRST_FORMAT, ISO_FORMAT),
    strict: bool = False,
) -> DataFrame:
    """Report which format, if any, parses each date string in the daily filings."""
    daily_df = read_table(spark, sf_dir, schemas.DAILY_LINES)
    return quality.profile_date_formats(daily_df, "dt_comptc", patterns, strict=strict)


DATE_FORMAT_PROFILE_SQL = f"""
SELECT raw_date, coalesce(day_first, iso) AS parsed_date,
       CASE WHEN day_first IS NOT NULL THEN 1 WHEN iso IS NOT NULL THEN 2 END AS format_no,
       line_count
FROM (SELECT dt_comptc AS raw_date, {sql.day_first_date("dt_comptc")} AS day_first,
             {sql.iso_date("dt_comptc")} AS iso, count(*) AS line_count
      FROM inf_diario GROUP BY dt_comptc)
"""


def audit_number_formats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count plain, decimal-comma, blank and invalid values per daily file and numeric field."""
    return quality.profile_number_formats(
        read_table(spark, sf_dir, schemas.DAILY_LINES), DAILY_NUMERIC_FIELDS
    )


NUMBER_FORMAT_PROFILE_SQL = f"""
SELECT file_name, field, count({sql.plain_number("cell")}) AS plain,
       count({sql.locale_number("cell")}) - plain AS decimal_comma,
       count(*) FILTER (coalesce(trim(cell, ' '), '') = '') AS blank,
       count(*) - plain - decimal_comma - blank AS junk
FROM inf_diario UNPIVOT INCLUDE NULLS (cell FOR field IN ({", ".join(DAILY_NUMERIC_FIELDS)}))
GROUP BY file_name, field
"""


def audit_registry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return registry entries that are rejected or have a malformed ID, with the reason."""
    return dimensions.find_registry_issues(read_table(spark, sf_dir, schemas.REGISTRY))


REGISTRY_ISSUES_SQL = f"""
SELECT entry_no, raw_cnpj, id AS cnpj, nome,
       CASE WHEN id = '' THEN 'no_id'
            WHEN row_number() OVER (PARTITION BY id ORDER BY entry_no) > 1 THEN 'duplicate_id'
            WHEN length(id) <> 14 THEN 'malformed_id' END AS reason,
       reason <> 'malformed_id' AS rejected
FROM (SELECT entry_no, cnpj AS raw_cnpj, {sql.extract_digits("cnpj")} AS id, nome FROM fund_registry)
QUALIFY reason IS NOT NULL
"""


def filing_delays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute delays by filing type, to help choose how many recent months a run skips."""
    tables = (schemas.DAILY_LINES, *FALLBACK_TABLES)
    return quality.compute_filing_delays(
        {table: read_table(spark, sf_dir, table) for table in tables}
    )


FILING_DELAYS_SQL = f"""
SELECT filing, months_late, count(*) AS line_count,
       sum(count(*)) OVER (PARTITION BY filing ORDER BY months_late)
       / sum(count(*)) OVER (PARTITION BY filing) * 100 AS complete_pct
FROM (SELECT filing,
             date_diff('month', {sql.iso_date("dt_comptc")}, {sql.FILE_MONTH})::int AS months_late
      FROM (SELECT 'inf_diario' AS filing, file_name, dt_comptc FROM inf_diario
            UNION ALL SELECT 'cda_blc', file_name, dt_comptc FROM cda_blc
            UNION ALL SELECT 'cda_pl', file_name, dt_comptc FROM cda_pl
            UNION ALL SELECT 'perfil_mensal', file_name, dt_comptc FROM perfil_mensal))
WHERE months_late IS NOT NULL GROUP BY filing, months_late
"""


def quote_restatements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return fund-days restated with a different NAV, with the percentage change."""
    return quality.find_restatements(History(spark, sf_dir).daily_filings)


RESTATEMENTS_SQL = f"""
SELECT cnpj, data_cotacao, count(*) AS versions, first(valor_cota ORDER BY line_id) AS first_nav,
       last(valor_cota ORDER BY line_id) AS last_nav, (last_nav / first_nav - 1) * 100 AS change_pct
FROM ({cleaning.DAILY_FILINGS_SQL}) WHERE cnpj <> '' AND {cleaning.VALID_QUOTE}
GROUP BY cnpj, data_cotacao HAVING first_nav <> last_nav
"""


def quarantine_daily_lines(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write rows rejected from the daily fact table to a quarantine table and return them.

    If no ``output`` path is given, the table lasts only as long as the application.
    """
    history = History(spark, sf_dir)
    rejected_df = quality.find_rejected_daily_lines(
        history.table(schemas.DAILY_LINES), history.funds
    )
    return write_parquet(rejected_df, output or new_scratch_path(spark, "quarantine"))


REJECTED_DAILY_LINES_SQL = f"""
SELECT line_id, file_name, cnpj,
       CASE WHEN cnpj = '' THEN 'no_id' WHEN NOT {IS_REGISTERED} THEN 'unregistered'
            WHEN data_cotacao IS NULL THEN 'bad_date' WHEN valor_cota IS NULL THEN 'bad_nav'
            WHEN valor_cota <= 0 THEN 'nonpositive_nav'
            WHEN patrimonio_liquido IS NULL THEN 'bad_net_assets' END AS reason,
       dt_comptc, vl_quota, vl_patrim_liq
FROM ({cleaning.DAILY_FILINGS_SQL}) JOIN inf_diario USING (line_id)
WHERE NOT coalesce({IS_REGISTERED} AND {cleaning.VALID_QUOTE}, false)
"""


def dropped_holdings_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the portfolio rows and market value each cleaning rule drops, per archive."""
    history = History(spark, sf_dir)
    return quality.summarize_holdings_outcomes(history.portfolio_lines, history.funds)


HOLDINGS_OUTCOMES_SQL = f"""
SELECT file_name, outcome, count(*) AS line_count, count(DISTINCT cnpj) AS funds,
       coalesce(sum(valor_mercado), 0) AS valor_mercado
FROM (SELECT *,
             CASE WHEN cnpj = '' THEN 'no_id' WHEN NOT {IS_REGISTERED} THEN 'unregistered'
                  WHEN data_referencia IS NULL THEN 'bad_date'
                  WHEN valor_mercado IS NULL THEN 'bad_value'
                  WHEN valor_mercado <= 0 THEN 'nonpositive_value'
                  WHEN tipo_ativo IS NULL THEN 'no_type' WHEN emissor IS NULL THEN 'no_issuer'
                  WHEN isin IS NULL THEN 'no_code' ELSE 'kept' END AS outcome
      FROM ({cleaning.PORTFOLIO_LINES_SQL}))
GROUP BY ALL
"""


def audit_fund_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows per normalized fund ID to find malformed, unregistered and non-filing IDs."""
    history = History(spark, sf_dir)
    filings = {
        "daily_lines": history.table(schemas.DAILY_LINES),
        "portfolio_lines": history.table(schemas.PORTFOLIO_LINES),
        "net_asset_lines": history.table(schemas.NET_ASSET_LINES),
        "profile_lines": history.table(schemas.PROFILE_LINES),
    }
    return quality.build_fund_id_audit(history.table(schemas.REGISTRY), filings)


FUND_ID_AUDIT_SQL = f"""
SELECT cnpj, length(cnpj) = 14 AS well_formed, count(*) FILTER (origin = 1) AS registry_entries,
       count(*) FILTER (origin = 2) AS daily_lines, count(*) FILTER (origin = 3) AS portfolio_lines,
       count(*) FILTER (origin = 4) AS net_asset_lines,
       count(*) FILTER (origin = 5) AS profile_lines
FROM (SELECT {sql.extract_digits("cnpj")} AS cnpj, 1 AS origin FROM fund_registry
      UNION ALL SELECT {sql.FUND_ID}, 2 FROM inf_diario
      UNION ALL SELECT {sql.FUND_ID}, 3 FROM cda_blc
      UNION ALL SELECT {sql.FUND_ID}, 4 FROM cda_pl
      UNION ALL SELECT {sql.FUND_ID}, 5 FROM perfil_mensal)
GROUP BY cnpj
"""


def filing_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find ranges of trading days on which a registered fund has no valid daily filing."""
    history = History(spark, sf_dir)
    return quality.find_filing_gaps(history.current_quotes, history.funds)


FILING_GAPS_SQL = f"""
WITH quotes AS ({cleaning.CURRENT_QUOTES_SQL}),
steps AS (
    SELECT cnpj, data_cotacao AS quoted,
           lead(data_cotacao) OVER (PARTITION BY cnpj ORDER BY data_cotacao) AS next_quoted
    FROM quotes WHERE {IS_REGISTERED})
SELECT cnpj, min(data_cotacao) AS gap_start, max(data_cotacao) AS gap_end,
       count(*) AS missing_days, next_quoted IS NULL AS still_open
FROM steps JOIN (SELECT DISTINCT data_cotacao FROM quotes)
  ON data_cotacao > quoted AND data_cotacao < coalesce(next_quoted, DATE 'infinity')
GROUP BY cnpj, quoted, next_quoted
"""


def reconcile_exchange_quotes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile exchange NAVs against regulator NAVs for the same fund and day."""
    history = History(spark, sf_dir)
    return quality.reconcile_exchange_quotes(
        history.exchange_quotes, history.current_quotes
    )


EXCHANGE_RECONCILIATION_SQL = f"""
SELECT cnpj, data_cotacao, e.valor_cota AS exchange_nav, r.valor_cota AS regulator_nav,
       CASE WHEN r.valor_cota IS NULL THEN 'exchange_only'
            WHEN abs(e.valor_cota - r.valor_cota) <= 0.0001 * r.valor_cota THEN 'match'
            ELSE 'mismatch' END AS status
FROM ({cleaning.EXCHANGE_QUOTES_SQL}) e
LEFT JOIN ({cleaning.CURRENT_QUOTES_SQL}) r USING (cnpj, data_cotacao)
WHERE cnpj <> '' AND data_cotacao IS NOT NULL AND e.valor_cota > 0
"""


def reconcile_net_assets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile month-end net assets against the portfolio total and the closest daily filing."""
    history = History(spark, sf_dir)
    net_assets_df = facts.sum_net_assets_by_archive(history.net_asset_lines)
    return quality.reconcile_net_assets(
        net_assets_df, history.portfolio_lines, history.current_quotes
    )


NET_ASSETS_RECONCILIATION_SQL = f"""
SELECT n.*, portfolio_total, q.data_cotacao AS quote_date, q.patrimonio_liquido AS daily_net_assets,
       abs(portfolio_total - n.patrimonio_liquido) <= 0.02 * abs(n.patrimonio_liquido)
       AS portfolio_agrees,
       abs(q.patrimonio_liquido - n.patrimonio_liquido) <= 0.02 * abs(n.patrimonio_liquido)
       AS daily_agrees
FROM ({cleaning.NET_ASSETS_SQL}) n
LEFT JOIN (SELECT file_name, cnpj, data_referencia, sum(valor_mercado) AS portfolio_total
           FROM ({cleaning.PORTFOLIO_LINES_SQL}) GROUP BY ALL)
  USING (file_name, cnpj, data_referencia)
LEFT JOIN ({cleaning.CURRENT_QUOTES_SQL}) q
  ON q.cnpj = n.cnpj AND q.data_cotacao BETWEEN n.data_referencia - 7 AND n.data_referencia
QUALIFY row_number() OVER (PARTITION BY n.file_name, n.cnpj, n.data_referencia
                           ORDER BY q.data_cotacao DESC) = 1
"""
