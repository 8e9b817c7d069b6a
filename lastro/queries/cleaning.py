"""Queries that conform raw filing rows to typed schemas and aggregate them."""

from pyspark.sql import DataFrame, SparkSession

from lastro import schemas
from lastro.operators import conform, facts
from lastro.plans.history import History
from lastro.queries import sql_terms as sql
from lastro.sources.tables import read_table


def conform_daily_filings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conform the daily filing rows of all funds to the typed daily schema."""
    return History(spark, sf_dir).daily_filings


DAILY_FILINGS_SQL = f"""
SELECT line_id, {sql.FUND_ID} AS cnpj, {sql.iso_date("dt_comptc")} AS data_cotacao,
       {sql.plain_number("vl_total")} AS valor_total,
       {sql.plain_number("vl_quota")} AS valor_cota,
       {sql.plain_number("vl_patrim_liq")} AS patrimonio_liquido,
       {sql.plain_number("captc_dia")} AS captacoes,
       {sql.plain_number("resg_dia")} AS resgates,
       {sql.truncated_count("nr_cotst")} AS numero_cotistas, 'CVM' AS fonte
FROM inf_diario
"""


def conform_exchange_quotes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conform exchange rows to the daily schema, normalizing numeric IDs and mixed date formats."""
    return History(spark, sf_dir).exchange_quotes


EXCHANGE_QUOTES_SQL = rf"""
SELECT if(regexp_full_match(cnpj_do_fundo, '\d{{1,14}}(\.0)?'),
          lpad(split_part(cnpj_do_fundo, '.', 1), 14, '0'), {sql.extract_digits("cnpj_do_fundo")}) AS cnpj,
       coalesce({sql.day_first_date("data_de_referencia")}, {sql.iso_date("data_de_referencia")},
                CASE WHEN regexp_full_match(data_de_referencia, '\d{{5}}')
                     THEN DATE '1899-12-30' + data_de_referencia::int END) AS data_cotacao,
       NULL::double AS valor_total, {sql.locale_number("valor_da_cota")} AS valor_cota,
       {sql.locale_number("patrimonio_liquido")} AS patrimonio_liquido,
       NULL::double AS captacoes, NULL::double AS resgates, NULL::bigint AS numero_cotistas,
       'B3' AS fonte
FROM b3_planilhas
"""


def conform_monthly_holdings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conform holdings rows from the primary monthly filing to the typed holdings schema."""
    return conform.monthly_holdings(
        read_table(spark, sf_dir, schemas.MONTHLY_HOLDING_LINES)
    )


_NULL_IF_PLACEHOLDER = "if({0} IN ('', 'N/A', 'n/a', 'NA', 'NaN', 'nan', 'NULL', 'null', 'None'), NULL, {0})"
MONTHLY_HOLDINGS_SQL = f"""
SELECT {sql.FUND_ID} AS cnpj, {sql.iso_date("dt_comptc")} AS data_referencia,
       coalesce({_NULL_IF_PLACEHOLDER.format("tp_ativo")}, {_NULL_IF_PLACEHOLDER.format("tp_aplic")}) AS tipo_ativo,
       {_NULL_IF_PLACEHOLDER.format("emissor")} AS emissor, {_NULL_IF_PLACEHOLDER.format("cod_isin")} AS isin,
       {sql.plain_number("vl_merc_pos_final")} AS valor_mercado,
       {sql.plain_number("qt_pos_final")} AS quantidade, 'CVM' AS fonte
FROM inf_mensal_carteira
"""


def conform_monthly_holders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conform holder rows from the primary monthly filing to the typed holders schema."""
    return conform.monthly_holders(
        read_table(spark, sf_dir, schemas.MONTHLY_HOLDER_LINES)
    )


MONTHLY_HOLDER_LINES_SQL = f"""
SELECT {sql.FUND_ID} AS cnpj, {sql.iso_date("dt_comptc")} AS data_referencia,
       {sql.truncated_count("qt_cotistas")} AS numero_cotistas,
       {sql.plain_number("vl_patrim_liq")} AS patrimonio_liquido, 'CVM' AS fonte
FROM inf_mensal_cotistas
"""


def resolve_holding_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map portfolio rows of any layout to common asset type, issuer, code and value columns."""
    return History(spark, sf_dir).portfolio_lines


PORTFOLIO_LINES_WITH_HELD_FUND_SQL = f"""
SELECT file_name, {sql.FUND_ID} AS cnpj, {sql.iso_date("dt_comptc")} AS data_referencia,
       coalesce(nullif(tp_ativo, ''), tp_aplic) AS tipo_ativo,
       coalesce(nullif(emissor, ''), nullif(ds_ativo, ''), nullif(ds_ativo_exterior, ''),
                nullif(nm_fundo_classe_subclasse_cota, ''), nullif(emissor_ligado, '')) AS emissor,
       coalesce(nullif(cd_isin, ''), nullif(cd_ativo, ''), nullif(cd_ativo_bv_merc, '')) AS isin,
       {sql.locale_number("vl_merc_pos_final")} AS valor_mercado,
       {sql.extract_digits("cnpj_fundo_classe_cota")} AS held
FROM cda_blc
"""
PORTFOLIO_LINES_SQL = (
    f"SELECT * EXCLUDE (held) FROM ({PORTFOLIO_LINES_WITH_HELD_FUND_SQL})"
)


def monthly_net_assets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum each fund's month-end net assets within each portfolio archive."""
    return facts.sum_net_assets_by_archive(History(spark, sf_dir).net_asset_lines)


NET_ASSETS_SQL = f"""
SELECT file_name, cnpj, data_referencia, sum(amount) AS patrimonio_liquido
FROM (SELECT file_name, {sql.FUND_ID} AS cnpj, {sql.iso_date("dt_comptc")} AS data_referencia,
             {sql.locale_number("vl_patrim_liq")} AS amount FROM cda_pl)
WHERE cnpj <> '' AND data_referencia IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL
"""


def monthly_holders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum the holder profile buckets into a holder count per fund and month."""
    return facts.sum_holder_counts(History(spark, sf_dir).profiles)


_BUCKET_SUM = " + ".join(
    f"coalesce({sql.locale_number('nr_cotst_' + bucket)}, 0)"
    for bucket in schemas.HOLDER_BUCKETS
)
HOLDER_COUNTS_SQL = f"""
SELECT cnpj, data_referencia, sum(holders)::bigint AS numero_cotistas
FROM (SELECT {sql.FUND_ID} AS cnpj, {sql.iso_date("dt_comptc")} AS data_referencia,
             round_even({_BUCKET_SUM}, 0) AS holders FROM perfil_mensal)
WHERE cnpj <> '' AND data_referencia IS NOT NULL
GROUP BY ALL
"""


def current_quotes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest valid quote filed per fund and day, the input to return analytics."""
    return History(spark, sf_dir).current_quotes


VALID_QUOTE = (
    "data_cotacao IS NOT NULL AND valor_cota > 0 AND patrimonio_liquido IS NOT NULL"
)
CURRENT_QUOTES_SQL = f"""
SELECT cnpj, data_cotacao, line_id, valor_cota, patrimonio_liquido, captacoes, resgates,
       numero_cotistas, count(*) OVER (PARTITION BY cnpj, data_cotacao) AS versions
FROM ({DAILY_FILINGS_SQL})
WHERE cnpj <> '' AND {VALID_QUOTE}
QUALIFY line_id = max(line_id) OVER (PARTITION BY cnpj, data_cotacao)
"""
