"""Queries that run a job end to end and read back its published output."""

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lastro import schemas
from lastro.functions.text import null_if_empty
from lastro.operators.summaries import compute_layer_totals, compute_monthly_fact_totals
from lastro.plans import publish, refresh
from lastro.plans.history import History
from lastro.plans.star_schema import RunSettings
from lastro.queries import fund_pages, portfolios
from lastro.queries.staging import FUNDS_SQL, HOLDINGS_FACT_SQL, MONTHLY_RUN
from lastro.sinks.datasets import write_csv
from lastro.sinks.warehouse import Warehouse
from lastro.sources.csv_layers import read_csv
from lastro.sources.documents import PublishedDocuments
from lastro.sources.tables import read_table
from lastro.storage import job_scratch, new_scratch_path

LONG_HISTORY_RUN = replace(
    MONTHLY_RUN, months=60, skipped_months=3, with_exchange=False
)
LENIENT_RUN = replace(
    MONTHLY_RUN,
    workbooks=("*/cotas_ate_202312.xlsx", "*/cotas_ate_202406.xlsx", "ausente.xlsx"),
    second_encoding="latin-1",
    decimal_commas=True,
    keep_undescribed=True,
)
HOLDINGS_EXPORT_COLUMNS = (
    "data_referencia",
    "cnpj",
    "isin",
    "emissor",
    "tipo_ativo",
    "quantidade",
    "valor_mercado",
    "fonte",
)


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Return a scratch warehouse with unique namespaces, isolating trial runs from real tables."""
    suffix = uuid.uuid4().hex[:12]
    location = new_scratch_path(spark, "warehouse")
    return Warehouse(f"staging_{suffix}", f"curated_{suffix}", location=location)


def full_refresh(
    spark: SparkSession, sf_dir: str, settings: RunSettings = MONTHLY_RUN
) -> DataFrame:
    """Run the full monthly refresh and return totals for the ten catalog tables."""
    warehouse = create_scratch_warehouse(spark)
    output_dir = new_scratch_path(spark, "run")
    outputs = refresh.run_full_refresh(
        *_read_run_inputs(spark, sf_dir), settings, output_dir, warehouse
    )
    published_layers = {
        layer: {
            table: spark.table(warehouse.table_name(table, layer)) for table in tables
        }
        for layer, tables in outputs.layers.items()
    }
    return compute_layer_totals(published_layers).drop("funds", "zero_led_ids")


def configured_refresh(
    spark: SparkSession, sf_dir: str, settings: RunSettings = LENIENT_RUN
) -> DataFrame:
    """Run the monthly refresh with selected workbooks and lenient rules; return totals by month."""
    outputs = refresh.export_local(
        *_read_run_inputs(spark, sf_dir), settings, new_scratch_path(spark, "run")
    )
    paths = outputs.layers[schemas.STAGING]
    fact_tables = schemas.DAILY_FACT, schemas.HOLDINGS_FACT, schemas.HOLDERS_FACT
    return compute_monthly_fact_totals(
        {t: read_csv(spark, paths[t], outputs.schemas[t]) for t in fact_tables}
    )


def export_local(
    spark: SparkSession, sf_dir: str, settings: RunSettings = LONG_HISTORY_RUN
) -> DataFrame:
    """Run a long-history export without a warehouse and return key metrics per document."""
    outputs = refresh.export_local(
        *_read_run_inputs(spark, sf_dir), settings, new_scratch_path(spark, "run")
    )
    overviews_df = PublishedDocuments.read(spark, outputs.documents).overviews()
    return overviews_df.select(
        "cnpj",
        "dataset_path",
        "daily_records",
        "cotistas_records",
        "has_carteira",
        col("latest_snapshot.data").cast("date").alias("latest_date"),
        "latest_snapshot.valor_cota",
        col("latest_holdings.data").cast("date").alias("holdings_date"),
        col("latest_holdings.total").alias("holdings_total"),
    )


def export_fund_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish a full-history document for each fund and return key metrics per document."""
    output_dir = new_scratch_path(spark, "api")
    with job_scratch():
        facts = History(spark, sf_dir).dashboard_facts.stored()
        publish.export_documents(facts, output_dir, fund_pages.GENERATED_AT)
    overviews_df = PublishedDocuments.read(spark, output_dir).overviews()
    return overviews_df.select(
        "metadata.cnpj",
        "metadata.nome",
        col("lengths.daily").alias("daily_records"),
        col("lengths.cotistas").alias("cotistas_records"),
        col("lengths.carteira_por_tipo").alias("type_records"),
        col("lengths.carteira_por_ativo").alias("asset_records"),
        col("latest_snapshot.data").alias("latest_date"),
        "latest_snapshot.valor_cota",
        "latest_cotistas.numero_cotistas",
        col("latest_holdings.data").alias("holdings_date"),
        col("latest_holdings.total").alias("holdings_total"),
        col("latest_holdings.top.isin").alias("top_isins"),
    )


_COUNT_JOIN_TEMPLATE = (
    "LEFT JOIN (SELECT cnpj, count(*) AS n FROM ({1}) GROUP BY cnpj) {0} USING (cnpj)"
)
DOCUMENT_FIGURES_SQL = f"""
SELECT cnpj, nome, coalesce(days.n, 0) AS daily_records, coalesce(months.n, 0) AS cotistas_records,
       coalesce(kinds.n, 0) AS type_records, coalesce(assets.n, 0) AS asset_records,
       s.data_cotacao::varchar AS latest_date, s.valor_cota, h.numero_cotistas, holdings_date,
       coalesce(total, 0) AS holdings_total, coalesce(codes, []) AS top_isins
FROM ({FUNDS_SQL})
{_COUNT_JOIN_TEMPLATE.format("days", fund_pages.DAILY_RETURNS_SQL)}
{_COUNT_JOIN_TEMPLATE.format("months", fund_pages.HOLDERS_SERIES_SQL)}
{_COUNT_JOIN_TEMPLATE.format("kinds", portfolios.TYPE_SHARES_SQL)}
{_COUNT_JOIN_TEMPLATE.format("assets", portfolios.ASSET_SHARES_SQL)}
LEFT JOIN ({fund_pages.LATEST_SNAPSHOT_SQL}) s USING (cnpj)
LEFT JOIN ({fund_pages.LATEST_HOLDERS_SQL}) h USING (cnpj)
LEFT JOIN (SELECT cnpj, max(data_referencia)::varchar AS holdings_date, max(total) AS total,
                  list(isin ORDER BY rank_no) AS codes
           FROM ({portfolios.TOP_HOLDINGS_SQL}) GROUP BY cnpj) USING (cnpj)
"""


def export_csv_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the holdings fact as CSV in a fixed column order. Empty fields read back as null."""
    holdings_df = History(spark, sf_dir).holdings_fact
    exported_df = write_csv(
        holdings_df, new_scratch_path(spark, "holdings"), HOLDINGS_EXPORT_COLUMNS
    )
    return exported_df.withColumns(
        {
            "tipo_ativo": null_if_empty("tipo_ativo"),
            "quantidade": col("quantidade").cast("double"),
        }
    )


HOLDINGS_EXPORT_SQL = f"""
SELECT data_referencia, cnpj, isin, emissor, nullif(tipo_ativo, '') AS tipo_ativo,
       NULL::double AS quantidade, valor_mercado, fonte
FROM ({HOLDINGS_FACT_SQL})
"""


def _read_run_inputs(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    files_df = read_table(spark, sf_dir, schemas.LANDED_FILES)
    return files_df, read_table(spark, sf_dir, schemas.REGISTRY)
