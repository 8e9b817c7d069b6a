"""Queries that inspect and ingest files in the landing zone."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct
from pyspark.sql.types import StringType, StructField, StructType

from lastro import schemas
from lastro.functions.dates import MonthWindow
from lastro.functions.text import null_if_missing
from lastro.plans import ingest
from lastro.plans.history import History
from lastro.queries.staging import MONTHLY_RUN
from lastro.sources import filings, landing
from lastro.sources.csv_layers import read_csv
from lastro.sources.tables import read_table
from lastro.storage import new_scratch_path


def scan_landing_manifest(
    spark: SparkSession,
    sf_dir: str,
    run_date: date = MONTHLY_RUN.run_date,
    months: int = 24,
    skipped_months: int = 3,
) -> DataFrame:
    """List the files expected from each source in a run's month window and flag those present."""
    window = MonthWindow.ending(run_date, months, skipped_months)
    return landing.build_manifest(_read_landed_files(spark, sf_dir), window)


MANIFEST_SQL = """
WITH landed AS (
    SELECT regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder,
           regexp_extract(file_path, '[^/]*$') AS file_name, size_bytes FROM landed_files),
months AS (
    SELECT folder, unnest(generate_series(DATE '2022-11-01', DATE '2024-10-01', INTERVAL 1 MONTH))
                   AS file_month
    FROM (SELECT DISTINCT folder FROM landed)),
needed AS (
    SELECT folder, file_month::date AS file_month,
           printf(unnest(['inf_diario_fi_%s.zip', 'inf_diario_fim_%s.zip', 'inf_mensal_fi_%s.zip',
                          'cda_fi_%s.zip', 'perfil_mensal_fi_%s.csv']),
                  strftime(file_month, '%Y%m')) AS file_name
    FROM months)
SELECT folder, file_name, file_month, size_bytes IS NOT NULL AS present, size_bytes
FROM needed LEFT JOIN landed USING (folder, file_name)
"""


def audit_landed_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each landed file's ingestion status (used, rejected or ignored) and row count."""
    return filings.audit_files(_read_landed_files(spark, sf_dir))


def profile_header_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the header layouts of daily and profile files and when each was in use."""
    return filings.detect_header_drift(_read_landed_files(spark, sf_dir))


def explode_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract every landed ZIP archive to scratch storage and return one row per member."""
    chunks_df = ingest.extract_archives(
        _read_landed_files(spark, sf_dir), new_scratch_path(spark, "archives")
    )
    return chunks_df.filter(col("chunk_no") == 0).drop("chunk_no", "content")


def ingest_daily_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the landed daily archives as typed rows, skipping invalid files entirely."""
    return ingest.ingest_daily(
        _read_landed_files(spark, sf_dir), new_scratch_path(spark, "daily")
    )


def ingest_monthly_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the landed primary monthly archives as typed holdings and holder rows."""
    staged = ingest.ingest_monthly(
        _read_landed_files(spark, sf_dir), new_scratch_path(spark, "monthly")
    )
    return _union_monthly_tables(*staged, "file_path")


def ingest_fallback_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the holdings and holders facts from landed portfolio archives and holder profiles."""
    funds_df = History(spark, sf_dir).funds
    output_dir = new_scratch_path(spark, "fallback")
    staged = ingest.ingest_fallback(
        _read_landed_files(spark, sf_dir), funds_df, output_dir, skip_damaged=True
    )
    return _union_monthly_tables(*staged)


def ingest_exchange_workbooks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the exchange's landed workbooks as rows in the daily schema."""
    return ingest.ingest_exchange(
        _read_landed_files(spark, sf_dir), new_scratch_path(spark, "exchange")
    )


def stage_source_columns(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Stage daily and primary monthly filings as CSV with all source columns and return the rows.

    Each row includes its amount as written to the CSV and any extra fields that have a value.
    """
    output_dir = output or new_scratch_path(spark, "source-columns")
    staged = ingest.stage_with_source_columns(
        _read_landed_files(spark, sf_dir), output_dir
    )

    def read_staged_records(kind: str, df: DataFrame, headers: list[str]) -> DataFrame:
        string_schema = StructType(
            [StructField(name, StringType()) for name in df.columns]
        )
        typed_cols = df.columns[: len(df.columns) - len(headers)]
        extra_cols = [f"extra_{index}" for index in range(len(headers))]
        staged_df = read_csv(
            spark, f"{output_dir}/{schemas.STAGING}/{kind}", string_schema
        )
        fields = (
            struct(lit(header), null_if_missing(column))
            for header, column in zip(headers, extra_cols)
        )
        extras = array(*fields).cast("array<struct<header: string, value: string>>")
        date_col = "data_cotacao" if kind == "daily" else "data_referencia"
        amount_col = "valor_mercado" if kind == "holdings" else "patrimonio_liquido"
        return staged_df.toDF(*typed_cols, *extra_cols).select(
            "file_path",
            lit(kind).alias("kind"),
            "cnpj",
            col(date_col).cast("date").alias("record_date"),
            col(amount_col).alias("amount_text"),
            F.filter(extras, lambda field: field["value"].isNotNull()).alias("extras"),
        )

    return reduce(
        DataFrame.union,
        (read_staged_records(kind, *dataset) for kind, dataset in staged.items()),
    )


def _read_landed_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, schemas.LANDED_FILES)


def _union_monthly_tables(
    holdings_df: DataFrame, holders_df: DataFrame, *leading_cols: str
) -> DataFrame:
    """Union the holdings and holders tables, adding ``kind`` as a discriminator column."""
    combined_df = holdings_df.withColumn("kind", lit("holdings")).unionByName(
        holders_df.withColumn("kind", lit("holders")), allowMissingColumns=True
    )
    return combined_df.select(
        *leading_cols,
        "kind",
        *combined_df.drop(*leading_cols, "kind", "fonte").columns,
        "fonte",
    )
