"""Ingestion jobs, one per input type.

The jobs overwrite tables in ``<folder>/staging``, report skipped input in
``<folder>/reports``, and return the written tables.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lastro import schemas
from lastro.operators import conform, dimensions
from lastro.operators.monthly_source import FALLBACK_TABLES, build_fallback_facts
from lastro.session import for_each_table, run_concurrently
from lastro.sinks.datasets import write_csv, write_parquet, write_report
from lastro.sources import landing
from lastro.sources.archives import extract_member_chunks
from lastro.sources.filings import Filings
from lastro.storage import job_scratch


class IngestionError(RuntimeError):
    """Raised when corrupt or missing input files prevent a job from continuing."""


def ingest_registry(registry: DataFrame, folder: str) -> DataFrame:
    """Build the fund dimension, reporting rejected entries and ids that are not 14 digits long."""
    report_registry_issues(registry, folder)
    return dimensions.deduplicate_registry(registry).select(*schemas.FUND_COLUMNS)


@job_scratch()
def ingest_daily(files: DataFrame, folder: str) -> DataFrame:
    """Stage typed lines from all readable daily archives. At least one must be readable."""
    filings = unpack_and_report(files, folder, landing.DAILY)
    require_daily_file(filings)
    daily_filings = conform.daily_filings(
        filings.lines(schemas.DAILY_LINES), "file_path"
    )
    return _stage(daily_filings, folder, "daily_filings")


@job_scratch()
def ingest_monthly(files: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Stage typed holding and holder lines from the primary monthly archives."""
    filings = unpack_and_report(files, folder, landing.MONTHLY)
    holdings = conform.monthly_holdings(
        filings.lines(schemas.MONTHLY_HOLDING_LINES), "file_path"
    )
    holders = conform.monthly_holders(
        filings.lines(schemas.MONTHLY_HOLDER_LINES), "file_path"
    )
    return _stage_monthly_tables(
        folder, monthly_holdings=holdings, monthly_holders=holders
    )


@job_scratch()
def ingest_fallback(
    files: DataFrame,
    funds: DataFrame | None,
    folder: str,
    *,
    skip_damaged: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Stage the holdings and holders facts from portfolio archives and holder profiles.

    Missing files are expected. A corrupt archive fails the job unless ``skip_damaged`` is set.
    """
    filings = unpack_and_report(files, folder, landing.PORTFOLIO, landing.PROFILE)
    if not skip_damaged and (
        corrupt_file := filings.problems().filter("skipped").first()
    ):
        raise IngestionError(
            f"{corrupt_file.file_path} is damaged: {corrupt_file.reason}"
        )
    holdings, holders = build_fallback_facts(
        {t: filings.lines(t) for t in FALLBACK_TABLES}, funds
    )
    return _stage_monthly_tables(
        folder, **{schemas.HOLDINGS_FACT: holdings, schemas.HOLDERS_FACT: holders}
    )


@job_scratch()
def ingest_exchange(files: DataFrame, folder: str) -> DataFrame:
    """Stage all rows from the readable exchange workbooks, conformed to the daily schema."""
    filings = unpack_and_report(files, folder, landing.EXCHANGE)
    quotes = conform.exchange_quotes(filings.lines(schemas.EXCHANGE_ROWS), "file_path")
    return _stage(quotes, folder, "exchange_quotes")


@job_scratch()
def stage_with_source_columns(
    files: DataFrame, folder: str
) -> dict[str, tuple[DataFrame, list[str]]]:
    """Stage ``daily``, ``holdings`` and ``holders`` lines as CSV, preserving all source columns.

    Typed columns come first, followed by one column per extra header found in any readable file.
    Returns each dataset with its extra headers.
    """
    filings = unpack_and_report(files, folder, landing.DAILY, landing.MONTHLY)
    datasets = {
        "daily": (schemas.DAILY_LINES, conform.daily_filings),
        "holdings": (schemas.MONTHLY_HOLDING_LINES, conform.monthly_holdings),
        "holders": (schemas.MONTHLY_HOLDER_LINES, conform.monthly_holders),
    }

    def stage_dataset(dataset: str) -> tuple[DataFrame, list[str]]:
        table, conform_fn = datasets[dataset]
        extra_headers = filings.extra_headers(table)
        lines = filings.lines(table, extra_headers)
        conformed_df = conform.flatten_extras(
            conform_fn(lines, "file_path", *conform.get_passthrough_columns(lines))
        )
        return (
            write_csv(conformed_df, f"{folder}/{schemas.STAGING}/{dataset}"),
            extra_headers,
        )

    return dict(
        zip(
            datasets,
            run_concurrently(
                files.sparkSession, *(partial(stage_dataset, name) for name in datasets)
            ),
        )
    )


def extract_archives(files: DataFrame, folder: str) -> DataFrame:
    """Stage the decompressed bytes of every member of every valid ZIP archive."""
    chunks = _stage(extract_member_chunks(files), folder, "archive_members")
    is_corrupt = col("reason").isNotNull()
    corrupt_archives = chunks.filter(is_corrupt).select("file_path", "reason")
    write_report(
        corrupt_archives, f"{folder}/reports/damaged_archives", "Damaged archives"
    )
    return chunks.filter(~is_corrupt).drop("reason")


def report_registry_issues(registry: DataFrame, folder: str) -> DataFrame:
    """Write a report of registry entries that are rejected or have a malformed id."""
    description = (
        "Registry entries rejected, or with an id that does not have 14 digits"
    )
    issues = dimensions.find_registry_issues(registry)
    return write_report(issues, f"{folder}/reports/registry", description)


def unpack_and_report(files: DataFrame, folder: str, *datasets: str) -> Filings:
    """Unpack the given datasets' files once and report which are unreadable and why."""
    filings = Filings.unpack(files, *datasets)
    report_path = f"{folder}/reports/unreadable_{datasets[0]}_files"
    write_report(filings.problems(), report_path, "Unreadable or incomplete files")
    return filings


def require_daily_file(filings: Filings) -> None:
    """Raise if no daily file is readable, to avoid overwriting valid outputs with empty ones."""
    is_readable_daily = (col("dataset") == landing.DAILY) & col("reason").isNull()
    if filings.outcomes().filter(is_readable_daily).isEmpty():
        raise IngestionError("No daily file is readable.")


def _stage(df: DataFrame, folder: str, table_name: str) -> DataFrame:
    return write_parquet(df, f"{folder}/{schemas.STAGING}/{table_name}")


def _stage_monthly_tables(
    folder: str, **tables: DataFrame
) -> tuple[DataFrame, DataFrame]:
    staged_tables = for_each_table(tables, lambda name, df: _stage(df, folder, name))
    holdings, holders = staged_tables.values()
    return holdings, holders
