"""Monthly refresh of the CSV layers, dashboard documents and catalog tables from landed files."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, time, timezone
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from lastro.functions.dates import MonthWindow
from lastro.operators import curated
from lastro.operators.monthly_source import PRIMARY_TABLES
from lastro.operators.star import StarSchema
from lastro.plans import ingest, publish
from lastro.plans.star_schema import RunSettings, build_star_schema
from lastro.schemas import CURATED, DAILY_LINES, SEGMENT_DIMENSIONS, STAGING
from lastro.session import run_concurrently
from lastro.sinks.datasets import write_report
from lastro.sinks.warehouse import Warehouse
from lastro.sources import landing
from lastro.sources.filings import DATASET_OF_TABLE, Filings
from lastro.storage import job_scratch, materialize

log = logging.getLogger(__name__)

# Scheduled time of day for runs. Combined with the run date to form the index timestamp.
SCHEDULED_TIME = time(5, tzinfo=timezone.utc)


@dataclass(frozen=True)
class RunOutputs:
    """Output paths of a run: CSV datasets by layer and table, documents and reports."""

    layers: dict[str, dict[str, str]]
    documents: str
    reports: str
    schemas: dict[str, str]
    """The DDL schema of each table, for reading its CSV dataset."""


@job_scratch()
def run_full_refresh(
    files: DataFrame,
    registry: DataFrame,
    run: RunSettings,
    folder: str,
    warehouse: Warehouse | None = None,
    *,
    publish_tables: bool = True,
) -> RunOutputs:
    """Rebuild all outputs in ``folder`` from the landed files and replace the catalog tables.

    A run overwrites its outputs and unpublishes the documents of funds removed from the registry.
    To recover from a failure at any point, rerun it. The catalog is updated last.
    """
    if publish_tables and warehouse is None:
        raise ValueError(
            "Incomplete catalog settings: give a warehouse or turn publishing off."
        )
    documents_folder = f"{folder}/api"
    generated_at = datetime.combine(run.run_date, SCHEDULED_TIME)
    star = ingest_window(files, registry, run, folder)
    staging_tables = star.tables()
    written_tables, curated_tables, _ = run_concurrently(
        files.sparkSession,
        lambda: publish.write_layer(staging_tables, folder, STAGING),
        lambda: write_curated(star.quotes, star.funds, folder),
        lambda: publish.export_documents(
            star.for_dashboard(), documents_folder, generated_at
        ),
    )
    # Reading the sorted dimensions back is cheaper than sorting them again.
    staging_tables |= {name: written_tables[name] for name in SEGMENT_DIMENSIONS}
    layers = {STAGING: staging_tables, CURATED: curated_tables}
    if publish_tables:
        warehouse.load_all(files.sparkSession, layers)

    paths = {
        layer: {table: f"{folder}/{layer}/{table}" for table in tables}
        for layer, tables in layers.items()
    }
    schemas = {
        name: df.schema.toDDL()
        for tables in layers.values()
        for name, df in tables.items()
    }
    log.info("The run of %s is complete in %s", run.run_date, folder)
    return RunOutputs(paths, documents_folder, f"{folder}/reports", schemas)


def export_local(
    files: DataFrame, registry: DataFrame, run: RunSettings, folder: str
) -> RunOutputs:
    """Run the monthly refresh without a warehouse, writing only CSV layers and documents."""
    return run_full_refresh(files, registry, run, folder, publish_tables=False)


def ingest_window(
    files: DataFrame, registry: DataFrame, run: RunSettings, folder: str
) -> StarSchema:
    """Build and materialize the star schema and report skipped input, as a run's first step."""
    source = _LandedSource(files, run)
    lazy_star = build_star_schema(source, registry, run)
    star, *_ = run_concurrently(
        files.sparkSession,
        lambda: lazy_star.stored("quotes", "holdings", "holders"),
        lambda: ingest.report_registry_issues(registry, folder),
        lambda: source.report_missing(f"{folder}/reports/missing_files"),
        lambda: source.report_unreadable(f"{folder}/reports/unreadable_files"),
    )
    return star


def build_curated_tables(
    quotes: DataFrame, funds: DataFrame | None
) -> dict[str, DataFrame]:
    """Return the three curated tables by name, built from one materialized daily aggregate."""
    return curated.split_curated_tables(
        materialize(curated.aggregate_daily_segments(quotes, funds), "curated")
    )


def write_curated(
    quotes: DataFrame, funds: DataFrame, folder: str
) -> dict[str, DataFrame]:
    """Overwrite the three curated CSV datasets and return their source DataFrames."""
    tables = build_curated_tables(quotes, funds)
    publish.write_layer(tables, folder, CURATED)
    return tables


class _LandedSource:
    """A ``LineSource`` that unpacks only requested files and tracks missing or unreadable ones."""

    def __init__(self, files: DataFrame, run: RunSettings) -> None:
        self.files = files
        self.run = run
        self.requests: list[tuple[MonthWindow, list[str]]] = []
        self.unpacked: list[Filings] = []

    def __call__(
        self, tables: Sequence[str], window: MonthWindow
    ) -> dict[str, DataFrame]:
        datasets = sorted({DATASET_OF_TABLE[table] for table in tables})
        is_listed = (
            True
            if self.run.workbooks is None
            else landing.matches_any_path(self.run.workbooks)
        )
        is_workbook = landing.infer_dataset() == landing.EXCHANGE
        is_selected = when(is_workbook, is_listed).otherwise(
            window.has_file("file_path")
        )
        selected_files = self.files.filter(is_selected)
        filings = Filings.unpack(
            selected_files, *datasets, second_encoding=self.run.second_encoding
        )
        if landing.DAILY in datasets:
            ingest.require_daily_file(filings)
        self.requests.append((window, datasets))
        self.unpacked.append(filings)
        passthrough_tables = (
            (DAILY_LINES, *PRIMARY_TABLES) if self.run.source_columns else ()
        )
        return {
            table: filings.lines(
                table,
                filings.extra_headers(table) if table in passthrough_tables else (),
            )
            for table in tables
        }

    def report_missing(self, path: str) -> None:
        manifests = (
            landing.build_manifest(self.files, *request) for request in self.requests
        )
        missing_files = reduce(DataFrame.union, manifests).filter("not present")
        if self.run.with_exchange and self.run.workbooks:
            missing_workbooks = landing.find_missing_files(
                self.files, self.run.workbooks
            )
            missing_files = missing_files.unionByName(
                missing_workbooks, allowMissingColumns=True
            )
        write_report(missing_files.drop("present", "size_bytes"), path, "Missing files")

    def report_unreadable(self, path: str) -> None:
        problems = reduce(
            DataFrame.union, (filings.problems() for filings in self.unpacked)
        )
        write_report(problems, path, "Unreadable or incomplete files")
