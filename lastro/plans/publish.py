"""Jobs that publish output tables as CSV layers, catalog tables and JSON documents."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lastro.operators import documents
from lastro.operators.star import StarSchema
from lastro.schemas import INDEX_FILE, LAYERS
from lastro.session import for_each_table, run_concurrently
from lastro.sinks.datasets import write_csv, write_report
from lastro.sinks.documents import (
    unpublish_fund_documents,
    write_fund_documents,
    write_index,
)
from lastro.sinks.warehouse import Warehouse
from lastro.sources.csv_layers import find_datasets, read_csv_inferred
from lastro.sources.documents import PublishedDocuments, read_index
from lastro.storage import exists, job_scratch, materialize


def write_layer(
    tables: Mapping[str, DataFrame], folder: str, layer: str
) -> dict[str, DataFrame]:
    """Overwrite each table's CSV dataset at ``<folder>/<layer>/<table>`` and return them all."""
    return for_each_table(
        tables, lambda name, df: write_csv(df, f"{folder}/{layer}/{name}")
    )


def publish_saved_layers(
    spark: SparkSession, folder: str, warehouse: Warehouse
) -> dict[str, dict[str, DataFrame]]:
    """Load the CSV datasets of every layer in ``folder`` into the catalog, inferring schemas.

    Each load replaces its table, so an interrupted job can safely be rerun. Returns the tables
    keyed by layer and name.
    """
    layers = {}
    for layer in LAYERS:
        if paths := find_datasets(spark, f"{folder}/{layer}"):
            read_tasks = (
                partial(read_csv_inferred, spark, path) for path in paths.values()
            )
            layers[layer] = dict(zip(paths, run_concurrently(spark, *read_tasks)))
    if not layers:
        raise FileNotFoundError(
            f"There is no staging or curated CSV dataset in {folder}"
        )
    return warehouse.load_all(spark, layers)


def export_documents(star: StarSchema, folder: str, generated_at: datetime) -> None:
    """Publish all fund documents and the index, and unpublish funds no longer in the index.

    Pass ``star.stored().for_dashboard()``: each fact table is read several times and must contain
    only registered funds.
    """
    _publish(star, None, folder, generated_at)


def apply_registry_changes(
    star: StarSchema, folder: str, generated_at: datetime
) -> DataFrame:
    """Sync a published folder with the updated watchlist in ``star.funds``.

    Only added and changed funds are published, with their full history. ``star`` must meet the
    requirements of :func:`export_documents`. Returns each fund's ``change_kind`` relative to the
    previous index.
    """
    previous_index = read_index(star.funds.sparkSession, folder)
    changes = materialize(
        documents.diff_registries(previous_index, star.funds), "registry-changes"
    )
    affected = changes.filter(col("change_kind").isin("added", "changed"))
    _publish(star, affected, folder, generated_at)
    return changes


def read_published_series(
    spark: SparkSession, folder: str, report_path: str
) -> DataFrame:
    """Flatten the time series of all indexed documents, reporting missing or unreadable ones."""
    published_docs = PublishedDocuments.read(spark, folder).stored()
    write_report(
        published_docs.problems(),
        report_path,
        "Index entries without a readable document",
    )
    return published_docs.records()


@job_scratch()
def _publish(
    star: StarSchema, affected: DataFrame | None, folder: str, generated_at: datetime
) -> None:
    """Write documents for the ``affected`` funds (all funds if None), then the full index.

    The index is replaced last so that a restarted job can use the old one to find pending work.
    """
    spark = star.funds.sparkSession
    summary = documents.summarize_facts(star)
    index = summary.entries
    if affected is not None:
        # Materialize the filtered holdings, which three sections read. Other facts are read once.
        star, summary = star.of_funds(affected).stored("holdings"), summary.of_funds(
            affected
        )
    series, overviews = run_concurrently(
        spark,
        lambda: documents.build_series_records(star, summary),
        lambda: materialize(documents.build_fund_overviews(star, summary), "overviews"),
    )
    write_fund_documents(overviews, series, folder)
    if exists(spark, f"{folder}/{INDEX_FILE}"):
        previous_index = read_index(spark, folder, strict=False)
        unpublish_fund_documents(
            previous_index.join(index, "cnpj", "left_anti"), folder
        )
    write_index(index, folder, generated_at)
