"""The command line for the monthly jobs."""

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, fields, replace
from datetime import date

from pyspark.sql import SparkSession

from lastro.plans import publish, refresh
from lastro.plans.star_schema import RunSettings
from lastro.session import build_session
from lastro.sinks.warehouse import Warehouse
from lastro.sources.landing import ANY_FOLDER_PREFIX, read_landed_files
from lastro.sources.tables import read_registry
from lastro.storage import qualify_path


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its output locations as JSON."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        warehouse = _build_warehouse(options) if options.publish else None
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lastro").setLevel(logging.INFO)
    print(json.dumps(options.job(options, warehouse), indent=2))


def _refresh(options: argparse.Namespace, warehouse: Warehouse | None) -> dict:
    spark = build_session()
    outputs = refresh.run_full_refresh(
        read_landed_files(spark, options.landing),
        read_registry(spark, options.registry),
        _build_run_settings(spark, options),
        options.output,
        warehouse,
        publish_tables=options.publish,
    )
    return asdict(outputs)


def _build_run_settings(
    spark: SparkSession, options: argparse.Namespace
) -> RunSettings:
    settings = RunSettings(
        **{field.name: getattr(options, field.name) for field in fields(RunSettings)}
    )
    if not settings.workbooks or options.landing.rstrip("/").endswith(".parquet"):
        return settings
    paths = [
        (
            path
            if path.startswith(ANY_FOLDER_PREFIX)
            else qualify_path(spark, f"{options.landing}/{path}")
        )
        for path in settings.workbooks
    ]
    return replace(settings, workbooks=paths)


def _publish(options: argparse.Namespace, warehouse: Warehouse) -> dict:
    layers = publish.publish_saved_layers(build_session(), options.output, warehouse)
    return {
        layer: [warehouse.table_name(table, layer) for table in tables]
        for layer, tables in layers.items()
    }


def _build_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(
        options.staging_namespace,
        options.curated_namespace,
        options.catalog,
        options.table_format,
        options.table_location,
    )


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", required=True, help="folder of the layers and documents"
    )

    run_parser = argparse.ArgumentParser(add_help=False)
    run_parser.add_argument(
        "--landing", required=True, help="folder of files, or .parquet table of them"
    )
    run_parser.add_argument(
        "--registry", required=True, help="the watchlist, as .csv or Parquet"
    )
    run_parser.add_argument(
        "--run-date", required=True, type=date.fromisoformat, help="YYYY-MM-DD"
    )
    run_parser.add_argument(
        "--months", type=int, default=RunSettings.months, help="months of history"
    )
    run_parser.add_argument(
        "--skipped-months", type=int, default=0, help="recent months to leave out"
    )
    run_parser.add_argument(
        "--no-exchange", dest="with_exchange", action="store_false", help="skip B3"
    )
    run_parser.add_argument(
        "--workbooks", nargs="*", help="load only these: landing paths or */NAME"
    )
    run_parser.add_argument(
        "--second-encoding", help="for members that are not UTF-8, such as latin-1"
    )
    run_parser.add_argument(
        "--decimal-commas", action="store_true", help="accept 1.234,56 in all filings"
    )
    run_parser.add_argument(
        "--keep-undescribed", action="store_true", help="keep unnamed positions"
    )
    run_parser.add_argument(
        "--source-columns", action="store_true", help="stage unread columns too"
    )

    catalog_parser = argparse.ArgumentParser(add_help=False)
    catalog_parser.add_argument("--staging-namespace")
    catalog_parser.add_argument("--curated-namespace")
    catalog_parser.add_argument("--catalog", default=Warehouse.catalog)
    catalog_parser.add_argument("--table-format", default=Warehouse.table_format)
    catalog_parser.add_argument(
        "--table-location", help="folder for namespaces that do not exist yet"
    )

    parser = argparse.ArgumentParser(prog="lastro", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    refresh_parser = subparsers.add_parser(
        "refresh",
        parents=[run_parser, output_parser, catalog_parser],
        help="the monthly run",
    )
    refresh_parser.add_argument(
        "--no-publish", dest="publish", action="store_false", help="load no tables"
    )
    refresh_parser.set_defaults(job=_refresh)
    export_parser = subparsers.add_parser(
        "export-local",
        parents=[run_parser, output_parser],
        help="run without a catalog",
    )
    export_parser.set_defaults(job=_refresh, publish=False)
    publish_parser = subparsers.add_parser(
        "publish", parents=[output_parser, catalog_parser], help="load saved CSV layers"
    )
    publish_parser.set_defaults(job=_publish, publish=True)
    return parser
