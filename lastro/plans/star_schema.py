"""Build a run's star schema: three fact tables and four dimensions over a window of file months."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lastro import schemas
from lastro.functions.dates import MonthWindow
from lastro.functions.numbers import parse_locale_number, parse_plain_number
from lastro.operators import conform, dimensions, facts, monthly_source
from lastro.operators.star import StarSchema
from lastro.sources.tables import read_table
from lastro.storage import materialize

log = logging.getLogger(__name__)

# Returns the raw lines filed within a window for each requested table. Exchange rows have no file
# month, so they are returned unfiltered.
LineSource = Callable[[Sequence[str], MonthWindow], dict[str, DataFrame]]


@dataclass(frozen=True)
class RunSettings:
    """Scope and parsing options for a run, independent of the system clock."""

    run_date: date
    months: int = 24
    skipped_months: int = 0
    with_exchange: bool = True
    workbooks: Sequence[str] | None = None
    """Workbooks to load, as paths or ``*/<name>`` patterns. Defaults to all landed workbooks."""
    second_encoding: str | None = None
    """Optional fallback encoding for daily and primary monthly members that are not valid UTF-8."""
    decimal_commas: bool = False
    """Whether to accept decimal commas in daily and primary monthly filings."""
    keep_undescribed: bool = False
    """Whether to keep fallback positions that have no asset type, issuer or code."""
    source_columns: bool = False
    """Whether to stage the extra source columns of landed daily and primary monthly filings."""

    @property
    def window(self) -> MonthWindow:
        """The window of file months to read for daily and primary monthly filings."""
        return MonthWindow.ending(self.run_date, self.months, self.skipped_months)


def build_star_schema(
    source: LineSource, registry: DataFrame, run: RunSettings
) -> StarSchema:
    """Build the star schema from registered funds' filings in the window and all exchange rows."""
    funds = materialize(dimensions.deduplicate_registry(registry), "funds")
    tables = [schemas.DAILY_LINES, *monthly_source.PRIMARY_TABLES]
    lines = source(
        [*tables, schemas.EXCHANGE_ROWS] if run.with_exchange else tables, run.window
    )

    exchange_quotes = (
        conform.exchange_quotes(lines[schemas.EXCHANGE_ROWS])
        if run.with_exchange
        else None
    )
    daily_lines = lines[schemas.DAILY_LINES]
    parse_number = parse_locale_number if run.decimal_commas else parse_plain_number
    filings = conform.daily_filings(
        daily_lines, *conform.get_passthrough_columns(daily_lines), number=parse_number
    )
    quotes = facts.daily_fact(filings, exchange_quotes, funds)
    if monthly_source.get_primary_files(lines).isEmpty():
        return StarSchema(funds, quotes, *_load_fallback_facts(source, funds, run))
    return StarSchema(
        funds, quotes, *monthly_source.build_primary_facts(lines, funds, parse_number)
    )


def make_parquet_line_source(spark: SparkSession, folder: str) -> LineSource:
    """Create a ``LineSource`` for filings already unpacked into Parquet tables."""

    def read_lines(table: str, window: MonthWindow) -> DataFrame:
        lines = read_table(spark, folder, table)
        return (
            lines if table == schemas.EXCHANGE_ROWS else lines.filter(window.has_file())
        )

    return lambda tables, window: {table: read_lines(table, window) for table in tables}


def _load_fallback_facts(
    source: LineSource, funds: DataFrame, run: RunSettings
) -> tuple[DataFrame, DataFrame]:
    """Build monthly facts from the first fallback window with data, reading all windows once."""
    fallback_span = monthly_source.get_fallback_span(run.run_date, run.months)
    lines = source(monthly_source.FALLBACK_TABLES, fallback_span)
    window = monthly_source.find_first_fallback_window(
        lines, funds, run.run_date, run.months
    )
    if window is None:
        log.warning("No monthly source has data for the run of %s.", run.run_date)
    in_window = window.has_file() if window else lit(False)
    holdings, holders = monthly_source.build_fallback_facts(
        {table: df.filter(in_window) for table, df in lines.items()},
        funds,
        keep_undescribed=run.keep_undescribed,
    )
    # Only primary filings have quantities. Add a null column so both sources share one schema.
    null_quantity = lit(None).cast("double").alias("quantidade")
    return (
        holdings.select(*holdings.drop("fonte").columns, null_quantity, "fonte"),
        holders,
    )
