"""Select the source of a run's holdings and holders facts.

The primary monthly filing is used if it has any rows in the run's window. Otherwise the run falls
back to portfolio archives and holder profiles. Those are published months late, so progressively
older windows are tried. The selected source applies to all funds.
"""

from collections.abc import Iterable, Iterator, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    struct,
)

from lastro import schemas
from lastro.functions.dates import MonthWindow, parse_file_month
from lastro.functions.numbers import parse_plain_number
from lastro.operators import conform, facts
from lastro.operators.dimensions import filter_registered_funds

PRIMARY = "primary"
FALLBACK = "fallback"
NO_SOURCE = "none"

PRIMARY_TABLES = (schemas.MONTHLY_HOLDING_LINES, schemas.MONTHLY_HOLDER_LINES)
FALLBACK_TABLES = (
    schemas.PORTFOLIO_LINES,
    schemas.NET_ASSET_LINES,
    schemas.PROFILE_LINES,
)

# Number of recent months skipped by each fallback window, in the order tried.
FALLBACK_MONTH_OFFSETS = (3, 4, 5, 6)


def build_primary_facts(
    raw_tables: Mapping[str, DataFrame],
    funds: DataFrame | None,
    number_parser: conform.NumberParser = parse_plain_number,
) -> tuple[DataFrame, DataFrame]:
    """Build the holdings and holders facts from the raw primary tables."""
    holdings, holders = (
        conform_fn(
            raw_tables[table],
            *conform.get_passthrough_columns(raw_tables[table]),
            number=number_parser
        )
        for table, conform_fn in zip(
            PRIMARY_TABLES, (conform.monthly_holdings, conform.monthly_holders)
        )
    )
    return facts.build_primary_holdings_fact(
        holdings, funds
    ), facts.build_primary_holders_fact(holders, funds)


def build_fallback_facts(
    raw_tables: Mapping[str, DataFrame],
    funds: DataFrame | None,
    *,
    keep_undescribed: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Build the holdings and holders facts from the raw fallback tables."""
    positions = conform.portfolio_lines(
        raw_tables[schemas.PORTFOLIO_LINES], "file_name"
    )
    net_assets = conform.net_asset_lines(
        raw_tables[schemas.NET_ASSET_LINES], "file_name"
    )
    profiles = conform.conform_holder_profiles(raw_tables[schemas.PROFILE_LINES])
    holdings = facts.holdings_fact(positions, funds, keep_undescribed=keep_undescribed)
    return holdings, facts.holders_fact(profiles, net_assets, funds)


def get_primary_files(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``file_name`` of every primary row, including invalid and unregistered rows."""
    return reduce(
        DataFrame.union,
        (raw_tables[table].select("file_name") for table in PRIMARY_TABLES),
    )


def iter_fallback_files(
    raw_tables: Mapping[str, DataFrame], funds: DataFrame | None
) -> Iterator[DataFrame]:
    """For each fallback table, smallest first, yield the names of files that produce fact rows."""
    for table, conform_fn, filter_valid in (
        (
            schemas.NET_ASSET_LINES,
            conform.net_asset_lines,
            facts.filter_valid_net_assets,
        ),
        (
            schemas.PROFILE_LINES,
            conform.conform_holder_profiles,
            facts.filter_valid_profiles,
        ),
        (
            schemas.PORTFOLIO_LINES,
            conform.portfolio_lines,
            facts.filter_valid_positions,
        ),
    ):
        file_funds = (
            filter_valid(conform_fn(raw_tables[table], "file_name"))
            .select("file_name", "cnpj")
            .distinct()
        )
        yield filter_registered_funds(file_funds, funds).select("file_name")


def get_fallback_span(run_date: date, window_months: int) -> MonthWindow:
    """Return the range of file months that spans all of a run's fallback windows."""
    offset_span = max(FALLBACK_MONTH_OFFSETS) - min(FALLBACK_MONTH_OFFSETS)
    return MonthWindow.ending(
        run_date, window_months + offset_span, min(FALLBACK_MONTH_OFFSETS)
    )


def find_first_fallback_window(
    raw_tables: Mapping[str, DataFrame],
    funds: DataFrame | None,
    run_date: date,
    window_months: int,
) -> MonthWindow | None:
    """Return the run's first fallback window that has data, or None.

    Usually only the smallest table needs to be scanned.
    """
    windows = [
        MonthWindow.ending(run_date, window_months, offset)
        for offset in FALLBACK_MONTH_OFFSETS
    ]
    months_with_data = set()
    for files in iter_fallback_files(raw_tables, funds):
        months_with_data.update(
            files.agg(collect_set(parse_file_month("file_name"))).first()[0]
        )
        if months_with_data.intersection(windows[0].months()):
            break
    return next(
        (
            window
            for window in windows
            if months_with_data.intersection(window.months())
        ),
        None,
    )


def build_source_calendar(
    raw_tables: Mapping[str, DataFrame],
    funds: DataFrame | None,
    run_months: MonthWindow,
    window_months: int,
    skipped_months: int = 0,
) -> DataFrame:
    """Resolve the source and window for a run in each of ``run_months``, in a single scan.

    Each file month with data is exploded into candidates for the runs whose windows include it.
    Each run then selects one candidate by source priority, then by smallest month offset.
    """
    primary_files = get_primary_files(raw_tables)
    fallback_files = reduce(DataFrame.union, iter_fallback_files(raw_tables, funds))

    def build_candidates(
        files: DataFrame, priority: int, source: str, offsets: Iterable[int]
    ) -> DataFrame:
        return (
            files.distinct()
            .select(parse_file_month("file_name").alias("file_month"))
            .distinct()
            .withColumn("skip", explode(lit(list(offsets))))
            .withColumn(
                "age", explode(lit(list(range(window_months))).cast("array<int>"))
            )
            .select(
                add_months("file_month", col("skip") + col("age")).alias("run_month"),
                struct(lit(priority), "skip", lit(source).alias("source")).alias(
                    "offer"
                ),
            )
        )

    best_candidates = (
        build_candidates(primary_files, 1, PRIMARY, [max(skipped_months, 0)])
        .union(build_candidates(fallback_files, 2, FALLBACK, FALLBACK_MONTH_OFFSETS))
        .groupBy("run_month")
        .agg(F.min("offer").alias("offer"))
    )
    runs = primary_files.sparkSession.range(
        len(run_months.months()), numPartitions=1
    ).select(
        add_months(lit(run_months.first), col("id").cast("int")).alias("run_month")
    )
    last_month = add_months("run_month", -col("offer.skip"))
    return runs.join(best_candidates, "run_month", "left").select(
        "run_month",
        coalesce("offer.source", lit(NO_SOURCE)).alias("source"),
        col("offer.skip").alias("skipped_months"),
        add_months(last_month, 1 - window_months).alias("first_month"),
        last_month.alias("last_month"),
    )
