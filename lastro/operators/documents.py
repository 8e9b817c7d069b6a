"""What the dashboard is served: the sections of each fund's document, and the index of funds."""

from dataclasses import dataclass, replace
from datetime import datetime, timezone
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    format_string,
    isnull,
    left,
    lit,
    sort_array,
    struct,
    unix_date,
    when,
)

from lastro.functions.numbers import finite_or_null
from lastro.operators import portfolio, series
from lastro.operators.dimensions import filter_registered_funds
from lastro.operators.skew import with_row_number
from lastro.operators.star import StarSchema
from lastro.schemas import (
    FUND_ATTRIBUTES,
    FUND_COLUMNS,
    FUNDS_FOLDER,
    SERIES_FIELDS,
    SNAPSHOT_FIELDS,
    TOP_HOLDING_FIELDS,
)
from lastro.session import run_concurrently
from lastro.storage import materialize


@dataclass(frozen=True)
class FactSummary:
    """What the index, the overviews and the series share, so that none reads a fact for it again.

    ``entries`` are the index entries with each fund's ``latest_snapshot`` and ``latest_cotistas``,
    and ``totals`` has each portfolio's total.
    """

    entries: DataFrame
    totals: DataFrame

    def of_funds(self, funds: DataFrame) -> "FactSummary":
        """The part that belongs to the funds of a table that lists each ``cnpj`` once."""
        return FactSummary(
            *(filter_registered_funds(rows, funds) for rows in vars(self).values())
        )


def summarize_facts(star: StarSchema) -> FactSummary:
    """Store the summary of all funds, from one pass over each fact."""
    snapshots = series.latest_snapshot(star.quotes, daily_records=F.count("*")).select(
        "cnpj",
        "daily_records",
        _record_struct("data_cotacao", SNAPSHOT_FIELDS).alias("latest_snapshot"),
    )
    holders = series.get_latest_holders(
        star.holders, cotistas_records=F.count("*")
    ).select(
        "cnpj",
        "cotistas_records",
        _record_struct("data_referencia", SERIES_FIELDS["cotistas"]).alias(
            "latest_cotistas"
        ),
    )
    totals = portfolio.materialize_portfolio_totals(star.holdings)
    invested = totals.select("cnpj").distinct().withColumn("has_carteira", lit(True))
    entries = build_index_entries(star, snapshots, holders, invested)
    return FactSummary(materialize(entries, "index"), totals)


def daily_records(
    quotes: DataFrame, *, is_stored: bool = False, sizes: DataFrame | None = None
) -> DataFrame:
    """The daily series as ``cnpj``, ``seq`` and the ``record`` that documents list."""
    record = _record_struct("data_cotacao", SERIES_FIELDS["daily"])
    numbered = series.compute_daily_returns(quotes, is_stored=is_stored, sizes=sizes)
    return numbered.select("cnpj", "seq", record)


def build_holder_records(
    holders: DataFrame, *, is_stored: bool = False, sizes: DataFrame | None = None
) -> DataFrame:
    """The holder series as ``cnpj``, ``seq`` and the ``record`` that documents list."""
    record = _record_struct("data_referencia", SERIES_FIELDS["cotistas"])
    numbered = series.build_holders_series(holders, is_stored=is_stored, sizes=sizes)
    return numbered.select("cnpj", "seq", record)


def build_series_records(
    star: StarSchema, summary: FactSummary | None = None
) -> dict[str, DataFrame]:
    """The four series of stored facts, a row per element. A portfolio's records share a ``seq``."""

    def by_date(shares: DataFrame, name: str) -> DataFrame:
        seq = unix_date("data_referencia").cast("bigint").alias("seq")
        return shares.select(
            "cnpj", seq, _record_struct("data_referencia", SERIES_FIELDS[name])
        )

    def sizes(count: str) -> DataFrame | None:
        return (
            summary.entries.select("cnpj", col(count).alias("count"))
            if summary
            else None
        )

    # Numbering a series runs jobs of its own.
    daily, holders = run_concurrently(
        star.funds.sparkSession,
        lambda: daily_records(
            star.quotes, is_stored=True, sizes=sizes("daily_records")
        ),
        lambda: build_holder_records(
            star.holders, is_stored=True, sizes=sizes("cotistas_records")
        ),
    )
    totals = summary.totals if summary else None
    return {
        "daily": daily,
        "cotistas": holders,
        "carteira_por_tipo": by_date(
            portfolio.compute_share_by_type(star.holdings), "carteira_por_tipo"
        ),
        "carteira_por_ativo": by_date(
            portfolio.compute_share_by_asset(star.holdings, totals),
            "carteira_por_ativo",
        ),
    }


def nest_series(funds: DataFrame, **records: DataFrame) -> DataFrame:
    """One row per fund with each given series as a list in ``seq`` order, empty without records.

    A fund's lists have to fit in one row. :func:`nested_series_by_year` divides them, and the
    document export has no such limit.
    """
    nested = funds.select("cnpj")
    for name, rows in records.items():
        in_order = sort_array(collect_list(struct("seq", "record")))["record"]
        lists = rows.groupBy("cnpj").agg(in_order.alias(name))
        nested = nested.join(lists, "cnpj", "left").withColumn(
            name, coalesce(name, array())
        )
    return nested


def nest_series_by_year(**records: DataFrame) -> DataFrame:
    """:func:`nested_series` with one row for each fund and ``year`` that has any record."""
    year = left("record.data", lit(4)).cast("int").alias("year")
    parts = (
        rows.select("cnpj", year, struct("seq", "record").alias(name))
        for name, rows in records.items()
    )
    stacked = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)
    lists = (sort_array(collect_list(name))["record"].alias(name) for name in records)
    return stacked.groupBy("cnpj", "year").agg(*lists)


def build_fund_overviews(
    star: StarSchema, summary: FactSummary | None = None
) -> DataFrame:
    """Every section of a fund's document but its series, in one small row per fund."""
    summary = summary or summarize_facts(star)
    ranked = struct(
        "rank_no", struct(*_json_safe_columns(TOP_HOLDING_FIELDS)).alias("position")
    )
    latest = _latest_holdings_struct(
        F.max("data_referencia"),
        F.max("total"),
        sort_array(collect_list(ranked))["position"],
    )
    top = portfolio.get_top_holdings(
        star.holdings, is_stored=True, totals=summary.totals
    )
    no_holdings = _latest_holdings_struct(lit(None), lit(0.0), array())
    metadata = struct(*FUND_COLUMNS).alias("metadata")
    return (
        summary.entries.select("cnpj", metadata, "latest_snapshot", "latest_cotistas")
        .join(top.groupBy("cnpj").agg(latest), "cnpj", "left")
        .withColumn("latest_holdings", coalesce("latest_holdings", no_holdings))
    )


def build_index_entries(star: StarSchema, *figures: DataFrame) -> DataFrame:
    """Every fund with the path of its document and its record counts.

    The facts are counted unless the counts come in ``figures``: tables of at most one row per fund,
    whose other columns are added too.
    """
    path = format_string(f"{FUNDS_FOLDER}/%s.json", "cnpj")
    entries = star.funds.withColumn("dataset_path", path)
    for per_fund in figures or [_count_records(star)]:
        entries = entries.join(per_fund, "cnpj", "left")
    return entries.fillna(
        {"daily_records": 0, "cotistas_records": 0, "has_carteira": False}
    )


def build_fund_index(star: StarSchema) -> DataFrame:
    """The index entries, numbered from 1 in the order of the registry."""
    numbered = with_row_number(star.funds, [], ["entry_no"], "list_no")
    return build_index_entries(
        replace(star, funds=numbered.select("cnpj", "list_no", *FUND_ATTRIBUTES))
    )


def diff_registries(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Each fund of either list, as ``added``, ``removed``, ``changed`` or ``unchanged``."""
    before, after = (
        funds.select("cnpj", struct(*FUND_ATTRIBUTES).alias(name))
        for funds, name in ((earlier, "before"), (later, "after"))
    )
    change = (
        when(isnull("before"), "added")
        .when(isnull("after"), "removed")
        .when(col("before") != col("after"), "changed")
        .otherwise("unchanged")
    )
    return before.join(after, "cnpj", "full").select(
        "cnpj", change.alias("change_kind")
    )


def format_timestamp(moment: datetime) -> str:
    """A run time as the index states it: UTC, in whole seconds."""
    return f"{moment.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"


def _count_records(star: StarSchema) -> DataFrame:
    facts = enumerate((star.quotes, star.holders, star.holdings))
    tagged = (rows.select("cnpj", lit(number).alias("fact")) for number, rows in facts)
    quotes, holders, positions = (
        count_if(col("fact") == number) for number in range(3)
    )
    return (
        reduce(DataFrame.union, tagged)
        .groupBy("cnpj")
        .agg(
            quotes.alias("daily_records"),
            holders.alias("cotistas_records"),
            (positions > 0).alias("has_carteira"),
        )
    )


def _record_struct(day: str, fields: dict[str, str]) -> Column:
    return struct(
        col(day).cast("string").alias("data"), *_json_safe_columns(fields)
    ).alias("record")


def _json_safe_columns(fields: dict[str, str]) -> list[Column]:
    """JSON has no NaN or infinity, so a figure that overflowed is published as null."""
    return [
        finite_or_null(name).alias(name) if kind == "double" else col(name)
        for name, kind in fields.items()
    ]


def _latest_holdings_struct(day: Column, total: Column, top: Column) -> Column:
    fields = (
        day.cast("string").alias("data"),
        finite_or_null(total).alias("total"),
        top.alias("top"),
    )
    return struct(*fields).alias("latest_holdings")
