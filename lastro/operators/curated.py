"""The curated layer: daily mean NAV and total net assets by segment, plus derived reports.

Pass None for ``funds`` when the quotes already include the fund attributes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    grouping_id,
    lag,
    lit,
    max_by,
    when,
)

from lastro.functions.dates import month_start
from lastro.functions.numbers import relative_change, total
from lastro.operators.dimensions import with_fund_attributes
from lastro.schemas import CURATED_TABLES, FUND_ATTRIBUTES, FUND_DAY_KEY

# Net assets that round to less than a cent are too small a denominator for a percentage change.
_MIN_BASE_VALUE = 0.005


def enriched_quotes(quotes: DataFrame, funds: DataFrame | None) -> DataFrame:
    """Enrich daily quotes with fund attributes, which are null for unregistered funds."""
    enriched = with_fund_attributes(quotes, funds, *FUND_ATTRIBUTES)
    return enriched.select(
        *FUND_DAY_KEY, "valor_cota", "patrimonio_liquido", "fonte", *FUND_ATTRIBUTES
    )


def aggregate_by_segment(
    quotes: DataFrame, funds: DataFrame | None, attribute: str
) -> DataFrame:
    """Compute daily mean NAV and total net assets by one fund attribute, including the null group.

    NAV is the unweighted mean over rows, so a duplicate fund-day counts twice.
    """
    enriched = with_fund_attributes(quotes, funds, attribute)
    return enriched.groupBy("data_cotacao", attribute).agg(*_measures())


def aggregate_daily_segments(quotes: DataFrame, funds: DataFrame | None) -> DataFrame:
    """Compute :func:`aggregate_by_segment` for every curated ``table_name`` in a single shuffle."""
    return (
        with_fund_attributes(quotes, funds, *CURATED_TABLES.values())
        .withColumnsRenamed(
            {attribute: table for table, attribute in CURATED_TABLES.items()}
        )
        .unpivot(
            ["data_cotacao", "valor_cota", "patrimonio_liquido"],
            list(CURATED_TABLES),
            "table_name",
            "segment",
        )
        .groupBy("table_name", "data_cotacao", "segment")
        .agg(*_measures())
    )


def split_curated_tables(daily_segments: DataFrame) -> dict[str, DataFrame]:
    """Split :func:`aggregate_daily_segments` by table, renaming ``segment`` to its attribute."""
    return {
        table: daily_segments.filter(col("table_name") == table)
        .drop("table_name")
        .withColumnRenamed("segment", attribute)
        for table, attribute in CURATED_TABLES.items()
    }


def build_scorecards(daily_segments: DataFrame) -> DataFrame:
    """Compute each segment's monthly closing values and change from the previous calendar month."""
    monthly_closes = daily_segments.groupBy(
        "table_name", "segment", month_start("data_cotacao").alias("report_month")
    ).agg(
        F.max("data_cotacao").alias("data_cotacao"),
        max_by("valor_cota", "data_cotacao").alias("valor_cota"),
        max_by("patrimonio_liquido", "data_cotacao").alias("patrimonio_liquido"),
    )
    window = Window.partitionBy("table_name", "segment").orderBy("report_month")
    is_consecutive = lag("report_month").over(window) == add_months("report_month", -1)
    previous_nav = when(is_consecutive, lag("valor_cota").over(window))
    previous_assets = lag("patrimonio_liquido").over(window)
    base_assets = when(
        is_consecutive & (previous_assets >= _MIN_BASE_VALUE), previous_assets
    )
    return monthly_closes.withColumns(
        {
            "nav_change_pct": relative_change("valor_cota", previous_nav) * 100,
            "net_assets_change_pct": relative_change("patrimonio_liquido", base_assets)
            * 100,
        }
    )


def build_drilldown(quotes: DataFrame, funds: DataFrame) -> DataFrame:
    """Aggregate daily metrics at the market, category, manager and category-manager levels.

    Pre-aggregating to fund-day grain replaces the distinct count of funds with a plain count.
    """
    fund_days = quotes.groupBy(*FUND_DAY_KEY).agg(
        count("*").alias("quotes"),
        F.sum("valor_cota").alias("nav_sum"),
        F.sum("patrimonio_liquido").alias("patrimonio_liquido"),
    )
    levels = lit(["category_manager", "category", "manager", "total"])
    day = "data_cotacao"
    category = "categoria_cvm"
    manager = "gestora"
    grouping_sets = [[day, category, manager], [day, category], [day, manager], [day]]
    return (
        with_fund_attributes(fund_days, funds, category, manager)
        .groupingSets(grouping_sets, day, category, manager)
        .agg(
            levels[grouping_id()].alias("drill_level"),
            count("*").alias("funds"),
            (F.sum("nav_sum") / F.sum("quotes")).alias("valor_cota"),
            F.sum("patrimonio_liquido").alias("patrimonio_liquido"),
        )
        .select(
            day,
            "drill_level",
            category,
            manager,
            "funds",
            "valor_cota",
            "patrimonio_liquido",
        )
    )


def _measures() -> list[Column]:
    return [
        avg("valor_cota").alias("valor_cota"),
        total("patrimonio_liquido").alias("patrimonio_liquido"),
    ]
