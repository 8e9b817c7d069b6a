"""Interactive dashboard views, computed for all funds at once: search, date filters and labels."""

import re
import unicodedata
from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    pandas_udf,
    when,
)

from lastro.functions.dates import DateRange
from lastro.functions.numbers import percent_of
from lastro.functions.ptbr import (
    MISSING_PLACEHOLDER,
    format_count,
    format_currency,
    format_percent,
)
from lastro.functions.text import asset_key, asset_label, first_non_empty, fund_label
from lastro.operators import series
from lastro.operators.dimensions import with_fund_attributes
from lastro.operators.documents import build_series_records
from lastro.operators.skew import with_group_aggregates
from lastro.operators.star import StarSchema
from lastro.schemas import ASSET_KEY, PORTFOLIO_KEY

_COMBINING_MARKS = re.compile("[\u0300-\u036f]")


def search_funds(funds: DataFrame, queries: Sequence[str]) -> DataFrame:
    """Find the funds whose name or ID contains each trimmed query, ignoring case and accents.

    Queries are numbered from 1 and evaluated in a single pass. An empty query matches every fund.
    """

    def normalize_text(text: str) -> str:
        return _COMBINING_MARKS.sub("", unicodedata.normalize("NFD", text)).lower()

    # Spark lacks Unicode decomposition, and its accent-insensitive collations also fold other letters.
    @pandas_udf("string")
    def normalize_names(names: pd.Series) -> pd.Series:
        return names.fillna("").map(normalize_text)

    terms = [normalize_text(query.strip()) for query in queries]
    conditions = [
        col("name").contains(term) | col("cnpj").contains(term) for term in terms
    ]
    normalized = funds.withColumn("name", normalize_names("nome"))
    return _explode_matches(normalized, conditions, "search_no").select(
        "search_no", "cnpj", "nome"
    )


def filter_by_date_ranges(
    df: DataFrame, date_col: str, ranges: Sequence[DateRange]
) -> DataFrame:
    """Select each range's rows with a 1-based ``range_no``. Returns and shares are not recomputed."""
    return _explode_matches(
        df, [date_range.contains(date_col) for date_range in ranges], "range_no"
    )


def get_fund_records(star: StarSchema, fund_id: str) -> DataFrame:
    """Return a fund's four series in long format, with the ``amount`` and ``pct`` to plot."""
    series_dfs = (
        df.select("cnpj", lit(name).alias("series"), "record.*")
        for name, df in build_series_records(star.of_fund(fund_id)).items()
    )
    records = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), series_dfs
    )
    return records.select(
        "cnpj",
        "series",
        col("data").cast("date").alias("record_date"),
        *ASSET_KEY,
        "numero_cotistas",
        coalesce("valor_cota", "patrimonio_liquido", "valor_mercado").alias("amount"),
        coalesce("retorno_pct", "percentual").alias("pct"),
    )


def build_fund_summaries(
    funds: DataFrame, quotes: DataFrame, holders: DataFrame
) -> DataFrame:
    """Build each fund's summary. The monthly holder count overrides the daily one, even when 0."""
    monthly_holders = series.get_latest_holders(holders).select(
        "cnpj", col("numero_cotistas").alias("monthly_holders")
    )
    subtitle_columns = ("cnpj", "categoria_cvm", "gestora")
    subtitle_parts = (
        first_non_empty(name, lit(MISSING_PLACEHOLDER)) for name in subtitle_columns
    )
    return (
        funds.join(series.latest_snapshot(quotes), "cnpj", "left")
        .join(monthly_holders, "cnpj", "left")
        .select(
            "cnpj",
            first_non_empty("nome", "cnpj").alias("title"),
            concat_ws(" · ", *subtitle_parts).alias("subtitle"),
            coalesce(
                col("data_cotacao").cast("string"), lit(MISSING_PLACEHOLDER)
            ).alias("date_text"),
            format_currency("valor_cota").alias("nav_text"),
            format_currency("patrimonio_liquido").alias("net_assets_text"),
            format_count(coalesce("monthly_holders", "numero_cotistas")).alias(
                "holders_text"
            ),
        )
    )


def build_holdings_report(positions: DataFrame, funds: DataFrame) -> DataFrame:
    """Format registered funds' positions with display labels and Brazilian number formatting."""
    with_totals = with_group_aggregates(
        positions, PORTFOLIO_KEY, total=F.sum("valor_mercado")
    )
    return with_fund_attributes(with_totals, funds, "nome", how="inner").select(
        *PORTFOLIO_KEY,
        fund_label().alias("fund_label"),
        asset_key().alias("asset_key"),
        asset_label().alias("asset_label"),
        format_currency("valor_mercado").alias("value_text"),
        format_count("quantidade").alias("quantity_text"),
        format_percent(percent_of("valor_mercado", "total")).alias("share_text"),
    )


def _explode_matches(
    df: DataFrame, conditions: Sequence[Column], index_col: str
) -> DataFrame:
    """Emit each row once per matching condition, tagged with that condition's 1-based index."""
    indices = array(
        *(when(condition, i) for i, condition in enumerate(conditions, start=1))
    )
    return df.select(explode(indices).alias(index_col), "*").where(
        col(index_col).isNotNull()
    )
