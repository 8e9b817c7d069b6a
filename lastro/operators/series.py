"""Build each fund's published daily and holder time series, and their latest values."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bit_or,
    coalesce,
    collect_list,
    date_add,
    explode,
    expr,
    flatten,
    getbit,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from lastro.functions.dates import month_start
from lastro.functions.numbers import relative_change, round_like_numpy
from lastro.operators.skew import with_row_number

# A fund-day can have several rows, so the columns after the date break ties deterministically.
DAILY_ORDER = (
    "data_cotacao",
    "fonte",
    "valor_cota",
    "patrimonio_liquido",
    "numero_cotistas",
)
HOLDERS_ORDER = ("data_referencia", "numero_cotistas", "patrimonio_liquido")


def compute_daily_returns(
    quotes: DataFrame, *, is_stored: bool = False, sizes: DataFrame | None = None
) -> DataFrame:
    """Number each fund's quotes in order and compute the percentage return from the previous row.

    The return ignores calendar gaps, uses unrounded NAVs and is 0 in a fund's first row.
    """
    numbered = with_row_number(
        quotes.select("cnpj", *DAILY_ORDER),
        ["cnpj"],
        DAILY_ORDER,
        "seq",
        previous={"previous_nav": "valor_cota"},
        is_stored=is_stored,
        sizes=sizes,
    )
    return_pct = coalesce(relative_change("valor_cota", "previous_nav") * 100, lit(0.0))
    return numbered.select(
        "cnpj",
        "seq",
        "data_cotacao",
        round_like_numpy("valor_cota", 6).alias("valor_cota"),
        round_like_numpy(_coalesce_zero("patrimonio_liquido"), 2).alias(
            "patrimonio_liquido"
        ),
        _coalesce_zero("numero_cotistas").alias("numero_cotistas"),
        round_like_numpy(return_pct, 4).alias("retorno_pct"),
    )


def build_holders_series(
    holders: DataFrame, *, is_stored: bool = False, sizes: DataFrame | None = None
) -> DataFrame:
    """Number each fund's monthly holder rows in order, filling null values with 0."""
    df = holders.select("cnpj", *HOLDERS_ORDER)
    numbered = with_row_number(
        df, ["cnpj"], HOLDERS_ORDER, "seq", is_stored=is_stored, sizes=sizes
    )
    return numbered.select(
        "cnpj",
        "seq",
        "data_referencia",
        _coalesce_zero("numero_cotistas").alias("numero_cotistas"),
        round_like_numpy(_coalesce_zero("patrimonio_liquido"), 2).alias(
            "patrimonio_liquido"
        ),
    )


def latest_snapshot(quotes: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the last row of each fund's daily series, without filling nulls as the series does.

    ``aggregates`` are computed over all of the fund's rows in the same pass.
    """
    return _get_last_row_per_fund(quotes, DAILY_ORDER, aggregates).select(
        "cnpj",
        "data_cotacao",
        round_like_numpy("valor_cota", 6).alias("valor_cota"),
        round_like_numpy("patrimonio_liquido", 2).alias("patrimonio_liquido"),
        "numero_cotistas",
        *aggregates,
    )


def get_latest_holders(holders: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the last row of each fund's holder series, without filling nulls as the series does.

    ``aggregates`` are computed over all of the fund's rows in the same pass.
    """
    latest = _get_last_row_per_fund(holders, HOLDERS_ORDER, aggregates)
    return latest.withColumn(
        "patrimonio_liquido", round_like_numpy("patrimonio_liquido", 2)
    )


def compute_date_coverage(
    funds: DataFrame, dates_by_series: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the distinct dates per fund and series, with their count, minimum and maximum.

    ``dates_by_series`` maps each series name to a two-column DataFrame of fund id and date.
    """
    tagged_dfs = (
        df.toDF("cnpj", "day").withColumn("series", lit(name))
        for name, df in dates_by_series.items()
    )
    # Encode each month's days as an integer bitmask to minimize shuffle size.
    day_bit = expr("shiftleft(1, day(day) - 1)")
    offsets = F.filter(lit(list(range(31))), lambda offset: getbit("days", offset) == 1)
    decoded_dates = transform(offsets, lambda offset: date_add("month", offset))
    coverage = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("cnpj", "series", month_start("day").alias("month"))
        .agg(bit_or(day_bit).alias("days"))
        .groupBy("cnpj", "series")
        .agg(sort_array(flatten(collect_list(decoded_dates))).alias("dates"))
    )
    return (
        funds.select("cnpj", explode(lit(list(dates_by_series))).alias("series"))
        .join(coverage, ["cnpj", "series"], "left")
        .withColumn("dates", coalesce("dates", array()))
        .select(
            "cnpj",
            "series",
            size("dates").cast("bigint").alias("date_count"),
            array_min("dates").alias("first_date"),
            array_max("dates").alias("last_date"),
            "dates",
        )
    )


def _get_last_row_per_fund(
    df: DataFrame, order_by: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    last_row = F.max(struct(*order_by)).alias("last")
    return (
        df.groupBy("cnpj")
        .agg(last_row, *agg_exprs)
        .select("cnpj", "last.*", *aggregates)
    )


def _coalesce_zero(column: str) -> Column:
    return coalesce(column, lit(0))
