"""Monthly performance, rankings and category indices.

``quotes`` always has one row per fund and day (see :func:`lastro.operators.facts.current_quotes`),
so the size of each per-fund window partition is bounded by the number of calendar days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    lag,
    max_by,
    percentile_approx,
    product,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from lastro.functions.dates import month_start
from lastro.functions.numbers import (
    percent_of,
    relative_change,
    round_like_numpy,
    total,
)
from lastro.operators.dimensions import with_fund_attributes
from lastro.operators.skew import join_lookup, with_row_number, with_group_aggregates

# Absolute daily returns above this fraction are treated as filing errors and excluded from indices.
MAX_PLAUSIBLE_RETURN = 0.5


def fund_history_window() -> WindowSpec:
    """Return a window partitioned by fund and ordered by ascending quote date."""
    return Window.partitionBy("cnpj").orderBy("data_cotacao")


def with_day_return(quotes: DataFrame) -> DataFrame:
    """Add ``day_return``, the fractional return since the fund's previous quote, across any gap."""
    previous_nav = lag("valor_cota").over(fund_history_window())
    return quotes.withColumn("day_return", relative_change("valor_cota", previous_nav))


def previous_month_value(column: str) -> Column:
    """Return the fund's previous calendar month value in monthly data, or null if it is missing."""
    window = Window.partitionBy("cnpj").orderBy("report_month")
    is_consecutive = lag("report_month").over(window) == add_months("report_month", -1)
    return when(is_consecutive, lag(column).over(window))


def compute_monthly_performance(quotes: DataFrame) -> DataFrame:
    """Compute each fund's monthly closing values, flows and month-over-month return."""
    closing_cols = ("valor_cota", "patrimonio_liquido", "numero_cotistas")
    return (
        # Repartition by fund so the aggregation and the window share a single shuffle.
        quotes.repartition("cnpj")
        .groupBy("cnpj", month_start("data_cotacao").alias("report_month"))
        .agg(
            count("*").alias("quote_days"),
            F.max("data_cotacao").alias("close_date"),
            *(max_by(name, "data_cotacao").alias(name) for name in closing_cols),
            total("captacoes").alias("captacoes"),
            total("resgates").alias("resgates"),
        )
        .withColumn(
            "return_pct",
            relative_change("valor_cota", previous_month_value("valor_cota")) * 100,
        )
    )


def rank_managers(monthly: DataFrame, funds: DataFrame) -> DataFrame:
    """Rank managers by net assets per month, with market share and flows. Ties share a rank."""
    amount_cols = ("patrimonio_liquido", "captacoes", "resgates")
    managers = (
        with_fund_attributes(monthly, funds, "gestora", how="inner")
        .groupBy("report_month", "gestora")
        .agg(
            count("*").alias("funds"),
            *(F.sum(name).alias(name) for name in amount_cols),
        )
    )
    numbered = _number_rows_descending(managers, ["report_month"], "patrimonio_liquido")
    market_totals = numbered.groupBy("report_month").agg(
        F.sum("patrimonio_liquido").alias("market")
    )
    ranked = _with_tied_ranks(
        numbered, ["report_month"], round_like_numpy("patrimonio_liquido", 2)
    )
    market_share = when(col("market") > 0, percent_of("patrimonio_liquido", "market"))
    return join_lookup(ranked, market_totals, ["report_month"]).select(
        *managers.columns, market_share.alias("share_pct"), "rank_no"
    )


def rank_peers(monthly: DataFrame, funds: DataFrame) -> DataFrame:
    """Rank each fund's monthly return within its industry class and add the class median.

    The exact median is computed from the middle row numbers to avoid collecting a whole class in
    one task.
    """
    peer_keys = ["report_month", "classe_anbima"]
    classified_funds = funds.filter(col("classe_anbima") != "")
    returns = (
        with_fund_attributes(monthly, classified_funds, "classe_anbima", how="inner")
        .filter(col("return_pct").isNotNull())
        .select("cnpj", *peer_keys, "return_pct")
    )
    numbered = _number_rows_descending(returns, peer_keys, "return_pct")
    medians = (
        with_group_aggregates(numbered, peer_keys, peers=count("*"))
        .filter((col("place") * 2).between(col("peers"), col("peers") + 2))
        .groupBy(*peer_keys, "peers")
        .agg(avg("return_pct").alias("peer_median_pct"))
    )
    ranked = _with_tied_ranks(numbered, peer_keys, round_like_numpy("return_pct", 8))
    return join_lookup(ranked, medians, peer_keys).select(
        *returns.columns, "peers", "rank_no", "peer_median_pct"
    )


def get_valid_returns(quotes: DataFrame, funds: DataFrame) -> DataFrame:
    """Return registered funds' plausible daily returns, with prior net assets as ``weight``."""
    returns = (
        with_day_return(quotes)
        .withColumn("weight", lag("patrimonio_liquido").over(fund_history_window()))
        .filter((col("weight") > 0) & (F.abs("day_return") <= MAX_PLAUSIBLE_RETURN))
        .select("cnpj", "data_cotacao", "day_return", "weight")
    )
    return with_fund_attributes(returns, funds, "categoria_cvm", how="inner")


def compute_category_index(returns: DataFrame) -> DataFrame:
    """Compound each category's asset-weighted daily returns into a base-100 index."""
    cumulative_window = Window.partitionBy("categoria_cvm").orderBy("data_cotacao")
    return _compute_category_returns(returns).withColumn(
        "index_level", 100 * product(1 + col("day_return")).over(cumulative_window)
    )


def compute_category_betas(returns: DataFrame, min_observations: int = 20) -> DataFrame:
    """Regress each fund's daily return on its category's return using ordinary least squares."""
    fund_return = col("day_return")
    category_return = col("category_return")
    categories = _compute_category_returns(returns).withColumnRenamed(
        "day_return", "category_return"
    )
    return (
        join_lookup(returns, categories, ["categoria_cvm", "data_cotacao"])
        .groupBy("cnpj")
        .agg(
            count("*").alias("observations"),
            regr_intercept(fund_return, category_return).alias("alpha"),
            regr_slope(fund_return, category_return).alias("beta"),
            regr_r2(fund_return, category_return).alias("r_squared"),
            (
                (F.min(fund_return) < F.max(fund_return))
                & (F.min(category_return) < F.max(category_return))
            ).alias("varies"),
        )
        .filter(col("varies") & (col("observations") >= min_observations))
        .drop("varies")
    )


def compute_return_quantiles(
    daily_returns: DataFrame, funds: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Compute the median and tail quantiles of published daily returns by category and month.

    Quantiles are approximated with mergeable sketches, with a relative rank error of at most
    1/``accuracy``.
    """
    probabilities = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
    return (
        with_fund_attributes(
            daily_returns.filter(col("seq") > 1), funds, "categoria_cvm"
        )
        .groupBy("categoria_cvm", month_start("data_cotacao").alias("report_month"))
        .agg(
            count("*").alias("return_count"),
            percentile_approx(
                "retorno_pct", list(probabilities.values()), accuracy
            ).alias("quantiles"),
        )
        .withColumns(
            {name: col("quantiles")[i] for i, name in enumerate(probabilities)}
        )
        .drop("quantiles")
    )


def _compute_category_returns(returns: DataFrame) -> DataFrame:
    weighted_mean = F.sum(col("weight") * col("day_return")) / F.sum("weight")
    return returns.groupBy("categoria_cvm", "data_cotacao").agg(
        count("*").alias("funds"), weighted_mean.alias("day_return")
    )


def _number_rows_descending(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    return with_row_number(df, keys, [-col(order_col)], "place")


def _with_tied_ranks(
    numbered: DataFrame, keys: Sequence[str], tie_key: Column
) -> DataFrame:
    """Add ``rank_no``, the minimum ``place`` among a group's rows with the same ``tie_key``."""
    keyed = numbered.withColumn("level", tie_key)
    return with_group_aggregates(keyed, [*keys, "level"], rank_no=F.min("place"))
