"""Volatility, drawdown and outliers in funds' NAV histories.

``quotes`` always has one row per fund and day (see :func:`lastro.operators.facts.current_quotes`),
so the size of each per-fund window partition is bounded by the number of calendar days.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    day,
    lag,
    last,
    max_by,
    median,
    min_by,
    month,
    row_number,
    stddev_samp,
    struct,
    try_divide,
    when,
    year,
)

from lastro.analytics.performance import fund_history_window, with_day_return
from lastro.functions.numbers import relative_change
from lastro.schemas import FUND_DAY_KEY

TRADING_DAYS_PER_YEAR = 252
TRADING_DAYS_PER_MONTH = 21

_ANNUALISATION_FACTOR = math.sqrt(TRADING_DAYS_PER_YEAR)
# Return deviations below this are floating-point noise rather than real NAV variation.
_MIN_DEVIATION = 1e-12


def compute_risk_profiles(quotes: DataFrame) -> DataFrame:
    """Compute each fund's full-history total return, annualised volatility and maximum drawdown."""
    quote_date = col("data_cotacao")
    nav = col("valor_cota")
    return (
        with_day_return(quotes)
        .withColumn("drawdown", 1 - nav / F.max(nav).over(fund_history_window()))
        .groupBy("cnpj")
        .agg(
            count("*").alias("quote_days"),
            F.min(quote_date).alias("first_date"),
            F.max(quote_date).alias("last_date"),
            relative_change(max_by(nav, quote_date), min_by(nav, quote_date)).alias(
                "total_return"
            ),
            (stddev_samp("day_return") * _ANNUALISATION_FACTOR).alias("volatility"),
            F.max("drawdown").alias("max_drawdown"),
            min_by(quote_date, struct(-col("drawdown"), quote_date)).alias(
                "trough_date"
            ),
        )
    )


def compute_rolling_risk_return(quotes: DataFrame) -> DataFrame:
    """Compute each quote's rolling volatility over 21 returns and its trailing 12-month return.

    The base of the return is the fund's latest quote on or before the same day a year earlier.
    """
    quote_date = col("data_cotacao")
    # Encode dates as yyyymmdd integers so one year is a constant range offset, even for leap days.
    date_key = year(quote_date) * 10_000 + month(quote_date) * 100 + day(quote_date)
    fund_window = Window.partitionBy("cnpj").orderBy("day_number")
    rolling_window = fund_window.rowsBetween(
        1 - TRADING_DAYS_PER_MONTH, Window.currentRow
    )
    base_window = fund_window.rangeBetween(Window.unboundedPreceding, -10_000)

    day_return = relative_change("valor_cota", lag("valor_cota").over(fund_window))
    has_full_month = row_number().over(fund_window) > TRADING_DAYS_PER_MONTH
    volatility = stddev_samp("day_return").over(rolling_window) * _ANNUALISATION_FACTOR
    base_nav = last("valor_cota").over(base_window)
    return (
        quotes.withColumn("day_number", date_key)
        .withColumn("day_return", day_return)
        .select(
            *FUND_DAY_KEY,
            when(has_full_month, volatility).alias("volatility_21"),
            last(quote_date).over(base_window).alias("base_date"),
            relative_change("valor_cota", base_nav).alias("return_12m"),
        )
    )


def quote_anomalies(
    quotes: DataFrame, threshold: float = 10, min_returns: int = 20
) -> DataFrame:
    """Find outlier quotes using the median absolute deviation (MAD).

    A quote is an outlier if its return is more than ``threshold`` MADs from the fund's median.
    """
    fund_window = Window.partitionBy("cnpj")
    return (
        with_day_return(quotes)
        .filter(col("day_return").isNotNull())
        .withColumns(
            {
                "returns": count("*").over(fund_window),
                "deviation": col("day_return") - median("day_return").over(fund_window),
            }
        )
        .withColumn("spread", median(F.abs("deviation")).over(fund_window))
        .filter((col("returns") >= min_returns) & (col("spread") >= _MIN_DEVIATION))
        .withColumn("score", try_divide("deviation", "spread"))
        .filter(F.abs("score") > threshold)
        .select(*FUND_DAY_KEY, "valor_cota", "day_return", "score")
    )
