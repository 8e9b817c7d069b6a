"""Forecast each fund's monthly redemptions, as a share of net assets, from its history."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    percentile_approx,
    row_number,
    sqrt,
)

from lastro.analytics.performance import previous_month_value
from lastro.models.profiles import STABLE_DECIMAL_PLACES


def build_redemption_history(monthly: DataFrame) -> DataFrame:
    """Compute each fund-month's redemption rate on prior-month net assets, plus lagged features.

    The ``evidence`` feature array uses earlier months only: the expanding mean, the rolling mean,
    the previous rate and a no-history flag. Rates are skewed, so they are square-root transformed
    before averaging.
    """
    rates = (
        monthly.withColumn("base", previous_month_value("patrimonio_liquido"))
        .filter(col("base") > 0)
        .withColumn("actual_rate", _clip_rate(col("resgates") / col("base")))
        .select("cnpj", "report_month", "actual_rate")
    )
    window = Window.partitionBy("cnpj").orderBy("report_month")
    lagged_means = (
        coalesce(avg(sqrt("actual_rate")).over(window.rowsBetween(start, -1)), lit(0.0))
        for start in (Window.unboundedPreceding, -3, -1)
    )
    is_first_month = (row_number().over(window) == 1).cast("double")
    return rates.withColumn("evidence", array(*lagged_means, is_first_month))


def forecast(history: DataFrame, cutoff_month: date) -> DataFrame:
    """Train on the months before ``cutoff_month`` and predict from that month onward.

    Least squares on the square-root scale approximates the median, which suits mean absolute error.
    Falls back to each fund's historical average only when the training set is empty.
    """
    features = col("evidence")
    train = history.filter(col("report_month") < cutoff_month).select(
        array_to_vector(features).alias("features"), sqrt("actual_rate").alias("label")
    )
    sqrt_rate = features[0]
    if not train.isEmpty():
        model = LinearRegression(solver="normal", regParam=1e-4).fit(train)
        terms = (
            features[i] * float(weight) for i, weight in enumerate(model.coefficients)
        )
        sqrt_rate = sum(terms, lit(model.intercept))
    return history.filter(col("report_month") >= cutoff_month).select(
        "cnpj",
        "report_month",
        "actual_rate",
        F.round(_clip_rate(sqrt_rate) ** 2, STABLE_DECIMAL_PLACES).alias(
            "predicted_rate"
        ),
    )


def compute_forecast_errors(
    history: DataFrame, predictions: DataFrame, cutoff_month: date
) -> Row:
    """Compute the MAE of the ``model`` and of a ``constant`` baseline (the training median)."""
    train = history.filter(col("report_month") < cutoff_month)
    median = train.agg(percentile_approx("actual_rate", 0.5)).scalar()
    actual = col("actual_rate")
    return predictions.agg(
        count("*").alias("rows"),
        avg(F.abs(actual - col("predicted_rate"))).alias("model"),
        avg(F.abs(actual - median)).alias("constant"),
    ).first()


def _clip_rate(rate: Column) -> Column:
    return least(greatest(rate, lit(0.0)), lit(1.0))
