"""Queries that fit a model, log its evaluation metrics and return per-fund results."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lastro.analytics.performance import compute_monthly_performance
from lastro.models import categories, peer_groups, redemptions
from lastro.plans.history import History
from lastro.sinks.datasets import write_parquet
from lastro.storage import materialize, new_scratch_path

log = logging.getLogger(__name__)

FIRST_FORECAST_MONTH = date(2024, 7, 1)


def classify_fund_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each invested fund's regulatory category from holdings; include the actual label."""
    history = History(spark, sf_dir)
    predictions_df = categories.classify_funds(history.holding_lots, history.funds)
    score = categories.compute_held_out_accuracy(predictions_df)
    log.info("Category accuracy on %d held-out funds: %s", score.funds, score.accuracy)
    return predictions_df


def cluster_allocations(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster funds into eight peer groups by holdings and return each fund's centroid distance.

    Cluster sizes and mean profiles are written to ``output``, or to scratch storage by default.
    """
    clustered_df = peer_groups.cluster_funds(History(spark, sf_dir).holding_lots)
    path = output or new_scratch_path(spark, "peer-groups")
    profiles_df = write_parquet(
        peer_groups.compute_cluster_profiles(clustered_df), path
    )
    log.info("The size and mean profile of each peer group are in %s", path)
    return peer_groups.compute_centroid_distances(clustered_df, profiles_df)


def forecast_redemptions(
    spark: SparkSession, sf_dir: str, first_month: date = FIRST_FORECAST_MONTH
) -> DataFrame:
    """Return each fund's forecast and actual monthly redemptions as fractions of net assets."""
    monthly_df = compute_monthly_performance(History(spark, sf_dir).current_quotes)
    history_df = materialize(
        redemptions.build_redemption_history(monthly_df), "redemptions"
    )
    predictions_df = redemptions.forecast(history_df, first_month)
    errors = redemptions.compute_forecast_errors(
        history_df, predictions_df, first_month
    )
    log.info(
        "Mean absolute error of %d forecasts: %s; of a constant forecast: %s", *errors
    )
    return predictions_df
