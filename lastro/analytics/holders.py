"""Investor type breakdown by fund category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lastro.functions.dates import month_start
from lastro.functions.numbers import percent_of
from lastro.operators import conform, facts
from lastro.operators.dimensions import with_fund_attributes
from lastro.schemas import HOLDER_BUCKET_PREFIX


def compute_holder_mix(raw_profiles: DataFrame, funds: DataFrame) -> DataFrame:
    """Compute registered funds' holder counts and shares by month, category and investor type."""
    bucket_cols = conform.bucket_columns(raw_profiles)
    buckets = {
        name.removeprefix(HOLDER_BUCKET_PREFIX): col(name) for name in bucket_cols
    }
    profiles = facts.filter_valid_profiles(
        conform.conform_holder_profiles(raw_profiles, *bucket_cols)
    )
    return (
        with_fund_attributes(profiles, funds, "categoria_cvm", how="inner")
        .groupBy(month_start("data_referencia").alias("report_month"), "categoria_cvm")
        .agg(
            *(
                F.sum(conform.bucket_holder_count(raw_count)).alias(name)
                for name, raw_count in buckets.items()
            )
        )
        .withColumn("all_holders", sum(map(col, buckets)))
        .unpivot(
            ["report_month", "categoria_cvm", "all_holders"],
            list(buckets),
            "bucket",
            "holders",
        )
        .withColumn("share_pct", percent_of("holders", "all_holders"))
        .drop("all_holders")
    )
