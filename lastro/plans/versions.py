"""Write, read and compare versioned snapshots of each monthly run's curated tables.

Late-arriving and refiled lines restate previously reported values. Versions expose those changes.
"""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, struct, when

from lastro.functions.dates import MonthWindow
from lastro.operators import conform, curated, facts
from lastro.storage import exists

_KEYS = ("table_name", "data_cotacao", "segment")
_SCHEMA = (
    "data_cotacao date, segment string, valor_cota double, patrimonio_liquido double, "
    "table_name string"
)


def write_version(
    daily_lines: DataFrame,
    exchange_rows: DataFrame,
    funds: DataFrame,
    run_date: date,
    folder: str,
    months: int = 24,
) -> None:
    """Write the curated tables built from raw lines landed by the end of ``run_date`` (UTC).

    Output goes to ``<folder>/<run date>``, partitioned by table. Other versions are unaffected.
    """
    has_landed = col("landed_at") <= datetime.combine(run_date, time.max, timezone.utc)
    in_window = MonthWindow.ending(run_date, months).has_file()
    quotes = facts.build_enriched_daily_fact(
        conform.daily_filings(daily_lines.filter(has_landed & in_window)),
        conform.exchange_quotes(exchange_rows.filter(has_landed)),
        funds,
    )
    writer = curated.aggregate_daily_segments(quotes, None).write.partitionBy(
        "table_name"
    )
    writer.option("partitionOverwriteMode", "static").parquet(
        f"{folder}/{run_date}", "overwrite"
    )


def read_version(spark: SparkSession, folder: str, run_date: date) -> DataFrame:
    """Read a version's curated tables as a single DataFrame with a ``table_name`` column."""
    if not exists(spark, f"{folder}/{run_date}/_SUCCESS"):
        raise FileNotFoundError(
            f"There is no complete version of {run_date} in {folder}"
        )
    return spark.read.schema(_SCHEMA).parquet(f"{folder}/{run_date}")


def compare_versions(
    old_df: DataFrame, new_df: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Return rows ``added``, ``removed`` or ``restated`` in ``new_df``, with old and new values.

    ``tolerance`` is relative and absorbs floating-point error between otherwise equal sums.
    """

    def prefix_metrics(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            struct(*_KEYS).alias("key"),
            col("valor_cota").alias(f"{prefix}_nav"),
            col("patrimonio_liquido").alias(f"{prefix}_net_assets"),
        )

    def exceeds_tolerance(metric: str) -> Column:
        before = col(f"old_{metric}")
        after = col(f"new_{metric}")
        return F.abs(after - before) > tolerance * greatest(F.abs(before), F.abs(after))

    change_kind = (
        when(isnull("old_nav"), "added")
        .when(isnull("new_nav"), "removed")
        .when(exceeds_tolerance("nav") | exceeds_tolerance("net_assets"), "restated")
    )
    metric_cols = "old_nav", "new_nav", "old_net_assets", "new_net_assets"
    return (
        prefix_metrics(old_df, "old")
        .join(prefix_metrics(new_df, "new"), "key", "full")
        .select("key.*", change_kind.alias("change_kind"), *metric_cols)
        .filter(col("change_kind").isNotNull())
    )
