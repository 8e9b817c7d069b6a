"""Control totals for sanity-checking the output tables of a run."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from lastro.functions.dates import month_start
from lastro.functions.numbers import total

# Maps each column role to its data type and candidate source columns, in order of preference.
_COLUMN_ROLES = {
    "fund": ("string", ["cnpj"]),
    "day": ("date", ["data_cotacao", "data_referencia"]),
    "amount": ("double", ["valor_mercado", "patrimonio_liquido"]),
}


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, fund count, date range and total amount of each table, even if empty.

    A metric is null if the table lacks the columns it needs. ``zero_led_ids`` counts the rows whose
    fund id has a leading zero, which would be lost if a reader parsed the ids as numbers.
    """
    combined_df = reduce(
        DataFrame.union, (_to_common_schema(name, df) for name, df in tables.items())
    )
    has_fund = col("has_fund")
    metrics = {
        "row_count": count_if("is_row"),
        "funds": when(has_fund & col("has_day"), count_distinct("fund")),
        "zero_led_ids": when(has_fund, count_if(col("fund").startswith("0"))),
        "first_date": F.min("day"),
        "last_date": F.max("day"),
        "amount": when(col("has_amount"), total("amount")),
    }
    return (
        combined_df.groupBy("table_name", *(f"has_{role}" for role in _COLUMN_ROLES))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select("table_name", *metrics)
    )


def compute_layer_totals(layers: Mapping[str, Mapping[str, DataFrame]]) -> DataFrame:
    """Run :func:`compute_control_totals` on each layer's tables and union the results."""
    layer_totals = (
        compute_control_totals(tables).select(lit(layer).alias("layer"), "*")
        for layer, tables in layers.items()
    )
    return reduce(DataFrame.union, layer_totals)


def compute_monthly_quote_totals(quotes: DataFrame) -> DataFrame:
    """Return a daily fact's row count, fund count and total net assets by source and month."""
    return quotes.groupBy(
        "fonte", month_start("data_cotacao").alias("quote_month")
    ).agg(
        count("*").alias("row_count"),
        count_distinct("cnpj").alias("funds"),
        F.sum("patrimonio_liquido").alias("patrimonio_liquido"),
    )


def compute_monthly_fact_totals(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Return each fact table's row count, fund count and total ``amount`` by source and month."""

    def aggregate_fact(table_name: str, df: DataFrame) -> DataFrame:
        date_col = "data_cotacao" if "data_cotacao" in df.columns else "data_referencia"
        amount_col = (
            "valor_mercado" if "valor_mercado" in df.columns else "patrimonio_liquido"
        )
        group_keys = (
            lit(table_name).alias("table_name"),
            "fonte",
            month_start(date_col).alias("report_month"),
        )
        return df.groupBy(*group_keys).agg(
            count("*").alias("row_count"),
            count_distinct("cnpj").alias("funds"),
            total(amount_col).alias("amount"),
        )

    return reduce(
        DataFrame.union, (aggregate_fact(name, df) for name, df in facts.items())
    )


def _to_common_schema(table_name: str, df: DataFrame) -> DataFrame:
    """Project a table to the common schema, adding a placeholder row so empty tables are listed."""
    metadata_cols = [lit(table_name).alias("table_name")]
    value_cols = []
    null_cols = []
    for role, (data_type, candidates) in _COLUMN_ROLES.items():
        column = next((column for column in candidates if column in df.columns), None)
        metadata_cols.append(lit(column is not None).alias(f"has_{role}"))
        null_cols.append(lit(None).cast(data_type))
        value_cols.append(
            (col(column).cast(data_type) if column else null_cols[-1]).alias(role)
        )
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        *metadata_cols, lit(False), *null_cols
    )
    return df.select(*metadata_cols, lit(True).alias("is_row"), *value_cols).union(
        placeholder_df
    )
