"""Tables that are updated incrementally, one delivery (input batch) at a time.

All tables are partitioned by month. A merge rewrites only the partitions that the delivery affects,
regardless of their age. Merges are idempotent: replaying a delivery id is a no-op.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lag,
    lit,
    max_by,
    struct,
    try_sum,
    when,
)

from lastro.functions.dates import month_start
from lastro.functions.numbers import relative_change
from lastro.operators.dimensions import filter_registered_funds, with_fund_attributes
from lastro.operators.facts import QUOTE_VALUE_COLUMNS
from lastro.operators.skew import join_lookup, with_group_aggregates
from lastro.schemas import FUND_DAY_KEY, PORTFOLIO_KEY, REGULATOR
from lastro.sinks.merged_table import MergedTable, month_partition
from lastro.storage import temporary_materialization


class QuoteTable:
    """Quotes deduplicated to one row per fund and day.

    The regulator's latest line takes precedence, followed by the exchange row with the highest NAV,
    with ties broken by net assets. This makes the result independent of how lines are batched.
    """

    SCHEMA = (
        "cnpj string, data_cotacao date, fonte string, line_id bigint, valor_cota double, "
        "patrimonio_liquido double, captacoes double, resgates double, numero_cotistas bigint"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = MergedTable(
            spark, path, self.SCHEMA, month_partition("data_cotacao")
        )

    def read(self) -> DataFrame:
        """Read the stored quotes."""
        return self.table.read()

    def merge(self, delivery_id: str, quotes: DataFrame) -> bool:
        """Upsert daily fact rows, which must include ``line_id``."""
        precedence = struct(
            col("fonte") == REGULATOR, "line_id", "valor_cota", "patrimonio_liquido"
        )
        candidates = quotes.filter(col("cnpj") != "").select(
            *FUND_DAY_KEY, "fonte", "line_id", *QUOTE_VALUE_COLUMNS
        )
        return self.table.merge(
            delivery_id,
            candidates,
            lambda old, new: _deduplicate_by_precedence(
                old.unionByName(new), FUND_DAY_KEY, precedence
            ),
        )


class HoldingsTable:
    """The latest filing per portfolio. A newer archive replaces all of a portfolio's positions."""

    SCHEMA = (
        "cnpj string, data_referencia date, tipo_ativo string, emissor string, isin string, "
        "file_name string, valor_mercado double"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = MergedTable(
            spark, path, self.SCHEMA, month_partition("data_referencia")
        )

    def read(self) -> DataFrame:
        """Read the stored positions."""
        return self.table.read()

    def merge(self, delivery_id: str, holdings: DataFrame) -> bool:
        """Merge consolidated positions from complete archives. Rows must include ``file_name``."""
        return self.table.merge(delivery_id, holdings, self._latest_filings)

    @staticmethod
    def _latest_filings(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        # is_new breaks ties so that a resent archive replaces its rows instead of duplicating them.
        filing_version = struct("file_name", "is_new")
        positions = existing_df.withColumn("is_new", lit(False)).unionByName(
            incoming_df.withColumn("is_new", lit(True))
        )
        with_latest_version = with_group_aggregates(
            positions, PORTFOLIO_KEY, latest=F.max(filing_version)
        )
        return with_latest_version.filter(filing_version == col("latest"))


class CuratedTable:
    """A curated table grouped by a fund ``attribute``. Stores sums so late quotes are additive."""

    def __init__(self, spark: SparkSession, path: str, attribute: str) -> None:
        schema = (
            f"data_cotacao date, {attribute} string, nav_sum double, patrimonio_liquido double, "
            "quote_count bigint, delivery string, delivered_quotes bigint"
        )
        self.table = MergedTable(spark, path, schema, month_partition("data_cotacao"))
        self.keys = ("data_cotacao", attribute)

    def read(self) -> DataFrame:
        """Read mean NAV, net assets, and total and last-delivery quote counts by day and segment."""
        last_delivery_id = (self.table.deliveries() or [None])[-1]
        new_quote_count = when(
            col("delivery") == lit(last_delivery_id), col("delivered_quotes")
        )
        return self.table.read().select(
            *self.keys,
            (col("nav_sum") / col("quote_count")).alias("valor_cota"),
            "patrimonio_liquido",
            "quote_count",
            new_quote_count.otherwise(0).alias("new_quotes"),
        )

    def merge(
        self,
        delivery_id: str,
        quotes: DataFrame,
        funds: DataFrame | None = None,
        *,
        registered_only: bool = False,
    ) -> bool:
        """Add valid quotes, including duplicates. Replays are detected only by delivery id.

        Quotes of unregistered funds go to the null segment unless ``registered_only`` is set. Omit
        ``funds`` to skip the join when the quotes already have the attribute column.
        """
        join_type = "inner" if registered_only else "left"
        delivery_totals = (
            with_fund_attributes(quotes, funds, self.keys[1], how=join_type)
            .groupBy(*self.keys)
            .agg(
                F.sum("valor_cota").alias("nav_sum"),
                F.sum("patrimonio_liquido").alias("patrimonio_liquido"),
                count("*").alias("quote_count"),
                count("*").alias("delivered_quotes"),
            )
        )

        def merge_totals(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            sum_exprs = (
                F.sum(name).alias(name) for name in incoming_df.drop(*self.keys).columns
            )
            previous_totals = existing_df.drop("delivery").withColumn(
                "delivered_quotes", lit(0)
            )
            totals = (
                previous_totals.unionByName(incoming_df)
                .groupBy(*self.keys)
                .agg(*sum_exprs)
            )
            return totals.withColumn("delivery", lit(delivery_id))

        return self.table.merge(delivery_id, delivery_totals, merge_totals)


class ReturnsTable:
    """Current NAV and return per fund and day. A late or corrected quote also updates the next row.

    A small index partition lists the months in which each fund has quotes. A merge uses it to read
    only the delivery's months and the nearest earlier and later ones, regardless of gaps.
    """

    SCHEMA = (
        "cnpj string, data_cotacao date, valor_cota double, previous_date date, "
        "retorno_pct double, line_id bigint, is_month boolean"
    )
    _MONTH_LIST = 0

    def __init__(self, spark: SparkSession, path: str) -> None:
        month = month_partition("data_cotacao")
        partition = when(col("is_month"), self._MONTH_LIST).otherwise(month)
        self.table = MergedTable(spark, path, self.SCHEMA, partition)

    def read(self) -> DataFrame:
        """Read the stored returns."""
        return self.table.read().filter(~col("is_month")).drop("line_id", "is_month")

    def merge(
        self, delivery_id: str, quotes: DataFrame, funds: DataFrame | None = None
    ) -> bool:
        """Upsert valid quotes for ``funds`` by highest ``line_id``, rewriting changed months."""
        latest_quotes = quotes.groupBy(*FUND_DAY_KEY).agg(
            F.max("line_id").alias("line_id"),
            max_by("valor_cota", "line_id").alias("valor_cota"),
        )
        with temporary_materialization(
            filter_registered_funds(latest_quotes, funds), "quotes"
        ) as incoming_df:
            indexed_months = self.table.read([self._MONTH_LIST]).select(*FUND_DAY_KEY)
            affected_months = (
                incoming_df.select("cnpj", month_start("data_cotacao"))
                .toDF(*FUND_DAY_KEY)
                .distinct()
            )
            existing_df = self.table.read(
                self._months_around(affected_months, indexed_months)
            )
            revised_returns = self._revisions(incoming_df, existing_df).withColumn(
                "is_month", lit(False)
            )
            new_months = affected_months.join(
                indexed_months, list(FUND_DAY_KEY), "left_anti"
            )
            updates = revised_returns.unionByName(
                new_months.withColumn("is_month", lit(True)), allowMissingColumns=True
            )
            return self.table.upsert(delivery_id, updates, [*FUND_DAY_KEY, "is_month"])

    @staticmethod
    def _months_around(
        affected_months: DataFrame, indexed_months: DataFrame
    ) -> list[int]:
        """Return the affected months plus each fund's previous and next months with quotes."""
        months = (
            affected_months.withColumn("is_touched", lit(True))
            .union(indexed_months.withColumn("is_touched", lit(False)))
            .groupBy("cnpj", month_partition("data_cotacao").alias("month"))
            .agg(F.max("is_touched").alias("is_touched"))
        )
        adjacent_window = Window.partitionBy("cnpj").orderBy("month").rowsBetween(-1, 1)
        required_months = months.withColumn(
            "needed", F.max("is_touched").over(adjacent_window)
        ).filter("needed")
        return required_months.agg(collect_set("month")).first()[0]

    @staticmethod
    def _revisions(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Compute returns for inserted or updated quotes and for the quote that follows each."""
        quote_cols = (*FUND_DAY_KEY, "line_id", "valor_cota")
        incoming_quotes = incoming_df.select(*quote_cols, lit(True).alias("is_new"))
        existing_quotes = existing_df.select(*quote_cols, lit(False).alias("is_new"))
        start_dates = incoming_quotes.groupBy("cnpj").agg(
            F.min("data_cotacao").alias("start")
        )
        # Rows before a fund's first incoming quote share a null key, so only the latest is kept.
        dedup_key = when(col("data_cotacao") >= col("start"), col("data_cotacao"))
        affected_quotes = join_lookup(
            existing_quotes.union(incoming_quotes), start_dates, ["cnpj"]
        ).withColumn("slot", dedup_key)
        current_quotes = _deduplicate_by_precedence(
            affected_quotes, ["cnpj", "slot"], struct("data_cotacao", "line_id")
        )

        fund_window = Window.partitionBy("cnpj").orderBy("data_cotacao")
        return_pct = (
            relative_change("valor_cota", lag("valor_cota").over(fund_window)) * 100
        )
        returns = current_quotes.select(
            *quote_cols,
            lag("data_cotacao").over(fund_window).alias("previous_date"),
            coalesce(return_pct, lit(0.0)).alias("retorno_pct"),
            (col("is_new") | lag("is_new").over(fund_window)).alias("changed"),
        )
        return returns.filter("changed").drop("changed")


class HoldersTable:
    """Holder counts joined to net assets, which may arrive in either order."""

    SCHEMA = (
        "cnpj string, data_referencia date, file_name string, numero_cotistas bigint, "
        "patrimonio_liquido double"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = MergedTable(
            spark, path, self.SCHEMA, month_partition("data_referencia")
        )

    def read(self) -> DataFrame:
        """Read rows with a holder count. Net assets awaiting a profile are stored but excluded."""
        return self.table.read().filter(col("numero_cotistas").isNotNull())

    def merge(self, delivery_id: str, lines: DataFrame) -> bool:
        """Merge lines that each have either a holder count, or net assets and a ``file_name``."""
        return self.table.merge(delivery_id, lines, self._pair_again)

    @staticmethod
    def _pair_again(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        count_cols = (*PORTFOLIO_KEY, "numero_cotistas")
        # Deduplicate stored counts, which are repeated on each archive's net assets row.
        holder_counts = (
            existing_df.select(*count_cols)
            .distinct()
            .union(incoming_df.select(*count_cols))
            .groupBy(*PORTFOLIO_KEY)
            .agg(try_sum("numero_cotistas").alias("numero_cotistas"))
        )
        net_assets = (
            existing_df.unionByName(incoming_df)
            .filter(col("patrimonio_liquido").isNotNull())
            .groupBy(*PORTFOLIO_KEY, "file_name")
            .agg(F.sum("patrimonio_liquido").alias("patrimonio_liquido"))
        )
        return holder_counts.join(net_assets, list(PORTFOLIO_KEY), "left")


def _deduplicate_by_precedence(
    df: DataFrame, keys: Sequence[str], precedence: Column
) -> DataFrame:
    """Return the row with the highest ``precedence`` for each key."""
    top_row = max_by(struct(*df.drop(*keys).columns), precedence)
    return df.groupBy(*keys).agg(top_row.alias("best")).select(*keys, "best.*")
