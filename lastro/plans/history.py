"""Cleaned fact tables covering every file month in a folder of input tables."""

from dataclasses import replace
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession

from lastro import schemas
from lastro.operators import conform, dimensions, facts
from lastro.operators.series import DAILY_ORDER
from lastro.operators.star import StarSchema
from lastro.session import run_concurrently
from lastro.sources.tables import read_table
from lastro.storage import materialize


class History:
    """Entry point for ad-hoc analysis. Properties are lazy; no data is materialized or cached."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_table(self.spark, self.folder, name)

    @cached_property
    def funds(self) -> DataFrame:
        """The deduplicated fund registry."""
        return dimensions.deduplicate_registry(self.table(schemas.REGISTRY))

    @cached_property
    def daily_filings(self) -> DataFrame:
        """Typed daily filing lines for all funds, with ``line_id``."""
        return conform.daily_filings(self.table(schemas.DAILY_LINES), "line_id")

    @cached_property
    def exchange_quotes(self) -> DataFrame:
        """Typed exchange rows, unfiltered."""
        return conform.exchange_quotes(self.table(schemas.EXCHANGE_ROWS))

    @cached_property
    def portfolio_lines(self) -> DataFrame:
        """Typed portfolio lines for all funds, with ``file_name``."""
        return conform.portfolio_lines(self.table(schemas.PORTFOLIO_LINES), "file_name")

    @cached_property
    def net_asset_lines(self) -> DataFrame:
        """Typed month-end net asset lines for all funds, with ``file_name``."""
        return conform.net_asset_lines(self.table(schemas.NET_ASSET_LINES), "file_name")

    @cached_property
    def profiles(self) -> DataFrame:
        """Typed holder profiles for all funds."""
        return conform.conform_holder_profiles(self.table(schemas.PROFILE_LINES))

    @cached_property
    def daily_fact(self) -> DataFrame:
        """Valid quotes from registered funds' filings and from the exchange."""
        filings = self.daily_filings.drop("line_id")
        return facts.daily_fact(filings, self.exchange_quotes, self.funds)

    @cached_property
    def attributed_quotes(self) -> DataFrame:
        """The daily fact enriched with fund attributes, without an extra join."""
        filings = self.daily_filings.drop("line_id")
        return facts.build_enriched_daily_fact(
            filings, self.exchange_quotes, self.funds
        )

    @cached_property
    def market_quotes(self) -> DataFrame:
        """Valid quotes for all funds. Aggregate by fund first to keep the registry join small."""
        return facts.daily_fact(
            self.daily_filings.drop("line_id"), self.exchange_quotes, None
        )

    @cached_property
    def registered_quotes(self) -> DataFrame:
        """The daily fact, excluding exchange quotes for unregistered funds."""
        return dimensions.filter_registered_funds(self.market_quotes, self.funds)

    @cached_property
    def holdings_fact(self) -> DataFrame:
        """Long positions of registered funds."""
        return facts.holdings_fact(self.portfolio_lines, self.funds)

    @cached_property
    def holding_lots(self) -> DataFrame:
        """The holdings fact's unaggregated lines. Use these for totals to avoid its shuffle."""
        return facts.filter_valid_positions(
            dimensions.filter_registered_funds(self.portfolio_lines, self.funds)
        )

    @cached_property
    def holders_fact(self) -> DataFrame:
        """Monthly holder counts and net assets of registered funds."""
        return facts.holders_fact(self.profiles, self.net_asset_lines, self.funds)

    @cached_property
    def current_quotes(self) -> DataFrame:
        """The latest valid quote filed per fund and day, for all funds."""
        return facts.current_quotes(self.daily_filings)

    @cached_property
    def dashboard_facts(self) -> StarSchema:
        """The star schema that backs the dashboard."""
        quotes = self.registered_quotes.select("cnpj", *DAILY_ORDER)
        return StarSchema(self.funds, quotes, self.holdings_fact, self.holders_fact)

    def stored_dashboard_facts(self, *watchlists: DataFrame) -> list[StarSchema]:
        """Materialize the dashboard facts for each watchlist, scanning quotes and holdings once.

        The holders fact is built per watchlist because its join logic depends on the whole list.
        """
        watchlists = [materialize(funds, "funds") for funds in watchlists]
        combined_history = History(self.spark, self.folder)
        fund_ids = reduce(
            DataFrame.union, (funds.select("cnpj") for funds in watchlists)
        )
        combined_history.funds = fund_ids.distinct()
        shared_star = combined_history.dashboard_facts.stored("quotes", "holdings")

        def build_watchlist_facts(funds: DataFrame) -> StarSchema:
            holders = facts.holders_fact(self.profiles, self.net_asset_lines, funds)
            return replace(
                shared_star.of_funds(funds), funds=funds, holders=holders
            ).stored("holders")

        return run_concurrently(
            self.spark, *(partial(build_watchlist_facts, funds) for funds in watchlists)
        )

    @cached_property
    def countable_facts(self) -> StarSchema:
        """A substitute for ``dashboard_facts`` that avoids shuffling quotes or positions.

        It contains quotes and unaggregated lots for all funds, so use it only for steps that count
        or list values per fund and then filter to registered funds.
        """
        lots = facts.filter_valid_positions(self.portfolio_lines)
        return StarSchema(self.funds, self.market_quotes, lots, self.holders_fact)
