"""Container for the star schema: the fund dimension and the three fact tables."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lastro import schemas
from lastro.operators.conform import flatten_extras
from lastro.operators.dimensions import filter_registered_funds, build_segment_dimension
from lastro.session import for_each_table
from lastro.storage import materialize


@dataclass(frozen=True)
class StarSchema:
    """The fund dimension and fact tables. ``funds`` includes each fund's registry ``entry_no``."""

    funds: DataFrame
    quotes: DataFrame
    holdings: DataFrame
    holders: DataFrame

    def stored(self, *table_names: str) -> "StarSchema":
        """Materialize the named tables (all by default) for reuse across a job's outputs."""
        selected = {name: getattr(self, name) for name in table_names or vars(self)}
        return replace(
            self, **for_each_table(selected, lambda name, df: materialize(df, name))
        )

    def for_dashboard(self) -> "StarSchema":
        """Drop holdings with a null date and exchange quotes for unregistered funds."""
        dated_holdings = self.holdings.filter(col("data_referencia").isNotNull())
        return replace(
            self,
            quotes=filter_registered_funds(self.quotes, self.funds),
            holdings=dated_holdings,
        )

    def of_fund(self, fund_id: str) -> "StarSchema":
        """Filter every table to a single fund."""
        return StarSchema(
            *(df.filter(col("cnpj") == fund_id) for df in vars(self).values())
        )

    def of_funds(self, funds: DataFrame) -> "StarSchema":
        """Filter every table to the given ``funds``, which must be unique by ``cnpj``."""
        return StarSchema(
            *(filter_registered_funds(df, funds) for df in vars(self).values())
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the seven staging tables by name. Their schemas are fixed, even when empty."""
        segment_dimensions = {
            table: build_segment_dimension(self.funds, attribute)
            for table, attribute in schemas.SEGMENT_DIMENSIONS.items()
        }
        return {
            schemas.DAILY_FACT: flatten_extras(self.quotes),
            schemas.HOLDINGS_FACT: flatten_extras(self.holdings),
            schemas.HOLDERS_FACT: flatten_extras(self.holders),
            schemas.FUND_DIMENSION: self.funds.select(*schemas.FUND_COLUMNS),
            **segment_dimensions,
        }

    def register_views(self) -> None:
        """Register the seven staging tables as temporary views for ``spark.sql``."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)
