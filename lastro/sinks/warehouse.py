"""Catalog tables for the staging and curated layers."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lastro.schemas import CURATED, STAGING
from lastro.session import for_each_table, run_concurrently

SESSION_CATALOG = "spark_catalog"


@dataclass(frozen=True)
class Warehouse:
    """Publishes tables to the staging and curated namespaces. Rejects incomplete settings.

    ``catalog`` and ``table_format`` select a configured Spark connector instead of Parquet tables
    in the session catalog. ``location`` is the base path for newly created namespaces.
    """

    staging_namespace: str
    curated_namespace: str
    catalog: str = SESSION_CATALOG
    table_format: str = "parquet"
    location: str | None = None

    def __post_init__(self) -> None:
        required = ("catalog", "staging_namespace", "curated_namespace")
        if missing := [
            name for name in required if not (getattr(self, name) or "").strip()
        ]:
            raise ValueError(
                f"Incomplete catalog settings: {', '.join(missing)} not given."
            )

    def table_name(self, table: str, layer: str = STAGING) -> str:
        """Return the fully qualified, quoted name of a table in ``layer``."""
        if not re.fullmatch(r"\w+", table, re.ASCII):
            raise ValueError(
                f"Invalid table name {table!r}: use letters, digits and underscores."
            )
        return f"{self._namespace(layer)}.{_quote_identifier(table)}"

    def load(
        self, df: DataFrame, table: str, layer: str = STAGING, *, append: bool = False
    ) -> DataFrame:
        """Overwrite a table with ``df``, or append to it, and return the table."""
        spark = df.sparkSession
        name = self.table_name(table, layer)
        self._create_namespace(spark, layer)
        writer = df.write.format(self.table_format)
        if append and spark.catalog.tableExists(name):
            writer.saveAsTable(name, mode="append")
        elif self.catalog == SESSION_CATALOG:
            # Set the path explicitly: a managed table cannot overwrite files left by a failed load.
            folder = spark.catalog.getDatabase(self._namespace(layer)).locationUri
            writer.saveAsTable(name, mode="overwrite", path=f"{folder}/{table}")
        else:
            writer.saveAsTable(name, mode="overwrite")
        return spark.table(name)

    def load_all(
        self, spark: SparkSession, layers: Mapping[str, Mapping[str, DataFrame]]
    ) -> dict[str, dict[str, DataFrame]]:
        """Overwrite the given layers' tables concurrently and return them by layer and name."""

        def load_layer(layer: str) -> dict[str, DataFrame]:
            self._create_namespace(spark, layer)
            return for_each_table(
                layers[layer], lambda table, df: self.load(df, table, layer)
            )

        loaded = run_concurrently(
            spark, *(partial(load_layer, layer) for layer in layers)
        )
        return dict(zip(layers, loaded))

    def _create_namespace(self, spark: SparkSession, layer: str) -> None:
        statement = f"CREATE NAMESPACE IF NOT EXISTS {self._namespace(layer)}"
        if self.location:
            spark.sql(
                f"{statement} LOCATION :path", {"path": f"{self.location}/{layer}"}
            )
        else:
            spark.sql(statement)

    def _namespace(self, layer: str) -> str:
        namespaces = {STAGING: self.staging_namespace, CURATED: self.curated_namespace}
        if layer not in namespaces:
            raise ValueError(
                f"Unknown layer {layer!r}: use {STAGING!r} or {CURATED!r}."
            )
        return (
            f"{_quote_identifier(self.catalog)}.{_quote_identifier(namespaces[layer])}"
        )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
