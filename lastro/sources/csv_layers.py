"""Readers for the CSV datasets written by :mod:`lastro.sinks.datasets`."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructType,
)

from lastro import storage
from lastro.schemas import ASSET_KEY, CSV_DIALECT, FUND_COLUMNS

# Read IDs and labels as strings even when they look numeric, to preserve leading zeros.
TEXT_COLUMNS = (*FUND_COLUMNS, *ASSET_KEY)

_READ_OPTIONS = {
    **CSV_DIALECT,
    "multiLine": True,
    # An unused null sentinel distinguishes quoted empty strings from blank fields, which are null.
    "nullValue": "\0",
    "enforceSchema": False,
    "mode": "FAILFAST",
}


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV file or dataset with an explicit schema, which the header must match."""
    _require_dataset(spark, path)
    return spark.read.options(**_READ_OPTIONS).csv(path, schema=schema)


def read_csv_inferred(
    spark: SparkSession, path: str, text_columns: Collection[str] = TEXT_COLUMNS
) -> DataFrame:
    """Read CSV data, inferring the schema from all rows and keeping ``text_columns`` as strings.

    Numeric types are widened to bigint or double to keep the schema stable across months.
    """
    _require_dataset(spark, path)
    inferred_schema = (
        spark.read.options(**_READ_OPTIONS).csv(path, inferSchema=True).schema
    )
    schema = StructType()
    for field in inferred_schema:
        is_text = field.name in text_columns
        schema.add(
            field.name, StringType() if is_text else _widen_numeric_type(field.dataType)
        )
    return read_csv(spark, path, schema)


def find_datasets(spark: SparkSession, layer_folder: str) -> dict[str, str]:
    """Map table names to paths for a layer's CSV folders and ``<table>.csv`` files."""
    datasets = {}
    for name in storage.list_names(spark, layer_folder):
        path = f"{layer_folder}/{name}"
        if any(part.endswith(".csv") for part in storage.list_names(spark, path)):
            datasets[name.removesuffix(".csv")] = path
    return datasets


def _require_dataset(spark: SparkSession, path: str) -> None:
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"There is no CSV dataset at {path}")


def _widen_numeric_type(data_type: DataType) -> DataType:
    if isinstance(data_type, IntegralType):
        return LongType()
    return DoubleType() if isinstance(data_type, NumericType) else data_type
