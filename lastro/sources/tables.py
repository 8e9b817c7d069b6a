"""Readers for the Parquet input tables: the registry, landed files and unpacked filing lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id

from lastro.schemas import FUND_ATTRIBUTES, PROFILE_LINES, REGISTRY, get_input_schema


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet`` with its declared schema; missing columns are null.

    Holder profiles use their merged file schema instead, since every bucket column is needed.
    """
    path = f"{folder}/{table}.parquet"
    if table == PROFILE_LINES:
        return spark.read.parquet(path, mergeSchema=True)
    return spark.read.schema(get_input_schema(table)).parquet(path)


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read the fund registry from Parquet or a manually maintained ``.csv``, numbered in row order.

    The CSV file must have a ``cnpj`` column. Missing attribute columns are filled with nulls.
    """
    if not path.endswith(".csv"):
        return spark.read.schema(get_input_schema(REGISTRY)).parquet(path)
    entries = spark.read.csv(path, header=True, escape='"', multiLine=True)
    missing_columns = (name for name in FUND_ATTRIBUTES if name not in entries.columns)
    return entries.withColumns(
        dict.fromkeys(missing_columns, lit(None).cast("string"))
    ).select(
        (monotonically_increasing_id() + 1).alias("entry_no"), "cnpj", *FUND_ATTRIBUTES
    )


def stream_table(
    spark: SparkSession,
    source_path: str,
    table: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a stream of the Parquet files arriving in ``source_path``."""
    reader = spark.readStream.schema(get_input_schema(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_path)
