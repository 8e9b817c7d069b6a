"""CSV and Parquet writers. Each overwrites a dataset and returns it, read back from storage."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lastro.functions.numbers import format_decimal
from lastro.schemas import CSV_DIALECT
from lastro.sources.csv_layers import read_csv

log = logging.getLogger(__name__)

_CSV_OPTIONS = {
    **CSV_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Multiline CSV is not splittable, so read parallelism depends on the number of files.
    "maxRecordsPerFile": 1_000_000,
}


def write_csv(
    df: DataFrame, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Overwrite a CSV dataset.

    Nulls are written as empty fields, empty strings as ``""`` and doubles as plain decimals.
    ``columns`` selects and orders the output columns; any missing from ``df`` are filled with null.
    """
    if columns is not None:
        null_cols = {
            name: lit(None).cast("string") for name in columns if name not in df.columns
        }
        df = df.withColumns(null_cols).select(*columns)
    formatted_cols = {
        name: format_decimal(name) for name, dtype in df.dtypes if dtype == "double"
    }
    df.withColumns(formatted_cols).write.options(**_CSV_OPTIONS).csv(
        path, mode="overwrite"
    )
    return read_csv(df.sparkSession, path, df.schema)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet dataset, preserving the schema even if ``df`` is empty."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_report(findings: DataFrame, path: str, subject: str) -> DataFrame:
    """Overwrite a findings report and, if non-empty, log a warning with its row count and path."""
    report = write_parquet(findings, path)
    # Counting only reads Parquet footers, so use a single task to avoid a shuffle.
    if count := report.coalesce(1).count():
        log.warning("%s: %d, listed in %s", subject, count, path)
    return report
