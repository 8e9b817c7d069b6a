"""Helpers for building small DataFrames and comparing results."""

import math
import os
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from datetime import date
from io import StringIO
from itertools import zip_longest

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lastro import schemas
from lastro.operators.dimensions import deduplicate_registry

INPUT_TABLES = (schemas.REGISTRY, schemas.LANDED_FILES, *schemas.LINE_FIELDS)


def get_data_folder(name: str) -> str:
    """Return the path of the named input dataset under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``folder``."""
    connection = duckdb.connect()
    for table_name in INPUT_TABLES:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{folder}/{table_name}.parquet'"
        )
    return connection


def make_raw_lines_df(spark: SparkSession, table_name: str, *rows: dict) -> DataFrame:
    """Build a DataFrame with an input table's schema. Omitted fields are null."""
    return _create_local_df(
        spark, list(rows), StructType.fromDDL(schemas.get_input_schema(table_name))
    )


def make_funds_df(spark: SparkSession, *entries: str | dict) -> DataFrame:
    """Build deduplicated funds from ordered registry entries, each a CNPJ or a dict of columns."""
    rows = (
        {
            "entry_no": entry_no,
            **(entry if isinstance(entry, dict) else {"cnpj": entry}),
        }
        for entry_no, entry in enumerate(entries)
    )
    return deduplicate_registry(make_raw_lines_df(spark, schemas.REGISTRY, *rows))


def table(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Build a DataFrame, parsing ISO dates, casting doubles and padding short rows with nulls."""
    struct_type = StructType.fromDDL(schema)
    converters = {"date": date.fromisoformat, "double": float}
    typed_rows = [
        [
            (
                value
                if value is None
                else converters.get(field.dataType.typeName(), lambda v: v)(value)
            )
            for field, value in zip_longest(struct_type, row)
        ]
        for row in rows
    ]
    return _create_local_df(
        spark, [dict(zip(struct_type.names, row)) for row in typed_rows], struct_type
    )


def make_quotes_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a quotes DataFrame from (cnpj, date, NAV, net assets, holders, source, line id)."""
    schema = (
        "cnpj string, data_cotacao date, valor_cota double, patrimonio_liquido double, "
        "numero_cotistas bigint, fonte string, line_id bigint, captacoes double, resgates double"
    )
    return table(spark, schema, *rows)


def make_holdings_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a holdings DataFrame from (cnpj, date, asset type, issuer, ISIN, value, file name)."""
    schema = (
        "cnpj string, data_referencia date, tipo_ativo string, emissor string, isin string, "
        "valor_mercado double, file_name string"
    )
    return table(spark, schema, *rows)


def make_holders_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a holders DataFrame from (cnpj, date, holders, net assets, file name)."""
    schema = (
        "cnpj string, data_referencia date, numero_cotistas bigint, patrimonio_liquido double, "
        "file_name string"
    )
    return table(spark, schema, *rows)


def evaluate_column_function(
    spark: SparkSession,
    column_func: Callable,
    inputs: Iterable,
    input_type: str = "string",
) -> list:
    """Apply a column function to each input and return the results in input order."""
    df = table(
        spark, f"position int, input {input_type}", *enumerate(inputs)
    ).repartition(2)
    return [
        result
        for _, result in sorted(df.select("position", column_func("input")).collect())
    ]


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    with redirect_stdout(StringIO()) as plan:
        df.explain()
    return plan.getvalue().partition("== Initial Plan ==")[0]


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted tuples (scalars for one named column), with nulls first and dates as strings."""
    sorted_rows = sorted(
        (
            tuple(str(value) if isinstance(value, date) else value for value in row)
            for row in df.select(*columns or "*").collect()
        ),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def assert_matches_sql(
    result_df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that ``result_df`` has the SQL query's columns in order and its rows in any order."""
    expected = connection.execute(sql)
    assert result_df.columns == [column[0] for column in expected.description]
    assert_same_rows(result_df, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, tolerating floating-point error from summation order."""
    actual, expected = (
        sorted(
            map(
                _normalize_value,
                rows.collect() if isinstance(rows, DataFrame) else rows,
            ),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    mismatches = [pair for pair in zip(actual, expected) if not _is_close(*pair)]
    assert (len(actual), mismatches[:3]) == (len(expected), [])


def _create_local_df(
    spark: SparkSession, rows: list[dict], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row: tuple) -> tuple:
    non_numeric = [
        repr(value) for value in row if not isinstance(value, (int, float, tuple))
    ]
    integers = [value for value in row if isinstance(value, int)]
    return (
        non_numeric,
        integers,
        [float(f"{value:.11g}") for value in row if isinstance(value, float)],
    )


def _is_close(actual, expected) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-11)
    return actual == expected
