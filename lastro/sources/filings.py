"""Reads landing zone files into raw line tables and tracks each file's read outcome."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    create_map,
    explode,
    get,
    lit,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lastro import schemas
from lastro.functions.dates import parse_file_month
from lastro.functions.text import percent_decode
from lastro.operators.skew import join_lookup
from lastro.sources import landing
from lastro.sources.unpack import DISCARD, OUTCOME, UNPACKED_SCHEMA, unpack_files
from lastro.storage import materialize

# Maps each line table to its source dataset.
DATASET_OF_TABLE = {
    schemas.DAILY_LINES: landing.DAILY,
    schemas.MONTHLY_HOLDING_LINES: landing.MONTHLY,
    schemas.MONTHLY_HOLDER_LINES: landing.MONTHLY,
    schemas.PORTFOLIO_LINES: landing.PORTFOLIO,
    schemas.NET_ASSET_LINES: landing.PORTFOLIO,
    schemas.PROFILE_LINES: landing.PROFILE,
    schemas.EXCHANGE_ROWS: landing.EXCHANGE,
}

# Tables whose source files have wide columns that no job reads or passes downstream.
_WIDE_TABLES = (schemas.PORTFOLIO_LINES, schemas.NET_ASSET_LINES, schemas.PROFILE_LINES)

# Up to this many corrupt parts are filtered out with ``isin``; above that, an anti join is used.
MAX_LISTED_DISCARDS = 1000


@dataclass(frozen=True)
class Filings:
    """Raw lines from landing zone files. A file that cannot be fully read contributes no lines."""

    rows: DataFrame

    @classmethod
    def unpack(
        cls, files: DataFrame, *datasets: str, second_encoding: str | None = None
    ) -> "Filings":
        """Unpack the datasets' files to scratch storage so large files can be read in parallel.

        ``second_encoding`` is the fallback for members that should be UTF-8 but fail to decode.
        """
        df = _unpack_datasets(files, datasets, True, second_encoding)
        return cls(
            _drop_discarded_blocks(materialize(df, "unpacked", partition_by="kind"))
        )

    def extra_headers(self, table: str) -> list[str]:
        """Return the sorted headers found in a table's readable files but not in its schema.

        Extra columns in portfolio archives and holder profiles are pruned during unpacking.
        """
        layouts = self.rows.where(col("kind") == table).select("header").distinct()
        headers = layouts.select(explode("header")).distinct().collect()
        return sorted(
            {row[0] for row in headers}
            - set(map(str.upper, schemas.LINE_FIELDS[table]))
        )

    def lines(self, table: str, extra_headers: Sequence[str] = ()) -> DataFrame:
        """Return a table's raw lines, resolving each file's columns by header name.

        Missing columns and trailing fields are null. ``file_name`` is the full path, since names
        are not unique across senders. Any ``extra_headers`` become fields of an ``extras`` struct.
        """
        names = schemas.LINE_FIELDS[table]
        fields = col("fields")
        if table == schemas.EXCHANGE_ROWS:
            header, header_names = _map_exchange_header(), [*names, *extra_headers]
        else:
            header, header_names = col("header"), [
                *map(str.upper, names),
                *extra_headers,
            ]
        positions = {
            f"place_{i}": (array_position(header, header_name) - 1).cast("int")
            for i, header_name in enumerate(header_names)
        }
        values = [
            get(fields, pos).alias(n)
            for pos, n in zip(positions, [*names, *extra_headers])
        ]
        columns = values[: len(names)]
        if extra_headers:
            columns.append(struct(*values[len(names) :]).alias(schemas.EXTRAS))
        if table == schemas.PROFILE_LINES:
            columns.append(
                zip_with("header", fields, _when_holder_bucket).alias("holder_buckets")
            )
        return (
            self.rows.where((col("kind") == table) & (col("line_count") > 0))
            .withColumns(positions)
            .withColumn("record", explode(split("records", "\n")))
            .withColumn("fields", _split_record(col("record")))
            .select("file_path", col("file_path").alias("file_name"), *columns)
        )

    def outcomes(self) -> DataFrame:
        """Return one row per file or monthly archive member, with the ``reason`` if skipped."""
        return self.rows.where(col("kind") == OUTCOME).select(
            "file_path",
            landing.infer_dataset().alias("dataset"),
            "header",
            "line_count",
            "reason",
        )

    def problems(self) -> DataFrame:
        """Return ``skipped`` files and members, and workbooks read despite missing columns."""
        required = lit(list(schemas.LINE_FIELDS[schemas.EXCHANGE_ROWS]))
        missing = array_except(required, _map_exchange_header())
        missing_columns_reason = when(
            (col("dataset") == landing.EXCHANGE) & (size(missing) > 0),
            concat(lit("missing columns: "), array_join(missing, ", ")),
        )
        return (
            self.outcomes()
            .select(
                "file_path",
                "dataset",
                col("reason").isNotNull().alias("skipped"),
                coalesce("reason", missing_columns_reason).alias("reason"),
            )
            .where(col("reason").isNotNull())
        )


def check_files(files: DataFrame, *datasets: str) -> DataFrame:
    """Return :meth:`Filings.outcomes` for the datasets' files without retaining their lines."""
    return Filings(_unpack_datasets(files, datasets, with_lines=False)).outcomes()


def audit_files(files: DataFrame) -> DataFrame:
    """Report the ingestion status and line count of each landing zone file."""
    skipped_count = count("reason")
    status = (
        when(skipped_count == 0, "ok")
        .when(skipped_count == count("*"), "rejected")
        .otherwise("incomplete")
    )
    reasons = array_join(sort_array(collect_set("reason")), "; ")
    checked_files = (
        check_files(files, *DATASET_OF_TABLE.values())
        .groupBy("file_path", "dataset")
        .agg(
            status.alias("status"),
            F.sum("line_count").alias("line_count"),
            when(skipped_count > 0, reasons).alias("reason"),
        )
    )
    ignored_files = files.where(landing.infer_dataset() == landing.OTHER).select(
        "file_path", lit(landing.OTHER), lit("ignored"), lit(0), lit(None)
    )
    return checked_files.union(ignored_files)


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Return each header layout in readable daily and profile files, with its month range."""
    month = parse_file_month("file_path")
    return (
        check_files(files, landing.DAILY, landing.PROFILE)
        .where(size("header") > 0)
        .groupBy("dataset", array_join("header", ";").alias("header"))
        .agg(
            F.max(size("header")).alias("column_count"),
            count("*").alias("files"),
            F.min(month).alias("first_month"),
            F.max(month).alias("last_month"),
        )
    )


def _unpack_datasets(
    files: DataFrame,
    datasets: Sequence[str],
    with_lines: bool,
    second_encoding: str | None = None,
) -> DataFrame:
    classified = files.select(
        "file_path", landing.infer_dataset().alias("dataset"), "file_bytes"
    )
    selected_files = landing.repartition_files(
        classified.where(col("dataset").isin(*datasets))
    )
    unpack_partition = partial(
        unpack_files,
        with_lines=with_lines,
        second_encoding=second_encoding,
        narrowed=_WIDE_TABLES,
    )
    return selected_files.mapInArrow(
        unpack_partition, from_arrow_schema(UNPACKED_SCHEMA)
    )


def _drop_discarded_blocks(df: DataFrame) -> DataFrame:
    """Drop the blocks emitted by read attempts that later failed."""
    attempt_key = concat_ws(":", coalesce("attempt", lit(-1)), "file_path")
    failed = df.where(col("kind") == DISCARD).select("file_path", "attempt")
    keys = [
        row[0]
        for row in failed.select(attempt_key).coalesce(1).take(MAX_LISTED_DISCARDS + 1)
    ]
    if len(keys) > MAX_LISTED_DISCARDS:
        return join_lookup(df, failed, failed.columns, "left_anti")
    return df.where(~attempt_key.isin(keys)) if keys else df


def _map_exchange_header() -> Column:
    """Map known workbook headers to canonical field names, leaving the rest unchanged."""
    aliases = create_map(
        *map(lit, chain.from_iterable(schemas.EXCHANGE_HEADERS.items()))
    )
    return transform("header", lambda title: coalesce(aliases[title], title))


def _when_holder_bucket(title: Column, field: Column) -> Column:
    return when(title.startswith(schemas.HOLDER_BUCKET_PREFIX.upper()), field)


def _split_record(record: Column) -> Column:
    """Split a record into percent-decoded fields."""
    # Decoding each field with ``transform`` would disable code generation for every record.
    separator = uuid.uuid4().hex
    decoded = percent_decode(replace(record, lit(";"), lit(separator)))
    return when(record.contains("%"), split(decoded, separator)).otherwise(
        split(record, ";")
    )
