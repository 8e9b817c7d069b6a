"""Readers for the published index and fund documents, using explicit schemas.

Any file size, key order and indentation is supported. Each file is read as one or more chunks (see
:mod:`lastro.sources.json_pieces`), each holding a subset of its array elements and sections.
"""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    from_json,
    get,
    inline,
    lit,
    raise_error,
    struct,
    substring_index,
    transform,
    when,
)

from lastro import storage
from lastro.functions.numbers import total
from lastro.operators.skew import join_lookup
from lastro.schemas import (
    FUND_ATTRIBUTES,
    FUND_COLUMNS,
    FUNDS_FOLDER,
    INDEX_FIELDS,
    INDEX_FILE,
    SERIES_FIELDS,
    SNAPSHOT_FIELDS,
    TOP_HOLDING_FIELDS,
)
from lastro.sources.json_pieces import ANY_SIZE, JSON_CHUNK_BYTES, read_json_chunks

log = logging.getLogger(__name__)

_SERIES_COLUMNS = SERIES_FIELDS["daily"] | SERIES_FIELDS["carteira_por_ativo"]


def _struct_ddl(fields: Mapping[str, str]) -> str:
    return f"struct<{', '.join(f'{name}: {data_type}' for name, data_type in fields.items())}>"


def _record_ddl(fields: Mapping[str, str]) -> str:
    return _struct_ddl({"data": "string", **fields})


INDEX_SCHEMA = {
    "generated_at": "string",
    "funds": f"array<{_struct_ddl(INDEX_FIELDS)}>",
}
DOCUMENT_SCHEMA = {
    "metadata": _struct_ddl(dict.fromkeys(FUND_COLUMNS, "string")),
    "series": _struct_ddl(
        {
            name: f"array<{_record_ddl(fields)}>"
            for name, fields in SERIES_FIELDS.items()
        }
    ),
    "latest_snapshot": _record_ddl(SNAPSHOT_FIELDS),
    "latest_cotistas": _record_ddl(SERIES_FIELDS["cotistas"]),
    "latest_holdings": _record_ddl(
        {"total": "double", "top": f"array<{_struct_ddl(TOP_HOLDING_FIELDS)}>"}
    ),
}


def read_index(
    spark: SparkSession,
    folder: str,
    chunk_bytes: int = JSON_CHUNK_BYTES,
    *,
    strict: bool = True,
) -> DataFrame:
    """Read a folder's index entries, raising an error if the index is missing.

    A malformed index also fails if ``strict``; otherwise, the parseable entries are returned.
    """
    path = f"{folder}/{INDEX_FILE}"
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"There is no index at {path}")
    chunks = read_json_chunks(
        _create_path_df(spark, INDEX_FILE), folder, "funds", chunk_bytes
    )
    on_malformed = raise_error(f"{path} is malformed") if strict else lit(None)
    funds = when(col("malformed"), on_malformed).otherwise(col("funds"))
    return _parse_chunks(chunks, INDEX_SCHEMA).select(inline(funds))


def read_fund_document(
    spark: SparkSession, folder: str, fund_id: str, chunk_bytes: int = JSON_CHUNK_BYTES
) -> DataFrame:
    """Read a fund's document as one row per record, tagged with its ``section``.

    No other file is opened. A missing or unreadable document is logged and produces no rows.
    """
    path = f"{FUNDS_FOLDER}/{fund_id}.json"
    paths = _create_path_df(spark, path).filter(lit(storage.exists(spark, folder)))
    chunks = storage.materialize(
        _read_document_chunks(paths, folder, chunk_bytes), "document"
    )
    count, is_readable = chunks.agg(F.count("*"), _is_readable()).first()
    if not is_readable:
        log.warning(
            "The document %s/%s is %s.",
            folder,
            path,
            "unreadable" if count else "missing",
        )
    cnpj = chunks.agg(F.max("metadata.cnpj")).scalar().alias("cnpj")
    records = chunks.filter(lit(bool(is_readable))).select(
        inline(_concat_section_records())
    )
    return records.select(cnpj, "*")


def list_published_fund_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``cnpj`` of every document in a published folder, including unindexed ones."""
    files = spark.read.load(
        f"{folder}/{FUNDS_FOLDER}", "binaryFile", pathGlobFilter="*.json"
    )
    return files.select(
        substring_index("_metadata.file_name", ".json", 1).alias("cnpj")
    )


@dataclass(frozen=True)
class PublishedDocuments:
    """A folder's index entries and the parsed chunks (``pieces``) of the referenced documents."""

    index: DataFrame
    pieces: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, chunk_bytes: int = JSON_CHUNK_BYTES
    ) -> "PublishedDocuments":
        """Read a published folder's index and the documents it references."""
        index = read_index(spark, folder, chunk_bytes)
        num_partitions = spark.sparkContext.defaultParallelism
        paths = (
            index.select("dataset_path")
            .repartition(num_partitions, "dataset_path")
            .distinct()
        )
        return cls(index, _read_document_chunks(paths, folder, chunk_bytes))

    def stored(self) -> "PublishedDocuments":
        """Return a copy with materialized chunks, so reuse does not parse them again."""
        return PublishedDocuments(
            self.index, storage.materialize(self.pieces, "documents")
        )

    def overviews(self, **aggregates: Column) -> DataFrame:
        """Return each index entry with a ``readable`` flag and a summary of its document.

        The summary has every section except the series, whose sizes are in the ``lengths`` struct.
        Additional ``aggregates`` over the document's chunks are computed in the same pass.
        """
        sections = [name for name in DOCUMENT_SCHEMA if name != "series"]
        lengths = {name: array_size(f"series.{name}") for name in SERIES_FIELDS}
        documents = (
            self.pieces.withColumns(lengths)
            .groupBy("dataset_path")
            .agg(
                *(get(collect_list(name), 0).alias(name) for name in sections),
                struct(*(total(name).alias(name) for name in lengths)).alias("lengths"),
                _is_readable().alias("readable"),
                *(aggregate.alias(name) for name, aggregate in aggregates.items()),
            )
        )
        return self.index.join(documents, "dataset_path", "left")

    def problems(self) -> DataFrame:
        """Return the index entries whose document is ``missing`` (or empty) or ``unreadable``."""
        is_readable = col("readable")
        reason = when(is_readable.isNull(), "missing").when(~is_readable, "unreadable")
        entries = self._unusual.select("cnpj", "dataset_path", reason.alias("reason"))
        return entries.filter(col("reason").isNotNull())

    def records(self) -> DataFrame:
        """Return one row per element of the four series in every indexed, readable document."""
        special_cases = self._unusual.filter(col("readable").isNotNull()).drop("cnpj")
        elements = inline(concat(*_align_series_records(_SERIES_COLUMNS)))
        records = (
            join_lookup(self.pieces, special_cases, ["dataset_path"], "left")
            .filter(coalesce("readable", lit(True)))
            .select(coalesce("owner", "metadata.cnpj").alias("cnpj"), "series")
            .select("cnpj", elements)
        )
        return records.withColumnRenamed("section", "series").drop("rank_no")

    @cached_property
    def _unusual(self) -> DataFrame:
        """Index entries whose document is missing, unreadable, multi-chunk or listed repeatedly.

        ``owner`` is the document's fund ID, which appears in only one of its chunks. These entries
        are rare, so joining only them avoids shuffling all the series. The result is materialized
        and shared by :meth:`problems` and :meth:`records`.
        """
        entries = self.overviews(owner=F.max("metadata.cnpj"), pieces=F.count("*"))
        # The entries were just joined on path, so this window needs no additional shuffle.
        entry_count = F.count("*").over(Window.partitionBy("dataset_path"))
        is_common_case = col("readable") & (col("pieces") == 1) & (col("listings") == 1)
        special_cases = (
            entries.withColumn("listings", entry_count)
            .filter(~coalesce(is_common_case, lit(False)))
            .select("cnpj", "dataset_path", "readable", "owner")
        )
        return storage.materialize(special_cases, "unusual-documents")


def _create_path_df(spark: SparkSession, path: str) -> DataFrame:
    return spark.range(1, numPartitions=1).select(lit(path).alias("path"))


def _read_document_chunks(paths: DataFrame, folder: str, chunk_bytes: int) -> DataFrame:
    # Small documents are parsed by the task that reads them. A large document is split by a single
    # task, then its chunks are rebalanced so they can be parsed in parallel.
    small_docs, large_docs = (
        read_json_chunks(paths, folder, "series", chunk_bytes, size_range)
        for size_range in (ANY_SIZE[:chunk_bytes], ANY_SIZE[chunk_bytes:])
    )
    return _parse_chunks(
        small_docs.union(large_docs.hint("rebalance")), DOCUMENT_SCHEMA
    )


def _parse_chunks(chunks: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    options = {"columnNameOfCorruptRecord": "_text"}
    text = col("json").cast("string")
    parsed = from_json(text, _struct_ddl({**schema, "_text": "string"}), options)
    # Wrapping in explode stops Spark from re-parsing the JSON for every filter on a field.
    return chunks.select("dataset_path", explode(array(parsed)).alias("piece")).select(
        "dataset_path",
        *(f"piece.{name}" for name in schema),
        (col("piece").isNull() | col("piece._text").isNotNull()).alias("malformed"),
    )


def _is_readable() -> Column:
    """Return an aggregate that checks a document's chunks are complete and well-formed."""
    is_complete = (F.count("metadata.cnpj") == 1) & (F.count("latest_holdings") == 1)
    return is_complete & ~bool_or("malformed")


def _concat_section_records() -> Column:
    """Concatenate the records of every section in a chunk into one array with a common schema."""
    attributes = dict.fromkeys(FUND_ATTRIBUTES, "string")
    schema = attributes | _SERIES_COLUMNS | {"total": "double"}
    struct_sections = {
        "metadata": attributes,
        "latest_snapshot": ["data", *SNAPSHOT_FIELDS],
        "latest_cotistas": ["data", *SERIES_FIELDS["cotistas"]],
        "latest_holdings": ["data", "total"],
    }
    section_arrays = (
        _align_record_fields(array_compact(array(section)), section, fields, schema)
        for section, fields in struct_sections.items()
    )
    holdings = _align_record_fields(
        col("latest_holdings.top"), "top", TOP_HOLDING_FIELDS, schema
    )
    return concat(*section_arrays, holdings, *_align_series_records(schema))


def _align_series_records(schema: Mapping[str, str]) -> list[Column]:
    return [
        _align_record_fields(col(f"series.{name}"), name, ["data", *fields], schema)
        for name, fields in SERIES_FIELDS.items()
    ]


def _align_record_fields(
    records: Column,
    section: str,
    source_fields: Collection[str],
    schema: Mapping[str, str],
) -> Column:
    """Align an array of records to ``schema``, using null for fields not in ``source_fields``."""

    def align_record(record: Column, index: Column) -> Column:
        def cast_field(name: str, data_type: str) -> Column:
            return (record[name] if name in source_fields else lit(None)).try_cast(
                data_type
            )

        return struct(
            lit(section).alias("section"),
            when(lit(section == "top"), index + 1).alias("rank_no"),
            cast_field("data", "date").alias("record_date"),
            *(
                cast_field(name, data_type).alias(name)
                for name, data_type in schema.items()
            ),
        )

    return coalesce(transform(records, align_record), array())
