"""Extracts ZIP archive members into a DataFrame of binary chunks."""

import hashlib
import io
import math
import sys
from collections.abc import Iterable, Iterator
from zipfile import ZipFile

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from lastro.sources.landing import repartition_files
from lastro.sources.unpack import (
    format_skip_reason,
    list_archive_members,
    to_record_batches,
)

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 1 << 20

_CHUNK_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "member_no": pa.int32(),
        "member_name": pa.string(),
        "member_bytes": pa.int64(),
        "sha256": pa.string(),
        "chunk_no": pa.int32(),
        "content": pa.binary(),
        "reason": pa.string(),
    }
)


def extract_member_chunks(
    files: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Extract the members of every ``.zip`` file, numbered from 1, in chunks numbered from 0.

    Chunking bounds row size regardless of uncompressed size; most members fit in one chunk. A
    corrupt archive produces a single row with only its path and the failure ``reason``.
    """

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for path, content in zip(*batch.columns)
            for row in _iter_archive_chunks(path.as_py(), content.as_py(), chunk_bytes)
        )
        return to_record_batches(rows, _CHUNK_SCHEMA, "content")

    archives = files.where(col("file_path").endswith(".zip")).select(
        "file_path", "file_bytes"
    )
    return repartition_files(archives).mapInArrow(
        unpack, from_arrow_schema(_CHUNK_SCHEMA)
    )


def _iter_archive_chunks(path: str, content: bytes, chunk_bytes: int) -> Iterator[dict]:
    try:
        archive = ZipFile(io.BytesIO(content))
        members = list_archive_members(archive)
        # Reading a member to EOF also verifies its CRC.
        digests = [
            hashlib.file_digest(archive.open(member), "sha256") for member in members
        ]
    except Exception as error:
        yield {"file_path": path, "reason": format_skip_reason(error)}
        return
    for member_no, (member, digest) in enumerate(zip(members, digests), start=1):
        with archive.open(member) as stream:
            for chunk_no in range(max(1, math.ceil(member.file_size / chunk_bytes))):
                yield {
                    "file_path": path,
                    "member_no": member_no,
                    "member_name": member.orig_filename,
                    "member_bytes": member.file_size,
                    "sha256": digest.hexdigest(),
                    "chunk_no": chunk_no,
                    "content": stream.read(chunk_bytes),
                }
