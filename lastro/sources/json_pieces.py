"""Reads JSON files of any size and layout as rows of bounded size.

A task streams a file and splits it between the elements of its large arrays. Open brackets are
closed and reopened at each split point, so every chunk is a JSON document with the file's schema
that Spark can parse. A small file is returned as a single chunk.
"""

import sys
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from lastro.sources.unpack import to_record_batches
from lastro.storage import qualify_path
from lastro.task_files import resolve_shared_path

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

JSON_CHUNK_BYTES = 1 << 20
ANY_SIZE = range(sys.maxsize)

_JSON_CHUNK_SCHEMA = pa.schema({"dataset_path": pa.string(), "json": pa.binary()})


def read_json_chunks(
    paths: DataFrame,
    folder: str,
    split_key: str,
    chunk_bytes: int,
    size_range: range = ANY_SIZE,
) -> DataFrame:
    """Read the files listed in the single column of ``paths`` as (dataset_path, json) rows.

    Only arrays under the top-level ``split_key`` are split. ``folder`` must exist. Files that are
    missing, empty, outside ``folder`` or whose byte size is not in ``size_range`` are skipped.
    """
    location = qualify_path(paths.sparkSession, folder)

    def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        filesystem, root = resolve_shared_path(location)
        relative_paths = (
            path for batch in batches for path in batch[0].drop_null().to_pylist()
        )
        for path in (path for path in relative_paths if ".." not in path.split("/")):
            file_info = filesystem.get_file_info(f"{root}/{path}")
            if file_info.is_file and file_info.size in size_range:
                with filesystem.open_input_stream(f"{root}/{path}") as stream:
                    for chunk in split_json(stream, split_key, chunk_bytes):
                        yield {"dataset_path": path, "json": chunk}

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(iter_chunks(batches), _JSON_CHUNK_SCHEMA, "json")

    return paths.mapInArrow(read_partition, from_arrow_schema(_JSON_CHUNK_SCHEMA))


def split_json(stream: BinaryIO, split_key: str, chunk_bytes: int) -> Iterator[bytes]:
    """Split a JSON stream into chunks. Truncated input yields a truncated final chunk."""
    buffer = stream.read(chunk_bytes)
    while block := stream.read(max(chunk_bytes, len(buffer) // 2)):
        if split_point := _find_last_split_point(buffer, split_key):
            comma_offset, suffix, prefix = split_point
            yield buffer[:comma_offset] + suffix
            buffer = prefix + buffer[comma_offset + 1 :]
        buffer += block
    if buffer:
        yield buffer


def _find_last_split_point(
    text: bytes, split_key: str
) -> tuple[int, bytes, bytes] | None:
    """Return the last outermost-array comma's offset and the bytes to close and reopen the JSON."""
    masked = np.frombuffer(
        text.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8
    )
    quotes = np.flatnonzero(masked == ord('"'))
    offsets = np.flatnonzero(np.isin(masked, list(b"{}[],")))
    offsets = offsets[np.searchsorted(quotes, offsets) % 2 == 0]
    is_token = {
        token: (masked[offsets] == ord(token)).astype(np.int8) for token in "{}[],"
    }
    array_depth = np.cumsum(is_token["["] - is_token["]"])
    depth = array_depth + np.cumsum(is_token["{"] - is_token["}"])

    outer_array = np.maximum.accumulate(
        np.arange(len(offsets)) * is_token["["] * (array_depth == 1)
    )
    commas = np.flatnonzero(
        is_token[","] * (array_depth == 1) * (depth == depth[outer_array])
    )
    if not len(commas) or depth[: commas[-1]].min() < 1:
        return None
    open_tokens = np.flatnonzero((is_token["{"] + is_token["["])[: commas[-1]])
    levels = range(2, depth[commas[-1]] + 1)
    brackets = [
        offsets[open_tokens[depth[open_tokens] == level][-1]] for level in levels
    ]
    if not brackets or np.searchsorted(quotes, brackets[0]) < 2:
        return None
    keys = [
        text[quotes[np.searchsorted(quotes, offset) - 2] : offset + 1]
        for offset in brackets
    ]
    if not keys[0].startswith(f'"{split_key}"'.encode()):
        return None
    return int(offsets[commas[-1]]), b"]" + b"}" * len(keys), b"{" + b"".join(keys)
