"""Writes text rows to files with exact names, which Spark's built-in writers cannot do.

Lines are range-partitioned, so a file of any size is sorted and written in parallel. Each task
publishes the files fully contained in its partition. The few files that span a partition boundary
are written as parts and then concatenated. Every file is written to a work folder and moved into
place, so readers never see partial output, task retries are safe, and a killed job leaves no
temporary files in the output folder. Both folders must be on the same file system.
"""

import shutil
import sys
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct
from pyspark.sql.pandas.types import from_arrow_schema

from lastro.storage import qualify_path
from lastro.task_files import resolve_path, resolve_shared_path

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUFFER_BYTES = 1 << 18
_PART_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "range_no": pa.int32(),
        "first_section": pa.int32(),
        "last_section": pa.int32(),
        "draft": pa.string(),
    }
)


def write_text_files(
    lines: DataFrame,
    text: Column,
    sort_columns: Sequence[str],
    folder: str,
    work_folder: str,
    closing_section: int,
) -> None:
    """Write ``<folder>/<name>`` for each ``name`` in ``lines``, overwriting any existing file.

    Each row's ``text`` becomes one line, ordered by ``section`` and then ``sort_columns``. Lines
    within a section are separated by commas. Every file must have exactly one line in section 0
    and one in ``closing_section``.
    """
    target = qualify_path(lines.sparkSession, folder)
    drafts = qualify_path(
        lines.sparkSession, f"{work_folder}/drafts-{uuid.uuid4().hex}"
    )
    write_partition = partial(_write_range_partition, target, drafts, closing_section)
    part = struct("range_no", "first_section", "last_section", "draft")
    concatenated = (
        lines.repartitionByRange("name", "section", *sort_columns)
        .sortWithinPartitions("name", "section", *sort_columns)
        .select("name", "section", text.alias("text"))
        .mapInArrow(write_partition, from_arrow_schema(_PART_SCHEMA))
        .groupBy("name")
        .agg(sort_array(collect_list(part)).alias("parts"))
        .mapInArrow(partial(_concatenate_parts, target, drafts), "name string")
    )
    (filesystem, root), (_, temp_folder) = resolve_path(target), resolve_path(drafts)
    filesystem.create_dir(root)
    filesystem.create_dir(temp_folder)
    try:
        concatenated.write.format("noop").mode("append").save()
    finally:
        filesystem.delete_dir(temp_folder)


def archive_files(names: DataFrame, folder: str, archive_folder: str) -> None:
    """Move each ``<folder>/<name>`` to ``archive_folder``, skipping missing files."""
    source, target = (
        qualify_path(names.sparkSession, path) for path in (folder, archive_folder)
    )

    def move(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (filesystem, root), (_, archive_root) = resolve_shared_path(
            source
        ), resolve_path(target)
        for batch in batches:
            for name in batch["name"].to_pylist():
                if filesystem.get_file_info(f"{root}/{name}").is_file:
                    filesystem.create_dir(archive_root)
                    filesystem.move(f"{root}/{name}", f"{archive_root}/{name}")
            yield batch

    names.select("name").mapInArrow(move, "name string").write.format("noop").mode(
        "append"
    ).save()


def _write_range_partition(
    target: str, drafts: str, closing_section: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    (filesystem, root), (_, temp_folder) = resolve_path(target), resolve_shared_path(
        drafts
    )
    chunks = (chunk for batch in batches for chunk in _iter_file_chunks(batch))
    for name, file_chunks in groupby(chunks, itemgetter(0)):
        temp_path = f"{temp_folder}/{uuid.uuid4().hex}"
        first = last = None
        with filesystem.open_output_stream(temp_path) as out:
            for _, first_section, last_section, content in file_chunks:
                out.write(_separator(last, first_section))
                out.write(content)
                first, last = first_section if first is None else first, last_section
        if first == 0 and last == closing_section:
            filesystem.move(temp_path, f"{root}/{name}")
        else:
            part = name, TaskContext.get().partitionId(), first, last, temp_path
            yield pa.record_batch([[value] for value in part], schema=_PART_SCHEMA)


def _iter_file_chunks(
    batch: pa.RecordBatch,
) -> Iterator[tuple[str, int, int, pa.Buffer]]:
    """Yield (name, first section, last section, concatenated lines) for each file in a batch."""
    if batch["text"].null_count:
        raise ValueError("A line has no text.")
    names = pc.run_end_encode(batch["name"])
    sections = batch["section"].to_numpy()
    run_ends = names.run_ends.to_numpy()
    separator_indices = (np.diff(sections, append=-1) == 0).astype(np.int8)
    separator_indices[run_ends - 1] = 2
    separators = pa.array([_separator(0, 1), _separator(0, 0), b""]).take(
        separator_indices
    )
    lines = pc.binary_join_element_wise(
        batch["text"].cast(pa.binary()), separators, b""
    )
    _, offset_buffer, content = lines.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(lines) + 1)
    for name, (start, end) in zip(names.values.to_pylist(), pairwise([0, *run_ends])):
        chunk = content[offsets[start] : offsets[end]]
        yield name, int(sections[start]), int(sections[end - 1]), chunk


def _concatenate_parts(
    target: str, drafts: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    (filesystem, root), (_, temp_folder) = resolve_path(target), resolve_shared_path(
        drafts
    )
    for batch in batches:
        for file in batch.to_pylist():
            temp_path = f"{temp_folder}/{uuid.uuid4().hex}"
            previous_section = None
            with filesystem.open_output_stream(temp_path) as out:
                for part in file["parts"]:
                    out.write(_separator(previous_section, part["first_section"]))
                    with filesystem.open_input_stream(part["draft"]) as stream:
                        shutil.copyfileobj(stream, out, _BUFFER_BYTES)
                    previous_section = part["last_section"]
            filesystem.move(temp_path, f"{root}/{file['name']}")
        yield batch.select(["name"])


def _separator(previous_section: int | None, section: int) -> bytes:
    if previous_section is None:
        return b""
    return b",\n" if section == previous_section else b"\n"
