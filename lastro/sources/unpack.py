"""Unpack landed files on executors, since Spark has no reader for ZIP archives or workbooks.

These files are not splittable, so each task does minimal work: it decompresses a file once,
validates it and splits it into blocks of records, using only block-level operations. Spark does
the remaining parsing. Blocks are streamed, so the uncompressed file need not fit in memory. If
corruption is detected partway through, a discard marker invalidates the blocks already emitted.
"""

import io
import re
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import compress, count, islice
from typing import BinaryIO, TextIO
from urllib.parse import unquote
from zipfile import ZipFile, ZipInfo

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from lastro.schemas import (
    DAILY_LINES,
    EXCHANGE_ROWS,
    HOLDER_BUCKET_PREFIX,
    LINE_FIELDS,
    MONTHLY_HOLDER_LINES,
    MONTHLY_HOLDING_LINES,
    NET_ASSET_LINES,
    PORTFOLIO_LINES,
    PROFILE_LINES,
)
from lastro.sources.landing import DAILY, EXCHANGE, MONTHLY, PORTFOLIO, PROFILE
from lastro.sources.workbooks import read_sheet_rows

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ``kind`` is the row type: a table name for a data block, OUTCOME for the result of reading one
# part of a file, or DISCARD for a marker that invalidates the blocks of one ``attempt`` at a part.
OUTCOME = "outcome"
DISCARD = "discard"
UNPACKED_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "attempt": pa.int32(),
        "kind": pa.string(),
        "header": pa.list_(pa.string()),
        "records": pa.string(),
        "line_count": pa.int64(),
        "reason": pa.string(),
    }
)

# A block's ``records`` are semicolon-delimited lines that Spark can split directly. Fields are
# percent-encoded instead of quoted: the percent sign is escaped first, then these characters.
_ESCAPES = {";": "%3B", "\n": "%0A", "\r": "%0D"}
# Sentinels that cannot occur in the data once percent signs are escaped.
_BETWEEN_FIELDS, _WAS_QUOTED = "%|", "%q"

BLOCK_CHARACTERS = 1 << 16
# Bounds memory use. Only an unclosed quote produces a record this long.
MAX_RECORD_CHARACTERS = 1 << 27

_WORKSHEET_BLOCK_ROWS = 500
_BATCH_BYTES = 8 << 20
# The byte-order mark (BOM) decoded as UTF-8 and as Latin-1.
_BYTE_ORDER_MARKS = ("\N{BYTE ORDER MARK}", "\xef\xbb\xbf")

# Matches a quote at the start of a field, the content, and the closing quote plus trailing text.
_QUOTED_FIELD = re.compile(r'"(?<![^;\r\n]")([^"]*+(?:""[^"]*+)*+)("[^;\r\n]*+|\Z)')
_BLANK_LINES = re.compile(r"\n\s*(?=\n)")
_NON_SEPARATOR_BYTES = bytes(set(range(256)) - set(b";\n"))

# Takes a file's bytes and an encoding, and yields the blocks of one part of the file.
PartReader = Callable[[bytes, str], Iterator[dict]]


def unpack_files(
    batches: Iterable[pa.RecordBatch],
    with_lines: bool,
    second_encoding: str | None,
    narrowed: Sequence[str] = (),
) -> Iterator[pa.RecordBatch]:
    """Unpack (file_path, dataset, file_bytes) rows into blocks and outcomes for ``mapInArrow``.

    Unused fields are pruned from blocks of the ``narrowed`` tables. Outcomes keep the full header.
    """
    rows = (
        {
            "file_path": path.as_py(),
            **(_prune_block_fields(row) if row["kind"] in narrowed else row),
        }
        for batch in batches
        for path, dataset, content in zip(*batch.columns)
        for row in _unpack_file(dataset.as_py(), content.as_py(), second_encoding)
        if with_lines or row["kind"] == OUTCOME
    )
    return to_record_batches(rows, UNPACKED_SCHEMA, "records")


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, payload_column: str
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches, bounding the size of ``payload_column`` in each batch."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += sys.getsizeof(row) + len(row.get(payload_column, ""))
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)


def list_archive_members(archive: ZipFile) -> list[ZipInfo]:
    """List an archive's members in stored order, excluding directories."""
    return [member for member in archive.infolist() if not member.is_dir()]


def format_skip_reason(error: Exception) -> str:
    """Format an error as a skip reason. Re-raise ``MemoryError``: it does not imply a bad file."""
    if isinstance(error, MemoryError):
        raise error
    return str(error) or type(error).__name__


def _unpack_file(
    dataset: str, content: bytes, second_encoding: str | None
) -> Iterator[dict]:
    """Yield the rows for each part of a file. Each part is accepted or skipped atomically."""
    default_encodings = ["utf-8", second_encoding] if second_encoding else ["utf-8"]
    read_holdings = partial(_read_monthly_member, MONTHLY_HOLDING_LINES, "carteira")
    read_holders = partial(_read_monthly_member, MONTHLY_HOLDER_LINES, "cotist")
    readers, encodings = {
        DAILY: ([_read_daily_archive], default_encodings),
        MONTHLY: ([read_holdings, read_holders], default_encodings),
        PORTFOLIO: ([_read_portfolio_archive], ["latin-1"]),
        PROFILE: ([_read_profile_file], ["latin-1"]),
        EXCHANGE: ([_read_first_worksheet], ["utf-8"]),
    }[dataset]
    attempt_ids = count()
    for reader in readers:
        yield from _unpack_part(reader, content, encodings, attempt_ids)


def _unpack_part(
    reader: PartReader,
    content: bytes,
    encodings: Sequence[str],
    attempt_ids: Iterator[int],
) -> Iterator[dict]:
    """Yield a part's blocks and then its outcome, trying the next encoding on a decode error."""
    for encoding, attempt_id in zip(encodings, attempt_ids):
        outcome = {"kind": OUTCOME, "line_count": 0}
        try:
            for block in reader(content, encoding):
                outcome["header"] = block["header"]
                outcome["line_count"] += block["line_count"]
                yield {**block, "attempt": attempt_id}
        except Exception as error:
            # Corrupt data raises many unrelated exception types; no real I/O errors can occur here.
            if "header" in outcome:
                yield {"kind": DISCARD, "attempt": attempt_id}
            outcome = {
                "kind": OUTCOME,
                "line_count": 0,
                "reason": format_skip_reason(error),
            }
            if isinstance(error, UnicodeDecodeError):
                continue
        break
    yield outcome


def _prune_block_fields(block: dict) -> dict:
    """Drop unused fields from a block. The first is always kept because it starts the record."""
    field_names = set(map(str.upper, LINE_FIELDS[block["kind"]]))
    prefix = HOLDER_BUCKET_PREFIX.upper()
    is_used = [
        name in field_names or name.startswith(prefix) for name in block["header"]
    ]
    column_mask = np.array([True, *is_used[1:], False])
    # Each field's byte range includes its leading separator.
    content = np.frombuffer(f"\n{block['records']}".encode(), np.uint8)
    offsets = np.flatnonzero((content == ord(";")) | (content == ord("\n")))
    field_idx = np.arange(len(offsets))
    column_idx = field_idx - np.maximum.accumulate(
        field_idx * (content[offsets] == ord("\n"))
    )
    byte_mask = np.repeat(
        column_mask.take(column_idx, mode="clip"), np.diff(offsets, append=len(content))
    )
    header = list(compress(block["header"], column_mask))
    return {
        **block,
        "header": header,
        "records": content[byte_mask][1:].tobytes().decode(),
    }


def _read_daily_archive(content: bytes, encoding: str) -> Iterator[dict]:
    archive = ZipFile(io.BytesIO(content))
    csv_members = [
        member
        for member in list_archive_members(archive)
        if member.filename.endswith(".csv")
    ]
    if not csv_members:
        raise ValueError("no member ends in .csv")
    yield from _read_validated_blocks(
        DAILY_LINES, archive.open(csv_members[0]), encoding
    )
    _verify_checksums(archive, already_read=csv_members[:1])


def _read_monthly_member(
    table: str, word: str, content: bytes, encoding: str
) -> Iterator[dict]:
    archive = ZipFile(io.BytesIO(content))
    matches = [
        member for member in list_archive_members(archive) if word in member.filename
    ]
    if not matches:
        raise ValueError(f"no member has {word} in its name")
    yield from _read_validated_blocks(table, archive.open(matches[0]), encoding)


def _read_portfolio_archive(content: bytes, encoding: str) -> Iterator[dict]:
    archive = ZipFile(io.BytesIO(content))
    processed_members = []
    for member in list_archive_members(archive):
        name = member.filename.lower()
        if name.endswith(".csv") and ("blc" in name or "_pl_" in name):
            table = PORTFOLIO_LINES if "blc" in name else NET_ASSET_LINES
            yield from _blocks(table, _read_csv_records(archive.open(member), encoding))
            processed_members.append(member)
    _verify_checksums(archive, already_read=processed_members)


def _read_profile_file(content: bytes, encoding: str) -> Iterator[dict]:
    return _blocks(PROFILE_LINES, _read_csv_records(io.BytesIO(content), encoding))


def _read_first_worksheet(content: bytes, _encoding: str) -> Iterator[dict]:
    def encode_row(cells: list[str]) -> str:
        joined_cells = _BETWEEN_FIELDS.join(cell.replace("%", "%25") for cell in cells)
        return _escape_fields(joined_cells).replace(_BETWEEN_FIELDS, ";") + "\n"

    def iter_chunks() -> Iterator[str]:
        rows = read_sheet_rows(ZipFile(io.BytesIO(content)))
        yield encode_row([name.strip().lower() for name in next(rows, [])])
        yield from iter(
            lambda: "".join(map(encode_row, islice(rows, _WORKSHEET_BLOCK_ROWS))), ""
        )

    return _blocks(EXCHANGE_ROWS, iter_chunks())


def _verify_checksums(archive: ZipFile, already_read: list[ZipInfo]) -> None:
    """Read the remaining members to EOF so that a checksum mismatch raises an error."""
    for member in list_archive_members(archive):
        if member not in already_read:
            with archive.open(member) as stream:
                while stream.read(_BATCH_BYTES):
                    pass


def _read_validated_blocks(
    table: str, stream: BinaryIO, encoding: str
) -> Iterator[dict]:
    """Yield CSV blocks, raising an error if the header is missing or a line has extra fields."""
    for block in _blocks(table, _read_csv_records(stream, encoding)):
        if not block["header"]:
            raise ValueError(f"{stream.name} has no header")
        separators = block["records"].encode().translate(None, _NON_SEPARATOR_BYTES)
        if b";" * len(block["header"]) in separators:
            raise ValueError(
                f"{stream.name} has a line with more fields than its header"
            )
        yield block


def _blocks(table: str, chunks: Iterator[str]) -> Iterator[dict]:
    """Yield one block per chunk of records (at least one), using the first record as the header."""
    header_line, newline, records = next(chunks, "").partition("\n")
    header = [unquote(name) for name in header_line.split(";")] if newline else []
    while records is not None:
        line_count = records.count("\n")
        yield {
            "kind": table,
            "header": header,
            "records": records[:-1],
            "line_count": line_count,
        }
        records = next(chunks, None)


def _read_csv_records(stream: BinaryIO, encoding: str) -> Iterator[str]:
    """Yield chunks of non-blank CSV records, each record escaped and newline-terminated."""
    partial_record, is_in_quotes = "", False
    for chunk in _read_line_chunks(io.TextIOWrapper(stream, encoding, newline="")):
        escaped, is_in_quotes = _escape_quoted_fields(
            chunk.replace("%", "%25"), is_in_quotes
        )
        # Treating CRLF as two line endings is safe because blank lines are dropped.
        complete_lines, newline, remainder = escaped.replace("\r", "\n").rpartition(
            "\n"
        )
        if newline:
            records = _BLANK_LINES.sub(
                "", f"\n{partial_record}{complete_lines}\n".replace("\n\n", "\n")
            )
            if len(records) > 1:
                yield records[1:].replace(_WAS_QUOTED, "")
            partial_record = ""
        partial_record += remainder
        if len(partial_record) >= MAX_RECORD_CHARACTERS:
            raise ValueError("a quote is never closed, or a line never ends")
    if is_in_quotes:
        raise ValueError("a quote is never closed")


def _read_line_chunks(text: TextIO) -> Iterator[str]:
    boms = _BYTE_ORDER_MARKS
    while chunk := text.read(BLOCK_CHARACTERS) + text.readline(MAX_RECORD_CHARACTERS):
        for bom in boms:
            chunk = chunk.removeprefix(bom)
        boms = ()
        needs_newline = len(chunk) < MAX_RECORD_CHARACTERS and not chunk.endswith(
            ("\n", "\r")
        )
        yield chunk + "\n" if needs_newline else chunk


def _escape_quoted_fields(chunk: str, starts_in_quotes: bool) -> tuple[str, bool]:
    """Escape quoted fields in bulk. Return the text and whether it ends inside a quoted field."""
    parts = _QUOTED_FIELD.split('"' + chunk if starts_in_quotes else chunk)
    if len(parts) == 1:
        return chunk, False
    fields, suffixes = parts[1::3], parts[2::3]
    ends_in_quotes = not suffixes[-1]
    if suffixes.count('"') + ends_in_quotes == len(suffixes):
        parts[2::3] = [_WAS_QUOTED] * len(suffixes)
    else:
        _reject_stray_quotes(fields, suffixes, starts_in_quotes)
        parts[2::3] = [_WAS_QUOTED + suffix[1:] for suffix in suffixes]
    parts[1::3] = _escape_fields(_BETWEEN_FIELDS.join(fields).replace('""', '"')).split(
        _BETWEEN_FIELDS
    )
    return "".join(parts), ends_in_quotes


def _reject_stray_quotes(
    fields: list[str], suffixes: list[str], starts_in_quotes: bool
) -> None:
    """Reject multiline fields with text after the closing quote, a sign of an unclosed quote."""
    for index, (field, suffix) in enumerate(zip(fields, suffixes)):
        is_multiline = (
            "\n" in field or "\r" in field or (starts_in_quotes and index == 0)
        )
        if is_multiline and len(suffix) > 1:
            raise ValueError("a quote is never closed")


def _escape_fields(fields: str) -> str:
    for char, escape in _ESCAPES.items():
        fields = fields.replace(char, escape)
    return fields
