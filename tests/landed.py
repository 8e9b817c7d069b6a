"""Builders for landed test files, and simple reference parsers for the sample market's files."""

import csv
import io
import re
import zlib
from collections import defaultdict
from xml.dom import minidom
from zipfile import ZIP_STORED, BadZipFile, ZipFile

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lastro import schemas
from tests.support import make_raw_lines_df

DAILY_HEADER = "CNPJ_FUNDO;DT_COMPTC;VL_QUOTA;VL_PATRIM_LIQ\n"
READ_ERRORS = (BadZipFile, zlib.error, csv.Error, ValueError, StopIteration)

_SHEET_NAMESPACE = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def make_landed_files_df(spark: SparkSession, files: dict[str, bytes]) -> DataFrame:
    """Build a landed-files DataFrame from a mapping of paths to contents."""
    rows = (
        {"file_path": path, "size_bytes": len(content), "file_bytes": content}
        for path, content in files.items()
    )
    return make_raw_lines_df(spark, schemas.LANDED_FILES, *rows)


def make_archive(members: dict[str, str | bytes]) -> bytes:
    """Build an uncompressed ZIP archive, so tests can corrupt a member by replacing its bytes."""
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_STORED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_daily_archive(*lines: str) -> bytes:
    """Build a daily archive from CSV lines of fund id, date, NAV and net assets."""
    return make_archive({"daily.csv": DAILY_HEADER + "\n".join(lines)})


def make_workbook(rows_xml: str, shared_strings: str = "") -> bytes:
    """Build a workbook whose first sheet, stored as sheet2, contains the given XML rows."""
    sheets = '<sheet name="A" r:id="second"/><sheet name="B" r:id="first"/>'
    relationships = '<R Id="first" Target="worksheets/sheet1.xml"/>'
    relationships += '<R Id="second" Target="/xl/worksheets/sheet2.xml"/>'
    sheet_template = (
        f"<worksheet {_SHEET_NAMESPACE}><sheetData>%s</sheetData></worksheet>"
    )
    return make_archive(
        {
            "xl/workbook.xml": f'<workbook xmlns:r="urn:links"><sheets>{sheets}</sheets></workbook>',
            "xl/_rels/workbook.xml.rels": f"<Relationships>{relationships}</Relationships>",
            "xl/sharedStrings.xml": f"<sst {_SHEET_NAMESPACE}>{shared_strings}</sst>",
            "xl/worksheets/sheet1.xml": sheet_template % "<row><c><v>1</v></c></row>",
            "xl/worksheets/sheet2.xml": sheet_template % rows_xml,
        }
    )


def make_text_row(*cells: str) -> str:
    """Build an XML row of inline strings."""
    return (
        "<row>"
        + "".join(f'<c t="inlineStr"><is><t>{c}</t></is></c>' for c in cells)
        + "</row>"
    )


def load_landed_contents(folder: str) -> dict[str, bytes]:
    """Load the landed-files table in ``folder`` as a mapping of paths to contents."""
    rows = pq.read_table(f"{folder}/{schemas.LANDED_FILES}.parquet").to_pylist()
    return {row["file_path"]: row["file_bytes"] for row in rows}


def parse_reference_files(
    folder: str,
) -> dict[str, list[tuple[str, list[str], list[dict]]]]:
    """Parse each readable CSV or worksheet into (table, header, lines), grouped by file path."""
    csv.field_size_limit(1 << 30)
    parsed_files = defaultdict(list)
    for path, content in load_landed_contents(folder).items():
        for reader in _REFERENCE_READERS.get(
            re.sub(r".*/|.*(?=\.xlsx$)|_\d{6}", "", path), ()
        ):
            try:
                parts = reader(content)
            except READ_ERRORS:
                continue
            parsed_files[path] += parts
    return dict(parsed_files)


def build_line_tables(parsed_files: dict) -> dict[str, list[dict]]:
    """Convert the output of :func:`parse_reference_files` to rows for each line table."""
    tables = defaultdict(list)
    for path, parts in parsed_files.items():
        for table, _, lines in parts:
            for line in lines:
                fields = {name.lower(): value for name, value in line.items() if name}
                tables[table].append(
                    {**fields, "file_name": path, "line_id": len(tables[table])}
                )
    return tables


def _parse_csv(table, content, encoding):
    stream = io.StringIO(content.decode(encoding), newline="")
    reader = csv.DictReader(stream, delimiter=";", strict=True)
    return table, reader.fieldnames, list(reader)


def _make_member_reader(table, pattern):
    def read_member(content):
        archive = ZipFile(io.BytesIO(content))
        name = next(name for name in archive.namelist() if re.search(pattern, name))
        parsed_csv = _parse_csv(table, archive.read(name), "utf-8-sig")
        if any(None in line for line in parsed_csv[2]):
            raise ValueError("surplus fields")
        return [parsed_csv]

    return read_member


def _parse_portfolio_archive(content):
    archive = ZipFile(io.BytesIO(content))
    return [
        _parse_csv(
            "cda_blc" if "blc" in name.lower() else "cda_pl",
            archive.read(name),
            "latin-1",
        )
        for name in archive.namelist()
        if re.search(r"(blc|_pl_).*\.csv$", name.lower())
    ]


def _parse_worksheet(content):
    archive = ZipFile(io.BytesIO(content))

    def find_elements(member, tag):
        return minidom.parseString(archive.read(f"xl/{member}")).getElementsByTagName(
            tag
        )

    def get_text(node):
        return (
            node.data
            if node.nodeType == node.TEXT_NODE
            else "".join(map(get_text, node.childNodes))
        )

    shared_strings = [
        get_text(item) for item in find_elements("sharedStrings.xml", "si")
    ]
    rel_id = find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")
    rels = find_elements("_rels/workbook.xml.rels", "Relationship")
    target = next(
        rel.getAttribute("Target") for rel in rels if rel.getAttribute("Id") == rel_id
    )
    header, *rows = (
        {
            cell.getAttribute("r")[0]: (
                shared_strings[int(get_text(cell))]
                if cell.getAttribute("t") == "s"
                else get_text(cell)
            )
            for cell in row.childNodes
        }
        for row in find_elements(target, "row")
    )
    fields = {
        key: schemas.EXCHANGE_HEADERS.get(name.strip().lower())
        for key, name in header.items()
    }
    return [
        (
            "b3_planilhas",
            [],
            [{fields[k]: v for k, v in row.items()} for row in rows if row],
        )
    ]


_REFERENCE_READERS = {
    "inf_diario_fi.zip": [_make_member_reader("inf_diario", r"\.csv$")],
    "inf_diario_fim.zip": [_make_member_reader("inf_diario", r"\.csv$")],
    "inf_mensal_fi.zip": [
        _make_member_reader("inf_mensal_carteira", "carteira"),
        _make_member_reader("inf_mensal_cotistas", "cotist"),
    ],
    "cda_fi.zip": [_parse_portfolio_archive],
    "perfil_mensal_fi.csv": [
        lambda content: [_parse_csv("perfil_mensal", content, "latin-1")]
    ],
    ".xlsx": [_parse_worksheet],
}
