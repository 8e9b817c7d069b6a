"""Read the first sheet of an XLSX workbook on executors, since Spark has no XLSX data source."""

import posixpath
import sys
from collections.abc import Iterator
from xml.etree import ElementTree
from zipfile import ZipFile

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_sheet_rows(workbook: ZipFile) -> Iterator[list[str]]:
    """Yield the first sheet's non-empty rows as raw cell text. Blank cells are empty strings."""
    shared_strings = []
    if "xl/sharedStrings.xml" in workbook.namelist():
        shared_strings = [
            _extract_text(item)
            for item in _iter_xml_elements(workbook, "xl/sharedStrings.xml", "si")
        ]
    for row in _iter_xml_elements(workbook, _find_first_sheet(workbook), "row"):
        cells = []
        for cell in row.iterfind("{*}c"):
            cells += [""] * (_column_index(cell.get("r", "")) - len(cells))
            cells.append(_get_cell_value(cell, shared_strings) or "")
        if any(cells):
            yield cells


def _find_first_sheet(workbook: ZipFile) -> str:
    """Return the archive path of the first sheet, which is not necessarily named sheet1."""
    sheet = ElementTree.fromstring(workbook.read("xl/workbook.xml")).find(
        "{*}sheets/{*}sheet"
    )
    if sheet is None:
        raise ValueError("the workbook has no sheet")
    relationships = ElementTree.fromstring(workbook.read("xl/_rels/workbook.xml.rels"))
    rel_id = next((value for key, value in sheet.items() if key.endswith("}id")), None)
    target = {rel.get("Id"): rel.get("Target", "") for rel in relationships}[rel_id]
    return posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")


def _iter_xml_elements(
    workbook: ZipFile, member: str, tag: str
) -> Iterator[ElementTree.Element]:
    with workbook.open(member) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _get_cell_value(cell: ElementTree.Element, shared_strings: list[str]) -> str | None:
    inline_string = cell.find("{*}is")
    if inline_string is not None:
        return _extract_text(inline_string)
    raw_value = cell.findtext("{*}v")
    return (
        shared_strings[int(raw_value)]
        if raw_value and cell.get("t") == "s"
        else raw_value
    )


def _extract_text(item: ElementTree.Element) -> str:
    """Return the text of a plain or rich-text string element."""
    return "".join(
        run.text or "" for run in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )


def _column_index(cell_ref: str) -> int:
    """Return the column index: 0 for A7, 26 for AA7, or -1 for no reference (implicit position)."""
    column_number = 0
    for letter in cell_ref.rstrip("0123456789")[:3]:
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    return column_number - 1
