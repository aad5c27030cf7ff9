"""Decode the bytes of a CSV file or workbook into rows of strings. Runs inside Spark tasks."""

import csv
import io
import posixpath
import sys
import zipfile
import zlib
from collections.abc import Iterator
from itertools import chain, islice
from typing import IO, NamedTuple
from xml.etree import ElementTree

Cells = list[str]

# If cell A1 does not contain this marker, the workbook has two rows of group titles above the header.
HEADER_MARKER = "IMO"
HEADER_ROW_BELOW_TITLES = 3
# Column limit of the XLSX format.
MAX_COLUMNS = 16_384

# Exceptions raised by the text, CSV, zip and XML readers on corrupt input.
DECODE_ERRORS = (
    ValueError,
    LookupError,
    EOFError,
    OSError,
    RuntimeError,
    csv.Error,
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
)


class Sheet(NamedTuple):
    """A decoded sheet: header row number, header cells and a lazy iterator over the data rows."""

    header_row: int
    header: Cells
    rows: Iterator[Cells]


def decode_csv(content: bytes) -> Sheet:
    """Decode a UTF-8 CSV file with an optional BOM. Quoted cells may span lines; blank lines are skipped."""
    csv.field_size_limit(sys.maxsize)
    rows = filter(
        None,
        csv.reader(
            io.TextIOWrapper(io.BytesIO(content), encoding="utf-8-sig", newline="")
        ),
    )
    header = next(rows, None)
    if header is None:
        raise ValueError("the file is empty")
    return Sheet(1, header, rows)


def _iter_elements(xml: IO[bytes], tag_name: str) -> Iterator[ElementTree.Element]:
    """Yield elements with the given tag name in any namespace, clearing each after use to free memory."""
    tag_suffix = "}" + tag_name
    for _, element in ElementTree.iterparse(xml):
        if element.tag.endswith(tag_suffix):
            yield element
            element.clear()


def _extract_text(element: ElementTree.Element) -> str:
    """Return the text of a cell or shared string, joining rich text runs and skipping formulas and phonetic guides."""
    text = ""
    for child in element:
        if child.tag.endswith(("}v", "}t")):
            text += child.text or ""
        elif child.tag.endswith(("}is", "}r")):
            text += _extract_text(child)
    return text


def _parse_column_index(address: str) -> int:
    """Return the zero-based column index of a cell address, e.g. 0 for A7 and 26 for AA7."""
    column_number = 0
    for letter in address.rstrip("0123456789"):
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    if not 1 <= column_number <= MAX_COLUMNS:
        raise ValueError(f"{address!r} is no cell address")
    return column_number - 1


def _parse_row_cells(row: ElementTree.Element, shared_strings: list[str]) -> Cells:
    cells: Cells = []
    for cell in row:
        address, text = cell.get("r"), _extract_text(cell)
        column_index = _parse_column_index(address) if address else len(cells)
        cells += [""] * (column_index + 1 - len(cells))
        cells[column_index] = (
            shared_strings[int(text)] if text and cell.get("t") == "s" else text
        )
    return cells


def _iter_numbered_rows(content: bytes) -> Iterator[tuple[int, Cells]]:
    """Yield (row number, cells) for each row with cells in the first sheet, by workbook order, not archive order."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        relationships = [
            rel.attrib
            for rel in ElementTree.fromstring(
                archive.read("xl/_rels/workbook.xml.rels")
            )
        ]

        def open_part(rel: dict[str, str]) -> IO[bytes]:
            return archive.open(
                posixpath.normpath(posixpath.join("/xl", rel["Target"])).lstrip("/")
            )

        shared_strings = [
            _extract_text(string_item)
            for rel in relationships
            if rel["Type"].endswith("/sharedStrings")
            for string_item in _iter_elements(open_part(rel), "si")
        ]
        first_sheet = ElementTree.fromstring(archive.read("xl/workbook.xml")).findall(
            "{*}sheets/{*}sheet"
        )[0]
        (rel_id,) = (
            value for name, value in first_sheet.attrib.items() if name.endswith("}id")
        )
        (sheet_rel,) = (rel for rel in relationships if rel["Id"] == rel_id)

        row_number = 0
        for row in _iter_elements(open_part(sheet_rel), "row"):
            row_number = int(row.get("r", row_number + 1))
            if cells := _parse_row_cells(row, shared_strings):
                yield row_number, cells


def decode_workbook(content: bytes) -> Sheet:
    """Decode the first sheet of an .xlsx file, returning each cell's stored value as a string."""
    rows = _iter_numbered_rows(content)
    leading_rows = dict(islice(rows, HEADER_ROW_BELOW_TITLES))
    header_row = (
        1 if HEADER_MARKER in leading_rows.get(1, [""])[0] else HEADER_ROW_BELOW_TITLES
    )
    data_rows = (
        cells
        for row_number, cells in chain(leading_rows.items(), rows)
        if row_number > header_row
    )
    return Sheet(header_row, leading_rows.get(header_row, []), data_rows)


def decode(file_format: str, content: bytes) -> Sheet:
    """Decode a `csv` or `xlsx` file. Unreadable files raise one of `DECODE_ERRORS`, possibly during row iteration."""
    if file_format == "csv":
        return decode_csv(content)
    if file_format == "xlsx":
        return decode_workbook(content)
    raise ValueError(
        "only .csv and .xlsx files can be read; save the file in one of these formats"
    )
