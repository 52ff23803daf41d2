"""Parse .xlsx files into rows of cells. This is the only part of the load that runs in Python."""

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from xml.etree import ElementTree

import pyarrow as pa

CELL_TYPE = pa.struct([("text", pa.string()), ("is_number", pa.bool_())])
SHEET_ROW_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("sheet_no", pa.int32()),
        ("sheet", pa.string()),
        ("row_no", pa.int32()),
        ("cells", pa.list_(CELL_TYPE)),
        ("error", pa.string()),
    ]
)

CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    RuntimeError,
    ValueError,
)


def decode_workbooks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode (path, content) batches into sheet rows. A corrupt workbook yields one error row."""
    for batch in batches:
        for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            try:
                rows = [
                    (path, *row, None) for row in _iter_workbook_rows(content.as_py())
                ]
            except CORRUPT_WORKBOOK_ERRORS as error:
                rows = [
                    (path, None, None, None, None, f"{type(error).__name__}: {error}")
                ]
            if rows:
                yield pa.record_batch(list(zip(*rows)), schema=SHEET_ROW_SCHEMA)


def _iter_workbook_rows(content: bytes) -> Iterator[tuple]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts_by_id, shared_strings = {}, []
        for rel in _iter_elements(
            archive, "xl/_rels/workbook.xml.rels", "Relationship"
        ):
            part = posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            ).lstrip("/")
            parts_by_id[rel.attrib["Id"]] = part
            if rel.attrib["Type"].endswith("/sharedStrings"):
                shared_strings = [
                    _extract_text(item) for item in _iter_elements(archive, part, "si")
                ]
        for sheet_no, sheet in enumerate(
            _iter_elements(archive, "xl/workbook.xml", "sheet")
        ):
            attributes = {_local_name(key): value for key, value in sheet.items()}
            row_no = 0
            for row in _iter_elements(archive, parts_by_id[attributes["id"]], "row"):
                row_no = int(row.get("r", row_no + 1))
                if cells := _cells(row, shared_strings):
                    yield sheet_no, attributes["name"], row_no, cells


def _cells(row: ElementTree.Element, shared_strings: list[str]) -> list[tuple | None]:
    """Return the row's cells up to the last non-empty one, with None for blanks."""
    namespace = row.tag.removesuffix("row")
    cells_by_column, column_no = {}, 0
    for cell in row.findall(f"{namespace}c"):
        column_no = _column_number(cell.get("r", "")) or column_no + 1
        cell_type = cell.get("t", "n")
        text = cell.findtext(f"{namespace}v", "")
        if cell_type == "inlineStr":
            text = "".join(map(_extract_text, cell.findall(f"{namespace}is")))
        elif cell_type == "s" and text:
            text = shared_strings[int(text)]
        if text:
            cells_by_column[column_no] = (text, cell_type == "n")
    return [
        cells_by_column.get(i) for i in range(1, max(cells_by_column, default=0) + 1)
    ]


def _extract_text(item: ElementTree.Element) -> str:
    """Extract plain or rich text, excluding phonetic guides."""
    if _local_name(item.tag) == "t":
        return item.text or ""
    return "".join(
        [_extract_text(child) for child in item if _local_name(child.tag) in ("r", "t")]
    )


def _column_number(cell_ref: str) -> int:
    """Return the column number of a cell reference: 1 for A7, 27 for AA7, 0 if it is empty."""
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _iter_elements(
    archive: zipfile.ZipFile, part: str, name: str
) -> Iterator[ElementTree.Element]:
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if _local_name(element.tag) == name:
                yield element
                element.clear()


def _local_name(qualified_name: str) -> str:
    return qualified_name.rpartition("}")[2]
