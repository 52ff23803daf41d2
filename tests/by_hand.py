"""Brute-force Python reference implementations for Spark jobs that SQL cannot express."""

import io
import re
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from xml.dom import minidom

import numpy as np
import pyarrow.parquet as pq

from cuffline.schema import EXTRACTS, Extract

EPOCH_ORDINAL = 719_163


@dataclass
class TextFile:
    file_id: int
    extract: Extract | None
    names: list[str]
    lines: list[list[str]]

    @property
    def status(self) -> str:
        if self.extract is None:
            return "ignored"
        if not self.names:
            return "empty"
        return (
            "accepted"
            if len(set(self.names) - {""}) == len(self.names)
            else "bad_header"
        )

    @property
    def records(self) -> list[dict[str, str]]:
        """The non-empty fields of each record. Only accepted files have records."""
        lines = self.lines if self.status == "accepted" else []
        return [
            {name: text for name, text in zip(self.names, line) if text}
            for line in lines
        ]

    @property
    def raw_rows(self) -> list[tuple]:
        return [
            tuple(r.get(name.upper()) for name in self.extract.columns)
            for r in self.records
        ]


def read_text_files(data_dir: str) -> Iterator[TextFile]:
    extracts = {extract.file_name: extract for extract in EXTRACTS}
    for file in pq.read_table(f"{data_dir}/extract_files.parquet").to_pylist():
        lines = re.split(r"\r?\n", file["content"].removeprefix("\ufeff"))
        header, *records = [_split_fields(line) for line in lines if line] or [[]]
        names = [
            re.sub(r"(?a)\W", "", "_".join(name.split())).upper() for name in header
        ]
        yield TextFile(file["file_id"], extracts.get(file["file_name"]), names, records)


def read_sheet_cells(data_dir: str) -> Iterator[tuple[int, str, int, str, str, bool]]:
    """Yield (delivery ID, sheet, row number, header, text, is numeric) per non-empty data cell."""
    for file in pq.read_table(f"{data_dir}/catalog_workbooks.parquet").to_pylist():
        if not zipfile.is_zipfile(io.BytesIO(file["content"])):
            continue
        package = zipfile.ZipFile(io.BytesIO(file["content"]))
        relationships = _find_xml_elements(
            package, "xl/_rels/workbook.xml.rels", "Relationship"
        )
        parts = {
            rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
        }
        shared_strings = [
            _extract_text(si)
            for part in package.namelist()
            for si in _find_xml_elements(package, part, "si")
        ]
        for sheet in _find_xml_elements(package, "xl/workbook.xml", "sheet"):
            headers = {}
            for cell in _find_xml_elements(
                package, "xl/" + parts[sheet.getAttribute("r:id")], "c"
            ):
                column, row = re.fullmatch(
                    r"(\D+)(\d+)", cell.getAttribute("r")
                ).groups()
                cell_type = cell.getAttribute("t")
                text = (
                    shared_strings[int(_extract_text(cell))]
                    if cell_type == "s"
                    else _extract_text(cell)
                )
                if row == "1":
                    headers[column] = text
                elif text:
                    sheet_name = sheet.getAttribute("name")
                    yield file["delivery_id"], sheet_name, int(row), headers[
                        column
                    ], text, not cell_type


def solve_pagerank(edges: list[tuple], damping: float = 0.85) -> dict:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    n_nodes = len(nodes)
    weights = np.zeros((n_nodes, n_nodes))
    for a, b, weight in edges:
        weights[nodes.index(a), nodes.index(b)] = weights[
            nodes.index(b), nodes.index(a)
        ] = weight
    system = np.eye(n_nodes) - damping * weights / weights.sum(axis=0)
    return dict(
        zip(nodes, np.linalg.solve(system, np.full(n_nodes, (1 - damping) / n_nodes)))
    )


def _split_fields(line: str) -> list[str]:
    fields, in_quotes = [""], False
    for character in line:
        if character == '"':
            in_quotes = not in_quotes
        elif character == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += character
    return fields


def _find_xml_elements(package: zipfile.ZipFile, part: str, tag: str) -> list:
    return minidom.parseString(package.read(part)).getElementsByTagName(tag)


def _extract_text(node) -> str:
    if node.nodeType == node.TEXT_NODE:
        return node.data
    return "".join(
        _extract_text(child) for child in node.childNodes if child.nodeName != "rPh"
    )


def profile_columns(tables: dict) -> list[tuple]:
    """Return the type, row count, null count, distinct count and sum of each Arrow column."""
    spark_types = {
        "string": "string",
        "int32": "int",
        "int64": "bigint",
        "date32[day]": "date",
    }
    converters = {"string": len, "date": lambda day: day.toordinal() - EPOCH_ORDINAL}
    profiles = []
    for table_name, table in tables.items():
        for column_name, column in zip(table.column_names, table.columns):
            dtype = spark_types.get(str(column.type), "double")
            values = column.drop_null().to_pylist()
            distinct_count = None if dtype == "double" else len(set(values))
            total = float(sum(map(converters.get(dtype, float), values)))
            stats = len(column), column.null_count, distinct_count, total
            profiles.append((table_name, column_name, dtype, *stats))
    return profiles
