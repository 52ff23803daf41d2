"""Test data builders. All people, visits and codes in the tests are synthetic."""

import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from cuffline.operators import joins, timeline
from cuffline.plans.records import Records, Source
from cuffline.schema import CATALOGS, DRUG_CLASSES, EXTRACTS, VISITS
from cuffline.sources.datasets import create_literal_df

DEFAULT_FORM_VALUES = {
    "sexo": "FEMENINO",
    "edad": "60",
    "nivel_eess": "1",
    "codigo_serv_prestacional": "310",
    "servicio_prestacional": "CONSULTA",
    "tipo_personal_salud": "MEDICO",
    "destino_asegurado": "CITADO",
    "fecate_post_fecfed": "NO",
    "es_capita": "S",
    "departamento": "LIMA",
    "provincia": "LIMA",
    "distrito": "SAN JUAN DE MIRAFLORES",
    "fecha_corte": "20241231",
}
FILES_PER_TABLE = 3
FILES_SCHEMA = pa.schema(
    {
        "file_id": "int64",
        "delivery_id": "int64",
        "file_name": "string",
        "content": "string",
    }
)
WORKBOOKS_SCHEMA = pa.schema(
    {"delivery_id": "int64", "file_name": "string", "content": "binary"}
)

SHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_XMLNS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def force_skew_handling(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the skew thresholds so that even small inputs are chunked and salted."""
    monkeypatch.setattr(timeline, "UNCUT_ROWS", 0)
    monkeypatch.setattr(timeline, "COPIES_PER_CHUNK", 7)
    monkeypatch.setattr(joins, "UNSALTED_BYTES", 0)
    monkeypatch.setattr(joins, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)


def make_visit_form(
    visit_id, patient_id, day, systolic=None, diastolic=None, **overrides
) -> tuple:
    """Build a raw visit form for the study district, using defaults for unspecified fields."""
    values = DEFAULT_FORM_VALUES | {
        "id_registro_rel": visit_id,
        "codigo_anonimizado": patient_id,
        "fecha_atencion": day,
        "pres_art_sistolica": systolic,
        "pres_art_diastolica": diastolic,
    }
    return tuple((values | overrides).get(name) for name in VISITS.columns)


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return create_literal_df(spark, schema, rows)


def make_raw_df(
    spark: SparkSession, source: Source, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a raw DataFrame, converting values to strings and padding short rows with nulls."""
    return spark.createDataFrame(_make_raw_arrow_table(source, rows))


def make_records(
    spark: SparkSession, tables: Mapping[Source, Iterable[Sequence]]
) -> Records:
    return Records.from_raw(
        lambda source: make_raw_df(spark, source, tables.get(source, []))
    )


def write_raw(path: Path, source: Source, rows: Iterable[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_raw_arrow_table(source, rows), path)


def write_data_dir(
    data_dir: Path,
    tables: Mapping[Source, Iterable[Sequence]],
    files: Iterable[Sequence] = (),
    workbooks: Iterable[Sequence] = (),
) -> str:
    """Write a complete data directory. Tables that are not provided are written empty."""
    for source in (*EXTRACTS, *CATALOGS, DRUG_CLASSES):
        rows = list(tables.get(source, []))
        for part in range(FILES_PER_TABLE if rows else 1):
            file_path = data_dir / f"{source.table}.parquet" / f"{part}.parquet"
            write_raw(file_path, source, rows[part::FILES_PER_TABLE])
    pq.write_table(
        _make_arrow_table(files, FILES_SCHEMA), data_dir / "extract_files.parquet"
    )
    pq.write_table(
        _make_arrow_table(workbooks, WORKBOOKS_SCHEMA),
        data_dir / "catalog_workbooks.parquet",
    )
    return str(data_dir)


def write_landing_files(landing_dir: Path, files: Mapping[str, str | bytes]) -> str:
    """Write files under a landing directory, byte for byte."""
    for name, content in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(landing_dir)


def make_workbook(sheets: Mapping[str, Sequence[Sequence]]) -> bytes:
    """Build an .xlsx file in memory.

    Each cell is a str (shared string), a tuple (inline rich text runs), a number or None.
    """
    shared_strings: list[str] = []

    def render_cell(cell_ref: str, value) -> str:
        if value is None:
            return f'<c r="{cell_ref}" s="1"/>'
        if isinstance(value, tuple):
            runs = "".join(f"<r><t>{escape(run)}</t></r>" for run in value)
            return f'<c r="{cell_ref}" t="inlineStr"><is>{runs}<rPh><t>x</t></rPh></is></c>'
        if isinstance(value, str):
            shared_strings.append(
                f'<si><t xml:space="preserve">{escape(value)}</t></si>'
            )
            return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'
        return f'<c r="{cell_ref}"><v>{value}</v></c>'

    def render_row(row_no: int, values: Sequence) -> str:
        cells = [
            render_cell(f"{letter}{row_no}", value)
            for letter, value in zip("ABCDEFGH", values)
        ]
        return f'<row r="{row_no}">{"".join(cells)}</row>' if cells else ""

    parts, sheets_xml = {}, ""
    rels_xml = f'<Relationship Id="s" Type="{RELATIONSHIPS_XMLNS}/sharedStrings" Target="/xl/strings.xml"/>'
    for sheet_no, (name, rows) in enumerate(sheets.items()):
        part = f"worksheets/sheet{len(sheets) - sheet_no}.xml"
        rows_xml = "".join(
            render_row(row_no, values) for row_no, values in enumerate(rows, start=1)
        )
        parts[f"xl/{part}"] = (
            f"<worksheet {SHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
        sheets_xml += f'<sheet name={quoteattr(name)} r:id="r{sheet_no}"/>'
        rels_xml += f'<Relationship Id="r{sheet_no}" Type="{RELATIONSHIPS_XMLNS}/worksheet" Target="{part}"/>'
    parts["xl/strings.xml"] = f"<sst {SHEET_XMLNS}>{''.join(shared_strings)}</sst>"
    parts["xl/_rels/workbook.xml.rels"] = f"<Relationships>{rels_xml}</Relationships>"
    parts["xl/workbook.xml"] = (
        f'<workbook {SHEET_XMLNS} xmlns:r="{RELATIONSHIPS_XMLNS}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def _make_raw_arrow_table(source: Source, rows: Iterable[Sequence]) -> pa.Table:
    string_rows = [
        [None if value is None else str(value) for value in row] for row in rows
    ]
    return _make_arrow_table(
        string_rows, pa.schema(dict.fromkeys(source.columns, "string"))
    )


def _make_arrow_table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
