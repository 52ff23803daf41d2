import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from cuffline.operators import joins
from cuffline.plans import bronze, jobs, reports
from cuffline.quality.jobs import extract_schema_audit
from cuffline.sources.extracts import CsvExtractReader, read_uniform_csv
from cuffline.sources.filesystem import FileSystem
from cuffline.sources.layouts import SOURCE_FILE, SOURCE_ROW
from cuffline.sources.warehouse import SchemaMismatchError
from tests.building import make_df, write_landing_files, make_workbook
from tests.by_hand import read_sheet_cells, read_text_files
from tests.comparing import assert_same_rows, get_final_plan, collect_rows


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def normalize_identifier(text: str, accented: str = "", unaccented: str = "") -> str:
    return re.sub(
        r"(?a)\W",
        "",
        text.strip().translate(str.maketrans(" " + accented, "_" + unaccented)),
    )


def test_csv_load_matches_reference_reader(spark, data_dir):
    expected = [
        (
            file.extract.bronze_table,
            file.file_id,
            "|".join(map("=".join, sorted(record.items()))),
        )
        for file in read_text_files(data_dir)
        for record in file.records
    ]
    assert_same_rows(jobs.bronze_csv_load(spark, data_dir), expected)


def test_schema_audit_matches_reference_reader(spark, data_dir):
    def compute_audit_metrics(file) -> tuple:
        if file.status != "accepted":
            return (None,) * 5
        expected_cols = {name.upper() for name in file.extract.columns}
        actual_cols = set(file.names)
        return (
            len(file.lines),
            sum(len(line) < len(actual_cols) for line in file.lines),
            sum(len(line) > len(actual_cols) for line in file.lines),
            ",".join(sorted(expected_cols - actual_cols)),
            ",".join(sorted(actual_cols - expected_cols)),
        )

    expected = [
        (file.file_id, file.status, *compute_audit_metrics(file))
        for file in read_text_files(data_dir)
    ]
    assert_same_rows(extract_schema_audit(spark, data_dir), expected)


def test_catalog_load_matches_reference_reader(spark, data_dir):
    expected = [
        (
            "dim_" + normalize_identifier(sheet.lower(), "áéíóúñ", "aeioun"),
            delivery,
            row_no,
            normalize_identifier(header.upper()),
            text,
        )
        for delivery, sheet, row_no, header, text, _ in read_sheet_cells(data_dir)
    ]
    assert_same_rows(jobs.bronze_catalog_load(spark, data_dir), expected)


def test_typed_catalogs_match_reference_reader(spark, data_dir):
    cells_by_column = defaultdict(list)
    for _, sheet, _, header, text, is_number in read_sheet_cells(data_dir):
        name = normalize_identifier(header, "ÁÉÍÓÚÑ", "AEIOUN").lower()
        cells_by_column[sheet.lower(), name].append((text, is_number))

    def profile_column(cells: list[tuple]) -> tuple:
        if not all(is_number for _, is_number in cells):
            return "string", len(cells), len({text for text, _ in cells}), None
        numbers = [float(text) for text, _ in cells]
        data_type = (
            "bigint" if all(number.is_integer() for number in numbers) else "double"
        )
        return data_type, len(numbers), len(set(numbers)), sum(numbers)

    expected = [
        (*column, *profile_column(cells)) for column, cells in cells_by_column.items()
    ]
    assert_same_rows(jobs.bronze_catalog_typed(spark, data_dir), expected)


def test_large_file_is_split_and_only_header_is_dropped(warehouse, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "20k"})
    lines = "".join(f"{number},x\r\n" for number in range(20_000))
    landing = write_landing_files(
        tmp_path / "landing", {"one/visits.csv": "\r\nzeta,alpha\r\n" + lines}
    )
    bronze_df = bronze.load_extracts(warehouse, landing)["bronze_visits"].read()
    assert len(bronze_df.inputFiles()) > 5
    assert_same_rows(
        bronze_df.select("ZETA", "ALPHA"), [(str(n), "x") for n in range(20_000)]
    )


def test_rerun_overwrites_rows_and_rejects_schema_change(warehouse, tmp_path, caplog):
    landing = tmp_path / "landing"
    bronze.load_extracts(
        warehouse, write_landing_files(landing, {"a b/visits.csv": "edad\n1\n"})
    )
    write_landing_files(
        landing, {"a b/visits.csv": "EDAD\n2\n", "c/visits.csv": "x,X\n3,4\n"}
    )
    visits = bronze.load_extracts(warehouse, str(landing))["bronze_visits"]
    assert_same_rows(visits.read().drop(SOURCE_FILE), [("2",)])
    ((path, reason, header),) = collect_rows(
        warehouse.table(bronze.REJECTED_FILES).read()
    )
    assert path.endswith("/c/visits.csv") and (reason, header) == ("bad_header", "x,X")
    assert "1 delivered inputs were rejected" in caplog.text

    write_landing_files(
        landing, {"a b/visits.csv": "edad\n5\n", "a b/supplies.csv": "new\n6\n"}
    )
    with pytest.raises(SchemaMismatchError, match="NEW"):
        bronze.load_extracts(warehouse, str(landing))
    assert_same_rows(visits.read().drop(SOURCE_FILE), [("2",)])


def test_unions_sheets_by_name_and_reports_rejections(warehouse, tmp_path):
    first_sheets = {
        "Año ": [
            ["Code", "PRESENTACIÓN", None],
            [123, None, "stray"],
            [],
            ["007 ", ("a", " b")],
        ],
        "Empty": [],
        "Twice": [["a", "A"], [1, 2]],
        "Gap": [["a", None, "b"], [1, 2, 3]],
        "Headless": [[], [1]],
    }
    second_workbook = make_workbook({"AÑO": [["extra", "code"], ["nan", ""]]})
    # The third workbook is deliberately truncated.
    files = {
        "1/a.xlsx": make_workbook(first_sheets),
        "2/b.xlsx": second_workbook,
        "3/c.xlsx": second_workbook[:-40],
    }
    tables = bronze.load_catalogs(
        warehouse, write_landing_files(tmp_path / "landing", files)
    )

    assert list(tables) == ["dim_ano"]
    assert_same_rows(
        tables["dim_ano"].read().select(SOURCE_ROW, "CODE", "PRESENTACIN", "EXTRA"),
        [(2, "123", None, None), (4, "007 ", "a b", None), (2, None, None, "nan")],
    )
    assert_same_rows(
        warehouse.table(bronze.REJECTED_SHEETS).read().select("sheet", "reason"),
        [(sheet, "bad_header") for sheet in ("Twice", "Gap", "Headless")]
        + [(None, "unreadable")],
    )

    rerun_landing = write_landing_files(
        tmp_path / "again", {"d.xlsx": make_workbook({"año": [["other"], [1]]})}
    )
    assert (
        bronze.load_catalogs(warehouse, rerun_landing)["dim_ano"].read().columns[0]
        == "OTHER"
    )


def test_infers_column_types_from_cells(spark, warehouse, tmp_path):
    sheet = [
        ["whole", "mixed", "looks", "unused", "huge"],
        [2**53 + 1, 1, "1", None, 1e30],
        [2.0, 1.5, 1],
    ]
    landing = write_landing_files(
        tmp_path / "landing", {"códigos.xlsx": make_workbook({"Tarifas Año": sheet})}
    )
    folders = bronze.load_typed_catalogs(warehouse, landing)
    catalog_df = folders["tarifas año"].read().select(sheet[0])
    assert [t for _, t in catalog_df.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
        "double",
    ]
    assert_same_rows(
        catalog_df, [(2**53 + 1, 1.0, "1", None, 1e30), (2, 1.5, "1", None, None)]
    )
    profiles = collect_rows(reports.profile_catalog_columns(spark, folders))
    assert ("tarifas año", "unused", "string", 0, 0, None) in profiles
    assert ("tarifas año", "looks", "string", 2, 1, None) in profiles


def test_load_folders_preserves_input_data(spark, warehouse, tmp_path):
    write_landing_files(tmp_path, {"in.csv": 'Id ,name\n007," a, ""b""\nc "\n 8 ,\n'})
    make_df(spark, [(1,)], "n int").write.parquet(str(tmp_path / "ready"))
    folders = bronze.load_folders(
        warehouse,
        {"texts": str(tmp_path / "in.csv")},
        {"ready": str(tmp_path / "ready")},
    )
    assert folders["texts"].read().columns == ["Id ", "name"]
    assert_same_rows(folders["texts"].read(), [("007", ' a, "b"\nc '), (" 8 ", None)])
    assert folders["ready"].read().dtypes == [("n", "int")]
    assert_same_rows(
        reports.profile_text_columns(spark, {"texts": folders["texts"]}),
        [("texts", "Id ", 2, 2, 2, 6), ("texts", "name", 2, 1, 1, 10)],
    )


@pytest.mark.parametrize("damaged_rows", [[10], [10, 900]])
def test_unclosed_quotes_do_not_drop_records(
    spark, settings, tmp_path, caplog, damaged_rows
):
    settings({"spark.sql.files.maxPartitionBytes": "2k"})
    # The quotes are deliberately left unclosed.
    lines = [f'{n},"open' if n in damaged_rows else f"{n},plain" for n in range(1000)]
    files = {
        "damaged.csv": "\n".join(["id,text", *lines]),
        "a [1] 5%.csv": 'id,text\n-1,"a\nb"\n',
    }
    df = read_uniform_csv(spark, write_landing_files(tmp_path / "in", files))
    expected = [(str(n), "open" if n in damaged_rows else "plain") for n in range(1000)]
    assert_same_rows(df, [*expected, ("-1", "a\nb")])
    assert df.select(spark_partition_id()).distinct().count() > 4
    assert "damaged.csv" in caplog.text


def test_rejects_file_with_too_many_columns_and_loads_others(warehouse, tmp_path):
    wide_row = ",".join(f"c{number}" for number in range(21_000))
    files = {
        "1/visits.csv": "edad,# source file\n1,x\n",
        "2/visits.csv": f"{wide_row}\n{wide_row}\n",
    }
    visits = bronze.load_extracts(
        warehouse, write_landing_files(tmp_path / "landing", files)
    )["bronze_visits"]
    assert_same_rows(visits.read().drop(SOURCE_FILE), [("1", "x")])
    rejected_df = warehouse.table(bronze.REJECTED_FILES).read()
    assert_same_rows(rejected_df.select("reason"), [("too_many_columns",)])


def test_load_fails_on_non_ascii_paths_in_ascii_locale(
    warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(FileSystem, "ascii_only", True)
    landing = write_landing_files(
        tmp_path / "landing",
        {"1/códigos.xlsx": make_workbook({}), "año/visits.csv": "a\n"},
    )
    for load in (bronze.load_catalogs, bronze.load_extracts):
        with pytest.raises(OSError, match="UTF-8 locale"):
            load(warehouse, landing)


def test_reads_many_files_without_sort_or_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 1000)
    files = {
        f"{n}/visits.csv": f"a,b\n{n},x\n" if n % 2 else f"b,a\nx,{n}\n"
        for n in range(20)
    }
    reader = CsvExtractReader(
        spark, [write_landing_files(tmp_path / "in", files)], {"visits.csv": "visits"}
    )
    records_df = reader.records("visits").select("A", "B")
    assert_same_rows(records_df, [(str(n), "x") for n in range(20)])
    plan = get_final_plan(records_df)
    assert plan.count("BroadcastHashJoin") > 2
    assert "Sort" not in plan and "hashpartitioning" not in plan
    assert "Sort" not in get_final_plan(reader._read_headers())


def test_manifest_load_reports_status_of_every_file_and_entry(warehouse, tmp_path):
    files = {
        "1/año 2024+forms.csv": "edad,sexo\n61,F\n7,\n",
        "1/late+forms.csv": "edad\n",
        "2/none+forms.csv": "",
        "2/drugs[1].csv": "a,A\n1,2\n",
        "2/late+FORMS.csv": "edad\n1\n",
    }
    manifest = {"*+forms.csv": "forms", "drugs[1].csv": "drugs", "*.txt": "notes"}
    report_df = bronze.load_manifest(
        warehouse, write_landing_files(tmp_path / "landing", files), manifest
    )
    assert_same_rows(
        report_df.drop("source_file"),
        [
            ("forms", "loaded", 2, 3, 4),
            ("forms", "loaded", 0, 0, 0),
            ("forms", "empty", None, None, None),
            ("drugs", "bad_header", None, None, None),
            (None, "unlisted", None, None, None),
            ("notes", "missing", None, None, None),
        ],
    )
    assert [warehouse.table(name).exists() for name in manifest.values()] == [
        True,
        False,
        False,
    ]
