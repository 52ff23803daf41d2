import uuid
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cuffline.__main__ import available_jobs, main
from cuffline.analyses import study
from cuffline.analyses.jobs import stored_study_report
from cuffline.plans import jobs, runs
from cuffline.plans.cohort import Cohort
from cuffline.plans.records import Records
from cuffline.schema import (
    DIAGNOSIS_CATALOG,
    MEDICATION_CATALOG,
    PROCEDURE_CATALOG,
    VISITS,
)
from cuffline.sources.warehouse import Warehouse
from tests.building import make_visit_form, write_landing_files, write_data_dir
from tests.by_hand import profile_columns, read_sheet_cells, read_text_files
from tests.comparing import (
    assert_same_rows,
    run_reference_sql,
    get_final_plan,
    collect_rows,
)


def reference_raw_tables(data_dir: str) -> dict:
    """Build the expected raw tables from the archived deliveries."""
    tables = defaultdict(list)
    for file in read_text_files(data_dir):
        tables[file.extract] += file.raw_rows
    sheet_rows = defaultdict(dict)
    for delivery, sheet, row_no, header, text, _ in read_sheet_cells(data_dir):
        column_name = "".join(
            c for c in "_".join(header.lower().split()) if c.isalnum() or c == "_"
        )
        sheet_rows[sheet.lower().strip().replace("ó", "o"), delivery, row_no][
            column_name
        ] = text
    for catalog in (DIAGNOSIS_CATALOG, MEDICATION_CATALOG, PROCEDURE_CATALOG):
        catalog_rows = [
            row for key, row in sheet_rows.items() if key[0] == catalog.sheet
        ]
        tables[catalog] = list(
            {(row.get(catalog.code), row.get(catalog.label)) for row in catalog_rows}
        )
    return tables


def make_counting_stages(
    warehouse: Warehouse, failing: str | None = None
) -> list[runs.Stage]:
    def make_stage(name: str) -> runs.Stage:
        def store() -> list[str]:
            warehouse.table(name).replace(warehouse.spark.range(3, numPartitions=1))
            if name == failing:
                raise ConnectionError("made-up failure")
            return [warehouse.table(name).path]

        return runs.Stage(name, {"store": store})

    return [make_stage(name) for name in "abc"]


def test_stopped_run_resumes_at_incomplete_stage(spark, warehouse, small_dir):
    def run_pipeline(target: Warehouse, stop_after: str | None = None) -> list[str]:
        silver_stage = runs.silver_stage(
            target, Records.from_data_dir(spark, small_dir)
        )
        return runs.run_stages(
            target, [silver_stage, *runs.gold_stages(target)], "june", stop_after
        )

    assert (
        run_pipeline(warehouse, "gold_visit_history.store")[-1]
        == "gold_visit_history.store"
    )
    assert not warehouse.files.exists(runs.export_path(warehouse, runs.VISIT_HISTORY))
    consolidated_files = warehouse.table(runs.CONSOLIDATED).read().inputFiles()

    reopened_warehouse = Warehouse(spark, f"test_{uuid.uuid4().hex}", warehouse.root)
    remaining_steps = [
        f"{table}.{step}"
        for table in runs.TRAINING_TABLES
        for step in ("store", "export")
    ]
    assert run_pipeline(reopened_warehouse) == remaining_steps
    assert (
        reopened_warehouse.table(runs.CONSOLIDATED).read().inputFiles()
        == consolidated_files
    )
    assert run_pipeline(reopened_warehouse) == []


def test_stage_that_failed_after_writing_is_rerun(warehouse):
    with pytest.raises(ConnectionError):
        runs.run_stages(warehouse, make_counting_stages(warehouse, failing="b"), "june")
    assert runs.run_stages(warehouse, make_counting_stages(warehouse), "june") == [
        "b.store",
        "c.store",
    ]


def test_checkpoint_is_invalidated_by_corruption_or_changed_outputs(spark, warehouse):
    stages = make_counting_stages(warehouse)
    runs.run_stages(warehouse, stages, "june")
    warehouse.table("b").replace(spark.range(1))
    assert runs.run_stages(warehouse, stages, "june", stop_after="b.store") == [
        "b.store"
    ]
    assert runs.run_stages(warehouse, stages, "june") == ["c.store"]
    # Truncate the checkpoint file to simulate a crash mid-write.
    warehouse.files.write_text(warehouse.path("runs", "june", "c.json"), "{")
    assert runs.run_stages(warehouse, stages, "june") == ["c.store"]
    assert len(runs.run_stages(warehouse, stages, "july")) == 3
    with pytest.raises(ValueError, match="unknown step"):
        runs.run_stages(warehouse, stages, stop_after="d.store")


def test_cli_runs_pipeline_idempotently_and_runs_analyses(spark, tmp_path, capsys):
    visits_csv = "id_registro_rel,codigo_anonimizado,departamento,distrito\n1,A,LIMA,Ate\n2,B,ICA,Ate\n"
    landing_dir = write_landing_files(
        tmp_path / "landing", {"june/june_forms.csv": visits_csv}
    )
    storage_args = [
        "--root",
        str(tmp_path / "out"),
        "--database",
        f"test_{uuid.uuid4().hex}",
    ]
    storage_args += ["--format", "orc"]
    run_args = ["run", "--landing", landing_dir, "--district", "ate", *storage_args]
    run_args += ["--files", "*_forms.csv", "bronze_visits"]
    export_path = tmp_path / "out" / "exports" / runs.LATEST_VISIT / "data.csv"
    main(run_args)
    first_export = export_path.read_text()
    main(run_args)
    assert export_path.read_text() == first_export
    assert [line.split(",")[0] for line in first_export.splitlines()] == [
        "codigo_anonimizado",
        "A",
    ]

    main(["analyse", "hypertension_visits", "bp_by_age_band", *storage_args])
    assert "> 70" in capsys.readouterr().out
    assert not list(tmp_path.rglob("*.parquet"))
    with pytest.raises(SystemExit, match="unknown analyses"):
        main(["analyse", "horoscopes", *storage_args])


def test_cli_lists_and_runs_jobs(spark, small_dir, tmp_path: Path, capsys):
    main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == len(available_jobs())
    main(
        [
            "job",
            "disposition_mix",
            "--data",
            small_dir,
            "--output",
            str(tmp_path / "mix"),
        ]
    )
    assert_same_rows(
        pq.read_table(tmp_path / "mix"), run_reference_sql(small_dir, "disposition_mix")
    )
    with pytest.raises(SystemExit, match="keeps no tables"):
        main(["job", "disposition_mix", "--data", small_dir, "--root", str(tmp_path)])


@pytest.mark.parametrize(
    "job", ["silver_visits", "patient_profile", "gold_latest_visit"]
)
def test_single_job_applies_cohort_filter(spark, tmp_path: Path, job):
    forms = [
        make_visit_form(1, "A", "20240105"),
        make_visit_form(2, "B", "20240106", distrito="ATE"),
        make_visit_form(3, "C", "20240107", departamento="CUSCO", distrito="ATE"),
    ]
    data_dir = write_data_dir(tmp_path / "data", {VISITS: forms})
    output_dir = tmp_path / "result"
    main(
        [
            "job",
            job,
            "--data",
            data_dir,
            "--district",
            "ate",
            "--output",
            str(output_dir),
        ]
    )
    assert pq.read_table(output_dir)["codigo_anonimizado"].to_pylist() == ["B"]


def test_nationwide_job_rejects_cohort_filter(spark, small_dir):
    with pytest.raises(SystemExit, match="chosen cohort"):
        main(["job", "geography_rollup", "--data", small_dir, "--district", "ate"])


def test_resumed_run_detects_cohort_change_and_new_delivery(warehouse, tmp_path):
    header = "id_registro_rel,codigo_anonimizado,departamento,distrito\n"
    landing_dir = write_landing_files(
        tmp_path / "in", {"1/visits.csv": f"{header}1,A,LIMA,Ate\n2,B,LIMA,Surco\n"}
    )

    def run_pipeline(district: str) -> tuple[list[str], list[str]]:
        stages = runs.delivery_stages(warehouse, landing_dir, Cohort("LIMA", district))
        executed_steps = runs.run_stages(warehouse, stages[:2], "june")
        return executed_steps, sorted(
            row[0] for row in collect_rows(Records.from_silver(warehouse).visits)
        )

    assert run_pipeline("ate") == (["bronze.store", "silver.store"], ["A"])
    assert run_pipeline("ate") == ([], ["A"])
    assert run_pipeline("surco") == (["silver.store"], ["B"])
    write_landing_files(tmp_path / "in", {"2/visits.csv": f"{header}3,C,LIMA,Surco\n"})
    assert run_pipeline("surco") == (["bronze.store", "silver.store"], ["B", "C"])


def test_study_report_is_computed_from_stored_layers(
    spark, warehouse, sample_dir, tmp_path
):
    # Assign every visit to the study district so the reference queries cover the whole department.
    tables = reference_raw_tables(sample_dir)
    district_idx = VISITS.columns.index("distrito")
    tables[VISITS] = [
        (*r[:district_idx], "san juan de miraflores", *r[district_idx + 1 :])
        for r in tables[VISITS]
    ]
    reference_dir = write_data_dir(tmp_path / "moved", tables)
    expected = profile_columns(
        {name: run_reference_sql(reference_dir, name) for name in study.STUDY_ANALYSES}
    )
    result_df = stored_study_report(spark, sample_dir, warehouse)
    assert_same_rows(result_df, [row[:2] + row[3:] for row in expected])

    for name in ("hypertension_visits", "bp_by_age_band"):
        plan = get_final_plan(study.ANALYSES[name](study.WarehouseLayers(warehouse)))
        assert plan.count("FileScan") == 1 and runs.CONSOLIDATED in plan
    assert study.ANALYSES.keys() <= available_jobs().keys()
