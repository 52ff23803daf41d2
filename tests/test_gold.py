import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from cuffline.analyses import jobs as analyses
from cuffline.analyses import population
from cuffline.plans import gold, history, jobs
from cuffline.plans.cohort import Cohort
from cuffline.plans.records import Records
from cuffline.schema import (
    DIAGNOSES,
    DIAGNOSIS_CATALOG,
    MEDICATION_CATALOG,
    MEDICATIONS,
    PROCEDURES,
    SUPPLIES,
    VISIT_ID,
    VISITS,
)
from cuffline.sources.scratch import materialize
from tests.building import make_visit_form, make_records, write_data_dir
from tests.comparing import assert_same_rows, get_final_plan, collect_rows

# Six synthetic visits, few enough to compute every expected result by hand.
TABLES = {
    VISITS: [
        make_visit_form(1, "A", 20240110, 150, 95, edad=50),
        make_visit_form(2, "A", 20240209, edad=50, distrito="San Juan de Miraflores"),
        make_visit_form(3, "A", 20240209, 130, 85, edad=51),
        make_visit_form(
            4,
            "B",
            20240301,
            120,
            80,
            sexo=None,
            edad=None,
            distrito="SAN JUAN DE MIRAFLORES S",
        ),
        make_visit_form(5, "B", 20240401, 140, 90, distrito="SURCO"),
        make_visit_form(6, "C", 20240501, 160, 100, departamento="Lima"),
    ],
    DIAGNOSES: [
        (1, "E11", "PRESUNTIVO"),
        (1, "I10", "DEFINITIVO"),
        (2, "I10", "DEFINITIVO"),
        (2, "E11", "DEFINITIVO"),
        (3, "ZZZ", None),
    ],
    MEDICATIONS: [
        (1, "M1", 30, 4.5),
        (1, "M1", 10, 1.5),
        (1, "M2", 5, 2.25),
        (2, "MX", 1, 9),
        (99, "M1", 1, 1),
    ],
    PROCEDURES: [(1, "P1", 3), (1, None, 1)],
    SUPPLIES: [(3, "S1", 2, 0.75)],
    DIAGNOSIS_CATALOG: [("I10", "HIPERTENSION"), ("E11", "DIABETES")],
    MEDICATION_CATALOG: [("M1", "LOSARTAN"), ("M2", "ENALAPRIL")],
}
HISTORY_COLUMNS = [
    VISIT_ID,
    gold.PREVIOUS_SYSTOLIC,
    gold.PREVIOUS_DIASTOLIC,
    gold.DAYS_SINCE_PREVIOUS,
]


@pytest.fixture(scope="module")
def consolidated(spark):
    return spark.createDataFrame(
        gold.consolidate(make_records(spark, TABLES)).toArrow()
    )


def test_visit_summaries_and_defaults(consolidated):
    assert_same_rows(
        consolidated.select(VISIT_ID, "sexo", *gold.SUMMARY_DEFAULTS),
        [
            (
                1,
                "F",
                "HIPERTENSION",
                "D",
                3,
                45,
                8.25,
                "ENALAPRIL | LOSARTAN",
                1,
                0,
                0.0,
            ),
            (2, "F", "DIABETES", "D", 1, 1, 9.0, "", 0, 0, 0.0),
            (3, "F", "SIN DIAGNOSTICO", "R", 0, 0, 0.0, "SIN MEDICACION", 0, 1, 0.75),
            (4, "M", "SIN DIAGNOSTICO", None, 0, 0, 0.0, "SIN MEDICACION", 0, 0, 0.0),
        ],
    )


def test_history_distinguishes_first_visit_from_missing_previous_reading(consolidated):
    assert_same_rows(
        gold.visit_history(consolidated, keep=[VISIT_ID]).select(HISTORY_COLUMNS),
        [(1, -1, -1, -1), (2, 150, 95, 30), (3, 0, 0, 0), (4, -1, -1, -1)],
    )


def test_latest_visit_lag_columns_use_full_history(consolidated):
    latest_df = gold.latest_visits(consolidated, keep=[VISIT_ID])
    assert_same_rows(latest_df.select(HISTORY_COLUMNS), [(3, 0, 0, 0), (4, -1, -1, -1)])


def test_age_bands_sort_lexicographically_and_include_missing_readings(consolidated):
    assert collect_rows(population.pressure_by_age_band(consolidated)) == [
        ("30-50", 75.0, 47.5, 2),
        ("51-70", 130.0, 85.0, 1),
        ("> 70", 120.0, 80.0, 1),
    ]


def test_duplicate_catalog_codes_fan_out_visits_and_lines(spark):
    duplicated_catalogs = {
        catalog: TABLES[catalog] * 2
        for catalog in (DIAGNOSIS_CATALOG, MEDICATION_CATALOG)
    }
    first_visit_df = gold.consolidate(
        make_records(spark, TABLES | duplicated_catalogs)
    ).filter(col(VISIT_ID) == 1)
    assert (
        collect_rows(first_visit_df.select(gold.DRUG_LINES, gold.DRUG_COST))
        == [(6, 16.5)] * 2
    )


def test_filters_visits_by_custom_cohort(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, TABLES)
    records = Records.from_data_dir(spark, data_dir, Cohort("LIMA", "Surco"))
    assert collect_rows(records.visits.select(VISIT_ID)) == [(5,)]


def test_patient_day_history_writes_output_and_registers_inputs_for_sql(
    spark, warehouse, tmp_path
):
    jobs.patient_day_history(
        spark, write_data_dir(tmp_path / "data", TABLES), warehouse
    )
    history_df = warehouse.folder(*history.HISTORY_FOLDER).read()
    assert_same_rows(
        history_df.select(
            VISIT_ID, "nombre_diagnostico", *history.PREVIOUS_DAY_LAG_COLUMNS
        ),
        [
            ("1", "HIPERTENSION", None, None, None, None),
            ("2", "DIABETES", date(2024, 1, 10), 150, 95, "CITADO"),
        ],
    )
    assert spark.sql(f"SELECT * FROM {warehouse.database}.district_visits").count() == 3
    assert spark.sql("SELECT * FROM diagnosed_visits").count() == 4


def test_hypertension_visits_sort_by_date_desc_nulls_last(spark, messy_dir):
    days = [
        row[0] for row in collect_rows(analyses.hypertension_visits(spark, messy_dir))
    ]
    assert None in days
    assert days == sorted(days, key=lambda day: day or date.min, reverse=True)


def test_scan_pushes_down_department_filter_and_prunes_columns(
    spark, settings, small_dir
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_final_plan(analyses.age_sex_distribution(spark, small_dir))
    assert "EqualTo(departamento,LIMA)" in plan
    assert "pres_art_sistolica" not in plan


def test_consolidation_prunes_unused_line_tables(spark, small_dir):
    plan = get_final_plan(analyses.bp_by_age_band(spark, small_dir))
    assert "coddia" in plan
    assert [
        column
        for column in ("cod_medicamento", "cod_proced", "cod_insumo")
        if column in plan
    ] == []


def test_slice_assignment_does_not_copy_boundaries_into_each_row(
    spark, as_if_large, consolidated
):
    wide_df = consolidated.withColumns(
        {"departamento": col("sexo"), "distrito": col("sexo")}
    )
    plan = get_final_plan(
        gold.visit_history(materialize(wide_df), keep=["departamento", "distrito"])
    )
    from_shuffle_to_join = plan[
        plan.index("Exchange") : plan.index("BroadcastHashJoin")
    ]
    operators = from_shuffle_to_join.splitlines()[1:]
    # Operators in the same whole-stage codegen stage, marked "*(n)", pass values by reference.
    assert (
        len(operators) > 2
        and len({re.search(r"\*\(\d+\)", op)[0] for op in operators}) == 1
    )


def test_consolidation_shuffles_each_table_once(spark, settings, small_dir):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_final_plan(gold.consolidate(Records.from_data_dir(spark, small_dir)))
    assert (
        plan.count("Exchange hashpartitioning"),
        plan.count("BroadcastHashJoin"),
    ) == (5, 2)


@pytest.mark.parametrize("hot_id", ["1", "NULL"])
def test_skewed_visit_id_is_spread_across_partitions(spark, settings, hot_id):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    records = make_records(spark, TABLES)
    skewed_df = spark.range(900_000, numPartitions=30).selectExpr(
        f"if(id % 3 = 0, {hot_id}, id + 100) AS {VISIT_ID}",
        *[f"0 AS {name}" for name in records.visits.columns if name != VISIT_ID],
    )
    consolidated_df = gold.consolidate(records.replacing({VISITS: skewed_df}))
    partition_stats_df = consolidated_df.groupBy(spark_partition_id()).agg(
        count("*"), F.sum(gold.DRUG_LINES)
    )
    _, row_counts, drug_lines = zip(*collect_rows(partition_stats_df))
    assert sum(row_counts) == 900_000 and max(row_counts) < 120_000
    assert sum(drug_lines) == (3 * 300_000 if hot_id == "1" else 0)
