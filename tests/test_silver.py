"""Tests for the warehouse tables written by the silver and quarantine jobs."""

from cuffline.plans import jobs, reports
from cuffline.plans.records import Records
from cuffline.quality.jobs import unreadable_value_quarantine
from cuffline.quality.values import FAILING_COLUMNS, with_failing_columns
from cuffline.schema import CATALOGS, EXTRACTS, VISITS
from cuffline.sources.datasets import read_raw
from tests.building import make_visit_form, make_raw_df
from tests.comparing import assert_same_rows, run_reference_sql, collect_rows


def test_silver_rebuild_overwrites_rows_and_schema(spark, warehouse, messy_dir):
    warehouse.replace_tables(
        {e.bronze_table: read_raw(spark, messy_dir, e) for e in EXTRACTS}
    )
    warehouse.table(VISITS.silver_table).replace(spark.range(1))
    for _ in range(2):
        tables = Records.from_bronze(warehouse).store(warehouse, EXTRACTS)
        assert_same_rows(
            reports.summarize_silver_tables(tables),
            run_reference_sql(messy_dir, "silver_layer_build"),
        )
    assert_same_rows(
        Records.from_silver(warehouse).visits,
        run_reference_sql(messy_dir, "silver_visits"),
    )


def test_catalogs_are_saved_as_named_tables(spark, warehouse, messy_dir):
    jobs.silver_catalogs(spark, messy_dir, warehouse)
    label_columns = [
        spark.table(f"{warehouse.database}.silver_{c.table}").columns[1]
        for c in CATALOGS
    ]
    assert label_columns == [
        "nombre_diagnostico",
        *(catalog.label for catalog in CATALOGS[1:]),
    ]


def test_only_unparseable_values_fail_validation(spark):
    forms = [
        make_visit_form(None, "A", None, 999, -1),
        make_visit_form("S/N", "A", 20240230, " ", 80),
    ]
    validated_df = with_failing_columns(make_raw_df(spark, VISITS, forms))
    assert collect_rows(validated_df.select(FAILING_COLUMNS)) == [
        ([],),
        (["id_registro_rel", "pres_art_sistolica", "fecha_atencion"],),
    ]


def test_passed_and_quarantined_rows_reconcile_with_input(spark, warehouse, messy_dir):
    unreadable_value_quarantine(spark, messy_dir, warehouse)
    for extract in EXTRACTS:
        passed_df = warehouse.table(f"passed_{extract.table}").read()
        quarantined_df = (
            warehouse.table(f"quarantined_{extract.table}").read().drop(FAILING_COLUMNS)
        )
        assert not passed_df.isEmpty() and not quarantined_df.isEmpty()
        assert_same_rows(
            passed_df.unionByName(quarantined_df), read_raw(spark, messy_dir, extract)
        )
