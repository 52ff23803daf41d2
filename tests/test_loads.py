"""Tests for merging incremental loads and refreshing stored tables."""

import json

import pytest

from cuffline.operators import joins
from cuffline.plans import gold, merges, refresh
from cuffline.schema import (
    EXTRACTS,
    MEDICATION_CATALOG,
    MEDICATIONS,
    PATIENT,
    SUPPLIES,
    SYSTOLIC,
    VISIT_ID,
    VISITS,
)
from tests.building import make_visit_form, make_raw_df, make_records
from tests.comparing import assert_same_rows, collect_rows


def apply_load(warehouse, load: dict, load_no: int) -> None:
    raw_dfs = {e: make_raw_df(warehouse.spark, e, load.get(e, [])) for e in EXTRACTS}
    refresh.refresh_history(warehouse, raw_dfs, load_no)


def test_merge_upserts_visits_lines_and_catalogs(spark, warehouse):
    first_load = {
        VISITS: [
            make_visit_form(1, "A", 20230101, 150, 90, fecha_corte=20230131),
            make_visit_form(1, "A", 20230101, 140, 90, fecha_corte=20230228),
            make_visit_form(2, "A", 20230102, 130, 80),
            make_visit_form(None, "B", 20230103),
        ],
        MEDICATIONS: [
            (1, "M1", 1, 1, 20230131),
            (1, "M2", 1, 1, 20230131),
            (2, "M3", 1, 1, None),
        ],
        MEDICATION_CATALOG: [("M1", "OLD"), ("M1", "OLDER"), ("M2", "KEPT")],
    }
    second_load = {
        VISITS: [
            make_visit_form(1, "A", 20230101, 120, 80, distrito="SURCO"),
            make_visit_form(2, "A", 20230102),
            make_visit_form("02", "A", 20230102, 110, 70),
        ],
        MEDICATIONS: [
            (1, "M8", 1, 1, 20240131),
            *[(1, "M9", 1, 1, 20240229)] * 2,
            (None, "M1"),
        ],
        MEDICATION_CATALOG: [("M1", "NEW", "TAB")],
    }
    for load_no, load in [(1, first_load), (2, second_load), (2, second_load)]:
        raw_dfs = {
            source: make_raw_df(spark, source, rows) for source, rows in load.items()
        }
        merges.merge_load(warehouse, raw_dfs, load_no)

    visits_df = merges.with_last_action(
        merges.get_merged_table(warehouse, VISITS).read(), 2, "kept"
    )
    assert_same_rows(
        visits_df.select(VISIT_ID, SYSTOLIC, merges.LAST_ACTION),
        [("1", 140, "kept"), ("2", 0, "updated"), ("02", 110, "inserted")],
    )
    lines_df = (
        merges.get_merged_table(warehouse, MEDICATIONS)
        .read()
        .select(VISIT_ID, MEDICATIONS.code)
    )
    assert_same_rows(lines_df, [("1", "M9"), ("1", "M9"), ("2", "M3")])
    catalog_df = merges.get_merged_table(warehouse, MEDICATION_CATALOG).read()
    assert_same_rows(catalog_df, [("M1", "NEW", "TAB"), ("M2", "KEPT", "N/A")])

    rejected_line, rejected_visit = sorted(
        collect_rows(warehouse.table(merges.REJECTED_ROWS).read())
    )
    assert rejected_line == ("medication_lines", '{"cod_medicamento":"M1"}', 2)
    assert (
        json.loads(rejected_visit[1])["codigo_anonimizado"] == "B"
        and rejected_visit[2] == 1
    )


@pytest.mark.parametrize("few_visits", [True, False])
def test_refresh_recomputes_only_affected_patients(
    spark, warehouse, monkeypatch, few_visits
):
    monkeypatch.setattr(joins, "fits_broadcast", lambda *_: few_visits)
    first_load = {
        VISITS: [
            make_visit_form(1, "late visit", 20240301, 150, 90),
            make_visit_form(2, "new line", 20240301, 140, 90),
            make_visit_form(3, "untouched", 20240301, 130, 80),
            make_visit_form(4, None, 20240301, 120, 80),
        ],
        MEDICATIONS: [(5, "M1", 1, 2.5)],
    }
    second_load = {
        VISITS: [
            make_visit_form(5, "late visit", 20240201, 160, 95),
            make_visit_form(None, None, 20240401),
        ],
        SUPPLIES: [(2, "S1", 1, 3)],
    }

    make_records(spark, {}).store(warehouse, gold.INPUTS)
    apply_load(warehouse, first_load, 1)
    full_load = {e: first_load.get(e, []) + second_load.get(e, []) for e in EXTRACTS}
    expected = collect_rows(
        gold.visit_history(gold.consolidate(make_records(spark, full_load)))
    )
    for _ in range(2):
        apply_load(warehouse, second_load, 2)
        assert_same_rows(refresh.get_history_store(warehouse).read(), expected)
    rewritten_df = (
        refresh.get_history_store(warehouse).store.read().filter("layer = 20")
    )
    assert set(collect_rows(rewritten_df.select(PATIENT))) == {
        ("late visit",),
        ("new line",),
        (None,),
    }


def test_small_refresh_stays_incremental_without_broadcast(
    spark, warehouse, monkeypatch
):
    def make_load(visit_ids: range, visit_date: int) -> dict:
        forms = [
            make_visit_form(n, f"P{n % 5000}", visit_date, 140, 90) for n in visit_ids
        ]
        return {VISITS: forms, MEDICATIONS: [(n, "M1", 1, 2) for n in visit_ids] * 2}

    make_records(spark, {}).store(warehouse, gold.INPUTS)
    apply_load(warehouse, make_load(range(5000), 20240101), 1)

    input_counts = []
    original_summarize = gold.medication_summaries

    def summarize_spy(records):
        input_counts.append(records.medications.count())
        return original_summarize(records)

    monkeypatch.setattr(gold, "medication_summaries", summarize_spy)
    monkeypatch.setattr(joins, "fits_broadcast", lambda *_: False)
    apply_load(warehouse, make_load(range(5000, 5050), 20240201), 2)
    assert input_counts == [100]
    assert refresh.get_visits_store(warehouse).store.read().count() == 5000 + 50
    assert refresh.get_history_store(warehouse).store.read().count() == 5000 + 100
    assert refresh.get_history_store(warehouse).read().count() == 5050
