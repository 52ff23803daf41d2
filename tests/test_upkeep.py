"""Tests for storage format migration and purging expired patients."""

import re
from datetime import date

import pytest

from cuffline.plans import jobs, migration, purge, reports, runs
from cuffline.schema import EXTRACTS, VISITS
from cuffline.sources.filesystem import FileSystem
from cuffline.sources.warehouse import Table, Warehouse
from tests.building import make_visit_form, make_df, make_raw_df, write_data_dir
from tests.by_hand import profile_columns
from tests.comparing import assert_same_rows, get_final_plan

DERIVED_TABLES = [
    *(e.silver_table for e in EXTRACTS),
    runs.CONSOLIDATED,
    *runs.TRAINING_TABLES,
]


def test_profile_groups_integers_as_longs_and_does_not_group_doubles(spark):
    df = make_df(spark, [(5, 0.5), (5, None), (6, 2.0)], "visit bigint, cost double")
    profile_df = reports.profile_typed_columns(spark, {"lines": df})
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(id#\d+, value#\d+L",
                get_final_plan(profile_df),
            )
        )
        == 1
    )
    expected = [
        ("lines", "visit", "bigint", 3, 0, 2, 16.0),
        ("lines", "cost", "double", 3, 1, None, 2.5),
    ]
    assert_same_rows(profile_df, expected)
    cost_profile_df = reports.profile_typed_columns(spark, {"lines": df.select("cost")})
    assert not re.search(
        r"hashpartitioning\([^)]*value", get_final_plan(cost_profile_df)
    )


def test_copy_tables_raises_on_value_mismatch(spark, warehouse):
    # ORC's calendar lacks the ten days that were skipped in October 1582.
    warehouse.table("days").replace(make_df(spark, [(date(1582, 10, 10),)], "day date"))
    with pytest.raises(migration.CopyMismatchError, match="days"):
        migration.copy_tables(warehouse, Warehouse.temporary(spark, "orc"), ["days"])


def test_purge_interrupted_between_file_moves_recovers_without_data_loss(
    spark, warehouse, tmp_path, monkeypatch
):
    retained_rows = [make_visit_form(n, f"P{n}", 20240101) for n in range(9)]
    data_dir = write_data_dir(
        tmp_path / "whole",
        {VISITS: [*retained_rows, make_visit_form(9, "GONE", 20220101)]},
    )
    original_move, move_targets = FileSystem.move, []

    def fail_on_second_move(fs, source, target):
        if f"/{VISITS.bronze_table}/" in target:
            move_targets.append(target)
            if len(move_targets) == 2:
                raise ConnectionError("made-up failure")
        original_move(fs, source, target)

    monkeypatch.setattr(FileSystem, "move", fail_on_second_move)
    with pytest.raises(ConnectionError):
        jobs.expired_patient_purge(spark, data_dir, warehouse)
    purge.purge_expired(warehouse, date(2023, 1, 1))

    assert warehouse.files.exists(move_targets[0])
    assert_same_rows(
        warehouse.table(VISITS.bronze_table).read(),
        make_raw_df(spark, VISITS, retained_rows),
    )
    assert not warehouse.folder("purge", VISITS.bronze_table).exists()
