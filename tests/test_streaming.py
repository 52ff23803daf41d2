import os
import random
import time
from pathlib import Path

import pytest

from cuffline.schema import DRUG, MEDICATIONS, PATIENT, VISIT_ID, VISITS
from cuffline.streaming import ingest, jobs, visits
from cuffline.streaming.running import (
    STATE_PROVIDER_CONF,
    run_available_now,
    read_stream,
)
from cuffline.streaming.visits import read_live_table
from tests.building import make_visit_form, write_landing_files, write_raw
from tests.by_hand import read_text_files
from tests.comparing import assert_same_rows, run_reference_sql, collect_rows
from tests.messy import make_messy_tables

STREAMS = {
    "stream_silver_visits": (visits.distinct_visits, visits.DISTINCT_VISITS, [VISITS]),
    "stream_visit_upsert": (visits.current_versions, visits.CURRENT_VERSIONS, [VISITS]),
    "stream_bp_watchlist": (visits.watchlist, visits.WATCHLIST, [VISITS]),
    "stream_weekly_activity": (
        visits.weekly_activity,
        visits.WEEKLY_ACTIVITY,
        [VISITS],
    ),
    "stream_visit_dispensing": (
        visits.dispensings,
        visits.DISPENSINGS,
        [VISITS, MEDICATIONS],
    ),
}


def backdate(file: Path, months: int) -> None:
    """Backdate a file's timestamps to simulate an older file being moved into place."""
    timestamp = time.time() - months * 31 * 24 * 3600
    os.utime(file, (timestamp, timestamp))


def delete_last_commit(root: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after writing the batch."""
    (commits_dir,) = root.glob("warehouse/checkpoints/*/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMS)
def test_output_is_unaffected_by_arrival_order_old_timestamps_and_batch_replay(
    spark, warehouse, tmp_path, messy_dir, name
):
    job, table, extracts = STREAMS[name]
    rng = random.Random(name)
    tables = make_messy_tables()
    shuffled = {
        extract: rng.sample(tables[extract], len(tables[extract]))
        for extract in extracts
    }

    def write_and_run(parts: list[int]) -> list[int]:
        for extract, rows in shuffled.items():
            for part in parts:
                write_raw(
                    tmp_path / extract.name / f"{part}.parquet", extract, rows[part::3]
                )
                backdate(tmp_path / extract.name / f"{part}.parquet", months=part)
        streams = [
            read_stream(spark, str(tmp_path / extract.name), extract, files_per_batch=1)
            for extract in extracts
        ]
        return [
            batch.batchId
            for batch in run_available_now(
                spark, job(warehouse, *streams)
            ).recentProgress
        ]

    assert write_and_run([0, 1]) == [0, 1]
    assert read_live_table(warehouse, table).count() > 0
    delete_last_commit(tmp_path)
    assert write_and_run([2]) == [1, 2]

    is_upsert = table == visits.CURRENT_VERSIONS
    result_df = (
        visits.read_current_cohort(warehouse)
        if is_upsert
        else read_live_table(warehouse, table)
    )
    assert_same_rows(result_df, run_reference_sql(messy_dir, name))
    assert spark.conf.get(STATE_PROVIDER_CONF, None) is None


def test_stale_version_does_not_restore_visit_removed_from_cohort(
    spark, warehouse, tmp_path
):
    arrivals = [
        (make_visit_form(1, "A", 20240101, fecha_corte=20240229), 1),
        (make_visit_form(1, "A", 20240101, fecha_corte=20240430, distrito="SURCO"), 0),
        (make_visit_form(1, "A", 20240101, fecha_corte=20240331), 0),
    ]
    for index, (row, expected_count) in enumerate(arrivals):
        write_raw(tmp_path / "inbox" / f"{index}.parquet", VISITS, [row])
        visits_stream = read_stream(spark, str(tmp_path / "inbox"), VISITS)
        run_available_now(spark, visits.current_versions(warehouse, visits_stream))
        assert visits.read_current_cohort(warehouse).count() == expected_count


@pytest.mark.parametrize("data", ["sample_dir", "messy_dir"])
def test_ingest_matches_per_file_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    files = [file for file in read_text_files(data_dir) if file.extract == VISITS]
    expected = [(file.file_id, *row) for file in files for row in file.raw_rows]
    assert_same_rows(jobs.stream_extract_ingest(spark, data_dir), expected)


def test_each_landed_file_is_loaded_once_and_rejects_are_reported(
    spark, warehouse, tmp_path
):
    def write_and_run(files: dict[str, str], months_old: int = 0) -> None:
        landing_dir = write_landing_files(tmp_path / "landing", files)
        for name in files:
            backdate(Path(landing_dir, name), months_old)
        run_available_now(
            spark,
            ingest.ingest_files(warehouse, landing_dir, VISITS, files_per_batch=2),
        )

    write_and_run(
        {
            "año [1] 5%/visits.csv": "edad,sexo\n1,F\n",
            "2/visits.csv": "edad,edad\n2,2\n",
        }
    )
    delete_last_commit(tmp_path)
    write_and_run(
        {"3/visits.csv": "sexo,edad\nM,3\n", "3/supplies.csv": "edad\n4\n"}, 1
    )
    bronze_df = ingest.get_bronze_table(warehouse, VISITS).read()
    assert_same_rows(bronze_df.select("edad", "sexo"), [("1", "F"), ("3", "M")])
    rejected_df = ingest.get_rejected_table(warehouse, VISITS).read()
    assert collect_rows(rejected_df.select("header")) == [("edad,edad",)]


def test_skewed_visit_join_is_distributed_across_tasks(spark, warehouse, tmp_path):
    medication_rows = [
        (0 if n % 3 == 0 else n % 50 + 1, "M1", n, 1, 20241231) for n in range(900)
    ]
    tables = {
        VISITS: [make_visit_form(n, f"P{n}", 20240101) for n in range(51)],
        MEDICATIONS: medication_rows,
    }
    for extract, rows in tables.items():
        write_raw(tmp_path / extract.name / "0.parquet", extract, rows)
    streams = [
        read_stream(spark, str(tmp_path / extract.name), extract) for extract in tables
    ]
    run_available_now(spark, visits.dispensings(warehouse, *streams))

    joined_df = spark.read.parquet(warehouse.table(visits.DISPENSINGS).path)
    task_counts = collect_rows(
        joined_df.filter(f"{VISIT_ID} = 0").groupBy("_metadata.file_name").count()
    )
    assert joined_df.count() == 900 and sum(count for _, count in task_counts) == 300
    assert max(count for _, count in task_counts) < 250


def test_join_handles_either_arrival_order_and_stores_each_row_once(
    spark, warehouse, tmp_path
):
    may, june = 20240531, 20240630
    batches = [
        ([], [], 0),
        (
            [make_visit_form(1, "A", 20240101, fecha_corte=may)],
            [(2, "M2", 1, 1, june)],
            0,
        ),
        (
            [make_visit_form(2, "B", 20240102, fecha_corte=june)] * 2,
            [(1, "M0", 1, 1, june)],
            2,
        ),
        ([], [(1, "M1", 1, 1, may), (1, "M0", 1, 1, None)], 3),
    ]
    for index, (visit_rows, medication_rows, expected_count) in enumerate(batches):
        for extract, rows in {VISITS: visit_rows, MEDICATIONS: medication_rows}.items():
            write_raw(tmp_path / extract.name / f"{index}.parquet", extract, rows)
        streams = [
            read_stream(spark, str(tmp_path / e.name), e) for e in (VISITS, MEDICATIONS)
        ]
        query = run_available_now(spark, visits.dispensings(warehouse, *streams))
        assert query.lastProgress.stateOperators == []
        assert read_live_table(warehouse, visits.DISPENSINGS).count() == expected_count

    result_df = read_live_table(warehouse, visits.DISPENSINGS).select(PATIENT, DRUG)
    assert_same_rows(result_df, [("A", "M1"), ("B", "M2"), ("B", "M2")])
    assert (
        spark.read.parquet(warehouse.path("arrivals", visits.DISPENSINGS)).count() == 7
    )
