"""Test jobs on empty input, and check the results and join plans of audit jobs on messy data."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from cuffline.__main__ import available_jobs
from cuffline.definitions import definitions
from cuffline.operators import joins
from cuffline.schema import VISIT_ID
from tests.building import force_skew_handling
from tests.comparing import assert_same_table, run_reference_sql, get_final_plan

JOBS = available_jobs()
SQL_DEFINITION_BY_JOB = {name: name for name in JOBS if name in definitions()} | {
    "resume_stopped_run": "gold_latest_visit",
    "gold_incremental_refresh": "gold_visit_history",
}
EMPTY_INPUT_ROW_COUNTS = {
    "approx_distinct_patients": 1,
    "cohort_counts": 1,
    "cost_reconciliation": 2,
    "expired_patient_purge": 13,
    "feature_correlations": 120,
    "geography_rollup": 1,
    "raw_column_profile": 41,
    "silver_layer_build": 5,
    "storage_format_migration": 101,
    "stored_study_report": 64,
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="class")
def results(request, spark):
    """Run the test class's selected jobs concurrently, since Spark is mostly idle on small data."""
    data_dir = request.getfixturevalue(request.cls.data)

    def run_job(name: str) -> pa.Table:
        result_df = JOBS[name](spark, data_dir)
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert [op for op in UNSCALABLE_OPERATORS if op in plan] == []
        return result_df.toArrow()

    selected_jobs = [
        i.callspec.params["name"] for i in request.session.items if i.cls is request.cls
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        if request.cls.as_if_large:
            force_skew_handling(patch)
        yield {name: pool.submit(run_job, name) for name in selected_jobs}
        pool.shutdown(cancel_futures=True)


class TestOnEmptyTables:
    data, as_if_large = "empty_dir", False

    @pytest.mark.parametrize("name", JOBS)
    def test_job_returns_expected_row_count(self, results, name):
        assert results[name].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_salting_peer_groups_preserves_audit_scores(spark, messy_dir, monkeypatch):
    expected = JOBS["unusual_visit_scores"](spark, messy_dir).toArrow()
    force_skew_handling(monkeypatch)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 10)
    assert_same_table(
        JOBS["unusual_visit_scores"](spark, messy_dir).toArrow(), expected
    )


def test_line_audit_salts_hot_keys_for_large_catalogs(
    spark, messy_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 10)
    actual_df = JOBS["line_reference_audit"](spark, messy_dir)
    assert joins.SALT in get_final_plan(actual_df)
    assert_same_table(
        actual_df.toArrow(), run_reference_sql(messy_dir, "line_reference_audit")
    )


def test_line_audit_does_not_broadcast_visits(spark, messy_dir):
    operators = get_final_plan(
        JOBS["line_reference_audit"](spark, messy_dir)
    ).splitlines()
    visit_joins = [op for op in operators if f"Join [{VISIT_ID}" in op]
    assert visit_joins and all("SortMergeJoin" in op for op in visit_joins)
