"""Resumable end-to-end pipeline runs.

Each stage reads only what earlier stages persisted. When a stage completes, the run writes a
checkpoint with its settings, a fingerprint of any input files, and the commit timestamps of all
outputs so far. No other state is needed to resume the run.
"""

import json
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from cuffline.plans import bronze, gold
from cuffline.plans.cohort import STUDY_COHORT, Cohort
from cuffline.plans.records import Records, Source
from cuffline.schema import CATALOGS, EXTRACTS
from cuffline.session import run_concurrently
from cuffline.sources.datasets import folder_fingerprint
from cuffline.sources.exports import export_csv
from cuffline.sources.extracts import Manifest
from cuffline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CONSOLIDATED = "gold_consolidated"
VISIT_HISTORY = "gold_visit_history"
LATEST_VISIT = "gold_latest_visit"

TRAINING_TABLES: Mapping[str, Callable[[DataFrame], DataFrame]] = {
    VISIT_HISTORY: gold.visit_history,
    LATEST_VISIT: gold.latest_visits,
}


@dataclass(frozen=True)
class Stage:
    """A group of named steps that are rerun as a unit. Each step returns its output paths.

    `inputs` returns a fingerprint of all the stage's dependencies other than upstream stages.
    """

    name: str
    steps: Mapping[str, Callable[[], Iterable[str]]]
    inputs: Callable[[], str] = str


def export_path(warehouse: Warehouse, table_name: str) -> str:
    """Return the CSV export directory for a training table."""
    return warehouse.path("exports", table_name)


def bronze_stage(
    warehouse: Warehouse, landing_dir: str, manifest: Manifest = bronze.DEFAULT_MANIFEST
) -> Stage:
    """Build the stage that ingests CSV files and workbooks from the landing directory."""

    def ingest() -> list[str]:
        extracts, catalogs = run_concurrently(
            warehouse.spark,
            [
                lambda: bronze.load_extracts(warehouse, landing_dir, manifest),
                lambda: bronze.load_catalogs(warehouse, landing_dir),
            ],
        )
        return [table.path for table in (*extracts.values(), *catalogs.values())]

    def get_fingerprint() -> str:
        return f"{dict(manifest)} {folder_fingerprint(warehouse.spark, landing_dir)}"

    return Stage("bronze", {"store": ingest}, get_fingerprint)


def silver_stage(
    warehouse: Warehouse, records: Records, sources: Sequence[Source] = gold.INPUTS
) -> Stage:
    """Build the stage that writes the five typed tables and the catalogs."""

    def store() -> list[str]:
        return [table.path for table in records.store(warehouse, sources).values()]

    return Stage("silver", {"store": store}, records.origin)


def consolidation_stage(warehouse: Warehouse) -> Stage:
    """Build the stage that writes the consolidated visits once for both training tables to read."""
    table = warehouse.table(CONSOLIDATED)

    def store() -> list[str]:
        table.replace(gold.consolidate(Records.from_silver(warehouse)))
        return [table.path]

    return Stage(CONSOLIDATED, {"store": store})


def training_table_stage(
    warehouse: Warehouse, table_name: str, single_file: bool = True
) -> Stage:
    """Build the stage that writes a training table and exports it as CSV."""
    table = warehouse.table(table_name)
    export_dir = export_path(warehouse, table_name)

    def store() -> list[str]:
        table.replace(TRAINING_TABLES[table_name](warehouse.table(CONSOLIDATED).read()))
        return [table.path]

    def export() -> list[str]:
        export_csv(table.read(), export_dir, single_file)
        return [export_dir]

    return Stage(
        table_name, {"store": store, "export": export}, lambda: f"{single_file=}"
    )


def gold_stages(
    warehouse: Warehouse,
    tables: Iterable[str] = TRAINING_TABLES,
    single_file: bool = True,
) -> list[Stage]:
    """Build the stages from persisted silver to the given training tables and their exports."""
    training_stages = [
        training_table_stage(warehouse, name, single_file) for name in tables
    ]
    return [consolidation_stage(warehouse), *training_stages]


def delivery_stages(
    warehouse: Warehouse,
    landing_dir: str,
    cohort: Cohort = STUDY_COHORT,
    single_file: bool = True,
    manifest: Manifest = bronze.DEFAULT_MANIFEST,
    tables: Iterable[str] = TRAINING_TABLES,
) -> list[Stage]:
    """Build all stages, from ingesting the landing directory to exporting the training tables."""
    return [
        bronze_stage(warehouse, landing_dir, manifest),
        silver_stage(
            warehouse, Records.from_bronze(warehouse, cohort), (*EXTRACTS, *CATALOGS)
        ),
        *gold_stages(warehouse, tables, single_file),
    ]


def run_stages(
    warehouse: Warehouse,
    stages: Sequence[Stage],
    run_id: str | None = None,
    stop_after: str | None = None,
) -> list[str]:
    """Run the stages in order and return the executed steps as "stage.step".

    Given the `run_id` of an earlier attempt, resume from the first stage that has no checkpoint or
    whose inputs or outputs have changed. `stop_after` names the last step to run, for example to
    inspect a table before it is exported.
    """
    known_steps = [f"{stage.name}.{step}" for stage in stages for step in stage.steps]
    if stop_after is not None and stop_after not in known_steps:
        raise ValueError(f"unknown step {stop_after!r}; the steps are {known_steps}")

    executed: list[str] = []
    commits: dict[str, int] = {}
    for stage in stages:
        checkpoint_path = (
            warehouse.path("runs", run_id, f"{stage.name}.json") if run_id else None
        )
        fingerprint = stage.inputs() if checkpoint_path else ""
        saved_commits = (
            _read_valid_commits(warehouse, checkpoint_path, fingerprint)
            if checkpoint_path and not executed
            else None
        )
        if saved_commits:
            log.info("stage %s is already finished", stage.name)
            commits = saved_commits
            continue
        for step_no, (step_name, step) in enumerate(stage.steps.items(), start=1):
            executed.append(f"{stage.name}.{step_name}")
            log.info("running %s", executed[-1])
            commits |= {path: warehouse.files.committed_at(path) for path in step()}
            if checkpoint_path and step_no == len(stage.steps):
                checkpoint = {"inputs": fingerprint, "commits": commits}
                warehouse.files.write_text(checkpoint_path, json.dumps(checkpoint))
            if executed[-1] == stop_after:
                return executed
    return executed


def build_gold(warehouse: Warehouse) -> None:
    """Run the gold stages without checkpoints so the training tables can be built concurrently."""
    consolidation, *training_stages = gold_stages(warehouse)
    run_stages(warehouse, [consolidation])
    run_concurrently(
        warehouse.spark,
        [partial(run_stages, warehouse, [stage]) for stage in training_stages],
    )


def _read_valid_commits(
    warehouse: Warehouse, checkpoint_path: str, fingerprint: str
) -> dict[str, int] | None:
    """Return a checkpoint's commit timestamps, or None if it is missing, corrupt or stale."""
    fs = warehouse.files
    if not fs.exists(checkpoint_path):
        return None
    try:
        checkpoint = json.loads(fs.read_text(checkpoint_path))
    except json.JSONDecodeError:
        return None
    if checkpoint.get("inputs") != fingerprint:
        return None
    commits = checkpoint["commits"]
    unchanged = all(ts and fs.committed_at(path) == ts for path, ts in commits.items())
    return commits if unchanged else None
