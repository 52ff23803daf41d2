"""Command-line interface. Run `python -m cuffline --help` for usage."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cuffline.analyses import jobs as analysis_jobs
from cuffline.analyses import study
from cuffline.models import jobs as model_jobs
from cuffline.plans import bronze, purge, runs
from cuffline.plans import jobs as layer_jobs
from cuffline.plans.cohort import STUDY_COHORT, Cohort
from cuffline.quality import jobs as quality_jobs
from cuffline.session import start_session
from cuffline.sources.warehouse import FILE_FORMATS, Warehouse
from cuffline.streaming import jobs as stream_jobs


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs that run on a data directory, keyed by name."""
    return {
        name: job
        for module in (layer_jobs, analysis_jobs, quality_jobs, stream_jobs, model_jobs)
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cuffline").setLevel(logging.INFO)
    if options.command == "jobs":
        for name, job in available_jobs().items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
    else:
        options.action(start_session(), options)


def _build_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.database, options.root, options.format)


def _build_cohort(options: argparse.Namespace) -> Cohort:
    district = STUDY_COHORT.district if options.district is None else options.district
    return Cohort(options.department or STUDY_COHORT.department, district or None)


def _run_layers(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = _build_warehouse(spark, options)
    stages = runs.delivery_stages(
        warehouse,
        options.landing,
        _build_cohort(options),
        single_file=not options.split_exports,
        manifest={**bronze.DEFAULT_MANIFEST, **dict(options.files)},
    )
    runs.run_stages(warehouse, stages, options.run_id, options.stop_after)


def _analyse(spark: SparkSession, options: argparse.Namespace) -> None:
    if unknown := sorted(set(options.names) - study.ANALYSES.keys()):
        raise SystemExit(
            f"unknown analyses {unknown}; choose from {', '.join(study.ANALYSES)}"
        )
    results = study.store_analyses(
        _build_warehouse(spark, options), options.names or study.STUDY_ANALYSES
    )
    for name, result in results.items():
        print(name)
        result.show()


def _purge(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = _build_warehouse(spark, options)
    purge.purge_expired(warehouse, options.keep_from, not options.split_exports).show()


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = available_jobs()[options.name]
    job_kwargs = {}
    job_params = inspect.signature(job).parameters
    if options.root:
        if "warehouse" not in job_params:
            raise SystemExit(
                f"{options.name} keeps no tables; use --output to save its result"
            )
        job_kwargs["warehouse"] = _build_warehouse(spark, options)
    if options.department is not None or options.district is not None:
        if "cohort" not in job_params:
            raise SystemExit(f"{options.name} cannot be run for a chosen cohort")
        job_kwargs["cohort"] = _build_cohort(options)
    result = job(spark, options.data, **job_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cuffline")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs")

    run_parser = subparsers.add_parser(
        "run", help="go from delivered files to the exported learning tables"
    )
    run_parser.add_argument(
        "--landing", required=True, help="folder with the deliveries"
    )
    run_parser.add_argument(
        "--files",
        nargs=2,
        action="append",
        default=[],
        metavar=("PATTERN", "TABLE"),
        help="also load files with other names, such as '*_forms.csv' into bronze_visits",
    )
    run_parser.add_argument("--run-id", help="name under which the run can be resumed")
    run_parser.add_argument(
        "--stop-after", metavar="STEP", help="halt after a step, such as silver.store"
    )
    run_parser.set_defaults(action=_run_layers)

    analyse_parser = subparsers.add_parser(
        "analyse", help="store and show analyses of the stored layers"
    )
    analyse_parser.add_argument(
        "names", nargs="*", metavar="NAME", help="by default, the whole study"
    )
    analyse_parser.set_defaults(action=_analyse)

    purge_parser = subparsers.add_parser(
        "purge", help="erase expired patients from what a run has stored"
    )
    purge_parser.add_argument(
        "--keep-from", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    purge_parser.set_defaults(action=_purge)

    job_parser = subparsers.add_parser(
        "job", help="run one job over a folder of raw Parquet tables"
    )
    job_parser.add_argument("name", choices=available_jobs(), metavar="NAME")
    job_parser.add_argument("--data", required=True, help="folder with the raw tables")
    job_parser.add_argument(
        "--output", help="new Parquet folder for the result; by default it is shown"
    )
    job_parser.set_defaults(action=_run_job)

    for subparser in (run_parser, analyse_parser, purge_parser, job_parser):
        subparser.add_argument(
            "--root", required=subparser is not job_parser, help="folder of the tables"
        )
        subparser.add_argument("--database", default="cuffline")
        subparser.add_argument(
            "--format", choices=FILE_FORMATS, default=FILE_FORMATS[0]
        )
    for subparser in (run_parser, job_parser):
        subparser.add_argument(
            "--department", help="in place of the study's department"
        )
        subparser.add_argument(
            "--district", help="in place of the study's; '' for all districts"
        )
    for subparser in (run_parser, purge_parser):
        subparser.add_argument(
            "--split-exports", action="store_true", help="export many files"
        )
    return parser


if __name__ == "__main__":
    main()
