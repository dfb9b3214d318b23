"""Command-line interface for schedulers and spark-submit."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from cohortmill.jobs.loyalty_lookup import run_loyalty, run_nightly
from cohortmill.jobs.main_lookup import backfill_segments, resume_segments, run_segments
from cohortmill.jobs.rule_promotion import promote_rules
from cohortmill.jobs.runs import Deployment, Run
from cohortmill.jobs.verification import STATUS_VALID, verify_lookups
from cohortmill.operators.deliveries import MAIN_BRAND
from cohortmill.plans.index import PLANS
from cohortmill.runtime import build_session
from cohortmill.sources import schemas
from cohortmill.sources.audit_log import AuditTrail
from cohortmill.sources.catalog import Catalog
from cohortmill.sources.database import ENVIRONMENTS, SETTINGS_PREFIX, Database

JOBS = {
    "nightly": run_nightly,
    "segments": run_segments,
    "loyalty": run_loyalty,
    "resume": resume_segments,
    "backfill": backfill_segments,
}

# Maps each supported job parameter to its CLI flag and argparse settings.
JOB_OPTIONS = {
    "environment": ("--environment", {"choices": ENVIRONMENTS, "required": True}),
    "instant": (
        "--instant",
        {"type": datetime.fromisoformat, "help": "ISO time with a zone; default: now"},
    ),
    "launch_date": (
        "--launch-date",
        {"type": date.fromisoformat, "help": "default: that of the instant"},
    ),
    "locales": (
        "--locale",
        {"action": "append", "help": "such as en_nz; repeatable; default: all"},
    ),
    "days": (
        "--day",
        {
            "action": "append",
            "type": date.fromisoformat,
            "help": "repeatable; default: all",
        },
    ),
    "name": (
        "--name",
        {"help": "the folder of this backfill; the same name resumes it"},
    ),
}
PLAN_OPTIONS = ("environment", "instant", "launch_date")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 1 if a locale failed or its lookup is invalid."""
    arguments = _build_parser().parse_args(argv)
    return arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cohortmill", description="Rule-driven audience segmentation."
    )
    subparsers = parser.add_subparsers(required=True)
    for name, job in JOBS.items():
        _configure_job_command(
            subparsers.add_parser(name, help=_get_docstring_summary(job)), job, _run_job
        )
    _configure_job_command(
        subparsers.add_parser("verify", help=_get_docstring_summary(verify_lookups)),
        verify_lookups,
        _verify,
    )

    release_parser = subparsers.add_parser(
        "release", help="Move the rules of dev into the database of prod."
    )
    _add_catalog_options(release_parser)
    release_parser.add_argument(
        "--output", required=True, help="the folder for rejected rules"
    )
    release_parser.add_argument(
        "--today",
        type=date.fromisoformat,
        default=date.today(),
        help="campaigns count from this day",
    )
    release_parser.set_defaults(command=_release)

    report_parser = subparsers.add_parser(
        "report", help="Run one of the plans and show or store its result."
    )
    report_parser.add_argument("plan", choices=PLANS, metavar="PLAN")
    _add_catalog_options(report_parser)
    report_parser.add_argument(
        "--to", help="a new folder for the result; without it the first rows are shown"
    )
    report_parser.add_argument(
        "--output",
        help="where a plan that stores something keeps it; the same folder resumes it",
    )
    for parameter in PLAN_OPTIONS:
        flag, settings = JOB_OPTIONS[parameter]
        report_parser.add_argument(
            flag,
            dest=parameter,
            **settings | {"required": False, "help": "for plans that take it"},
        )
    report_parser.set_defaults(command=_run_plan)
    subparsers.add_parser("plans", help="List the plans.").set_defaults(
        command=_list_plans
    )
    return parser


def _configure_job_command(
    parser: argparse.ArgumentParser,
    job: Callable,
    handler: Callable[[argparse.Namespace], int],
) -> None:
    parser.description = inspect.getdoc(job)
    for parameter, (flag, settings) in JOB_OPTIONS.items():
        if parameter in inspect.signature(job).parameters:
            parser.add_argument(flag, dest=parameter, **settings)
    _add_deployment_options(parser)
    parser.set_defaults(command=handler, job=job, instant=datetime.now(timezone.utc))


def _add_catalog_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--tables", required=True, help="the folder of the Parquet tables"
    )
    parser.add_argument(
        "--extract-root", help="read delivered profile folders below this folder"
    )
    parser.add_argument(
        "--profile-schema",
        default=schemas.PROFILE,
        help="the profile columns, as 'name type, ...'",
    )
    parser.add_argument(
        "--database",
        action="store_true",
        help=f"read all but the profiles from the database of {SETTINGS_PREFIX}*",
    )
    parser.add_argument(
        "--table",
        action="append",
        nargs=2,
        default=[],
        metavar=("NAME", "STORED"),
        help="a table's stored name",
    )


def _add_deployment_options(parser: argparse.ArgumentParser) -> None:
    _add_catalog_options(parser)
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for lookups, logs and rejected rules",
    )
    parser.add_argument(
        "--brand", default=MAIN_BRAND, help="the brand whose process ids are used"
    )
    parser.add_argument(
        "--log-tables",
        nargs=2,
        metavar=("DETAIL", "CENTRAL"),
        help="log to these database tables",
    )


def _build_databases(spark: SparkSession) -> dict[str, Database]:
    if databases := Database.by_environment(spark):
        return databases
    raise SystemExit(
        f"set {SETTINGS_PREFIX}url or {SETTINGS_PREFIX}<environment>.url to use a database"
    )


def _build_catalog(spark: SparkSession, arguments: argparse.Namespace) -> Catalog:
    return Catalog(
        spark,
        arguments.tables,
        database=_build_databases(spark) if arguments.database else None,
        names=dict(arguments.table),
        extract_root=arguments.extract_root,
        profile_schema=arguments.profile_schema,
    )


def _build_deployment(spark: SparkSession, arguments: argparse.Namespace) -> Deployment:
    log_databases = _build_databases(spark) if arguments.log_tables else {}
    audit_trails = {
        name: AuditTrail.in_database(database, *arguments.log_tables)
        for name, database in log_databases.items()
    }
    return Deployment(
        _build_catalog(spark, arguments),
        arguments.output,
        audit_trails,
        arguments.brand,
    )


def _build_job_arguments(arguments: argparse.Namespace) -> dict[str, object]:
    parameters = inspect.signature(arguments.job).parameters
    job_kwargs = {
        name: value
        for name, value in vars(arguments).items()
        if name in parameters and value is not None
    }
    return {"deployment": _build_deployment(build_session(), arguments), **job_kwargs}


def _run_job(arguments: argparse.Namespace) -> int:
    runs: list[Run] = arguments.job(**_build_job_arguments(arguments))
    for run in runs:
        print(
            run.output_folder, run.action, run.error or run.rows_written or 0, sep="\t"
        )
    return int(any(run.error for run in runs))


def _verify(arguments: argparse.Namespace) -> int:
    """Print each folder's status. Return 1 if any is invalid, or if the date has no output or log entries."""
    results = (
        verify_lookups(**_build_job_arguments(arguments))
        .orderBy("output_folder")
        .collect()
    )
    for row in results:
        print(row.output_folder, row.verdict, row.stored_rows or 0, sep="\t")
    return int({row.verdict for row in results} != {STATUS_VALID})


def _release(arguments: argparse.Namespace) -> int:
    """Promote rules and print changed or held segments. Return 1 if an invalid rule blocks a segment."""
    catalog = _build_catalog(build_session(), arguments)
    actions_df = promote_rules(
        catalog, arguments.today, f"{arguments.output}/rejectedRules/dev"
    )
    segments = sorted(
        actions_df.filter("action <> 'unchanged'").drop("predicates").collect()
    )
    for segment in segments:
        print(*segment, sep="\t")
    return int(any(segment.action == "held_invalid" for segment in segments))


def _run_plan(arguments: argparse.Namespace) -> int:
    plan = PLANS[arguments.plan]
    plan_kwargs = {
        name: value
        for name in (*PLAN_OPTIONS, "output")
        if (value := getattr(arguments, name)) is not None
    }
    if (
        unsupported_options := plan_kwargs.keys()
        - inspect.signature(plan).parameters.keys()
    ):
        raise SystemExit(
            f"{arguments.plan} takes no {' or '.join(sorted(unsupported_options))}"
        )
    spark = build_session()
    result_df = plan(spark, _build_catalog(spark, arguments), **plan_kwargs)
    if arguments.to:
        result_df.write.parquet(arguments.to)
    else:
        result_df.show(truncate=60)
    return 0


def _list_plans(_: argparse.Namespace) -> int:
    for name, plan in PLANS.items():
        print(f"{name:32}{_get_docstring_summary(plan)}")
    return 0


def _get_docstring_summary(function: object) -> str:
    return inspect.getdoc(function).splitlines()[0]
