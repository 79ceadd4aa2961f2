"""Command-line interface. Each job is a subcommand whose options are the job's keyword-only parameters."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wardlake.jobs import JOBS, JOBS_BY_CATEGORY, Job
from wardlake.operators.loads import utc_now
from wardlake.plans.intake import extract_to_landing
from wardlake.session import build_session
from wardlake.sources.databases import JdbcDatabase
from wardlake.storage.lake import Lake
from wardlake.storage.scratch import scratch_scope

_PREVIEW_ROWS = 20


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardlake").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    arguments.action(arguments)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "wardlake", description="A revenue-cycle lakehouse for hospitals."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="list the jobs").set_defaults(action=_list_jobs)

    job_subparsers = subparsers.add_parser("run", help="run a job").add_subparsers(
        required=True, metavar="job"
    )
    for name, job in JOBS.items():
        parser_kwargs = {
            "description": inspect.getdoc(job),
            "formatter_class": RawDescriptionHelpFormatter,
        }
        _add_job_options(job_subparsers.add_parser(name, **parser_kwargs), job)

    extract_parser = subparsers.add_parser(
        "extract", help="pull the hospitals' databases into a landing folder"
    )
    extract_parser.add_argument(
        "--databases",
        required=True,
        metavar="FILE",
        help="JSON: each hospital's url and options",
    )
    extract_parser.add_argument("--landing", required=True, metavar="DIR")
    extract_parser.add_argument(
        "--run-time", default=utc_now(), help="default: now, in UTC"
    )
    extract_parser.add_argument(
        "--full", action="store_true", help="pull all rows, not only the changed ones"
    )
    extract_parser.set_defaults(action=_extract)

    tables_parser = subparsers.add_parser("tables", help="list the tables of a lake")
    tables_parser.add_argument("--lake", required=True, metavar="DIR")
    tables_parser.add_argument(
        "--unused",
        action="store_true",
        help="list the folders that they no longer use instead",
    )
    tables_parser.set_defaults(action=_list_tables)
    return parser


def _add_job_options(parser: ArgumentParser, job: Job) -> None:
    parameters = inspect.signature(job).parameters
    reads_lake = "source" in parameters
    writes_lake = "lake" in parameters
    path_group = (
        parser.add_mutually_exclusive_group(required=True)
        if reads_lake and not writes_lake
        else parser
    )
    path_group.add_argument(
        "--input",
        required=not reads_lake,
        metavar="DIR",
        help="the folder of raw input",
    )
    if writes_lake:
        lake_help = "the lake to write to" + (
            ", and without --input also to read" if reads_lake else ""
        )
        path_group.add_argument("--lake", required=True, metavar="DIR", help=lake_help)
        parser.add_argument(
            "--catalog-prefix",
            default="",
            help="put before the names of the lake's schemas",
        )
    elif reads_lake:
        path_group.add_argument(
            "--lake", metavar="DIR", help="a loaded lake to read instead"
        )
    parser.add_argument(
        "--output",
        metavar="DIR",
        help="a new folder for the result, which is otherwise previewed",
    )

    for name, default in _get_keyword_defaults(job).items():
        option = f"--{name.replace('_', '-')}"
        if name == "run_time":
            parser.add_argument(option, default=utc_now(), help="default: now, in UTC")
        elif default is None:
            parser.add_argument(option, required=True)
        elif isinstance(default, bool):
            parser.add_argument(option, action="store_true")
        else:
            parser.add_argument(
                option, type=type(default), default=default, help="default: %(default)s"
            )
    parser.set_defaults(action=_run_job, job=job, writes_lake=writes_lake)


def _run_job(arguments: Namespace) -> None:
    spark = build_session()
    with scratch_scope():
        result_df = _invoke_job(spark, arguments)
        if arguments.output:
            result_df.write.parquet(arguments.output)
        else:
            result_df.show(_PREVIEW_ROWS, truncate=40)


def _invoke_job(spark: SparkSession, arguments: Namespace) -> DataFrame:
    options = {
        name: getattr(arguments, name) for name in _get_keyword_defaults(arguments.job)
    }
    if arguments.writes_lake:
        options["lake"] = Lake(spark, arguments.lake, arguments.catalog_prefix)
    return arguments.job(
        spark, arguments.input or Lake(spark, arguments.lake), **options
    )


def _extract(arguments: Namespace) -> None:
    spark = build_session()
    db_configs = json.loads(Path(arguments.databases).read_text(encoding="utf-8"))
    readers = {
        hospital: JdbcDatabase(spark, **config).read
        for hospital, config in db_configs.items()
    }
    extract_to_landing(
        spark, readers, arguments.landing, arguments.run_time, full=arguments.full
    ).show()


def _list_jobs(_: Namespace) -> None:
    for category, jobs in JOBS_BY_CATEGORY.items():
        print(category)
        for job in jobs:
            print(f"  {job.__name__:32} {inspect.getdoc(job).splitlines()[0]}")


def _list_tables(arguments: Namespace) -> None:
    for table in Lake(build_session(), arguments.lake).tables():
        summary = f"{table.name:40} version {table.version}, parts: {len(table.parts)}"
        for line in table.unused_folders() if arguments.unused else [summary]:
            print(line)


def _get_keyword_defaults(job: Job) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    }
