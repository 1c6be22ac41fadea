"""Command-line interface: `halfstar <job> <inputs> [options]` runs any job in `halfstar.plans`."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from halfstar import plans
from halfstar.session import build_session
from halfstar.sources.scratch import cleanup_scratch

Job = Callable[..., DataFrame]


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in `module` whose first parameter is `spark`, by name."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        is_public = function.__module__ == module.__name__ and not name.startswith("_")
        if is_public and list(inspect.signature(function).parameters)[:1] == ["spark"]:
            jobs[name] = function
    return jobs


def get_all_jobs() -> dict[str, Job]:
    """Return the jobs from all modules in `halfstar.plans`."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        jobs |= get_module_jobs(
            importlib.import_module(f"{plans.__name__}.{module_info.name}")
        )
    return jobs


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a subcommand per job. Required parameters are positional, and the rest are options."""
    parser = argparse.ArgumentParser(
        prog="halfstar", description="Movie rating analytics."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or get_all_jobs()).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            default = parameter.default
            if default is parameter.empty:
                subparser.add_argument(parameter.name)
            else:
                option = "--" + parameter.name.replace("_", "-")
                example, nargs = (
                    (default[0], "+") if type(default) is tuple else (default, None)
                )
                arg_type = str if example is None else type(example)
                subparser.add_argument(
                    option,
                    type=arg_type,
                    nargs=nargs,
                    default=default,
                    help=f"default: {default}",
                )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result as Parquet"
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=50, help="default: 50"
        )
    return parser


def run_job(
    spark: SparkSession, job: Job, save: str | None, show: int, **job_kwargs: object
) -> None:
    """Run a job and write its result as Parquet if `save` is set, or print its first rows."""
    result = job(spark, **job_kwargs)
    if save:
        result.write.parquet(save)
    else:
        result.show(show, truncate=60)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the job specified on the command line, then clean up its scratch tables."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("halfstar").setLevel(logging.INFO)
    with build_session(f"halfstar {args.job.__name__}") as spark:
        try:
            run_job(spark, **vars(args))
        finally:
            cleanup_scratch(spark)
