"""CLI: ``python -m halfstar JOB --data DIR [--output DIR] [--set NAME=VALUE] [--conf NAME=VALUE]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Iterable, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from halfstar import plans, streaming
from halfstar.session import create_session
from halfstar.storage.store import Store

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Discover the batch and streaming ratings jobs, keyed by name."""
    return collect_jobs(
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )


def collect_jobs(modules: Iterable[ModuleType]) -> dict[str, Job]:
    """Return the public functions defined in ``modules`` whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Run one of ``jobs`` (the ratings jobs by default) and print the first rows of its result."""
    jobs = jobs or find_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job, job_kwargs = jobs[args.job], dict(args.set)
    accepts_output = "output" in inspect.signature(job).parameters
    if accepts_output:
        job_kwargs["output"] = args.output
    try:
        inspect.signature(job).bind(None, args.data, **job_kwargs)
    except TypeError as exc:
        parser.error(f"{args.job} {exc}")

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("halfstar").setLevel(logging.INFO)
    spark = create_session(f"halfstar {args.job}", dict(args.conf))
    result_df = job(spark, args.data, **job_kwargs)
    if args.output and not accepts_output:
        result_df = Store(spark, args.output).write(args.job, result_df)
    result_df.show(args.show, truncate=60)


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="halfstar",
        description="Run a job on Spark.",
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "--data", required=True, metavar="DIR", help="the folder with the input tables"
    )
    parser.add_argument(
        "--output", metavar="DIR", help="the folder to keep the job's tables in"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to print"
    )
    for flag, help_text in {
        "--set": "an argument of the job",
        "--conf": "a Spark setting",
    }.items():
        parser.add_argument(
            flag,
            type=_setting,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help=help_text,
        )
    return parser


def _setting(text: str) -> tuple[str, Any]:
    """Parse ``name=value``, decoding the value as JSON and falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
