"""Command-line interface: ``python -m riskcard JOB DATA_DIR [--out-dir DIR] [other options]``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from riskcard import plans, streaming
from riskcard.cluster import session_builder
from riskcard.errors import RiskcardError

_CONVERTERS = {int: int, int | None: int, float: float, date: date.fromisoformat}

Job = Callable[..., DataFrame]


def get_available_jobs() -> dict[str, Job]:
    """Return all built-in scorecard jobs, keyed by name."""
    return discover_jobs(
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
        if not module_info.name.endswith("_sql")
    )


def discover_jobs(modules: Iterable[ModuleType]) -> dict[str, Job]:
    """Find the public functions in ``modules`` that require only ``spark`` and ``data_dir``."""
    jobs = {}
    for module in modules:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = inspect.signature(function).parameters.values()
            required = [
                param.name for param in parameters if param.default is param.empty
            ]
            if not name.startswith("_") and required == ["spark", "data_dir"]:
                jobs[name] = function
    return dict(sorted(jobs.items()))


def build_parser(available: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing its keyword arguments as options."""
    parser = argparse.ArgumentParser(prog="riskcard", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in available.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder that holds the input")
        command.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        command.add_argument(
            "--save", help="a new folder to write the whole result to, as Parquet"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            command.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=_CONVERTERS.get(param.annotation, str),
                default=param.default,
            )
    return parser


def main(
    argv: Sequence[str] | None = None, available: Mapping[str, Job] | None = None
) -> None:
    """Run the requested job, then save its result or print the first rows."""
    args = vars(build_parser(available or get_available_jobs()).parse_args(argv))
    job, rows_to_show, output_path = map(args.pop, ("job", "show", "save"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskcard").setLevel(logging.INFO)
    spark = session_builder(f"riskcard {job.__name__}").getOrCreate()
    try:
        result = job(spark, **args)
        if output_path:
            result.write.parquet(output_path)
        else:
            result.show(rows_to_show, truncate=False)
    except RiskcardError as error:
        raise SystemExit(f"riskcard: {error}") from error
