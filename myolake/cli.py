"""Command-line interface: `python -m myolake <job or feed> --data-dir <folder>`."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from types import ModuleType

from pyspark.sql import DataFrame

from myolake import feeds, plans
from myolake.session import build_session

Commands = dict[str, Callable[..., DataFrame]]

_HELP = {
    "data_dir": "folder of the input tables",
    "output_dir": "folder to write to and resume from; default: a new one",
    "bucket_dir": "folder of the report files; default: reports in the output folder",
    "model_dir": "folder of a saved model to score with; default: train a new one",
    "as_of": "ISO time, read as UTC; default: now",
    "held_out_days": "days before the run that are scored, not learned; default: %(default)s",
    "folder": "folder of the files to read",
    "url": "JDBC address of the database",
    "brokers": "comma-separated host:port pairs",
    "number": "number of this delivery",
    "settings_file": "local JSON file with connection settings, such as user and password",
    "every": "seconds between batches; default: work off what is there and end",
}


def find_jobs() -> Commands:
    """Return the built-in jobs by name: the public functions of the `myolake.plans` modules."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        jobs |= find_commands(importlib.import_module(module_info.name))
    return jobs


def build_parser(offered: Commands | None = None) -> argparse.ArgumentParser:
    """Build a parser with a subcommand per entry in `offered` (default: all feeds and jobs)."""
    offered = offered or find_commands(feeds) | dict(sorted(find_jobs().items()))
    parser = argparse.ArgumentParser(
        prog="myolake", description="Run one feed or reporting job."
    )
    subparsers = parser.add_subparsers(
        title="feeds and jobs", metavar="NAME", required=True
    )
    for name, job in offered.items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            help_text = _HELP.get(parameter.name, "default: %(default)s")
            flag = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(
                flag, help=help_text, **_build_option_kwargs(parameter)
            )
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
    return parser


def main(
    arguments: Sequence[str] | None = None, offered: Commands | None = None
) -> None:
    """Run the feed or job named in `arguments`, and save its result or show the first rows."""
    options = vars(build_parser(offered).parse_args(arguments))
    job = options.pop("job")
    save_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("myolake").setLevel(logging.INFO)
    result = job(build_session(f"myolake {job.__name__}"), **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show()


def find_commands(module: ModuleType) -> Commands:
    """Return the public functions defined in `module` that take a `data_dir` parameter."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def _build_option_kwargs(parameter: inspect.Parameter) -> dict:
    annotation = parameter.annotation
    default = parameter.default
    if default is parameter.empty:
        return {"type": annotation, "required": True}
    if annotation is datetime:
        return {"type": _utc_time, "default": datetime.now(UTC).replace(microsecond=0)}
    if annotation == timedelta | None:
        return {"type": _seconds}
    if isinstance(default, tuple):
        return {"nargs": "+", "default": default}
    return {"type": int if annotation is int else str, "default": default}


def _utc_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))
