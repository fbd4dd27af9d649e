"""Run a job from the command line: ``python -m hearthset JOB INPUT_DIR [options]``.

A job's options are its function's keyword arguments, and its help text is the docstring.
"""

import argparse
import dataclasses
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from types import ModuleType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from hearthset import plans, streaming
from hearthset.session import build_session

Job = Callable[..., DataFrame]


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs defined in ``plans`` and ``streaming``, keyed by name."""
    packages = (
        pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for package in (plans, streaming)
    )
    return discover_jobs(
        *(
            import_module(module_info.name)
            for modules in packages
            for module_info in modules
        )
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``modules`` that take ``spark`` and return a DataFrame, keyed by name."""
    jobs = {}
    for module in modules:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_local_public = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            signature = inspect.signature(function)
            if (
                is_local_public
                and "spark" in signature.parameters
                and signature.return_annotation is DataFrame
            ):
                jobs[name] = function
    return dict(sorted(jobs.items()))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the photo job specified on the command line."""
    run_command(
        "hearthset", "Build and curate datasets of room photos.", get_all_jobs(), argv
    )


def run_command(
    program: str,
    description: str,
    jobs: dict[str, Job],
    argv: Sequence[str] | None = None,
) -> None:
    """Parse the arguments, run the selected job, and show or save its result."""
    args = _build_parser(program, description, jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hearthset").setLevel(logging.INFO)
    job = jobs[args.job]
    result = job(
        build_session(args.master), args.input_dir, **_build_job_kwargs(job, vars(args))
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=60)


def _build_parser(
    program: str, description: str, jobs: dict[str, Job]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(program, description=description)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        job_doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0].replace("%", "%%"), description=job_doc
        )
        subparser.add_argument("input_dir", help="the folder to read")
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets one"
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to this new Parquet folder",
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="result rows to show without --save"
        )
        for option in _get_job_options(job):
            if dataclasses.is_dataclass(option.default):
                for field in dataclasses.fields(option.default):
                    _add_option(
                        subparser,
                        field.name,
                        field.type,
                        getattr(option.default, field.name),
                    )
            else:
                _add_option(subparser, option.name, option.annotation, option.default)
    return parser


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        option
        for option in parameters
        if option.kind is option.KEYWORD_ONLY and not callable(option.default)
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=next(iter(get_args(annotation)), annotation),
        nargs="*" if get_origin(annotation) is Sequence else None,
        default=default,
        help="default: %(default)s",
    )


def _build_job_kwargs(job: Job, args: dict) -> dict:
    def resolve_option(option: inspect.Parameter) -> object:
        if not dataclasses.is_dataclass(option.default):
            return args[option.name]
        fields = dataclasses.fields(option.default)
        return dataclasses.replace(
            option.default, **{field.name: args[field.name] for field in fields}
        )

    return {option.name: resolve_option(option) for option in _get_job_options(job)}
