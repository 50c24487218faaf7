"""Command-line interface for running jobs. Each job's keyword arguments are exposed as options."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from holdfast import plans
from holdfast.session import build_session
from holdfast.streaming import jobs as streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find all jobs: public functions in the job modules that take a session and data path and return a DataFrame."""
    modules = [
        import_module(f"{plans.__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(plans.__path__)
    ]
    return {
        name: function
        for module in (*modules, streaming)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Credit-card churn and retention jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(discover_jobs().items()):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--result",
            help="a new folder for the result as Parquet; without it, some rows are shown",
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            flag = f"--{param.name.replace('_', '-')}"
            argparse_kwargs = _get_argparse_kwargs(param.annotation)
            subparser.add_argument(
                flag,
                default=param.default,
                help="default: %(default)s",
                **argparse_kwargs,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    result_df = job(build_session(), **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=60)


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for parsing a value with this type annotation."""
    if isinstance(annotation, UnionType):
        return _get_argparse_kwargs(get_args(annotation)[0])
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(annotation):
        return {"type": get_args(annotation)[0], "nargs": "+"}
    return {"type": annotation}
